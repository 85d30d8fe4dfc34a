"""Convert monitoring alarms to tickets, and correlate alarms with tickets and with each other."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.expressions import (
    array_of,
    explode_rows,
    columns,
    decoded,
    case_when,
    is_true,
)
from faultdesk.functions.network import (
    COAX,
    ELEMENT_KEY,
    FIBRE,
    HAS_ELEMENT,
    HAS_SECTOR,
    HAS_TECHNOLOGY,
    SECTOR_KEY,
    TECHNOLOGIES,
)
from faultdesk.functions.notification import (
    GROUP_FORMAT,
    IMPACTS,
    URGENCIES,
    format_template,
)
from faultdesk.functions.times import minutes_between, time_bucket
from faultdesk.operators.keyed import join_null_safe, join_many_to_many
from faultdesk.operators.layers import with_head_end
from faultdesk.operators.ordered import (
    aggregate_as_of,
    agg_following,
    with_running_aggregates_by_time,
    agg_cumulative,
)
from faultdesk.schema import BRONZE

# Field formats for tickets generated from alarms.
TICKET_PREFIX = "TKT-"
TICKET_MIN_DIGITS = 6
SUMMARY_FORMAT = "{descripcion} ({tecnologia}) en {ciudad}"

# A ticket and an alarm up to this many whole minutes apart report the same outage.
SAME_OUTAGE_MINUTES = 7
# A ticket and an alarm further apart than this are considered unrelated.
SEARCH_MINUTES = 240

_TECHNOLOGY_CONDITIONS = {
    network: f"cod_tecnologia = {network.alarm_code}" for network in TECHNOLOGIES
}
_TECHNOLOGY = case_when(
    {network.name: condition for network, condition in _TECHNOLOGY_CONDITIONS.items()}
)


def index_dimension(
    dimension_df: DataFrame, order_by: Sequence[str], index_col: str
) -> DataFrame:
    """Add a zero-based row index to a small, static dimension table."""
    return dimension_df.selectExpr(
        "*", f"row_number() OVER (ORDER BY {', '.join(order_by)}) - 1 {index_col}"
    )


def enrich_geography(alarms_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Join region, department and city on the alarm's city index, dropping unmatched alarms."""
    return alarms_df.join(index_dimension(cities_df, ["region", "ciudad"], "gi"), "gi")


def alarms_to_tickets(alarms_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Convert each alarm to a bronze row, decoding its codes and leaving missing columns null."""
    num_digits = f"greatest({TICKET_MIN_DIGITS}, length(alarma_id))"
    fields = {
        "ticket": f"concat('{TICKET_PREFIX}', lpad(alarma_id, {num_digits}, '0'))",
        "fuente_monitoreo": case_when(
            {
                net.monitor: condition
                for net, condition in _TECHNOLOGY_CONDITIONS.items()
            }
        ),
        "impacto": decoded("cod_impacto", IMPACTS),
        "urgencia": decoded("cod_urgencia", URGENCIES),
        "grupo_whatsapp": format_template(GROUP_FORMAT),
        "resumen": format_template(SUMMARY_FORMAT),
        "hora_caida": "inicio",
        "hora_restablecimiento": "inicio + duracion_min * INTERVAL 1 MINUTE",
        "tiempo_resolucion_min": "duracion_min",
    }
    for network, condition in _TECHNOLOGY_CONDITIONS.items():
        fields[network.head_end_column] = f"IF({condition}, cabecera, NULL)"
        fields[network.end_points_column] = (
            f"CASE WHEN {condition} THEN elementos WHEN tecnologia IS NOT NULL THEN 0 END"
        )
    enriched_df = enrich_geography(
        alarms_df.drop("recibido").distinct(), cities_df
    ).withColumn("tecnologia", F.expr(_TECHNOLOGY))
    column_exprs = {name: name for name in enriched_df.columns} | fields
    return enriched_df.selectExpr(
        *(
            f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in BRONZE.items()
        )
    )


def get_reported_outages(tickets_df: DataFrame) -> DataFrame:
    """Return the ticket, element and start time of each reported outage, including open tickets."""
    return _filter_tickets_with_element(tickets_df).select(
        "ticket", *ELEMENT_KEY, "hora_caida"
    )


def match_nearest_alarm(
    silver_df: DataFrame, alarms_df: DataFrame, search_minutes: int = SEARCH_MINUTES
) -> DataFrame:
    """Match each ticket to the nearest alarm on its element and flag if it is the same outage.

    Only the last alarm before the ticket and the first after it can be nearest, so an as-of lookup
    of those two avoids join fan-out on a flapping element.
    """
    outages_df = get_reported_outages(silver_df)
    adjacent_alarms_df = aggregate_as_of(
        outages_df,
        alarms_df.filter(HAS_ELEMENT).selectExpr("*", "inicio AS hora_caida"),
        ELEMENT_KEY,
        "hora_caida",
        # Invert the ID's bits so that max breaks ties by the smallest ID.
        before=agg_cumulative("max", "struct(inicio, ~alarma_id AS flipped)"),
        after=agg_following("min", "struct(inicio, alarma_id)"),
    )
    gap_by_alarm_id = {
        "~before.flipped": "hora_caida - before.inicio",
        "after.alarma_id": "after.inicio - hora_caida",
    }
    candidates = (
        f"IF({gap} <= INTERVAL {search_minutes} MINUTES, struct({gap} AS gap, {alarm_id} AS id), NULL)"
        for alarm_id, gap in gap_by_alarm_id.items()
    )
    gap_minutes = "int(bigint(nearest.gap) DIV 60)"
    return (
        join_null_safe(
            outages_df.distinct(), adjacent_alarms_df, [*ELEMENT_KEY, "hora_caida"]
        )
        .withColumn("nearest", F.expr(f"least({', '.join(candidates)})"))
        .selectExpr(
            *outages_df.columns,
            "nearest.id AS alarma_id",
            f"{gap_minutes} AS delta_correlacion_min",
            f"{is_true(f'{gap_minutes} <= {SAME_OUTAGE_MINUTES}')} AS correlacion_grafica_monitoreo",
        )
    )


def find_unmatched_alarms(
    alarms_df: DataFrame, tickets_df: DataFrame, search_minutes: int = SEARCH_MINUTES
) -> DataFrame:
    """Return alarms not covered by any ticket on their element, i.e. outages with no follow-up.

    A ticket covers alarms from ``search_minutes`` before its start until its end or
    ``search_minutes`` after its start, whichever is later. Open tickets have no upper bound.
    """
    search_interval = f"INTERVAL {search_minutes} MINUTES"
    end_time = "nvl(hora_restablecimiento, TIMESTAMP_NTZ '9999-12-31')"
    output_cols = ["alarma_id", *ELEMENT_KEY, *SECTOR_KEY, "inicio", "elementos"]
    valid_alarms_df = alarms_df.filter(HAS_ELEMENT).select(*output_cols)
    coverage_df = aggregate_as_of(
        valid_alarms_df,
        _filter_tickets_with_element(tickets_df).withColumn(
            "inicio", F.expr(f"hora_caida - {search_interval}")
        ),
        ELEMENT_KEY,
        "inicio",
        until=agg_cumulative(
            "max", f"greatest({end_time}, hora_caida + {search_interval})"
        ),
    )
    covered_df = coverage_df.filter("until >= inicio")
    return join_null_safe(
        valid_alarms_df.distinct(), covered_df, [*ELEMENT_KEY, "inicio"], "left_anti"
    )


def match_outages_to_alarms(outages_df: DataFrame, alarms_df: DataFrame) -> DataFrame:
    """Pair each reported outage with every alarm on its element within ``SAME_OUTAGE_MINUTES``.

    The range join uses time buckets twice as wide as the tolerance, so its cost scales with the
    number of matches rather than the length of an element's history. Skewed buckets from a flapping
    element are spread over many tasks. Inputs should be deduplicated.
    """
    tolerance_minutes = SAME_OUTAGE_MINUTES + 1
    bucket_seconds = 2 * 60 * tolerance_minutes
    buckets = (
        time_bucket(
            f"inicio {sign} INTERVAL {tolerance_minutes} MINUTES", bucket_seconds
        )
        for sign in "-+"
    )
    bucketed_alarms_df = alarms_df.selectExpr(
        *ELEMENT_KEY, "alarma_id", "inicio", f"explode({array_of(buckets)}) slot"
    )
    bucketed_outages_df = outages_df.withColumn(
        "slot", F.expr(time_bucket("hora_caida", bucket_seconds))
    )
    gap_minutes = (
        f"int({minutes_between('hora_caida', 'inicio')}) AS delta_correlacion_min"
    )
    return (
        join_many_to_many(
            bucketed_outages_df, bucketed_alarms_df, [*ELEMENT_KEY, "slot"]
        )
        .selectExpr("ticket", "hora_caida", "alarma_id", "inicio", gap_minutes)
        .filter(f"delta_correlacion_min < {tolerance_minutes}")
    )


def find_simultaneous_failures(
    alarms_df: DataFrame, within_seconds: int = 300
) -> DataFrame:
    """Return alarms where the sector's other network also failed within ``within_seconds``.

    Such failures indicate severe damage. The other network's alarms are counted as the difference
    in a running total between the bounds of each alarm's time window, which avoids a quadratic
    self-join during an alarm storm.
    """
    outage_key = [*SECTOR_KEY, "tecnologia", "inicio"]
    valid_alarms_df = (
        alarms_df.withColumn("tecnologia", F.expr(_TECHNOLOGY))
        .filter(f"tecnologia IS NOT NULL AND {HAS_SECTOR}")
        .select("alarma_id", *outage_key)
    )
    other_network = f"IF(tecnologia = '{COAX.name}', '{FIBRE.name}', '{COAX.name}')"
    tolerance = f"INTERVAL {within_seconds} SECONDS"
    window_events = explode_rows(
        [
            {
                "network": other_network,
                "instant": f"inicio - {tolerance}",
                "edge": "-1",
            },
            {"network": "tecnologia", "instant": "inicio", "edge": "0"},
            {"network": other_network, "instant": f"inicio + {tolerance}", "edge": "1"},
        ]
    )
    running_totals_df = with_running_aggregates_by_time(
        valid_alarms_df.distinct()
        .groupBy(*outage_key)
        .count()
        .select("*", window_events),
        [*SECTOR_KEY, "network"],
        ["instant", "edge"],
        seen=agg_cumulative("sum", "IF(edge = 0, count, 0)"),
        next_alarm=agg_following("min", "IF(edge = 0, instant, NULL)"),
    )
    counterparts_df = (
        running_totals_df.filter("edge != 0")
        .groupBy(*outage_key)
        .agg(
            *columns(
                n_contrapartes="sum(edge * seen)", primera_contraparte="min(next_alarm)"
            )
        )
    )
    return join_null_safe(
        valid_alarms_df.distinct(),
        counterparts_df.filter("n_contrapartes > 0"),
        outage_key,
        "inner",
    )


def _filter_tickets_with_element(tickets_df: DataFrame) -> DataFrame:
    has_id_and_start = "ticket IS NOT NULL AND hora_caida IS NOT NULL"
    return with_head_end(tickets_df).filter(
        f"{has_id_and_start} AND {HAS_TECHNOLOGY} AND {HAS_ELEMENT}"
    )
