"""Ticket aggregations by network hierarchy, incident and time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.decision import ACTIONS, select_branch, self_restore_rate
from faultdesk.functions.expressions import explode_rows, columns, case_when
from faultdesk.functions.network import ELEMENT_KEY, HAS_ELEMENT, HAS_SECTOR, SECTOR_KEY
from faultdesk.functions.numbers import rounded_ratio
from faultdesk.functions.times import (
    SECONDS_PER_HOUR,
    minutes_between,
    month_of,
    time_bucket,
)
from faultdesk.operators.components import connected_components
from faultdesk.operators.keyed import join_salted
from faultdesk.operators.layers import with_head_end
from faultdesk.operators.ordered import (
    agg_preceding,
    agg_following,
    with_running_aggregates,
    with_running_aggregates_by_time,
    agg_cumulative,
)
from faultdesk.sources.scratch import materialize

# External ID columns that link follow-up tickets to the same incident.
LINK_COLUMNS = ("itsm_servicenow", "workorder_salesforce")

# 2^14 HyperLogLog registers give a standard error below 1%.
HLL_LG_CONFIG_K = 14


def compute_network_fault_totals(silver: DataFrame) -> DataFrame:
    """Roll up faults, customers and self-restore rate by technology, head-end and interface."""
    interfaces_df = (
        with_head_end(silver)
        .groupBy(
            "tecnologia", *columns(**{key: f"nullif({key}, '')" for key in ELEMENT_KEY})
        )
        .agg(
            *columns(
                faults="count(*)",
                customers="sum(clientes_afectados)",
                restored="count_if(restablecio_autonomo)",
            )
        )
    )
    hierarchy_cols = ["tecnologia", *ELEMENT_KEY]
    level_conditions = {
        "tecnologia": "grouping(cabecera) = 1",
        "cabecera": "grouping(interfaz) = 1",
    }
    total_exprs = {
        "n_fallas": "sum(faults)",
        "clientes_afectados_total": "sum(customers)",
        "pct_autorrestablecimiento": self_restore_rate("sum(restored)", "sum(faults)"),
    }
    return (
        interfaces_df.groupingSets(
            [hierarchy_cols[:1], hierarchy_cols[:2], hierarchy_cols], *hierarchy_cols
        )
        .agg(
            *columns(
                nivel=case_when(level_conditions, otherwise="interfaz"), **total_exprs
            )
        )
        .select("nivel", *hierarchy_cols, *total_exprs)
    )


def estimate_failing_elements(silver: DataFrame) -> DataFrame:
    """Estimate distinct counts of failed elements and sectors per region, by month and in total.

    Builds monthly HyperLogLog sketches and merges them to get the totals.
    """
    hash_exprs = {
        "elementos_aprox": f"IF({HAS_ELEMENT}, xxhash64({', '.join(ELEMENT_KEY)}), NULL)",
        "sectores_aprox": f"IF({HAS_SECTOR}, xxhash64({', '.join(SECTOR_KEY)}), NULL)",
    }
    sketch_exprs = {
        name: f"hll_sketch_agg({expr}, {HLL_LG_CONFIG_K})"
        for name, expr in hash_exprs.items()
    }
    estimate_exprs = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in hash_exprs
    }
    return (
        with_head_end(silver)
        .groupBy("region", *columns(mes=month_of("hora_caida")))
        .agg(*columns(n_tickets="count(*)", **sketch_exprs))
        .withColumn("mes", F.expr("explode(array(mes, 'total'))"))
        .groupBy("region", "mes")
        .agg(*columns(n_tickets="sum(n_tickets)", **estimate_exprs))
    )


def find_repeat_faults(silver: DataFrame, within_hours: int = 168) -> DataFrame:
    """Find elements that failed again within ``within_hours`` of being restored."""
    outages_df = _get_outage_intervals(
        with_head_end(silver).filter(HAS_ELEMENT), ELEMENT_KEY
    )
    previous_outage = agg_preceding("max", "struct(hora_caida, fin)")
    is_repeat = f"hora_caida BETWEEN previous.fin AND previous.fin + INTERVAL {within_hours} HOURS"
    agg_exprs = columns(
        n_caidas="count(*)",
        n_reincidencias=f"count_if({is_repeat})",
        ultima_reincidencia=f"max(IF({is_repeat}, hora_caida, NULL))",
    )
    with_previous_df = with_running_aggregates_by_time(
        outages_df, ELEMENT_KEY, ["hora_caida"], previous=previous_outage
    )
    return (
        with_previous_df.groupBy(*ELEMENT_KEY)
        .agg(*agg_exprs)
        .filter("n_reincidencias > 0")
    )


def compute_sector_downtime(silver: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent outage intervals into downtime periods per sector."""
    tickets_df = silver.filter(HAS_SECTOR)
    join_keys = [*SECTOR_KEY, "hora_caida"]
    outages_df = _get_outage_intervals(tickets_df, SECTOR_KEY)
    with_prior_end_df = with_running_aggregates_by_time(
        outages_df, SECTOR_KEY, ["hora_caida"], down_until=agg_preceding("max", "fin")
    )
    period_start = agg_cumulative(
        "max", "IF(down_until >= hora_caida, NULL, hora_caida)"
    )
    periods_df = with_running_aggregates_by_time(
        with_prior_end_df.drop("fin"), SECTOR_KEY, ["hora_caida"], inicio=period_start
    )
    agg_exprs = columns(
        fin="max(hora_restablecimiento)",
        minutos=minutes_between("inicio", "max(hora_restablecimiento)"),
        n_tickets="count(DISTINCT ticket)",
        clientes_max="max(clientes_afectados)",
    )
    ticket_periods_df = join_salted(
        tickets_df, periods_df.select(*join_keys, "inicio"), join_keys
    )
    return ticket_periods_df.groupBy(*SECTOR_KEY, "inicio").agg(*agg_exprs)


def compute_sector_availability(periods_df: DataFrame) -> DataFrame:
    """Compute the service-level uptime percentage for each sector and month with downtime.

    Expects the output of ``compute_sector_downtime``. Periods are split at month boundaries.
    """
    months_expr = (
        "sequence(trunc(inicio, 'month'), trunc(fin, 'month'), INTERVAL 1 MONTH)"
    )
    monthly_periods_df = periods_df.selectExpr(
        "*", f"explode({months_expr}) AS month"
    ).select(
        *SECTOR_KEY,
        "month",
        *columns(
            since="greatest(inicio, CAST(month AS TIMESTAMP_NTZ))",
            until="least(fin, CAST(add_months(month, 1) AS TIMESTAMP_NTZ))",
        ),
    )
    downtime_seconds = "bigint(sum(until - since))"
    month_seconds = "(86400L * day(last_day(month)))"
    agg_exprs = columns(
        mes=month_of("month"),
        n_periodos="count(*)",
        minutos_caido=f"{downtime_seconds} DIV 60",
        pct_disponibilidad=rounded_ratio(
            f"100 * ({month_seconds} - {downtime_seconds})", month_seconds, 3
        ),
    )
    return (
        monthly_periods_df.filter("until > since")
        .groupBy(*SECTOR_KEY, "month")
        .agg(*agg_exprs)
        .drop("month")
    )


def compute_crew_peak_demand(silver: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent faults requiring a site visit, per region and day."""
    jobs_df = (
        silver.filter(f"{select_branch()} != '{ACTIONS.wait}'")
        .groupBy("region", "ticket")
        .agg(*columns(start="min(hora_caida)", finish="max(hora_restablecimiento)"))
    )
    boundary_events = explode_rows(
        [{"since": "start", "change": "1"}, {"since": "finish", "change": "-1"}]
    )
    deltas_df = (
        jobs_df.select("region", boundary_events)
        .groupBy("region", "since")
        .agg(*columns(change="sum(change)"))
    )
    intervals_df = with_running_aggregates(
        deltas_df,
        ["region"],
        ["since"],
        time_bucket("since", SECONDS_PER_HOUR),
        active=agg_cumulative("sum", "change"),
        until=agg_following("min", "since"),
    )
    days_expr = "sequence(date(since), date(until - INTERVAL 1 MICROSECOND))"
    clipped_start = "greatest(since, CAST(dia AS TIMESTAMP_NTZ))"
    return (
        intervals_df.filter("active > 0")
        .selectExpr("*", f"explode({days_expr}) AS dia")
        .groupBy("region", "dia")
        .agg(
            *columns(peak=f"min(struct(-active AS negated, {clipped_start} AS moment))")
        )
        .selectExpr(
            "region", "dia", "-peak.negated AS pico", "peak.moment AS momento_pico"
        )
    )


def group_linked_tickets(
    bronze: DataFrame, link_cols: Sequence[str] = LINK_COLUMNS
) -> DataFrame:
    """Assign each ticket to an incident: the connected component of tickets linked by shared IDs.

    Tickets that share an ID are linked to the smallest ticket rather than pairwise, so the edge
    count stays linear even for a storm incident with millions of tickets.
    """
    tickets_df = bronze.filter("ticket IS NOT NULL")
    components_df = materialize(
        connected_components(_build_link_edges(tickets_df, link_cols))
    )
    agg_exprs = columns(first="min(node)", size="count(*)")
    incidents_df = components_df.groupBy("component").agg(*agg_exprs)
    linked_df = join_salted(
        components_df, incidents_df, ["component"]
    ).withColumnRenamed("node", "ticket")
    return (
        tickets_df.select("ticket")
        .distinct()
        .join(linked_df, "ticket", "left")
        .selectExpr(
            "ticket", "nvl(first, ticket) AS incidente", "nvl(size, 1) AS n_tickets"
        )
    )


def _get_outage_intervals(tickets_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and start time, with the latest end time (``fin``) of its tickets."""
    return tickets_df.groupBy(*keys, "hora_caida").agg(
        *columns(fin="max(hora_restablecimiento)")
    )


def _build_link_edges(tickets_df: DataFrame, link_cols: Sequence[str]) -> DataFrame:
    """For each shared ID, build edges from its smallest ticket to every ticket with that ID."""
    link_keys = ["system", "id"]
    ticket_links_df = tickets_df.unpivot(
        ["ticket"], list(link_cols), *link_keys
    ).filter("id != ''")
    agg_exprs = columns(first="min(ticket)", last="max(ticket)")
    shared_ids_df = materialize(
        ticket_links_df.groupBy(*link_keys).agg(*agg_exprs).filter("first != last")
    )
    return join_salted(ticket_links_df, shared_ids_df, link_keys, "inner").selectExpr(
        "first AS a", "ticket AS b"
    )
