"""Point-in-time ticket history: prior faults at the same location and their solutions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.decision import SEVERE_DAMAGE_COLUMN, self_restore_rate
from faultdesk.functions.expressions import all_of, columns, is_true
from faultdesk.functions.network import ELEMENT_KEY, SECTOR_KEY
from faultdesk.functions.notification import CURRENT_RULE, priority
from faultdesk.functions.numbers import deviation, finite_or_null
from faultdesk.functions.quality import IS_VALID, IS_VALID_OPEN_TICKET
from faultdesk.operators.keyed import (
    join_null_safe,
    join_salted,
    first_per_group,
    top_k_per_group,
)
from faultdesk.operators.layers import (
    with_recommended_action,
    with_head_end,
    with_derived_signals,
)
from faultdesk.operators.neighbours import find_nearest_neighbours
from faultdesk.operators.ordered import (
    WindowAggregate,
    aggregate_as_of,
    agg_preceding,
    with_running_aggregates_by_time,
    agg_cumulative,
)
from faultdesk.sources.scratch import materialize

# Feature columns used to measure similarity between faults.
SIGNAL_COLUMNS = (
    "clientes_afectados",
    "fuente_voltaje",
    "fuente_amperaje",
    "nodos_sector_en_bateria",
    "delta_correlacion_min",
)

_HAS_SOLUTION = "solucion_aplicada != ''"


def get_prior_solutions(
    silver_df: DataFrame, location_keys: Sequence[str] = SECTOR_KEY, k: int = 3
) -> DataFrame:
    """For each ticket, return the ``k`` latest solutions at its location from before it opened.

    Solutions are numbered per location by close time. Each ticket looks up how many had closed
    before it opened and joins to the last ``k`` by sequence number, which avoids joining it to the
    location's full history.
    """
    version_cols = [
        "hora_restablecimiento",
        "hora_caida",
        *location_keys,
        "solucion_aplicada",
    ]
    versions_df = _located(silver_df, location_keys).select("ticket", *version_cols)
    tickets_df = materialize(
        first_per_group(versions_df, ["ticket"], " DESC, ".join(version_cols) + " DESC")
    )

    # At most k solutions with the same close time can be among the latest k, so prune the rest.
    solutions_df = top_k_per_group(
        tickets_df.filter(_HAS_SOLUTION),
        [*location_keys, "hora_restablecimiento"],
        "ticket",
        k,
    )
    close_events_df = solutions_df.selectExpr(
        *location_keys,
        "hora_restablecimiento AS instant",
        f"{k + 1} - orden AS turn",
        "ticket AS ticket_previo",
        "solucion_aplicada AS solucion_previa",
    )
    open_events_df = tickets_df.selectExpr(
        *location_keys, "hora_caida AS instant", "0 AS turn"
    ).distinct()
    events_df = close_events_df.unionByName(open_events_df, allowMissingColumns=True)
    close_count = agg_cumulative("sum", "int(turn > 0)")
    numbered_df = materialize(
        with_running_aggregates_by_time(
            events_df, location_keys, ["instant", "turn"], serial=close_count
        )
    )

    prior_counts_df = numbered_df.filter("turn = 0 AND serial > 0").selectExpr(
        *location_keys, "instant AS hora_caida", "serial AS closed"
    )
    lookup_keys_df = (
        join_null_safe(
            tickets_df, prior_counts_df, [*location_keys, "hora_caida"], "inner"
        )
        .selectExpr("*", f"explode(sequence(1, int(least(closed, {k})))) AS orden")
        .selectExpr("ticket", "orden", *location_keys, "closed - orden + 1 AS serial")
    )
    return join_null_safe(
        lookup_keys_df,
        numbered_df.filter("turn > 0"),
        [*location_keys, "serial"],
        "inner",
    ).selectExpr(
        "ticket",
        "orden",
        *location_keys,
        "ticket_previo",
        "instant AS cierre_previo",
        "solucion_previa",
    )


def compute_fault_history(silver_df: DataFrame) -> DataFrame:
    """Compute each ticket's element and sector fault statistics as of its start time.

    Only tickets that closed earlier are counted, so unlike the gold sector statistics, these
    features do not leak the ticket's own outcome to a model.
    """
    output_cols_by_location = {
        ELEMENT_KEY: ("n_fallas_elemento", "pct_autorrestablecimiento_elemento"),
        SECTOR_KEY: (
            "n_fallas_sector_previas",
            "pct_autorrestablecimiento_sector_previo",
        ),
    }
    tickets_df = result_df = with_head_end(silver_df).select(
        "ticket", "hora_caida", *ELEMENT_KEY, *SECTOR_KEY
    )
    for location_keys, (count_col, rate_col) in output_cols_by_location.items():
        stat_exprs = columns(
            **{count_col: "faults", rate_col: self_restore_rate("restored", "faults")}
        )
        join_keys = [*location_keys, "hora_caida"]
        stats_df = _compute_prior_fault_stats(
            silver_df, silver_df, location_keys
        ).select(*join_keys, *stat_exprs)
        result_df = join_salted(result_df, stats_df, join_keys, probe=tickets_df).drop(
            *location_keys
        )
    return result_df


def open_ticket_triage(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Return each open ticket's action, alert decision, sector history and last sector solution."""
    open_df = with_recommended_action(
        with_derived_signals(bronze_df.filter(IS_VALID_OPEN_TICKET))
    )
    # Negate the close time so that min() picks the latest solution, breaking ties lexicographically.
    solution_struct = (
        "struct(TIMESTAMP_NTZ '1970-01-01' - hora_restablecimiento, solucion_aplicada)"
    )
    last_solution = agg_preceding(
        "min", f"IF({_HAS_SOLUTION}, {solution_struct}, NULL)"
    )
    stats_df = _compute_prior_fault_stats(
        open_df, silver_df, SECTOR_KEY, last_fix=last_solution
    )
    return join_salted(open_df, stats_df, [*SECTOR_KEY, "hora_caida"]).selectExpr(
        "ticket",
        "cable_padre",
        "hora_caida",
        "accion_recomendada",
        f"{CURRENT_RULE.fires()} AS requiere_notificacion",
        f"IF({CURRENT_RULE.fires()}, {priority()}, NULL) AS prioridad",
        "coalesce(faults, 0) AS n_fallas_previas",
        "coalesce(restored, 0) AS n_autorrestablecidas",
        "last_fix.solucion_aplicada AS ultima_solucion",
    )


def rank_solutions_by_pattern(tickets_df: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most used solutions per pattern of technology, symptom and power signals.

    Expects valid tickets that still have the ``descripcion`` column.
    """
    pattern_cols = ["tecnologia", "sintoma", "flag_en_bateria", SEVERE_DAMAGE_COLUMN]
    usage_df = (
        tickets_df.withColumn("sintoma", F.expr("lower(trim(descripcion))"))
        .withColumn(SEVERE_DAMAGE_COLUMN, F.expr(is_true(SEVERE_DAMAGE_COLUMN)))
        .filter(f"sintoma != '' AND {_HAS_SOLUTION}")
        .groupBy(*pattern_cols, "solucion_aplicada")
        .agg(
            *columns(
                n_tickets="count(DISTINCT ticket)",
                ultimo_uso="max(hora_restablecimiento)",
            )
        )
    )
    ranked_df = top_k_per_group(
        usage_df, pattern_cols, "n_tickets DESC, solucion_aplicada", k
    )
    return ranked_df.select(
        *pattern_cols, "orden", "solucion_aplicada", "n_tickets", "ultimo_uso"
    )


def find_similar_tickets(
    bronze_df: DataFrame, signal_cols: Sequence[str] = SIGNAL_COLUMNS, k: int = 5
) -> DataFrame:
    """Find each open ticket's ``k`` nearest neighbours among the valid closed tickets.

    Each signal column is scaled by its standard deviation over the closed tickets.
    """
    is_open = "hora_restablecimiento IS NULL"
    tickets_df = materialize(
        bronze_df.filter(
            all_of(f"{finite_or_null(signal)} IS NOT NULL" for signal in signal_cols)
        )
        .filter(f"{IS_VALID} OR (ticket IS NOT NULL AND {is_open})")
        .groupBy(*columns(id="ticket", is_open=is_open))
        .agg(*columns(**{signal: f"double(max({signal}))" for signal in signal_cols}))
    )
    stddev_df = tickets_df.filter("NOT is_open").selectExpr(
        *map(deviation, signal_cols)
    )
    stddevs = dict(zip(signal_cols, stddev_df.first()))
    scaled_df = tickets_df.withColumns(
        {s: F.col(s) / (stddev or 1.0) for s, stddev in stddevs.items()}
    )
    neighbours_df = find_nearest_neighbours(
        scaled_df.filter("is_open"), scaled_df.filter("NOT is_open"), signal_cols, k
    )
    return neighbours_df.toDF("ticket", "orden", "ticket_similar", "distancia")


def _located(tickets_df: DataFrame, location_keys: Sequence[str]) -> DataFrame:
    return with_head_end(tickets_df).filter(
        all_of(f"{key} != ''" for key in location_keys)
    )


def _compute_prior_fault_stats(
    tickets_df: DataFrame,
    closed_df: DataFrame,
    location_keys: Sequence[str],
    **extra_aggs: WindowAggregate,
) -> DataFrame:
    """Count previously closed and self-restored faults per location and ticket start time."""
    stats_df = aggregate_as_of(
        _located(tickets_df, location_keys).selectExpr(
            *location_keys, "hora_caida AS instant"
        ),
        _located(closed_df, location_keys).selectExpr(
            "*", "hora_restablecimiento AS instant"
        ),
        location_keys,
        "instant",
        faults=agg_preceding("sum", "1"),
        restored=agg_preceding("sum", "int(restablecio_autonomo)"),
        **extra_aggs,
    )
    return stats_df.fillna(0, ["faults", "restored"]).withColumnRenamed(
        "instant", "hora_caida"
    )
