"""Medallion layers: typed tickets (bronze), valid tickets (silver) and recommendations (gold)."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.decision import select_branch, is_on_battery, self_restore_rate
from faultdesk.functions.expressions import columns, quoted
from faultdesk.functions.network import HEAD_END, SECTOR_KEY
from faultdesk.functions.parsing import parsed
from faultdesk.functions.quality import IS_VALID
from faultdesk.functions.times import resolution_minutes
from faultdesk.operators.keyed import join_salted
from faultdesk.schema import BRONZE, GOLD, SILVER
from faultdesk.sources.scratch import materialize


def to_bronze(raw_df: DataFrame, keep_empty_strings: bool = False) -> DataFrame:
    """Select the 42 ticket columns by case-insensitive name and cast them to the bronze schema.

    No rows are dropped: strings that cannot be parsed as the target type become null.
    """
    source_cols = {name.lower(): (f"`{name}`", dtype) for name, dtype in raw_df.dtypes}
    missing_cols = [name for name in BRONZE if name not in source_cols]
    if missing_cols:
        raise ValueError(
            f"The source lacks the ticket columns {', '.join(missing_cols)}"
        )

    def build_cast_expr(name: str) -> str:
        (column, source_type), target_type = source_cols[name], BRONZE[name]
        if source_type != "string" or (target_type == "string" and keep_empty_strings):
            return f"CAST({column} AS {target_type})"
        return parsed(column, target_type)

    return raw_df.selectExpr(*(f"{build_cast_expr(name)} AS {name}" for name in BRONZE))


def with_derived_signals(tickets_df: DataFrame) -> DataFrame:
    """Normalise impact and urgency, and recompute the derived fields operators enter manually."""
    signal_exprs = {
        "impacto": "initcap(impacto)",
        "urgencia": "initcap(urgencia)",
        "elementos_afectados": "try_add(cantidad_nodos, cantidad_arpones)",
        "flag_en_bateria": is_on_battery(),
        "tiempo_resolucion_min": resolution_minutes(
            "hora_caida", "hora_restablecimiento"
        ),
    }
    return tickets_df.withColumns(
        {name: F.expr(expr) for name, expr in signal_exprs.items()}
    )


def valid_tickets(bronze: DataFrame) -> DataFrame:
    """Return valid tickets with derived signals, retaining the bronze-only columns."""
    return with_derived_signals(bronze.filter(IS_VALID))


def to_silver(bronze: DataFrame) -> DataFrame:
    """Return the tickets that pass all quality checks, without deduplicating. Supports streaming."""
    return valid_tickets(bronze).selectExpr(*SILVER)


def with_recommended_action(tickets_df: DataFrame) -> DataFrame:
    """Add the recommended action, which depends only on the ticket's own signals."""
    return tickets_df.withColumn("accion_recomendada", F.expr(select_branch()))


def with_head_end(tickets_df: DataFrame) -> DataFrame:
    """Add ``cabecera``, the head-end for the ticket's technology."""
    return tickets_df.withColumn("cabecera", F.expr(HEAD_END))


def compute_sector_statistics(silver: DataFrame) -> DataFrame:
    """Compute fault count, self-restore metrics and latest outage per sector. Supports streaming."""
    return silver.groupBy(*SECTOR_KEY).agg(
        *columns(
            n_fallas_sector="int(count(*))",
            n_autorrestablecidas="count_if(restablecio_autonomo)",
            pct_autorrestablecimiento_sector=self_restore_rate(),
            ultima_caida="max(hora_caida)",
        )
    )


def to_gold(silver: DataFrame) -> DataFrame:
    """Enrich every silver row with its sector statistics and recommended action.

    The statistics are materialized first so that Spark knows their size when planning the join. If
    they are small enough to broadcast, the tickets are never shuffled.
    """
    stats_df = compute_sector_statistics(silver)
    materialized_stats_df = materialize(
        stats_df.select(*(name for name in stats_df.columns if name in GOLD))
    )
    joined_df = join_salted(
        with_recommended_action(silver),
        materialized_stats_df,
        SECTOR_KEY,
        spread_by=["ticket"],
    )
    return joined_df.selectExpr(*GOLD)


def count_layer_rows(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count (``filas``) of each named layer (``capa``)."""
    count_dfs = (
        df.agg(*columns(capa=quoted(name), filas="count(*)"))
        for name, df in layers.items()
    )
    return reduce(DataFrame.unionByName, count_dfs)
