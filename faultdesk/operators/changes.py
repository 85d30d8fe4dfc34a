"""Change data capture (CDC) operators for the operational database's change feed.

The change with the highest ``cambio_id`` determines a ticket's current state.
"""

from pyspark.sql import DataFrame

from faultdesk.functions.expressions import columns
from faultdesk.operators.keyed import join_null_safe, first_per_group
from faultdesk.schema import BRONZE

_NOT_DELETED = "operacion != 'D'"
_BACKLOG_COLUMNS = ("ticket", "hora_caida", "clientes_afectados", "cambio_id")


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest change for each ticket."""
    return first_per_group(
        changes_df.filter("ticket IS NOT NULL"), ["ticket"], "cambio_id DESC"
    )


def filter_newer_changes(latest_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Keep the changes that are newer than every change already applied to their ticket."""
    matched_df = join_null_safe(
        applied_df, latest_df.select("ticket"), ["ticket"], "left_semi"
    )
    max_applied_df = matched_df.groupBy("ticket").agg(
        *columns(_applied="max(cambio_id)")
    )
    joined_df = join_null_safe(latest_df, max_applied_df, ["ticket"])
    return joined_df.filter("_applied IS NULL OR cambio_id > _applied").drop("_applied")


def get_upsert_rows(latest_df: DataFrame) -> DataFrame:
    """Return the bronze rows to upsert for the latest changes, excluding deletes."""
    return latest_df.filter(_NOT_DELETED).selectExpr(*BRONZE)


def get_open_backlog(bronze_df: DataFrame) -> DataFrame:
    """Return one row per open ticket. A ticket is open if none of its rows has an end time."""
    agg_exprs = columns(
        hora_caida="min(hora_caida)",
        clientes_afectados="max(clientes_afectados)",
        cambio_id="bigint(NULL)",
        cierres="count(hora_restablecimiento)",
    )
    tickets_df = (
        bronze_df.filter("ticket IS NOT NULL").groupBy("ticket").agg(*agg_exprs)
    )
    return tickets_df.filter("cierres = 0").select(*_BACKLOG_COLUMNS)


def get_latest_states(changes_df: DataFrame) -> DataFrame:
    """Return each changed ticket's latest backlog columns and open flag. Streaming-safe."""
    is_open = f"{_NOT_DELETED} AND hora_restablecimiento IS NULL"
    agg_exprs = columns(
        hora_caida="max_by(hora_caida, cambio_id)",
        clientes_afectados="max_by(clientes_afectados, cambio_id)",
        abierto=f"max_by({is_open}, cambio_id)",
        cambio_id="max(cambio_id)",
    )
    return changes_df.filter("ticket IS NOT NULL").groupBy("ticket").agg(*agg_exprs)


def filter_open_states(states_df: DataFrame) -> DataFrame:
    """Return backlog rows for the open tickets in the output of ``get_latest_states``."""
    return states_df.filter("abierto").select(*_BACKLOG_COLUMNS)
