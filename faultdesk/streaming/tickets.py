"""Streaming jobs over tickets and their changes: alerts, sector statistics and the open backlog."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from faultdesk.functions.network import SECTOR_KEY
from faultdesk.operators.alerts import compose_alerts
from faultdesk.operators.changes import (
    get_latest_states,
    get_open_backlog,
    filter_open_states,
)
from faultdesk.operators.layers import compute_sector_statistics, to_silver
from faultdesk.plans.alerting import get_audit_log, record_simulated_sends
from faultdesk.schema import GOLD
from faultdesk.sources.feeds import stream_parquet
from faultdesk.sources.lakehouse import Lakehouse
from faultdesk.sources.tables import PartitionedTable
from faultdesk.streaming.runner import start_foreach_batch


def get_sector_statistics_table(lake: Lakehouse) -> PartitionedTable:
    """Return the target table of ``stream_sector_statistics``."""
    return lake.partitioned_table(
        "gold",
        "sectores",
        description="Each sector's current fault count and self-restore rate",
        source="tickets_noc",
        partitioning=lake.layout.by_key("cable_padre"),
    )


def get_backlog_table(lake: Lakehouse) -> PartitionedTable:
    """Return the target table of ``stream_open_backlog``."""
    return lake.partitioned_table(
        "gold",
        "tickets_abiertos",
        description="The tickets that are open now",
        source="ticket_changes",
        partitioning=lake.layout.by_key("ticket"),
    )


def stream_alerts(
    lake: Lakehouse,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Record one simulated send per flagged ticket as new files appear in the gold table.

    Sends are deduplicated against the audit table, so neither a replayed batch nor a full refresh
    of gold sends a ticket twice.
    """
    audit_table = get_audit_log(lake)
    gold_df = stream_parquet(lake.spark, lake.gold.path, GOLD, files_per_batch)
    alerts_df = compose_alerts(gold_df).select("ticket", "grupo_whatsapp", "prioridad")

    def record_sends(batch_df: DataFrame, _: int) -> None:
        record_simulated_sends(audit_table, batch_df)

    return start_foreach_batch(alerts_df, record_sends, audit_table, trigger_interval)


def stream_sector_statistics(
    lake: Lakehouse, tickets_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert one row of current statistics per sector from a stream of bronze rows.

    The streaming state is a few counters per sector. The query emits running totals rather than
    increments, so replaying a batch is idempotent.
    """
    table = get_sector_statistics_table(lake)
    statistics_df = compute_sector_statistics(to_silver(tickets_df))
    table.create(dict(statistics_df.dtypes))

    def upsert_statistics(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df.select(*SECTOR_KEY), batch_df)

    return start_foreach_batch(
        statistics_df, upsert_statistics, table, trigger_interval, mode="update"
    )


def stream_open_backlog(
    lake: Lakehouse,
    snapshot_df: DataFrame,
    changes_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the table of open tickets from a change stream, seeded from a bronze snapshot.

    The streaming state holds the latest change for each changed ticket. Closed and deleted tickets
    stay in state as tombstones; otherwise an older, late-arriving change would reopen them.
    """
    table = get_backlog_table(lake)
    if not table.exists():
        table.replace(get_open_backlog(snapshot_df))

    def upsert_backlog(states_df: DataFrame, _: int) -> None:
        table.upsert(states_df.select("ticket"), filter_open_states(states_df))

    return start_foreach_batch(
        get_latest_states(changes_df),
        upsert_backlog,
        table,
        trigger_interval,
        mode="update",
    )
