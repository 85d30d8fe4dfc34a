"""Helpers for starting streaming queries that write to tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from faultdesk.sources.tables import Table


def start(
    writer: DataStreamWriter, target: Table, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query into ``target``, resuming from its checkpoint.

    With a ``trigger_interval`` such as ``"1 minute"`` the query keeps running. Without one it
    processes the available data and stops, which suits scheduled jobs. The checkpoint is stored
    inside the table's folder, so the two are retained, copied and reset together.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).start(checkpointLocation=f"{target.path}/_stream")


def start_foreach_batch(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    target: Table,
    trigger_interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` with each micro-batch and its ID.

    The batch is cached, so it is computed once however often it is read. The last batch may be
    replayed after a restart, so ``process_batch`` must be idempotent.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            process_batch(batch_df, batch_id)

    return start(
        rows.writeStream.outputMode(mode).foreachBatch(process_cached_batch),
        target,
        trigger_interval,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows until the block exits. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
