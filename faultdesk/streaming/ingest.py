"""Streaming ingestion from landing files to bronze, and from bronze to silver.

Both streams use Spark's file sink, whose metadata log provides exactly-once writes. That log also
defines the table's contents, so a table is written by either its stream or batch jobs, never both.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from faultdesk.operators.layers import to_bronze, to_silver
from faultdesk.schema import BRONZE
from faultdesk.sources.feeds import stream_parquet
from faultdesk.sources.lakehouse import Lakehouse
from faultdesk.sources.tables import Table
from faultdesk.streaming.runner import start

_SINK_METADATA_DIR = "_spark_metadata"


def stream_to_bronze(
    lake: Lakehouse, raw_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Cast a stream of raw string rows to the bronze schema and append every row to bronze."""
    return _start_append_stream(to_bronze(raw_df), lake.bronze, trigger_interval)


def stream_to_silver(
    lake: Lakehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Stream the rows written by ``stream_to_bronze`` and append the valid ones to silver."""
    bronze_df = stream_parquet(lake.spark, lake.bronze.path, BRONZE)
    return _start_append_stream(to_silver(bronze_df), lake.silver, trigger_interval)


def _start_append_stream(
    df: DataFrame, table: Table, trigger_interval: str | None
) -> StreamingQuery:
    if table.partition_column:
        raise ValueError(
            f"{table.name} is laid out for merges and cannot be fed by a stream"
        )
    table.create(dict(df.dtypes))
    if not table.folder.contains(_SINK_METADATA_DIR) and table.snapshot().inputFiles():
        raise ValueError(
            f"{table.name} was loaded by a batch job; a stream would hide its rows"
        )
    return start(
        df.writeStream.format("parquet").option("path", table.path),
        table,
        trigger_interval,
    )
