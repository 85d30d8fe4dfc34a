"""Parquet source tables delivered by the operations centre's systems."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from faultdesk import schema
from faultdesk.schema import Schema, to_ddl

MAX_FILE_AGE_CONF_KEY = "spark.faultdesk.stream.maxFileAge"


@dataclass(frozen=True)
class SourceTable:
    """A source table at ``<data_dir>/<name>.parquet``, either a single file or a folder."""

    name: str
    schema: Schema

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table with its declared schema."""
        return spark.read.schema(to_ddl(self.schema)).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a file stream."""
        # Spark treats a plain path as a folder; a glob pattern can also match a single file.
        glob_pattern = re.sub(r"t$", "[t]", self.path(data_dir))
        return stream_parquet(spark, glob_pattern, self.schema, files_per_batch)


TICKETS = SourceTable("tickets_noc", schema.BRONZE)
EXPORT = SourceTable("ticket_export", schema.EXPORT)
CHANGES = SourceTable("ticket_changes", schema.CHANGE)
SEND_AUDIT = SourceTable("send_audit", schema.AUDIT)
ALARMS = SourceTable("monitor_alarms", schema.ALARM)
READINGS = SourceTable("power_readings", schema.READING)
PILOT_SCORES = SourceTable("pilot_scores", schema.PILOT_SCORE)
REQUESTS = SourceTable("scoring_requests", schema.REQUEST)
CITIES = SourceTable("service_cities", schema.CITY)

SOURCE_TABLES = (
    TICKETS,
    EXPORT,
    CHANGES,
    SEND_AUDIT,
    ALARMS,
    READINGS,
    PILOT_SCORES,
    REQUESTS,
    CITIES,
)

# Recipient lookup table for the messaging service; only read for live alert delivery.
CHAT_GROUPS = SourceTable("chat_groups", schema.CHAT_GROUP)


def stream_parquet(
    spark: SparkSession,
    path: str,
    table_schema: Schema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``path``, reading each file once as it arrives."""
    reader = spark.readStream.schema(to_ddl(table_schema))
    return reader.options(**get_file_stream_options(spark, files_per_batch)).parquet(
        path
    )


def get_file_stream_options(
    spark: SparkSession, files_per_batch: int | None
) -> dict[str, str]:
    """Return the reader options for a file stream source.

    Spark stops tracking files more than ``maxFileAge`` older than the newest, and skips any that
    arrive that old. To avoid data loss, the age is effectively unlimited unless
    ``MAX_FILE_AGE_CONF_KEY`` is set.
    """
    max_file_age = spark.conf.get(MAX_FILE_AGE_CONF_KEY, "36500d")
    options = {"recursiveFileLookup": "true", "maxFileAge": max_file_age}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return options
