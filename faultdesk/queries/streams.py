"""Streaming queries, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from faultdesk.plans.alerting import get_audit_log, import_audit
from faultdesk.queries.workspace import (
    create_lakehouse_with_gold,
    create_temp_lakehouse,
)
from faultdesk.sources.feeds import (
    ALARMS,
    CHANGES,
    EXPORT,
    READINGS,
    SEND_AUDIT,
    TICKETS,
)
from faultdesk.sources.landing import stream_landing_csv, write_landing_csv
from faultdesk.streaming import ingest, monitoring, tickets


def stream_landing_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the export split by source file, stream it into bronze and silver, and return silver."""
    lake = create_temp_lakehouse(spark)
    landing_path = f"{lake.root}/landing"
    write_landing_csv(EXPORT.read(spark, data_dir), landing_path, split_by="archivo")
    ingest.stream_to_bronze(
        lake, stream_landing_csv(spark, landing_path)
    ).awaitTermination()
    ingest.stream_to_silver(lake).awaitTermination()
    return lake.silver.read()


def stream_alerts_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts from gold to the audit log, deduplicated by ticket; return the new rows."""
    lake = create_lakehouse_with_gold(spark, data_dir)
    import_audit(lake, SEND_AUDIT.read(spark, data_dir))
    tickets.stream_alerts(lake).awaitTermination()
    return get_audit_log(lake).after_batch(0)


def stream_sector_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream tickets into a table of fault counts and self-restore rates per sector."""
    lake = create_temp_lakehouse(spark)
    tickets.stream_sector_statistics(
        lake, TICKETS.stream(spark, data_dir)
    ).awaitTermination()
    return tickets.get_sector_statistics_table(lake).read()


def stream_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into a table of currently open tickets."""
    lake = create_temp_lakehouse(spark)
    snapshot = TICKETS.read(spark, data_dir)
    changes = CHANGES.stream(spark, data_dir)
    tickets.stream_open_backlog(lake, snapshot, changes).awaitTermination()
    return tickets.get_backlog_table(lake).read()


def stream_power_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream telemetry into a table of likely power cuts per sector and 15-minute window."""
    lake = create_temp_lakehouse(spark)
    monitoring.stream_power_cuts(
        lake, READINGS.stream(spark, data_dir)
    ).awaitTermination()
    return monitoring.get_power_cuts_table(lake).read()


def stream_ticket_alarm_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the ticket and alarm streams and write the pairs that report the same outage."""
    lake = create_temp_lakehouse(spark)
    streams = TICKETS.stream(spark, data_dir), ALARMS.stream(spark, data_dir)
    monitoring.stream_alarm_matches(lake, *streams).awaitTermination()
    return monitoring.get_alarm_matches_log(lake).read()
