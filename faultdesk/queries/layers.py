"""Queries that load, validate and update the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from faultdesk.operators import alarms, quality
from faultdesk.operators.layers import to_bronze
from faultdesk.plans import incremental, refresh
from faultdesk.queries.workspace import compute_silver, create_temp_lakehouse
from faultdesk.sources.feeds import ALARMS, CHANGES, CITIES, EXPORT, TICKETS
from faultdesk.sources.lakehouse import Lakehouse
from faultdesk.sources.landing import read_landing_csv, write_landing_csv


def medallion_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ticket export through landing, bronze, silver and gold; return layer row counts."""
    lake = create_temp_lakehouse(spark)
    return refresh.full_refresh(
        lake, f"{lake.root}/landing", EXPORT.read(spark, data_dir)
    )


def bronze_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the ticket export as CSV and ingest it into bronze, typed but unfiltered."""
    lake = create_temp_lakehouse(spark)
    landing_path = f"{lake.root}/landing"
    write_landing_csv(EXPORT.read(spark, data_dir), landing_path)
    refresh.ingest_landing(lake, landing_path)
    return lake.bronze.read()


def landing_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the typed tickets through CSV; lossless except that empty strings become null."""
    landing_path = f"{create_temp_lakehouse(spark).root}/landing"
    write_landing_csv(TICKETS.read(spark, data_dir), landing_path)
    return to_bronze(read_landing_csv(spark, landing_path))


def landing_cast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export values that fail to cast to the bronze schema, with their file and row."""
    errors = quality.find_cast_errors(
        EXPORT.read(spark, data_dir), ["fila_id", "archivo", "ticket"]
    )
    return errors.select("fila_id", "columna", "archivo", "ticket", "tipo", "valor")


def silver_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid tickets to silver with normalised severities and derived signals."""
    lake = _create_lakehouse_from_tickets(spark, data_dir)
    refresh.build_silver(lake)
    return lake.silver.read()


def silver_preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Build the silver table and return a few rows as a preview."""
    return silver_tickets(spark, data_dir).limit(rows)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine tickets that fail silver validation; return the checked columns and reasons."""
    return refresh.quarantine_rejects(
        _create_lakehouse_from_tickets(spark, data_dir)
    ).select(
        "ticket",
        "tecnologia",
        "hora_caida",
        "hora_restablecimiento",
        "fuente_voltaje",
        "fuente_amperaje",
        "motivos",
    )


def gold_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid tickets to gold with their sector statistics and recommended action."""
    lake = create_temp_lakehouse(spark)
    lake.silver.replace(compute_silver(spark, data_dir))
    refresh.build_gold(lake)
    return lake.gold.read()


def layer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers and report their columns, sizes, sources and descriptions for auditing."""
    lake = create_temp_lakehouse(spark)
    lake.bronze.replace(TICKETS.read(spark, data_dir))
    refresh.build_silver(lake)
    refresh.build_gold(lake)
    return refresh.describe_layers(lake)


def bronze_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tickets to bronze, then merge the change feed into the table."""
    lake = create_temp_lakehouse(spark, mergeable=True)
    lake.bronze.replace(TICKETS.read(spark, data_dir))
    incremental.merge_into_bronze(lake, CHANGES.read(spark, data_dir))
    return lake.bronze.read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, then update both incrementally from the change feed."""
    lake = create_temp_lakehouse(spark, mergeable=True)
    lake.silver.replace(compute_silver(spark, data_dir))
    refresh.build_gold(lake)
    incremental.merge_into_silver_and_gold(lake, CHANGES.read(spark, data_dir))
    return lake.gold.read()


def ticket_decision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each ticket's state, action and priority."""
    changes = CHANGES.read(spark, data_dir)
    return incremental.update_decision_history(create_temp_lakehouse(spark), changes)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickets that fail each data quality check."""
    return quality.build_quality_report(TICKETS.read(spark, data_dir))


def duplicate_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ticket ids, whether exact duplicates or conflicting versions."""
    return quality.find_duplicate_keys(TICKETS.read(spark, data_dir), "ticket")


def alarms_to_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode monitoring alarms and map them to the bronze ticket schema."""
    return alarms.alarms_to_tickets(
        ALARMS.read(spark, data_dir), CITIES.read(spark, data_dir)
    )


def _create_lakehouse_from_tickets(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = create_temp_lakehouse(spark)
    lake.bronze.link(TICKETS.path(data_dir), TICKETS.schema, TICKETS.name)
    return lake
