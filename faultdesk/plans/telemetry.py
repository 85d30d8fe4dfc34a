"""Validate and store backup power supply telemetry."""

from pyspark.sql import DataFrame

from faultdesk.operators.telemetry import (
    CLEAN,
    classify_readings,
    summarize_telemetry_quality,
)
from faultdesk.sources.feeds import READINGS
from faultdesk.sources.lakehouse import Lakehouse
from faultdesk.sources.scratch import materialize


def validate_readings(lake: Lakehouse, readings_df: DataFrame) -> DataFrame:
    """Overwrite the clean and quarantined readings tables and return a data quality summary."""
    classified_df = materialize(classify_readings(readings_df))
    clean_table = lake.table(
        "silver", "lecturas", "Clean readings of the supplies", READINGS.name
    )
    clean_table.replace(classified_df.filter(f"clase = '{CLEAN}'").drop("clase"))
    quarantine_table = lake.table(
        "silver", "lecturas_rechazadas", "Unusable readings", READINGS.name
    )
    quarantine_table.replace(classified_df.filter(f"clase != '{CLEAN}'"))
    return summarize_telemetry_quality(classified_df)
