"""Shared input DataFrames and temporary lakehouses for the queries."""

from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from faultdesk.operators.layers import to_gold, to_silver, with_recommended_action
from faultdesk.sources.feeds import TICKETS
from faultdesk.sources.lakehouse import Lakehouse, TableNames
from faultdesk.sources.scratch import create_scratch_folder


def compute_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silver from the source tickets without materialising it."""
    return to_silver(TICKETS.read(spark, data_dir))


def compute_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold from the source tickets without materialising it."""
    return to_gold(compute_silver(spark, data_dir))


def compute_ticket_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold rows without the two sector statistics, avoiding the join that adds them."""
    return with_recommended_action(compute_silver(spark, data_dir))


def create_temp_lakehouse(spark: SparkSession, mergeable: bool = False) -> Lakehouse:
    """Create an empty lakehouse with its own scratch folder and unique namespaces."""
    table_names = TableNames().prefixed(f"faultdesk_{uuid4().hex[:12]}_")
    return Lakehouse(
        spark, create_scratch_folder(spark, "lakehouse"), table_names, mergeable
    )


def create_lakehouse_with_gold(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a temporary lakehouse with the gold table populated."""
    lake = create_temp_lakehouse(spark)
    lake.gold.replace(compute_gold(spark, data_dir))
    return lake


@cache
def modelling_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Return a lakehouse cached per session and ``data_dir``, so scoring can load saved models."""
    return create_temp_lakehouse(spark)
