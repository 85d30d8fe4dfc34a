"""Queries for exploratory analysis of the tickets."""

from pyspark.sql import DataFrame, SparkSession

from faultdesk.operators import correlation, profiling
from faultdesk.plans.refresh import build_gold
from faultdesk.plans.reporting import write_descriptive_report
from faultdesk.queries.workspace import (
    compute_ticket_decisions,
    compute_gold,
    compute_silver,
    create_temp_lakehouse,
)
from faultdesk.sources.feeds import TICKETS


def descriptive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all report tables and return size, data quality and class balance metrics."""
    lake = create_temp_lakehouse(spark)
    lake.silver.replace(compute_silver(spark, data_dir))
    build_gold(lake)
    return write_descriptive_report(lake)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column before cleaning (bronze) and after (gold)."""
    bronze_nulls = profiling.null_counts(TICKETS.read(spark, data_dir))
    gold_nulls = profiling.null_counts(compute_gold(spark, data_dir))
    return bronze_nulls.selectExpr("'bronze' AS capa", "*").union(
        gold_nulls.selectExpr("'gold' AS capa", "*")
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including quartiles, for the numeric gold columns."""
    return profiling.numeric_summary(compute_gold(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the categorical gold columns."""
    return profiling.value_counts(compute_ticket_decisions(spark, data_dir))


def flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of gold rows in which each boolean flag is true."""
    return profiling.flag_rates(compute_ticket_decisions(spark, data_dir))


def action_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate recommended actions by technology and by region."""
    return profiling.action_crosstab(compute_ticket_decisions(spark, data_dir))


def action_crosstab_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate actions as percentages by technology, region and the decision rule's flags."""
    return profiling.compute_action_crosstab_percent(
        compute_ticket_decisions(spark, data_dir)
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of the main numeric gold columns."""
    return profiling.histograms(compute_gold(spark, data_dir))


def box_stats_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for affected customers and outage minutes by action."""
    return profiling.box_stats(compute_ticket_decisions(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the numeric and boolean gold columns."""
    return correlation.correlation_matrix(compute_gold(spark, data_dir))


def strong_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlations that meet the reporting threshold."""
    return correlation.filter_strong_correlations(correlation_matrix(spark, data_dir))
