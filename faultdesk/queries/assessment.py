"""Evaluate the pilot model against analyst decisions and the rule against actual outcomes."""

from pyspark.sql import DataFrame, SparkSession

from faultdesk.ml import evaluation, pilot
from faultdesk.operators import outcomes
from faultdesk.operators.layers import valid_tickets
from faultdesk.plans.training import record_pilot_metrics
from faultdesk.queries.workspace import (
    compute_ticket_decisions,
    compute_silver,
    create_temp_lakehouse,
)
from faultdesk.sources.feeds import PILOT_SCORES, TICKETS


def pilot_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pilot model version's confusion matrix against the analysts' decisions."""
    return evaluation.confusion_matrix(
        _load_pilot_counts(spark, data_dir), pilot.VERSION_KEY
    )


def pilot_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pilot model version's precision, recall and F1, per action and averaged."""
    return evaluation.classification_report(
        _load_pilot_counts(spark, data_dir), pilot.VERSION_KEY
    )


def pilot_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each pilot model version's three summary metrics to a table and read them back."""
    scores = PILOT_SCORES.read(spark, data_dir)
    return record_pilot_metrics(create_temp_lakehouse(spark), scores, run_name="piloto")


def explain_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored ticket's recommendation with its score and cause.

    Low-confidence wait recommendations are routed to review.
    """
    scores = PILOT_SCORES.read(spark, data_dir)
    return pilot.explain_recommendation(
        compute_ticket_decisions(spark, data_dir), scores
    )


def wait_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep the confidence threshold for waiting to show how many real faults would get no crew."""
    return pilot.wait_threshold_sweep(PILOT_SCORES.read(spark, data_dir))


def expected_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid ticket's rule-based expected outcome alongside its recorded outcome."""
    return outcomes.derive_expected_outcomes(compute_silver(spark, data_dir))


def dispatch_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the savings and risk of following the rule, by region and month."""
    return outcomes.compute_dispatch_savings(
        valid_tickets(TICKETS.read(spark, data_dir))
    )


def advice_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendation adoption rate and the repair time with and without adoption."""
    return outcomes.compute_recommendation_adoption(
        valid_tickets(TICKETS.read(spark, data_dir))
    )


def _load_pilot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pilot.pilot_confusion_counts(PILOT_SCORES.read(spark, data_dir))
