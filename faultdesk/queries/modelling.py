"""Queries for feature engineering, model training and scoring."""

from pyspark.sql import DataFrame, SparkSession

from faultdesk.ml import backtest, drift, features, split
from faultdesk.ml.features import Encoding, Inputs
from faultdesk.ml.forest import Classifier
from faultdesk.ml.scoring import answer_requests, ticket_scores
from faultdesk.operators.layers import with_derived_signals
from faultdesk.plans import incremental, refresh, training
from faultdesk.queries.workspace import (
    compute_ticket_decisions,
    compute_gold,
    modelling_lakehouse,
    compute_silver,
    create_temp_lakehouse,
)
from faultdesk.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from faultdesk.sources.feeds import CHANGES, REQUESTS, TICKETS

_LABEL_COLUMN = "accion_recomendada"


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gold rows to a 75/25 train/test split, stratified by recommended action."""
    return split.stratified_split(
        compute_ticket_decisions(spark, data_dir).select("ticket", _LABEL_COLUMN),
        _LABEL_COLUMN,
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gold row's class weight, which balances the three actions in training."""
    return features.add_class_weights(
        compute_ticket_decisions(spark, data_dir).select("ticket", _LABEL_COLUMN),
        _LABEL_COLUMN,
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale numeric gold columns to zero mean and unit variance, saving the scaler for reuse."""
    lake = create_temp_lakehouse(spark)
    gold = compute_gold(spark, data_dir)
    training.save_encoding(lake, "numbers", gold, Inputs(numbers=NUMERIC_COLUMNS))
    return features.standardize(gold, training.load_encoding(lake, "numbers"))


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode all tickets, including invalid ones, using the categories seen in gold."""
    encoding = Encoding.fit(
        compute_ticket_decisions(spark, data_dir),
        Inputs(categories=CATEGORICAL_COLUMNS),
    )
    return features.one_hot_encode(
        with_derived_signals(TICKETS.read(spark, data_dir)), encoding
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed action label and feature vector for each gold row."""
    gold = compute_gold(spark, data_dir)
    return features.build_feature_matrix(gold, Encoding.fit(gold))


def train_action_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save a new version of the action classifier; return its metrics."""
    lake = modelling_lakehouse(spark, data_dir)
    lake.gold.replace(compute_gold(spark, data_dir))
    return training.train_action_classifier(lake)


def score_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the action and class probabilities for each gold row with the saved classifier."""
    return ticket_scores(
        compute_gold(spark, data_dir), _load_latest_classifier(spark, data_dir)
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the JSON requests with the saved classifier, flagging invalid requests."""
    return answer_requests(
        REQUESTS.read(spark, data_dir), _load_latest_classifier(spark, data_dir)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved classifier's top twenty features by importance."""
    if classifier := _load_latest_classifier(spark, data_dir):
        return classifier.feature_importance()
    return spark.createDataFrame([], "puesto int, variable string, importancia double")


def model_version_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save two model versions, reload them and count the predictions that changed."""
    registry = training.get_action_model_registry(create_temp_lakehouse(spark))
    return training.verify_saved_versions(compute_gold(spark, data_dir), registry)


def model_evaluation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train before and after merging the change feed; return both versions' logged metrics."""
    lake = create_temp_lakehouse(spark, mergeable=True)
    lake.silver.replace(compute_silver(spark, data_dir))
    refresh.build_gold(lake)
    training.train_action_classifier(lake)
    incremental.merge_into_silver_and_gold(lake, CHANGES.read(spark, data_dir))
    training.train_action_classifier(lake)
    return training.get_evaluation_log(lake).read()


def open_ticket_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the outcome classifier, then write each open ticket's action and score."""
    lake = create_temp_lakehouse(spark)
    training.train_outcome_classifier(lake, compute_silver(spark, data_dir))
    return training.write_open_ticket_scores(lake, TICKETS.read(spark, data_dir))


def outcome_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted fault outcomes for the latest month, training on earlier data."""
    return backtest.predict_latest_month(compute_silver(spark, data_dir))


def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a model retrained monthly against the rule-based baseline."""
    return backtest.monthly_retrain_backtest(compute_silver(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's monthly drift, using the first month as the baseline."""
    return drift.compute_feature_drift(compute_silver(spark, data_dir))


def _load_latest_classifier(spark: SparkSession, data_dir: str) -> Classifier | None:
    registry = training.get_action_model_registry(modelling_lakehouse(spark, data_dir))
    if not registry.versions():
        train_action_classifier(spark, data_dir)
    return registry.load() if registry.versions() else None
