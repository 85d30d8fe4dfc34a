"""Walk-forward backtesting: each month's model is trained only on tickets closed before that month."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.decision import OUTCOMES, select_branch
from faultdesk.functions.expressions import explode_rows, columns, is_in, quoted
from faultdesk.functions.times import month_of
from faultdesk.ml.forest import OUTCOME_MODEL_CONFIG, Classifier, ModelConfig
from faultdesk.session import run_concurrently
from faultdesk.sources.scratch import materialize

_PREDICTION_COLUMN = "forma_predicha"


class BacktestMonth(NamedTuple):
    """A month in which tickets were opened, and the number of tickets closed before it."""

    name: str
    training_rows: int


_EMPTY_MONTH = BacktestMonth("", 0)


def predict_latest_month(
    silver_df: DataFrame, config: ModelConfig = OUTCOME_MODEL_CONFIG
) -> DataFrame:
    """Return the latest month's tickets with their actual and predicted outcomes.

    Predictions are null if there is no earlier data to train on.
    """
    examples_df = _prepare_examples(silver_df, config)
    predictions_df = _predict_month(
        examples_df, max(_collect_months(examples_df), default=_EMPTY_MONTH), config
    )
    return predictions_df.select(
        "ticket", "hora_caida", config.label, _PREDICTION_COLUMN
    )


def monthly_retrain_backtest(
    silver_df: DataFrame, config: ModelConfig = OUTCOME_MODEL_CONFIG
) -> DataFrame:
    """Compare the recall of a model retrained at the start of each month with the rule baseline."""
    examples_df = _prepare_examples(silver_df, config)
    months = [
        month for month in _collect_months(examples_df) if month.training_rows
    ] or [_EMPTY_MONTH]
    prediction_dfs = run_concurrently(
        silver_df.sparkSession,
        lambda month: _predict_month(examples_df, month, config),
        months,
        width=3,
    )
    outcome_aggs = columns(
        rows="count(*)",
        model=f"avg(int({_PREDICTION_COLUMN} = {config.label}))",
        rule=f"avg(int(forma_esperada = {config.label}))",
    )
    month_aggs = columns(
        n_test="sum(rows)",
        recall_medio="avg(model)",
        recall_cuadrilla=f"max(IF({config.label} = '{OUTCOMES.dispatch}', model, 0D))",
        recall_medio_regla="avg(rule)",
    )
    return (
        reduce(DataFrame.unionByName, prediction_dfs)
        .groupBy("mes", "n_train", config.label)
        .agg(*outcome_aggs)
        .groupBy("mes", "n_train")
        .agg(*month_aggs)
    )


def _prepare_examples(silver_df: DataFrame, config: ModelConfig) -> DataFrame:
    labelled_df = silver_df.filter(is_in(config.label, config.classes))
    derived_cols = columns(
        mes=month_of("hora_caida"),
        mes_cierre=month_of("hora_restablecimiento"),
        forma_esperada=select_branch(OUTCOMES),
    )
    return materialize(
        labelled_df.select(
            "ticket", "hora_caida", config.label, *config.inputs.names, *derived_cols
        )
    )


def _collect_months(examples_df: DataFrame) -> list[BacktestMonth]:
    events = explode_rows(
        [{"month": "mes", "opens": "true"}, {"month": "mes_cierre", "opens": "false"}]
    )
    monthly_counts = (
        examples_df.select(events)
        .groupBy("month", "opens")
        .agg(*columns(n="count(*)"))
        .collect()
    )
    closed_counts = [row for row in monthly_counts if not row.opens]
    return sorted(
        BacktestMonth(
            row.month,
            sum(closed.n for closed in closed_counts if closed.month < row.month),
        )
        for row in monthly_counts
        if row.opens
    )


def _predict_month(
    examples_df: DataFrame, month: BacktestMonth, config: ModelConfig
) -> DataFrame:
    test_df = examples_df.filter(f"mes = {quoted(month.name)}").withColumn(
        "n_train", F.lit(month.training_rows).cast("bigint")
    )
    if not month.training_rows:
        return test_df.withColumn(_PREDICTION_COLUMN, F.lit(None).cast("string"))
    train_df = examples_df.filter(f"mes_cierre < {quoted(month.name)}")
    return Classifier.fit(train_df, config).score(test_df, _PREDICTION_COLUMN)
