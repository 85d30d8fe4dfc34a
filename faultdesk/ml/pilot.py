"""Analysis of the pilot log, which pairs model recommendations with analyst decisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.decision import (
    ACTIONS,
    CAUSES,
    PROBABILITY_COLUMNS,
    MAX_PROBABILITY,
    select_branch,
    most_probable_branch,
)
from faultdesk.functions.expressions import all_of, array_of, columns, is_in
from faultdesk.functions.numbers import ratio_or_zero
from faultdesk.ml.evaluation import confusion_counts
from faultdesk.operators.keyed import join_salted, first_per_group

VERSION_KEY = ("version_modelo",)

_HAS_SCORES = all_of(f"{p} IS NOT NULL AND NOT isnan({p})" for p in PROBABILITY_COLUMNS)
_IS_REVIEWED = f"{_HAS_SCORES} AND {is_in('decision_analista', ACTIONS)}"


def pilot_confusion_counts(
    scores_df: DataFrame, group_cols: Sequence[str] = VERSION_KEY
) -> DataFrame:
    """Return confusion counts of analyst decisions against the model's most probable action."""
    return confusion_counts(
        scores_df.filter(_IS_REVIEWED),
        "decision_analista",
        most_probable_branch(),
        group_cols,
    )


def explain_recommendation(
    gold_df: DataFrame, scores_df: DataFrame, min_wait_score: float = 0.8
) -> DataFrame:
    """Return each scored ticket's latest prediction and score with the rule's action and cause.

    An incorrect wait costs more than an unnecessary dispatch, so a wait that scores below
    ``min_wait_score`` becomes a dispatch flagged for review.
    """
    valid_df = scores_df.filter(f"ticket IS NOT NULL AND {_HAS_SCORES}")
    latest_df = first_per_group(
        valid_df, ["ticket"], "ts DESC, puntaje_id DESC"
    ).select(
        "ticket", *columns(accion_modelo=most_probable_branch(), score=MAX_PROBABILITY)
    )
    return join_salted(gold_df, latest_df, ["ticket"], "inner").select(
        "ticket", *recommendation_columns(min_wait_score)
    )


def recommendation_columns(min_wait_score: float) -> list[Column]:
    """Return columns for the prediction, final action, review flag and rule-based decision."""
    is_uncertain_wait = (
        f"(accion_modelo = '{ACTIONS.wait}' AND score < {min_wait_score})"
    )
    suggested_action = "coalesce(accion_modelo, accion_recomendada)"
    return columns(
        accion_modelo="accion_modelo",
        score="score",
        accion_final=f"IF({is_uncertain_wait}, '{ACTIONS.dispatch}', {suggested_action})",
        revisar=f"coalesce({is_uncertain_wait}, true)",
        accion_recomendada="accion_recomendada",
        regla=select_branch(CAUSES),
    )


def wait_threshold_sweep(
    scores_df: DataFrame,
    percents: Sequence[int] = range(35, 100, 5),
    target_recall: float = 0.95,
) -> DataFrame:
    """Evaluate each confidence threshold for the wait action, per model version.

    ``elegido`` marks the lowest threshold that reaches the target dispatch recall. Rows are
    pre-aggregated by the highest threshold they meet, so only the counts are exploded.
    """
    thresholds_met = (
        f"IF({PROBABILITY_COLUMNS.wait} >= {pct} / 100, {pct}, -1)" for pct in percents
    )
    counts_df = pilot_confusion_counts(
        scores_df.withColumn(
            "cleared", F.expr(f"greatest(-1, {', '.join(thresholds_met)})")
        ),
        [*VERSION_KEY, "cleared"],
    )
    is_wait = f"predicted = '{ACTIONS.wait}' AND cleared >= umbral_pct"
    needs_dispatch = f"actual = '{ACTIONS.dispatch}'"
    is_correct_dispatch = (
        f"{needs_dispatch} AND predicted != '{ACTIONS.urgent}' AND NOT ({is_wait})"
    )
    metrics = columns(
        n_esperas=f"sum(IF({is_wait}, n, 0))",
        n_falsas_esperas=f"sum(IF({is_wait} AND actual != predicted, n, 0))",
        recall_despachar=ratio_or_zero(
            f"sum(IF({is_correct_dispatch}, n, 0))", f"sum(IF({needs_dispatch}, n, 0))"
        ),
    )
    eligible_threshold = f"IF(recall_despachar >= {target_recall}, umbral_pct, NULL)"
    min_threshold = (
        f"min({eligible_threshold}) OVER (PARTITION BY {', '.join(VERSION_KEY)})"
    )
    return (
        counts_df.selectExpr(
            "*", f"explode({array_of(map(str, percents))}) AS umbral_pct"
        )
        .groupBy(*VERSION_KEY, "umbral_pct")
        .agg(*metrics)
        .selectExpr("*", f"umbral_pct <=> {min_threshold} AS elegido")
    )
