"""Classification metrics and reports.

``confusion_counts`` scans the scored rows once, and every report is derived from its small output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from faultdesk.functions.decision import ACTIONS, SHORT_NAMES
from faultdesk.functions.expressions import array_of, explode_rows, columns, quoted
from faultdesk.functions.numbers import ratio_or_zero

_METRICS = ("precision", "recall", "f1")


def confusion_counts(
    scored_df: DataFrame,
    label_col: str,
    prediction_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the row count ``n`` for each pair of ``actual`` and ``predicted`` classes, per group."""
    grouped = scored_df.groupBy(
        *group_cols, *columns(actual=label_col, predicted=prediction_col)
    )
    return grouped.agg(*columns(n="count(*)"))


def confusion_matrix(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Pivot counts to a row per true action and a column per predicted action, filled with zeros."""
    pivot_exprs = {
        f"pred_{name}": f"sum(IF(actual = accion_real AND predicted = '{action}', n, 0))"
        for name, action in zip(SHORT_NAMES, ACTIONS)
    }
    all_actions = f"explode({array_of(map(quoted, ACTIONS))}) AS accion_real"
    return (
        counts_df.selectExpr("*", all_actions)
        .groupBy(*group_cols, "accion_real")
        .agg(*columns(**pivot_exprs))
    )


def per_class_metrics(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall, F1, support and true positives for each actual or predicted class."""
    class_rows = explode_rows(
        [
            {"clase": "actual", "labelled": "n", "chosen": "0L"},
            {"clase": "predicted", "labelled": "0L", "chosen": "n"},
        ]
    )
    true_positives = "sum(IF(actual = predicted, labelled, 0))"
    metrics = columns(
        precision=ratio_or_zero(true_positives, "sum(chosen)"),
        recall=ratio_or_zero(true_positives, "sum(labelled)"),
        f1=ratio_or_zero(f"2 * {true_positives}", "sum(n)"),
        soporte="sum(labelled)",
        aciertos=true_positives,
    )
    return counts_df.select("*", class_rows).groupBy(*group_cols, "clase").agg(*metrics)


def classification_report(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return per-class metrics along with their macro and support-weighted averages."""
    return _append_averages(
        per_class_metrics(counts_df, group_cols), group_cols, totals=["soporte"]
    )


def holdout_report(class_sizes_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Combine the classification report and confusion matrix for the classes of a training run.

    ``class_sizes_df`` holds ``n_filas`` for every ``clase``, including those with no holdout rows.
    """
    matrix_df = confusion_matrix(counts_df).withColumnRenamed("accion_real", "clase")
    per_class_df = class_sizes_df.join(matrix_df, "clase", "left").join(
        per_class_metrics(counts_df), "clase", "left"
    )
    totals = ["n_filas", "soporte", *matrix_df.columns[1:]]
    return _append_averages(per_class_df.fillna(0), (), totals).select(
        "clase", *totals, *_METRICS
    )


def summary_metrics(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute dispatch recall, accuracy and macro F1.

    Dispatch recall is the primary metric: a missed dispatch leaves a real fault without a crew.
    """
    metrics = columns(
        n="nvl(sum(soporte), 0)",
        recall_despachar=f"nvl(max(IF(clase = '{ACTIONS.dispatch}', recall, NULL)), 0D)",
        accuracy=ratio_or_zero("sum(aciertos)", "sum(soporte)"),
        f1_macro="nvl(avg(f1), 0D)",
    )
    return per_class_metrics(counts_df, group_cols).groupBy(*group_cols).agg(*metrics)


def _append_averages(
    per_class_df: DataFrame, group_cols: Sequence[str], totals: Sequence[str]
) -> DataFrame:
    report_rows = explode_rows(
        [
            {"line": "clase", "weight": "1L"},
            {"line": "'macro avg'", "weight": "1L"},
            {"line": "'weighted avg'", "weight": "soporte"},
        ]
    )
    weighted_means = {
        name: ratio_or_zero(f"sum(weight * `{name}`)", "sum(weight)")
        for name in _METRICS
    }
    return (
        per_class_df.select("*", report_rows)
        .groupBy(*group_cols, *columns(clase="line"))
        .agg(*columns(**weighted_means, **{name: f"sum({name})" for name in totals}))
    )
