"""Measure feature drift against the first month's distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.expressions import array_of, columns, quoted
from faultdesk.functions.numbers import finite_or_null, magnitude_bucket
from faultdesk.functions.times import month_of
from faultdesk.ml.features import SILVER_INPUTS, Inputs
from faultdesk.operators.keyed import join_null_safe
from faultdesk.operators.ordered import with_running_aggregates, agg_cumulative
from faultdesk.sources.scratch import materialize

_COMPARISON_KEY = ("variable", "mes")


def compute_feature_drift(
    silver_df: DataFrame, features: Inputs = SILVER_INPUTS
) -> DataFrame:
    """Return the exact distance (0 to 1) from the first month for each feature and later month.

    Numeric features use the Kolmogorov-Smirnov statistic; boolean and categorical features use the
    total variation distance. The tickets are scanned once, and everything else is derived from
    value frequencies.
    """
    frequencies_df = _join_baseline_month(
        materialize(_monthly_frequencies(silver_df, features))
    )
    sample_sizes_df = frequencies_df.groupBy(*_COMPARISON_KEY).agg(
        *columns(n_base="sum(base)", n_mes="sum(later)")
    )

    cumulative_df = with_running_aggregates(
        frequencies_df.filter("number IS NOT NULL"),
        _COMPARISON_KEY,
        ["number"],
        magnitude_bucket("number"),
        base_so_far=agg_cumulative("sum", "base"),
        later_so_far=agg_cumulative("sum", "later"),
    )
    distributions_df = cumulative_df.selectExpr(
        *_COMPARISON_KEY, "number", "base_so_far AS base", "later_so_far AS later"
    ).unionByName(frequencies_df.filter("number IS NULL").drop("label"))

    abs_diff = "abs(try_divide(base, n_base) - try_divide(later, n_mes))"
    distance = f"least(1D, IF(count(number) > 0, max({abs_diff}), sum({abs_diff}) / 2))"
    return (
        join_null_safe(distributions_df, sample_sizes_df, _COMPARISON_KEY)
        .groupBy(*sample_sizes_df.columns)
        .agg(*columns(distancia=f"IF(n_base > 0 AND n_mes > 0, {distance}, NULL)"))
    )


def _monthly_frequencies(silver_df: DataFrame, features: Inputs) -> DataFrame:
    """Count each ``number`` or ``label`` per feature and month; null or non-finite values count 0."""
    stack_rows = [
        *(
            f"{quoted(name)}, {finite_or_null(name)}, string(NULL)"
            for name in features.numbers
        ),
        *(
            f"{quoted(name)}, double(NULL), string({name})"
            for name in features.flags + features.categories
        ),
    ]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (variable, number, label)"
    return (
        silver_df.withColumn("mes", F.expr(month_of("hora_caida")))
        .selectExpr("mes", stack_expr)
        .groupBy(*_COMPARISON_KEY, "number", "label")
        .agg(*columns(n="count(number) + count(label)"))
    )


def _join_baseline_month(frequencies_df: DataFrame) -> DataFrame:
    """Pair each value's count in a later month (``later``) with its first-month count (``base``)."""
    months = sorted(
        row.mes for row in frequencies_df.select("mes").distinct().collect()
    )
    baseline_month, *later_months = months or [""]
    is_baseline = f"mes = {quoted(baseline_month)}"
    comparison_months = (
        f"IF({is_baseline}, {array_of(map(quoted, later_months))}, array(mes))"
    )
    return (
        frequencies_df.selectExpr(
            "*", f"{is_baseline} AS is_first", f"explode({comparison_months}) AS month"
        )
        .groupBy("variable", *columns(mes="month"), "number", "label")
        .agg(*columns(base="sum(IF(is_first, n, 0))", later="sum(IF(is_first, 0, n))"))
    )
