"""Pearson correlations between columns, with pairwise deletion of missing values.

Spark's ``corr`` would need one aggregate per pair, and MLlib's does not support pairwise deletion.
Instead, each task reduces its partition to a few small NumPy matrices, which Spark then merges.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from faultdesk.functions.expressions import array_of, columns, quoted
from faultdesk.functions.numbers import finite_or_null
from faultdesk.schema import FLAG_COLUMNS, NUMERIC_COLUMNS

_PER_VARIABLE_STATS = ("mean", "squares", "low", "high")
_MOMENTS_SCHEMA = "a bigint, b bigint, n double, products double, " + ", ".join(
    f"{stat}_{side} double" for stat in _PER_VARIABLE_STATS for side in "ab"
)


def correlation_matrix(
    rows: DataFrame, variables: Sequence[str] = NUMERIC_COLUMNS + FLAG_COLUMNS
) -> DataFrame:
    """Compute the sample size ``n`` and correlation ``r`` for every ordered pair of variables.

    ``r`` is null if either variable is constant.
    """
    moments_df = rows.selectExpr(
        *(f"{finite_or_null(v)} AS {v}" for v in variables)
    ).mapInArrow(_compute_pair_moments, _MOMENTS_SCHEMA)
    # Add a placeholder row per pair so that every pair is returned even when the input is empty.
    num_vars = len(variables)
    placeholders_df = rows.sparkSession.range(num_vars**2).selectExpr(
        f"id DIV {num_vars} AS a", f"id % {num_vars} AS b"
    )
    pair_window = "OVER (PARTITION BY a, b)"
    mean_offsets = {
        f"off_{side}": f"mean_{side} - try_divide(sum(n * mean_{side}) {pair_window}, sum(n) {pair_window})"
        for side in "ab"
    }
    norm_a, norm_b = (f"sqrt(sum(squares_{s} + n * off_{s} * off_{s}))" for s in "ab")
    corr_expr = f"try_divide(sum(products + n * (off_a * off_b)), {norm_a} * {norm_b})"
    both_vary = "min(low_a) < max(high_a) AND min(low_b) < max(high_b)"
    variable_names = array_of(map(quoted, variables))
    return (
        moments_df.unionByName(placeholders_df, allowMissingColumns=True)
        .select("*", *columns(**mean_offsets))
        .groupBy("a", "b")
        .agg(
            *columns(
                total="bigint(nvl(sum(n), 0))", r=f"IF({both_vary}, {corr_expr}, NULL)"
            )
        )
        .selectExpr(
            f"{variable_names}[a] AS variable_a",
            f"{variable_names}[b] AS variable_b",
            "total AS n",
            "IF(a = b OR abs(r) > 1, signum(r), r) AS r",
        )
    )


def filter_strong_correlations(
    matrix_df: DataFrame, threshold: float = 0.15
) -> DataFrame:
    """Keep the pairs whose absolute correlation is at least ``threshold``."""
    return matrix_df.filter(f"abs(r) >= {threshold}").drop("n")


def _compute_pair_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to one row of moments per variable pair.

    Matrix cell [a, b] holds a statistic of variable a over the rows where b is also non-null.
    """
    centre = None
    sums = 0.0
    mins = np.inf
    maxs = -np.inf
    for batch in batches:
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        not_null = ~np.isnan(values)
        if centre is None:
            # Centre on the first batch's mean, because uncentred sums of squares lose precision.
            centre = (np.nansum(values, axis=1) / not_null.sum(axis=1).clip(1))[:, None]
        weights = not_null.astype(float)
        x = np.where(not_null, values - centre, 0.0)
        sums += np.stack(
            [weights @ weights.T, x @ weights.T, x**2 @ weights.T, x @ x.T]
        )
        subsets = [values if mask.all() else values[:, mask] for mask in not_null]
        mins = np.fmin(
            mins, np.stack([np.fmin.reduce(s, 1, initial=np.inf) for s in subsets], 1)
        )
        maxs = np.fmax(
            maxs, np.stack([np.fmax.reduce(s, 1, initial=-np.inf) for s in subsets], 1)
        )
    if centre is None:
        return

    n, sum_x, sum_xx, sum_xy = sums
    mean_offset = sum_x / n.clip(1)
    a, b = np.indices(n.shape)
    moments = {"a": a, "b": b, "n": n, "products": sum_xy - sum_x * sum_x.T / n.clip(1)}
    for name, matrix in zip(
        _PER_VARIABLE_STATS,
        (centre + mean_offset, sum_xx - sum_x * mean_offset, mins, maxs),
    ):
        moments |= {f"{name}_a": matrix, f"{name}_b": matrix.T}
    yield pa.RecordBatch.from_pydict(
        {name: matrix.ravel() for name, matrix in moments.items()}
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
