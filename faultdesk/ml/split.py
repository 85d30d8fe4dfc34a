"""Stratified train/test splitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultdesk.operators.keyed import join_salted
from faultdesk.operators.ordered import with_global_row_number
from faultdesk.sources.scratch import materialize

TRAIN, TEST = "train", "test"

_BUCKET_BITS = 12


def stratified_split(
    df: DataFrame,
    label_col: str,
    test_fraction: float = 0.25,
    seed: int = 42,
    key_col: str = "ticket",
) -> DataFrame:
    """Add ``particion``, assigning ``test_fraction`` of each class (rounded) to the test set.

    Rows are assigned by a seeded hash of their key, so the result is independent of the input's
    partitioning and order. Rows with the same key stay together unless they span their class's
    split boundary.

    Ranking each class would require a full sort. Instead, rows are counted per hash bucket and
    only the bucket containing the split boundary is ranked.
    """
    hashed_df = df.withColumn(
        "_draw", F.expr(f"xxhash64({seed}, {key_col})")
    ).withColumn("_bucket", F.shiftright("_draw", 64 - _BUCKET_BITS))
    joined_df = join_salted(
        hashed_df,
        materialize(_find_split_boundaries(hashed_df, label_col, test_fraction)),
        [label_col],
    )

    row_hash = F.expr(f"xxhash64(to_json(struct({', '.join(df.columns)})))")
    boundary_df = with_global_row_number(
        joined_df.filter("_bucket = _cut"),
        [label_col, "_draw", key_col, row_hash],
        "_place",
    )
    non_boundary_df = joined_df.filter("_bucket != _cut")

    def assign_split(subset_df: DataFrame, is_test: str) -> DataFrame:
        return subset_df.selectExpr(
            *df.columns, f"IF({is_test}, '{TEST}', '{TRAIN}') AS particion"
        )

    return assign_split(non_boundary_df, "_bucket < _cut").union(
        assign_split(boundary_df, "_place <= _last_test")
    )


def _find_split_boundaries(
    hashed_df: DataFrame, label_col: str, test_fraction: float
) -> DataFrame:
    """Return each class's boundary bucket and the row number of its last test row.

    Row numbers are global across the boundary buckets of all classes, ordered by label.
    """
    return (
        hashed_df.groupBy(label_col, "_bucket")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER (PARTITION BY {label_col} ORDER BY _bucket) AS reached",
            f"bigint(round({test_fraction} * sum(count) OVER (PARTITION BY {label_col}))) AS quota",
        )
        .filter("greatest(quota, 1) BETWEEN reached - count + 1 AND reached")
        .selectExpr(
            label_col,
            "_bucket AS _cut",
            f"sum(count) OVER (ORDER BY {label_col}) - (reached - quota) AS _last_test",
        )
    )
