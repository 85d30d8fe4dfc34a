"""Joins and per-key operations that stay parallel under data skew."""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.expressions import all_of, unique_column_name

# Minimum estimated row count for a hot key, and the sample fraction used for the estimate.
HOT_KEY_ROWS = 5000
PROBED_SHARE = 0.01
# Cap on the number of hot keys. Any key outside the top 2000 holds at most 0.05% of the rows.
MAX_HOT_KEYS = 2000
# Number of buckets that a join splits a hot key's rows into.
NUM_SALT_BUCKETS = 256
# Minimum number of output pairs for a key to be hot in a many-to-many join.
HOT_KEY_PAIRS = 1_000_000
# Maximum number of keys whose 8-byte hashes are broadcast to prefilter a table.
MAX_BROADCAST_KEYS = 1_000_000

_NO_HOT_KEYS_CONDITION = "false"


def build_hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> str:
    """Build a SQL predicate matching the hot keys in a sample, so that their work can be split.

    ``keys`` are column names or expressions. The predicate only affects partitioning: results do
    not depend on which keys it matches.
    """
    sample_df = rows.selectExpr(f"{_key_hash_expr(keys)} AS key").sample(
        PROBED_SHARE, seed=0
    )
    return _build_top_keys_condition(
        keys, sample_df.groupBy("key").count(), HOT_KEY_ROWS * PROBED_SHARE
    )


def join_null_safe(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join per-key values from ``lookup_df`` onto ``rows`` using null-safe equality.

    Use this instead of a window partitioned by the key, which would send a hot key to one task.
    Spark broadcasts ``lookup_df`` only if it is small, and otherwise splits the skewed partitions
    of ``rows``. That split requires both sides to be shuffled for this specific join, which the
    null-safe comparison ensures even when ``lookup_df`` has just been grouped by the same keys.
    """
    aliases = {key: unique_column_name(rows, f"_lookup_{key}") for key in keys}
    join_condition = F.expr(
        all_of(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run ``join_null_safe`` with salted hot keys, for inputs that may contain many duplicates.

    Spark detects skew by compressed size, so it can miss duplicates, which compress well. Hot keys
    are therefore salted explicitly unless ``lookup_df`` is small enough to broadcast. The salt
    combines the source partition id, which spreads duplicates, with the ``spread_by`` columns,
    which spread rows from the same partition. Neither depends on row order, so a retried task
    produces the same salts. Pass ``probe`` to detect hot keys on a cheaper DataFrame that has the
    same keys as ``rows``.
    """
    is_hot = (
        _NO_HOT_KEYS_CONDITION
        if _is_broadcastable(lookup_df)
        else build_hot_key_condition(probe or rows, keys)
    )
    if is_hot == _NO_HOT_KEYS_CONDITION:
        return join_null_safe(rows, lookup_df, keys, how)
    salt_col = unique_column_name(rows, "_salt")
    salt_offset = (
        f"hash({', '.join(spread_by)}) % {NUM_SALT_BUCKETS}" if spread_by else "0"
    )
    salt_expr = f"pmod(spark_partition_id() + {salt_offset}, {NUM_SALT_BUCKETS})"
    salted_df = rows.selectExpr("*", f"IF({is_hot}, {salt_expr}, 0) AS {salt_col}")
    replicated_df = lookup_df.selectExpr(
        "*",
        f"explode(sequence(0, IF({is_hot}, {NUM_SALT_BUCKETS - 1}, 0))) AS {salt_col}",
    )
    return join_null_safe(salted_df, replicated_df, [*keys, salt_col], how).drop(
        salt_col
    )


def join_many_to_many(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a null-safe inner join in which both sides may have many rows per key.

    Spark sizes join tasks by their input, which is a poor predictor of many-to-many output. Each
    hot key is therefore salted over a 2D grid: a left row is replicated across one grid row and a
    right row across one grid column, so each pair is produced in exactly one cell.
    """
    key_hash = f"{_key_hash_expr(keys)} AS key"
    key_hashes_df = left_df.selectExpr(key_hash, "true AS is_left").union(
        right_df.selectExpr(key_hash, "false")
    )
    pair_counts_df = key_hashes_df.groupBy("key").agg(
        F.expr("double(count_if(is_left)) * count_if(NOT is_left)")
    )
    is_hot = _build_top_keys_condition(keys, pair_counts_df, HOT_KEY_PAIRS)
    if is_hot == _NO_HOT_KEYS_CONDITION:
        return join_null_safe(left_df, right_df, keys, "inner")
    cell_col = unique_column_name(left_df, "_cell")
    grid_size = f"IF({is_hot}, {isqrt(NUM_SALT_BUCKETS)}, 1)"
    # An explicit partition count stops Spark from coalescing cells because their input is small.
    # The join reuses this partitioning only if the cell column has the same type on both sides.
    num_partitions = left_df.sparkSession._jconf.numShufflePartitions()
    cell_type = left_df.selectExpr(
        *keys, "0 AS _across", "0 AS _down"
    ).schema.simpleString()

    def partition_by_cell(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        replicated_df = df.selectExpr(
            "*",
            f"pmod(hash(*), {grid_size}) AS {hashed_axis}",
            f"explode(sequence(0, {grid_size} - 1)) AS {replicated_axis}",
        )
        keyed_df = replicated_df.withColumn(
            cell_col, F.struct(*keys, "_across", "_down").cast(cell_type)
        )
        return keyed_df.drop(hashed_axis, replicated_axis).repartition(
            num_partitions, cell_col
        )

    salted_right_df = partition_by_cell(right_df, "_across", "_down").drop(*keys)
    return (
        partition_by_cell(left_df, "_down", "_across")
        .join(salted_right_df, cell_col)
        .drop(cell_col)
    )


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df`` on a hash of the columns of ``keys_df``.

    Hash collisions can cause rare false positives. ``rows`` is not shuffled unless there are more
    than ``MAX_BROADCAST_KEYS`` keys.
    """
    key_hashes_df = keys_df.select(F.xxhash64(*keys_df.columns).alias("_wanted"))
    hashed_df = rows.withColumn("_wanted", F.xxhash64(*keys_df.columns))
    if key_hashes_df.count() <= MAX_BROADCAST_KEYS:
        return hashed_df.join(F.broadcast(key_hashes_df), "_wanted", "left_semi").drop(
            "_wanted"
        )
    return join_salted(
        hashed_df, key_hashes_df.distinct(), ["_wanted"], "left_semi"
    ).drop("_wanted")


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, k: int, rank_col: str = "orden"
) -> DataFrame:
    """Return each group's first ``k`` rows by the SQL sort clause ``order_by``, ranked from 1.

    Spark also applies the limit before the shuffle, so a task emits at most ``k`` rows per group.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return rows.selectExpr("*", f"{rank_expr} AS {rank_col}").filter(
        f"{rank_col} <= {k}"
    )


def first_per_group(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return each group's first row by the SQL sort clause ``order_by``."""
    return top_k_per_group(rows, keys, order_by, 1, "_rank").drop("_rank")


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _build_top_keys_condition(
    keys: Sequence[str], weights_df: DataFrame, min_weight: float
) -> str:
    """Build a SQL predicate matching the highest-weight keys, given (key hash, weight) rows."""
    hot_keys_df = weights_df.toDF("key", "weight").filter(F.col("weight") >= min_weight)
    in_list = ", ".join(
        f"{key}L" for key, _ in hot_keys_df.orderBy(F.desc("weight")).take(MAX_HOT_KEYS)
    )
    return (
        f"{_key_hash_expr(keys)} IN ({in_list})" if in_list else _NO_HOT_KEYS_CONDITION
    )


def _is_broadcastable(rows: DataFrame) -> bool:
    """Whether Spark's estimate of the size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
