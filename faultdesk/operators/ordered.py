"""Skew-resistant running aggregates, as-of lookups and row numbers that split hot keys across tasks."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.expressions import columns
from faultdesk.functions.times import (
    SECONDS_PER_HOUR,
    time_bucket,
    seconds_since_origin,
)
from faultdesk.operators.keyed import build_hot_key_condition
from faultdesk.sources.scratch import materialize

AggregateFunction = Literal["sum", "min", "max"]


class WindowAggregate(NamedTuple):
    """An aggregate of ``value`` over the rows preceding or following the current row."""

    combine: AggregateFunction
    value: str
    looks_ahead: bool
    includes_current: bool


def agg_preceding(agg_func: AggregateFunction, value: str) -> WindowAggregate:
    """Define an aggregate over the rows before the current row."""
    return WindowAggregate(agg_func, value, looks_ahead=False, includes_current=False)


def agg_cumulative(agg_func: AggregateFunction, value: str) -> WindowAggregate:
    """Define an aggregate over the rows up to and including the current row."""
    return WindowAggregate(agg_func, value, looks_ahead=False, includes_current=True)


def agg_following(agg_func: AggregateFunction, value: str) -> WindowAggregate:
    """Define an aggregate over the rows after the current row."""
    return WindowAggregate(agg_func, value, looks_ahead=True, includes_current=False)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: str,
    split_condition: str = "true",
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add running aggregates per key, equivalent to ``OVER (PARTITION BY keys ORDER BY order_by)``.

    ``block`` must be an expression that is non-decreasing along ``order_by``. It splits each key
    matching ``split_condition`` into blocks that are scanned in parallel. Each block starts from a
    seed row holding the aggregate of the preceding (or following) blocks, so the per-key window
    only processes one row per block. An aggregate over an empty frame is null.
    """
    value_exprs = {name: agg.value for name, agg in aggregates.items()}
    block_agg_exprs = {
        name: f"{agg.combine}({name})" for name, agg in aggregates.items()
    }
    seed_exprs = {
        name: _window_expr(name, agg._replace(includes_current=False), keys, ["_block"])
        for name, agg in aggregates.items()
    }
    running_exprs = {
        name: F.expr(
            _window_expr(
                name, agg, [*keys, "_block"], order_by, first="_seed NULLS LAST, "
            )
        )
        for name, agg in aggregates.items()
    }
    bucketed_df = rows.select(
        "*", *columns(_block=f"IF({split_condition}, {block}, 0)", **value_exprs)
    )
    seeds_df = (
        bucketed_df.filter(split_condition)
        .groupBy(*keys, "_block")
        .agg(*columns(**block_agg_exprs))
        .select(*keys, "_block", *columns(_seed="true", **seed_exprs))
    )
    return (
        bucketed_df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumns(running_exprs)
        .filter("_seed IS NULL")
        .drop("_block", "_seed")
    )


def with_running_aggregates_by_time(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Apply ``with_running_aggregates``, splitting hot keys into hourly blocks.

    The first ``order_by`` column must be a timestamp. Most keys are sparse in time, so splitting
    them all would double the data for no benefit. An hour that is itself hot, e.g. during a storm,
    is split into one-second blocks. The input is materialized because it is read several times, so
    pass only the required columns.
    """
    materialized_df = materialize(rows)
    hour_bucket = time_bucket(order_by[0], SECONDS_PER_HOUR)
    is_hot_key = build_hot_key_condition(materialized_df, keys)
    is_hot_hour = build_hot_key_condition(
        materialized_df.filter(is_hot_key), [*keys, hour_bucket]
    )
    block = f"IF({is_hot_hour}, {seconds_since_origin(order_by[0])}, {hour_bucket} * {SECONDS_PER_HOUR})"
    return with_running_aggregates(
        materialized_df, keys, order_by, block, is_hot_key, **aggregates
    )


def aggregate_as_of(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Aggregate each key's events before or after every distinct key and timestamp in the probes.

    Probes and events are unioned into one timeline with a row per key and timestamp. This keeps
    the work linear, whereas an inequality join would pair every probe with all events for its key.
    """
    value_exprs = columns(**{name: agg.value for name, agg in aggregates.items()})
    combined_df = events_df.select(*keys, time_col, *value_exprs).unionByName(
        probes_df.selectExpr(*keys, time_col, "true AS _asked"),
        allowMissingColumns=True,
    )
    timestamp_agg_exprs = {
        f"_{name}": f"{agg.combine}({name})" for name, agg in aggregates.items()
    }
    timeline_df = combined_df.groupBy(*keys, time_col).agg(
        *columns(_asked="any(_asked)", **timestamp_agg_exprs)
    )
    running_aggs = {
        name: agg._replace(value=f"_{name}") for name, agg in aggregates.items()
    }
    running_df = with_running_aggregates_by_time(
        timeline_df, keys, [time_col], **running_aggs
    )
    return running_df.filter("_asked").select(*keys, time_col, *aggregates)


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row number across all rows in the given order.

    The rows are globally sorted and materialized, which keeps their positions stable even if
    executors are lost later. Each range partition is then offset by the row count of those before it.
    """
    # Break ties by source partition ID so that many equal rows are spread across range partitions.
    sorted_df = materialize(
        rows.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_offsets_df = (
        sorted_df.groupBy("_range")
        .agg(*columns(size="count(*)", last="max(_serial)"))
        .selectExpr("_range", "sum(size) OVER (ORDER BY _range) - last AS _shift")
    )
    return (
        sorted_df.join(F.broadcast(partition_offsets_df), "_range")
        .withColumn(output_col, F.expr("_serial + _shift"))
        .drop("_range", "_serial", "_shift")
    )


def _window_expr(
    name: str,
    agg: WindowAggregate,
    keys: Sequence[str],
    order_by: Sequence[str],
    first: str = "",
) -> str:
    # Reverse the sort order for forward-looking aggregates, because Spark evaluates frames that end
    # at UNBOUNDED FOLLOWING in quadratic time.
    direction = "DESC" if agg.looks_ahead else "ASC"
    order_clause = first + ", ".join(f"{column} {direction}" for column in order_by)
    frame_end = "CURRENT ROW" if agg.includes_current else "1 PRECEDING"
    return (
        f"{agg.combine}({name}) OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_clause}"
        f" ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
    )
