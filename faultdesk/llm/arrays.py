"""Array functions that Spark lacks, built from its higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a lambda for every element, even if it was aliased in an
    earlier ``select``. On long texts, that would turn linear work into quadratic work.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def generate_array(
    start: Column, end: Column, element_fn: Callable[[Column], Column]
) -> Column:
    """Build the array of ``element_fn(i)`` for ``start <= i < end``."""
    return F.transform(
        F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array()), element_fn
    )


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute ``n + 1`` prefix aggregates: entry ``i`` folds the first ``i`` numbers from zero.

    ``combine`` must be associative, like sum or max. A fold copies its accumulator array at every
    step, so the ``n`` numbers are scanned in blocks of about ``sqrt(n)`` elements.
    """
    zero = F.lit(0).cast("long")

    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_blocks(values: Column) -> Column:
        block_size = F.sqrt(F.size(values)).cast("int") + 1
        return generate_array(
            F.lit(0),
            block_size,
            lambda i: F.slice(values, i * block_size + 1, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        def scan_from_offsets(offsets: Column) -> Column:
            return F.transform(
                blocks,
                lambda block, i: F.slice(scan(block, offsets[i]), 2, F.size(block)),
            )

        block_totals = F.transform(
            blocks, lambda block: F.aggregate(block, zero, combine)
        )
        return F.array_prepend(
            F.flatten(bind_once(scan(block_totals, zero), scan_from_offsets)), zero
        )

    return bind_once(bind_once(numbers, split_into_blocks), scan_blocks)


def prefix_sum(numbers: Column) -> Column:
    """Compute ``n + 1`` cumulative sums: entry ``i`` is the sum of the first ``i`` numbers."""
    return prefix_scan(numbers, lambda acc, x: acc + x)
