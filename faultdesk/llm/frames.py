"""Helpers for adding result columns to document DataFrames, regardless of their other columns."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.expressions import unique_column_name

# Approximate number of text bytes, or list elements, passed to a Python function per call.
SLICE_SIZE = 1 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Return a join key of ID and text hash that distinguishes rows with null or duplicate IDs."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "_result")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def make_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, slice_size: int = SLICE_SIZE
) -> Callable[[Column], Column]:
    """Create a UDF that applies ``func`` to Arrow arrays of strings or lists.

    Spark's batches are split into slices, so memory use scales with ``slice_size`` and the largest
    single value. The UDF is marked non-deterministic only to prevent Spark from evaluating it a
    second time when its result is used in a filter.
    """

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _iter_slices(batch, slice_size))

    return F.arrow_udf(evaluate, return_type).asNondeterministic()


def list_array(
    values: np.ndarray | pa.Array, sizes: np.ndarray | list[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _iter_slices(values: pa.Array, slice_size: int) -> Iterator[pa.Array]:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    cumulative_sizes = np.cumsum(
        length_fn(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    starts = np.flatnonzero(
        np.diff(cumulative_sizes // slice_size, prepend=-1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]
