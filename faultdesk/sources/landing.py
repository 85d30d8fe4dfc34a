"""Read and write the landing folder, where tickets arrive as CSV files with headers."""

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from faultdesk.schema import BRONZE, to_ddl
from faultdesk.session import ensure_min_partitions
from faultdesk.sources.feeds import get_file_stream_options
from faultdesk.sources.files import Folder

EXPORT_SUBFOLDER = "export"

# Multiline CSV files are not splittable (one task reads each file), so cap the file size.
ROWS_PER_FILE = 250_000

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_COMMON_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_WRITE_OPTIONS = {
    **_CSV_COMMON_OPTIONS,
    "header": "true",
    "quoteAll": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": str(ROWS_PER_FILE),
}
_CSV_READ_OPTIONS = {
    **_CSV_COMMON_OPTIONS,
    "multiLine": "true",
    # The default is NUL, which the parser would then drop from values.
    "charToEscapeQuoteEscaping": '"',
}

# Default number of leading CSV fields to search for the ticket columns.
MAX_CSV_FIELDS = 64


def write_landing_csv(df: DataFrame, folder: str, split_by: str | None = None) -> None:
    """Write the rows as CSV, replacing the previous export only after the write completes.

    The export has its own subfolder, so files landed by other systems are not affected.
    If ``split_by`` is given, the output is partitioned by that column.
    """
    writer = (
        df.write.partitionBy(split_by) if split_by else ensure_min_partitions(df).write
    )
    with Folder(df.sparkSession, folder).replacing(EXPORT_SUBFOLDER) as path:
        writer.options(**_CSV_WRITE_OPTIONS).csv(path)


def read_landing_csv(
    spark: SparkSession, folder: str, max_fields: int = MAX_CSV_FIELDS
) -> DataFrame:
    """Read the ticket columns of all landed files as strings.

    Each file is read once and its columns are resolved from its own header. The read fails if a
    file lacks a ticket column among its first ``max_fields`` fields.
    """
    reader = spark.read.schema(_build_positional_schema(max_fields)).options(
        **_CSV_READ_OPTIONS
    )
    raw_df = reader.csv(folder, recursiveFileLookup=True)
    if raw_df.isEmpty():
        raise ValueError(f"No file has landed in {folder}")
    return _map_columns_by_header(raw_df)


def stream_landing_csv(
    spark: SparkSession,
    folder: str,
    max_fields: int = MAX_CSV_FIELDS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files as they land, parsing them the same way as ``read_landing_csv``."""
    reader = spark.readStream.schema(_build_positional_schema(max_fields))
    options = {**_CSV_READ_OPTIONS, **get_file_stream_options(spark, files_per_batch)}
    return _map_columns_by_header(reader.options(**options).csv(folder))


def _build_positional_schema(max_fields: int) -> str:
    # Declare one extra column that is never selected. Spark's parser then pads short rows itself
    # instead of taking the slow path for malformed records.
    return to_ddl({f"_{position}": "string" for position in range(max_fields + 1)})


def _map_columns_by_header(raw_df: DataFrame) -> DataFrame:
    """Map positional columns to ticket columns using each file's header. Spark would apply one
    header to all files, but a task reads each file whole and in order, so its first row is the header.
    """
    with_path_df = raw_df.select(*raw_df.columns[:-1], "_metadata.file_path")
    return with_path_df.mapInArrow(
        _map_batch_columns, to_ddl(dict.fromkeys(BRONZE, "string"))
    )


def _map_batch_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_path, positions = None, []
    for batch in batches:
        file_runs, start = pc.run_end_encode(batch["file_path"]), 0
        for path, end in zip(
            file_runs.values.to_pylist(), file_runs.run_ends.to_pylist()
        ):
            if path != current_path:
                header = [
                    (column[start].as_py() or "").lower() for column in batch.columns
                ]
                current_path, positions, start = (
                    path,
                    _get_column_positions(header, path),
                    start + 1,
                )
            yield batch[start:end].select(positions).rename_columns(list(BRONZE))
            start = end


def _get_column_positions(header: list[str], path: str) -> list[int]:
    if missing := [name for name in BRONZE if name not in header]:
        raise ValueError(f"{path} lacks the ticket columns {', '.join(missing)}")
    return [header.index(name) for name in BRONZE]


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
