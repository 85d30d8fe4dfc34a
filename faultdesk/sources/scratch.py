"""Scratch space for intermediate results on the cluster's shared storage."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from faultdesk.sources.files import Folder

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that all executors can access, kept until the application ends."""
    return Folder(spark, _shared_root(spark)).temporary_subfolder(
        f"faultdesk-{purpose}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch Parquet files and read them back, truncating the lineage.

    The copy survives executor loss, and unlike an RDD checkpoint it lets later steps prune columns
    and plan joins from accurate size statistics.
    """
    return _read_materialized(rows, create_scratch_folder(rows.sparkSession, "step"))


@contextmanager
def passing_copies(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` variant for loop iterations whose files are deleted on exit.

    The files are written to a new, dedicated folder. Any result needed after the block must be
    passed to ``materialize`` itself before the block ends.
    """
    root = Folder(spark, _shared_root(spark))
    step_counter = count()
    with root.draft() as temp_dir:
        yield lambda rows: _read_materialized(
            rows, f"{root.path}/{temp_dir}/step-{next(step_counter)}"
        )


def _read_materialized(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a warehouse subfolder, which is also shared."""
    return (
        spark.conf.get(SCRATCH_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/faultdesk-scratch"
    )
