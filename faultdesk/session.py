"""Spark session configuration for the CLI, and helpers for partitioning and concurrent jobs."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_session_builder(app_name: str = "faultdesk") -> SparkSession.Builder:
    """Return a builder with the library's config; ``spark-submit`` sets master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition if there are fewer input files than cores, to parallelise costly per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if len(df.inputFiles()) < num_cores else df


def repartition_by_row_count(
    df: DataFrame, rows_per_task: int, row_count: int
) -> DataFrame:
    """Repartition evenly, scaling the partition count with ``row_count`` to bound task size.

    Spark sizes partitions by bytes on disk, so well-compressed data can put millions of rows in one.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        num_cores * max(1, math.ceil(row_count / rows_per_task / num_cores))
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    width: int = 8,
) -> list[Result]:
    """Run a Spark action per item, ``width`` at a time, so straggler tasks don't leave cores idle.

    The jobs inherit the caller's job group, so cancelling that group cancels them too.
    """
    with ThreadPoolExecutor(width) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
