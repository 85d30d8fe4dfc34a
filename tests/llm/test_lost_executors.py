"""Tests that results can be recomputed after executor loss."""

import pytest

import corpus_pipeline
from faultdesk.llm import queries


def simulate_executor_loss(spark):
    """Remove all shuffle output and cached blocks, as Spark does when executors are lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def long_conversations(spark, data_dir):
    # Generate enough synthetic turns for each conversation to be split into parts.
    turns_df = spark.range(3000).selectExpr(
        "id % 2 conv_id", "id turn", "'user' role", "id text"
    )
    return queries.chat_round_trip(turns_df)


def near_duplicate_stage(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents")
    return corpus_pipeline.remove_near_duplicates(spark, docs, data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.common_line_removal,
        long_conversations,
        near_duplicate_stage,
    ],
)
def test_recomputes_same_rows_from_shared_storage(spark, sample_dir, query):
    df = query(spark, sample_dir)
    expected = sorted(df.collect())
    simulate_executor_loss(spark)
    assert expected and sorted(df.collect()) == expected
