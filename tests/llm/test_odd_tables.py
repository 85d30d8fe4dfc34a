"""Tests for all operators and stages with empty tables, nulls and column name collisions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from faultdesk.llm import queries
from faultdesk.llm.arrays import prefix_sum
from faultdesk.llm.bpe import decode_documents, encode_documents
from faultdesk.llm.byte_network import ByteNetwork
from faultdesk.llm.decontamination import find_leaks
from faultdesk.llm.line_dedup import drop_common_lines
from faultdesk.llm.quality_classifier import score_quality
from faultdesk.llm.quality_rules import NgramRatio, apply_quality_rules
from faultdesk.llm.secret_scan import find_secrets
from faultdesk.llm.simhash import drop_near_duplicates
from faultdesk.llm.token_counts import UnigramModel, count_tokens
from faultdesk.llm.tokenizer_file import TokenizerFile
from faultdesk.llm.toxicity import score_toxicity
from tests.llm.corpus import documents

OUTPUT_COLUMN_NAMES = (
    "token_ids N_TOKENS decoded secrets leaks quality toxicity kept n_lines".split()
)
INTERNAL_COLUMN_NAMES = (
    "_result _row _positions _scan _salt _rank member original row x a.b".split()
)


def round_trip(docs):
    tokenizer = TokenizerFile.read(queries.tokenizer_path(queries.BPE_FILE))
    return decode_documents(encode_documents(docs, tokenizer), tokenizer)


OPERATORS = {
    "bpe": lambda docs, _: round_trip(docs),
    "simhash": lambda docs, _: drop_near_duplicates(docs),
    "secrets": lambda docs, _: find_secrets(docs),
    "token counts": lambda docs, _: count_tokens(docs, UnigramModel({"a": -1.0})),
    "leaks": lambda docs, data_dir: find_leaks(
        docs, queries.read_table(docs.sparkSession, data_dir, "benchmark")
    ),
    "quality": lambda docs, _: score_quality(
        docs, ByteNetwork(np.random.default_rng(0))
    ),
    "toxicity": lambda docs, data_dir: score_toxicity(
        docs, queries.train_toxicity_model(docs.sparkSession, data_dir)
    ),
    "rules": lambda docs, _: apply_quality_rules(
        docs, NgramRatio.fit(docs, docs, buckets=8)
    ),
    "lines": lambda docs, _: drop_common_lines(docs),
}
QUERIES = [
    queries.bpe_round_trip,
    queries.simhash_groups,
    queries.secret_spans,
    queries.token_counts,
    queries.benchmark_leaks,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.common_line_removal,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def clashing(spark):
    docs = documents(spark, ["first text", None, "a text without an id"], [1, 2, None])
    return docs.withColumns(
        {name: F.lit("mine") for name in OUTPUT_COLUMN_NAMES + INTERNAL_COLUMN_NAMES}
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "labels", "benchmark"):
        queries.read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_overwrites_only_its_output_columns(clashing, sample_dir, name):
    result = OPERATORS[name](clashing, sample_dir)
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    rows = result.collect()
    assert sorted((row.doc_id for row in rows), key=str) == [1, 2, None]
    assert {row[column] for row in rows for column in INTERNAL_COLUMN_NAMES} == {"mine"}


@pytest.mark.parametrize("name", list(dict(corpus_pipeline.STAGES[:-1])))
def test_stage_passes_clean_rows_through_unchanged(spark, clashing, sample_dir, name):
    result = dict(corpus_pipeline.STAGES)[name](spark, clashing, sample_dir)
    assert result.dtypes == clashing.dtypes
    assert sorted(result.collect(), key=str) == sorted(clashing.collect(), key=str)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_prefix_sum_handles_arrays_of_any_length(spark):
    arrays = [list(range(3, 3 + length)) for length in (*range(18), 1000)]
    df = spark.createDataFrame([(array,) for array in arrays], "numbers array<int>")
    sums = [row[0] for row in df.select(prefix_sum(F.col("numbers"))).collect()]
    assert sums == [np.cumsum([0, *array]).tolist() for array in arrays]
