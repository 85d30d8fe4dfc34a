import math

import pytest

from faultdesk.llm import queries
from faultdesk.llm.quality_rules import NgramRatio, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    prose,
    requires_python_workers,
    run_reference_sql,
)

NEUTRAL_NGRAM_RATIO = NgramRatio((0,))


def test_text_statistics_match_reference_sql(spark, sample_dir):
    texts = collect_sorted_by_id(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    long_text = prose(1, 100_000)
    docs_df = documents(
        spark,
        [
            *texts,
            *EDGE_CASE_TEXTS,
            "ha " * 50_000,
            f"{long_text}\n{long_text[:9000]}\n \n \n<a>\n<a>",
        ],
    )
    result_df = apply_quality_rules(docs_df, NEUTRAL_NGRAM_RATIO).drop(
        "text", "log_ratio", "kept"
    )
    assert collect_sorted_by_id(result_df) == run_reference_sql(
        "text_statistics", docs_df
    )


def test_base_rules_at_boundary_values(spark):
    def make_text(repeated_words, unique_count):
        return " ".join(
            [*repeated_words, *map(str, range(unique_count)), *repeated_words]
        )

    texts = [
        make_text("", 9),
        make_text("", 10),
        make_text("abcde", 39),
        make_text("abcde", 40),
        make_text("abcd", 2),
        "x " * 10,
    ]
    rows = collect_sorted_by_id(
        apply_quality_rules(
            documents(spark, texts), NEUTRAL_NGRAM_RATIO, min_log_ratio=0
        )
    )
    assert [row.n_repeat_words for row in rows] == [0, 0, 10, 10, 0, 10]
    assert [row.kept for row in rows] == [False, True, False, True, True, False]


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    buckets, copies = 1000, 500
    trusted_df = documents(spark, ["a b"] * copies)
    ratio = NgramRatio.fit(
        trusted_df, documents(spark, ["a b", "a!!", None] * copies), buckets
    )

    def raw_prob(count):
        return (count * copies + 1) / (8 * copies + buckets)

    def smoothed_prob(trusted_count, raw_count):
        return (
            raw_prob(raw_count)
            * (trusted_count * copies + 20)
            / (4 * copies * raw_prob(raw_count) + 20)
        )

    def log_ratio(trusted_count, raw_count):
        counts = [(1, 2)] + [(1, 1), (0, 1)] * 3 + [(0, 0)] * (buckets - 7)
        total_mass = sum(smoothed_prob(*pair) for pair in counts)
        return math.log(
            smoothed_prob(trusted_count, raw_count) / total_mass / raw_prob(raw_count)
        )

    scored_df = apply_quality_rules(documents(spark, ["a b", "a!!", "a", ""]), ratio)
    shared_ratio = log_ratio(1, 2)
    expected = [
        (shared_ratio + 3 * log_ratio(1, 1)) / 4,
        (shared_ratio + 3 * log_ratio(0, 1)) / 4,
    ]
    expected += [(shared_ratio + log_ratio(0, 0)) / 2, 0]
    assert collect_sorted_by_id(scored_df, "log_ratio") == pytest.approx(
        expected, abs=1e-4
    )


def test_only_base_rules_apply_without_trusted_text(spark):
    docs_df = documents(spark, [prose(1, 50), "short"])
    ratio = NgramRatio.fit(documents(spark, []), docs_df)
    assert collect_sorted_by_id(apply_quality_rules(docs_df, ratio), "kept") == [
        True,
        False,
    ]


def test_ngram_ratio_classifies_held_out_documents_that_pass_base_rules(
    spark, larger_sample_dir, tmp_path
):
    labels_df = queries.read_table(spark, larger_sample_dir, "labels")
    labels_df.filter("doc_id % 2 = 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(
        f"{larger_sample_dir}/documents.parquet"
    )

    result_df = queries.quality_verdicts(spark, str(tmp_path))
    assert not requires_python_workers(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    held_out_labels = dict(
        labels_df.filter("doc_id % 2 = 1").select("doc_id", "quality").collect()
    )
    passing_rows = [row for row in result_df.collect() if not row.base_failed]
    for label in (0, 1):
        predictions = [
            row.kept for row in passing_rows if held_out_labels.get(row.doc_id) == label
        ]
        assert predictions.count(bool(label)) >= 0.97 * len(predictions) > 0
