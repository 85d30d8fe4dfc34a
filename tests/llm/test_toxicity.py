import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from faultdesk.llm import queries
from faultdesk.llm.segments import ExtremeValues, find_maximal_segments
from faultdesk.llm.toxic_terms import STEM_LENGTHS, TermCounts, get_term_hashes
from faultdesk.llm.toxicity import ToxicityModel, score_toxicity
from faultdesk.llm.words import WordSplitter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    prose,
    words,
)

# Synthetic words used as placeholders for insults in these tests.
INSULTS = ["zorchwit", "zorchface", "yuxxle", "quazzhead"]


def generate_toxic_text(seed, word_count):
    rng = random.Random(seed)
    tokens = words(seed, word_count)
    for _ in range(3):
        tokens.insert(rng.randrange(word_count), rng.choice(INSULTS))
    return " ".join(tokens)


def fit(spark, clean_texts, toxic_texts):
    label_rows = list(enumerate([0] * len(clean_texts) + [1] * len(toxic_texts)))
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int").coalesce(1)
    return ToxicityModel.fit(documents(spark, clean_texts + toxic_texts), labels_df)


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        f"{generate_toxic_text(-1, 300)} harmlessrarity {prose(-2, 100)} {n}"
        for n in range(30)
    ]
    toxic_texts = [generate_toxic_text(n + 0.5, 100) for n in range(30)]
    return fit(
        spark,
        [None, "", *(prose(n, 100) for n in range(200))],
        [None, *toxic_texts, *near_duplicates],
    )


def select_spans_greedily(scores, offset=0):
    spans = [
        (start, end)
        for end in range(len(scores) + 1)
        for start in range(end)
        if sum(scores[start:end]) > 0
    ]
    if not spans:
        return []
    start, end = max(
        spans, key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1])
    )
    best_span = (offset + start, offset + end, sum(scores[start:end]))
    return [
        *select_spans_greedily(scores[:start], offset),
        best_span,
        *select_spans_greedily(scores[end:], offset + end),
    ]


def test_maximal_segments_match_exhaustive_search():
    rng = np.random.default_rng(0)
    for trial in range(1500):
        scores = rng.integers(-5, 6, trial % 25)
        assert find_maximal_segments(scores) == select_spans_greedily(scores.tolist())


def test_extreme_value_fit_predicts_tail_frequency_of_random_scores():
    scores = np.rint(1000 * np.random.default_rng(1).normal(-0.5, 1, 400_000)).astype(
        int
    )
    totals = np.array([total / 1000 for *_, total in find_maximal_segments(scores)])
    exceedances = totals[totals > 3]
    null_model = ExtremeValues.fit(
        3, len(exceedances), (exceedances - 3).sum(), len(scores)
    )
    assert null_model.decay == pytest.approx(1, abs=0.1)
    expected = null_model.k * len(scores) * math.exp(-null_model.decay * 6)
    assert (totals > 6).sum() == pytest.approx(expected, rel=0.25)


@pytest.mark.parametrize(
    ("table_bits", "exact_share"), [(22, 1.0), (14, 0.85), (4, 0.0)]
)
def test_term_counts_never_undercount_at_any_table_size(spark, table_bits, exact_share):
    tokenized_docs = [words(n, 100) for n in range(300)]
    splitter = WordSplitter()
    rows = [(" ".join(tokens), int(n < 40)) for n, tokens in enumerate(tokenized_docs)]
    sample_df = spark.createDataFrame(rows, "text string, label int").coalesce(2)
    doc_freqs = Counter(
        (word, n < 40)
        for n, tokens in enumerate(tokenized_docs)
        for word in set(tokens)
    )
    vocabulary = sorted({word for word, _ in doc_freqs})
    expected = np.array(
        [(doc_freqs[word, True], doc_freqs[word, False]) for word in vocabulary]
    )

    *_, term_hashes = get_term_hashes(splitter.split(vocabulary, STEM_LENGTHS))
    actual = TermCounts.gather(sample_df, splitter, table_bits).documents(term_hashes)
    assert (actual >= expected).all()
    assert (actual == expected).all(axis=1).mean() >= exact_share


def test_locates_all_toxic_passages_in_long_text(spark, model):
    first = "Zorchwit, YUXXLE quazzhead"
    second = "yuxxle yuxxle zorchface"
    filler = " ".join(f"word{n % 5000}" for n in range(150_000))
    texts = [f"Größe 🙂 {filler} {first}! {filler} {second}", f"{filler} {filler}"]
    scored_df = score_toxicity(documents(spark, texts), model)
    toxic_row, clean_row = collect_sorted_by_id(scored_df)
    assert [
        toxic_row.text[passage.start : passage.end]
        for passage in toxic_row.toxic_passages
    ] == [first, second]
    assert (
        clean_row.toxicity < 0.5 < toxic_row.toxicity and clean_row.toxic_passages == []
    )
    assert get_physical_plan(scored_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(scored_df)


def test_flags_unseen_insult_variants_but_not_words_from_near_duplicates(spark, model):
    texts = [
        f"{word} {prose(500, 30)} " * 3 for word in ("zorchbrain", "harmlessrarity")
    ]
    variant_score, duplicated_word_score = collect_sorted_by_id(
        score_toxicity(documents(spark, texts), model), "toxicity"
    )
    assert duplicated_word_score < 0.5 < variant_score


def test_edge_case_texts_are_not_toxic(spark, model):
    scores = collect_sorted_by_id(
        score_toxicity(documents(spark, EDGE_CASE_TEXTS), model), "toxicity"
    )
    assert 0 <= scores[0] == scores[1] == min(scores) and max(scores) < 0.5


@pytest.mark.parametrize("clean", [[], ["only clean text", "and more of it"]])
def test_flags_nothing_without_toxic_training_examples(spark, clean):
    scored_df = score_toxicity(
        documents(spark, [generate_toxic_text(1, 5000), ""]), fit(spark, clean, [])
    )
    assert max(collect_sorted_by_id(scored_df, "toxicity")) < 0.5


def test_classifies_held_out_documents_without_label_leakage(
    spark, larger_sample_dir, tmp_path
):
    labels_df = queries.read_table(spark, larger_sample_dir, "labels")
    flipped_label_expr = "IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(
        f"{larger_sample_dir}/documents.parquet"
    )

    rows = (
        queries.toxicity_scores(spark, str(tmp_path))
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label, min_recall in ((0, 0.97), (1, 0.8)):
        predictions = [
            row.predicted for row in rows if row.held_out and row.toxic == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
