import zlib

import numpy as np
import pytest

from faultdesk.llm import queries
from faultdesk.llm.byte_network import (
    CHUNK_BYTES,
    CHUNK_OVERLAP,
    ByteNetwork,
    split_into_chunks,
)
from faultdesk.llm.labelled import sample_labelled_documents, sample_within_byte_limit
from faultdesk.llm.quality_classifier import fit_quality_network, score_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    prose,
    words,
)


def junk(seed, count):
    """Generate synthetic low-quality text."""
    return "### ".join(words(seed, count)).upper()


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int").coalesce(1)


@pytest.mark.parametrize("length", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 496, 497, 5000])
def test_chunks_cover_every_overlap_sized_window(length):
    text = np.random.default_rng(length).bytes(length)
    chunks = [chunk.tobytes() for chunk in split_into_chunks(text)]
    assert {len(chunk) for chunk in chunks} == {CHUNK_BYTES}
    assert all(
        any(text[n : n + CHUNK_OVERLAP] in chunk for chunk in chunks)
        for n in range(length)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(rng)
    network.weights = {
        name: weight + rng.normal(0, 0.1, weight.shape)
        for name, weight in network.weights.items()
    }
    texts = [split_into_chunks(prose(n, 40 * n + 3).encode()) for n in range(3)]
    labels = np.array([0, 1, 1])

    def compute_loss(name, delta):
        network.weights[name] += delta
        loss = -np.log(abs(1 - labels - network.probabilities(texts))).mean()
        network.weights[name] -= delta
        return loss

    for name, gradient in network.gradients(texts, labels).items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        central_diff = (compute_loss(name, delta) - compute_loss(name, -delta)) / 2
        assert central_diff == pytest.approx((gradient * delta).sum(), rel=1e-3), name


def test_classifies_held_out_documents(spark, larger_sample_dir):
    labels_df = queries.read_table(spark, larger_sample_dir, "labels")
    rows = (
        queries.quality_scores(spark, larger_sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row.quality == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_scores_use_full_text_and_are_independent_of_partitioning(spark):
    train_df = documents(
        spark, [(junk, prose)[n % 2](n, 20 + 10 * n) for n in range(40)]
    )
    labels_df = create_labels_df(spark, ((n, n % 2) for n in range(40)))
    network = fit_quality_network(train_df, labels_df)
    retrained = fit_quality_network(train_df.repartition(3), labels_df)
    assert all(
        (retrained.weights[name] == weight).all()
        for name, weight in network.weights.items()
    )

    texts = [
        prose(1, 3000) + junk(2, 200_000),
        junk(3, 3000) + prose(4, 200_000),
        *EDGE_CASE_TEXTS,
    ]
    scored_df = score_quality(documents(spark, texts), network)
    mostly_junk, mostly_prose, null, empty, *others = collect_sorted_by_id(
        scored_df, "quality"
    )
    assert mostly_junk < 0.5 < mostly_prose
    assert null == empty and others[-1] == others[-2]
    assert all(0 <= score <= 1 for score in (empty, *others))
    assert "Exchange" not in get_physical_plan(scored_df)


def test_scores_are_one_half_without_labels(spark):
    docs_df = documents(spark, ["some text", None])
    assert collect_sorted_by_id(
        score_quality(
            docs_df, fit_quality_network(docs_df, create_labels_df(spark, []))
        ),
        "quality",
    ) == [0.5, 0.5]


def test_sample_has_one_row_per_labelled_document_and_respects_row_limit(spark):
    docs_df = documents(spark, ["a", "a", None, "c", "d", "e"], [1, 1, 2, 3, 4, None])
    labels_df = create_labels_df(
        spark,
        [(1, 0), (1, 1), (2, 0), (2, 0), (2, 1), (3, None), (4, 7), (None, 1), (9, 1)],
    )
    assert collect_sorted_by_id(
        sample_labelled_documents(docs_df, labels_df, "quality", 10)
    ) == [(1, "a", 1), (2, "", 0)]
    assert sample_labelled_documents(docs_df, labels_df, "quality", 1).count() == 1


def test_byte_limit_drops_rows_without_truncating_text(spark):
    texts = ["é" * 50] * 40 + ["giant " * 480]
    sample_df = documents(spark, texts)
    assert (
        collect_sorted_by_id(sample_within_byte_limit(sample_df, 10_000), "text")
        == texts
    )
    assert (
        collect_sorted_by_id(sample_within_byte_limit(sample_df, 3000), "text")
        == texts[:30]
    )
