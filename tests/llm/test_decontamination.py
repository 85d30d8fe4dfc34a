import random
import sys

import numpy as np
import pyarrow as pa
import pytest

from faultdesk.llm import queries
from faultdesk.llm.cgk import Passages
from faultdesk.llm.decontamination import find_leaks
from faultdesk.llm.passage_index import LeakRule, PassageIndex, align_passages
from faultdesk.llm.words import WordSplitter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    prose,
    words,
)

FULL_ITEM_RULE = LeakRule(excerpt_words=None)


def edit_distance(item, text, anywhere=False):
    row = [0 if anywhere else n for n in range(len(text) + 1)]
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(item, num_edits, rng):
    item = list(item)
    for position in sorted(rng.sample(range(len(item)), num_edits), reverse=True):
        item[position : position + 1] = [*words(rng.random(), 1), item[position]][
            : rng.randrange(3)
        ]
    return item


def search(items, texts, rule=LeakRule()):
    return (
        PassageIndex(list(enumerate(items)), rule).search(pa.array(texts)).to_pylist()
    )


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").coalesce(1)


def test_alignment_returns_exact_edit_distance_and_matching_span():
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 3, 500).astype(np.uint64)
    count = 400
    item_starts, window_starts = rng.integers(0, 470, (2, count))
    item_lengths, window_lengths = rng.integers(4, 16, (2, count))
    alignments = align_passages(
        Passages(tokens, item_starts, item_lengths, np.full(count, 3)),
        tokens,
        window_starts,
        window_lengths,
    )
    for n, (edits, start, end) in enumerate(alignments.T):
        item = tokens[item_starts[n] :][: item_lengths[n]]
        window = tokens[window_starts[n] :][: window_lengths[n]]
        assert min(edits, 4) == min(edit_distance(item, window, anywhere=True), 4)
        assert edits > 3 or edit_distance(item, window[start:end]) == edits


def test_meets_target_recall_at_max_allowed_edits():
    rng = random.Random(1)
    items = [words(n, 5 + n) for n in range(60)]
    edited_items = [
        apply_random_edits(item, len(item) // 5, rng)
        for _ in range(15)
        for item in items
    ]
    texts = [
        words(-n - 1, n % 7) + edited + words(n + 0.5, n % 5)
        for n, edited in enumerate(edited_items)
    ]
    leaks_per_text = search(
        map(" ".join, items), [" ".join(text) for text in texts], FULL_ITEM_RULE
    )
    detected = [
        n % 60 in [leak["item_id"] for leak in leaks]
        for n, leaks in enumerate(leaks_per_text)
    ]
    assert np.mean(detected) >= 0.97
    for text, leaks in zip(texts, leaks_per_text):
        for leak in leaks:
            item, matched_text = (
                items[leak["item_id"]],
                " ".join(text)[leak["start"] : leak["end"]],
            )
            assert (
                edit_distance(item, matched_text.split())
                == leak["edits"]
                <= len(item) // 5
            )


def test_matches_are_subset_of_brute_force_matches():
    rng = random.Random(2)
    items = [words(n, 10 + 2 * n) for n in range(12)]
    texts = [
        apply_random_edits(item, len(item) // 5 + extra_edits, rng)
        for item in items
        for extra_edits in (0, 1, 2, 3)
    ]
    leaks_per_text = search(
        map(" ".join, items), [" ".join(text) for text in texts], FULL_ITEM_RULE
    )
    for text, leaks in zip(texts, leaks_per_text):
        brute_force_ids = {
            n
            for n, item in enumerate(items)
            if edit_distance(item, text, True) <= len(item) // 5
        }
        assert {leak["item_id"] for leak in leaks} <= brute_force_ids


def test_always_finds_unedited_items_of_any_length():
    items = [prose(length, length) for length in (*range(5, 70), 129, 1000)]
    leaks_per_text = search(
        items,
        [item.upper() for item in items],
        LeakRule(recall=0.0, excerpt_words=None),
    )
    assert all(
        (n, 0) in [(leak["item_id"], leak["edits"]) for leak in leaks]
        for n, leaks in enumerate(leaks_per_text)
    )


def test_flags_excerpts_but_ignores_short_phrases_and_short_items():
    item = words(1, 60)
    texts = [
        " ".join(item[20:33]),
        " ".join(item[20:32]),
        " ".join(item[32:44]),
        "yes or no",
    ]
    assert [len(leaks) for leaks in search([" ".join(item), "yes"], texts)] == [
        1,
        0,
        0,
        0,
    ]


def test_case_folding_preserves_word_count():
    foldable_chars = [
        chr(code) for code in range(sys.maxunicode) if chr(code).casefold() != chr(code)
    ]
    texts = [f"{character} a{character}a" for character in foldable_chars]
    splitter = WordSplitter()
    word_counts = [len(splitter.locate(text)[0]) for text in texts]
    assert np.diff(splitter.split(texts).offsets).tolist() == word_counts


@pytest.mark.parametrize("block_chars", [10**6, 100])
def test_locates_leaks_in_edge_case_and_long_texts_for_any_block_size(
    spark, block_chars
):
    first = " ".join(words(1, 30))
    second = " ".join(words(2, 20))
    third = "猫は机の下で寝ている"
    items = [(1, first), (1, first), (2, second), (None, third), (4, None), (5, "")]
    long_text = f"Größe 🙂 {prose(3, 400_000)} {second}, {first}!"
    texts = [f"{first} {first}", f"「{third}」", long_text, *EDGE_CASE_TEXTS]
    result = find_leaks(
        documents(spark, texts),
        create_benchmark_df(spark, items),
        block_chars=block_chars,
    )
    rows = collect_sorted_by_id(result)
    matches = [
        [(leak.item_id, row.text[leak.start : leak.end]) for leak in row.leaks]
        for row in rows
    ]
    assert matches == [
        [(1, first)],
        [(None, third)],
        [(1, first), (2, second)],
    ] + [
        []
    ] * len(EDGE_CASE_TEXTS)
    assert rows[0].leaks[0].start == 0
    assert ("Join" in get_physical_plan(result)) == (block_chars == 100)


def test_empty_benchmark_produces_no_leaks(spark):
    assert collect_sorted_by_id(
        find_leaks(documents(spark, ["a b", None]), create_benchmark_df(spark, [])),
        "leaks",
    ) == [[], []]


def test_query_flags_documents_containing_benchmark_text(spark, larger_sample_dir):
    items = [
        row.text.lower()
        for row in queries.read_table(spark, larger_sample_dir, "benchmark").collect()
    ]
    texts = collect_sorted_by_id(
        queries.read_table(spark, larger_sample_dir, "documents"), "text"
    )
    flags = collect_sorted_by_id(
        queries.benchmark_leaks(spark, larger_sample_dir), "contaminated"
    )
    assert any(flags)
    for flagged, text in zip(flags, map(str.lower, texts), strict=True):
        if flagged:
            assert any(
                item[n : n + 40] in text
                for item in items
                for n in range(len(item) - 40)
            )
        else:
            assert not any(item in text for item in items)
