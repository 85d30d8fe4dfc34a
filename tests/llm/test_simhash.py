import random
import re

import numpy as np
import pytest
import xxhash

from faultdesk.llm import queries
from faultdesk.llm.hamming_join import BinaryTrie, build_similarity_edges
from faultdesk.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, prose


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[n : n + 3] for n in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    return {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= max_distance
    }


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def generate_clustered_fingerprints(seed):
    """Generate chains of near-duplicate fingerprints, one dense cluster and boundary values."""
    rng = random.Random(seed)
    fingerprints = {0, 1, 2**63, 2**63 - 1, 2**64 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(
                value := value
                ^ sum(1 << rng.randrange(63) for _ in range(rng.randint(1, 3))) % 2**64
            )
    varying_bits = rng.sample(range(64), 14)
    return sorted(
        fingerprints
        | {
            value ^ sum(1 << bit for bit in rng.sample(varying_bits, 4))
            for _ in range(300)
        }
    )


@pytest.mark.parametrize("budget", [0, 1, 2, 3, 7, 64])
def test_trie_yields_each_pair_within_hamming_distance_once(budget):
    fingerprints = generate_clustered_fingerprints(budget)
    trie = BinaryTrie(np.array(fingerprints, np.uint64))
    batches = trie.close_leaves(np.arange(len(fingerprints) - 1), budget)
    actual_pairs = [
        (fingerprints[min(pair)], fingerprints[max(pair)])
        for batch in batches
        for pair in zip(*batch)
    ]
    assert sorted(actual_pairs) == sorted(
        find_pairs_within_distance(fingerprints, budget)
    )


@pytest.mark.parametrize("subtrie_size", [None, 150, 5])
def test_connected_components_are_independent_of_subtrie_size(spark, subtrie_size):
    fingerprints = generate_clustered_fingerprints(1)
    signed_rows = [(value - (value >> 63 << 64),) for value in fingerprints]
    edges_df = build_similarity_edges(
        spark.createDataFrame(signed_rows, "fingerprint long").coalesce(2),
        2,
        subtrie_size,
    )
    edges = [(a % 2**64, b % 2**64) for a, b in edges_df.collect()]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )


def test_groups_match_all_pairs_comparison(spark, sample_dir, tmp_path):
    long_text = prose(1, 3000)
    texts = collect_sorted_by_id(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    texts += [
        *EDGE_CASE_TEXTS,
        prose(2, 40_000),
        long_text.upper(),
        *(f"{long_text} and {n}" for n in range(6)),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    fingerprints = [compute_reference_fingerprint(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a in ids
        for b in range(a)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    expected = [
        (n, f"{fingerprints[n]:016x}", component_id)
        for n, component_id in find_connected_components(ids, edges).items()
    ]
    assert (
        collect_sorted_by_id(queries.simhash_groups(spark, str(tmp_path))) == expected
    )


def test_keeps_one_row_per_group_with_null_ids_and_duplicate_rows(spark):
    rows = [
        (None, "a"),
        (4, "a"),
        (4, "a"),
        (5, "A"),
        (None, "b"),
        (None, "b"),
        (4, "c"),
        (8, None),
        (7, ""),
    ]
    ids, texts = zip(*rows)
    docs_df = documents(spark, texts, ids)
    groups = (
        find_near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
    )
    assert sorted(map(tuple, groups), key=str) == sorted(
        zip(ids, [4, 4, 4, 4, None, None, 4, 7, 7]), key=str
    )
    deduplicated_rows = sorted(
        drop_near_duplicates(docs_df).collect(), key=lambda row: row.text
    )
    assert deduplicated_rows == [(7, ""), (4, "a"), (None, "b"), (4, "c")]
