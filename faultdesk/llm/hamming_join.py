"""Hamming-distance similarity join on 64-bit fingerprints, using a binary trie self-join.

The join traverses pairs of trie nodes and prunes a pair once the Hamming distance between their
prefixes exceeds the threshold. To distribute the work, the trie is partitioned into subtries of
bounded size, with deeper splits in dense regions. One stage traverses the top trie above the split
points to find candidate pairs of subtries within the threshold. Each candidate pair is then
traversed independently down to its leaves.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64
# Bounds on the target leaves per subtrie, which is chosen small enough to keep all tasks busy.
_SMALLEST_SUBTRIE = 1 << 12
_LARGEST_SUBTRIE = 1 << 18
# Number of leaves sampled per full subtrie to estimate the split points.
_PROBES_PER_SUBTRIE = 64
# Number of node pairs that a task processes per batch.
_PAIRS_PER_STEP = 1 << 15

_PREFIX_MASKS = np.array(
    [
        2**FINGERPRINT_BITS - 2 ** (FINGERPRINT_BITS - depth)
        for depth in range(FINGERPRINT_BITS + 1)
    ],
    np.uint64,
)

Pairs = tuple[np.ndarray, np.ndarray]


def build_similarity_edges(
    fingerprints_df: DataFrame, max_distance: int, subtrie_size: int | None = None
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect fingerprints within ``max_distance`` bits.

    ``fingerprints_df`` must have one deduplicated bigint column, ``fingerprint``, and is scanned
    several times. Every matching pair is found, but each task emits only a spanning forest, which
    preserves the connected components. ``subtrie_size`` affects partitioning, never connectivity.
    """
    spark = fingerprints_df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if subtrie_size is None:
        subtrie_size = min(
            max(fingerprints_df.count() // num_partitions, _SMALLEST_SUBTRIE),
            _LARGEST_SUBTRIE,
        )
    top_trie = _build_top_trie(fingerprints_df, subtrie_size)

    @F.arrow_udf("long")
    def get_subtrie_id(values: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(top_trie.leaves, _to_uint64(values), side="right") - 1
        )

    def find_subtrie_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield pa.record_batch({"low": ids, "high": ids})
            for a, b in top_trie.close_leaves(
                ids[ids < len(top_trie.leaves) - 1], max_distance
            ):
                yield pa.record_batch(
                    {"low": np.minimum(a, b), "high": np.maximum(a, b)}
                )

    def join_subtrie_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in zip(batch["low_leaves"], batch["high_leaves"]):
                a, b = _join_subtries(
                    _to_uint64(low.values), _to_uint64(high.values), max_distance
                )
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    subtries_df = fingerprints_df.groupBy(get_subtrie_id("fingerprint")).agg(
        F.collect_list("fingerprint")
    )
    return (
        spark.range(len(top_trie.leaves))
        .mapInArrow(find_subtrie_pairs, "low long, high long")
        .join(subtries_df.toDF("low", "low_leaves"), "low")
        .repartition(num_partitions, "high")
        .join(subtries_df.toDF("high", "high_leaves"), "high")
        .mapInArrow(join_subtrie_pairs, "a long, b long")
    )


class BinaryTrie:
    """A path-compressed trie over a sorted, prefix-free set of bit strings.

    Each string is the first ``depth`` bits of an unsigned value. The ``n`` leaves are stored first,
    then the ``n - 1`` branch nodes. Branch ``i`` is where leaves ``i`` and ``i + 1`` diverge.
    """

    def __init__(
        self, leaves: np.ndarray, depths: np.ndarray | int = FINGERPRINT_BITS
    ) -> None:
        self.leaves = leaves
        branch_depths = FINGERPRINT_BITS - np.searchsorted(
            ~_PREFIX_MASKS[::-1], leaves[:-1] ^ leaves[1:]
        )
        self._masks = _PREFIX_MASKS[
            np.append(np.broadcast_to(depths, len(leaves)), branch_depths)
        ]
        self._prefixes = np.append(leaves, leaves[:-1]) & self._masks

        # A node's parent is the deeper of the two branch nodes adjacent to its leaf range.
        first_leaf = np.searchsorted(leaves, self._prefixes)
        last_leaf = (
            np.searchsorted(leaves, self._prefixes | ~self._masks, side="right") - 1
        )
        boundary_depths = np.concatenate([[-1], branch_depths, [-1]])
        left_children = np.flatnonzero(
            boundary_depths[last_leaf + 1] > boundary_depths[first_leaf]
        )
        right_children = np.flatnonzero(
            boundary_depths[last_leaf + 1] < boundary_depths[first_leaf]
        )
        self._children = np.empty((2, len(branch_depths)), np.int64)
        self._children[0, last_leaf[left_children]] = left_children
        self._children[1, first_leaf[right_children] - 1] = right_children

    def close_leaves(self, branches: np.ndarray, max_distance: int) -> Iterator[Pairs]:
        """Yield batches of leaf pairs within ``max_distance`` that diverge at one of ``branches``.

        The traversal is depth-first, so memory use does not grow with the number of pairs.
        """
        num_leaves = len(self.leaves)
        stack = list(_iter_pair_batches(*self._children[:, branches]))
        while stack:
            a, b = stack.pop()
            diff_bits = (self._prefixes[a] ^ self._prefixes[b]) & self._masks[a]
            in_range = np.flatnonzero(
                np.bitwise_count(diff_bits & self._masks[b]) <= max_distance
            )
            a, b = np.maximum(a, b)[in_range], np.minimum(a, b)[in_range]
            is_leaf_pair = a < num_leaves
            if is_leaf_pair.any():
                yield a[is_leaf_pair], b[is_leaf_pair]
                a, b = a[~is_leaf_pair], b[~is_leaf_pair]
            # Expand the shallower branch node, so that both nodes stay at a similar depth.
            swap = (b >= num_leaves) & (self._masks[b] < self._masks[a])
            to_expand = np.where(swap, b, a)
            unexpanded = np.where(swap, a, b)
            children = self._children.take(to_expand - num_leaves, axis=1).ravel()
            stack.extend(_iter_pair_batches(children, np.tile(unexpanded, 2)))


def _build_top_trie(fingerprints_df: DataFrame, subtrie_size: int) -> BinaryTrie:
    """Build the top trie, whose leaves are the subtrie roots and cover the whole key space.

    Only the prefixes of oversized nodes are collected to the driver. At each depth, their number is
    at most the fingerprint count divided by ``subtrie_size``.
    """
    sample_interval = max(1, subtrie_size // _PROBES_PER_SUBTRIE)
    counts_df = (
        fingerprints_df.filter(f"pmod(xxhash64(fingerprint), {sample_interval}) = 0")
        .selectExpr(
            "fingerprint", f"explode(sequence(0, {FINGERPRINT_BITS - 1})) AS depth"
        )
        .groupBy(
            "depth",
            F.expr(f"IF(depth = 0, 0, fingerprint >>> ({FINGERPRINT_BITS} - depth))"),
        )
        .count()
    )
    oversized = {
        tuple(row[:2])
        for row in counts_df.filter(
            f"count * {sample_interval} > {subtrie_size}"
        ).collect()
    }
    children = {
        (depth + 1, 2 * prefix + bit) for depth, prefix in oversized for bit in (0, 1)
    }
    roots = (children | {(0, 0)}) - oversized
    starts, depths = zip(
        *sorted(
            (prefix << (FINGERPRINT_BITS - depth), depth) for depth, prefix in roots
        )
    )
    return BinaryTrie(np.array(starts, np.uint64), np.array(depths))


def _join_subtries(low: np.ndarray, high: np.ndarray, max_distance: int) -> Pairs:
    """Return a spanning forest of the matches between two subtries, or within one passed twice."""
    trie = BinaryTrie(np.union1d(low, high))
    is_self_join = len(trie.leaves) == len(low)
    branches = np.arange(len(low) - 1) if is_self_join else np.array([len(low) - 1])
    parents = np.arange(len(trie.leaves))
    for a, b in trie.close_leaves(branches, max_distance):
        while ((roots := parents[np.stack([a, b])])[0] != roots[1]).any():
            np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
            while (parents != (grandparents := parents[parents])).any():
                parents = grandparents
    non_roots = np.flatnonzero(parents != np.arange(len(parents)))
    return trie.leaves[non_roots], trie.leaves[parents[non_roots]]


def _iter_pair_batches(left: np.ndarray, right: np.ndarray) -> Iterator[Pairs]:
    for start in range(0, len(left), _PAIRS_PER_STEP):
        yield left[start : start + _PAIRS_PER_STEP], right[
            start : start + _PAIRS_PER_STEP
        ]


def _to_uint64(values: pa.Array) -> np.ndarray:
    return values.to_numpy().view(np.uint64)
