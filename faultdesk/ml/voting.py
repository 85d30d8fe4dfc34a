"""Vectorized batch inference for a fitted random forest.

MLlib traverses each tree one row at a time, which is memory-bound. Here the rows that reach a node
are stored as a bitmask, so a split is applied to a whole batch with two bitwise operations. Votes
are summed in the same order as in MLlib, so the probabilities match exactly.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


class Tree(NamedTuple):
    """A decision tree with nodes numbered level by level, left children first within each level.

    ``levels`` holds each level's internal nodes and their split indices. ``shares`` holds the
    distinct leaf class distributions, most frequent first, padded with a column of zeros because
    NumPy copies four doubles faster than three. ``digits`` holds, for each bit of an index into
    ``shares`` (most significant first), the leaves whose index has that bit set.
    """

    size: int
    levels: list[tuple[np.ndarray, np.ndarray]]
    digits: list[np.ndarray]
    shares: np.ndarray


class TreeEnsemble(NamedTuple):
    """A forest's trees and their distinct splits (``tests``), as (feature, threshold) pairs."""

    tests: np.ndarray
    trees: list[Tree]


def load_tree_ensemble(spark: SparkSession, path: str) -> TreeEnsemble:
    """Load the trees of a saved MLlib forest. Only continuous features are supported."""
    nodes = (
        spark.read.parquet(f"{path}/data")
        .selectExpr(
            "treeID AS tree",
            "nodeData.id",
            "nodeData.leftChild AS left",
            "nodeData.rightChild AS right",
            "nodeData.impurityStats AS weights",
            "nodeData.split.featureIndex AS feature",
            "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
        )
        .toArrow()
        .sort_by([("tree", "ascending"), ("id", "ascending")])
    )
    children = np.column_stack([nodes["left"], nodes["right"]])
    is_internal = children[:, 0] >= 0
    node_splits = np.column_stack([nodes["feature"], nodes["threshold"]])[is_internal]
    split_indices = np.zeros(len(nodes), np.intp)
    unique_splits, inverse = np.unique(node_splits, axis=0, return_inverse=True)
    split_indices[is_internal] = inverse.ravel()
    weights = _to_matrix(nodes["weights"].combine_chunks())
    roots = np.flatnonzero(nodes["id"].to_numpy() == 0)
    per_tree = (
        np.split(field, roots[1:]) for field in (children, split_indices, weights)
    )
    return TreeEnsemble(unique_splits, list(map(_build_level_order_tree, *per_tree)))


def probabilities(
    ensemble: TreeEnsemble, dense_exprs: Sequence[str], index_exprs: Sequence[str]
) -> Column:
    """Return an array column of class probabilities.

    The feature vector is ``dense_exprs`` followed by the one-hot features. ``index_exprs`` gives
    the indices of the one-hot features that are 1.
    """

    @F.arrow_udf("array<double>")
    def predict_batch(*inputs: pa.Array) -> pa.Array:
        arrays = [column.to_numpy() for column in inputs]
        left_masks = _evaluate_splits(
            ensemble.tests, arrays[: len(dense_exprs)], arrays[len(dense_exprs) :]
        )
        probs = _predict_probabilities(ensemble.trees, left_masks, len(arrays[0]))
        offsets = np.arange(0, probs.size + 1, probs.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, probs.ravel())

    return predict_batch(*map(F.expr, [*dense_exprs, *index_exprs]))


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def _build_level_order_tree(
    children: np.ndarray, test_of: np.ndarray, weights: np.ndarray
) -> Tree:
    is_internal = children[:, 0] >= 0
    levels, order, start = [], np.zeros(1, np.intp), 0
    while len(parents := start + np.flatnonzero(is_internal[order[start:]])):
        levels.append((parents, test_of[order[parents]]))
        start = len(order)
        order = np.append(order, children[order[parents]].T)
    leaves = np.flatnonzero(~is_internal[order])
    distributions, inverse, counts = np.unique(
        _normalize_rows(weights[order[leaves]]),
        axis=0,
        return_inverse=True,
        return_counts=True,
    )
    frequency_order = np.argsort(-counts)
    indices = np.argsort(frequency_order)[inverse.ravel()]
    leaves_by_bit = [
        leaves[(indices >> bit) & 1 == 1]
        for bit in range((len(distributions) - 1).bit_length())
    ]
    return Tree(
        len(order),
        levels,
        leaves_by_bit[::-1],
        np.pad(distributions[frequency_order], ((0, 0), (0, 1))),
    )


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    totals = sum(weights.T)
    return weights / np.where(totals == 0, 1, totals)[:, None]


def _evaluate_splits(
    splits: np.ndarray,
    dense_values: list[np.ndarray],
    category_indices: list[np.ndarray],
) -> np.ndarray:
    """Return a bitmask per split of the rows that go to the left child."""
    num_rows = len((dense_values or category_indices)[0])
    active_features = np.array(category_indices) + len(dense_values)
    left_masks = np.empty((len(splits), (num_rows + 7) // 8), np.uint8)
    for i, (feature, threshold) in enumerate(
        zip(splits[:, 0].astype(int).tolist(), splits[:, 1])
    ):
        values = (
            dense_values[feature]
            if feature < len(dense_values)
            else (active_features == feature).any(axis=0)
        )
        left_masks[i] = np.packbits(values <= threshold)
    return left_masks


def _predict_probabilities(
    trees: list[Tree], left_masks: np.ndarray, num_rows: int
) -> np.ndarray:
    # Buffers are reused across trees. ``take`` only writes in place with a non-default ``mode``.
    node_masks = np.empty(
        (max(tree.size for tree in trees), left_masks.shape[1]), np.uint8
    )
    total_votes, tree_votes = np.zeros((2, num_rows, trees[0].shares.shape[1]))
    for tree in trees:
        _traverse_tree(tree, left_masks, node_masks)
        total_votes += tree.shares.take(
            _get_leaf_indices(tree, node_masks, num_rows), 0, tree_votes, mode="clip"
        )
    return _normalize_rows(total_votes[:, :-1])


def _traverse_tree(tree: Tree, left_masks: np.ndarray, node_masks: np.ndarray) -> None:
    """Fill ``node_masks`` in place with a bitmask of the rows that reach each node."""
    node_masks[0], end = 0xFF, 1
    for parents, split_indices in tree.levels:
        start = end
        middle = end + len(parents)
        end = end + 2 * len(parents)
        left = left_masks.take(split_indices, 0, node_masks[start:middle], mode="clip")
        right = node_masks[:start].take(parents, 0, node_masks[middle:end], mode="clip")
        left &= right
        right ^= left


def _get_leaf_indices(tree: Tree, node_masks: np.ndarray, num_rows: int) -> np.ndarray:
    """Return, for each row, the index of its leaf's class distribution in ``tree.shares``."""
    indices = np.zeros(num_rows, np.min_scalar_type(len(tree.shares) - 1))
    for leaves in tree.digits:
        indices += indices
        indices += np.unpackbits(
            np.bitwise_or.reduce(node_masks.take(leaves, 0)), count=num_rows
        )
    return indices


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
