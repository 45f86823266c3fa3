"""One model's trees as NumPy arrays, for use inside a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.schemas import FEATURES

# Memory doubles with every level, and the attribution tables grow fourfold.
MAX_DEPTH = 8

# Rows times trees, and rows times conditions, per step: small enough to stay in the processor's cache.
CHUNK_CELLS = 1 << 18
CHUNK_TESTS = 1 << 16


def interleave_children(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Turn one level's left and right children into the next level."""
    return np.stack([left, right], axis=2).reshape(len(left), -1)


class Forest(NamedTuple):
    """Trees padded to the same depth, a row each, with the children of node `i` at `2i + 1` and `2i + 2`.

    A row goes right if its feature is at least the threshold, so nulls go left. Padding has a NaN
    threshold, which sends everything left. `value` and `cover` describe the bottom level.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @property
    def depth(self) -> int:
        """The number of splits from the root to a leaf."""
        return self.feature.shape[1].bit_length()

    @classmethod
    def from_table(cls, trees: pa.Table) -> "Forest":
        """Read rows of `tree_id` and `nodes`, in the order of their ids."""
        nodes = trees.sort_by("tree_id")["nodes"].combine_chunks()
        flat = nodes.flatten()
        sizes = nodes.value_lengths().to_numpy()
        roots = (np.cumsum(sizes) - sizes)[:, None]
        is_leaf = flat.field("feature").is_null().to_numpy(zero_copy_only=False)
        feature = pc.index_in(
            flat.field("feature").fill_null(FEATURES[0]), pa.array(FEATURES)
        ).to_numpy()
        threshold = flat.field("threshold").fill_null(np.nan).to_numpy()
        left, right, value, cover = (
            flat.field(name).fill_null(0).to_numpy()
            for name in ("left_node", "right_node", "leaf_value", "cover")
        )

        levels, level, is_reached = [], roots, np.ones(roots.shape, bool)
        while not (levels and is_leaf[level].all()):
            if len(levels) == MAX_DEPTH:
                raise ValueError(f"Trees may be at most {MAX_DEPTH} splits deep")
            levels.append(level)
            is_reached = interleave_children(is_reached, is_reached & ~is_leaf[level])
            level = interleave_children(
                *(
                    np.where(is_leaf[level], level, roots + side[level])
                    for side in (left, right)
                )
            )
        splits = np.hstack(levels)
        return cls(
            feature[splits].astype(np.intp),
            threshold[splits],
            value[level],
            cover[level] * is_reached,
        )

    def to_nodes(self) -> pa.ListArray:
        """The `nodes` column of a tree table, without the padding."""
        threshold = np.hstack([self.threshold, np.full(self.value.shape, np.nan)])
        is_split = ~np.isnan(threshold)
        n_trees, n_nodes = is_split.shape
        is_real = np.hstack(
            [
                np.ones((n_trees, 1), bool),
                np.repeat(is_split[:, : n_nodes // 2], 2, axis=1),
            ]
        )
        tree, node = np.nonzero(is_real)
        is_leaf = ~is_split[tree, node]
        split = np.where(is_leaf, 0, node)
        left = np.cumsum(is_real, axis=1, dtype=np.int32)[tree, 2 * split + 1] - 1
        leftmost_value = np.hstack(
            [self.value[:, :: 1 << height] for height in range(self.depth, -1, -1)]
        )
        fields = {
            "feature": pa.array(FEATURES).take(
                pa.array(self.feature[tree, split], mask=is_leaf)
            ),
            "threshold": pa.array(threshold[tree, node], mask=is_leaf),
            "left_node": pa.array(left, mask=is_leaf),
            "right_node": pa.array(left + 1, mask=is_leaf),
            "leaf_value": pa.array(leftmost_value[tree, node], mask=~is_leaf),
            "cover": pa.array(self.node_covers()[tree, node]),
        }
        offsets = np.concatenate([[0], np.cumsum(is_real.sum(axis=1))]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
        )

    def node_covers(self) -> np.ndarray:
        """The training rows that reached each node, on all levels."""
        levels = [
            self.cover.reshape(len(self.cover), 1 << level, -1).sum(axis=2)
            for level in range(self.depth + 1)
        ]
        return np.hstack(levels)

    def leaf_values(self, rows: np.ndarray) -> np.ndarray:
        """The value that each row reaches in each tree, with shape (rows, trees)."""
        return np.vstack(list(ForestEvaluator(self).leaf_values(rows)))

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The sum of all trees for each row of a (rows, features) matrix."""
        return ForestEvaluator(self).predict(rows)


class ForestEvaluator:
    """Leads rows through all trees of a forest at once, eight rows to a byte.

    Boosted trees repeat their conditions many times over, so each distinct one is tested only once for a row.
    `condition` has the number of every split's condition.
    """

    def __init__(self, forest: Forest):
        pairs = (
            np.stack([forest.feature, forest.threshold], axis=2).ravel().view(complex)
        )
        distinct, numbers = np.unique(pairs, return_inverse=True)
        self._forest = forest
        self.condition = numbers.reshape(forest.feature.shape)
        self._feature = distinct.real.astype(np.intp)
        self._threshold = distinct.imag[:, None]

    def turns(self, rows: np.ndarray) -> np.ndarray:
        """For each condition, the rows that it sends right, as packed bits."""
        by_feature = np.ascontiguousarray(rows.T)
        step = 1 + CHUNK_TESTS // max(len(rows), 1)
        parts = (
            slice(start, start + step) for start in range(0, len(self._feature), step)
        )
        return np.vstack(
            [
                np.packbits(
                    by_feature[self._feature[at]] >= self._threshold[at], axis=1
                )
                for at in parts
            ]
        )

    def _leaves(self, rows: np.ndarray) -> np.ndarray:
        turns, members = self.turns(rows), np.uint8(255)
        leaf = np.zeros((len(self.condition), len(rows)), np.uint8)
        for level in range(self._forest.depth):
            right = turns.take(
                self.condition.T[(1 << level) - 1 : (2 << level) - 1], axis=0
            )
            right &= members
            leaf += leaf
            leaf += np.unpackbits(np.bitwise_or.reduce(right), axis=1, count=len(rows))
            if level + 1 < self._forest.depth:
                members = np.hstack([members ^ right, right]).reshape(
                    2 * len(right), *right.shape[1:]
                )
        return leaf

    def leaf_values(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """The values reached by one chunk of the rows after the other, each with shape (rows, trees)."""
        value = self._forest.value
        step = max(8, CHUNK_CELLS // len(value))
        first_leaves = np.arange(0, value.size, value.shape[1])
        for chunk in np.split(rows, range(step, len(rows), step)):
            leaves = self._leaves(chunk).T.astype(np.intp, order="C")
            leaves += first_leaves
            yield value.take(leaves)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The sum of all trees for each row."""
        return np.concatenate([values.sum(axis=1) for values in self.leaf_values(rows)])
