"""Exact Shapley values of tree predictions, computed for a batch of rows within a task.

The value function follows Lundberg, Erion and Lee, "Consistent Individualized Feature Attribution for Tree
Ensembles" (2018): a split on an unknown feature takes the cover-weighted average of its children.

A leaf's contribution depends only on a row's decisions at the few splits above that leaf. Contributions
are therefore precomputed for every decision pattern, and each row needs only table lookups.
"""

from collections.abc import Callable

import numpy as np

from shelfcast.models.forest import Forest, ForestEvaluator
from shelfcast.schemas import FEATURES

# Rows in a batch share a tree's merged lookup tables. Chunks are sized so that summation stays in the CPU cache.
BATCH_ROWS = 16_384
CHUNK_ROWS = 1024


def _build_contribution_tables(forest: Forest) -> np.ndarray:
    """Precompute contributions with shape (trees, deepest splits x decision patterns, features)."""
    depth = forest.depth
    n_leaves = forest.value.shape[1]
    path = ((np.arange(n_leaves)[:, None] + n_leaves) >> np.arange(depth, -1, -1)) - 1
    level_bit = 1 << np.arange(depth - 1, -1, -1)
    mismatch_bits = np.arange(n_leaves)[:, None] ^ np.arange(n_leaves)

    # A Shapley value is the integral, over p from 0 to 1, of a feature's marginal contribution when each other
    # feature is known with probability p. For one leaf this is a polynomial, so Gauss quadrature is exact.
    points, weights = np.polynomial.legendre.leggauss((depth + 1) // 2)
    probability = (points[:, None, None, None] + 1) / 2
    weights = weights / 2

    tables = []
    for feature, cover, value in zip(
        forest.feature[:, path[:, :-1]], forest.node_covers()[:, path], forest.value
    ):
        # Merge splits on the same feature into the one closest to the root.
        same_feature = feature[:, :, None] == feature[:, None, :]
        same_feature &= (same_feature.argmax(axis=2) == np.arange(depth))[:, :, None]
        cover_fraction = cover[:, 1:] / np.maximum(cover[:, :-1], 1)
        if_unknown = np.where(same_feature, cover_fraction[:, None, :], 1).prod(axis=2)[
            :, None, :
        ]
        if_known = (
            mismatch_bits[:, :, None] & (same_feature @ level_bit)[:, None, :]
        ) == 0

        factors = if_unknown + (if_known - if_unknown) * probability
        other_factors = factors.prod(axis=3, keepdims=True) / np.where(
            factors == 0, 1, factors
        )
        per_split = (
            value[:, None, None]
            * (if_known - if_unknown)
            * np.einsum("q,qlps->lps", weights, other_factors)
        )
        per_feature = per_split @ np.eye(len(FEATURES))[feature]
        tables.append(
            (per_feature[0::2] + per_feature[1::2]).reshape(-1, len(FEATURES))
        )
    return np.array(tables)


def _contribution_lookups(
    table: np.ndarray, decisions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tree's lookup table and the indices, with shape (lookups, rows), of the entries to sum for each row.

    `decisions` holds each row's branch at each split. Sibling nodes are merged into one table over all decisions
    above and below them, needing a single lookup, as long as that table has fewer entries than there are rows.
    """
    n_nodes = (len(decisions) + 1) // 2
    n_subtree_patterns = 2
    n_rows = decisions.shape[1]
    decisions = decisions.astype(np.min_scalar_type(max(n_rows, 2 * n_nodes)))
    subtree_pattern = decisions[n_nodes - 1 :]
    while n_nodes > 1 and n_nodes * n_subtree_patterns**2 < n_rows:
        n_nodes //= 2
        left, right = table.reshape(
            n_nodes, 2, 2 * n_nodes, n_subtree_patterns, -1
        ).swapaxes(0, 1)
        table = np.repeat(left[:, :, :, None], n_subtree_patterns, axis=3)
        table += right[:, :, None]
        subtree_pattern = (
            decisions[n_nodes - 1 : 2 * n_nodes - 1] * n_subtree_patterns
            + subtree_pattern[0::2]
        ) * n_subtree_patterns + subtree_pattern[1::2]
        n_subtree_patterns = 2 * n_subtree_patterns**2
    path_pattern = np.zeros_like(decisions[:1])
    while len(path_pattern) < n_nodes:
        path_pattern = np.repeat(
            path_pattern
            + path_pattern
            + decisions[len(path_pattern) - 1 : 2 * len(path_pattern) - 1],
            2,
            axis=0,
        )
    indices = (path_pattern * n_subtree_patterns + subtree_pattern).astype(np.intp)
    indices += np.arange(n_nodes)[:, None] * (n_nodes * n_subtree_patterns)
    return table.reshape(-1, len(FEATURES)), indices


def explainer(forest: Forest) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps feature rows to their prediction, base value and per-feature contributions."""
    evaluator = ForestEvaluator(forest)
    tables = _build_contribution_tables(forest)
    base_value = np.average(forest.value, weights=forest.cover, axis=1).sum()
    has_zero_cover = forest.cover[:, 0::2] + forest.cover[:, 1::2] == 0
    tables[np.repeat(has_zero_cover, forest.value.shape[1], axis=1)] = 0

    def compute_contributions(rows: np.ndarray) -> np.ndarray:
        decisions = evaluator.turns(rows)
        totals = np.zeros(rows.shape)
        for conditions, tree_table in zip(evaluator.condition, tables):
            table, indices = _contribution_lookups(
                tree_table,
                np.unpackbits(decisions[conditions], axis=1, count=len(rows)),
            )
            for start in range(0, len(rows), CHUNK_ROWS):
                partial_sums = table.take(
                    indices[:, start : start + CHUNK_ROWS], axis=0
                )
                # Sum siblings first, in the same order as a merged table, so results don't depend on the batch size.
                while len(partial_sums) > 1:
                    partial_sums = partial_sums[0::2] + partial_sums[1::2]
                totals[start : start + CHUNK_ROWS] += partial_sums[0]
        return totals

    def explain(rows: np.ndarray) -> np.ndarray:
        contributions = [
            compute_contributions(rows[start : start + BATCH_ROWS])
            for start in range(0, len(rows), BATCH_ROWS)
        ]
        return np.column_stack(
            [
                evaluator.predict(rows),
                np.full(len(rows), base_value),
                np.vstack(contributions),
            ]
        )

    return explain
