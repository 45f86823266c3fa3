"""Tests comparing executor-side tree computations with brute-force reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_type
from shelfcast.models.forest import Forest, ForestEvaluator
from shelfcast.models.shapley import explainer
from shelfcast.schemas import FEATURES, TREE_NODES
from tests import brute_force
from tests.awkward_tables import random_tree


def make_forest(trees: list[list[dict]]) -> Forest:
    nodes = pa.array(trees, to_arrow_type(TREE_NODES))
    return Forest.from_table(pa.table({"tree_id": range(len(trees)), "nodes": nodes}))


def random_examples(seed: int, n_rows: int = 300) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    X = rng.integers(0, 9, (n_rows, len(FEATURES))).astype(float)
    return X, X[:, 0] * X[:, 3] - 4 * X[:, 7] + rng.normal(0, 3, n_rows)


@pytest.mark.parametrize("depth", [0, 1, 3, 5, 8])
def test_shap_values_match_brute_force(depth):
    rng = random.Random(depth)
    trees = [random_tree(rng, depth) for _ in range(3)]
    rows = [
        {name: rng.choice([None, *range(13)]) for name in FEATURES} for _ in range(4)
    ]
    shap_values = explainer(make_forest(trees))(
        np.array([list(row.values()) for row in rows], float)
    )
    assert shap_values == pytest.approx(
        np.array([brute_force.compute_shap_values(trees, row) for row in rows]),
        abs=1e-11,
    )


@pytest.mark.parametrize("depth", [0, 1, 5, 8])
def test_split_conditions_shared_across_trees_are_evaluated_once(depth):
    rng = random.Random(depth)
    trees = [random_tree(rng, depth) for _ in range(3)]
    rows = [
        {name: rng.choice([None, *range(13)]) for name in FEATURES} for _ in range(1001)
    ]
    X = np.array([list(row.values()) for row in rows], float)
    replicated_forest = make_forest(trees * 100)
    assert np.array_equal(
        ForestEvaluator(replicated_forest).turns(X),
        ForestEvaluator(make_forest(trees)).turns(X),
    )
    assert replicated_forest.predict(X) == pytest.approx(
        [100 * brute_force.predict(trees, row) for row in rows]
    )


def fit_exhaustive_tree(
    X: np.ndarray, residual: np.ndarray, depth: int, min_leaf_rows: int
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return each row's leaf mean."""
    split_masks = [column < value for column in X.T for value in np.unique(column)]
    split_masks = [
        left
        for left in split_masks
        if min_leaf_rows <= left.sum() <= len(left) - min_leaf_rows
    ]
    fitted = np.full(len(residual), residual.mean())
    if depth and split_masks:
        left = min(
            split_masks,
            key=lambda left: sum(
                mask.sum() * residual[mask].var() for mask in (left, ~left)
            ),
        )
        for mask in (left, ~left):
            fitted[mask] = fit_exhaustive_tree(
                X[mask], residual[mask], depth - 1, min_leaf_rows
            )
    return fitted
