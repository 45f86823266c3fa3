"""Brute-force reference implementations of tree prediction, SHAP values and daily forecasts, used as test oracles."""

import statistics
from datetime import timedelta
from functools import cache
from itertools import combinations
from math import comb

from shelfcast.schemas import FEATURES


def expected_tree_value(
    nodes: list[dict], row: dict, known_features=FEATURES, node_index: int = 0
) -> float:
    node = nodes[node_index]
    if node.get("feature") is None:
        return node["leaf_value"]
    children = node["left_node"], node["right_node"]
    if node["feature"] not in known_features:
        return (
            sum(
                expected_tree_value(nodes, row, known_features, child)
                * nodes[child]["cover"]
                for child in children
            )
            / node["cover"]
        )
    value = row[node["feature"]]
    return expected_tree_value(
        nodes,
        row,
        known_features,
        children[0] if value is None or value < node["threshold"] else children[1],
    )


def predict(trees: list[list[dict]], row: dict, known_features=FEATURES) -> float:
    return sum(expected_tree_value(nodes, row, known_features) for nodes in trees)


def compute_shap_values(trees: list[list[dict]], row: dict) -> list[float]:
    """Return the prediction, the base value and each feature's Shapley value, by enumerating all feature subsets."""
    predict_subset = cache(lambda subset: predict(trees, row, subset))
    n = len(FEATURES)

    def compute_contribution(feature: str) -> float:
        other_features = set(FEATURES) - {feature}
        subsets = [
            frozenset(subset)
            for size in range(n)
            for subset in combinations(other_features, size)
        ]
        return sum(
            (predict_subset(subset | {feature}) - predict_subset(subset))
            / (n * comb(n - 1, len(subset)))
            for subset in subsets
        )

    return [
        predict_subset(FEATURES),
        predict_subset(frozenset()),
        *map(compute_contribution, FEATURES),
    ]


def forecast_daily(
    trees: list[list[dict]], initial_features: dict, n_days: int
) -> dict:
    """Return a recursive forecast by date. `initial_features` is a next-day feature row with its `recent` quantities."""
    series = list(initial_features["recent"])
    forecast = {}
    for day in (
        initial_features["forecast_date"] + timedelta(step) for step in range(n_days)
    ):
        dynamic_features = {
            "month": day.month,
            "week_of_year": day.isocalendar().week,
            "lag_1_week": series[-7],
            "lag_4_week": series[-28],
            "rolling_avg_4w": statistics.mean(series[-28:]),
            "rolling_std_4w": statistics.stdev(series[-28:]),
        }
        forecast[day] = predict(trees, initial_features | dynamic_features)
        series.append(forecast[day])
    return forecast
