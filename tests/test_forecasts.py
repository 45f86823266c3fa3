"""Tests for forecasts, orders and explanation text whose expected results can't be expressed in SQL."""

import re
from itertools import accumulate

import pyarrow as pa
import pytest
from shelfcast.plans import forecasts, forecasts_sql
from tests import brute_force
from tests.awkward_tables import write_table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    make_daily_sales,
    run_duckdb_query,
    to_records,
)


@pytest.fixture(scope="module")
def daily_forecasts(awkward_dir):
    models = index_by_key(
        run_duckdb_query(
            "SELECT category, list(nodes) AS trees FROM model_trees GROUP BY 1",
            awkward_dir,
        ),
        "category",
    )
    return {
        row["product_id"]: brute_force.forecast_daily(
            models[row["category"]]["trees"], row, n_days=21
        )
        for row in to_records(
            run_duckdb_query(forecasts_sql.NEXT_DAY_ROWS, awkward_dir)
        )
        if row["category"] in models
    }


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_recursive_forecast_matches_reference_implementation(
    request, awkward_dir, daily_forecasts, session
):
    actual_df = forecasts.recursive_daily_forecast(
        request.getfixturevalue(session), awkward_dir
    )
    expected = [
        dict(zip(actual_df.columns, (product_id, step, *values)))
        for product_id, demand_by_day in daily_forecasts.items()
        for step, values in enumerate(
            zip(
                demand_by_day,
                demand_by_day.values(),
                accumulate(demand_by_day.values()),
            ),
            1,
        )
    ]
    assert_same_rows(actual_df, pa.Table.from_pylist(expected))


def test_draft_lists_reasons_and_prose_contains_only_forecast_numbers(scenario):
    explanations = forecasts.trend_explanation(*scenario).toArrow()
    assert_matches_sql(
        explanations.drop_columns("draft"),
        forecasts_sql.TREND_WITH_REASONS,
        scenario[1],
    )
    for row in to_records(explanations):
        lines = row["draft"].splitlines()
        prose = " ".join(line for line in lines if not line.startswith("- "))
        forecast_values = [
            row[column]
            for column in ("predicted_demand", *forecasts.BAND_COLUMNS)
            if row[column] is not None
        ]
        assert [line[2:] for line in lines if line.startswith("- ")] == row["reasons"]
        assert prose and list(map(int, re.findall(r"-?\d+", prose))) == list(
            map(round, forecast_values)
        )
