"""Tests that approximate jobs stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, count, lit

from shelfcast.operators import splits
from shelfcast.plans import forecasts, quality, quality_sql, reports, reports_sql
from tests.helpers import index_by_key, run_duckdb_query, to_records


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    estimated = index_by_key(
        quality.feed_profile_approx(spark, data_dir), "month_start"
    )
    exact = index_by_key(
        run_duckdb_query(quality_sql.EXACT_MONTHLY_PROFILE, data_dir), "month_start"
    )
    assert estimated.keys() == exact.keys()
    for month, row in exact.items():
        assert estimated[month]["n_rows"] == row["n_rows"]
        for column in ("n_products", "n_stores", "n_product_days"):
            assert estimated[month][column] == pytest.approx(
                row[column], rel=0.05, abs=2
            )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    estimated = index_by_key(
        reports.demand_quantiles_approx(spark, data_dir), "category", "is_holiday_promo"
    )
    exact = index_by_key(
        run_duckdb_query(reports_sql.SORTED_QUANTITIES, data_dir),
        "category",
        "is_holiday_promo",
    )
    assert estimated.keys() == exact.keys()
    for group, row in estimated.items():
        quantities = exact[group]["sold"]
        assert row["n_rows"] == len(quantities)
        for column, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            assert row[column] in quantities
            assert (
                bisect_left(quantities, row[column])
                <= (quantile + 0.005) * len(quantities) + 1
            )
            assert (
                bisect_right(quantities, row[column])
                >= (quantile - 0.005) * len(quantities) - 1
            )


def test_sampled_importance_is_within_tolerance_and_exact_when_fully_sampled(
    spark, data_dir
):
    estimated = index_by_key(
        forecasts.global_importance_approx(spark, data_dir), "category", "feature"
    )
    exact = index_by_key(
        forecasts.global_importance(spark, data_dir).filter("scope = 'category'"),
        "category",
        "feature",
    )
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        assert (row["n_rows"], row["n_explained"]) == (
            exact[key]["n_rows"],
            min(exact[key]["n_rows"], 5000),
        )
        max_importance = max(
            other["importance"]
            for other in exact.values()
            if other["category"] == row["category"]
        )
        tolerance = (
            {"abs": 1e-9}
            if row["n_explained"] == row["n_rows"]
            else {"rel": 0.1, "abs": 0.01 * max_importance}
        )
        assert row["importance"] == pytest.approx(exact[key]["importance"], **tolerance)


def test_sample_depends_on_seed_but_not_row_order_or_size_estimates(spark):
    sales_df = spark.range(3000).select(
        col("id").alias("sale_id"), (col("id") < 20).alias("is_rare")
    )
    sizes_df = sales_df.groupBy("is_rare").agg(count("*").alias("n_rows"))
    wrong_sizes_df = sizes_df.filter("NOT is_rare").withColumn("n_rows", lit(10**9))

    def sample_ids(df, seed, estimated_sizes_df=sizes_df):
        return {
            row["sale_id"]
            for row in to_records(
                splits.sample_per_key(df, "is_rare", 100, seed, estimated_sizes_df)
            )
        }

    baseline_ids = sample_ids(sales_df, seed=1)
    assert len(baseline_ids) == 120
    assert (
        baseline_ids
        == sample_ids(sales_df.repartition(3), seed=1)
        == sample_ids(sales_df, 1, wrong_sizes_df)
        != sample_ids(sales_df, seed=2)
    )
