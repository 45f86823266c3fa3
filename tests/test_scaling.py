"""Physical plan checks that ensure jobs stay distributed on large, skewed tables."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfcast import settings
from shelfcast.operators import normalize
from shelfcast.operators.joins import broadcast_if_small, join_lookup
from shelfcast.operators.ordering import with_row_number, with_running_totals
from shelfcast.plans import feature_sets, forecasts, lookups, reports
from tests.helpers import (
    assert_same_rows,
    make_daily_sales,
    make_linked_tables,
    session_with_settings,
)

NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def skewed_rows(spark):
    """Return a skewed DataFrame in which about half of the rows have key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 101)
    return spark.range(20_000).select(
        "id", key.alias("key"), (xxhash64("id") % 1000).alias("value")
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark, plan_of):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    }
    df = skewed_rows(session_with_settings(spark, NO_BROADCASTS | small_partition_conf))
    totals_df = (
        join_lookup(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .sum("value", "count")
    )
    totals_df.collect()
    assert "SortMergeJoin(skew=true)" in plan_of(totals_df)


@pytest.mark.parametrize(("bound", "is_broadcast"), [(10_000, True), (100, False)])
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, plan_of, bound, is_broadcast
):
    session = session_with_settings(
        spark, NO_BROADCASTS | {settings.MAX_BROADCAST_BYTES.key: bound}
    )
    joined_df = join_lookup(
        session.range(1000), broadcast_if_small(session.range(100)), "id"
    )
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast


def test_distributed_row_number_matches_global_window(cramped_spark):
    df = skewed_rows(cramped_spark)
    order_by = [desc("value"), asc("id")]
    expected_df = df.withColumn("n", row_number().over(Window.orderBy(*order_by)))
    assert_same_rows(with_row_number(df, order_by, "n"), expected_df)


def test_running_totals_accumulate_across_partitions(cramped_spark):
    df = skewed_rows(cramped_spark)
    key_window = Window.partitionBy("key")
    expected_columns = {
        "position": row_number().over(key_window.orderBy("id")),
        "running_total": F.sum("value").over(key_window.orderBy("id")),
        "n_rows": count("*").over(key_window),
    }
    assert_same_rows(
        with_running_totals(df, "key", ["id"], "value"),
        df.withColumns(expected_columns),
    )


def test_oversized_product_is_split_across_partitions(spark, tables_dir):
    session = session_with_settings(
        spark, NO_BROADCASTS | {settings.MAX_SERIES_ROWS.key: 50}
    )
    df = feature_sets.features_per_product(
        session, tables_dir(**make_linked_tables(make_daily_sales([1] * 3028)))
    )
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 1000


def test_catalogue_join_and_windows_share_one_shuffle(spark, small_dir, plan_of):
    plan = plan_of(
        forecasts.saved_model_scores(
            session_with_settings(spark, NO_BROADCASTS), small_dir
        )
    )
    # Expect one shuffle each for the sales and the catalogue, and one Python UDF evaluation.
    assert (
        plan.count("Exchange hashpartitioning(product_id"),
        plan.count("ArrowEvalPython"),
    ) == (2, 1)


def test_next_day_features_shuffle_only_latest_rows_per_product(
    spark, small_dir, plan_of
):
    assert re.search(
        r"WindowGroupLimit .* 28, Partial",
        plan_of(forecasts.next_day_features(spark, small_dir)),
    )


def test_scan_pushes_down_product_filter_and_prunes_columns(spark, small_dir, plan_of):
    plan = plan_of(
        lookups.seasonality_profile(spark, small_dir, product_id="P1"), "formatted"
    )
    assert "EqualTo(product_id,P1)" in plan
    assert (
        "ReadSchema: struct<product_id:string,sale_date:date,qty_sold:bigint>" in plan
    )


@pytest.mark.parametrize(
    "job",
    [lookups.answer_tool_requests, lookups.risk_by_category, reports.monthly_growth],
)
def test_reports_avoid_python_udfs_and_cartesian_joins(
    cramped_spark, awkward_dir, plan_of, job
):
    assert not re.search(
        "Python|CartesianProduct|NestedLoopJoin",
        plan_of(job(cramped_spark, awkward_dir)),
    )


def test_daily_context_uses_hash_aggregate_and_matches_mode_fallback(
    spark, awkward_dir, plan_of, monkeypatch
):
    feed_df = spark.read.parquet(f"{awkward_dir}/store_feed.parquet")
    aggregated_df = normalize.aggregate_product_days(feed_df)
    assert not re.search("ObjectHashAggregate|SortAggregate", plan_of(aggregated_df))
    monkeypatch.setattr(normalize, "MAX_TALLIED_LABELS", 1)
    assert "mode(" in plan_of(normalize.aggregate_product_days(feed_df))
    assert_same_rows(aggregated_df, normalize.aggregate_product_days(feed_df))


@pytest.mark.parametrize(
    "job", [reports.monthly_growth, feature_sets.features_per_product]
)
def test_window_parallelism_scales_with_sales_row_count(spark, tables_dir, job):
    n_products = 3 * spark.sparkContext.defaultParallelism + 8
    sales = [
        row
        for n in range(n_products)
        for row in make_daily_sales(range(40), f"P{n}", first_id=40 * n)
    ]
    data_dir = tables_dir(**make_linked_tables(sales))
    result_df = job(
        session_with_settings(spark, {settings.WINDOW_ROWS_PER_TASK.key: 40}), data_dir
    )
    assert result_df.rdd.getNumPartitions() == n_products
    assert_same_rows(result_df, job(spark, data_dir))
