"""Tests for lag features, label encoders, the saved feature matrix and train/test splits."""

import json
import random
import statistics
from datetime import date
from pathlib import Path

import pytest
from pyarrow import parquet
from pyspark.sql.types import ByteType

from shelfcast.functions import windows
from shelfcast.operators import encoders, splits
from shelfcast.plans import feature_sets, forecasts
from shelfcast.sources.scratch import CHECKPOINT_SETTING
from shelfcast.sources.tables import Tables
from tests.helpers import (
    assert_same_rows,
    index_by_key,
    make_daily_sales,
    make_linked_tables,
    to_records,
)

LAG_COLUMNS = ("lag_1_week", "lag_4_week", "rolling_avg_4w", "rolling_std_4w")


def compute_expected_lags(history: list[int]) -> list:
    window = history[-28:]
    if len(window) < 7:
        return [None] * len(LAG_COLUMNS)
    return [
        window[-7],
        window[0] if len(window) == 28 else None,
        statistics.mean(window),
        statistics.stdev(window),
    ]


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_lags_use_only_preceding_rows_and_keep_precision_after_large_values(
    request, tables_dir, session
):
    rng = random.Random(5)
    quantities = [rng.choice([-(2**31), 2**31, 2**45, 3, 0]) for _ in range(100)]
    quantities += (
        [2**40] * 40 + [2**40 + rng.randrange(3) for _ in range(40)] + [7] * 30 + [8]
    )
    spark = request.getfixturevalue(session)
    data_dir = tables_dir(**make_linked_tables(make_daily_sales(quantities)))

    rows = index_by_key(feature_sets.lag_rolling_features(spark, data_dir), "sale_id")
    (rows[len(quantities) + 1],) = to_records(
        forecasts.next_day_features(spark, data_dir)
    )
    for i in range(len(quantities) + 1):
        for column, expected in zip(LAG_COLUMNS, compute_expected_lags(quantities[:i])):
            assert rows[i + 1][column] == (
                expected and pytest.approx(expected, rel=1e-14, abs=0)
            )


@pytest.mark.parametrize("largest", [2**24 - 1, 2**24, 2**31])
def test_rolling_stddev_uses_wide_decimals_only_for_large_values(
    spark, tables_dir, monkeypatch, largest
):
    if largest < 2**24:
        # Replace the wide type with ByteType so that any use of it overflows.
        monkeypatch.setattr(windows, "WIDE_INTEGER", ByteType())
    quantities = [largest, 0] * 15 + [largest] * 30 + [largest - 1, 3]
    data_dir = tables_dir(**make_linked_tables(make_daily_sales(quantities)))
    rows = index_by_key(feature_sets.lag_rolling_features(spark, data_dir), "sale_id")
    for i in range(7, len(quantities)):
        assert rows[i + 1]["rolling_std_4w"] == pytest.approx(
            compute_expected_lags(quantities[:i])[3], rel=1e-14, abs=0
        )


def test_feature_matrix_starts_after_four_weeks_and_is_saved_with_encoders(
    spark, tables_dir, store
):
    tables = make_linked_tables(make_daily_sales(range(1, 61)))
    tables["sales_context"][0]["weather_condition"] = None
    tables["sales_context"][1]["weather_condition"] = "Rainy"
    first_row = (
        feature_sets.feature_matrix_build(spark, tables_dir(**tables), store.root)
        .sort("sale_id")
        .first()
    )
    assert (
        first_row.sale_date,
        first_row.week_of_year,
        first_row.weather_encoded,
        first_row.target,
    ) == (date(2023, 1, 29), 4, 1, 29)

    version = store.current()
    assert version.notes[feature_sets.MATRIX_TABLE]["n_rows"] == 32
    (encoders_path,) = Path(version.paths(encoders.ENCODERS_TABLE)[0]).glob("*.json")
    assert json.loads(encoders_path.read_text()) == {
        "weather_condition": {
            "classes": ["Rainy", "Sunny", "unknown"],
            "mapping": {"Rainy": 0, "Sunny": 1, "unknown": 2},
        },
        "category": {"classes": ["Toys"], "mapping": {"Toys": 0}},
    }


def test_single_product_matrix_matches_features_per_product(spark, awkward_dir):
    product_matrix = feature_sets.feature_matrix_build(
        spark, awkward_dir, product_id="P10"
    ).toArrow()
    assert set(product_matrix["category_encoded"].to_pylist()) == {0}
    assert_same_rows(
        feature_sets.features_per_product(spark, awkward_dir).filter(
            "product_id = 'P10'"
        ),
        product_matrix,
    )


def test_append_is_idempotent_and_does_not_rewrite_files(spark, awkward_dir, store):
    first_df = feature_sets.feature_matrix_append(spark, awkward_dir, store.root)
    second_df = feature_sets.feature_matrix_append(spark, awkward_dir, store.root)
    assert_same_rows(second_df, first_df)
    assert set(first_df.inputFiles()) <= set(second_df.inputFiles())


def test_append_backfills_missed_weeks(spark, tables_dir, store):
    sales = make_daily_sales(range(90))
    feature_sets.feature_matrix_build(
        spark, tables_dir(**make_linked_tables(sales[:50])), store.root
    )
    extended_df = feature_sets.feature_matrix_append(
        spark, tables_dir(**make_linked_tables(sales)), store.root
    )
    assert sorted(extended_df.select("target", "lag_4_week").collect()) == [
        (n, n - 28) for n in range(28, 90)
    ]


def test_append_looks_back_across_gaps_without_checkpointing_full_history(
    spark, tables_dir, store
):
    def list_checkpoint_files() -> set[Path]:
        return set(Path(spark.conf.get(CHECKPOINT_SETTING)).rglob("*.parquet"))

    sales_with_gap = make_daily_sales(range(40), "B", first_id=5000) + make_daily_sales(
        [7], "B", date(2025, 9, 26), first_id=6000
    )
    data_dir = tables_dir(
        **make_linked_tables(make_daily_sales(range(1000)) + sales_with_gap)
    )
    feature_sets.feature_matrix_append(spark, data_dir, store.root)
    files_before = list_checkpoint_files()
    appended_df = feature_sets.feature_matrix_append(
        spark, data_dir, store.root
    ).filter("is_appended")
    last_week = [(n, n - 28) for n in range(993, 1000)]
    assert sorted(appended_df.select("target", "lag_4_week").collect()) == [
        (7, 12),
        *last_week,
    ]
    assert (
        sum(
            parquet.read_metadata(path).num_rows
            for path in list_checkpoint_files() - files_before
        )
        < 200
    )


def test_high_cardinality_labels_get_contiguous_codes(cramped_spark):
    sales_df = cramped_spark.range(5000).selectExpr(
        "'A' AS product_id", "string(id) AS weather_condition"
    )
    products_df = cramped_spark.sql("SELECT 'A' AS product_id, 'Toys' AS category")
    codes = encoders.fit(sales_df, products_df).sort("code").collect()
    assert [row.label for row in codes if row.column_name != "category"] == sorted(
        map(str, range(5000))
    )
    assert [row.code for row in codes] == [0, *range(5000)]


def test_saved_encoders_are_applied_without_refitting(spark, tables_dir, store):
    feature_sets.encoder_export(
        spark, tables_dir(**make_linked_tables(make_daily_sales([1]))), store.root
    )
    labels = [("Sunny", "Toys"), ("Hail", "Toys"), ("Sunny", None)]
    feed = [
        {"row_id": n, "weather_condition": weather, "category": category}
        for n, (weather, category) in enumerate(labels)
    ]
    encoded_df = feature_sets.encoder_apply(
        spark, tables_dir(store_feed=feed), encoder_dir=store.root
    )
    assert encoded_df.sort("row_id").collect() == [
        (0, 0, 0, False),
        (1, None, 0, True),
        (2, 0, None, True),
    ]


@pytest.mark.parametrize(
    ("fraction", "n_train"), [(0.8, 80), (0.55, 55), (0.551, 56), (1, 100)]
)
def test_train_split_ends_on_first_day_reaching_fraction(
    spark, tables_dir, fraction, n_train
):
    sales_df = Tables(
        spark, tables_dir(product_sales=make_daily_sales([1] * 100))
    ).sales
    assert sales_df.filter(splits.is_train(sales_df, fraction)).count() == n_train
