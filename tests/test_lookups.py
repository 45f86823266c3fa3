"""Tests for lookups and reports on small cases that can be verified by hand."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from shelfcast.functions.numeric import round_half_even
from shelfcast.plans import lookups
from tests.helpers import assert_same_rows, index_by_key, make_daily_sales, to_records

INCREASING_SALES = make_daily_sales(range(1, 61))


def test_round_half_even_scales_double_before_rounding(spark):
    rounded_df = spark.range(1).select(
        [round_half_even(lit(value), 2) for value in (0.545, 0.575, 0.125, -0.125)]
    )
    assert tuple(rounded_df.first()) == (0.55, 0.57, 0.12, -0.12)


@pytest.mark.parametrize(("n_months", "n_days"), [(0, 1), (3, 93), (6, 185)])
def test_history_window_start_is_inclusive(spark, tables_dir, n_months, n_days):
    data_dir = tables_dir(product_sales=make_daily_sales([2] * 366))
    (history,) = to_records(lookups.sales_history(spark, data_dir, n_months=n_months))
    assert (len(history["records"]), history["total_sold"], history["avg_daily"]) == (
        n_days,
        2 * n_days,
        2.0,
    )
    assert history["records"][-1] == {"sale_date": date(2024, 1, 1), "qty_sold": 2}


def test_history_window_ends_on_latest_date_across_all_products(spark, tables_dir):
    data_dir = tables_dir(
        product_sales=INCREASING_SALES
        + make_daily_sales([1], "B", date(2024, 6, 1), first_id=100)
    )
    assert lookups.sales_history(spark, data_dir, "A").isEmpty()


def test_trend_assigns_middle_row_to_second_half(spark, tables_dir):
    series = {"odd": [10, 20, 30, 40, 50], "from zero": [0, 0, 5, 5], "single": [9]}
    other_sales = [
        make_daily_sales(quantities, product_id, first_id=100 * n)
        for n, (product_id, quantities) in enumerate(series.items(), 1)
    ]
    trends_df = lookups.demand_trend(
        spark, tables_dir(product_sales=sum(other_sales, INCREASING_SALES))
    ).drop("n_months")
    assert {row[0]: row[1:] for row in trends_df.collect()} == {
        "A": (193.55, 15.5, 45.5, 57.0),
        "odd": (166.67, 15.0, 40.0, None),
        "from zero": (0.0, 0.0, 5.0, None),
        "single": (None, None, 9.0, None),
    }


def test_seasonal_baseline_weights_months_equally(spark, tables_dir):
    data_dir = tables_dir(
        product_sales=INCREASING_SALES
        + make_daily_sales([0] * 40, "unsold", first_id=100)
    )
    profiles = index_by_key(lookups.seasonality_profile(spark, data_dir), "product_id")
    assert (profiles["A"]["overall_avg"], profiles["A"]["peak_month"]) == (40.5, "Mar")
    assert [month["season_index"] for month in profiles["A"]["by_month"]] == [
        0.395,
        1.123,
        1.481,
    ]
    assert (profiles["unsold"]["peak_month"], profiles["unsold"]["peak_index"]) == (
        None,
        None,
    )


def test_risk_is_classified_on_rounded_days_of_stock_and_ranked_by_urgency(
    spark, tables_dir
):
    # Each case is (daily demand, stock, expected days of stock, expected risk class), with a 10-day lead time.
    cases = [
        (100, 994, 9.9, "CRITICAL"),
        (0, -5, None, "CRITICAL"),
        (None, 5, 5.0, "CRITICAL"),
        (100, 996, 10.0, "WARNING"),
        (100, 9001, 90.0, "OVERSTOCK"),
        (0, 5, None, "OVERSTOCK"),
        (100, 1500, 15.0, "OK"),
        (100, 9000, 90.0, "OK"),
        (0, 0, None, "OK"),
    ]
    product_ids = [f"P{n}" for n in range(len(cases))]
    demands = [(n, case[0]) for n, case in enumerate(cases) if case[0] is not None]
    data_dir = tables_dir(
        products=[{"product_id": product_id} for product_id in product_ids],
        inventory=[
            {"product_id": product_id, "current_stock": case[1]}
            for product_id, case in zip(product_ids, cases)
        ],
        suppliers=[
            {"supplier_id": -n, "product_id": product_id, "lead_time_days": 10}
            for n, product_id in enumerate(product_ids)
        ],
        product_sales=[
            make_daily_sales([demand], product_ids[n], first_id=n)[0]
            for n, demand in demands
        ],
    )
    ranking_df = lookups.risk_ranking(spark, data_dir).select(
        "rank_no", "product_id", "days_of_stock", "risk"
    )
    assert sorted(map(tuple, ranking_df.collect())) == [
        (n + 1, product_ids[n], *case[2:]) for n, case in enumerate(cases)
    ]


def test_stock_timestamps_are_formatted_without_time_zone(cramped_spark, tables_dir):
    timestamps = {
        "2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30),
        "2020-05-01 00:00:00.120000": datetime(2020, 5, 1, microsecond=120000),
    }
    rows = [
        {"product_id": text, "current_stock": 1, "last_updated": timestamp}
        for text, timestamp in timestamps.items()
    ]
    stock = to_records(
        lookups.current_stock(cramped_spark, tables_dir(products=rows, inventory=rows))
    )
    assert sorted(row["last_updated"] for row in stock) == list(timestamps)


@pytest.mark.parametrize(
    "lookup",
    [
        lookups.current_stock,
        lookups.sales_history,
        lookups.supplier_leadtime,
        lookups.demand_trend,
        lookups.seasonality_profile,
    ],
)
def test_single_product_lookup_matches_filtered_full_result(spark, awkward_dir, lookup):
    product_result = lookup(spark, awkward_dir, product_id="hot").toArrow()
    assert product_result.num_rows == 1
    assert_same_rows(
        product_result, lookup(spark, awkward_dir).filter("product_id = 'hot'")
    )
    assert lookup(spark, awkward_dir, product_id="' OR 1=1 --").isEmpty()


def test_single_category_ranking_matches_filtered_full_ranking(spark, awkward_dir):
    category_ranking = lookups.risk_by_category(
        spark, awkward_dir, category="Toys"
    ).toArrow()
    assert category_ranking.num_rows > 1
    assert_same_rows(
        category_ranking,
        lookups.risk_by_category(spark, awkward_dir).filter("category = 'Toys'"),
    )
