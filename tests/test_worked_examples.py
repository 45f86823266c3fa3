"""Tests against hand-calculated results on small input tables."""

from datetime import date
from decimal import Decimal

import pytest

from shelfcast.plans import lookups, quality, reports
from tests.helpers import make_daily_sales, make_linked_tables


def make_catalogue_tables(*rows: dict) -> dict[str, list[dict]]:
    """Build products, inventory and suppliers from the same rows. Each table uses only the columns in its schema."""
    records = [
        {"supplier_id": n, "product_name": "Item", "category": "Toys", **row}
        for n, row in enumerate(rows)
    ]
    return dict.fromkeys(("products", "inventory", "suppliers"), records)


def test_constraint_violations_are_counted_before_and_after_append(spark, tables_dir):
    products = [
        {"product_id": "A", "product_name": "Kite"},
        {"product_id": "B", "category": "c" * 101},
    ]
    feed = [
        {
            "row_id": 1,
            "product_id": "A",
            "category": "Toys",
            "sale_date": date(2023, 1, 1),
        }
    ]
    data_dir = tables_dir(
        products=products,
        product_sales=make_daily_sales([1, 1], "gone"),
        store_feed=feed,
    )
    assert sorted(
        quality.constraint_violations(spark, data_dir)
        .filter("n_after_append > 0")
        .collect()
    ) == [
        ("product_sales", "duplicate_key", 0, 1),
        ("product_sales", "orphan", 2, 2),
        ("products", "duplicate_key", 0, 1),
        ("products", "null_required", 1, 1),
        ("products", "too_long", 1, 1),
    ]


def test_monthly_growth_compares_only_consecutive_months(spark, tables_dir):
    sales = make_daily_sales(
        [4, 6, 15], first_day=date(2023, 1, 30)
    ) + make_daily_sales([9], "A", date(2023, 4, 1), first_id=9)
    months = (
        reports.monthly_growth(spark, tables_dir(product_sales=sales))
        .sort("month_start")
        .collect()
    )
    assert [row[2:5] for row in months] == [
        (10, None, None),
        (15, 10, 50.0),
        (9, None, None),
    ]


def test_change_drivers_compare_with_previous_month_and_prior_year_change(
    spark, tables_dir
):
    sales = make_daily_sales([4, 6], first_day=date(2022, 1, 31)) + make_daily_sales(
        [10, 20, 40], "A", date(2023, 1, 31), 3
    )
    tables = make_linked_tables(sales)
    tables["sales_context"][-1] |= {
        "is_holiday_promo": True,
        "price_at_sale": Decimal(2),
    }
    changes_df = reports.monthly_change_drivers(spark, tables_dir(**tables))
    assert changes_df.collect() == [("A", 30.0, 10.0, 3.0, 0.5, 0.0, 1.5, 1.0, 1.5)]


def test_daily_risk_uses_point_in_time_demand(spark, tables_dir):
    feed = [
        {
            "row_id": day,
            "product_id": "A",
            "sale_date": date(2023, 1, day),
            "units_sold": sold,
            "inventory_level": stock,
        }
        for day, (sold, stock) in enumerate([(1, 91), (3, 28), (8, 36)], 1)
    ]
    data_dir = tables_dir(
        store_feed=feed,
        **make_catalogue_tables({"product_id": "A", "lead_time_days": 10}),
    )
    history_df = reports.daily_risk_history(spark, data_dir).sort("sale_date")
    assert history_df.select(
        "avg_daily", "days_of_stock", "risk", "previous_risk"
    ).collect() == [
        (1.0, 91.0, "OVERSTOCK", None),
        (2.0, 14.0, "WARNING", "OVERSTOCK"),
        (4.0, 9.0, "CRITICAL", "WARNING"),
    ]


def test_reconciliation_covers_only_overlapping_date_range(spark, tables_dir):
    sales = make_daily_sales([100, 5, 6, 7]) + make_daily_sales(
        [1], "A", date(2023, 1, 6), first_id=9
    )
    reported_sales = [(2, 2), (2, 3), (3, 60), (5, 8), (6, 1), (7, 200)]
    feed = [
        {"product_id": "A", "sale_date": date(2023, 1, day), "units_sold": sold}
        for day, sold in reported_sales
    ]
    reconciled_df = quality.feed_reconciliation(
        spark, tables_dir(product_sales=sales, store_feed=feed)
    )
    assert reconciled_df.collect() == [("A", 2, 1, 1, 1, 19, 74)]


def test_sales_history_keeps_all_records_for_skewed_product(spark, tmp_path):
    columns = (
        "id AS sale_id",
        "'A' AS product_id",
        "DATE '2023-01-01' + int(id / 5000) AS sale_date",
        "id AS qty_sold",
    )
    spark.range(500_000).selectExpr(*columns).write.parquet(
        str(tmp_path / "product_sales.parquet")
    )
    history_df = lookups.sales_history(spark, str(tmp_path))
    assert history_df.selectExpr(
        "records.qty_sold = sequence(0L, 499999L)"
    ).collect() == [(True,)]
