"""Tests for full loads and merges, covering reruns, interruptions, failures and quarantined rows."""

import uuid
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import concat_ws, explode, lit

from shelfcast.operators import normalize
from shelfcast.schemas import CONTEXT, INVENTORY, STORED_TABLES, SUPPLIERS
from shelfcast.sources.tables import Tables
from tests.helpers import assert_same_rows, index_by_key, to_records

LOAD_TIME = datetime(2020, 7, 1, 6, 30)


@pytest.fixture(scope="module")
def feed(spark, awkward_dir):
    return Tables(spark, awkward_dir).feed


def assert_same_tables(actual: dict, expected: dict):
    for table in STORED_TABLES:
        assert_same_rows(actual[table.name], expected[table.name])


def test_supplier_terms_cover_full_policy_range(spark):
    policies = {**normalize.SUPPLY_POLICIES, None: normalize.DEFAULT_SUPPLY_POLICY}
    products_df = spark.range(200).withColumn("category", explode(lit(list(policies))))
    products_df = products_df.select(
        concat_ws("-", "category", "id").alias("product_id"), "category"
    )
    supplier_terms = to_records(normalize.with_supplier(products_df))
    for category, (
        min_lead_time,
        max_lead_time,
        min_order_quantities,
    ) in policies.items():
        category_rows = [row for row in supplier_terms if row["category"] == category]
        assert {row["lead_time_days"] for row in category_rows} == set(
            range(min_lead_time, max_lead_time + 1)
        )
        assert {row["min_order_qty"] for row in category_rows} == set(
            min_order_quantities
        )
    assert index_by_key(normalize.with_supplier(products_df, seed=1), "product_id") != {
        row["product_id"]: row for row in supplier_terms
    }


def test_missing_columns_are_filled_with_defaults(spark):
    single_row_df = spark.range(1)
    assert normalize.conform_to_schema(
        single_row_df.toDF("supplier_id"), SUPPLIERS
    ).first() == (0, None, None, 1)
    assert (
        normalize.conform_to_schema(single_row_df.toDF("sale_id"), CONTEXT)
        .first()
        .is_holiday_promo
        is False
    )
    timestamp = (
        normalize.conform_to_schema(single_row_df.toDF("product_id"), INVENTORY)
        .first()
        .last_updated
    )
    assert abs(
        timestamp.replace(tzinfo=timezone.utc) - datetime.now(timezone.utc)
    ) < timedelta(minutes=5)
