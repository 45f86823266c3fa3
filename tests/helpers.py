"""Helpers for running jobs and comparing results, ignoring row order and floating-point rounding error."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, timedelta
from decimal import Decimal
from operator import itemgetter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.schemas import SCHEMAS


def session_with_settings(spark: SparkSession, settings: dict) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session


@contextmanager
def side_by_side(
    jobs: Iterable[Callable], *arguments
) -> Iterator[dict[Callable, Future]]:
    """Run jobs concurrently and yield Arrow table futures by job. On small tables, a single job barely uses one core."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            job: pool.submit(lambda job=job: job(*arguments).toArrow()) for job in jobs
        }
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_param_values(request, param_name: str) -> list:
    """Return the distinct values of `param_name` across the tests selected to run in the requesting module."""
    callspecs = [
        item.callspec
        for item in request.session.items
        if item.path == request.path and hasattr(item, "callspec")
    ]
    return list(
        dict.fromkeys(
            spec.params[param_name] for spec in callspecs if param_name in spec.params
        )
    )


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def index_by_key(table: DataFrame | pa.Table, *key_columns: str) -> dict:
    records = to_records(table)
    records_by_key = {itemgetter(*key_columns)(row): row for row in records}
    assert len(records_by_key) == len(records), f"{key_columns} repeats"
    return records_by_key


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _is_close(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return type(left) is type(right) and left == right


def _sort_key(row: dict) -> tuple:
    floats = [value for value in row.values() if isinstance(value, float)]
    return [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ], floats


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == expected.schema.names
    actual_rows, expected_rows = (
        sorted(to_records(table), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"\n{actual_row}\n  is not\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    assert_same_rows(actual, run_duckdb_query(sql, data_dir))


def make_daily_sales(
    quantities,
    product_id: str = "A",
    first_day: date = date(2023, 1, 1),
    first_id: int = 1,
) -> list[dict]:
    """Build sales rows for one product on consecutive days."""
    return [
        {
            "sale_id": first_id + n,
            "product_id": product_id,
            "sale_date": first_day + timedelta(n),
            "qty_sold": quantity,
        }
        for n, quantity in enumerate(quantities)
    ]


def make_linked_tables(sales: list[dict]) -> dict[str, list[dict]]:
    """Return `sales` with a default `sales_context` row per sale and a `products` row per product."""
    default_context = {
        "weather_condition": "Sunny",
        "is_holiday_promo": False,
        "price_at_sale": Decimal(1),
    }
    return {
        "product_sales": sales,
        "sales_context": [
            {"sale_id": sale["sale_id"], **default_context} for sale in sales
        ],
        "products": [
            {"product_id": product_id, "category": "Toys"}
            for product_id in {sale["product_id"] for sale in sales}
        ],
    }
