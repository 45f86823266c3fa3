"""Tests for streaming jobs with late, duplicate and replayed input, restarting after each input file."""

import random
import statistics
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from shelfcast.sources.store import StoreVersion
from shelfcast.sources.tables import Tables
from shelfcast.streaming import jobs
from shelfcast.streaming.runner import read_csv_line_stream, read_parquet_stream
from tests.awkward_tables import write_table
from tests.helpers import make_daily_sales, to_records, session_with_settings

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def make_feed_row(
    row_id: int,
    store_id: str = "S1",
    sale_date: date = MONDAY,
    product_id: str = "A",
    **values,
) -> dict:
    keys = {
        "row_id": row_id,
        "store_id": store_id,
        "sale_date": sale_date,
        "product_id": product_id,
    }
    return {**keys, "received_at": datetime(2024, 1, 2, 23), **values}


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that writes rows to a new file and runs a job until all available input is processed."""
    session = session_with_settings(spark, {"spark.sql.shuffle.partitions": 2})

    def write_and_run(job, rows, *static_dfs, table="store_feed"):
        write_table(tmp_path / f"{len(list(tmp_path.iterdir()))}.parquet", table, rows)
        job(
            read_parquet_stream(session, str(tmp_path), table), store, *static_dfs
        ).awaitTermination()

    return write_and_run


def test_late_record_updates_totals_for_its_sale_date(deliver, store):
    deliver(
        jobs.track_daily_sales,
        [
            make_feed_row(1, units_sold=5),
            make_feed_row(2, sale_date=TUESDAY),
            make_feed_row(3, product_id=None),
        ],
    )
    deliver(
        jobs.track_daily_sales,
        [make_feed_row(4, units_sold=-2, received_at=datetime(2025, 1, 1))],
    )
    assert sorted(store.read(jobs.DAILY_SALES_TABLE).collect()) == [
        ("A", MONDAY, 3, 2, 1),
        ("A", TUESDAY, 0, 1, 0),
    ]


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (jobs.track_daily_sales, [jobs.DAILY_SALES_TABLE]),
        (
            jobs.track_daily_context,
            [jobs.CONTEXT_AGGREGATES_TABLE, jobs.DAILY_CONTEXT_TABLE],
        ),
        (jobs.track_stock, [jobs.STORE_COUNTS_TABLE, jobs.LIVE_STOCK_TABLE]),
    ],
)
def test_batch_reads_and_writes_only_affected_partitions(
    deliver, store, monkeypatch, job, tables
):
    def get_table_files() -> set[str]:
        return {path for name in tables for path in store.read(name).inputFiles()}

    def spy_read(version, *args):
        df = original_read(version, *args)
        files_read.update(df.inputFiles())
        return df

    deliver(
        job,
        [
            make_feed_row(1, inventory_level=1),
            make_feed_row(2, "S1", TUESDAY, "B", inventory_level=2),
        ],
    )
    files_before = get_table_files()
    original_read = StoreVersion.read
    files_read = set()
    with monkeypatch.context() as patch:
        patch.setattr(StoreVersion, "read", spy_read)
        deliver(job, [make_feed_row(3, "S2", inventory_level=3)])
    unchanged_files = files_before & get_table_files()
    assert len(unchanged_files) == len(get_table_files() - files_before) == len(tables)
    assert files_read and not files_read & unchanged_files


def test_daily_context_is_aggregated_across_batches(deliver, store):
    deliver(
        jobs.track_daily_context,
        [
            make_feed_row(
                9, weather_condition="Sunny", price=Decimal("0.02"), seasonality="Late"
            )
        ],
    )
    deliver(
        jobs.track_daily_context,
        [
            make_feed_row(
                1, weather_condition="Rainy", price=Decimal("0.03"), seasonality="Dry"
            )
        ],
    )
    (row,) = store.read(jobs.DAILY_CONTEXT_TABLE).collect()
    assert (row.weather_condition, row.price_at_sale, row.seasonality) == (
        "Rainy",
        Decimal("0.02"),
        "Dry",
    )


def test_stored_aggregates_are_shuffled_once_per_batch(deliver, monkeypatch, capsys):
    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    original_write = DataFrameWriter.parquet
    deliver(jobs.track_daily_context, [make_feed_row(1, weather_condition="Sunny")])
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    deliver(jobs.track_daily_context, [make_feed_row(2, weather_condition="Rainy")])
    # One shuffle aggregates the batch, and one merges it with the stored aggregates.
    assert capsys.readouterr().out.count("Exchange ") == 2


def test_older_stock_count_does_not_overwrite_newer_count(deliver, store):
    deliver(
        jobs.track_stock,
        [
            make_feed_row(1, "S1", TUESDAY, inventory_level=10),
            make_feed_row(2, "S2", inventory_level=200),
        ],
    )
    deliver(
        jobs.track_stock,
        [
            make_feed_row(3, "S1", MONDAY, inventory_level=99),
            make_feed_row(4, "S2", inventory_level=100),
        ],
    )
    assert store.read(jobs.LIVE_STOCK_TABLE).collect() == [
        ("A", 110, 2, MONDAY, TUESDAY)
    ]


def test_risk_alert_is_raised_updated_and_cleared(spark, deliver, store, tables_dir):
    products = [
        {
            "product_id": "A",
            "product_name": "Kite",
            "supplier_id": 1,
            "lead_time_days": 10,
        }
    ]
    tables = Tables(
        spark,
        tables_dir(
            products=products, suppliers=products, product_sales=make_daily_sales([2])
        ),
    )
    for row_id, (stock, expected_risks) in enumerate(
        [(5, ["CRITICAL"]), (25, ["WARNING"]), (60, [])]
    ):
        feed_rows = [make_feed_row(row_id, inventory_level=stock)]
        deliver(
            jobs.track_risk_alerts,
            feed_rows,
            tables.products,
            tables.suppliers,
            tables.sales,
        )
        assert [
            row["risk"] for row in to_records(store.read(jobs.RISK_ALERTS_TABLE))
        ] == expected_risks


def test_lag_features_handle_out_of_order_sales(deliver, store):
    sales = random.Random(1).sample(make_daily_sales(range(1, 91)), 90)
    for batch in (sales[:50], sales[50:]):
        deliver(jobs.track_lag_features, batch, table="product_sales")
    (row,) = store.read(jobs.LAG_FEATURES_TABLE).drop("recent").collect()
    assert row == (
        "A",
        90,
        date(2023, 3, 31),
        84,
        63,
        76.5,
        pytest.approx(statistics.stdev(range(28))),
    )


def test_duplicate_requests_are_answered_once(spark, deliver, store, tables_dir):
    products = [{"product_id": "A", "product_name": "Kite", "current_stock": 4}]
    tables = Tables(spark, tables_dir(products=products, inventory=products))
    request_tuples = [
        (1, "current_stock", "A"),
        (2, "current_stock", None),
        (3, "demand_trend", "A"),
    ]
    requests = [
        dict(zip(("request_id", "tool_name", "product_id"), request))
        for request in request_tuples
    ]
    for batch in (requests[:1] * 2, requests):
        deliver(
            jobs.answer_stock_requests,
            batch,
            tables.products,
            tables.inventory,
            table="tool_requests",
        )
    answers_df = store.read(jobs.STOCK_ANSWERS_TABLE).select(
        "request_id", "status", "current_stock"
    )
    assert sorted(answers_df.collect()) == [(1, "ok", 4), (2, "not_found", None)]


def test_each_csv_file_is_ingested_once_using_its_own_header(spark, store, tmp_path):
    # Synthetic exports; the second deliberately contains an invalid number.
    for name, text in {
        "b.csv": "Units Sold,Product ID\n1,A\n",
        "a.csv": "Product ID,Units Sold\nB,2\nC,x\n",
    }.items():
        (tmp_path / name).write_text(text)
        jobs.ingest_csv(
            read_csv_line_stream(spark, str(tmp_path)), store
        ).awaitTermination()
    assert sorted(
        store.read(jobs.CSV_ROWS_TABLE).select("product_id", "units_sold").collect()
    ) == [("A", 1), ("B", 2)]
    assert store.read(jobs.CSV_REJECTS_TABLE).collect() == [
        ("a.csv", "C,x", "bad_number")
    ]


@pytest.mark.parametrize("has_published", [False, True])
def test_batch_is_applied_exactly_once_on_crash_before_or_after_publish(
    spark, deliver, store, empty_dir, monkeypatch, has_published
):
    original_publish = StoreVersion.publish
    products_df = Tables(spark, empty_dir).products

    def simulate_crash(version):
        if has_published:
            original_publish(version)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StoreVersion, "publish", simulate_crash)
        deliver(
            jobs.track_forecast_error,
            [make_feed_row(1, units_sold=10, demand_forecast=Decimal(15))],
            products_df,
        )
    deliver(
        jobs.track_forecast_error,
        [make_feed_row(2, units_sold=0, demand_forecast=Decimal(1))],
        products_df,
    )
    assert store.read(jobs.FORECAST_ERROR_TABLE).drop("error_sum").collect() == [
        ("unknown", MONDAY, 2, 1, 0.5, True)
    ]


def test_state_is_preserved_when_published_batch_is_replayed(
    deliver, store, monkeypatch
):
    original_publish = StoreVersion.publish

    def simulate_crash(version):
        original_publish(version)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StoreVersion, "publish", simulate_crash)
        deliver(jobs.track_daily_sales, [make_feed_row(1, units_sold=5)])
    deliver(jobs.track_daily_sales, [make_feed_row(2, units_sold=7)])
    assert store.read(jobs.DAILY_SALES_TABLE).collect() == [("A", MONDAY, 12, 2, 0)]
