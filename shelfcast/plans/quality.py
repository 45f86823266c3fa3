"""Data quality checks to run before and after a load."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.dates import latest_date
from shelfcast.operators import constraints, csv_parsing, demand, feed, merge, normalize
from shelfcast.plans.warehouse import REJECTED_LINES, REJECTED_ROWS
from shelfcast.sources import csv_exports
from shelfcast.sources.store import Store
from shelfcast.sources.tables import Tables

VALID_ROWS_TABLE = "kept_rows"


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's row count, distinct product and store counts, and date range."""
    return feed.profile(Tables(spark, data_dir).feed)


def feed_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of the feed's products, stores and product-days, per month and overall."""
    return feed.monthly_profile(Tables(spark, data_dir).feed)


def feed_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kept_dir: str | None = None,
) -> DataFrame:
    """Quarantine invalid feed rows with all columns and a rejection reason, and return their keys and reasons.

    Valid rows are published as `kept_rows` in the same version as the quarantine table. If `kept_dir` is set,
    they are also published there as `store_feed` for downstream jobs.
    """
    valid_rows, _, rejected_rows = feed.validate(Tables(spark, data_dir).feed)
    version = Store(spark, output_dir).current()
    version.replace_all({VALID_ROWS_TABLE: valid_rows, REJECTED_ROWS: rejected_rows})
    version.publish()
    if kept_dir:
        Store(spark, kept_dir).publish("store_feed", version.read(VALID_ROWS_TABLE))
    return version.read(REJECTED_ROWS).select(
        "row_id", "product_id", "sale_date", "reason"
    )


def feed_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the latest report per store, product and date."""
    return feed.latest_reports(Tables(spark, data_dir).feed)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with stored sales over their overlapping date range, for review before a merge."""
    tables = Tables(spark, data_dir)
    return merge.reconcile_sales(tables.sales, tables.feed)


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed lines from the captured CSV exports so that stores can resend them."""
    parsed = csv_parsing.parse_lines(
        csv_exports.read_captured_lines(Tables(spark, data_dir).csv_lines)
    )
    return Store(spark, output_dir).publish(
        REJECTED_LINES, csv_parsing.rejected_lines(parsed)
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint violations in the stored tables, before and after a simulated append of the feed."""
    tables = Tables(spark, data_dir)
    feed_tables = normalize.build_stored_tables(
        tables.feed, normalize.products(tables.feed), stock_day=latest_date(tables.feed)
    )
    return constraints.violations(
        {"n_stored": tables.stored(), "n_after_append": feed_tables}
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stored table and the latest sale date."""
    return constraints.row_counts(Tables(spark, data_dir).stored())


def sales_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each product's sales, across which a seven-row lag no longer equals one week."""
    return demand.calendar_gaps(Tables(spark, data_dir).sales)


def context_preview(spark: SparkSession, data_dir: str, n_rows: int = 5) -> DataFrame:
    """Return each product's first `n_rows` sales with their context, to spot-check the join."""
    tables = Tables(spark, data_dir)
    return demand.context_preview(tables.sales, tables.context, n_rows)
