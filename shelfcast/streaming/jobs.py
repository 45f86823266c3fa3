"""Streaming jobs. Each starts a query that incrementally updates its tables in a dedicated store.

No job uses a watermark, so late data is never dropped. State is kept in the stored tables, which are
partitioned by day or product bucket. A micro-batch reads and rewrites only the affected partitions.

Restarting a job with the same store resumes where it stopped. `every` is the trigger interval; if omitted,
the query terminates after processing all available data.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    current_timestamp,
    datediff,
    flatten,
    lit,
    pmod,
    struct,
    trunc,
    try_divide,
    unix_date,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.numeric import absolute_percentage_error, total
from shelfcast.functions.risk import needs_reorder
from shelfcast.operators import (
    csv_parsing,
    encoders,
    features,
    normalize,
    serving,
    stock,
)
from shelfcast.operators.accuracy import MAPE_TARGET
from shelfcast.operators.demand import FOUR_WEEK_DAYS
from shelfcast.operators.normalize import DAY_KEY
from shelfcast.operators.series import (
    TIME_ORDER,
    limit_rows_per_product,
    filter_by_product,
)
from shelfcast.session import session_settings
from shelfcast.settings import PRODUCT_BUCKETS
from shelfcast.sources import csv_exports
from shelfcast.sources.scratch import materialize
from shelfcast.sources.store import PARTITIONED_WRITE_SETTINGS, Store, StoreVersion
from shelfcast.streaming.runner import publish_batches

CSV_ROWS_TABLE = "csv_rows"
CSV_REJECTS_TABLE = "csv_rejects"
DAILY_SALES_TABLE = "daily_sales"
CONTEXT_AGGREGATES_TABLE = "context_tallies"
DAILY_CONTEXT_TABLE = "daily_context"
STORE_COUNTS_TABLE = "store_counts"
LIVE_STOCK_TABLE = "live_stock"
RISK_ALERTS_TABLE = "risk_alerts"
LAG_FEATURES_TABLE = "lag_features"
STOCK_ANSWERS_TABLE = "stock_answers"
FORECAST_ERROR_TABLE = "forecast_error"

# A report is late if it arrives more than this many days after its sale date.
DAYS_TO_REPORT = 1


def _product_bucket(store: Store) -> Column:
    """Return the hash bucket expression for `product_id`. The bucket count is fixed when a store is first used."""
    version = store.current()
    if "product_buckets" not in version.notes:
        version.notes["product_buckets"] = PRODUCT_BUCKETS.of(store.spark)
        version.publish()
    return pmod(xxhash64("product_id"), lit(version.notes["product_buckets"]))


def _union_with_stored(
    version: StoreVersion, name: str, updates_df: DataFrame, partition_expr: Column
) -> tuple[DataFrame, list[int]]:
    """Union `updates_df` with the stored rows of the affected partitions. Return the union and the partition IDs."""
    df = materialize(updates_df, version.spark)
    affected_partitions = df.agg(collect_set(partition_expr)).first()[0]
    if name in version:
        df = df.union(version.read(name, affected_partitions).select(df.columns))
    return df, affected_partitions


def _merge_partitions(
    version: StoreVersion,
    name: str,
    updates_df: DataFrame,
    partition_expr: Column,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> list[int]:
    """Merge `updates_df` into the affected partitions using `merge_fn`, and return their partition IDs."""
    df, affected_partitions = _union_with_stored(
        version, name, updates_df, partition_expr
    )
    version.replace_partitions(name, merge_fn(df), partition_expr, affected_partitions)
    return affected_partitions


def _sum_by_key(df: DataFrame, key_cols: list[str]) -> DataFrame:
    return df.groupBy(key_cols).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in key_cols]
    )


def ingest_csv(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Parse incoming files, appending valid rows to `csv_rows` and malformed lines to `csv_rejects`."""
    store.create_missing(
        {
            CSV_ROWS_TABLE: csv_parsing.ROW_SCHEMA,
            CSV_REJECTS_TABLE: csv_parsing.REJECT_SCHEMA,
        }
    )

    def write_batch(version: StoreVersion, batch_df: DataFrame) -> None:
        parsed_df = csv_parsing.parse_lines(csv_exports.with_line_numbers(batch_df))
        version.append(
            CSV_ROWS_TABLE, csv_parsing.accepted_rows(parsed_df).drop("row_id")
        )
        version.append(CSV_REJECTS_TABLE, csv_parsing.rejected_lines(parsed_df))

    return publish_batches(lines, store, CSV_ROWS_TABLE, write_batch, every)


def track_daily_sales(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain units sold per product and day in `daily_sales`, updating past days as late reports arrive."""
    is_late = datediff(col("received_at").cast("date"), "sale_date") > DAYS_TO_REPORT

    def write_batch(version: StoreVersion, batch_df: DataFrame) -> None:
        daily_df = normalize.group_by_product_day(batch_df).agg(
            total("units_sold").alias("qty_sold"),
            count("*").alias("n_reports"),
            count_if(is_late).alias("n_late"),
        )
        _merge_partitions(
            version,
            DAILY_SALES_TABLE,
            daily_df,
            unix_date("sale_date"),
            lambda df: _sum_by_key(df, DAY_KEY),
        )

    return publish_batches(
        feed.select(*DAY_KEY, "units_sold", "received_at"),
        store,
        DAILY_SALES_TABLE,
        write_batch,
        every,
    )


def track_daily_context(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the weather, promotion flag, prices and season per product and day in `daily_context`.

    The underlying partial aggregates (counts and sums) are stored in `context_tallies`. Each micro-batch
    range-partitions the affected days' aggregates by date and product. This single shuffle is reused for the
    merge, the context calculation and both writes, and it splits skewed days across tasks.
    """
    day_partition = unix_date("sale_date")

    def write_batch(version: StoreVersion, batch_df: DataFrame) -> None:
        df, affected_days = _union_with_stored(
            version,
            CONTEXT_AGGREGATES_TABLE,
            normalize.merge_partial_aggregates(batch_df),
            day_partition,
        )
        aggregates_df = normalize.merge_partial_aggregates(
            df.repartitionByRange("sale_date", "product_id")
        )
        with session_settings(version.spark, PARTITIONED_WRITE_SETTINGS):
            merged_df = materialize(normalize.with_day_context(aggregates_df))
        context_df = merged_df.filter(col("context").isNotNull()).select(
            *DAY_KEY, "context.*"
        )
        version.replace_partitions(
            CONTEXT_AGGREGATES_TABLE,
            merged_df.drop("context"),
            day_partition,
            affected_days,
            is_clustered=True,
        )
        version.replace_partitions(
            DAILY_CONTEXT_TABLE,
            context_df,
            day_partition,
            affected_days,
            is_clustered=True,
        )

    return publish_batches(
        normalize.context_tallies(feed), store, DAILY_CONTEXT_TABLE, write_batch, every
    )


def _select_stock_counts(feed: DataFrame) -> DataFrame:
    return feed.select(
        "product_id", "store_id", "sale_date", "row_id", "inventory_level"
    ).dropna()


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest stock count for each product and store."""
    latest_count = F.max(struct("sale_date", "row_id", "inventory_level")).alias(
        "newest"
    )
    return (
        counts.groupBy("product_id", "store_id")
        .agg(latest_count)
        .select("product_id", "store_id", "newest.*")
    )


def _upsert_stock_counts(
    version: StoreVersion, counts: DataFrame, bucket_expr: Column
) -> tuple[DataFrame, list[int]]:
    """Upsert stock counts. Return per-product totals across stores for the affected buckets, and the bucket IDs."""
    affected_buckets = _merge_partitions(
        version,
        STORE_COUNTS_TABLE,
        _get_latest_counts(counts),
        bucket_expr,
        _get_latest_counts,
    )
    totals_df = (
        version.read(STORE_COUNTS_TABLE, affected_buckets)
        .groupBy("product_id")
        .agg(
            F.sum("inventory_level").alias("current_stock"),
            count("*").alias("n_stores"),
            F.min("sale_date").alias("oldest_count"),
            F.max("sale_date").alias("newest_count"),
        )
    )
    return totals_df, affected_buckets


def track_stock(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain each product's total stock across all stores in `live_stock`."""
    bucket_expr = _product_bucket(store)

    def write_batch(version: StoreVersion, counts: DataFrame) -> None:
        totals_df, affected_buckets = _upsert_stock_counts(version, counts, bucket_expr)
        version.replace_partitions(
            LIVE_STOCK_TABLE, totals_df, bucket_expr, affected_buckets
        )

    return publish_batches(
        _select_stock_counts(feed), store, LIVE_STOCK_TABLE, write_batch, every
    )


def track_risk_alerts(
    feed: DataFrame,
    store: Store,
    products: DataFrame,
    suppliers: DataFrame,
    sales: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the products at risk of a stockout in `risk_alerts`, removing them when their stock recovers.

    Product names, lead times and demand are read once at query start and materialized with the same bucketing.
    """
    product_suppliers_df = products.join(
        stock.get_primary_supplier(suppliers), "product_id"
    )
    lookup_df = stock.with_avg_daily_demand(
        product_suppliers_df.select("product_id", "product_name", "lead_time_days"),
        sales,
    )
    bucket_expr = _product_bucket(store)
    scratch_version = Store(store.spark).current()
    scratch_version.replace_partitions("terms", lookup_df, bucket_expr, [])

    def write_batch(version: StoreVersion, counts: DataFrame) -> None:
        totals_df, affected_buckets = _upsert_stock_counts(version, counts, bucket_expr)
        risk_df = stock.with_risk(
            totals_df.join(
                scratch_version.read("terms", affected_buckets), "product_id"
            )
        )
        alerts_df = risk_df.select(
            "product_id",
            "product_name",
            "current_stock",
            "days_of_stock",
            "lead_time_days",
            "risk",
        )
        version.replace_partitions(
            RISK_ALERTS_TABLE,
            alerts_df.filter(needs_reorder(col("risk"))),
            bucket_expr,
            affected_buckets,
        )

    return publish_batches(
        _select_stock_counts(feed), store, RISK_ALERTS_TABLE, write_batch, every
    )


def track_lag_features(
    sales: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the lag and rolling features for each product's next forecast in `lag_features`.

    The `recent` column holds the product's 28 latest sales, which is the only state needed to merge
    new or out-of-order sales.
    """
    bucket_expr = _product_bucket(store)

    def merge_lag_state(state_df: DataFrame) -> DataFrame:
        recent_sales = features.latest_four_weeks(flatten(collect_list("recent")))
        return (
            state_df.groupBy("product_id")
            .agg(F.sum("n_rows").alias("n_rows"), recent_sales.alias("recent"))
            .withColumn("last_date", array_max("recent.sale_date"))
            .withColumns(features.next_day_lags(col("recent.qty_sold")))
        )

    def write_batch(version: StoreVersion, batch_df: DataFrame) -> None:
        counts = batch_df.groupBy("product_id").agg(count("*").alias("n_rows"))
        recent_by_product = limit_rows_per_product(
            batch_df, FOUR_WEEK_DAYS, newest_first=True
        ).groupBy("product_id")
        updates_df = counts.join(
            recent_by_product.agg(
                collect_list(struct(*TIME_ORDER, "qty_sold")).alias("recent")
            ),
            "product_id",
        )
        _merge_partitions(
            version, LAG_FEATURES_TABLE, updates_df, bucket_expr, merge_lag_state
        )

    return publish_batches(
        filter_by_product(sales), store, LAG_FEATURES_TABLE, write_batch, every
    )


def answer_stock_requests(
    requests: DataFrame,
    store: Store,
    products: DataFrame,
    inventory: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append one answer per stock request to `stock_answers`, regardless of duplicate or late delivery.

    Requests are deduplicated with an aggregation, which merges duplicates before the shuffle, whereas
    `dropDuplicates` would send them all to one task. A request is new if its first and last batch times match.
    """
    new_requests_df = (
        requests.filter("tool_name = 'current_stock'")
        .withColumn("batch_time", current_timestamp())
        .groupBy("request_id", "requested_at", "product_id")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )

    def write_batch(version: StoreVersion, batch_df: DataFrame) -> None:
        # Switch sessions: AQE is disabled in a stateful stream's session but is needed for skewed product keys.
        requests_df = materialize(batch_df, store.spark)
        version.append(
            STOCK_ANSWERS_TABLE,
            serving.with_stock_answers(requests_df, products, inventory),
        )

    return publish_batches(
        new_requests_df, store, STOCK_ANSWERS_TABLE, write_batch, every
    )


def track_forecast_error(
    feed: DataFrame, store: Store, products: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the weekly MAPE of the stores' forecasts per category in `forecast_error`.

    Each micro-batch is pre-aggregated by product and week, joined to `products`, and added to the stored totals.
    """
    key_cols = ["category", "week_start"]
    actual = col("units_sold")

    def merge_weekly_errors(weekly_df: DataFrame) -> DataFrame:
        return (
            _sum_by_key(weekly_df, key_cols)
            .withColumn("mape", try_divide("error_sum", col("n_rows") - col("n_zero")))
            .withColumn("misses_target", F.round(zeroifnull("mape"), 6) > MAPE_TARGET)
        )

    def write_batch(version: StoreVersion, batch_df: DataFrame) -> None:
        product_errors_df = batch_df.groupBy(
            "product_id", trunc("sale_date", "week").alias("week_start")
        ).agg(
            count("*").alias("n_rows"),
            count_if(actual == 0).alias("n_zero"),
            F.sum(absolute_percentage_error(actual, col("demand_forecast"))).alias(
                "error_sum"
            ),
        )
        weekly_df = product_errors_df.join(
            features.select_categories(products), "product_id", "left"
        ).drop("product_id")
        weekly_df = _sum_by_key(
            weekly_df.withColumn("category", encoders.label("category")), key_cols
        )
        _merge_partitions(
            version,
            FORECAST_ERROR_TABLE,
            weekly_df,
            unix_date("week_start"),
            merge_weekly_errors,
        )

    required_cols = ["sale_date", "units_sold", "demand_forecast"]
    reports_df = feed.select("product_id", *required_cols).dropna(subset=required_cols)
    return publish_batches(reports_df, store, FORECAST_ERROR_TABLE, write_batch, every)
