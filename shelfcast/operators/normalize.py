"""Normalize the store-level feed into the five stored tables.

Rows are aggregated across stores to the product-day grain. Every step uses partial aggregation
before the shuffle, so a product sold in every store does not cause skew.
"""

from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    conv,
    count,
    expr,
    get,
    lit,
    md5,
    min_by,
    mode,
    row_number,
    sequence,
    size,
    struct,
    substring,
    when,
    zeroifnull,
)

from shelfcast.functions.dates import latest_date
from shelfcast.functions.numeric import (
    first_non_null,
    exact_mean,
    to_hundredths,
    mean_of_hundredths,
    total,
)
from shelfcast.operators.ordering import with_row_number
from shelfcast.operators.series import filter_by_product
from shelfcast.schemas import (
    CONTEXT,
    INVENTORY,
    MONEY,
    PERCENT,
    PRODUCTS,
    SALES,
    TIMESTAMP_NTZ,
    SUPPLIERS,
    StoredTable,
)
from shelfcast.session import run_in_parallel

DAY_KEY = ["product_id", "sale_date"]
DEFAULT_SEED = 42

# Maximum cardinality at which the weather and season columns use one numeric aggregate per label.
MAX_TALLIED_LABELS = 24

# Feed columns averaged into the daily context, mapped to their output name and type.
MEAN_COLUMNS = {
    "price": ("price_at_sale", MONEY),
    "discount": ("discount_pct", PERCENT),
    "competitor_pricing": ("competitor_pricing", MONEY),
}


class SupplyPolicy(NamedTuple):
    """Allowed lead time range and minimum order quantities for a category's suppliers."""

    shortest_lead_time: int
    longest_lead_time: int
    minimum_orders: list[int]


# Inclusive lead time range in days and possible minimum order quantities for each category.
SUPPLY_POLICIES = {
    "Groceries": SupplyPolicy(3, 7, [10, 20, 50]),
    "Toys": SupplyPolicy(7, 14, [5, 10, 20]),
    "Electronics": SupplyPolicy(14, 21, [1, 5, 10]),
    "Furniture": SupplyPolicy(14, 21, [1, 2, 5]),
    "Clothing": SupplyPolicy(7, 14, [10, 20, 50]),
}
DEFAULT_SUPPLY_POLICY = SupplyPolicy(7, 14, [10])


def conform_to_schema(rows: DataFrame, table: StoredTable) -> DataFrame:
    """Select and cast columns to match the table's schema. Missing columns get their default value, or null."""
    missing_columns = {
        name: expr(table.defaults.get(name, "NULL"))
        for name in table.schema.names
        if name not in rows.columns
    }
    return rows.withColumns(missing_columns).select(
        [col(field.name).cast(field.dataType) for field in table.schema]
    )


def products(feed: DataFrame) -> DataFrame:
    """Return each product's first non-null category, a name derived from it, and its mean price."""
    # Grouping by category first leaves only numeric aggregates, so Spark uses hash instead of sort aggregation.
    by_category = (
        filter_by_product(feed)
        .groupBy("product_id", "category")
        .agg(
            F.min("row_id").alias("row_id"),
            F.sum(to_hundredths("price")).alias("prices"),
            count("price").alias("n"),
        )
    )
    category = first_non_null("category", col("row_id"))
    return by_category.groupBy("product_id").agg(
        concat(category, lit(" Item "), "product_id").alias("product_name"),
        category.alias("category"),
        mean_of_hundredths(F.sum("prices"), F.sum("n"), MONEY).alias("unit_price"),
    )


def group_by_product_day(feed: DataFrame) -> GroupedData:
    """Group by product and date, excluding rows where either key is null."""
    return feed.filter("product_id IS NOT NULL AND sale_date IS NOT NULL").groupBy(
        *DAY_KEY
    )


def _total_aggregates() -> list[Column]:
    return [
        total("units_sold").alias("qty_sold"),
        total("inventory_level").alias("current_stock"),
    ]


def _is_promotion(max_promo_flag: Column) -> Column:
    return (zeroifnull(max_promo_flag) != 0).alias("is_holiday_promo")


def _collect_low_cardinality_labels(
    feed: DataFrame, *col_names: str
) -> list[list[Column]]:
    """Collect each column's distinct labels as literals in code point order, or an empty list if it may have too many."""
    max_combinations = (MAX_TALLIED_LABELS + 1) ** len(col_names)
    distinct_rows = (
        feed.select([col(name).cast("binary") for name in col_names])
        .distinct()
        .take(max_combinations + 1)
    )
    labels_by_column = [
        sorted({bytes(row[name]) for row in distinct_rows if row[name] is not None})
        for name in col_names
    ]
    bounded_labels = [
        (
            labels
            if len(distinct_rows) <= max_combinations
            and len(labels) <= MAX_TALLIED_LABELS
            else []
        )
        for labels in labels_by_column
    ]
    return [
        [lit(label).cast("string") for label in labels] for labels in bounded_labels
    ]


def _most_frequent_label(name: str, labels: list[Column]) -> Column:
    if not labels:
        return mode(name, deterministic=True)
    counts = array([count(when(col(name) == label, 1)) for label in labels])
    max_count = array_max(counts)
    return when(
        max_count > 0,
        get(array(labels), array_position(counts, max_count).cast("int") - 1),
    )


def _first_reported_label(name: str, labels: list[Column]) -> Column:
    if not labels:
        return first_non_null(name, col("row_id"))
    first_row_ids = array(
        [F.min(when(col(name) == label, col("row_id"))) for label in labels]
    )
    return get(
        array(labels),
        array_position(first_row_ids, array_min(first_row_ids)).cast("int") - 1,
    )


def _build_context_aggregates(feed: DataFrame) -> list[Column]:
    """Build the aggregate expressions for the daily context. Eagerly collects the feed's distinct labels.

    One numeric aggregate per label lets Spark use hash aggregation. String aggregates give the same results at any
    cardinality, but require sorting the feed and serializing a map for every product-day.
    """
    weather_labels, season_labels = _collect_low_cardinality_labels(
        feed, "weather_condition", "seasonality"
    )
    return [
        _most_frequent_label("weather_condition", weather_labels).alias(
            "weather_condition"
        ),
        _is_promotion(F.max("holiday_promo")),
        *[
            exact_mean(name, data_type).alias(output_col)
            for name, (output_col, data_type) in MEAN_COLUMNS.items()
        ],
        _first_reported_label("seasonality", season_labels).alias("seasonality"),
    ]


def aggregate_daily_totals(feed: DataFrame) -> DataFrame:
    """Sum units sold and units in stock across all stores for each product-day."""
    return group_by_product_day(feed).agg(*_total_aggregates())


def daily_context(feed: DataFrame) -> DataFrame:
    """Compute each product-day's most frequent weather, promotion flag, mean prices and first reported season."""
    return group_by_product_day(feed).agg(*_build_context_aggregates(feed))


def context_tallies(feed: DataFrame) -> DataFrame:
    """Convert each feed row to a partial aggregate of counts and sums for updating the daily context incrementally."""
    return feed.dropna(subset=DAY_KEY).select(
        *DAY_KEY,
        "weather_condition",
        "holiday_promo",
        when(col("seasonality").isNotNull(), struct("row_id", "seasonality")).alias(
            "first_season"
        ),
        lit(1).cast("long").alias("n_reports"),
        *[to_hundredths(name).alias(f"sum_{name}") for name in MEAN_COLUMNS],
        *[
            col(name).isNotNull().cast("long").alias(f"n_{name}")
            for name in MEAN_COLUMNS
        ],
    )


def merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per product, date and weather condition."""
    sums = [
        F.sum(name).alias(name)
        for name in partials.columns
        if name.startswith(("n_", "sum_"))
    ]
    return partials.groupBy(*DAY_KEY, "weather_condition").agg(
        F.max("holiday_promo").alias("holiday_promo"),
        F.min("first_season").alias("first_season"),
        *sums,
    )


def with_day_context(merged_partials: DataFrame) -> DataFrame:
    """Add a `context` struct to one row per product-day, equal to the `daily_context` of that day's feed rows."""
    weather = col("weather_condition")
    ordered_window = Window.partitionBy(*DAY_KEY).orderBy(weather)
    day_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    frequency_sort_key = when(weather.isNotNull(), struct(-col("n_reports"), weather))
    sum_columns = {
        f"_{prefix}_{name}": F.sum(f"{prefix}_{name}").over(day_window)
        for name in MEAN_COLUMNS
        for prefix in ("sum", "n")
    }
    helper_columns = {
        "_weather": min_by(weather, frequency_sort_key).over(day_window),
        "_promotion": F.max("holiday_promo").over(day_window),
        "_season": F.min("first_season").over(day_window),
        "_place": row_number().over(ordered_window),
    }
    means = [
        mean_of_hundredths(col(f"_sum_{name}"), col(f"_n_{name}"), data_type).alias(
            output_col
        )
        for name, (output_col, data_type) in MEAN_COLUMNS.items()
    ]
    context = struct(
        col("_weather").alias("weather_condition"),
        _is_promotion(col("_promotion")),
        *means,
        col("_season.seasonality").alias("seasonality"),
    )
    first_row_context = when(col("_place") == 1, context).alias("context")
    return merged_partials.withColumns(sum_columns | helper_columns).select(
        *merged_partials.columns, first_row_context
    )


def aggregate_product_days(feed: DataFrame) -> DataFrame:
    """Compute each product-day's totals and context in a single aggregation over the feed."""
    return group_by_product_day(feed).agg(
        *_total_aggregates(), *_build_context_aggregates(feed)
    )


def with_sale_ids(product_days: DataFrame) -> DataFrame:
    """Assign sequential sale ids starting at 1. The ids are deterministic for a given set of product-days."""
    return with_row_number(product_days, DAY_KEY, "sale_id")


def _get_stock_snapshot(
    snapshot_date: Column, product_days: DataFrame, load_time: datetime | None
) -> DataFrame:
    timestamp = (load_time or datetime.now(timezone.utc)).replace(tzinfo=None)
    last_updated = lit(timestamp.isoformat()).cast(TIMESTAMP_NTZ).alias("last_updated")
    return product_days.filter(col("sale_date") == snapshot_date).select(
        "product_id", "current_stock", last_updated
    )


def inventory(feed: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Return stock across all stores on the feed's latest date, timestamped with `load_time` or the current UTC time."""
    return _get_stock_snapshot(
        latest_date(feed), aggregate_daily_totals(feed), load_time
    )


def with_supplier(catalogue: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign each product a supplier id, and sample its lead time and minimum order from its category's policy.

    Sampling uses a hash of the seed and product id, so it is deterministic across retries and repartitioning.
    """

    def policy_literal(policy: SupplyPolicy) -> Column:
        return struct(
            [lit(value).alias(name) for name, value in policy._asdict().items()]
        )

    def sample_by_hash(salt: str, options: Column) -> Column:
        digest = md5(concat(lit(f"{seed}:{salt}:"), "product_id"))
        hash_value = conv(substring(digest, 1, 8), 16, 10).cast("long")
        return get(options, (hash_value % size(options)).cast("int"))

    category_policies = [
        when(col("category") == name, policy_literal(policy))
        for name, policy in SUPPLY_POLICIES.items()
    ]
    return (
        with_row_number(catalogue, ["product_id"], "supplier_id")
        .withColumn(
            "policy",
            coalesce(*category_policies, policy_literal(DEFAULT_SUPPLY_POLICY)),
        )
        .withColumn(
            "lead_time_days",
            sample_by_hash(
                "lead",
                sequence("policy.shortest_lead_time", "policy.longest_lead_time"),
            ),
        )
        .withColumn(
            "min_order_qty", sample_by_hash("moq", col("policy.minimum_orders"))
        )
        .drop("policy")
    )


def build_stored_tables(
    feed: DataFrame,
    catalogue: DataFrame,
    load_time: datetime | None = None,
    seed: int = DEFAULT_SEED,
    stock_day: Column | None = None,
) -> dict[str, DataFrame]:
    """Build all five tables, keyed by name and cast to their schemas, from `catalogue` and one more pass over the feed.

    `catalogue` is the feed's `products` output. Stock is taken on `stock_day`, which defaults to the latest date
    reported for any product.
    """
    product_days, products_with_suppliers = run_in_parallel(
        feed.sparkSession,
        [
            lambda: with_sale_ids(aggregate_product_days(feed)),
            lambda: with_supplier(catalogue, seed),
        ],
    )
    stock = _get_stock_snapshot(
        latest_date(product_days) if stock_day is None else stock_day,
        product_days,
        load_time,
    )
    sources = [
        (PRODUCTS, products_with_suppliers),
        (SALES, product_days),
        (INVENTORY, stock),
        (SUPPLIERS, products_with_suppliers),
        (CONTEXT, product_days),
    ]
    return {table.name: conform_to_schema(rows, table) for table, rows in sources}
