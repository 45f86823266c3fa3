"""Feature engineering for demand forecasting.

Lags and rolling statistics are row-based rather than date-based, and always exclude the current row's quantity.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    lag,
    least,
    lit,
    max_by,
    reverse,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from shelfcast.functions.dates import calendar_features
from shelfcast.functions.numeric import WIDE_INTEGER, stddev_from_sums
from shelfcast.functions.windows import (
    rolling_stddev,
    rolling_sum,
    rolling_sum_of_squares,
)
from shelfcast.operators.demand import FOUR_WEEK_DAYS, WEEK_DAYS, demand_totals
from shelfcast.operators.joins import join_context, join_lookup
from shelfcast.operators.series import TIME_ORDER, ProductSeries, limit_rows_per_product
from shelfcast.schemas import FEATURES

CONTEXT_COLUMNS = ("weather_condition", "is_holiday_promo", "price_at_sale")
MATRIX_COLUMNS = ("sale_id", "product_id", "sale_date", *FEATURES, "target")


def with_context(sales: DataFrame, context: DataFrame) -> DataFrame:
    """Inner join sales to their context, adding the weather, promotion flag and price."""
    return join_context(sales, context.select("sale_id", *CONTEXT_COLUMNS))


def select_categories(products: DataFrame) -> DataFrame:
    """Select the catalogue columns needed to build features."""
    return products.select("product_id", "category")


def enrich_sales(
    sales: DataFrame, context: DataFrame, products: DataFrame
) -> DataFrame:
    """Inner join sales to context and products, adding the weather, promotion flag, price and category."""
    return join_lookup(
        with_context(sales, context), select_categories(products), "product_id"
    )


def _rolling_columns(
    n_rows: Column, window_sum: Column, stddev: Column
) -> dict[str, Column]:
    has_full_week = n_rows >= WEEK_DAYS
    return {
        "rolling_avg_4w": when(has_full_week, window_sum / n_rows),
        "rolling_std_4w": when(has_full_week, stddev),
    }


def _add_lags(sales: DataFrame, series: WindowSpec) -> DataFrame:
    lags = {
        "lag_1_week": lag("qty_sold", WEEK_DAYS).over(series),
        "lag_4_week": lag("qty_sold", FOUR_WEEK_DAYS).over(series),
        "_n_rows": least(row_number().over(series) - 1, lit(FOUR_WEEK_DAYS)),
    }
    rolling_args = (
        col("qty_sold"),
        zeroifnull("lag_4_week"),
        series.rowsBetween(Window.unboundedPreceding, -1),
    )
    square_sums = {
        f"_squares_{index}": part
        for index, part in enumerate(rolling_sum_of_squares(*rolling_args))
    }
    n_rows = col("_n_rows")
    window_sum = col("_sum")
    return (
        sales.withColumns(lags)
        .withColumns({"_sum": rolling_sum(*rolling_args), **square_sums})
        .withColumns(
            _rolling_columns(
                n_rows,
                window_sum,
                rolling_stddev(n_rows, window_sum, list(map(col, square_sums))),
            )
        )
        .drop("_n_rows", "_sum", *square_sums)
    )


def with_lags(series: ProductSeries) -> DataFrame:
    """Add lag, rolling and calendar features to every row. Rolling features require at least 7 preceding rows."""
    return series.with_trailing_columns(FOUR_WEEK_DAYS, _add_lags).withColumns(
        calendar_features(col("sale_date"))
    )


def build_product_history(series: ProductSeries, products: DataFrame) -> DataFrame:
    """Return the given products' rows with category and lag features, including warm-up rows."""
    return with_lags(series.join_products(select_categories(products)))


def build_lagged_history(
    sales: DataFrame, context: DataFrame, products: DataFrame
) -> DataFrame:
    """Return enriched sales with lag features. Per-product row counts come from one sales column, before the join."""
    return build_product_history(
        ProductSeries.of(sales).transform(lambda df: with_context(df, context)),
        products,
    )


def filter_complete_rows(history: DataFrame) -> DataFrame:
    """Keep the rows usable for training: those past the warm-up period with a non-null price."""
    complete_rows = history.filter(
        col("lag_4_week").isNotNull() & col("price_at_sale").isNotNull()
    )
    with_price = complete_rows.withColumn(
        "price", col("price_at_sale").cast("double")
    ).drop("price_at_sale")
    return with_price.withColumnRenamed("qty_sold", "target")


def summarize_dropped_rows(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Count, per product, the sales that become feature rows and those dropped for each reason."""
    is_warmup = col("lag_4_week").isNull()
    has_price = col("price_at_sale").isNotNull()
    conditions = {
        "n_warmup": is_warmup,
        "n_no_price": ~is_warmup & ~has_price,
        "n_features": ~is_warmup & has_price,
    }
    matched_counts = history.groupBy("product_id").agg(
        count("*").alias("n_matched"),
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    n_sales = col("n_rows")
    return (
        demand_totals(sales)
        .join(matched_counts, "product_id", "left")
        .fillna(0)
        .select(
            "product_id",
            n_sales.alias("n_sales"),
            (n_sales - col("n_matched")).alias("n_unmatched"),
            *conditions,
        )
    )


def history_after(sales: DataFrame, products: DataFrame, cutoff: Column) -> DataFrame:
    """Build the lagged history for dates after `cutoff`. `sales` must include the context columns.

    Only each product's last 28 rows on or before the cutoff are included in the window.
    """
    is_new = col("sale_date") > cutoff
    lookback_rows = limit_rows_per_product(
        sales.filter(~is_new), FOUR_WEEK_DAYS, newest_first=True
    ).drop("row_no")
    series = ProductSeries.of(
        lookback_rows.unionByName(sales.filter(is_new)), sized_by=sales.filter(is_new)
    )
    return build_product_history(series, products).filter(is_new)


def latest_four_weeks(sales: Column) -> Column:
    """Return the latest 28 structs in a sales array, oldest first. Their leading fields must be date and id."""
    return reverse(F.slice(sort_array(sales, asc=False), 1, FOUR_WEEK_DAYS))


def next_day_lags(quantities: Column) -> dict[str, Column]:
    """Compute the next row's lag and rolling features from an array of up to 28 preceding quantities."""
    window_sum = aggregate(
        quantities, lit(0).cast("long"), lambda acc, value: acc + value
    )
    sum_of_squares = aggregate(
        quantities,
        lit(0).cast(WIDE_INTEGER),
        lambda acc, value: acc + value.cast(WIDE_INTEGER) * value,
    )
    return {
        "lag_1_week": try_element_at(quantities, lit(-WEEK_DAYS)),
        "lag_4_week": try_element_at(quantities, lit(-FOUR_WEEK_DAYS)),
        **_rolling_columns(
            size(quantities),
            window_sum,
            stddev_from_sums(size(quantities), window_sum, sum_of_squares),
        ),
    }


def build_next_day_features(
    sales: DataFrame, products: DataFrame, last_date: Column
) -> DataFrame:
    """Build unencoded feature rows for the day after `last_date`. `sales` must include the context columns.

    Products with fewer than 28 rows are excluded. The next day's context is unknown, so the last weather,
    promotion flag and non-null price are forward-filled. `recent` holds the last 28 quantities, oldest first.
    """
    has_price = col("price_at_sale").isNotNull()
    sort_key = struct(*TIME_ORDER)
    # Limit rows with and without a price separately to retain the last non-null price, however old it is.
    latest_rows = limit_rows_per_product(
        sales, FOUR_WEEK_DAYS, newest_first=True, per=[has_price]
    )
    return (
        latest_rows.groupBy("product_id")
        .agg(
            *[
                max_by(name, sort_key).alias(name)
                for name in ("weather_condition", "is_holiday_promo")
            ],
            max_by("price_at_sale", when(has_price, sort_key))
            .cast("double")
            .alias("price"),
            latest_four_weeks(
                collect_list(struct(*TIME_ORDER, "qty_sold"))
            ).qty_sold.alias("recent"),
            count("*").alias("n_rows"),
        )
        .filter(col("n_rows") >= FOUR_WEEK_DAYS)
        .drop("n_rows")
        .join(select_categories(products), "product_id")
        .withColumns(
            {"forecast_date": date_add(last_date, 1), **next_day_lags(col("recent"))}
        )
        .withColumns(calendar_features(col("forecast_date")))
    )
