"""Sales history reports: totals, trends, seasonality and date gaps.

Monthly lookback windows end on the latest date in the whole table, regardless of the product filter. Moving
averages are row-based, so duplicate dates count as separate rows and missing dates are not filled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_max,
    array_position,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    get,
    inline,
    lag,
    lit,
    max_by,
    percentile_approx,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    try_divide,
    when,
)

from shelfcast.functions.dates import (
    MONTH_NAMES,
    calendar_months_between,
    latest_date,
    month_name,
    months_to_cover,
)
from shelfcast.functions.numeric import percent_change, round_half_even
from shelfcast.functions.windows import moving_mean
from shelfcast.operators.joins import join_context
from shelfcast.operators.ordering import with_row_number
from shelfcast.operators.series import (
    TIME_ORDER,
    ProductSeries,
    limit_rows_per_product,
    filter_by_product,
)

HISTORY_MONTHS = 6
TREND_MONTHS = 3
WEEK_DAYS = 7
FOUR_WEEK_DAYS = 28


def recent_sales(
    sales: DataFrame, n_months: int, product_id: str | None = None
) -> DataFrame:
    """Return sales dated on or after `n_months` before the latest date."""
    return filter_by_product(sales, product_id).filter(
        col("sale_date") >= latest_date(sales, n_months)
    )


def demand_totals(sales: DataFrame) -> DataFrame:
    """Compute the row count, total units sold and mean daily demand per product."""
    return (
        filter_by_product(sales)
        .groupBy("product_id")
        .agg(count("*").alias("n_rows"), F.sum("qty_sold").alias("total_sold"))
        .withColumn("avg_daily", col("total_sold") / col("n_rows"))
    )


def sales_history(
    sales: DataFrame, n_months: int = HISTORY_MONTHS, product_id: str | None = None
) -> DataFrame:
    """Collect each product's recent sales into a sorted array, with their total and daily mean.

    The array is only computed if its column is selected. Use `recent_sales` to get the same records as rows.
    """
    records = sort_array(collect_list(struct(*TIME_ORDER, "qty_sold")))
    return (
        recent_sales(sales, n_months, product_id)
        .groupBy("product_id")
        .agg(
            lit(n_months).alias("n_months"),
            transform(records, lambda record: record.dropFields("sale_id")).alias(
                "records"
            ),
            F.sum("qty_sold").alias("total_sold"),
            round_half_even(F.sum("qty_sold") / count("*"), 2).alias("avg_daily"),
        )
    )


def _growth_rate(first_half_avg: Column, second_half_avg: Column) -> Column:
    return round_half_even(
        when(first_half_avg == 0, 0.0).otherwise(
            percent_change(first_half_avg, second_half_avg)
        ),
        2,
    )


def _second_half_row_count(n_rows: Column) -> Column:
    """Return the size of the second half, which gets the extra row when `n_rows` is odd."""
    return ceil(n_rows / 2)


def demand_trend(
    sales: DataFrame, n_months: int = TREND_MONTHS, product_id: str | None = None
) -> DataFrame:
    """Compare mean demand between the first and second halves of each product's recent rows."""
    quantity = col("qty_sold")
    position_from_end = col("position")
    n_rows = col("n_rows")
    is_second_half = position_from_end <= _second_half_row_count(n_rows)
    first_half_avg = avg(when(~is_second_half, quantity))
    second_half_avg = avg(when(is_second_half, quantity))
    last_week_avg = avg(
        when((position_from_end <= WEEK_DAYS) & (n_rows >= WEEK_DAYS), quantity)
    )
    return (
        ProductSeries.of(recent_sales(sales, n_months, product_id))
        .counted_back()
        .groupBy("product_id")
        .agg(
            lit(n_months).alias("n_months"),
            _growth_rate(first_half_avg, second_half_avg).alias("growth_rate"),
            round_half_even(first_half_avg, 2).alias("avg_first_half"),
            round_half_even(second_half_avg, 2).alias("avg_second_half"),
            round_half_even(last_week_avg, 2).alias("ma7_latest"),
        )
    )


def demand_by_window(sales: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Compute total sales and growth rate of the given products for every lookback window length.

    Returns a row for each `n_months` at which a product's window gains sales; its values apply until the next row.
    All lengths share one running total in reverse time order, which avoids duplicating sales for each window.
    """
    cumulative_window = Window.partitionBy("product_id").orderBy("n_months")
    window_totals = (
        sales.withColumn("latest", latest_date(sales))
        .groupBy(
            "product_id",
            months_to_cover(col("sale_date"), col("latest")).alias("n_months"),
        )
        .agg(count("*").alias("window_rows"), F.sum("qty_sold").alias("total_sold"))
        .join(product_ids, "product_id")
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("window_rows", "total_sold")
            }
        )
        .withColumn("position", _second_half_row_count(col("window_rows")))
    )
    second_half_rows = col("position")
    second_half_sold = col("running_total")
    first_half_avg = try_divide(
        col("total_sold") - second_half_sold, col("window_rows") - second_half_rows
    )
    running_totals = ProductSeries.of(sales).join_products(product_ids).counted_back()
    return running_totals.join(window_totals, ["product_id", "position"]).select(
        "product_id",
        "n_months",
        "total_sold",
        _growth_rate(first_half_avg, second_half_sold / second_half_rows).alias(
            "growth_rate"
        ),
    )


def _with_moving_mean(sales: DataFrame, output_col: str, n_rows: int) -> DataFrame:
    return ProductSeries.of(sales).with_trailing_columns(
        n_rows - 1,
        lambda df, window: df.withColumn(
            output_col, moving_mean("qty_sold", n_rows, window)
        ),
    )


def moving_average(sales: DataFrame, n_months: int = TREND_MONTHS) -> DataFrame:
    """Return recent sales with a trailing 7-row moving average. Rows before the lookback window are excluded."""
    return _with_moving_mean(recent_sales(sales, n_months), "ma7", WEEK_DAYS)


def monthly_demand(sales: DataFrame, product_id: str | None = None) -> DataFrame:
    """Compute mean daily demand per product and month of the year, across all years."""
    return (
        filter_by_product(sales, product_id)
        .groupBy("product_id", F.month("sale_date").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            (F.sum("qty_sold") / count("*")).alias("avg_qty"),
        )
    )


def seasonality_profile(
    sales: DataFrame,
    product_id: str | None = None,
    month_names: Sequence[str] = MONTH_NAMES,
) -> DataFrame:
    """Compute each product's monthly seasonal indices and peak month.

    An index is the month's demand divided by the unweighted mean of the product's monthly averages.
    The peak is selected from the rounded indices, with ties going to the earliest month.
    """

    def to_seasonal_index(month: Column) -> Column:
        index = round_half_even(try_divide(month.avg_qty, col("baseline")), 3)
        return struct(
            month_name(month.month, month_names).alias("month_name"),
            index.alias("season_index"),
        )

    sum_in_calendar_order = aggregate(
        "months", lit(0.0), lambda acc, month: acc + month.avg_qty
    )
    peak_index = array_max("by_month.season_index")
    peak_position = array_position("by_month.season_index", peak_index).cast("int")
    return (
        monthly_demand(sales, product_id)
        .groupBy("product_id")
        .agg(sort_array(collect_list(struct("month", "avg_qty"))).alias("months"))
        .withColumn("baseline", sum_in_calendar_order / size("months"))
        .withColumn("by_month", transform("months", to_seasonal_index))
        .select(
            "product_id",
            round_half_even(col("baseline"), 2).alias("overall_avg"),
            get("by_month.month_name", peak_position - 1).alias("peak_month"),
            peak_index.alias("peak_index"),
            "by_month",
        )
    )


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly totals, month-over-month growth and the 28-row moving average at each month's end."""
    month_window = Window.partitionBy("product_id").orderBy("month_start")
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    return (
        _with_moving_mean(sales, "ma_4w", FOUR_WEEK_DAYS)
        .groupBy("product_id", trunc("sale_date", "month").alias("month_start"))
        .agg(
            F.sum("qty_sold").alias("total_sold"),
            max_by("ma_4w", struct(*TIME_ORDER)).alias("ma_4w"),
        )
        .withColumn(
            "previous_total", when(is_consecutive, lag("total_sold").over(month_window))
        )
        .withColumn(
            "growth_pct", percent_change(col("previous_total"), col("total_sold"))
        )
        .select(
            "product_id",
            "month_start",
            "total_sold",
            "previous_total",
            "growth_pct",
            "ma_4w",
        )
    )


def monthly_change(sales: DataFrame, context: DataFrame) -> DataFrame:
    """Compare the last two months' sales, promotions and price, and include the same sales ratio a year earlier."""
    current = 0
    previous = 1
    current_last_year = 12
    previous_last_year = 13

    def monthly_mean(months_ago: int, col_name: str) -> Column:
        return avg(when(col("months_ago") == months_ago, col(col_name).cast("double")))

    def sales_ratio(later: int, earlier: int) -> Column:
        return try_divide(
            monthly_mean(later, "qty_sold"), monthly_mean(earlier, "qty_sold")
        )

    return (
        recent_sales(sales, previous_last_year + 1)
        .withColumn("latest", latest_date(sales))
        .withColumn(
            "months_ago", calendar_months_between(col("sale_date"), col("latest"))
        )
        .filter(
            col("months_ago").isin(
                current, previous, current_last_year, previous_last_year
            )
        )
        .transform(join_context, context, "left")
        .groupBy("product_id")
        .agg(
            monthly_mean(current, "qty_sold").alias("avg_now"),
            monthly_mean(previous, "qty_sold").alias("avg_before"),
            sales_ratio(current, previous).alias("sales_ratio"),
            monthly_mean(current, "is_holiday_promo").alias("promo_share_now"),
            monthly_mean(previous, "is_holiday_promo").alias("promo_share_before"),
            monthly_mean(current, "price_at_sale").alias("price_now"),
            monthly_mean(previous, "price_at_sale").alias("price_before"),
            sales_ratio(current_last_year, previous_last_year).alias("last_year_ratio"),
        )
        .dropna(subset=["avg_now", "avg_before"])
    )


def calendar_gaps(sales: DataFrame) -> DataFrame:
    """Find ranges of missing dates between each product's first sale and the table's latest date.

    Each product's distinct dates are collected into one set, whose size is bounded by the date range.
    """

    def gap_after(sale_date: Column, index: Column) -> Column:
        next_sale_date = get("days", index + 1)
        gap_end = coalesce(date_sub(next_sale_date, 1), col("latest"))
        return struct(
            date_add(sale_date, 1).alias("gap_start"),
            gap_end.alias("gap_end"),
            datediff(gap_end, sale_date).alias("n_days"),
            next_sale_date.isNull().alias("is_open"),
        )

    return (
        filter_by_product(sales)
        .groupBy("product_id")
        .agg(sort_array(collect_set("sale_date")).alias("days"))
        .withColumn("latest", latest_date(sales))
        .select(
            "product_id",
            inline(F.filter(transform("days", gap_after), lambda gap: gap.n_days > 0)),
        )
    )


def rank_products_by_sales(sales: DataFrame) -> DataFrame:
    """Rank products by total units sold, in descending order."""
    totals = demand_totals(sales).withColumnRenamed("n_rows", "n_days")
    return with_row_number(totals, [desc("total_sold"), "product_id"], "rank_no")


def context_preview(sales: DataFrame, context: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return each product's first `n_rows` sales joined to their context."""
    return limit_rows_per_product(join_context(sales, context), n_rows).select(
        "sale_id",
        "product_id",
        "row_no",
        "sale_date",
        "qty_sold",
        "weather_condition",
        "is_holiday_promo",
    )


def demand_quantiles(enriched_sales: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate p50, p95 and p99 of daily demand using mergeable sketches with a rank error of 1 / `accuracy`."""
    percentiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    quantiles = percentile_approx("qty_sold", list(percentiles.values()), accuracy)
    return enriched_sales.groupBy("category", "is_holiday_promo").agg(
        count("*").alias("n_rows"),
        *[quantiles[index].alias(name) for index, name in enumerate(percentiles)]
    )
