"""Combine the six lookups into a per-product overview or into answers to user requests."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    nvl2,
    struct,
    when,
    zeroifnull,
)

from shelfcast.operators import demand, stock
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.scratch import materialize

# The read-only lookups that a request can specify in `tool_name`.
TOOLS = (
    "current_stock",
    "sales_history",
    "supplier_leadtime",
    "demand_trend",
    "seasonality_profile",
    "risk_ranking",
)


def _left_join_lookups(products: DataFrame, *lookups: DataFrame) -> DataFrame:
    return reduce(
        lambda joined, lookup: joined.join(lookup, "product_id", "left"),
        lookups,
        products,
    )


def build_product_overview(
    products: DataFrame, inventory: DataFrame, suppliers: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return one row per catalogue product, with nulls where a lookup has no match."""
    primary_suppliers = stock.get_primary_supplier(suppliers)
    return _left_join_lookups(
        products.select("product_id", "product_name", "category"),
        inventory.select("product_id", "current_stock"),
        primary_suppliers.drop("supplier_id"),
        demand.sales_history(sales).select("product_id", "total_sold", "avg_daily"),
        demand.demand_trend(sales).select("product_id", "growth_rate", "ma7_latest"),
        demand.seasonality_profile(sales).select(
            "product_id", "peak_month", "peak_index"
        ),
        stock.compute_stock_risk(products, inventory, primary_suppliers, sales).select(
            "product_id", "days_of_stock", "risk"
        ),
    )


def _get_requested_products(requests: DataFrame, *tools: str) -> DataFrame:
    return (
        requests.filter(col("tool_name").isin(*tools))
        .select("product_id")
        .dropna()
        .distinct()
    )


def _wrap_answer(value: Column, exists: Column | None = None) -> Column:
    """Wrap an answer in a struct to distinguish a null value from a missing answer."""
    return when(
        value.isNotNull() if exists is None else exists,
        struct(value.cast("double").alias("value")),
    )


def _window_answer(metric: str, default_months: int) -> Column:
    n_months = coalesce("n_months", lit(default_months))
    window = array_max(
        F.filter("windows", lambda candidate: candidate.n_months <= n_months)
    )
    return _wrap_answer(window[metric], window.isNotNull())


def answer_requests(
    requests: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
    suppliers: DataFrame,
    sales: DataFrame,
) -> DataFrame:
    """Answer each distinct request with the primary metric of the requested lookup.

    Each product is looked up once regardless of how often it is requested, and sales are sorted only for
    the products that require it. `status` is 'ok', 'not_found' or 'unknown_tool'.
    """
    windows = (
        demand.demand_by_window(
            sales, _get_requested_products(requests, "sales_history", "demand_trend")
        )
        .groupBy("product_id")
        .agg(
            collect_list(struct("n_months", "total_sold", "growth_rate")).alias(
                "windows"
            )
        )
    )
    product_metrics = _left_join_lookups(
        _get_requested_products(requests, *TOOLS),
        stock.current_stock(products, inventory).select("product_id", "current_stock"),
        stock.get_primary_supplier(suppliers).select("product_id", "lead_time_days"),
        demand.seasonality_profile(sales).select(
            "product_id", "overall_avg", "peak_index"
        ),
        windows,
    )
    critical_risks = stock.compute_stock_risk(
        products, inventory, suppliers, sales
    ).filter("risk = 'CRITICAL'")
    critical_counts = materialize(
        critical_risks.groupBy("category").agg(count("*").alias("n_critical"))
    )
    n_critical = nvl2(
        "category", "n_critical", critical_counts.select(F.sum("n_critical")).scalar()
    )

    tool = col("tool_name")
    answer = (
        when(tool == "current_stock", _wrap_answer(col("current_stock")))
        .when(
            tool == "sales_history", _window_answer("total_sold", demand.HISTORY_MONTHS)
        )
        .when(tool == "supplier_leadtime", _wrap_answer(col("lead_time_days")))
        .when(
            tool == "demand_trend", _window_answer("growth_rate", demand.TREND_MONTHS)
        )
        .when(
            tool == "seasonality_profile",
            _wrap_answer(col("peak_index"), col("overall_avg").isNotNull()),
        )
        .when(tool == "risk_ranking", _wrap_answer(zeroifnull(n_critical)))
    )
    status = (
        when(col("found").isNotNull(), "ok")
        .when(tool.isin(*TOOLS), "not_found")
        .otherwise("unknown_tool")
    )
    return (
        requests.select("request_id", "tool_name", "product_id", "category", "n_months")
        .distinct()
        .transform(join_lookup, product_metrics, "product_id", "left")
        .transform(join_lookup, critical_counts, "category", "left")
        .withColumn("found", answer)
        .select(
            "request_id",
            "tool_name",
            status.alias("status"),
            col("found.value").alias("answer"),
        )
    )


def with_stock_answers(
    requests: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Enrich each request with a lookup `status` and the product's name, category and current stock."""
    status = when(col("current_stock").isNotNull(), "ok").otherwise("not_found")
    return join_lookup(
        requests, stock.current_stock(products, inventory), "product_id", "left"
    ).select(
        *requests.columns,
        status.alias("status"),
        "product_name",
        "category",
        "current_stock"
    )
