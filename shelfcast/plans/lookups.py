"""The six buyer-facing lookups, run for a single product or the whole catalogue in one job.

An unknown product or category returns an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.operators import demand, serving, stock
from shelfcast.sources.store import Store
from shelfcast.sources.tables import Tables


def current_stock(
    spark: SparkSession, data_dir: str, product_id: str | None = None
) -> DataFrame:
    """Return stock on hand with the product name, category and last-updated timestamp."""
    tables = Tables(spark, data_dir)
    return stock.current_stock(tables.products, tables.inventory, product_id)


def sales_history(
    spark: SparkSession,
    data_dir: str,
    product_id: str | None = None,
    n_months: int = demand.HISTORY_MONTHS,
) -> DataFrame:
    """Return each product's recent daily sales as a sorted array, with their total and mean."""
    return demand.sales_history(Tables(spark, data_dir).sales, n_months, product_id)


def supplier_leadtime(
    spark: SparkSession, data_dir: str, product_id: str | None = None
) -> DataFrame:
    """Return the lead time and minimum order quantity of each product's primary supplier (lowest ID)."""
    return stock.get_primary_supplier(Tables(spark, data_dir).suppliers, product_id)


def demand_trend(
    spark: SparkSession,
    data_dir: str,
    product_id: str | None = None,
    n_months: int = demand.TREND_MONTHS,
) -> DataFrame:
    """Return the demand growth rate over recent months and the latest seven-row moving average."""
    return demand.demand_trend(Tables(spark, data_dir).sales, n_months, product_id)


def seasonality_profile(
    spark: SparkSession, data_dir: str, product_id: str | None = None
) -> DataFrame:
    """Return the seasonal index for each month of the year and the peak demand month."""
    return demand.seasonality_profile(Tables(spark, data_dir).sales, product_id)


def risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by stock risk, starting with those expected to stock out within their lead time."""
    tables = Tables(spark, data_dir)
    return stock.rank_by_risk(
        stock.compute_stock_risk(
            tables.products, tables.inventory, tables.suppliers, tables.sales
        )
    )


def risk_by_category(
    spark: SparkSession, data_dir: str, category: str | None = None
) -> DataFrame:
    """Rank products by stock risk within each category, optionally filtered to `category`."""
    tables = Tables(spark, data_dir)
    products = (
        tables.products
        if category is None
        else tables.products.filter(col("category") == category)
    )
    return stock.rank_within_category(
        stock.compute_stock_risk(
            products, tables.inventory, tables.suppliers, tables.sales
        )
    )


def answer_tool_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a batch of lookup requests in one job. Invalid requests return a status instead of raising."""
    tables = Tables(spark, data_dir)
    return serving.answer_requests(
        tables.requests,
        tables.products,
        tables.inventory,
        tables.suppliers,
        tables.sales,
    )


def product_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the results of all six lookups as one row per product."""
    tables = Tables(spark, data_dir)
    overview = serving.build_product_overview(
        tables.products, tables.inventory, tables.suppliers, tables.sales
    )
    return Store(spark, output_dir).publish("product_overview", overview)
