"""Catalogue-wide reports on sales and stock."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import demand, features, normalize, stock
from shelfcast.sources.tables import Tables


def sales_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by units sold, with their number of sales days and mean daily demand."""
    return demand.rank_products_by_sales(Tables(spark, data_dir).sales)


def low_stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product's stock with each of its suppliers' terms, lowest stock first."""
    tables = Tables(spark, data_dir)
    return stock.build_low_stock_report(
        tables.products, tables.inventory, tables.suppliers
    )


def moving_average_7(
    spark: SparkSession, data_dir: str, n_months: int = demand.TREND_MONTHS
) -> DataFrame:
    """Compute a seven-row moving average of recent daily sales."""
    return demand.moving_average(Tables(spark, data_dir).sales, n_months)


def monthly_demand(
    spark: SparkSession, data_dir: str, product_id: str | None = None
) -> DataFrame:
    """Compute mean daily demand for each month of the year."""
    return demand.monthly_demand(Tables(spark, data_dir).sales, product_id)


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by calendar month, with month-on-month growth and a four-week average."""
    return demand.monthly_growth(Tables(spark, data_dir).sales)


def monthly_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month-on-month changes in sales, promotion and price, with the sales change a year earlier."""
    tables = Tables(spark, data_dir)
    return demand.monthly_change(tables.sales, tables.context)


def demand_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of daily demand by category and promotion status."""
    tables = Tables(spark, data_dir)
    return demand.demand_quantiles(
        features.enrich_sales(tables.sales, tables.context, tables.products)
    )


def daily_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's risk class for every day in the feed, with the previous day's class."""
    tables = Tables(spark, data_dir)
    return stock.compute_risk_history(
        normalize.aggregate_daily_totals(tables.feed), tables.suppliers
    )


def feed_to_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk ranking directly from the store feed, without loading it into the warehouse first."""
    tables = Tables(spark, data_dir)
    feed = tables.feed
    products = normalize.products(feed)
    inventory = normalize.inventory(feed)
    sales = normalize.aggregate_daily_totals(feed)
    return stock.rank_by_risk(
        stock.compute_stock_risk(products, inventory, tables.suppliers, sales)
    )
