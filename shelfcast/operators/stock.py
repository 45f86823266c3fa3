"""Stock on hand, supplier terms, and stockout risk."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, lag, min_by, when

from shelfcast.functions.dates import format_timestamp
from shelfcast.functions.risk import (
    days_of_stock,
    needs_reorder,
    classify_risk,
    risk_sort_key,
)
from shelfcast.operators.demand import demand_totals
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.ordering import with_row_number
from shelfcast.operators.series import filter_by_product

# The daily demand assumed for a product with no sales history.
DEFAULT_DAILY_DEMAND = 1.0

POSITION_COLUMNS = (
    "supplier_id",
    "product_id",
    "product_name",
    "category",
    "current_stock",
)
RISK_COLUMNS = (*POSITION_COLUMNS, "days_of_stock", "lead_time_days", "risk")


def current_stock(
    products: DataFrame, inventory: DataFrame, product_id: str | None = None
) -> DataFrame:
    """Return the current stock of products present in both the catalogue and the inventory."""
    last_updated = format_timestamp(col("last_updated")).alias("last_updated")
    product_stock = filter_by_product(inventory, product_id).join(
        products, "product_id"
    )
    return product_stock.select(
        "product_id", "product_name", "category", "current_stock", last_updated
    )


def get_primary_supplier(
    suppliers: DataFrame, product_id: str | None = None
) -> DataFrame:
    """Return each product's primary supplier (lowest `supplier_id`) and that supplier's terms."""
    terms = [
        min_by(name, "supplier_id").alias(name)
        for name in ("lead_time_days", "min_order_qty")
    ]
    product_suppliers = filter_by_product(suppliers, product_id)
    return product_suppliers.groupBy("product_id").agg(
        F.min("supplier_id").alias("supplier_id"), *terms
    )


def build_stock_positions(
    products: DataFrame, inventory: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Join each supplier row to its product and that product's stock."""
    return join_lookup(suppliers, products.join(inventory, "product_id"), "product_id")


def with_risk(positions: DataFrame) -> DataFrame:
    """Add `days_of_stock` and `risk` from `current_stock`, `avg_daily` and `lead_time_days`."""
    stock = col("current_stock")
    demand = col("avg_daily")
    return positions.withColumns(
        {
            "days_of_stock": days_of_stock(stock, demand),
            "risk": classify_risk(stock, demand, col("lead_time_days")),
        }
    )


def with_avg_daily_demand(positions: DataFrame, sales: DataFrame) -> DataFrame:
    """Add `avg_daily`, the product's mean demand over its full history."""
    demand = demand_totals(sales).select("product_id", "avg_daily")
    return positions.join(demand, "product_id", "left").fillna(
        {"avg_daily": DEFAULT_DAILY_DEMAND}
    )


def compute_stock_risk(
    products: DataFrame, inventory: DataFrame, suppliers: DataFrame, sales: DataFrame
) -> DataFrame:
    """Classify the stockout risk of each product and supplier pair, using that supplier's lead time."""
    return with_risk(
        build_stock_positions(
            with_avg_daily_demand(products, sales), inventory, suppliers
        )
    ).select(*RISK_COLUMNS)


def rank_by_risk(risks: DataFrame) -> DataFrame:
    """Add a global `rank_no`, with the most urgent risk class first."""
    return with_row_number(
        risks, [risk_sort_key(col("risk")), "product_id", "supplier_id"], "rank_no"
    )


def rank_within_category(risks: DataFrame) -> DataFrame:
    """Rank rows by risk within each category, and count the category's products at risk of a stockout.

    Categories can be heavily skewed, so all rows are numbered in one distributed pass and
    each category's starting offset is then subtracted.
    """
    ranked = with_row_number(
        risks,
        ["category", risk_sort_key(col("risk")), "product_id", "supplier_id"],
        "position",
    )
    category_stats = ranked.groupBy("category").agg(
        F.min("position").alias("first_position"),
        count_distinct(when(needs_reorder(col("risk")), col("product_id"))).alias(
            "n_at_risk"
        ),
    )
    rank_no = col("position") - col("first_position") + 1
    return join_lookup(ranked, category_stats, "category").select(
        *risks.columns, rank_no.alias("rank_no"), "n_at_risk"
    )


def build_low_stock_report(
    products: DataFrame, inventory: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return stock levels with each supplier's terms, ranked by ascending stock."""
    positions = build_stock_positions(products, inventory, suppliers)
    report = positions.select(*POSITION_COLUMNS, "lead_time_days", "min_order_qty")
    return with_row_number(
        report, ["current_stock", "product_id", "supplier_id"], "rank_no"
    )


def compute_risk_history(product_days: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Compute the risk class on each reported day from the average demand to date.

    `product_days` has one row per product and date, so the date range bounds the size of each window partition.
    """
    window = Window.partitionBy("product_id").orderBy("sale_date")
    running_avg = avg("qty_sold").over(window.rowsBetween(Window.unboundedPreceding, 0))
    positions = product_days.join(
        get_primary_supplier(suppliers), "product_id"
    ).withColumn("avg_daily", running_avg)
    return with_risk(positions).select(
        "product_id",
        "sale_date",
        "current_stock",
        "avg_daily",
        "days_of_stock",
        "lead_time_days",
        "risk",
        lag("risk").over(window).alias("previous_risk"),
    )
