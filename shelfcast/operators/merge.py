"""Upsert a new feed into the stored tables. The `outcome` column marks each row as inserted, updated or kept."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from shelfcast.functions.dates import collect_date_literal, latest_date
from shelfcast.functions.numeric import total
from shelfcast.operators import normalize
from shelfcast.operators.constraints import is_too_long
from shelfcast.operators.feed import split_by_reason
from shelfcast.operators.normalize import DAY_KEY
from shelfcast.schemas import SALES
from shelfcast.sources.scratch import materialize


def _merge_outcome(is_stored: Column, has_changed: Column) -> Column:
    return (
        when(~is_stored, "inserted")
        .when(has_changed, "updated")
        .otherwise("kept")
        .alias("outcome")
    )


def _pack_non_key_columns(df: DataFrame, struct_name: str) -> DataFrame:
    """Pack all columns except `product_id` into a struct, which is null when an outer join finds no match."""
    return df.select(
        "product_id", struct(*df.drop("product_id").columns).alias(struct_name)
    )


def merge_sales(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed's daily totals into the stored sales, assigning new ids to inserted rows.

    Matched product-days are deduplicated and keep their lowest id. Rows dated before the feed's earliest date
    are passed through without a shuffle.
    """
    is_merge_candidate = col("product_id").isNotNull() & (
        col("sale_date") >= collect_date_literal(feed, F.min("sale_date"))
    )
    stored_days = (
        stored.filter(is_merge_candidate)
        .groupBy(*DAY_KEY)
        .agg(
            F.min("sale_id").alias("sale_id"),
            min_by("qty_sold", "sale_id").alias("stored_qty"),
        )
    )
    is_stored = col("sale_id").isNotNull()
    incoming = materialize(
        normalize.aggregate_daily_totals(feed)
        .join(stored_days, DAY_KEY, "left")
        .select(
            *SALES.schema.names,
            _merge_outcome(is_stored, col("qty_sold") != col("stored_qty"))
        )
    )
    matched = incoming.filter(is_stored)
    max_sale_id = stored.select(zeroifnull(F.max("sale_id"))).scalar()
    inserted = normalize.with_sale_ids(incoming.filter(~is_stored)).withColumn(
        "sale_id", col("sale_id") + max_sale_id
    )
    unmatched = stored.filter(is_merge_candidate).join(matched, DAY_KEY, "left_anti")
    unchanged = (
        stored.filter(~is_merge_candidate.eqNullSafe(True))
        .unionByName(unmatched)
        .withColumn("outcome", lit("kept"))
    )
    return unchanged.unionByName(matched).unionByName(inserted)


def merge_products(stored: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert new products, update prices and fill null categories. Existing names are never overwritten.

    Returns the merged catalogue and the rejected feed products, each with its `reason`.
    """
    is_new = col("old").isNull()
    rejection_reason = (
        when(is_too_long(["category"]), "category_too_long")
        .when(is_new & is_too_long(["product_id"]), "id_too_long")
        .when(is_new & col("product_name").isNull(), "no_category")
    )
    incoming = normalize.products(feed).join(
        _pack_non_key_columns(stored, "old"), "product_id", "left"
    )
    accepted, rejected = split_by_reason(
        materialize(incoming.withColumn("reason", rejection_reason).drop("old"))
    )

    old, new = col("old"), col("new")
    category = coalesce(old.category, new.category)
    price = coalesce(new.unit_price, old.unit_price)
    merged = _pack_non_key_columns(stored, "old").join(
        _pack_non_key_columns(accepted, "new"), "product_id", "full"
    )
    return (
        merged.select(
            "product_id",
            coalesce(old.product_name, new.product_name).alias("product_name"),
            category.alias("category"),
            price.alias("unit_price"),
            _merge_outcome(
                ~is_new,
                ~(category.eqNullSafe(old.category) & price.eqNullSafe(old.unit_price)),
            ),
        ),
        rejected,
    )


def merge_inventory(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert each product's stock from its latest date in the feed, unless the stored row is at least as recent."""
    daily_stock = normalize.group_by_product_day(feed).agg(
        total("inventory_level").alias("current_stock"),
        F.max("received_at").alias("last_updated"),
    )
    latest_stock = daily_stock.groupBy("product_id").agg(
        max_by(struct("current_stock", "last_updated"), "sale_date").alias("new")
    )
    old, new = col("old"), col("new")
    is_newer = new.isNotNull() & (
        old.last_updated.isNull() | (old.last_updated < new.last_updated)
    )
    return (
        _pack_non_key_columns(stored, "old")
        .join(latest_stock, "product_id", "full")
        .withColumn("merged", when(is_newer, new).otherwise(old))
        .select("product_id", "merged.*", _merge_outcome(old.isNotNull(), is_newer))
    )


def reconcile_sales(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare the feed's daily totals with the stored totals per product, over their overlapping date range."""

    def in_date_range(df: DataFrame) -> Column:
        return col("sale_date").between(
            df.select(F.min("sale_date")).scalar(), latest_date(df)
        )

    stored_rows = stored.filter(in_date_range(feed)).select(
        *DAY_KEY, col("qty_sold").alias("stored")
    )
    feed_rows = feed.filter(in_date_range(stored)).select(
        *DAY_KEY, zeroifnull("units_sold").alias("reported")
    )
    combined = stored_rows.unionByName(feed_rows, allowMissingColumns=True)
    daily_totals = normalize.group_by_product_day(combined).agg(
        F.sum("stored").alias("stored"), F.sum("reported").alias("reported")
    )
    return daily_totals.groupBy("product_id").agg(
        count_if(col("stored") == col("reported")).alias("n_equal"),
        count_if(col("stored") != col("reported")).alias("n_different"),
        count_if(isnull("reported")).alias("n_only_stored"),
        count_if(isnull("stored")).alias("n_only_reported"),
        total("stored").alias("stored_units"),
        total("reported").alias("reported_units"),
    )
