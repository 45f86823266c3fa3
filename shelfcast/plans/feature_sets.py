"""Jobs that build, save and append to the feature matrix, and that fit and apply its encoders."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, date_sub, least, when

from shelfcast.functions.dates import collect_date_literal
from shelfcast.operators import encoders, features, normalize, splits
from shelfcast.operators.demand import FOUR_WEEK_DAYS, WEEK_DAYS
from shelfcast.operators.features import MATRIX_COLUMNS
from shelfcast.operators.joins import broadcast_if_small, join_lookup
from shelfcast.operators.series import (
    ProductSeries,
    limit_rows_per_product,
    filter_by_product,
)
from shelfcast.session import run_in_parallel
from shelfcast.sources.scratch import materialize
from shelfcast.sources.store import Store, StoreVersion
from shelfcast.sources.tables import Tables

MATRIX_TABLE = "feature_matrix"
PRODUCT_ENCODERS_TABLE = "product_encoders"

# Long enough to cover 28 sales for a product with occasional missing days.
LOOKBACK_DAYS = 42

log = logging.getLogger(__name__)


def build_feature_rows(tables: Tables, product_id: str | None = None) -> DataFrame:
    """Build the feature rows for one product or all products, leaving weather and category unencoded."""
    if product_id is None:
        return features.filter_complete_rows(
            features.build_lagged_history(tables.sales, tables.context, tables.products)
        )
    series = ProductSeries.of(
        join_sales_with_context(tables, product_id),
        sized_by=filter_by_product(tables.sales, product_id),
    )
    return features.filter_complete_rows(
        features.build_product_history(series, tables.products)
    )


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sales with the day's weather, promotion flag and price, and the product's category."""
    tables = Tables(spark, data_dir)
    return features.enrich_sales(tables.sales, tables.context, tables.products)


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar, lag and rolling features to every sale. Lag and rolling values are null during warm-up."""
    sales = Tables(spark, data_dir).sales
    return features.with_lags(ProductSeries.of(sales)).select(
        *sales.columns,
        "month",
        "week_of_year",
        "lag_1_week",
        "lag_4_week",
        "rolling_avg_4w",
        "rolling_std_4w"
    )


def feature_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales dropped from the feature matrix, by product and reason."""
    tables = Tables(spark, data_dir)
    return features.summarize_dropped_rows(
        tables.sales,
        features.build_lagged_history(tables.sales, tables.context, tables.products),
    )


def chronological_split(
    spark: SparkSession, data_dir: str, train_fraction: float = splits.TRAIN_FRACTION
) -> DataFrame:
    """Label the earliest feature rows 'train' and the rest 'test', keeping each date in a single split."""
    keys = materialize(
        build_feature_rows(Tables(spark, data_dir)).select(
            "sale_id", "product_id", "sale_date"
        )
    )
    return keys.withColumn(
        "split", when(splits.is_train(keys, train_fraction), "train").otherwise("test")
    )


def _join_subset_with_context(sales: DataFrame, context: DataFrame) -> DataFrame:
    """Join a small subset of sales to their context, pre-filtering the context with a semi join before any shuffle."""
    sale_ids = broadcast_if_small(sales.select("sale_id"))
    return features.with_context(sales, context.join(sale_ids, "sale_id", "left_semi"))


def join_sales_with_context(tables: Tables, product_id: str | None = None) -> DataFrame:
    """Inner join the sales of one product or all products to their context: weather, promotion flag and price."""
    join_fn = features.with_context if product_id is None else _join_subset_with_context
    return join_fn(filter_by_product(tables.sales, product_id), tables.context)


def _encode_matrix(history: DataFrame, encodings: DataFrame) -> DataFrame:
    return encoders.encode(features.filter_complete_rows(history), encodings).select(
        *MATRIX_COLUMNS
    )


def _publish_matrix(version: StoreVersion) -> StoreVersion:
    matrix = version.read(MATRIX_TABLE)
    version.notes[MATRIX_TABLE] = {"n_rows": matrix.count(), "columns": matrix.columns}
    version.publish()
    log.info(
        "Published the feature matrix at %s: %s",
        version.root,
        version.notes[MATRIX_TABLE],
    )
    return version


def _save_matrix(
    store: Store, series: ProductSeries, products: DataFrame, encodings: DataFrame
) -> StoreVersion:
    matrix = _encode_matrix(features.build_product_history(series, products), encodings)
    version = store.current()
    run_in_parallel(
        store.spark,
        [
            lambda: version.replace(MATRIX_TABLE, matrix),
            lambda: encoders.save(version, encodings),
        ],
    )
    return _publish_matrix(version)


def build_matrix_from_stored(
    sales: DataFrame, products: DataFrame, store: Store
) -> StoreVersion:
    """Build and publish the encoders and the matrix from materialized sales already joined to their context."""
    series, encodings = run_in_parallel(
        store.spark,
        [lambda: ProductSeries.of(sales), lambda: encoders.fit(sales, products)],
    )
    return _save_matrix(store, series, products, encodings)


def _build_matrix_from_joined(
    joined: DataFrame, products: DataFrame, store: Store
) -> StoreVersion:
    """Materialize the join, the job's largest shuffle, and reuse it to build both the encoders and the matrix."""
    return build_matrix_from_stored(materialize(joined), products, store)


def build_matrix(
    tables: Tables, output_dir: str | None, product_id: str | None = None
) -> StoreVersion:
    """Fit the encoders on the stored history, and publish them together with the encoded matrix."""
    return _build_matrix_from_joined(
        join_sales_with_context(tables, product_id),
        tables.products,
        Store(tables.spark, output_dir),
    )


def feature_matrix_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    product_id: str | None = None,
) -> DataFrame:
    """Publish the feature matrix as Parquet and its encoders as JSON, replacing any previous versions."""
    return build_matrix(Tables(spark, data_dir), output_dir, product_id).read(
        MATRIX_TABLE
    )


def feed_to_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish the feature matrix and its encoders directly from the store feed."""
    feed = Tables(spark, data_dir).feed
    product_days = normalize.aggregate_product_days(feed).select(
        *normalize.DAY_KEY, "qty_sold", *features.CONTEXT_COLUMNS
    )
    catalogue = features.select_categories(normalize.products(feed))
    sales, products = run_in_parallel(
        spark,
        [lambda: normalize.with_sale_ids(product_days), lambda: materialize(catalogue)],
    )
    # These sales have one row per product and day, so no product can be oversized.
    series = ProductSeries(sales)
    return _save_matrix(
        Store(spark, output_dir), series, products, encoders.fit(sales, products)
    ).read(MATRIX_TABLE)


def features_per_product(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    product_id: str | None = None,
) -> DataFrame:
    """Build the feature matrix with encoders fitted per product, and publish those as `product_encoders`."""
    tables = Tables(spark, data_dir)
    sales = materialize(join_sales_with_context(tables, product_id))
    encodings = Store(spark, output_dir).publish(
        PRODUCT_ENCODERS_TABLE, encoders.fit_per_product(sales, tables.products)
    )
    return _encode_matrix(
        features.build_product_history(ProductSeries.of(sales), tables.products),
        broadcast_if_small(encodings),
    )


def _get_new_sales_with_lookback(tables: Tables, cutoff: Column) -> DataFrame:
    """Return context-joined sales after `cutoff`, plus at least the preceding 28 per product where available.

    The lookback rows are usually within a few weeks of the cutoff. Older sales are fetched only for products
    with too few of them.
    """
    sales = filter_by_product(tables.sales)
    sale_date = col("sale_date")
    lookback_start = date_sub(cutoff, LOOKBACK_DAYS)
    recent_sales = materialize(
        _join_subset_with_context(
            sales.filter(sale_date > lookback_start), tables.context
        )
    )
    needs_history = (count_if(sale_date <= cutoff) < FOUR_WEEK_DAYS) & bool_or(
        sale_date > cutoff
    )
    sparse_products = (
        recent_sales.groupBy("product_id")
        .agg(needs_history.alias("is_short"))
        .filter("is_short")
        .select("product_id")
    )
    older_sales = join_lookup(
        sales.filter(sale_date <= lookback_start),
        broadcast_if_small(sparse_products),
        "product_id",
        "left_semi",
    )
    extra_lookback = limit_rows_per_product(
        _join_subset_with_context(older_sales, tables.context),
        FOUR_WEEK_DAYS,
        newest_first=True,
    )
    return recent_sales.unionByName(extra_lookback.drop("row_no"))


def feature_matrix_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_days: int = WEEK_DAYS,
) -> DataFrame:
    """Append the last `n_days` of sales to the saved matrix using its saved encoders, and return the full matrix.

    A matrix that ends earlier is backfilled from its latest date. If no matrix exists yet, one is first
    built from the sales before those days. Existing rows are left unchanged, so reruns are idempotent.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, output_dir)
    cutoff = collect_date_literal(tables.sales, date_sub(F.max("sale_date"), n_days))

    version = store.current()
    if MATRIX_TABLE in version:
        cutoff = least(
            cutoff, collect_date_literal(version.read(MATRIX_TABLE), F.max("sale_date"))
        )
    else:
        version = _build_matrix_from_joined(
            join_sales_with_context(tables).filter(col("sale_date") <= cutoff),
            tables.products,
            store,
        )

    is_new = col("sale_date") > cutoff
    history = features.history_after(
        _get_new_sales_with_lookback(tables, cutoff), tables.products, cutoff
    )
    new_rows = _encode_matrix(history, encoders.load(version))
    version.append(
        MATRIX_TABLE,
        new_rows.join(
            version.read(MATRIX_TABLE).filter(is_new), "sale_id", "left_anti"
        ),
    )
    return _publish_matrix(version).read(MATRIX_TABLE).withColumn("is_appended", is_new)


def _export_encoders(tables: Tables, store: Store) -> StoreVersion:
    version = store.current()
    encoders.save(
        version,
        encoders.fit(
            features.with_context(tables.sales, tables.context), tables.products
        ),
    )
    version.publish()
    return version


def encoder_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the weather and category encoders, publish them as JSON, and read them back."""
    return encoders.read_encoders(
        _export_encoders(Tables(spark, data_dir), Store(spark, output_dir))
    )


def encoder_apply(
    spark: SparkSession, data_dir: str, encoder_dir: str | None = None
) -> DataFrame:
    """Encode the feed's labels with saved encoders and flag rows with unseen labels.

    Without `encoder_dir`, encoders are first fitted on the stored history and saved.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, encoder_dir)
    version = store.current() if encoder_dir else _export_encoders(tables, store)
    has_unseen = col("weather_encoded").isNull() | col("category_encoded").isNull()
    encoded = encoders.encode(tables.feed, encoders.load(version))
    return encoded.select(
        "row_id", "weather_encoded", "category_encoded", has_unseen.alias("has_unseen")
    )
