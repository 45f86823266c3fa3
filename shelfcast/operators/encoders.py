"""Label encoders for the weather and category columns.

Encoders are represented as a lookup table of `column_name`, `label` and `code`. They are applied with a join
and saved as a single JSON document that maps each column to its `classes` and their `mapping`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    when,
)

from shelfcast.operators.joins import broadcast_if_small, join_lookup
from shelfcast.operators.ordering import with_row_number
from shelfcast.sources.store import StoreVersion

ENCODED_COLUMNS = {
    "weather_condition": "weather_encoded",
    "category": "category_encoded",
}
UNKNOWN_LABEL = "unknown"
ENCODERS_TABLE = "encoders"


def label(col_name: str) -> Column:
    """Return a label column for encoding, with nulls replaced by 'unknown'."""
    return coalesce(col_name, lit(UNKNOWN_LABEL))


def _unpivot_encoded_columns(**fields: Mapping[str, Column]) -> Column:
    structs = [
        struct(
            lit(name).alias("column_name"),
            *[values[name].alias(field) for field, values in fields.items()]
        )
        for name in ENCODED_COLUMNS
    ]
    return inline(array(*structs))


def _labels_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's distinct weather conditions with its category. Sales are deduplicated before the join."""
    return (
        sales.select("product_id", "weather_condition")
        .distinct()
        .join(products, "product_id")
    )


def _assign_label_codes(labels: DataFrame) -> DataFrame:
    """Assign zero-based codes to distinct rows in `label` order, grouped by all other columns, at any cardinality."""
    group_keys = [name for name in labels.columns if name != "label"]
    numbered = with_row_number(labels, [*group_keys, "label"], "number")
    group_offsets = numbered.groupBy(group_keys).agg(F.min("number").alias("first"))
    code = (col("number") - col("first")).cast("int")
    return join_lookup(numbered, group_offsets, group_keys).select(
        *labels.columns, code.alias("code")
    )


def fit(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fit zero-based codes in code point order on the given products' sales, which must include context columns."""
    unpivoted = _unpivot_encoded_columns(
        label={name: label(name) for name in ENCODED_COLUMNS}
    )
    labels = _labels_by_product(sales, products).select(unpivoted).distinct()
    return broadcast_if_small(_assign_label_codes(labels))


def encode(df: DataFrame, encoders: DataFrame) -> DataFrame:
    """Add both encoded columns using global or per-product encoders. Unseen labels get a null code."""
    join_keys = [name for name in ("product_id", "label") if name in encoders.columns]
    for name, encoded_col in ENCODED_COLUMNS.items():
        codes = encoders.filter(col("column_name") == name).select(
            *join_keys, col("code").alias(encoded_col)
        )
        df = join_lookup(
            df.withColumn("label", label(name)), codes, join_keys, "left"
        ).drop("label")
    return df


def decode(df: DataFrame, encoders: DataFrame, col_name: str) -> DataFrame:
    """Restore the label column `col_name` from its encoded column."""
    encoded_col = ENCODED_COLUMNS[col_name]
    labels = (
        encoders.filter(col("column_name") == col_name)
        .select("code", "label")
        .toDF(encoded_col, col_name)
    )
    return join_lookup(df, labels, encoded_col)


def encode_by_position(df: DataFrame, classes: Mapping[str, Column]) -> DataFrame:
    """Add both encoded columns using each label's index in its `classes` array, avoiding a join."""

    def label_code(col_name: str) -> Column:
        position = array_position(classes[col_name], label(col_name))
        return when(position > 0, position - 1).cast("int")

    return df.withColumns(
        {encoded_col: label_code(name) for name, encoded_col in ENCODED_COLUMNS.items()}
    )


def fit_per_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fit separate encoders for each product, returned as rows of `product_id`, `column_name`, `label` and `code`."""
    unpivoted = _unpivot_encoded_columns(
        label={name: label(name) for name in ENCODED_COLUMNS}
    )
    return _assign_label_codes(
        _labels_by_product(sales, products).select("product_id", unpivoted).distinct()
    )


def save(version: StoreVersion, encoders: DataFrame) -> None:
    """Write the encoders to `version` as a single JSON document."""

    def encoder_struct(col_name: str) -> Column:
        pairs = sort_array(
            collect_list(when(col("column_name") == col_name, struct("code", "label")))
        )
        return struct(
            pairs.label.alias("classes"),
            map_from_arrays(pairs.label, pairs.code).alias("mapping"),
        )

    version.replace(
        ENCODERS_TABLE,
        encoders.agg(*[encoder_struct(name).alias(name) for name in ENCODED_COLUMNS]),
        "json",
    )


def read_encoders(version: StoreVersion, table: str = ENCODERS_TABLE) -> DataFrame:
    """Read the saved JSON document as one row of `classes` and `mapping` per encoded column."""
    fields = {
        field: {name: col(name)[field] for name in ENCODED_COLUMNS}
        for field in ("classes", "mapping")
    }
    return version.read(table).select(_unpivot_encoded_columns(**fields))


def load(version: StoreVersion, table: str = ENCODERS_TABLE) -> DataFrame:
    """Load the saved encoders as a lookup table for `encode` and `decode`."""
    codes = read_encoders(version, table).select(
        "column_name", explode("mapping").alias("label", "code")
    )
    return broadcast_if_small(codes)
