"""Parse the lines of CSV exports into typed columns.

Spark's CSV reader applies one header to all files and doesn't report why a line is malformed. These exports
have different columns from file to file, so lines are split with SQL expressions instead. A large file
is never collected into a single task.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StructField,
    StructType,
)

from shelfcast.functions.numeric import total
from shelfcast.functions.windows import ROW_INDEX_BITS
from shelfcast.operators.joins import broadcast_if_small, join_lookup
from shelfcast.operators.ordering import with_row_number
from shelfcast.schemas import STORE_FEED, TEXT
from shelfcast.sources.scratch import materialize

# Maps each feed column present in the exports to its CSV header name.
HEADER_NAMES = {
    "sale_date": "Date",
    "store_id": "Store ID",
    "product_id": "Product ID",
    "category": "Category",
    "inventory_level": "Inventory Level",
    "units_sold": "Units Sold",
    "price": "Price",
    "discount": "Discount",
    "weather_condition": "Weather Condition",
    "holiday_promo": "Holiday/Promotion",
    "competitor_pricing": "Competitor Pricing",
    "seasonality": "Seasonality",
}

ROW_SCHEMA = StructType(
    [StructField("file_name", TEXT), *[STORE_FEED[name] for name in HEADER_NAMES]]
)
REJECT_SCHEMA = StructType(
    [StructField(name, TEXT) for name in ("file_name", "line_text", "reason")]
)

# Field values that are treated as null.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Required format for each data type. Casts alone would accept padding, exponents and partial dates.
TYPE_PATTERNS = {
    DateType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    IntegerType: r"\A-?[0-9]+\z",
    DecimalType: r"\A-?[0-9]+(\.[0-9]{1,2})?\z",
}

# Matches a quoted or unquoted field and its trailing comma. Possessive quantifiers avoid stack overflows on long lines.
FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'


def _split_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    quote_aware_fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(FIELD_PATTERN)), unquote
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header field count and the position of each feed column."""
    header = min_by("line_text", struct("block", "line_no"))
    positions = array(
        [array_position("names", name) - 1 for name in HEADER_NAMES.values()]
    ).cast("array<int>")
    return (
        lines.filter("may_be_header")
        .groupBy("file_name")
        .agg(_split_fields(regexp_replace(header, "\\A\ufeff", "")).alias("names"))
        .select("file_name", size("names").alias("n_fields"), positions.alias("places"))
    )


def _index_blocks(lines: DataFrame) -> DataFrame:
    """Return each block's global sequence number and, for a file's first block, the header's line number."""
    blocks = lines.groupBy("file_name", "block").agg(
        F.min("line_no").alias("first_line_no")
    )
    is_first = row_number().over(Window.partitionBy("file_name").orderBy("block")) == 1
    return with_row_number(blocks, ["file_name", "block"], "block_no").select(
        "file_name",
        "block",
        "block_no",
        when(is_first, col("first_line_no")).alias("header_line_no"),
    )


def _with_typed_columns(lines: DataFrame) -> DataFrame:
    """Extract each feed column from `fields` as `<name>_text` and cast it to `<name>`. Invalid values become null."""
    fields = col("fields")
    positions = col("places")
    null_markers = [lit(marker) for marker in MISSING_MARKERS]

    def extract_field(index: int) -> Column:
        field = get(fields, positions[index])
        return when(~field.isin(null_markers), field)

    def cast_field(name: str) -> Column:
        raw_value = col(f"{name}_text")
        data_type = STORE_FEED[name].dataType
        if data_type == TEXT:
            return raw_value
        return when(
            raw_value.rlike(TYPE_PATTERNS[type(data_type)]),
            raw_value.try_cast(data_type),
        )

    text_columns = {
        f"{name}_text": extract_field(index) for index, name in enumerate(HEADER_NAMES)
    }
    return lines.withColumns(text_columns).withColumns(
        {name: cast_field(name) for name in HEADER_NAMES}
    )


def _reject_reason() -> Column:
    def has_invalid_value(*types: type) -> Column:
        names = [
            name
            for name in HEADER_NAMES
            if isinstance(STORE_FEED[name].dataType, types)
        ]
        return reduce(or_, [isnotnull(f"{name}_text") & isnull(name) for name in names])

    n_quotes = octet_length("line_text") - octet_length(replace("line_text", lit('"')))
    return (
        when(n_quotes % 2 == 1, "open_quote")
        .when(size("fields") != col("n_fields"), "field_count")
        .when(has_invalid_value(DateType), "bad_date")
        .when(has_invalid_value(IntegerType, DecimalType), "bad_number")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line using its own file's header. Parsed lines are materialized, so the result can be reused.

    `row_id` increases by file name and then by line. `reason` holds the reject reason and is null for
    valid lines; only rejected lines keep their `line_text`. Headers are joined on file name alone, so
    the header scan and the parsing scan don't need to number the lines identically.
    """
    line = col("line_text")
    # Inlining a one-element array stops Spark from re-evaluating the parse wherever `reason` is referenced.
    typed_columns = inline(
        array(struct(*HEADER_NAMES, _reject_reason().alias("reason")))
    )
    parsed = materialize(
        join_lookup(lines, broadcast_if_small(_parse_headers(lines)), "file_name")
        .withColumn("fields", _split_fields(line))
        .transform(_with_typed_columns)
        .select(
            "file_name",
            "block",
            "line_no",
            (line != "").alias("has_text"),
            typed_columns,
            "line_text",
        )
        .withColumn("line_text", when(col("reason").isNotNull(), line))
    )
    row_id = shiftleft("block_no", ROW_INDEX_BITS) + col("line_no")
    return (
        parsed.join(broadcast_if_small(_index_blocks(parsed)), ["file_name", "block"])
        .filter(col("has_text") & ~col("line_no").eqNullSafe(col("header_line_no")))
        .select(
            row_id.alias("row_id"), "file_name", *HEADER_NAMES, "reason", "line_text"
        )
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed lines as feed rows."""
    return parsed.filter(col("reason").isNull()).select("row_id", *ROW_SCHEMA.names)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their original text and reject reason."""
    return parsed.filter(col("reason").isNotNull()).select(REJECT_SCHEMA.names)


def summarize_files(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return each file's loaded and rejected line counts, and the total units and date range of its loaded rows."""
    return (
        accepted.unionByName(rejected, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count_if(col("reason").isNull()).alias("n_loaded"),
            count("reason").alias("n_rejected"),
            total("units_sold").alias("total_units"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
        )
    )
