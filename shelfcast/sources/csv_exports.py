"""Read raw lines of the stores' CSV exports from a folder or a table of captured lines.

Lines are returned as a DataFrame of `file_name`, `block`, `line_no` and `line_text`. A block is a file split of
bounded size, so large files can be read in parallel. `(block, line_no)` orders the lines within a file.
`may_be_header` is false for lines that are known not to be the first in their file.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    left,
    length,
    lit,
    nullif,
    pmod,
    regexp_replace,
    replace,
    shiftright,
    substr,
    substring_index,
    url_decode,
    when,
)

from shelfcast.functions.windows import row_index_in_partition
from shelfcast.sources import files

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
CAPTURED_BLOCK_BITS = 20

# Hidden paths that are safe to ignore: writer and file system metadata, and in-progress uploads.
IGNORED_PATH_PATTERN = re.compile(
    r"/(?:_SUCCESS|_temporary|_spark_metadata|\.DS_Store)(?:/|$)|\.(?:crc|tmp|partial)$"
)


def validate_input_path(spark: SparkSession, input_path: str) -> None:
    """Raise `FileNotFoundError` if `input_path` is missing, or `ValueError` if Spark would skip exports in it.

    Spark ignores files and folders whose names start with `_` or `.`.
    """
    if not files.exists(spark, input_path):
        raise FileNotFoundError(f"No CSV exports at {input_path}")
    root = files.qualify_path(spark, input_path)
    hidden = [
        path
        for path in files.list_hidden_paths(spark, input_path)
        if not IGNORED_PATH_PATTERN.search(path, len(root))
    ]
    if hidden:
        raise ValueError(
            f"Rename or remove {len(hidden)} hidden path(s) that can't be read, such as {hidden[0]}"
        )


def with_source_metadata(text_df: DataFrame, input_path: str) -> DataFrame:
    """Add the block offset and file path, relative to `input_path`, to a batch or streaming text source."""
    root = (
        files.qualify_path(text_df.sparkSession, input_path)
        .partition(":")[2]
        .lstrip("/")
    )
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    relative_path = substr(regexp_replace(path, r"\A[^:]*:/*", ""), lit(len(root) + 2))
    return text_df.select(
        coalesce(nullif(relative_path, lit("")), substring_index(path, "/", -1)).alias(
            "file_name"
        ),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add `line_no` and `may_be_header` to the direct output of `with_source_metadata`, and strip a trailing CR.

    File splits depend on the cluster size at read time, so two reads produce the same line order
    but not necessarily the same block and line numbers.
    """
    line = col("line_text")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return text_df.withColumns(
        {
            "line_no": row_index_in_partition(),
            "line_text": stripped_line,
            "may_be_header": col("block") == 0,
        }
    )


def read_lines(
    spark: SparkSession, input_path: str, allow_empty: bool = False
) -> DataFrame:
    """Read lines from a file, or recursively from a folder. Raise on empty input unless `allow_empty` is set."""
    validate_input_path(spark, input_path)
    text_df = spark.read.options(**TEXT_OPTIONS).text(input_path)
    if not allow_empty and text_df.isEmpty():
        raise FileNotFoundError(f"No CSV exports in {input_path}")
    return with_line_numbers(with_source_metadata(text_df, input_path))


def read_captured_lines(csv_lines: DataFrame) -> DataFrame:
    """Convert captured export lines with a monotonically increasing `line_id` to the common line schema."""
    line_id = col("line_id")
    return csv_lines.select(
        "file_name",
        shiftright(line_id, CAPTURED_BLOCK_BITS).alias("block"),
        pmod(line_id, lit(1 << CAPTURED_BLOCK_BITS)).alias("line_no"),
        "line_text",
        lit(True).alias("may_be_header"),
    )
