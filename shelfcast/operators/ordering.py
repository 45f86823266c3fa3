"""Row numbers and running totals over orderings too large for a single task.

Rows are range-partitioned and sorted. Values are computed within each partition, then offset by the
totals of the preceding partitions. The partitions are materialized first, because range bounds are sampled
and would differ between the pass that computes the offsets and the pass that applies them.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    spark_partition_id,
    zeroifnull,
)

from shelfcast.functions.windows import row_index_in_partition
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.sources.scratch import materialize


def _materialize_sorted_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    index_cols = {"_slice": spark_partition_id(), "_place": row_index_in_partition()}
    return materialize(df.sort(*order_by).withColumns(index_cols))


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers as `output_col`. `order_by` must uniquely identify each row."""
    sorted_df = _materialize_sorted_partitions(df, order_by)
    # Collect one count per shuffle partition to the driver, and pass the offsets back as a single array literal.
    size_by_partition = dict(sorted_df.groupBy("_slice").count().collect())
    sizes = [
        size_by_partition.get(index, 0)
        for index in range(max(size_by_partition, default=0))
    ]
    offsets = from_json(
        lit(json.dumps(list(accumulate(sizes, initial=1)))), "array<bigint>"
    )
    return sorted_df.withColumn(
        output_col, get(offsets, "_slice") + col("_place")
    ).drop("_slice", "_place")


def with_running_totals(
    df: DataFrame, key: str, order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add `position`, the `running_total` of `value_col` and `n_rows` per non-null `key`. Safe for skewed keys."""
    sorted_df = _materialize_sorted_partitions(df, [key, *order_by])
    preceding_partitions = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sorted_df.groupBy(key, "_slice").agg(
        (
            zeroifnull(F.sum(count("*")).over(preceding_partitions))
            - F.min("_place")
            + 1
        ).alias("position"),
        zeroifnull(F.sum(F.sum(value_col)).over(preceding_partitions)).alias(
            "running_total"
        ),
        F.sum(count("*")).over(Window.partitionBy(key)).alias("n_rows"),
    )
    partition_window = (
        Window.partitionBy(key, "_slice")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.join(broadcast_if_small(offsets), [key, "_slice"]).select(
        *df.columns,
        (col("position") + col("_place")).alias("position"),
        (col("running_total") + F.sum(value_col).over(partition_window)).alias(
            "running_total"
        ),
        "n_rows",
    )
