"""Skew-safe window functions over each product's sales time series."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    row_number,
    sequence,
)

from shelfcast.operators.joins import broadcast_if_small, join_lookup
from shelfcast.operators.ordering import with_row_number, with_running_totals
from shelfcast.settings import MAX_SERIES_ROWS, WINDOW_ROWS_PER_TASK

TIME_ORDER = ("sale_date", "sale_id")

Step = Callable[[DataFrame], DataFrame]


def filter_by_product(df: DataFrame, product_id: str | None = None) -> DataFrame:
    """Filter to the given product, or to all rows with a non-null `product_id` if none is given."""
    return df.filter(
        col("product_id").isNotNull()
        if product_id is None
        else col("product_id") == product_id
    )


def _time_order(newest_first: bool) -> list[Column]:
    return [desc(name) if newest_first else asc(name) for name in TIME_ORDER]


def limit_rows_per_product(
    sales: DataFrame, n: int, newest_first: bool = False, per: Sequence[Column] = ()
) -> DataFrame:
    """Keep each product's first or last `n` rows, numbered from 1 in `row_no`.

    Spark also applies a small rank limit before the shuffle, so a skewed product shuffles only `n` rows per task.
    """
    window = Window.partitionBy("product_id", *per).orderBy(*_time_order(newest_first))
    return (
        filter_by_product(sales)
        .withColumn("row_no", row_number().over(window))
        .filter(col("row_no") <= n)
    )


@dataclass(frozen=True)
class ProductSeries:
    """Sales split into ordinary products and oversized (skewed) products that are too large for one task.

    A product normally has one row per day, so a standard window is sufficient, but this is not enforced.
    Rows are therefore counted per product first, and products above `MAX_SERIES_ROWS` use a separate code
    path that never partitions their rows by product alone. Both paths produce the same values.

    The row count also determines `n_tasks`. Adaptive query execution sizes tasks by shuffle bytes, and sales
    compress so well that each task would otherwise sort many millions of rows.
    """

    ordinary: DataFrame
    oversized: DataFrame | None = None
    oversized_ids: DataFrame | None = None
    n_tasks: int = 0

    @classmethod
    def of(cls, sales: DataFrame, sized_by: DataFrame | None = None) -> "ProductSeries":
        """Split `sales` by eagerly counting rows per product, optionally in a cheaper proxy table `sized_by`."""
        sales = filter_by_product(sales)
        row_counts = (
            (sales if sized_by is None else filter_by_product(sized_by))
            .groupBy("product_id")
            .count()
        )
        is_oversized = col("count") > MAX_SERIES_ROWS.of(sales.sparkSession)
        n_oversized, n_rows = row_counts.agg(
            count_if(is_oversized), F.sum("count")
        ).first()
        n_tasks = math.ceil((n_rows or 0) / WINDOW_ROWS_PER_TASK.of(sales.sparkSession))
        if not n_oversized:
            return cls(sales, n_tasks=n_tasks)
        ids = broadcast_if_small(row_counts.filter(is_oversized).select("product_id"))
        return cls(
            *(
                join_lookup(sales, ids, "product_id", how)
                for how in ("left_anti", "left_semi")
            ),
            ids,
            n_tasks,
        )

    def _spread(self) -> "ProductSeries":
        """Repartition ordinary products into `n_tasks` partitions if that exceeds the default parallelism."""
        if self.n_tasks <= self.ordinary.sparkSession.sparkContext.defaultParallelism:
            return self
        return replace(
            self,
            ordinary=self.ordinary.repartition(self.n_tasks, "product_id"),
            n_tasks=0,
        )

    def transform(
        self, step: Step, oversized_step: Step | None = None
    ) -> "ProductSeries":
        """Apply a transformation that adds no rows, such as a filter or a join on `sale_id`."""
        if self.oversized is None:
            return replace(self, ordinary=step(self.ordinary))
        return replace(
            self,
            ordinary=step(self.ordinary),
            oversized=(oversized_step or step)(self.oversized),
        )

    def join_products(self, lookup: DataFrame) -> "ProductSeries":
        """Inner join `lookup` on `product_id`. For ordinary products, the next window reuses the shuffle."""

        def join_oversized(df: DataFrame) -> DataFrame:
            oversized_lookup = broadcast_if_small(
                lookup.join(self.oversized_ids, "product_id", "left_semi")
            )
            return df.join(oversized_lookup, "product_id")

        return self._spread().transform(
            lambda df: df.join(lookup, "product_id"), join_oversized
        )

    def with_trailing_columns(
        self, lookback: int, add_columns: Callable[[DataFrame, WindowSpec], DataFrame]
    ) -> DataFrame:
        """Return all rows with window columns computed from at most `lookback` preceding rows per product.

        Oversized series are split into overlapping blocks, each including the last rows of the previous block.
        """
        ordinary_df = add_columns(
            self._spread().ordinary,
            Window.partitionBy("product_id").orderBy(*TIME_ORDER),
        )
        if self.oversized is None:
            return ordinary_df
        block_size = max(MAX_SERIES_ROWS.of(ordinary_df.sparkSession), lookback)
        primary_block = expr(f"_position div {block_size}")
        target_blocks = sequence(
            primary_block, expr(f"(_position + {lookback}) div {block_size}")
        )
        oversized_df = (
            with_row_number(self.oversized, ["product_id", *TIME_ORDER], "_position")
            .withColumn("_block", explode(target_blocks))
            .transform(
                add_columns,
                Window.partitionBy("product_id", "_block").orderBy("_position"),
            )
            .filter(col("_block") == primary_block)
        )
        return ordinary_df.unionByName(oversized_df.drop("_position", "_block"))

    def counted_back(self) -> DataFrame:
        """Return all rows, numbered in reverse chronological order within each product.

        Adds a 1-based `position`, the `running_total` of units sold up to that row, and the product's `n_rows`.
        """
        order_by = _time_order(newest_first=True)
        window = Window.partitionBy("product_id").orderBy(*order_by)
        frame_start = Window.unboundedPreceding
        ordinary_df = self._spread().ordinary.withColumns(
            {
                "position": row_number().over(window),
                "running_total": F.sum("qty_sold").over(
                    window.rowsBetween(frame_start, Window.currentRow)
                ),
                "n_rows": count("*").over(
                    window.rowsBetween(frame_start, Window.unboundedFollowing)
                ),
            }
        )
        if self.oversized is None:
            return ordinary_df
        return ordinary_df.unionByName(
            with_running_totals(self.oversized, "product_id", order_by, "qty_sold")
        )
