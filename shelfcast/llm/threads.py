"""Depth-first ordering of reply trees of any size or shape, without collecting a tree or a node's replies.

An Euler tour enters and exits every node once, and each step's successor follows from the node's first child,
next sibling and parent. Pointer jumping then counts the entry steps that follow each step, in a number of
iterations logarithmic in the tree size. Trees that have converged are excluded from later iterations.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, shiftright, struct

from shelfcast.operators.ordering import with_row_number
from shelfcast.sources.scratch import materialize


def _entry_step(node_col: str) -> Column:
    return 2 * col(node_col)


def _exit_step(node_col: str) -> Column:
    return 2 * col(node_col) + 1


def _build_euler_tour(nodes_df: DataFrame) -> DataFrame:
    """Return each tour `step`, its `next` step (null after exiting the root) and `n_entries` (1 on entry, 0 on exit)."""
    replies_df = with_row_number(
        nodes_df.filter(col("parent").isNotNull()).select("parent", "node"),
        ["parent", "node"],
        "rank",
    )
    successors_df = replies_df.select(
        "parent", (col("rank") - 1).alias("rank"), col("node").alias("sibling")
    )
    siblings_df = replies_df.join(successors_df, ["parent", "rank"]).select(
        "node", "sibling"
    )
    first_child_df = (
        replies_df.groupBy("parent")
        .agg(F.min("node").alias("child"))
        .withColumnRenamed("parent", "node")
    )
    steps = array(
        struct(
            _entry_step("node"),
            coalesce(_entry_step("child"), _exit_step("node")),
            lit(1),
        ),
        struct(
            _exit_step("node"),
            coalesce(_entry_step("sibling"), _exit_step("parent")),
            lit(0),
        ),
    ).cast("array<struct<step: long, next: long, n_entries: long>>")
    return (
        nodes_df.join(first_child_df, "node", "left")
        .join(siblings_df, "node", "left")
        .select("size", inline(steps))
    )


def _jump_pointers(steps_df: DataFrame) -> DataFrame:
    """Run one pointer-jumping iteration. Non-null `next` values are unique, so the join key is not skewed."""
    successors_df = steps_df.select(
        col("step").alias("next"),
        col("next").alias("beyond"),
        col("n_entries").alias("more"),
    )
    jumped_df = steps_df.join(successors_df, "next").select(
        "size", "step", "beyond", col("n_entries") + col("more")
    )
    return steps_df.filter(col("next").isNull()).union(jumped_df)


def depth_first_positions(nodes_df: DataFrame) -> DataFrame:
    """Return the zero-based `position` of each `node` in a pre-order traversal of its tree.

    `nodes_df` must be materialized, with a unique, non-negative `node`, its `parent` (null for a root) and the
    `size` of its tree. Children are visited in ascending order.
    """
    max_tree_size = nodes_df.agg(F.max("size")).first()[0] or 1
    steps_df = materialize(_build_euler_tour(nodes_df))
    jump_length = 1
    converged_dfs = []
    while jump_length < 2 * max_tree_size:
        steps_df = materialize(_jump_pointers(steps_df))
        jump_length = 2 * jump_length
        converged_dfs.append(steps_df.filter(2 * col("size") <= jump_length))
        steps_df = steps_df.filter(2 * col("size") > jump_length)
    entries_df = reduce(DataFrame.union, converged_dfs).filter(col("step") % 2 == 0)
    return entries_df.select(
        shiftright("step", 1).alias("node"),
        (col("size") - col("n_entries")).alias("position"),
    )
