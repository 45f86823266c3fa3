"""Distributed connected components for graphs too large for a single task.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which converges in few
iterations even on long chains. Each step is an aggregation and a join, so adjacency lists are never collected.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    when,
)

from shelfcast.operators.joins import join_lookup
from shelfcast.sources.scratch import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the `low` endpoint of each edge with that node's minimum neighbour, if it has a smaller one."""
    joined = join_lookup(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined.select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    is_not_min = col("low") != col("lowest")
    return (
        join_lookup(edges, _min_neighbours(edges), "high")
        .groupBy(
            when(is_not_min, col("low")).otherwise(col("high")).alias("high"),
            col("lowest").alias("low"),
        )
        .agg(bool_or(col("moved") | is_not_min).alias("moved"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the minimum node in its component.

    Edges are undirected and may be duplicated. Self-loops and edges with a null endpoint are ignored.
    """
    canonical_edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    edges = materialize(canonical_edges.filter("high != low").distinct())
    while True:
        observation = Observation()
        star_edges = _small_star(_large_star(edges)).observe(
            observation, count_if("moved").alias("n_moved")
        )
        edges = materialize(star_edges.drop("moved"))
        if not observation.get.get("n_moved"):
            return edges.toDF("node", "root")
