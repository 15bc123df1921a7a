"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemrank.operators.joins import lookup_join
from itemrank.runtime import materialize, release


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node in a two-column edge list, except each component's root (smallest node).

    The number of iterations is logarithmic in the longest path. Neighbours are aggregated to their minimum and
    never collected, so there is no limit on node degree.
    """
    endpoint_cols = edges.columns
    directed = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    current = materialize(directed.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(current):
        previous = current
        current = materialize(_small_star(_large_star(current)))
        release(previous)
    return current


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg((F.max("points") * F.count("*")).alias("edges"))
        .filter("edges > 1")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return lookup_join(edges, min_roots, ["root"], "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    joined = lookup_join(
        edges, edges.groupBy("node").agg(F.min("root").alias("smallest")), ["node"]
    )
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        source_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()
