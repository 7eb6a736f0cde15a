"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.corpus import checkpoint_to_scratch
from wattloom.operators.skew import salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges with ``high`` > ``low`` to one edge from each node to its component's minimum node.

    The minimum nodes themselves get no row. No step collects a node's adjacency list, and even a long
    chain converges in a logarithmic number of steps.
    """
    edges = checkpoint_to_scratch(edges.select("high", "low").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = checkpoint_to_scratch(
            _small_star(checkpoint_to_scratch(_large_star(edges), "edges")), "edges"
        )
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("high", "low"),
        ["low"],
        "high",
        "left",
    )
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _min_neighbours(edges), ["high"], "low", "inner")
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter("is_high = 1 AND degree > 1").count() == 0
