"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

Each step is an aggregation and a join, so no task has to hold all of a node's neighbours in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from hamgam.operators.joins import join_dimension
from hamgam.sources.folders import materialize


def star_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to its `component`, the smallest node reachable from it."""
    pairs = edge_list.toDF("one", "other").filter(col("one") != col("other"))
    edges = pairs.select(
        greatest("one", "other").alias("high"), least("one", "other").alias("low")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_lowest = join_dimension(edges, _min_neighbours(edges, "low"), "low")
    return with_lowest.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum among them."""
    node_to_reconnect = when(col("low") == col("lowest"), col("high")).otherwise(
        col("low")
    )
    with_lowest = join_dimension(edges, _min_neighbours(edges, "high"), "high")
    return with_lowest.select(
        node_to_reconnect.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
