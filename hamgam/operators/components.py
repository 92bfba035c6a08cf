"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from hamgam.operators.joins import join_dimension
from hamgam.sources.folders import materialize


def connected_components(edge_df: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node connected to another in the two-column `edge_df`.

    Each iteration maps every node to the minimum of its neighbourhood under a new hash order and merges nodes
    with the same target. This removes a constant fraction of nodes regardless of graph shape, so a chain of
    n nodes takes O(log n) iterations over a shrinking edge set. `component` is the id of one member node.
    """
    edges = materialize(_normalise_edges(edge_df.toDF("one", "other")))
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_min_hash_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = materialize(
            _normalise_edges(
                _relabel_nodes(_relabel_nodes(edges, mapping, "one"), mapping, "other")
            )
        )

    # Compose the mappings from last (smallest) to first, so only one join processes all nodes.
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, components, "component")
    return components


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("one", "other").alias("one"), greatest("one", "other").alias(
        "other"
    )
    return edges.filter(col("one") != col("other")).select(*endpoints).distinct()


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("hash"), col(column).alias("node")
        )

    min_endpoint = least(sort_key("one"), sort_key("other"))
    endpoints = edges.select(
        explode(array("one", "other")).alias("node"), min_endpoint.alias("lower_end")
    )
    return endpoints.groupBy("node").agg(F.min("lower_end")["node"].alias("component"))


def _relabel_nodes(rows: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    joined = join_dimension(rows, mapping.toDF(column, "_moved_to"), column)
    return joined.withColumn(column, coalesce("_moved_to", column)).select(
        *rows.columns
    )
