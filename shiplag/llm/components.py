"""Connected components of a graph whose nodes are 64-bit integers.

Uses the large-star and small-star steps from Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). Each is a partial aggregation and a join that adaptive query execution can
split, so the edges of a high-degree node are never collected in a single task.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplag.operators.joins import lookup_join
from shiplag.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest in its component.

    Roots are omitted from the output. Self-loops, duplicate edges and edges with a null endpoint
    are ignored.
    """
    columns = edges.columns
    directed = edges.select(
        F.greatest(*columns).alias("node"), F.least(*columns).alias("parent")
    )
    edges = materialize(
        directed.where(F.col("node") != F.col("parent")).distinct(), "links"
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges.withColumnRenamed("parent", "root")


def build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x n edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, "parent", "left")
    return joined.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parents = _min_parents(edges)
    others = lookup_join(edges, min_parents, "node").where(
        F.col("parent") != F.col("smallest")
    )
    return (
        min_parents.union(others.select("parent", "smallest"))
        .toDF("node", "parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.where((F.col("is_child") == 1) & (F.col("n") > 1)).isEmpty()
