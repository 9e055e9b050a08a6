"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.workspace import materialize_compacted


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given pairs of integer node IDs, map each non-root ``node`` to ``root``, the smallest ID in its component.

    Each step reconnects nodes to the smallest node in their neighborhood until every component is a star. The
    number of steps is logarithmic in the component size. Steps use partial aggregations and joins on materialized
    tables, so a high-degree node is split like any other skewed key, and no component has to fit in memory.
    """
    src, dst = map(F.col, pairs.columns)
    edges = (
        pairs.filter(src != dst)
        .select(F.greatest(src, dst), F.least(src, dst))
        .toDF("node", "root")
    )
    while True:
        edges = materialize_compacted(edges.distinct())
        symmetric_edges = edges.union(edges.select("root", "node"))
        nodes = symmetric_edges.groupBy("node").agg(
            F.min("root").alias("lowest"), F.count("*").alias("degree")
        )
        non_roots = materialize_compacted(nodes.filter(F.col("lowest") < F.col("node")))
        if not non_roots.filter(F.col("degree") > 1).count():
            return edges

        # Large-star: connect each edge's larger endpoint to the minimum of the smaller endpoint's neighborhood.
        root_minima = non_roots.select(F.col("node").alias("root"), "lowest")
        rewired = edges.join(root_minima, "root", "left").select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
        rewired = materialize_compacted(rewired)
        # Small-star: connect each node and its smaller neighbors to the smallest of those neighbors.
        min_neighbors = materialize_compacted(
            rewired.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        neighbor_edges = (
            rewired.join(min_neighbors, "node")
            .filter(F.col("root") != F.col("lowest"))
            .select("root", "lowest")
        )
        edges = min_neighbors.union(neighbor_edges).toDF("node", "root")
