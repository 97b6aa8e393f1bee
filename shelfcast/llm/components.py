"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from shelfcast.llm.grouping import with_group_aggregates
from shelfcast.llm.staging import ScratchDir


def connected_components(edge_list: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to `root`, the smallest node in its component.

    Long chains converge in a logarithmic number of iterations, without collecting a node's neighbours in one task.
    """
    node = col("node")
    root = col("root")
    min_root = col("least")
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    )
    while True:
        edges = scratch.stage(edges.filter(node != root).distinct())
        symmetric_edges = edges.union(edges.select(root, node))
        degrees = symmetric_edges.groupBy(node).agg(
            count("*").alias("degree"), F.min(root).alias("least")
        )
        if not degrees.filter((min_root < node) & (col("degree") > 1)).count():
            return edges
        large_star = with_group_aggregates(
            symmetric_edges, ["node"], "root", least=F.min(root)
        ).filter(root > node)
        large_star = scratch.stage(
            large_star.select(root.alias("node"), least(node, min_root).alias("root"))
        )
        small_star = with_group_aggregates(
            large_star, ["node"], "root", least=F.min(root)
        )
        edges = small_star.select(
            when(root == min_root, node).otherwise(root).alias("node"),
            min_root.alias("root"),
        )
