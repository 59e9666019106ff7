"""Connected components of a graph that lives in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.session import cut_lineage


def _point_to_smallest(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Replace each node's edges by edges to its smallest neighbour.

    ``edges`` holds (u, v).  With ``smaller_only`` each node has its smaller
    neighbours only, and the node itself is pointed to the smallest as well.
    """
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    if smaller_only:
        moved = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        return moved.union(smallest.select("u", F.col("m").alias("v"))).where("u != v")
    smallest = smallest.select("u", F.least("u", "m").alias("m"))
    return edges.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has an edge.

    ``component`` is the smallest node that the edges reach.  Edges with a null
    end and loops are ignored; repeated edges and both directions are allowed.

    Large-star and small-star steps alternate until nothing changes: each step
    points a node's neighbours to the smallest of them, so a hub's edges are
    spread over its neighbours instead of being gathered in one task.  Every
    round is checkpointed in the shared folder.
    """
    ends = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u != v")
    links = cut_lineage(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = _point_to_smallest(both, smaller_only=False).distinct()
        links = cut_lineage(_point_to_smallest(links, smaller_only=True).distinct())
    hubs = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(hubs)
