"""Find the links among items that share buckets, without listing all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.components import connected_components
from lakemart.session import cut_lineage


def link_components(
    members: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    details: DataFrame | None = None,
    may_link: Callable[[str, str], Column] | None = None,
    nodes_may_link: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """``(node, component)`` over the links between members of one bucket.

    ``members`` holds (key, node).  ``verify`` gets distinct candidate pairs
    (a, b) and returns those that are linked.  ``details`` has a row per node
    with columns that ``may_link(prefix_a, prefix_b)`` compares to rule a pair
    out cheaply; ``nodes_may_link(a, b)`` does so by the node ids alone.  Both may
    pass wrong pairs but never drop a right one.  If ``details`` has the node's
    ``keys``, a pair that shares several buckets is compared in one of them only.

    First every member is compared with its bucket's smallest node.  That joins
    a group of near copies in as many comparisons as it has members.  What is
    still apart afterwards is compared in full, but only across components, so
    no link that could join two components is missed.
    """
    hubs = members.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    shared = cut_lineage(members.join(hubs, "key"))

    def detailed(pairs: DataFrame) -> DataFrame:
        if nodes_may_link is not None:
            pairs = pairs.where(nodes_may_link(F.col("a"), F.col("b")))
        if details is None:
            return pairs
        for side in ("a", "b"):
            own = details.select(*[F.col(c).alias(side if c == "node" else f"{side}_{c}") for c in details.columns if c != "keys"])
            pairs = pairs.join(own, side)
        return pairs.where(may_link("a_", "b_")).select("a", "b")

    first = shared.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b"))
    first = first.union(shared.where("node != last and node != hub").select(F.col("node").alias("a"), F.col("last").alias("b")))
    links = cut_lineage(verify(detailed(first.distinct())).select("a", "b"))
    found = connected_components(links)

    placed = shared.where("node != hub and node != last").join(found, "node", "left")
    placed = placed.select("key", "node", F.coalesce("component", "node").alias("component"))
    apart = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    rest = placed.join(apart.select("key"), "key")
    condition = F.col("x.component") < F.col("y.component")
    if details is not None:
        rest = rest.join(details, "node")
        condition &= may_link("x.", "y.")
        if "keys" in details.columns:
            condition &= F.array_min(F.array_intersect("x.keys", "y.keys")) == F.col("x.key")
    if nodes_may_link is not None:
        condition &= nodes_may_link(F.col("x.node"), F.col("y.node"))
    rest = cut_lineage(rest)
    second = (
        rest.alias("x")
        .join(rest.alias("y"), (F.col("x.key") == F.col("y.key")) & condition)
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        .distinct()
    )
    more = cut_lineage(verify(second).select("a", "b"))
    return connected_components(links.union(more))
