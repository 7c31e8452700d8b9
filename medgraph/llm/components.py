"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medgraph.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node per linked node: ``node, component``.

    ``links`` has columns ``a`` and ``b`` (long).  Alternates two steps until no
    link changes: every node hands its larger neighbours to its smallest one,
    then its smaller neighbours.  Each round aggregates minima before the shuffle
    and joins them back, so a node with very many neighbours is never gathered in
    one place, and is written to shared storage, so a lost executor costs one round.
    Nodes without a link to another node are not listed.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    state = _summary(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both, larger=True)
        edges = stored(_star(large, larger=False), "links")
        before, state = state, _summary(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours, and itself, to its smallest neighbour."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("centre"), F.least("a", "m").alias("m"))
    if larger:
        moved = links.where("b > a").join(least, F.col("a") == F.col("centre")).select(
            F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = links.join(least, F.col("a") == F.col("centre")).select(
            F.col("b").alias("a"), F.col("m").alias("b")
        ).unionByName(least.select(F.col("centre").alias("a"), F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def _summary(edges: DataFrame) -> tuple:
    """Row count and two checksums of a link set, to tell whether a round changed it."""
    pair = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(pair), F.bit_xor(F.hash("b", "a"))).first())
