"""A manifest that ties every row of a dataset to one root digest.

Each row's digest is a leaf.  Leaves of a group (a source, say) are hashed together
in runs of 16, level by level, to the group's own root, and the groups' roots in the
same way to the dataset's.  With the few digests beside a leaf's way to the root, its
proof, anyone can show that a single row belongs to the dataset unchanged.

The tree is built in superblocks of 256 consecutive nodes.  On the way up each
superblock becomes one node of the next stage.  On the way down its nodes are
cogrouped with the one thing they lack, the digests outside of their superblock, and
one task finishes the levels within it, joins the proofs and folds the leaves.  So no
task ever holds more than 256 nodes, however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medgraph.llm.common import stored
from medgraph.operators.merge import numbered
from medgraph.session import work_dir

RUN = 16
BLOCK = RUN * RUN


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 over the values, each as its UTF-8 length, a colon and its text; a null is ``-``."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _joined_digest(digests: str) -> str:
    return hashlib.sha256(digests.encode()).hexdigest()


def fold(leaf: str, proof: str) -> str:
    """The root that follows from a leaf and its proof.

    A proof lists the levels from the leaf up, separated by commas, each as the node's
    place within its run, a colon and the digests of the run's other nodes.
    """
    node = leaf
    for level in filter(None, proof.split(",")):
        place, _, others = level.partition(":")
        at = 64 * int(place)
        node = _joined_digest(others[:at] + node + others[at:])
    return node


def _levels(nodes: int) -> int:
    """Levels of runs between so many nodes and their root."""
    count = 0
    while nodes > 1:
        nodes, count = -(-nodes // RUN), count + 1
    return count


def _reduced(digests: list[str], siblings: int) -> list[list[str]]:
    """A superblock's levels, up to the one node that stands for it.

    ``siblings`` is the number of nodes on this stage of the whole tree: a lone node is
    its own root, and a superblock of a larger tree has all its levels even if it is short.
    """
    levels = [digests]
    for _ in range(min(_levels(siblings), _levels(BLOCK))):
        nodes = levels[-1]
        levels.append([_joined_digest("".join(nodes[k:k + RUN])) for k in range(0, len(nodes), RUN)])
    return levels


def _superblocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def _next_stage(nodes: DataFrame) -> DataFrame:
    """One node per superblock."""

    def reduce(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("place")
        size = int(part["nodes"].iloc[0])
        top = _reduced(part["digest"].tolist(), size)[-1][0]
        return pd.DataFrame({"tree": part["tree"].iloc[:1], "place": part["block"].iloc[:1], "digest": top,
                             "nodes": -(-size // BLOCK)})

    return _superblocks(nodes.select("tree", "place", "digest", "nodes")).groupBy("tree", "block").applyInPandas(
        reduce, "tree long, place long, digest string, nodes long")


def _stages(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """``nodes`` and the stages above them, down to one node a tree; the largest tree has ``largest``."""
    stages = [nodes]
    while len(stages) == 1 or largest > 1:
        stages.append(stored(_next_stage(stages[-1]), "stage"))
        largest = -(-largest // BLOCK)
    return stages


def _with_proofs(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    """Complete proofs of a stage's nodes from those of the superblocks they form.

    ``outer`` has ``tree``, ``place``, ``proof``, ``subroot`` and ``root`` of the next stage.
    """
    schema = T.StructType([*nodes.schema, *outer.select("proof", "subroot", "root").schema])

    def finish(part: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("place").reset_index(drop=True)
        levels = _reduced(part["digest"].tolist(), int(part["nodes"].iloc[0]))[:-1]
        proofs = []
        for k in range(len(part)):
            steps = []
            for nodes_here in levels:
                first = k - k % RUN
                steps.append(f"{k % RUN}:{''.join(nodes_here[first:k] + nodes_here[k + 1:first + RUN])}")
                k //= RUN
            proofs.append(",".join(steps))
        rest = above["proof"].iloc[0]
        part["proof"] = [",".join(filter(None, (own, rest))) for own in proofs]
        part["subroot"], part["root"] = above["subroot"].iloc[0], above["root"].iloc[0]
        if "received" in part:
            part["received"] = [fold(r or d, p) for r, d, p in
                                zip(part["received"], part["digest"], part["proof"], strict=True)]
        return part[schema.names]

    above = outer.select("tree", F.col("place").alias("block"), "proof", "subroot", "root")
    return _superblocks(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInPandas(
        finish, schema)


def build_manifest(docs: DataFrame, columns: Sequence[str], key: str = "doc_id", group: str = "source",
                   received: Mapping[str, str] | None = None) -> DataFrame:
    """Leaf, proof and roots of every row.

    ``columns`` go into a leaf, in that order.  Within each ``group`` rows are ordered by
    ``key`` and then by leaf, groups by their name; nulls come first, and a null group is a
    group like any other.  ``received`` names, for some of the columns, others that hold
    the values as they arrived: ``folded_root`` then follows from the received row and the
    original proof, and ``verified`` tells whether that gives the root.

    Returns one row per row of ``docs``, repeated ones included: ``key``, ``leaf``,
    ``proof`` (see :func:`fold`), ``subroot``, ``root``, ``folded_root``, ``verified``.
    An empty table gives no rows.
    """
    spark = docs.sparkSession
    leaf = row_digest([F.col(c) for c in columns])
    arrived = F.lit(None).cast("string")
    if received:
        changed = F.lit(False)
        for column, other in received.items():
            changed = changed | ~F.col(column).eqNullSafe(F.col(other))
        arrived = F.when(changed, row_digest([F.col(received.get(c, c)) for c in columns]))
    leaves = stored(docs.select(F.col(key).alias("key"), F.col(group).cast("string").alias("family"),
                                leaf.alias("digest"), arrived.alias("received")), "leaves")
    rows = numbered(leaves, ["family", "key", "digest"], work_dir(spark, "ordered-leaves"))
    families = stored(rows.groupBy("family").agg(
        F.min("position").alias("first"), F.count(F.lit(1)).alias("nodes")), "groups")
    trees = stored(numbered(families, ["first"], work_dir(spark, "ordered-groups"), "tree"), "trees").select(
        F.col("family").alias("_family"), "first", "nodes", "tree")
    count, largest = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("nodes"), F.lit(0))).first()

    # Keys travel as text, since pandas has no whole numbers with nulls.
    stage = rows.join(trees, F.col("family").eqNullSafe(F.col("_family"))).select(
        "tree", (F.col("position") - F.col("first")).alias("place"), "digest", "nodes",
        F.col("key").cast("string").alias("key"), "received")
    within = _stages(stage, largest)
    across = _stages(within[-1].select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), "digest",
        F.lit(count).cast("long").alias("nodes")), count)

    outer = across[-1].select("tree", "place", F.lit("").alias("proof"), F.lit("").alias("subroot"),
                              F.col("digest").alias("root"))
    for nodes in reversed(across[:-1]):
        outer = _with_proofs(nodes, outer)
    # A group's place among the groups is its tree; its root is that tree's last stage.
    outer = outer.select((F.col("place") + 1).alias("tree"), F.lit(0).cast("long").alias("place"), "proof",
                         F.col("digest").alias("subroot"), "root")
    for nodes in reversed(within[:-1]):
        outer = _with_proofs(nodes, outer)
    return outer.select(
        F.col("key").cast(docs.schema[key].dataType).alias(key), F.col("digest").alias("leaf"), "proof", "subroot",
        "root", F.col("received").alias("folded_root"), (F.col("received") == F.col("root")).alias("verified"))


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of a proof's digests, in their order, without the places."""
    return F.sha2(F.regexp_replace(proof, "[0-9]+:|,", ""), 256)
