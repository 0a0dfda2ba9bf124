"""Merkle manifests: one digest for a whole dataset, and a short proof for every row.

The rows of a group, in order, are the leaves of a tree in which every three
neighbours become their common digest until one is left; the groups' digests
form one more such tree, whose top is the root.  A row with its proof (the
digests beside its path) can be checked against the root without any other
row.

No task ever holds a whole group.  Leaves are cut into superblocks of
``3 ** levels`` neighbours.  Each is first reduced to its top node; the few
top nodes form the outer tree, reduced in the same way.  Then every
superblock's leaves meet the outer nodes on their way to the root in one
cogrouped step, which redoes the local levels, joins both parts of the
proofs and folds every row's claimed digest up to a root.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

WIDTH = 3
#: Levels of one superblock: 3 ** 7 = 2,187 leaves.
LEVELS = 7


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else the length in bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(
        F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts)), 256)


def digest(nodes: Sequence[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _levels(nodes: list[str], alone: bool, levels: int) -> list[list[str]]:
    """A superblock's nodes level by level, up to its top node.

    A tree that has only this superblock ends as soon as one node is left.
    Elsewhere all levels are run through, so that the tops lie side by side.
    """
    found = [nodes]
    while len(found[-1]) > 1 or not alone and len(found) <= levels:
        last = found[-1]
        found.append([digest(last[i:i + WIDTH]) for i in range(0, len(last), WIDTH)])
    return found


def _paths(levels: list[list[str]], left: list[str], right: list[str]) -> list[tuple[list[str], list[str]]]:
    """Per leaf the digests left and right of its path, one text per level, ended by those given."""
    paths = [(left, right)]
    for nodes in reversed(levels[:-1]):
        below = []
        for i in range(len(nodes)):
            first = i - i % WIDTH
            left, right = paths[i // WIDTH]
            below.append((["".join(nodes[first:i]), *left], ["".join(nodes[i + 1:first + WIDTH]), *right]))
        paths = below
    return paths


def fold(node: str, left: Sequence[str], right: Sequence[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for before, after in zip(left, right):
        node = digest((before, node, after))
    return node


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The superblocks' top nodes ``(tree, place, node, size)``, numbered within their tree."""
    block = WIDTH ** levels

    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        tree, place, size = (rows[c].iloc[0] for c in ("tree", "place", "size"))
        node = _levels(rows["node"].tolist(), size <= block, levels)[-1][0]
        return pd.DataFrame({"tree": [tree], "place": [place // block], "node": [node], "size": [-(-size // block)]})

    return cut_lineage(nodes.select("tree", "place", "node", "size").groupBy(
        "tree", F.floor(F.col("place") / block)).applyInPandas(top, "tree string, place long, node string, size long"))


def _meet(nodes: DataFrame, outer: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with their whole ``left`` and ``right`` proof, the ``tops`` it leads to, and the ``folded`` claim.

    ``outer`` has the same for the superblocks' top nodes.  Columns of
    ``nodes`` are kept; a ``claimed`` digest is folded in place of the node.
    """
    block = WIDTH ** levels

    def finish(rows: pd.DataFrame, onward: pd.DataFrame) -> pd.DataFrame:
        rows, onward = rows.sort_values("place"), onward.iloc[0]
        own = _levels(rows["node"].tolist(), rows["size"].iloc[0] <= block, levels)
        left, right = zip(*_paths(own, list(onward["left"]), list(onward["right"])))
        folded = [fold(*row) for row in zip(rows["claimed"], left, right)]
        return rows.assign(left=left, right=right, tops=[list(onward["tops"])] * len(rows), folded=folded)

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    by_block = nodes.groupBy("tree", F.floor(F.col("place") / block).alias("block"))
    return by_block.cogroup(outer.groupBy("tree", F.col("place").alias("block"))).applyInPandas(
        finish, f"{kept}, left array<string>, right array<string>, tops array<string>, folded string")


def _climb(nodes: DataFrame, levels: int) -> DataFrame:
    """``(tree, place, left, right, tops)``: the proof of every node up to the top of its tree."""
    tops = _tops(nodes, levels)
    none = F.array().cast("array<string>")
    if tops.where("size > 1").isEmpty():
        outer = tops.select("tree", "place", none.alias("left"), none.alias("right"), F.array("node").alias("tops"))
    else:
        outer = _climb(tops, levels)
    return cut_lineage(_meet(nodes.withColumn("claimed", F.col("node")), outer, levels).select(
        "tree", "place", "left", "right", "tops"))


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with each one's ``place`` in its ``tree`` from 0 and the tree's ``size``.

    Rows are sorted over all tasks once and saved.  Where a tree's rows begin
    in each partition and how many lie in earlier ones then gives the places,
    so no window runs over a whole tree.
    """
    by = [F.col(c).asc_nulls_first() for c in ["tree", *order]]
    at = cut_lineage(rows.repartitionByRange(*by).sortWithinPartitions(*by)).withColumn(
        "_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    tree = Window.partitionBy("tree")
    runs = at.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "_part", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"),
                       F.sum("_n").over(tree).alias("size"))
    return at.join(runs, ["tree", "_part"]).withColumn("place", F.col("_row") + F.col("_shift")).drop(
        "_part", "_row", "_shift")


def merkle_proofs(leaves: DataFrame, group: str = "source", key: str = "doc_id", levels: int = LEVELS) -> DataFrame:
    """``(key, leaf, subroot, root, left, right, folded_root)`` per row of ``leaves``.

    ``leaves`` needs the columns ``key`` and ``group``, the digest ``leaf``
    and a ``claimed`` digest to check, such as that of a received copy.
    Groups are ordered by their value as text, null first, and leaves by
    key, null first, then digest; repeated rows are leaves of their own.
    ``left`` and ``right`` hold the digests beside the leaf's path, level by
    level.  ``folded_root`` is where the claimed digest and the proof lead:
    the row is as it was if that equals ``root``.  An empty table gives no
    rows.
    """
    # "=" keeps the order of texts and leaves the empty text to null.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    placed = cut_lineage(_placed(
        leaves.select(tree.alias("tree"), F.col(key).alias("key"), F.col("leaf").alias("node"), "claimed"),
        ["key", "node"]))
    blocks = _climb(_tops(placed, levels), levels)
    subroots = blocks.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"),
                                                F.get("tops", 0).alias("node"))
    subroots = cut_lineage(_placed(subroots, ["group"]))
    onward = subroots.select("place", F.col("group").alias("tree")).join(
        _climb(subroots, levels).select("place", *(F.col(c).alias(f"on_{c}") for c in ("left", "right", "tops"))),
        "place").drop("place")
    outer = blocks.join(onward, "tree").select(
        "tree", "place", *(F.concat(c, f"on_{c}").alias(c) for c in ("left", "right", "tops")))
    return _meet(placed, outer, levels).select(
        F.col("key").alias(key), F.col("node").alias("leaf"), F.get("tops", 0).alias("subroot"),
        F.get("tops", 1).alias("root"), "left", "right", F.col("folded").alias("folded_root"))
