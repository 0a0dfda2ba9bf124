"""Research groups: authors who write much together and little with others.

A division's modularity compares the weight of the links inside its groups
with what the authors' total weights would give by chance.  The groups are
found by the Louvain method (Blondel et al., "Fast unfolding of communities
in large networks", 2008) with all authors deciding at once: in each round a
random half may move to the neighbouring group that gains most, which keeps
two authors from swapping places for ever.  Once moves die down the groups
become single nodes and the same is done to them, until nothing is gained.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved
from .graph_algorithms import paper_authors, simple_coauthor_edges

#: A pass ends after two rounds in which fewer than this share of the nodes moved.
STILL = 0.005
#: Passes end when one gains less modularity than this.
LEAST_GAIN = 1e-4


@dataclass
class AuthorGroups:
    groups: DataFrame
    modularity: float


def coauthor_modularity_groups(papers: DataFrame) -> AuthorGroups:
    """``(author_id, group_id, size)`` for every author, and the modularity of the division.

    Links weigh as many papers as two authors share.  A group is named by its
    smallest author id; an author without co-authors is a group alone.
    """
    pairs = saved(simple_coauthor_edges(papers))
    links = saved(pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight").unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"), "weight")))
    total = links.agg(F.sum("weight")).first()[0]
    members = paper_authors(papers).select("author_id", F.col("author_id").alias("node")).distinct()
    reached = 0.0
    while total:
        moved = _settled(links, total)
        merged = saved(
            links.join(moved.select(F.col("node").alias("src"), F.col("group").alias("from")), "src")
            .join(moved.select(F.col("node").alias("dst"), F.col("group").alias("to")), "dst")
            .groupBy(F.col("from").alias("src"), F.col("to").alias("dst")).agg(F.sum("weight").alias("weight")))
        quality = modularity(merged, total)
        if quality - reached < LEAST_GAIN:
            break
        reached, links = quality, merged
        members = saved(members.join(moved.select("node", "group"), "node", "left").select(
            "author_id", F.coalesce("group", "node").alias("node")))
    sizes = members.groupBy("node").agg(F.min("author_id").alias("group_id"), F.count(F.lit(1)).alias("size"))
    return AuthorGroups(members.join(sizes, "node").select("author_id", "group_id", "size"), reached)


def modularity(merged: DataFrame, total: float) -> float:
    """Modularity of groups given as nodes, with the ``weight`` inside each as a link to itself, counted both ways."""
    per_group = merged.groupBy("src").agg(
        F.sum(F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(0)).alias("inside"),
        F.sum("weight").alias("all"))
    return per_group.agg(F.sum(F.col("inside") / total - F.pow(F.col("all") / total, 2))).first()[0]


def _settled(links: DataFrame, total: float) -> DataFrame:
    """``(node, strength, group)`` after the nodes, each alone at first, have moved as long as many gain by it."""
    state = saved(links.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("strength")).withColumn(
        "group", F.col("node")))
    nodes, quiet = state.count(), 0
    for turn in count():
        weights = links.where(F.col("src") != F.col("dst")).join(
            state.select(F.col("node").alias("dst"), "group"), "dst").select(F.col("src").alias("node"), "group", "weight")
        # A node's own group is always on offer, also where it has no links into it.
        offers = weights.unionByName(state.select("node", "group", F.lit(0).cast("long").alias("weight"))).groupBy(
            "node", "group").agg(F.sum("weight").alias("weight"))
        strengths = state.groupBy("group").agg(F.sum("strength").alias("all"))
        stays = F.col("group") == F.col("own")
        others = F.col("all") - F.when(stays, F.col("strength")).otherwise(0)
        gain = F.round(F.col("weight") - F.col("strength") * others / total, 9)
        chosen = (
            offers.join(state.withColumnRenamed("group", "own"), "node").join(strengths, "group")
            .groupBy("node", "strength", "own").agg(F.max(F.struct(gain.alias("gain"), stays.alias("stays"), "group")).alias("best")))
        may_move = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
        step = saved(chosen.select(
            "node", "strength", "own", F.when(may_move, F.col("best.group")).otherwise(F.col("own")).alias("group")))
        moves = step.where(F.col("group") != F.col("own")).count()
        state = step.drop("own")
        quiet = quiet + 1 if moves <= STILL * nodes else 0
        if quiet == 2:
            return state
