"""Circles and lines of descent in the citation graph.

Both are questions about directed paths of any length.  They are answered by
passing values along citations, one wave per round: a round joins the last
wave with the links and sums up per record, so its cost follows the wave and
not the number of paths.  Only the question whether anything is left goes to
the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import cited_ids
from ..session import saved
from ..sources.corpus import records
from .graph_algorithms import citation_links

#: Rounds of trimming before each search for circles; what a longer chain leaves is split by the search itself.
TRIM_ROUNDS = 8
#: Path weights within this share of the greatest count as equal to it.
TIE = 1e-9


# -------------------------------------------------------------------- circles --

def citation_cycles(papers: DataFrame) -> DataFrame:
    """``(id, group_id, size)`` of every record that reaches itself by citations.

    Records that reach each other form a group, named by its smallest id.
    Records on no circle have no row.
    """
    return strong_groups(citation_links(papers)[1])


def strong_groups(edges: DataFrame) -> DataFrame:
    """Groups of two or more nodes that all reach each other along ``edges (src, dst)``.

    Each pass gives every node the strongest node that reaches it, then,
    among nodes that share it, the strongest one that it reaches.  Where both
    are the same node, all three are on circles together, which completes
    that node's group.  Edges between nodes that differ in either cannot lie
    on a circle.  Strength is the smaller of a node's counts of edges in and
    out, so the first pass finds the largest group of most graphs.
    """
    groups = []
    rest = _trimmed(saved(edges.select("src", "dst").distinct()))
    while not rest.isEmpty():
        ends = rest.select(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")).unionByName(
            rest.select(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")))
        nodes = saved(ends.groupBy("id").agg(
            F.struct(F.least(F.sum("o"), F.sum("i")).alias("strength"), F.col("id")).alias("own")))
        before = _strongest(nodes, rest)
        alike = saved(_between_alike(rest, before))
        after = _strongest(nodes, alike.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        labels = saved(before.withColumnRenamed("label", "before").join(
            after.withColumnRenamed("label", "after"), "id"))
        complete = F.col("before") == F.col("after")
        groups.append(labels.where(complete).select("id", F.col("before.id").alias("root")))
        open_labels = labels.where(~complete).select("id", F.struct("before", "after").alias("label"))
        rest = _trimmed(saved(_between_alike(alike, open_labels)))
    if not groups:
        return edges.select(F.col("src").alias("id"), F.col("src").alias("group_id"), F.lit(1).cast("long").alias("size")).limit(0)
    members = saved(reduce(DataFrame.unionByName, groups))
    named = members.groupBy("root").agg(F.min("id").alias("group_id"), F.count(F.lit(1)).alias("size")).where("size > 1")
    return members.join(named, "root").select("id", "group_id", "size")


def _trimmed(edges: DataFrame) -> DataFrame:
    """``edges`` without those from a node that none leads to, or to one that none leaves; for a few rounds."""
    left = edges.count()
    for _ in range(TRIM_ROUNDS):
        if not left:
            break
        edges = saved(
            edges.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
            .join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi"))
        before, left = left, edges.count()
        if left == before:
            break
    return edges


def _strongest(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, label)``: the strongest node that reaches each node, which may be the node itself.

    A node takes on its label's own label, which reaches it as well, and then
    hears its neighbours' labels, so long chains need few rounds.
    """
    labels = nodes.select("id", F.col("own").alias("label"))
    while True:
        # Only labels that have found a stronger one themselves have anything to pass on.
        better = labels.where(F.col("label.id") != F.col("id")).select(
            F.col("id").alias("_by"), F.col("label").alias("further"))
        known = labels.join(better, F.col("label.id") == F.col("_by"), "left").select(
            "id", F.greatest("label", "further").alias("label"), F.col("label").alias("old"))
        heard = edges.join(known.select(F.col("id").alias("src"), "label"), "src").select(
            F.col("dst").alias("id"), "label", F.lit(None).alias("old"))
        # Each round ends in an aggregate: Spark keeps what it knows about projected
        # columns across checkpoints, and that would double every round.
        step = saved(known.unionByName(heard).groupBy("id").agg(
            F.max("label").alias("label"), F.max("old").alias("old")))
        labels = step.drop("old")
        if step.where(F.col("label") != F.col("old")).isEmpty():
            return labels


def _between_alike(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """The edges whose two ends have the same label."""
    def of(end):
        return labels.select(F.col("id").alias(end), F.col("label").alias(f"_{end}"))
    return edges.join(of("src"), "src").join(of("dst"), "dst").where(F.col("_src") == F.col("_dst")).select("src", "dst")


# ------------------------------------------------------------- lines of descent --

def citation_main_path(papers: DataFrame) -> DataFrame:
    """``(citing, cited, paths, on_main_path)`` per citation of an earlier paper.

    Citations of papers from the same or a later year, or without a year, are
    left out, so no path comes back to its start.  A full path runs from a
    record that nobody cites to one that cites nobody.  ``paths`` counts the
    full paths that use a citation; the main path is the one with the
    greatest sum of these counts, and ties are all marked.
    """
    years = records(papers, "year").where(F.col("year").isNotNull())
    links = saved(
        records(papers, "outCitations").select(F.col("id").alias("citing"), F.explode(cited_ids("outCitations")).alias("cited"))
        .distinct()
        .join(years.select(F.col("id").alias("citing"), F.col("year").alias("later")), "citing")
        .join(years.select(F.col("id").alias("cited"), F.col("year").alias("earlier")), "cited")
        .where(F.col("earlier") < F.col("later")).select("citing", "cited"))
    counted = saved(_with_ends(
        links, _along(links, F.lit(1.0), lambda value, _: value, F.sum)
    ).select("citing", "cited", (F.col("down") * F.col("up")).alias("paths")))
    weighed = saved(_with_ends(
        counted, _along(counted, F.lit(0.0), lambda value, link: value + link, F.max)
    ).select("citing", "cited", "paths", (F.col("down") + F.col("paths") + F.col("up")).alias("weight")))
    greatest = weighed.agg(F.max("weight").alias("greatest"))
    return weighed.join(F.broadcast(greatest)).select(
        "citing", "cited", "paths", (F.col("weight") >= F.col("greatest") * (1 - TIE)).alias("on_main_path"))


def _along(links: DataFrame, start: Column, step: Callable[[Column, Column], Column],
           merge: Callable[[str], Column]) -> DataFrame:
    """``(way, id, value)``: the merged values of all paths that lead to a record, from either side.

    Way ``down`` follows citations from records that nobody cites, way ``up``
    goes back from those that cite nobody.  Wave ``t`` holds the paths of
    ``t`` links, so there are as many rounds as the longest path has links,
    at most one for every year.
    """
    weight = F.col("paths") if "paths" in links.columns else F.lit(None).cast("double")
    both = saved(
        links.select(F.lit("down").alias("way"), F.col("citing").alias("from"), F.col("cited").alias("to"), weight.alias("link"))
        .unionByName(links.select(F.lit("up").alias("way"), F.col("cited").alias("from"), F.col("citing").alias("to"), weight.alias("link"))))
    wave = saved(both.select("way", F.col("from").alias("id")).distinct().join(
        both.select("way", F.col("to").alias("id")).distinct(), ["way", "id"], "left_anti").withColumn("value", start))
    waves = []
    while not wave.isEmpty():
        waves.append(wave)
        wave = saved(both.join(wave.withColumnRenamed("id", "from"), ["way", "from"]).groupBy(
            "way", F.col("to").alias("id")).agg(merge(step(F.col("value"), F.col("link"))).alias("value")))
    return reduce(DataFrame.unionByName, waves or [wave]).groupBy("way", "id").agg(merge("value").alias("value"))


def _with_ends(links: DataFrame, values: DataFrame) -> DataFrame:
    """``links`` with the value ``down`` to their citing record and the value ``up`` to their cited one."""
    values = saved(values)
    for way, end in (("down", "citing"), ("up", "cited")):
        links = links.join(values.where(F.col("way") == way).select(F.col("id").alias(end), F.col("value").alias(way)), end)
    return links
