"""Vectors for papers from random walks along citations.

Every paper sends out walkers that follow its citations, then the cited
papers' citations, and so on.  Papers on the same subject reach the same
older papers, so their vectors, which sum up the papers reached, point the
same way: the product of two vectors tells how related their papers are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import cited_ids
from ..session import saved
from ..sources.corpus import records

WALKS = 20
STEPS = 3
SIZE = 64


def citation_walks(papers: DataFrame, walks: int = WALKS, steps: int = STEPS) -> DataFrame:
    """``(id, visited, visits)``: how often the walkers of each paper came by a paper, themselves' start included.

    Papers are known by the hashes of their ids (``visited``).  A walker
    takes each citation of a list with equal chance and stops where there is
    none, or at an id without a record.  Hashes decide every turn, so a
    repeated task walks the same way.
    """
    lists = _lists(papers)
    return _visits(lists, walks, steps).join(lists.select("no", "id"), "no").select("id", "visited", "visits")


def _lists(papers: DataFrame) -> DataFrame:
    """``(no, id, at, cited)``: every record with a number, its hash and the hashes of what it cites."""
    return saved(records(papers, "outCitations").select(
        F.monotonically_increasing_id().alias("no"), "id", F.xxhash64("id").alias("at"),
        F.transform(cited_ids(), lambda c: F.xxhash64(c)).alias("cited")))


def _visits(lists: DataFrame, walks: int, steps: int) -> DataFrame:
    """``citation_walks`` with record numbers (``no``) for ids.

    A walker carries its number, its place and the hashes for its turns to
    come.  Each step's places are counted by themselves, so no path is kept.
    """
    def taken(turn: str):
        return F.when(F.size("cited") > 0, F.get("cited", F.pmod(turn, F.size("cited")).cast("int")))

    turns = [F.xxhash64("id", "walk", F.lit(step)).alias(f"turn{step}") for step in range(1, steps + 1)]
    walkers = lists.where(F.size("cited") > 0).withColumn("walk", F.explode(F.sequence(F.lit(1), F.lit(walks)))).select(
        "no", "cited", *turns).select("no", taken("turn1").alias("at"), *(f"turn{step}" for step in range(2, steps + 1)))
    onward = lists.where(F.size("cited") > 0).select("at", "cited")
    places = [lists.select("no", F.col("at").alias("visited"), F.lit(walks).cast("long").alias("visits"))]
    for step in range(1, steps + 1):
        if step > 1:
            walkers = walkers.join(onward, "at").select(
                "no", taken(f"turn{step}").alias("at"), *(f"turn{later}" for later in range(step + 1, steps + 1)))
        walkers = saved(walkers)
        places.append(walkers.groupBy("no", F.col("at").alias("visited")).agg(F.count(F.lit(1)).alias("visits")))
    return reduce(DataFrame.unionByName, places).groupBy("no", "visited").agg(F.sum("visits").alias("visits"))


def paper_walk_vectors(papers: DataFrame, size: int = SIZE, walks: int = WALKS, steps: int = STEPS) -> DataFrame:
    """``(id, vector)``: a vector of length one and ``size`` numbers (64 at most) for every paper record.

    Each visited paper stands for a fixed direction of plus and minus ones,
    taken from the bits of a hash.  It counts by how often it was visited
    and, as words do in a search index, by how few papers lead to it.
    """
    lists = _lists(papers)
    visits = saved(_visits(lists, walks, steps))
    reached = visits.groupBy("visited").agg(F.count(F.lit(1)).alias("starts"))
    total = lists.count()
    weight = F.sqrt("visits") * F.log((total + 1) / F.col("starts"))
    # A paper's few visits are brought together before they become sums of ``size`` numbers.
    weighted = visits.join(reached, "visited").select("no", weight.alias("weight"), "visited").repartition("no").withColumn(
        "bits", F.xxhash64("visited"))
    sums = weighted.groupBy("no").agg(*(
        F.sum(F.when(F.getbit("bits", F.lit(i)) == 1, F.col("weight")).otherwise(-F.col("weight"))).alias(f"v{i}")
        for i in range(size)))
    vector = F.array(*(F.col(f"v{i}") for i in range(size)))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v))
    return sums.select("no", vector.alias("vector")).withColumn("length", length).join(lists.select("no", "id"), "no").select(
        "id", F.transform("vector", lambda v: F.coalesce(F.try_divide(v, F.col("length")), F.lit(0.0)).cast("float"))
        .alias("vector"))
