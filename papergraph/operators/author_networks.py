"""How central authors are in the co-author graph, estimated with stated errors.

* reach: how many authors are within a few steps, by merging distinct-count
  sketches along bylines;
* brokerage: how many shortest paths run through an author, from
  breadth-first searches of a sample of authors at once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved
from .graph_algorithms import both_ways, paper_authors, simple_coauthor_edges

#: 2 ** 11 registers: a standard error of 2.3%, and exact counts up to well over 100.
SKETCH_SIZE = 11
#: Authors from whom shortest paths are followed; with no more authors than this the result is exact.
PATH_SOURCES = 2048
#: Searches in a block, as long as a block has no more values than fit a task; with more authors it has fewer searches.
_SEARCHES = 128
_VALUES = 16_000_000
#: Links that a task works on, counted from both ends.
_LINKS = 4_000_000


def author_reach_profile(papers: DataFrame, k: int = 6) -> DataFrame:
    """``(author_id, steps, reached)``: other authors at most ``steps`` co-author links away, for 1 to ``k``.

    Every author starts with a sketch of itself.  A step merges the sketches
    on each byline and gives every author the merged ones of its bylines, so
    co-author pairs are never listed and a byline of any length costs one row
    per author.
    """
    bylines = paper_authors(papers).persist(StorageLevel.MEMORY_AND_DISK)
    reach = saved(bylines.groupBy("author_id").agg(F.hll_sketch_agg("author_id", SKETCH_SIZE).alias("sketch")))
    steps = []
    for step in range(1, k + 1):
        merged = bylines.join(reach, "author_id").groupBy("paper_id").agg(F.hll_union_agg("sketch").alias("sketch"))
        reach = saved(bylines.join(merged, "paper_id").groupBy("author_id").agg(
            F.hll_union_agg("sketch").alias("sketch")))
        steps.append(reach.select("author_id", F.lit(step).alias("steps"),
                                  (F.hll_sketch_estimate("sketch") - 1).alias("reached")))
    bylines.unpersist()
    # A larger sketch can estimate slightly less; reach itself never falls.
    so_far = Window.partitionBy("author_id").orderBy("steps")
    return reduce(DataFrame.unionByName, steps).withColumn("reached", F.max("reached").over(so_far))


def author_brokerage(papers: DataFrame, sources: int = PATH_SOURCES) -> DataFrame:
    """``(author_id, brokerage)``: the mean share of shortest paths between two others that pass through an author.

    Shortest paths are followed from ``sources`` authors, or all if there are
    fewer (Brandes and Pich, "Centrality estimation in large networks",
    2007).  All searches run side by side, one distance per round: outwards
    counting paths, then back, crediting each author with what it passed on.
    The shares of one search lie between 0 and 1, so with 2,048 of them the
    standard error is at most ``sqrt(b * (1 - b) / 2048)``: 0.005 where the
    true value ``b`` is 0.05.

    The searches are dealt into blocks.  An author has one row per block and
    distance, with a value for each search, so a link costs an addition of
    arrays and not a row per search.
    """
    authors = saved(paper_authors(papers).select("author_id").distinct().select(
        F.monotonically_increasing_id().alias("no"), "author_id"))
    n = authors.count()
    width = max(1, min(_SEARCHES, _VALUES // max(n, 1)))
    blocks = -(-min(n, sources) // width)
    order = F.xxhash64("author_id"), F.col("author_id")
    chosen = saved(authors.orderBy(*order).limit(sources).select(
        "no", (F.row_number().over(Window.orderBy(*order)) - 1).alias("search")))
    links = both_ways(simple_coauthor_edges(papers)).join(
        authors.select(F.col("author_id").alias("src"), F.col("no").alias("neighbour")), "src").join(
        authors.select(F.col("author_id").alias("dst"), "no"), "dst")
    neighbours = saved(links.groupBy("no").agg(F.collect_list("neighbour").alias("neighbours")))
    parts = -(-(neighbours.agg(F.sum(F.size("neighbours"))).first()[0] or 0) // _LINKS) or 1

    def summed(sent: DataFrame, own: DataFrame, step: Callable) -> DataFrame:
        """``step`` of the sums of what each author's neighbours sent and of the author's own values."""
        part = F.pmod(F.xxhash64("no"), F.lit(parts)).cast("int").alias("part")
        lists = neighbours.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), part, "no", "neighbours")
        values = sent.select("block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "no", "values",
                             F.lit(True).alias("sent")).unionByName(own.select("block", part, "no", "values", F.lit(False).alias("sent")))
        return saved(lists.groupBy("block", "part").cogroup(values.groupBy("block", "part")).applyInArrow(
            partial(_neighbour_sums, step=step), "block int, no long, values array<double>, credit double"))

    level = saved(chosen.select(
        F.floor(F.col("search") / width).cast("int").alias("block"), "no",
        F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: (i == F.col("search") % width).cast("double")).alias("values")))
    levels = []
    while not level.isEmpty():
        levels.append(level)
        # Neighbours of one distance lie at that distance, one nearer or one further.
        level = summed(level, reduce(DataFrame.unionByName, levels[-2:]), _outwards).select("block", "no", "values")

    credits = [authors.select("no", F.lit(0.0).alias("credit"))]
    if levels:
        passed = levels[-1].withColumn("values", F.transform("values", lambda paths: F.when(paths > 0, 1 / paths).otherwise(0.0)))
    for level in reversed(levels[1:-1]):
        passed = summed(passed, level, _back)
        credits.append(passed.select("no", "credit"))
    total = reduce(DataFrame.unionByName, credits).groupBy("no").agg(F.sum("credit").alias("credit"))
    # A source is no other author to itself, so its own search says nothing about it.
    others = F.lit(float(min(n, sources))) - F.when(F.col("search").isNotNull(), 1).otherwise(0)
    found = F.col("credit") / F.greatest(others * F.lit(float(max(1, n - 2))), F.lit(1.0))
    return authors.join(total, "no").join(chosen, "no", "left").select("author_id", F.least(found, F.lit(1.0)).alias("brokerage"))


def _outwards(sums: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Paths to the authors not reached before."""
    return np.where(own > 0, 0.0, sums), np.zeros(len(own))


def _back(sums: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each path to an author hands back to the authors before it, and the author's own credit."""
    credit = sums * own
    return np.divide(1 + credit, own, out=np.zeros_like(own), where=own > 0), credit.sum(axis=1)


def _neighbour_sums(key: tuple, lists: pa.Table, values: pa.Table, step: Callable) -> pa.Table:
    """``step`` for the authors in ``lists`` and one block of searches; authors left with zeros only are dropped."""
    found = []
    if lists.num_rows and values.num_rows:
        sent = values["sent"].to_numpy()
        name = values["no"].to_numpy()
        rows = values["values"].combine_chunks().flatten().to_numpy().reshape(len(name), -1)
        order = np.flatnonzero(sent)[np.argsort(name[sent])]
        senders = name[order]
        own_order = np.flatnonzero(~sent)[np.argsort(name[~sent], kind="stable")]
        own_name = name[own_order]

        authors, near = lists["no"].to_numpy(), lists["neighbours"].combine_chunks()
        ends = np.cumsum(near.value_lengths().to_numpy())
        near = near.flatten().to_numpy()
        at = 0
        while at < len(authors):
            begin = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, begin + _VALUES // 4 // rows.shape[1], side="right")))
            upto = min(upto, at + _VALUES // 4 // rows.shape[1] + 1)
            who = np.repeat(np.arange(upto - at), np.diff(ends[at:upto], prepend=begin))
            those = near[begin:ends[upto - 1]]
            place = np.minimum(np.searchsorted(senders, those), len(senders) - 1) if len(senders) else np.empty(0, int)
            heard = senders[place] == those if len(senders) else np.zeros(len(those), bool)
            sums, own = np.zeros((upto - at, rows.shape[1])), np.zeros((upto - at, rows.shape[1]))
            if heard.any():
                who, place = who[heard], place[heard]
                starts = np.flatnonzero(np.diff(who, prepend=-1))
                sums[who[starts]] = np.add.reduceat(rows[order[place]], starts, axis=0)
            # An author has up to two rows of its own, for different searches.
            first, last = (np.searchsorted(own_name, authors[at:upto], side=side) for side in ("left", "right"))
            for more in range(int((last - first).max(initial=0))):
                has = np.flatnonzero(last - first > more)
                own[has] += rows[own_order[first[has] + more]]
            new, credit = step(sums, own)
            kept = new.any(axis=1)
            found.append((authors[at:upto][kept], new[kept], credit[kept]))
            at = upto
    no, new, credit = ([f[i] for f in found] for i in range(3))
    width = new[0].shape[1] if new else 1
    counts = sum(map(len, no))
    return pa.table({
        "block": pa.array(np.full(counts, key[0].as_py(), np.int32)), "no": np.concatenate([np.empty(0, np.int64), *no]),
        "values": pa.ListArray.from_arrays(pa.array(np.arange(counts + 1, dtype=np.int32) * width),
                                           pa.array(np.concatenate([np.empty(0), *(v.reshape(-1) for v in new)]))),
        "credit": np.concatenate([np.empty(0), *credit])})
