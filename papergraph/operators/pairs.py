"""Co-occurrence of items within groups: collaborators, co-citation, coupling, topics.

Counting pairs is a self-join of an incidence table ``(group, item)`` on
``group``.  A group holding many items (a survey citing hundreds of papers,
a paper with hundreds of authors, a much-cited paper) would emit a
quadratic number of pairs, so the operators here avoid enumerating all
pairs:

* ``most_overlapping`` also returns the ``n`` pairs with most shared groups,
  for items with short lists of groups of which some are in most lists.  To
  share ``t`` groups, two items must have one of their rarest in common, so
  pairs are formed on rare groups only.
* ``top_pairs`` returns the ``n`` pairs with most shared groups exactly.
  A pair can share at most ``min(count(a), count(b))`` groups, so pairs that
  reach a threshold ``t`` involve only items seen in at least ``t`` groups.
  Pairs are enumerated among those heavy items only; if at least ``n`` of
  them reach ``t`` the answer is exact, otherwise ``t`` is lowered (down to
  1, which is the complete enumeration).
* ``all_pairs`` returns every co-occurring pair.  Groups are first reduced
  to their distinct item sets with a count, so identical sets (many papers
  with the same topics, many authors with the same venues) emit their pairs
  once, weighted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pair_counts(inc: DataFrame) -> DataFrame:
    left = inc.select("group", F.col("item").alias("a"))
    right = inc.select("group", F.col("item").alias("b"))
    return (
        left.join(right, "group")
        .where(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("together"))
    )


def top_pairs(incidence: DataFrame, n: int, exclude: DataFrame | None = None) -> DataFrame:
    """Exact top ``n`` item pairs ``(a, b, together)`` with ``a < b``.

    ``incidence``: ``(group, item)``, repeats allowed (a group counts once
    per item).  ``exclude``: optional ``(a, b)`` pairs that may not appear.
    Order: together descending, then ``a``, ``b`` ascending.
    """
    inc = incidence.select("group", "item").where(
        F.col("group").isNotNull() & F.col("item").isNotNull()
    ).distinct().persist()
    counts = inc.groupBy("item").agg(F.count(F.lit(1)).alias("cnt")).persist()
    # The items ranked about sqrt(2n) give a starting threshold: fewer heavy
    # items than that cannot form n pairs.
    need = int(math.isqrt(2 * n)) + 2
    top_counts = [r["cnt"] for r in counts.orderBy(F.col("cnt").desc()).limit(need).collect()]
    order = [F.col("together").desc(), F.col("a").asc(), F.col("b").asc()]
    if not top_counts:
        inc.unpersist()
        counts.unpersist()
        return _pair_counts(inc.limit(0)).orderBy(*order).limit(n)
    t = max(1, top_counts[-1])
    while True:
        heavy = counts.where(F.col("cnt") >= t).select("item")
        pairs = _pair_counts(inc.join(heavy, "item", "left_semi"))
        if exclude is not None:
            pairs = pairs.join(exclude.select("a", "b"), ["a", "b"], "left_anti")
        reached = pairs.where(F.col("together") >= t)
        if t == 1:
            result = pairs
            break
        reached = reached.persist()
        if reached.count() >= n:
            result = reached
            break
        reached.unpersist()
        t = max(1, t // 2)
    return result.orderBy(*order).limit(n)


def most_overlapping(incidence: DataFrame, n: int) -> DataFrame:
    """Exact top ``n`` item pairs ``(a, b, together)`` with ``a < b``, as ``top_pairs`` orders them.

    The pairs among the few longest lists show how many groups ``t`` a pair
    must share to be in the result.  Of a list of ``k`` groups only the
    ``k - t + 1`` rarest can then be the rarest one that a pair shares.
    Pairs that meet there are verified on their whole lists.
    """
    inc = incidence.select("group", "item").where(
        F.col("group").isNotNull() & F.col("item").isNotNull()
    ).distinct().persist()
    longest = inc.groupBy("item").count().orderBy(F.desc("count"), "item").limit(8 * math.isqrt(2 * n) + 8)
    seen = _pair_counts(inc.join(F.broadcast(longest), "item", "left_semi")).orderBy(F.desc("together")).limit(n).collect()
    least = seen[-1]["together"] if len(seen) == n else 1

    spread = inc.groupBy("group").agg(F.count(F.lit(1)).alias("spread")).where("spread > 1")
    item = Window.partitionBy("item")
    lists = inc.join(spread, "group").select(
        "item", "group", F.count(F.lit(1)).over(item).alias("k"),
        F.row_number().over(item.orderBy("spread", "group")).alias("place"),
    ).where(F.col("k") >= least)
    rare = lists.where(F.col("place") <= F.col("k") - least + 1)
    met = (
        rare.select("group", F.col("item").alias("a")).join(rare.select("group", F.col("item").alias("b")), "group")
        .where(F.col("a") < F.col("b")).select("a", "b").distinct()
    )
    whole = lists.groupBy("item").agg(F.collect_list("group").alias("groups"))
    return (
        met.join(whole.select(F.col("item").alias("a"), F.col("groups").alias("of_a")), "a")
        .join(whole.select(F.col("item").alias("b"), F.col("groups").alias("of_b")), "b")
        .select("a", "b", F.size(F.array_intersect("of_a", "of_b")).cast("long").alias("together"))
        .where(F.col("together") >= least)
        .orderBy(F.desc("together"), "a", "b").limit(n)
    )


def all_pairs(incidence: DataFrame) -> DataFrame:
    """Every pair ``(a, b, together)`` with ``a < b`` sharing at least one group."""
    sets = (
        incidence.where(F.col("group").isNotNull() & F.col("item").isNotNull())
        .groupBy("group")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
        .where(F.size("items") > 1)
        .groupBy("items")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    return (
        sets.select("items", "weight", F.explode("items").alias("a"))
        .select("a", "weight", F.explode(F.filter("items", lambda x: x > F.col("a"))).alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("together"))
    )
