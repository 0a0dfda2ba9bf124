"""The corpus along time: bursts of topics, and labels next to what was known when they were given."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import cited_ids
from ..session import saved
from ..sources.corpus import records
from ..sources.revisions import paper_history


def topic_bursts(papers: DataFrame) -> DataFrame:
    """``(topic, year, papers, gain, burst)`` for every topic in every year that has papers.

    A topic's years are split into usual ones and bursts, in which its share
    of all papers is taken to be doubled.  A year's ``gain`` says how much
    better the doubled share explains it; each run of burst years costs
    ``ln(number of years)``.  The split with the greatest total is found in
    one pass over the years (Kleinberg, "Bursty and hierarchical structure in
    streams", 2002).  Topics on half of all papers or more cannot double:
    their gain is null.
    """
    dated = records(papers, "year", "topics").where(F.col("year").isNotNull())
    per_year = dated.groupBy("year").agg(F.count(F.lit(1)).alias("d"))
    calendar = per_year.agg(F.sort_array(F.collect_list(F.struct("year", "d"))).alias("calendar"), F.sum("d").alias("all"))
    used = (
        dated.select("year", F.explode(F.array_distinct("topics")).alias("topic")).where(F.col("topic").isNotNull())
        .groupBy("topic", "year").agg(F.count(F.lit(1)).alias("r"))
        .groupBy("topic").agg(F.map_from_entries(F.collect_list(F.struct("year", "r"))).alias("used"), F.sum("r").alias("of_topic")))
    share = F.col("of_topic") / F.col("all")

    def year(day: Column) -> Column:
        r = F.coalesce(F.element_at("used", day["year"]), F.lit(0).cast("long"))
        gain = r * math.log(2) + (day["d"] - r) * F.ln((1 - 2 * share) / (1 - share))
        return F.struct(day["year"].alias("year"), r.alias("papers"), F.when(share < 0.5, gain).alias("gain"))

    # One row holds the calendar of all years, so this join adds no rows.
    years = used.join(F.broadcast(calendar)).select("topic", F.transform("calendar", year).alias("years"))
    return years.select("topic", _burst_years("years").alias("bursts"), F.explode("years").alias("y")).select(
        "topic", "y.year", "y.papers", "y.gain", F.array_contains("bursts", F.col("y.year")).alias("burst"))


def _burst_years(years: str) -> Column:
    """The years whose summed gains, less the cost of each run, are greatest; of equal sets the one with fewest years.

    Two best sets are carried from year to year: the best so far that ends in
    a usual year, and the best that ends in a burst.
    """
    def best(total: Column, fewer: Column, chosen: Column) -> Column:
        return F.named_struct(F.lit("total"), total, F.lit("fewer"), fewer, F.lit("chosen"), chosen)

    def later(so_far: Column, y: Column) -> Column:
        cost = F.ln(F.size(years).cast("double"))
        begun = best(so_far["usual"]["total"] - cost, so_far["usual"]["fewer"], so_far["usual"]["chosen"])
        before = F.greatest(begun, so_far["burst"])
        burst = best(before["total"] + F.coalesce(y["gain"], F.lit(float("-inf"))), before["fewer"] - 1,
                     F.concat(before["chosen"], F.array(y["year"])))
        return F.struct(F.greatest(so_far["usual"], so_far["burst"]).alias("usual"), burst.alias("burst"))

    none = F.array().cast("array<int>")
    start = F.struct(best(F.lit(0.0), F.lit(0), none).alias("usual"),
                     best(F.lit(float("-inf")), F.lit(0), none).alias("burst"))
    return F.aggregate(years, start, later, lambda end: F.greatest(end["usual"], end["burst"])["chosen"])


def citations_as_of(labels: DataFrame, papers: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every field label with its paper's record and citation count as they stood when it was given.

    ``in_corpus`` says whether the paper had a record then; ``title``,
    ``venue``, ``year`` and ``topics`` are that record's.  ``citations``
    counts each time a record of that moment cited the paper, with repeats
    and self-citations.  Only the time of a change counts, not its arrival.
    """
    history = saved(paper_history(papers, revisions).drop("authors"))
    moments = labels.select("paper_id", "labeled_at").distinct()
    # A citation counts from the start of its version to the end: one up, one down.
    changes = (
        history.select("valid_from", "valid_to", F.explode(cited_ids("outCitations")).alias("paper_id"))
        .join(moments.select("paper_id").distinct(), "paper_id", "left_semi")
        .select("paper_id", F.explode(F.array(
            F.struct(F.col("valid_from").alias("at"), F.lit(True).alias("counts"), F.lit(1).alias("change")),
            F.struct(F.col("valid_to").alias("at"), F.col("valid_to").isNotNull().alias("counts"), F.lit(-1).alias("change")),
        )).alias("c")).where("c.counts")
        .groupBy("paper_id", "c.at").agg(F.sum("c.change").alias("change")))
    cited = moments.join(changes, "paper_id").where(F.col("at").isNull() | (F.col("at") <= F.col("labeled_at"))).groupBy(
        "paper_id", "labeled_at").agg(F.sum("change").alias("citations"))
    then = (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("labeled_at"))) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("labeled_at")))
    record = moments.join(history.withColumnRenamed("id", "paper_id"), "paper_id").where(then).select(
        "paper_id", "labeled_at", F.lit(True).alias("in_corpus"), "title", "venue", "year", "topics")
    return labels.select("paper_id", "field", "annotator", "labeled_at").join(
        record, ["paper_id", "labeled_at"], "left").join(cited, ["paper_id", "labeled_at"], "left").select(
        "paper_id", "field", "annotator", "labeled_at", F.coalesce("in_corpus", F.lit(False)).alias("in_corpus"),
        "title", "venue", "year", "topics", F.coalesce("citations", F.lit(0)).alias("citations"))
