"""Repairs of the corpus: spellings that split a venue or topic, and entries that count twice."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.columns import normalized_title, single_id
from ..functions.skew import hot_keys, salted_lookup
from ..session import saved
from .corpus import records
from .schema import PAPER

REPAIRED = ("title", "paperAbstract", "venue", "authors", "outCitations", "topics")


def tidy(text: Column | str) -> Column:
    """The text with each run of white space as one space, trimmed; null if nothing remains."""
    return F.nullif(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")), F.lit(""))


def preferred_spellings(used: DataFrame, name: str) -> DataFrame:
    """``(name, preferred)``: for each spelling in ``used`` the most used one of the same name, tidied.

    Spellings of one name differ only in case, white space or Unicode form;
    equally used ones go to the first in code-point order.
    """
    spellings = used.groupBy(name).agg(F.count(F.lit(1)).alias("n")).withColumn("key", normalized_title(name))
    best = spellings.groupBy("key").agg(F.min(F.struct(-F.col("n"), F.col(name).alias("spelling"))).alias("best"))
    return spellings.join(best, "key").select(name, tidy(F.col("best.spelling")).alias("preferred"))


def _clean_authors(authors: str) -> Column:
    """Authors with tidy names; one whose only id was the only id of an earlier one goes."""
    present = F.filter(authors, lambda a: a.isNotNull())
    ids = F.transform(present, single_id)
    first = F.filter(present, lambda a, i: single_id(a).isNull() | (F.array_position(ids, single_id(a)) == i + 1))
    return F.transform(first, lambda a: F.struct(a["ids"].alias("ids"), tidy(a["name"]).alias("name")))


def _listed(values: Column, name: str) -> Column:
    """``values``, or an empty list for null, with the type of the corpus column ``name``."""
    kind = PAPER[name].dataType
    return F.coalesce(values, F.array().cast(kind)).cast(kind)


def clean_records(papers: DataFrame) -> DataFrame:
    """Every record once, repaired, with its former values in the column ``before``.

    Texts are tidied.  Venues and topics get their preferred spelling.  Blank
    topics, repeated topics, authors and citations, and citations of the
    record itself go; the first of equal entries stays, in its place.
    """
    recs = saved(records(papers, *PAPER.names))
    venues = recs.where(F.length("venue") > 0).select("id", "venue")
    spelled = salted_lookup(recs, preferred_spellings(venues, "venue").withColumnRenamed("preferred", "_venue"),
                            "venue", hot_keys(venues, "venue"), "id")

    blank = tidy(F.col("topic")).isNull()
    topics = recs.select("id", F.posexplode("topics").alias("place", "topic")).where(~blank)
    names = preferred_spellings(topics.select("id", "topic").distinct(), "topic")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("place", "preferred"))), lambda t: t["preferred"])
    renamed = salted_lookup(topics, names, "topic", hot_keys(topics, "topic"), "id").groupBy("id").agg(
        F.array_distinct(in_order).alias("_topics"))

    cited = F.array_distinct(F.filter("outCitations", lambda c: c.isNotNull() & (c != F.col("id"))))
    return spelled.join(renamed, "id", "left").select(
        "id", tidy("title").alias("title"), tidy("paperAbstract").alias("paperAbstract"), "year",
        F.col("_venue").alias("venue"), _listed(_clean_authors("authors"), "authors").alias("authors"),
        _listed(cited, "outCitations").alias("outCitations"), _listed(F.col("_topics"), "topics").alias("topics"),
        F.struct(*REPAIRED).alias("before"))


@dataclass
class CleanedCorpus:
    papers: DataFrame
    repairs: dict[str, int]


def build_clean_corpus(papers: DataFrame, out_dir: str) -> CleanedCorpus:
    """Write the repaired corpus as ``out_dir/papers`` and how many records each repair changed as ``out_dir/repairs``.

    The repairs are counted while the table is written.  Cleaning a clean
    corpus changes nothing.
    """
    spark = papers.sparkSession
    counts = Observation("repairs")
    clean_records(papers).observe(
        counts, *(F.count_if(~F.col(c).eqNullSafe(F.col(f"before.{c}"))).alias(c) for c in REPAIRED),
    ).select(*PAPER.names).write.parquet(f"{out_dir}/papers")
    repairs = {c: counts.get[c] for c in REPAIRED}
    spark.createDataFrame(list(repairs.items()), "field string, records long").coalesce(1).write.parquet(f"{out_dir}/repairs")
    return CleanedCorpus(spark.read.parquet(f"{out_dir}/papers"), repairs)
