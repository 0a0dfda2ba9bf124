"""Count leaderboards: most cited papers and authors, most popular authors and venues.

Each board aggregates first (partial aggregation absorbs hot keys such as a
much-cited paper or a giant venue), cuts to the top ``n`` with
``orderBy(...).limit(n)`` -- planned as a distributed top-k, never a global
sort -- and only then attaches names, by a join against the ``n`` winners.
Ties are broken by id (or name) ascending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import cited_ids, slot_ids
from ..sources.corpus import has_venue, records
from . import graph


def citation_counts(recs: DataFrame) -> DataFrame:
    """``(id, citations)`` per cited id over records with ``outCitations``.

    Counts every non-null element, so repeats and self-citations count;
    cited ids without a record are included.
    """
    return (
        recs.select(F.explode(cited_ids("outCitations")).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("citations"))
    )


def named_slots(recs: DataFrame) -> DataFrame:
    """``(author_id, name)`` per author slot of records with ``authors``."""
    return (
        recs.select(F.explode("authors").alias("a"))
        .select(graph.single_id(F.col("a")).alias("author_id"), F.col("a")["name"].alias("name"))
        .where(F.col("author_id").isNotNull())
    )


def _names_for(slots: DataFrame, top: DataFrame) -> DataFrame:
    """Display names of the authors listed in the (small) ``top`` table."""
    winners = F.broadcast(top.select(F.col("id").alias("author_id")))
    return graph.author_names(slots.join(winners, "author_id", "left_semi"))


def most_cited_papers(papers: DataFrame, n: int = 50, deduplicated: bool = False) -> DataFrame:
    """Corpus papers by citations received: ``(id, name, citations)``."""
    recs = records(papers, "title", "outCitations", deduplicated=deduplicated)
    counts = citation_counts(recs)
    return (
        counts.join(recs.select("id", F.col("title").alias("name")), "id", "inner")
        .orderBy(F.col("citations").desc(), F.col("id").asc())
        .limit(n)
        .select("id", "name", "citations")
    )


def most_popular_authors(papers: DataFrame, n: int = 50, deduplicated: bool = False) -> DataFrame:
    """Authors by author slots (papers written): ``(id, name, papers)``."""
    slots = named_slots(records(papers, "authors", deduplicated=deduplicated))
    top = (
        slots.groupBy(F.col("author_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("papers"))
        .orderBy(F.col("papers").desc(), F.col("id").asc())
        .limit(n)
    )
    return (
        top.join(F.broadcast(_names_for(slots, top)), "id", "left")
        .select("id", "name", "papers")
        .orderBy(F.col("papers").desc(), F.col("id").asc())
    )


def most_popular_venues(papers: DataFrame, n: int = 50, deduplicated: bool = False) -> DataFrame:
    """Venues by records published: ``(name, papers)``; name is the venue string."""
    return (
        records(papers, "venue", deduplicated=deduplicated)
        .where(has_venue("venue"))
        .groupBy(F.col("venue").alias("name"))
        .agg(F.count(F.lit(1)).alias("papers"))
        .orderBy(F.col("papers").desc(), F.col("name").asc())
        .limit(n)
    )


def most_cited_authors(papers: DataFrame, n: int = 50, deduplicated: bool = False) -> DataFrame:
    """Authors by citations to their papers, full credit per slot: ``(id, name, citations)``.

    Citations are counted per paper before the join to slots, so the join
    sees one row per cited paper instead of one per citation.
    """
    recs = records(papers, "authors", "outCitations", deduplicated=deduplicated)
    per_paper = citation_counts(recs).withColumnRenamed("id", "paper_id")
    slots = recs.select(F.col("id").alias("paper_id"), F.explode(slot_ids("authors")).alias("author_id"))
    top = (
        slots.join(per_paper, "paper_id", "inner")
        .groupBy(F.col("author_id").alias("id"))
        .agg(F.sum("citations").alias("citations"))
        .orderBy(F.col("citations").desc(), F.col("id").asc())
        .limit(n)
    )
    return (
        top.join(F.broadcast(_names_for(named_slots(recs), top)), "id", "left")
        .select("id", "name", "citations")
        .orderBy(F.col("citations").desc(), F.col("id").asc())
    )
