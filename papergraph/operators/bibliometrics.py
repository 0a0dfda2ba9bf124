"""Citation and output statistics per paper, author and venue.

Everything starts from distinct records; citation counts are aggregated per
cited id before any join, so a much-cited paper is one row by the time it
meets other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import cited_ids, slot_ids
from ..sources.corpus import has_venue, records
from .leaderboards import citation_counts
from .pairs import all_pairs, most_overlapping, top_pairs


def _h_index(pairs: DataFrame, key: str, value: str) -> DataFrame:
    """h-index of ``value`` per ``key``: the largest h with h values >= h.

    Values are counted per (key, value) first; the cumulative count per key
    over distinct values (descending) gives ``max(min(value, count >= value))``.
    """
    w = Window.partitionBy(key).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (
        pairs.groupBy(key, value).agg(F.count(F.lit(1)).alias("k"))
        .withColumn("at_least", F.sum("k").over(w))
        .groupBy(key)
        .agg(F.max(F.least(F.col(value), F.col("at_least"))).cast("int").alias("h_index"))
    )


def distinct_paper_authors(recs: DataFrame) -> DataFrame:
    """Distinct ``(paper_id, author_id)`` slot pairs of records with ``authors``."""
    return recs.select(
        F.col("id").alias("paper_id"), F.explode(F.array_distinct(slot_ids("authors"))).alias("author_id")
    )


def paper_citations(recs: DataFrame) -> DataFrame:
    """``(id, citations)`` for every record, 0 when never cited."""
    return (
        recs.select("id")
        .join(citation_counts(recs), "id", "left")
        .select("id", F.coalesce("citations", F.lit(0)).cast("long").alias("citations"))
    )


def dangling_citations(papers: DataFrame) -> DataFrame:
    """Cited ids without a record: ``(cited_id, citations, citing_papers)``."""
    recs = records(papers, "outCitations")
    per_pair = (
        recs.select(F.col("id").alias("src"), F.explode(cited_ids("outCitations")).alias("cited_id"))
        .groupBy("cited_id", "src").agg(F.count(F.lit(1)).alias("k"))
    )
    return (
        per_pair.groupBy("cited_id")
        .agg(F.sum("k").alias("citations"), F.count(F.lit(1)).alias("citing_papers"))
        .join(recs.select(F.col("id").alias("cited_id")), "cited_id", "left_anti")
    )


def reverse_citation_index(papers: DataFrame) -> DataFrame:
    """Per record: sorted distinct ids of the records citing it, and their number."""
    recs = records(papers, "outCitations")
    citers = (
        recs.select(F.col("id").alias("src"), F.explode(cited_ids("outCitations")).alias("id"))
        .distinct()
        .groupBy("id")
        .agg(F.array_sort(F.collect_list("src")).alias("inCitations"))
    )
    return recs.select("id").join(citers, "id", "left").select(
        "id",
        F.coalesce("inCitations", F.array().cast("array<string>")).alias("inCitations"),
        F.size(F.coalesce("inCitations", F.array().cast("array<string>"))).alias("in_citation_count"),
    )


def author_h_index(papers: DataFrame) -> DataFrame:
    """``(author_id, papers, citations, h_index)`` over each author's distinct papers."""
    recs = records(papers, "authors", "outCitations").persist()
    per_author = distinct_paper_authors(recs).join(
        paper_citations(recs).withColumnRenamed("id", "paper_id"), "paper_id"
    )
    totals = per_author.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("papers"), F.sum("citations").alias("citations")
    )
    return totals.join(_h_index(per_author, "author_id", "citations"), "author_id").select(
        "author_id", "papers", "citations", "h_index"
    )


def venue_citation_impact(papers: DataFrame) -> DataFrame:
    """Per venue: papers, citations received, and mean citations per paper."""
    recs = records(papers, "venue", "outCitations")
    return (
        recs.where(has_venue("venue")).select("id", "venue")
        .join(paper_citations(recs), "id")
        .groupBy("venue")
        .agg(F.count(F.lit(1)).alias("papers"), F.sum("citations").alias("citations"))
        .withColumn("mean_citations", F.col("citations") / F.col("papers"))
    )


def citation_count_histogram(papers: DataFrame) -> DataFrame:
    """Records by citations received, in power-of-two buckets, with their share."""
    recs = records(papers, "outCitations")
    c = F.col("citations")
    bucket = F.when(c == 0, F.lit(0)).otherwise(F.length(F.bin(c)))
    counts = (
        paper_citations(recs)
        .select(bucket.cast("int").alias("bucket"))
        .groupBy("bucket").agg(F.count(F.lit(1)).alias("papers"))
    )
    total = Window.partitionBy()  # at most 64 bucket rows
    return counts.select(
        "bucket",
        F.when(F.col("bucket") == 0, F.lit(0))
        .otherwise(F.expr("shiftleft(cast(1 as bigint), bucket - 1)")).cast("long").alias("low"),
        "papers",
        (F.col("papers") / F.sum("papers").over(total)).alias("share"),
    )


def citation_lag_by_venue(papers: DataFrame) -> DataFrame:
    """Per citing venue: years between citing papers and the corpus papers they cite."""
    recs = records(papers, "venue", "year", "outCitations")
    citing = (
        recs.where(has_venue("venue") & F.col("year").isNotNull())
        .select("venue", F.col("year").alias("y_src"), F.explode(cited_ids("outCitations")).alias("dst"))
        .groupBy("venue", "y_src", "dst").agg(F.count(F.lit(1)).alias("k"))
    )
    cited = recs.where(F.col("year").isNotNull()).select(F.col("id").alias("dst"), F.col("year").alias("y_dst"))
    lag = F.col("y_src") - F.col("y_dst")
    return (
        citing.join(cited, "dst")
        .groupBy("venue")
        .agg(
            F.sum("k").alias("pairs"),
            (F.sum(lag * F.col("k")) / F.sum("k")).alias("mean_lag"),
            F.min(lag).cast("int").alias("min_lag"),
            F.max(lag).cast("int").alias("max_lag"),
            F.sum(F.when(lag < 0, F.col("k")).otherwise(0)).alias("negative_pairs"),
        )
    )


def author_self_citations(papers: DataFrame) -> DataFrame:
    """Per author: citations to their papers and how many come from their own papers."""
    recs = records(papers, "authors", "outCitations").persist()
    pa = distinct_paper_authors(recs).persist()
    cites = (
        recs.select(F.col("id").alias("src"), F.explode(cited_ids("outCitations")).alias("dst"))
        .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("k"))
    )
    to_author = cites.join(
        pa.select(F.col("paper_id").alias("dst"), "author_id"), "dst"
    )
    own = pa.select(F.col("paper_id").alias("src"), "author_id", F.lit(1).alias("own"))
    return (
        to_author.join(own, ["src", "author_id"], "left")
        .groupBy("author_id")
        .agg(
            F.sum("k").alias("citations"),
            F.sum(F.when(F.col("own") == 1, F.col("k")).otherwise(0)).alias("self_citations"),
        )
        .where(F.col("citations") > 0)
        .withColumn("share", F.col("self_citations") / F.col("citations"))
    )


def co_citation_pairs(papers: DataFrame, n: int = 100) -> DataFrame:
    """Pairs of cited ids most often cited together by one record."""
    inc = records(papers, "outCitations").select(
        F.col("id").alias("group"), F.explode(cited_ids("outCitations")).alias("item")
    )
    return top_pairs(inc, n).select(
        F.col("a").alias("paper_a"), F.col("b").alias("paper_b"), "together"
    )


def bibliographic_coupling_pairs(papers: DataFrame, n: int = 100) -> DataFrame:
    """Pairs of records sharing the most distinct references."""
    inc = records(papers, "outCitations").select(
        F.explode(cited_ids("outCitations")).alias("group"), F.col("id").alias("item")
    )
    return most_overlapping(inc, n).select(
        F.col("a").alias("paper_a"), F.col("b").alias("paper_b"), F.col("together").alias("shared")
    )


def topic_cooccurrence(papers: DataFrame) -> DataFrame:
    """Every pair of topics assigned together, with the number of records."""
    inc = records(papers, "topics").select(
        F.col("id").alias("group"), F.explode("topics").alias("item")
    )
    return all_pairs(inc).select(
        F.col("a").alias("topic_a"), F.col("b").alias("topic_b"), F.col("together").alias("papers")
    )


def venue_authors(papers: DataFrame) -> DataFrame:
    """Distinct ``(venue, author_id)`` pairs of slots on records at a venue."""
    recs = records(papers, "venue", "authors")
    return recs.where(has_venue("venue")).select(
        "venue", F.explode(slot_ids("authors")).alias("author_id")
    ).distinct()


def venue_author_overlap(papers: DataFrame, min_authors: int = 20) -> DataFrame:
    """Venue pairs sharing authors, with the shared count and Jaccard index."""
    va = venue_authors(papers).persist()
    sizes = va.groupBy("venue").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_authors)
    kept = va.join(sizes.select("venue"), "venue", "left_semi")
    pairs = all_pairs(kept.select(F.col("author_id").alias("group"), F.col("venue").alias("item")))
    sa = sizes.select(F.col("venue").alias("a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("venue").alias("b"), F.col("size").alias("size_b"))
    return pairs.join(sa, "a").join(sb, "b").select(
        F.col("a").alias("venue_a"), F.col("b").alias("venue_b"),
        F.col("together").alias("shared"),
        (F.col("together") / (F.col("size_a") + F.col("size_b") - F.col("together"))).alias("jaccard"),
    )


def venue_impact_factor(papers: DataFrame) -> DataFrame:
    """``(venue, year, items, citations, impact)``: the two-year impact factor.

    ``items`` are a venue's papers of the two years before, ``citations`` what
    the corpus's papers of the year cite of them.  Citations are counted per
    (cited paper, year) before they meet the venues.
    """
    recs = records(papers, "venue", "year", "outCitations").where(F.col("year").isNotNull())
    cited = recs.select("year", F.explode(cited_ids("outCitations")).alias("id")).groupBy("id", "year").agg(
        F.count(F.lit(1)).alias("citations"))
    published = recs.where(has_venue("venue")).select("id", "venue", F.col("year").alias("published"))
    years = recs.select("year").distinct()
    items = published.groupBy("venue", "published").agg(F.count(F.lit(1)).alias("items")).select(
        "venue", F.explode(F.array(F.col("published") + 1, F.col("published") + 2)).alias("year"), "items"
    ).groupBy("venue", "year").agg(F.sum("items").alias("items")).join(years, "year")
    received = published.join(cited, "id").where(
        F.col("year").between(F.col("published") + 1, F.col("published") + 2)
    ).groupBy("venue", "year").agg(F.sum("citations").alias("citations"))
    citations = F.coalesce("citations", F.lit(0))
    return items.join(received, ["venue", "year"], "left").select(
        "venue", "year", "items", citations.alias("citations"), (citations / F.col("items")).alias("impact"))


def topic_citation_flow(papers: DataFrame) -> DataFrame:
    """``(citing_topic, cited_topic, citations)``: how often papers of one topic cite papers of another.

    Citations are first summed per (citing topic, cited paper), so a
    much-cited paper's topics are joined once per citing topic.
    """
    recs = records(papers, "topics", "outCitations")
    topics = F.array_compact(F.array_distinct("topics"))
    by_topic = recs.select(F.explode(topics).alias("citing_topic"), cited_ids("outCitations").alias("ids")).select(
        "citing_topic", F.explode("ids").alias("id")).groupBy("citing_topic", "id").agg(F.count(F.lit(1)).alias("n"))
    return by_topic.join(recs.select("id", F.explode(topics).alias("cited_topic")), "id").groupBy(
        "citing_topic", "cited_topic").agg(F.sum("n").alias("citations"))
