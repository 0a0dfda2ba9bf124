"""Papers judged by what their references and their readers cite."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import cited_ids
from ..functions.skew import hot_keys, salted_lookup
from ..session import saved
from ..sources.corpus import records
from .graph_algorithms import numbered_citation_links
from .later_readers import later_readers


def missing_references(papers: DataFrame, k: int = 10) -> DataFrame:
    """``(paper_id, position, suggested_id, cited_by)``: what a paper's references cite and it does not.

    ``cited_by`` counts the paper's references that cite the suggested one, two
    at least.  Only papers with a record count or are suggested.
    """
    names, cites = numbered_citation_links(papers)
    lists = saved(cites.groupBy("src").agg(F.collect_list("dst").alias("references")))
    # Each paper meets the lists of its references.  They are sent to it whole and
    # taken apart there.  Its own references come along to rule suggestions out.
    of_cited = lists.select(F.col("src").alias("dst"), F.col("references").alias("further"))
    met = salted_lookup(cites, of_cited, "dst", hot_keys(cites, "dst"), "src", how="inner").select(
        "src", "further", F.lit(False).alias("known"))
    known = lists.select("src", F.col("references").alias("further"), F.lit(True).alias("known"))
    candidates = met.unionByName(known).repartition("src").select("src", F.explode("further").alias("dst"), "known").where(
        F.col("src") != F.col("dst")).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("cited_by"), F.bool_or("known").alias("known")).where("not known and cited_by >= 2")
    # Numbers ascend with the ids, so they break ties alike.
    best = Window.partitionBy("src").orderBy(F.col("cited_by").desc(), F.col("dst").asc())
    top = saved(candidates.withColumn("position", F.row_number().over(best).cast("int")).where(F.col("position") <= k))
    suggested = salted_lookup(top, names.select(F.col("id").alias("dst"), F.col("name").alias("suggested_id")), "dst",
                              hot_keys(top, "dst"), "src", how="inner")
    return suggested.join(names.select(F.col("id").alias("src"), F.col("name").alias("paper_id")), "src").select(
        "paper_id", "position", "suggested_id", "cited_by")


def paper_disruption_index(papers: DataFrame) -> DataFrame:
    """``(id, alone, along, reached, disruption)`` for every record with a year.

    Of the later records that cite a paper, ``alone`` cite none of its
    references and ``along`` cite some.  ``reached`` are the later records that
    cite the paper or any reference, estimated where they are many: a much-cited
    reference has too many readers to list them for every paper that cites it.
    ``disruption`` is ``(alone - along) / reached`` (Funk and Owen-Smith, "A
    dynamic network measure of technological change", 2017).
    """
    dated = saved(records(papers, "year", "outCitations").where(F.col("year").isNotNull()).select(
        F.monotonically_increasing_id().alias("no"), "id", "year", cited_ids("outCitations").alias("references")))
    named = dated.select(F.col("no").alias("citing"), F.explode(F.array_distinct("references")).alias("id"))
    cites = salted_lookup(named, dated.select("id", F.col("no").alias("cited")), "id", hot_keys(named, "id"), "citing",
                          how="inner").where(F.col("citing") != F.col("cited"))
    references = cites.groupBy(F.col("citing").alias("no")).agg(F.collect_list("cited").alias("references"))
    lists = saved(dated.select("no", "year", F.xxhash64("id").alias("hash")).join(references, "no", "left").withColumn(
        "references", F.coalesce("references", F.array().cast("array<long>"))))
    counts = later_readers(lists)
    return dated.select("no", "id").join(counts, "no", "left").select(
        "id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("alone", "along")),
        F.greatest(F.coalesce("reached", F.lit(0)), F.coalesce(F.col("alone") + F.col("along"), F.lit(0))).alias("reached"),
    ).withColumn("disruption", F.try_divide(F.col("alone") - F.col("along"), F.col("reached")))
