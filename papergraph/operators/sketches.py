"""Approximate answers with stated error: distinct counts, quantiles, similar pairs.

* Distinct authors per venue use Theta sketches, which are exact for small
  venues.
* Citation quantiles per venue use ``percentile_approx`` with a rank error
  of at most 1/10000 of the venue's paper count.
* Similar venue pairs and near-duplicate titles use MinHash signatures with
  banding (locality-sensitive hashing) to find candidate pairs without
  comparing all pairs; candidates are then verified on their exact sets.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import normalized_title, slot_ids
from ..session import saved
from ..sources.corpus import has_venue, records
from .bibliometrics import paper_citations, venue_authors

def approx_distinct_authors_per_venue(papers: DataFrame, log_entries: int = 15) -> DataFrame:
    """``(venue, authors)``: estimated distinct author ids per venue.

    A Theta sketch keeps the smallest ``2 ** log_entries`` hashes.  It counts
    exactly up to that many authors; beyond, its relative standard error is
    ``2 ** (-log_entries / 2)``, about 0.6%.
    """
    recs = records(papers, "venue", "authors").where(has_venue("venue"))
    slots = recs.select("venue", F.explode_outer(slot_ids("authors")).alias("author_id"))
    return slots.groupBy("venue").agg(
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("author_id", log_entries)), F.lit(0))
        .cast("long").alias("authors"))


def approx_citation_quantiles(papers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``(venue, papers, p50, p90)`` of citations received by each venue's papers."""
    recs = records(papers, "venue", "outCitations")
    per_paper = recs.where(has_venue("venue")).select("id", "venue").join(paper_citations(recs), "id")
    q = F.percentile_approx("citations", [0.5, 0.9], accuracy)
    return per_paper.groupBy("venue").agg(F.count(F.lit(1)).alias("papers"), q.alias("q")).select(
        "venue", "papers", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"))


# ------------------------------------------------------------------- MinHash --

def minhash_signature(elements: DataFrame, key: str, item: str, num_hashes: int) -> DataFrame:
    """``(key, sig)``: per key, the minimum of ``num_hashes`` seeded 64-bit hashes of its items.

    Each signature position is an ordinary ``min`` aggregate, so signatures
    are built with map-side partial aggregation and never gather a set.
    """
    mins = [F.min(F.xxhash64(F.lit(i), F.col(item))).alias(f"h{i}") for i in range(num_hashes)]
    return elements.groupBy(key).agg(*mins).select(
        key, F.array(*[F.col(f"h{i}") for i in range(num_hashes)]).alias("sig"))


def band_buckets(bands: int, rows: int) -> Column:
    """The ``(band, bucket)`` pairs of a signature ``sig``: a bucket for every ``rows`` of its hashes."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.struct(b.alias("band"), F.xxhash64(F.slice("sig", b * rows + 1, rows)).alias("bucket")),
    )


def lsh_candidates(sigs: DataFrame, key: str, bands: int, rows: int) -> DataFrame:
    """Distinct key pairs ``(a, b)``, ``a < b``, equal on all rows of at least one band."""
    buckets = sigs.select(key, F.inline(band_buckets(bands, rows))).persist(StorageLevel.MEMORY_AND_DISK)
    # Every key has a row per band here, which Spark's guess of the size leaves
    # out: without the hint it would send a large table to every executor.
    return (
        buckets.select("band", "bucket", F.col(key).alias("a")).hint("merge")
        .join(buckets.select("band", "bucket", F.col(key).alias("b")), ["band", "bucket"])
        .where(F.col("a") < F.col("b"))
        .select("a", "b")
        .distinct()
    )


def venue_similarity_minhash(papers: DataFrame, min_authors: int = 20, threshold: float = 0.35,
                             num_hashes: int = 126, rows: int = 3) -> DataFrame:
    """Venue pairs with author-set Jaccard at least ``threshold``.

    Candidates come from MinHash banding (42 bands of 3 rows find a pair of
    Jaccard 0.5 with probability above 0.99); each candidate's Jaccard is
    then computed on the exact author sets, so no dissimilar pair slips in.

    Many venues share their most prolific authors, so candidates grow with the
    square of the venues.  Author lists travel with the buckets, and each
    candidate is judged where it is found: only similar pairs are sent on.
    """
    va = venue_authors(papers).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = va.groupBy("venue").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_authors)
    kept = va.join(sizes.select("venue"), "venue", "left_semi")
    numbers = saved(kept.select("author_id").distinct().select("author_id", F.monotonically_increasing_id().alias("author")))
    members = kept.join(numbers, "author_id").repartition("venue")
    lists = members.groupBy("venue").agg(F.collect_list("author").alias("authors"))
    venues = saved(minhash_signature(members, "venue", "author_id", num_hashes).join(lists, "venue").select(
        F.monotonically_increasing_id().alias("no"), "venue", "sig", "authors"))
    buckets = venues.select("no", "authors", F.inline(band_buckets(num_hashes // rows, rows)))

    def side(name: str) -> DataFrame:
        return buckets.select("band", "bucket", F.col("no").alias(name), F.col("authors").alias(f"of_{name}"))

    na, nb = F.size("of_a"), F.size("of_b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    similar = (
        side("a").hint("merge").join(side("b"), ["band", "bucket"])
        # No pair is more alike than its smaller list is to its larger one.
        .where((F.col("a") < F.col("b")) & (F.least(na, nb) >= threshold * F.greatest(na, nb)))
        .select("a", "b", (shared / (na + nb - shared)).alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
        .distinct()
    )
    names = venues.select("no", "venue")
    return (
        similar.join(names.select(F.col("no").alias("a"), F.col("venue").alias("va")), "a")
        .join(names.select(F.col("no").alias("b"), F.col("venue").alias("vb")), "b")
        .select(F.least("va", "vb").alias("venue_a"), F.greatest("va", "vb").alias("venue_b"), "jaccard")
    )


def title_shingles(title_key: Column) -> Column:
    """Distinct 3-word sequences of a normalised title; the whole title if shorter."""
    words = F.split(title_key, " ")
    n = F.size(words)
    grams = F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.array_join(F.slice(words, i, 3), " "))
    return F.when(n < 3, F.array(title_key)).otherwise(F.array_distinct(grams))


def near_duplicate_titles(papers: DataFrame, threshold: float = 0.7, num_hashes: int = 100,
                          rows: int = 5) -> DataFrame:
    """Record pairs ``(paper_a, paper_b, jaccard)`` whose title shingle sets are similar.

    Records are grouped by normalised title first (equal keys have Jaccard
    1).  Distinct titles get MinHash signatures; 20 bands of 5 rows make a
    pair of Jaccard 0.9 a candidate with probability above 0.999.
    Candidates are verified on their exact shingle sets and kept at
    ``threshold`` or above, then expanded back to record ids.
    """
    recs = records(papers, "title").where(F.col("title").isNotNull())
    keyed = saved(recs.select("id", normalized_title("title").alias("t")).where(F.length("t") > 0))
    # Numbers stand for the titles while candidates are found.
    titles = saved(keyed.select("t").distinct().select(
        F.monotonically_increasing_id().alias("no"), "t", title_shingles(F.col("t")).alias("sh")))
    sigs = minhash_signature(titles.select("no", F.explode("sh").alias("s")), "no", "s", num_hashes)
    cand = lsh_candidates(sigs, "no", num_hashes // rows, rows)
    scored = (
        cand.join(titles.select(F.col("no").alias("a"), F.col("t").alias("ta"), F.col("sh").alias("sa")), "a")
        .join(titles.select(F.col("no").alias("b"), F.col("t").alias("tb"), F.col("sh").alias("sb")), "b")
        .select(F.col("ta").alias("a"), F.col("tb").alias("b"),
                (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("j"))
        .where(F.col("j") >= threshold)
    )
    across = (
        scored.join(keyed.select(F.col("t").alias("a"), F.col("id").alias("ia")), "a")
        .join(keyed.select(F.col("t").alias("b"), F.col("id").alias("ib")), "b")
        .select(F.least("ia", "ib").alias("paper_a"), F.greatest("ia", "ib").alias("paper_b"), F.col("j").alias("jaccard"))
    )
    same = (
        keyed.select("t", F.col("id").alias("paper_a"))
        .join(keyed.select("t", F.col("id").alias("paper_b")), "t")
        .where(F.col("paper_a") < F.col("paper_b"))
        .select("paper_a", "paper_b", F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(same)
