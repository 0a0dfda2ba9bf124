"""The text operators as queries over a folder of Parquet tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs in full
and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import secret_scan, simhash
from .decontamination import benchmark_passages, covered_words
from .licences import NAMES, licence_places
from .merkle import merkle_proofs, row_digest
from .packing import pack_sequences, token_pieces
from .page_text import page_texts
from .paragraph_sketch import edited_fingerprints
from .source_audit import source_divergence
from .subwords import encoded_texts
from .surrogates import with_surrogates
from .token_counts import token_counts
from .toxicity import fit_severity, toxic_severity

TOKEN_LIMIT = 2048


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and its group at two or fewer differing bits."""
    groups = simhash.near_duplicate_groups(simhash.fingerprints(_read(spark, data_dir, "documents")))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    counts = token_counts(_read(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens laid into training sequences of ``TOKEN_LIMIT`` tokens."""
    return pack_sequences(token_pieces(_read(spark, data_dir, "documents"), TOKEN_LIMIT), TOKEN_LIMIT)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark items that it repeats ten words or more of."""
    found = benchmark_passages(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("spans.item")))
    return found.select(
        "doc_id", "n_words", covered_words().alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and places of the base kinds, and the places of all kinds."""
    found = secret_scan.with_secrets(_read(spark, data_dir, "documents"))

    def joined(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_rank(low, high):
        return F.filter("secrets", lambda s: s["rank"].between(low, high))

    counts = [F.size(of_rank(rank, rank)).cast("long").alias(f"n_{rule.kind}")
              for rank, rule in enumerate(secret_scan.BASE_RULES)]
    base = joined(of_rank(0, len(secret_scan.BASE_RULES) - 1))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document: places of the four common names, and the labels of all licences found."""
    found = licence_places(_read(spark, data_dir, "documents"))
    names = F.array(*(F.lit(t.label) for t in NAMES))
    base = found.withColumn("base", F.filter("places", lambda p: F.array_contains(names, p["label"])))

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.col(places)["label"])), ",")

    return base.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base.start")).alias("first_word"), F.array_max(F.col("base.start")).alias("last_word"),
        labels("base").alias("base_labels"), labels("places").alias("labels"),
        F.coalesce(F.array_max(F.col("places.score")), F.lit(0.0)).alias("score"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how like it is to an edited version and to the next document."""
    return edited_fingerprints(_read(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page's main text."""
    pages = _read(spark, data_dir, "pages")
    texts = page_texts(pages.select(F.struct("page_id", "url").alias("page"), "html"), key="page")
    return texts.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, from a model fitted on the labelled ones."""
    docs = _read(spark, data_dir, "documents")
    return toxic_severity(docs, fit_severity(docs, _read(spark, data_dir, "labels")))


def document_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced, under the key in ``spark.papergraph.surrogateKey``."""
    secret = spark.conf.get("spark.papergraph.surrogateKey", "papergraph")
    return with_surrogates(_read(spark, data_dir, "documents"), secret)


def document_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's subword ids and the text they give back, as digests."""
    found = encoded_texts(_read(spark, data_dir, "documents"), decoded=True)
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's Merkle proof, and whether a copy of it passes the check.

    Copies of the documents whose id has an even CRC-32 have lost their line
    breaks, so those that had any must fail.
    """
    docs = _read(spark, data_dir, "documents")
    row = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    copied = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    leaf = row_digest(*row, F.col("text"))
    changed = copied.isNotNull() & F.contains("text", F.lit("\n"))
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(changed, row_digest(*row, copied)).alias("copy"))
    proofs = merkle_proofs(leaves.select("doc_id", "source", "leaf", F.coalesce("copy", "leaf").alias("claimed")))
    beside = F.flatten(F.zip_with("left", "right", lambda a, b: F.array(a, b)))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def source_word_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_divergence(_read(spark, data_dir, "documents"))
