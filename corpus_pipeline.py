"""A corpus prepared for training: five stages from raw documents to packed sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns that ``documents`` has, so stages can be left out or
run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.llm.decontamination import benchmark_passages
from papergraph.llm.packing import pack_sequences, token_pieces
from papergraph.llm.secret_scan import masked, with_secrets
from papergraph.llm.simhash import fingerprints, near_duplicate_groups
from papergraph.llm.toxicity import fit_severity, toxic_severity
from papergraph.session import fresh_dir

SEQUENCE_TOKENS = 2048


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one value ``doc`` beside its text.

    With the row itself as their key, operators judge each row on its own,
    also where ids are null or repeat, and no join has to find it again.
    """
    return docs.select(F.struct("*").alias("doc"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the severity model, fitted on the labelled ones, does not find toxic."""
    model = fit_severity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxic_severity(_whole_rows(docs), model, key="doc").where(~F.col("toxic")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near-duplicates.

    Rows without an id stay.  Rows that share an id count as one document:
    all of them go if one repeats a document with a smaller id.
    """
    groups = near_duplicate_groups(fingerprints(docs, shingle=3), max_bits=2)
    rejected = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_rejected"))
    return docs.join(rejected, F.col("doc_id") == F.col("_rejected"), "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    found = benchmark_passages(_whole_rows(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet"), key="doc")
    return found.where(F.size("spans") == 0).select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with each secret in their texts replaced by its kind."""
    text = masked("text", "_secrets")
    return with_secrets(docs, column="_secrets").withColumn("text", text).withColumn(
        "n_chars", F.when(F.size("_secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    ).select(docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens laid into training sequences."""
    return pack_sequences(token_pieces(docs, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    folder = fresh_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
