"""Alerts on papers that were withdrawn and not restored in time.

Each micro-batch adds its events to a log and works out anew the alerts of
the papers it touches, from all their events in order of change.  So late,
reordered and redelivered events, batch boundaries and restarts leave the
final alerts alone, and an alert that a late event disproves is gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .revisions import _batch_dirs, _batch_path, _run

DAYS = 30
_DAY_MICROS = 86_400_000_000


def withdrawals(events: DataFrame, papers: DataFrame) -> DataFrame:
    """``(rev_id, paper_id, withdrawn_at, restored_at)``: every delete that removed a present record.

    ``events`` holds distinct ``(rev_id, paper_id, op, changed_at)`` with all
    events of each paper, ``papers`` the ids ``(id)`` present before them.
    ``restored_at`` is when the next upsert was made, null if there is none.
    """
    order = Window.partitionBy("paper_id").orderBy("changed_at", "rev_id")
    at_first = papers.select(F.col("id").alias("paper_id"), F.lit("upsert").alias("first")).distinct()
    before = F.coalesce(F.lag("op").over(order), "first", F.lit("delete"))
    # Without events that leave a paper as it was, upserts and deletes alternate.
    turns = events.join(at_first, "paper_id", "left").withColumn("before", before).where(F.col("op") != F.col("before"))
    return turns.withColumn("restored_at", F.lead("changed_at").over(order)).where(F.col("op") == "delete").select(
        "rev_id", "paper_id", F.col("changed_at").alias("withdrawn_at"), "restored_at")


def stream_withdrawal_alerts(feed: DataFrame, papers: str, out_dir: str, checkpoint: str, days: int = DAYS,
                             available_now: bool = True):
    """Keep the withdrawals that were not restored within ``days``; returns the streaming query handle.

    ``papers`` is the path of the Parquet snapshot that the feed starts from.
    """
    log, alerts = f"{out_dir}/events", f"{out_dir}/alerts"

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.select("rev_id", "paper_id", "op", "changed_at").distinct().write.mode("overwrite").parquet(
            _batch_path(log, batch_id))
        touched = spark.read.parquet(_batch_path(log, batch_id)).select("paper_id").distinct()
        seen = spark.read.parquet(*[_batch_path(log, b) for b in _batch_dirs(spark, log) if b <= batch_id])
        events = seen.join(touched, "paper_id", "left_semi").distinct()
        known = spark.read.parquet(papers).select("id").join(
            touched.select(F.col("paper_id").alias("id")), "id", "left_semi")
        open_after = F.unix_micros("withdrawn_at") + days * _DAY_MICROS
        late = withdrawals(events, known).where(
            F.col("restored_at").isNull() | (F.unix_micros("restored_at") > open_after))
        # A touched paper without alerts gets a row too: it replaces the paper's earlier ones.
        touched.join(late.drop("restored_at"), "paper_id", "left").withColumn(
            "batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(_batch_path(alerts, batch_id))

    return _run(feed.writeStream.foreachBatch(update), checkpoint, available_now)


def read_withdrawal_alerts(spark: SparkSession, out_dir: str, days: int = DAYS) -> DataFrame:
    """``(rev_id, paper_id, withdrawn_at)`` of the alerts whose time had run out by the feed's latest change."""
    def batches(name: str) -> DataFrame:
        folder = f"{out_dir}/{name}"
        return spark.read.parquet(*[_batch_path(folder, b) for b in _batch_dirs(spark, folder)])

    latest = batches("events").agg(F.max(F.unix_micros("changed_at"))).first()[0] or 0
    rows = batches("alerts").select("rev_id", "paper_id", "withdrawn_at", "batch")
    newest = rows.groupBy("paper_id").agg(F.max("batch").alias("batch"))
    return rows.join(newest, ["paper_id", "batch"]).where(
        F.unix_micros("withdrawn_at") + days * _DAY_MICROS <= latest).select("rev_id", "paper_id", "withdrawn_at")
