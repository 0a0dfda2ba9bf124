"""Apply a revision feed (upserts and deletes) to the paper corpus.

An upsert replaces the whole record and a delete withdraws it, so a paper's
current record depends only on its latest event, ordered by
``(changed_at, rev_id)``; arrival order does not matter and a redelivered
copy of an event changes nothing.  The merge is therefore one aggregate
(the maximum event per paper, partially aggregated map-side) and one join
against the snapshot.

The stored state keeps, per paper, the version ``(changed_at, rev_id)`` of
its record and a ``deleted`` flag (a tombstone), so that an event arriving
late in a later run is ordered correctly against what was applied before.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .corpus import records
from .schema import RECORD_FIELDS

FIELDS = [f for f in RECORD_FIELDS if f != "id"]
STATE_COLUMNS = RECORD_FIELDS + ["changed_at", "rev_id", "deleted"]


def latest_events(events: DataFrame) -> DataFrame:
    """The latest event per paper: ``(id, changed_at, rev_id, op, fields...)``.

    ``max`` over a struct compares its fields in order, so it picks the
    greatest ``(changed_at, rev_id)``; copies of one event are identical.
    """
    ev = F.struct("changed_at", "rev_id", "op", *FIELDS)
    return (
        events.groupBy(F.col("paper_id").alias("id"))
        .agg(F.max(ev).alias("e"))
        .select("id", "e.*")
    )


def initial_state(papers: DataFrame) -> DataFrame:
    """State rows for a snapshot: every record at the lowest version, not deleted."""
    return records(papers, *FIELDS).select(
        *RECORD_FIELDS,
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("long").alias("rev_id"),
        F.lit(False).alias("deleted"),
    )


def apply_events(state: DataFrame, events: DataFrame) -> DataFrame:
    """New state after ``events``; older events than a paper's version are ignored."""
    new = latest_events(events).select(
        "id",
        F.struct(*[F.col(f) for f in FIELDS]).alias("rec_new"),
        F.col("changed_at").alias("c_new"), F.col("rev_id").alias("r_new"),
        (F.col("op") == "delete").alias("d_new"),
    )
    old = state.select(
        "id", F.struct(*[F.col(f) for f in FIELDS]).alias("rec_old"),
        F.col("changed_at").alias("c_old"), F.col("rev_id").alias("r_old"),
        F.col("deleted").alias("d_old"),
    )
    j = old.join(new, "id", "full_outer")
    newer = F.col("c_new").isNotNull() & (
        F.col("c_old").isNull()
        | (F.struct("c_new", "r_new") > F.struct("c_old", "r_old"))
    )
    take_new = F.coalesce(newer, F.lit(False))
    return j.select(
        "id",
        *[F.when(take_new, F.col("rec_new")[f]).otherwise(F.col("rec_old")[f]).alias(f) for f in FIELDS],
        F.when(take_new, F.col("c_new")).otherwise(F.col("c_old")).alias("changed_at"),
        F.when(take_new, F.col("r_new")).otherwise(F.col("r_old")).alias("rev_id"),
        F.when(take_new, F.col("d_new")).otherwise(F.col("d_old")).alias("deleted"),
    ).select(*RECORD_FIELDS, "changed_at", "rev_id", "deleted")


def present(state: DataFrame) -> DataFrame:
    """Current records: the state without tombstones, in corpus column order."""
    return state.where(~F.col("deleted")).select(*RECORD_FIELDS)


def merge_paper_revisions(papers: DataFrame, revisions: DataFrame) -> DataFrame:
    """Current record of every present paper after applying the whole feed."""
    return present(apply_events(initial_state(papers), revisions))


def paper_history(papers: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every version of every paper: ``(id, valid_from, valid_to, fields...)`` without the abstract.

    The corpus gives a paper's first version (``valid_from`` null) and each
    upsert a further one; a version lasts until the paper's next event.  Of
    events with the same time only the one with the greatest ``rev_id``
    counts.  The versions with ``valid_to`` null are the current records.
    """
    fields = [f for f in FIELDS if f != "paperAbstract"]
    event = F.struct("rev_id", "op", *fields)
    changes = revisions.groupBy(F.col("paper_id").alias("id"), F.col("changed_at").alias("valid_from")).agg(
        F.max(event).alias("e")).select("id", "valid_from", "e.op", *[f"e.{f}" for f in fields])
    first = records(papers, *fields).withColumns(
        {"valid_from": F.lit(None).cast("timestamp"), "op": F.lit("upsert")})
    in_time = Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first())
    return (
        first.unionByName(changes).withColumn("valid_to", F.lead("valid_from").over(in_time))
        .where(F.col("op") != "delete")
        .select("id", "valid_from", "valid_to", "title", "venue", "year", "authors", "outCitations", "topics")
    )


def run_merge_job(spark: SparkSession, papers: DataFrame, revisions: DataFrame, out_dir: str) -> DataFrame:
    """Incremental merge job with a record of the last applied arrival.

    ``out_dir`` holds numbered state versions and, once a version is
    complete, ``applied/v=<n>`` with the greatest ``(received_at, rev_id)``
    it includes.  A rerun applies only events that arrived after the newest
    complete version, so nothing is applied twice, and it overwrites a
    version that a stop left unfinished.
    """
    version, last = _applied(spark, out_dir)
    state = spark.read.parquet(f"{out_dir}/state/v={version}") if last else initial_state(papers)
    pending = revisions
    if last is not None and last.get("received_at") is not None:
        pending = revisions.where(
            F.struct(F.unix_micros("received_at"), F.col("rev_id"))
            > F.struct(F.lit(last["received_at"]).cast("long"), F.lit(last["rev_id"]).cast("long"))
        )
    high = pending.agg(F.max(F.struct(F.unix_micros("received_at").alias("received_at"),
                                      F.col("rev_id"))).alias("m")).first()["m"]
    if high is None and last is not None:
        return present(state)
    new_version = version + 1
    apply_events(state, pending).write.mode("overwrite").parquet(f"{out_dir}/state/v={new_version}")
    note = {"received_at": high["received_at"] if high else None, "rev_id": high["rev_id"] if high else None}
    spark.createDataFrame([(json.dumps(note),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{out_dir}/applied/v={new_version}")
    return present(spark.read.parquet(f"{out_dir}/state/v={new_version}"))


def _applied(spark: SparkSession, out_dir: str) -> tuple[int, dict | None]:
    """The newest complete version and its note; ``(0, None)`` before the first."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    root = path(f"{out_dir}/applied")
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [s.getPath() for s in fs.listStatus(root)] if fs.exists(root) else []
    versions = [int(p.getName().split("=")[1]) for p in found if fs.exists(path(p, "_SUCCESS"))]
    if not versions:
        return 0, None
    return max(versions), json.loads(spark.read.text(f"{out_dir}/applied/v={max(versions)}").first()[0])
