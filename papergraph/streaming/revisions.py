"""Streaming jobs over the revision feed.

The feed is read with ``readStream`` in arrival order.  Progress lives in a
checkpoint folder, so a stopped query restarts where it left off.  Sinks
that need upserts are written with ``foreachBatch`` as one folder per
micro-batch id, overwritten when a batch is replayed after a failure, so a
replay never applies an event twice; readers merge the batch folders
(merge-on-read).  Every job's final result is independent of how the feed
was cut into batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import cited_ids
from ..sources import revisions as rev
from ..sources.schema import REVISION


def read_feed(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The revision feed under ``path`` (Parquet files) as a stream, fixed schema."""
    reader = spark.readStream.schema(REVISION)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def utc_day(ts: str):
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.expr(f"date_from_unix_date(cast(floor(unix_micros({ts}) / 86400000000) as int))")


def _run(query_builder, checkpoint: str, available_now: bool = True):
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    handle = q.start()
    if available_now:
        handle.awaitTermination()
    return handle


def _batch_dirs(spark: SparkSession, path: str) -> list[int]:
    """Finished batches under ``path``.

    A batch that a stop cut off has no ``_SUCCESS`` marker.  It is neither
    read nor folded into a base, and counts once its replay has finished.
    """
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    ids = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch=") and _finished(spark, f"{path}/{name}"):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base}/batch={batch_id}"


# --- current records --------------------------------------------------------------

def _finished(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _bases(spark: SparkSession, path: str) -> list[int]:
    """Finished base snapshots ``upto=<batch>`` under ``path`` (-1: before any batch)."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("upto=") and _finished(spark, f"{path}/{name}"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


@dataclass
class RecordsTable:
    """A current-records table: a base snapshot plus per-batch change folders.

    ``compact`` folds the change batches into a new base snapshot, so reads
    and per-batch lookups cost the base plus the batches since the last
    compaction, not the whole history.  Old bases and batches stay in place
    (they are never deleted here) and are simply no longer read.
    """

    path: str

    @property
    def bases(self) -> str:
        return f"{self.path}/base"

    @property
    def changes(self) -> str:
        return f"{self.path}/changes"

    def create(self, papers: DataFrame) -> None:
        rev.initial_state(papers).write.parquet(f"{self.bases}/upto=-1")

    def state(self, spark: SparkSession, before_batch: int | None = None,
              only: DataFrame | None = None) -> DataFrame:
        """Merged state (tombstones included) as of just before ``before_batch``.

        ``only``: papers ``(id)`` to look up; base and changes are cut down
        to them before they are merged.
        """
        limit = before_batch if before_batch is not None else None
        usable = [u for u in _bases(spark, self.bases) if limit is None or u < limit]
        upto = usable[-1]
        state = spark.read.parquet(f"{self.bases}/upto={upto}")
        if only is not None:
            state = state.join(only, "id", "left_semi")
        ids = [b for b in _batch_dirs(spark, self.changes) if b > upto and (limit is None or b < limit)]
        if not ids:
            return state
        changes = spark.read.parquet(*[_batch_path(self.changes, b) for b in ids])
        if only is not None:
            changes = changes.join(only.select(F.col("id").alias("paper_id")), "paper_id", "left_semi")
        return rev.apply_events(state, changes)

    def current(self, spark: SparkSession) -> DataFrame:
        return rev.present(self.state(spark))

    def compact(self, spark: SparkSession) -> int:
        """Write a base that includes every finished batch; returns its batch id."""
        ids = _batch_dirs(spark, self.changes)
        if not ids or ids[-1] <= _bases(spark, self.bases)[-1]:
            return _bases(spark, self.bases)[-1]
        upto = ids[-1]
        self.state(spark, before_batch=upto + 1).write.mode("overwrite").parquet(f"{self.bases}/upto={upto}")
        return upto


def _latest_in_batch(batch: DataFrame) -> DataFrame:
    """The batch's latest event per paper, in feed layout (one row per paper)."""
    return rev.latest_events(batch).select(
        F.col("id").alias("paper_id"), "op", "changed_at", "rev_id", *rev.FIELDS
    )


def stream_revisions_upsert(feed: DataFrame, table: RecordsTable, checkpoint: str, available_now: bool = True):
    """Keep ``table`` current from the feed; returns the streaming query handle."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _latest_in_batch(batch).write.mode("overwrite").parquet(_batch_path(table.changes, batch_id))

    return _run(feed.writeStream.foreachBatch(upsert), checkpoint, available_now)


# --- deduplicated feed -----------------------------------------------------------

def stream_dedup_revisions(feed: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Write the feed with redelivered events removed (one row per ``rev_id``).

    The streaming de-duplication keeps every seen ``rev_id`` in the state
    store, so copies are dropped however far apart they arrive; the file
    sink's commit log makes the output exactly-once across restarts.
    """
    deduped = feed.dropDuplicates(["rev_id"])
    return _run(deduped.writeStream.format("parquet").option("path", out_dir).outputMode("append"),
                checkpoint, available_now)


# --- events per venue and day -------------------------------------------------------

def stream_venue_daily_events(feed: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Upserts and deletes per (UTC day of change, venue); every event counts, however late.

    No watermark is set: late events must still count, and the state holds
    one row per (day, venue), which stays small.  Updated rows of each batch
    go to that batch's folder; ``read_latest`` keeps the newest row per key.
    """
    counts = (
        feed.dropDuplicates(["rev_id"])
        .select(
            utc_day("changed_at").alias("day"),
            F.coalesce("venue", F.lit("")).alias("venue"), "op",
        )
        .groupBy("day", "venue")
        .agg(
            F.count(F.when(F.col("op") == "upsert", 1)).alias("upserts"),
            F.count(F.when(F.col("op") == "delete", 1)).alias("deletes"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            _batch_path(out_dir, batch_id))

    return _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def read_latest(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Newest row per key over the batch folders written by an update-mode stream."""
    ids = _batch_dirs(spark, out_dir)
    if not ids:
        raise ValueError(f"no batches under {out_dir}")
    rows = spark.read.parquet(*[_batch_path(out_dir, b) for b in ids])
    value_cols = [c for c in rows.columns if c not in keys and c != "_batch"]
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_cols), F.col("_batch")).alias("v"))
        .select(*keys, "v.*")
    )


# --- citations received, maintained incrementally --------------------------------------

def stream_citation_counts(feed: DataFrame, table: RecordsTable, deltas_dir: str, checkpoint: str,
                           available_now: bool = True):
    """Maintain citations received per present paper as events stream in.

    Each batch compares its latest event per paper with the paper's state
    before the batch.  Where the event wins, the old record's citations are
    subtracted and the new record's added, and the paper's presence changes
    by -1, 0 or +1.  Deltas per id go to the batch's folder, next to the
    batch's changes in ``table``; both are overwritten on replay, so the
    running sums never double count.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = _latest_in_batch(batch)
        latest.write.mode("overwrite").parquet(_batch_path(table.changes, batch_id))
        latest = spark.read.parquet(_batch_path(table.changes, batch_id))
        before = table.state(spark, before_batch=batch_id, only=latest.select(F.col("paper_id").alias("id")))
        old = before.select(
            "id", F.col("changed_at").alias("c_old"), F.col("rev_id").alias("r_old"),
            F.when(~F.col("deleted"), cited_ids("outCitations")).alias("cites_old"),
            (~F.col("deleted")).cast("int").alias("p_old"),
        )
        new = latest.select(
            F.col("paper_id").alias("id"), F.col("changed_at").alias("c_new"), F.col("rev_id").alias("r_new"),
            F.when(F.col("op") == "upsert", cited_ids("outCitations")).alias("cites_new"),
            (F.col("op") == "upsert").cast("int").alias("p_new"),
        )
        # The event wins over a snapshot record (no version) or an older version.
        j = new.join(old, "id", "left").where(
            F.col("c_old").isNull() | (F.struct("c_new", "r_new") > F.struct("c_old", "r_old"))
        )
        empty = F.array().cast("array<string>")
        deltas = (
            j.select(F.explode(F.coalesce("cites_old", empty)).alias("id"), F.lit(-1).alias("d"), F.lit(0).alias("p"))
            .unionByName(j.select(F.explode(F.coalesce("cites_new", empty)).alias("id"), F.lit(1).alias("d"), F.lit(0).alias("p")))
            .unionByName(j.select("id", F.lit(0).alias("d"),
                                  (F.col("p_new") - F.coalesce("p_old", F.lit(0))).alias("p")))
            .groupBy("id").agg(F.sum("d").cast("long").alias("d"), F.sum("p").cast("long").alias("p"))
        )
        deltas.write.mode("overwrite").parquet(_batch_path(deltas_dir, batch_id))

    return _run(feed.writeStream.foreachBatch(update), checkpoint, available_now)


def base_citation_counts(papers: DataFrame, out_dir: str) -> None:
    """Counts of the starting snapshot, in the delta layout ``(id, d, p)``, as ``upto=-1``."""
    recs = rev.present(rev.initial_state(papers))
    cites = recs.select(F.explode(cited_ids("outCitations")).alias("id"), F.lit(1).alias("d"), F.lit(0).alias("p"))
    pres = recs.select("id", F.lit(0).alias("d"), F.lit(1).alias("p"))
    cites.unionByName(pres).groupBy("id").agg(
        F.sum("d").cast("long").alias("d"), F.sum("p").cast("long").alias("p")
    ).write.parquet(f"{out_dir}/upto=-1")


def _count_rows(spark: SparkSession, base_dir: str, deltas_dir: str, until: int | None = None):
    """Summed ``(id, d, p)`` rows: the newest folded counts plus later delta batches."""
    after = [u for u in _bases(spark, base_dir) if until is None or u <= until][-1]
    start = spark.read.parquet(f"{base_dir}/upto={after}")
    ids = [b for b in _batch_dirs(spark, deltas_dir) if b > after and (until is None or b <= until)]
    rows = start
    if ids:
        rows = rows.unionByName(spark.read.parquet(*[_batch_path(deltas_dir, b) for b in ids]))
    return rows.groupBy("id").agg(F.sum("d").alias("d"), F.sum("p").alias("p"))


def compact_citation_counts(spark: SparkSession, base_dir: str, deltas_dir: str) -> None:
    """Fold every finished delta batch into one counts table (read in place of the batches)."""
    ids = _batch_dirs(spark, deltas_dir)
    if ids:
        _count_rows(spark, base_dir, deltas_dir, ids[-1]).write.mode("overwrite").parquet(
            f"{base_dir}/upto={ids[-1]}")


def read_citation_counts(spark: SparkSession, base_dir: str, deltas_dir: str) -> DataFrame:
    """``(id, citations)`` for present papers with citations, from base plus deltas."""
    return (
        _count_rows(spark, base_dir, deltas_dir)
        .where((F.col("p") > 0) & (F.col("d") > 0))
        .select("id", F.col("d").cast("long").alias("citations"))
    )


# --- heavy hitters among cited ids -----------------------------------------------------

def stream_top_cited(feed: DataFrame, out_dir: str, checkpoint: str, capacity: int = 2000,
                     available_now: bool = True):
    """Track the most-cited ids in the feed's citation lists with a bounded summary.

    A Space-Saving summary of at most ``capacity`` counters is kept per
    batch folder.  Each batch counts its own cited ids exactly (a
    distributed aggregate) and merges them with the previous summary: an id
    missing from a full summary is credited the summary's smallest counter.
    Estimates never undercount and overcount by at most N / capacity for N
    counted elements.  Redelivered events are dropped first.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = (
            batch.where(F.col("op") == "upsert")
            .select(F.explode(cited_ids("outCitations")).alias("cited_id"))
            .groupBy("cited_id").agg(F.count(F.lit(1)).alias("c"))
            .persist()  # read twice below; the batch and its de-duplication then run once
        )
        prior = [b for b in _batch_dirs(spark, out_dir) if b < batch_id]
        if prior:
            prev = spark.read.parquet(_batch_path(out_dir, prior[-1])).select("cited_id", "estimate", "total")
        else:
            prev = spark.createDataFrame([], "cited_id string, estimate long, total long")
        stats = prev.agg(F.count(F.lit(1)).alias("k"), F.min("estimate").alias("lo"), F.max("total").alias("t")).first()
        floor = stats["lo"] if stats["k"] >= capacity else 0
        total = (stats["t"] or 0) + (counts.agg(F.sum("c")).first()[0] or 0)
        merged = (
            F.broadcast(prev.select("cited_id", F.col("estimate").alias("s")))
            .join(counts, "cited_id", "full_outer")
            .select("cited_id", (F.coalesce("s", F.lit(floor)) + F.coalesce("c", F.lit(0))).cast("long").alias("estimate"))
            .orderBy(F.col("estimate").desc(), F.col("cited_id").asc())
            .limit(capacity)
            .withColumn("total", F.lit(total).cast("long"))
        )
        merged.write.mode("overwrite").parquet(_batch_path(out_dir, batch_id))
        counts.unpersist()

    return _run(feed.dropDuplicates(["rev_id"]).writeStream.foreachBatch(update), checkpoint, available_now)


def read_top_cited(spark: SparkSession, out_dir: str, n: int = 100) -> DataFrame:
    ids = _batch_dirs(spark, out_dir)
    return (
        spark.read.parquet(_batch_path(out_dir, ids[-1])).select("cited_id", "estimate")
        .orderBy(F.col("estimate").desc(), F.col("cited_id").asc()).limit(n)
    )

