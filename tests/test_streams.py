"""Streaming jobs: same answer as the batch merge, however the feed is cut and restarted."""

import datetime
import os
import random
import tempfile

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from papergraph.operators.reference_sql import (MERGE_PAPER_REVISIONS, STREAM_CITATION_COUNTS,
                                                STREAM_VENUE_DAILY_EVENTS)
from papergraph.sources.corpus import read_papers, read_table
from papergraph.sources.revisions import merge_paper_revisions, run_merge_job
from papergraph.streaming import revisions as st
from papergraph.streaming import withdrawals as wd
from tests.compare import assert_same, data_dir, duck

SAMPLE = "odd"


@pytest.fixture(scope="module")
def feed_parts(spark):
    """The feed split into four files in arrival order, written to a scratch folder."""
    folder = tempfile.mkdtemp(prefix="feed-")
    feed = read_table(spark, data_dir(SAMPLE), "paper_revisions")
    # The sample feed is tiny, so one ordered window over it is fine here.
    ordered = feed.withColumn("_part", F.ntile(4).over(Window.orderBy("received_at", "rev_id")))
    parts = []
    for i in range(1, 5):
        path = os.path.join(folder, f"part-{i}")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def _stage(spark, parts, upto, target):
    """Expose the first ``upto`` parts in ``target`` (a new file appears per part)."""
    os.makedirs(target, exist_ok=True)
    for i, p in enumerate(parts[:upto]):
        dst = os.path.join(target, f"feed-{i}.parquet")
        if not os.path.exists(dst):
            src = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
            with open(os.path.join(p, src), "rb") as a, open(dst, "wb") as b:
                b.write(a.read())


def test_upsert_survives_restart(spark, feed_parts):
    base = tempfile.mkdtemp(prefix="upsert-")
    inbox = os.path.join(base, "inbox")
    papers = read_papers(spark, data_dir(SAMPLE))
    table = st.RecordsTable(os.path.join(base, "table"))
    table.create(papers)
    cp = os.path.join(base, "cp")
    for upto in (2, 4):  # stop after half the feed, compact, then restart on the rest
        _stage(spark, feed_parts, upto, inbox)
        st.stream_revisions_upsert(st.read_feed(spark, inbox, files_per_batch=1), table, cp)
        if upto == 2:
            assert table.compact(spark) >= 1
    assert_same(table.current(spark), duck(data_dir(SAMPLE)), MERGE_PAPER_REVISIONS)


def test_citation_counts_and_days(spark, feed_parts):
    base = tempfile.mkdtemp(prefix="counts-")
    inbox = os.path.join(base, "inbox")
    papers = read_papers(spark, data_dir(SAMPLE))
    table = st.RecordsTable(os.path.join(base, "table"))
    table.create(papers)
    st.base_citation_counts(papers, os.path.join(base, "base"))
    for upto in (1, 3, 4):
        _stage(spark, feed_parts, upto, inbox)
        st.stream_citation_counts(st.read_feed(spark, inbox, files_per_batch=1), table,
                                  os.path.join(base, "deltas"), os.path.join(base, "cp"))
        if upto == 3:
            table.compact(spark)
            st.compact_citation_counts(spark, os.path.join(base, "base"), os.path.join(base, "deltas"))
        st.stream_venue_daily_events(st.read_feed(spark, inbox, files_per_batch=2),
                                     os.path.join(base, "days"), os.path.join(base, "cp-days"))
    con = duck(data_dir(SAMPLE))
    assert_same(st.read_citation_counts(spark, os.path.join(base, "base"), os.path.join(base, "deltas")),
                con, STREAM_CITATION_COUNTS)
    assert_same(st.read_latest(spark, os.path.join(base, "days"), ["day", "venue"]), con, STREAM_VENUE_DAILY_EVENTS)


def test_dedup_and_top_cited(spark, feed_parts):
    base = tempfile.mkdtemp(prefix="dedup-")
    inbox = os.path.join(base, "inbox")
    for upto in (2, 4):
        _stage(spark, feed_parts, upto, inbox)
        st.stream_dedup_revisions(st.read_feed(spark, inbox, files_per_batch=1),
                                  os.path.join(base, "out"), os.path.join(base, "cp"))
        st.stream_top_cited(st.read_feed(spark, inbox, files_per_batch=1), os.path.join(base, "top"),
                            os.path.join(base, "cp-top"), capacity=50)
    out = spark.read.parquet(os.path.join(base, "out"))
    distinct = read_table(spark, data_dir(SAMPLE), "paper_revisions").distinct()
    assert out.count() == distinct.count() == out.select("rev_id").distinct().count()
    rows = duckdb.sql(f"""SELECT c, count(*) FROM (SELECT DISTINCT * FROM read_parquet(
        '{data_dir(SAMPLE)}/paper_revisions.parquet')) r, UNNEST(r.outCitations) t(c)
        WHERE op = 'upsert' AND c IS NOT NULL GROUP BY c""").fetchall()
    true = dict(rows)
    total = sum(true.values())
    got = {r.cited_id: r.estimate for r in st.read_top_cited(spark, os.path.join(base, "top")).collect()}
    for cid, est in got.items():
        assert true.get(cid, 0) <= est <= true.get(cid, 0) + total / 50
    for cid, c in true.items():
        if c >= 0.05 * total:
            assert cid in got


def test_merge_job_applies_nothing_twice(spark):
    papers = read_papers(spark, data_dir(SAMPLE))
    feed = read_table(spark, data_dir(SAMPLE), "paper_revisions")
    out = tempfile.mkdtemp(prefix="merge-") + "/job"
    first = run_merge_job(spark, papers, feed.where(F.col("received_at") < F.lit("2026-07-01").cast("timestamp")), out)
    first.count()
    again = run_merge_job(spark, papers, feed, out)
    con = duck(data_dir(SAMPLE))
    assert_same(again, con, MERGE_PAPER_REVISIONS)
    rerun = run_merge_job(spark, papers, feed, out)
    assert_same(rerun, con, MERGE_PAPER_REVISIONS)
    assert_same(merge_paper_revisions(papers, feed), con, MERGE_PAPER_REVISIONS)


def test_withdrawal_alerts_survive_late_events_and_restarts(spark):
    """Invented events, some delivered twice, shuffled over three files and three runs."""
    rng = random.Random(6)
    start = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    rows = [(i, f"p{rng.randint(0, 9)}", rng.choice(["upsert", "delete"]),
             start + datetime.timedelta(days=rng.randint(0, 240))) for i in range(90)]
    rows += rows[:9]
    rng.shuffle(rows)
    base = tempfile.mkdtemp(prefix="alerts-")
    known = {f"p{i}" for i in range(0, 10, 2)}
    spark.createDataFrame([(k,) for k in known], "id string").write.parquet(f"{base}/papers")
    for part in range(3):
        delivered = spark.createDataFrame(rows[part::3], "rev_id long, paper_id string, op string, changed_at timestamp")
        delivered.coalesce(1).write.mode("append").parquet(f"{base}/inbox")
        wd.stream_withdrawal_alerts(st.read_feed(spark, f"{base}/inbox"), f"{base}/papers", f"{base}/out", f"{base}/cp")
        seen = {r for p in range(part + 1) for r in rows[p::3]}
        wanted, month = set(), datetime.timedelta(days=30)
        for paper in {r[1] for r in seen}:
            present, events = paper in known, sorted((r[3], r[0], r[2]) for r in seen if r[1] == paper)
            for i, (at, rev, op) in enumerate(events):
                restored = any(o == "upsert" and t <= at + month for t, _, o in events[i + 1:])
                if op == "delete" and present and not restored and at + month <= max(r[3] for r in seen):
                    wanted.add((rev, paper))
                present = op == "upsert"
        found = [(r["rev_id"], r["paper_id"]) for r in wd.read_withdrawal_alerts(spark, f"{base}/out").collect()]
        assert wanted and sorted(found) == sorted(wanted)
