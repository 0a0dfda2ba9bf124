"""Degree-normalised rank propagation over the publication graph.

The recurrence (one step by default; no damping or normalisation, so this
is not PageRank)::

    rank_0(v) = 1, prev_0(v) = 0
    msg_t(v)  = sum over edge rows u->v of (rank_{t-1}(u) - prev_{t-1}(u)) / degree(u)
    rank_t(v) = rank_{t-1}(v) + msg_t(v),  prev_t(v) = rank_{t-1}(v)

Messages are summed per target from per-record and per-slot quantities, so
a step costs a few joins and aggregates that are linear in records plus
slots plus citations.  With ``w(u) = (rank - prev) / degree`` and, per
paper ``p``, ``S_p`` the sum of ``w`` over its slots:

* paper p receives ``w(venue) + S_p`` plus ``w(r)`` per citation from r;
* venue v receives ``w(p) + S_p`` per paper p at v;
* author a receives, per slot on p, ``w(p) + w(venue) + 2 (S_p - c w(a))``
  where ``c`` counts a's slots on p (each co-author pair is two rows per
  direction).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import skew
from ..functions.columns import cited_ids
from ..session import cut_lineage, saved
from ..sources.corpus import has_venue, records
from . import graph


@dataclass
class PublicationGraph:
    """Inputs of rank propagation, shared by every step.

    ``recs``: distinct records ``(id, venue, authors, outCitations)``, with a null venue for none;
    ``cites``: ``(id, cites)``, the cited ids, already dealt out by ``id``;
    ``slots``: their slot counts; ``vertices``: ``(id, type, degree)`` of
    every publication vertex; ``titles``: ``(id, title)``, kept apart so
    the long title strings never ride through the propagation joins.
    """

    recs: DataFrame
    cites: DataFrame
    slots: DataFrame
    vertices: DataFrame
    titles: DataFrame
    hot_venues: list = field(default_factory=list)
    hot_authors: list = field(default_factory=list)


def build(papers: DataFrame, hot_min_rows: int = skew.DEFAULT_MIN_ROWS) -> PublicationGraph:
    recs = records(papers, "venue", "authors", "outCitations")
    return build_from_records(recs, titles=records(papers, "title"), hot_min_rows=hot_min_rows)


def build_from_records(recs: DataFrame, titles: DataFrame | None = None,
                       hot_min_rows: int = skew.DEFAULT_MIN_ROWS) -> PublicationGraph:
    """Degrees and vertex types of the graph over distinct records ``recs``.

    The records, slots and vertices are read by every branch of every step,
    so they are persisted (memory, spilling to disk) instead of being
    recomputed from the corpus each time.  Venues and authors holding a
    large share of records or slots are listed once here; every step's
    weight lookups spread those keys over many tasks.
    """
    if titles is None:
        titles = recs.select("id", "title")
    recs = recs.select("id", F.when(has_venue("venue"), F.col("venue")).alias("venue"), "authors", "outCitations").persist(
        StorageLevel.MEMORY_AND_DISK)
    # Citation lists are the bulk of a step's input.  They are dealt out once, by
    # an explicit number of partitions, so that no step has to send them again.
    parts = int(recs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cites = recs.select("id", cited_ids("outCitations").alias("cites")).where(F.size("cites") > 0).repartition(
        parts, "id").persist(StorageLevel.MEMORY_AND_DISK)
    slots = graph.slot_counts(recs).persist(StorageLevel.MEMORY_AND_DISK)
    vertices = graph.typed_vertices(recs, slots).persist(StorageLevel.MEMORY_AND_DISK)
    # A venue's degree is at least twice its papers and an author's at least
    # twice its slots, so keys at or above 2 * hot_min_rows by degree include
    # every key holding hot_min_rows lookup rows.  At most MAX_KEYS reach the
    # driver; any further hot key is still split by adaptive execution.
    hot = (
        vertices.where(F.col("type").isin(graph.VENUE, graph.AUTHOR) & (F.col("degree") >= 2 * hot_min_rows))
        .orderBy(F.col("degree").desc(), F.col("id").asc())
        .limit(skew.DEFAULT_MAX_KEYS)
        .select("id", "type")
        .collect()
    )
    hot_venues = [r["id"] for r in hot if r["type"] == graph.VENUE]
    hot_authors = [r["id"] for r in hot if r["type"] == graph.AUTHOR]
    return PublicationGraph(recs=recs, cites=cites, slots=slots, vertices=vertices, titles=titles,
                            hot_venues=hot_venues, hot_authors=hot_authors)


def numbered_vertices(g: PublicationGraph) -> DataFrame:
    """``(id, name, type, degree)`` of every vertex: a number, ascending with the ids, and the id it stands for."""
    kinds = g.vertices.groupBy(F.col("id").alias("name")).agg(F.collect_list(F.struct("type", "degree")).alias("kinds"))
    return kinds.orderBy("name").select(F.monotonically_increasing_id().alias("id"), "name", "kinds").select(
        "id", "name", F.inline("kinds"))


def numbered(g: PublicationGraph, vertices: DataFrame | None = None) -> PublicationGraph:
    """The graph with numbers for ids, for runs of many steps: each step then sends a fraction of the bytes.

    ``vertices``: stored ``numbered_vertices``, where their names are needed
    afterwards.  Citations of ids that are no vertex are left out.
    """
    vertices = saved(numbered_vertices(g)) if vertices is None else vertices
    names = vertices.groupBy("name").agg(F.first("id").alias("number")).persist(StorageLevel.MEMORY_AND_DISK)

    def number(df: DataFrame, column: str, hot: list = [], spread: str = "id", how: str = "inner") -> DataFrame:
        table = names.withColumnRenamed("name", column)
        return skew.salted_lookup(df, table, column, hot, spread, how=how).drop(column).withColumnRenamed("number", column)

    parts = int(vertices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cites = number(number(g.cites, "id").select("id", F.explode("cites").alias("cited")), "cited").repartition(
        parts, "id").groupBy("id").agg(F.collect_list("cited").alias("cites"))
    recs = number(number(g.recs.select("id", "venue"), "id"), "venue", g.hot_venues, how="left")
    slots = number(number(g.slots.select("paper_id", "author_id", "c"), "author_id", g.hot_authors, "paper_id"), "paper_id")
    hot = {r["name"]: r["number"] for r in names.where(F.col("name").isin(g.hot_venues + g.hot_authors)).collect()}
    return replace(g, recs=recs.persist(StorageLevel.MEMORY_AND_DISK), cites=cites.persist(StorageLevel.MEMORY_AND_DISK),
                   slots=slots.persist(StorageLevel.MEMORY_AND_DISK), vertices=vertices.select("id", "type", "degree"),
                   hot_venues=[hot[v] for v in g.hot_venues], hot_authors=[hot[a] for a in g.hot_authors])


def inflow(g: PublicationGraph, weight: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Messages ``(id, msg)`` received per id for send weights ``(id, w)``.

    Returns the messages and the per-step tables it persisted (each is read
    by two branches), for the caller to release once the step is saved.
    """
    w = weight.groupBy("id").agg(F.sum("w").alias("w")).persist(StorageLevel.MEMORY_AND_DISK)
    wa = w.select(F.col("id").alias("author_id"), F.col("w").alias("wa"))
    slot_w = (
        skew.salted_lookup(g.slots.select("paper_id", "author_id", "c"), wa, "author_id",
                           g.hot_authors, spread="paper_id")
        .fillna(0.0, ["wa"]).persist(StorageLevel.MEMORY_AND_DISK)
    )
    s_p = slot_w.groupBy("paper_id").agg(F.sum("wa").alias("s"))
    wp = w.select("id", F.col("w").alias("wp"))
    with_wp = g.recs.select("id", "venue").join(wp, "id", "left")
    rec = (
        skew.salted_lookup(with_wp, w.select(F.col("id").alias("venue"), F.col("w").alias("wv")), "venue",
                           g.hot_venues, spread="id")
        .join(s_p.withColumnRenamed("paper_id", "id"), "id", "left")
        .select(
            "id", "venue",
            F.coalesce("wp", F.lit(0.0)).alias("wp"),
            F.when(F.col("venue").isNotNull(), F.coalesce("wv", F.lit(0.0))).otherwise(0.0).alias("wv"),
            F.coalesce("s", F.lit(0.0)).alias("s"),
            F.col("s").isNotNull().alias("has_slots"),
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # Per paper, in one pass: what the paper receives from its venue and
    # authors, and what its venue receives from it and its authors.
    to_paper = F.when(F.col("venue").isNotNull() | F.col("has_slots"), F.col("id"))
    from_papers = rec.select(F.inline(F.array(
        F.struct(to_paper.alias("id"), (F.col("wv") + F.col("s")).alias("msg")),
        F.struct(F.col("venue").alias("id"), (F.col("wp") + F.col("s")).alias("msg")),
    ))).where(F.col("id").isNotNull())
    to_cited = g.cites.join(wp, "id", "left").select(
        F.explode("cites").alias("id"), F.coalesce("wp", F.lit(0.0)).alias("msg"))
    to_authors = slot_w.join(
        rec.select(F.col("id").alias("paper_id"), "wp", "wv", "s"), "paper_id", "inner"
    ).select(
        F.col("author_id").alias("id"),
        (F.col("wp") + F.col("wv") + 2 * (F.col("s") - F.col("c") * F.col("wa"))).alias("msg"),
    )
    msgs = from_papers.unionByName(to_cited).unionByName(to_authors).groupBy("id").agg(F.sum("msg").alias("msg"))
    return msgs, [w, slot_w, rec]


def rank_inflow(papers: DataFrame) -> DataFrame:
    """``(id, msg)``: what each vertex receives in the first step, for vertices with in-edges."""
    g = build(papers)
    state = initial_state(g)
    weight = state.select("id", ((F.col("rank") - F.col("prev_rank")) / F.col("degree")).alias("w"))
    msgs, _ = inflow(g, weight)
    return msgs.join(g.vertices.select("id").distinct(), "id", "left_semi")


def initial_state(g: PublicationGraph) -> DataFrame:
    return g.vertices.select(
        "id", "type", "degree",
        F.lit(1.0).alias("rank"), F.lit(0.0).alias("prev_rank"),
    )


def _step(g: PublicationGraph, state: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    weight = state.select(
        "id", ((F.col("rank") - F.col("prev_rank")) / F.col("degree")).alias("w")
    )
    msg, cached = inflow(g, weight)
    nxt = state.join(msg, "id", "left").select(
        "id", "type", "degree",
        (F.col("rank") + F.coalesce("msg", F.lit(0.0))).alias("rank"),
        F.col("rank").alias("prev_rank"),
    )
    return nxt, cached


def step(g: PublicationGraph, state: DataFrame) -> DataFrame:
    """One synchronous step of the recurrence over ``(id, type, degree, rank, prev_rank)``."""
    return _step(g, state)[0]


def run_steps(g: PublicationGraph, steps: int, state: DataFrame | None = None,
              start: int = 0, on_step=None) -> DataFrame:
    """Apply ``steps - start`` steps.

    With more than one step, each new state is checkpointed (reliable
    storage, lineage cut) and the previous step's cached tables released.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    state = initial_state(g) if state is None else state
    for k in range(start, steps):
        state, cached = _step(g, state)
        if steps > 1:
            state = cut_lineage(state)
            for df in cached:
                df.unpersist()
        if on_step is not None:
            on_step(k + 1, state)
    return state


def attach_names(g: PublicationGraph, scores: DataFrame) -> DataFrame:
    """Add ``name``: the title for papers, the display name for authors."""
    return graph.with_names(scores, g.titles, g.slots).select("id", "name", "type", "degree", "rank", "prev_rank")


def vertex_rank(papers: DataFrame, steps: int = 1) -> DataFrame:
    """``(id, name, type, degree, rank, prev_rank)`` after ``steps`` steps; unordered."""
    g = build(papers)
    return attach_names(g, run_steps(g, steps))


def vertex_rank_iterated(papers: DataFrame, steps: int = 3) -> DataFrame:
    return vertex_rank(papers, steps)


def _top(scores: DataFrame, vtype: str, n: int) -> DataFrame:
    return (
        scores.where(F.col("type") == vtype)
        .orderBy(F.round("rank", 6).desc(), F.col("id").asc())
        .limit(n)
    )


def top_ranked(papers: DataFrame, vtype: str, n: int = 50, steps: int = 1) -> DataFrame:
    """The ``n`` vertices of one type with the highest rank, names attached after the cut.

    Names are looked up only for the ``n`` winners: the winners are a
    broadcast of at most ``n`` rows, so no name aggregate over all authors
    is needed.
    """
    return top_ranked_in(build(papers), vtype, n, steps)


def top_ranked_in(g: PublicationGraph, vtype: str, n: int = 50, steps: int = 1) -> DataFrame:
    top = _top(run_steps(g, steps), vtype, n).select("id", "rank")
    order = [F.round("rank", 6).desc(), F.col("id").asc()]
    if vtype == graph.PAPER:
        names = g.titles.select("id", F.col("title").alias("name")).join(
            F.broadcast(top.select("id")), "id", "left_semi")
    elif vtype == graph.AUTHOR:
        names = graph.author_names(
            g.slots.join(F.broadcast(top.select(F.col("id").alias("author_id"))),
                         "author_id", "left_semi"))
    else:
        return top.select("id", "rank").orderBy(*order)
    return top.join(F.broadcast(names), "id", "left").select("id", "name", "rank").orderBy(*order)


def top_ranked_papers(papers: DataFrame, n: int = 50, steps: int = 1) -> DataFrame:
    return top_ranked(papers, graph.PAPER, n, steps)


def top_ranked_authors(papers: DataFrame, n: int = 50, steps: int = 1) -> DataFrame:
    return top_ranked(papers, graph.AUTHOR, n, steps)


def top_ranked_venues(papers: DataFrame, n: int = 50, steps: int = 1) -> DataFrame:
    return top_ranked(papers, graph.VENUE, n, steps)


def _step_dirs(spark, state_dir: str) -> list[int]:
    """Finished steps under ``state_dir``: folders ``step=<k>`` holding a ``_SUCCESS`` marker."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(state_dir)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    done = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("step=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def vertex_rank_resumable(papers: DataFrame, state_dir: str, steps: int = 10) -> DataFrame:
    """``steps`` rank steps that survive a stop: each finished step is written to
    ``state_dir/step=<k>``; a rerun resumes from the last finished step.  The
    named ranks are written to ``state_dir/ranks-after=<steps>``.

    A step folder counts as finished only when Spark's commit marker
    (``_SUCCESS``) is present, so a step cut off mid-write is recomputed.
    Steps hold numbers for ids; ``step=0`` tells which number stands for which.
    """
    spark = papers.sparkSession
    g = build(papers)
    done = [k for k in _step_dirs(spark, state_dir) if k <= steps]

    def save(k: int, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{state_dir}/step={k}")
        return spark.read.parquet(f"{state_dir}/step={k}")

    vertices = spark.read.parquet(f"{state_dir}/step=0") if 0 in done else save(0, numbered_vertices(g))
    names = vertices.select("id", "name").distinct()
    start = done[-1] if done else 0
    small = numbered(g, vertices) if start < steps else None
    state = spark.read.parquet(f"{state_dir}/step={start}") if start else initial_state(small)
    if dict(state.dtypes)["id"] == "string":  # a step written before steps held numbers
        state = state.withColumnRenamed("id", "name").join(names, "name").drop("name")
    for k in range(start, steps):
        nxt, cached = _step(small, state)
        state = save(k + 1, nxt)
        for df in cached:
            df.unpersist()
    final = f"{state_dir}/ranks-after={steps}"
    named = state.join(names, "id").drop("id").withColumnRenamed("name", "id")
    attach_names(g, named).write.mode("overwrite").parquet(final)
    return spark.read.parquet(final)
