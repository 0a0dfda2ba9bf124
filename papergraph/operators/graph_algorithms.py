"""Iterative graph algorithms on the citation and co-author graphs.

Every algorithm is a loop of joins and aggregates over vertex and edge
DataFrames.  The driver only sees scalars (a convergence measure, a sum, a
seed id); vertex state stays on the executors and is checkpointed to the
shared checkpoint folder every few rounds, so the plan stays short and a
lost executor costs at most those rounds.

The co-author graph is never expanded into all pairs where a cheaper
equivalent exists: connectivity uses a star per paper (each author linked
to the paper's smallest author id), and distances walk the bipartite
author-paper graph.  Core numbers, triangles and label propagation need
the simple co-author graph itself, which ``simple_coauthor_edges`` builds
once from distinct byline sets.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import cited_ids, slot_ids
from ..session import cut_lineage, saved
from ..sources.corpus import records
from .pairs import all_pairs

# Loops whose round reads the previous state twice (pointer jumping, HITS)
# would double their logical plan every round, so lineage is cut each round.
CHECKPOINT_EVERY = 1


def _keep(df: DataFrame, round_no: int) -> DataFrame:
    """Cut lineage every ``CHECKPOINT_EVERY`` rounds; persist in between."""
    if round_no % CHECKPOINT_EVERY == 0:
        return cut_lineage(df)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


# ------------------------------------------------------------- graph inputs --

def citation_links(papers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes ``(id)`` = distinct records; edges ``(src, dst)`` = distinct citations
    between two different records."""
    recs = records(papers, "outCitations").persist(StorageLevel.MEMORY_AND_DISK)
    nodes = recs.select("id")
    edges = (
        recs.select(F.col("id").alias("src"), F.explode(cited_ids("outCitations")).alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
        .join(nodes.select(F.col("id").alias("dst")), "dst", "left_semi")
    )
    return nodes, edges


def numbered_citation_links(papers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``citation_links`` with numbers for ids: nodes ``(id, name)`` and edges ``(src, dst)``, both stored.

    Numbers ascend with the names, so the smallest number of a group belongs
    to its smallest name.  They take a fraction of the room of ids in loops
    that send every link around in each round.
    """
    nodes = saved(records(papers).select(F.col("id").alias("name")).orderBy("name").select(
        F.monotonically_increasing_id().alias("id"), "name"))
    # Copies of a record are dropped as numbered links, which are far smaller than citation lists.
    cites = papers.select(F.col("id").alias("name"), F.array_distinct(cited_ids("outCitations")).alias("cites")).where(
        F.size("cites") > 0).join(nodes, "name")
    edges = saved(
        cites.select(F.col("id").alias("src"), F.explode("cites").alias("name"))
        .join(nodes.withColumnRenamed("id", "dst"), "name").where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    return nodes, edges


def paper_authors(papers: DataFrame) -> DataFrame:
    """Distinct ``(paper_id, author_id)`` slot pairs."""
    return records(papers, "authors").select(
        F.col("id").alias("paper_id"), F.explode(F.array_distinct(slot_ids("authors"))).alias("author_id")
    )


def simple_coauthor_edges(papers: DataFrame) -> DataFrame:
    """Undirected co-author graph as pairs ``(a, b, weight)``, ``a < b``; weight = shared papers."""
    inc = paper_authors(papers).select(F.col("paper_id").alias("group"), F.col("author_id").alias("item"))
    return all_pairs(inc).select("a", "b", F.col("together").alias("weight"))


def both_ways(edges: DataFrame) -> DataFrame:
    """``(src, dst)`` and ``(dst, src)`` for every undirected pair ``(a, b)``."""
    return edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )


# ------------------------------------------------------------------ PageRank --

def citation_pagerank(papers: DataFrame, damping: float = 0.85, tol: float = 1e-5,
                      topic: str | None = None) -> DataFrame:
    """Damped PageRank over distinct citations between records; scores sum to 1.

    The walk restarts, and goes on from records that cite none, at any record
    or, where ``topic`` is given, at one of that topic's records (no rows if
    it has none).  Stops when no score changes by more than ``tol`` relative
    to itself.

    Whatever leaves at records that cite none comes back like a restart, which
    raises all scores by one factor.  So the rounds leave it out and the
    scores are scaled at the end.  Records that nobody cites keep their share
    of restarts; only the cited ones take part in the rounds.

    Each round scales what was received so that the scores lose in all what
    restarts bring in.  The sum is then right from the first round on, and the
    rounds only settle how the scores compare, which takes far fewer of them.
    """
    nodes, edges = numbered_citation_links(papers)
    starts = nodes.select("id") if topic is None else records(papers, "topics").where(
        F.array_contains("topics", topic)).select(F.col("id").alias("name")).join(nodes, "name").select("id")
    n = starts.count()
    if n == 0:
        return nodes.limit(0).select(F.col("name").alias("id"), F.lit(None).cast("double").alias("pagerank"))
    restarts = saved(nodes.select("id").join(starts.withColumn("restart", F.lit(1.0 / n)), "id", "left").join(
        edges.select(F.col("dst").alias("id")).distinct().withColumn("cited", F.lit(True)), "id", "left").select(
        "id", F.coalesce("restart", F.lit(0.0)).alias("restart"), F.coalesce("cited", F.lit(False)).alias("cited")))
    cites = edges.groupBy(F.col("src").alias("id")).agg(F.collect_list("dst").alias("cites")).join(restarts, "id")

    def passed_on(cites: DataFrame, score: str) -> DataFrame:
        return cites.select(F.explode("cites").alias("id"), (damping * F.col(score) / F.size("cites")).alias("part")).groupBy(
            "id").agg(F.sum("part").alias("received"))

    # The links are dealt out once, so that no round has to send them again.
    parts = int(papers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = cites.where("cited").select("id", "cites").repartition(parts, "id").persist(StorageLevel.MEMORY_AND_DISK)
    base = saved(restarts.where("cited").join(passed_on(cites.where("not cited and restart > 0"), "restart"), "id", "left").select(
        "id", (F.col("restart") + F.coalesce("received", F.lit(0.0))).alias("base")))
    brought = base.agg(F.sum("base")).first()[0]
    state, change = base.select("id", "base", F.col("base").alias("pr")), 1.0
    while brought and change >= tol:
        received = passed_on(links.join(state.where("pr > 0").select("id", "pr"), "id"), "pr")
        step = saved(state.join(received, "id", "left").select(
            "id", "base", F.col("pr").alias("old"), F.coalesce("received", F.lit(0.0)).alias("received")))
        scale = brought / step.agg(F.sum(F.col("old") - F.col("received"))).first()[0]
        state = step.select("id", "base", (F.col("base") + scale * F.col("received")).alias("pr"), (scale * F.col("old")).alias("old"))
        # A score of 0 (out of the walk's reach) has no relative change and stays 0.
        change = state.agg(F.max(F.try_divide(F.abs(F.col("pr") - F.col("old")), F.col("pr")))).first()[0] or 0.0
        state = state.drop("old")
    links.unpersist()
    scores = restarts.where("not cited").select("id", F.col("restart").alias("pr")).unionByName(state.select("id", "pr"))
    total = scores.agg(F.sum("pr")).first()[0]
    return scores.join(nodes, "id").select(F.col("name").alias("id"), (F.col("pr") / total).alias("pagerank"))


# ---------------------------------------------------------------------- HITS --

def citation_hits(papers: DataFrame, tol: float = 1e-7, most_rounds: int = 2000) -> DataFrame:
    """Hub and authority scores (principal eigenvectors), each scaled to sum 1.

    Power iteration from all ones: authority = sum of citing hubs, hub = sum
    of cited authorities, both renormalised every round.  Each round saves
    the raw sums once (lineage cut), takes their total from the saved copy
    and normalises with a projection, so no join is computed twice.  Nodes
    without edges score 0.

    The changes of successive rounds shrink by a nearly constant factor, so
    their sum over all later rounds estimates the error that is left.  The
    loop ends when that is below ``tol``, however many rounds it takes.
    """
    nodes, links = numbered_citation_links(papers)
    hub = nodes.select("id", F.lit(1.0).alias("hub"))
    auth, before = None, None
    for _ in range(most_rounds):
        a_raw = cut_lineage(
            links.join(hub.select(F.col("id").alias("src"), "hub"), "src")
            .groupBy(F.col("dst").alias("id")).agg(F.sum("hub").alias("a")))
        a_total = a_raw.agg(F.sum("a")).first()[0] or 0.0
        if a_total == 0:
            break
        a = a_raw.select("id", (F.col("a") / a_total).alias("authority"))
        h_raw = cut_lineage(
            links.join(a.select(F.col("id").alias("dst"), "authority"), "dst")
            .groupBy(F.col("src").alias("id")).agg(F.sum("authority").alias("h")))
        h_total = h_raw.agg(F.sum("h")).first()[0]
        h = h_raw.select("id", (F.col("h") / h_total).alias("hub"))
        change = None
        if auth is not None:
            change = (
                a.join(auth.withColumnRenamed("authority", "prev"), "id", "full_outer")
                .agg(F.sum(F.abs(F.coalesce("authority", F.lit(0.0)) - F.coalesce("prev", F.lit(0.0)))))
                .first()[0]
            )
        auth, hub = a, h
        if change is not None:
            left = change / (1 - change / before) if before and change < before else None
            if change < 1e-15 or left is not None and left * change / before < tol:
                break
            before = change
    else:
        raise ArithmeticError(f"hub and authority scores did not settle within {most_rounds} rounds")
    result = nodes.join(hub, "id", "left")
    result = result.join(auth, "id", "left") if auth is not None else result.withColumn("authority", F.lit(None))
    return result.select(
        F.col("name").alias("id"), F.coalesce("hub", F.lit(0.0)).alias("hub"),
        F.coalesce(F.col("authority").cast("double"), F.lit(0.0)).alias("authority"),
    )


# -------------------------------------------------------- connected components --

def min_label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest node id of each connected component.

    Labels start as the node ids.  Each round every node takes the smallest
    label among itself and its neighbours, passes it on to the node that
    owns its previous label, and jumps to its label's label.  Passing labels
    to their owners joins whole label groups at once, so the rounds grow
    with the logarithm of a chain's length.  Labels only fall and stay
    inside the component; the loop ends when none has changed, which is when
    every node carries the component's smallest id.
    """
    both = cut_lineage(edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    labels = nodes.select("id", F.col("id").alias("label"))
    while True:
        own = labels.select("id", F.col("label").alias("low"), F.col("label").alias("old"))
        heard = both.join(labels.select(F.col("id").alias("src"), F.col("label").alias("low")), "src").select(
            F.col("dst").alias("id"), "low", F.lit(None).alias("old"))
        lowest = _lowest(own.unionByName(heard))
        passed = lowest.where(F.col("low") < F.col("old")).select(
            F.col("old").alias("id"), "low", F.lit(None).alias("old"))
        step = _lowest(lowest.unionByName(passed))
        owner = step.where(F.col("low") < F.col("id")).select(
            F.col("id").alias("low"), F.col("low").alias("lower"))
        jumped = cut_lineage(step.join(owner, "low", "left").select(
            "id", F.coalesce("lower", "low").alias("label"), "old"))
        labels = jumped.drop("old")
        if jumped.where(F.col("label") != F.col("old")).isEmpty():
            return labels.select("id", F.col("label").alias("component"))


def _lowest(offers: DataFrame) -> DataFrame:
    """Per node the lowest label offered, with its label before the round."""
    return offers.groupBy("id").agg(F.min("low").alias("low"), F.max("old").alias("old"))


def contracted_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest node id of each connected component, for graphs with many edges per node.

    Each round links every node to the smallest node among itself and its
    neighbours and follows these links to their ends, which are smaller than
    all their neighbours.  The ends stand for their nodes from then on: only
    edges between different ends are left, each kept once.  The larger node
    of an edge is never an end, so every round leaves fewer nodes with edges.
    """
    left = saved(edges.select("src", "dst").where(F.col("src") != F.col("dst")))
    rounds = []
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        ends = _followed(saved(both.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("low")).select(
            "id", F.least("id", "low").alias("end"))))
        rounds.append(ends)
        left = saved(
            left.join(ends.select(F.col("id").alias("src"), F.col("end").alias("a")), "src")
            .join(ends.select(F.col("id").alias("dst"), F.col("end").alias("b")), "dst")
            .where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct())
    labels = nodes.select("id", F.col("id").alias("component"))
    for ends in rounds:
        labels = saved(labels.join(ends.withColumnRenamed("id", "component"), "component", "left").select(
            "id", F.coalesce("end", "component").alias("component")))
    return labels


def _followed(links: DataFrame) -> DataFrame:
    """``links (id, end)`` followed to where they end, at nodes linked to themselves; steps double each round."""
    while True:
        further = links.select(F.col("id").alias("end"), F.col("end").alias("further"))
        step = saved(links.join(further, "end").select("id", F.col("further").alias("end"), (F.col("further") != F.col("end")).alias("moved")))
        links = step.select("id", "end")
        if step.where("moved").isEmpty():
            return links


def _with_sizes(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component")


def coauthor_components(papers: DataFrame) -> DataFrame:
    """Per author id: the smallest author id of its co-authorship component, and its size."""
    pa = paper_authors(papers).persist(StorageLevel.MEMORY_AND_DISK)
    hub = pa.groupBy("paper_id").agg(F.min("author_id").alias("hub"))
    star = pa.join(hub, "paper_id").where(F.col("author_id") != F.col("hub")).select(
        F.col("author_id").alias("src"), F.col("hub").alias("dst")).distinct()
    nodes = pa.select(F.col("author_id").alias("id")).distinct()
    return _with_sizes(min_label_components(nodes, star)).select(
        F.col("id").alias("author_id"), "component", "size")


def citation_weak_components(papers: DataFrame) -> DataFrame:
    """Per record: the smallest record id of its weakly connected citation component, and its size."""
    nodes, edges = numbered_citation_links(papers)
    labels = contracted_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")).join(
        nodes.select(F.col("id").alias("component"), F.col("name").alias("smallest")), "component")
    return labels.join(sizes, "component").join(nodes, "id").select(
        F.col("name").alias("id"), F.col("smallest").alias("component"), "size")


# ------------------------------------------------------------ breadth-first --

def collaboration_distance(papers: DataFrame, source: str | None = None) -> DataFrame:
    """Co-authorship distance of every author reachable from ``source``.

    The default source is the author with the most slots (ties: smallest
    id).  The walk alternates authors and papers, so no co-author pair is
    ever materialised: one round visits the papers of the frontier authors,
    then those papers' unvisited authors.
    """
    pa = paper_authors(papers).persist(StorageLevel.MEMORY_AND_DISK)
    if source is None:
        top = (
            records(papers, "authors").select(F.explode(slot_ids("authors")).alias("author_id"))
            .groupBy("author_id").agg(F.count(F.lit(1)).alias("k"))
            .orderBy(F.col("k").desc(), F.col("author_id").asc()).limit(1).collect()
        )
        if not top:
            return pa.select("author_id", F.lit(0).alias("distance")).limit(0)
        source = top[0]["author_id"]
    spark = papers.sparkSession
    seen = _keep(spark.createDataFrame([(source, 0)], "author_id string, distance int"), 1)
    seen_papers = spark.createDataFrame([], "paper_id string")
    frontier = seen
    d = 0
    while True:
        d += 1
        new_papers = (
            pa.join(frontier.select("author_id"), "author_id", "left_semi").select("paper_id").distinct()
            .join(seen_papers, "paper_id", "left_anti")
        )
        new_papers = _keep(new_papers, d)
        reached = (
            pa.join(new_papers, "paper_id", "left_semi").select("author_id").distinct()
            .join(seen.select("author_id"), "author_id", "left_anti")
            .select("author_id", F.lit(d).alias("distance"))
        )
        reached = _keep(reached, d)
        if reached.limit(1).count() == 0:
            break
        seen = _keep(seen.unionByName(reached), d)
        seen_papers = seen_papers.unionByName(new_papers)
        frontier = reached
    return seen


def citation_reach_k_hops(papers: DataFrame, k: int = 3, seed: str | None = None) -> DataFrame:
    """Records reachable from ``seed`` in 1..k citation steps, with the shortest hop count.

    The default seed is the record with the most non-null citations (ties:
    smallest id).  The seed itself is not listed.
    """
    nodes, edges = citation_links(papers)
    links = edges.persist(StorageLevel.MEMORY_AND_DISK)
    spark = papers.sparkSession
    if seed is None:
        top = (
            records(papers, "outCitations").select("id", F.size(cited_ids("outCitations")).alias("n"))
            .orderBy(F.col("n").desc(), F.col("id").asc()).limit(1).collect()
        )
        if not top:
            return spark.createDataFrame([], "id string, hops int")
        seed = top[0]["id"]
    seen = spark.createDataFrame([(seed, 0)], "id string, hops int")
    frontier = seen
    for h in range(1, k + 1):
        reached = (
            links.join(frontier.select(F.col("id").alias("src")), "src", "left_semi")
            .select(F.col("dst").alias("id")).distinct()
            .join(seen.select("id"), "id", "left_anti")
            .select("id", F.lit(h).alias("hops"))
        )
        reached = _keep(reached, h)
        seen = seen.unionByName(reached)
        frontier = reached
    return seen.where(F.col("hops") > 0)


# ------------------------------------------------------------------- k-core --

def _h_index_of_neighbours(und: DataFrame, est: DataFrame) -> DataFrame:
    """Per node: the largest h such that at least h neighbours have estimate >= h."""
    w = Window.partitionBy("id").orderBy(F.col("e").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        und.join(est.select(F.col("id").alias("dst"), F.col("core").alias("e")), "dst")
        .groupBy(F.col("src").alias("id"), "e").agg(F.count(F.lit(1)).alias("k"))
        .withColumn("at_least", F.sum("k").over(w))
        .groupBy("id").agg(F.max(F.least(F.col("e"), F.col("at_least"))).alias("h"))
    )


def coauthor_kcore(papers: DataFrame) -> DataFrame:
    """Core number of every author in the simple co-author graph.

    Starts from each node's degree and repeatedly replaces it by the
    h-index of its neighbours' values (Lu et al., "The H-index of a network
    node and its relation to degree and coreness", 2016); the values only
    fall and converge to the core numbers.
    """
    pairs = simple_coauthor_edges(papers)
    und = both_ways(pairs).persist(StorageLevel.MEMORY_AND_DISK)
    authors = paper_authors(papers).select(F.col("author_id").alias("id")).distinct()
    deg = und.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("core"))
    est = _keep(deg, 1)
    for i in count(1):
        h = _h_index_of_neighbours(und, est)
        nxt = est.join(h, "id", "left").select(
            "id", F.least("core", F.coalesce("h", F.lit(0))).alias("core"), F.col("core").alias("old"))
        nxt = _keep(nxt, i + 1)
        changed = nxt.where(F.col("core") != F.col("old")).limit(1).count()
        est = nxt.drop("old")
        if changed == 0:
            break
    return authors.join(est, "id", "left").select(
        F.col("id").alias("author_id"), F.coalesce("core", F.lit(0)).cast("int").alias("core"))


# ---------------------------------------------------------------- triangles --

def coauthor_triangles(papers: DataFrame) -> DataFrame:
    """Triangles per author in the simple co-author graph and the local clustering coefficient.

    Edges are oriented from the lower to the higher (degree, id) end; each
    node pairs only its higher-ranked neighbours, so a hub with many
    low-degree neighbours never emits their pairs (Suri and Vassilvitskii,
    "Counting triangles and the curse of the last reducer", 2011).  Every
    triangle is found once and credited to its three corners.
    """
    pairs = simple_coauthor_edges(papers).select("a", "b").persist(StorageLevel.MEMORY_AND_DISK)
    und = both_ways(pairs)
    deg = und.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("deg")).persist(
        StorageLevel.MEMORY_AND_DISK)
    da = deg.select(F.col("id").alias("a"), F.col("deg").alias("da"))
    db = deg.select(F.col("id").alias("b"), F.col("deg").alias("db"))
    a_low = F.struct("da", "a") < F.struct("db", "b")
    oriented = pairs.join(da, "a").join(db, "b").select(
        F.when(a_low, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(a_low, F.col("b")).otherwise(F.col("a")).alias("v"),
        F.when(a_low, F.col("db")).otherwise(F.col("da")).alias("dv"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    wedges = (
        oriented.select("u", "v", "dv")
        .join(oriented.select("u", F.col("v").alias("w"), F.col("dv").alias("dw")), "u")
        .where(F.struct("dv", "v") < F.struct("dw", "w"))
    )
    closed = wedges.join(oriented.select(F.col("u").alias("v"), F.col("v").alias("w")), ["v", "w"], "left_semi")
    corners = closed.select(F.explode(F.array("u", "v", "w")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("triangles"))
    return deg.join(corners, "id", "left").select(
        F.col("id").alias("author_id"), F.col("deg").alias("neighbours"),
        F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"),
        F.when(F.col("deg") >= 2,
               F.coalesce("triangles", F.lit(0)) / (F.col("deg") * (F.col("deg") - 1) / 2)).alias("clustering"),
    )


# -------------------------------------------------------- label propagation --

def coauthor_label_propagation(papers: DataFrame, rounds: int = 10) -> DataFrame:
    """Co-authorship communities by synchronous label propagation.

    Every author starts with its own id as label.  Each round, every author
    with co-authors takes the label with the greatest total weight (shared
    papers) among its co-authors, ties to the smallest label.  Output:
    ``(author_id, community, size)``.
    """
    pairs = simple_coauthor_edges(papers)
    und = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight").unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"), "weight")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    authors = paper_authors(papers).select(F.col("author_id").alias("id")).distinct()
    labels = _keep(authors.select("id", F.col("id").alias("label")), 1)
    for i in range(1, rounds + 1):
        votes = (
            und.join(labels.select(F.col("id").alias("src"), "label"), "src")
            .groupBy(F.col("dst").alias("id"), "label").agg(F.sum("weight").alias("w"))
            .groupBy("id").agg(F.min_by("label", F.struct(-F.col("w"), F.col("label"))).alias("new"))
        )
        labels = _keep(labels.join(votes, "id", "left").select(
            "id", F.coalesce("new", F.col("label")).alias("label")), i + 1)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("author_id"), F.col("label").alias("community"), "size")
