"""Graph algorithms against plain-Python versions on the small samples."""

import pytest

from papergraph.operators import graph_algorithms as ga
from papergraph.session import cut_lineage, saved
from papergraph.sources.corpus import read_papers
from tests import brute
from tests.compare import data_dir

SAMPLES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SAMPLES)
def sample(request, spark):
    folder = data_dir(request.param)
    return read_papers(spark, folder), brute.load(folder)


def test_pagerank(sample):
    papers, recs = sample
    nodes, edges = brute.citation_graph(recs)
    want = brute.pagerank(nodes, edges)
    got = {r.id: r.pagerank for r in ga.citation_pagerank(papers).collect()}
    assert set(got) == nodes
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-4)


def test_hits(sample):
    papers, recs = sample
    nodes, edges = brute.citation_graph(recs)
    hub, auth = brute.hits(nodes, edges)
    got = {r.id: (r.hub, r.authority) for r in ga.citation_hits(papers).collect()}
    for k in nodes:
        if hub[k] > 1e-9:
            assert got[k][0] == pytest.approx(hub[k], rel=1e-4)
        if auth[k] > 1e-9:
            assert got[k][1] == pytest.approx(auth[k], rel=1e-4)


def test_weak_components(sample):
    papers, recs = sample
    nodes, edges = brute.citation_graph(recs)
    want = brute.components(nodes, edges)
    got = {r.id: (r.component, r.size) for r in ga.citation_weak_components(papers).collect()}
    assert got == want


def test_coauthor_components(sample):
    papers, recs = sample
    nodes, adj = brute.coauthor_graph(recs)
    want = brute.components(nodes, [(a, b) for a in adj for b in adj[a]])
    got = {r.author_id: (r.component, r.size) for r in ga.coauthor_components(papers).collect()}
    assert got == want


def test_collaboration_distance(sample):
    papers, recs = sample
    nodes, adj = brute.coauthor_graph(recs)
    counts = {}
    for r in recs:
        for a in brute.slot_ids(r):
            counts[a] = counts.get(a, 0) + 1
    source = min(counts, key=lambda a: (-counts[a], a))
    want = brute.bfs(adj, source)
    got = {r.author_id: r.distance for r in ga.collaboration_distance(papers).collect()}
    assert got == want


def test_reach_k_hops(sample):
    papers, recs = sample
    nodes, edges = brute.citation_graph(recs)
    adj = {}
    for u, v in edges:
        adj.setdefault(u, set()).add(v)
    counts = {r["id"]: len([c for c in (r["outCitations"] or []) if c is not None]) for r in recs}
    seed = min(counts, key=lambda p: (-counts[p], p))
    want = {k: v for k, v in brute.bfs(adj, seed, limit=3).items() if v > 0}
    got = {r.id: r.hops for r in ga.citation_reach_k_hops(papers).collect()}
    assert got == want


def test_kcore(sample):
    papers, recs = sample
    nodes, adj = brute.coauthor_graph(recs)
    want = brute.core_numbers(nodes, adj)
    got = {r.author_id: r.core for r in ga.coauthor_kcore(papers).collect()}
    assert got == want


def test_triangles(sample):
    papers, recs = sample
    nodes, adj = brute.coauthor_graph(recs)
    want = brute.triangles(adj)
    got = {r.author_id: (r.neighbours, r.triangles) for r in ga.coauthor_triangles(papers).collect()}
    assert got == {k: v for k, v in want.items() if v[0] >= 1}


def test_label_propagation_partitions_authors(sample):
    papers, recs = sample
    nodes, adj = brute.coauthor_graph(recs)
    rows = ga.coauthor_label_propagation(papers, rounds=5).collect()
    assert {r.author_id for r in rows} == nodes
    # Labels move, so there are fewer communities than authors.
    assert len({r.community for r in rows}) < len(nodes)
    comps = brute.components(nodes, [(a, b) for a in adj for b in adj[a]])
    for r in rows:
        # a community never spans two connected components
        assert comps[r.community][0] == comps[r.author_id][0]


def test_pagerank_rounds_hold_only_cited_papers(f1, monkeypatch):
    tables = []

    def noted(df):
        tables.append(saved(df))
        return tables[-1]

    monkeypatch.setattr(ga, "saved", noted)
    assert ga.citation_pagerank(f1).count() == 6
    rounds = [table for table in tables if "old" in table.columns]
    assert rounds and rounds[0].count() == rounds[-1].count() == 3


def test_pagerank_settles_in_few_rounds(spark, monkeypatch):
    # Eight papers cite each other, and one that nobody cites cites the first of them.
    cites = {f"p{i}": [f"p{j}" for j in range(8) if j != i] for i in range(8)} | {"q": ["p0"]}
    rows = [(name, cited) for name, cited in cites.items()]
    papers = spark.createDataFrame(rows + rows[:2], "id string, outCitations array<string>")
    rounds = []

    def noted(df):
        rounds.append("old" in df.columns)
        return saved(df)

    monkeypatch.setattr(ga, "saved", noted)
    got = {r.id: r.pagerank for r in ga.citation_pagerank(papers).collect()}
    want = brute.pagerank(set(cites), [(a, b) for a, cited in cites.items() for b in cited])
    assert got == pytest.approx(want, rel=1e-4)
    assert sum(rounds) < 12


def test_hits_rounds_carry_numbers_for_ids(f1, monkeypatch):
    types = set()

    def noted(df):
        types.add(dict(df.dtypes)["id"])
        return cut_lineage(df)

    monkeypatch.setattr(ga, "cut_lineage", noted)
    assert ga.citation_hits(f1).count() == 6
    assert types == {"bigint"}
