"""Citation circles, main paths, reach and brokerage against plain-Python versions."""

import random
from collections import defaultdict

import pytest

from papergraph.operators import author_networks, citation_paths
from papergraph.sources.corpus import read_papers
from papergraph.sources.schema import PAPER
from tests import brute
from tests.compare import data_dir
from tests.fixtures import _a, _p


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, spark):
    folder = data_dir(request.param)
    return read_papers(spark, folder), brute.load(folder)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], PAPER)


def reachable(adj, start):
    seen, todo = set(), [start]
    while todo:
        for v in adj.get(todo.pop(), ()):
            if v not in seen:
                seen.add(v)
                todo.append(v)
    return seen


def plain_groups(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    reach = {v: reachable(adj, v) for v in list(adj)}
    found = {}
    for v in reach:
        if v in reach[v]:
            group = {w for w in reach[v] if v in reach.get(w, ())}
            if len(group) > 1:
                found[v] = min(group), len(group)
    return found


def test_citation_cycles(sample):
    papers, recs = sample
    _, edges = brute.citation_graph(recs)
    got = {r.id: (r.group_id, r.size) for r in citation_paths.citation_cycles(papers).collect()}
    assert got == plain_groups(edges)


def test_groups_of_random_graphs(spark):
    """Rings, chains longer than the trimming, and random links between them."""
    rng = random.Random(11)
    edges = {(f"r{i}", f"r{(i + 1) % 12}") for i in range(12)} | {(f"c{i}", f"c{i + 1}") for i in range(10)}
    edges |= {("c10", "r3"), ("r9", "d0"), ("a", "b"), ("b", "a"), ("b", "r1")}
    edges |= {(f"x{rng.randrange(40)}", f"x{rng.randrange(40)}") for _ in range(50)}
    edges = {(a, b) for a, b in edges if a != b}
    for chosen in (edges, {(a, b) for a, b in edges if a[0] == b[0] == "c"}):
        got = {r.id: (r.group_id, r.size) for r in citation_paths.strong_groups(
            spark.createDataFrame(sorted(chosen), "src string, dst string")).collect()}
        assert got == plain_groups(chosen)


def plain_main_path(recs):
    years = {r["id"]: r["year"] for r in recs if r["year"] is not None}
    links = {(r["id"], c) for r in recs if r["id"] in years for c in r["outCitations"] or []
             if c in years and years[c] < years[r["id"]]}
    cites, cited_by = defaultdict(list), defaultdict(list)
    for a, b in links:
        cites[a].append(b)
        cited_by[b].append(a)
    order = sorted(years, key=years.get)
    down, up, far_down, far_up = {}, {}, {}, {}
    for v in reversed(order):
        down[v] = sum(down[u] for u in cited_by[v]) if cited_by[v] else 1
    for v in order:
        up[v] = sum(up[u] for u in cites[v]) if cites[v] else 1
    paths = {(a, b): down[a] * up[b] for a, b in links}
    for v in reversed(order):
        far_down[v] = max((far_down[u] + paths[u, v] for u in cited_by[v]), default=0)
    for v in order:
        far_up[v] = max((far_up[u] + paths[v, u] for u in cites[v]), default=0)
    most = max((far_down[a] + paths[a, b] + far_up[b] for a, b in links), default=0)
    return {(a, b): (paths[a, b], far_down[a] + paths[a, b] + far_up[b] == most) for a, b in links}


def test_citation_main_path(sample):
    papers, recs = sample
    got = {(r.citing, r.cited): (r.paths, r.on_main_path) for r in citation_paths.citation_main_path(papers).collect()}
    assert got == plain_main_path(recs)
    assert 0 < sum(main for _, main in got.values()) < len(got)


def test_reach_profile(sample):
    papers, recs = sample
    nodes, adj = brute.coauthor_graph(recs)
    distance = {v: brute.bfs(adj, v) for v in nodes}
    rows = author_networks.author_reach_profile(papers).collect()
    assert len(rows) == 6 * len(nodes)
    for r in rows:
        want = sum(0 < d <= r.steps for d in distance[r.author_id].values())
        assert abs(r.reached - want) <= (1 if want < 100 else want * 0.1)


def plain_brokerage(nodes, adj):
    """Betweenness by counting shortest paths between all pairs."""
    distance = {v: brute.bfs(adj, v) for v in nodes}
    paths = {}
    for s in nodes:
        own = {s: 1}
        for v in sorted(distance[s], key=distance[s].get):
            if v != s:
                own[v] = sum(own[u] for u in adj[v] if distance[s][u] == distance[s][v] - 1)
        paths[s] = own
    found = {}
    for v in nodes:
        total = sum(paths[s][v] * paths[v][t] / paths[s][t] for s in distance[v] for t in distance[v]
                    if len({s, t, v}) == 3 and distance[s][v] + distance[v][t] == distance[s][t])
        found[v] = total / max(1, (len(nodes) - 1) * (len(nodes) - 2))
    return found


def test_brokerage(spark):
    papers, recs = (f(data_dir("sf0.001")) for f in (lambda d: read_papers(spark, d), brute.load))
    nodes, adj = brute.coauthor_graph(recs)
    want = plain_brokerage(nodes, adj)
    got = {r.author_id: r.brokerage for r in author_networks.author_brokerage(papers).collect()}
    assert got == pytest.approx(want, abs=1e-9)
    assert {v for v, b in want.items() if b == 0} == {v for v, b in got.items() if b == 0}
    sampled = {r.author_id: r.brokerage for r in author_networks.author_brokerage(papers, sources=60).collect()}
    assert sum(abs(sampled[v] - want[v]) for v in want) / len(want) < 0.01


def test_brokerage_in_blocks_of_searches_and_parts_of_links(spark, monkeypatch):
    monkeypatch.setattr(author_networks, "_SEARCHES", 25)
    monkeypatch.setattr(author_networks, "_LINKS", 100)
    bylines = [("a", "b"), ("b", "c"), ("c", "d", "e")] + [("e", f"x{i}") for i in range(30)] + [("x1", "x2"), ("y", "z")]
    papers = [_p(f"p{i}", None, None, [_a([a], a) for a in names], [], None) for i, names in enumerate(bylines)]
    nodes, adj = brute.coauthor_graph({p["id"]: p for p in papers}.values())
    rows = author_networks.author_brokerage(spark.createDataFrame(papers, PAPER)).collect()
    assert {r.author_id: r.brokerage for r in rows} == pytest.approx(plain_brokerage(nodes, adj), abs=1e-12)


def test_no_papers(none):
    for query in (citation_paths.citation_cycles, citation_paths.citation_main_path,
                  author_networks.author_reach_profile, author_networks.author_brokerage):
        assert query(none).count() == 0
