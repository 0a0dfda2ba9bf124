"""Research groups against a sequential run of the Louvain method."""

from collections import Counter, defaultdict

import pytest

from papergraph.operators.author_groups import coauthor_modularity_groups
from papergraph.sources.corpus import read_papers
from papergraph.sources.schema import PAPER
from tests import brute
from tests.compare import data_dir


def shared_papers(recs):
    weights = Counter()
    for r in recs:
        ids = sorted(set(brute.slot_ids(r)))
        weights.update((a, b) for i, a in enumerate(ids) for b in ids[i + 1:])
    return weights


def quality(weights, group):
    total = sum(weights.values())
    inside, strength = Counter(), Counter()
    for (a, b), w in weights.items():
        strength[group[a]] += w
        strength[group[b]] += w
        if group[a] == group[b]:
            inside[group[a]] += w
    return sum(inside[g] / total - (strength[g] / (2 * total)) ** 2 for g in strength)


def louvain(weights):
    """One node after the other moves to the best neighbouring group; then groups become nodes."""
    adj = defaultdict(Counter)
    for (a, b), w in weights.items():
        adj[a][b] += w
        adj[b][a] += w
    members = {v: v for v in adj}
    total = sum(map(Counter.total, adj.values()))
    while True:
        strength = {v: adj[v].total() for v in adj}
        group, size = {v: v for v in adj}, Counter(strength)
        moved = any_moved = True
        while moved:
            moved = False
            for v in sorted(adj):
                size[group[v]] -= strength[v]
                into = Counter({group[v]: 0})
                for u, w in adj[v].items():
                    if u != v:
                        into[group[u]] += w
                best = max(into, key=lambda g: (round(into[g] - strength[v] * size[g] / total, 9), g == group[v], g))
                moved |= best != group[v]
                group[v] = best
                size[best] += strength[v]
        any_moved = len(set(group.values())) < len(adj)
        members = {v: group[g] for v, g in members.items()}
        if not any_moved:
            return members
        merged = defaultdict(Counter)
        for v in adj:
            for u, w in adj[v].items():
                merged[group[v]][group[u]] += w
        adj = merged


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_groups_are_nearly_as_good_as_one_by_one(spark, scale):
    folder = data_dir(scale)
    recs = brute.load(folder)
    found = coauthor_modularity_groups(read_papers(spark, folder))
    rows = found.groups.collect()
    group = {r.author_id: r.group_id for r in rows}
    nodes, adj = brute.coauthor_graph(recs)
    assert len(rows) == len(nodes) and set(group) == nodes
    weights = shared_papers(recs)
    assert found.modularity == pytest.approx(quality(weights, group))
    assert found.modularity >= 0.9 * quality(weights, louvain(weights))
    sizes = Counter(group.values())
    component = brute.components(nodes, [(a, b) for a in adj for b in adj[a]])
    for r in rows:
        assert r.size == sizes[r.group_id] and r.group_id <= r.author_id
        assert component[r.author_id] == component[r.group_id]


def test_groups_without_papers(spark):
    found = coauthor_modularity_groups(spark.createDataFrame([], PAPER))
    assert found.groups.count() == 0 and found.modularity == 0
