"""Plain-Python versions of the graph algorithms, for checking on small samples."""

from collections import defaultdict, deque

import duckdb


def load(folder):
    """Distinct records of ``papers.parquet`` as dicts."""
    rel = duckdb.sql(f"SELECT DISTINCT id, title, venue, year, authors, outCitations, topics "
                     f"FROM read_parquet('{folder}/papers.parquet') WHERE id IS NOT NULL")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def slot_ids(rec):
    out = []
    for a in rec["authors"] or []:
        ids = a["ids"]
        if ids is not None and len(ids) == 1 and ids[0] is not None:
            out.append(ids[0])
    return out


def citation_graph(recs):
    ids = {r["id"] for r in recs}
    edges = set()
    for r in recs:
        for c in r["outCitations"] or []:
            if c is not None and c in ids and c != r["id"]:
                edges.add((r["id"], c))
    return ids, edges


def coauthor_graph(recs):
    nodes, adj = set(), defaultdict(set)
    for r in recs:
        ids = sorted(set(slot_ids(r)))
        nodes.update(ids)
        for i, a in enumerate(ids):
            for b in ids[i + 1:]:
                adj[a].add(b)
                adj[b].add(a)
    return nodes, adj


def pagerank(nodes, edges, d=0.85, iters=300):
    n = len(nodes)
    out = defaultdict(list)
    for u, v in edges:
        out[u].append(v)
    pr = {v: 1.0 / n for v in nodes}
    for _ in range(iters):
        dangling = sum(pr[v] for v in nodes if not out.get(v))
        nxt = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for u, vs in out.items():
            share = pr[u] / len(vs)
            for v in vs:
                nxt[v] += d * share
        pr = nxt
    return pr


def hits(nodes, edges, iters=1000):
    hub = {v: 1.0 for v in nodes}
    auth = {}
    for _ in range(iters):
        auth = defaultdict(float)
        for u, v in edges:
            auth[v] += hub[u]
        s = sum(auth.values())
        auth = {v: auth.get(v, 0.0) / s for v in nodes}
        hub = defaultdict(float)
        for u, v in edges:
            hub[u] += auth[v]
        s = sum(hub.values())
        hub = {v: hub.get(v, 0.0) / s for v in nodes}
    return hub, auth


def components(nodes, undirected_edges):
    parent = {v: v for v in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in undirected_edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in nodes:
        groups[find(v)].append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def bfs(adj, source, limit=None):
    dist = {source: 0}
    q = deque([source])
    while q:
        u = q.popleft()
        if limit is not None and dist[u] >= limit:
            continue
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return dist


def core_numbers(nodes, adj):
    deg = {v: len(adj.get(v, ())) for v in nodes}
    core, removed = {}, set()
    k = 0
    while len(removed) < len(nodes):
        v = min((x for x in nodes if x not in removed), key=lambda x: deg[x])
        k = max(k, deg[v])
        core[v] = k
        removed.add(v)
        for u in adj.get(v, ()):
            if u not in removed:
                deg[u] -= 1
    return core


def triangles(adj):
    out = {}
    for v, nb in adj.items():
        nb = sorted(nb)
        t = sum(1 for i, a in enumerate(nb) for b in nb[i + 1:] if b in adj[a])
        out[v] = (len(nb), t)
    return out
