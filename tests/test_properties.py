"""Laws that hold for any corpus, checked on generated ones."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from papergraph.operators import graph, ranking
from papergraph.sources.schema import PAPER

IDS = st.sampled_from([f"p{i}" for i in range(6)])
AUTHOR = st.fixed_dictionaries({
    "ids": st.one_of(st.none(), st.lists(st.sampled_from(["a1", "a2", "a3", None]), max_size=2)),
    "name": st.one_of(st.none(), st.sampled_from(["", "A", "B"])),
})
PAPER_ROW = st.fixed_dictionaries({
    "id": IDS, "title": st.sampled_from(["T", None]), "paperAbstract": st.none(),
    "year": st.one_of(st.none(), st.integers(2000, 2002)), "venue": st.sampled_from(["V", "W", "", None]),
    "authors": st.one_of(st.none(), st.lists(AUTHOR, max_size=4)),
    "outCitations": st.one_of(st.none(), st.lists(st.one_of(IDS, st.just("zz"), st.none()), max_size=4)),
    "topics": st.none(),
})


def _dedupe(rows):
    # Rows sharing an id are copies of one record in real data; keep the first.
    seen = {}
    for r in rows:
        seen.setdefault(r["id"], r)
    return list(seen.values())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(PAPER_ROW, max_size=6))
def test_graph_laws(spark, rows):
    df = spark.createDataFrame(_dedupe(rows), PAPER)
    edges = graph.publication_edges(df).count()
    degrees = graph.publication_degrees(df).collect()
    assert sum(r.degree for r in degrees) == 2 * edges
    assert graph.graph_size(df).first().edges == edges
    assert graph.author_author_edges(df).count() == 2 * graph.collaboration_edges(df).count()
    r1 = {r.id: r.rank for r in ranking.vertex_rank(df, 1).collect()}
    r2 = {r.id: r.rank for r in ranking.vertex_rank(df, 2).collect()}
    assert all(v >= 1.0 for v in r1.values())
    assert all(r2[k] >= r1[k] - 1e-12 for k in r1)
    again = {r.id: r.rank for r in ranking.vertex_rank(df.repartition(3), 1).collect()}
    assert again.keys() == r1.keys() and all(abs(again[k] - r1[k]) < 1e-9 for k in r1)
