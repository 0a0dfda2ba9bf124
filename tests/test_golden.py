"""Hand-checked answers on the six-paper fixture and edge cases."""

import pytest
from pyspark.sql import functions as F

from papergraph.operators import graph, leaderboards, pairs, ranking
from papergraph.plans import jobs
from papergraph.session import saved
from papergraph.sources.schema import PAPER
from tests.fixtures import F1_DEGREES, F1_RANK_1, F1_RANK_3, _a, _p

COUNTS = {
    "author_slots": 8, "citation_vertices": 6, "collaboration_vertices": 7, "paper_vertices": 6,
    "author_vertices": 4, "venue_vertices": 2, "citation_edges": 8, "collaboration_edges": 8,
    "paper_venue_edges": 6, "paper_author_edges": 16, "author_venue_edges": 12,
    "author_author_edges": 16, "paper_paper_edges": 8, "all_vertices": 12, "publication_edges": 58,
    "publication_vertices": 11,
}


@pytest.mark.parametrize("name,rows", sorted(COUNTS.items()))
def test_row_counts(f1, name, rows):
    assert getattr(graph, name)(f1).count() == rows


def test_degrees(f1):
    got = {r.id: r.degree for r in graph.publication_degrees(f1).collect()}
    assert got == F1_DEGREES
    size = graph.graph_size(f1).first()
    assert (size.vertices, size.edges) == (11, 58)


def test_citation_and_collaboration_degrees(f1):
    assert {r.id: r.degree for r in graph.citation_degrees(f1).collect()} == {
        "p1": 4, "p4": 4, "p2": 3, "p3": 3, "p6": 1, "x9": 1}
    assert {r.id: r.degree for r in graph.collaboration_degrees(f1).collect()} == {"a1": 6, "a2": 6, "a3": 4}


@pytest.mark.parametrize("steps,expected", [(1, F1_RANK_1), (3, F1_RANK_3)])
def test_vertex_rank(f1, steps, expected):
    got = {r.id: r.rank for r in ranking.vertex_rank(f1, steps).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_vertex_rank_names_and_prev(f1):
    rows = {r.id: r for r in ranking.vertex_rank(f1, 1).collect()}
    assert rows["a1"].name == "Ann" and rows["a3"].name == "" and rows["V1"].name is None
    assert rows["p3"].name == "Gamma" and all(r.prev_rank == 1.0 for r in rows.values())


def test_leaderboards(f1):
    assert [(r.id, r.citations) for r in leaderboards.most_cited_papers(f1).collect()] == [
        ("p1", 4), ("p2", 1), ("p3", 1), ("p4", 1)]
    assert [(r.id, r.papers) for r in leaderboards.most_popular_authors(f1).collect()] == [
        ("a2", 3), ("a1", 2), ("a4", 2), ("a3", 1)]
    assert [(r.name, r.papers) for r in leaderboards.most_popular_venues(f1).collect()] == [("V1", 2), ("V2", 1)]
    assert [(r.id, r.citations) for r in leaderboards.most_cited_authors(f1).collect()] == [
        ("a2", 6), ("a1", 5), ("a4", 2), ("a3", 1)]


def test_empty_corpus(spark):
    empty = spark.createDataFrame([], PAPER)
    assert graph.graph_size(empty).first().asDict() == {"vertices": 0, "edges": 0}
    assert ranking.vertex_rank(empty).count() == 0
    assert leaderboards.most_cited_papers(empty).columns == ["id", "name", "citations"]


def test_record_without_fields(spark):
    df = spark.createDataFrame([_p("q1", None, None, None, None, None)], PAPER)
    assert graph.paper_vertices(df).count() == 1
    assert graph.publication_edges(df).count() == 0
    assert ranking.vertex_rank(df).count() == 0


def test_null_ids_and_names(spark):
    df = spark.createDataFrame([
        _p("q1", "T", "V", [_a(None, "x"), _a([None], "y"), _a(["a1"], None), _a(["a2"], "Z")], [None, "q1"], None),
    ], PAPER)
    assert graph.author_slots(df).count() == 2
    assert graph.collaboration_vertices(df).count() == 1
    assert graph.citation_edges(df).count() == 1


def test_exact_venue_keys(spark):
    rows = [_p(f"q{i}", "T", v, [], [], []) for i, v in enumerate(["V1", "v1", " ", "V1"])]
    got = sorted((r.name, r.papers) for r in leaderboards.most_popular_venues(spark.createDataFrame(rows, PAPER)).collect())
    assert got == [(" ", 1), ("V1", 2), ("v1", 1)]


def test_ties_broken_by_id(spark):
    rows = [_p(f"c{i:02d}", "T", "", [], [], []) for i in range(60)]
    rows.append(_p("z", "T", "", [], [f"c{i:02d}" for i in range(60)], []))
    top = leaderboards.most_cited_papers(spark.createDataFrame(rows, PAPER))
    assert [r.id for r in top.collect()] == [f"c{i:02d}" for i in range(50)]


def test_large_byline(spark):
    df = spark.createDataFrame([_p("big", "T", "V", [_a([f"a{i:03d}"], "n") for i in range(200)], [], [])], PAPER)
    assert graph.collaboration_edges(df).count() == 39800
    assert graph.author_author_edges(df).count() == 79600
    deg = {r.id: r.degree for r in graph.publication_degrees(df).collect()}
    assert deg["a000"] == 2 + 2 + 4 * 199


def test_repeated_records_count_once(f1):
    doubled = f1.unionByName(f1)
    assert graph.publication_edges(doubled).count() == 58
    assert {r.id: r.rank for r in ranking.vertex_rank(doubled).collect()} == pytest.approx(
        {r.id: r.rank for r in ranking.vertex_rank(f1).collect()})


def test_json_reading(spark, tmp_path):
    # Lines made up for the test: one good record, one with fields in another order, one cut short.
    lines = [
        '{"id":"j1","title":"A","venue":"V","authors":[{"ids":["a1"],"name":"N"}],"outCitations":["j2"],"year":2001}',
        '{"authors":[{"name":"M","ids":["a2"],"x":1}],"id":"j2","venue":""}',
        '{"id":"j3","title":"cut',
    ]
    path = tmp_path / "papers.jsonl"
    path.write_text("\n".join(lines) + "\n")
    from papergraph.sources.corpus import paper_metadata, papers_from_json_lines, read_papers_json
    from_files = read_papers_json(spark, str(path))
    rows = {r.id: r for r in paper_metadata(from_files).collect()}
    assert set(rows) == {"j1", "j2"}
    assert rows["j2"].authors[0].ids == ["a2"] and rows["j2"].authors[0].name == "M"
    text = spark.createDataFrame([(line,) for line in lines], "line string")
    assert sorted(r.id for r in paper_metadata(papers_from_json_lines(text)).collect()) == ["j1", "j2"]


def test_metadata_needs_authors(spark):
    with pytest.raises(ValueError, match="authors"):
        from papergraph.sources.corpus import paper_metadata
        paper_metadata(spark.createDataFrame([("x", "V")], "id string, venue string"))


def test_resumable_rank_continues_after_stop(spark, f1, tmp_path):
    folder = str(tmp_path / "steps")
    ranking.vertex_rank_resumable(f1, folder, steps=2).collect()  # stopped after two steps
    finished = [tmp_path / "steps" / f"step={k}" / "_SUCCESS" for k in (1, 2)]
    written = [f.stat().st_mtime_ns for f in finished]
    resumed = {r.id: r.rank for r in ranking.vertex_rank_resumable(f1, folder, steps=3).collect()}
    assert [f.stat().st_mtime_ns for f in finished] == written  # finished steps are not computed again
    for k, v in F1_RANK_3.items():
        assert resumed[k] == pytest.approx(v, abs=1e-6)


def test_rank_steps_carry_numbers_for_ids(spark, f1, tmp_path):
    folder = str(tmp_path / "steps")
    # A step kept from a run that still wrote ids is taken up as well.
    ranking.run_steps(ranking.build(f1), 1).write.parquet(f"{folder}/step=1")
    got = {r.id: r.rank for r in ranking.vertex_rank_resumable(f1, folder, steps=3).collect()}
    assert got == pytest.approx({k: v for k, v in F1_RANK_3.items()}, abs=1e-6)
    assert dict(spark.read.parquet(f"{folder}/step=3").dtypes)["id"] == "bigint"


def test_numbered_rank_with_every_key_salted(f1):
    g = ranking.build(f1, hot_min_rows=1)
    vertices = saved(ranking.numbered_vertices(g))
    small = ranking.numbered(g, vertices)
    assert small.hot_venues and small.hot_authors
    ranks = ranking.run_steps(small, 3).join(vertices.select("id", "name"), "id").collect()
    assert {r.name: r["rank"] for r in ranks} == pytest.approx(F1_RANK_3, abs=1e-6)


def test_rank_with_every_key_salted(f1):
    # A threshold of one row makes every venue and author hot, so all weight
    # lookups take the salted path; the ranks must not change.
    g = ranking.build(f1, hot_min_rows=1)
    assert g.hot_venues and g.hot_authors
    got = {r.id: r.rank for r in ranking.run_steps(g, 3).collect()}
    for k, v in F1_RANK_3.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_salted_lookup_matches_plain_join(spark):
    from papergraph.functions.skew import hot_keys, salted_lookup
    big = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i}") for i in range(300)], "rid int, key string")
    table = spark.createDataFrame([("hot", 1.0), ("k0", 2.0), ("k3", 3.0)], "key string, w double")
    hot = hot_keys(big, "key", min_rows=50)
    assert hot == ["hot"]
    got = sorted(tuple(r) for r in salted_lookup(big, table, "key", hot, spread="rid", buckets=4).collect())
    want = sorted(tuple(r) for r in big.join(table, "key", "left").collect())
    assert got == want


def test_leaderboards_beside_ranks(f1, tmp_path):
    rows = jobs.counts_beside_ranks(jobs.ranking_report(f1, str(tmp_path / "report"), n=2)).collect()
    got = {(r.board, r.id): (r.count_position, r["count"], r.rank_position) for r in rows}
    assert got == {
        ("most_cited_papers", "p1"): (1, 4, 2), ("most_cited_papers", "p2"): (2, 1, None),
        ("most_cited_papers", "p3"): (None, None, 1),
        ("most_popular_authors", "a2"): (1, 3, 1), ("most_popular_authors", "a1"): (2, 2, 2),
        ("most_cited_authors", "a2"): (1, 6, 1), ("most_cited_authors", "a1"): (2, 5, 2),
        ("most_popular_venues", "V1"): (1, 2, 1), ("most_popular_venues", "V2"): (2, 1, 2),
    }


@pytest.mark.parametrize("n", [1, 5, 100])
def test_most_overlapping_lists(spark, n):
    refs = {f"p{i:02d}": {f"r{j}" for j in range(60) if (i * j + j) % (3 + i % 5) == 0 or j < i % 4} for i in range(40)}
    rows = [(g, item) for item, groups in refs.items() for g in groups] * 2 + [(None, "p00"), ("r1", None)]
    want = sorted((-len(refs[a] & refs[b]), a, b) for a in refs for b in refs if a < b and refs[a] & refs[b])[:n]
    got = pairs.most_overlapping(spark.createDataFrame(rows, "group string, item string"), n).collect()
    assert [(-r.together, r.a, r.b) for r in got] == want


def test_rank_steps_leave_citation_lists_where_they_are(spark, f1, capsys):
    """The lists are the bulk of a step's input: only weights and messages are shuffled."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        g = ranking.build(f1)
        messages, _ = ranking.inflow(g, g.vertices.select("id", (1.0 / F.col("degree")).alias("w")))
        messages.collect()
        messages.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out.splitlines()
    lists = next(i for i, line in enumerate(plan) if "InMemoryTableScan" in line and "cites#" in line)
    join = max(i for i, line in enumerate(plan[:lists]) if "Join" in line)
    assert not any("Exchange" in line for line in plan[join:lists])
