"""Loops that must run until nothing changes, jobs that are stopped and resumed, and nameless authors."""

from pyspark.sql import functions as F

from papergraph.operators import bibliometrics, learning
from papergraph.operators.graph_algorithms import (
    citation_weak_components,
    contracted_components,
    min_label_components,
    numbered_citation_links,
)
from papergraph.sources.schema import PAPER
from papergraph.streaming.revisions import _batch_dirs


def paper(pid, venue="", year=None, cites=(), topics=(), authors=()):
    row = {f.name: None for f in PAPER}
    return tuple((row | {"id": pid, "venue": venue, "year": year, "outCitations": list(cites), "topics": list(topics),
                         "authors": [{"ids": ids, "name": name} for ids, name in authors]}).values())


def test_a_long_chain_is_one_component(spark):
    order = [0, *range(150, 1, -1)]
    nodes = spark.createDataFrame([(i,) for i in order], "id long")
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    found = min_label_components(nodes, edges)
    assert found.count() == 150 and found.where("component != 0").count() == 0


def test_a_long_chain_contracts_to_one_component(spark):
    order = [0, *range(150, 1, -1)]
    nodes = spark.createDataFrame([(i,) for i in [*order, 500]], "id long")
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    found = {r["id"]: r["component"] for r in contracted_components(nodes, edges).collect()}
    assert found == {**dict.fromkeys(order, 0), 500: 500}


def test_nameless_elements_are_separate_authors(spark):
    papers = spark.createDataFrame([paper("a", authors=[([], None), ([], "")]), paper("b", authors=[([], "")])], PAPER)
    rows = learning.author_disambiguation(papers).collect()
    assert len({r["author_id"] for r in rows}) == len(rows) == 3


def test_impact_factor_counts_two_years(spark):
    papers = spark.createDataFrame([
        paper("a", "V", 2000), paper("b", "V", 2001), paper("c", "W", 2002, ["a", "a", "b", "x"]),
        paper("d", "", 2003, ["a", "b", "c"]), paper("e", "V", None, ["c"])], PAPER)
    found = {(r["venue"], r["year"]): (r["items"], r["citations"], r["impact"])
             for r in bibliometrics.venue_impact_factor(papers).collect()}
    assert found == {("V", 2001): (1, 0, 0.0), ("V", 2002): (2, 3, 1.5), ("V", 2003): (1, 1, 1.0), ("W", 2003): (1, 1, 1.0)}


def test_topic_flow_counts_each_pair_of_topics(spark):
    papers = spark.createDataFrame([
        paper("a", topics=["x", "y", "x"]), paper("b", topics=["x"], cites=["a", "a", "b", "none"]), paper("c", cites=["a"])], PAPER)
    found = {tuple(r) for r in bibliometrics.topic_citation_flow(papers).collect()}
    assert found == {("x", "x", 3), ("x", "y", 2)}


def test_unfinished_batches_are_not_read(spark, tmp_path):
    for batch in (0, 1):
        spark.range(3).write.parquet(f"{tmp_path}/batch={batch}")
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert _batch_dirs(spark, str(tmp_path)) == [0]


def test_citations_travel_as_numbers_in_the_order_of_ids(spark):
    papers = spark.createDataFrame([
        paper("b", cites=["a", "a", "b", "none"]), paper("c", cites=["b", None]), paper("a"), paper("a"), paper("d")], PAPER)
    nodes, links = numbered_citation_links(papers)
    name = {r["id"]: r["name"] for r in nodes.collect()}
    assert [name[i] for i in sorted(name)] == ["a", "b", "c", "d"] and dict(links.dtypes) == {"src": "bigint", "dst": "bigint"}
    assert sorted((name[r["src"]], name[r["dst"]]) for r in links.collect()) == [("b", "a"), ("c", "b")]
    found = {tuple(r) for r in citation_weak_components(papers).collect()}
    assert found == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)}
