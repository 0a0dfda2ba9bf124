"""Plan shape: no Python in the hot path, pruned scans, distributed top-k."""

import pytest

from papergraph.operators import graph, leaderboards, ranking
from papergraph.sources.corpus import read_papers
from tests.compare import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def papers(spark):
    return read_papers(spark, data_dir("sf0.001"))


def test_no_python_evaluation(papers):
    for df in (graph.publication_degrees(papers), leaderboards.most_cited_authors(papers),
               ranking.top_ranked_authors(papers)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scan_reads_only_needed_columns(papers):
    p = plan(leaderboards.most_popular_venues(papers))
    assert "ReadSchema: struct<id:string,venue:string>" in p


def test_top_k_is_not_a_global_sort(papers):
    p = plan(leaderboards.most_popular_venues(papers))
    assert "TakeOrderedAndProject" in p


def test_publication_edges_read_and_deduplicate_once(spark, papers):
    spark.catalog.clearCache()  # a cached table's own plan would be printed too
    p = plan(graph.publication_edges(papers))
    assert p.count("FileScan parquet") == 1
    assert p.count("Exchange hashpartitioning") == 1
