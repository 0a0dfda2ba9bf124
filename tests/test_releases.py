"""Cleaned corpora and new releases."""

import json
from collections import Counter

import pytest

from papergraph.operators import ranking
from papergraph.session import fresh_dir
from papergraph.sources import cleaning
from papergraph.sources.corpus import read_papers
from papergraph.sources.revisions import merge_paper_revisions
from papergraph.sources.schema import PAPER
from tests.compare import data_dir
from tests.fixtures import _a, _p


def _clean(spark, papers):
    return cleaning.build_clean_corpus(papers, fresh_dir(spark, "clean"))


def test_every_defect_is_repaired(spark):
    """Made-up records with one defect of each kind."""
    rows = [
        _p("a", " Two  words ", "J. Data", [_a(["1"], " Ann  B "), None, _a(["1"], "Ann"), _a([None], "X"), _a([None], "X"),
                                                _a(["1", "2"], ""), _a(None, "Y")],
           ["b", None, "b", "a", "zz"], ["ML", None, " ", "ml", "DB"], abstract=" "),
        _p("b", None, "j.  data", None, None, None), _p("c", "T", "J. Data", [], [], ["ml", "ml"]),
        _p("d", "T", " ", [], ["a"], ["ml"]), _p("e", "T", "", [], [], []),
    ]
    found = _clean(spark, spark.createDataFrame(rows + rows[:2], PAPER))
    got = {r["id"]: r for r in found.papers.collect()}
    a = got["a"]
    assert (a["title"], a["paperAbstract"], a["venue"], a["topics"]) == ("Two words", None, "J. Data", ["ml", "DB"])
    assert a["outCitations"] == ["b", "zz"]
    assert [(x["ids"], x["name"]) for x in a["authors"]] == [
        (["1"], "Ann B"), ([None], "X"), ([None], "X"), (["1", "2"], None), (None, "Y")]
    b = got["b"]
    assert (b["title"], b["venue"], b["authors"], b["outCitations"], b["topics"]) == (None, "J. Data", [], [], [])
    assert got["c"]["topics"] == ["ml"] and got["d"]["venue"] is None and got["e"]["venue"] is None and len(got) == 5
    assert found.repairs == {"title": 1, "paperAbstract": 1, "venue": 3, "authors": 2, "outCitations": 2, "topics": 3}


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
def test_cleaning_twice_changes_nothing(spark, sample):
    once = _clean(spark, read_papers(spark, data_dir(sample)))
    twice = _clean(spark, once.papers)
    assert set(twice.repairs.values()) == {0}
    assert once.papers.exceptAll(twice.papers).count() == 0 and once.papers.schema == twice.papers.schema
    assert once.papers.count() == read_papers(spark, data_dir(sample)).select("id").distinct().count()


def _places(papers):
    """Rank, place and name of every vertex by its type and id."""
    found, seen = {}, Counter()
    for r in sorted(ranking.vertex_rank(papers).collect(), key=lambda r: (-round(r["rank"], 6), r["id"])):
        seen[r["type"]] += 1
        found[r["type"], r["id"]] = (r["rank"], seen[r["type"]], r["name"])
    return found
