"""Ranks per year, over steps and against later citations; topic PageRank; search index; venue spellings."""

import math
import re
import unicodedata

import pandas as pd
import pytest
from papergraph.operators.graph_algorithms import citation_pagerank
from papergraph.sources.corpus import read_papers
from papergraph.sources.schema import PAPER
from tests.compare import data_dir


@pytest.fixture(scope="module")
def papers(spark):
    return read_papers(spark, data_dir("sf0.001"))


def _ordered(rows):
    return sorted(rows, key=lambda r: (-round(r["rank"], 6), r["id"]))


def test_topic_pagerank_restarts_at_the_topic(f1):
    got = {r["id"]: r["pagerank"] for r in citation_pagerank(f1, topic="ml", tol=1e-9).collect()}
    cites = {"p1": [], "p2": ["p1"], "p3": ["p1", "p2"], "p4": ["p1"], "p5": [], "p6": ["p3"]}
    start = {p: 1 / 3 if p in ("p2", "p3", "p6") else 0.0 for p in cites}
    want = dict(start)
    for _ in range(300):
        idle = sum(want[p] for p, out in cites.items() if not out)
        want = {p: (0.15 + 0.85 * idle) * start[p]
                + 0.85 * sum(want[q] / len(out) for q, out in cites.items() if p in out) for p in cites}
    assert got == pytest.approx(want, abs=1e-7)
    assert got["p4"] == got["p5"] == 0 and sum(got.values()) == pytest.approx(1)
    assert citation_pagerank(f1, topic="no such topic").count() == 0
