"""Approximate queries within their stated error of the exact answers."""

import re

import pytest
from pyspark.sql import functions as F

from papergraph.operators import bibliometrics as bib
from papergraph.operators import sketches
from papergraph.sources.corpus import read_papers
from papergraph.sources.schema import PAPER
from tests.compare import data_dir, duck
from tests.fixtures import _p


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_distinct_authors(spark, sample):
    papers = read_papers(spark, data_dir(sample))
    got = {r.venue: r.authors for r in sketches.approx_distinct_authors_per_venue(papers).collect()}
    exact = {r.venue: r.n for r in bib.venue_authors(papers).groupBy("venue").agg(F.count("*").alias("n")).collect()}
    venues = {r.venue for r in papers.where((F.col("venue").isNotNull()) & (F.col("venue") != "")).select("venue").distinct().collect()}
    assert set(got) == venues
    for v in venues:
        true = exact.get(v, 0)
        if true < 100:
            assert abs(got[v] - true) <= 1
        else:
            assert abs(got[v] - true) <= 0.15 * true


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_citation_quantiles(spark, sample):
    papers = read_papers(spark, data_dir(sample))
    got = {r.venue: r for r in sketches.approx_citation_quantiles(papers).collect()}
    con = duck(data_dir(sample))
    rows = con.sql("""
        WITH recs AS (SELECT DISTINCT id, venue, outCitations FROM papers),
        c AS (SELECT x AS id, count(*) AS n FROM recs, UNNEST(outCitations) t(x) WHERE x IS NOT NULL GROUP BY x)
        SELECT r.venue, list(coalesce(c.n, 0) ORDER BY coalesce(c.n, 0)) FROM recs r LEFT JOIN c ON c.id = r.id
        WHERE r.venue <> '' GROUP BY r.venue""").fetchall()
    for venue, values in rows:
        n = len(values)
        g = got[venue]
        assert g.papers == n
        for q, val in ((0.5, g.p50), (0.9, g.p90)):
            tol = max(1, 0.01 * n)
            ranks = [i for i, x in enumerate(values) if x == val]
            assert ranks and min(abs(i - q * n) for i in ranks + [ranks[0] - 1, ranks[-1] + 1]) <= tol + 1


def test_venue_similarity_matches_exact_pairs(spark):
    papers = read_papers(spark, data_dir("sf0.01"))
    exact = {(r.venue_a, r.venue_b): r.jaccard for r in bib.venue_author_overlap(papers).collect()}
    got = {(r.venue_a, r.venue_b): r.jaccard for r in sketches.venue_similarity_minhash(papers).collect()}
    for pair, j in exact.items():
        if j >= 0.5:
            assert pair in got
    for pair, j in got.items():
        assert exact[pair] >= 0.2 and abs(exact[pair] - j) <= 0.1


def test_near_duplicate_titles(spark):
    # Titles made up for the test: pairs differ by case, spacing, one word or everything.
    rows = [
        _p("t1", "Fast graph partition for large scale stream processing systems", "", [], [], []),
        _p("t2", "FAST  graph partition for large scale stream processing systems", "", [], [], []),
        _p("t3", "Fast graph partition for large scale stream processing engines", "", [], [], []),
        _p("t4", "Protein folding in membranes", "", [], [], []),
        _p("t5", "Ｆａｓｔ graph partition for large scale stream processing systems", "", [], [], []),
        _p("t6", "Short", "", [], [], []),
        _p("t7", "short", "", [], [], []),
        _p("t8", None, "", [], [], []),
    ]
    got = {(r.paper_a, r.paper_b): r.jaccard for r in sketches.near_duplicate_titles(spark.createDataFrame(rows, PAPER)).collect()}
    assert got[("t1", "t2")] == 1.0 and got[("t1", "t5")] == 1.0 and got[("t6", "t7")] == 1.0
    assert ("t1", "t3") in got and abs(got[("t1", "t3")] - 6 / 8) < 1e-9
    assert not any("t4" in p for p in got)


def test_band_rows_are_not_broadcast(spark, capsys):
    """Each key has a row per band, so the table outgrows the size guessed for it."""
    sigs = spark.range(50).selectExpr("id", "array_repeat(id % 25, 100) as sig")
    found = sketches.lsh_candidates(sigs, "id", 20, 5)
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {tuple(r) for r in found.collect()} == {(i, i + 25) for i in range(25)}


def test_venue_pairs_are_judged_before_they_are_sent_on(spark, capsys):
    """Candidates grow with the square of the venues, so only scored, similar pairs may be shuffled."""
    authors = [{"ids": [str(i)], "name": "A"} for i in range(44)]
    rows = [
        _p("p1", "One", "V1", authors[:40], [], []),
        _p("p2", "Two", "V2", authors[4:], [], []),
        _p("p3", "Three", "V3", authors[:4] + [{"ids": [f"x{i}"], "name": "B"} for i in range(36)], [], []),
    ]
    found = sketches.venue_similarity_minhash(spark.createDataFrame(rows, PAPER))
    found.explain()
    pairs_sent = [line for line in capsys.readouterr().out.splitlines() if re.search(r"hashpartitioning\(a#\w+, b#", line)]
    assert pairs_sent and all("jaccard#" in line for line in pairs_sent)
    assert [tuple(r) for r in found.collect()] == [("V1", "V2", 36 / 44)]
