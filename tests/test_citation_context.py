"""Missing references, disruption and expected citations against plain versions."""

import random
from collections import Counter

import numpy as np
import pytest

from papergraph.functions import skew
from papergraph.operators import citation_context, future_citations, later_readers
from papergraph.session import saved
from papergraph.sources.schema import PAPER
from tests.fixtures import _p


def _corpus(n=120, seed=3):
    """Made-up records, with null lists, years and ids, unknown and repeated citations, and copies."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        cites = [f"p{min(int(rng.expovariate(0.05)), n - 1):03}" for _ in range(rng.randint(0, 12))]
        cites += rng.choices([None, "unknown", f"p{i:03}"], k=2)
        rows.append(_p(f"p{i:03}", None, rng.choice(["V", "W", "", None]), [], rng.choice([cites] * 9 + [None]), None,
                       year=rng.choice([None, *range(2008, 2026)])))
    return rows + rows[:20]


@pytest.fixture(params=["usual keys", "hot keys"])
def keys(request, monkeypatch):
    """The second run treats every frequent key as one that must be spread over tasks."""
    if request.param == "hot keys":
        monkeypatch.setattr(skew.hot_keys, "__defaults__", (5, 1000))


def _references(rows):
    return {r["id"]: {c for c in r["outCitations"] or [] if c} for r in rows}


def test_missing_references_equal_a_plain_count(spark, keys):
    rows = _corpus()
    refs = _references(rows)
    want = []
    for p, own in refs.items():
        further = Counter(q for r in own if r in refs for q in refs[r] if q in refs and q not in own and q != p)
        best = sorted((-n, q) for q, n in further.items() if n >= 2)[:4]
        want += [(p, i + 1, q, -n) for i, (n, q) in enumerate(best)]
    got = citation_context.missing_references(spark.createDataFrame(rows, PAPER), k=4).collect()
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 100


def test_missing_references_are_found_by_number(spark, monkeypatch):
    """Papers' references of references are many; ids would make them several times as large."""
    kept = []
    monkeypatch.setattr(citation_context, "saved", lambda df: kept.append(df) or saved(df))
    citation_context.missing_references(spark.createDataFrame(_corpus(), PAPER))
    assert kept and not any("string" in kind for df in kept for _, kind in df.dtypes)


def test_disruption_equals_a_plain_count(spark, keys):
    rows = _corpus()
    year = {r["id"]: r["year"] for r in rows if r["year"] is not None}
    refs = {p: {c for c in cited if c in year and c != p} for p, cited in _references(rows).items() if p in year}
    want = {}
    for p, own in refs.items():
        later = [q for q in refs if year[q] > year[p]]
        alone = sum(p in refs[q] and not own & refs[q] for q in later)
        along = sum(p in refs[q] and bool(own & refs[q]) for q in later)
        reached = sum(bool((own | {p}) & refs[q]) for q in later)
        want[p] = (alone, along, reached, (alone - along) / reached if reached else None)
    got = citation_context.paper_disruption_index(spark.createDataFrame(rows, PAPER)).collect()
    assert {r["id"]: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert any(alone for alone, *_ in want.values()) and any(along for _, along, *_ in want.values())


def test_readers_meet_papers_in_blocks_and_not_as_sketches(spark, monkeypatch):
    papers = spark.createDataFrame(_corpus(), PAPER)
    whole = sorted(map(tuple, citation_context.paper_disruption_index(papers).collect()))
    monkeypatch.setattr(later_readers, "BLOCK", 25)
    got = citation_context.paper_disruption_index(papers)
    assert sorted(map(tuple, got.collect())) == whole
    assert "sketch" not in got._jdf.queryExecution().toString()


def test_many_readers_are_estimated_closely(spark):
    """3,000 readers of one paper, 1,500 of another, both references of a third."""
    rows = [_p("a", None, None, [], [], None, 2000), _p("b", None, None, [], [], None, 2000),
            _p("c", None, None, [], ["a", "b"], None, 2001)]
    rows += [_p(f"r{i}", None, None, [], ["a"] + ["b"] * (i % 2), None, 2002 + i % 5) for i in range(3000)]
    got = {r["id"]: r for r in citation_context.paper_disruption_index(spark.createDataFrame(rows, PAPER)).collect()}
    assert got["a"]["alone"] == 3001 and got["b"]["along"] == 0 and got["b"]["alone"] == 1501
    assert got["a"]["reached"] == pytest.approx(3001, rel=0.05) and got["c"]["reached"] == pytest.approx(3000, rel=0.05)


def test_empty_corpora(spark):
    none = spark.createDataFrame([], PAPER)
    for run in (citation_context.missing_references, citation_context.paper_disruption_index,
                future_citations.future_citation_rank):
        assert run(none).collect() == []


def test_scores_do_not_look_ahead(spark):
    rows = _corpus()
    past = [r for r in rows if r["year"] is not None and r["year"] <= 2020]
    got, alone = ({r["id"]: r["score"] for r in future_citations.future_citation_rank(
        spark.createDataFrame(some, PAPER)).collect()} for some in (rows, past))
    assert got.keys() == {r["id"] for r in past} and np.isfinite(list(got.values())).all()
    assert got == pytest.approx(alone)
