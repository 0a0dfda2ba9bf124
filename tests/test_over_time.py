"""Topic bursts and labels as of their time, against plain-Python versions."""

import math
from collections import Counter, defaultdict

import pytest

from papergraph.operators.over_time import citations_as_of, topic_bursts
from papergraph.sources.corpus import read_papers, read_table
from papergraph.sources.revisions import paper_history
from papergraph.sources.schema import PAPER
from tests import brute
from tests.compare import data_dir


def plain_bursts(recs):
    dated = [r for r in recs if r["year"] is not None]
    per_year = Counter(r["year"] for r in dated)
    years = sorted(per_year)
    used = defaultdict(Counter)
    for r in dated:
        for topic in {t for t in r["topics"] or [] if t is not None}:
            used[topic][r["year"]] += 1
    found = {}
    for topic, counts in used.items():
        p = counts.total() / len(dated)
        gains = [counts[y] * math.log(2) + (per_year[y] - counts[y]) * math.log((1 - 2 * p) / (1 - p)) if p < 0.5 else None
                 for y in years]
        # The greatest total over every choice, by the state of the year before; then walked back.
        cost = math.log(len(years))
        totals = [(0.0, -math.inf)]
        for gain in gains:
            usual, burst = totals[-1]
            totals.append((max(usual, burst), max(usual - cost, burst) + (-math.inf if gain is None else gain)))
        chosen, state = set(), int(totals[-1][1] > totals[-1][0])
        for i in range(len(years), 0, -1):
            usual, burst = totals[i - 1]
            if state:
                chosen.add(years[i - 1])
                state = int(burst > usual - cost)
            else:
                state = int(burst > usual)
        for y, gain in zip(years, gains):
            found[topic, y] = counts[y], gain, y in chosen
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_topic_bursts(spark, scale):
    folder = data_dir(scale)
    got = {(r.topic, r.year): (r.papers, r.gain, r.burst) for r in topic_bursts(read_papers(spark, folder)).collect()}
    want = plain_bursts(brute.load(folder))
    assert set(got) == set(want)
    for key, (papers, gain, burst) in want.items():
        assert got[key][0] == papers and got[key][2] == burst, key
        assert got[key][1] == (gain if gain is None else pytest.approx(gain))


def test_bursts_of_made_up_topics(spark):
    """Invented counts: a clear two-year burst, a topic on most papers, and one spread evenly."""
    rows = []
    for year in range(2000, 2010):
        for i in range(40):
            topics = ["all"] + ["burst"] * (i < (20 if year in (2004, 2005) else 1)) + ["even"] * (i < 4)
            rows.append((f"{year}-{i}", None, None, year, None, None, None, topics + topics))
    got = topic_bursts(spark.createDataFrame(rows, PAPER)).where("burst").collect()
    assert {(r.topic, r.year) for r in got} == {("burst", 2004), ("burst", 2005)}
    assert topic_bursts(spark.createDataFrame([], PAPER)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_labels_as_of_their_time(spark, scale):
    folder = data_dir(scale)
    papers, revisions, labels = (read_table(spark, folder, t) for t in ("papers", "paper_revisions", "field_labels"))
    # A copy of each label in mid-2026, when revisions have begun to take effect.
    later = labels.selectExpr("paper_id", "field", "'later' AS annotator", "TIMESTAMP '2026-07-01' AS labeled_at")
    labels = labels.unionByName(later)
    history = paper_history(papers, revisions).collect()
    got = sorted(map(tuple, citations_as_of(labels, papers, revisions).collect()), key=repr)
    want = []
    for label in labels.collect():
        then = [v for v in history if (v.valid_from is None or v.valid_from <= label.labeled_at)
                and (v.valid_to is None or v.valid_to > label.labeled_at)]
        own = [v for v in then if v.id == label.paper_id]
        cited = sum((v.outCitations or []).count(label.paper_id) for v in then)
        record = (True, *(own[0][f] for f in ("title", "venue", "year", "topics"))) if own else (False,) + (None,) * 4
        want.append((label.paper_id, label.field, label.annotator, label.labeled_at, *record, cited))
    assert got == sorted(want, key=repr)
