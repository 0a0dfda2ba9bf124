"""Walk vectors: papers that cite from one pool of papers lie close together."""

import random

import numpy as np
import pytest

from papergraph.operators.walks import citation_walks, paper_walk_vectors

SCHEMA = "id string, outCitations array<string>"


@pytest.fixture(scope="module")
def papers(spark):
    """Three subjects with 12 old papers each, which 25 newer ones cite; and papers with odd lists."""
    rng = random.Random(4)
    rows = []
    for subject in "abc":
        old = [f"{subject}-old-{i}" for i in range(12)]
        rows += [(name, rng.sample(old, 2)) for name in old]
        rows += [(f"{subject}-new-{i}", rng.sample(old, 5) + [None, f"gone-{subject}{i}"]) for i in range(25)]
    rows += [("x-null", None), ("x-empty", []), ("x-self", ["x-self"]), (None, ["a-old-1"])]
    return spark.createDataFrame(rows + rows[:5], SCHEMA).cache()


def test_nearest_papers_share_the_subject(papers):
    rows = paper_walk_vectors(papers).collect()
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids)) == 3 * 37 + 3
    vectors = np.array([r["vector"] for r in rows])
    assert vectors.shape[1] == 64 and np.allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-5)
    near = vectors @ vectors.T
    np.fill_diagonal(near, -1)
    new = [i for i, name in enumerate(ids) if "-new-" in name]
    assert np.mean([ids[near[i].argmax()][0] == ids[i][0] for i in new]) >= 0.95


def test_walks_follow_citations(spark, papers):
    lists = {r["id"]: [c for c in r["outCitations"] or [] if c] for r in papers.collect() if r["id"]}
    names = {*lists, *(c for cited in lists.values() for c in cited)}
    from pyspark.sql import functions as F
    hashed = spark.createDataFrame([(n,) for n in names], "name string").withColumn("visited", F.xxhash64("name"))
    visits = citation_walks(papers, walks=7, steps=2).join(hashed, "visited").collect()
    assert {r["id"] for r in visits} == set(lists)
    for r in visits:
        once = lists[r["id"]]
        assert r["name"] in {r["id"], *once, *(c for o in once for c in lists.get(o, []))}
    own = {r["id"]: r["visits"] for r in visits if r["id"] == r["name"]}
    assert own["x-null"] == own["x-empty"] == 7 and own["x-self"] == 21


def test_no_papers_no_vectors(spark):
    assert paper_walk_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_walks_are_taken_once_and_travel_as_numbers(papers, capsys):
    """Vectors come from a stored table of visits; no text is sent around but the ids of the result."""
    paper_walk_vectors(papers).explain()
    plan = capsys.readouterr().out
    assert "array_append" not in plan and "explode" not in plan and plan.count("Exchange") <= 6
