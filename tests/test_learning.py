"""Learning jobs: held-out quality and the shape of their outputs."""

from pyspark.sql import functions as F

from papergraph.operators import learning
from papergraph.sources.corpus import read_papers, read_table
from tests.compare import data_dir


def test_field_classifier_quality(spark):
    folder = data_dir("sf0.01")
    res = learning.field_classifier(read_papers(spark, folder), read_table(spark, folder, "field_labels"))
    assert res.held_out_accuracy >= 0.8
    assert res.held_out_accuracy >= res.majority_baseline + 0.3
    preds = res.predictions
    assert preds.count() == read_papers(spark, folder).select("id").distinct().count()
    assert preds.where(F.col("field").isNull()).count() == 0


def test_global_rank_is_dense(spark):
    df = spark.range(0, 1000).select(F.format_string("%04d", (F.col("id") * 7919) % 1000).alias("k")).repartition(7)
    ranks = {r.k: r.rank for r in learning.global_rank(df, "k").collect()}
    assert ranks == {f"{i:04d}": i for i in range(1000)}


def test_link_prediction_excludes_existing_pairs(spark):
    papers = read_papers(spark, data_dir("sf0.01"))
    rows = learning.coauthor_link_prediction(papers, n=20).pairs.collect()
    assert len(rows) == 20 and all(r.author_a < r.author_b for r in rows)
    dated = papers.select("id", "year", "authors").where("year is not null").distinct().collect()
    # Pairs that wrote together in the first half of the years are in any history of 80%.
    middle = sorted(p["year"] for p in dated)[len(dated) // 2]
    together = set()
    for p in dated:
        if p["year"] <= middle:
            ids = {a["ids"][0] for a in p["authors"] or [] if a["ids"] and len(a["ids"]) == 1}
            together |= {(a, b) for a in ids for b in ids if a < b}
    assert together and not together & {(r.author_a, r.author_b) for r in rows}


def test_disambiguation_covers_unresolved_slots(spark):
    papers = read_papers(spark, data_dir("odd"))
    out = learning.author_disambiguation(papers)
    unresolved = (
        papers.select("id", "authors").distinct()
        .select(F.explode("authors").alias("a"))
        .where(F.size(F.filter(F.coalesce(F.col("a.ids"), F.array()), lambda x: x.isNotNull())) != 1)
        .count()
    )
    assert out.count() == unresolved
    assert out.where(F.col("author_id").isNull()).count() == 0


def test_topic_clustering_labels_every_paper(spark):
    papers = read_papers(spark, data_dir("sf0.001"))
    out = learning.paper_topic_clustering(papers, k=5)
    assert out.count() == papers.select("id").distinct().count()
    assert 1 < out.select("cluster").distinct().count() <= 5


def test_disambiguation_worked_example(spark):
    # Bylines made up for the test.
    from papergraph.sources.schema import PAPER
    from tests.fixtures import _a, _p
    rows = [
        _p("q1", "T", "V", [_a(["a1"], "Ann Lee"), _a(["a2"], "Bo Park")], [], []),
        _p("q2", "T", "V", [_a(["a1"], "Lee, Ann"), _a(["a3"], "Cy Ro")], [], []),
        # two candidate ids, only a2 is a known author
        _p("q3", "T", "V", [_a(["a2", "zz"], "Bo Park")], [], []),
        # no id, name matches a1 by key; co-author a2 has worked with a1
        _p("q4", "T", "V", [_a([], "ANN  LEE"), _a(["a2"], "Bo Park")], [], []),
        # no id and an unknown name, twice: one new author for both
        _p("q5", "T", "V", [_a([], "Dee Nu")], [], []),
        _p("q6", "T", "V", [_a(None, "Nu, Dee")], [], []),
    ]
    out = {(r.paper_id, r.position): r for r in learning.author_disambiguation(
        spark.createDataFrame(rows, PAPER)).collect()}
    assert set(out) == {("q3", 0), ("q4", 0), ("q5", 0), ("q6", 0)}
    assert out[("q3", 0)].author_id == "a2" and out[("q3", 0)].method == "single_candidate"
    assert out[("q4", 0)].author_id == "a1"
    assert out[("q5", 0)].author_id == out[("q6", 0)].author_id
    assert out[("q5", 0)].author_id.startswith("new-") and out[("q5", 0)].method == "new_author"


def test_no_papers_give_no_predictions(spark):
    from papergraph.sources.schema import PAPER
    papers = spark.createDataFrame([], PAPER)
    labels = spark.createDataFrame([], "paper_id string, field string, annotator string, labeled_at timestamp")
    assert learning.field_classifier(papers, labels).predictions.count() == 0
    assert learning.coauthor_link_prediction(papers).pairs.count() == 0
