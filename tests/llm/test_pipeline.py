"""The corpus pipeline's stages on small tables with repeated rows and rows without an id or text."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Invented words; ``vile`` marks toxic texts.  Gives the tables' folder and the documents by kind."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abdeiknorstu", k=6)) for _ in range(500)]

    def text(n=40):
        return " ".join(rng.choices(vocabulary, k=n))

    item = text(30)
    kinds = {
        "clean": [(i, text()) for i in range(40)] + [(None, text()), (None, None), (40, ""), (41, None)],
        "toxic": [(i, f"{text(10)} vilest vile {text(10)}") for i in range(100, 120)] + [(None, f"vilest vile {text(5)}")],
        "contaminated": [(200, f"{text()} {item} {text()}"), (None, f"{item} {text()}")],
    }
    kinds["repeated"] = [kinds["clean"][3]]
    kinds["copies"] = [(300, kinds["clean"][5][1]), (301, kinds["clean"][5][1])]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", None, None if t is None else len(t)) for kind in kinds.values() for i, t in kind]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(100 <= i < 120)) for i in [*range(40), *range(100, 118)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder, kinds


def left(spark, stage, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = stage(spark, docs, folder)
    assert found.schema.names == docs.schema.names
    return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=repr)


def rows_of(kinds, *names):
    return sorted((row for name in names for row in kinds[name]), key=repr)


def test_toxic_rows_go_one_by_one(spark, corpus):
    folder, kinds = corpus
    assert left(spark, corpus_pipeline.drop_toxic, folder) == rows_of(kinds, "clean", "contaminated", "repeated", "copies")


def test_contaminated_rows_go_one_by_one(spark, corpus):
    folder, kinds = corpus
    assert left(spark, corpus_pipeline.drop_contaminated, folder) == rows_of(kinds, "clean", "toxic", "repeated", "copies")


def test_one_of_each_group_of_copies_stays(spark, corpus):
    folder, kinds = corpus
    found = left(spark, corpus_pipeline.drop_near_duplicates, folder)
    blank = {(41, None)}  # as empty as document 40
    assert found == [row for row in rows_of(kinds, "clean", "toxic", "contaminated", "repeated") if row not in blank]


def test_row_filters_shuffle_no_text(spark, corpus):
    folder, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_contaminated):
        plan = stage(spark, docs, folder)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan


def test_secrets_are_masked_and_columns_kept(spark, corpus):
    # A made-up credential.
    row = (1, "password: abcdefghijklmnop", "en", "web", 26, "kept", "too")
    docs = spark.createDataFrame([row, row, (None, None, None, None, None, None, None)],
                                 SCHEMA + ", _key string, _rules string")
    found = sorted(map(tuple, corpus_pipeline.mask_secrets(spark, docs, corpus[0]).collect()), key=repr)
    assert found == [(1, "[assign]", "en", "web", 8, "kept", "too")] * 2 + [(None,) * 7]


def test_run_packs_what_the_filters_kept(spark, corpus):
    folder, kinds = corpus
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {i for i, _ in kinds["clean"]} - {41}
    assert {r["doc_id"] for r in pieces} == kept
    spans = sorted((r["sequence_id"], r["offset"], r["length"]) for r in pieces)
    end: dict = {}
    for sequence, offset, length in spans:
        assert offset == end.get(sequence, 0)
        end[sequence] = offset + length
    assert max(end.values()) <= corpus_pipeline.SEQUENCE_TOKENS
