"""Learning jobs on the corpus, built on Spark ML and DataFrame joins.

* ``field_classifier``: field of study from title, abstract and topics
  (hashed word counts, multinomial naive Bayes: one aggregation pass), judged on a
  held-out third of the labelled papers.
* ``coauthor_link_prediction``: likely future co-author pairs, scored by
  common co-authors in the history, judged against later papers.
* ``author_disambiguation``: a single author for byline elements with no id
  or several candidate ids.
* ``paper_topic_clustering``: k-means clusters of title and abstract words,
  each named by the most common topic among its labelled papers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, IndexToString, Normalizer, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import slot_ids
from ..sources.corpus import records
from .pairs import top_pairs

TOKEN_PATTERN = r"[^\p{L}\p{N}]+"


def paper_text(recs: DataFrame) -> Column:
    """Title, abstract and topics as one lower-cased text; nulls become empty."""
    return F.lower(F.concat_ws(
        " ", F.coalesce("title", F.lit("")), F.coalesce("paperAbstract", F.lit("")),
        F.array_join(F.coalesce("topics", F.array().cast("array<string>")), " "),
    ))


def resolve_labels(labels: DataFrame) -> DataFrame:
    """One field per labelled paper: the most frequent, ties to the earliest label."""
    per = labels.groupBy("paper_id", "field").agg(
        F.count(F.lit(1)).alias("n"), F.min("labeled_at").alias("first"))
    return per.groupBy("paper_id").agg(
        F.min_by("field", F.struct(-F.col("n"), F.col("first"), F.col("field"))).alias("field"))


def global_rank(df: DataFrame, col: str) -> DataFrame:
    """Adds ``rank`` (0-based position in ascending ``col`` order) without a single-task sort.

    The rows are range-partitioned and sorted by Spark; each row's position
    is its partition's offset plus its position inside the partition.  Only
    one count per partition reaches the driver.
    """
    spark = df.sparkSession
    ordered = df.orderBy(col).withColumn("_mid", F.monotonically_increasing_id()).persist(
        StorageLevel.MEMORY_AND_DISK)
    part = F.shiftright("_mid", 33)
    counts = sorted((r["p"], r["n"]) for r in ordered.groupBy(part.alias("p")).agg(
        F.count(F.lit(1)).alias("n")).collect())
    offsets, acc = [], 0
    for p, n in counts:
        offsets.append((p, acc))
        acc += n
    off = spark.createDataFrame(offsets or [(0, 0)], "p long, offset long")
    return ordered.withColumn("p", part).join(F.broadcast(off), "p").select(
        *df.columns, (F.col("offset") + F.col("_mid") - F.shiftleft(F.col("p"), 33)).alias("rank"))


@dataclass
class ClassifierResult:
    predictions: DataFrame
    held_out_accuracy: float
    majority_baseline: float


def field_classifier(papers: DataFrame, labels: DataFrame, num_features: int = 1 << 16) -> ClassifierResult:
    """Train on two thirds of the labelled papers, report accuracy on the rest, predict all.

    Without a labelled paper there is nothing to learn from, so no paper gets a field.
    """
    recs = records(papers, "title", "paperAbstract", "topics")
    docs = recs.select("id", paper_text(recs).alias("text")).persist(StorageLevel.MEMORY_AND_DISK)
    resolved = resolve_labels(labels).join(docs.select(F.col("id").alias("paper_id")), "paper_id", "left_semi")
    n = resolved.count()
    if not n:
        return ClassifierResult(docs.select("id", F.lit(None).cast("string").alias("field")).limit(0), 0.0, 0.0)
    ranked = global_rank(resolved, "paper_id")
    labelled = ranked.join(docs.withColumnRenamed("id", "paper_id"), "paper_id").select(
        "paper_id", "text", "field", (F.col("rank") < n // 3).alias("held_out"))
    train = labelled.where(~F.col("held_out"))
    test = labelled.where(F.col("held_out"))
    indexer = StringIndexer(inputCol="field", outputCol="label", handleInvalid="keep")
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=TOKEN_PATTERN, minTokenLength=1),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        indexer,
        NaiveBayes(featuresCol="tf", labelCol="label", modelType="multinomial", smoothing=0.1),
    ])
    model = pipeline.fit(train)
    labels_seen = model.stages[2].labels
    to_field = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels_seen)
    scored = to_field.transform(model.transform(test))
    acc_row = scored.agg(F.avg((F.col("predicted") == F.col("field")).cast("double"))).first()[0]
    top_field = train.groupBy("field").count().orderBy(F.col("count").desc(), "field").first()["field"]
    base = test.agg(F.avg((F.col("field") == F.lit(top_field)).cast("double"))).first()[0]
    preds = to_field.transform(model.transform(docs.withColumn("field", F.lit(None).cast("string"))))
    return ClassifierResult(
        predictions=preds.select("id", F.col("predicted").alias("field")),
        held_out_accuracy=float(acc_row or 0.0), majority_baseline=float(base or 0.0),
    )


# ------------------------------------------------------------- link prediction --

@dataclass
class LinkPrediction:
    pairs: DataFrame
    precision: float
    cutoff_year: int


def coauthor_link_prediction(papers: DataFrame, n: int = 100, history_share: float = 0.8) -> LinkPrediction:
    """Top ``n`` author pairs not yet co-authors, by common co-authors in the history.

    The history is the papers up to the year below which ``history_share``
    of dated papers fall; later papers say which predicted pairs did
    co-author.  Common-neighbour counts come from the exact top-pairs
    operator, so no author's whole neighbourhood is paired up.
    """
    recs = records(papers, "year", "authors").where(F.col("year").isNotNull())
    years = recs.approxQuantile("year", [history_share], 0.001)
    cutoff = int(years[0]) if years else 0
    pa = recs.select("id", "year", F.explode(F.array_distinct(slot_ids("authors"))).alias("author_id")).persist(
        StorageLevel.MEMORY_AND_DISK)

    def links(df):
        left = df.select("id", F.col("author_id").alias("a"))
        right = df.select("id", F.col("author_id").alias("b"))
        return left.join(right, "id").where(F.col("a") < F.col("b")).select("a", "b").distinct()

    hist = links(pa.where(F.col("year") <= cutoff)).persist(StorageLevel.MEMORY_AND_DISK)
    neighbours = hist.select(F.col("a").alias("group"), F.col("b").alias("item")).unionByName(
        hist.select(F.col("b").alias("group"), F.col("a").alias("item")))
    top = top_pairs(neighbours, n, exclude=hist).select(
        F.col("a").alias("author_a"), F.col("b").alias("author_b"), F.col("together").alias("common_coauthors"))
    # Check only the n predicted pairs against later papers (a broadcast of
    # n rows) instead of building every later co-author pair.
    later = pa.where(F.col("year") > cutoff).select("id", "author_id")
    hits = (
        later.join(F.broadcast(top.select(F.col("author_a").alias("author_id"), "author_b")), "author_id")
        .join(later.select("id", F.col("author_id").alias("author_b")), ["id", "author_b"], "left_semi")
        .select(F.col("author_id").alias("author_a"), "author_b").distinct()
        .withColumn("hit", F.lit(True))
    )
    scored = top.join(hits, ["author_a", "author_b"], "left").select(
        "author_a", "author_b", "common_coauthors", F.coalesce("hit", F.lit(False)).alias("coauthored_later"))
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    precision = scored.agg(F.avg(F.col("coauthored_later").cast("double"))).first()[0] or 0.0
    return LinkPrediction(pairs=scored, precision=float(precision), cutoff_year=cutoff)


# --------------------------------------------------------- author disambiguation --

def name_key(name: Column) -> Column:
    """Comparable form of a printed name: letters only, lower case, tokens sorted.

    "Gortoshven, Drasel", "DRASEL GORTOSHVEN" and " Drasel  Gortoshven "
    share a key; initials ("D. Gortoshven") do not.
    """
    tokens = F.split(F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}]+", " ")), " ")
    return F.array_join(F.array_sort(F.filter(tokens, lambda t: F.length(t) > 0)), " ")


def author_disambiguation(papers: DataFrame) -> DataFrame:
    """One author per unresolved byline element (no id, or several candidate ids).

    Candidates are the listed ids that are known authors, or, with no
    listed id, the known authors whose name key matches.  A candidate scores
    one point for a matching name key and one per co-author of the paper it
    has worked with before; the best score wins, ties to the smallest id.
    An element without candidates gets a new id derived from its name key,
    so repeated unknown names map to one new author; without a name it is a
    new author of its own.  Output:
    ``(paper_id, position, name, author_id, method)``.
    """
    recs = records(papers, "authors").persist(StorageLevel.MEMORY_AND_DISK)
    elems = recs.select(F.col("id").alias("paper_id"), F.posexplode("authors").alias("position", "a")).select(
        "paper_id", "position", F.col("a")["name"].alias("name"),
        F.filter(F.coalesce(F.col("a")["ids"], F.array().cast("array<string>")), lambda x: x.isNotNull()).alias("ids"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    known = elems.where(F.size("ids") == 1).select("paper_id", F.get("ids", 0).alias("author_id"), "name")
    known_keys = known.select("author_id", name_key(F.col("name")).alias("key")).distinct()
    unresolved = elems.where(F.size("ids") != 1).withColumn("key", name_key(F.coalesce("name", F.lit(""))))
    listed = unresolved.where(F.size("ids") > 1).select(
        "paper_id", "position", "name", "key", F.explode("ids").alias("author_id")
    ).join(known_keys.select("author_id").distinct(), "author_id", "left_semi")
    by_name = unresolved.where((F.size("ids") == 0) & (F.length("key") > 0)).join(
        known_keys, "key").select("paper_id", "position", "name", "key", "author_id")
    cands = listed.unionByName(by_name).distinct()
    name_hit = cands.join(known_keys.withColumn("name_match", F.lit(1)), ["author_id", "key"], "left")
    coauthors = known.select("paper_id", F.col("author_id").alias("other"))
    pairs_known = known.select("paper_id", "author_id").join(coauthors, "paper_id").where(
        F.col("author_id") != F.col("other")).select("author_id", "other").distinct()
    overlap = (
        cands.select("paper_id", "position", "author_id").join(coauthors, "paper_id")
        .join(pairs_known, ["author_id", "other"], "left_semi")
        .groupBy("paper_id", "position", "author_id").agg(F.count(F.lit(1)).alias("overlap"))
    )
    scored = name_hit.join(overlap, ["paper_id", "position", "author_id"], "left").select(
        "paper_id", "position", "name", "author_id",
        (F.coalesce("name_match", F.lit(0)) + F.coalesce("overlap", F.lit(0))).alias("score"),
    )
    best = scored.groupBy("paper_id", "position").agg(
        F.min_by("author_id", F.struct(-F.col("score"), F.col("author_id"))).alias("author_id"),
        F.max("score").alias("score"), F.count(F.lit(1)).alias("n"))
    chosen = unresolved.join(best, ["paper_id", "position"], "left")
    # Without a name there is nothing to tell two people are the same, so each such element is its own author.
    identity = F.when(F.length("key") > 0, F.xxhash64("key")).otherwise(F.xxhash64("paper_id", "position"))
    new_id = F.concat(F.lit("new-"), F.lower(F.hex(identity)))
    return chosen.select(
        "paper_id", "position", "name",
        F.coalesce("author_id", new_id).alias("author_id"),
        F.when(F.col("author_id").isNull(), "new_author")
        .when(F.col("n") == 1, "single_candidate")
        .otherwise("best_score").alias("method"),
    )


# ------------------------------------------------------------- topic clusters --

def paper_topic_clustering(papers: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """``(id, cluster, suggested_topic)``: k-means over TF-IDF of title and abstract words."""
    recs = records(papers, "title", "paperAbstract", "topics")
    docs = recs.select(
        "id", "topics",
        F.lower(F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("paperAbstract", F.lit("")))).alias("text"),
    )
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=TOKEN_PATTERN, minTokenLength=1),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features"),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=30),
    ])
    clustered = pipeline.fit(docs).transform(docs).select("id", "topics", "cluster").persist(
        StorageLevel.MEMORY_AND_DISK)
    topic_votes = (
        clustered.select("cluster", F.explode(F.array_distinct("topics")).alias("topic"))
        .groupBy("cluster", "topic").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("cluster").agg(F.min_by("topic", F.struct(-F.col("n"), F.col("topic"))).alias("suggested_topic"))
    )
    return clustered.join(topic_votes, "cluster", "left").select("id", F.col("cluster").cast("int"), "suggested_topic")
