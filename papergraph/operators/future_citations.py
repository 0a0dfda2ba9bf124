"""Papers ranked by the citations they can still expect, learned from the corpus's own past."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import cited_ids
from ..functions.skew import hot_keys, salted_lookup
from ..session import saved
from ..sources.corpus import has_venue, records
from .leaderboards import citation_counts
from .rank_studies import rank_correlation

#: What the model may look at.  The first always counts; the others only where they make it more exact.
FEATURES = ("citations", "last_year", "last_3_years", "last_5_years", "age", "references", "venue_citations")
#: By how much another feature must lower the error on papers that were not used to fit.
LEAST_GAIN = 0.01


def _features(recs: DataFrame, year: int) -> DataFrame:
    """``(id, FEATURES...)`` of all ``recs``, none of them after ``year``, on a logarithmic scale."""
    cited = recs.select("year", F.explode(cited_ids("outCitations")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("citations"),
        *(F.count_if(F.col("year") > year - n).alias(name)
          for n, name in ((1, "last_year"), (3, "last_3_years"), (5, "last_5_years"))))
    known = saved(recs.select("id", F.when(has_venue("venue"), F.col("venue")).alias("venue"),
                              (year - F.col("year")).alias("age"), F.size(cited_ids("outCitations")).alias("references"),
                              ).join(cited, "id", "left").na.fill(0))
    venues = known.where(F.col("venue").isNotNull()).groupBy("venue").agg(F.avg("citations").alias("venue_citations"))
    every = salted_lookup(known, venues, "venue", hot_keys(known, "venue"), "id").na.fill(0)
    return every.select("id", *(F.log1p(F.col(name).cast("double")).alias(name) for name in FEATURES))


def _moments(examples: DataFrame) -> list[np.ndarray]:
    """Sums of products of all columns (a constant, the features, the target) over two halves of the papers."""
    names = [F.lit(1.0), *map(F.col, FEATURES), F.col("target")]
    size = len(names)
    sums = [F.sum(names[i] * names[j]) for i in range(size) for j in range(size)]
    found = examples.groupBy(F.pmod(F.xxhash64("id"), F.lit(2)).alias("half")).agg(F.array(*sums).alias("sums")).collect()
    halves = {row["half"]: np.array(row["sums"]).reshape(size, size) for row in found}
    return [halves.get(h, np.zeros((size, size))) for h in (0, 1)]


def _fit(moments: np.ndarray, chosen: list[int]) -> np.ndarray:
    """Least-squares weights of the constant and the ``chosen`` features; the others get 0."""
    used = [0, *chosen]
    weights = np.zeros(len(FEATURES) + 1)
    weights[used] = np.linalg.lstsq(moments[np.ix_(used, used)], moments[used, -1], rcond=1e-9)[0]
    return weights


def _choose(halves: list[np.ndarray]) -> np.ndarray:
    """Weights of the features that help: each is judged on the half of the papers it was not fitted on."""
    def error(chosen: list[int]) -> float:
        total = 0.0
        for fitted, held_out in (halves, halves[::-1]):
            w = np.append(_fit(fitted, chosen), -1.0)
            total += float(w @ held_out @ w)
        return total

    chosen, best = [1], error([1])
    while len(chosen) < len(FEATURES):
        tried = min((error([*chosen, f]), f) for f in range(1, len(FEATURES) + 1) if f not in chosen)
        if tried[0] >= best * (1 - LEAST_GAIN):
            break
        best = tried[0]
        chosen.append(tried[1])
    weights = _fit(sum(halves), chosen)
    if not np.abs(weights[1:]).max() > 1e-9:
        weights[1] = 1.0
    return weights


def future_citation_rank(papers: DataFrame, cutoff: int = 2020, ahead: int = 5) -> DataFrame:
    """``(id, score)``: the citations that each record up to year ``cutoff`` can expect in the next ``ahead`` years.

    The model goes back ``ahead`` years, looks at the papers of that time and
    learns which of their features foretold the citations they got since.
    Then it applies that to the papers of today.  Records after ``cutoff`` or
    without a year are not looked at.  Where the past tells nothing (no paper
    that old was cited since), the score follows the citations so far.
    """
    past = saved(records(papers, "year", "venue", "outCitations").where(F.col("year") <= cutoff))
    then = past.where(F.col("year") <= cutoff - ahead)
    since = citation_counts(past.where(F.col("year") > cutoff - ahead))
    examples = _features(then, cutoff - ahead).join(since.withColumnRenamed("citations", "since"), "id", "left").withColumn(
        "target", F.log1p(F.coalesce("since", F.lit(0)).cast("double")))
    weights = _choose(_moments(examples))
    return _features(past, cutoff).select("id", _expected(weights).alias("score"))


def _expected(weights: np.ndarray) -> Column:
    total = F.lit(float(weights[0]))
    for weight, name in zip(weights[1:], FEATURES):
        if weight:
            total = total + float(weight) * F.col(name)
    return F.expm1(total)


def score_correlation(scores: DataFrame, papers: DataFrame, cutoff: int = 2020) -> DataFrame:
    """``(model, papers, correlation)`` of ``(id, score)`` with later citations, as ``rank_model_backtest`` reports it."""
    later = citation_counts(records(papers, "year", "outCitations").where(F.col("year") > cutoff))
    pairs = scores.join(later, "id", "left").select(
        F.lit("future_citations").alias("model"), F.round("score", 6).alias("score"),
        F.coalesce("citations", F.lit(0)).alias("later"))
    return rank_correlation(pairs, "model", "score", "later").select("model", F.col("rows").alias("papers"), "correlation")
