"""Severity of toxic texts by ordinal regression over sparse word features.

A cumulative-link model gives the chance that a text's severity reaches
each grade.  All grades share one set of feature weights and differ only in
their thresholds, so the chances never cross:

    P(severity >= g) = sigmoid(weights . features - threshold[g])

Features are the words and word beginnings that are much more common in
texts labelled toxic than in others; beginnings catch inflected forms.  The
labels only say toxic or not.  Toxic training texts get grades 1 to 3 by how
many of the features they hold, in equal thirds; other texts get grade 0.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import map_counts, map_rows, utf8, words
from .tokens import Memory

GRADES = 3
#: Most labelled texts that the model is fitted on, chosen by a hash of their keys.
TRAINING_ROWS = 20_000
#: Most features, the ones with the clearest difference first.
FEATURES = 2_000
BEGINNINGS = (4, 5, 6)
#: A feature is in at least so many toxic texts, and so many times as common there as in others.
LEAST_TEXTS = 5
LEAST_RATIO = 8.0
_STEPS = 500
_RATE = 0.1
_SHRINK = 1e-4


class Severity(NamedTuple):
    """A fitted model: a weight per feature, an ascending threshold per grade, and the least score of a toxic text."""

    weights: dict[str, float]
    thresholds: np.ndarray
    toxic_score: float

    def chances(self, score: np.ndarray | float) -> np.ndarray:
        """``P(severity >= g)`` for each grade from 1."""
        return 1 / (1 + np.exp(self.thresholds - np.asarray(score)[..., None]))


def features(word: str) -> list[str]:
    """A word and its beginnings (marked by a hyphen)."""
    return [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) > n)]


def _known(text: bytes, by_word: Memory) -> set[str]:
    """The model's features that a text has."""
    return set().union(*map(by_word.__getitem__, set(words(text))))


def _among(chosen) -> Memory:
    return Memory(lambda word: tuple(f for f in features(word.decode("utf-8", "replace")) if f in chosen))


# ----------------------------------------------------------------------- fitting --

def fit_severity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 toxic: str = "toxic") -> Severity:
    """Fit the model on up to ``TRAINING_ROWS`` labelled texts.

    Rows with a null key or label are ignored.  Without toxic examples the
    model has no features and finds nothing toxic.
    """
    chosen = (labels.where(F.col(toxic).isNotNull() & F.col(key).isNotNull())
              .select(F.col(key).alias("_key"), (F.col(toxic) > 0).alias("toxic"))
              .orderBy(F.xxhash64("_key"), "_key", "toxic").limit(TRAINING_ROWS))
    sample = docs.select(F.col(key).alias("_key"), utf8(text).alias("text")).join(
        F.broadcast(chosen), "_key").select("toxic", "text")

    def count():
        def row(is_toxic, body):
            names = {f for w in set(words(body)) for f in features(w.decode("utf-8", "replace"))}
            return ((f, int(is_toxic), int(not is_toxic)) for f in names)
        return row

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_other = sizes.get(True, 0), sizes.get(False, 0)
    rate, other_rate = F.col("yes") / max(n_toxic, 1), (F.col("no") + 0.5) / (n_other + 1)
    best = map_counts(sample, count).where((F.col("yes") >= LEAST_TEXTS) & (rate >= LEAST_RATIO * other_rate)).orderBy(
        (rate * F.log(rate / other_rate)).desc(), "name").limit(FEATURES)
    names = [r["name"] for r in best.collect()]
    if not names:
        return Severity({}, np.full(GRADES, 20.0), np.inf)
    number = {name: i for i, name in enumerate(names)}

    def present():
        by_word = _among(number)
        return lambda is_toxic, body: [(is_toxic, sorted(number[f] for f in _known(body, by_word)))]

    rows = map_rows(sample, "toxic boolean, features array<int>", present).collect()
    grades = severity_grades([r["toxic"] for r in rows], [len(r["features"]) for r in rows])
    weights, thresholds = fit_ordinal([r["features"] for r in rows], grades, len(names))
    scores = np.array([weights[r["features"]].sum() for r in rows])
    return Severity(dict(zip(names, weights.tolist())), thresholds, best_cut(scores, grades > 0))


def best_cut(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The score that parts toxic texts from others with the fewest errors, halfway between two texts' scores."""
    levels, level = np.unique(scores, return_inverse=True)
    gain = np.bincount(level, np.where(toxic, 1, -1), len(levels))
    best = int(np.argmax(np.append(np.cumsum(gain[::-1])[::-1], 0)))
    edges = np.concatenate([[-np.inf], (levels[1:] + levels[:-1]) / 2, [np.inf]])
    return float(edges[best])


def severity_grades(toxic: list[bool], held: list[int]) -> np.ndarray:
    """0 for other texts; toxic ones by thirds of how many features they hold."""
    toxic, held = np.array(toxic, bool), np.array(held)
    if not toxic.any():
        return np.zeros(len(toxic), int)
    cuts = np.quantile(held[toxic], np.arange(1, GRADES) / GRADES)
    return np.where(toxic, 1 + (held[:, None] > cuts).sum(axis=1), 0)


def fit_ordinal(rows: list[list[int]], grades: np.ndarray, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds with the highest likelihood, by Adam steps over all rows.

    Each threshold is a separate yes-or-no question, "is the grade at least
    g", with shared weights.  Thresholds stay ascending because each is the
    one before plus a positive gap.
    """
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.fromiter((f for r in rows for f in r), int, len(row))
    reached = (grades[:, None] >= np.arange(1, GRADES + 1)).astype(float)
    values = np.concatenate([np.zeros(n_features), [1.0], np.zeros(GRADES - 1)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, _STEPS + 1):
        weights, gaps = values[:n_features], np.exp(values[n_features + 1:])
        thresholds = values[n_features] + np.append(0, np.cumsum(gaps))
        score = np.bincount(row, weights[column], len(rows))
        error = 1 / (1 + np.exp(thresholds - score[:, None])) - reached
        by_threshold = -error.mean(axis=0)
        slope = np.concatenate([
            np.bincount(column, error.sum(axis=1)[row], n_features) / len(rows) + _SHRINK * weights,
            [by_threshold.sum()], np.cumsum(by_threshold[:0:-1])[::-1] * gaps])
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope ** 2 - square)
        values = values - _RATE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-9)
    return values[:n_features], values[n_features] + np.append(0, np.cumsum(np.exp(values[n_features + 1:])))


# ----------------------------------------------------------------------- scoring --

def toxic_severity(docs: DataFrame, model: Severity, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, expected_severity, grade, toxic)`` per row of ``docs``.

    The expected severity is the sum of the chances to reach each grade.  A
    text is toxic from the score that parts the training texts best; its
    grade is then the highest one reached with a chance of one half or more,
    1 at least.  Null and empty texts have no features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value
        by_word = _among(model.weights)

        def row(doc, body):
            score = sum(model.weights[f] for f in sorted(_known(body, by_word)))
            chances = model.chances(score)
            toxic = score >= model.toxic_score
            yield doc, float(chances.sum()), max(1, int((chances >= 0.5).sum())) if toxic else 0, toxic
        return row

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(key, utf8(text)),
                    f"`{key}` {kind}, expected_severity double, grade int, toxic boolean", make)
