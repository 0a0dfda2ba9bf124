"""Packing token sequences: whole documents laid into training sequences of a fixed length.

Documents are cut only where they exceed one sequence.  The plan is made
from the histogram of piece lengths, whose size is bounded by the sequence
length, never from the pieces themselves:

1. list patterns of two or three lengths that fill a sequence exactly;
2. fit how often each pattern repeats by non-negative least squares, so
   that together they use up the histogram, and round;
3. pack what is left over best-fit, one pattern of lengths at a time.

Each piece then finds its place from its rank among the pieces of its own
length.  Ranks are counted per (length, partition) and offset by the counts
of earlier partitions, so a length that a third of all pieces have is still
ranked by many tasks.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .text import map_rows, utf8
from .tokens import encoder, read_rules

END_OF_DOCUMENT = b"\0\0\0\0"
#: Middle lengths tried with each longest length when listing patterns of three.
MIDDLES = 16
_FIT_ROUNDS = 400


class Pattern(NamedTuple):
    """Sequences filled alike: ``repeats`` sequences with ``lengths`` = ((length, times), ...)."""

    lengths: tuple[tuple[int, int], ...]
    repeats: int


# ----------------------------------------------------------------------- plan --

def exact_patterns(counts: np.ndarray) -> np.ndarray:
    """Triples of present lengths that sum to the capacity; a last 0 marks a pair.

    ``counts[n]`` is the number of pieces of length ``n``; the capacity is
    its last index.  The middle length runs over quantiles of the pieces.
    """
    capacity = len(counts) - 1
    present = np.flatnonzero(counts[:-1])
    if not len(present):
        return np.empty((0, 3), int)
    share = np.cumsum(counts[present]) / counts[present].sum()
    middle = np.unique(np.append(present[np.searchsorted(share, (np.arange(MIDDLES) + 0.5) / MIDDLES)], 0))
    a, b = (g.ravel() for g in np.meshgrid(present, middle, indexing="ij"))
    c = capacity - a - b
    fits = (c > 0) & (counts[np.maximum(c, 0)] > 0)
    return np.unique(np.sort(np.stack([a, b, c], axis=1)[fits], axis=1)[:, ::-1], axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative repeats ``x`` minimising ``|A x - counts|``, column ``i`` of A being pattern ``i``'s lengths.

    Accelerated projected gradient steps; length 0 is padding and weighs nothing.
    """
    target = counts.astype(float)
    target[0] = 0

    def used(x):
        total = np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), len(counts))
        total[0] = 0
        return total

    bound = used(np.ones(len(patterns))).max() * patterns.shape[1]
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(_FIT_ROUNDS):
        new = np.maximum(0, y - (used(y) - target)[patterns].sum(axis=1) / bound)
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        y, x, t = new + (t - 1) / t_new * (new - x), new, t_new
    return x


def plan_patterns(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that together hold every piece of the histogram exactly once."""
    counts = np.zeros(capacity + 1, int)
    for length, n in histogram.items():
        counts[length] = n
    plan = []
    candidates = exact_patterns(counts)
    if len(candidates):
        repeats = np.rint(fit_repeats(candidates, counts)).astype(int)
        for i in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            lengths = Counter(int(n) for n in candidates[i] if n)
            times = min(int(repeats[i]), *(int(counts[n]) // k for n, k in lengths.items()))
            if times:
                plan.append(_take(lengths, times, counts))
    return plan + _best_fit(counts)


def _take(lengths: Counter, repeats: int, counts: np.ndarray) -> Pattern:
    for n, k in lengths.items():
        counts[n] -= k * repeats
    return Pattern(tuple(sorted(lengths.items(), reverse=True)), repeats)


def _best_fit(counts: np.ndarray) -> list[Pattern]:
    """Pack the rest: the longest piece first, then always the longest that still fits."""
    capacity = len(counts) - 1
    plan = []
    present = np.flatnonzero(counts).tolist()
    while present:
        lengths: Counter = Counter()
        room, last = capacity, len(present)
        while room and (last := bisect_right(present, room, 0, last)):
            n = present[last - 1]
            lengths[n] = min(room // n, int(counts[n]))
            room -= n * lengths[n]
            last -= 1
        plan.append(_take(lengths, min(int(counts[n]) // k for n, k in lengths.items()), counts))
        present = [n for n in present if counts[n]]
    return plan


class Slots:
    """Looks up the place of the piece with a given length and rank."""

    def __init__(self, plan: list[Pattern]):
        rows, taken, sequence = [], Counter(), 0
        for lengths, repeats in plan:
            offset = 0
            for n, k in lengths:
                rows.append((n, taken[n], sequence, offset, k))
                taken[n] += k * repeats
                offset += n * k
            sequence += repeats
        rows.sort()
        self.length, self.first, self.sequence, self.offset, self.times = np.array(rows, np.int64).reshape(-1, 5).T
        # Rows are sorted by length, then first rank; per length, where its rows begin.
        self.begins = np.searchsorted(self.length, np.arange((self.length.max() if rows else 0) + 2))

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(sequence, offset)`` of each piece."""
        row = np.empty(len(length), int)
        for n in np.unique(length):
            own = length == n
            low, high = self.begins[n], self.begins[n + 1]
            row[own] = low + np.searchsorted(self.first[low:high], rank[own], "right") - 1
        nth = rank - self.first[row]
        return self.sequence[row] + nth // self.times[row], self.offset[row] + nth % self.times[row] * length


# ----------------------------------------------------------------------- jobs --

def token_pieces(docs: DataFrame, capacity: int = 2048, tokenizer_file: str | None = None,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, piece, start, length, ids_crc32)``: every document's ids and an end token 0, cut at ``capacity``.

    A null text counts as empty and yields the end token alone.
    """
    rules = read_rules(tokenizer_file)

    def make():
        own = encoder(rules)

        def row(doc, body):
            ids = own.ids(body) + END_OF_DOCUMENT
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at:at + 4 * capacity]
                yield doc, piece, at // 4, len(part) // 4, zlib.crc32(part)
        return row

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(key, utf8(text)),
                    f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long", make)


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` where each one lies.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; its other columns
    are kept.  Repeated rows are separate pieces.
    """
    columns = pieces.columns
    # Ranks and the plan must see the same rows in the same partitions, also after a retry.
    numbered = cut_lineage(pieces).withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id())
    per_part = numbered.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    histogram = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = pieces.sparkSession.sparkContext.broadcast(Slots(plan_patterns(histogram, capacity)))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1
    ranked = numbered.withColumn("_rank", rank).join(before, ["length", "_part"]).select(
        *columns, (F.col("_rank") + F.col("_before")).alias("_rank"))

    def run(batches):
        for batch in batches:
            length, ranks = (batch.column(batch.schema.names.index(c)).to_numpy() for c in ("length", "_rank"))
            sequence, offset = slots.value.place(length, ranks)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(offset)], [*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(run, f"{schema}, sequence_id long, offset long")
