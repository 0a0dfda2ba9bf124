"""How the sources of a corpus differ in their words, language by language.

Words are counted without making a string for each occurrence.  A task joins
the texts of many documents into one buffer and lists where words begin.
These pointers are sorted by the words they point at, eight letters at a
time: pointers that still share all letters so far are sorted again by the
next eight.  Equal words then lie side by side, each run giving a word's
occurrences and documents per source.  Only these sums are shuffled.

Every source's use of a word is a share in parts per thousand million, with
one added to each count of a source and of its language so that unseen words
do not divide by zero; all arithmetic is on whole numbers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Bytes of text whose words are sorted together.
SLICE_BYTES = 8 << 20
#: Table cells (words times sources) compared at once.
CELLS = 1 << 20
SCALE = 1000

# Lower-cases A-Z and keeps a-z and every byte of a non-ASCII character; 0 parts words.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)


class Words(NamedTuple):
    """The words of a buffer: where each one begins, its length and the text it is in."""

    letters: np.ndarray
    start: np.ndarray
    length: np.ndarray
    text: np.ndarray


def find_words(texts: pa.LargeBinaryArray) -> Words:
    """Pointers to the words of all texts over one shared buffer."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    letters = np.append(_LETTERS[raw], np.zeros(8, np.uint8))
    word = letters[:-8] > 0
    edges = offsets[:-1][offsets[:-1] < len(raw)]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    begins[edges] = word[edges]
    ends[:-1] &= ~word[1:]
    inner = edges[edges > 0]
    ends[inner - 1] = word[inner - 1]
    start = np.flatnonzero(begins)
    return Words(letters, start, np.flatnonzero(ends) + 1 - start, np.searchsorted(offsets, start, "right") - 1)


def sort_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """``(order, run)``: the pointers sorted by word, and for each the number of its run of equal words.

    Equal words keep the order of their pointers.
    """
    eight = np.ndarray(max(len(words.letters) - 7, 0), ">u8", words.letters, strides=(1,))
    order = np.arange(len(words.start))
    run = np.zeros(len(order), np.int64)
    tied, depth = order.copy(), 0
    while len(tied):
        pointers = order[tied]
        left = words.length[pointers] - depth
        # Letters behind the word's end count as 0; a shift by all 64 bits gives 0.
        behind = (8 * np.clip(8 - left, 0, 8)).astype(np.uint64)
        keys = eight[words.start[pointers] + depth].astype(np.uint64) >> behind << behind
        by = np.lexsort((keys, run[tied]))
        order[tied], keys, runs = pointers[by], keys[by], run[tied]
        new = np.ones(len(tied), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (runs[1:] != runs[:-1])
        begins = np.append(True, run[1:] != run[:-1])
        begins[tied[new]] = True
        run = np.cumsum(begins)
        tied = tied[left[by] >= 8]
        depth += 8
    return order, run


def _slices(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Rows joined or cut to tables of at most ``most`` bytes of text (a longer text stays whole)."""
    held, size = [], 0
    for batch in batches:
        lengths = np.array(pc.binary_length(batch.column(2)).fill_null(0))
        at = 0
        while at < len(lengths):
            room = np.searchsorted(np.cumsum(lengths[at:]), most - size, "right")
            take = max(int(room), 0 if held else 1)
            if take:
                held.append(batch.slice(at, take))
                size += int(lengths[at:at + take].sum())
                at += take
            if at < len(lengths):
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def source_word_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences and documents of each word, in sums still to be added up.

    ``docs`` has the columns lang, source and text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _slices(batches, SLICE_BYTES):
            table = table.combine_chunks()
            langs, sources = (table.column(i).combine_chunks().dictionary_encode() for i in (0, 1))
            group = np.array(langs.indices, np.int64) * len(sources.dictionary) + np.array(sources.indices)
            by_group = np.argsort(group, kind="stable")
            group = group[by_group]
            words = find_words(table.column(2).take(pa.array(by_group)).combine_chunks().cast(pa.large_binary()))
            if not len(words.start):
                continue
            order, runs = sort_words(words)
            text = words.text[order]
            groups = group[text]
            new = np.ones(len(order), bool)
            new[1:] = (runs[1:] != runs[:-1]) | (groups[1:] != groups[:-1])
            another = new.copy()
            another[1:] |= text[1:] != text[:-1]
            at = np.flatnonzero(new)
            letters = words.letters.tobytes()
            begins = words.start[order[at]]
            terms = [letters[a:b] for a, b in zip(begins.tolist(), (begins + words.length[order[at]]).tolist())]
            yield pa.RecordBatch.from_arrays([
                langs.dictionary.take(pa.array(groups[at] // len(sources.dictionary))),
                sources.dictionary.take(pa.array(groups[at] % len(sources.dictionary))),
                pa.array(terms, pa.binary()).cast(pa.string()),
                pa.array(np.diff(np.append(at, len(order)))),
                pa.array(np.add.reduceat(another.astype(np.int64), at)),
            ], ["lang", "source", "term", "n", "docs"])

    return docs.select("lang", "source", "text").mapInArrow(
        run, "lang string, source string, term string, n long, docs long")


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 2) / (total + 2 * terms))``, exact also where the product exceeds 64 bits."""
    rest, divisor = counts + 2, total + 2 * terms
    share = np.zeros(np.broadcast(rest, divisor).shape, np.int64)
    for _ in range(3):  # three decimal digits at a time, as in long division
        share = share * SCALE + rest * SCALE // divisor
        rest = rest * SCALE % divisor
    return share + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How far two shares of a word differ, in the same unit."""
    return (p - q) ** 2 // (p + q)


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: which sources differ, and by which words.

    Words are runs of letters with A-Z lower-cased; a language keeps those in
    at least ``least_docs`` of its documents.  Part ``pair`` has a row for
    every other source of the language with the distance summed over all kept
    words.  Part ``term`` has the ``top`` words that a source uses more than
    its language does.  Ranks order by value, then item.

    Null columns count as empty texts.  A source without kept words still has
    its pairs; a language with one source has none.  Repeated documents count
    each time.  The table of sources goes to every task: the result has a row
    for every two of them, so it is far smaller than the result.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # One exchange by word serves the sums per source and the sums per language.
    summed = source_word_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = cut_lineage(summed.groupBy("lang", "term").agg(
        F.collect_list("source").alias("sources"), F.collect_list("n").alias("counts"), F.sum("docs").alias("docs"),
    ).where(F.col("docs") >= least_docs).drop("docs"))

    used = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("use")).groupBy(
        "lang", F.col("use.sources").alias("source")).agg(F.sum("use.counts").alias("total"))
    terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    groups = cut_lineage(docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(
        terms, "lang", "left").fillna(0, ["total", "terms"]))
    totals: dict[str, tuple[dict[str, int], np.ndarray, int]] = {}
    by_lang: dict[str, list] = {}
    for row in groups.orderBy("lang", "source").toLocalIterator():
        by_lang.setdefault(row["lang"], []).append(row)
    for lang, rows in by_lang.items():
        totals[lang] = ({r["source"]: i for i, r in enumerate(rows)},
                        np.array([r["total"] for r in rows], np.int64), rows[0]["terms"])
    shared = docs.sparkSession.sparkContext.broadcast(totals)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list] = {}
            for lang, *row in zip(*(c.to_pylist() for c in batch.columns)):
                by_lang.setdefault(lang, []).append(row)
            for lang, rows in by_lang.items():
                places, total, terms = shared.value[lang]
                rows.sort(key=lambda row: row[0].encode())
                step = max(1, CELLS // len(places))
                for at in range(0, len(rows), step):
                    yield from _compared(lang, rows[at:at + step], places, total, terms, top)

    compared = cut_lineage(kept.select("lang", "term", "sources", "counts").mapInArrow(
        compare, "lang string, source string, part string, item string, value long"))
    sums = compared.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where(
        F.col("source") != F.col("item")).join(sums, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), F.asc("item"))
    rank = F.row_number().over(order)
    # Ranked apart, so that tasks drop all but a source's best words before the exchange.
    terms = compared.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top)
    return pairs.withColumn("rank", rank).unionByName(terms)


def _compared(lang: str, rows: list, places: dict[str, int], total: np.ndarray, terms: int,
              top: int) -> Iterator[pa.RecordBatch]:
    """Some words' part of every pair's distance, and each source's ``top`` words among them."""
    names = np.array([name for name, _, _ in rows], object)
    sources = np.array(list(places), object)
    counts = np.zeros((len(sources), len(rows)), np.int64)
    for column, (_, used, n) in enumerate(rows):
        counts[[places[s] for s in used], column] = n
    own = shares(counts, total[:, None], terms)
    whole = shares(counts.sum(axis=0), total.sum(), terms)

    def batch(source, part, items, values):
        return pa.RecordBatch.from_arrays(
            [pa.array([x] * len(items), pa.string()) for x in (lang, source, part)]
            + [pa.array(items, pa.string()), pa.array(values, pa.int64())],
            ["lang", "source", "part", "item", "value"])

    for i, source in enumerate(sources):
        yield batch(source, "pair", np.delete(sources, i), np.delete(distance(own[i], own).sum(axis=1), i))
        typical = np.flatnonzero((counts[i] > 0) & (own[i] > whole))
        values = distance(own[i], whole)[typical]
        best = np.argsort(-values, kind="stable")[:top]
        yield batch(source, "term", names[typical[best]], values[best])
