"""Benchmark passages inside documents, found with Wu-Manber multi-pattern search over words.

Every run of ``window`` consecutive words of a benchmark item is a pattern
(an item with fewer words is one pattern).  The search looks at the block
of two words that would end a pattern.  A table says how far the search may
jump from each block; a block that no pattern holds lets it skip nearly a
whole window.  A block that ends a pattern selects the few patterns with
that end and the same first and middle words, which are compared in full.
"""

from __future__ import annotations

import uuid
from array import array
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import map_rows, utf8, words

WINDOW = 10
#: Benchmark text that one search may hold (about 25 times that in memory while it is built); a larger benchmark is
#: searched in several blocks.
BLOCK_BYTES = 16 << 20

_SPANS = "spans array<struct<start:long,end:long,item:string>>"


class PassageSearch:
    """Finds all places of the ``length``-word patterns of ``(item, words)`` pairs.

    Patterns are kept as places in the items' joined words, and both tables
    are arrays over hashes.  The search so takes a few times the memory of
    the items' text.  Blocks that share a place in the first table only make
    a jump shorter; equal bytes decide what is found.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], length: int):
        self.length = length
        self.block = min(2, length)
        total = sum(len(own) for _, own in items)
        self.shift_mask = (1 << max(10, (8 * total).bit_length())) - 1
        self.shift = bytearray([min(length - self.block + 1, 255)]) * (self.shift_mask + 1)
        self.bucket_mask = (1 << max(10, total.bit_length())) - 1
        self.names = [item for item, _ in items]
        self.firsts = array("Q")
        self.joined = b"".join(b" ".join(own) + b" " for _, own in items)
        buckets, places, at = array("Q"), array("Q"), 0
        for _, own in items:
            self.firsts.append(at)
            for end in range(self.block, len(own) + 1):
                slot = hash((own[end - self.block], own[end - 1])) & self.shift_mask
                self.shift[slot] = min(self.shift[slot], max(0, length - end))
                if end >= length:
                    buckets.append(self._bucket(own, end - length, end))
                    places.append(at)
                    at += len(own[end - length]) + 1
            at += sum(len(word) + 1 for word in own[len(own) - length + 1:])
        chosen = np.frombuffer(buckets, np.uint64).astype(np.int64)
        self.places = np.frombuffer(places, np.uint64)[np.argsort(chosen, kind="stable")]
        self.starts = np.zeros(self.bucket_mask + 2, np.uint32)
        np.cumsum(np.bincount(chosen, minlength=self.bucket_mask + 1), out=self.starts[1:])

    def _bucket(self, text: list[bytes], start: int, end: int) -> int:
        """Where patterns with this last block, first word and middle word are listed."""
        return hash((text[start], text[start + self.length // 2], text[end - self.block], text[end - 1])) & self.bucket_mask

    def find(self, text: list[bytes]) -> Iterator[tuple[int, list[str]]]:
        """``(start, items)`` of every occurrence, in order."""
        length, block, shift, mask, end = self.length, self.block, self.shift, self.shift_mask, self.length
        while end <= len(text):
            step = shift[hash((text[end - block], text[end - 1])) & mask]
            if step:
                end += step
                continue
            items = self._items(text, end - length, end)
            if items:
                yield end - length, items
            end += 1

    def _items(self, text: list[bytes], start: int, end: int) -> list[str]:
        """The items that hold the words from ``start`` to ``end``."""
        bucket = self._bucket(text, start, end)
        low, high = self.starts[bucket], self.starts[bucket + 1]
        if low == high:
            return []
        passage = b" ".join(text[start:end]) + b" "
        return sorted({self.names[bisect_right(self.firsts, place) - 1] for place in self.places[low:high].tolist()
                       if self.joined.startswith(passage, place)})


def item_patterns(items: list[tuple[str, bytes]], window: int = WINDOW) -> list[PassageSearch]:
    """One search per pattern length: ``window``, and each length of the shorter items."""
    by_length: dict = defaultdict(list)
    for item, text in items:
        own = words(text)
        if own:
            by_length[min(window, len(own))].append((item, own))
    return [PassageSearch(by_length.pop(length), length) for length in sorted(by_length)]


_latest: dict[str, list[PassageSearch]] = {}


def _kept_patterns(name: str, items: Broadcast, window: int) -> list[PassageSearch]:
    """The searches of a benchmark, built once per Python worker; those of an earlier one are let go."""
    if name not in _latest:
        _latest.clear()
        _latest[name] = item_patterns(items.value, window)
    return _latest[name]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, key: str = "doc_id",
                       text: str = "text", item_key: str = "item_id") -> DataFrame:
    """``(key, n_words, spans)``: where each document repeats a benchmark pattern, as word positions and the item.

    Overlapping patterns of one item are joined into one span.  Null and
    empty texts have no words; items with a null key are not searched.  The
    key may be any column, a struct of the whole row too; repeated rows give
    repeated results while the benchmark fits one block.
    """
    items = benchmark.where(F.col(item_key).isNotNull()).select(F.col(item_key).cast("string").alias("item"),
                                                                utf8(text).alias("body"))
    size = items.agg(F.sum(F.length("body"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = [_search(docs, items.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == b), window, key, text)
             for b in range(blocks)]
    if blocks == 1:
        return found[0].drop("_text")
    # Equal rows have equal spans, so one search result per (key, text) serves all of them.
    merged = found[0]
    for other in found[1:]:
        merged = merged.unionByName(other)
    merged = merged.dropDuplicates().groupBy(F.struct(key, "_text").alias("_row")).agg(
        F.flatten(F.collect_list("spans")).alias("spans"))
    rows = found[0].select(F.struct(key, "_text").alias("_row"), key, "n_words")
    return rows.join(merged, rows["_row"].eqNullSafe(merged["_row"])).select(key, "n_words", "spans")


def _search(docs: DataFrame, items: DataFrame, window: int, key: str, text: str) -> DataFrame:
    rows = [(r["item"], bytes(r["body"])) for r in items.collect()]
    shared, name = docs.sparkSession.sparkContext.broadcast(rows), uuid.uuid4().hex

    def make():
        searches = _kept_patterns(name, shared, window)

        def row(doc, digest, body):
            own = words(body)
            spans: dict[str, list[list[int]]] = {}
            for search in searches:
                for start, names in search.find(own):
                    for item in names:
                        held = spans.setdefault(item, [])
                        if held and start <= held[-1][1] and start >= held[-1][0]:
                            held[-1][1] = max(held[-1][1], start + search.length)
                        else:
                            held.append([start, start + search.length])
            yield doc, digest, len(own), [
                {"start": a, "end": b, "item": item} for item, held in spans.items() for a, b in held]
        return row

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(key, F.xxhash64(text), utf8(text)),
                    f"`{key}` {kind}, _text long, n_words long, {_SPANS}", make)


def covered_words(spans: str = "spans"):
    """How many words lie inside any span."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        F.array_sort(spans), start,
        lambda a, s: F.struct(
            F.greatest(a["end"], s["end"]).alias("end"),
            (a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n")),
        lambda a: a["n"])
