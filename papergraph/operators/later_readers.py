"""Counts, for every paper, the later papers that cite it or one of its references.

Much-cited references have too many readers to list them for each paper that
cites them, and sketches of these readers are too large to send there.
Instead the papers are dealt into blocks and the readers into slices, and each
pair of a block and a slice meets in one task as plain reference lists.  The
counts of the slices add up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Readers are dealt into this many slices by the low bits of a hash.
SLICES = 16
#: Papers in a block; more of them travel in fewer copies and take more memory.
BLOCK = 1_500_000
#: Registers in a slice: 16 * 256 in all, a standard error of 1.6%.
_REGISTERS = 256
#: A slice with up to this many readers per reference is counted exactly.  Of 100 readers a slice gets 6.
_FEW = 40
#: Papers handled at once within a task.
_BATCH = 10_000


def later_readers(lists: DataFrame) -> DataFrame:
    """``(no, alone, along, reached)`` from ``lists (no, year, hash, references)``, for papers with later readers.

    ``references`` holds the numbers ``no`` of cited papers.  Of the later
    papers that cite a paper, ``alone`` cite none of its references and
    ``along`` cite some, both exact.  ``reached`` are all that cite the paper
    or a reference: exact where they are few, else estimated.
    """
    blocks = -(-lists.count() // BLOCK) or 1
    cited = lists.select(
        F.pmod("hash", F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice"),
        "no", "year", "references")
    readers = lists.where(F.size("references") > 0).select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.pmod("hash", F.lit(SLICES)).cast("int").alias("slice"),
        "hash", "year", "references")
    keys = "block", "slice"
    return cited.groupBy(*keys).cogroup(readers.groupBy(*keys)).applyInArrow(
        _meet, "no long, alone long, along long, reached double").groupBy("no").agg(
        F.sum("alone").alias("alone"), F.sum("along").alias("along"), F.round(F.sum("reached")).cast("long").alias("reached"))


def _by_year(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Years, newest first, with the column ``name``, the lengths of the reference lists and the lists in a row."""
    table = table.sort_by([("year", "descending")]).combine_chunks()
    lists = table["references"].combine_chunks()
    return (table["year"].to_numpy(), table[name].to_numpy(),
            lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), lists.flatten().to_numpy(zero_copy_only=False))


def _places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, ``length`` of them, in a row."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def _meet(papers: pa.Table, readers: pa.Table) -> pa.Table:
    """The counts of one slice of readers for one block of papers."""
    found = []
    if papers.num_rows and readers.num_rows:
        year, no, size, cites = _by_year(papers, "no")
        read_year, code, read_size, read = _by_year(readers, "hash")
        # Papers without a reader in this slice drop out; the others get small numbers.
        names, read = np.unique(read, return_inverse=True)
        owner = np.repeat(np.arange(len(no)), size)
        everything = np.concatenate([no, cites])
        number = np.minimum(np.searchsorted(names, everything), len(names) - 1)
        number[names[number] != everything] = -1
        own, number = number[:len(no)], number[len(no):]
        owner, cites = owner[number >= 0], number[number >= 0]
        begin = np.searchsorted(owner, np.arange(len(no) + 1))

        reader = np.repeat(np.arange(len(code)), read_size)
        links = np.sort(reader * len(names) + read)
        by_paper = reader[np.argsort(read, kind="stable")]
        first = np.cumsum(np.bincount(read, minlength=len(names))) - np.bincount(read, minlength=len(names))
        registers = _Registers(len(names), code)
        seen = np.zeros(len(names), np.int64)
        added = 0
        for a in _batches(year):
            # Readers of later years are added before the papers of a year are counted.
            upto = np.searchsorted(-read_year, -year[a.start], side="left")
            if upto > added:
                new = slice(*np.searchsorted(reader, [added, upto]))
                registers.add(read[new], reader[new])
                seen += np.bincount(read[new], minlength=len(names))
                added = upto
            if added:
                found.append(_count(a, no, own, cites, begin, seen, first, by_paper, links, registers))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, t) for t in ("i8", "i8", "i8", "f8")]
    return pa.table(dict(zip(("no", "alone", "along", "reached"), columns)))


def _batches(year: np.ndarray):
    """Slices of papers of one year each."""
    edges = [0, *np.flatnonzero(np.diff(year)) + 1, len(year)]
    for a, b in zip(edges, edges[1:]):
        for at in range(a, b, _BATCH):
            yield slice(at, min(b, at + _BATCH))


def _count(batch, no, own, cites, begin, seen, first, by_paper, links, registers):
    no, own = no[batch], own[batch]
    start, size = begin[batch], begin[batch.start + 1:batch.stop + 1] - begin[batch]

    # Those who cite the paper itself, looked up with its references one after the other.
    direct = np.where(own >= 0, seen[own], 0)
    paper = np.repeat(np.arange(len(no)), direct)
    reader = by_paper[_places(first[own], direct)]
    along, place = np.zeros(len(no), np.int64), 0
    while len(paper):
        more = size[paper] > place
        paper, reader = paper[more], reader[more]
        link = reader * len(seen) + cites[start[paper] + place]
        at = np.minimum(np.searchsorted(links, link), len(links) - 1)
        hit = links[at] == link
        along += np.bincount(paper[hit], minlength=len(no))
        paper, reader, place = paper[~hit], reader[~hit], place + 1

    # All who cite the paper or a reference.
    paper = np.concatenate([np.repeat(np.arange(len(no)), size), np.flatnonzero(own >= 0)])
    source = np.concatenate([cites[_places(start, size)], own[own >= 0]])
    paper, source = paper[seen[source] > 0], source[seen[source] > 0]
    order = np.argsort(paper, kind="stable")
    paper, source = paper[order], source[order]
    lists = np.bincount(paper, minlength=len(no))
    few = np.bincount(paper, seen[source], len(no)) <= _FEW * lists
    reached = np.zeros(len(no))
    exact = few[paper]
    each = np.repeat(paper[exact], seen[source[exact]])
    pairs = np.unique(each * len(registers.register) + by_paper[_places(first[source[exact]], seen[source[exact]])])
    reached += np.bincount(pairs // len(registers.register), minlength=len(no))
    if not few.all():
        reached[~few] = registers.estimate(source[~exact], lists[~few])
    kept = reached > 0
    return no[kept], (direct - along)[kept], along[kept], reached[kept]


class _Registers:
    """HyperLogLog registers of the readers of each paper, with Ertl's estimator ("New cardinality estimation
    algorithms for HyperLogLog sketches", 2017), which needs no correction tables."""

    def __init__(self, papers: int, code: np.ndarray):
        bits = code.astype(np.int64).view(np.uint64) >> np.uint64(4)
        self.register = (bits % np.uint64(_REGISTERS)).astype(np.int64)
        rest = (bits >> np.uint64(8)) | np.uint64(1 << 52)
        self.rank = (np.log2((rest & (~rest + np.uint64(1))).astype(float)) + 1).astype(np.uint8)
        self.highest = np.zeros((papers, _REGISTERS), np.uint8)
        empty = np.arange(_REGISTERS + 1) / _REGISTERS
        self.of_empty, power = empty.copy(), empty[:-1].copy()
        for k in range(30):
            power *= power
            self.of_empty[:-1] += power * 2.0 ** k
        self.of_empty[-1] = np.inf

    def add(self, papers: np.ndarray, readers: np.ndarray) -> None:
        # In ascending order of rank the highest one is written last.
        order = np.argsort(self.rank[readers], kind="stable")
        place = papers[order] * _REGISTERS + self.register[readers[order]]
        flat = self.highest.reshape(-1)
        flat[place] = np.maximum(flat[place], self.rank[readers[order]])

    def estimate(self, papers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How many readers each run of ``sizes`` papers has together."""
        best = np.maximum.reduceat(self.highest[papers], np.cumsum(sizes) - sizes, axis=0)
        share = np.ldexp(np.float32(1), -np.arange(64)).astype(np.float32)
        share[0] = 0
        z = share[best].sum(axis=1) + _REGISTERS * self.of_empty[(best == 0).sum(axis=1)]
        return _REGISTERS ** 2 / (2 * np.log(2) * z) / (1 + 1.079 / _REGISTERS)
