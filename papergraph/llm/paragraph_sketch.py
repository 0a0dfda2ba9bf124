"""Which passages differ between two versions of a text, from invertible Bloom lookup tables.

Passages are paragraphs and sentences, and long ones are cut further at
places that the characters there decide.  So what an edit leaves alone is
cut alike in both versions, also in a text without any line break.

A text's table adds the digest of each passage to three cells.  Taking one
version's table from the other's cancels what they share.  Cells left with a
single digest give it away; taking that digest out of its other cells frees
more ("peeling"), until all differing digests are known.  If peeling gets
stuck the table was too small, and both versions are tabled again at twice
the size.

Small tables of this kind also serve as fingerprints: equal texts have
equal ones, and their size is bounded.  Two stored ones can be subtracted and
peeled without the texts, as long as these don't differ in too many passages.
"""

from __future__ import annotations

import re
from base64 import b64decode, b64encode
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest as _digest

from .text import arrow_schema, map_rows

# A passage ends at a line break or at the end of a sentence.
_BREAK = re.compile(r"\s(?:(?<=[\n\r])|(?<=[.!?]\s))\s*")
#: Fewest and most characters of a passage that is cut off a longer one.
SHORTEST, LONGEST = 16, 64
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
#: Fewest and most cells of a fingerprint in each of its three rows; the most tell about 150 differing passages.
FEWEST_CELLS, MOST_CELLS = 4, 64
_FULL = 0.97  # a table with fewer empty cells can hardly be peeled
_CELL = np.dtype([("count", "<i4"), ("digest", "<u8"), ("check", "<u8")])
_ROWS = 3
_ROW = np.arange(_ROWS)[:, None]
_SHIFTS = np.uint64(20) * _ROW.astype(np.uint64)  # each row picks its cell by other bits of the digest
_CHECK = np.uint64(0x9E3779B97F4A7C15)


def _cuts(text: str) -> list[int]:
    """Places where a long passage may be cut, about one in 16, each chosen by the four characters before it."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if len(codes) <= SHORTEST:
        return []
    mixed = codes[3:] * _MIX[0] + codes[2:-1] * _MIX[1] + codes[1:-2] * _MIX[2] + codes[:-3] * _MIX[3]
    return (np.flatnonzero((mixed ^ mixed >> np.uint32(15)) * _MIX[1] < 1 << 28) + 4).tolist()


def passages(text: str) -> list[str]:
    """The parts of a text that are compared, without white space around them; some may be empty."""
    text = text.strip()
    cuts = [*_cuts(text), len(text) + SHORTEST]
    found = []
    start = at = 0
    for end, following in [*(m.span() for m in _BREAK.finditer(text)), (len(text), 0)]:
        while end - start > SHORTEST:
            while cuts[at] < start + SHORTEST:
                at += 1
            cut = cuts[at] if cuts[at] < start + LONGEST else start + LONGEST
            if cut >= end:
                break
            found.append(text[start:cut].strip())
            start = cut
        found.append(text[start:end].strip())
        start = following
    return found


def passage_digests(text: str) -> np.ndarray:
    """Distinct 64-bit digests of the passages that are not blank; repeats of one are told apart by their number."""
    seen: dict[str, int] = {}
    digests = []
    for passage in passages(text):
        if passage:
            seen[passage] = number = seen.get(passage, -1) + 1
            digests.append(_digest(passage, number))
    return np.unique(np.array(digests, np.uint64))  # a digest given twice would cancel itself in a table


class Table:
    """An invertible Bloom lookup table with ``cells`` (a power of two) in each of three rows."""

    def __init__(self, digests: np.ndarray, cells: int):
        self.cells = cells
        self.count = np.zeros(_ROWS * cells, np.int64)
        self.digest = np.zeros(_ROWS * cells, np.uint64)
        self.check = np.zeros(_ROWS * cells, np.uint64)
        self.put(digests, 1)

    def put(self, digests: np.ndarray, times: np.ndarray | int) -> None:
        """Add each digest ``times`` times; -1 takes it out."""
        cell = ((digests >> _SHIFTS & np.uint64(self.cells - 1)).view(np.int64) + _ROW * self.cells).ravel()
        checks = _checks(digests)
        np.add.at(self.count, cell, np.concatenate([times] * _ROWS) if np.ndim(times) else times)
        np.bitwise_xor.at(self.digest, cell, np.concatenate([digests] * _ROWS))
        np.bitwise_xor.at(self.check, cell, np.concatenate([checks] * _ROWS))

    def peel(self) -> tuple[np.ndarray, np.ndarray] | None:
        """Digests with a positive and with a negative count, or None if some can't be recovered."""
        gained, lost = [], []
        while True:
            single = np.flatnonzero((np.abs(self.count) == 1) & (self.check == _checks(self.digest)))
            if not len(single):
                break
            digests, first = np.unique(self.digest[single], return_index=True)
            times = self.count[single][first]
            gained.append(digests[times > 0])
            lost.append(digests[times < 0])
            self.put(digests, -times)
        if self.count.any() or self.digest.any():
            return None
        none = [np.empty(0, np.uint64)]
        return np.concatenate(gained or none), np.concatenate(lost or none)

    def minus(self, other: Table) -> Table:
        """What this table has more (or less) than the other; the larger one is folded to the smaller one's size."""
        left = Table(np.empty(0, np.uint64), min(self.cells, other.cells))
        own, others = ([getattr(t, name).reshape(_ROWS, -1, left.cells) for name in _CELL.names] for t in (self, other))
        left.count = (own[0].sum(1) - others[0].sum(1)).ravel()
        left.digest, left.check = (
            (np.bitwise_xor.reduce(a, 1) ^ np.bitwise_xor.reduce(b, 1)).ravel() for a, b in zip(own[1:], others[1:]))
        return left

    def text(self) -> str:
        """The whole cells in Base64, for ``stored``."""
        cells = np.empty(len(self.count), _CELL)
        cells["count"], cells["digest"], cells["check"] = self.count, self.digest, self.check
        return b64encode(cells.tobytes()).decode()


def stored(text: str) -> Table:
    """The table that ``Table.text`` wrote."""
    cells = np.frombuffer(b64decode(text), _CELL)
    table = Table(np.empty(0, np.uint64), len(cells) // _ROWS)
    table.count, table.digest, table.check = cells["count"].astype(np.int64), cells["digest"].copy(), cells["check"].copy()
    return table


def fingerprint(digests: np.ndarray) -> Table:
    """A table large enough to tell a text from a version that shares half of it, up to ``MOST_CELLS``."""
    return Table(digests, min(MOST_CELLS, max(FEWEST_CELLS, 1 << (len(digests) // 2).bit_length())))


def _checks(digests: np.ndarray) -> np.ndarray:
    mixed = digests * _CHECK
    return mixed ^ (mixed >> np.uint64(29))


def difference(old: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(removed, added)`` passage digests, from tables that grow until they can be peeled."""
    cells = 1 << max(2, (len(old) + len(new)).bit_length() - 1)
    while True:
        table = Table(old, cells)
        table.put(new, -1)
        found = table.peel()
        if found is not None:
            return found
        cells *= 2


def likeness(old: np.ndarray, new: np.ndarray, left: Table | None = None) -> float:
    """Share of both versions' passages that the other also has; 1 for two texts without passages.

    ``left`` is the difference of their fingerprints; larger tables are made only if it can't be peeled.
    """
    total = len(old) + len(new)
    if left and np.count_nonzero(left.digest) > _FULL * len(left.digest):
        left = None
    found = left and left.peel() or difference(old, new)
    return 1 - sum(map(len, found)) / total if total else 1.0


# ---------------------------------------------------------------- next versions --

_COLUMNS = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double, n_passages long")


def _sketch(text: str) -> tuple[np.ndarray, Table]:
    digests = passage_digests(text)
    return digests, fingerprint(digests)


def _compare(text: str, own: tuple[np.ndarray, Table], after: str, following: tuple[np.ndarray, Table]) -> tuple:
    """Fingerprints of a text and of its edit, whose second half is the start of the text after it.

    ``own`` and ``following`` are the passage digests and fingerprints of the two texts.
    """
    half = len(text) // 2
    edited = text[:len(text) - half] + after[:half]
    changed = _sketch(edited)
    near = (likeness(own[0], other[0], own[1].minus(other[1])) for other in (changed, following))
    return len(text), sha256(edited.encode()).hexdigest(), own[1].text(), changed[1].text(), *near, len(own[0])


def edited_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text's fingerprint beside those of an edited version and of the next text by key.

    The edited version replaces the second half of the text by the start of
    the next one; after the last text comes the first.  A null text is
    empty.  Rows with equal keys follow each other by text, null keys first.

    Texts are sorted over all tasks once.  Each task compares its own
    neighbours; the first and last text of every task are paired afterwards.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
               .repartitionByRange(tasks, "key").sortWithinPartitions("key", "text"))

    def neighbours():
        held = []

        def row(doc, body):
            sketch = _sketch(body)
            if held:
                yield held[0], *_compare(*held[1:], body, sketch)
            held[:] = doc, body, sketch
        return row

    edge_columns = f"task int, first string, key {kind}, text string"
    edge_schema = arrow_schema(edge_columns)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first = first or batch.slice(0, 1).to_pylist()[0]
                last = batch.slice(batch.num_rows - 1, 1).to_pylist()[0]
        if last:
            yield pa.RecordBatch.from_pylist(
                [{"task": TaskContext.get().partitionId(), "first": first["text"], **last}], edge_schema)

    inner = map_rows(ordered, f"key {kind}, {_COLUMNS}", neighbours)
    edges = ordered.mapInArrow(ends, edge_columns)
    in_order = Window.orderBy("task")  # one row per task
    following = F.coalesce(
        F.lead("first").over(in_order),
        F.first("first").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    outer = map_rows(edges.select("key", "text", following.alias("after")), f"key {kind}, {_COLUMNS}",
                     lambda: lambda doc, body, after: [
                         (doc, *_compare(body, _sketch(body), after, _sketch(after)))])
    return inner.unionByName(outer).withColumnRenamed("key", key)
