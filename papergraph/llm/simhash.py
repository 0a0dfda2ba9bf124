"""Near-duplicate texts by SimHash: exact search of all fingerprints within a few bits.

Each text gets a 64-bit fingerprint, the bitwise majority of the hashes of
its word shingles.  Two fingerprints within ``max_bits`` differing bits
link their texts, and linked texts form groups.

The search compares blocks of fingerprints ("tiles") with numpy: exclusive
or, then bit counts.  A tile holds the fingerprints whose four 16-bit parts
have the same population counts.  Flipping one bit changes one of those
counts by one, so two tiles whose counts differ by more than ``max_bits``
in total hold no link and are never compared.  Every other pair of tiles
is compared in full, so no link is missed.

Exact copies share a fingerprint and are searched once.  A pair of tiles
reports a spanning tree of each group it finds instead of all its pairs,
so a group of many near copies yields as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph_algorithms import min_label_components
from ..session import cut_lineage
from .text import map_rows, utf8

PARTS = 4
PART_BITS = 64 // PARTS
TILE_ROWS = 4096
_SLICE = 256

_shingle_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a text as an unsigned 64-bit number.

    Words are runs of non-white-space bytes with A-Z lower-cased; a text of
    fewer than ``shingle`` words has its whole word sequence as its only
    shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(_shingle_hash, map(b" ".join, shingles)), ">u8")
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint)`` per row of ``docs``; the fingerprint is a signed long with the same 64 bits."""

    def make():
        def row(doc, body):
            value = fingerprint(body, shingle)
            yield doc, value - (1 << 64) if value >> 63 else value
        return row

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(key, utf8(text)), f"`{key}` {kind}, fingerprint long", make)


def near_duplicate_groups(prints: DataFrame, max_bits: int = 2, key: str = "doc_id") -> DataFrame:
    """``(key, fingerprint, component_id)``: the smallest key reachable over links of ``max_bits`` or fewer bits.

    ``prints`` holds ``(key, fingerprint)`` with an integer key.  Repeated
    rows stay.  A row with a null key joins the group of its fingerprint; its
    ``component_id`` is null where no row with a key has that fingerprint.
    """
    prints = cut_lineage(prints.select(F.col(key).cast("long").alias("id"), "fingerprint"))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("id").alias("id")))
    links = cut_lineage(_links(distinct.where(F.col("id").isNotNull()), max_bits))
    linked = links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id"))).distinct()
    groups = min_label_components(linked, links)
    named = distinct.join(groups, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")


# --------------------------------------------------------------------- tiles --

def _tile(fingerprint: str = "fingerprint"):
    """The population counts of the four parts, five bits each."""
    value = F.col(fingerprint)
    total = F.lit(0)
    for part in range(PARTS):
        bits = F.shiftrightunsigned(value, PART_BITS * part).bitwiseAND(F.lit((1 << PART_BITS) - 1))
        total = total + F.shiftleft(F.bit_count(bits).cast("int"), 5 * part)
    return total.cast("int")


def neighbour_steps(max_bits: int) -> list[int]:
    """Differences between the numbers of two tiles that may hold a link, each pair of tiles once."""
    reach = range(-max_bits, max_bits + 1)
    return sorted({
        sum(step << (5 * part) for part, step in enumerate(steps))
        for steps in product(reach, repeat=PARTS)
        if sum(map(abs, steps)) <= max_bits and steps >= (0,) * PARTS
    })


def _links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``(src, dst)`` keys that connect every group of linked fingerprints."""
    tiled = distinct.select(_tile().alias("tile"), "fingerprint", "id")
    tiles = tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(
        _pack, "tile int, part int, prints binary, ids binary")
    tiles = cut_lineage(tiles)
    left = tiles.select(
        F.explode(F.array(*map(F.lit, neighbour_steps(max_bits)))).alias("step"),
        (F.col("tile") + F.col("step")).alias("other"), "part", "prints", "ids")
    right = tiles.select(F.col("tile").alias("other"), *(F.col(c).alias(f"{c}2") for c in ("part", "prints", "ids")))
    pairs = left.join(right, "other").where((F.col("step") != 0) | (F.col("part") <= F.col("part2")))

    def make():
        def row(*blobs):
            a, b = (np.frombuffer(blob, np.uint64) for blob in blobs[::2])
            ids_a, ids_b = (np.frombuffer(blob, np.int64) for blob in blobs[1::2])
            yield from compare_tiles(a, ids_a, b, ids_b, max_bits)
        return row

    return map_rows(pairs.select("prints", "ids", "prints2", "ids2"), "src long, dst long", make).distinct()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by tile, packed into one row for every ``TILE_ROWS`` fingerprints of a tile."""
    names = ["tile", "part", "prints", "ids"]
    tile, part, held = None, 0, []

    def packed():
        values = np.concatenate(held, axis=1)
        return pa.RecordBatch.from_arrays(
            [pa.array([tile], pa.int32()), pa.array([part], pa.int32()),
             pa.array([values[0].tobytes()], pa.binary()), pa.array([values[1].tobytes()], pa.binary())], names)

    for batch in batches:
        tiles, prints, ids = (np.asarray(c) for c in batch.columns)
        cuts = np.flatnonzero(np.diff(tiles)) + 1
        for rows in np.split(np.arange(len(tiles)), cuts):
            if not len(rows):
                continue
            if held and tiles[rows[0]] != tile:
                yield packed()
                part, held = 0, []
            tile = int(tiles[rows[0]])
            for start in range(0, len(rows), TILE_ROWS):
                chosen = rows[start:start + TILE_ROWS]
                if held and sum(h.shape[1] for h in held) + len(chosen) > TILE_ROWS:
                    yield packed()
                    part, held = part + 1, []
                held.append(np.stack([prints[chosen], ids[chosen]]))
    if held:
        yield packed()


def compare_tiles(a: np.ndarray, ids_a: np.ndarray, b: np.ndarray, ids_b: np.ndarray,
                  max_bits: int) -> Iterator[tuple[int, int]]:
    """A spanning set of links between two tiles: each linked key with the smallest key of its group here.

    ``a`` and ``b`` are unsigned: numpy counts the bits of a signed number's absolute value.
    """
    ids = np.concatenate([ids_a, ids_b])
    tree = np.empty((2, 0), np.int64)
    for start in range(0, len(a), _SLICE):
        near = np.bitwise_count(a[start:start + _SLICE, None] ^ b[None, :]) <= max_bits
        i, j = np.nonzero(near)
        other = ids_a[i + start] != ids_b[j]
        if other.any():
            found = np.stack([i[other] + start, j[other] + len(a)])
            tree = _spanning(np.concatenate([tree, found], axis=1), ids)
    yield from zip(ids[tree[0]].tolist(), ids[tree[1]].tolist())


def _spanning(pairs: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The same groups as ``pairs`` of positions, as one pair from each position to its group's smallest id."""
    order = np.argsort(ids, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    u, v = rank[pairs[0]], rank[pairs[1]]
    label = np.arange(len(order))
    while True:
        low = np.minimum(label[u], label[v])
        new = label.copy()
        for end in (u, v, label[u], label[v]):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(order)))
    return np.stack([order[moved], order[label[moved]]])
