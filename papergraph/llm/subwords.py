"""Subword pieces of whole texts, each with the bytes of the original text it stands for.

A SentencePiece model first normalises a text: at every position the longest
matching entry of its compiled character map is replaced, white space is
tidied and turned into a visible sign.  Here that step is done on its own
and remembers, for every normalised byte, which original bytes it came from.
The model then only cuts the normalised text into pieces, and each piece is
traced back to its span in the original.  Ids equal the library's for the
whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .text import arrow_schema, utf8

SPACE = "▁".encode()
#: A worker passes on its results whenever it holds this many tokens.
HELD_TOKENS = 500_000

# Field numbers of the model file: pieces, training settings and normaliser; then those inside each.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _KIND = 1, 3
_UNKNOWN, _USER_DEFINED, _BYTE = 2, 4, 6
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP, _ADD_PREFIX, _TIDY_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
# Read after the file's own settings, these switch all normalisation off.
_NO_RULES = bytes([_NORMALIZER << 3 | 2, 8, _CHARACTER_MAP << 3 | 2, 0, _ADD_PREFIX << 3, 0,
                   _TIDY_SPACES << 3, 0, _ESCAPE_SPACES << 3, 0])


def default_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """``(field number, value)`` of a protocol-buffer message, nested messages as bytes."""
    at = 0

    def number():
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        size = {1: 8, 5: 4}.get(tag & 7)
        if tag & 7 == 0:
            yield tag >> 3, number()
            continue
        if size is None:
            size = number()
        yield tag >> 3, message[at:at + size]
        at += size


class CharacterMap:
    """The compiled map from character sequences to their replacements: a double-array trie and its values."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self.values = compiled[4 + size:]
        # Signs that no entry replaces alone or before another ASCII sign can be skipped in runs.
        plain = bytes(b for b in range(1, 128) if not self._first(b))
        self.plain = re.compile(b"[" + re.escape(plain) + b"]+(?![\x80-\xff])") if plain else None

    def _step(self, node: int, byte: int) -> int | None:
        """The node below ``node`` for ``byte``, if the map has one."""
        unit = self.units[node]
        below = node ^ (unit >> 10 << ((unit & 512) >> 6)) ^ byte
        return below if self.units[below] & 0x800000FF == byte else None

    def _first(self, byte: int) -> bool:
        node = self._step(0, byte)
        return node is not None and bool(
            self.units[node] >> 8 & 1 or any(self._step(node, b) is not None for b in range(1, 128)))

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """``(length, replacement)`` of the longest entry that ``text`` has at ``at``."""
        node, found = 0, None
        for end in range(at, len(text)):
            node = self._step(node, text[end])
            if node is None:
                break
            unit = self.units[node]
            if unit >> 8 & 1:
                value = self.units[node ^ (unit >> 10 << ((unit & 512) >> 6))] & 0x7FFFFFFF
                found = end + 1 - at, value
        return found and (found[0], self.values[found[1]:self.values.index(0, found[1])])


class PieceEncoder:
    """One model file, ready to encode and decode."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        settings, trainer, kinds, texts = {}, {}, [], []
        for field, value in _fields(model):
            if field == _PIECE:
                piece = dict(_fields(value))
                kinds.append(piece.get(_KIND, 1))
                texts.append(piece[_TEXT])
            elif field == _NORMALIZER:
                settings |= dict(_fields(value))
            elif field == _TRAINER:
                trainer = dict(_fields(value))
        if trainer.get(_SPACE_AS_SUFFIX):
            raise ValueError("models that write white space behind words are not supported")
        self.map = CharacterMap(settings[_CHARACTER_MAP]) if settings.get(_CHARACTER_MAP) else None
        self.prefix, self.tidy, self.escape = (
            settings.get(f, 1) for f in (_ADD_PREFIX, _TIDY_SPACES, _ESCAPE_SPACES))
        own = sorted((t for t, k in zip(texts, kinds) if k == _USER_DEFINED), key=len, reverse=True)
        self.own = re.compile(b"|".join(map(re.escape, own))) if own else None
        self.sizes = np.array([1 if k == _BYTE else len(t) for t, k in zip(texts, kinds)], np.int64)
        self.unknown = kinds.index(_UNKNOWN)
        self.library = SentencePieceProcessor(model_proto=model)
        self.cutter = SentencePieceProcessor(model_proto=model + _NO_RULES)

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The normalised text, and where the original bytes of each of its bytes begin and end."""
        if self.map:
            text, begins, ends = self._replaced(text)
        else:
            begins = np.arange(len(text), dtype=np.int32)
            ends = begins + 1
        signs = np.frombuffer(text, np.uint8)
        if self.tidy:
            blank = signs == 32
            keep = ~blank
            keep[1:] |= ~blank[:-1]
            signs, begins, ends = signs[keep], begins[keep], ends[keep]
        if not len(signs) or self.tidy and (signs == 32).all():
            return b"", begins[:0], ends[:0]
        space = SPACE if self.escape else b" "
        times = np.where(signs == 32, len(space), 1)
        begins, ends = np.repeat(begins, times), np.repeat(ends, times)
        text = signs.tobytes().replace(b" ", space)
        if self.prefix:
            text = space + text
            edge = np.full(len(space), begins[0])
            begins, ends = np.append(edge, begins), np.append(edge, ends)
        while self.tidy and text.endswith(space):
            text = text[:-len(space)]
        return text, begins[:len(text)], ends[:len(text)]

    def _replaced(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        parts, begins, ends, at = [], [], [], 0

        def keep(end):
            parts.append(text[at:end])
            begins.append(np.arange(at, end, dtype=np.int32))
            ends.append(begins[-1] + 1)

        while at < len(text):
            same = (self.own and self.own.match(text, at)) or (self.map.plain and self.map.plain.match(text, at))
            found = None if same else self.map.longest(text, at)
            if found:
                end = at + found[0]
                parts.append(found[1])
                begins.append(np.full(len(found[1]), at, np.int32))
                ends.append(np.full(len(found[1]), end, np.int32))
            else:
                end = same.end() if same else at + 1
                while not same and end < len(text) and text[end] & 0xC0 == 0x80:
                    end += 1
                keep(end)
            at = end
        none = [np.empty(0, np.int32)]
        return b"".join(parts), np.concatenate(begins or none), np.concatenate(ends or none)

    def encode(self, text: bytes) -> tuple[list[int], np.ndarray, np.ndarray]:
        """The ids of a text, and where the original bytes of each piece begin and end.

        Pieces made from one replaced character share its span; the span of
        the sign put before the text is empty.
        """
        normal, begins, ends = self.normalise(text)
        if not normal:
            return [], begins, ends
        ids = self.cutter.encode(normal.decode())
        sizes = self.sizes[ids]
        if self.unknown in ids:
            sizes = np.array([1 if self.cutter.is_byte(i) else len(p.encode())
                              for i, p in zip(ids, self.cutter.encode(normal.decode(), out_type=str))])
        last = np.cumsum(sizes)
        return ids, begins[last - sizes], ends[last - 1]


@lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    """This process's encoder for a model file; kept between tasks."""
    return PieceEncoder(model)


def encoded_texts(docs: DataFrame, model_file: str | None = None, key: str = "doc_id", text: str = "text",
                  decoded: bool = False) -> DataFrame:
    """``(key, ids, begins, ends[, decoded])`` per row of ``docs``.

    ``ids`` are those the model gives the whole text, without begin and end
    signs.  Piece ``i`` stands for the original UTF-8 bytes from
    ``begins[i]`` up to ``ends[i]``.  ``decoded`` is the text that the ids
    give back.  A null text counts as empty and has no ids; repeated and
    null keys are kept as they are; other columns are ignored.
    """
    with open(model_file or default_file(), "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, ids array<int>, begins array<int>, ends array<int>" + ", decoded string" * decoded
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model.value)

        def result(keys, rows, texts):
            offsets = np.cumsum([0, *(len(row[0]) for row in rows)]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(parts).astype(np.int32)))
                     for parts in zip(*rows)]
            columns = [keys, *lists, *([pa.array(texts, pa.string())] if decoded else [])]
            return pa.RecordBatch.from_arrays(
                [c.cast(field.type) for c, field in zip(columns, arrow)], schema=arrow)

        for batch in batches:
            first, held, rows, texts = 0, 0, [], []
            for at in range(batch.num_rows):
                row = encoder.encode(batch.column(1)[at].as_py())
                rows.append(row)
                if decoded:
                    texts.append(encoder.library.decode(row[0]) if row[0] else "")
                held += len(row[0])
                if held >= HELD_TOKENS or at == batch.num_rows - 1:
                    yield result(batch.column(0).slice(first, len(rows)), rows, texts)
                    first, held, rows, texts = at + 1, 0, [], []

    return docs.select(key, utf8(text)).mapInArrow(run, schema)
