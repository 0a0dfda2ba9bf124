"""Shared pieces of the text operators: batches of rows in Python tasks and word splitting.

Texts reach Python as UTF-8 bytes: splitting, lower-casing A-Z and hashing
bytes is several times faster than decoding them first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

# Keeps 0-9, a-z and every byte of a non-ASCII character, lower-cases A-Z,
# and turns all other bytes into spaces.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words(text: bytes) -> list[bytes]:
    """The words of a text: runs of ASCII letters and digits (A-Z lower-cased) and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


def utf8(text: Column | str = "text") -> Column:
    """A text column as UTF-8 bytes; null counts as the empty text."""
    return F.encode(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), "UTF-8")


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a schema written as ``name type, ...``."""
    return to_arrow_schema(_parse_datatype_string(schema))


def map_rows(df: DataFrame, schema: str, make: Callable[[], Callable]) -> DataFrame:
    """Rows made by Python from each row of ``df``, batch by batch.

    ``make()`` runs once per task and returns the row function; that takes
    one row's values and yields tuples in the order of ``schema``.  At most
    ``FLUSH`` result rows are held at a time, so one row may yield many.
    """
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_function = make()
        out: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                out.extend(row_function(*row))
                if len(out) >= FLUSH:
                    yield _batch(out, arrow)
                    out = []
        if out:
            yield _batch(out, arrow)

    return df.mapInArrow(run, schema)


FLUSH = 4096


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, type=field.type) for values, field in zip(zip(*rows), schema)], schema=schema)


def map_counts(df: DataFrame, make: Callable[[], Callable]) -> DataFrame:
    """``(name, yes, no)``: how often each name was counted either way over all rows of ``df``.

    ``make()`` returns a function that takes one row's values and yields
    ``(name, yes, no)``.  Counts are summed in each task before the shuffle;
    a task passes on what it has whenever it holds ``HELD_NAMES`` names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, counts = make(), {}

        def summed():
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts)), *(pa.array([c[i] for c in counts.values()], pa.int64()) for i in (0, 1))],
                ["name", "yes", "no"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                for name, yes, no in count(*row):
                    held = counts.setdefault(name, [0, 0])
                    held[0] += yes
                    held[1] += no
                if len(counts) >= HELD_NAMES:
                    yield summed()
                    counts.clear()
        if counts:
            yield summed()

    return df.mapInArrow(run, "name string, yes long, no long").groupBy("name").agg(
        F.sum("yes").alias("yes"), F.sum("no").alias("no"))


HELD_NAMES = 200_000
