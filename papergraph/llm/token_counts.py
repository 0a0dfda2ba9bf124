"""Token counts of whole texts by a two-level lookup on the map side.

The first level is a compact table with the lengths of the corpus's
frequent pre-tokens (runs of non-white-space), sent to every task.  The
second is each worker process's memory of the rarer ones, filled by the
tokenizer.  Texts and their pre-tokens are never shuffled: the table is
built from short per-task summaries of frequent pre-tokens only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import map_rows, utf8
from .tokens import encoder, read_rules

#: Most entries of the table that every task gets.
TABLE_ROWS = 50_000
#: A task reports the pre-tokens that make up at least one in this many of its own.
SHARE = 20_000
_HELD = 400_000


def frequent_pretokens(docs: DataFrame, text: str = "text", rows: int = TABLE_ROWS) -> list[bytes]:
    """Up to ``rows`` of the most frequent pre-tokens over all texts, most frequent first.

    A pre-token that makes up one in ``SHARE`` of the corpus does so in at
    least one task, so none of those is missed; each task reports at most
    ``SHARE`` of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        total = 0
        for batch in batches:
            for body in batch.column(0).to_pylist():
                pieces = body.split()
                total += len(pieces)
                seen.update(pieces)
                if len(seen) > _HELD:
                    seen = Counter({k: n for k, n in seen.items() if n * SHARE >= total})
        top = [(k, n) for k, n in seen.items() if n * SHARE >= total]
        if top:
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())],
                ["piece", "n"])

    counted = docs.select(utf8(text)).mapInArrow(run, "piece binary, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return [bytes(r["piece"]) for r in counted.orderBy(F.desc("n"), "piece").limit(rows).collect()]


def token_counts(docs: DataFrame, tokenizer_file: str | None = None, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``(key, n_bytes, n_tokens)`` per row of ``docs``, as the tokenizer library counts the whole text.

    No begin, end or padding tokens are added.  A null text counts as empty;
    repeated and null keys are kept as they are.
    """
    rules = read_rules(tokenizer_file)
    own = encoder(rules)
    table = {}
    if own.by_piece:
        table = {piece: own.count(piece) for piece in frequent_pretokens(docs, text)}
    shared = docs.sparkSession.sparkContext.broadcast((rules, table))

    def make():
        rules, frequent = shared.value
        rest = encoder(rules)

        def row(doc, body):
            if not rest.by_piece:
                yield doc, len(body), rest.count(body)
                return
            pieces = body.split()
            lengths = list(map(frequent.get, pieces))
            total = sum(filter(None, lengths))
            if None in lengths:
                total += sum(len(rest.pieces[p]) for p, n in zip(pieces, lengths) if n is None) // 4
            yield doc, len(body), total
        return row

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(key, utf8(text)), f"`{key}` {kind}, n_bytes long, n_tokens long", make)
