"""Joins that stay balanced when one key holds a large share of the rows.

A lookup join ``big JOIN table ON key`` sends every row of a key to one
task.  When a key is hot (one venue holding a tenth of all papers, an
author on a large share of bylines) that task does a large share of the
work.  ``salted_lookup`` spreads only the hot keys: their rows on the big
side get a salt from a hash of another column, and the lookup rows of those
keys are copied once per salt value.  Cold keys join as usual.

``hot_keys`` finds keys holding at least ``max(min_rows, total / max_keys)``
rows; there can be no more than ``max_keys`` of those, so the list sent to
the driver and back into the plan has a proven size bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_ROWS = 100_000
DEFAULT_MAX_KEYS = 1_000
DEFAULT_BUCKETS = 32


def hot_keys(df: DataFrame, key: str, min_rows: int = DEFAULT_MIN_ROWS,
             max_keys: int = DEFAULT_MAX_KEYS) -> list:
    """Keys of ``df`` holding at least ``max(min_rows, rows / max_keys)`` rows."""
    total = df.count()
    threshold = max(min_rows, -(-total // max_keys), 1)
    rows = (
        df.where(F.col(key).isNotNull())
        .groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= threshold)
        .select(key)
        .collect()
    )
    return [r[key] for r in rows]


def salted_lookup(big: DataFrame, table: DataFrame, key: str, hot: list, spread: str,
                  buckets: int = DEFAULT_BUCKETS, how: str = "left") -> DataFrame:
    """``big JOIN table USING (key)`` with the rows of ``hot`` keys spread over ``buckets`` tasks.

    ``spread`` is a column of ``big`` whose hash picks the salt, so the
    assignment is deterministic and a retried task sends every row to the
    same place.  ``table`` must hold at most one row per key.
    """
    if not hot:
        return big.join(table, key, how)
    is_hot = F.col(key).isin(hot)
    salted_big = big.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(F.col(spread)), F.lit(buckets))).otherwise(F.lit(0)).cast("int"))
    salted_table = table.withColumn(
        "_salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))))
    return salted_big.join(salted_table, [key, "_salt"], how).drop("_salt")
