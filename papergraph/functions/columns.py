"""Column expressions over paper records.

All but ``normalized_title`` are built-in Spark expressions that stay in
the JVM (array lambdas run in the JVM interpreter, never in Python).
``normalized_title`` needs Unicode NFKC, which Spark SQL lacks, and is an
Arrow-batched pandas UDF used only by the title-matching queries.
"""

from __future__ import annotations

import unicodedata

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def single_id(author: Column) -> Column:
    """The author id of a byline element identified by exactly one id, else null.

    An element with zero ids, several ids, a null id list or a null single
    id is not an author slot; the first of several ids is never used.
    """
    ids = author["ids"]
    return F.when(F.size(ids) == 1, F.get(ids, 0))


def slot_ids(authors: Column | str = "authors") -> Column:
    """Array of the author ids of a record's slots, in byline order."""
    arr = F.col(authors) if isinstance(authors, str) else authors
    ids = F.transform(arr, single_id)
    return F.coalesce(F.filter(ids, lambda x: x.isNotNull()), F.array().cast("array<string>"))


def cited_ids(citations: Column | str = "outCitations") -> Column:
    """Non-null cited ids of a record (repeats kept); empty for a null list."""
    arr = F.col(citations) if isinstance(citations, str) else citations
    return F.coalesce(F.filter(arr, lambda x: x.isNotNull()), F.array().cast("array<string>"))


def count_equal(arr: Column, value: Column) -> Column:
    """How many elements of ``arr`` equal ``value``."""
    return F.size(F.filter(arr, lambda y: y == value))


def normalized_title(title: Column | str = "title") -> Column:
    """Title key: Unicode NFKC, lower case, white-space runs collapsed, trimmed.

    Spark SQL has no NFKC function, so this one step is an Arrow-batched
    pandas UDF; it is a per-row string helper and carries no other logic.
    """
    t = F.col(title) if isinstance(title, str) else title
    return _nfkc_key(t)


@F.pandas_udf(T.StringType())
def _nfkc_key(titles: pd.Series) -> pd.Series:
    def norm(s):
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", s).lower().split())

    return titles.map(norm, na_action="ignore")
