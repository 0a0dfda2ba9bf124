"""Loading the paper corpus and turning raw rows into distinct records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schema


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "papers")


def read_papers_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines paper records with the fixed corpus schema.

    The schema is never inferred: inference costs a full extra pass over the
    input and silently changes types between deliveries.  Malformed lines
    come back as all-null rows, which ``paper_metadata`` drops.
    """
    return spark.read.schema(schema.PAPER).option("mode", "PERMISSIVE").json(path)


def papers_from_json_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parse a column of JSON Lines text into paper rows with the fixed schema.

    The same parse as ``read_papers_json``, for text already in a table (a
    delivery loaded line by line).  A line that does not parse gives a row
    of nulls, which ``paper_metadata`` drops.
    """
    parsed = F.from_json(F.col(column), schema.PAPER, {"mode": "PERMISSIVE"})
    return lines.select(parsed.alias("p")).select(
        *[F.col("p")[f.name].alias(f.name) for f in schema.PAPER.fields])


def paper_metadata(papers: DataFrame) -> DataFrame:
    """A typed view ``(id, authors, venue)`` of paper rows.

    Author structs are rebuilt by field name, so inputs whose structs list
    ``name`` before ``ids`` or carry extra fields still line up.  Rows
    without an id are dropped; a missing column raises an error naming it.
    """
    for column in ("id", "authors", "venue"):
        if column not in papers.columns:
            raise ValueError(f"paper table lacks the required column '{column}'")
    authors = F.transform(
        "authors",
        lambda a: F.struct(a["ids"].alias("ids"), a["name"].alias("name")),
    )
    return papers.where(F.col("id").isNotNull()).select(
        "id", authors.alias("authors"), "venue"
    )


def records(papers: DataFrame, *columns: str, deduplicated: bool = False) -> DataFrame:
    """Distinct paper records, projected to ``id`` plus ``columns``.

    Rows that share an id are exact copies, so the distinct projected rows
    are one row per id.  Projecting before de-duplicating keeps the shuffle
    to the columns a query needs, and Catalyst prunes the Parquet scan to
    them.  ``distinct`` groups on all projected columns, which plans as a
    hash aggregate with map-side partial de-duplication even for array
    columns, where ``dropDuplicates(["id"])`` would need a sort aggregate.
    Pass ``deduplicated=True`` for a table that already holds one row per id
    (such as a written records table) to skip the shuffle.
    """
    cols = ["id"] + [c for c in columns if c != "id"]
    projected = papers.select(*cols).where(F.col("id").isNotNull())
    return projected if deduplicated else projected.distinct()


def has_venue(venue: Column | str = "venue") -> Column:
    """True for a usable venue key: non-null and not the empty string.

    Venue strings are matched exactly; a venue of one space is a venue.
    """
    v = F.col(venue) if isinstance(venue, str) else venue
    return v.isNotNull() & (F.length(v) > 0)
