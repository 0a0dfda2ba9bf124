"""Citation, co-author and typed publication graphs as plain DataFrames.

A graph is two DataFrames: vertices and edges.  Edge tables are bags: a
repeated citation, an author listed twice and repeated author-venue links
are repeated rows.  Vertex types are ``Paper``, ``Author`` and ``Venue``;
edge types are ``PaperToVenue``, ``PaperToAuthor``, ``AuthorToVenue``,
``AuthorToAuthor`` and ``PaperToPaper``.  All three vertex types share one
id space (paper ids, author ids and venue strings are assumed disjoint).

Degrees of the publication graph are computed from per-record and per-slot
counts instead of from the edge table: a paper with ``m`` authors carries
``2m(m-1)`` co-author edge rows, so the edge table grows quadratically with
byline length, while the counts below grow linearly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import cited_ids, count_equal, single_id, slot_ids
from ..sources.corpus import has_venue, records

PAPER, AUTHOR, VENUE = "Paper", "Author", "Venue"
PAPER_TO_VENUE = "PaperToVenue"
PAPER_TO_AUTHOR = "PaperToAuthor"
AUTHOR_TO_VENUE = "AuthorToVenue"
AUTHOR_TO_AUTHOR = "AuthorToAuthor"
PAPER_TO_PAPER = "PaperToPaper"


# ---------------------------------------------------------------- slots --

def author_slots(papers: DataFrame) -> DataFrame:
    """One row per byline element identified by exactly one id.

    Columns ``(paper_id, venue, author_id, name)``; name and venue as is.
    """
    recs = records(papers, "venue", "authors")
    return (
        recs.select("id", "venue", F.explode("authors").alias("a"))
        .select(
            F.col("id").alias("paper_id"),
            "venue",
            single_id(F.col("a")).alias("author_id"),
            F.col("a")["name"].alias("name"),
        )
        .where(F.col("author_id").isNotNull())
    )


def slot_counts(recs: DataFrame) -> DataFrame:
    """Per slot: paper, venue flag, author, byline size and same-author count.

    ``m`` is the number of slots on the paper and ``c`` the number of slots
    of this author on it.  Input: distinct records with ``venue, authors``.
    Output ``(paper_id, venue, author_id, name, m, c)``.
    """
    with_ids = recs.select(
        "id", "venue", "authors", slot_ids("authors").alias("ids")
    )
    return (
        with_ids.select(
            "id", "venue", "ids", F.explode("authors").alias("a")
        )
        .select(
            F.col("id").alias("paper_id"),
            "venue",
            single_id(F.col("a")).alias("author_id"),
            F.col("a")["name"].alias("name"),
            F.size("ids").alias("m"),
            "ids",
        )
        .where(F.col("author_id").isNotNull())
        .select(
            "paper_id", "venue", "author_id", "name", "m",
            count_equal(F.col("ids"), F.col("author_id")).alias("c"),
        )
    )


# ------------------------------------------------------------- vertices --

def citation_vertices(papers: DataFrame) -> DataFrame:
    """One vertex ``(id)`` per paper record."""
    return records(papers).select("id")


def collaboration_vertices(papers: DataFrame) -> DataFrame:
    """Author slots with a non-null, non-empty name: ``(name, id)``, repeats kept."""
    return (
        author_slots(papers)
        .where(F.col("name").isNotNull() & (F.length("name") > 0))
        .select("name", F.col("author_id").alias("id"))
    )


def paper_vertices(papers: DataFrame) -> DataFrame:
    """One ``(id, name, type)`` vertex per record, named by its title."""
    return records(papers, "title").select(
        "id", F.col("title").alias("name"), F.lit(PAPER).alias("type")
    )


def author_display_name(name: str = "name"):
    """Aggregate: smallest non-empty name, else '' if any, else null."""
    return F.coalesce(F.min(F.nullif(F.col(name), F.lit(""))), F.min(name))


def author_names(slots: DataFrame) -> DataFrame:
    """``(id, name)`` per author id of a slot table, by the display-name rule."""
    return slots.groupBy(F.col("author_id").alias("id")).agg(
        author_display_name().alias("name")
    )


def author_vertices(papers: DataFrame) -> DataFrame:
    """One vertex per identified author with its display name."""
    return author_names(author_slots(papers)).select(
        "id", "name", F.lit(AUTHOR).alias("type")
    )


def venue_vertices(papers: DataFrame) -> DataFrame:
    """One vertex per distinct non-empty venue string; ``name`` is null."""
    return (
        records(papers, "venue")
        .where(has_venue("venue"))
        .select(F.col("venue").alias("id"))
        .distinct()
        .select("id", F.lit(None).cast("string").alias("name"), F.lit(VENUE).alias("type"))
    )


def all_vertices(papers: DataFrame) -> DataFrame:
    """Paper, author and venue vertices together (UNION ALL)."""
    return (
        paper_vertices(papers)
        .unionByName(author_vertices(papers))
        .unionByName(venue_vertices(papers))
    )


# ---------------------------------------------------------------- edges --

def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Each ``(src, dst)`` row and its reverse, in one pass; other columns dropped."""
    return edges.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
                F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
            )
        )
    )


def citation_edges(papers: DataFrame) -> DataFrame:
    """One ``(src, dst)`` row per non-null citation element of each record."""
    return records(papers, "outCitations").select(
        F.col("id").alias("src"), F.explode(cited_ids("outCitations")).alias("dst")
    )


def _ordered_pairs(recs: DataFrame) -> DataFrame:
    """Every ordered pair of slots with different author ids, per record.

    Explodes the slot ids once and then, per slot, the other ids of the
    byline, so no row ever holds more than one byline's worth of ids.
    """
    ids = recs.select(slot_ids("authors").alias("ids")).where(F.size("ids") > 1)
    return (
        ids.select("ids", F.explode("ids").alias("src"))
        .select(
            "src",
            F.explode(F.filter("ids", lambda y: y != F.col("src"))).alias("dst"),
        )
    )


def collaboration_edges(papers: DataFrame) -> DataFrame:
    """Ordered co-author pairs ``(src, dst)``: m(m-1) rows for m distinct slots."""
    return _ordered_pairs(records(papers, "authors"))


def paper_venue_edges(papers: DataFrame) -> DataFrame:
    recs = records(papers, "venue").where(has_venue("venue"))
    return symmetrize_edges(
        recs.select(F.col("id").alias("src"), F.col("venue").alias("dst"))
    ).withColumn("type", F.lit(PAPER_TO_VENUE))


def paper_author_edges(papers: DataFrame) -> DataFrame:
    slots = author_slots(papers)
    return symmetrize_edges(
        slots.select(F.col("paper_id").alias("src"), F.col("author_id").alias("dst"))
    ).withColumn("type", F.lit(PAPER_TO_AUTHOR))


def author_venue_edges(papers: DataFrame) -> DataFrame:
    slots = author_slots(papers).where(has_venue("venue"))
    return symmetrize_edges(
        slots.select(F.col("venue").alias("src"), F.col("author_id").alias("dst"))
    ).withColumn("type", F.lit(AUTHOR_TO_VENUE))


def author_author_edges(papers: DataFrame) -> DataFrame:
    """Co-author pairs symmetrized again: 2m(m-1) rows per byline of m ids."""
    return symmetrize_edges(_ordered_pairs(records(papers, "authors"))).withColumn(
        "type", F.lit(AUTHOR_TO_AUTHOR)
    )


def paper_paper_edges(papers: DataFrame) -> DataFrame:
    """Typed citations; the only edge type that is not symmetrized."""
    return citation_edges(papers).withColumn("type", F.lit(PAPER_TO_PAPER))


def publication_edges(papers: DataFrame, deduplicated: bool = False) -> DataFrame:
    """All five edge types of the publication graph, from one pass over the records.

    Each record first gives one row per link source (itself, its venue, each
    author slot) and then one row per target, so no row holds all pairs of a
    long byline.  Citations run one way; all other links run both ways.
    """
    recs = records(papers, "venue", "authors", "outCitations", deduplicated=deduplicated).select(
        "id", F.when(has_venue("venue"), F.col("venue")).alias("venue"),
        slot_ids("authors").alias("ids"), cited_ids("outCitations").alias("cites"),
    )

    def source(edge_type, src):
        return F.struct(F.lit(edge_type).alias("type"), src.alias("src"))

    sources = F.concat(
        F.array(source(PAPER_TO_VENUE, F.col("id")), source(PAPER_TO_AUTHOR, F.col("id")),
                source(AUTHOR_TO_VENUE, F.col("venue")), source(PAPER_TO_PAPER, F.col("id"))),
        F.transform("ids", lambda author: source(AUTHOR_TO_AUTHOR, author)),
    )
    edge_type = F.col("type")
    targets = (
        F.when(edge_type == PAPER_TO_VENUE, F.array("venue"))
        .when(edge_type == AUTHOR_TO_AUTHOR, F.filter("ids", lambda other: other != F.col("src")))
        .when(edge_type == PAPER_TO_PAPER, F.col("cites"))
        .otherwise(F.col("ids"))
    )
    links = (
        recs.select("venue", "ids", "cites", F.inline(sources))
        .select("type", "src", F.explode(targets).alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    )
    there = F.struct("src", "dst", "type")
    back = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"), "type")
    return links.select(F.inline(F.when(edge_type == PAPER_TO_PAPER, F.array(there)).otherwise(F.array(there, back))))


# -------------------------------------------------------------- degrees --

def _edge_degrees(edges: DataFrame) -> DataFrame:
    """In-degree plus out-degree per endpoint of an edge table."""
    return (
        edges.select(F.explode(F.array("src", "dst")).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def citation_degrees(papers: DataFrame) -> DataFrame:
    """Citations made plus received per id; unknown targets included."""
    recs = records(papers, "outCitations").select(
        "id", cited_ids("outCitations").alias("cites")
    )
    made = recs.select("id", F.size("cites").cast("long").alias("d")).where("d > 0")
    got = recs.select(F.explode("cites").alias("id"), F.lit(1).cast("long").alias("d"))
    return made.unionByName(got).groupBy("id").agg(F.sum("d").alias("degree"))


def collaboration_degrees(papers: DataFrame) -> DataFrame:
    """Co-author edge rows per author: twice its pairings, summed over papers."""
    slots = slot_counts(records(papers, "venue", "authors"))
    return (
        slots.groupBy(F.col("author_id").alias("id"))
        .agg(F.sum(2 * (F.col("m") - F.col("c"))).alias("degree"))
        .where(F.col("degree") > 0)
    )


def typed_degrees(recs: DataFrame, slots: DataFrame) -> DataFrame:
    """Degree of every endpoint of the publication graph, without its edges.

    ``recs``: distinct records ``(id, venue, authors, outCitations)``;
    ``slots``: their ``slot_counts``.  Per edge type and endpoint:

    * paper: 2 per venue link, 2 per slot, 1 per citation made or received;
    * venue: 2 per paper and 2 per slot on its papers;
    * author: 2 per slot, 2 more when the paper has a venue, and 4 per
      other-author slot on the same paper (each pair is emitted both ways
      for each of its two orders).

    Output ``(id, degree, is_paper, is_author, is_venue)`` for every id with
    degree > 0; the flags say which vertex tables the id belongs to (a cited
    id without a record has none).
    """
    per_paper = recs.select(
        "id", "venue",
        F.size(slot_ids("authors")).alias("m"),
        cited_ids("outCitations").alias("cites"),
    )
    venue_flag = F.when(has_venue("venue"), 1).otherwise(0)

    def part(id_col, d, paper=0, author=0, venue=0):
        return [id_col.alias("id"), d.cast("long").alias("d"),
                F.lit(paper).alias("is_paper"), F.lit(author).alias("is_author"),
                F.lit(venue).alias("is_venue")]

    parts = (
        per_paper.select(*part(F.col("id"), 2 * venue_flag + 2 * F.col("m") + F.size("cites"), paper=1))
        .unionByName(per_paper.select(*part(F.explode("cites"), F.lit(1))))
        .unionByName(per_paper.where(has_venue("venue")).select(
            *part(F.col("venue"), 2 + 2 * F.col("m"), venue=1)))
        .unionByName(slots.select(
            *part(F.col("author_id"), 2 + 2 * venue_flag + 4 * (F.col("m") - F.col("c")), author=1)))
    )
    return parts.groupBy("id").agg(
        F.sum("d").alias("degree"),
        F.max("is_paper").alias("is_paper"), F.max("is_author").alias("is_author"),
        F.max("is_venue").alias("is_venue"),
    ).where(F.col("degree") > 0)


def publication_degrees(papers: DataFrame) -> DataFrame:
    """In-degree plus out-degree of every endpoint of the publication graph."""
    recs = records(papers, "venue", "authors", "outCitations")
    return typed_degrees(recs, slot_counts(recs)).select("id", "degree")


def typed_vertices(recs: DataFrame, slots: DataFrame) -> DataFrame:
    """``(id, type, degree)`` of every publication vertex that has edges."""
    types = F.array_compact(F.array(
        F.when(F.col("is_paper") == 1, F.lit(PAPER)),
        F.when(F.col("is_author") == 1, F.lit(AUTHOR)),
        F.when(F.col("is_venue") == 1, F.lit(VENUE)),
    ))
    return typed_degrees(recs, slots).select("id", F.explode(types).alias("type"), "degree")


def with_names(vertices: DataFrame, titles: DataFrame, slots: DataFrame) -> DataFrame:
    """Add ``name`` to typed vertices: the title for papers, the display name for authors."""
    paper_names = titles.select("id", F.col("title").alias("pname"))
    names = author_names(slots).select("id", F.col("name").alias("aname"))
    name = F.when(F.col("type") == PAPER, F.col("pname")).when(F.col("type") == AUTHOR, F.col("aname"))
    return vertices.join(paper_names, "id", "left").join(names, "id", "left").withColumn(
        "name", name.cast("string")).drop("pname", "aname")


def publication_vertices(papers: DataFrame) -> DataFrame:
    """Typed vertices with their degree; vertices without edges are dropped.

    Every branch reads the same distinct records, so they are shuffled once.
    """
    recs = records(papers, "title", "venue", "authors", "outCitations")
    slots = slot_counts(recs)
    return with_names(typed_vertices(recs, slots), recs, slots).select("id", "name", "type", "degree")


def edge_count(recs: DataFrame) -> DataFrame:
    """One row ``(edges)``: rows of the publication edge bag, counted per record.

    Per record: 2 per venue link, 2 per slot, 2 more per slot when the paper
    has a venue, ``2 (m^2 - same)`` co-author rows where ``same`` counts
    ordered slot pairs sharing an id, and 1 per citation.
    """
    ids = slot_ids("authors")
    venue_flag = F.when(has_venue("venue"), 1).otherwise(0)
    per_rec = recs.select(
        venue_flag.alias("v"), ids.alias("ids"), F.size(cited_ids("outCitations")).alias("cites"),
    ).select(
        "v", "cites", F.size("ids").alias("m"),
        F.aggregate("ids", F.lit(0).cast("long"),
                    lambda acc, x: acc + count_equal(F.col("ids"), x)).alias("same"),
    )
    return per_rec.agg(
        F.coalesce(F.sum(
            2 * F.col("v") + 2 * F.col("m") + 2 * F.col("m") * F.col("v")
            + 2 * (F.col("m") * F.col("m") - F.col("same")) + F.col("cites")
        ), F.lit(0)).cast("long").alias("edges")
    )


def graph_size(papers: DataFrame) -> DataFrame:
    """``(vertices, edges)`` of the publication graph, counted without building edges."""
    recs = records(papers, "venue", "authors", "outCitations")
    vertices = typed_degrees(recs, slot_counts(recs)).agg(
        F.sum(F.col("is_paper") + F.col("is_author") + F.col("is_venue")).alias("vertices"))
    return _one_row(vertices, edge_count(recs))


def _one_row(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Two single-row counts side by side, without a join."""
    both = vertices.select("vertices", F.lit(None).cast("long").alias("edges")).unionByName(
        edges.select(F.lit(None).cast("long").alias("vertices"), "edges")
    )
    return both.agg(
        F.coalesce(F.max("vertices"), F.lit(0)).cast("long").alias("vertices"),
        F.coalesce(F.max("edges"), F.lit(0)).cast("long").alias("edges"),
    )
