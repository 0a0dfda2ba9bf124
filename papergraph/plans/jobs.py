"""Batch jobs: build and write the graphs, and produce the ranking report.

Each job writes its tables under an output folder and returns what it
wrote, read back from storage, so later steps start from materialised data
rather than recomputing the lineage from the raw corpus.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph, leaderboards, ranking
from ..session import cut_lineage
from ..sources.corpus import records


@dataclass
class BuildResult:
    vertices_path: str
    edges_path: str
    vertices: int
    edges: int


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _count(spark: SparkSession, path: str) -> int:
    return _read(spark, path).count()


def _built(spark: SparkSession, out_dir: str, vertices: str, edges: str) -> BuildResult:
    """Count the written tables and write the counts as ``out_dir/counts``."""
    result = BuildResult(vertices, edges, _count(spark, vertices), _count(spark, edges))
    counts = [("vertices", result.vertices), ("edges", result.edges)]
    _write(spark.createDataFrame(counts, "part string, rows long").coalesce(1), f"{out_dir}/counts")
    return result


def build_citation_graph(papers: DataFrame, out_dir: str) -> BuildResult:
    """Write the citation graph: vertices ``(id)`` and edges ``(src, dst)``."""
    spark = papers.sparkSession
    v, e = f"{out_dir}/vertices", f"{out_dir}/edges"
    _write(graph.citation_vertices(papers), v)
    _write(graph.citation_edges(papers), e)
    return _built(spark, out_dir, v, e)


def build_collaboration_graph(papers: DataFrame, out_dir: str) -> BuildResult:
    """Write the co-author graph: vertices ``(name, id)`` and edges ``(src, dst)``."""
    spark = papers.sparkSession
    v, e = f"{out_dir}/vertices", f"{out_dir}/edges"
    _write(graph.collaboration_vertices(papers), v)
    _write(graph.collaboration_edges(papers), e)
    return _built(spark, out_dir, v, e)


def build_publication_graph(papers: DataFrame, out_dir: str) -> BuildResult:
    """Write the publication graph: typed vertices with degree, and typed edges.

    The degrees come from per-record counts (see ``operators.graph``), so
    the vertex table does not need a pass over the edge table.
    """
    spark = papers.sparkSession
    recs_path = f"{out_dir}/records"
    _write(records(papers, "title", "venue", "authors", "outCitations"), recs_path)
    recs = _read(spark, recs_path)
    g = ranking.build_from_records(recs)
    v, e = f"{out_dir}/vertices", f"{out_dir}/edges"
    _write(graph.with_names(g.vertices, g.titles, g.slots).select("id", "name", "type", "degree"), v)
    _write(graph.publication_edges(recs, deduplicated=True), e)
    return _built(spark, out_dir, v, e)


REPORT_BOARDS = ("paper_rank", "author_rank", "venue_rank", "most_cited_papers",
                 "most_popular_authors", "most_popular_venues", "most_cited_authors")


def ranking_report(papers: DataFrame, out_dir: str, n: int = 50) -> DataFrame:
    """The reporting job: graph built once, one rank step, 3 rankings and 4 leaderboards.

    Writes the distinct records, the vertex scores and the report table
    ``(board, position, id, name, value)``; returns the report read back.
    """
    spark = papers.sparkSession
    recs_path = f"{out_dir}/records"
    _write(records(papers, "title", "venue", "authors", "outCitations"), recs_path)
    recs = _read(spark, recs_path)
    g = ranking.build_from_records(recs)
    scores_path = f"{out_dir}/vertex_scores"
    _write(ranking.run_steps(g, 1), scores_path)
    scores = _read(spark, scores_path)

    def board(name: str, df: DataFrame, id_col, name_col, value_col, order) -> DataFrame:
        top = df.orderBy(*order).limit(n)
        return top.select(
            F.lit(name).alias("board"),
            F.row_number().over(_order_window(order)).cast("int").alias("position"),
            id_col.cast("string").alias("id"), name_col.cast("string").alias("name"),
            value_col.cast("double").alias("value"),
        )

    rank_order = [F.round("rank", 6).desc(), F.col("id").asc()]
    winners = cut_lineage(_top_vertices(scores, n))
    winners_slots = g.slots.join(
        F.broadcast(winners.where(F.col("type") == graph.AUTHOR).select(F.col("id").alias("author_id"))),
        "author_id", "left_semi")
    named = ranking.attach_names(replace(g, slots=winners_slots), winners)
    parts = []
    for bname, vtype in (("paper_rank", graph.PAPER), ("author_rank", graph.AUTHOR), ("venue_rank", graph.VENUE)):
        parts.append(board(bname, named.where(F.col("type") == vtype), F.col("id"),
                           F.col("name") if vtype != graph.VENUE else F.lit(None), F.col("rank"), rank_order))
    mcp = leaderboards.most_cited_papers(recs, n, deduplicated=True)
    parts.append(board("most_cited_papers", mcp, F.col("id"), F.col("name"), F.col("citations"),
                       [F.col("citations").desc(), F.col("id").asc()]))
    mpa = leaderboards.most_popular_authors(recs, n, deduplicated=True)
    parts.append(board("most_popular_authors", mpa, F.col("id"), F.col("name"), F.col("papers"),
                       [F.col("papers").desc(), F.col("id").asc()]))
    mpv = leaderboards.most_popular_venues(recs, n, deduplicated=True)
    parts.append(board("most_popular_venues", mpv, F.col("name"), F.lit(None), F.col("papers"),
                       [F.col("papers").desc(), F.col("name").asc()]))
    mca = leaderboards.most_cited_authors(recs, n, deduplicated=True)
    parts.append(board("most_cited_authors", mca, F.col("id"), F.col("name"), F.col("citations"),
                       [F.col("citations").desc(), F.col("id").asc()]))
    size = graph._one_row(scores.agg(F.count(F.lit(1)).alias("vertices")), graph.edge_count(recs))
    for bname, col in (("graph_vertices", "vertices"), ("graph_edges", "edges")):
        parts.append(size.select(F.lit(bname).alias("board"), F.lit(1).alias("position"),
                                 F.lit(None).cast("string").alias("id"), F.lit(None).cast("string").alias("name"),
                                 F.col(col).cast("double").alias("value")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    report_path = f"{out_dir}/report"
    _write(report, report_path)
    return _read(spark, report_path)


#: Which ranking lists the same kind of vertex as a leaderboard of counts.
RANKING_OF = {"most_cited_papers": "paper_rank", "most_popular_authors": "author_rank",
              "most_cited_authors": "author_rank", "most_popular_venues": "venue_rank"}


def counts_beside_ranks(report: DataFrame) -> DataFrame:
    """Each count leaderboard of a ranking report next to the vertex ranking of the same kind.

    One row per leaderboard and id that is on either list:
    ``(board, id, name, count_position, count, rank_position, rank)``, with
    nulls for the list that the id is not on.
    """
    counts = report.where(F.col("board").isin(*RANKING_OF)).select(
        "board", "id", F.col("name").alias("count_name"), F.col("position").alias("count_position"),
        F.col("value").cast("long").alias("count"))
    boards = F.array(*(F.struct(F.lit(board).alias("board"), F.lit(ranking_board).alias("ranking"))
                       for board, ranking_board in RANKING_OF.items()))
    ranks = report.select(
        F.inline(F.filter(boards, lambda b: b["ranking"] == F.col("board"))), "id",
        F.col("name").alias("rank_name"), F.col("position").alias("rank_position"), F.col("value").alias("rank"))
    return counts.join(ranks.drop("ranking"), ["board", "id"], "full_outer").select(
        "board", "id", F.coalesce("count_name", "rank_name").alias("name"),
        "count_position", "count", "rank_position", "rank")


def _order_window(order):
    from pyspark.sql import Window
    # Each board holds at most n rows, so a window over the whole board is small.
    return Window.partitionBy(F.lit(1)).orderBy(*order)


def _top_vertices(scores: DataFrame, n: int) -> DataFrame:
    """The top ``n`` vertices of each type (3n rows at most)."""
    papers, authors, venues = (ranking._top(scores, t, n) for t in (graph.PAPER, graph.AUTHOR, graph.VENUE))
    return papers.unionByName(authors).unionByName(venues)
