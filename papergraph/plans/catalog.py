"""Named queries over a folder of Parquet tables.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``papers.parquet``, ``paper_revisions.parquet``, ...), runs
the operator with its default parameters and returns a DataFrame.  Jobs
that write tables put them in a fresh folder under the session's shared
storage (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import bibliometrics as bib
from ..operators import discovery, graph, leaderboards, profiles, rank_studies, ranking
from ..session import fresh_dir
from ..sources.corpus import read_papers, read_table
from . import jobs


def _papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_papers(spark, data_dir)


# --- sources and graph structure -------------------------------------------------

def read_papers_json(spark, data_dir):
    from ..sources.corpus import papers_from_json_lines
    return papers_from_json_lines(read_table(spark, data_dir, "corpus_lines"))


def paper_metadata(spark, data_dir):
    from ..sources.corpus import paper_metadata as typed
    return typed(_papers(spark, data_dir))


def author_slots(spark, data_dir):
    return graph.author_slots(_papers(spark, data_dir))


def citation_vertices(spark, data_dir):
    return graph.citation_vertices(_papers(spark, data_dir))


def collaboration_vertices(spark, data_dir):
    return graph.collaboration_vertices(_papers(spark, data_dir))


def paper_vertices(spark, data_dir):
    return graph.paper_vertices(_papers(spark, data_dir))


def author_vertices(spark, data_dir):
    return graph.author_vertices(_papers(spark, data_dir))


def venue_vertices(spark, data_dir):
    return graph.venue_vertices(_papers(spark, data_dir))


def all_vertices(spark, data_dir):
    return graph.all_vertices(_papers(spark, data_dir))


def citation_edges(spark, data_dir):
    return graph.citation_edges(_papers(spark, data_dir))


def collaboration_edges(spark, data_dir):
    return graph.collaboration_edges(_papers(spark, data_dir))


def paper_venue_edges(spark, data_dir):
    return graph.paper_venue_edges(_papers(spark, data_dir))


def paper_author_edges(spark, data_dir):
    return graph.paper_author_edges(_papers(spark, data_dir))


def author_venue_edges(spark, data_dir):
    return graph.author_venue_edges(_papers(spark, data_dir))


def author_author_edges(spark, data_dir):
    return graph.author_author_edges(_papers(spark, data_dir))


def paper_paper_edges(spark, data_dir):
    return graph.paper_paper_edges(_papers(spark, data_dir))


def symmetrize_edges(spark, data_dir):
    """The citation graph with direction dropped: every citation and its reverse."""
    return graph.symmetrize_edges(graph.citation_edges(_papers(spark, data_dir)))


def publication_edges(spark, data_dir):
    return graph.publication_edges(_papers(spark, data_dir))


def publication_degrees(spark, data_dir):
    return graph.publication_degrees(_papers(spark, data_dir))


def citation_degrees(spark, data_dir):
    return graph.citation_degrees(_papers(spark, data_dir))


def collaboration_degrees(spark, data_dir):
    return graph.collaboration_degrees(_papers(spark, data_dir))


def publication_vertices(spark, data_dir):
    return graph.publication_vertices(_papers(spark, data_dir))


def graph_size(spark, data_dir):
    return graph.graph_size(_papers(spark, data_dir))


def citation_graph_build(spark, data_dir):
    res = jobs.build_citation_graph(_papers(spark, data_dir), fresh_dir(spark, "citation-graph"))
    return spark.read.parquet(res.edges_path)


def collaboration_graph_build(spark, data_dir):
    res = jobs.build_collaboration_graph(_papers(spark, data_dir), fresh_dir(spark, "collaboration-graph"))
    return spark.read.parquet(res.edges_path)


def publication_graph_build(spark, data_dir):
    res = jobs.build_publication_graph(_papers(spark, data_dir), fresh_dir(spark, "publication-graph"))
    return spark.read.parquet(res.edges_path)


# --- ranking ---------------------------------------------------------------------

def rank_inflow(spark, data_dir):
    return ranking.rank_inflow(_papers(spark, data_dir))


def vertex_rank(spark, data_dir):
    return ranking.vertex_rank(_papers(spark, data_dir), 1)


def vertex_rank_iterated(spark, data_dir):
    return ranking.vertex_rank(_papers(spark, data_dir), 3)


def top_ranked_papers(spark, data_dir):
    return ranking.top_ranked_papers(_papers(spark, data_dir))


def top_ranked_authors(spark, data_dir):
    return ranking.top_ranked_authors(_papers(spark, data_dir))


def top_ranked_venues(spark, data_dir):
    return ranking.top_ranked_venues(_papers(spark, data_dir))


def ranking_report_run(spark, data_dir):
    return jobs.ranking_report(_papers(spark, data_dir), fresh_dir(spark, "ranking-report"))


def leaderboards_against_ranks(spark, data_dir):
    return jobs.counts_beside_ranks(ranking_report_run(spark, data_dir))


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write a result table to a folder of its own and read it back."""
    out = fresh_dir(df.sparkSession, name)
    df.write.parquet(out)
    return df.sparkSession.read.parquet(out)


def rank_comparison_report(spark, data_dir):
    """Writes the comparison and, beside it, how many items lead both lists of each board."""
    out = fresh_dir(spark, "rank-comparison")
    rank_studies.rank_comparison(_papers(spark, data_dir)).write.parquet(f"{out}/items")
    items = spark.read.parquet(f"{out}/items")
    rank_studies.leaders_shared(items).write.parquet(f"{out}/shared")
    return items


def venue_rank_over_years(spark, data_dir):
    return rank_studies.venue_rank_over_years(_papers(spark, data_dir))


def author_rank_stability(spark, data_dir):
    return rank_studies.author_rank_stability(_papers(spark, data_dir))


def rank_model_backtest(spark, data_dir):
    return _written(rank_studies.rank_model_backtest(_papers(spark, data_dir)), "rank-backtest")


def future_citation_rank(spark, data_dir):
    """Writes the scores and, beside them, how well they and the plain rankings foretell later citations."""
    from ..operators.future_citations import future_citation_rank as run
    from ..operators.future_citations import score_correlation
    papers = _papers(spark, data_dir)
    out = fresh_dir(spark, "future-citations")
    run(papers).write.parquet(out)
    scores = spark.read.parquet(out)
    score_correlation(scores, papers).unionByName(rank_studies.rank_model_backtest(papers)).write.parquet(f"{out}-quality")
    return scores


def corpus_release_run(spark, data_dir):
    from .release import release_corpus
    return release_corpus(_papers(spark, data_dir), read_table(spark, data_dir, "corpus_lines"),
                          read_table(spark, data_dir, "paper_revisions"), fresh_dir(spark, "corpus-release"))


# --- leaderboards and discovery ---------------------------------------------------

def most_cited_papers(spark, data_dir):
    return leaderboards.most_cited_papers(_papers(spark, data_dir))


def most_popular_authors(spark, data_dir):
    return leaderboards.most_popular_authors(_papers(spark, data_dir))


def most_popular_venues(spark, data_dir):
    return leaderboards.most_popular_venues(_papers(spark, data_dir))


def most_cited_authors(spark, data_dir):
    return leaderboards.most_cited_authors(_papers(spark, data_dir))


def frequent_collaborators(spark, data_dir):
    return discovery.frequent_collaborators(_papers(spark, data_dir))


def top_authors_in_domain(spark, data_dir):
    return discovery.top_authors_in_domain(_papers(spark, data_dir))


def top_papers_for_topic(spark, data_dir):
    return discovery.top_papers_for_topic(_papers(spark, data_dir))


def reviewer_suggestions(spark, data_dir):
    return _written(discovery.reviewer_suggestions(_papers(spark, data_dir)), "reviewers")


def missing_references(spark, data_dir):
    from ..operators.citation_context import missing_references as run
    return _written(run(_papers(spark, data_dir)), "missing-references")


def paper_search_index(spark, data_dir):
    from ..operators.search import write_search_index
    return write_search_index(_papers(spark, data_dir), fresh_dir(spark, "search-index"))


# --- bibliometrics -----------------------------------------------------------------

def dangling_citations(spark, data_dir):
    return bib.dangling_citations(_papers(spark, data_dir))


def reverse_citation_index(spark, data_dir):
    out = fresh_dir(spark, "reverse-citation-index")
    bib.reverse_citation_index(_papers(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def author_h_index(spark, data_dir):
    return bib.author_h_index(_papers(spark, data_dir))


def venue_citation_impact(spark, data_dir):
    return bib.venue_citation_impact(_papers(spark, data_dir))


def citation_count_histogram(spark, data_dir):
    return bib.citation_count_histogram(_papers(spark, data_dir))


def citation_lag_by_venue(spark, data_dir):
    return bib.citation_lag_by_venue(_papers(spark, data_dir))


def author_self_citations(spark, data_dir):
    return bib.author_self_citations(_papers(spark, data_dir))


def co_citation_pairs(spark, data_dir):
    return bib.co_citation_pairs(_papers(spark, data_dir))


def bibliographic_coupling_pairs(spark, data_dir):
    return bib.bibliographic_coupling_pairs(_papers(spark, data_dir))


def topic_cooccurrence(spark, data_dir):
    return bib.topic_cooccurrence(_papers(spark, data_dir))


def venue_author_overlap(spark, data_dir):
    return bib.venue_author_overlap(_papers(spark, data_dir))


# --- profiles, roll-ups and checks ------------------------------------------------

def venue_year_rollup(spark, data_dir):
    return profiles.venue_year_rollup(_papers(spark, data_dir))


def topic_year_trends(spark, data_dir):
    return profiles.topic_year_trends(_papers(spark, data_dir))


def author_name_variants(spark, data_dir):
    return profiles.author_name_variants(_papers(spark, data_dir))


def duplicate_titles(spark, data_dir):
    return profiles.duplicate_titles(_papers(spark, data_dir))


def corpus_quality_report(spark, data_dir):
    out = fresh_dir(spark, "corpus-quality-report")
    profiles.corpus_quality_report(_papers(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def label_conflicts(spark, data_dir):
    return profiles.label_conflicts(read_table(spark, data_dir, "field_labels"), _papers(spark, data_dir))


def paper_profile_table(spark, data_dir):
    out = fresh_dir(spark, "paper-profiles")
    profiles.paper_profile_table(_papers(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def author_profile_table(spark, data_dir):
    out = fresh_dir(spark, "author-profiles")
    profiles.author_profile_table(_papers(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def distinct_collaborators(spark, data_dir):
    return profiles.distinct_collaborators(_papers(spark, data_dir))


def venue_top_authors(spark, data_dir):
    return profiles.venue_top_authors(_papers(spark, data_dir))


def author_top_venues(spark, data_dir):
    return profiles.author_top_venues(_papers(spark, data_dir))


def venue_spelling_map(spark, data_dir):
    return profiles.venue_spelling_map(_papers(spark, data_dir))


def clean_corpus_build(spark, data_dir):
    """Writes the cleaned corpus and, beside it, how many records each repair changed."""
    from ..sources.cleaning import build_clean_corpus
    return build_clean_corpus(_papers(spark, data_dir), fresh_dir(spark, "clean-corpus")).papers


def paper_disruption_index(spark, data_dir):
    from ..operators.citation_context import paper_disruption_index as run
    return run(_papers(spark, data_dir))


def venue_impact_factor(spark, data_dir):
    return bib.venue_impact_factor(_papers(spark, data_dir))


def topic_citation_flow(spark, data_dir):
    return bib.topic_citation_flow(_papers(spark, data_dir))


# --- ingest, revisions and streams -----------------------------------------------------

def ingest_corpus_lines(spark, data_dir):
    from ..sources.ingest import ingest_corpus_lines as ingest, write_ingest
    out = fresh_dir(spark, "ingest")
    write_ingest(ingest(read_table(spark, data_dir, "corpus_lines")), out)
    return spark.read.parquet(f"{out}/papers")


def merge_paper_revisions(spark, data_dir, job_dir=None):
    """Pass the same ``job_dir`` again to apply only what arrived since; by default a run starts afresh."""
    from ..sources.revisions import run_merge_job
    return run_merge_job(spark, _papers(spark, data_dir), read_table(spark, data_dir, "paper_revisions"),
                         job_dir or fresh_dir(spark, "merged-papers"))


def paper_history_table(spark, data_dir):
    from ..sources.revisions import paper_history
    return _written(paper_history(_papers(spark, data_dir), read_table(spark, data_dir, "paper_revisions")),
                    "paper-history")


def refresh_ranks_after_revisions(spark, data_dir):
    from ..sources.revisions import run_merge_job
    merged = run_merge_job(spark, _papers(spark, data_dir), read_table(spark, data_dir, "paper_revisions"),
                           fresh_dir(spark, "merged-papers"))
    out = fresh_dir(spark, "refreshed-ranks")
    ranking.vertex_rank(merged, 1).write.parquet(out)
    return spark.read.parquet(out)


def _feed(spark, data_dir):
    from ..streaming.revisions import read_feed
    # A file stream watches a folder or a glob; this glob names exactly the one file.
    return read_feed(spark, f"{data_dir.rstrip('/')}/paper_revisions.parque[t]")


def stream_revisions_upsert(spark, data_dir):
    from ..streaming import revisions as st
    base = fresh_dir(spark, "stream-upsert")
    table = st.RecordsTable(f"{base}/table")
    table.create(_papers(spark, data_dir))
    st.stream_revisions_upsert(_feed(spark, data_dir), table, f"{base}/checkpoint")
    return table.current(spark)


def stream_dedup_revisions(spark, data_dir):
    from ..streaming import revisions as st
    base = fresh_dir(spark, "stream-dedup")
    st.stream_dedup_revisions(_feed(spark, data_dir), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def stream_venue_daily_events(spark, data_dir):
    from ..streaming import revisions as st
    base = fresh_dir(spark, "stream-venue-days")
    st.stream_venue_daily_events(_feed(spark, data_dir), f"{base}/out", f"{base}/checkpoint")
    return st.read_latest(spark, f"{base}/out", ["day", "venue"])


def stream_citation_counts(spark, data_dir):
    from ..streaming import revisions as st
    base = fresh_dir(spark, "stream-citations")
    papers = _papers(spark, data_dir)
    table = st.RecordsTable(f"{base}/table")
    table.create(papers)
    st.base_citation_counts(papers, f"{base}/base_counts")
    st.stream_citation_counts(_feed(spark, data_dir), table, f"{base}/deltas", f"{base}/checkpoint")
    return st.read_citation_counts(spark, f"{base}/base_counts", f"{base}/deltas")


def approx_top_cited_stream(spark, data_dir):
    from ..streaming import revisions as st
    base = fresh_dir(spark, "stream-top-cited")
    st.stream_top_cited(_feed(spark, data_dir), f"{base}/summary", f"{base}/checkpoint")
    return st.read_top_cited(spark, f"{base}/summary")


def stream_withdrawal_alerts(spark, data_dir):
    from ..streaming import withdrawals as st
    base = fresh_dir(spark, "withdrawal-alerts")
    st.stream_withdrawal_alerts(_feed(spark, data_dir), f"{data_dir.rstrip('/')}/papers.parquet", base,
                                f"{base}/checkpoint")
    return st.read_withdrawal_alerts(spark, base)


# --- graph algorithms ----------------------------------------------------------------

def citation_pagerank(spark, data_dir):
    from ..operators.graph_algorithms import citation_pagerank as run
    return run(_papers(spark, data_dir))


def citation_pagerank_personalized(spark, data_dir):
    from ..operators.graph_algorithms import citation_pagerank as run
    return run(_papers(spark, data_dir), topic="Machine Learning", tol=1e-6)


def citation_hits(spark, data_dir):
    from ..operators.graph_algorithms import citation_hits as run
    return run(_papers(spark, data_dir))


def coauthor_components(spark, data_dir):
    from ..operators.graph_algorithms import coauthor_components as run
    return run(_papers(spark, data_dir))


def citation_weak_components(spark, data_dir):
    from ..operators.graph_algorithms import citation_weak_components as run
    return run(_papers(spark, data_dir))


def collaboration_distance(spark, data_dir):
    from ..operators.graph_algorithms import collaboration_distance as run
    return run(_papers(spark, data_dir))


def citation_reach_k_hops(spark, data_dir):
    from ..operators.graph_algorithms import citation_reach_k_hops as run
    return run(_papers(spark, data_dir))


def coauthor_kcore(spark, data_dir):
    from ..operators.graph_algorithms import coauthor_kcore as run
    return run(_papers(spark, data_dir))


def coauthor_triangles(spark, data_dir):
    from ..operators.graph_algorithms import coauthor_triangles as run
    return run(_papers(spark, data_dir))


def coauthor_label_propagation(spark, data_dir):
    from ..operators.graph_algorithms import coauthor_label_propagation as run
    return run(_papers(spark, data_dir))


# --- approximate answers and restartable jobs --------------------------------------------

def approx_distinct_authors_per_venue(spark, data_dir):
    from ..operators.sketches import approx_distinct_authors_per_venue as run
    return run(_papers(spark, data_dir))


def approx_citation_quantiles(spark, data_dir):
    from ..operators.sketches import approx_citation_quantiles as run
    return run(_papers(spark, data_dir))


def venue_similarity_minhash(spark, data_dir):
    from ..operators.sketches import venue_similarity_minhash as run
    return run(_papers(spark, data_dir))


def near_duplicate_titles(spark, data_dir):
    from ..operators.sketches import near_duplicate_titles as run
    return run(_papers(spark, data_dir))


def citation_cycles(spark, data_dir):
    from ..operators.citation_paths import citation_cycles as run
    return run(_papers(spark, data_dir))


def citation_main_path(spark, data_dir):
    from ..operators.citation_paths import citation_main_path as run
    return run(_papers(spark, data_dir))


def author_brokerage(spark, data_dir):
    from ..operators.author_networks import author_brokerage as run
    return run(_papers(spark, data_dir))


def author_reach_profile(spark, data_dir):
    from ..operators.author_networks import author_reach_profile as run
    return run(_papers(spark, data_dir))


def coauthor_modularity_groups(spark, data_dir):
    """Writes the groups and, beside them, the modularity reached."""
    from ..operators.author_groups import coauthor_modularity_groups as run
    found = run(_papers(spark, data_dir))
    out = fresh_dir(spark, "author-groups")
    found.groups.write.parquet(out)
    spark.createDataFrame([(found.modularity,)], "modularity double").write.parquet(f"{out}-quality")
    return spark.read.parquet(out)


def cocitation_backbone(spark, data_dir):
    from ..operators.backbone import cocitation_backbone as run
    return run(_papers(spark, data_dir))


# --- the corpus along time -----------------------------------------------------------------

def topic_bursts(spark, data_dir):
    from ..operators.over_time import topic_bursts as run
    return run(_papers(spark, data_dir))


def citations_as_of(spark, data_dir):
    from ..operators.over_time import citations_as_of as run
    return _written(run(read_table(spark, data_dir, "field_labels"), _papers(spark, data_dir),
                        read_table(spark, data_dir, "paper_revisions")), "labels-as-of")


def vertex_rank_resumable(spark, data_dir, job_dir=None):
    """Pass the ``job_dir`` of a stopped run to go on from its last finished step."""
    return ranking.vertex_rank_resumable(_papers(spark, data_dir), job_dir or fresh_dir(spark, "rank-steps"), 10)


# --- learning ------------------------------------------------------------------------------

def field_classifier(spark, data_dir):
    from ..operators.learning import field_classifier as run
    res = run(_papers(spark, data_dir), read_table(spark, data_dir, "field_labels"))
    out = fresh_dir(spark, "field-predictions")
    res.predictions.write.parquet(out)
    spark.createDataFrame([(res.held_out_accuracy, res.majority_baseline)],
                          "held_out_accuracy double, majority_baseline double").write.parquet(f"{out}-quality")
    return spark.read.parquet(out)


def coauthor_link_prediction(spark, data_dir):
    from ..operators.learning import coauthor_link_prediction as run
    return run(_papers(spark, data_dir)).pairs


def author_disambiguation(spark, data_dir):
    from ..operators.learning import author_disambiguation as run
    return run(_papers(spark, data_dir))


def paper_topic_clustering(spark, data_dir):
    from ..operators.learning import paper_topic_clustering as run
    return run(_papers(spark, data_dir))


def paper_walk_vectors(spark, data_dir):
    from ..operators.walks import paper_walk_vectors as run
    return run(_papers(spark, data_dir))
