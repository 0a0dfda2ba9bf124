"""papergraph: publication-graph analytics on Apache Spark.

Builds citation, co-authorship and typed publication graphs from a corpus of
paper records, ranks papers, authors and venues, and answers leaderboard,
bibliometric, graph and streaming questions -- all as Spark DataFrame jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
