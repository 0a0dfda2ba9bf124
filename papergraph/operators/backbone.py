"""A map of the literature: the strongest co-citation links that join all co-cited papers without a circle.

This is the maximum spanning forest of the co-citation graph.  Every group
of joined papers, at first each paper alone, picks its strongest link to
another group; the groups so linked become one, and the links inside it go
(Borůvka's method).  Groups at least halve in number each round.  Ties are
broken by the papers' ids, so all groups rank links alike and never close a
circle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved
from .graph_algorithms import citation_links, min_label_components
from .pairs import all_pairs


def cocitation_backbone(papers: DataFrame) -> DataFrame:
    """``(paper_a, paper_b, together)``: the backbone's links, with how many records cite both papers."""
    _, edges = citation_links(papers)
    # A record that cites itself has both it and the others in its list.
    own = papers.where(F.array_contains("outCitations", F.col("id"))).select(
        F.col("id").alias("group"), F.col("id").alias("item")).distinct()
    cited = saved(edges.select(F.col("src").alias("group"), F.col("dst").alias("item")).unionByName(own))
    return spanning_forest(_candidates(cited)).select(
        F.col("a").alias("paper_a"), F.col("b").alias("paper_b"), "together")


def _candidates(cited: DataFrame) -> DataFrame:
    """``(a, b, together)`` of every link that can be in the forest.

    Where a single record cites two papers together, both are linked at least
    as strongly to the first paper of its list, and that link ranks before
    theirs.  So of the links of one record only those of its first paper count.
    """
    pairs = all_pairs(cited)
    first = F.min("item").over(Window.partitionBy("group"))
    stars = cited.select(first.alias("a"), F.col("item").alias("b")).where("a < b").distinct()
    return saved(pairs.where("together > 1").unionByName(
        pairs.where("together = 1").join(stars, ["a", "b"], "left_semi").select("a", "b", "together")))


def spanning_forest(links: DataFrame) -> DataFrame:
    """The maximum spanning forest of ``links (a, b, together)``; of equal links the one with smaller ends goes first."""
    link = F.struct((-F.col("together")).alias("weaker"), "a", "b")
    rest = links.select(F.col("a").alias("from"), F.col("b").alias("to"), link.alias("link"))
    found = []
    while not rest.isEmpty():
        ends = rest.select(F.col("from").alias("group"), "from", "to", "link").unionByName(
            rest.select(F.col("to").alias("group"), "from", "to", "link"))
        best = saved(ends.groupBy("group").agg(F.min(F.struct("link", "from", "to")).alias("best")).select("best.*").distinct())
        found.append(best.select("link"))
        groups = best.select(F.explode(F.array("from", "to")).alias("id")).distinct()
        joined = saved(min_label_components(groups, best.select(F.col("from").alias("src"), F.col("to").alias("dst"))))
        # Every group has picked a link, so every end has a new group; of links between the same two only the best can count.
        rest = saved(
            rest.join(joined.select(F.col("id").alias("from"), F.col("component").alias("x")), "from")
            .join(joined.select(F.col("id").alias("to"), F.col("component").alias("y")), "to").where("x != y")
            .groupBy(F.least("x", "y").alias("from"), F.greatest("x", "y").alias("to")).agg(F.min("link").alias("link")))
    return reduce(DataFrame.unionByName, found or [rest.select("link")]).select(
        "link.a", "link.b", (-F.col("link.weaker")).alias("together"))
