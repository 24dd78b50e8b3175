"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.llm.work import written


def connected_components(links: DataFrame, folder: str, name: str) -> DataFrame:
    """Label each node of ``links`` (a long, b long) with the smallest node it can reach.

    Every step replaces a node's links by links to its smallest neighbour, first for larger
    neighbours and then for smaller ones, and writes the new links to ``folder``, until nothing
    changes. Groups only ever meet in minima, so a node with very many links costs one row per
    task. Returns (node, root) for nodes with links; null ends and self-links are ignored.
    """
    links = links.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct()
    state, step = None, 0
    while True:
        links = written(links, folder, f"{name}-{step}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return links.selectExpr("a node", "b root").union(links.selectExpr("b", "b").distinct())
        state, step = now, step + 1
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.where("b > a").join(lowest, "a").selectExpr("b a", "least(a, m) b")
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        links = (large.join(lowest, "a").selectExpr("b a", "m b").union(lowest)
                 .where("a <> b").distinct())
