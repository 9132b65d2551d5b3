"""Operators on graph state: one row per node with ``node, rank, links``.

This is the adjacency-list form that the text format holds. The ranking
itself runs on the edge layout of ``rank.py``: these operators turn the
links into weighted edges, run the updates there, and attach the link
lists again, so no update ever ships whole link lists through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import rank as R


def out_degree(graph: DataFrame) -> DataFrame:
    """``node, out_degree``: length of each link list, duplicates and self-loops included."""
    return graph.select("node", F.coalesce(F.size("links"), F.lit(0)).cast("long").alias("out_degree"))


def contributions(graph: DataFrame) -> DataFrame:
    """``src, dst, contribution``: the rank each link carries, ``rank / out-degree``.

    The division happens after the explode, so a node without links (an
    empty list) sends nothing instead of dividing by zero.
    """
    links = graph.select(F.col("node").alias("src"), "rank", F.size("links").alias("_deg"),
                         F.explode("links").alias("dst"))
    return links.select("src", "dst", (F.col("rank") / F.col("_deg")).alias("contribution"))


def _layout(graph: DataFrame) -> tuple[R.RankGraph, DataFrame]:
    edges = graph.select(F.col("node").alias("src"), F.explode("links").alias("dst"))
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    nodes = (graph.select("node").unionByName(edges.select(F.col("dst").alias("node")))
             .distinct())
    layout = R.rank_graph(pairs, nodes=nodes)
    start = (layout.nodes.join(graph.select("node", "rank"), "node", "left")
             .select("node", F.coalesce("rank", F.lit(1.0)).alias("rank")))
    return layout, start


def _with_links(graph: DataFrame, ranks: DataFrame) -> DataFrame:
    dtype = graph.schema["links"].dataType.simpleString()
    links = graph.select("node", "links")
    return ranks.join(links, "node", "left").select(
        "node", "rank", F.coalesce("links", F.expr(f"cast(array() as {dtype})")).alias("links"))


def pagerank(graph: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Graph state after ``iterations`` synchronous updates from its current ranks.

    Link targets without a row of their own join with no links and rank 1.0.
    """
    R.check_params(iterations, damping)
    layout, start = _layout(graph)
    return _with_links(graph, R.pagerank(layout, iterations, damping, start=start))


def rank_step(graph: DataFrame, damping: float) -> DataFrame:
    """Graph state after one update."""
    return pagerank(graph, 1, damping)


def ranking(ranks: DataFrame, descending: bool = False) -> DataFrame:
    """``node, rank`` sorted numerically by rank, then by node; links are dropped."""
    order = F.col("rank").desc() if descending else F.col("rank").asc()
    return ranks.select("node", "rank").orderBy(order, F.col("node").asc())
