"""Keeping settled ranks up to date when links change.

Settled ranks are those that an update leaves as they are. When some links change, only the pages that
they lead to are off at first. What a page is off by is added to its rank and passed on along its
links, damped each time, until nothing worth passing on is left. Pages that the changes don't reach are
never touched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import save_table, scratch_tables, static_plans
from .rank import link_sums, rank_graph, until_converged

# Relative to a rank, which is 1 - damping at least, this is far below what a rank is read for.
TOLERANCE = 1e-10


def shared_links(pairs: DataFrame) -> DataFrame:
    """``src, dst, w`` of weighted edges ``(src, dst, n)``: the part of its rank that a page sends along each link."""
    degrees = pairs.groupBy("src").agg(F.sum("n").alias("_deg"))
    return pairs.join(degrees, "src").select("src", "dst", (F.col("n") / F.col("_deg")).alias("w"))


def settled_ranks(pairs: DataFrame, damping: float) -> DataFrame:
    """``node, rank`` after as many updates as it takes until no rank moves, from weighted edges ``(src, dst, n)``."""
    with scratch_tables() as made:
        return made.keep(until_converged(rank_graph(pairs), damping, TOLERANCE, 10_000)[0])


def _first_errors(old: DataFrame, new: DataFrame, ranks: DataFrame, damping: float) -> DataFrame:
    """``node, off``: what the saved ranks are off by on the new links; other nodes are right.

    ``old`` and ``new`` are ``(src, dst, w)``. Only links whose share changed count.
    """
    changed = old.withColumnRenamed("w", "was").join(new, ["src", "dst"], "full").select(
        "src", "dst", (F.coalesce("w", F.lit(0.0)) - F.coalesce("was", F.lit(0.0))).alias("more")).where("more <> 0")
    sent = changed.join(ranks.select(F.col("node").alias("src"), "rank"), "src", "left")
    start = F.coalesce("rank", F.lit(1.0 - damping))
    return sent.groupBy(F.col("dst").alias("node")).agg((F.lit(damping) * F.sum(start * F.col("more"))).alias("off"))


def refreshed_ranks(ranks: DataFrame, old_pairs: DataFrame, new_pairs: DataFrame, damping: float) -> DataFrame:
    """The settled ranks of ``new_pairs``, from the settled ``ranks`` of ``old_pairs``.

    Both are weighted edges ``(src, dst, n)``. ``damping`` must be below 1.
    """
    if not 0 <= damping < 1:
        raise ValueError("ranks only settle with damping from 0 to below 1")
    with scratch_tables() as made:
        graph = rank_graph(new_pairs)
        off = _first_errors(shared_links(old_pairs), shared_links(new_pairs), ranks, damping)
        steps = []
        while True:
            # A page passes on its own error only if it is large enough to matter.
            step = save_table(off.join(graph.nodes, "node", "left_semi"), "off", bucket_by="node", observe={"most": F.max(F.abs("off"))})
            steps.append(step.select("node", "off"))
            if (step.observed.get("most") or 0.0) <= TOLERANCE:
                break
            moving = step.where(F.abs("off") > TOLERANCE).select("node", F.col("off").alias("rank"))
            with static_plans(graph.nodes.sparkSession):
                off = link_sums(graph, moving).select("node", (F.lit(damping) * F.col("s")).alias("off"))
        added = reduce(DataFrame.unionByName, steps).groupBy("node").agg(F.sum("off").alias("off"))
        found = graph.nodes.join(ranks, "node", "left").join(added, "node", "left").select(
            "node", (F.coalesce("rank", F.lit(1.0 - damping)) + F.coalesce("off", F.lit(0.0))).alias("rank"))
        return made.keep(save_table(found, "refreshed", bucket_by="node"))
