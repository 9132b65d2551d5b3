"""Monte Carlo ranking by random walks.

With ``r'(v) = (1 - d) + d * S(v)``, the fixed point is
``r(v) = (1 - d) * E[visits to v]`` when one walk starts at every node and,
at each step, continues with probability ``d`` along a uniformly chosen
out-link (stopping at a node without out-links). Starting ``W`` walks per
node and dividing the visit counts by ``W`` estimates it.

Every walk step is a join of the live walkers with an out-link index keyed
by ``(src, idx)``: the walker draws ``idx`` uniformly below its node's
out-degree. The index numbers each source's links from a global sort, so no
per-source window ever holds a hub's links in one task, and the walkers of a
hub spread over its many ``(src, idx)`` keys. The index is bucketed by both
and knows each target's out-degree, so a step shuffles only the walkers. Each step's walkers are saved,
so the random draws are never replayed differently after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph as G
from ..operators.order import with_position
from ..session import save_table
from .crawl import PRUNING_ROUNDS, DEFAULT_DAMPING, crawl_edges

WALKS_PER_NODE = 64


def walk_step(walkers: DataFrame, index: DataFrame, damping: float, seed: int) -> DataFrame:
    """Where the walkers ``(node, deg, w)`` that go on arrive, each along a random out-link."""
    live = (walkers.where((F.rand(seed) < F.lit(damping)) & (F.col("deg") > 0))
            .select(F.col("node").alias("src"), F.floor(F.rand(seed + 1) * F.col("deg")).cast("long").alias("idx"), "w"))
    return live.join(index, ["src", "idx"]).select(F.col("dst").alias("node"), F.col("dst_deg").alias("deg"), "w")


def walk_ranks(edges: DataFrame, damping: float = DEFAULT_DAMPING, walks_per_node: int = WALKS_PER_NODE,
               max_rounds: int | None = PRUNING_ROUNDS, seed: int = 17) -> DataFrame:
    """``node, rank`` estimated from ``walks_per_node`` walks per node of the pruned graph."""
    pruned = G.prune_links(G.prepare_links(edges), max_rounds)
    occurrences = G.edge_occurrences(edges, pruned)
    placed = with_position(occurrences, [F.col("src").asc(), F.col("dst").asc()], "_pos")
    first = save_table(placed.groupBy("src").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("deg")), "walk_degrees")
    degrees = first.select(F.col("src").alias("dst"), "deg")
    numbered = placed.join(first.drop("deg"), "src").select("src", (F.col("_pos") - F.col("_first")).alias("idx"), "dst")
    index = save_table(numbered.join(degrees, "dst", "left").select("src", "idx", "dst", F.coalesce("deg", F.lit(0)).alias("dst_deg")),
                       "walk_index", bucket_by=("src", "idx"), repartition=True)
    starts = G.vertices(pruned.pairs).join(degrees.withColumnRenamed("dst", "node"), "node", "left")
    walkers = save_table(starts.select("node", F.coalesce("deg", F.lit(0)).alias("deg"),
                                       F.explode(F.sequence(F.lit(1), F.lit(walks_per_node))).alias("w")),
                         "walkers", observe={"n": F.count(F.lit(1))})
    steps = [walkers.select("node")]
    t = 0
    while (walkers.observed.get("n") or 0) > 0:
        t += 1
        walkers = save_table(walk_step(walkers, index, damping, seed * 1000 + 2 * t), "walkers", observe={"n": F.count(F.lit(1))})
        steps.append(walkers.select("node"))
    visits = steps[0]
    for s in steps[1:]:
        visits = visits.unionByName(s)
    counts = visits.groupBy("node").agg(F.count(F.lit(1)).alias("visits"))
    scale = (1.0 - damping) / walks_per_node
    return counts.select("node", (F.col("visits") * F.lit(scale)).alias("rank"))


def random_walk_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Random-walk estimate of the crawl ranks at damping 0.15."""
    return walk_ranks(crawl_edges(spark, tables))
