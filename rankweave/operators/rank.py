"""Rank updates on a link graph.

One update is ``r'(v) = (1 - d) + d * S(v)`` where ``S(v)`` sums
``r(u) / outdeg(u)`` over the edge occurrences ``u -> v``. Here ``d`` is the
damping factor: 0.15 weights the link sum lightly, the textbook 0.85 heavily.
Every node starts at 1.0, updates are synchronous, a node without out-links
sends nothing, and the lost share is not redistributed.

Physical layout, chosen so one update needs a single shuffle of partial sums:

* edges are stored once as ``(src, dst, w)`` with ``w = n / outdeg(src)``,
  hash-partitioned by ``src``;
* cached links and nodes are sorted within their partitions, so both joins
  merge, can spill, and sort only the ranks anew;
* ranks and the node list are hash-partitioned by ``node`` with the same
  partition count, so the edge/rank join and the node/sum join need no
  exchange;
* sources that hold a large share of the edges are stored apart and joined
  with a broadcast of their few ranks, so no task owns a hub's out-links;
* the sum per target is aggregated partially before its shuffle, so a
  heavily linked page costs one row per task;
* edges, nodes and every update's ranks are written as bucketed tables in
  the shared checkpoint folder: the bucketing is what lets the joins skip
  their exchanges, and the written tables keep the plan flat and survive
  lost executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import release, save_table, scratch_tables, shuffle_partitions, static_plans
from .skew import hub_ids, only_keys, split_by_keys


def check_params(iterations: int | None = 0, damping: float | None = 0.5) -> None:
    if iterations is None or not isinstance(iterations, int) or iterations < 0:
        raise ValueError(f"iterations must be a non-negative int, got {iterations!r}")
    if damping is None or (isinstance(damping, float) and math.isnan(damping)) or not 0.0 <= damping <= 1.0:
        raise ValueError(f"damping must lie in [0, 1], got {damping!r}")


@dataclass
class RankGraph:
    """Edges and nodes laid out for repeated rank updates."""

    nodes: DataFrame            # node; hash-partitioned by node
    cold: DataFrame             # src, dst, w; hash-partitioned by src
    hot: DataFrame | None       # src, dst, w for hub sources
    hot_src: list | None        # the hub source ids (few)

    def initial_ranks(self, value: float = 1.0) -> DataFrame:
        return self.nodes.select("node", F.lit(float(value)).alias("rank"))


def rank_graph(pairs: DataFrame, nodes: DataFrame | None = None,
               hot_src: list | None | str = "find", shares: bool = True) -> RankGraph:
    """Lay out weighted edges ``(src, dst, n)`` for rank updates.

    Nodes are the endpoints of the edges unless ``nodes`` (column ``node``,
    plus any per-node columns an update needs) is given, in which case it
    must contain every endpoint. ``hot_src`` are
    hub sources found earlier (for instance on the unpruned edges); by
    default they are looked up here. With ``shares=False`` a node does not divide what it
    sends among its links, but sends it along each of them.
    """
    # Saved once, because the nodes and the links are both made from it.
    pairs = own = save_table(pairs.select("src", "dst", "n"), "pairs", observe={"pairs": F.count(F.lit(1)), "edges": F.sum("n")})
    if isinstance(hot_src, str):
        hot_src, _ = hub_ids(pairs, pairs.observed.get("pairs") or 0, pairs.observed.get("edges") or 0)
    if nodes is None:
        nodes = (pairs.select(F.col("src").alias("node"))
                 .unionByName(pairs.select(F.col("dst").alias("node"))).distinct())
    nodes = save_table(nodes, "nodes", bucket_by="node", repartition=True, cache=True)
    hot_rows, cold_rows = split_by_keys(pairs, "src", hot_src)

    def weighted(links: DataFrame, degree: Column) -> DataFrame:
        return links.select("src", "dst", (F.col("n") / degree if shares else F.col("n").cast("double")).alias("w"))

    # All links of a source lie together once they are dealt by source, so its degree takes no shuffle of its own.
    dealt = cold_rows.repartition(shuffle_partitions(pairs.sparkSession), "src")
    cold = save_table(weighted(dealt, F.sum("n").over(Window.partitionBy("src"))), "by_source", bucket_by="src", cache=True)
    hot = None
    if hot_rows is not None:
        degrees = hot_rows.groupBy("src").agg(F.sum("n").alias("_deg"))
        hot = save_table(weighted(hot_rows.join(F.broadcast(degrees), "src"), F.col("_deg")), "hub_sources")
    release(own)
    return RankGraph(nodes, cold, hot, hot_src)


def link_sums(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """``node, s``: the rank each node receives over its in-links (only nodes with in-links)."""
    r = ranks.select(F.col("node").alias("src"), "rank")
    flows = graph.cold.join(r.hint("merge"), "src").select("dst", (F.col("rank") * F.col("w")).alias("c"))
    if graph.hot is not None:
        hub_ranks = only_keys(r, "src", graph.hot_src)
        flows = flows.unionByName(
            graph.hot.join(F.broadcast(hub_ranks), "src").select("dst", (F.col("rank") * F.col("w")).alias("c")))
    return flows.groupBy(F.col("dst").alias("node")).agg(F.sum("c").alias("s"))


def rank_step(graph: RankGraph, ranks: DataFrame, damping: float) -> DataFrame:
    """One synchronous update; every node of the graph gets a row."""
    sums = link_sums(graph, ranks)
    d = F.lit(float(damping))
    new = (F.lit(1.0) - d) + d * F.coalesce(F.col("s"), F.lit(0.0))
    return graph.nodes.join(sums.hint("merge"), "node", "left").select("node", new.alias("rank"))


def rank_updates(graph: RankGraph, ranks: DataFrame, damping: float,
                 iterations: int | None, folder: str | None = None) -> Iterator[DataFrame]:
    """Yield the saved ranks after each update, ``iterations`` times
    (forever when ``iterations`` is None; the caller stops).

    With ``folder`` the ranks after update i are written to ``folder/iteration=i`` and stay there.
    """
    check_params(0 if iterations is None else iterations, damping)
    i = 0
    spark = graph.nodes.sparkSession
    while iterations is None or i < iterations:
        with static_plans(spark):
            ranks = save_table(rank_step(graph, ranks, damping), "ranks", bucket_by="node",
                               path=folder and f"{folder}/iteration={i + 1}")
        i += 1
        yield ranks


# Updates chained in one job between two saved rank tables when no hub branch exists.
STEPS_PER_SAVE = 5


def pagerank(graph: RankGraph, iterations: int, damping: float,
             start: DataFrame | None = None, steps_per_save: int | None = None) -> DataFrame:
    """Ranks after ``iterations`` updates from ``start`` (default: 1.0 everywhere).

    Several updates run as one job between saved rank tables: each update
    reads the previous ranks once, so the plan grows linearly. With hub
    sources an update reads them twice, so every update is saved.
    """
    check_params(iterations, damping)
    per = steps_per_save or (1 if graph.hot is not None else STEPS_PER_SAVE)
    ranks = start if start is not None else graph.initial_ranks()
    done = 0
    with static_plans(graph.nodes.sparkSession):
        while done < iterations:
            step = min(per, iterations - done)
            prev = ranks
            for _ in range(step):
                ranks = rank_step(graph, ranks, damping)
            ranks = save_table(ranks, "ranks", bucket_by="node")
            if prev is not start:
                release(prev)
            done += step
    return ranks


def pagerank_each(graph: RankGraph, settings: list[tuple[int, float]]) -> list[DataFrame]:
    """``node, rank`` for each ``(iterations, damping)`` of ``settings``, every node starting at 1.0.

    The ranks under all settings stand side by side, so an update passes over the links once for all of them.
    """
    for iterations, damping in settings:
        check_params(iterations, damping)
    names = [f"rank{i}" for i in range(len(settings))]
    ranks = graph.nodes.select("node", *[F.lit(1.0).alias(name) for name in names])
    last, done = max((iterations for iterations, _ in settings), default=0), 0
    r = [F.col(name) for name in names]
    with static_plans(graph.nodes.sparkSession):
        while done < last:
            prev = ranks
            for _ in range(min(1 if graph.hot is not None else STEPS_PER_SAVE, last - done)):
                going = [i for i, (iterations, _) in enumerate(settings) if iterations > done]
                shares = ranks.select(F.col("node").alias("src"), *[names[i] for i in going])
                sent = graph.cold.join(shares.hint("merge"), "src")
                if graph.hot is not None:
                    sent = sent.unionByName(graph.hot.join(F.broadcast(only_keys(shares, "src", graph.hot_src)), "src"))
                sums = sent.groupBy(F.col("dst").alias("node")).agg(*[F.sum(r[i] * F.col("w")).alias(f"s{i}") for i in going])
                new = [(F.lit(1.0 - d) + F.lit(float(d)) * F.coalesce(f"s{i}", F.lit(0.0))).alias(names[i]) if i in going else r[i]
                       for i, (_, d) in enumerate(settings)]
                kept = [names[i] for i in range(len(settings)) if i not in going]
                # Settings that are through keep their ranks.
                nodes = ranks.select("node", *kept) if kept else graph.nodes.select("node")
                ranks = nodes.join(sums.hint("merge"), "node", "left").select("node", *new)
                done += 1
            ranks = save_table(ranks, "ranks", bucket_by="node")
            release(prev)
    return [ranks.select("node", F.col(name).alias("rank")) for name in names]


def rank_history(graph: RankGraph, iterations: int, damping: float, start: DataFrame | None = None) -> DataFrame:
    """``iteration, node, rank`` for iterations 0 to ``iterations``, from ``start`` (default: 1.0 everywhere)."""
    check_params(iterations, damping)
    r0 = start if start is not None else graph.initial_ranks()
    parts = [r0.select(F.lit(0).alias("iteration"), "node", "rank")]
    for i, r in enumerate(rank_updates(graph, r0, damping, iterations), start=1):
        parts.append(r.select(F.lit(i).alias("iteration"), "node", "rank"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_history(graph: RankGraph, folder: str, iterations: int, damping: float) -> DataFrame:
    """Keep the ranks of every iteration from 0 on in ``folder``, each written once.

    Returns the folder as ``iteration, node, rank``.
    """
    with scratch_tables():
        first = save_table(graph.initial_ranks(), "ranks", bucket_by="node", path=f"{folder}/iteration=0")
        for _ in rank_updates(graph, first, damping, iterations, folder):
            pass
    kind = first.schema["node"].dataType.simpleString()
    return graph.nodes.sparkSession.read.schema(f"node {kind}, rank double, iteration int").parquet(folder).select(
        "iteration", "node", "rank")


def max_change(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row: ``max_change, total_change`` of absolute rank differences per node."""
    diff = F.abs(F.col("n.rank") - F.col("o.rank"))
    return (new.alias("n").join(old.alias("o"), "node")
            .agg(F.max(diff).alias("max_change"), F.sum(diff).alias("total_change")))


def until_converged(graph: RankGraph, damping: float, tolerance: float,
                    max_iterations: int, start: DataFrame | None = None) -> tuple[DataFrame, int]:
    """Update until no rank moves by more than ``tolerance`` in one update, or
    ``max_iterations`` updates; returns the ranks and the number of updates."""
    check_params(max_iterations, damping)
    ranks = start if start is not None else graph.initial_ranks()
    done = 0
    for new in rank_updates(graph, ranks, damping, max_iterations):
        done += 1
        change = max_change(ranks, new).first()["max_change"]
        ranks = new
        if change is None or change <= tolerance:
            break
    return ranks, done


def rank_edges(edges: DataFrame, *, iterations: int, damping: float, max_rounds: int | None = 10) -> DataFrame:
    """The whole ranking: prune ``max_rounds`` rounds (None: until stable), lay the
    graph out, apply ``iterations`` updates; returns ``node, rank``, the only table that stays.

    Usable with ``DataFrame.transform``:
    ``edges.transform(lambda e: rank_edges(e, iterations=10, damping=0.15))``.
    """
    from . import graph as G

    check_params(iterations, damping)
    with scratch_tables() as made:
        links = G.prepare_links(edges)
        pruned = G.prune_links(links, max_rounds)
        return made.keep(pagerank(rank_graph(pruned.pairs, hot_src=links.hot_src), iterations, damping))


def settled_after(graph: RankGraph, damping: float, tolerance: float) -> DataFrame:
    """``node, settled_after``: the last update that moved the node's rank by more than ``tolerance``, or 0.

    An update passes on at most ``damping`` times the total change of the one before, so no node
    moves any more once that total is within the tolerance. ``damping`` must be below 1.
    """
    if damping >= 1.0 or not tolerance > 0:
        raise ValueError("ranks only settle with damping below 1 and a tolerance above 0")
    old = graph.initial_ranks()
    moved = graph.nodes.select("node", F.lit(0).alias("i"))
    for i, new in enumerate(rank_updates(graph, old, damping, None), start=1):
        if (max_change(old, new).first()["total_change"] or 0.0) <= tolerance:
            break
        change = F.abs(F.col("n.rank") - F.col("o.rank"))
        moved = moved.unionByName(new.alias("n").join(old.alias("o"), "node").where(change > tolerance).select(
            "node", F.lit(i).alias("i")))
        old = new
    return moved.groupBy("node").agg(F.max("i").alias("settled_after"))


def passed_on(graph: RankGraph, iterations: int, start: DataFrame | None = None) -> DataFrame:
    """``node, series``: what reaches each node along 0, 1, ... ``iterations`` links from ``start`` (default: 1.0 everywhere).

    These sums do not depend on the damping factor, and the ranks under every
    factor follow from them; see ``rank_at``.
    """
    # A node has one rank for each iteration, so plain numbers are kept for it and no list that must be sorted.
    each = [F.max(F.when(F.col("iteration") == i, F.col("rank"))) for i in range(iterations + 1)]
    steps = rank_history(graph, iterations, 1.0, start).groupBy("node").agg(F.array(*each).alias("series"))
    return save_table(steps, "series")


def rank_at(series: Column, damping: float, iterations: int) -> Column:
    """The rank after ``iterations`` updates, from a ``series`` at least that long.

    What a series starts with is also what each update adds in place of 1.0.
    With ``s(j)`` for what arrives along j links, unrolling the update gives
    ``(1 - d) * (s(0) + d s(1) + ... + d^(k-1) s(k-1)) + d^k s(k)``.
    """
    check_params(iterations, damping)
    shares = [(1.0 - damping) * damping ** j for j in range(iterations)] + [damping ** iterations]
    return reduce(Column.__add__, [series[j] * F.lit(share) for j, share in enumerate(shares)])


def pagerank_sweep(graph: RankGraph, dampings: list[float], iterations: int) -> dict[float, DataFrame]:
    """``node, rank`` for every damping factor, from one run over the links."""
    series = passed_on(graph, iterations)
    return {d: series.select("node", rank_at(F.col("series"), d, iterations).alias("rank")) for d in dampings}
