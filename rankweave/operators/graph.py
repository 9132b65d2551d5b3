"""Graph preparation: edges, vertices, dead ends and dead-end pruning.

Edges are a DataFrame with ``src`` and ``dst`` columns of any atomic type
(bigint for crawl tables, exact text for edge-list files). An edge seen n
times is n edges; self-loops are ordinary out-links.

Pruning follows one rule per round: keep the edges whose ``dst`` is the
``src`` of some edge of the round's input. Because each round only shrinks
the set, the edges left after round k are exactly the original edges whose
target is in ``S(k-1)``, the set of sources alive after round k-1. The rounds
therefore iterate on node sets: the edge table is shuffled once, partitioned
by target, and every round semi-joins it against the current source set,
which is already partitioned the same way. Each round's source set is saved
as a bucketed table in the shared folder, so the plan does not grow, the next
round's join needs no exchange, and a lost executor costs one round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import release, save_table, scratch_tables, static_plans
from .skew import hub_ids, only_keys, split_by_keys


def valid_edges(edges: DataFrame) -> DataFrame:
    """``src, dst`` of every edge with both endpoints present (one row per occurrence)."""
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")


def edge_pairs(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` with ``n`` = number of occurrences; partial aggregation
    collapses repeated links before any shuffle."""
    return valid_edges(edges).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def vertices(edges: DataFrame) -> DataFrame:
    """Every id that appears as a source or a target, once (``node``).

    A source whose rows all lack a target is still a node; null ids are not.
    """
    ends = (edges.select(F.col("src").alias("node"))
            .unionByName(edges.select(F.col("dst").alias("node"))))
    return ends.where(F.col("node").isNotNull()).distinct()


def dangling_nodes(edges: DataFrame) -> DataFrame:
    """Nodes that are linked to but link nowhere (``node``).

    A row without a target is no edge, so it makes its page no source. Both roles of
    a node meet in one partial aggregation, where a hub costs one row per task.
    """
    ends = valid_edges(edges).select(F.explode(F.array(
        F.struct(F.col("src").alias("node"), F.lit(True).alias("links")),
        F.struct(F.col("dst").alias("node"), F.lit(False).alias("links")))).alias("end")).select("end.*")
    return ends.groupBy("node").agg(F.max("links").alias("links")).where(~F.col("links")).select("node")


def drop_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Remove every edge whose source or target is one of ``nodes`` (column ``node``)."""
    listed = nodes.select("node").distinct()
    kept = edges.join(listed.withColumnRenamed("node", "src"), "src", "left_anti")
    return kept.join(listed.withColumnRenamed("node", "dst"), "dst", "left_anti")


def out_degree_of_pairs(pairs: DataFrame) -> DataFrame:
    """``node, out_degree``: edge occurrences leaving each source."""
    return pairs.groupBy(F.col("src").alias("node")).agg(F.sum("n").alias("out_degree"))


@dataclass
class Links:
    """Weighted edges ``(src, dst, n)`` saved once, with their sizes and hub ids."""

    pairs: DataFrame
    pair_count: int
    edge_count: int
    hot_src: list | None
    hot_dst: list | None


def prepare_links(edges: DataFrame, weighted: bool = False) -> Links:
    """Collapse edges to weighted pairs, save them, and find hub sources and targets."""
    pairs = edges.select("src", "dst", "n") if weighted else edge_pairs(edges)
    saved = save_table(pairs, "pairs", observe={"pairs": F.count(F.lit(1)), "edges": F.sum("n")})
    n_pairs = saved.observed.get("pairs") or 0
    n_edges = saved.observed.get("edges") or 0
    hot_src, hot_dst = hub_ids(saved, n_pairs, n_edges)
    return Links(saved, n_pairs, n_edges, hot_src, hot_dst)


class TargetIndex:
    """Weighted edges partitioned by target, for repeated semi-joins against node sets.

    No set of a pruning round has a node without out-links, so links to dead ends, often most of
    a crawl, are left out from the start. ``sources`` are all nodes with out-links, ``count`` of them.

    Targets holding a large share of the edges (hub pages) are kept apart and
    matched by broadcasting the few hub ids, so no task receives a hub's links.
    """

    def __init__(self, links: Links):
        self.hot = links.hot_dst
        self.sources, self.count = _save_nodes(_sources(links.pairs))
        hot_rows, cold_rows = split_by_keys(links.pairs, "dst", self.hot)
        alive = cold_rows.join(self.sources.withColumnRenamed("node", "dst"), "dst", "left_semi").select("src", "dst", "n")
        self.cold = save_table(alive, "by_target", bucket_by="dst", repartition=True, cache=True)
        self.hot_rows = save_table(hot_rows, "hub_targets") if hot_rows is not None else None

    def with_targets_in(self, nodes: DataFrame) -> DataFrame:
        """Edges whose target is in ``nodes`` (column ``node``), some or all of ``sources``."""
        t = nodes.select(F.col("node").alias("dst"))
        out = self.cold.join(t.hint("merge"), "dst", "left_semi")
        if self.hot_rows is not None:
            hub_targets = only_keys(t, "dst", self.hot)
            out = out.unionByName(self.hot_rows.join(F.broadcast(hub_targets), "dst", "left_semi"))
        return out


def _sources(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("src").alias("node")).distinct()


def _save_nodes(nodes: DataFrame) -> tuple[DataFrame, int]:
    s = save_table(nodes, "sources", bucket_by="node", observe={"nodes": F.count(F.lit(1))})
    return s, s.observed.get("nodes") or 0


@dataclass
class Pruned:
    """Result of pruning: surviving weighted edges and how they were found."""

    pairs: DataFrame                 # src, dst, n of the surviving edges
    keep_targets: DataFrame | None   # targets allowed in the last round; None if no round ran
    rounds: int                      # rounds applied
    links: Links


# Pruning rounds chained in one job between two saved source sets.
ROUNDS_PER_SAVE = 5


def source_sets(index: TargetIndex, last_round: int | None = None, rounds_per_save: int = ROUNDS_PER_SAVE,
                keep: bool = True) -> Iterator[tuple[int, DataFrame, int]]:
    """Yield ``(k, S(k), |S(k)|)`` at saved rounds, where ``S(k)`` are the sources
    alive after round k (``S(0)``: every source).

    Up to ``rounds_per_save`` rounds run as one job before the set is saved;
    each round uses the previous set once, so the plan grows linearly. With hub
    targets a round uses it twice, so every set is saved. Sets
    only shrink, so equal sizes at two saves mean nothing changed in between:
    the sequence then stops. ``last_round`` caps k. With ``keep=False`` a set
    is deleted once the next one is saved.
    """
    if index.hot_rows is not None:
        rounds_per_save = 1
    s, count, k = index.sources, index.count, 0
    yield k, s, count
    while last_round is None or k < last_round:
        # One round first, so a graph without dead ends stops after a single round.
        per = 1 if k == 0 else rounds_per_save
        step = per if last_round is None else min(per, last_round - k)
        nxt = s
        for _ in range(step):
            nxt = _sources(index.with_targets_in(nxt))
        with static_plans(s.sparkSession):
            nxt, nxt_count = _save_nodes(nxt)
        k += step
        yield k, nxt, nxt_count
        if nxt_count == count:
            if not keep:
                release(s)
            return
        if not keep:
            release(s)
        s, count = nxt, nxt_count


def prune_links(links: Links, max_rounds: int | None = 10) -> Pruned:
    """Apply pruning rounds to weighted edges.

    ``max_rounds=None`` prunes until a round removes nothing. Stopping early
    when the source set stops shrinking gives the same edges as running all
    rounds.
    """
    if max_rounds is not None and (not isinstance(max_rounds, int) or max_rounds < 0):
        raise ValueError("max_rounds must be a non-negative int or None")
    if max_rounds == 0:
        return Pruned(links.pairs, None, 0, links)
    index = TargetIndex(links)
    last = None
    k = 0
    # Edges after round r are those whose target is in S(r-1); once the sets stop
    # shrinking every later round gives the same edges.
    for k, s, _count in source_sets(index, None if max_rounds is None else max_rounds - 1, keep=False):
        last = s
    rounds = max_rounds if max_rounds is not None else k + 1
    return Pruned(index.with_targets_in(last), last, rounds, links)


def prune_each(links: Links, caps: set[int | None]) -> dict[int | None, Pruned]:
    """``prune_links`` for each cap on the rounds in ``caps``, from one run of rounds for all."""
    found = {0: Pruned(links.pairs, None, 0, links)} if 0 in caps else {}
    caps = caps - {0}
    if caps:
        index = TargetIndex(links)
        sets = {k: s for k, s, _count in source_sets(index, None if None in caps else max(caps) - 1, rounds_per_save=1)}
        for cap in caps:
            last = sets[max(sets) if cap is None else min(cap - 1, max(sets))]
            found[cap] = Pruned(index.with_targets_in(last), last, max(sets) + 1 if cap is None else cap, links)
    return found


def prune_pairs(pairs: DataFrame, max_rounds: int | None = 10) -> Pruned:
    """``prune_links`` for weighted edges given as a DataFrame ``(src, dst, n)``."""
    return prune_links(prepare_links(pairs, weighted=True), max_rounds)


def edge_occurrences(edges: DataFrame, pruned: Pruned) -> DataFrame:
    """One row per surviving edge occurrence, read from the original edges.

    Filtering the original rows (rather than expanding counts) keeps a link
    repeated millions of times spread over the tasks that read it.
    """
    e = valid_edges(edges)
    if pruned.keep_targets is None:
        return e
    t = pruned.keep_targets.select(F.col("node").alias("dst"))
    hot = pruned.links.hot_dst
    hot_rows, cold_rows = split_by_keys(e, "dst", hot)
    out = cold_rows.join(t, "dst", "left_semi")
    if hot_rows is not None:
        out = out.unionByName(hot_rows.join(F.broadcast(only_keys(t, "dst", hot)), "dst", "left_semi"))
    return out.select("src", "dst")


def prune_dangling(edges: DataFrame, max_rounds: int | None = 10) -> DataFrame:
    """Edges left after ``max_rounds`` dead-end pruning rounds (``None``: until stable),
    one row per occurrence.

    The original edges are filtered by the sources that survive; of all tables saved
    on the way, only that set stays.
    """
    with scratch_tables() as made:
        pruned = prune_links(prepare_links(edges), max_rounds)
        if pruned.keep_targets is not None:
            made.keep(pruned.keep_targets)
        return edge_occurrences(edges, pruned)


def build_graph(pairs: DataFrame) -> DataFrame:
    """Adjacency list: ``node, rank = 1.0, links`` with every out-link target sorted
    ascending, duplicates and self-loops kept; target-only nodes get an empty list.

    Takes weighted edges ``(src, dst, n)`` or plain edges ``(src, dst)``.

    ``links`` of one node is a single array, so a node's out-links must fit in
    one row; the ranking itself never builds these arrays.
    """
    if "n" not in pairs.columns:
        pairs = edge_pairs(pairs)
    targets = F.expr("array_repeat(dst, cast(n as int))")
    outs = pairs.groupBy(F.col("src").alias("node")).agg(
        F.sort_array(F.flatten(F.collect_list(targets))).alias("links"))
    only_targets = (pairs.select(F.col("dst").alias("node")).distinct()
                    .join(outs.select("node"), "node", "left_anti"))
    dtype = pairs.schema["dst"].dataType.simpleString()
    empty = only_targets.select("node", F.expr(f"cast(array() as array<{dtype}>)").alias("links"))
    return outs.unionByName(empty).select("node", F.lit(1.0).alias("rank"), "links")


def prune_depths(links: Links) -> tuple[DataFrame, int]:
    """How long each node survives pruning until stable.

    Returns ``(depths, stable_round)`` where ``depths`` has one row per node
    of the edges with ``alive`` = the number of source sets ``S(0), S(1), ...``
    that contain it, ``has_in`` (it is some edge's target) and ``core`` (it
    is never removed). Edges after round k are exactly those whose target
    has ``alive >= k``, so per-round counts follow without replaying rounds.
    ``stable_round`` is the first round that removes nothing.
    """
    index = TargetIndex(links)
    removed = []
    prev = None
    last_k = 0
    for k, s, _count in source_sets(index, rounds_per_save=1):
        if prev is not None:
            removed.append(prev.join(s, "node", "left_anti").select("node", F.lit(k).alias("alive")))
        prev, last_k = s, k
    core = prev.select("node", F.lit(last_k + 1).alias("alive"))
    alive = core
    for part in removed:
        alive = alive.unionByName(part)
    ends = (links.pairs.select(F.col("src").alias("node"), F.lit(False).alias("t"))
            .unionByName(links.pairs.select(F.col("dst").alias("node"), F.lit(True).alias("t")))
            .groupBy("node").agg(F.max("t").alias("has_in")))
    depths = (ends.join(alive, "node", "left")
              .select("node", F.coalesce("alive", F.lit(0)).alias("alive"), "has_in",
                      (F.coalesce("alive", F.lit(0)) == last_k + 1).alias("core")))
    # S(last_k) == S(last_k - 1): round last_k changed nothing, so round last_k + 1 is the
    # first that removes nothing.
    return depths, last_k + 1


def removal_round(depths: DataFrame) -> DataFrame:
    """``node, round``: the round in which each removed node stops being an endpoint."""
    last_end = F.col("alive") - F.when(F.col("has_in"), 0).otherwise(1)
    return depths.where(~F.col("core")).select("node", (last_end + 1).cast("int").alias("round"))
