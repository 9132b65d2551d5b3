"""Rankings of many nested snapshots of one growing graph, computed together.

Links are only ever added, so snapshot i holds the links that had come by moment i, and everything
that holds in a snapshot holds in the later ones too: a link that survives pruning once survives it
from then on. So one number for each node, the first snapshot in which it still links somewhere, replaces
a set of nodes for each snapshot, and pruning all of them costs as much as pruning one. The ranks of a
node in all snapshots stand side by side in one row, and an update passes over the links once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import release, save_table, scratch_tables, static_plans
from .rank import STEPS_PER_SAVE, check_params
from .skew import hub_ids, only_keys, split_by_keys

# Snapshots whose ranks are updated together; a longer history takes more passes.
TOGETHER = 32


def _surviving(links: DataFrame, max_rounds: int) -> DataFrame:
    """``links (src, dst, since, n)`` with ``since`` moved to the first snapshot in which pruning leaves them."""
    alive = None
    for _ in range(max_rounds):
        # A link is there once it has been seen and its target links somewhere.
        there = links if alive is None else _from_target(links, alive)
        if alive is None:
            nxt = links.groupBy(F.col("src").alias("node")).agg(F.min("since").alias("alive"))
        else:
            nxt = there.groupBy(F.col("src").alias("node")).agg(F.min("since").alias("alive"))
        before, alive = alive, save_table(nxt, "alive", bucket_by="node", observe={"sum": F.sum("alive"), "n": F.count(F.lit(1))})
        # Moments only grow and nodes only go, so equal sums mean that nothing changed.
        if before is not None and before.observed == alive.observed:
            break
        release(before)
    return links if alive is None else _from_target(links, alive)


def _from_target(links: DataFrame, alive: DataFrame) -> DataFrame:
    return links.join(alive.withColumnRenamed("node", "dst"), "dst").select(
        "src", "dst", F.greatest("since", "alive").alias("since"), "n")


def snapshot_ranks(links: DataFrame, snapshots: int, iterations: int, damping: float, max_rounds: int = 10) -> DataFrame:
    """``snapshot, node, rank`` of every snapshot, 0 to ``snapshots - 1``, each pruned and ranked anew.

    ``links`` has ``src``, ``dst`` and ``since``, the first snapshot that holds the link; a link seen n
    times is n links. Nodes that pruning removes from a snapshot have no row in it.
    """
    check_params(iterations, damping)
    with scratch_tables() as made:
        counted = links.groupBy("src", "dst", "since").agg(F.count(F.lit(1)).alias("n"))
        counted = save_table(counted, "dated_links", bucket_by="dst", repartition=True)
        pairs = save_table(_surviving(counted, max_rounds), "surviving", observe={"rows": F.count(F.lit(1)), "n": F.sum("n")})
        hot_src, _ = hub_ids(pairs, pairs.observed.get("rows") or 0, pairs.observed.get("n") or 0)
        hot, cold = split_by_keys(pairs, "src", hot_src)
        cold = save_table(cold, "by_source", bucket_by="src", repartition=True, cache=True)
        hot = save_table(hot, "hub_sources") if hot is not None else None
        ends = pairs.select(F.explode(F.array(F.struct(F.col("src").alias("node"), "since"), F.struct(F.col("dst").alias("node"), "since"))).alias("end"))
        nodes = save_table(ends.select("end.*").groupBy("node").agg(F.min("since").alias("since")), "nodes", bucket_by="node")
        if not snapshots:
            return made.keep(nodes.select(F.lit(0).alias("snapshot"), "node", F.lit(1.0).alias("rank")).limit(0))
        # The ranks stay as one row a node, and become one row a snapshot where they are read.
        return reduce(DataFrame.unionByName, [
            _by_snapshot(made.keep(_ranks_of(cold, hot, hot_src, nodes, together, iterations, damping)), together)
            for together in (range(first, min(first + TOGETHER, snapshots)) for first in range(0, snapshots, TOGETHER))])


def _ranks_of(cold: DataFrame, hot: DataFrame | None, hot_src: DataFrame | None, nodes: DataFrame, snapshots: range,
              iterations: int, damping: float) -> DataFrame:
    def summed(value, key: str) -> list[Column]:
        return [F.sum(F.when(F.col("since") <= i, F.col("n") * value(i))).alias(f"{key}{i}") for i in snapshots]

    links = cold if hot is None else cold.unionByName(hot)
    degrees = links.groupBy(F.col("src").alias("node")).agg(*summed(lambda i: 1, "d"))
    # An update reads the ranks before it once, so several run between two saves; with hubs it reads them twice.
    known = save_table(nodes.join(degrees, "node", "left"), "snapshot_degrees", bucket_by="node")
    state = known.select("*", *[F.lit(1.0).alias(f"r{i}") for i in snapshots])
    per, saved = STEPS_PER_SAVE if hot is None else 1, None
    with static_plans(nodes.sparkSession):
        for step in range(1, iterations + 1):
            shares = state.select(F.col("node").alias("src"), *[(F.col(f"r{i}") / F.col(f"d{i}")).alias(f"s{i}") for i in snapshots])
            sent = cold.join(shares.hint("merge"), "src")
            if hot is not None:
                sent = sent.unionByName(hot.join(F.broadcast(only_keys(shares, "src", hot_src)), "src"))
            sums = sent.groupBy(F.col("dst").alias("node")).agg(*summed(lambda i: F.col(f"s{i}"), "t"))
            ranks = [(F.lit(1.0 - damping) + F.lit(damping) * F.coalesce(f"t{i}", F.lit(0.0))).alias(f"r{i}") for i in snapshots]
            state = known.join(sums.hint("merge"), "node", "left").select("node", "since", *[f"d{i}" for i in snapshots], *ranks)
            if step % per == 0 or step == iterations:
                old, saved = saved, save_table(state, "snapshot_ranks", bucket_by="node")
                state = saved
                release(old)
    return state


def _by_snapshot(state: DataFrame, snapshots: range) -> DataFrame:
    each = F.array(*[F.struct(F.lit(i).alias("snapshot"), F.col(f"r{i}").alias("rank")) for i in snapshots])
    return state.select("node", "since", F.explode(each).alias("of")).where("of.snapshot >= since").select("of.snapshot", "node", "of.rank")
