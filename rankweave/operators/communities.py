"""Communities: groups of pages that link among themselves more than to others.

What counts is modularity: the share of links inside the groups, less the share that pages with as many
neighbours would have there by chance. Repeated links, their direction and self-loops don't count.

All groups look for their best partner at once and join in stars, so the number of rounds hardly grows
with the graph. Many may ask to join one group, and each makes it less attractive to the others. So they
are let in by how large a group they could still gain from, which takes sums over a few levels for each
group and never a list of those who ask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import release, save_table, scratch_tables
from .graph import valid_edges, vertices
from .structure import neighbours


def _admitted(asking: DataFrame) -> DataFrame:
    """``who, to`` of those that still gain after everyone who is let in before them or with them.

    ``asking`` has ``who, to, volume, to_volume`` and ``room``, the largest volume of the group at which joining it pays.
    """
    asking = asking.where("room > to_volume").withColumn("level", F.floor(4 * F.log2("room")))
    down = Window.partitionBy("to").orderBy(F.col("level").desc())
    levels = asking.groupBy("to", "level").agg(F.sum("volume").alias("volume")).select("to", "level", F.sum("volume").over(down).alias("joining"))
    return asking.join(levels, ["to", "level"]).where(F.col("room") > F.col("to_volume") + F.col("joining")).select("who", "to")


def _volumes(members: DataFrame) -> DataFrame:
    return members.groupBy("community").agg(F.sum("degree").alias("volume"))


def _between(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """``a, b, n``: the links between each two communities, from either side."""
    a, b = (members.select(F.col("node").alias(name), F.col("community").alias(f"of_{name}")) for name in "ab")
    # Every pair is there both ways, so one of them is enough to look up.
    across = pairs.where("a < b").join(a, "a").join(b, "b").where("of_a <> of_b")
    both = F.array(F.struct(F.col("of_a").alias("a"), F.col("of_b").alias("b")), F.struct(F.col("of_b").alias("a"), F.col("of_a").alias("b")))
    return across.select("n", F.explode(both).alias("pair")).groupBy("pair.a", "pair.b").agg(F.sum("n").alias("n"))


def _merged(links: DataFrame, members: DataFrame, ends: int) -> DataFrame:
    """``members`` after joining communities until no two of them gain from it.

    ``links (a, b, n)`` are those between each two communities, from either side.
    """
    volumes = save_table(_volumes(members), "volumes")
    low, high = F.least("a", "b"), F.greatest("a", "b")
    while True:
        a, b = (volumes.select(F.col("community").alias(name), F.col("volume").alias(f"of_{name}")) for name in "ab")
        gain = F.col("n") - F.col("of_a") * (F.col("of_b") / F.lit(float(ends)))
        # Both sides see the same order of pairs, so that the best pair of all always picks each other.
        order = F.struct(gain.alias("gain"), F.xxhash64(low, high), F.col("b").alias("to"), "n", F.col("of_a").alias("volume"), F.col("of_b").alias("to_volume"))
        best = links.join(a, "a").join(b, "b").where(gain > 0).groupBy(F.col("a").alias("who")).agg(F.max(order).alias("best"))
        best = save_table(best.select("who", "best.to", "best.n", "best.volume", "best.to_volume"), "partners", observe={"n": F.count(F.lit(1))})
        if not best.observed.get("n"):
            return members
        chosen = best.select(F.col("to").alias("who")).distinct()
        room = F.col("n") * float(ends) / F.col("volume")
        joining = save_table(_admitted(best.join(chosen, "who", "left_anti").withColumn("room", room)), "joining")
        grown = joining.select(F.col("to").alias("taken")).distinct()
        back = best.select(F.col("who").alias("other"), F.col("to").alias("back"))
        mutual = best.join(back, (F.col("to") == F.col("other")) & (F.col("who") == F.col("back"))).where("who > to").select("who", "to")
        for side in ("who", "to"):
            mutual = mutual.join(grown, F.col(side) == F.col("taken"), "left_anti")
        moves = save_table(joining.unionByName(mutual), "moves")

        def renamed(df: DataFrame, column: str) -> DataFrame:
            to = moves.select(F.col("who").alias(column), F.col("to").alias("renamed"))
            return df.join(to, column, "left").withColumn(column, F.coalesce("renamed", column)).drop("renamed")

        old = links, volumes, members
        links = save_table(renamed(renamed(links, "a"), "b").where("a <> b").groupBy("a", "b").agg(F.sum("n").alias("n")), "between")
        volumes = save_table(renamed(volumes, "community").groupBy("community").agg(F.sum("volume").alias("volume")), "volumes")
        members = save_table(renamed(members, "community").select("node", "community", "degree"), "members")
        for table in (*old, best, joining, moves):
            release(table)


def _moved(pairs: DataFrame, members: DataFrame, ends: int, sweep: int) -> DataFrame:
    """``members`` after half of the pages could change to the community that suits them best."""
    volumes = save_table(_volumes(members), "volumes")

    def asked(page: str) -> Column:
        return F.pmod(F.xxhash64(page, F.lit(sweep)), F.lit(2)) == 0

    near = pairs.where(asked("a")).join(members.select(F.col("node").alias("b"), F.col("community").alias("to")), "b").groupBy(
        F.col("a").alias("node"), "to").agg(F.sum("n").alias("n"))
    half = members.where(asked("node")).join(volumes, "community")
    near = near.join(half, "node").join(volumes.select(F.col("community").alias("to"), F.col("volume").alias("to_volume")), "to")
    pull = F.col("n") - F.col("degree") * (F.col("to_volume") / F.lit(float(ends)))
    own = F.col("to") == F.col("community")
    best = near.groupBy("node", "degree", "volume").agg(
        F.max(F.when(~own, F.struct(pull, "to", "n", "to_volume"))).alias("best"), F.coalesce(F.max(F.when(own, F.col("n"))), F.lit(0)).alias("inside"))
    # Moving pays while the links gained outweigh the growth in volume against the old community without the page.
    room = (F.col("best.n") - F.col("inside")) * float(ends) / F.col("degree") + F.col("volume") - F.col("degree")
    asking = best.where("best is not null").select(F.col("node").alias("who"), "best.to", F.col("degree").alias("volume"), "best.to_volume", room.alias("room"))
    to = _admitted(asking).select(F.col("who").alias("node"), "to")
    moved = save_table(members.join(to, "node", "left").select("node", F.coalesce("to", "community").alias("community"), "degree"), "members")
    release(volumes)
    release(members)
    return moved


def communities(edges: DataFrame, sweeps: int = 4) -> DataFrame:
    """``node, community``: every page with the smallest page id of its community.

    Communities join until no two of them would raise the modularity by it. Then single pages change
    sides, ``sweeps`` times half of them, and what is left joins again. Pages without neighbours stay
    alone. An empty table gives an empty result.
    """
    with scratch_tables() as made:
        pairs = save_table(neighbours(edges).select("a", "b", F.lit(1).cast("long").alias("n")), "neighbours", observe={"n": F.count(F.lit(1))})
        ends = pairs.observed.get("n") or 0
        degrees = pairs.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
        members = vertices(valid_edges(edges)).join(degrees, "node", "left").select(
            "node", F.col("node").alias("community"), F.coalesce("degree", F.lit(0)).alias("degree"))
        members = save_table(members, "members")
        if ends:
            # Every page is a community of its own at first, so the pairs are the links between them.
            members = _merged(pairs.select("a", "b", "n"), members, ends)
            for sweep in range(sweeps):
                members = _moved(pairs, members, ends, sweep)
            members = _merged(save_table(_between(pairs, members), "between"), members, ends)
        names = members.groupBy("community").agg(F.min("node").alias("least"))
        return made.keep(members.join(names, "community").select("node", F.col("least").alias("community")))
