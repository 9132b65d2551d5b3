"""Connected components of a table of links, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankweave.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; linked nodes share their root.

    In every round each node moves into the neighbour that comes first in a random-looking order,
    and the links between what is left go on. The order keeps long chains from needing a round a
    link. Every round is written down, so a lost executor costs one round.
    """
    links = stored(links.where("a <> b").distinct())
    members = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not links.isEmpty():
        ways = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("way"))
        first = ways.groupBy("way.a").agg(F.min(F.struct(F.xxhash64("way.b"), "way.b")).alias("best"))
        moves = stored(first.where(F.col("best.col1") < F.xxhash64("a")).select(F.col("a").alias("old"), F.col("best.b").alias("new")))
        members = stored(_moved(members, "root", moves))
        links = stored(_moved(_moved(links, "a", moves), "b", moves).where("a <> b").distinct())
    return members


def _moved(df: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    return df.join(moves, df[column] == moves["old"], "left").withColumn(column, F.coalesce("new", column)).drop("old", "new")
