"""Jobs that follow the crawl through time: rankings of past days, histories of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.snapshots import snapshot_ranks
from ..session import scratch_tables
from .changes import base_pairs, link_changes, valid_changes
from .crawl import DEFAULT_DAMPING, ITERATIONS, PRUNING_ROUNDS, web_links
from .output import new_version, write_result


def backfill_daily_rankings(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """``day, node, rank``: one ranking for every UTC day with links, over all links seen until its end.

    Written as a table partitioned by day, to follow how pages rise and fall.
    """
    # From the time since 1970, so that the session's time zone plays no part.
    day = F.date_from_unix_date(F.floor(F.unix_micros("seen_at") / F.lit(86_400_000_000)).cast("int"))
    links = web_links(spark, tables).where("src is not null and dst is not null").select("src", "dst", day.alias("day"))
    days = [row["day"] for row in links.select("day").distinct().orderBy("day").collect()]  # one row a day
    number = F.array_position(F.array(*map(F.lit, days)), F.col("day")) - 1 if days else F.lit(0)
    named = F.array(*map(F.lit, days))[F.col("snapshot")] if days else F.lit(None).cast("date")
    path = new_version(spark, out_dir, "daily-rankings")
    with scratch_tables():
        ranks = snapshot_ranks(links.select("src", "dst", number.cast("int").alias("since")), len(days), ITERATIONS, DEFAULT_DAMPING, PRUNING_ROUNDS)
        write_result(ranks.select(named.alias("day"), "node", "rank"), path, partition_by=("day",))
    kind = ranks.schema["node"].dataType.simpleString()
    return spark.read.schema(f"node {kind}, rank double, day date").parquet(path).select("day", "node", "rank")


def link_history(spark: SparkSession, tables: str) -> DataFrame:
    """``src, dst, present_from, present_to``: every unbroken period in which a link was there.

    Links of the crawl are there from the outset (``present_from`` is null), and the change feed adds and
    removes links after that. Of changes at one moment the one with the highest id counts. So the
    links of any past moment are the rows whose period holds it.
    """
    changes = valid_changes(link_changes(spark, tables)).groupBy("src", "dst", F.col("changed_at").alias("at")).agg(
        (F.max(F.struct("change_id", "action"))["action"] == "add").alias("present"))
    outset = base_pairs(spark, tables).select("src", "dst", F.lit(None).cast("timestamp").alias("at"), F.lit(True).alias("present"))
    pair = Window.partitionBy("src", "dst").orderBy(F.col("at").asc_nulls_first())
    turns = outset.unionByName(changes).withColumn("before", F.coalesce(F.lag("present").over(pair), F.lit(False))).where("present <> before")
    ended = turns.withColumn("present_to", F.lead("at").over(pair)).where("present")
    return ended.select("src", "dst", F.col("at").alias("present_from"), "present_to")
