"""Jobs over the link change feed (``link_changes``) and the link set it edits.

The feed is delivered at least once: a redelivered change repeats its whole
row under the same ``change_id``. Actions arrive in mixed case and padded;
only ``add`` and ``remove`` with a known target are usable. For every link
the latest valid change (by ``changed_at``, then ``change_id``) decides
whether it exists, whatever order the changes arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_action
from ..operators import graph as G
from ..operators import rank as R
from ..operators.refresh import refreshed_ranks, settled_ranks
from ..session import save_table, scratch_tables
from .crawl import DEFAULT_DAMPING, ITERATIONS, PRUNING_ROUNDS, crawl_edges, crawl_ranks, ranked_crawl
from .output import new_version, newest_version, write_result

VALID_ACTIONS = ("add", "remove")


def link_changes(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/link_changes.parquet")


def normalise_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id with the cleaned action and a ``valid`` flag."""
    one = changes.dropDuplicates(["change_id"])
    action = clean_action(F.col("action"))
    valid = action.isin(*VALID_ACTIONS) & F.col("dst").isNotNull()
    return one.select("change_id", "src", "dst", action.alias("action"), "changed_at", "received_at",
                      F.coalesce(valid, F.lit(False)).alias("valid"))


def valid_changes(changes: DataFrame) -> DataFrame:
    return normalise_changes(changes).where("valid").drop("valid")


def clean_link_changes(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Valid changes, one per change_id; invalid ones are written once each to a quarantine table."""
    norm = normalise_changes(link_changes(spark, tables))
    path = new_version(spark, out_dir, "change-quarantine")
    write_result(norm.where(~F.col("valid")).drop("valid"), path)
    return norm.where("valid").drop("valid")


def latest_per_pair(changes: DataFrame) -> DataFrame:
    """``src, dst, present`` from the latest valid change of each pair.

    ``max`` over a struct is a partial aggregation, so a pair changed
    millions of times costs one row per task before the shuffle.
    """
    last = changes.groupBy("src", "dst").agg(F.max(F.struct("changed_at", "change_id", "action")).alias("_l"))
    return last.select("src", "dst", (F.col("_l.action") == "add").alias("present"))


def base_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return crawl_edges(spark, tables).distinct()


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Links present after applying valid ``changes`` to the distinct pairs ``base``."""
    latest = latest_per_pair(changes)
    merged = base.withColumn("_base", F.lit(True)).join(latest, ["src", "dst"], "full")
    keep = F.coalesce(F.col("present"), F.col("_base"), F.lit(False))
    return merged.where(keep).select("src", "dst")


def apply_link_changes(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """The crawl's link set after all changes, upserted into a link table.

    Each run writes a new version of the table from the base links and the full
    change set, so the same changes give the same rows and new ones take effect.
    """
    result = apply_changes(base_pairs(spark, tables), valid_changes(link_changes(spark, tables)))
    path = new_version(spark, out_dir, "links")
    write_result(result, path)
    return spark.read.parquet(path)


def changed_links(spark: SparkSession, tables: str) -> DataFrame:
    return apply_changes(base_pairs(spark, tables), valid_changes(link_changes(spark, tables)))


def _delays(spark: SparkSession, tables: str) -> DataFrame:
    c = valid_changes(link_changes(spark, tables))
    micros = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("changed_at"))
    return c.select("changed_at", (micros / F.lit(1e6)).alias("delay"))


def change_lag_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate delivery delay at the median, 95th and 99th percentile, and the exact maximum."""
    qs = [0.5, 0.95, 0.99]
    agg = _delays(spark, tables).agg(F.percentile_approx("delay", qs, 100000).alias("v"), F.max("delay").alias("mx"))
    rows = F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs + [1.0]]).alias("q"),
                                  F.concat(F.col("v"), F.array(F.col("mx"))).alias("delay_seconds")))
    return agg.select(rows.alias("r")).select(F.col("r.q").alias("q"), F.col("r.delay_seconds").alias("delay_seconds"))


def late_change_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day of change: valid changes, those over an hour late, and the largest delay."""
    d = _delays(spark, tables)
    day = F.date_from_unix_date(F.floor(F.unix_micros("changed_at") / F.lit(86_400_000_000)).cast("int"))
    return d.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.sum(F.when(F.col("delay") > 3600.0, 1).otherwise(0)).cast("long").alias("late"),
        F.floor(F.max("delay")).cast("long").alias("max_delay_seconds"))


def rerank_after_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Ranks of the link set after all changes, with the default settings."""
    return crawl_ranks(changed_links(spark, tables))


def warm_start_rerank(spark: SparkSession, tables: str) -> DataFrame:
    """Ten updates on the changed link set, starting from the previous ranks."""
    previous = crawl_ranks(crawl_edges(spark, tables))
    rc = ranked_crawl(changed_links(spark, tables))
    start = (rc.graph.nodes.join(previous, "node", "left")
             .select("node", F.coalesce("rank", F.lit(1.0)).alias("rank")))
    return R.pagerank(rc.graph, ITERATIONS, DEFAULT_DAMPING, start=start)


def rank_change_after_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Per page: rank on the crawl as seen, rank after all changes, and the difference."""
    old = crawl_ranks(crawl_edges(spark, tables)).withColumnRenamed("rank", "old_rank")
    new = crawl_ranks(changed_links(spark, tables)).withColumnRenamed("rank", "new_rank")
    return old.join(new, "node", "full").select(
        "node", "old_rank", "new_rank", (F.col("new_rank") - F.col("old_rank")).alias("delta"))


def refresh_saved_ranks(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Settled ranks after all changes, brought up to date from the settled ranks of the crawl before them.

    Every run saves its ranks with the links that they belong to, under ``ranks`` and ``links`` of a new
    version in ``out_dir``. The next run starts from the newest version there, so changes may come all at
    once or in several runs; only the first run ranks the whole crawl.
    """
    saved = out_dir and newest_version(spark, out_dir, "ranks")
    with scratch_tables():
        if not saved:
            saved = new_version(spark, out_dir, "refresh")
            _save_settled(saved, _pruned(base_pairs(spark, tables)))
        pairs = spark.read.parquet(f"{saved}/links")
        new = _pruned(changed_links(spark, tables))
        ranks = refreshed_ranks(spark.read.parquet(f"{saved}/ranks"), pairs, new, DEFAULT_DAMPING)
        path = new_version(spark, out_dir, "refresh")
        write_result(new, f"{path}/links")
        write_result(ranks, f"{path}/ranks")
    return spark.read.parquet(f"{path}/ranks")


def _pruned(edges: DataFrame) -> DataFrame:
    return save_table(G.prune_links(G.prepare_links(edges), PRUNING_ROUNDS).pairs, "pruned")


def _save_settled(path: str, pairs: DataFrame) -> None:
    write_result(pairs, f"{path}/links")
    write_result(settled_ranks(pairs, DEFAULT_DAMPING), f"{path}/ranks")
