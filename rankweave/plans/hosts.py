"""Jobs that join ranks with page addresses (``page_urls``: node_id, url, first_seen).

A page may have moved (a later row with another address) or have no row at
all. Addresses come with padded blanks and upper-case schemes and hosts; the
host is compared lower-cased, the path and query as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import trim_white, url_host, url_key
from ..operators import graph as G
from ..operators import rank as R
from ..operators.order import top_k, top_k_per_group
from .crawl import DEFAULT_DAMPING, ITERATIONS, crawl_edges, crawl_ranks, link_rank, pruning_report, ranked_crawl

TRUSTED_HOST = "hub.example"


def page_urls(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/page_urls.parquet")


def current_urls(urls: DataFrame) -> DataFrame:
    """``node_id, url, host``: the latest row per page (ties: smallest url), trimmed."""
    w = Window.partitionBy("node_id").orderBy(F.col("first_seen").desc(), F.col("url").asc())
    latest = urls.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    trimmed = trim_white(F.col("url"))
    return latest.select("node_id", trimmed.alias("url")).withColumn("host", url_host(F.col("url")))


def resolve_page_urls(spark: SparkSession, tables: str) -> DataFrame:
    """One clean current address and host per page."""
    return current_urls(page_urls(spark, tables))


def duplicate_pages_by_url(spark: SparkSession, tables: str) -> DataFrame:
    """Addresses claimed by more than one page id."""
    keys = page_urls(spark, tables).select(url_key(trim_white(F.col("url"))).alias("url_key"), "node_id")
    per_key = keys.distinct().groupBy("url_key").agg(
        F.count(F.lit(1)).alias("node_ids"), F.min("node_id").alias("first_node"))
    return per_key.where(F.col("node_ids") >= 2).select("url_key", F.col("node_ids").cast("long"), "first_node")


def _ranked_hosts(spark: SparkSession, tables: str) -> DataFrame:
    ranks = link_rank(spark, tables)
    hosts = current_urls(page_urls(spark, tables)).select(F.col("node_id").alias("node"), "url", "host")
    return ranks.join(hosts, "node", "left")


def host_rank_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Ranked pages, total and average rank per host (pages without address under null)."""
    return _ranked_hosts(spark, tables).groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank_sum"), F.avg("rank").alias("rank_avg"))


def top_pages_per_host(spark: SparkSession, tables: str) -> DataFrame:
    """The three highest-ranked pages of every host."""
    ranked = _ranked_hosts(spark, tables).where(F.col("host").isNotNull())
    top = top_k_per_group(ranked, ["host"], [F.col("rank").desc(), F.col("node").asc()], 3)
    return top.select("host", F.col("place").cast("int"), "node", "rank")


def top_pages_with_urls(spark: SparkSession, tables: str) -> DataFrame:
    """The fifty highest-ranked pages with their current address."""
    ranks = link_rank(spark, tables)
    top = top_k(ranks, [F.col("rank").desc(), F.col("node").asc()], 50)
    hosts = current_urls(page_urls(spark, tables)).select(F.col("node_id").alias("node"), "url", "host")
    # At most fifty pages: broadcast their ids to pick their addresses, then join two small tables.
    wanted = hosts.join(F.broadcast(top.select("node")), "node", "left_semi")
    return (top.join(wanted, "node", "left")
            .select(F.col("position").cast("int"), "node", "rank", "url", "host"))


def trusted_rank(spark: SparkSession, tables: str, host: str = TRUSTED_HOST) -> DataFrame:
    """Rank of every page, and how much of it comes from the pages of one trusted host.

    Only trusted pages bring rank in; it is passed on along links as in the ranking itself.
    """
    graph = ranked_crawl(crawl_edges(spark, tables)).graph
    trusted = current_urls(page_urls(spark, tables)).where(F.col("host") == host).select(
        F.col("node_id").alias("node"), F.lit(1.0).alias("own"))
    start = graph.nodes.join(trusted, "node", "left").select("node", F.coalesce("own", F.lit(0.0)).alias("rank"))

    def ranks(start: DataFrame | None, name: str) -> DataFrame:
        series = R.passed_on(graph, ITERATIONS, start)
        return series.select("node", R.rank_at(F.col("series"), DEFAULT_DAMPING, ITERATIONS).alias(name))

    both = ranks(None, "rank").join(ranks(start, "part"), "node")
    # Sums in another order may differ in the last digit.
    return both.select("node", "rank", F.least("part", "rank").alias("trusted_rank"))


def host_edges(spark: SparkSession, tables: str) -> DataFrame:
    """One edge per link between pages on different known hosts, repeats kept."""
    hosts = current_urls(page_urls(spark, tables)).where(F.col("host").isNotNull()).select("node_id", "host")
    e = crawl_edges(spark, tables)
    e = e.join(hosts.select(F.col("node_id").alias("src"), F.col("host").alias("src_host")), "src")
    e = e.join(hosts.select(F.col("node_id").alias("dst"), F.col("host").alias("dst_host")), "dst")
    return e.where(F.col("src_host") != F.col("dst_host")).select(
        F.col("src_host").alias("src"), F.col("dst_host").alias("dst"))


def host_graph_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Rank hosts: page links collapsed to host links, then the whole ranking job."""
    return crawl_ranks(host_edges(spark, tables)).select(F.col("node").alias("host"), "rank")


def host_pruning_rounds(spark: SparkSession, tables: str) -> DataFrame:
    """What each pruning round removes from the host graph, from the whole graph (round 0) until stable."""
    links = G.prepare_links(host_edges(spark, tables))
    total = links.pairs.select(F.explode(F.array("src", "dst")).alias("host")).distinct().count()
    removed = pruning_report(links).select("round", "edges_removed", F.col("nodes_removed").alias("hosts_removed"), "edges_left")
    first = spark.createDataFrame([(0, 0, 0, links.edge_count or 0)], "round int, edges_removed long, hosts_removed long, edges_left long")
    # One row per round.
    so_far = F.sum("hosts_removed").over(Window.orderBy("round"))
    return first.unionByName(removed).withColumn("hosts_left", F.lit(total) - so_far)
