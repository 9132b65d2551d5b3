"""The entry point: ranking runs requested in ``run_requests``.

Each request names an edge source (``web_links`` or ``edge_lines``), an
iteration count, a damping factor and a pruning-round cap (null: prune
until stable). Only the latest row per request id counts, and every request
is validated before any ranking starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import trim_white
from ..operators import graph as G
from ..operators import rank as R
from ..session import scratch_tables
from .crawl import crawl_edges
from .edge_files import read_edges
from .output import new_version, write_result

SOURCES = ("web_links", "edge_lines")


def run_requests(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/run_requests.parquet")


def checked_requests(requests: DataFrame) -> DataFrame:
    """Latest row per request with cleaned source, ``valid`` and the first failed check."""
    w = Window.partitionBy("request_id").orderBy(F.col("requested_at").desc())
    latest = requests.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    source = F.lower(trim_white(F.col("edge_source")))
    reason = (F.when(~source.isin(*SOURCES), F.lit("edge_source"))
              .when(F.col("iterations").isNull() | (F.col("iterations") < 0), F.lit("iterations"))
              .when(F.col("damping").isNull() | F.isnan("damping") | (F.col("damping") < 0) | (F.col("damping") > 1),
                    F.lit("damping"))
              .when(F.col("max_rounds").isNotNull() & (F.col("max_rounds") < 0), F.lit("max_rounds")))
    return latest.select("request_id", source.alias("edge_source"), "iterations", "damping", "max_rounds",
                         reason.isNull().alias("valid"), reason.alias("reason"))


def validate_run_requests(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Every request with its cleaned parameters and whether it may run; rejected
    requests are written with their reason."""
    checked = checked_requests(run_requests(spark, tables))
    path = new_version(spark, out_dir, "rejected-requests")
    write_result(checked.where(~F.col("valid")), path)
    return checked.drop("reason")


def run_requested_rankings(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Rank the links of every valid request with its own settings and write one ranking per request."""
    root = new_version(spark, out_dir, "requested-rankings")
    checked = checked_requests(run_requests(spark, tables))
    write_result(checked.where(~F.col("valid")), f"{root}/rejected")
    # Requests are a small parameter table. Those for the same links share the preparation that they have in common.
    requests = checked.where("valid").orderBy("request_id").collect()
    written = []
    for source in SOURCES:
        asked = [req for req in requests if req["edge_source"] == source]
        if not asked:
            continue
        with scratch_tables():
            links = G.prepare_links(crawl_edges(spark, tables) if source == "web_links" else read_edges(spark, tables))
            for rounds, pruned in G.prune_each(links, {req["max_rounds"] for req in asked}).items():
                alike = [req for req in asked if req["max_rounds"] == rounds]
                settings = list({(int(req["iterations"]), float(req["damping"])) for req in alike})
                with scratch_tables():
                    ranks = dict(zip(settings, R.pagerank_each(R.rank_graph(pruned.pairs, hot_src=links.hot_src), settings)))
                    for req in alike:
                        # The id stays a column: as a folder name it would be read back as a number where it looks like one.
                        written.append(f"{root}/ranking/{requests.index(req):04d}")
                        found = ranks[int(req["iterations"]), float(req["damping"])]
                        write_result(found.select(F.lit(req["request_id"]).alias("request_id"), F.col("node").cast("string").alias("node"), "rank"), written[-1])
    if not written:
        return spark.createDataFrame([], "request_id string, node string, rank double")
    return spark.read.parquet(*written)
