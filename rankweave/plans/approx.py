"""Cheap estimates for sizing and thresholds: distinct pages, heavy targets,
rank quantiles. Each is one pass with bounded state per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph as G
from .crawl import link_rank, web_links

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
NODE_COUNT_RSD = 0.005
# Candidate share for heavy targets, below the 0.4% floor so that no true
# heavy hitter is missed, and the share a candidate must reach to be reported.
HEAVY_SUPPORT = 0.003
HEAVY_REPORT_SHARE = 0.0045
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 100000


def approx_node_count(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct pages and the exact number of resolved links."""
    links = web_links(spark, tables)
    ends = links.select(F.explode(F.array("src", "dst")).alias("node"),
                        F.col("dst").isNotNull().alias("_edge"))
    # Each row contributes its src and dst; count resolved links once per row.
    return ends.agg(F.approx_count_distinct("node", NODE_COUNT_RSD).cast("long").alias("nodes_estimate"),
                    (F.sum(F.when(F.col("_edge"), 1).otherwise(0)) / 2).cast("long").alias("edges"))


def approx_in_degree_heavy_hitters(spark: SparkSession, tables: str) -> DataFrame:
    """Pages receiving at least about half a percent of all links.

    A frequent-items sketch (bounded counters per task) proposes at most
    ``1 / HEAVY_SUPPORT`` candidate targets; only those are counted.
    """
    edges = G.valid_edges(web_links(spark, tables)).select("dst")
    total = edges.count()
    found = edges.freqItems(["dst"], support=HEAVY_SUPPORT).first()
    candidates = [c for c in (found[0] if found else []) if c is not None]
    if not candidates or not total:
        return spark.createDataFrame([], "node bigint, in_degree_estimate bigint")
    counted = (edges.where(F.col("dst").isin(candidates)).groupBy(F.col("dst").alias("node"))
               .agg(F.count(F.lit(1)).alias("in_degree_estimate")))
    return counted.where(F.col("in_degree_estimate") >= F.lit(HEAVY_REPORT_SHARE * total))


def approx_rank_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate 50th, 90th, 99th and 99.9th percentiles of the final ranks."""
    qs = [0.5, 0.9, 0.99, 0.999]
    agg = link_rank(spark, tables).agg(F.percentile_approx("rank", qs, QUANTILE_ACCURACY).alias("v"))
    rows = F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value")))
    return agg.select(rows.alias("r")).select(F.col("r.q").alias("q"), F.col("r.value").alias("value"))
