"""Jobs over edge-list text (``edge_lines``: file_name, line_no, line).

Each row is one line of an edge-list file as a text reader returns it. Ids
are exact text: ``007``, ``7`` and full-width digits are different nodes.
The staged job runs as four stages: parse and prune, write the cleaned
edges, build graph state, iterate it, write the sorted ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import STATE_UNSAFE_PATTERN
from ..operators import graph as G
from ..operators import rank as R
from ..session import scratch_tables
from ..sources import text as T
from .crawl import ITERATIONS, PRUNING_ROUNDS, DEFAULT_DAMPING
from .output import new_version, write_result


def edge_lines(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/edge_lines.parquet")


def read_edges(spark: SparkSession, tables: str) -> DataFrame:
    """``src, dst`` of every well-formed line, as exact text."""
    return T.read_edges(edge_lines(spark, tables))


def malformed_edge_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that are not an edge, with the reason ('fields' or 'empty')."""
    bad = T.malformed_edge_lines(edge_lines(spark, tables), keep=("file_name", "line_no"))
    return bad.select("file_name", "line_no", "line", "reason")


def edge_file_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per file: lines, header-like lines, malformed lines, edges, distinct edges, self-loops."""
    parsed = T.parse_edge_lines(edge_lines(spark, tables))
    ok = F.col("reason").isNull()
    per_edge = (parsed.groupBy("file_name", F.when(ok, F.col("src")).alias("_s"), F.when(ok, F.col("dst")).alias("_d"))
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.sum(F.when(F.col("line").startswith("#"), 1).otherwise(0)).alias("header_like"),
                     F.sum(F.when(ok, 0).otherwise(1)).alias("malformed")))
    well = F.col("_s").isNotNull()
    return per_edge.groupBy("file_name").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("header_like").cast("long").alias("header_like"),
        F.sum("malformed").cast("long").alias("malformed"),
        F.sum(F.when(well, F.col("lines")).otherwise(0)).cast("long").alias("edges"),
        F.sum(F.when(well, 1).otherwise(0)).cast("long").alias("distinct_edges"),
        F.sum(F.when(well & (F.col("_s") == F.col("_d")), F.col("lines")).otherwise(0)).cast("long").alias("self_loops"))


def unwritable_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Ids the graph-state text cannot hold, with the number of lines using each."""
    edges = read_edges(spark, tables)
    ids = edges.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("node"))
    return (ids.where(F.col("node").rlike(STATE_UNSAFE_PATTERN))
            .groupBy("node").agg(F.count(F.lit(1)).alias("edges")))


def ingest_edge_files(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Typed edge table plus a quarantine table of malformed lines.

    Each run writes both tables anew from all delivered lines, the edges last.
    The newest version with committed edges has every line in exactly one of
    the two, whatever was delivered or stopped before.
    """
    root = new_version(spark, out_dir, "ingest")
    parsed = T.parse_edge_lines(edge_lines(spark, tables))
    edges = parsed.where(F.col("reason").isNull()).select("file_name", "line_no", "src", "dst")
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    write_result(bad, f"{root}/quarantine")
    write_result(edges, f"{root}/edges")
    return spark.read.parquet(f"{root}/edges")


def _pruned_text_edges(spark: SparkSession, tables: str) -> tuple[DataFrame, G.Pruned]:
    edges = read_edges(spark, tables)
    return edges, G.prune_links(G.prepare_links(edges), PRUNING_ROUNDS)


def prune_edge_files(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Parse, prune ten rounds, write the surviving edges as text and read them back."""
    edges, pruned = _pruned_text_edges(spark, tables)
    path = new_version(spark, out_dir, "pruned-edges")
    T.write_edges(G.edge_occurrences(edges, pruned), path)
    return T.read_edges(path, spark)


def build_state_files(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Graph state of the pruned text edges, written as state text.

    Nodes whose own id or one of whose link targets the text cannot hold are
    kept whole in a side table instead."""
    _, pruned = _pruned_text_edges(spark, tables)
    graph = G.build_graph(pruned.pairs)
    root = new_version(spark, out_dir, "state")
    unsafe = F.col("node").rlike(T.GRAPH_ID_UNSAFE) | F.exists("links", lambda x: x.rlike(T.GRAPH_ID_UNSAFE))
    write_result(graph.where(unsafe), f"{root}/unwritable")
    T.graph_lines(graph.where(~unsafe)).write.mode("error").text(f"{root}/state_0")
    return graph


def _rank_to_folder(edges: DataFrame, root: str) -> None:
    """Prune ten rounds, rank ten times, and write ``pruned``, ``history`` and ``ranking`` under ``root``."""
    with scratch_tables():
        pruned = G.prune_links(G.prepare_links(edges), PRUNING_ROUNDS)
        G.edge_occurrences(edges, pruned).select(
            F.concat_ws("\t", "src", "dst").alias("value")).write.mode("error").text(f"{root}/pruned")
        R.write_history(R.rank_graph(pruned.pairs, hot_src=pruned.links.hot_src), f"{root}/history", ITERATIONS, DEFAULT_DAMPING)
    T.write_ranking(_last_ranks(edges.sparkSession, root), f"{root}/ranking")


def _last_ranks(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/history").where(F.col("iteration") == ITERATIONS).select("node", "rank")


def rank_edge_files(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Whole job on edge text: parse, prune, write pruned edges, rank ten times keeping
    every iteration, write the ranking as ordered text; returns the final ranks."""
    root = new_version(spark, out_dir, "rank-edge-files")
    _rank_to_folder(read_edges(spark, tables), root)
    return _last_ranks(spark, root)


def rank_text_folder(spark: SparkSession, in_dir: str, out_prefix: str) -> DataFrame:
    """Whole job from a folder of edge-list files to results under ``out_prefix``.

    Writes the pruned edges, the ranks of every iteration and the ranking as
    ``rank<TAB>node`` lines; returns those lines as ``position, node, rank``.
    """
    root = new_version(spark, out_prefix, "rank-text-folder")
    _rank_to_folder(T.read_edges(in_dir, spark), root)
    return T.read_ranking_folder(spark, f"{root}/ranking")
