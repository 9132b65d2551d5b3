"""Text sources and sinks: edge lists, graph state and rankings.

Readers accept either a path (file or folder, read with ``spark.read.text``)
or a DataFrame that already holds one line per row in a ``line`` column, so
line tables and landed files go through the same parsing. Writers produce
plain text folders; they never overwrite an existing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import (edge_fields, edge_malformed_reason,
                              number_text, parse_number, state_line_parts, state_links)
from ..operators.order import with_position

# Ids the graph-state text cannot hold: space, tab, '#', line breaks.
GRAPH_ID_UNSAFE = r"[ \t#\r\n]"
# Ids the edge text cannot hold: tab and line breaks (a line with a tab splits on tabs only).
EDGE_ID_UNSAFE = r"[\t\r\n]"


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with ``file_name`` and a within-file
    order key ``_order`` (block start, then row index)."""
    raw = spark.read.text(path)
    return raw.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.struct(F.col("_metadata.file_block_start").alias("b"),
                 F.monotonically_increasing_id().alias("i")).alias("_order"))


def _lines(source, spark: SparkSession | None = None) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    return spark.read.text(source).withColumnRenamed("value", "line")


# ---------------------------------------------------------------- edge lists

def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Adds ``src``, ``dst`` (exact text) and ``reason`` (null when well-formed)."""
    fields = edge_fields(F.col("line"))
    return (lines.withColumn("_f", fields)
            .withColumn("reason", edge_malformed_reason(F.col("_f")))
            .withColumn("src", F.get(F.col("_f"), 0))
            .withColumn("dst", F.get(F.col("_f"), 1))
            .drop("_f"))


def read_edges(source, spark: SparkSession | None = None, on_malformed: str = "drop",
               keep: tuple[str, ...] = ()) -> DataFrame:
    """``src, dst`` as text, one row per well-formed line.

    ``on_malformed='fail'`` raises when any line is malformed; ``'drop'`` skips them.
    ``keep`` names extra input columns to carry along (e.g. ``file_name``).
    """
    if on_malformed not in ("drop", "fail"):
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    parsed = parse_edge_lines(_lines(source, spark))
    if on_malformed == "fail":
        bad = parsed.where(F.col("reason").isNotNull()).select("line", "reason").limit(1).collect()
        if bad:
            raise ValueError(f"malformed edge line {bad[0]['line']!r}: {bad[0]['reason']}")
    return parsed.where(F.col("reason").isNull()).select(*keep, "src", "dst")


def malformed_edge_lines(source, spark: SparkSession | None = None,
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """The lines that are not an edge, unchanged, with ``reason``."""
    parsed = parse_edge_lines(_lines(source, spark))
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")


def write_edges(edges: DataFrame, path: str) -> None:
    """Write ``src<TAB>dst`` lines to a new folder; fails if the folder exists."""
    bad = edges.where(F.col("src").cast("string").rlike(EDGE_ID_UNSAFE) |
                      F.col("dst").cast("string").rlike(EDGE_ID_UNSAFE)).limit(1).collect()
    if bad:
        raise ValueError(f"edge ids not writable as edge text: {bad[0]['src']!r} -> {bad[0]['dst']!r}")
    (edges.select(F.concat_ws("\t", F.col("src").cast("string"), F.col("dst").cast("string")).alias("value"))
     .write.mode("error").text(path))


# ---------------------------------------------------------------- graph state

def parse_state_lines(lines: DataFrame) -> DataFrame:
    """Adds ``node``, ``rank`` (null when malformed), ``links`` and ``reason``
    ('no_tab', 'bad_rank' or null)."""
    p = state_line_parts(F.col("line"))
    reason = F.when(~p["has_tab"], F.lit("no_tab")).when(p["rank"].isNull(), F.lit("bad_rank"))
    return (lines.withColumn("reason", reason)
            .withColumn("node", p["node"])
            .withColumn("rank", p["rank"])
            .withColumn("links", state_links(p["links_text"])))


def read_graph(source, spark: SparkSession | None = None, group: tuple[str, ...] = ()) -> DataFrame:
    """``*group, node, rank, links`` from graph-state lines.

    Malformed lines are skipped; identical repeats count once; a node with two
    different well-formed lines in one group is dropped. Links keep their
    written order and duplicates.
    """
    parsed = parse_state_lines(_lines(source, spark)).where(F.col("reason").isNull())
    distinct_lines = parsed.select(*group, "line", "node", "rank", "links").dropDuplicates([*group, "line"])
    agg = distinct_lines.groupBy(*group, "node").agg(
        F.count(F.lit(1)).alias("_lines"), F.first("rank").alias("rank"), F.first("links").alias("links"))
    return agg.where(F.col("_lines") == 1).select(*group, "node", "rank", "links")


def graph_lines(graph: DataFrame) -> DataFrame:
    """``node<SPACE>rank<TAB>a#b#c`` text (column ``value``) of graph-state rows."""
    links = F.array_join(F.transform("links", lambda x: x.cast("string")), "#")
    return graph.select(F.concat(F.col("node").cast("string"), F.lit(" "), number_text(F.col("rank")),
                                 F.lit("\t"), F.coalesce(links, F.lit(""))).alias("value"))


def write_graph(graph: DataFrame, path: str) -> None:
    """Write graph state to a new folder; refuses ids the format cannot hold."""
    bad_link = F.exists("links", lambda x: x.cast("string").rlike(GRAPH_ID_UNSAFE))
    bad = graph.where(F.col("node").cast("string").rlike(GRAPH_ID_UNSAFE) | bad_link).limit(1).collect()
    if bad:
        raise ValueError(f"node id not writable as graph state: {bad[0]['node']!r}")
    graph_lines(graph).write.mode("error").text(path)


# ---------------------------------------------------------------- rankings

def parse_ranking_lines(lines: DataFrame) -> DataFrame:
    """Adds ``rank`` and ``node``; both null when the line is malformed."""
    has_tab = F.col("line").contains("\t")
    rank = parse_number(F.substring_index(F.col("line"), "\t", 1))
    node = F.col("line").substr(F.instr(F.col("line"), "\t") + F.lit(1), F.length(F.col("line")) + F.lit(1))
    ok = has_tab & rank.isNotNull() & (node != "")
    return lines.withColumn("rank", F.when(ok, rank)).withColumn("node", F.when(ok, node))


def read_ranking(source, spark: SparkSession | None = None, group: tuple[str, ...] = ()) -> DataFrame:
    """``*group, node, rank`` from ranking lines; a node listed with two different
    ranks in one group is dropped."""
    parsed = parse_ranking_lines(_lines(source, spark)).where(F.col("node").isNotNull())
    agg = parsed.groupBy(*group, "node").agg(F.min("rank").alias("rank"), F.max("rank").alias("_hi"))
    return agg.where(F.col("rank") == F.col("_hi")).select(*group, "node", "rank")


def ranking_lines(ranks: DataFrame) -> DataFrame:
    """Ranks as ``rank<TAB>node`` text (column ``value``) in ascending numeric order,
    ties by node; range-partitioned, so part files in name order keep the order."""
    return (ranks.orderBy(F.col("rank").asc(), F.col("node").asc())
            .select(F.concat(number_text(F.col("rank")), F.lit("\t"), F.col("node").cast("string")).alias("value")))


def write_ranking(ranks: DataFrame, path: str) -> None:
    """Write ``rank<TAB>node`` lines in global rank order to a new folder."""
    ranking_lines(ranks).write.mode("error").text(path)


def read_ranking_folder(spark: SparkSession, path: str) -> DataFrame:
    """A written ranking folder read back in file-name and line order:
    ``position, node, rank`` with ``node`` as text."""
    lines = text_lines(spark, path)
    parsed = parse_ranking_lines(lines)
    return with_position(parsed, [F.col("file_name"), F.col("_order")]).select("position", "node", "rank")
