"""Jobs over saved graph state and rankings (``state_lines``, ``ranking_lines``).

``state_lines`` holds the text of earlier runs' ``_result_<i>`` folders, one
row per line, tagged with the run and the iteration ``i``. Runs named
``fit-*`` hold their iteration-0 state and have a final ranking in
``ranking_lines``; runs named ``stop-*`` stopped early and hold only their
last iteration.

Several runs are ranked in one Spark job by keying every node with its run:
the combined id keeps runs apart in every join, so one run's links never
reach another run's nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rank as R
from ..operators.order import with_position
from ..session import release, save_table
from ..sources import text as T
from .crawl import ITERATIONS, DEFAULT_DAMPING
from .output import new_version, write_result

# Separates the run from the node id inside a combined node key.
KEY_SEP = "\u0000"


def state_lines(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/state_lines.parquet")


def ranking_lines(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/ranking_lines.parquet")


def keyed(*parts: Column) -> Column:
    return F.concat_ws(KEY_SEP, *parts)


def key_part(key: Column, index: int, count: int) -> Column:
    """Part ``index`` of a key made of ``count`` parts (the last part may hold anything)."""
    if index < count - 1:
        return F.get(F.split(key, KEY_SEP, count), index)
    return F.get(F.split(key, KEY_SEP, count), count - 1)


def read_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Every run's and iteration's graph state as rows: node, rank, out-link list."""
    return T.read_graph(state_lines(spark, tables), group=("run_name", "iteration"))


def read_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Saved ranking lines as typed rows per run."""
    return T.read_ranking(ranking_lines(spark, tables), group=("run_name",))


def quarantine_state_lines(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Broken, conflicting and repeated graph-state lines, written as a report."""
    parsed = T.parse_state_lines(state_lines(spark, tables))
    per_line = parsed.groupBy("run_name", "iteration", "line").agg(
        F.count(F.lit(1)).alias("copies"), F.first("reason").alias("reason"), F.first("node").alias("node"))
    well = per_line.where(F.col("reason").isNull())
    conflicts = (well.groupBy("run_name", "iteration", "node").agg(F.count(F.lit(1)).alias("_variants"))
                 .where(F.col("_variants") > 1).drop("_variants"))
    marked = (per_line.join(conflicts.withColumn("_conflict", F.lit(True)), ["run_name", "iteration", "node"], "left")
              .withColumn("reason", F.coalesce(
                  F.col("reason"),
                  F.when(F.col("_conflict"), F.lit("conflict")),
                  F.when(F.col("copies") > 1, F.lit("repeat")))))
    report = marked.where(F.col("reason").isNotNull()).select(
        "run_name", "iteration", "line", "reason", F.col("copies").cast("long"))
    path = new_version(spark, out_dir, "state-quarantine")
    write_result(report, path)
    return spark.read.parquet(path)


def state_missing_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Link targets of saved state with no line of their own, with their reference counts."""
    parsed = T.parse_state_lines(state_lines(spark, tables)).where(F.col("reason").isNull())
    refs = (parsed.select("run_name", "iteration", F.explode("links").alias("node"))
            .groupBy("run_name", "iteration", "node").agg(F.count(F.lit(1)).alias("refs")))
    have = parsed.select("run_name", "iteration", "node").distinct()
    return refs.join(have, ["run_name", "iteration", "node"], "left_anti").select(
        "run_name", "iteration", "node", F.col("refs").cast("long"))


def _run_graph(graph: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges ``(src, dst, n)`` and nodes of per-run graph state, keyed by run.

    Nodes are those with a line plus link targets without one.
    """
    edges = graph.select("run_name", F.col("node").alias("_u"), F.explode("links").alias("_v"))
    pairs = (edges.groupBy(keyed(F.col("run_name"), F.col("_u")).alias("src"), keyed(F.col("run_name"), F.col("_v")).alias("dst"))
             .agg(F.count(F.lit(1)).alias("n")))
    with_lines = graph.select(keyed(F.col("run_name"), F.col("node")).alias("node"), F.col("rank").alias("start"))
    targets = edges.select(keyed(F.col("run_name"), F.col("_v")).alias("node")).distinct()
    nodes = (with_lines.join(targets, "node", "full")
             .select("node", F.coalesce("start", F.lit(1.0)).alias("start")))
    return pairs, nodes


def _parsed_once(graph: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``graph`` as a saved table, and its ``node, links`` keyed by run and bucketed like the ranks.

    Every iteration writes the links beside its ranks, so neither the text is parsed again for it nor are the links shuffled.
    """
    graph = save_table(graph, "state")
    links = graph.select(keyed(F.col("run_name"), F.col("node")).alias("node"), "links")
    return graph, save_table(links, "state_links", bucket_by="node", repartition=True)


def _graph_lines_of(graph_links: DataFrame, ranks: DataFrame) -> DataFrame:
    """State lines per run for ranks keyed by run (column ``node`` = key)."""
    return ranks.join(graph_links, "node", "left").select(
        key_part(F.col("node"), 0, 2).alias("run_name"), key_part(F.col("node"), 1, 2).alias("node"),
        "rank", F.coalesce("links", F.array().cast("array<string>")).alias("links"))


def _write_state(joined: DataFrame, path: str, partition_by: tuple[str, ...] = ("run_name",)) -> None:
    """Write ``node<SPACE>rank<TAB>a#b#c`` lines, one folder per value of ``partition_by``."""
    text = joined.select(*partition_by, F.concat(
        F.col("node"), F.lit(" "), F.col("rank").cast("string"), F.lit("\t"),
        F.array_join("links", "#")).alias("value"))
    write_result(text, path, fmt="text", partition_by=partition_by)


def iterate_state_files(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Ten updates at 0.15 on each fit run's iteration-0 state, every iteration kept
    and written as its own state folder."""
    root = new_version(spark, out_dir, "iterate-state")
    g, links = _parsed_once(read_graph(spark, tables).where(F.col("run_name").startswith("fit-") & (F.col("iteration") == 0)))
    pairs, nodes = _run_graph(g)
    graph = R.rank_graph(pairs, nodes=nodes)
    start = graph.nodes.select("node", F.col("start").alias("rank"))
    out = None
    for i, r in enumerate(R.rank_updates(graph, start, DEFAULT_DAMPING, ITERATIONS), start=1):
        _write_state(_graph_lines_of(links, r), f"{root}/iteration={i}")
        rows = r.select(key_part(F.col("node"), 0, 2).alias("run_name"), F.lit(i).alias("iteration"),
                        key_part(F.col("node"), 1, 2).alias("node"), "rank")
        out = rows if out is None else out.unionByName(rows)
    release(g)
    release(links)
    return out


def _stop_runs(spark: SparkSession, tables: str) -> DataFrame:
    g = read_graph(spark, tables).where(F.col("run_name").startswith("stop-"))
    last = g.groupBy("run_name").agg(F.max("iteration").alias("iteration"))
    return g.join(last, ["run_name", "iteration"])


def readable_ranking(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Each stopped run's saved ranks in ascending numeric order with positions,
    also written as rank<TAB>node lines per run."""
    g = _stop_runs(spark, tables).select("run_name", "node", "rank")
    placed = with_position(g, [F.col("run_name").asc(), F.col("rank").asc(), F.col("node").asc()], "_g")
    # One row per run, which Spark broadcasts as long as they are few.
    first = placed.groupBy("run_name").agg(F.min("_g").alias("_first"))
    ranked = placed.join(first, "run_name").select(
        "run_name", "node", "rank", (F.col("_g") - F.col("_first") + 1).cast("int").alias("position"))
    path = new_version(spark, out_dir, "readable-ranking")
    text = ranked.orderBy("run_name", "position").select(
        "run_name", F.concat(F.col("rank").cast("string"), F.lit("\t"), F.col("node")).alias("value"))
    write_result(text, path, fmt="text", partition_by=("run_name",))
    return ranked


def resume_stopped_run(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Continue each stopped run from its last saved iteration k to iteration ten,
    writing iterations k+1 to 10 as new state folders."""
    root = new_version(spark, out_dir, "resume")
    g, links = _parsed_once(_stop_runs(spark, tables))
    pairs, nodes = _run_graph(g)
    remaining = g.groupBy("run_name").agg((F.lit(ITERATIONS) - F.max("iteration")).alias("todo"))
    todo = [(r["run_name"], r["todo"]) for r in remaining.collect()]  # one row per run
    nodes = nodes.join(remaining.select(F.col("run_name").alias("_r"), "todo"),
                       key_part(F.col("node"), 0, 2) == F.col("_r")).drop("_r")
    graph = R.rank_graph(pairs, nodes=nodes)
    ranks = graph.nodes.select("node", F.col("start").alias("rank"))
    steps = max([t for _, t in todo], default=0)
    for i in range(steps):
        new = R.rank_step(graph, ranks, DEFAULT_DAMPING)
        # A run that has reached iteration ten keeps its ranks.
        merged = (new.alias("n").join(ranks.alias("o"), "node").join(graph.nodes.select("node", "todo"), "node")
                  .select("node", F.when(F.col("todo") > i, F.col("n.rank")).otherwise(F.col("o.rank")).alias("rank")))
        ranks = save_table(merged, "resume_ranks", bucket_by="node")
        active = ranks.join(graph.nodes.select("node", "todo"), "node").where(F.col("todo") > i)
        lines = _graph_lines_of(links, active.select("node", "rank")).join(
            remaining, "run_name").withColumn("iteration", F.lit(ITERATIONS + i + 1) - F.col("todo"))
        _write_state(lines, f"{root}/step={i + 1}", partition_by=("run_name", "iteration"))
    release(g)
    release(links)
    return ranks.select(key_part(F.col("node"), 0, 2).alias("run_name"),
                        key_part(F.col("node"), 1, 2).alias("node"), "rank")


FIT_ITERATIONS = 50
FIT_DAMPINGS = 101


def _largest_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run in ``(run_name, label, series)``, every iteration count and damping factor: the largest error."""
    dampings = np.arange(FIT_DAMPINGS) / 100
    largest: dict[str, np.ndarray] = {}
    for batch in batches:
        runs = np.array(batch.column("run_name").to_pylist())
        labels = batch.column("label").to_numpy()[:, None]
        series = batch.column("series").flatten().to_numpy().reshape(len(batch), FIT_ITERATIONS + 1)
        for run in np.unique(runs):
            mine = runs == run
            before, errors = 0.0, np.empty((FIT_ITERATIONS + 1, FIT_DAMPINGS))
            for t in range(FIT_ITERATIONS + 1):
                last = series[mine, t, None] * dampings ** t
                errors[t] = np.abs(before + last - labels[mine]).max(0)
                before = before + (1 - dampings) * last
            largest[run] = np.maximum(largest.get(run, 0.0), errors)
    for run, errors in largest.items():
        t, d = np.indices(errors.shape).reshape(2, -1)
        yield pa.record_batch({"run_name": pa.array([run] * errors.size), "t": t, "d": d, "err": errors.ravel()})


def fit_rank_parameters(spark: SparkSession, tables: str) -> DataFrame:
    """Recover iteration count (0..50) and damping (0.00..1.00) of each fit run from
    its iteration-0 state, where every rank is 1.0, and its final ranking.

    The links are walked once for all settings (``rank.passed_on``); each task then
    reports the largest error it sees under each setting.
    """
    g = read_graph(spark, tables).where(F.col("run_name").startswith("fit-") & (F.col("iteration") == 0))
    labels = read_ranking(spark, tables).where(F.col("run_name").startswith("fit-"))
    pairs, nodes = _run_graph(g)
    series = R.passed_on(R.rank_graph(pairs, nodes=nodes.select("node")), FIT_ITERATIONS)
    known = labels.select("run_name", keyed(F.col("run_name"), F.col("node")).alias("node"), F.col("rank").alias("label"))
    errors = series.join(known, "node").select("run_name", "label", "series").mapInArrow(
        _largest_errors, "run_name string, t long, d long, err double").groupBy("run_name", "t", "d").agg(F.max("err").alias("err"))
    best = errors.groupBy("run_name").agg(F.min(F.struct("err", "t", "d")).alias("b"))
    return best.select("run_name", F.col("b.t").cast("int").alias("iterations"),
                       (F.col("b.d") / F.lit(100.0)).alias("damping"), F.col("b.err").alias("max_error"))
