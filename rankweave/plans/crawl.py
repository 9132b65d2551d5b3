"""Jobs over the typed crawl links (``web_links``: src, dst, seen_at, anchor).

Each job takes the session and the folder holding the tables and returns a
DataFrame. A row with a null ``dst`` is a link whose target could not be
resolved: it is not an edge, but its ``src`` is still a page of the crawl.
Unless a job says otherwise, ranking uses the default settings: ten
pruning rounds, ten updates, damping 0.15, every page starting at 1.0.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import graph as G
from ..operators import rank as R
from ..operators.order import tied_positions, top_k, top_k_per_group, with_position
from ..session import cut, fresh_dir, scratch_tables
from .output import committed, input_mark, new_version, write_result
from ..sources import text as T

DEFAULT_DAMPING = 0.15
TEXTBOOK_DAMPING = 0.85
ITERATIONS = 10
PRUNING_ROUNDS = 10


def web_links(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/web_links.parquet")


def crawl_edges(spark: SparkSession, tables: str) -> DataFrame:
    """``src, dst`` of every link with a resolved target, one row per occurrence."""
    return G.valid_edges(web_links(spark, tables))


@dataclass
class RankedCrawl:
    """A pruned crawl graph laid out for ranking."""

    links: G.Links
    pruned: G.Pruned
    graph: R.RankGraph


def ranked_crawl(edges: DataFrame, max_rounds: int | None = PRUNING_ROUNDS) -> RankedCrawl:
    links = G.prepare_links(edges)
    pruned = G.prune_links(links, max_rounds)
    return RankedCrawl(links, pruned, R.rank_graph(pruned.pairs, hot_src=links.hot_src))


def crawl_ranks(edges: DataFrame, damping: float = DEFAULT_DAMPING, iterations: int = ITERATIONS,
                max_rounds: int | None = PRUNING_ROUNDS) -> DataFrame:
    """``node, rank`` of the pruned graph of ``edges``."""
    return R.rank_edges(edges, iterations=iterations, damping=damping, max_rounds=max_rounds)


# ---------------------------------------------------------------- graph preparation

def vertices(spark: SparkSession, tables: str) -> DataFrame:
    """Every page of the crawl graph, once."""
    return G.vertices(web_links(spark, tables))


def dangling_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Pages that are linked to but link nowhere."""
    return G.dangling_nodes(web_links(spark, tables))


def drop_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """One pruning step: every edge touching a current dead end removed."""
    edges = crawl_edges(spark, tables)
    return G.drop_nodes(edges, G.dangling_nodes(edges)).select("src", "dst")


def prune_dangling(spark: SparkSession, tables: str) -> DataFrame:
    """Edges left after ten dead-end pruning rounds, one row per occurrence."""
    return G.prune_dangling(crawl_edges(spark, tables), PRUNING_ROUNDS)


def prune_until_stable(spark: SparkSession, tables: str) -> DataFrame:
    """Edges left when pruning runs until no dead end remains."""
    return G.prune_dangling(crawl_edges(spark, tables), None)


def pruning_rounds(spark: SparkSession, tables: str) -> DataFrame:
    """Per pruning round: links and pages removed and links left, until stable."""
    return pruning_report(G.prepare_links(crawl_edges(spark, tables)))


def pruning_report(links: G.Links) -> DataFrame:
    depths, _ = G.prune_depths(links)
    # Round k removes the edges whose target has alive == k - 1; core targets never go.
    # Summed per target first, so a page that many link to is one row in the join.
    into = links.pairs.groupBy("dst").agg(F.sum("n").alias("n"))
    target_alive = (into.join(depths.select(F.col("node").alias("dst"), "alive", "core"), "dst")
                    .where(~F.col("core")))
    per_round = target_alive.groupBy((F.col("alive") + 1).cast("int").alias("round")).agg(
        F.sum("n").alias("edges_removed"))
    total = links.edge_count
    removed_nodes = G.removal_round(depths).groupBy("round").agg(F.count(F.lit(1)).alias("nodes_removed"))
    cumulative = Window.orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    # One row per round: the running total below runs over at most as many rows as rounds.
    return (per_round.join(removed_nodes, "round", "full")
            .select("round", F.coalesce("edges_removed", F.lit(0)).alias("edges_removed"),
                    F.coalesce("nodes_removed", F.lit(0)).alias("nodes_removed"))
            .where(F.col("edges_removed") > 0)
            .withColumn("edges_left", F.lit(total) - F.sum("edges_removed").over(cumulative))
            .select("round", "edges_removed", "nodes_removed", F.col("edges_left").cast("long")))


def prune_round_of_node(spark: SparkSession, tables: str) -> DataFrame:
    """For every page pruning removes, the round in which it disappears."""
    links = G.prepare_links(crawl_edges(spark, tables))
    depths, _ = G.prune_depths(links)
    return G.removal_round(depths)


def build_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Adjacency list of the pruned crawl graph with rank 1.0."""
    pruned = G.prune_links(G.prepare_links(crawl_edges(spark, tables)), PRUNING_ROUNDS)
    return G.build_graph(pruned.pairs)


def out_degree(spark: SparkSession, tables: str) -> DataFrame:
    """Out-link occurrences per node of the pruned graph; 0 for target-only nodes."""
    pruned = G.prune_links(G.prepare_links(crawl_edges(spark, tables)), PRUNING_ROUNDS)
    ends = G.vertices(pruned.pairs)
    return (ends.join(G.out_degree_of_pairs(pruned.pairs), "node", "left")
            .select("node", F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree")))


def in_degree(spark: SparkSession, tables: str) -> DataFrame:
    """Links into each page of the raw crawl and the number of distinct linking pages."""
    links = web_links(spark, tables)
    no = F.lit(0).cast("long")
    into = G.edge_pairs(links).select(F.col("dst").alias("node"), "n", F.lit(1).cast("long").alias("sources"))
    pages = links.where(F.col("src").isNotNull()).select(F.col("src").alias("node")).distinct().select("node", no.alias("n"), no.alias("sources"))
    return into.unionByName(pages).groupBy("node").agg(F.sum("n").alias("in_degree"), F.sum("sources").alias("distinct_sources"))


def contributions(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each remaining link carries in the first update: 1.0 / out-degree of its source."""
    edges = crawl_edges(spark, tables)
    pruned = G.prune_links(G.prepare_links(edges), PRUNING_ROUNDS)
    occurrences = G.edge_occurrences(edges, pruned)
    outdeg = pruned.pairs.groupBy("src").agg(F.sum("n").alias("_deg"))
    return occurrences.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("_deg")).alias("contribution"))


# ---------------------------------------------------------------- ranking

def rank_step(spark: SparkSession, tables: str) -> DataFrame:
    """One update at damping 0.15 from rank 1.0."""
    return crawl_ranks(crawl_edges(spark, tables), DEFAULT_DAMPING, 1)


def link_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Ten updates at damping 0.15 on the pruned crawl graph."""
    return crawl_ranks(crawl_edges(spark, tables))


def link_rank_textbook(spark: SparkSession, tables: str) -> DataFrame:
    """Ten updates at the textbook damping 0.85."""
    return crawl_ranks(crawl_edges(spark, tables), TEXTBOOK_DAMPING)


def rank_edges_until_stable(spark: SparkSession, tables: str) -> DataFrame:
    """Full pruning, then ten updates at damping 0.15."""
    return crawl_ranks(crawl_edges(spark, tables), max_rounds=None)


def rank_history(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Every node's rank at iterations 0 to 10, also written as a table partitioned by iteration."""
    path = new_version(spark, out_dir, "rank-history")
    with scratch_tables():
        return R.write_history(ranked_crawl(crawl_edges(spark, tables)).graph, path, ITERATIONS, DEFAULT_DAMPING)


def rank_mass_check(spark: SparkSession, tables: str) -> DataFrame:
    """Node count, rank total and rank range at each iteration."""
    rc = ranked_crawl(crawl_edges(spark, tables))
    history = R.rank_history(rc.graph, ITERATIONS, DEFAULT_DAMPING)
    return history.groupBy("iteration").agg(
        F.count(F.lit(1)).alias("nodes"), F.sum("rank").alias("rank_sum"),
        F.min("rank").alias("min_rank"), F.max("rank").alias("max_rank"))


def ranking(spark: SparkSession, tables: str) -> DataFrame:
    """All ranked nodes with their place in ascending numeric rank order."""
    ranks = link_rank(spark, tables)
    return with_position(ranks, [F.col("rank").asc(), F.col("node").asc()]).select("position", "node", "rank")


def ranking_top(spark: SparkSession, tables: str) -> DataFrame:
    """The hundred highest-ranked pages."""
    ranks = link_rank(spark, tables)
    top = top_k(ranks, [F.col("rank").desc(), F.col("node").asc()], 100)
    return top.select(F.col("position").cast("int"), "node", "rank")


def leftover_dangling(spark: SparkSession, tables: str) -> DataFrame:
    """Dead ends that survive ten pruning rounds, their rank and remaining in-links."""
    rc = ranked_crawl(crawl_edges(spark, tables))
    pairs = rc.pruned.pairs
    dead = (pairs.select(F.col("dst").alias("node")).distinct()
            .join(pairs.select(F.col("src").alias("node")).distinct(), "node", "left_anti"))
    in_links = pairs.groupBy(F.col("dst").alias("node")).agg(F.sum("n").alias("in_links"))
    ranks = R.pagerank(rc.graph, ITERATIONS, DEFAULT_DAMPING)
    return dead.join(ranks, "node").join(in_links, "node").select("node", "rank", F.col("in_links").cast("long"))


def rank_until_converged(spark: SparkSession, tables: str) -> DataFrame:
    """Updates at 0.15 until no rank moves more than 1e-10 (at most 200)."""
    rc = ranked_crawl(crawl_edges(spark, tables))
    ranks, done = R.until_converged(rc.graph, DEFAULT_DAMPING, 1e-10, 200)
    return ranks.select("node", "rank", F.lit(done).cast("int").alias("iterations"))


def convergence_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Largest and total rank change of each of thirty updates at 0.15."""
    rc = ranked_crawl(crawl_edges(spark, tables))
    prev = rc.graph.initial_ranks()
    rows = None
    for i, cur in enumerate(R.rank_updates(rc.graph, prev, DEFAULT_DAMPING, 30), start=1):
        step = R.max_change(prev, cur).select(F.lit(i).alias("iteration"), "max_change", "total_change")
        rows = step if rows is None else rows.unionByName(step)
        prev = cur
    return rows


def rank_delta_per_iteration(spark: SparkSession, tables: str) -> DataFrame:
    """Per page, the last update at damping 0.15 that moved its rank by more than 1e-6."""
    return R.settled_after(ranked_crawl(crawl_edges(spark, tables)).graph, DEFAULT_DAMPING, 1e-6)


def _low_and_high(spark: SparkSession, tables: str) -> DataFrame:
    """``node, rank_low, rank_high``: ranks at damping 0.15 and 0.85 from one run over the links."""
    pruned = G.prune_links(G.prepare_links(crawl_edges(spark, tables)), PRUNING_ROUNDS)
    series = R.passed_on(R.rank_graph(pruned.pairs, hot_src=pruned.links.hot_src), ITERATIONS)
    return series.select("node", R.rank_at(F.col("series"), DEFAULT_DAMPING, ITERATIONS).alias("rank_low"),
                         R.rank_at(F.col("series"), TEXTBOOK_DAMPING, ITERATIONS).alias("rank_high"))


def damping_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Rank and place of each page under damping 0.15 and 0.85."""
    low = with_position(_low_and_high(spark, tables), [F.col("rank_low").desc(), F.col("node").asc()], "place_low")
    both = with_position(low, [F.col("rank_high").desc(), F.col("node").asc()], "place_high")
    return both.select("node", "rank_low", "rank_high", "place_low", "place_high")


# Ranks that follow each other this closely count as tied when ranks are compared by position.
TIE_GAP = 1e-12


def rank_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Spearman correlation between the rankings at damping 0.15 and 0.85."""
    return spearman(_low_and_high(spark, tables).select(F.col("rank_low").alias("x"), F.col("rank_high").alias("y")))


def spearman(ranks: DataFrame, gap: float = TIE_GAP) -> DataFrame:
    """One row ``nodes, spearman`` for the columns ``x`` and ``y``; null if either is constant.

    Rows with the same two values are counted first and travel as one, however many there are.
    """
    pairs = cut(ranks.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n")))
    for side in ("x", "y"):
        values = pairs.groupBy(side).agg(F.sum("n").alias("n"))
        places = tied_positions(values, side, "n", f"place_{side}", gap)
        pairs = pairs.join(places, side)
    # Positions run from 1 to the number of rows, so their mean is known.
    nodes = pairs.agg(F.sum("n").alias("nodes")).first()["nodes"] or 0
    x, y = (F.col(f"place_{side}") - F.lit((nodes + 1) / 2) for side in ("x", "y"))
    sums = pairs.agg(F.sum(x * y * F.col("n")).alias("xy"), F.sum(x * x * F.col("n")).alias("xx"), F.sum(y * y * F.col("n")).alias("yy"))
    return sums.select(F.lit(nodes).cast("long").alias("nodes"), F.when(
        (F.col("xx") > 0) & (F.col("yy") > 0), F.col("xy") / F.sqrt(F.col("xx") * F.col("yy"))).alias("spearman"))


def damping_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best pages for each damping 0.05, 0.15, ..., 0.95, from one ranking run."""
    dampings = [round(0.05 + 0.1 * i, 2) for i in range(10)]
    ranks = R.pagerank_sweep(ranked_crawl(crawl_edges(spark, tables)).graph, dampings, ITERATIONS)
    # Each damping factor by itself, as its ten best pages are found without sorting the others.
    best = [top_k(of, [F.col("rank").desc(), F.col("node").asc()], 10, "place").select(
        F.lit(damping).alias("damping"), F.col("place").cast("int"), "node", "rank") for damping, of in ranks.items()]
    return reduce(DataFrame.unionByName, best)


def top_contributors(spark: SparkSession, tables: str) -> DataFrame:
    """For the ten best pages, the five linking pages that give each the most rank
    in the last update."""
    rc = ranked_crawl(crawl_edges(spark, tables))
    r9 = R.pagerank(rc.graph, ITERATIONS - 1, DEFAULT_DAMPING)
    r10 = R.pagerank(rc.graph, 1, DEFAULT_DAMPING, start=r9)
    targets = top_k(r10, [F.col("rank").desc(), F.col("node").asc()], 10).select(F.col("node").alias("dst"))
    edges = rc.graph.cold if rc.graph.hot is None else rc.graph.cold.unionByName(rc.graph.hot)
    # At most ten targets, so the broadcast is bounded.
    into = edges.join(F.broadcast(targets), "dst", "left_semi")
    flows = into.join(r9.select(F.col("node").alias("src"), "rank"), "src").select(
        F.col("dst").alias("target"), "src", (F.col("rank") * F.col("w")).alias("contribution"))
    best = top_k_per_group(flows, ["target"], [F.col("contribution").desc(), F.col("src").asc()], 5)
    return best.select("target", F.col("place").cast("int"), "src", "contribution")


# ---------------------------------------------------------------- profiles

def _node_counts(links: DataFrame) -> DataFrame:
    """Per page: ``out`` and ``inn``, the edge occurrences leaving and entering it, and ``unresolved``,
    its rows without a target.

    Counted where the links are read, so a hub page costs one row per task, and a task
    holds three numbers a page and no list of links.
    """
    no, resolved = F.lit(0).cast("long"), F.col("dst").isNotNull().cast("long")
    ends = links.where(F.col("src").isNotNull()).select(F.explode(F.array(
        F.struct(F.col("src").alias("node"), resolved.alias("out"), no.alias("inn"), (1 - resolved).alias("unresolved")),
        F.struct(F.col("dst").alias("node"), no.alias("out"), resolved.alias("inn"), no.alias("unresolved")))).alias("end")).select("end.*")
    return ends.where(F.col("node").isNotNull()).groupBy("node").agg(*[F.sum(c).alias(c) for c in ("out", "inn", "unresolved")])


def anchor_search_index(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """For each word of the link texts, the pages linked with it and their ranks.

    The index is written in order of its words, so looking one up reads few files."""
    texts = web_links(spark, tables).where("dst is not null").select(F.col("dst").alias("node"), F.explode(F.array_distinct(
        F.split(F.lower("anchor"), r"\p{IsWhite_Space}+"))).alias("word")).where("word <> ''")
    hits = texts.groupBy("word", "node").agg(F.count(F.lit(1)).alias("links"))
    path = new_version(spark, out_dir, "anchor-index")
    write_result(hits.join(link_rank(spark, tables), "node", "left").select("word", "node", "links", "rank").orderBy("word", "node"), path)
    return spark.read.parquet(path)


def graph_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One-row profile of the raw crawl graph."""
    links = web_links(spark, tables)
    pages = _node_counts(links).agg(
        F.sum(F.col("out") + F.col("unresolved")).alias("rows"), F.sum("unresolved").alias("null_dst"), F.sum("out").alias("edges"),
        F.count(F.lit(1)).alias("nodes"),
        F.sum(((F.col("inn") > 0) & (F.col("out") == 0) & (F.col("unresolved") == 0)).cast("long")).alias("dangling"),
        F.max("out").alias("max_out_degree"), F.max("inn").alias("max_in_degree"))
    # Pairs are counted apart, so that no task holds them together with the pages.
    pairs = G.edge_pairs(links).agg(F.count(F.lit(1)).alias("distinct_edges"),
                                    F.sum(F.when(F.col("src") == F.col("dst"), F.col("n"))).alias("self_loops"))
    return pages.crossJoin(pairs).select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
        "rows", "null_dst", "edges", "distinct_edges", "self_loops", "nodes", "dangling",
        "max_out_degree", "max_in_degree")])


def degree_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """How many pages have each out-degree and each in-degree, zeros included."""
    p = _node_counts(web_links(spark, tables))
    both = p.select(F.explode(F.array(
        F.struct(F.lit("out").alias("kind"), F.col("out").alias("degree")),
        F.struct(F.lit("in").alias("kind"), F.col("inn").alias("degree")))).alias("d")).select("d.*")
    return both.groupBy("kind", "degree").agg(F.count(F.lit(1)).alias("nodes"))


def duplicate_links(spark: SparkSession, tables: str) -> DataFrame:
    """Links seen more than once, with how many rows are exact repeats."""
    e = web_links(spark, tables).where(F.col("dst").isNotNull())
    combos = e.groupBy("src", "dst", "seen_at", "anchor").agg(F.count(F.lit(1)).alias("c"))
    per_pair = combos.groupBy("src", "dst").agg(F.sum("c").alias("copies"), F.count(F.lit(1)).alias("_k"))
    return (per_pair.where(F.col("copies") >= 2)
            .select("src", "dst", F.col("copies").cast("long"),
                    (F.col("copies") - F.col("_k")).cast("long").alias("exact_copies")))


# ---------------------------------------------------------------- text sinks

def write_edges(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write the crawl links as edge text and read the folder back."""
    path = new_version(spark, out_dir, "edges")
    T.write_edges(crawl_edges(spark, tables), path)
    return T.read_edges(path, spark)


def write_graph(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write the pruned graph state as text and read it back."""
    pruned = G.prune_links(G.prepare_links(crawl_edges(spark, tables)), PRUNING_ROUNDS)
    path = new_version(spark, out_dir, "graph")
    T.write_graph(G.build_graph(pruned.pairs), path)
    return T.read_graph(path, spark)


def write_ranking(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write the final ranking as ordered text and read it back with line positions."""
    path = new_version(spark, out_dir, "ranking")
    T.write_ranking(link_rank(spark, tables), path)
    back = T.read_ranking_folder(spark, path)
    return back.select("position", F.col("node").cast("long").alias("node"), "rank")


# ---------------------------------------------------------------- whole jobs

def rank_link_table(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Whole job on the typed links: write the pruned links and a ranking table sorted by rank."""
    root = new_version(spark, out_dir, "rank-link-table")
    edges = crawl_edges(spark, tables)
    rc = ranked_crawl(edges)
    write_result(G.edge_occurrences(edges, rc.pruned), f"{root}/pruned_links")
    ranks = R.pagerank(rc.graph, ITERATIONS, DEFAULT_DAMPING)
    write_result(ranks.orderBy(F.col("rank").asc(), F.col("node").asc()), f"{root}/ranking")
    return spark.read.parquet(f"{root}/ranking")


def _write_step(df: DataFrame, path: str) -> None:
    """One step of a resumable run; an uncommitted attempt at the same step is written over."""
    df.write.mode("overwrite").parquet(path)


class StopRequested(Exception):
    """Raised by ``resume_link_rank`` when asked to stop after an iteration."""


def resume_link_rank(spark: SparkSession, tables: str, out_dir: str | None = None,
                     stop_after: int | None = None) -> DataFrame:
    """Ranking job that saves its progress and resumes where it stopped.

    The pruned links are saved once; the ranks after each update are saved
    as their own committed folder. On restart the job reuses the saved links,
    continues from the last committed iteration, and replaces what a stop left
    half written.
    """
    # New links start a run of their own; the same links go on where the last run stopped.
    base = out_dir or fresh_dir(spark, "resume-link-rank")
    root = f"{base}/run={input_mark(web_links(spark, tables))}"
    links_path = f"{root}/pruned_pairs"
    if not committed(spark, links_path):
        pruned = G.prune_links(G.prepare_links(crawl_edges(spark, tables)), PRUNING_ROUNDS)
        _write_step(pruned.pairs, links_path)
    graph = R.rank_graph(spark.read.parquet(links_path))
    done = 0
    for i in range(ITERATIONS, 0, -1):
        if committed(spark, f"{root}/ranks/iteration={i}"):
            done = i
            break
    ranks = (graph.initial_ranks() if done == 0
             else spark.read.parquet(f"{root}/ranks/iteration={done}"))
    for i in range(done + 1, ITERATIONS + 1):
        nxt = R.rank_step(graph, ranks, DEFAULT_DAMPING)
        _write_step(nxt, f"{root}/ranks/iteration={i}")
        ranks = spark.read.parquet(f"{root}/ranks/iteration={i}")
        if stop_after is not None and i >= stop_after and i < ITERATIONS:
            raise StopRequested(f"stopped after iteration {i}")
    return ranks.select("node", "rank")
