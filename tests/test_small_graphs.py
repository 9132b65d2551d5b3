"""Small graphs with exact answers: formula, duplicates, cascades, long chains, hubs."""

import pytest
from pyspark.sql import functions as F

from brute import prune, ranks
from small_tables import edges_df
from rankweave.operators import graph as G
from rankweave.operators import rank as R
from rankweave.plans.crawl import crawl_ranks

TINY = [("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("D", "C")]
MULTI = [("A", "B"), ("A", "B"), ("A", "C"), ("B", "A"), ("C", "C"), ("C", "A")]
CASCADE = [("A", "B"), ("B", "A"), ("B", "C"), ("C", "D"), ("D", "E"), ("X", "E")]
LONG_TAIL = [("A", "B"), ("B", "A"), ("B", "t1")] + [(f"t{i}", f"t{i + 1}") for i in range(1, 12)]
ACYCLIC = [("A", "B"), ("B", "C")]
HUBS = [("H", "G"), ("G", "H")] + [(f"h{i}", "H") for i in range(80)] + [(f"g{i}", "G") for i in range(10)]


def _ranks(spark, edges, iterations, damping, max_rounds=0):
    pairs = G.edge_pairs(edges_df(spark, edges))
    pruned = G.prune_pairs(pairs, max_rounds)
    graph = R.rank_graph(pruned.pairs)
    return {r["node"]: r["rank"] for r in R.pagerank(graph, iterations, damping).collect()}


@pytest.mark.parametrize("damping,iterations,expected", [
    (0.15, 0, {"A": 1.0, "B": 1.0, "C": 1.0, "D": 1.0}),
    (0.15, 1, {"A": 1.0, "B": 0.925, "C": 1.225, "D": 0.85}),
    (0.15, 2, {"A": 1.03375, "B": 0.925, "C": 1.19125, "D": 0.85}),
    (0.15, 10, {"A": 1.029063509225, "B": 0.927179763151, "C": 1.193756727624, "D": 0.85}),
    (0.85, 1, {"A": 1.0, "B": 0.575, "C": 2.275, "D": 0.15}),
    (0.85, 10, {"A": 1.500217529208, "B": 0.779748235366, "C": 1.570034235426, "D": 0.15}),
])
def test_tiny_formula(spark, damping, iterations, expected):
    got = _ranks(spark, TINY, iterations, damping)
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-11)


def test_duplicates_carry_their_own_share(spark):
    got = _ranks(spark, MULTI, 1, 0.15)
    assert got["A"] == pytest.approx(1.075, abs=1e-12)
    assert got["B"] == pytest.approx(0.95, abs=1e-12)
    assert got["C"] == pytest.approx(0.975, abs=1e-12)


def test_cascade_rounds(spark):
    df = edges_df(spark, CASCADE)
    for rounds, expected in [(1, prune(CASCADE, 1)), (2, prune(CASCADE, 2)), (3, [("A", "B"), ("B", "A")])]:
        got = sorted(tuple(r) for r in G.prune_dangling(df, rounds).collect())
        assert got == sorted(expected)


def test_long_tail_ten_rounds_and_ranks(spark):
    df = edges_df(spark, LONG_TAIL)
    ten = sorted(tuple(r) for r in G.prune_dangling(df, 10).collect())
    assert ten == sorted([("A", "B"), ("B", "A"), ("B", "t1"), ("t1", "t2")])
    stable = sorted(tuple(r) for r in G.prune_dangling(df, None).collect())
    assert stable == [("A", "B"), ("B", "A")]
    r = {row["node"]: row["rank"] for row in crawl_ranks(df).collect()}
    assert set(r) == {"A", "B", "t1", "t2"}
    assert r["A"] == pytest.approx(0.924146649824, abs=1e-11)
    assert r["t1"] == pytest.approx(0.924146649824, abs=1e-11)
    assert r["B"] == pytest.approx(0.988621997474, abs=1e-11)
    assert r["t2"] == pytest.approx(0.988621997474, abs=1e-11)


def test_acyclic_prunes_to_nothing(spark):
    df = edges_df(spark, ACYCLIC)
    assert G.prune_dangling(df, 2).count() == 0
    out = crawl_ranks(df)
    assert out.count() == 0
    assert out.columns == ["node", "rank"]


def test_hubs_order_is_numeric(spark):
    got = _ranks(spark, HUBS, 1, 0.15)
    assert got["H"] == pytest.approx(13.0, abs=1e-12)
    assert got["G"] == pytest.approx(2.5, abs=1e-12)
    assert all(got[f"h{i}"] == pytest.approx(0.85) for i in range(80))


def test_hubs_are_split_off(spark):
    """Ids that would fill a good part of a task are kept apart and joined by broadcast."""
    edges = HUBS + [("H", f"h{i}") for i in range(40)] + [("h1", "H")] * 5
    plain = {r["node"]: r["rank"] for r in R.pagerank(
        R.rank_graph(G.prune_pairs(G.edge_pairs(edges_df(spark, edges)), 10).pairs, hot_src=None), 5, 0.15).collect()}
    links = G.prepare_links(edges_df(spark, edges))
    assert links.hot_src is not None and links.hot_dst is not None
    pruned = G.prune_links(links, 10)
    graph = R.rank_graph(pruned.pairs, hot_src=links.hot_src)
    assert graph.hot is not None
    split = {r["node"]: r["rank"] for r in R.pagerank(graph, 5, 0.15).collect()}
    expected = ranks(prune(edges, 10), 5, 0.15)
    assert split.keys() == plain.keys() == expected.keys()
    for k in expected:
        assert split[k] == pytest.approx(expected[k], abs=1e-12)
        assert plain[k] == pytest.approx(expected[k], abs=1e-12)
    occ = sorted(tuple(r) for r in G.edge_occurrences(edges_df(spark, edges), pruned).collect())
    assert occ == sorted(prune(edges, 10))


def test_parameters_are_checked(spark):
    graph = R.rank_graph(G.edge_pairs(edges_df(spark, TINY)))
    with pytest.raises(ValueError):
        R.pagerank(graph, -1, 0.15)
    with pytest.raises(ValueError):
        R.pagerank(graph, 1, 1.5)
    with pytest.raises(ValueError):
        R.pagerank(graph, 1, float("nan"))
    with pytest.raises(ValueError):
        G.prune_pairs(G.edge_pairs(edges_df(spark, TINY)), -2)


def test_history_and_split_iterations(spark):
    graph = R.rank_graph(G.edge_pairs(edges_df(spark, TINY)))
    history = R.rank_history(graph, 4, 0.15)
    last = {r["node"]: r["rank"] for r in history.where(F.col("iteration") == 4).collect()}
    two = R.pagerank(graph, 2, 0.15)
    four = {r["node"]: r["rank"] for r in R.pagerank(graph, 2, 0.15, start=two).collect()}
    for k, v in last.items():
        assert four[k] == pytest.approx(v, abs=1e-14)
    assert history.where(F.col("iteration") == 0).agg(F.sum("rank")).first()[0] == 4.0
