"""Graph-state operators against the edge-layout ranking and exact values."""

import pytest

from small_tables import edges_df
from rankweave.operators import graph as G
from rankweave.operators import graph_state as S
from rankweave.operators import rank as R

TINY = [("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("D", "C")]
MULTI = [("A", "B"), ("A", "B"), ("A", "C"), ("B", "A"), ("C", "C"), ("C", "A")]


def test_state_pagerank_matches_edge_ranking(spark):
    graph = G.build_graph(edges_df(spark, TINY))
    after = {r["node"]: (r["rank"], list(r["links"])) for r in S.pagerank(graph, 10, 0.15).collect()}
    assert after["A"][0] == pytest.approx(1.029063509225, abs=1e-11)
    assert after["D"] == (pytest.approx(0.85), ["C"])
    assert after["C"][1] == ["A"]
    one = {r["node"]: r["rank"] for r in S.rank_step(graph, 0.85).collect()}
    assert one == pytest.approx({"A": 1.0, "B": 0.575, "C": 2.275, "D": 0.15})


def test_degrees_contributions_ranking(spark):
    graph = G.build_graph(edges_df(spark, MULTI))
    assert {r["node"]: r["out_degree"] for r in S.out_degree(graph).collect()} == {"A": 3, "B": 1, "C": 2}
    c = sorted(tuple(r) for r in S.contributions(graph).collect())
    assert c == sorted([("A", "B", 1 / 3), ("A", "B", 1 / 3), ("A", "C", 1 / 3), ("B", "A", 1.0),
                        ("C", "C", 0.5), ("C", "A", 0.5)])
    ranks = S.pagerank(graph, 1, 0.15)
    assert [r["node"] for r in S.ranking(ranks).collect()] == ["B", "C", "A"]
    assert [r["node"] for r in S.ranking(ranks, descending=True).collect()] == ["A", "C", "B"]


def test_rank_edges_transform(spark):
    out = edges_df(spark, TINY).transform(lambda e: R.rank_edges(e, iterations=2, damping=0.15, max_rounds=0))
    assert {r["node"]: r["rank"] for r in out.collect()} == pytest.approx(
        {"A": 1.03375, "B": 0.925, "C": 1.19125, "D": 0.85})
