"""Random graphs against the plain-Python pruning and ranking."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brute import prune, ranks
from small_tables import edges_df
from rankweave.operators import graph as G
from rankweave.plans.crawl import crawl_ranks

ids = st.sampled_from([str(i) for i in range(12)])
graphs = st.lists(st.tuples(ids, ids), min_size=0, max_size=40)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(graphs, st.sampled_from([0, 1, 3, 10, None]))
def test_pruning_matches_brute_force(spark, edges, rounds):
    got = sorted(tuple(r) for r in G.prune_dangling(edges_df(spark, edges), rounds).collect())
    assert got == sorted(prune(edges, rounds))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(graphs, st.sampled_from([0.15, 0.85]))
def test_ranking_matches_brute_force(spark, edges, damping):
    got = {r["node"]: r["rank"] for r in crawl_ranks(edges_df(spark, edges), damping).collect()}
    expected = ranks(prune(edges, 10), 10, damping)
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k] == pytest.approx(expected[k], abs=1e-11)
        assert got[k] >= 1 - damping - 1e-12


def test_full_pruning_is_idempotent(spark):
    edges = [("a", "b"), ("b", "a"), ("b", "c"), ("c", "d"), ("e", "a"), ("a", "a")]
    once = G.prune_dangling(edges_df(spark, edges), None)
    twice = G.prune_dangling(once, None)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
