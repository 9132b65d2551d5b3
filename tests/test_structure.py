"""Jobs on the structure and the past of the crawl against plain-Python versions."""

import datetime
import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from brute import prune, ranks
from rankweave.operators import communities as communities_module
from rankweave.operators import reach
from rankweave.operators.communities import communities
from rankweave.plans import changes, crawl, history
from rankweave.session import _OWN_TABLES



@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def crawl_rows(folder):
    return [r for r in pq.read_table(f"{folder}/web_links.parquet", columns=["src", "dst", "seen_at"]).to_pylist() if r["dst"] is not None]


def edge_list(folder):
    return [(r["src"], r["dst"]) for r in crawl_rows(folder)]


def neighbour_sets(edges):
    found = {n: set() for e in edges for n in e}
    for u, v in edges:
        if u != v:
            found[u].add(v)
            found[v].add(u)
    return found


def settled(edges, damping=0.15):
    return ranks(edges, 40, damping)


def test_daily_rankings(spark, tables, tmp_path):
    rows = crawl_rows(tables)
    found = defaultdict(dict)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        for r in history.backfill_daily_rankings(spark, tables, str(tmp_path)).collect():
            found[r["day"]][r["node"]] = r["rank"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    days = sorted({r["seen_at"].date() for r in rows})
    assert sorted(found) == days
    for day in days[:3] + days[-1:]:
        expected = ranks(prune([(r["src"], r["dst"]) for r in rows if r["seen_at"].date() <= day], 10))
        assert found[day] == pytest.approx(expected, abs=1e-9)


def test_link_history_restores_the_links(spark, tables):
    found = history.link_history(spark, tables).collect()
    now = Counter((r["src"], r["dst"]) for r in found if r["present_to"] is None)
    assert now == Counter((r["src"], r["dst"]) for r in changes.apply_link_changes(spark, tables).collect())
    feed = {r["change_id"]: r for r in pq.read_table(f"{tables}/link_changes.parquet").to_pylist()}.values()
    usable = [(r["changed_at"], r["change_id"], r["src"], r["dst"], r["action"].strip().lower()) for r in feed if r["action"] and r["dst"] is not None]
    usable = sorted(c for c in usable if c[4] in ("add", "remove"))
    links, periods, at = set(edge_list(tables)), [], {}
    for moment, _, src, dst, action in [*usable, (None, 0, None, None, None)]:
        if at and next(iter(at.values()))[0] != moment:
            for pair, (when, act) in at.items():
                periods += [(pair, when, act)] if (act == "add") != (pair in links) else []
                (links.add if act == "add" else links.discard)(pair)
            at = {}
        at[src, dst] = (moment, action)
    turns = Counter(((r["src"], r["dst"]), r["present_from"], "add") for r in found if r["present_from"] is not None)
    turns += Counter(((r["src"], r["dst"]), r["present_to"], "remove") for r in found if r["present_to"] is not None)
    assert {(pair, when.replace(tzinfo=None), act) for pair, when, act in turns} == {(pair, when.replace(tzinfo=None), act) for pair, when, act in periods}


def test_refreshed_ranks_are_settled(spark, tables, tmp_path):
    expected = settled(prune([(r["src"], r["dst"]) for r in changes.changed_links(spark, tables).collect()], 10))
    for _ in range(2):  # the second run starts from what the first one saved, with nothing left to change
        found = {r["node"]: r["rank"] for r in changes.refresh_saved_ranks(spark, tables, str(tmp_path)).collect()}
        assert found == pytest.approx(expected, rel=1e-7)


def reach_of(start, ways):
    seen, edge = set(start), set(start)
    while edge:
        edge = {w for v in edge for w in ways[v]} - seen
        seen |= edge
    return seen


def test_communities_of_small_graphs(spark):
    def found(edges):
        return {r["node"]: r["community"] for r in communities(spark.createDataFrame(edges, "src long, dst long")).collect()}

    squares = [(u, v) for first in (1, 5, 9) for u in range(first, first + 4) for v in range(first, first + 4) if u < v]
    ring = [(4, 5), (8, 9), (12, 1), (1, 12), (4, 5), (20, 20), (30, None)]
    assert found(squares + ring) == {n: 1 if n < 5 else 5 if n < 9 else 9 for n in range(1, 13)} | {20: 20}
    assert found([(0, leaf) for leaf in range(1, 50)]) == dict.fromkeys(range(50), 0)
    assert found([]) == {} and found([(7, 7)]) == {7: 7}


def test_a_ranking_leaves_only_its_result(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    for job, more in ((crawl.link_rank, 1), (crawl.rank_step, 1), (crawl.prune_dangling, 1), (crawl.rank_history, 0)):
        before = set(_OWN_TABLES)
        assert job(spark, folder).count() > 0
        assert len(set(_OWN_TABLES) - before) == more
        assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached


def test_peeling_chains_leaves_the_core_alone(spark, monkeypatch):
    """A long chain out of a dense core must not have the core's links saved once for each page of the chain."""
    core = [(a, b) for a in range(12) for b in range(12) if a != b]
    edges = core + [(n, n + 1) for n in range(11, 23)]
    saved, save = [], reach.save_table

    def counted(df, *args, **options):
        table = save(df, *args, **options)
        if table.columns == ["src", "dst"]:
            saved.append(table.count())
        return table

    monkeypatch.setattr(reach, "save_table", counted)
    found = {r["node"]: r["component"] for r in reach.components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {n: 0 if n < 12 else n for n in range(24)}
    assert sum(saved) <= 4 * len(edges)


def test_communities_of_single_pages_are_not_looked_up(spark, monkeypatch):
    """At first the neighbours are the links between communities, so none are saved before partners are chosen."""
    names, save = [], communities_module.save_table

    def saved(df, name, **options):
        names.append(name)
        return save(df, name, **options)

    monkeypatch.setattr(communities_module, "save_table", saved)
    edges = [(a + k, b + k) for k in (0, 10) for a in range(4) for b in range(4) if a < b] + [(3, 10)]
    found = {r["node"]: r["community"] for r in communities(spark.createDataFrame(edges, "src long, dst long"), sweeps=1).collect()}
    assert found == {n + k: k for k in (0, 10) for n in range(4)}
    assert names.index("partners") < names.index("between")
