"""Repeated runs into one folder, and results that must not depend on the session or on odd ids."""

import datetime as dt
import os
import re
from collections import Counter

import pytest
from brute import prune, ranks

from rankweave.plans import changes, crawl, edge_files, hosts, output, requests

DAY = dt.datetime(2026, 3, 2, 1, 30)


def link_tables(spark, folder, edits, part):
    """Made-up links among four pages, and a change feed that grows with every call."""
    if part == 0:
        rows = [(1, 2), (2, 3), (3, 1), (3, None), (4, 1)]
        spark.createDataFrame([(a, b, DAY, "a b") for a, b in rows], "src long, dst long, seen_at timestamp, anchor string").write.parquet(
            f"{folder}/web_links.parquet")
    rows = [(part * 10 + i, a, b, action, DAY, DAY + dt.timedelta(hours=2)) for i, (a, b, action) in enumerate(edits)]
    spark.createDataFrame(rows, "change_id long, src long, dst long, action string, changed_at timestamp, received_at timestamp").write.mode(
        "append").parquet(f"{folder}/link_changes.parquet")


def test_new_changes_reach_an_old_folder(spark, tmp_path):
    tables, out = str(tmp_path / "in"), str(tmp_path / "out")
    link_tables(spark, tables, [(1, 2, "remove")], 0)
    first = {tuple(r) for r in changes.apply_link_changes(spark, tables, out).collect()}
    assert first == {(2, 3), (3, 1), (4, 1)}
    assert {tuple(r) for r in changes.apply_link_changes(spark, tables, out).collect()} == first
    link_tables(spark, tables, [(5, 1, " ADD ")], 1)
    assert {tuple(r) for r in changes.apply_link_changes(spark, tables, out).collect()} == first | {(5, 1)}
    newest = output.newest_version(spark, out)
    assert newest.endswith("3") and spark.read.parquet(newest).count() == 4


def test_days_are_utc_in_any_session(spark, tmp_path):
    link_tables(spark, str(tmp_path), [(1, 2, "add"), (2, 1, "add")], 0)
    zone = spark.conf.get("spark.sql.session.timeZone")
    expected = changes.late_change_report(spark, str(tmp_path)).collect()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert changes.late_change_report(spark, str(tmp_path)).collect() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def edge_table(spark, folder, lines, name="f", mode="append"):
    rows = [(name, i + 1, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no int, line string").write.mode(mode).parquet(f"{folder}/edge_lines.parquet")


def test_later_deliveries_are_ingested(spark, tmp_path):
    tables, out = str(tmp_path / "in"), str(tmp_path / "out")
    edge_table(spark, tables, ["a\tb", "broken"])
    assert edge_files.ingest_edge_files(spark, tables, out).count() == 1
    edge_table(spark, tables, ["b\ta", "b c", ""], "g")
    assert edge_files.ingest_edge_files(spark, tables, out).count() == 3
    assert spark.read.parquet(f"{output.newest_version(spark, out, 'edges')}/quarantine").count() == 2


def test_state_text_leaves_out_nodes_with_unwritable_targets(spark, tmp_path):
    edge_table(spark, str(tmp_path), ["a\tb", "b\ta", "a\tx#y", "x#y\tb"])
    edge_files.build_state_files(spark, str(tmp_path), str(tmp_path / "out"))
    root = output.newest_version(spark, str(tmp_path / "out"), "state_0")
    assert [r[0] for r in spark.read.text(f"{root}/state_0").collect()] == ["b 1.0\ta"]
    assert {r["node"]: r["links"] for r in spark.read.parquet(f"{root}/unwritable").collect()} == {"a": ["b", "x#y"], "x#y": ["b"]}


def test_request_ids_stay_text(spark, tmp_path):
    link_tables(spark, str(tmp_path), [(1, 2, "add")], 0)
    spark.createDataFrame([("001", "web_links", 1, 0.15, 10, DAY), ("01", "web_links", -1, 0.15, 10, DAY)],
                          "request_id string, edge_source string, iterations int, damping double, max_rounds int, requested_at timestamp"
                          ).write.parquet(str(tmp_path / "run_requests.parquet"))
    assert {r["request_id"] for r in requests.run_requested_rankings(spark, str(tmp_path)).collect()} == {"001"}


def test_rank_text_folder(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_bytes(b"# From\tTo\r\na\tb\r\nb\tc\r\n\r\nc\ta\r\n")
    (tmp_path / "in" / "b.txt").write_bytes(b"c b\nd a\na b\nlast\ne f")
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "b"), ("d", "a"), ("a", "b"), ("# From", "To"), ("e", "f")]
    expected = ranks(prune(edges, 10), 10, 0.15)
    out = str(tmp_path / "out")
    got = edge_files.rank_text_folder(spark, str(tmp_path / "in"), out).collect()
    assert {r["node"]: r["rank"] for r in got} == pytest.approx(expected, abs=1e-12)
    values = [r["rank"] for r in sorted(got, key=lambda r: r["position"])]
    assert values == sorted(values) and {r["position"] for r in got} == set(range(1, len(expected) + 1))
    history = spark.read.parquet(f"{output.newest_version(spark, out, 'ranking')}/history")
    assert history.select("iteration").distinct().count() == 11


def test_host_pruning_rounds(spark, data_dir):
    edges = [tuple(r) for r in hosts.host_edges(spark, os.path.join(data_dir, "sf0.001")).collect()]
    nodes = lambda e: {x for pair in e for x in pair}
    expected, round_ = [(0, 0, 0, len(edges), len(nodes(edges)))], 0
    while True:
        sources = {a for a, _ in edges}
        kept = [e for e in edges if e[1] in sources]
        if len(kept) == len(edges):
            break
        round_ += 1
        expected.append((round_, len(edges) - len(kept), len(nodes(edges) - nodes(kept)), len(kept), len(nodes(kept))))
        edges = kept
    assert sorted(tuple(r) for r in hosts.host_pruning_rounds(spark, os.path.join(data_dir, "sf0.001")).collect()) == expected


def test_anchor_search_index(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    expected = Counter()
    for r in crawl.web_links(spark, tables).where("dst is not null and anchor is not null").collect():
        for word in {w for w in re.split(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+", r["anchor"].lower()) if w}:
            expected[word, r["dst"]] += 1
    got = crawl.anchor_search_index(spark, tables).collect()
    assert {(r["word"], r["node"]): r["links"] for r in got} == expected
    known = {r["node"]: r["rank"] for r in crawl.link_rank(spark, tables).collect()}
    assert all(r["rank"] == pytest.approx(known.get(r["node"]), abs=1e-12) if r["node"] in known else r["rank"] is None for r in got)
