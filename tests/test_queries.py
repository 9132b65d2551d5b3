"""Registered jobs against plain-Python versions on the small and the odd tables."""

import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from brute import prune, ranks, read_states, split_edge_line, state_ranks
from rankweave.plans import approx, changes, crawl, edge_files, hosts, requests, state_files

FOLDERS = ["sf0.001", "odd"]


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


@pytest.fixture(params=FOLDERS)
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    return path


def crawl_edge_list(folder):
    return [(r["src"], r["dst"]) for r in rows(folder, "web_links") if r["dst"] is not None and r["src"] is not None]


def as_dict(df, key="node", value="rank"):
    return {r[key]: r[value] for r in df.collect()}


def close(a, b, tol=1e-9):
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], abs=tol), k


def test_vertices_and_dead_ends(spark, tables):
    links = rows(tables, "web_links")
    srcs = {r["src"] for r in links}
    dsts = {r["dst"] for r in links if r["dst"] is not None}
    assert {r["node"] for r in crawl.vertices(spark, tables).collect()} == srcs | dsts
    got = [r["node"] for r in crawl.dangling_nodes(spark, tables).collect()]
    assert sorted(got) == sorted(dsts - {r["src"] for r in links if r["dst"] is not None})


def test_drop_nodes(spark, tables):
    e = crawl_edge_list(tables)
    dead = {v for _, v in e} - {u for u, _ in e}
    expected = Counter((u, v) for u, v in e if u not in dead and v not in dead)
    assert Counter(tuple(r) for r in crawl.drop_nodes(spark, tables).collect()) == expected


def test_pruning(spark, tables):
    e = crawl_edge_list(tables)
    assert Counter(tuple(r) for r in crawl.prune_dangling(spark, tables).collect()) == Counter(prune(e, 10))
    assert Counter(tuple(r) for r in crawl.prune_until_stable(spark, tables).collect()) == Counter(prune(e, None))


def test_pruning_rounds_and_node_rounds(spark, tables):
    e = crawl_edge_list(tables)
    cur, k, report, node_round = list(e), 0, [], {}
    while True:
        k += 1
        srcs = {u for u, _ in cur}
        nxt = [(u, v) for u, v in cur if v in srcs]
        if len(nxt) == len(cur):
            break
        before = {x for p in cur for x in p}
        after = {x for p in nxt for x in p}
        for n in before - after:
            node_round[n] = k
        report.append((k, len(cur) - len(nxt), len(before - after), len(nxt)))
        cur = nxt
    got = sorted(tuple(r) for r in crawl.pruning_rounds(spark, tables).collect())
    assert got == report
    assert as_dict(crawl.prune_round_of_node(spark, tables), "node", "round") == node_round


def test_graph_build_and_degrees(spark, tables):
    e10 = prune(crawl_edge_list(tables), 10)
    outs = defaultdict(list)
    for u, v in e10:
        outs[u].append(v)
    nodes = {x for p in e10 for x in p}
    got = {r["node"]: (r["rank"], list(r["links"])) for r in crawl.build_graph(spark, tables).collect()}
    assert got == {n: (1.0, sorted(outs.get(n, []))) for n in nodes}
    assert as_dict(crawl.out_degree(spark, tables), "node", "out_degree") == {n: len(outs.get(n, [])) for n in nodes}
    contrib = Counter((r["src"], r["dst"], r["contribution"]) for r in crawl.contributions(spark, tables).collect())
    assert contrib == Counter((u, v, 1.0 / len(outs[u])) for u, v in e10)


def test_in_degree(spark, tables):
    links = rows(tables, "web_links")
    e = crawl_edge_list(tables)
    nodes = {r["src"] for r in links} | {v for _, v in e}
    ins = Counter(v for _, v in e)
    srcs = defaultdict(set)
    for u, v in e:
        srcs[v].add(u)
    got = {r["node"]: (r["in_degree"], r["distinct_sources"]) for r in crawl.in_degree(spark, tables).collect()}
    assert got == {n: (ins.get(n, 0), len(srcs.get(n, ()))) for n in nodes}


def test_summary_and_distribution(spark, tables):
    links = rows(tables, "web_links")
    e = crawl_edge_list(tables)
    srcs_any = {r["src"] for r in links}
    nodes = srcs_any | {v for _, v in e}
    outs, ins = Counter(u for u, _ in e), Counter(v for _, v in e)
    s = crawl.graph_summary(spark, tables).collect()[0].asDict()
    assert s == {"rows": len(links), "null_dst": sum(r["dst"] is None for r in links), "edges": len(e),
                 "distinct_edges": len(set(e)), "self_loops": sum(u == v for u, v in e), "nodes": len(nodes),
                 "dangling": len({v for _, v in e} - srcs_any),
                 "max_out_degree": max(outs.values(), default=0), "max_in_degree": max(ins.values(), default=0)}
    dist = Counter()
    for n in nodes:
        dist[("out", outs.get(n, 0))] += 1
        dist[("in", ins.get(n, 0))] += 1
    got = {(r["kind"], r["degree"]): r["nodes"] for r in crawl.degree_distribution(spark, tables).collect()}
    assert got == dict(dist)


def test_duplicate_links(spark, tables):
    links = [r for r in rows(tables, "web_links") if r["dst"] is not None]
    per = defaultdict(list)
    for r in links:
        per[(r["src"], r["dst"])].append((r["seen_at"], r["anchor"]))
    expected = {k: (len(v), len(v) - len(set(v))) for k, v in per.items() if len(v) >= 2}
    got = {(r["src"], r["dst"]): (r["copies"], r["exact_copies"]) for r in crawl.duplicate_links(spark, tables).collect()}
    assert got == expected


def test_ranks_and_orders(spark, tables):
    e10 = prune(crawl_edge_list(tables), 10)
    expected = ranks(e10, 10, 0.15)
    close(as_dict(crawl.link_rank(spark, tables)), expected)
    close(as_dict(crawl.rank_step(spark, tables)), ranks(e10, 1, 0.15))
    ordered = sorted(expected, key=lambda n: (-expected[n], n))
    top = crawl.ranking_top(spark, tables).collect()
    assert [r["node"] for r in top] == ordered[:100]
    assert [r["position"] for r in top] == list(range(1, min(100, len(ordered)) + 1))
    asc = {r["node"]: r["position"] for r in crawl.ranking(spark, tables).collect()}
    assert asc == {n: i for i, n in enumerate(sorted(expected, key=lambda n: (expected[n], n)), start=1)}
    written = crawl.write_ranking(spark, tables).collect()
    assert [r["node"] for r in sorted(written, key=lambda r: r["position"])] == sorted(
        expected, key=lambda n: (expected[n], n))


def test_history_and_mass(spark, tables):
    e10 = prune(crawl_edge_list(tables), 10)
    hist = defaultdict(dict)
    for r in crawl.rank_history(spark, tables).collect():
        hist[r["iteration"]][r["node"]] = r["rank"]
    assert sorted(hist) == list(range(11))
    for i in (0, 3, 10):
        close(hist[i], ranks(e10, i, 0.15))
    mass = {r["iteration"]: r for r in crawl.rank_mass_check(spark, tables).collect()}
    for i in range(11):
        assert mass[i]["nodes"] == len(hist[i])
        assert mass[i]["rank_sum"] <= mass[i]["nodes"] + 1e-9


def test_leftover_dangling_and_top_contributors(spark, tables):
    e10 = prune(crawl_edge_list(tables), 10)
    r10, r9 = ranks(e10, 10, 0.15), ranks(e10, 9, 0.15)
    srcs = {u for u, _ in e10}
    ins = Counter(v for _, v in e10)
    dead = {v for _, v in e10} - srcs
    got = {r["node"]: (r["rank"], r["in_links"]) for r in crawl.leftover_dangling(spark, tables).collect()}
    assert got.keys() == dead
    for n in dead:
        assert got[n][0] == pytest.approx(r10[n], abs=1e-9) and got[n][1] == ins[n]
    targets = sorted(r10, key=lambda n: (-r10[n], n))[:10]
    deg, mult = Counter(u for u, _ in e10), Counter(e10)
    expected = {}
    for t in targets:
        c = sorted(((r9[u] * m / deg[u], u) for (u, v), m in mult.items() if v == t), key=lambda x: (-x[0], x[1]))
        for place, (value, u) in enumerate(c[:5], start=1):
            expected[(t, place)] = (u, value)
    got = {(r["target"], r["place"]): (r["src"], r["contribution"]) for r in crawl.top_contributors(spark, tables).collect()}
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k][1] == pytest.approx(expected[k][1], abs=1e-9)


def text_lines(folder):
    seen = {}
    for r in rows(folder, "edge_lines"):
        seen[(r["file_name"], r["line_no"])] = r["line"]
    return seen


def test_edge_text(spark, tables):
    lines = text_lines(tables)
    parsed = {k: split_edge_line(v) for k, v in lines.items()}
    good = Counter(p for p, _ in parsed.values() if p is not None)
    assert Counter(tuple(r) for r in edge_files.read_edges(spark, tables).collect()) == good
    bad = {(r["file_name"], r["line_no"]): (r["line"], r["reason"])
           for r in edge_files.malformed_edge_lines(spark, tables).collect()}
    assert bad == {k: (lines[k], reason) for k, (p, reason) in parsed.items() if p is None}
    report = defaultdict(lambda: [0, 0, 0, 0, set(), 0])
    for (f, _), line in lines.items():
        p, _ = parsed[(f, _)]
        rep = report[f]
        rep[0] += 1
        rep[1] += line.startswith("#")
        if p is None:
            rep[2] += 1
        else:
            rep[3] += 1
            rep[4].add(p)
            rep[5] += p[0] == p[1]
    got = {r["file_name"]: (r["lines"], r["header_like"], r["malformed"], r["edges"], r["distinct_edges"], r["self_loops"])
           for r in edge_files.edge_file_report(spark, tables).collect()}
    assert got == {f: (a, b, c, d, len(e), g) for f, (a, b, c, d, e, g) in report.items()}
    unsafe = Counter()
    for p, _ in parsed.values():
        if p is not None:
            for node in set(p):
                if re.search(r"[ \t#,\[\]\r\n]", node):
                    unsafe[node] += 1
    assert as_dict(edge_files.unwritable_ids(spark, tables), "node", "edges") == dict(unsafe)


def test_edge_text_ranking(spark, tables):
    lines = text_lines(tables)
    e = [p for p, _ in (split_edge_line(v) for v in lines.values()) if p is not None]
    expected = ranks(prune(e, 10), 10, 0.15)
    close(as_dict(edge_files.rank_edge_files(spark, tables)), expected)
    assert Counter(tuple(r) for r in edge_files.prune_edge_files(spark, tables).collect()) == Counter(prune(e, 10))
    ingested = {(r["file_name"], r["line_no"]): (r["src"], r["dst"]) for r in edge_files.ingest_edge_files(spark, tables).collect()}
    assert ingested == {k: p for k, (p, _) in ((k, split_edge_line(v)) for k, v in lines.items()) if p is not None}


def test_state_reading(spark, tables):
    st = [((r["run_name"], r["iteration"]), r["line"]) for r in rows(tables, "state_lines")]
    expected = read_states(st)
    got = defaultdict(dict)
    for r in state_files.read_graph(spark, tables).collect():
        got[(r["run_name"], r["iteration"])][r["node"]] = (r["rank"], list(r["links"]))
    assert dict(got) == {k: v for k, v in expected.items() if v}
    missing = Counter()
    have = defaultdict(set)
    for g, line in st:
        p = __import__("brute").parse_state_line(line)
        if p is not None:
            have[g].add(p[0])
    for g, line in st:
        p = __import__("brute").parse_state_line(line)
        if p is not None:
            for v in p[2]:
                if v not in have[g]:
                    missing[(g[0], g[1], v)] += 1
    got_missing = {(r["run_name"], r["iteration"], r["node"]): r["refs"]
                   for r in state_files.state_missing_targets(spark, tables).collect()}
    assert got_missing == dict(missing)


def test_state_iteration_and_resume(spark, tables):
    st = [((r["run_name"], r["iteration"]), r["line"]) for r in rows(tables, "state_lines")]
    graphs = read_states(st)
    got = defaultdict(dict)
    for r in state_files.iterate_state_files(spark, tables).collect():
        got[(r["run_name"], r["iteration"])][r["node"]] = r["rank"]
    for (run, it), g in graphs.items():
        if run.startswith("fit-") and it == 0:
            for i in (1, 10):
                close(got[(run, i)], state_ranks(g, i, 0.15))
    resumed = defaultdict(dict)
    for r in state_files.resume_stopped_run(spark, tables).collect():
        resumed[r["run_name"]][r["node"]] = r["rank"]
    last = {}
    for (run, it) in graphs:
        if run.startswith("stop-"):
            last[run] = max(last.get(run, it), it)
    for run, k in last.items():
        close(resumed[run], state_ranks(graphs[(run, k)], 10 - k, 0.15))


def test_changes(spark, tables):
    raw = rows(tables, "link_changes")
    by_id = {}
    for r in raw:
        by_id.setdefault(r["change_id"], r)
    valid = {}
    for cid, r in by_id.items():
        a = r["action"].strip().lower() if r["action"] is not None else None
        if a in ("add", "remove") and r["dst"] is not None:
            valid[cid] = dict(r, action=a)
    got = {r["change_id"]: r["action"] for r in changes.clean_link_changes(spark, tables).collect()}
    assert got == {k: v["action"] for k, v in valid.items()}
    present = {(u, v) for u, v in crawl_edge_list(tables)}
    latest = {}
    for cid, r in valid.items():
        key = (r["src"], r["dst"])
        if key not in latest or (r["changed_at"], cid) > latest[key][0]:
            latest[key] = ((r["changed_at"], cid), r["action"])
    for key, (_, action) in latest.items():
        if action == "add":
            present.add(key)
        else:
            present.discard(key)
    assert {tuple(r) for r in changes.apply_link_changes(spark, tables).collect()} == present
    close(as_dict(changes.rerank_after_changes(spark, tables)), ranks(prune(sorted(present), 10), 10, 0.15))
    days = defaultdict(list)
    for r in valid.values():
        days[r["changed_at"].date()].append((r["received_at"] - r["changed_at"]).total_seconds())
    got = {r["day"]: (r["changes"], r["late"], r["max_delay_seconds"]) for r in changes.late_change_report(spark, tables).collect()}
    assert got == {d: (len(v), sum(x > 3600 for x in v), math.floor(max(v))) for d, v in days.items()}


def test_urls(spark, tables):
    urls = rows(tables, "page_urls")
    best = {}
    for r in urls:
        k = r["node_id"]
        if k not in best or (r["first_seen"], _neg(r["url"])) > (best[k]["first_seen"], _neg(best[k]["url"])):
            best[k] = r
    got = {r["node_id"]: (r["url"], r["host"]) for r in hosts.resolve_page_urls(spark, tables).collect()}
    expected = {}
    for k, r in best.items():
        u = r["url"].strip()
        host = u.split("://", 1)[1] if "://" in u else None
        if host is not None:
            host = re.split(r"[/?]", host, maxsplit=1)[0].lower()
        expected[k] = (u, host)
    assert got == expected


def _neg(text):
    return tuple(-b for b in text.encode("utf-8")) + (1,)


def test_requests(spark, tables):
    latest = {}
    for r in rows(tables, "run_requests"):
        if r["request_id"] not in latest or r["requested_at"] > latest[r["request_id"]]["requested_at"]:
            latest[r["request_id"]] = r
    expected = {}
    for rid, r in latest.items():
        d = r["damping"]
        ok = (r["edge_source"].strip().lower() in ("web_links", "edge_lines") and r["iterations"] is not None
              and r["iterations"] >= 0 and d is not None and not math.isnan(d) and 0 <= d <= 1
              and (r["max_rounds"] is None or r["max_rounds"] >= 0))
        expected[rid] = ok
    got = {r["request_id"]: r["valid"] for r in requests.validate_run_requests(spark, tables).collect()}
    assert got == expected


def test_approximations(spark, tables):
    links = rows(tables, "web_links")
    nodes = {r["src"] for r in links} | {r["dst"] for r in links if r["dst"] is not None}
    c = approx.approx_node_count(spark, tables).collect()[0]
    assert abs(c["nodes_estimate"] - len(nodes)) <= 0.02 * len(nodes)
    assert c["edges"] == sum(r["dst"] is not None for r in links)
    e = crawl_edge_list(tables)
    ins = Counter(v for _, v in e)
    got = as_dict(approx.approx_in_degree_heavy_hitters(spark, tables), "node", "in_degree_estimate")
    for n, k in ins.items():
        if k >= 0.005 * len(e):
            assert n in got
    for n, k in got.items():
        assert ins[n] >= 0.004 * len(e) and abs(k - ins[n]) <= 0.001 * len(e)
