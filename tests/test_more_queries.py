"""More registered jobs against plain-Python versions."""

import math
import os
import re
import tempfile
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from brute import parse_number, prune, ranks, read_states, state_ranks
from rankweave.plans import approx, changes, crawl, hosts, requests, state_files, walk
from rankweave.plans.crawl import StopRequested


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def crawl_ranks_py(folder, d=0.15, iterations=10, rounds=10):
    e = [(r["src"], r["dst"]) for r in rows(folder, "web_links") if r["dst"] is not None]
    return ranks(prune(e, rounds), iterations, d)


def test_resume_after_stop(spark, small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/job"
    with pytest.raises(StopRequested):
        crawl.resume_link_rank(spark, small, out_dir=out, stop_after=4)
    with pytest.raises(StopRequested):
        crawl.resume_link_rank(spark, small, out_dir=out, stop_after=7)
    resumed = {r["node"]: r["rank"] for r in crawl.resume_link_rank(spark, small, out_dir=out).collect()}
    expected = crawl_ranks_py(small)
    assert resumed.keys() == expected.keys()
    for k in expected:
        assert resumed[k] == pytest.approx(expected[k], abs=1e-12)


def test_damping_views(spark, small):
    low, high = crawl_ranks_py(small, 0.15), crawl_ranks_py(small, 0.85)
    got = {r["node"]: r for r in crawl.damping_comparison(spark, small).collect()}
    order_low = sorted(low, key=lambda n: (-low[n], n))
    assert {n: got[n]["place_low"] for n in got} == {n: i for i, n in enumerate(order_low, start=1)}
    for n in low:
        assert got[n]["rank_high"] == pytest.approx(high[n], abs=1e-9)
    sweep = {(r["damping"], r["place"]): r["node"] for r in crawl.damping_sweep(spark, small).collect()}
    for d in (0.05, 0.55, 0.95):
        r = crawl_ranks_py(small, d)
        top = sorted(r, key=lambda n: (-r[n], n))[:10]
        assert [sweep[(d, p)] for p in range(1, len(top) + 1)] == top
    rho = crawl.rank_correlation(spark, small).collect()[0]
    assert rho["nodes"] == len(low)
    assert rho["spearman"] == pytest.approx(_spearman(low, high), abs=1e-9)


def test_close_ranks_are_tied_only_within_the_gap(spark):
    x = {0: 1.0, 1: 1.0 + 5e-13, 2: 1.0 + 5.5e-12, 3: 2.0, 4: 2.0, 5: 0.5}
    y = {0: 3.0, 1: 1.0, 2: 2.0, 3: 2.0, 4: 2.0, 5: 0.1}
    got = crawl.spearman(spark.createDataFrame([(x[n], y[n]) for n in x], "x double, y double")).first()
    assert got["nodes"] == 6
    assert got["spearman"] == pytest.approx(_spearman(x, y), abs=1e-12)
    same = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    assert crawl.spearman(same).first()["spearman"] is None
    assert tuple(crawl.spearman(same.limit(0)).first()) == (0, None)


def _avg_positions(values):
    keys = sorted(values, key=lambda n: values[n])
    pos, i = {}, 0
    while i < len(keys):
        j = i
        while j + 1 < len(keys) and values[keys[j + 1]] - values[keys[j]] <= 1e-12:
            j += 1
        for k in keys[i:j + 1]:
            pos[k] = (i + j + 2) / 2.0
        i = j + 1
    return pos


def _spearman(a, b):
    x, y = _avg_positions(a), _avg_positions(b)
    n = len(x)
    mx, my = sum(x.values()) / n, sum(y.values()) / n
    cov = sum((x[k] - mx) * (y[k] - my) for k in x)
    vx = sum((v - mx) ** 2 for v in x.values())
    vy = sum((v - my) ** 2 for v in y.values())
    return cov / math.sqrt(vx * vy)


def test_convergence(spark, small):
    e = [(r["src"], r["dst"]) for r in rows(small, "web_links") if r["dst"] is not None]
    e10 = prune(e, 10)
    trace = {r["iteration"]: r for r in crawl.convergence_trace(spark, small).collect()}
    assert sorted(trace) == list(range(1, 31))
    for i in (1, 2, 10):
        a, b = ranks(e10, i - 1, 0.15), ranks(e10, i, 0.15)
        diffs = [abs(b[k] - a[k]) for k in a]
        assert trace[i]["max_change"] == pytest.approx(max(diffs), abs=1e-12)
        assert trace[i]["total_change"] == pytest.approx(sum(diffs), abs=1e-10)
    conv = crawl.rank_until_converged(spark, small).collect()
    n = conv[0]["iterations"]
    assert all(r["iterations"] == n for r in conv)
    a, b = ranks(e10, n - 1, 0.15), ranks(e10, n, 0.15)
    assert max(abs(b[k] - a[k]) for k in a) <= 1e-10 < max(abs(a[k] - ranks(e10, n - 2, 0.15)[k]) for k in a)


def test_updates_until_a_page_settles(spark, small):
    e10 = prune([(r["src"], r["dst"]) for r in rows(small, "web_links") if r["dst"] is not None], 10)
    steps = [ranks(e10, i, 0.15) for i in range(16)]
    expected = {k: max([i for i in range(1, 16) if abs(steps[i][k] - steps[i - 1][k]) > 1e-6], default=0) for k in steps[0]}
    got = crawl.rank_delta_per_iteration(spark, small)
    assert dict(got.dtypes) == {"node": "bigint", "settled_after": "int"}
    assert {r["node"]: r["settled_after"] for r in got.collect()} == expected


def test_trusted_part_of_the_ranks(spark, small):
    e10 = prune([(r["src"], r["dst"]) for r in rows(small, "web_links") if r["dst"] is not None], 10)
    trusted = {r["node_id"] for r in hosts.resolve_page_urls(spark, small).collect() if r["host"] == "hub.example"}
    out = Counter(a for a, _ in e10)
    nodes = {n for e in e10 for n in e}
    part = {n: float(n in trusted) for n in nodes}
    for _ in range(10):
        into = defaultdict(float)
        for a, b in e10:
            into[b] += part[a] / out[a]
        part = {n: 0.85 * (n in trusted) + 0.15 * into[n] for n in nodes}
    got = {r["node"]: r for r in hosts.trusted_rank(spark, small).collect()}
    assert {n: r["trusted_rank"] for n, r in got.items()} == pytest.approx(part, abs=1e-12)
    assert {n: r["rank"] for n, r in got.items()} == pytest.approx(ranks(e10, 10, 0.15), abs=1e-12)
    assert all(0 <= r["trusted_rank"] <= r["rank"] and (r["trusted_rank"] == 0) == (part[n] == 0) for n, r in got.items())


def test_quantiles(spark, small):
    r = crawl_ranks_py(small)
    values = sorted(r.values())
    n = len(values)
    for row in approx.approx_rank_quantiles(spark, small).collect():
        target = math.ceil(row["q"] * n)
        places = [i + 1 for i, v in enumerate(values) if abs(v - row["value"]) <= 1e-12]
        assert places and min(abs(p - target) for p in places) <= max(0.001 * n, 1)
    lags = {r["q"]: r["delay_seconds"] for r in changes.change_lag_quantiles(spark, small).collect()}
    valid = changes.valid_changes(changes.link_changes(spark, small)).collect()
    delays = sorted((r["received_at"] - r["changed_at"]).total_seconds() for r in valid)
    assert lags[1.0] == pytest.approx(delays[-1], abs=1e-6)


def test_state_checks(spark, odd):
    st = rows(odd, "state_lines")
    copies = Counter((r["run_name"], r["iteration"], r["line"]) for r in st)
    from brute import parse_state_line
    nodes = defaultdict(set)
    for (run, it, line) in copies:
        p = parse_state_line(line)
        if p is not None:
            nodes[(run, it, p[0])].add(line)
    expected = {}
    for (run, it, line), c in copies.items():
        p = parse_state_line(line)
        if "\t" not in line:
            reason = "no_tab"
        elif p is None:
            reason = "bad_rank"
        elif len(nodes[(run, it, p[0])]) > 1:
            reason = "conflict"
        elif c > 1:
            reason = "repeat"
        else:
            continue
        expected[(run, it, line)] = (reason, c)
    got = {(r["run_name"], r["iteration"], r["line"]): (r["reason"], r["copies"])
           for r in state_files.quarantine_state_lines(spark, odd).collect()}
    assert got == expected


def test_fit_and_rankings(spark, small):
    fit = {r["run_name"]: r for r in state_files.fit_rank_parameters(spark, small).collect()}
    st = [((r["run_name"], r["iteration"]), r["line"]) for r in rows(small, "state_lines")]
    graphs = read_states(st)
    labels = defaultdict(dict)
    for r in rows(small, "ranking_lines"):
        rank_text, node = r["line"].split("\t", 1)
        labels[r["run_name"]][node] = parse_number(rank_text)
    for (run, it), g in graphs.items():
        if run.startswith("fit-") and it == 0:
            f = fit[run]
            assert f["max_error"] < 1e-9
            got = state_ranks(g, f["iterations"], f["damping"])
            assert max(abs(got[k] - v) for k, v in labels[run].items()) < 1e-9
    got = {(r["run_name"], r["node"]): r["rank"] for r in state_files.read_ranking(spark, small).collect()}
    assert got == {(run, n): v for run, d in labels.items() for n, v in d.items()}


def test_readable_ranking(spark, odd):
    st = [((r["run_name"], r["iteration"]), r["line"]) for r in rows(odd, "state_lines")]
    graphs = read_states(st)
    last = {}
    for run, it in graphs:
        if run.startswith("stop-"):
            last[run] = max(last.get(run, it), it)
    got = {(r["run_name"], r["node"]): r["position"] for r in state_files.readable_ranking(spark, odd).collect()}
    expected = {}
    for run, k in last.items():
        g = graphs[(run, k)]
        order = sorted(g, key=lambda n: (g[n][0], n.encode("utf-8")))
        expected.update({(run, n): i for i, n in enumerate(order, start=1)})
    assert got == expected


def test_hosts(spark, small):
    r = crawl_ranks_py(small)
    urls = {row["node_id"]: (row["url"], row["host"]) for row in hosts.resolve_page_urls(spark, small).collect()}
    totals = defaultdict(list)
    for n, v in r.items():
        totals[urls[n][1] if n in urls else None].append(v)
    got = {row["host"]: (row["pages"], row["rank_sum"]) for row in hosts.host_rank_totals(spark, small).collect()}
    assert got.keys() == totals.keys()
    for h, vals in totals.items():
        assert got[h][0] == len(vals) and got[h][1] == pytest.approx(sum(vals), abs=1e-9)
    top = {(row["host"], row["place"]): row["node"] for row in hosts.top_pages_per_host(spark, small).collect()}
    for h, vals in totals.items():
        if h is None:
            continue
        members = sorted((n for n in r if n in urls and urls[n][1] == h), key=lambda n: (-r[n], n))[:3]
        assert [top[(h, p)] for p in range(1, len(members) + 1)] == members
    fifty = hosts.top_pages_with_urls(spark, small).collect()
    assert [row["node"] for row in fifty] == sorted(r, key=lambda n: (-r[n], n))[:50]
    links = [(row["src"], row["dst"]) for row in rows(small, "web_links") if row["dst"] is not None]
    he = [(urls[u][1], urls[v][1]) for u, v in links if u in urls and v in urls
          and urls[u][1] is not None and urls[v][1] is not None and urls[u][1] != urls[v][1]]
    expected = ranks(prune(he, 10), 10, 0.15)
    got = {row["host"]: row["rank"] for row in hosts.host_graph_rank(spark, small).collect()}
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k] == pytest.approx(expected[k], abs=1e-9)
    keys = defaultdict(set)
    for row in rows(small, "page_urls"):
        u = re.sub(r"^[\s ]+|[\s ]+$", "", row["url"])
        m = re.match(r"^(.*?://[^/?]*)", u, re.S)
        key = (m.group(1).lower() + u[len(m.group(1)):]) if m else u
        keys[key].add(row["node_id"])
    got = {row["url_key"]: (row["node_ids"], row["first_node"]) for row in hosts.duplicate_pages_by_url(spark, small).collect()}
    assert got == {k: (len(v), min(v)) for k, v in keys.items() if len(v) >= 2}


def test_warm_start_and_changes_delta(spark, small):
    old = {r["node"]: r["rank"] for r in crawl.link_rank(spark, small).collect()}
    new = {r["node"]: r["rank"] for r in changes.rerank_after_changes(spark, small).collect()}
    got = {r["node"]: r for r in changes.rank_change_after_changes(spark, small).collect()}
    assert got.keys() == old.keys() | new.keys()
    for n, r in got.items():
        assert r["old_rank"] == old.get(n) and r["new_rank"] == new.get(n)
        assert (r["delta"] is None) == (n not in old or n not in new)
    links = [tuple(r) for r in changes.apply_link_changes(spark, small).collect()]
    e10 = prune(links, 10)
    nodes = {x for p in e10 for x in p}
    warm = ranks(e10, 10, 0.15, start={n: old.get(n, 1.0) for n in nodes})
    got = {r["node"]: r["rank"] for r in changes.warm_start_rerank(spark, small).collect()}
    assert got.keys() == warm.keys()
    for k in warm:
        assert got[k] == pytest.approx(warm[k], abs=1e-9)


def test_requests_for_the_same_links_prepare_them_once(spark, small, monkeypatch):
    prepared, prepare = [], requests.G.prepare_links
    monkeypatch.setattr(requests.G, "prepare_links", lambda edges: prepared.append(edges) or prepare(edges))
    requests.run_requested_rankings(spark, small)
    assert 0 < len(prepared) <= len(requests.SOURCES)


def test_requested_runs(spark, small):
    got = defaultdict(dict)
    for r in requests.run_requested_rankings(spark, small).collect():
        got[r["request_id"]][r["node"]] = r["rank"]
    valid = {r["request_id"]: r for r in requests.validate_run_requests(spark, small).collect() if r["valid"]}
    assert set(got) <= set(valid)
    links = [(str(r["src"]), str(r["dst"])) for r in rows(small, "web_links") if r["dst"] is not None]
    for rid, req in valid.items():
        if req["edge_source"] != "web_links":
            continue
        expected = ranks(prune(links, req["max_rounds"]), req["iterations"], req["damping"])
        assert got.get(rid, {}).keys() == expected.keys()
        for k in expected:
            assert got[rid][k] == pytest.approx(expected[k], abs=1e-9)


def test_random_walks_approach_the_fixed_point(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a"), ("c", "c")]
    df = spark.createDataFrame(edges, "src string, dst string")
    est = {r["node"]: r["rank"] for r in walk.walk_ranks(df, 0.5, walks_per_node=4000, max_rounds=0).collect()}
    exact = ranks(edges, 60, 0.5)
    assert est.keys() == exact.keys()
    for k in exact:
        assert est[k] == pytest.approx(exact[k], rel=0.05)


def test_duplicate_addresses_on_odd_rows(spark, odd):
    keys = defaultdict(set)
    for row in rows(odd, "page_urls"):
        u = re.sub(r"^[\s ]+|[\s ]+$", "", row["url"])
        m = re.match(r"^(.*?://[^/?]*)", u, re.S)
        key = (m.group(1).lower() + u[len(m.group(1)):]) if m else u
        keys[key].add(row["node_id"])
    expected = {k: (len(v), min(v)) for k, v in keys.items() if len(v) >= 2}
    assert expected
    got = {row["url_key"]: (row["node_ids"], row["first_node"]) for row in hosts.duplicate_pages_by_url(spark, odd).collect()}
    assert got == expected


def test_ranking_table_of_the_whole_job(spark, small, tmp_path):
    found = crawl.rank_link_table(spark, small, str(tmp_path)).collect()
    assert {r["node"]: r["rank"] for r in found} == pytest.approx(crawl_ranks_py(small), abs=1e-9)


def test_random_walks_come_near_the_ranks(spark, small):
    expected = crawl_ranks_py(small)
    found = {r["node"]: r[1] for r in walk.random_walk_rank(spark, small).select("node", "rank").collect()}
    assert found.keys() == expected.keys()
    assert sum(found.values()) == pytest.approx(sum(expected.values()), rel=0.05)
    best = sorted(expected, key=expected.get, reverse=True)[:5]
    assert all(found[n] == pytest.approx(expected[n], rel=0.25) for n in best)
