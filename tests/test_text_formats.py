"""Edge-list, graph-state and ranking text: parsing cases and round trips."""

import tempfile

import pytest
from rankweave.sources import text as T


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


@pytest.mark.parametrize("line,expected", [
    ("1\t2", ("1", "2", None)),
    ("1 2", ("1", "2", None)),
    ("1\t2\t9", ("1", "2", None)),
    ("1 2 x", ("1", "2", None)),
    ("007 7", ("007", "7", None)),
    ("a b\tc", ("a b", "c", None)),
    ("# Nodes: 5", ("#", "Nodes:", None)),
    ("4  5", (None, None, "empty")),
    (" 4 5", (None, None, "empty")),
    ("6", (None, None, "fields")),
    ("6\t", (None, None, "empty")),
    ("", (None, None, "fields")),
    ("1 2", (None, None, "fields")),
    ("１ ２", ("１", "２", None)),
])
def test_edge_line_cases(spark, line, expected):
    row = T.parse_edge_lines(lines_df(spark, [line])).collect()[0]
    if expected[2] is None:
        assert (row["src"], row["dst"], row["reason"]) == expected
    else:
        assert row["reason"] == expected[2]


def test_fail_mode_raises(spark):
    with pytest.raises(ValueError):
        T.read_edges(lines_df(spark, ["1 2", "3"]), on_malformed="fail").collect()


@pytest.mark.parametrize("line,node,rank,links", [
    ("a 1.0\tb#c", "a", 1.0, ["b", "c"]),
    ("a 2.5E-3\t", "a", 0.0025, []),
    ("a 0.85\tb##c#", "a", 0.85, ["b", "c"]),
    ("a NaN\tb", None, None, None),
    ("a 1.0 b", None, None, None),
    ("a\t", None, None, None),
    ("a x\tb", None, None, None),
    ("a inf\tb", None, None, None),
])
def test_state_line_cases(spark, line, node, rank, links):
    got = T.read_graph(lines_df(spark, [line])).collect()
    if node is None:
        assert got == []
    else:
        assert [(r["node"], r["rank"], list(r["links"])) for r in got] == [(node, rank, links)]


def test_state_repeats_and_conflicts(spark):
    got = T.read_graph(lines_df(spark, ["a 1.0\tb", "a 1.0\tb", "c 1.0\ta", "c 2.0\ta"])).collect()
    assert [(r["node"], r["rank"]) for r in got] == [("a", 1.0)]


def test_graph_and_ranking_round_trip(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    graph = spark.createDataFrame(
        [("a", 0.1 + 0.2, ["b", "b", "a"]), ("b", 13.0, []), ("c", 2.5, ["a"]), ("d", 1e-7, ["c"])],
        "node string, rank double, links array<string>")
    T.write_graph(graph, f"{root}/g")
    back = {r["node"]: (r["rank"], list(r["links"])) for r in T.read_graph(f"{root}/g", spark).collect()}
    assert back == {r["node"]: (r["rank"], list(r["links"])) for r in graph.collect()}
    T.write_ranking(graph.select("node", "rank"), f"{root}/r")
    order = [r["node"] for r in T.read_ranking_folder(spark, f"{root}/r").orderBy("position").collect()]
    assert order == ["d", "a", "c", "b"]
    with pytest.raises(Exception):
        T.write_ranking(graph.select("node", "rank"), f"{root}/r")
    bad = spark.createDataFrame([("x y", 1.0, [])], "node string, rank double, links array<string>")
    with pytest.raises(ValueError):
        T.write_graph(bad, f"{root}/bad")


def test_edge_round_trip(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    edges = spark.createDataFrame([(1, 2), (1, 2), (3, 3), (10, 1)], "src bigint, dst bigint")
    T.write_edges(edges, f"{root}/e")
    back = sorted(tuple(r) for r in T.read_edges(f"{root}/e", spark).collect())
    assert back == [("1", "2"), ("1", "2"), ("10", "1"), ("3", "3")]
    assert T.read_edges(f"{root}/e", spark).schema["src"].dataType.simpleString() == "string"
