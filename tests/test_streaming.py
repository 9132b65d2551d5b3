"""The link-table stream over small made-up change feeds: stops, restarts, repeats and broken state."""

from datetime import datetime, timedelta

import pytest

from brute import prune, ranks
from rankweave.plans.changes import apply_changes, valid_changes
from rankweave.streaming import changes as S

SCHEMA = "change_id long, src long, dst long, action string, changed_at timestamp, received_at timestamp"
START = datetime(2026, 3, 1)
BASE = [(1, 2), (2, 1), (3, 1), (3, 3), (4, 2)]


def change(change_id, src, dst, action, minute):
    return change_id, src, dst, action, START + timedelta(minutes=minute), START + timedelta(minutes=100 + change_id)


FIRST = [change(1, 1, 2, "remove", 5), change(2, 2, 3, " ADD ", 5), change(2, 2, 3, " ADD ", 5), change(3, 5, 1, "add", 9),
         change(4, 3, 1, "upsert", 9), change(5, 4, None, "add", 9), change(6, 4, 2, "add", 9)]
# The second part repeats a change, brings one that a later one has overtaken, and takes a link away twice.
SECOND = [change(2, 2, 3, " ADD ", 5), change(7, 5, 1, "remove", 8), change(8, 1, 2, "add", 20), change(9, 3, 3, "Remove", 3),
          change(10, 3, 3, "remove", 4), change(11, 9, 3, "remove", 4)]


class Feed:
    def __init__(self, spark, folder):
        self.spark, self.folder, self.root = spark, folder, str(folder / "table")
        self.base = spark.createDataFrame(BASE, "src long, dst long")
        self.rows, self.parts = [], 0

    def land(self, rows):
        self.rows += rows
        self.parts += 1
        self.spark.createDataFrame(rows, SCHEMA).write.parquet(str(self.folder / "landing" / f"part-{self.parts}"))

    def run(self, sink):
        stream = self.spark.readStream.schema(SCHEMA).parquet(str(self.folder / "landing" / "*"))
        S.start_link_table(stream, sink, f"{self.root}/_checkpoint").awaitTermination()

    def expected(self):
        changes = valid_changes(self.spark.createDataFrame(self.rows, SCHEMA))
        return sorted(map(tuple, apply_changes(self.base, changes).collect()))

    def table(self, name="links"):
        return sorted(map(tuple, S.newest_table(self.spark, self.root, name).collect()))


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path)


def in_links(links):
    targets = [dst for _, dst in links]
    return sorted((t, targets.count(t)) for t in set(targets))


@pytest.mark.parametrize("merge_at, whole", [(0, 3), (1.5, 2), (100, 1)])
def test_every_batch_updates_the_link_table(feed, merge_at, whole):
    sink = S.LinkTableSink(feed.root, in_degree=True, rerank=True, merge_at=merge_at)
    sink.publish_initial(feed.base)
    assert feed.table() == sorted(BASE)
    for rows in (FIRST, SECOND):
        feed.land(rows)
        feed.run(sink)
        assert feed.table() == feed.expected()
        assert feed.table("in_degree") == in_links(feed.expected())
        assert dict(feed.table("ranking")) == pytest.approx(ranks(prune(feed.expected(), 10), 10, 0.15), abs=1e-12)
    assert len(list((feed.folder / "table").glob("version=*/links"))) == whole


def test_the_first_links_are_ranked_only_for_those_who_ask(feed):
    sink = S.LinkTableSink(feed.root, rerank=True)
    sink.publish_initial(feed.base)
    assert not list((feed.folder / "table").glob("version=*/ranking"))
    assert dict(feed.table("ranking")) == pytest.approx(ranks(prune(BASE, 10), 10, 0.15), abs=1e-12)
    feed.land(FIRST)
    feed.run(sink)
    assert len(list((feed.folder / "table").glob("version=*/ranking"))) == 1


@pytest.mark.parametrize("merge_at", [0, 100])
@pytest.mark.parametrize("stop_before", ["in_degree", "batch", "end"])
def test_a_batch_that_stopped_midway_is_applied_once(feed, monkeypatch, stop_before, merge_at):
    sink = S.LinkTableSink(feed.root, in_degree=True, merge_at=merge_at)
    sink.publish_initial(feed.base)
    feed.land(FIRST)
    feed.run(sink)
    feed.land(SECOND)
    write = S.write_result

    def failing(df, path):
        if path.endswith(stop_before):
            raise RuntimeError("stopped")
        write(df, path)
        if stop_before == "end" and path.endswith("batch"):
            raise RuntimeError("stopped")

    monkeypatch.setattr(S, "write_result", failing)
    with pytest.raises(Exception, match="stopped"):
        feed.run(sink)
    monkeypatch.undo()
    again = S.LinkTableSink(feed.root, in_degree=True, merge_at=merge_at)
    again.publish_initial(feed.base)
    feed.run(again)
    assert feed.table() == feed.expected()
    assert feed.table("in_degree") == in_links(feed.expected())


def test_an_unreadable_or_missing_link_table_is_an_error(feed):
    feed.land(FIRST)
    with pytest.raises(Exception, match="publish_initial"):
        feed.run(S.LinkTableSink(feed.root))
    with pytest.raises(ValueError):
        feed.table()
    sink = S.LinkTableSink(feed.root)
    sink.publish_initial(feed.base)
    for part in (feed.folder / "table").glob("version=*/links/*.parquet"):
        part.write_bytes(b"not a parquet file")
        part.with_name(f".{part.name}.crc").unlink(missing_ok=True)
    with pytest.raises(Exception):
        feed.run(sink)
