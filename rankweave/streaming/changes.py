"""Structured Streaming jobs over the link change feed.

The feed arrives in ``received_at`` order, at least once, with changes that
happened long before they arrive. For each link only the latest valid
change (by ``changed_at``, then ``change_id``) matters, so the stream keeps,
per link, the running maximum of ``(changed_at, change_id, action)`` as
streaming state. Taking a maximum is idempotent: a redelivered or late
change can never flip a link twice, whatever order the batches come in.

Every micro-batch adds a version to the link table. Most versions hold only the
links that the batch changed, so a small batch writes little however large the
table is; readers lay these changes over the newest whole table. Once they have
grown to a share of it, a batch writes the table whole again. A batch holds
the decided state of its links, so one that is retried after a stop changes
nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import clean_action
from ..plans.crawl import crawl_ranks
from ..plans.output import committed, complete_versions, exists, new_version, newest_version, write_result

MOST_PARTS = 50  # versions that a reader lays over one another, at most


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _normalised(stream: DataFrame) -> DataFrame:
    """Streaming version of the change cleaning: trimmed lower-case action and ``valid``.

    Per-row only; duplicates are removed by the stateful operators after it.
    """
    action = clean_action(F.col("action"))
    valid = F.coalesce(action.isin("add", "remove") & F.col("dst").isNotNull(), F.lit(False))
    return stream.select("change_id", "src", "dst", action.alias("action"), "changed_at", "received_at",
                         valid.alias("valid"))


def start_quarantine(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Invalid changes, once per change_id, appended to a parquet table (exactly once)."""
    bad = _normalised(stream).where(~F.col("valid")).drop("valid").dropDuplicates(["change_id"])
    writer = bad.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def latest_changes(stream: DataFrame) -> DataFrame:
    """Streaming ``src, dst, last`` with the latest valid change of each changed link.

    A redelivered change does not move a maximum, so no ids are remembered."""
    valid = _normalised(stream).where("valid").drop("valid")
    return valid.groupBy("src", "dst").agg(F.max(F.struct("changed_at", "change_id", "action")).alias("last"))


def in_degrees(links: DataFrame) -> DataFrame:
    """``node, in_links``: present links pointing to each page."""
    return links.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_links"))


def upserted(links: DataFrame, changes: DataFrame) -> DataFrame:
    """The link table ``src, dst`` after ``changes (src, dst, present)``, one row a changed link."""
    return links.join(changes, ["src", "dst"], "left_anti").unionByName(changes.where("present").select("src", "dst"))


def in_degree_moves(links: DataFrame, changes: DataFrame) -> DataFrame:
    """``node, in_links``: what ``changes`` add to the in-degrees of the table ``links``, from the changed links alone."""
    before = links.join(changes, ["src", "dst"], "left_semi").withColumn("was", F.lit(1))
    moves = changes.join(before, ["src", "dst"], "left").groupBy(F.col("dst").alias("node")).agg(
        F.sum(F.col("present").cast("long") - F.coalesce("was", F.lit(0))).alias("in_links"))
    return moves.where("in_links != 0")


def _parts(spark: SparkSession, root: str) -> list[str]:
    """The newest version with a whole link table, and all complete ones after it."""
    found = []
    for version in complete_versions(spark, root, "batch"):
        found.insert(0, version)
        if committed(spark, f"{version}/links"):
            return found
    raise ValueError(f"no link table under {root}; publish_initial starts one")


def _changed(spark: SparkSession, versions: list[str]) -> DataFrame:
    """``src, dst, present`` of the links that ``versions`` changed, by the latest change of each."""
    changes = spark.read.parquet(*[f"{v}/changes" for v in versions])
    last = changes.groupBy("src", "dst").agg(F.max("last").alias("last"))
    return last.select("src", "dst", (F.col("last.action") == "add").alias("present"))


def _links(spark: SparkSession, parts: list[str]) -> DataFrame:
    whole = spark.read.parquet(f"{parts[0]}/links")
    return upserted(whole, _changed(spark, parts[1:])) if parts[1:] else whole


class LinkTableSink:
    """``foreachBatch`` target that keeps the link table under ``root`` current.

    Each version holds the batch's ``changes`` and, if asked for, what they add to the ``in_degree``
    of each page, and the ``ranking``. Once the changes since the last whole table come to
    ``merge_at`` times its links, a version holds ``links`` and ``in_degree`` whole as well.
    ``batch`` is written last and marks a version as complete. Versions before the newest complete
    one with ``links`` are only there for those who still read them, and may be deleted.
    """

    def __init__(self, root: str, in_degree: bool = False, rerank: bool = False, merge_at: float = 0.25):
        self.root = root
        self.in_degree = in_degree
        self.rerank = rerank
        self.merge_at = merge_at

    def publish_initial(self, base: DataFrame) -> None:
        """Start the table from the distinct links ``base``, unless it was started before.

        They are only ranked if someone reads the ranking before the first batch brings a new one.
        """
        if newest_version(base.sparkSession, self.root, "batch") is None:
            self._publish(new_version(base.sparkSession, self.root, "links"), base.select("src", "dst"), None, -1)

    def _publish(self, version: str, links: DataFrame, moves: DataFrame | None, batch_id: int) -> None:
        """Write what is made from ``links``; without ``moves`` of the in-degrees, the links as well."""
        spark = links.sparkSession
        if moves is None:
            write_result(links, f"{version}/links")
            links = spark.read.schema(links.schema).parquet(f"{version}/links")
        if self.in_degree:
            write_result(in_degrees(links) if moves is None else moves, f"{version}/in_degree")
        if self.rerank and batch_id >= 0:
            write_result(crawl_ranks(links), f"{version}/ranking")
        write_result(spark.range(1).select(F.lit(batch_id).alias("batch_id")), f"{version}/batch")

    def _due(self, spark: SparkSession, parts: list[str]) -> bool:
        """Whether the changes laid over the whole table have become many."""
        changes = spark.read.parquet(*[f"{v}/changes" for v in parts[1:]]).count()
        return len(parts) > MOST_PARTS or changes > self.merge_at * spark.read.parquet(f"{parts[0]}/links").count()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        old = _parts(spark, self.root)
        version = new_version(spark, self.root, "links")
        write_result(batch.select("src", "dst", "last"), f"{version}/changes")
        parts = [*old, version]
        moves = None if self._due(spark, parts) else in_degree_moves(_links(spark, old), _changed(spark, [version]))
        self._publish(version, _links(spark, parts), moves, batch_id)


def start_link_table(stream: DataFrame, sink: LinkTableSink, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the link table (and its derived tables) current."""
    writer = (latest_changes(stream).writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def newest_table(spark: SparkSession, root: str, name: str = "links") -> DataFrame:
    """``links``, ``in_degree`` or ``ranking`` as of the last complete batch."""
    parts = _parts(spark, root)
    if name == "links":
        return _links(spark, parts)
    if name == "in_degree":
        counts = spark.read.parquet(*[f"{v}/in_degree" for v in parts])
        return counts.groupBy("node").agg(F.sum("in_links").alias("in_links")).where("in_links > 0")
    if name == "ranking" and len(parts) == 1 and not exists(spark, f"{parts[0]}/changes"):
        return crawl_ranks(_links(spark, parts))
    return spark.read.parquet(f"{parts[-1]}/{name}")


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Streaming adds and removes per UTC hour of ``changed_at``, late changes included."""
    valid = _normalised(stream).where("valid").drop("valid").dropDuplicates(["change_id"])
    return valid.groupBy(F.window("changed_at", "1 hour").alias("w")).agg(
        F.sum(F.when(F.col("action") == "add", 1).otherwise(0)).cast("long").alias("adds"),
        F.sum(F.when(F.col("action") == "remove", 1).otherwise(0)).cast("long").alias("removes"))


def start_hourly_counts(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert the changed hours of every batch; a late change updates its past hour."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("w.start").alias("window_start"), "adds", "removes").write.mode(
            "overwrite").parquet(_batch_path(root, batch_id))

    writer = (hourly_counts(stream).writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def latest_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    t = spark.read.parquet(root)
    last = t.groupBy("window_start").agg(F.max(F.struct("batch_id", "adds", "removes")).alias("l"))
    return last.select("window_start", F.col("l.adds").alias("adds"), F.col("l.removes").alias("removes"))

