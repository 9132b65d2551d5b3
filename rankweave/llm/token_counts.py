"""Token counts of documents in flat token files without an index.

Such files hold token ids of a fixed width, one document after another, each closed by a
separator id. Blocks of a file are searched at the same time; since documents run across blocks,
a prefix scan over what each block found tells which document a block starts in and where that
one began.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankweave.llm import tables

BLOCK_TOKENS = 1 << 20


def _scanner(separator: int, width: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                files, path = FileSystem.from_uri(re.sub("^file:/+", "file:///", row["path"]))
                with files.open_input_file(path) as file:
                    data = file.read_at(row["tokens"] * width, row["first"] * width)
                found = np.flatnonzero(np.frombuffer(data, f"<u{width}") == separator) + row["first"]
                yield pa.record_batch({"path": [row["path"]], "first": [row["first"]], "tokens": [row["tokens"]],
                                       "ends": pa.array([found], pa.list_(pa.int64()))})
    return scan


def token_counts(spark: SparkSession, folder: str, separator: int, width: int = 2, block: int = BLOCK_TOKENS) -> DataFrame:
    """``(path, doc_no, start, n_tokens, closed)`` of every document in the files of ``folder``.

    ``doc_no`` counts from 0 in each file, ``start`` is in tokens, and ``n_tokens`` leaves out the
    separator. Tokens after a file's last separator are a document that is not ``closed``. Two
    separators in a row hold an empty document, and an empty file holds none. The files may lie
    wherever pyarrow reads; a task holds one block at a time, whatever the size of a file.
    """
    tables.find_package(spark)
    files = spark.read.format("binaryFile").load(folder).select("path", F.floor(F.col("length") / width).alias("size"))
    blocks = files.where("size > 0").select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / block))).alias("n"))
    first = F.col("n") * block
    blocks = blocks.select("path", first.alias("first"), F.least(F.lit(block), F.col("size") - first).alias("tokens"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = tables.stored(blocks.repartition(parts, "path", "first").mapInArrow(
        _scanner(separator, width), "path string, first long, tokens long, ends array<long>"))
    earlier = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    known = found.select("path", "first", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    known = known.select("path", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                         F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("since"))
    closed = found.join(known, ["path", "first"]).select("path", "before", "since", "ends", F.posexplode("ends").alias("i", "end"))
    since = F.when(F.col("i") == 0, F.col("since")).otherwise(F.try_element_at("ends", F.col("i")))
    closed = closed.select("path", (F.col("before") + F.col("i")).alias("doc_no"), (since + 1).alias("start"),
                           (F.col("end") - since - 1).alias("n_tokens"), F.lit(True).alias("closed"))
    whole = found.groupBy("path").agg(F.sum("tokens").alias("tokens"), F.sum(F.size("ends")).alias("doc_no"),
                                      (F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))), F.lit(-1)) + 1).alias("start"))
    return closed.unionByName(whole.where("start < tokens").select(
        "path", "doc_no", "start", (F.col("tokens") - F.col("start")).alias("n_tokens"), F.lit(False).alias("closed")))
