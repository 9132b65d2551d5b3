"""Removing passages that an earlier document has, with suffix trees partitioned by prefix.

Every window of ``LENGTH`` words has a prefix group: its ten consecutive words with the smallest hash, its
core. Equal windows have equal cores, and neighbouring windows mostly share one, so a stretch of text
travels once for all of its windows. Stretches that are the same word for word are told by their hashes
alone, and only the earliest document's goes on. Where over ``CROWD`` different stretches share a core,
it grows: by half of what is left of the window, to the right if there is room and else to the left. Cores thus
get as long as it takes for every group to fit in memory, up to the whole window.

Each group is one subtree: its suffixes are put in order, and those that agree for ``LENGTH`` words or more
lie side by side under one deep internal node. Its smallest document keeps the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm import tables, words
from rankweave.session import save_table

LENGTH = 50
CROWD = 1000
_GRAM = 10
_BASE = 0x9E3779B97F4A7C15


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:len(values) - width], values[width:]), 2 * width
    return np.minimum(values[:len(values) - size + width], values[size - width:])


def _first_smallest(values: np.ndarray, size: int) -> np.ndarray:
    """Where the least of every ``size`` consecutive values comes first."""
    order = np.unique(values, return_inverse=True)[1] * len(values) + np.arange(len(values))
    return _smallest(order, size) % max(len(values), 1)


def _core_size(length: int, level: int) -> int:
    size = min(_GRAM, length)
    for _ in range(level):
        size += (length - size + 1) // 2
    return size


def _cores(hashed: np.ndarray, length: int, level: int) -> np.ndarray:
    """The hash of every window's core after it has grown ``level`` times."""
    size = _core_size(length, 0)
    grams = words.window_hashes(hashed, size)
    if not level:
        return _smallest(grams, length - size + 1)
    start = _first_smallest(grams, length - size + 1)
    for _ in range(level):
        more = (length - size + 1) // 2
        right = np.arange(len(start)) + length - start - size >= more
        start, size = np.where(right, start, start - more), size + more
    return words.window_hashes(hashed, size)[start]


def _stretch_hashes(hashed: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of the words from ``start`` to ``stop``, wherever they stand."""
    def powers(base: int) -> np.ndarray:
        found = np.full(len(hashed) + 1, base, np.uint64)
        found[0] = 1
        return np.cumprod(found)

    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashed * powers(_BASE)[:-1])])
    total = (sums[stop] - sums[start]) * powers(pow(_BASE, -1, 2**64))[start] + (stop - start).astype(np.uint64)
    return (total ^ (total >> np.uint64(32))) * np.uint64(_BASE)


def _inside(ranges: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Which words lie in one of their text's ``ranges``, structs of ``start`` and ``stop``."""
    of = np.repeat(np.arange(len(ranges)), pc.fill_null(pc.list_value_length(ranges), 0).to_numpy(zero_copy_only=False))
    flat = ranges.flatten()
    steps = np.zeros(offsets[-1] + 1, np.int64)
    np.add.at(steps, offsets[of] + flat.field("start").to_numpy(zero_copy_only=False), 1)
    np.add.at(steps, offsets[of] + flat.field("stop").to_numpy(zero_copy_only=False), -1)
    return np.cumsum(steps[:-1]) > 0


def _stretches(length: int, level: int):
    """From texts, the runs of windows that share a core; ``start`` and ``stop`` number the windows.

    Where texts come with ``ranges``, only the windows in them count.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in words.slices(batch.column("text")):
                part, done = batch.slice(done, len(texts)), done + len(texts)
                offsets, found = words.split(texts)
                if len(found) < length:
                    continue
                codes, distinct = words.coded(found)
                hashed, of = words.hashes(distinct)[codes], words.owners(offsets)
                cores = _cores(hashed, length, level).view(np.int64)
                counts = of[:len(cores)] == of[length - 1:]
                if level:
                    counts &= _inside(part.column("ranges"), offsets)[:len(cores)]
                at = np.flatnonzero(counts)
                new = np.ones(len(at), bool)
                if _core_size(length, level) < length:
                    new[1:] = (np.diff(at) != 1) | (cores[at[1:]] != cores[at[:-1]]) | (of[at[1:]] != of[at[:-1]])
                start = at[new]
                stop = at[np.append(np.flatnonzero(new)[1:], len(at)) - 1] + 1 if len(at) else at
                row = pa.array(of[start])
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").take(row), "version": part.column("version").take(row),
                    "start": start - offsets[of[start]], "stop": stop - offsets[of[start]], "core": cores[start],
                    "stretch": _stretch_hashes(hashed, start, stop + length - 1).view(np.int64)})
    return find


def _cut(length: int):
    """The words of the stretches listed beside each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in words.slices(batch.column("text")):
                part, done = batch.slice(done, len(texts)), done + len(texts)
                offsets, found = words.split(texts)
                listed = part.column("ranges")
                of = np.repeat(np.arange(len(part)), pc.list_value_length(listed).to_numpy(zero_copy_only=False))
                flat = listed.flatten()
                first = flat.field("start").to_numpy()
                sizes = flat.field("stop").to_numpy() - first + length - 1
                ends = np.concatenate([[0], np.cumsum(sizes)])
                at = np.repeat(offsets[of] + first - ends[:-1], sizes) + np.arange(ends[-1])
                row = pa.array(of)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").take(row), "version": part.column("version").take(row), "start": flat.field("start"),
                    "core": flat.field("core"),
                    "words": pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.take(pa.array(at))), " ")})
    return cut


def _suffix_ranks(codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The places of the suffixes at ``starts`` in the order of their first ``length`` words; equal ones share a place.

    By prefix doubling: the order by 2n words follows from that by n words at a suffix and n words on.
    """
    ranks, width = codes, 1

    def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.unique(left * (ranks.max(initial=0) + 1) + right, return_inverse=True)[1]

    while 2 * width < length:
        ranks, width = joined(ranks[:len(ranks) - width], ranks[width:]), 2 * width
    return joined(ranks[starts], ranks[starts + length - width])


def _subtrees(length: int):
    """From stretches in order of their cores, the words that repeat an earlier document."""
    def repeats(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets, found = words.split(batch.column("words"))
        codes, _ = words.coded(found)
        windows = np.diff(offsets) - length + 1
        of = np.repeat(np.arange(len(batch)), windows)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
        ranks = _suffix_ranks(codes, offsets[of] + nth, length)
        document = np.unique(batch.column("doc_id").to_numpy(zero_copy_only=False), return_inverse=True)[1][of]
        # In suffix order, every deep internal node is a stretch of equal ranks.
        order = np.argsort(ranks, kind="stable")
        nodes = np.flatnonzero(np.diff(ranks[order], prepend=-1))
        least = np.minimum.reduceat(document[order], nodes)
        again = np.flatnonzero(least[ranks] < document)
        # Neighbouring suffixes that repeat make up one maximal repeat.
        new = np.ones(len(again), bool)
        new[1:] = (np.diff(again) != 1) | (np.diff(of[again]) != 0)
        begin = again[new]
        end = again[np.append(np.flatnonzero(new)[1:], len(again)) - 1] if len(again) else again
        row, first = pa.array(of[begin]), batch.column("start").to_numpy()[of[begin]]
        return pa.record_batch({"doc_id": batch.column("doc_id").take(row), "version": batch.column("version").take(row),
                                "start": first + nth[begin], "stop": first + nth[end] + length})

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in batches:
            if left is not None:
                batch = pa.concat_batches([left, batch])
            cores = batch.column("core").to_numpy()
            whole = int(np.flatnonzero(cores != cores[-1])[-1]) + 1 if len(cores) and cores[0] != cores[-1] else 0
            left = batch.slice(whole)  # the last group may go on in the next batch
            if whole:
                yield repeats(batch.slice(0, whole))
        if left is not None and len(left):
            yield repeats(left)
    return build


def _without(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    done, out = 0, []
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])
    for part in words.slices(texts):
        own, done = ranges.slice(done, len(part)), done + len(part)
        offsets, found = words.split(part)
        gone = _inside(own, offsets)
        ends = np.concatenate([[0], np.cumsum(~gone)])[offsets]
        kept = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.filter(pa.array(~gone)))
        out.append(pa.StructArray.from_arrays(
            [pa.array(np.diff(offsets)), pa.array(words.per_text(gone, offsets)), pc.binary_join(kept, " ")], fields=list(kind)))
    return pa.concat_arrays(out) if out else pa.array([], kind)


def without_repeats(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``: each text less what documents with a smaller id have.

    A word goes if it lies in ``length`` consecutive words that also start in such a document;
    ``kept`` has the others with one blank between them. Null and short texts lose nothing. Rows
    without an id keep their text and take nothing from others; rows that share an id don't take
    from each other. Very long texts are treated whole, like all others.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    # Texts are dealt by document once. What is found in them is shuffled to them, and they stay where they are.
    docs = save_table(docs, "texts", bucket_by=("doc_id", "version"), repartition=True)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, version long, start long, "
    last_word = (F.col("stop") + length - 1).alias("stop")

    def beside(ranges: DataFrame, *fields: str) -> DataFrame:
        listed = ranges.groupBy("doc_id", "version").agg(F.collect_list(F.struct(*fields)).alias("ranges"))
        return docs.join(listed, ["doc_id", "version"]).select("doc_id", "version", "text", "ranges")

    def together(found: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, found)

    level, texts, copies, fitting = 0, docs.where("doc_id is not null"), [], []
    while True:
        runs = tables.stored(texts.mapInArrow(_stretches(length, level), f"{kind} stop long, core long, stretch long"))
        # Groups are written down before they are joined, so that Spark can split those with very many rows.
        same = tables.stored(runs.groupBy("core", "stretch").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")))
        shared = tables.stored(same.groupBy("core").agg(F.min("least").alias("least"), F.max("least").alias("most"), F.count("*").alias("n"))
                               .where("least < most").select("core", (F.col("n") > crowd).alias("crowded")))
        same = same.join(shared, "core", "left").where("least < most or crowded is not null").drop("most")
        met = tables.stored(runs.join(same, ["core", "stretch"]).where("least < doc_id or crowded is not null"))
        copies.append(met.where("least < doc_id").select("doc_id", "version", "start", last_word))
        first = met.where("least = doc_id")
        fitting.append(first.where("not crowded").select("doc_id", "version", "start", "stop", "core"))
        crowded = first.where("crowded")
        if _core_size(length, level) == length or crowded.isEmpty():
            break
        level, texts = level + 1, beside(crowded, "start", "stop")
    # Groups of all sizes of core go through the trees in one pass.
    groups = beside(together(fitting), "start", "stop", "core").mapInArrow(_cut(length), f"{kind} core long, words string")
    repeats = groups.repartition(parts, "core").sortWithinPartitions("core").mapInArrow(_subtrees(length), f"{kind} stop long")
    ranges = together([*copies, repeats])
    ranges = ranges.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    clean = F.arrow_udf(_without, "n_words long, n_removed long, kept string")
    return docs.join(ranges, ["doc_id", "version"], "left").select("doc_id", clean("text", "ranges").alias("found")).select("doc_id", "found.*")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a checksum of the rest."""
    found = without_repeats(tables.documents(spark, tables_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
