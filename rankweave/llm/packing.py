"""Packing documents into training sequences along a space-filling curve.

Every token has a random direction, and a document's place is the mean over its tokens. Documents
are sorted by where a Hilbert curve passes their place, so that neighbours in a sequence resemble
each other, and their tokens are laid end to end and cut.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm import tables, tokens

VOCABULARY = "byte_bpe_50k.tiktoken"
LENGTH = 1024
END = 0
_DIMENSIONS, _BITS = 4, 15
_BUCKETS = 1 << 12


def hilbert_key(points: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Distance along the Hilbert curve of ``points``, whole numbers under ``2^bits`` in each column.

    Follows J. Skilling, "Programming the Hilbert curve" (2004).
    """
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            up = (axis >> level) & 1 == 1
            swap = np.where(up, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(up, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> level) & 1)
    return key


def _places(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hilbert key of each document from its hashed token vector, projected at random."""
    directions = np.random.default_rng(7).normal(size=(_BUCKETS, _DIMENSIONS)).astype(np.float32)
    buckets = (ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(32 - 12)
    sums = np.add.reduceat(directions[buckets], offsets[:-1], axis=0, dtype=np.float64)
    means = sums / np.diff(offsets)[:, None]
    return hilbert_key(np.clip((means / 2 + 0.5) * (1 << _BITS), 0, (1 << _BITS) - 1))


def encoded(text: Column, vocabulary: str, end: int = END) -> Column:
    """``struct<place, size, ids>`` of a text: Hilbert key, number of tokens with ``end``, 32-bit ids."""
    def work(texts):
        ids, offsets = tokens.vocabulary(vocabulary).texts(texts, specials=True)
        ids = np.insert(ids, offsets[1:], end).astype("<u4")
        offsets = offsets + np.arange(len(offsets))
        data = pa.Array.from_buffers(pa.large_binary(), len(texts),
                                     [None, pa.py_buffer(offsets.astype(np.int64) * 4), pa.py_buffer(ids)])
        return {"place": _places(ids, offsets), "size": np.diff(offsets), "ids": data}

    return tables.text_function(work, "place long, size long, ids binary", tokens.SLICE_BYTES)(text)


def _powers(rest: int) -> list[int]:
    return [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def _cut(ids: pa.Array, start: np.ndarray, total: np.ndarray, data: np.ndarray, sizes: np.ndarray,
         ends: np.ndarray, first: int) -> pa.RecordBatch:
    """Cuts pieces of documents laid end to end where a document or a sequence ends."""
    laid = np.cumsum(sizes)
    stops = np.union1d(laid, ends[ends <= laid[-1]])
    begins = np.concatenate([[0], stops[:-1]])
    item, sequence = np.searchsorted(laid, begins, side="right"), np.searchsorted(ends, begins, side="right")
    pieces = pa.Array.from_buffers(pa.large_binary(), len(begins), [
        None, pa.py_buffer(np.append(begins, stops[-1:]).astype(np.int64) * 4), pa.py_buffer(data)])
    return pa.record_batch({
        "doc_id": ids.take(pa.array(item)), "start": start[item] + begins - (laid - sizes)[item], "length": stops - begins,
        "doc_tokens": total[item], "sequence_id": first + sequence,
        "offset": begins - np.concatenate([[0], ends])[sequence], "tokens": pieces.cast(pa.binary())})


def _packer(length: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sequences of ``length`` tokens; what is left at the end goes into powers of two."""
        first, left = TaskContext.get().partitionId() << 36, None
        for batch in batches:
            if not len(batch):
                continue
            size = batch.column("size").to_numpy()
            data = np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4")
            ids, start, total = batch.column("doc_id"), np.zeros(len(size), np.int64), size
            if left is not None and len(left):
                ids = pa.concat_arrays([left.column("doc_id"), ids])
                start = np.concatenate([left.column("start"), start])
                total = np.concatenate([left.column("doc_tokens"), total])
                size = np.concatenate([left.column("length"), size])
                data = np.concatenate([np.frombuffer(b"".join(left.column("tokens").to_pylist()), "<u4"), data])
            full = len(data) // length
            pieces = _cut(ids, start, total, data, size, np.arange(1, full + 1) * length, first)
            done = int(np.searchsorted(pieces.column("sequence_id").to_numpy(), first + full))
            yield pieces.slice(0, done)
            first, left = first + full, pieces.slice(done)
        if left is not None and len(left):
            sizes = left.column("length").to_numpy()
            data = np.frombuffer(b"".join(left.column("tokens").to_pylist()), "<u4")
            yield _cut(left.column("doc_id"), left.column("start").to_numpy(), left.column("doc_tokens").to_numpy(), data,
                       sizes, np.cumsum(_powers(len(data))), first)
    return pack


def packed(docs: DataFrame, vocabulary: str | None = None, length: int = LENGTH, end: int = END) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens, a power of two.

    One row a piece: ``doc_id``, ``start`` and ``length`` in the document's tokens, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``tokens`` as little-endian 32-bit ids. A null
    text is packed as an empty one, which has the closing token alone. Repeated rows are packed as
    often as they come. Sequences have no padding: each partition fills whole ones and puts its
    last tokens into shorter ones whose lengths are powers of two.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    coded = tables.stored(docs.select("doc_id", encoded(docs["text"], vocabulary, end).alias("of")).select("doc_id", "of.*"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The second key parts documents at one place, such as copies.
    along = coded.withColumn("tie", F.xxhash64("doc_id")).repartitionByRange(parts, "place", "tie").sortWithinPartitions("place", "tie")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return along.select("doc_id", "size", "ids").mapInArrow(
        _packer(length), f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum of each piece."""
    pieces = packed(tables.documents(spark, tables_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
