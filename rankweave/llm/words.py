"""Words and word windows of whole batches of texts, as flat numpy arrays.

A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and
carriage return. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in order, in runs of about ``limit`` bytes, one text at least; nulls as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def split(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """``(offsets, words)``: text ``i`` has ``words[offsets[i]:offsets[i + 1]]``."""
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    full = pc.not_equal(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)])
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return before[offsets - offsets[0]], flat.filter(full)


def coded(words: pa.Array) -> tuple[np.ndarray, list[str]]:
    """``(codes, distinct)`` with ``distinct[codes[i]] == words[i]``."""
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary.to_pylist()


def hashes(distinct: list[str], seed: int = 42) -> np.ndarray:
    """XXH64 of each string's UTF-8 bytes, equal to Spark's ``xxhash64`` for seed 42."""
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in distinct), np.uint64, len(distinct))


def owners(offsets: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def window_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words; windows across texts included.

    Each place in a window has a factor of its own, a power of one odd number, so order counts.
    """
    count = max(0, len(word_hashes) - size + 1)
    # Doubling: the hash of 2n words comes from two hashes of n words.
    total, done, power, width, factor = np.zeros(count, np.uint64), 0, word_hashes, 1, int(_MIX)
    while width <= size:
        if size & width:
            total = total * np.uint64(factor) + power[done:done + count]
            done += width
        if 2 * width <= size:
            power = power[:len(power) - width] * np.uint64(factor) + power[width:]
        width, factor = 2 * width, factor * factor % 2**64
    return (total ^ (total >> np.uint64(32))) * _MIX


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` words lie in one of the windows of ``size`` words at ``starts``."""
    steps = np.zeros(length + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + size, length), -1)
    return np.cumsum(steps[:length]) > 0


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` over the words of each text."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]
