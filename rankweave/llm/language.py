"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vector of three letters in a row is the
product of theirs, each rotated by its place, so order counts. A text's vector is the sum over
its letter triples, a language's prototype the sum over its texts, and the nearest prototype by
cosine names the language.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm import tables
from rankweave.llm.words import slices

WIDTH = 1024
UNKNOWN = "und"
_DENSE = 1 << 24


@functools.cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@functools.cache
def _letter_vector(code: int, width: int) -> np.ndarray:
    return np.random.default_rng([code, width]).integers(0, 2, width).astype(np.int8) * 2 - 1


def _triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(of, which, triples)``: the text and the row in ``triples`` of each triple around a letter.

    Letters count in lower case; everything else is code point 0.
    """
    lower = pc.utf8_lower(texts)
    codes = np.frombuffer("".join(lower.to_pylist()).encode("utf-32-le", "surrogatepass"), "<u4")
    of = np.repeat(np.arange(len(texts)), pc.utf8_length(lower).to_numpy())
    codes = np.where(_letters()[codes], codes, 0)
    # A 0 on either side of each text closes its first and last word.
    place = np.arange(len(codes)) + 2 * of + 1
    line = np.zeros(len(codes) + 2 * len(texts), np.int64)
    line[place] = codes
    present = np.flatnonzero(np.bincount(line))
    size = len(present)
    local = np.zeros(present[-1] + 1, np.int64)
    local[present] = np.arange(size)
    line = local[line]
    middle = place[codes > 0]
    keys = (line[middle - 1] * size + line[middle]) * size + line[middle + 1]
    if size ** 3 <= _DENSE:
        seen = np.zeros(size ** 3, bool)
        seen[keys] = True
        distinct = np.flatnonzero(seen)
        rank = np.zeros(size ** 3, np.int32)
        rank[distinct] = np.arange(len(distinct))
        which = rank[keys]
    else:
        distinct, which = np.unique(keys, return_inverse=True)
    return of[codes > 0], which, present[np.stack([distinct // size ** 2, distinct // size % size, distinct % size])]


def _vectors(triples: np.ndarray, width: int) -> np.ndarray:
    """One row for each triple: the product of its letters' rotated vectors."""
    out = np.ones((triples.shape[1], width), np.int8)
    for place, letters in enumerate(triples):
        codes, at = np.unique(letters, return_inverse=True)
        out *= np.stack([np.roll(_letter_vector(int(c), width), place) for c in codes])[at]
    return out.astype(np.float32)


def profiles(texts: pa.Array, groups: np.ndarray, n_groups: int, width: int = WIDTH) -> np.ndarray:
    """Summed triple vectors of the texts in each group, exact whole numbers up to 2^24."""
    if not pc.sum(pc.binary_length(texts)).as_py():
        return np.zeros((n_groups, width), np.float32)
    of, which, triples = _triples(texts)
    out = np.zeros((n_groups, width), np.float32)
    step = max(1, _DENSE // (4 * max(1, n_groups)))  # counts of so many triples at a time fit in memory
    for start in range(0, triples.shape[1], step):
        some = triples[:, start:start + step]
        mine = slice(None) if step >= triples.shape[1] else (which >= start) & (which < start + step)
        size = some.shape[1]
        counts = np.bincount(groups[of[mine]] * size + which[mine] - start, minlength=n_groups * size)
        out += counts.reshape(n_groups, size).astype(np.float32) @ _vectors(some, width)
    return out


def fit(labelled: DataFrame, width: int = WIDTH) -> dict[str, np.ndarray]:
    """The prototype of each language from all rows of ``labelled (text, lang)`` with a language.

    Every task adds up its own texts first. The result is one vector a language, whatever the
    number of texts, and does not depend on their order.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names, done = batch.column("lang"), 0
            for texts in slices(batch.column("text")):
                own = names.slice(done, len(texts)).dictionary_encode()
                done += len(texts)
                found = profiles(texts, own.indices.to_numpy(), len(own.dictionary), width)
                for name, vector in zip(own.dictionary.to_pylist(), found):
                    sums[name] = sums.get(name, 0) + vector.astype(np.int64)
        for name, vector in sums.items():
            yield pa.record_batch({"lang": pa.array([name] * width), "place": pa.array(range(width), pa.int32()),
                                   "value": pa.array(vector)})

    parts = labelled.where("lang is not null").select("text", "lang").mapInArrow(learn, "lang string, place int, value long")
    rows = (parts.groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector")).collect())
    return {r["lang"]: np.array([v["value"] for v in r["vector"]], float) for r in sorted(rows, key=lambda r: r["lang"])}


def language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """``struct<lang_pred, score>``: the nearest prototype and its cosine, 0 if negative.

    Texts without a letter, null ones among them, are ``und`` with score 0, and so is every text
    if there is no prototype.
    """
    names = [*prototypes, UNKNOWN]
    matrix = np.stack([v / max(np.linalg.norm(v), 1) for v in prototypes.values()], 1) if prototypes else np.zeros((WIDTH, 0))

    def work(texts):
        found = profiles(texts, np.arange(len(texts)), len(texts), len(matrix)).astype(float)
        length = np.linalg.norm(found, axis=1)
        cosines = np.column_stack([found @ matrix / np.maximum(length, 1)[:, None], np.full(len(texts), -2.0)])
        best = np.where(length > 0, np.argmax(cosines, axis=1), len(names) - 1)
        return {"lang_pred": np.array(names)[best], "score": np.clip(cosines[np.arange(len(texts)), best], 0, 1)}

    return tables.text_function(work, "lang_pred string, score double")(text)


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them.

    The last quarter, chosen by a checksum of the id, is held out to measure accuracy.
    """
    docs = tables.documents(spark, tables_dir).select(
        "doc_id", "text", "lang",
        F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)).alias("held_out"))
    prototypes = fit(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language(docs["text"], prototypes).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
