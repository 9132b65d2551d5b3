"""Near copies by SimHash: fingerprints that differ in a few bits, found by multi-index hashing.

A fingerprint is cut into segments. If two fingerprints differ in at most ``max_bits`` bits, one
of their segments differs in very few, so looking up the small Hamming ball around each segment
in a table of segments finds every such pair; the complete distance then decides.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm import tables, words
from rankweave.llm.components import components

SHINGLE = 3
MAX_BITS = 2
SEGMENTS = 2
CROWD = 500


def _fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    offsets, found = words.split(pc.ascii_lower(texts))
    out = np.zeros(len(texts), np.uint64)
    counts = np.diff(offsets)
    full = np.flatnonzero(counts)
    if not len(full):
        return out.view(np.int64)
    line = pc.binary_join(pa.ListArray.from_arrays([0, len(found)], found), " ")[0].as_py().encode()
    ends = np.cumsum(pc.binary_length(found).to_numpy().astype(np.int64) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    # A text shorter than a shingle is one shingle.
    of = words.owners(offsets)
    last = np.minimum(np.arange(len(of)) + shingle, offsets[1:][of])
    first = np.flatnonzero((last - np.arange(len(of)) == shingle) | (np.arange(len(of)) == offsets[:-1][of]))
    digest = xxhash.xxh64_intdigest
    hashed = np.fromiter((digest(line[a:b], 42) for a, b in zip(begins[first].tolist(), ends[last[first] - 1].tolist())),
                         np.uint64, len(first))
    starts = np.searchsorted(first, offsets[:-1][full])
    half = np.diff(starts, append=len(first)) // 2
    pair, low = np.uint64(0x100000001), np.uint64(0xFFFFFFFF)
    for bit in range(32):
        sums = np.add.reduceat((hashed >> np.uint64(bit)) & pair, starts)  # of this bit and the one 32 above
        out[full] |= ((sums & low) > half).astype(np.uint64) << np.uint64(bit)
        out[full] |= ((sums >> np.uint64(32)) > half).astype(np.uint64) << np.uint64(bit + 32)
    return out.view(np.int64)


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """64-bit SimHash of a text's word shingles, repeats included; 0 for null and wordless texts."""
    def work(texts):
        return pa.array(_fingerprints(texts, shingle))

    return tables.text_function(work, "long")(text)


def _flips(width: int, radius: int) -> list[int]:
    """All ways to flip up to ``radius`` of ``width`` bits, as masks."""
    return [sum(1 << b for b in bits) for size in range(radius + 1) for bits in combinations(range(width), size)]


def _long(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def _masks(width: int, radius: int) -> Column:
    """The flips as an array of ``(mask, top, size)``: highest bit, 0 if none, and number of bits."""
    return F.array(*[F.struct(_long(m).alias("mask"), _long(1 << m.bit_length() >> 1).alias("top"), F.lit(m.bit_count()).alias("size"))
                     for m in _flips(width, radius)])


def _looks(segment: int, part: Column, masks: Column) -> Column:
    """The table entries that a fingerprint looks up for one segment.

    Of two that differ by a mask, the one that has its highest bit looks for the other.
    """
    asked = F.filter(masks, lambda m: (m["size"] == 0) | (part.bitwiseAND(m["top"]) != 0))
    return F.transform(asked, lambda m: F.struct(F.lit(segment).alias("segment"), part.bitwiseXOR(m["mask"]).alias("value"),
                                                 (m["size"] > 0).alias("flipped")))


def near_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` that join all of the distinct ``fingerprints (fp)`` within ``max_bits`` of each other.

    Where over ``crowd`` fingerprints share a segment, they are not paired with each other but
    linked through the values halfway between them, of which each has a fixed number. So not every
    near pair is listed, but near fingerprints are always connected and linked ones always near.
    """
    width = 64 // segments
    # Of `segments` parts of a distance of max_bits, one of the first `more` is at most `radius`,
    # or one of the others at most `radius - 1`.
    radius, more = max_bits // segments, max_bits % segments + 1
    looked, kept = [], []
    for i in range(segments):
        reach = radius if i < more else radius - 1
        if reach < 0:
            continue
        bits = width if i < segments - 1 else 64 - i * width
        part = F.shiftrightunsigned("fp", i * width).bitwiseAND(_long((1 << bits) - 1))
        kept.append(F.struct(F.lit(i).alias("segment"), part.alias("value")))
        looked.append(_looks(i, part, _masks(bits, reach)))
    looks = fingerprints.select("fp", F.explode(F.concat(*looked)).alias("at")).select("fp", "at.*")
    table = fingerprints.select(F.col("fp").alias("other"), F.explode(F.array(*kept)).alias("at")).select("other", "at.*")
    crowded = tables.stored(table.groupBy("segment", "value").count().where(F.col("count") > crowd).drop("count"))
    distance = F.bit_count(F.col("fp").bitwiseXOR(F.col("other")))
    pairs = (looks.join(crowded, ["segment", "value"], "left_anti").join(table, ["segment", "value"])
             .where((distance <= max_bits) & (F.col("flipped") | (F.col("fp") < F.col("other"))))
             .select(F.col("fp").alias("a"), F.col("other").alias("b")))
    members = looks.join(crowded, ["segment", "value"], "left_semi").select("fp").distinct()
    return pairs.unionByName(_halfway(members, max_bits))


def _halfway(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links each fingerprint to one that is near the same value halfway between them."""
    near = max_bits // 2
    fp = F.col("fp")
    ball = F.transform(_masks(64, max_bits - near), lambda m: F.struct(fp.bitwiseXOR(m["mask"]).alias("value"), (m["size"] <= near).alias("inner")))
    around = fingerprints.select("fp", F.explode(ball).alias("at")).select("fp", "at.*")
    # No more fingerprints lie around a value than a ball has, so these lists are short.
    groups = around.groupBy("value").agg(F.min(F.when(F.col("inner"), F.col("fp"))).alias("a"), F.collect_list("fp").alias("all"))
    return groups.where("a is not null and size(all) > 1").select("a", F.explode("all").alias("b")).where("a <> b")


def near_copies(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fp, root, component_id)`` for every row: the smallest id that near copies lead to.

    ``root`` is a fingerprint that names the component even where ids repeat. Copies count once in
    the search, whatever their number. Null ids are passed over unless a component has no other,
    and then its id is null.
    """
    rows = tables.stored(docs.select("doc_id", fingerprint(docs["text"], shingle).alias("fp")))
    distinct = tables.stored(rows.groupBy("fp").agg(F.min("doc_id").alias("smallest")))
    roots = components(near_pairs(distinct.select("fp"), max_bits))
    found = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "smallest", F.coalesce("root", "fp").alias("root"))
    ids = found.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return rows.join(found.join(ids, "root").select("fp", "root", "component_id"), "fp").select(
        "doc_id", "fp", "root", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near copies: one with the smallest id."""
    found = near_copies(docs, shingle, max_bits)
    smallest = F.col("doc_id").eqNullSafe(F.col("component_id"))
    staying = found.where(smallest).groupBy("root").agg(F.min("fp").alias("fp"), F.first("component_id").alias("component_id"))
    own = "_".join(["row", *docs.columns])

    def key(doc_id: Column, fp: Column) -> Column:
        return F.concat_ws(":", fp, doc_id)

    keys = staying.select(key(F.col("component_id"), F.col("fp")).alias(own))
    marked = docs.withColumn(own, key(docs["doc_id"], fingerprint(docs["text"], shingle)))
    return marked.join(keys, own, "left_semi").dropDuplicates([own]).select(docs.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = near_copies(tables.documents(spark, tables_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
