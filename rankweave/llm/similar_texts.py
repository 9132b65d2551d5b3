"""Near duplicates by word shingles, found with a MinHash forest.

Every text has a MinHash signature in each of several trees. A tree is the sorted order of its
signatures, so texts that agree on a long prefix stand next to each other, and the depth at which
texts are told apart adapts to how crowded their region is. Neighbours with a common prefix are
candidates, and their full sets of shingles decide. Where a region still holds texts of different
groups after that, its texts are compared with those before them in the same order, which yields a
link for each pair of groups and not for each pair of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm import tables, words
from rankweave.llm.components import components

SHINGLE = 5
LEAST = 85  # percent of the united shingles that linked texts share
TREES = 16
DEPTH = 4  # values that candidates have in common at least; 16 trees miss 1 in 100,000 pairs that share 85 %
_LEVELS = 8  # values in a signature, one byte each
_WINDOW = 4096  # texts of a region that are held at once; more where a region needs it
_FIELDS = "n int, mark_a long, mark_b long, signatures array<long>"


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, offsets)``: the distinct shingles of each text, in order of their hash."""
    offsets, found = words.split(pc.ascii_lower(texts))
    codes, distinct = words.coded(found)
    hashed, counts, of = words.hashes(distinct)[codes], np.diff(offsets), words.owners(offsets)
    windows = words.window_hashes(hashed, size)
    inside = np.flatnonzero(of[:len(windows)] == of[size - 1:]) if len(windows) else np.zeros(0, np.int64)
    owner, values = [of[inside]], [windows[inside]]
    for short in range(1, size):  # a text of fewer words is one shingle
        which = np.flatnonzero(counts == short)
        if len(which):
            owner.append(which)
            values.append(words.window_hashes(hashed, short)[offsets[which]])
    owner, values = np.concatenate(owner), np.concatenate(values)
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _signed(size: int):
    """The number of shingles, two sums that tell sets apart, and the signature in each tree."""
    draw = np.random.default_rng(23)
    masks, factors = (draw.integers(0, 2**63, TREES * _LEVELS, dtype=np.uint64) for _ in range(2))
    factors = factors * np.uint64(2) + np.uint64(1)

    def work(texts: pa.Array) -> dict:
        values, offsets = _shingles(texts, size)
        counts = np.diff(offsets)
        full = np.flatnonzero(counts)
        starts = offsets[:-1][full]
        marks, labels = np.zeros((2, len(texts)), np.uint64), np.zeros((len(texts), TREES), np.uint64)
        if len(full):
            for mark, factor in zip(marks, factors):
                mixed = values * factor
                mark[full] = np.add.reduceat((mixed ^ (mixed >> np.uint64(32))) * factor, starts)
            for i, (mask, factor) in enumerate(zip(masks, factors)):
                least = np.minimum.reduceat((values ^ mask) * factor, starts)
                tree = i // _LEVELS
                labels[full, tree] = (labels[full, tree] << np.uint64(8)) | ((least ^ (least >> np.uint64(29))) * factor >> np.uint64(56))
        listed = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * TREES, labels.view(np.int64).ravel())
        return {"n": counts, "mark_a": marks[0].view(np.int64), "mark_b": marks[1].view(np.int64), "signatures": listed}
    return work


_FOREST = {"tree": pa.int32(), "signature": pa.int64(), "node": pa.int64(), "root": pa.int64(), "shingles": pa.list_(pa.int64())}
_FOUND = pa.schema(_FOREST | {"a": pa.int64(), "b": pa.int64()})


def _out(columns: dict, rows: int) -> pa.RecordBatch:
    return pa.record_batch([pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(rows, f.type) for f in _FOUND], schema=_FOUND)


def _next_to(rows: pa.RecordBatch, begins: np.ndarray, old: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Each of the rows from ``old`` on with the one before it in its region."""
    last = np.arange(old, len(rows))
    last = last[begins[last] < last]
    return last - 1, last


def _linked_before(rows: pa.RecordBatch, begins: np.ndarray, old: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Each of the rows from ``old`` on with one row of every other group in its region that it is linked with."""
    sets = rows.column("shingles")
    codes, offsets = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1], sets.offsets.to_numpy() - sets.offsets[0].as_py()
    root, sizes, own = rows.column("root").to_numpy().copy(), np.diff(offsets), np.zeros(len(codes) + 1, np.int64)
    found = []
    for row in range(old, len(rows)):
        begin = begins[row]
        other = np.flatnonzero(root[begin:row] != root[row])
        if not len(other):
            continue
        own[codes[offsets[row]:offsets[row + 1]]] = 1
        both = np.add.reduceat(own[codes[offsets[begin]:offsets[row]]], offsets[begin:row] - offsets[begin])[other]
        own[codes[offsets[row]:offsets[row + 1]]] = 0
        other = other[100 * both >= least * (sizes[begin:row][other] + sizes[row] - both)] + begin
        groups, first = np.unique(root[other], return_index=True)
        found += [(i, row) for i in other[first]]
        root[np.isin(root, groups)] = root[row]
    return tuple(np.array(found, np.int64).reshape(-1, 2).T)


def _along(compare, window: int, least: int):
    """Runs ``compare`` over rows in the order of the trees, holding ``window`` rows of the region that goes on.

    Rows with ``b`` are what it finds. Rows with ``node`` are those near the ends of a partition, whose
    region may go on in the next one. A row without either says that a region was larger than the window.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, head = None, 0
        for batch in batches:
            if not len(batch):
                continue
            old = 0 if held is None else len(held)
            rows = batch if held is None else pa.concat_batches([held, batch])
            tree, prefix = rows.column("tree").to_numpy(), rows.column("signature").to_numpy() >> (8 * (_LEVELS - DEPTH))
            new = np.append(True, (tree[1:] != tree[:-1]) | (prefix[1:] != prefix[:-1]))
            begins = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
            if head is not None:  # the region that the partition starts in
                first = rows.slice(old, min(int((begins[old:] == begins[0]).sum()), window - head))
                yield _out(dict(zip(first.schema.names, first.columns)), len(first))
                head = head + len(first) if len(first) == len(batch) else None
            first, last = compare(rows, begins, old, least)
            if len(first):
                a, b = (rows.column("node").to_numpy()[i] for i in (first, last))
                yield _out({"a": np.minimum(a, b), "b": np.maximum(a, b), "tree": tree[last]}, len(first))
            keep = max(int(begins[-1]), len(rows) - window)
            if keep > begins[-1]:
                yield _out({}, 1)
            held = rows.slice(keep)
        if held is not None:
            yield _out(dict(zip(held.schema.names, held.columns)), len(held))
    return work


def _region() -> Column:
    return F.shiftright("signature", 8 * (_LEVELS - DEPTH))


def _search(forest: DataFrame, compare, window: int, least: int) -> DataFrame:
    """``(a, b, tree)`` that ``compare`` finds in all trees; a row of nulls where a region is larger than ``window``."""
    order = ["tree", "signature", "node"]
    kind = "tree int, signature long, node long, root long, shingles array<long>, a long, b long"
    parts = int(forest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    forest, work = forest.select(*_FOREST), _along(compare, window, least)
    found = tables.stored(forest.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(work, kind))
    borders = found.where("node is not null").select(forest.columns).dropDuplicates(["tree", "node"])
    across = borders.repartition(parts, "tree", _region()).sortWithinPartitions(*order).mapInArrow(work, kind)
    return tables.stored(found.unionByName(across).where("node is null").select("a", "b", "tree"))


def _confirmed(pairs: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """The ``pairs (a, b)`` of which at least ``least`` percent of the united shingles are in both."""
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("in_a"))
    last = sets.select(F.col("node").alias("b"), F.col("shingles").alias("in_b"))
    both = F.size(F.array_intersect("in_a", "in_b"))
    return pairs.select("a", "b").distinct().join(first, "a").join(last, "b").where(
        100 * both >= least * (F.size("in_a") + F.size("in_b") - both)).select("a", "b")


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs that are not in one group yet."""
    a, b = (roots.select(F.col("node").alias(name), F.col("root").alias(f"root_{name}")) for name in "ab")
    joined = pairs.join(a, "a", "left").join(b, "b", "left")
    return joined.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select(pairs.columns)


def near_duplicates(docs: DataFrame, least: int = LEAST, shingle: int = SHINGLE) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every row: the smallest id that near duplicates lead to.

    Two texts are linked if ``least`` percent of their united shingles, or more, are in both. A text
    of fewer words than a shingle is one shingle; null and wordless texts have none and are linked
    with nothing. Texts with the same shingles count once in the search, whatever their number. Null
    ids are passed over unless a group has no other, and then its id is null.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    rows = tables.stored(docs.select("doc_id", "version", tables.text_function(_signed(shingle), _FIELDS)(docs["text"]).alias("of"))
                         .select("doc_id", "version", "of.*"))
    marks = ["n", "mark_a", "mark_b"]
    sets = rows.where("n > 0").groupBy(marks).agg(
        F.min("doc_id").alias("smallest"), F.min(F.struct("doc_id", "version")).alias("shown"), F.first("signatures").alias("signatures"))
    nodes = tables.stored(sets.withColumn("node", F.monotonically_increasing_id()))
    forest = nodes.select("node", F.posexplode("signatures").alias("tree", "signature"))
    alone = forest.select("*", F.col("node").alias("root"), F.expr("cast(null as array<long>)").alias("shingles"))
    pairs = _search(alone, _next_to, 1, least).where("a is not null")
    # Whoever has no neighbour with a common prefix has no candidate at all.
    asked = tables.stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    wanted = nodes.join(asked, "node").select("node", F.col("shown.doc_id").alias("of_doc"), F.col("shown.version").alias("of_version"))

    def work(texts: pa.Array) -> pa.Array:
        values, offsets = _shingles(texts, shingle)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.view(np.int64))

    texts = docs.join(wanted, (docs["version"] == wanted["of_version"]) & docs["doc_id"].eqNullSafe(wanted["of_doc"]))
    shown = tables.stored(texts.select("node", tables.text_function(work, "array<long>")(F.col("text")).alias("shingles")).dropDuplicates(["node"]))
    # Two trees connect most of every large group, so that the others add few comparisons.
    links = tables.stored(_confirmed(pairs.where("tree < 2"), shown, least))
    more = tables.stored(_confirmed(_apart(pairs, components(links)), shown, least))
    links, window, larger = links.unionByName(more), _WINDOW, True
    roots = components(links)
    while larger:
        known = forest.join(shown, "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        mixed = tables.stored(known.groupBy("tree", _region().alias("region")).agg(F.count("*").alias("n"), F.min("root").alias("a"), F.max("root").alias("b"))
                              .where("n > 2 and a <> b").select(F.col("tree").alias("in_tree"), "region"))
        if mixed.isEmpty():
            break
        crowded = known.join(mixed, (known["tree"] == mixed["in_tree"]) & (_region() == mixed["region"]), "left_semi")
        found = _search(crowded, _linked_before, window, least)
        larger, more = not found.where("a is null").isEmpty(), found.where("a is not null").select("a", "b")
        if not more.isEmpty():
            links = links.unionByName(more)
            roots = components(links)
        window *= 16
    found = nodes.join(roots, "node", "left").select(*marks, "smallest", F.coalesce("root", "node").alias("root"))
    ids = found.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return rows.join(found.join(ids, "root").select(*marks, "component_id"), marks, "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near duplicates of every document, and whether the document stands for its group."""
    found = near_duplicates(tables.documents(spark, tables_dir))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
