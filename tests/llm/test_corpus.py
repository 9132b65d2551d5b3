"""Operators that compare, order or count documents, against plain versions."""

import hashlib
import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from made_texts import docs_of, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rankweave.llm import components, mixing, multiset, near_copies, packing, repeated_passages, token_counts, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i:i + 3]) for i in range(len(found) - 2)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(n, linked):
    """Smallest member of each one's component."""
    root = list(range(n))
    for _ in range(n):
        for a, b in itertools.combinations(range(n), 2):
            if linked(a, b):
                root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 130)]
    got = components.components(spark.createDataFrame(chain + star + [(7, 7), (3, 2)], "a long, b long")).collect()
    assert len(got) == 41 + 30
    assert len({r["root"] for r in got if r["node"] < 100}) == 1 and len({r["root"] for r in got}) == 2


@pytest.mark.parametrize("bits,segments,crowd", [(2, 2, 500), (2, 2, 2), (3, 2, 500), (3, 2, 1), (1, 4, 500), (1, 4, 1)])
def test_near_pairs_connect_what_is_near(spark, bits, segments, crowd):
    rng = np.random.default_rng(bits)
    centres = rng.integers(-2**63, 2**63, 5)
    values = {int(c) for c in centres}
    for c in centres:
        for _ in range(6):
            flips = np.bitwise_xor.reduce(np.int64(1) << rng.integers(0, 64, rng.integers(1, 5)))
            values.add(int(c ^ flips))
    values = sorted(values | {0, 1, -1})
    distance = lambda a, b: ((values[a] ^ values[b]) & (2**64 - 1)).bit_count()
    links = near_copies.near_pairs(spark.createDataFrame([(v,) for v in values], "fp long"), bits, segments, crowd).collect()
    place = {v: i for i, v in enumerate(values)}
    pairs = {frozenset((place[r["a"]], place[r["b"]])) for r in links}
    assert all(distance(*p) <= bits for p in pairs)
    assert grouped(len(values), lambda a, b: frozenset((a, b)) in pairs) == grouped(len(values), lambda a, b: distance(a, b) <= bits)


def test_near_copies(odd_docs, no_docs):
    rows = odd_docs.collect()
    marks = [plain_fingerprint(r["text"]) for r in rows]
    root = grouped(len(rows), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 2)
    least = defaultdict(list)
    for r, of in zip(rows, root):
        least[of] += [r["doc_id"]] if r["doc_id"] is not None else []
    expected = Counter((r["doc_id"], m, min(least[of], default=None)) for r, m, of in zip(rows, marks, root))
    found = near_copies.near_copies(odd_docs).collect()
    assert Counter((r["doc_id"], r["fp"] & (2**64 - 1), r["component_id"]) for r in found) == expected
    staying = near_copies.drop_near_copies(odd_docs)
    assert staying.columns == odd_docs.columns
    assert sorted(plain_fingerprint(r["text"]) in marks for r in staying.collect()) == [True] * len(set(root))
    assert near_copies.near_copies(no_docs).count() == near_copies.drop_near_copies(no_docs).count() == 0


def plain_repeats(rows, length):
    least = {}
    texts = [(r["doc_id"], WORD.findall(r["text"] or "")) for r in rows]
    for doc, line in texts:
        for i in range(len(line) - length + 1 if doc is not None else 0):
            key = tuple(line[i:i + length])
            least[key] = min(least.get(key, doc), doc)
    out = Counter()
    for doc, line in texts:
        gone = set()
        for i in range(len(line) - length + 1 if doc is not None else 0):
            if least[tuple(line[i:i + length])] < doc:
                gone.update(range(i, i + length))
        out[doc, len(line), len(gone), " ".join(w for i, w in enumerate(line) if i not in gone)] += 1
    return out


@pytest.mark.parametrize("crowd", [1000, 0, 2])
def test_repeated_passages(spark, odd_docs, no_docs, crowd):
    shared = prose(50, 70)
    texts = [f"{prose(60 + i, 30 + i)} {shared if i % 2 else shared[:200]} {prose(90 + i, 25)}" for i in range(12)]
    docs = odd_docs.unionByName(docs_of(spark, texts).withColumn("doc_id", F.col("doc_id") + 20))
    for length in (12, 50):
        got = repeated_passages.without_repeats(docs, length, crowd).collect()
        assert Counter(map(tuple, got)) == plain_repeats(docs.collect(), length)
    assert repeated_passages.without_repeats(no_docs).count() == 0


def test_texts_stay_where_their_passages_are_looked_for(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = repeated_passages.without_repeats(docs_of(spark, [prose(1, 80), prose(1, 90)]))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(doc_id" in plan
        assert not re.search(r"Exchange hashpartitioning\(doc_id.*\n.*\btext#", plan)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_multiset_hash_adds_up(spark):
    row = spark.range(1).select(*[multiset.multiset_hash(F.split(F.lit(t), " ")).alias(n) for n, t in (
        ("abc", "a b c"), ("cab", "c a b"), ("ab", "a b"), ("c", "c"), ("aabc", "a a b c"))])
    got = row.select((F.col("abc") == F.col("cab")).alias("order"), (multiset.added(F.col("ab"), F.col("c")) == F.col("abc")).alias("added"),
                     (multiset.removed(F.col("abc"), F.col("c")) == F.col("ab")).alias("removed"), (F.col("abc") != F.col("aabc")).alias("repeats"),
                     (multiset.likeness(F.col("abc"), F.col("aabc")) > multiset.likeness(F.col("ab"), F.col("c"))).alias("alike")).first()
    assert all(got)


def test_following_ids(spark):
    ids = [5, 9, 1, 7, 30, 12]
    got = dict(multiset.following(spark.createDataFrame([(i,) for i in ids], "doc_id long")).collect())
    assert got == {30: 12, 12: 9, 9: 7, 7: 5, 5: 1, 1: 30}


def test_document_fingerprints(spark, odd_docs, tmp_path):
    odd_docs.where("doc_id is null or doc_id < 8").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r["text"] or "" for r in odd_docs.where("doc_id < 8").collect()}
    order = sorted(rows, reverse=True)
    got = multiset.document_fingerprints(spark, str(tmp_path)).collect()
    assert len(got) == 9
    for r in got:
        if r["doc_id"] is not None:
            text, after = rows[r["doc_id"]], rows[order[(order.index(r["doc_id"]) + 1) % len(order)]]
            cut = len(text) // 3
            assert r["edited_sha256"] == hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest()
            assert r["n_chars"] == len(text) and 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
    same = {r["doc_id"]: r["fingerprint"] for r in got}
    assert same[1] == same[2] and same[3] == same[4] != same[1]


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_counts(spark, tmp_path, block):
    files = {"a": [5, 9, 9, 1, 2, 3, 4, 9, 7], "b": [], "c": [9], "d": [1, 2, 3, 9], "e": [4, 4]}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(tmp_path / name)
    expected = set()
    for name, ids in files.items():
        start = number = 0
        for i, token in enumerate(ids):
            if token == 9:
                expected.add((name, number, start, i - start, True))
                start, number = i + 1, number + 1
        if start < len(ids):
            expected.add((name, number, start, len(ids) - start, False))
    got = token_counts.token_counts(spark, str(tmp_path), 9, block=block).collect()
    assert {(r["path"][-1], *r[1:]) for r in got} == expected and len(got) == len(expected)


def plain_targets(sizes, weights, share, most):
    full, left = set(), share * sum(sizes)
    while True:
        open_ = [i for i in range(len(sizes)) if i not in full]
        spare = left - sum(most * sizes[i] for i in full)
        target = {i: spare * weights[i] / sum(weights[j] for j in open_) for i in open_}
        over = {i for i in open_ if target[i] > most * sizes[i] + 1e-9}
        if not over:
            return [most * sizes[i] if i in full else target[i] for i in range(len(sizes))]
        full |= over


@pytest.mark.parametrize("sizes", [[10, 1000, 50, 300], [5, 5, 5], [0, 7, 900], [1]])
def test_targets(spark, sizes):
    weights = [(3, 1, 2)[i % 3] for i in range(len(sizes))]
    rows = spark.createDataFrame([(str(i), s, w) for i, (s, w) in enumerate(zip(sizes, weights))], "source string, source_size long, weight int")
    got = {r["source"]: r["target"] for r in mixing.targets(rows).collect()}
    assert [got[str(i)] for i in range(len(sizes))] == pytest.approx(plain_targets(sizes, weights, 1.5, 2))


@pytest.mark.parametrize("quality", [1.0, 0.3, 0.05])
def test_sampling_keys_stay_apart_and_follow_quality(spark, quality):
    drawn = spark.range(20000).select(mixing.draw(F.col("id"), F.lit(quality)).alias("key"), mixing.draw(F.col("id"), F.lit(1.0)).alias("plain"))
    keys = np.array(drawn.collect())
    assert len(np.unique(keys[:, 0])) == len(keys)
    assert np.unique(keys[:, 0] >> mixing._BIN_BITS, return_counts=True)[1].max() < len(keys) / 500
    # The better of two documents comes first with a chance of its share of both qualities.
    first = np.mean(keys[:10000, 0] < keys[10000:, 1])
    assert first == pytest.approx(quality / (1 + quality), abs=0.02)


def test_mix_comes_near_its_targets(spark, odd_docs, no_docs, tmp_path):
    texts = [prose(i, 5 + i % 40) for i in range(300)]
    docs = docs_of(spark, texts, sources=("a", "a", "a", "b", None, "c"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = mixing.document_mix(spark, str(tmp_path)).collect()
    assert len(got) == 300 and all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    taken, target = Counter(), {}
    for r in got:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sorted(map(str, got)) == sorted(map(str, mixing.document_mix(spark, str(tmp_path)).collect()))
    mixed = mixing.mix_sources(docs).groupBy("source").agg(F.sum(mixing.size_in_words(F.col("text")))).collect()
    assert all(abs(n - target[s]) <= 25 for s, n in mixed)
    assert mixing.mix_sources(odd_docs).columns == odd_docs.columns
    assert mixing.mix_sources(odd_docs).exceptAll(odd_docs.unionAll(odd_docs)).count() == 0
    assert mixing.mix_sources(no_docs).count() == 0


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_goes_from_neighbour_to_neighbour(dimensions, bits):
    points = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = packing.hilbert_key(points, bits)
    assert sorted(keys) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_packing_holds_every_token_once(odd_docs, no_docs):
    path = packing.os.path.join(packing.os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    encode = tokens.vocabulary(path).encode
    pieces = packing.packed(odd_docs, length=64).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["tokens"], "<u4").tolist()
        assert len(ids) == p["length"] > 0
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        documents[p["doc_id"], p["doc_tokens"]].append((p["start"], ids))
    for found in sequences.values():
        ends = 0
        for offset, length in sorted(found):
            assert offset == ends
            ends += length
        assert ends <= 64 and ends.bit_count() == 1
    whole = Counter((r["doc_id"], tuple([*encode(r["text"] or ""), 0])) for r in odd_docs.collect())
    for (doc, ids), times in whole.items():
        found = Counter((s, tuple(i)) for s, i in documents[doc, len(ids)])
        assert sum(len(i) for _, i in found.elements()) == times * len(ids)
        assert all(tuple(ids[s:s + len(i)]) == i for s, i in found)
    assert packing.packed(no_docs).count() == 0


def test_pipeline(spark, odd_docs, no_docs, tmp_path):
    texts = [prose(i, 90) for i in range(30)] + [prose(3, 90)] * 3 + ["short"]
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    docs = docs_of(spark, texts, sources=("a", "b")).select(columns)
    docs.unionByName(odd_docs.select(columns).withColumn("doc_id", F.col("doc_id") + 100)).write.parquet(str(tmp_path / "all" / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path / "all")).collect()
    got = {r["doc_id"] for r in pieces}
    assert got & set(range(34)) and not got & {30, 31, 32, 33}
    # The tokens are those of each text as a whole, though the quality rules ask for single words before.
    tokenizer = Tokenizer.from_file(packing.os.path.join(packing.os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for p in pieces:
        if p["doc_id"] is not None and p["doc_id"] < 34:
            whole = [*tokenizer.encode(texts[p["doc_id"]], add_special_tokens=False).ids, 0]
            assert np.frombuffer(p["tokens"], "<u4").tolist() == whole[p["start"]:p["start"] + p["length"]]
    no_docs.select(columns).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
