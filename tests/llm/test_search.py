"""Near duplicates, whitening and run detection against plain versions."""

import hashlib
import itertools
import re
from collections import Counter

import numpy as np
import pytest
from made_texts import docs_of, prose
from pyspark.sql import functions as F

from rankweave.llm import periodic_runs, similar_texts, whitening

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


def plain_duplicates(rows, least=85):
    """``(doc_id, n_shingles, component_id)`` of each row, by comparing every pair."""
    sets, root = [shingles(r["text"]) for r in rows], list(range(len(rows)))

    def top(i):
        return i if root[i] == i else top(root[i])

    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= least * len(sets[i] | sets[j]):
            root[top(j)] = top(i)
    ids = {}
    for i, r in enumerate(rows):
        ids.setdefault(top(i), []).extend([r["doc_id"]] if r["doc_id"] is not None else [])
    return Counter((r["doc_id"], len(s), min(ids[top(i)], default=None) if s else r["doc_id"]) for i, (r, s) in enumerate(zip(rows, sets)))


def edited(line, seed, changes):
    rng, found = np.random.default_rng(seed), line.split()
    for i in rng.integers(0, len(found), changes):
        found[i] = f"w{seed}x{i}"
    return " ".join(found)


def test_near_duplicates(spark, odd_docs, no_docs):
    # Groups of texts with one to twelve changed words: linked, nearly linked, and not linked.
    texts = [edited(prose(100 + i // 40, 150), i, i % 40 % 12) for i in range(160)] + [prose(7, n) for n in (3, 4, 5, 6)]
    docs = docs_of(spark, texts).withColumn("doc_id", F.col("doc_id") + 50).unionByName(odd_docs)
    rows = docs.collect()
    found = similar_texts.near_duplicates(docs).collect()
    assert Counter(map(tuple, found)) == plain_duplicates(rows)
    assert similar_texts.near_duplicates(no_docs).count() == 0


def test_crowded_regions_are_searched_to_their_ends(spark, monkeypatch):
    """With two texts held at once, those that are far apart in every tree are found in later rounds."""
    monkeypatch.setattr(similar_texts, "_WINDOW", 2)
    docs = docs_of(spark, [edited(prose(5, 120), i, 1 + i % 9) for i in range(90)])
    assert Counter(map(tuple, similar_texts.near_duplicates(docs).collect())) == plain_duplicates(docs.collect())


def with_eigenvalues(values):
    """A symmetric matrix in extended precision that has these eigenvalues."""
    axes = np.linalg.qr(np.random.default_rng(0).normal(size=(len(values),) * 2))[0].astype(np.longdouble)
    for _ in range(4):
        axes = axes @ (1.5 * np.eye(len(values)) - axes.T @ axes / 2)
    a = (axes * np.asarray(values, np.longdouble)) @ axes.T
    return (a + a.T) / 2


@pytest.mark.parametrize("values", [
    np.arange(1, 30), np.r_[np.ones(6), 1 + 1e-9 * np.arange(6), np.zeros(4), 100], [5, 5, 5], 1 + 1e-12 * np.arange(9), [0, 0], [2]])
def test_refined_eigenvectors(values):
    a = with_eigenvalues(values)
    found, axes = whitening.refined(a)
    assert np.abs(a @ axes - axes * found).max() < 1e-16 * max(1, np.max(values))
    assert np.abs(axes.T @ axes - np.eye(len(a))).max() < 1e-13
    assert np.allclose(found.astype(float), np.sort(values)[::-1], rtol=1e-15, atol=1e-15)


def test_products_of_large_numbers_are_exact():
    y = np.random.default_rng(2).integers(-2**39, 2**39, (50, 3))
    assert (whitening._products(y) == y.astype(object).T @ y.astype(object)).all()


def test_whitening(spark):
    rng = np.random.default_rng(4)
    made = (rng.normal(size=(300, 5)) * [1, 2, 3, 4, 0] + 7).tolist()
    odd = [None, [], [1.0] * 4 + [None], [1.0] * 4 + [float("nan")], [float("inf")] + [1.0] * 4, [1e30] * 5, [1.0, 2.0]]
    rows = [(i, v, "x", 0) for i, v in enumerate(made + made[:40] + odd)] + [(None, made[0], None, None), (3, made[3], "x", 0)]
    found = whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string, component int"), 16).collect()
    x = np.floor(64 * np.array(made, np.float32).astype(float)).astype(np.int64) + 1_000_000
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(0)
    values, axes = np.linalg.eigh(np.cov(different.T, bias=True))
    values, axes = values[:0:-1], axes[:, :0:-1]  # the last dimension is the same everywhere
    white = (x - sums / n) @ axes / np.sqrt(values)
    assert len(found) == 4 * (300 + 40 + 2) and {r["n"] for r in found} == {n}
    for r in found:
        if r["vec_id"] is not None and r["vec_id"] < 300:
            i, k = r["vec_id"], r["component"] - 1
            assert abs(r["whitened"]) == pytest.approx(abs(white[i, k]), abs=1e-9)
            assert r["deviation"] == int(((n * x[i] - sums) ** 2).sum()) and r["explained"] == pytest.approx(values[k] / values.sum())
    assert max(r["identity_error"] for r in found) < 1e-9


def test_whitening_without_variance(spark):
    for rows in ([], [(1, [1.0, 2.0])] * 3, [(1, None)]):
        assert whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0


def plain_runs(line, shortest, times):
    found = {}
    for period in range(1, len(line) // times + 1):
        i = 0
        while i + period < len(line):
            start = i
            while i + period < len(line) and line[i] == line[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(shortest, times * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_lines(seed, n):
    rng = np.random.default_rng(seed)
    for _ in range(n):
        size, kinds = int(rng.choice([0, 1, 5, 30, 90, 200])), int(rng.choice([1, 2, 3, 10]))
        line = rng.integers(0, kinds, size)
        if size > 5 and rng.random() < 0.6:
            start = int(rng.integers(size))
            period = 1 + (size - start) // int(rng.integers(2, 10))
            line[start:] = line[start + np.arange(size - start) % period]
            line[rng.integers(0, size, 2)] = 0
        yield line


@pytest.mark.parametrize("shortest,times", [(24, 3), (6, 3), (1, 2)])
def test_runs(shortest, times):
    lines = list(periodic_lines(shortest, 400))
    for first in range(0, len(lines), 5):
        some = lines[first:first + 5]
        found = periodic_runs.runs(np.concatenate(some), np.cumsum([0] + [len(line) for line in some]), shortest, times).tolist()
        assert found == [[i, *run] for i, line in enumerate(some) for run in plain_runs(line, shortest, times)]


def test_run_report(spark, odd_docs, no_docs):
    texts = [" ".join(f"w{i}" for i in line) for line in periodic_lines(9, 60)]
    docs = docs_of(spark, texts).unionByName(odd_docs)
    expected = Counter()
    for r in docs.collect():
        line = WORD.findall(r["text"] or "")
        found = plain_runs(line, 24, 3)
        gone = {i for start, length, period in found for i in range(start + period, start + length)}
        best = min(found, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None,) * 3)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in sorted(found, key=lambda run: (run[0], run[2])))
        rest = " ".join(w for i, w in enumerate(line) if i not in gone)
        expected[r["doc_id"], len(found), *best, None if best[0] is None else 1000 * best[1] // best[2],
                 hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(rest.encode()).hexdigest()] += 1
    assert Counter(map(tuple, periodic_runs.run_report(docs).collect())) == expected
    assert periodic_runs.run_report(no_docs).count() == 0
