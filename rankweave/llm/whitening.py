"""Whitening embeddings: vectors along their principal components, scaled to variance one.

Entries are counted in whole steps, so that sums and products over any number of vectors are exact.
Spark adds them up over the different vectors; the covariance that comes back has one row and column
for each dimension. Its eigenvectors are found in single precision and then refined by matrix
products in extended precision (T. Ogita and K. Aishima, "Iterative refinement for symmetric
eigenvalue decomposition", 2018 and 2019). Eigenvalues too close for that step to part are solved
again among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Context, Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm import tables

STEPS = 64  # whole steps to one
SHIFT = 1_000_000
COMPONENTS = 16
_LARGEST = 1 << 40  # steps from zero; larger entries have no exact products
_HALF = 1 << 20
_ROWS = 4096
_ROUNDS = 12
_DIGITS = Context(prec=38)


def _steps(vectors: pa.Array) -> pa.Array:
    """Each vector's entries in whole steps, as 64-bit numbers; null for vectors that can't be used."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null entries become NaN
    ends = np.cumsum(sizes)
    with np.errstate(invalid="ignore", over="ignore"):
        counted = np.floor(STEPS * entries)
        bad = np.concatenate([[0], np.cumsum(~(np.abs(counted) < _LARGEST))])
    usable = (sizes > 0) & (bad[ends] == bad[ends - sizes])
    data = (np.where(np.abs(counted) < _LARGEST, counted, 0).astype("<i8") + SHIFT).tobytes()
    return pa.array([data[8 * (end - size):8 * end] if ok else None for ok, end, size in zip(usable, ends, sizes)], pa.binary())


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(len(column), -1)


def _products(y: np.ndarray) -> np.ndarray:
    """``y.T @ y`` in whole numbers of any size: products of halves are exact in double precision."""
    high, low = (part.astype(float) for part in np.divmod(y, _HALF))
    both = (high.T @ low).astype(np.int64).astype(object)
    return ((high.T @ high).astype(np.int64).astype(object) * _HALF + both + both.T) * _HALF + (low.T @ low).astype(np.int64).astype(object)


def _added(vectors: DataFrame, work, places: int) -> np.ndarray:
    """Sums over all rows of the whole numbers that ``work`` gets from a block of vectors."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                got = work(_matrix(batch.column("x").slice(first, _ROWS)))
                total = got if total is None else total + got
        if total is not None:
            yield pa.record_batch({"place": np.arange(len(total)), "value": pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0))})

    sums = np.zeros(places, object)
    for row in vectors.select("x").mapInArrow(add_up, "place long, value decimal(38,0)").groupBy("place").agg(F.sum("value").alias("value")).collect():
        sums[row["place"]] = int(row["value"])
    return sums


def refined(a: np.ndarray, rounds: int = _ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of the symmetric matrix ``a``, largest first, and unit eigenvectors as columns.

    ``a`` and both results are in extended precision.
    """
    norm, one = np.sqrt((a * a).sum()), np.eye(len(a), dtype=a.dtype)
    if norm == 0:
        return np.zeros(len(a), a.dtype), one
    x = np.linalg.eigh((a / norm).astype(np.float32))[1].astype(a.dtype)
    for _ in range(rounds):
        rest, inner = one - x.T @ x, x.T @ a @ x
        inner = (inner + inner.T) / 2  # else rounding would turn close vectors towards each other
        values = np.diag(inner) / (1 - np.diag(rest))
        order = np.argsort(-values, kind="stable")
        x, values, rest, inner = x[:, order], values[order], rest[np.ix_(order, order)], inner[np.ix_(order, order)]
        off = inner - np.diag(values)
        near = 2 * (np.sqrt((off * off).sum()) + norm * np.sqrt((rest * rest).sum()))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > near
        step = np.where(apart, (inner + values[None, :] * rest) / np.where(apart, gaps, 1), rest / 2)
        x = x + x @ step
        # Eigenvalues in a row that lie too close are solved as a small problem of their own.
        for same in np.split(np.arange(len(a)), np.flatnonzero(values[:-1] - values[1:] > near) + 1):
            if len(same) > 1:
                own = x[:, same].T @ a @ x[:, same]
                own = own - np.eye(len(same), dtype=a.dtype) * np.diag(own).mean()
                size = np.abs(own).max()
                if size > 0:
                    x[:, same] = x[:, same] @ np.linalg.eigh((own / size).astype(float))[1][:, ::-1].astype(a.dtype)
        if np.abs(step).max() < 4 * np.finfo(a.dtype).eps:
            break
    x = x / np.sqrt((x * x).sum(0))
    values = (x * (a @ x)).sum(0)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


class Whitening(NamedTuple):
    """What turns a vector into its whitened one."""

    n: int  # different vectors
    sums: np.ndarray  # over the different vectors, in steps
    values: np.ndarray  # eigenvalues of the components that have any variance
    vectors: np.ndarray  # their unit eigenvectors, as columns
    trace: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """The components of vectors in steps. They are centred in whole numbers, so nothing cancels."""
        mean = np.array([s // self.n for s in self.sums], np.int64)
        part = np.array([s % self.n / self.n for s in self.sums])
        return ((x - mean) - part) @ (self.vectors / np.sqrt(self.values))


def _exact(value: int) -> np.longdouble:
    return np.longdouble(str(_DIGITS.create_decimal(value)))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learns from all rows of ``vectors (x)``, which has each vector once; None without any."""
    first = vectors.select(F.octet_length("x").alias("size")).first()
    if first is None:
        return None
    size = first["size"] // 8
    sums = _added(vectors, lambda x: np.append(x.sum(0).astype(object), len(x)), size + 1)
    n, sums = int(sums[-1]), sums[:-1]
    centre = np.array([s // n for s in sums], np.int64)
    upper = np.triu_indices(size)
    got = _added(vectors, lambda x: _products(x - centre)[upper], len(upper[0]))
    # What the whole centre leaves of each mean, times n; so n * n times the covariance is a whole number.
    left = sums - n * centre.astype(object)
    got = n * got - left[upper[0]] * left[upper[1]]
    covariance = np.zeros((size, size), np.longdouble)
    covariance[upper] = [_exact(v) / _exact(n * n) for v in got]
    covariance = np.triu(covariance) + np.triu(covariance, 1).T
    values, axes = refined(covariance)
    kept = min(components, int((values > size * np.finfo(float).eps * values[0]).sum()))
    axes = axes[:, :kept] * np.sign(axes[np.abs(axes[:, :kept]).argmax(0), np.arange(kept)])
    return Whitening(n, sums, values[:kept].astype(float), axes.astype(float), float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``vectors (x)`` is from the identity, at most."""
    size = len(model.values)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                white = model(_matrix(batch.column("x").slice(first, _ROWS)))
                mean = white.mean(0)
                centred = white - mean
                yield pa.record_batch({"n": [len(white)], "mean": [mean], "products": [(centred.T @ centred).ravel()]})

    found = vectors.select("x").mapInArrow(moments, "n long, mean array<double>, products array<double>")
    entries = found.select("n", F.posexplode("products").alias("place", "product"), "mean").select(
        "place", "product", "n", F.col("mean")[F.floor(F.col("place") / size).cast("int")].alias("a"), F.col("mean")[(F.col("place") % size).cast("int")].alias("b"))
    # Blocks are centred on their own means, whose spread is added by the population covariance of the means.
    count = F.sum("n")
    spread = F.sum(F.col("n") * F.col("a") * F.col("b")) / count - F.sum(F.col("n") * F.col("a")) / count * F.sum(F.col("n") * F.col("b")) / count
    whole = entries.groupBy("place").agg((F.sum("product") / count + spread).alias("value"))
    same = F.when(F.floor(F.col("place") / size) == F.col("place") % size, 1).otherwise(0)
    return whole.agg(F.max(F.abs(F.col("value") - same)).alias("error")).first()["error"]


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum over dimensions of ``(n * x - sums)^2``, exact."""
    if n * (int(np.abs(x).max(initial=0)) + 1) < 1 << 62:
        own = n * x - sums.astype(np.int64)
        if x.shape[1] * int(np.abs(own).max(initial=0)) ** 2 < 1 << 62:
            return pa.array((own * own).sum(1)).cast(pa.decimal128(38, 0))
    own = n * x.astype(object) - sums
    return pa.array([Decimal(int(v)) for v in (own * own).sum(1)], pa.decimal128(38, 0))


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` of ``vectors (vec_id, embedding)``.

    One row for each vector and component; the components are numbered from 1 by falling variance. They
    are learned from the ``n`` different vectors, so copies don't weigh more. ``deviation`` is n times the
    distance from the mean, squared, in steps. Vectors that are null or empty, or have an entry that is null, not
    finite or beyond 2^40 steps, have no rows, and neither have those with another number of dimensions than most.
    Components without any variance are left out; with fewer than two different vectors all are.
    """
    rows = vectors.select("vec_id", F.arrow_udf(_steps, "binary")("embedding").alias("x")).where("x is not null")
    sizes = rows.groupBy(F.octet_length("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.octet_length("x") == (sizes["size"] if sizes else 0))
    different = tables.stored(rows.select("x").distinct())
    model = fit(different, components)
    kind = f"struct<vec_id:{vectors.schema['vec_id'].dataType.simpleString()},component:int,n:long,deviation:decimal(38,0),whitened:double,explained:double,identity_error:double>"
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame([], kind[7:-1].replace(":", " "))
    error = identity_error(different, model)

    def work(x: pa.Array) -> pa.Array:
        found = _matrix(x)
        white = model(found)
        places = pa.array(np.arange(len(found) + 1) * white.shape[1], pa.int32())
        return pa.StructArray.from_arrays([_deviations(found, model.n, model.sums), pa.ListArray.from_arrays(places, white.ravel())], ["deviation", "white"])

    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.values])
    found = rows.select("vec_id", F.arrow_udf(work, "deviation decimal(38,0), white array<double>")("x").alias("of"))
    return found.select("vec_id", "of.deviation", F.posexplode("of.white").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))


def table_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings table, whitened; ``deviation`` is null where it exceeds 64 bits."""
    tables.find_package(spark)
    found = whitened(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
