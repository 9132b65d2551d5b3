"""Versioned outputs.

Every run of a job writes into a version of its own under the output folder, so a repeated run
sees all of its input again, and nothing that an earlier run wrote is changed. A Spark file write
publishes its files when the job commits and marks the folder with ``_SUCCESS``; jobs write their
main result last, and a version without that mark is one that a stop left half written.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds the output of a committed write."""
    return exists(spark, f"{path}/_SUCCESS")


def _versions(spark: SparkSession, out_dir: str) -> list[int]:
    fs, p = _fs_path(spark, out_dir)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(n.removeprefix("version=")) for n in names if n.startswith("version="))


def new_version(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """An unused folder for one run: the next version in ``out_dir``, or one in the shared folder."""
    if out_dir is None:
        return fresh_dir(spark, name)
    return f"{out_dir}/version={max(_versions(spark, out_dir), default=0) + 1:06d}"


def complete_versions(spark: SparkSession, out_dir: str, result: str = "") -> Iterator[str]:
    """The versions in ``out_dir`` whose ``result`` folder was committed, the latest first."""
    for n in reversed(_versions(spark, out_dir)):
        if committed(spark, f"{out_dir}/version={n:06d}/{result}".rstrip("/")):
            yield f"{out_dir}/version={n:06d}"


def newest_version(spark: SparkSession, out_dir: str, result: str = "") -> str | None:
    """The latest version in ``out_dir`` whose ``result`` folder was committed."""
    return next(complete_versions(spark, out_dir, result), None)


def write_result(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` to the new folder ``path``; fails if the folder exists."""
    writer = df.write.mode("error").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def input_mark(table: DataFrame) -> str:
    """A name for the files that ``table`` reads now; it changes when one is added or replaced."""
    files = table.select(F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("f"))
    return f"{(files.distinct().agg(F.bit_xor('f')).first()[0] or 0) & (2**64 - 1):016x}"
