"""Reading the documents table, and running Python functions on its text column."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, _parse_datatype_string

from rankweave.llm.words import SLICE_BYTES, slices
from rankweave.session import fresh_dir


def find_package(spark: SparkSession) -> None:
    """Lets Python workers import this package where it runs from a source folder."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    find_package(spark)
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so that nothing is computed again."""
    folder = fresh_dir(df.sparkSession, "llm")
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_function(work: Callable[[pa.Array], dict | pa.Array], kind: str | DataType,
                  limit: int = SLICE_BYTES) -> Callable[[Column], Column]:
    """A column function from texts to ``kind``; ``work`` gets a few megabytes of texts at a time.

    ``work`` returns an array, or the arrays of a struct's fields by name. Null texts reach it as
    empty ones.
    """
    arrow = to_arrow_type(_parse_datatype_string(kind) if isinstance(kind, str) else kind)

    def apply(texts: pa.Array) -> pa.Array:
        done = []
        for part in slices(texts, limit):
            got = work(part)
            if isinstance(got, dict):
                got = pa.StructArray.from_arrays(
                    [pa.array(got[f.name]).cast(f.type) for f in arrow], fields=list(arrow))
            done.append(got.cast(arrow) if got.type != arrow else got)
        return pa.concat_arrays(done) if done else pa.array([], arrow)

    return F.arrow_udf(apply, kind)
