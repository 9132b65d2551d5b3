"""From raw documents to packed training sequences.

Documents of poor quality go, one of each group of near copies stays, secrets are masked, sources
are mixed to their weights, and what is left is packed. Every stage is written as Parquet before
the next one reads it, so a stopped run has lost one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankweave.llm import mixing, near_copies, packing, quality, secrets, tables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    tables.find_package(spark)
    return quality.keep_clean(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    tables.find_package(spark)
    return near_copies.drop_near_copies(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked."""
    tables.find_package(spark)
    return secrets.mask_credentials(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's weight asks for."""
    return mixing.mix_sources(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in training sequences, with their tokens."""
    tables.find_package(spark)
    return packing.packed(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir))
    return docs
