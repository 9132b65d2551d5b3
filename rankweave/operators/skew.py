"""Hot-key handling for joins on skewed ids.

A crawl graph has pages that link to, or are linked from, a large share of
all links. Hash-partitioning on such an id puts all of its rows in one task.
These helpers find the ids that would at least double the load of a task.
There can be no more than two of them for each task, so they are a short list that
filters can name; rows with those ids are then joined by broadcast while the rest
use a normal shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shuffle_partitions

# An id is hot when it holds more rows than this many average partitions.
HOT_PARTITIONS = 1.0


def _is_hot(key: str, hot: list) -> Column:
    return F.coalesce(F.col(key).isin(hot), F.lit(False))


def split_by_keys(df: DataFrame, key: str, hot: list | None) -> tuple[DataFrame | None, DataFrame]:
    """Split ``df`` into (rows whose ``key`` is hot, the other rows)."""
    if hot is None:
        return None, df
    return df.where(_is_hot(key, hot)), df.where(~_is_hot(key, hot))


def only_keys(df: DataFrame, key: str, hot: list) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the hot list; never more rows than hot ids
    when ``key`` is unique in ``df``."""
    return df.where(_is_hot(key, hot))


def hub_ids(pairs: DataFrame, n_pairs: int, n_edges: int,
            partitions: float = HOT_PARTITIONS) -> tuple[list | None, list | None]:
    """Hot sources and hot targets of weighted edges ``(src, dst, n)``.

    An id is hot on a side when its distinct pairs or its edge occurrences
    exceed what ``partitions`` average shuffle partitions hold, whatever the
    table's size. With the default, at most two ids a partition pass on a side.

    Ids are counted in groups first. Only the few groups that are heavy enough to hold
    a hot id are counted id by id, so hardly anything is shuffled.
    """
    parts = shuffle_partitions(pairs.sparkSession)
    ends = pairs.select(F.explode(F.array(
        F.struct(F.lit("src").alias("side"), F.col("src").alias("id"), F.col("n").alias("n")),
        F.struct(F.lit("dst").alias("side"), F.col("dst").alias("id"), F.col("n").alias("n")))).alias("e")
    ).select("e.*", F.pmod(F.xxhash64("e.id"), F.lit(64 * parts)).alias("group"))
    heavy = ((F.col("_rows") > F.lit(max(partitions / parts * n_pairs, 1.0))) |
             (F.col("_occ") > F.lit(max(partitions / parts * n_edges, 1.0))))

    def heaviest(rows: DataFrame, key: str) -> dict[str, list]:
        counts = rows.groupBy("side", key).agg(F.count(F.lit(1)).alias("_rows"), F.sum("n").alias("_occ"))
        found = counts.where(heavy).select("side", key).collect()
        return {side: [r[key] for r in found if r["side"] == side] for side in ("src", "dst")}

    groups = heaviest(ends, "group")
    if not any(groups.values()):
        return None, None
    ids = heaviest(ends.where(F.when(F.col("side") == "src", F.col("group").isin(groups["src"])).otherwise(F.col("group").isin(groups["dst"]))), "id")
    return ids["src"] or None, ids["dst"] or None
