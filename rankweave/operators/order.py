"""Global order without a single-task window.

A window ordered over the whole table runs in one task. ``with_position``
instead range-partitions and sorts the rows, then adds each partition's
offset: the per-partition counts are one row per partition, so only that
small table is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` plus ``name``, the 1-based place of each row in ``order``.

    ``order`` should make rows unique (add the id as the last key) so that
    places are deterministic.
    """
    ordered = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = cut(ordered)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a single-task window here is bounded by the partition count.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    pos = F.col("_off") + (F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)) + F.lit(1)
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, pos.cast("long"))
            .drop("_pid", "_mid", "_off"))


def running_totals(df: DataFrame, key: str, totals: dict[str, str]) -> DataFrame:
    """``df`` plus, for each ``name: column`` of ``totals``, the column's sum over all rows up to this one.

    ``key`` is unique and gives the order.
    """
    ordered = cut(df.orderBy(key).withColumn("_pid", F.spark_partition_id()))
    # One row per partition, as in with_position.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sums = ordered.groupBy("_pid").agg(*[F.sum(c).alias(f"_{n}_off") for n, c in totals.items()])
    offsets = sums.select("_pid", *[F.coalesce(F.sum(f"_{n}_off").over(before), F.lit(0)).alias(f"_{n}_off") for n in totals])
    inside = Window.partitionBy("_pid").orderBy(key)
    out = ordered.join(F.broadcast(offsets), "_pid").withColumns(
        {n: F.col(f"_{n}_off") + F.sum(c).over(inside) for n, c in totals.items()})
    return out.drop("_pid", *[f"_{n}_off" for n in totals])


def tied_positions(values: DataFrame, value: str, count: str, name: str, gap: float) -> DataFrame:
    """``value, name``: the average ascending position of each value's ties.

    ``values`` has one row per distinct ``value``, which ``count`` rows share.
    A value at most ``gap`` above the one before it is tied with it.
    """
    placed = with_position(values, [F.col(value).asc()], "_at")
    below = placed.select((F.col("_at") + 1).alias("_at"), F.col(value).alias("_below"))
    apart = F.col("_below").isNull() | (F.col(value) - F.col("_below") > gap)
    starts = placed.join(below, "_at", "left").withColumn("_new", apart.cast("long"))
    grouped = running_totals(starts, value, {"_group": "_new", "_end": count})
    ties = grouped.groupBy("_group").agg(F.max("_end").alias("_last"), F.sum(count).alias("_size"))
    return grouped.join(ties, "_group").select(value, (F.col("_last") - (F.col("_size") - 1) / 2).alias(name))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based place.

    The limit runs as a per-task top-k followed by a merge of at most
    ``k`` rows per task, so the numbering window sees at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    name: str = "place") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    ``row_number() <= k`` lets Spark limit every group inside each task
    before the shuffle, so a group holding most rows ships only ``k`` rows
    per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
