"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key, scaled by its quality: the better a document, the
earlier it tends to come (Efraimidis and Spirakis). A source is taken whole as often as its target
allows; the rest of the target goes to its documents in the order of their keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankweave.llm import tables

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_EPOCHS = 2
SEED = 17
_KEY_BITS, _BIN_BITS = 46, 36  # keys count 2^-46 of a doubling; 1,024 bins share one doubling


def size_in_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """1 for plain prose, less the more digits and symbols a text has; 0.05 at least."""
    noise = F.regexp_count(text, F.lit(r"[^\p{L}\s.,;:!?'-]")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.05), 1 - 4 * F.coalesce(noise, F.lit(0.0)))


def draw(doc_id: Column, quality: Column, seed: int = SEED) -> Column:
    """Exponential key of rate ``quality``, as a whole number that grows with its logarithm.

    On that scale a low quality moves the keys up and leaves them as far apart as before.
    """
    even = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    return F.floor((F.log2(-F.log(even)) - F.log2(quality) + 54) * F.lit(float(1 << _KEY_BITS))).cast("long")


def targets(sources: DataFrame, share: float = SHARE, most: float = MOST_EPOCHS) -> DataFrame:
    """Adds ``target`` to ``sources (source, source_size, weight)``, one row a source.

    ``share`` times the whole size goes to the sources by weight. None gets more than ``most``
    times its own size; what it can't take goes to the others by weight.
    """
    cap = F.col("source_size") * most
    fill = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    # Water filling: the level rises as long as sources reach their cap, and then falls.
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    levels = sources.withColumn("level", left / F.sum("weight").over(after))
    return levels.withColumn("target", F.least(cap, F.col("weight") * F.max("level").over(everything)).cast("double")).drop("level")


def _weighed(sized: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def budgets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_EPOCHS) -> DataFrame:
    """One row a source: what to take from ``sized (source, size, key)``.

    ``epochs`` times everything; once more the documents with a key under ``last_key``; and
    ``last_part`` of those that have that key. No source is ever sorted whole: sizes are summed by
    bins of keys first, and only the bin in which the target is reached is sorted.
    """
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    plan = tables.stored(targets(_weighed(sized, weights), share, most).withColumn("epochs", epochs).withColumn(
        "rest", F.col("target") - epochs * F.col("source_size")).withColumn("of", F.col("source")).drop("source"))
    same = F.col("source").eqNullSafe(F.col("of"))
    bins = sized.groupBy("source", F.shiftright("key", _BIN_BITS).alias("bin")).agg(F.sum("size").alias("words"))
    up_to = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    reached = bins.withColumn("before", up_to - F.col("words")).join(plan.select("of", "rest"), same).where(
        "before < rest and rest <= before + words").select("of", "bin", "before", "rest")
    keys = sized.join(reached, same & (F.shiftright("key", _BIN_BITS) == F.col("bin"))).groupBy("of", "before", "rest", "key").agg(
        F.sum("size").alias("words"))
    at = F.col("before") + F.sum("words").over(Window.partitionBy("of").orderBy("key")) - F.col("words")
    last = keys.withColumn("at", at).where("at < rest and rest <= at + words").select(
        F.col("of").alias("whose"), F.col("key").alias("last_key"), ((F.col("rest") - F.col("at")) / F.col("words")).alias("last_part"))
    return tables.stored(plan.join(last, F.col("of").eqNullSafe(F.col("whose")), "left").drop("whose", "rest"))


def _again(key: Column) -> Column:
    """How much of a document is taken beside the whole epochs, from 0 to 1."""
    return F.coalesce(F.when(key < F.col("last_key"), 1.0).when(key == F.col("last_key"), F.col("last_part")), F.lit(0.0))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_EPOCHS) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, unchanged.

    Texts stay whole: the document in which a source reaches its target is taken if at least half
    of it fits. Null texts have no words and come with the whole epochs only. Rows without a source
    are a source of their own, and repeated rows share their fate.
    """
    size, key = size_in_words(docs["text"]), draw(docs["doc_id"], text_quality(docs["text"]))
    sized = tables.stored(docs.select("source", size.alias("size"), key.alias("key")))
    plan = budgets(sized, weights, share, most)
    own = "_".join(["mix", *docs.columns])
    names = {c: f"{own}_{i}" for i, c in enumerate(("of", "last_key", "last_part", "epochs"))}
    plan = plan.select([F.col(c).alias(n) for c, n in names.items()])
    taken = F.col(names["epochs"]) + F.when(F.col(own) < F.col(names["last_key"]), 1).when(
        (F.col(own) == F.col(names["last_key"])) & (F.col(names["last_part"]) >= 0.5), 1).otherwise(0)
    joined = docs.withColumn(own, key).join(plan, F.col("source").eqNullSafe(F.col(names["of"])))
    return joined.withColumn(own, F.explode(F.array_repeat(F.lit(1), taken.cast("int")))).select(docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, repeats counted."""
    docs = tables.documents(spark, tables_dir)
    sized = tables.stored(docs.select("doc_id", "source", size_in_words(docs["text"]).alias("size"),
                                      draw(docs["doc_id"], text_quality(docs["text"])).alias("key")))
    taken = F.col("size") * F.col("epochs") + F.round(F.col("size") * _again(F.col("key")))
    return sized.join(budgets(sized), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
