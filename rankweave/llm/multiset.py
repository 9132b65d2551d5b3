"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs.

Every paragraph hashes to a wide vector of zeros and ones, and a document's fingerprint is the sum
over its paragraphs, each lane modulo 2^20. So the order of paragraphs does not matter, and a
paragraph can be added to or taken from a fingerprint without the rest of the text. Documents
that share paragraphs have vectors that point the same way, which tells how alike they are.

Three lanes share each 64-bit number, with a spare bit above each of them to take its carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankweave.llm import tables

# Line ends, and the blanks after a sentence, so that texts without line ends have parts as well.
PARAGRAPH_END = r"\n+|(?<=[.!?]) +"

_LANE = 21
_UNITS = sum(1 << _LANE * i for i in range(3))
_CARRIES = _UNITS << 20
_KEPT = (1 << 63) - 1 - _CARRIES
_SALTS = (1, 2)


def paragraphs(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: p != "")


def multiset_hash(parts: Column) -> Column:
    """``array<bigint>``: the number of ``parts``, then the packed lanes of their sum."""
    def sums(salt: int) -> Column:
        hashes = F.transform(parts, lambda part: F.xxhash64(part, F.lit(salt)))
        zeros = F.array_repeat(F.lit(0).cast("long"), _LANE)

        def plus(total: Column, hashed: Column) -> Column:
            return F.transform(total, lambda sum_, first: (sum_ + F.call_function(
                "shiftrightunsigned", hashed, first).bitwiseAND(F.lit(_UNITS))).bitwiseAND(F.lit(_KEPT)))

        return F.aggregate(hashes, zeros, plus)

    return F.concat(F.array(F.size(parts).cast("long")), *map(sums, _SALTS))


def added(one: Column, other: Column) -> Column:
    """The fingerprint of both documents' paragraphs together."""
    return F.zip_with(one, other, lambda a, b: (a + b).bitwiseAND(F.lit(_KEPT)))


def removed(whole: Column, part: Column) -> Column:
    """``whole`` without the paragraphs of ``part``."""
    return F.zip_with(whole, part, lambda a, b: (a.bitwiseOR(F.lit(_CARRIES)) - b).bitwiseAND(F.lit(_KEPT)))


def _lanes(vector: Column) -> Column:
    """Each lane as its surplus of ones over zeros."""
    def lane(i: int) -> Column:
        return F.transform(F.slice(vector, 2, len(_SALTS) * _LANE), lambda w: F.lit(2) * F.shiftright(w, i * _LANE).bitwiseAND(
            F.lit((1 << 20) - 1)) - vector[0])

    return F.concat(*[lane(i) for i in range(3)])


def _product(one: Column, other: Column) -> Column:
    return F.aggregate(F.zip_with(one, other, lambda a, b: a.cast("double") * b), F.lit(0.0), lambda total, x: total + x)


def likeness(one: Column, other: Column) -> Column:
    """Cosine of two fingerprints' lanes, 0 if negative; 1 for equal ones, 0 if only one is empty."""
    a, b = _lanes(one), _lanes(other)
    length = F.sqrt(_product(a, a) * _product(b, b))
    return F.when(one == other, 1.0).when(length == 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), _product(a, b) / length)))


def as_text(vector: Column) -> Column:
    return F.array_join(F.transform(vector, lambda w: F.lpad(F.lower(F.hex(w)), 16, "0")), "")


def following(ids: DataFrame) -> DataFrame:
    """``(doc_id, next_id)``: the next smaller id of each, and the largest after the smallest.

    ``ids`` are distinct and not null. They are sorted in ranges; only the first id of every
    range is looked at in one place.
    """
    parts = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = tables.stored(ids.repartitionByRange(parts, F.desc("doc_id")).withColumn("part", F.spark_partition_id()))
    firsts = ranges.groupBy("part").agg(F.max("doc_id").alias("first"))
    after = F.lead("first").over(Window.orderBy("part"))
    ends = firsts.select("part", F.coalesce(after, F.max("first").over(Window.partitionBy(F.lit(1)))).alias("after"))
    within = F.lead("doc_id").over(Window.partitionBy("part").orderBy(F.desc("doc_id")))
    return ranges.withColumn("within", within).join(ends, "part").select("doc_id", F.coalesce("within", "after").alias("next_id"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and how alike it stays when its last third is replaced.

    The replacement is the start of the next document in descending order of ids. Where an id
    repeats, one of its texts stands for it there; rows without an id get no replacement.
    """
    docs = tables.documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = F.floor(F.length("text") / 3).cast("int")
    sizes = tables.stored(docs.where("doc_id is not null").groupBy("doc_id").agg(F.max(cut).alias("most")))
    wanted = following(sizes.select("doc_id")).join(sizes, "doc_id").select(F.col("doc_id").alias("taker"), "next_id", "most")
    docs = docs.withColumn("vector", multiset_hash(paragraphs(F.col("text"))))
    # Givers and takers are the same rows with the same columns, so Spark shuffles the texts only once.
    placed = docs.where("doc_id is not null").repartition("doc_id")
    earlier = F.lag("doc_id").over(Window.partitionBy("doc_id").orderBy("text"))
    given = placed.withColumn("earlier", earlier).where("earlier is null").join(wanted, F.col("doc_id") == F.col("next_id")).select(
        "taker", F.substring("text", F.lit(1), F.col("most")).alias("start"), F.col("vector").alias("next_vector"))
    both = placed.join(given, F.col("doc_id") == F.col("taker")).drop("taker").unionByName(
        docs.where("doc_id is null"), allowMissingColumns=True)
    kept = F.substring("text", F.lit(1), F.length("text") - cut)
    edited = both.withColumn("edited", F.concat(kept, F.substring(F.coalesce("start", F.lit("")), F.lit(1), cut)))
    edited = edited.withColumn("edited_vector", multiset_hash(paragraphs(F.col("edited"))))
    return edited.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("vector")).alias("fingerprint"), as_text(F.col("edited_vector")).alias("edited_fingerprint"),
        likeness(F.col("vector"), F.col("edited_vector")).alias("near_edited"),
        F.coalesce(likeness(F.col("vector"), F.col("next_vector")), F.lit(0.0)).alias("near_next"))
