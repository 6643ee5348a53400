"""SimHash fingerprints of documents and the search for all fingerprints within a Hamming radius.

Each word votes on 64 signed bits by its hash, with the square of its length (64 at most) as its
weight, since long words tell texts apart better than common short ones. Votes are summed two
to a long: the weight of set bits in the high and the low half, which no text can overflow.
All of it is built-in column work.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.llm.storage import stored
from sparkmine.session import shuffle_partitions

BITS = 64
HALF = BITS // 2
#: Bit 0 and bit 32, one for each of the two sums in a long.
LANES = (1 << 32) | 1


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and the fingerprint (long) of each row's text; rows with equal keys add their votes.

    Null texts and texts without words get the fingerprint 0. Words are compared without case.
    """
    spaced = F.translate(F.lower(text), "\t\n\v\f\r", " " * 5)
    words = F.explode_outer(F.split(spaced, " "))
    rows = texts.select(*keys, words.alias("_word"))
    rows = rows.select(
        *keys,
        F.coalesce(F.xxhash64("_word"), F.lit(0)).alias("_hash"),
        F.coalesce(F.least(F.length("_word") * F.length("_word"), F.lit(64)), F.lit(0)).cast("long").alias("_weight"),
    )
    votes = [
        F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(LANES)) * F.col("_weight")).alias(f"_v{i}") for i in range(HALF)
    ]
    summed = rows.groupBy(*keys).agg(F.sum("_weight").alias("_all"), *votes)
    bits = F.lit(0).cast("long")
    for i in range(HALF):
        low, high = F.col(f"_v{i}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"_v{i}", 32)
        for ones, at in ((low, i), (high, i + HALF)):
            one = (1 << at) - (1 << 64 if at == 63 else 0)
            bits = bits.bitwiseOR(F.when(2 * ones > F.col("_all"), F.lit(one).cast("long")).otherwise(F.lit(0).cast("long")))
    return summed.select(*keys, bits.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def within_radius(prints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """(a, b, distance) for all pairs a < b of different fingerprints at most ``radius`` bits apart.

    The 64 bits are cut into ``blocks``. Two fingerprints that differ in ``radius`` bits agree on at
    least ``blocks - radius`` whole blocks, so one table for each choice of that many blocks, keyed
    by their bits, holds every such pair under a common key. More blocks make longer keys.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    tables = F.explode(F.array(*(F.struct(F.lit(i).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("k")) for i, m in enumerate(masks))))
    rows = prints.select("fingerprint").where("fingerprint is not null").distinct()
    rows = rows.select("fingerprint", tables.alias("x")).select("fingerprint", "x.t", "x.k")
    pairs = rows.withColumnRenamed("fingerprint", "a").join(rows.withColumnRenamed("fingerprint", "b"), ["t", "k"])
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).alias("distance")
    return pairs.where("a < b").select("a", "b", distance).where(F.col("distance") <= radius).distinct()


def near_counts(prints: DataFrame, radius: int = 3) -> DataFrame:
    """(fingerprint, n_near): how many other rows have a fingerprint at most ``radius`` bits from this one.

    Equal fingerprints are searched once, with their count. Those without another row nearby are left out.
    """
    groups = stored(prints.groupBy("fingerprint").agg(F.count("*").alias("n")))
    pairs = within_radius(groups, radius)
    ends = F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y"))))
    others = pairs.select(ends.alias("_e")).select(F.col("_e.x").alias("_print"), F.col("_e.y").alias("fingerprint"))
    others = others.join(groups, "fingerprint").select(F.col("_print").alias("fingerprint"), "n")
    equal = groups.where("n > 1").select("fingerprint", F.col("n") - 1)
    return equal.union(others).toDF("fingerprint", "n").groupBy("fingerprint").agg(F.sum("n").alias("n_near"))


def with_next(documents: DataFrame) -> DataFrame:
    """(part, copy, doc_id, text, next_text): each document beside the next one by descending doc_id.

    The smallest doc_id is followed by the largest. Documents are dealt to ranges of ids; each range
    also gets a copy (``copy`` is true) of the document that follows its last one, so that one sort
    within the ranges finds every neighbour. Copies are to be dropped after use.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.where("doc_id is not null").withColumn("_at", F.col("doc_id").cast("double"))
    parts = 4 * shuffle_partitions(documents.sparkSession)
    cuts = sorted(set(docs.approxQuantile("_at", [i / parts for i in range(1, parts)], 0.25 / parts)))
    splits = [-float("inf"), *(cuts or [0.0]), float("inf")]
    docs = Bucketizer(splits=splits, inputCol="_at", outputCol="part").transform(docs).drop("_at")
    # One row per range, a few for each shuffle partition: safe to broadcast and to sort in one task.
    tops = docs.groupBy("part").agg(F.max("doc_id").alias("doc_id"))
    order = Window.orderBy("part")
    follows = tops.select(
        F.coalesce(F.lag("doc_id").over(order), F.max("doc_id").over(Window.partitionBy())).alias("doc_id"), F.col("part").alias("_to")
    )
    copies = docs.drop("part").join(F.broadcast(follows), "doc_id").groupBy("_to", "doc_id").agg(F.max("text").alias("text"))
    rows = docs.select("part", F.lit(False).alias("copy"), "doc_id", "text")
    rows = rows.union(copies.select(F.col("_to"), F.lit(True), "doc_id", "text"))
    nearest = Window.partitionBy("part").orderBy("copy", F.desc("doc_id"), F.desc("text"))
    return rows.withColumn("next_text", F.lead("text").over(nearest))


def half_edited_fingerprints(documents: DataFrame, radius: int = 3) -> DataFrame:
    """Fingerprints of documents and of the same texts with their second half exchanged.

    The edited text has its last floor(n_chars / 2) characters replaced by as many from the start of
    the next document (by descending doc_id). ``near_edited`` and ``near_next`` are the likeness of a
    document's fingerprint to those of its edited text and of the next document; ``n_near`` counts the
    other documents whose fingerprints are within ``radius`` bits of the document's.
    """
    rows = with_next(documents)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 2) as int))"), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    rows = rows.select("part", "copy", "doc_id", F.length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"))
    rows = rows.withColumn("edited_sha256", F.sha2("edited", 256))
    keys = ["part", "copy", "doc_id", "n_chars", "edited_sha256"]
    rows = rows.select(*keys, F.posexplode(F.array("text", "edited")).alias("version", "text"))
    prints = fingerprints(rows, [*keys, "version"])
    prints = prints.groupBy(*keys).agg(*(F.max(F.when(F.col("version") == v, F.col("fingerprint"))).alias(n) for v, n in enumerate("oe")))
    nearest = Window.partitionBy("part").orderBy("copy", F.desc("doc_id"), F.desc("edited_sha256"))
    prints = stored(prints.withColumn("next", F.lead("o").over(nearest)).where("not copy").drop("part", "copy"))
    near = near_counts(prints.select(F.col("o").alias("fingerprint")), radius).withColumnRenamed("fingerprint", "o")
    return prints.join(near, "o", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.lpad(F.lower(F.hex("o")), 16, "0").alias("fingerprint"),
        F.lpad(F.lower(F.hex("e")), 16, "0").alias("edited_fingerprint"),
        likeness(F.col("o"), F.col("e")).alias("near_edited"),
        likeness(F.col("o"), F.col("next")).alias("near_next"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
    )
