"""Stream sketches over numbered key arrivals (seq, batch, key): seeded key hashing, a Bloom
filter that is never reset, Flajolet-Martin distinct counts per batch, and a reservoir sample.

All randomness is derived from the data and a seed (hashes of the key or of the arrival number),
never from a random generator, so reruns, restarts and different partitionings agree. Every
sketch is an aggregate that Spark combines map-side: bit-or / min per Bloom bit, max per FM
register, max-by per reservoir slot.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.operators.indexing import dense_index
from sparkmine.operators.similarity import PRIME, hash_coefficients, member_hash

BLOOM_BITS = 69_997
FM_HASHES = 380
FM_GROUPS = 19
# 2^mean(trailing zeros) over many independent hashes reads this many times the distinct count.
FM_GEOMETRIC_BIAS = 1.2594
RESERVOIR_SIZE = 100
SNAPSHOT_SLOTS = [0, 20, 40, 60, 80]


def number_arrivals(arrivals: DataFrame, batch_size: int = 100, start: int = 1) -> DataFrame:
    """Keep the earliest delivery per arrival_id, drop null keys, number by (arrived_at, arrival_id).

    Returns seq (from ``start``), batch = (seq − 1) div ``batch_size``, arrival_id, user_id,
    arrived_at, event_at.
    """
    first = arrivals.groupBy("arrival_id").agg(
        F.min(F.struct("arrived_at", "user_id", "event_at")).alias("_first")
    ).select("arrival_id", "_first.arrived_at", "_first.user_id", "_first.event_at")
    kept = first.where(F.col("user_id").isNotNull())
    numbered = dense_index(kept, ["arrived_at", "arrival_id"], index_col="seq", start=start)
    return numbered.withColumn("batch", F.floor((F.col("seq") - 1) / F.lit(batch_size)).cast("bigint")).select(
        "seq", "batch", "arrival_id", "user_id", "arrived_at", "event_at"
    )


def hash_buckets(key: Column, n: int, modulus: int, seed: int = 553) -> Column:
    """An array of ``n`` bucket numbers in [0, modulus): ((a_i·x + b_i) mod p) mod modulus,
    x the key's 64-bit hash reduced modulo p = 2³¹ − 1, coefficients drawn once from ``seed``."""
    a, b = hash_coefficients(n, seed)
    x = member_hash(key)
    coeffs = F.array(*[F.struct(F.lit(ai).cast("long").alias("a"), F.lit(bi).cast("long").alias("b")) for ai, bi in zip(a, b)])
    return F.transform(coeffs, lambda c: F.pmod(F.pmod(c["a"] * x + c["b"], F.lit(PRIME)), F.lit(modulus)))


def bloom_hash_count(expected: int, bits: int = BLOOM_BITS) -> int:
    """max(ceil(bits · ln 2 / expected), 3)."""
    return max(math.ceil(bits * math.log(2) / max(expected, 1)), 3)


def bloom_seen(arrivals: DataFrame, bits: int = BLOOM_BITS, seed: int = 553, hashes: int | None = None) -> DataFrame:
    """Per arrival: seen_before (exact) and maybe_seen (Bloom filter of all earlier arrivals).

    Returns seq, batch, user_id, seen_before, maybe_seen.
    """
    k = hashes or bloom_hash_count(arrivals.count(), bits)
    with_bits = arrivals.withColumn("bits", hash_buckets(F.col("user_id"), k, bits, seed))
    return bloom_seen_from_bits(with_bits, broadcast_setters=bits <= 10_000_000)


def bloom_seen_from_bits(arrivals: DataFrame, broadcast_setters: bool = True) -> DataFrame:
    """Bloom flags for arrivals that carry their bit positions in ``bits``.

    A bit is set before arrival s when its first setter has a smaller seq; the filter reports a
    key when all its bits are set. The first-setter table has at most one row per filter bit.
    """
    exploded = arrivals.select("seq", F.explode(F.array_distinct("bits")).alias("bit"))
    first_setter = exploded.groupBy("bit").agg(F.min("seq").alias("_first"))
    setters = F.broadcast(first_setter) if broadcast_setters else first_setter
    maybe = exploded.join(setters, "bit").groupBy("seq").agg(F.bool_and(F.col("_first") < F.col("seq")).alias("maybe_seen"))
    first_key = arrivals.groupBy("user_id").agg(F.min("seq").alias("_key_first"))
    return (
        arrivals.select("seq", "batch", "user_id")
        .join(first_key, "user_id")
        .join(maybe, "seq")
        .select("seq", "batch", "user_id", (F.col("_key_first") < F.col("seq")).alias("seen_before"), "maybe_seen")
    )


def bloom_rates(flags: DataFrame) -> DataFrame:
    """Per batch: arrivals, first_time, positives, false_positives, positive_rate, fpr."""
    return flags.groupBy("batch").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(~F.col("seen_before")).alias("first_time"),
        F.count_if(F.col("maybe_seen")).alias("positives"),
        F.count_if(F.col("maybe_seen") & ~F.col("seen_before")).alias("false_positives"),
    ).select(
        "batch", "arrivals", "first_time", "positives", "false_positives",
        (F.col("positives") / F.col("arrivals")).alias("positive_rate"),
        F.try_divide(F.col("false_positives").cast("double"), F.col("first_time").cast("double")).alias("fpr"),
    )


def bloom_bits(arrivals: DataFrame, bits: int = BLOOM_BITS, seed: int = 553, hashes: int | None = None) -> DataFrame:
    """The filled filter as 64-bit words: word, mask (bit i of word w is filter bit 64·w + i)."""
    k = hashes or bloom_hash_count(arrivals.count(), bits)
    b = arrivals.select(F.explode(hash_buckets(F.col("user_id"), k, bits, seed)).alias("bit"))
    return b.groupBy(F.floor(F.col("bit") / 64).cast("long").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 AS INT))")).alias("mask")
    ).withColumn("bits_set", F.bit_count("mask").cast("long"))


def trailing_zeros(v: Column) -> Column:
    """Trailing zero bits of a positive long; null for 0, which has no lowest set bit."""
    return F.when(v != 0, F.bit_count(v.bitwiseAND(-v) - 1).cast("int"))


def fm_registers(arrivals: DataFrame, hashes: int = FM_HASHES, modulus: int = PRIME, seed: int = 553) -> DataFrame:
    """Per batch and hash: the most trailing zeros among the batch's hashed keys (batch, hash, zeros)."""
    h = arrivals.select("batch", F.posexplode(hash_buckets(F.col("user_id"), hashes, modulus, seed)).alias("hash", "_v"))
    return h.groupBy("batch", "hash").agg(F.max(trailing_zeros(F.col("_v"))).alias("zeros"))


def fm_estimates(registers: DataFrame, combine: str = "geometric", groups: int = FM_GROUPS) -> DataFrame:
    """One distinct-count estimate per batch from its registers.

    ``geometric``: 2^mean(zeros) / 1.2594, a hash with no zeros counting as 0.
    ``median_of_means``: registers 2^zeros (1 when no hash is non-zero), floored means of
    ``groups`` groups of consecutive hashes, then their median.
    """
    z = F.coalesce(F.col("zeros"), F.lit(0))
    if combine == "geometric":
        return registers.groupBy("batch").agg((F.pow(F.lit(2.0), F.avg(z)) / F.lit(FM_GEOMETRIC_BIAS)).alias("estimate"))
    if combine == "median_of_means":
        per = registers.groupBy("batch").agg(F.count(F.lit(1)).alias("_h"))
        size = per.select(F.max("_h")).first()[0] // groups if per.take(1) else 1
        reg = registers.withColumn("_r", F.pow(F.lit(2.0), z)).withColumn("_g", F.floor(F.col("hash") / F.lit(size)))
        means = reg.groupBy("batch", "_g").agg(F.floor(F.avg("_r")).alias("_m"))
        return means.groupBy("batch").agg(F.median("_m").cast("double").alias("estimate"))
    raise ValueError(f"unknown combine {combine!r}")


def reservoir_events(arrivals: DataFrame, size: int = RESERVOIR_SIZE, seed: int = 553) -> DataFrame:
    """Arrivals that enter the reservoir, with the slot they take (Algorithm R).

    Arrival n ≤ size takes slot n − 1. Arrival n > size draws j uniform in [0, n) from a hash of
    (seed, n) and replaces slot j when j < size, i.e. with probability size / n.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("seq")), F.col("seq"))
    slot = F.when(F.col("seq") <= size, F.col("seq") - 1).when(draw < size, draw)
    return arrivals.select("seq", "batch", "user_id", slot.cast("int").alias("slot")).where(F.col("slot").isNotNull())


def reservoir_sample(arrivals: DataFrame, size: int = RESERVOIR_SIZE, seed: int = 553) -> DataFrame:
    """The reservoir after all arrivals: slot, seq, user_id."""
    ev = reservoir_events(arrivals, size, seed)
    return ev.groupBy("slot").agg(F.max(F.struct("seq", "user_id")).alias("_last")).select(
        "slot", "_last.seq", "_last.user_id"
    )


def reservoir_snapshots(arrivals: DataFrame, slots: list[int] = SNAPSHOT_SLOTS, size: int = RESERVOIR_SIZE, seed: int = 553) -> DataFrame:
    """After each batch: seqnum (arrivals so far) and the key in each of ``slots`` (null while empty).

    The last entry per (slot, batch) is carried forward over later batches with a running maximum
    of (seq, key), computed per slot by range-partitioned prefix maxima.
    """
    ev = reservoir_events(arrivals, size, seed).where(F.col("slot").isin(*slots))
    per_batch = ev.groupBy("slot", "batch").agg(F.max(F.struct("seq", "user_id")).alias("_e"))
    batches = arrivals.groupBy("batch").agg(F.max("seq").alias("seqnum"))
    out = batches
    for s in slots:
        filled = batches.select("batch").join(per_batch.where(F.col("slot") == s).select("batch", "_e"), "batch", "left")
        carried = running_max(filled, "batch", "_e", "_c")
        out = out.join(carried.select("batch", F.col("_c.user_id").alias(f"slot_{s}")), "batch", "left")
    return out.select("batch", "seqnum", *[f"slot_{s}" for s in slots])


def running_max(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Adds ``out`` = max of ``value`` over rows with ``order`` ≤ this row's (nulls ignored)."""
    from sparkmine.session import cut_lineage, shuffle_partitions

    n = shuffle_partitions(df.sparkSession)
    ranged = cut_lineage(df.repartitionByRange(n, F.col(order)).withColumn("_range", F.spark_partition_id()))
    tops = ranged.groupBy("_range").agg(F.max(value).alias("_top"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tops.select("_range", F.max("_top").over(before).alias("_prior"))
    within = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn("_run", F.max(value).over(within))
        .withColumn(out, F.coalesce(F.greatest("_run", "_prior"), F.col("_run"), F.col("_prior")))
        .drop("_range", "_prior", "_run")
    )


def sample_with_replacement(ids: DataFrame, id_col: str, size: int, batches: int, seed: int = 553) -> DataFrame:
    """``size``·``batches`` draws with replacement: seq (from 1), batch, id.

    The ids are numbered densely, and draw seq picks the id numbered hash(seed, seq) mod n.
    """
    spark = ids.sparkSession
    indexed = dense_index(ids.select(id_col).distinct(), [id_col], index_col="_idx")
    n = indexed.count()
    if n == 0:
        return spark.createDataFrame([], f"seq long, batch long, {id_col} string")
    draws = spark.range(1, size * batches + 1).select(F.col("id").alias("seq")).withColumn(
        "_idx", F.pmod(F.xxhash64(F.lit(seed), F.col("seq")), F.lit(n))
    )
    return draws.join(indexed, "_idx").select(
        "seq", F.floor((F.col("seq") - 1) / F.lit(size)).cast("bigint").alias("batch"), id_col
    )


def hourly_counts(arrivals: DataFrame) -> DataFrame:
    """Per event hour: arrivals (one per arrival_id), distinct non-null keys and null-key arrivals."""
    once = arrivals.groupBy("arrival_id").agg(F.min(F.struct("arrived_at", "user_id", "event_at")).alias("_a")).select(
        "arrival_id", "_a.user_id", "_a.event_at"
    )
    return once.groupBy(F.date_trunc("hour", "event_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_distinct("user_id").alias("keys"),
        F.count_if(F.col("user_id").isNull()).alias("null_keys"),
    )
