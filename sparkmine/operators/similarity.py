"""Set-similarity self-joins over long-form memberships (set_id, member).

Two ways to find similar sets:

* **Exact prefix filtering** (``jaccard_pairs``). Members are ordered globally
  by how many sets contain them, rarest first. Two sets that share at least ``o`` members share a
  member within their first ``|s| - o + 1`` members in that order, so sets only meet at these prefix
  members, and the most common members (a hot business, a power user) almost never take part.
  Jaccard ≥ t needs ``o ≥ ceil(t·|s|)`` for the set itself and sizes within a factor t.
* **MinHash LSH** (``minhash_signatures``, ``lsh_bands``, ``lsh_candidates``): seeded affine
  hashes of the member's 64-bit hash modulo 2³¹ − 1, banded; sets sharing a band bucket are
  candidates. Equal sets always share every bucket.

Pairs that need only a few common members (``overlap_pairs``) are counted block by block instead.

Candidates are verified by counting common members block by block, looking up the smaller set of
each pair in the larger one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.operators.prefixes import WORDS, bit_maps, similar_candidates
from sparkmine.operators.set_blocks import common_members, given_pair_sums, similar_candidates_in_blocks
from sparkmine.session import cut_lineage, written

PRIME = 2_147_483_647  # 2^31 - 1: hash values are reduced modulo this before a*x + b
# Sets with more members than this find their prefix by rank buckets instead of one sorted window.
LARGE_SET = 20_000
RANK_BUCKETS = 1024


def _memberships(df: DataFrame, set_col: str, member_col: str) -> DataFrame:
    return df.select(F.col(set_col).alias("set_id"), F.col(member_col).alias("member")).where(
        F.col("set_id").isNotNull() & F.col("member").isNotNull()
    ).distinct()


def set_sizes(mem: DataFrame) -> DataFrame:
    return mem.groupBy("set_id").agg(F.count(F.lit(1)).alias("size"))


def _prefix_members(mem: DataFrame, prefix_len) -> DataFrame:
    """Rows (set_id, member, size, place) for members within each set's prefix in the global order.

    ``mem`` has set_id, member, freq and size; ``prefix_len`` is a Column over ``size``. Small sets are numbered by a
    window per set; sets above ``LARGE_SET`` members count members per global-rank bucket and keep every bucket up to
    the one that completes the prefix, which may keep a few extra members (never fewer). Their members' place is given
    as 1, the least that it can be.
    """
    mem = mem.withColumn("_plen", prefix_len)
    small = mem.where(F.col("size") <= LARGE_SET)
    order = Window.partitionBy("set_id").orderBy("freq", "member")
    small_prefix = small.withColumn("place", F.row_number().over(order).cast("long")).where(F.col("place") <= F.col("_plen"))

    large = mem.where(F.col("size") > LARGE_SET)
    # Buckets are ranges of member frequency, so every bucket is a contiguous range of the global
    # order (freq, member); frequencies above the last bucket share it.
    bucket = (F.least(F.col("freq"), F.lit(RANK_BUCKETS - 1))).cast("bigint")
    counts = large.groupBy("set_id", "_plen", bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("set_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_cum", F.sum("_n").over(running))
    last = counts.where(F.col("_cum") >= F.col("_plen")).groupBy("set_id").agg(F.min("_bucket").alias("_last"))
    large_prefix = large.withColumn("_bucket", bucket).join(last, "set_id").where(F.col("_bucket") <= F.col("_last"))
    large_prefix = large_prefix.withColumn("place", F.lit(1).cast("long"))
    # A member of one set only meets no other.
    cols = ["set_id", "member", "size", "place"]
    return small_prefix.unionByName(large_prefix.drop("_bucket", "_last")).where("freq > 1").select(*cols)


def count_common(candidates: DataFrame, mem: DataFrame, sizes: DataFrame, threshold: float) -> DataFrame:
    """Exact |A ∩ B| for candidate pairs (id_1, id_2) whose sizes allow Jaccard ≥ ``threshold``.

    Returns id_1, id_2, size_1, size_2, inter; pairs with no common member are left out.
    """
    s1 = sizes.select(F.col("set_id").alias("id_1"), F.col("size").alias("size_1"))
    s2 = sizes.select(F.col("set_id").alias("id_2"), F.col("size").alias("size_2"))
    pairs = candidates.select("id_1", "id_2").join(s1, "id_1").join(s2, "id_2")
    pairs = written(pairs.where(F.least("size_1", "size_2") >= F.lit(threshold) * F.greatest("size_1", "size_2") - F.lit(1e-9)), "candidates")
    rows = mem.select("set_id", "member", F.lit(0.0).alias("value"))
    # The members of a pair's first set are looked up in the second, so the smaller one comes first.
    smaller = F.col("size_1") <= F.col("size_2")
    asked = pairs.select(F.when(smaller, F.col("id_1")).otherwise(F.col("id_2")).alias("id_1"), F.when(smaller, F.col("id_2")).otherwise(F.col("id_1")).alias("id_2"))
    found = given_pair_sums(asked, rows, rows, {}).select(F.least("id_1", "id_2").alias("id_1"), F.greatest("id_1", "id_2").alias("id_2"), F.col("common").alias("inter"))
    return pairs.join(found, ["id_1", "id_2"]).select("id_1", "id_2", "size_1", "size_2", "inter")


def jaccard_pairs(df: DataFrame, set_col: str, member_col: str, threshold: float = 0.5, min_size: int = 1) -> DataFrame:
    """Every pair of sets with Jaccard ≥ ``threshold`` (inclusive), none missed.

    Returns id_1 < id_2, similarity, inter, union.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    named = df.select(F.col(set_col).alias("set_id"), F.col(member_col).alias("member")).where("set_id is not null and member is not null")
    named = written(named.repartition("set_id").distinct(), "memberships")
    sets = named.groupBy("set_id").agg(F.count("*").alias("size"), *bit_maps()).where(F.col("size") >= min_size)
    sets = written(sets.withColumn("number", F.monotonically_increasing_id()), "sets")
    members = written(named.groupBy("member").agg(F.count("*").alias("freq")).withColumn("place", F.monotonically_increasing_id()), "members")
    mem = named.join(members, "member").join(sets.select("set_id", "number", "size"), "set_id")
    mem = written(mem.select(F.col("number").alias("set_id"), F.col("place").alias("member"), "freq", "size"), "numbered")
    # Smallest overlap a qualifying partner can have with a set of this size; the epsilon only
    # lengthens the prefix, so float rounding can never drop a pair.
    need = F.ceil(F.lit(threshold) * F.col("size") - F.lit(1e-9))
    maps = sets.select(F.col("number").alias("set_id"), *WORDS)
    prefix = written(_prefix_members(mem, F.col("size") - need + 1).join(maps, "set_id"), "prefixes")
    numbered = sets.select(F.col("number").alias("set_id"), "size")
    common = count_common(similar_candidates(prefix, threshold), mem, numbered, threshold)
    union = F.col("size_1") + F.col("size_2") - F.col("inter")
    similar = (
        common.withColumn("union", union.cast("bigint"))
        .withColumn("similarity", F.col("inter") / F.col("union"))
        .where(F.col("inter") >= F.lit(threshold) * F.col("union") - F.lit(1e-12))
        .where(F.col("similarity") >= F.lit(threshold) - F.lit(1e-12))
    )
    for end in ("1", "2"):
        similar = similar.join(sets.select(F.col("number").alias(f"id_{end}"), F.col("set_id").alias(f"name_{end}")), f"id_{end}")
    return similar.select(F.least("name_1", "name_2").alias("id_1"), F.greatest("name_1", "name_2").alias("id_2"), "similarity", "inter", "union")


def overlap_pairs(df: DataFrame, set_col: str, member_col: str, min_common: int) -> DataFrame:
    """Every pair of sets sharing at least ``min_common`` members: id_1 < id_2, shared."""
    if min_common < 1:
        raise ValueError("min_common must be at least 1")
    mem = cut_lineage(_memberships(df, set_col, member_col))
    large = set_sizes(mem).where(F.col("size") >= min_common)
    found = common_members(mem.join(large.select("set_id"), "set_id", "left_semi"), min_common)
    return found.withColumnRenamed("common", "shared")


def hash_coefficients(n: int, seed: int) -> tuple[list[int], list[int]]:
    """``n`` affine coefficient pairs (a in [1, p), b in [0, p)) drawn once from ``seed``."""
    rng = np.random.RandomState(seed)
    a = rng.randint(1, PRIME, size=n, dtype=np.int64).tolist()
    b = rng.randint(0, PRIME, size=n, dtype=np.int64).tolist()
    return a, b


def member_hash(col) -> "F.Column":
    """A member's 64-bit hash reduced modulo 2³¹ − 1."""
    return F.pmod(F.xxhash64(col), F.lit(PRIME))


def minhash_signatures(df: DataFrame, set_col: str, member_col: str, n: int = 60, seed: int = 42) -> DataFrame:
    """Per set, ``n`` minima of seeded affine hashes over its members: set_id, signature.

    One grouped aggregation of ``n`` minima, combined map-side, so a very large set costs no
    more than its rows.
    """
    a, b = hash_coefficients(n, seed)
    mem = _memberships(df, set_col, member_col).withColumn("_x", member_hash(F.col("member")))
    mins = [F.min(F.pmod(F.lit(ai) * F.col("_x") + F.lit(bi), F.lit(PRIME))).alias(f"_h{i}") for i, (ai, bi) in enumerate(zip(a, b))]
    return mem.groupBy("set_id").agg(*mins).select("set_id", F.array(*[F.col(f"_h{i}") for i in range(n)]).alias("signature"))


def lsh_bands(signatures: DataFrame, bands: int = 30, rows: int = 2) -> DataFrame:
    """Cut each signature into ``bands`` bands of ``rows`` values: set_id, band, bucket."""
    parts = [
        F.struct(F.lit(k).alias("band"), F.xxhash64(F.lit(k), F.slice("signature", k * rows + 1, rows)).alias("bucket"))
        for k in range(bands)
    ]
    return signatures.select("set_id", F.explode(F.array(*parts)).alias("_b")).select("set_id", "_b.band", "_b.bucket")


def lsh_candidates(banded: DataFrame) -> DataFrame:
    """Distinct pairs sharing a (band, bucket): id_1 < id_2. Sets that share many buckets make no row for each of them."""
    return common_members(banded.select("set_id", F.struct("band", "bucket").alias("member")), 1).select("id_1", "id_2")


def lsh_similar_pairs(
    df: DataFrame, set_col: str, member_col: str, threshold: float = 0.5, bands: int = 30, rows: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Pairs with Jaccard ≥ ``threshold`` found through LSH candidates and verified exactly."""
    mem = cut_lineage(_memberships(df, set_col, member_col))
    banded = written(lsh_bands(minhash_signatures(mem, "set_id", "member", bands * rows, seed), bands, rows), "bands")
    return similar_candidates_in_blocks(banded.select("set_id", F.struct("band", "bucket").alias("member")), mem, threshold)


def word_shingles(text_col: str = "text", k: int = 3):
    """Distinct sequences of ``k`` consecutive words of the lower-cased text (words: runs of non-space).

    White-space runs become one space, then a single regular-expression pass finds, at every
    word start, the ``k`` words beginning there (a look-ahead group) and moves on by one word, so
    the cost is linear in the text however long it is. Texts of fewer than ``k`` words give null.
    """
    spaced = F.trim(F.regexp_replace(F.lower(F.col(text_col)), r"(?U)\s+", " "))
    window = " ".join([r"\S+"] * k)
    grams = F.regexp_extract_all(spaced, F.lit(rf"(?U)(?=({window}))\S+"), 1)
    return F.when(F.size(grams) > 0, F.array_distinct(grams))
