"""Frequent itemset mining over baskets: FP-Growth, level-wise Apriori and two-pass SON.

A basket is a key with a sorted array of distinct string items. Support is an absolute,
inclusive basket count. Three methods give the same frequent sets:

* ``fpgrowth``: Spark ML's parallel FP-Growth.
* ``apriori``: level-wise joins. Each level extends every basket's frequent k-sets by the
  basket's frequent items that sort after the set's last item, then counts per set. Work is
  spread over baskets, never gathered per item.
* ``son``: candidates frequent in at least one hash chunk of the baskets at a scaled threshold,
  then one exact counting pass over all baskets restricted to those candidates.

Each level is checkpointed so plans stay short however deep the lattice goes.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.indexing import dense_index
from sparkmine.session import cut_lineage, written


def build_baskets(pairs: DataFrame, keys: list[str], item: str) -> DataFrame:
    """One row per key: ``items`` (sorted distinct, binary string order) and ``n`` = len(items)."""
    return (
        pairs.where(F.col(item).isNotNull())
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set(item)).alias("items"))
        .withColumn("n", F.size("items").cast("bigint"))
    )


def filter_baskets(baskets: DataFrame, more_than: int) -> DataFrame:
    """Baskets with strictly more than ``more_than`` distinct items."""
    return baskets.where(F.size("items") > more_than)


def default_support(baskets: DataFrame, fraction: float = 0.01, floor: int = 4) -> int:
    """``fraction`` of the basket count, rounded up, and at least ``floor``.

    The floor keeps a small table from making every subset of every basket frequent (a
    support of 1 turns a 24-item basket into 16 million sets), and keeps the two-pass
    method's per-chunk threshold above 1.
    """
    return max(floor, math.ceil(baskets.count() * fraction))


def _explode_items(baskets: DataFrame, group: list[str]) -> DataFrame:
    return baskets.select(*group, F.col("_basket"), F.explode("items").alias("item"))


def _with_basket_key(baskets: DataFrame, keys: list[str]) -> DataFrame:
    return baskets.withColumn("_basket", F.xxhash64(*keys)) if keys else baskets


def _levelwise(
    rows: DataFrame,
    group: list[str],
    keep_first: DataFrame,
    keep_next,
    max_size: int | None,
) -> DataFrame:
    """Shared level-wise extension.

    ``rows`` are (group..., _basket, item) occurrences already restricted to useful items.
    ``keep_first`` holds the kept single sets (group..., items, support). ``keep_next(counted, k)``
    turns counts of (k)-sets into the kept k-sets. Returns all kept sets with support.
    """
    rows = cut_lineage(rows)
    level = keep_first
    found = [level]
    occurrences = rows.select(*group, "_basket", F.array("item").alias("items"), F.col("item").alias("last"))
    occurrences = occurrences.join(level.select(*group, "items"), group + ["items"], "left_semi")
    k = 1
    while max_size is None or k < max_size:
        occurrences = cut_lineage(occurrences)
        extended = (
            occurrences.join(rows.withColumnRenamed("item", "_next"), group + ["_basket"])
            .where(F.col("_next") > F.col("last"))
            .select(*group, "_basket", F.concat("items", F.array("_next")).alias("items"), F.col("_next").alias("last"))
        )
        extended = cut_lineage(extended)
        k += 1
        counted = extended.groupBy(*group, "items").agg(F.count(F.lit(1)).alias("support"))
        level = cut_lineage(keep_next(counted, k))
        if level.isEmpty():
            break
        found.append(level)
        occurrences = extended.join(level.select(*group, "items"), group + ["items"], "left_semi")
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def apriori(baskets: DataFrame, support: int, max_size: int | None = None) -> DataFrame:
    """All itemsets in at least ``support`` baskets: items, size, support."""
    keyed = baskets.withColumn("_basket", F.monotonically_increasing_id())
    rows = _explode_items(keyed, [])
    singles = rows.groupBy(F.array("item").alias("items")).agg(F.count(F.lit(1)).alias("support"))
    singles = singles.where(F.col("support") >= support)
    rows = rows.join(singles.select(F.col("items")[0].alias("item")), "item", "left_semi")

    def keep(counted: DataFrame, k: int) -> DataFrame:
        return counted.where(F.col("support") >= support)

    found = _levelwise(rows, [], singles, keep, max_size)
    return found.select("items", F.size("items").alias("size"), F.col("support").cast("bigint"))


def son_candidates(
    baskets: DataFrame,
    support: int,
    chunks: int = 10,
    scaling: str = "uniform",
    seed: int = 0,
) -> DataFrame:
    """Sets frequent in at least one chunk of the baskets at a scaled threshold: items, size.

    Chunks are a hash of the items array and ``seed``, so they do not depend on partitioning
    or row order.
    ``uniform`` scales the threshold to ``support // chunks``; ``proportional`` to
    ``support * chunk_baskets // all_baskets``. A threshold below 1 counts as 1.
    """
    keyed = (
        baskets.withColumn("_basket", F.monotonically_increasing_id())
        .withColumn("chunk", F.pmod(F.xxhash64(F.lit(seed), "items"), F.lit(chunks)).cast("int"))
    )
    keyed = cut_lineage(keyed)
    if scaling == "uniform":
        thresholds = keyed.select("chunk").distinct().withColumn("_min", F.lit(max(1, support // chunks)))
    elif scaling == "proportional":
        total = keyed.count()
        thresholds = keyed.groupBy("chunk").agg(F.count(F.lit(1)).alias("_n")).select(
            "chunk", F.greatest(F.lit(1), F.floor(F.col("_n") * F.lit(support) / F.lit(max(total, 1)))).alias("_min")
        )
    else:
        raise ValueError(f"unknown scaling {scaling!r}")
    thresholds = F.broadcast(cut_lineage(thresholds))  # one row per chunk
    rows = _explode_items(keyed, ["chunk"])
    singles = (
        rows.groupBy("chunk", F.array("item").alias("items")).agg(F.count(F.lit(1)).alias("support"))
        .join(thresholds, "chunk").where(F.col("support") >= F.col("_min")).drop("_min")
    )
    rows = rows.join(singles.select("chunk", F.col("items")[0].alias("item")), ["chunk", "item"], "left_semi")

    def keep(counted: DataFrame, k: int) -> DataFrame:
        return counted.join(thresholds, "chunk").where(F.col("support") >= F.col("_min")).drop("_min")

    found = _levelwise(rows, ["chunk"], singles, keep, None)
    return found.select("items").distinct().select("items", F.size("items").alias("size"))


def itemset_support(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Exact support of each candidate set (candidates must be closed under prefixes).

    Level k counts only extensions whose (k)-set is a candidate, so the work is bounded by the
    candidates actually present in each basket.
    """
    keyed = baskets.withColumn("_basket", F.monotonically_increasing_id())
    cands = cut_lineage(candidates.select("items").distinct())
    rows = _explode_items(keyed, [])
    singles = rows.groupBy(F.array("item").alias("items")).agg(F.count(F.lit(1)).alias("support"))
    singles = singles.join(cands, "items", "left_semi")
    rows = rows.join(singles.select(F.col("items")[0].alias("item")), "item", "left_semi")

    def keep(counted: DataFrame, k: int) -> DataFrame:
        return counted.join(cands.where(F.size("items") == k), "items", "left_semi")

    found = _levelwise(rows, [], singles, keep, None)
    return found.select("items", F.size("items").alias("size"), F.col("support").cast("bigint"))


def fpgrowth(baskets: DataFrame, support: int) -> DataFrame:
    """Spark ML FP-Growth with an absolute, inclusive support."""
    from pyspark.ml.fpm import FPGrowth

    total = baskets.count()
    if total == 0:
        return apriori(baskets, support)
    # FPGrowth keeps sets with count >= ceil(fraction * total); half a basket below the
    # absolute support makes that ceiling equal the support exactly.
    fraction = min(1.0, max(0.0, (support - 0.5) / total))
    model = FPGrowth(itemsCol="items", minSupport=fraction, minConfidence=1.0).fit(baskets.select("items"))
    return model.freqItemsets.select(
        F.sort_array("items").alias("items"), F.size("items").alias("size"), F.col("freq").cast("bigint").alias("support")
    ).where(F.col("support") >= support)


def frequent_itemsets(baskets: DataFrame, support: int, method: str = "fpgrowth", chunks: int = 2) -> DataFrame:
    """All sets of any size in at least ``support`` baskets: items, size, support."""
    if method == "fpgrowth":
        return fpgrowth(baskets, support)
    if method == "apriori":
        return apriori(baskets, support)
    if method == "son":
        candidates = son_candidates(baskets, support, chunks=chunks)
        return itemset_support(baskets, candidates).where(F.col("support") >= support)
    raise ValueError(f"unknown method {method!r}")


#: Copies of each basket that its sets are dealt over, so one large basket isn't one task's work.
BASKET_COPIES = 8


def closed_itemsets(baskets: DataFrame, support: int) -> DataFrame:
    """Itemsets in at least ``support`` baskets that no larger set matches in support: items, size, support.

    Every frequent set follows from these, also where the frequent sets are too many to list. A round
    counts the items in each candidate's baskets. Those in all of them close the candidate; a later item
    in enough of them gives a candidate of the next round. A candidate whose closure adds an item before
    the one that extended it is reached from another set too and is dropped, so each set is found once.
    """
    numbered = written(baskets.select("items").withColumn("basket", F.monotonically_increasing_id()))
    rows = numbered.select("basket", F.explode(F.array_distinct("items")).alias("name"))
    frequent = rows.groupBy("name").agg(F.count("*").alias("n")).where(F.col("n") >= support)
    names = written(dense_index(frequent, ["name"], index_col="item"))
    rows = rows.join(names, "name").select("basket", "item")
    held = rows.groupBy("basket").agg(F.collect_list("item").alias("held"))
    held = written(held.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(BASKET_COPIES - 1)))))

    sets = names.select(F.col("item").alias("id"), F.col("item").alias("last"), F.lit(0).alias("before"), "n")
    occurrences = rows.withColumnRenamed("item", "id")
    found = []
    while True:
        if sets.isEmpty():
            break
        occurrences = written(occurrences)
        dealt = occurrences.withColumn("copy", F.pmod("id", F.lit(BASKET_COPIES)).cast("int"))
        inside = dealt.join(held, ["basket", "copy"]).select("id", "basket", F.explode("held").alias("item"))
        counts = inside.groupBy("id", "item").agg(F.count("*").alias("together")).where(F.col("together") >= support)
        counts = written(counts.join(sets, "id"))
        closed = counts.where("together = n").groupBy("id", "last", "before", "n").agg(F.sort_array(F.collect_list("item")).alias("set"))
        closed = written(closed.where(F.size(F.filter("set", lambda x: x < F.col("last"))) == F.col("before")))
        found.append(closed.select("set", "n"))
        longer = counts.where("together < n and item > last").select("id", "item", "together").join(closed.select("id", "set"), "id")
        before = F.size(F.filter("set", lambda x: x < F.col("item")))
        longer = longer.select(F.col("id").alias("parent"), "item", before.alias("before"), F.col("together").alias("n"))
        longer = written(longer.withColumn("next", F.monotonically_increasing_id()))
        sets = longer.select(F.col("next").alias("id"), F.col("item").alias("last"), "before", "n")
        steps = longer.select(F.col("parent").alias("id"), "item", "next")
        occurrences = inside.join(steps, ["id", "item"]).select("basket", F.col("next").alias("id"))
    if not found:
        return baskets.sparkSession.createDataFrame([], "items array<string>, size int, support long")
    named = reduce(DataFrame.unionByName, found).select("set", "n", F.explode("set").alias("item")).join(names.select("item", "name"), "item")
    named = named.groupBy("set", "n").agg(F.sort_array(F.collect_list("name")).alias("items"))
    return named.select("items", F.size("items").alias("size"), F.col("n").alias("support"))


def association_rules(frequent: DataFrame, baskets: int, confidence: float = 0.5) -> DataFrame:
    """Rules from all frequent itemsets of a number of ``baskets``: antecedent, consequent, support, confidence, lift.

    A set gives a rule for each of its items: baskets that hold the others hold this one too, in at least a share
    ``confidence`` of cases. Every part of a frequent set is frequent, so all counts are there to be joined.
    """
    frequent = cut_lineage(frequent.select(F.sort_array("items").alias("items"), "support"))
    rules = frequent.where(F.size("items") > 1).select("items", "support", F.explode("items").alias("consequent"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "support")
    rules = rules.join(frequent.select(F.col("items").alias("antecedent"), F.col("support").alias("_before")), "antecedent")
    rules = rules.withColumn("confidence", F.col("support") / F.col("_before")).where(F.col("confidence") >= confidence)
    alone = frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("support").alias("_alone"))
    lift = F.col("confidence") * baskets / F.col("_alone")
    return rules.join(alone, "consequent").select("antecedent", "consequent", "support", "confidence", lift.alias("lift"))


def frequent_sequences(steps: DataFrame, support: int) -> DataFrame:
    """Item sequences that at least ``support`` followers took in order: items, followers.

    ``steps`` has follower, day and item; each item of a sequence comes on a later day than the one before. A round
    makes the sequences one item longer. For each follower only the earliest day on which a sequence can end is
    kept, as whatever follows a later end follows the earliest one too.
    """
    days = steps.groupBy("follower", "item").agg(F.collect_set("day").alias("days"))
    common = written(days.groupBy("item").agg(F.count("*").alias("followers")).where(F.col("followers") >= support))
    days = written(days.join(common.select("item"), "item"))
    known = common.select(F.array("item").alias("items"), "followers", "item", F.monotonically_increasing_id().alias("id"))
    known = written(known)
    ends = days.join(known, "item").select("follower", "id", F.array_min("days").alias("end"))
    found = []
    while not known.isEmpty():
        found.append(known.select("items", "followers"))
        later = F.array_min(F.filter("days", lambda day: day > F.col("end")))
        reached = ends.join(days, "follower").select("follower", "id", "item", later.alias("end")).where("end is not null")
        reached = written(reached)
        counts = reached.groupBy("id", "item").agg(F.count("*").alias("followers")).where(F.col("followers") >= support)
        longer = counts.join(known.select("id", "items"), "id").withColumn("next", F.monotonically_increasing_id())
        longer = written(longer)
        ends = reached.join(longer.select("id", "item", "next"), ["id", "item"]).select("follower", F.col("next").alias("id"), "end")
        known = longer.select(F.concat("items", F.array("item")).alias("items"), "followers", F.col("next").alias("id"))
    if not found:
        return known.select("items", "followers")
    return reduce(DataFrame.unionByName, found)


def itemset_report(frequent: DataFrame) -> DataFrame:
    """Number the sets from 1 by size, then by items compared element-wise as text."""
    ranked = dense_index(frequent, ["size", "items"], index_col="position", start=1)
    return ranked.select(
        "position", F.col("size").cast("int"), "items", F.array_join("items", ",").alias("itemset"), "support"
    )
