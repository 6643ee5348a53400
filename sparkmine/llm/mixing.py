"""Temperature mixing of corpus sources under a token budget.

Source weights are the sources' token shares raised to an exponent between 0 (all alike) and 1 (as
they are), normalised. The exponent is found by bisection in parallel: each pass evaluates a grid of
exponents in one aggregate and keeps the interval that holds the target. Weights are then realised as
permuted blocks of documents: a source goes through whole passes of its blocks, and its last pass stops
at the document that fills its share of the budget.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.llm.text import WORD
from sparkmine.llm.storage import stored

GRID = 32
PASSES = 5
BLOCK_DOCUMENTS = 1024


def token_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def temperature(sources: DataFrame, min_entropy: float, max_repeats: float, budget: float = 1.0) -> float:
    """Exponent in [0, 1] for ``sources`` with a ``share`` of all tokens each.

    The largest exponent whose weights keep ``min_entropy`` (a part of the entropy of equal weights),
    or, if that repeats some source more than ``max_repeats`` times at a ``budget`` of so many times
    the corpus, the smallest exponent that doesn't. 1 if no exponent can keep the limit.
    """
    n = sources.count()
    if n < 2:
        return 1.0

    def bisect(measures, good, last: bool) -> float:
        low, high = 0.0, 1.0
        for _ in range(PASSES):
            grid = [low + (high - low) * i / GRID for i in range(GRID + 1)]
            row = sources.agg(*(m.alias(f"{k}_{i}") for i, x in enumerate(grid) for k, m in enumerate(measures(x)))).first()
            met = [i for i in range(GRID + 1) if good(row[f"0_{i}"], row[f"1_{i}"])]
            if last:
                at = max(met, default=0)
                low, high = grid[at], grid[min(at + 1, GRID)]
            else:
                at = min(met, default=GRID)
                low, high = grid[max(at - 1, 0)], grid[at]
        return low if last else high

    def power(x: float) -> Column:
        return F.exp(x * F.log("share"))

    spread = bisect(
        lambda x: (F.sum(power(x)), F.sum(power(x) * x * F.log("share"))),
        lambda total, weighted: log(total) - weighted / total >= min_entropy * log(n) - 1e-12,
        last=True,
    )
    limit = bisect(
        lambda x: (F.sum(power(x)), F.max(power(x) / F.col("share"))),
        lambda total, most: budget * most / total <= max_repeats,
        last=False,
    )
    return max(spread, limit)


def place(turn: Column) -> Column:
    """Where a block comes in a pass."""
    return F.xxhash64(turn.cast("long"), F.col("block").cast("long"))


def mix_sources(documents: DataFrame, min_entropy: float = 0.97, max_repeats: float = 4.0, budget: float = 1.0, seed: int = 7) -> DataFrame:
    """Draw documents so that sources get their tempered share of ``budget`` times the corpus's tokens.

    Returns (row, source, pass, block, place, weight, exponent), one row per drawn copy: ``row`` holds all
    columns of the document, ``pass`` counts from 1. Within a pass, blocks follow each other by ``place``, a
    hash of pass and block, so every pass has its own order. A source's draws exceed its share by less than one document.
    A null source is a source of its own; documents without words, and sources without any, aren't drawn.
    """
    docs = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("row"))
    docs = docs.select("row", F.to_json(F.struct(F.col("row.source"))).alias("source"), F.xxhash64(F.lit(seed), "row.doc_id").alias("draw"))
    # Blocks are the same share of the hash range for every source; rare sources just fill them less.
    blocks = ceil(max(1, documents.count()) / BLOCK_DOCUMENTS)
    docs = docs.withColumn("block", F.pmod("draw", F.lit(blocks)))
    tokens = token_count(F.col("row.text"))
    sums = stored(docs.groupBy("source", "block").agg(F.sum(tokens).alias("tokens")).where("tokens > 0"))
    sources = sums.groupBy("source").agg(F.sum("tokens").alias("all_tokens"))
    total = sums.agg(F.sum("tokens")).first()[0] or 1
    sources = stored(sources.withColumn("share", F.col("all_tokens") / total))
    exponent = temperature(sources, min_entropy, max_repeats, budget)
    raised = F.exp(exponent * F.log("share"))
    scale = sources.agg(F.sum(raised)).first()[0] or 1.0
    sources = sources.withColumn("weight", raised / scale).withColumn("quota", F.col("weight") * (budget * total))
    sources = sources.withColumn("whole", F.floor(F.col("quota") / F.col("all_tokens")))
    last = F.col("quota") - F.col("whole") * F.col("all_tokens")
    order = Window.partitionBy("source").orderBy(place(F.col("whole") + 1), "block")
    plan = sums.join(sources, "source").withColumn("before", F.sum("tokens").over(order) - F.col("tokens"))
    plan = stored(plan.select("source", "block", "weight", "whole", (last - F.col("before")).alias("left"), "tokens"))
    # A block is drawn in full or not at all, except for the one in which a source's share ends.
    drawn = docs.join(plan.where("left <= 0 or left >= tokens"), ["source", "block"])
    drawn = drawn.withColumn("times", F.col("whole") + F.when(F.col("left") > 0, 1).otherwise(0))
    cut = docs.join(plan.where("left > 0 and left < tokens").drop("tokens"), ["source", "block"]).withColumn("tokens", tokens)
    inside = Window.partitionBy("source", "block").orderBy("draw", "row.doc_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("tokens").over(inside), F.lit(0))
    cut = cut.withColumn("times", F.col("whole") + F.when(before < F.col("left"), 1).otherwise(0))
    columns = ["row", "block", "weight", "times"]
    drawn = drawn.select(columns).union(cut.select(columns)).where((F.col("times") > 0) & (tokens > 0))
    drawn = drawn.withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
    return drawn.select(
        "row",
        F.col("row.source").alias("source"),
        "pass",
        "block",
        place(F.col("pass")).alias("place"),
        "weight",
        F.lit(exponent).alias("exponent"),
    )
