"""An equi-join that doesn't leave a heavy key to one task.

A key with l rows on one side and r on the other makes l x r joined rows. Adaptive execution splits a join
partition by the bytes it reads, which tells little about the rows it makes. Here the rows of heavy keys are dealt
to blocks, and every pair of blocks that share a key meets under a key of its own, in any task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.session import cut_lineage

#: Rows of a key that one task may join with as many.
BLOCK_ROWS = 5_000


def join_in_blocks(left: DataFrame, right: DataFrame, keys: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``left`` joined with ``right`` on ``keys``; only rows of heavy keys are copied, once for each block they meet.

    Both sides are read twice, so they should be cheap to read. Other columns must differ in name.
    """
    sizes = left.groupBy(*keys).agg(F.count("*").alias("_left")).join(right.groupBy(*keys).agg(F.count("*").alias("_right")), keys)
    blocks = [F.ceil(F.col(c) / block_rows).alias(c) for c in ("_left", "_right")]
    heavy = cut_lineage(sizes.where(F.greatest("_left", "_right") > block_rows).select(*keys, *blocks))
    if heavy.isEmpty():
        return left.join(right, keys)
    light = left.join(heavy, keys, "left_anti").join(right, keys)

    places = ["_left_block", "_right_block"]

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        place = F.pmod(F.xxhash64(*rows.columns), F.col(own))
        rows = rows.join(heavy, keys).withColumn("_own", place).withColumn("_met", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
        rows = rows.drop("_left", "_right").withColumnsRenamed({"_own": f"{own}_block", "_met": f"{other}_block"})
        # Said outright, as rows that are already dealt by their key would do for the join.
        return rows.repartition(*keys, *places)

    met = dealt(left, "_left", "_right").join(dealt(right, "_right", "_left"), [*keys, *places]).drop(*places)
    return light.unionByName(met)
