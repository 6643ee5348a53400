"""Dense, gap-free numbering of rows in a global order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Here the rows are
range-partitioned on the order columns, each range is numbered on its own, and each range adds
the sizes of the ranges before it. Only one count per range (bounded by the partition count)
is gathered, so it is broadcast safely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.session import cut_lineage, shuffle_partitions, written


def dense_index(
    df: DataFrame,
    order_by: list[str | Column],
    index_col: str = "idx",
    start: int = 0,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``index_col`` numbering the rows ``start, start+1, ...`` in ``order_by`` order.

    The order columns should be unique per row; ties are numbered in an arbitrary but fixed
    order within one materialisation.
    """
    spark = df.sparkSession
    n = ranges or shuffle_partitions(spark)
    ordered = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = written(df.repartitionByRange(n, *ordered).withColumn("_range", F.spark_partition_id()), "ranged")
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*ordered)
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(index_col, (F.col("_offset") + F.row_number().over(within) - 1 + F.lit(start)).cast("bigint"))
        .drop("_range", "_offset")
    )


def running_sum(df: DataFrame, order_by: list[str], value: str, out: str, ranges: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows up to and including this one in ``order_by``.

    Same range-partitioned scheme as :func:`dense_index`: each range sums its own rows and adds
    the totals of the ranges before it, so no task sees all rows.
    """
    spark = df.sparkSession
    n = ranges or shuffle_partitions(spark)
    ranged = cut_lineage(df.repartitionByRange(n, *[F.col(c) for c in order_by]).withColumn("_range", F.spark_partition_id()))
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(out, F.col("_offset") + F.sum(value).over(within))
        .drop("_range", "_offset")
    )
