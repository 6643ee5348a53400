"""Intermediate results kept as Parquet tables under the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkmine.session import scratch_path

#: Spark's setting to delete a query's shuffle files as soon as it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, name: str = "rows") -> DataFrame:
    """``rows`` written once and read back, for use in place of ``rows``.

    This cuts the lineage like a checkpoint, in a fraction of its size, and frees the shuffles behind it.
    """
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, name)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        rows.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(rows.schema).parquet(path)
