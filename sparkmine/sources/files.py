"""Result writers: headed CSV and plain text reports, plus side tables.

Reports are sorted and written in parallel, as a folder of part files. The files follow each other in the report's
order by name: the last row of one comes before the first row of the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_csv(
    df: DataFrame,
    path: str,
    columns: list[str | Column],
    order_by: list[str | Column],
    header: list[str] | None = None,
) -> None:
    """Write ``columns`` of ``df`` as CSV part files ordered by ``order_by``, each with the header.

    ``header`` renames the columns in the files (for names such as ``Ground Truth``).
    """
    out = df.orderBy(*order_by).select(*columns)
    if header:
        out = out.toDF(*header)
    out.write.mode("errorifexists").option("header", True).csv(path)


def write_lines(df: DataFrame, path: str, line: Column, order_by: list[str | Column], header: str | None = None) -> None:
    """Write one text line per row as part files ordered by ``order_by``; ``header`` is the first line of the first."""
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    out = df.select(F.lit(1).alias("_place"), line.alias("value"), *[c.alias(f"_by_{i}") for i, c in enumerate(order)])
    if header is not None:
        head = df.sparkSession.createDataFrame([(0, header)], "_place int, value string")
        out = head.unionByName(out, allowMissingColumns=True)
    by = [c for c in out.columns if c != "value"]
    out.orderBy(*by).select("value").write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a side table (Parquet) to a new folder."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_csv(spark, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)
