"""Review ingestion jobs: the current-reviews table, the quarantine and user baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators.itemsets import build_baskets
from sparkmine.operators.reviews import merge_deliveries, quarantine_reasons
from sparkmine.plans.common import CURRENT_REVIEWS_SQL, current, user_business
from sparkmine.sources.files import write_table
from sparkmine.sources.tables import read_table

QUARANTINE_SQL = f"""
WITH c AS ({CURRENT_REVIEWS_SQL}),
r AS (
  SELECT review_id, list_filter([
    CASE WHEN stars IS NULL OR isnan(stars) OR stars NOT IN (1, 2, 3, 4, 5) THEN 'bad_stars' END,
    CASE WHEN user_id NOT IN (SELECT user_id FROM reviewers) THEN 'unknown_user' END,
    CASE WHEN business_id NOT IN (SELECT business_id FROM businesses) THEN 'unknown_business' END,
    CASE WHEN text IS NULL OR regexp_matches(text, '^\\s*$') THEN 'no_text' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM c
)
SELECT review_id, reasons FROM r WHERE len(reasons) > 0
"""

USER_BASKETS_SQL = f"""
SELECT user_id, list_sort(list(DISTINCT business_id)) AS items, count(DISTINCT business_id) AS n
FROM ({CURRENT_REVIEWS_SQL}) c GROUP BY user_id
"""


def current_reviews_job(spark: SparkSession, folder: str) -> DataFrame:
    """The current row of every review, all eight columns as delivered."""
    return current(spark, folder)


def upsert_current_reviews(spark: SparkSession, deliveries: DataFrame, table: str, version: int) -> DataFrame:
    """Merge ``deliveries`` into the current-reviews table stored under ``table``.

    Each merge writes ``<table>/v=<version>``, reading the previous version when there is one;
    versions are never overwritten, so a failed merge leaves the last good version readable.
    Returns the merged frame as written.
    """
    from sparkmine.sources.tables import REVIEWS

    if version > 0:
        previous = spark.read.schema(REVIEWS).parquet(f"{table}/v={version - 1}")
        merged = merge_deliveries(previous, deliveries)
    else:
        merged = merge_deliveries(spark.createDataFrame([], REVIEWS), deliveries)
    write_table(merged, f"{table}/v={version}")
    return spark.read.schema(REVIEWS).parquet(f"{table}/v={version}")


def review_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current reviews failing validation, each with its ordered list of reasons."""
    cur = current(spark, folder, ["review_id", "user_id", "business_id", "stars", "text"])
    return quarantine_reasons(cur, read_table(spark, folder, "reviewers"), read_table(spark, folder, "businesses"))


def write_quarantine(spark: SparkSession, folder: str, path: str) -> None:
    write_table(review_quarantine_job(spark, folder), path)


def user_business_baskets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer, the sorted distinct businesses reviewed."""
    return build_baskets(user_business(spark, folder), ["user_id"], "business_id")
