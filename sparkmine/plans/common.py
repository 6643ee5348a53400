"""Inputs shared by several jobs, derived from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmine.operators.reviews import current_reviews, pair_ratings
from sparkmine.sources.tables import read_table

# DuckDB: the current row of each review (latest delivery).
CURRENT_REVIEWS_SQL = """
SELECT * FROM reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
"""

# DuckDB: one rating per (user, business), the mean of the pair's valid current stars.
PAIR_RATINGS_SQL = f"""
SELECT user_id, business_id, avg(stars) AS rating
FROM ({CURRENT_REVIEWS_SQL}) c
WHERE stars IN (1, 2, 3, 4, 5)
GROUP BY user_id, business_id
"""


def current(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return current_reviews(read_table(spark, folder, "reviews"), columns)


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """(user_id, business_id, rating) from the valid current reviews."""
    return pair_ratings(current(spark, folder, ["review_id", "user_id", "business_id", "stars"]))


def user_business(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (user_id, business_id) pairs of the current reviews, any stars."""
    return current(spark, folder, ["review_id", "user_id", "business_id"]).select("user_id", "business_id").distinct()
