"""Explicit schemas for the input tables and a reader that applies them.

Reading with a declared schema skips inference, keeps types stable across files and lets the
scan prune columns: callers select what they need and Catalyst pushes that into the Parquet read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMPLIMENTS = ["hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny", "writer", "photos"]

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("review_date", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

REVIEWERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("member_since", T.TimestampType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("fans", T.LongType()),
        T.StructField("average_stars", T.DoubleType()),
    ]
    + [T.StructField(f"compliment_{c}", T.LongType()) for c in _COMPLIMENTS]
)

BUSINESSES = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.IntegerType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("categories", T.StringType()),
])

RATING_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

RETAIL_LINES = T.StructType([
    T.StructField("txn_date", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("pin_code", T.StringType()),
    T.StructField("product_subclass", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("asset", T.LongType()),
    T.StructField("sales_price", T.LongType()),
])

POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

KEY_ARRIVALS = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    T.StructField("event_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
])

SCHEMAS = {
    "reviews": REVIEWS,
    "reviewers": REVIEWERS,
    "businesses": BUSINESSES,
    "rating_requests": RATING_REQUESTS,
    "retail_lines": RETAIL_LINES,
    "points": POINTS,
    "key_arrivals": KEY_ARRIVALS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
