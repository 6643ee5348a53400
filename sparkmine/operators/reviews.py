"""Review deliveries: merging into current rows, validation, and rating extraction.

Deliveries repeat a review when it is edited or re-sent. The current row of a review is the
delivery with the greatest ``ingested_at``; deliveries tied on (review_id, ingested_at) are
identical. Taking the maximum of a struct that leads with ``ingested_at`` is an ordinary
aggregate, so Spark combines it map-side before the shuffle, and the merge is associative,
commutative and idempotent: merging deliveries in increments, in any order or twice gives the
same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "review_date", "ingested_at", "text"]
VALID_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]


def current_reviews(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per review_id: the latest delivery, restricted to ``columns`` (default: all).

    Passing only the needed columns keeps wide fields such as ``text`` out of the shuffle.
    """
    wanted = [c for c in (columns or REVIEW_COLUMNS) if c not in ("review_id", "ingested_at")]
    latest = F.max(F.struct(F.col("ingested_at"), *[F.col(c) for c in wanted])).alias("_latest")
    keep = ["review_id"] + [c for c in (columns or REVIEW_COLUMNS) if c != "review_id"]
    return (
        reviews.groupBy("review_id")
        .agg(latest)
        .select("review_id", *[F.col(f"_latest.{c}").alias(c) for c in keep if c != "review_id"])
    )


def merge_deliveries(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert ``deliveries`` into a current-reviews table; re-merging a delivery changes nothing."""
    cols = current.columns
    return current_reviews(current.unionByName(deliveries.select(*cols)), cols)


def valid_stars(col: str = "stars") -> Column:
    return F.col(col).isin(*VALID_STARS)


def pair_ratings(current: DataFrame) -> DataFrame:
    """One rating per (user_id, business_id): the mean of that pair's valid stars."""
    return (
        current.where(valid_stars())
        .groupBy("user_id", "business_id")
        .agg(F.avg("stars").alias("rating"))
    )


def quarantine_reasons(current: DataFrame, reviewers: DataFrame, businesses: DataFrame) -> DataFrame:
    """Current reviews failing validation, with every failed check in a fixed order.

    Checks: bad_stars (null, NaN or not a whole 1-5), unknown_user, unknown_business,
    no_text (null or only white space). Known ids are matched exactly via left joins to the
    distinct id lists, which Spark can broadcast or shuffle as their sizes dictate.
    """
    users = reviewers.select("user_id").distinct().withColumn("_known_user", F.lit(True))
    firms = businesses.select("business_id").distinct().withColumn("_known_business", F.lit(True))
    checked = current.join(users, "user_id", "left").join(firms, "business_id", "left")
    reasons = F.array_compact(
        F.array(
            F.when(~F.coalesce(valid_stars(), F.lit(False)), F.lit("bad_stars")),
            F.when(F.col("_known_user").isNull(), F.lit("unknown_user")),
            F.when(F.col("_known_business").isNull(), F.lit("unknown_business")),
            F.when(F.col("text").isNull() | F.col("text").rlike(r"(?U)^\s*$"), F.lit("no_text")),
        )
    )
    return checked.select("review_id", reasons.alias("reasons")).where(F.size("reasons") > 0)


def valid_reviews(current: DataFrame, reviewers: DataFrame, businesses: DataFrame) -> DataFrame:
    """Current reviews that pass every check (the complement of the quarantine)."""
    bad = quarantine_reasons(current, reviewers, businesses).select("review_id")
    return current.join(bad, "review_id", "left_anti")
