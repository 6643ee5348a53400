"""Rating features that know no future: what was known of a review's user and business when it was written.

Each delivered version of a review counts from its delivery until the next one, so it adds its stars to its user and
business at one time and takes them back at another. The state at any time is then a running sum over changes. The
sums run over days first and within a day after that, so a business with a large share of all reviews is spread over
its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.operators.reviews import valid_stars
from sparkmine.session import written


def rating_history(reviews: DataFrame) -> DataFrame:
    """For each current review with valid stars: review_id, label, user_n, user_mean, business_n, business_mean.

    ``reviews`` holds all delivered versions. Numbers and means are over the other reviews of the same user or
    business, each in the version delivered last before the review's date. A mean over none is null.
    """
    columns = ["review_id", "ingested_at", "review_date", "user_id", "business_id", "stars"]
    versions = reviews.select(*columns).dropDuplicates(["review_id", "ingested_at"])
    review = Window.partitionBy("review_id")
    versions = versions.withColumn("until", F.lead("ingested_at").over(review.orderBy("ingested_at")))
    written_at = F.max(F.when(F.col("until").isNull(), F.col("review_date"))).over(review)
    # The version of the review itself that its own date would find, if it was delivered before that date.
    own = F.max(F.when(F.col("ingested_at") < written_at, F.struct("ingested_at", "user_id", "business_id", "stars"))).over(review)
    versions = versions.withColumn("own", own).where(valid_stars())

    sides = []
    for side in ("user", "business"):
        key = F.col(f"{side}_id")
        stars = F.col("stars").cast("long")
        is_own = F.coalesce((F.col(f"own.{side}_id") == key) & valid_stars("own.stars"), F.lit(False))
        none = F.lit(None).cast("string")
        changes = [
            (F.col("ingested_at"), F.lit(1), F.lit(1), stars, none),
            (F.col("until"), F.lit(1), F.lit(-1), -stars, none),
            (F.when(F.col("until").isNull(), F.col("review_date")), F.lit(0), F.lit(0), F.lit(0), F.col("review_id")),
        ]
        for at, place, n, total, asked in changes:
            less = F.when(asked.isNotNull() & is_own, F.struct(F.lit(1).alias("n"), F.col("own.stars").cast("long").alias("total")))
            sides.append(F.struct(
                F.lit(side).alias("side"), key.alias("key"), at.alias("at"), place.alias("place"), n.cast("long").alias("n"),
                total.cast("long").alias("total"), asked.alias("asked"), F.when(asked.isNotNull(), F.col("stars")).alias("label"), less.alias("less"),
            ))
    changes = versions.select(F.inline(F.array(*sides))).where("at is not null").withColumn("day", F.to_date("at"))
    changes = written(changes, "rating-changes")

    earlier = Window.partitionBy("side", "key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("side", "key", "day").agg(F.sum("n").alias("day_n"), F.sum("total").alias("day_total"))
    days = days.select("side", "key", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("day_n", "day_total")])
    # A question comes before the changes of the same moment, as only earlier deliveries count.
    so_far = Window.partitionBy("side", "key", "day").orderBy("at", "place").rowsBetween(Window.unboundedPreceding, 0)
    sums = changes.select("*", F.sum("n").over(so_far).alias("so_far_n"), F.sum("total").over(so_far).alias("so_far_total"))
    sums = sums.where("asked is not null").join(days, ["side", "key", "day"])
    n = F.col("so_far_n") + F.col("day_n") - F.coalesce("less.n", F.lit(0))
    total = F.col("so_far_total") + F.col("day_total") - F.coalesce("less.total", F.lit(0))
    known = sums.select(F.col("asked").alias("review_id"), "label", "side", n.alias("n"), F.when(n > 0, total / n).alias("mean"))
    return known.groupBy("review_id").agg(
        F.max("label").alias("label"),
        *[F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{side}_{c}") for side in ("user", "business") for c in ("n", "mean")],
    )
