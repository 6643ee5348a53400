"""The 43 model features: 17 from a reviewer profile and 26 from a business's fields and raw
attribute map, plus the defaults used for users or businesses that are not known.

Attribute values are raw text. A flag is 1 only for the exact value 'True'. A one-hot group has
one slot per listed value and a ``_null`` slot that is 1 when the key is absent or the map is
null or empty; a key present with a null or unlisted value leaves every slot 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reviewer profile fields, in the model's order.
USER_FEATURES = [
    "review_count", "useful", "funny", "cool", "fans", "average_stars",
    "compliment_hot", "compliment_more", "compliment_profile", "compliment_cute", "compliment_list",
    "compliment_note", "compliment_plain", "compliment_cool", "compliment_funny", "compliment_writer",
    "compliment_photos",
]
# Defaults for a user with no profile, in the same order.
USER_DEFAULTS = [1.0, 0.0, 0.0, 0.0, 0.0, 3.75] + [0.0] * 11

# Flags: output column and the attribute key it reads.
FLAGS_A = [
    ("bike_parking", "BikeParking"),
    ("accepts_credit_cards", "BusinessAcceptsCreditCards"),
    ("good_for_kids", "GoodForKids"),
    ("has_tv", "HasTV"),
]
FLAGS_B = [
    ("outdoor_seating", "OutdoorSeating"),
    ("delivery", "RestaurantsDelivery"),
    ("good_for_groups", "RestaurantsGoodForGroups"),
]
FLAGS_C = [
    ("reservations", "RestaurantsReservations"),
    ("take_out", "RestaurantsTakeOut"),
]
# One-hot groups: output prefix, attribute key and the listed values.
NOISE = ("noise", "NoiseLevel", ["quiet", "average", "loud", "very_loud"])
ATTIRE = ("attire", "RestaurantsAttire", ["casual", "formal", "dressy"])
PRICE = ("price", "RestaurantsPriceRange2", ["1", "2", "3", "4"])

# Defaults for a business with no row: stars, review_count, is_open.
BUSINESS_NUMBER_DEFAULTS = [3.63, 31.797, 1.0]


def _onehot_columns(prefix: str, values: list[str]) -> list[str]:
    return [f"{prefix}_{v}" for v in values] + [f"{prefix}_null"]


BUSINESS_FEATURES = (
    ["stars", "review_count", "is_open"]
    + [c for c, _ in FLAGS_A]
    + _onehot_columns(NOISE[0], NOISE[2])
    + _onehot_columns(ATTIRE[0], ATTIRE[2])
    + [c for c, _ in FLAGS_B]
    + _onehot_columns(PRICE[0], PRICE[2])
    + [c for c, _ in FLAGS_C]
)


def _business_default(col: str) -> float:
    if col in ("stars", "review_count", "is_open"):
        return BUSINESS_NUMBER_DEFAULTS[["stars", "review_count", "is_open"].index(col)]
    return 1.0 if col.endswith("_null") else 0.0


BUSINESS_DEFAULTS = [_business_default(c) for c in BUSINESS_FEATURES]
FEATURE_NAMES = USER_FEATURES + BUSINESS_FEATURES


def reviewer_features(reviewers: DataFrame) -> DataFrame:
    """user_id and the 17 profile features as doubles; a null average_stars becomes 3.75."""
    cols = [
        (F.coalesce(F.col(c).cast("double"), F.lit(3.75)) if c == "average_stars" else F.col(c).cast("double")).alias(c)
        for c in USER_FEATURES
    ]
    return reviewers.select("user_id", *cols)


def _flag(key: str) -> Column:
    return F.coalesce(F.try_element_at(F.col("attributes"), F.lit(key)) == F.lit("True"), F.lit(False)).cast("int")


def _onehot(prefix: str, key: str, values: list[str]) -> list[Column]:
    value = F.try_element_at(F.col("attributes"), F.lit(key))
    slots = [F.coalesce(value == F.lit(v), F.lit(False)).cast("int").alias(f"{prefix}_{v}") for v in values]
    absent = F.col("attributes").isNull() | ~F.map_contains_key(F.col("attributes"), F.lit(key))
    return slots + [absent.cast("int").alias(f"{prefix}_null")]


def business_features(businesses: DataFrame) -> DataFrame:
    """business_id and the 26 business features (numbers as double, flags and slots as int)."""
    return businesses.select(
        "business_id",
        F.col("stars").cast("double").alias("stars"),
        F.col("review_count").cast("double").alias("review_count"),
        F.col("is_open").cast("double").alias("is_open"),
        *[_flag(k).alias(c) for c, k in FLAGS_A],
        *_onehot(*NOISE),
        *_onehot(*ATTIRE),
        *[_flag(k).alias(c) for c, k in FLAGS_B],
        *_onehot(*PRICE),
        *[_flag(k).alias(c) for c, k in FLAGS_C],
    )


def _user_side(reviewers: DataFrame) -> DataFrame:
    f = reviewer_features(reviewers)
    return f.select("user_id", F.lit(True).alias("_known_user"), *[F.col(c).alias(f"u_{c}") for c in USER_FEATURES])


def _business_side(businesses: DataFrame) -> DataFrame:
    f = business_features(businesses)
    return f.select(
        "business_id", F.lit(True).alias("_known_business"), *[F.col(c).alias(f"b_{c}") for c in BUSINESS_FEATURES]
    )


def feature_vector(defaults: bool = False) -> Column:
    """The 43 joined features as array<double>; with ``defaults``, unknown entities take the defaults."""
    parts = []
    for c, d in zip(USER_FEATURES, USER_DEFAULTS):
        v = F.col(f"u_{c}").cast("double")
        parts.append(F.when(F.col("_known_user").isNull(), F.lit(d)).otherwise(v) if defaults else v)
    for c, d in zip(BUSINESS_FEATURES, BUSINESS_DEFAULTS):
        v = F.col(f"b_{c}").cast("double")
        parts.append(F.when(F.col("_known_business").isNull(), F.lit(d)).otherwise(v) if defaults else v)
    return F.array(*parts)


def training_rows(valid: DataFrame, reviewers: DataFrame, businesses: DataFrame) -> DataFrame:
    """review_id, user_id, business_id, label, features for reviews whose user and business are known.

    A ``review_date`` column, when present, is carried along for time splits.
    """
    extra = [c for c in ("review_date",) if c in valid.columns]
    return (
        valid.select("review_id", "user_id", "business_id", F.col("stars").alias("label"), *extra)
        .join(_user_side(reviewers), "user_id")
        .join(_business_side(businesses), "business_id")
        .select("review_id", "user_id", "business_id", "label", feature_vector().alias("features"), *extra)
    )


def scoring_rows(requests: DataFrame, reviewers: DataFrame, businesses: DataFrame) -> DataFrame:
    """request_id, user_id, business_id, features; unknown users or businesses get the defaults."""
    return (
        requests.select("request_id", "user_id", "business_id")
        .join(_user_side(reviewers), "user_id", "left")
        .join(_business_side(businesses), "business_id", "left")
        .select("request_id", "user_id", "business_id", feature_vector(defaults=True).alias("features"))
    )
