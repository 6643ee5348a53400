"""Collaborative filtering and feature builders on the worked examples."""

import random

import pytest

from compare import assert_same
from sparkmine.operators import features as feat
from sparkmine.plans import ratings as plans

NEIGHBOURS = [f"N{i}" for i in range(1, 7)]


def ratings_df(spark, drop=()):
    rows = []
    for user, r in (("a", 1.0), ("b", 3.0), ("c", 5.0)):
        rows.append((user, "T", r))
        rows += [(user, n, r) for n in NEIGHBOURS if n not in drop]
    rows += [("x", n, 5.0) for n in NEIGHBOURS if n not in drop]
    return spark.createDataFrame(rows, "user_id string, business_id string, rating double")


def test_one_hot_and_flags(spark):
    # Made-up attribute maps covering a listed value, a missing key, a null map, a null value
    # and an unlisted spelling.
    rows = [
        ("loud", 4.0, 10, 1, {"NoiseLevel": "loud", "HasTV": "True", "BikeParking": "true"}),
        ("missing", 4.0, 10, 1, {"HasTV": "False"}),
        ("nullmap", 4.0, 10, 1, None),
        ("nullvalue", 4.0, 10, 1, {"NoiseLevel": None}),
        ("upper", 4.0, 10, 1, {"NoiseLevel": "LOUD"}),
        ("empty", 4.0, 10, 1, {}),
    ]
    df = spark.createDataFrame(rows, "business_id string, stars double, review_count long, is_open int, attributes map<string,string>")
    out = {r.business_id: r for r in feat.business_features(df).collect()}
    def noise(r):
        return [r.noise_quiet, r.noise_average, r.noise_loud, r.noise_very_loud, r.noise_null]

    assert noise(out["loud"]) == [0, 0, 1, 0, 0]
    assert noise(out["missing"]) == [0, 0, 0, 0, 1]
    assert noise(out["nullmap"]) == [0, 0, 0, 0, 1]
    assert noise(out["empty"]) == [0, 0, 0, 0, 1]
    assert noise(out["nullvalue"]) == [0, 0, 0, 0, 0]
    assert noise(out["upper"]) == [0, 0, 0, 0, 0]
    assert out["loud"].has_tv == 1 and out["loud"].bike_parking == 0
    assert len(feat.FEATURE_NAMES) == 43
    assert feat.BUSINESS_DEFAULTS[:3] == [3.63, 31.797, 1.0]
    assert sum(feat.BUSINESS_DEFAULTS[3:]) == 3


def test_scoring_defaults_for_unknown_entities(spark):
    reviewers = spark.createDataFrame(
        [("u1",) + (5,) * 5 + (None,) + (1,) * 11],
        "user_id string, review_count long, useful long, funny long, cool long, fans long, average_stars double, "
        + ", ".join(f"compliment_{c} long" for c in ["hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny", "writer", "photos"]),
    )
    businesses = spark.createDataFrame([], "business_id string, stars double, review_count long, is_open int, attributes map<string,string>")
    req = spark.createDataFrame([(1, "u1", "b?"), (2, "nobody", "b?")], "request_id long, user_id string, business_id string")
    rows = {r.request_id: r.features for r in feat.scoring_rows(req, reviewers, businesses).collect()}
    assert rows[1][:6] == [5.0, 5.0, 5.0, 5.0, 5.0, 3.75]
    assert rows[2][:17] == feat.USER_DEFAULTS
    assert rows[2][17:] == feat.BUSINESS_DEFAULTS


def test_recommendations_and_hit_rates_match_their_sql(spark, sf01):
    assert_same(plans.business_recommendations_job(spark, sf01), sf01, plans.BUSINESS_RECOMMENDATIONS_SQL)
    assert_same(plans.recommendation_hit_rates_job(spark, sf01), sf01, plans.RECOMMENDATION_HIT_RATES_SQL)
