"""Rating-prediction jobs: collaborative filtering, boosted trees, and their blend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import features as feat
from sparkmine.operators.history import rating_history
from sparkmine.operators.indexing import dense_index
from sparkmine.operators.model import fit_rating_model, model_predict
from sparkmine.operators.ratings import (
    center_ratings,
    cf_predict,
    hit_rates,
    item_similarity,
    neighbor_scores,
    rating_means,
    recommend,
    rmse_by_rule,
)
from sparkmine.operators.reviews import pair_ratings, valid_stars
from sparkmine.plans.common import CURRENT_REVIEWS_SQL, PAIR_RATINGS_SQL, current, ratings, user_business
from sparkmine.session import cut_lineage
from sparkmine.sources.files import write_csv
from sparkmine.sources.tables import read_table

HOLDOUT_CUTOFF = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
HYBRID_WEIGHT = 0.9

# DuckDB pieces shared by the CF oracles. {ratings} is a query of (user_id, business_id, rating).
_CF_WEIGHTS_SQL = """
Z AS (SELECT r.user_id, r.business_id, r.rating, r.rating - m.mean AS z
      FROM R r JOIN (SELECT business_id, avg(rating) AS mean FROM R GROUP BY 1) m USING (business_id)),
P AS (SELECT a.business_id AS b1, b.business_id AS b2, count(*) AS common,
             sum(a.z * b.z) AS dot, sum(a.z * a.z) AS s1, sum(b.z * b.z) AS s2
      FROM Z a JOIN Z b ON a.user_id = b.user_id {pair_condition}
      GROUP BY 1, 2 HAVING count(*) >= 3),
W AS (SELECT b1, b2, common, dot / (1e-11 + sqrt(s1) * sqrt(s2)) AS similarity FROM P),
WW AS (SELECT b1, b2, common, similarity,
              CASE WHEN similarity < 0 THEN 0.1 * similarity ELSE 1.1 * similarity END AS weight FROM W)
"""

_CF_PREDICT_SQL = """
KU AS (SELECT user_id, avg(rating) AS um FROM R GROUP BY 1),
KI AS (SELECT business_id, avg(rating) AS im FROM R GROUP BY 1),
S AS (SELECT q.k, count(w.weight) AS n, coalesce(sum(w.weight * h.rating), 0) AS numerator,
             coalesce(sum(abs(w.weight)), 0) AS denominator
      FROM Q q JOIN R h ON h.user_id = q.user_id
      LEFT JOIN WW w ON w.b1 = q.business_id AND w.b2 = h.business_id
      WHERE q.business_id IN (SELECT business_id FROM R)
      GROUP BY q.k),
X AS (SELECT q.*, ku.um, ki.im, s.n, s.numerator, s.denominator,
             CASE WHEN ku.um IS NULL THEN 'cold_user' WHEN ki.im IS NULL THEN 'cold_item'
                  WHEN s.n < 5 THEN 'few_neighbors' WHEN s.numerator < 30 THEN 'low_numerator'
                  ELSE 'weighted' END AS rule
      FROM Q q LEFT JOIN KU ku USING (user_id) LEFT JOIN KI ki USING (business_id) LEFT JOIN S s USING (k)),
PRED AS (SELECT *, CASE rule WHEN 'cold_user' THEN 3.75 WHEN 'cold_item' THEN um
                     WHEN 'weighted' THEN numerator / denominator ELSE im END AS prediction FROM X)
"""

BUSINESS_RATING_STATS_SQL = f"SELECT business_id, avg(rating) AS mean, count(*) AS n FROM ({PAIR_RATINGS_SQL}) r GROUP BY 1"
REVIEWER_RATING_STATS_SQL = f"SELECT user_id, avg(rating) AS mean, count(*) AS n FROM ({PAIR_RATINGS_SQL}) r GROUP BY 1"
CENTERED_RATINGS_SQL = f"""
WITH R AS ({PAIR_RATINGS_SQL})
SELECT r.user_id, r.business_id, r.rating, r.rating - m.mean AS centered
FROM R r JOIN (SELECT business_id, avg(rating) AS mean FROM R GROUP BY 1) m USING (business_id)
"""
BUSINESS_SIMILARITY_SQL = (
    f"WITH R AS ({PAIR_RATINGS_SQL}), "
    + _CF_WEIGHTS_SQL.format(pair_condition="AND a.business_id < b.business_id")
    + "SELECT b1 AS business_id_1, b2 AS business_id_2, common, similarity, weight FROM WW"
)
REQUEST_NEIGHBOR_SCORES_SQL = (
    f"WITH R AS ({PAIR_RATINGS_SQL}), "
    + _CF_WEIGHTS_SQL.format(pair_condition="")
    + """,
Q AS (SELECT request_id, user_id, business_id FROM rating_requests
      WHERE user_id IN (SELECT user_id FROM R) AND business_id IN (SELECT business_id FROM R))
SELECT q.request_id, q.user_id, q.business_id, count(w.weight) AS n,
       coalesce(sum(w.weight * h.rating), 0) AS numerator, coalesce(sum(abs(w.weight)), 0) AS denominator
FROM Q q JOIN R h ON h.user_id = q.user_id LEFT JOIN WW w ON w.b1 = q.business_id AND w.b2 = h.business_id
GROUP BY 1, 2, 3
"""
)
CF_RATING_PREDICTIONS_SQL = (
    f"WITH R AS ({PAIR_RATINGS_SQL}), "
    + _CF_WEIGHTS_SQL.format(pair_condition="")
    + ", Q AS (SELECT request_id AS k, request_id, user_id, business_id FROM rating_requests), "
    + _CF_PREDICT_SQL
    + "SELECT request_id, user_id, business_id, prediction, rule FROM PRED"
)
_VALID_CURRENT_SQL = f"SELECT * FROM ({CURRENT_REVIEWS_SQL}) c WHERE stars IN (1, 2, 3, 4, 5)"
CF_HOLDOUT_RMSE_SQL = (
    f"""WITH V AS ({_VALID_CURRENT_SQL}),
R AS (SELECT user_id, business_id, avg(stars) AS rating FROM V WHERE review_date < TIMESTAMPTZ '2021-01-01 00:00:00+00' GROUP BY 1, 2),
T AS (SELECT user_id, business_id, avg(stars) AS truth FROM V WHERE review_date >= TIMESTAMPTZ '2021-01-01 00:00:00+00' GROUP BY 1, 2), """
    + _CF_WEIGHTS_SQL.format(pair_condition="")
    + ", Q AS (SELECT user_id || chr(31) || business_id AS k, user_id, business_id, truth FROM T), "
    + _CF_PREDICT_SQL
    + """SELECT rule, count(*) AS n, sqrt(avg((prediction - truth) ^ 2)) AS rmse FROM PRED GROUP BY rule
UNION ALL SELECT 'all', count(*), sqrt(avg((prediction - truth) ^ 2)) FROM PRED"""
)
_RECOMMEND_SQL = """
S AS (SELECT h.user_id, w.b1 AS business_id, count(*) AS n, sum(w.weight * h.rating) AS numerator, sum(abs(w.weight)) AS denominator
      FROM R h JOIN WW w ON w.b2 = h.business_id GROUP BY 1, 2),
REC AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(numerator / denominator, 10) DESC, business_id) AS INT) AS rank,
               business_id, numerator / denominator AS prediction
        FROM S WHERE n >= 5 AND numerator >= 30 AND (user_id, business_id) NOT IN (SELECT (user_id, business_id) FROM C)
        QUALIFY rank <= 10)
"""
BUSINESS_RECOMMENDATIONS_SQL = (
    f"WITH C AS ({CURRENT_REVIEWS_SQL}), R AS ({PAIR_RATINGS_SQL}), " + _CF_WEIGHTS_SQL.format(pair_condition="") + f", {_RECOMMEND_SQL} SELECT * FROM REC"
)
RECOMMENDATION_HIT_RATES_SQL = (
    f"""WITH A AS ({CURRENT_REVIEWS_SQL}), C AS (SELECT * FROM A WHERE review_date < TIMESTAMPTZ '2021-01-01 00:00:00+00'),
R AS (SELECT user_id, business_id, avg(stars) AS rating FROM C WHERE stars IN (1, 2, 3, 4, 5) GROUP BY 1, 2), """
    + _CF_WEIGHTS_SQL.format(pair_condition="")
    + f""", {_RECOMMEND_SQL},
L AS (SELECT user_id, business_id FROM A EXCEPT SELECT user_id, business_id FROM C),
U AS (SELECT DISTINCT user_id FROM REC WHERE user_id IN (SELECT user_id FROM L)),
H AS (SELECT r.rank, l.user_id IS NOT NULL AS hit FROM REC r LEFT JOIN L l USING (user_id, business_id) WHERE r.user_id IN (SELECT user_id FROM U))
SELECT CAST(k AS INT) AS k, (SELECT count(*) FROM U) AS users, count(*) AS shown, count(*) FILTER (WHERE hit) AS hits,
       count(*) FILTER (WHERE hit) / count(*) AS precision,
       count(*) FILTER (WHERE hit) / (SELECT count(*) FROM L WHERE user_id IN (SELECT user_id FROM U)) AS recall
FROM range(1, 11) g(k) JOIN H ON rank <= k GROUP BY k"""
)
DENSE_BUSINESS_INDEX_SQL = f"""
SELECT business_id, row_number() OVER (ORDER BY business_id) - 1 AS idx
FROM (SELECT DISTINCT business_id FROM ({CURRENT_REVIEWS_SQL}) c) b
"""
REVIEWER_FEATURES_SQL = "SELECT user_id, " + ", ".join(
    ("coalesce(CAST(average_stars AS DOUBLE), 3.75) AS average_stars" if c == "average_stars" else f"CAST({c} AS DOUBLE) AS {c}")
    for c in feat.USER_FEATURES
) + " FROM reviewers"


def _duck_flag(key: str) -> str:
    return f"CAST(coalesce(element_at(attributes, '{key}')[1] = 'True', false) AS INTEGER)"


def _duck_onehot(prefix: str, key: str, values: list[str]) -> list[str]:
    out = [f"CAST(coalesce(element_at(attributes, '{key}')[1] = '{v}', false) AS INTEGER) AS {prefix}_{v}" for v in values]
    out.append(f"CAST(attributes IS NULL OR NOT list_contains(map_keys(attributes), '{key}') AS INTEGER) AS {prefix}_null")
    return out


BUSINESS_FEATURES_SQL = "SELECT business_id, CAST(stars AS DOUBLE) AS stars, CAST(review_count AS DOUBLE) AS review_count, CAST(is_open AS DOUBLE) AS is_open, " + ", ".join(
    [f"{_duck_flag(k)} AS {c}" for c, k in feat.FLAGS_A]
    + _duck_onehot(*feat.NOISE)
    + _duck_onehot(*feat.ATTIRE)
    + [f"{_duck_flag(k)} AS {c}" for c, k in feat.FLAGS_B]
    + _duck_onehot(*feat.PRICE)
    + [f"{_duck_flag(k)} AS {c}" for c, k in feat.FLAGS_C]
) + " FROM businesses"
RATING_TRAINING_SET_SQL = f"""
WITH U AS ({REVIEWER_FEATURES_SQL}), B AS ({BUSINESS_FEATURES_SQL})
SELECT v.review_id, v.user_id, v.business_id, v.stars AS label,
       [{", ".join(f"CAST(u.{c} AS DOUBLE)" for c in feat.USER_FEATURES)}, {", ".join(f"CAST(b.{c} AS DOUBLE)" for c in feat.BUSINESS_FEATURES)}] AS features
FROM ({_VALID_CURRENT_SQL}) v JOIN U u USING (user_id) JOIN B b USING (business_id)
"""
RATING_SCORING_SET_SQL = f"""
WITH U AS ({REVIEWER_FEATURES_SQL}), B AS ({BUSINESS_FEATURES_SQL})
SELECT q.request_id, q.user_id, q.business_id,
       [{", ".join(f"CASE WHEN u.user_id IS NULL THEN {d} ELSE CAST(u.{c} AS DOUBLE) END" for c, d in zip(feat.USER_FEATURES, feat.USER_DEFAULTS))},
        {", ".join(f"CASE WHEN b.business_id IS NULL THEN {d} ELSE CAST(b.{c} AS DOUBLE) END" for c, d in zip(feat.BUSINESS_FEATURES, feat.BUSINESS_DEFAULTS))}] AS features
FROM rating_requests q LEFT JOIN U u USING (user_id) LEFT JOIN B b USING (business_id)
"""


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_requests").select("request_id", "user_id", "business_id")


def business_rating_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_means(ratings(spark, folder), "business_id")


def reviewer_rating_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_means(ratings(spark, folder), "user_id")


def centered_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return center_ratings(ratings(spark, folder)).select("user_id", "business_id", "rating", "centered")


def business_similarity_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_similarity(ratings(spark, folder))


def request_neighbor_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return neighbor_scores(ratings(spark, folder), _requests(spark, folder), ["request_id"])


def cf_rating_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    return cf_predict(ratings(spark, folder), _requests(spark, folder), ["request_id"]).select(
        "request_id", "user_id", "business_id", "prediction", "rule"
    )


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Headed CSV user_id, business_id, prediction in request order."""
    write_csv(predictions, path, ["user_id", "business_id", "prediction"], ["request_id"])


_KNOWN_RATINGS_SQL = """
SELECT t.review_id, count(*) AS n, avg(v.stars) AS mean FROM t JOIN v
ON v.{side}_id = t.{side}_id AND v.review_id <> t.review_id AND v.ingested_at < t.review_date AND coalesce(v.until >= t.review_date, true)
WHERE v.stars IN (1, 2, 3, 4, 5) GROUP BY 1
"""
# DuckDB: the other ratings known of each review's user and business when it was written.
RATING_HISTORY_FEATURES_SQL = f"""
WITH d AS (SELECT DISTINCT review_id, ingested_at, review_date, user_id, business_id, stars FROM reviews),
v AS (SELECT *, lead(ingested_at) OVER (PARTITION BY review_id ORDER BY ingested_at) AS until FROM d),
t AS (SELECT * FROM v WHERE until IS NULL AND stars IN (1, 2, 3, 4, 5)),
u AS ({_KNOWN_RATINGS_SQL.format(side="user")}), b AS ({_KNOWN_RATINGS_SQL.format(side="business")})
SELECT review_id, stars AS label, coalesce(u.n, 0) AS user_n, u.mean AS user_mean, coalesce(b.n, 0) AS business_n, b.mean AS business_mean
FROM t LEFT JOIN u USING (review_id) LEFT JOIN b USING (review_id)
"""


def rating_history_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each review's stars with the ratings known of its user and business when it was written."""
    return rating_history(read_table(spark, folder, "reviews"))


def _split_valid(spark: SparkSession, folder: str):
    cur = current(spark, folder, ["review_id", "user_id", "business_id", "stars", "review_date"])
    valid = cur.where(valid_stars())
    before = valid.where(F.col("review_date") < F.lit(HOLDOUT_CUTOFF))
    after = valid.where(F.col("review_date") >= F.lit(HOLDOUT_CUTOFF))
    return valid, before, after


def cf_holdout_rmse_job(spark: SparkSession, folder: str) -> DataFrame:
    """CF trained before the cutoff, scored on the distinct pairs reviewed on or after it."""
    _, before, after = _split_valid(spark, folder)
    train = pair_ratings(before)
    test = after.groupBy("user_id", "business_id").agg(F.avg("stars").alias("truth"))
    predicted = cf_predict(train, test, ["user_id", "business_id"])
    return rmse_by_rule(predicted)


def business_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten businesses for each reviewer that they haven't reviewed and are predicted to rate highest."""
    return recommend(ratings(spark, folder), user_business(spark, folder))


def recommendation_hit_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often recommendations made at the cutoff name a business that the reviewer then reviews."""
    reviewed = current(spark, folder, ["review_id", "user_id", "business_id", "stars", "review_date"])
    before = reviewed.where(F.col("review_date") < F.lit(HOLDOUT_CUTOFF))
    pairs = before.select("user_id", "business_id").distinct()
    after = reviewed.where(F.col("review_date") >= F.lit(HOLDOUT_CUTOFF)).select("user_id", "business_id").distinct()
    recommended = cut_lineage(recommend(pair_ratings(before), pairs))
    return hit_rates(recommended, after.join(pairs, ["user_id", "business_id"], "left_anti"))


def dense_business_index_job(spark: SparkSession, folder: str) -> DataFrame:
    ids = current(spark, folder, ["review_id", "business_id"]).select("business_id").distinct()
    return dense_index(ids, ["business_id"], index_col="idx")


def reviewer_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return feat.reviewer_features(read_table(spark, folder, "reviewers"))


def business_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return feat.business_features(read_table(spark, folder, "businesses"))


def _training(spark: SparkSession, folder: str, valid: DataFrame) -> DataFrame:
    return feat.training_rows(valid, read_table(spark, folder, "reviewers"), read_table(spark, folder, "businesses"))


def rating_training_set_job(spark: SparkSession, folder: str) -> DataFrame:
    valid, _, _ = _split_valid(spark, folder)
    return _training(spark, folder, valid.drop("review_date"))


def rating_scoring_set_job(spark: SparkSession, folder: str) -> DataFrame:
    return feat.scoring_rows(
        _requests(spark, folder), read_table(spark, folder, "reviewers"), read_table(spark, folder, "businesses")
    )


def rating_model_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the trees on all training rows; returns each feature's importance and the training RMSE."""
    train = rating_training_set_job(spark, folder).cache()
    model = fit_rating_model(train)
    fitted = model_predict(model, train, ["label"])
    rmse = fitted.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).first()[0]
    importances = [0.0] * len(feat.FEATURE_NAMES) if model.importances is None else model.importances.tolist()
    rows = [(i, name, importances[i], len(model.trees), float(rmse)) for i, name in enumerate(feat.FEATURE_NAMES)]
    return spark.createDataFrame(rows, "feature_index int, feature string, importance double, trees int, train_rmse double")


def model_rating_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    train = rating_training_set_job(spark, folder).cache()
    model = fit_rating_model(train)
    return model_predict(model, rating_scoring_set_job(spark, folder), ["request_id", "user_id", "business_id"])


def model_holdout_rmse_job(spark: SparkSession, folder: str) -> DataFrame:
    valid, _, _ = _split_valid(spark, folder)
    rows = _training(spark, folder, valid).cache()
    train = rows.where(F.col("review_date") < F.lit(HOLDOUT_CUTOFF))
    test = rows.where(F.col("review_date") >= F.lit(HOLDOUT_CUTOFF))
    model = fit_rating_model(train)
    mean_label = train.agg(F.avg("label")).first()[0]
    scored = model_predict(model, test, ["label"])
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(mean_label) - F.col("label")) ** 2)).alias("baseline_rmse"),
    )


def hybrid_rating_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    model_scores = model_rating_predictions_job(spark, folder).select(
        "request_id", F.col("prediction").alias("model_prediction")
    )
    cf_scores = cf_rating_predictions_job(spark, folder).select(
        "request_id", "user_id", "business_id", F.col("prediction").alias("cf_prediction")
    )
    return cf_scores.join(model_scores, "request_id").select(
        "request_id", "user_id", "business_id", "model_prediction", "cf_prediction",
        (F.lit(HYBRID_WEIGHT) * F.col("model_prediction") + F.lit(1 - HYBRID_WEIGHT) * F.col("cf_prediction")).alias("prediction"),
    )


def hybrid_holdout_rmse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both parts learn from valid reviews before the cutoff; test rows are training rows after it."""
    valid, before, _ = _split_valid(spark, folder)
    rows = _training(spark, folder, valid).cache()
    train = rows.where(F.col("review_date") < F.lit(HOLDOUT_CUTOFF))
    test = rows.where(F.col("review_date") >= F.lit(HOLDOUT_CUTOFF))
    model = fit_rating_model(train)
    mean_label = train.agg(F.avg("label")).first()[0]
    tree = model_predict(model, test, ["review_id", "user_id", "business_id", "label"])
    cf = cf_predict(pair_ratings(before), tree, ["review_id"]).select(
        "review_id", F.col("prediction").alias("cf_prediction")
    )
    blended = tree.join(cf, "review_id").withColumn(
        "blend", F.lit(HYBRID_WEIGHT) * F.col("prediction") + F.lit(1 - HYBRID_WEIGHT) * F.col("cf_prediction")
    )
    return blended.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((F.col("blend") - F.col("label")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("cf_prediction") - F.col("label")) ** 2)).alias("cf_rmse"),
        F.sqrt(F.avg((F.lit(mean_label) - F.col("label")) ** 2)).alias("baseline_rmse"),
    )
