import random

import pytest
from pyspark.sql import functions as F

from sparkmine.operators.model import fit_rating_model, model_predict


def made_up_rows(spark, n=2000):
    """Made-up ratings: one feature moves them by 2, the other says nothing."""
    rng = random.Random(1)
    rows = [([float(i % 2), rng.random()], 3.0 + 2 * (i % 2) + rng.gauss(0, 0.1)) for i in range(n)]
    return spark.createDataFrame(rows, "features array<double>, label double")


def gap(model, rows):
    found = model_predict(model, rows, ["features"]).groupBy(F.col("features")[0].alias("x")).agg(F.avg("prediction").alias("p"))
    by = {r.x: r.p for r in found.collect()}
    return by[1.0] - by[0.0]


def test_every_tree_moves_predictions_by_the_rate(spark):
    rows = made_up_rows(spark)
    for trees in (1, 5):
        model = fit_rating_model(rows, trees=trees)
        assert len(model.trees) == trees
        assert gap(model, rows) == pytest.approx(2 * (1 - 0.9**trees), abs=0.03)
    assert model.importances[0] > 0.99


def test_many_trees_beat_the_mean_on_other_rows(spark):
    rows = made_up_rows(spark)
    model = fit_rating_model(rows.where("features[1] < 0.5"), trees=40)
    other = model_predict(model, rows.where("features[1] >= 0.5"), ["label"])
    assert other.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).first()[0] < 0.2
    assert 20 < len(model.trees) <= 40


def test_nothing_to_split(spark):
    rows = made_up_rows(spark, 60)
    model = fit_rating_model(rows)
    assert model.trees == [] and model_predict(model, rows, []).distinct().count() == 1
    assert fit_rating_model(rows.limit(0)).base == 0.0
