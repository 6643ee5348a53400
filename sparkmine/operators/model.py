"""Boosted regression trees on the 43 rating features: Spark ML fits each tree, this module boosts them.

The model starts from the mean label, and every tree, the first one too, moves predictions by the learning rate
times what it found in the errors left so far. Fitted trees are small and become column expressions, so both the
next errors and predictions are plain column work.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.session import cut_lineage

#: Trees after which the plan behind the errors is cut.
ROUNDS_A_PLAN = 10


def tree_expression(node) -> str:
    """SQL for a fitted tree's value, from its root node, over the array column features."""
    if node.getClass().getSimpleName() == "LeafNode":
        return f"{node.prediction()!r}D"
    split = node.split()
    left, right = tree_expression(node.leftChild()), tree_expression(node.rightChild())
    return f"IF(features[{split.featureIndex()}] <= {split.threshold()!r}D, {left}, {right})"


@dataclass
class BoostedTrees:
    """``base`` plus ``rate`` times the value of each tree; ``importances`` are those of the features, over all trees."""

    base: float
    rate: float
    trees: list[str] = field(default_factory=list)
    importances: np.ndarray | None = None

    def prediction(self) -> Column:
        return sum((F.lit(self.rate) * F.expr(t) for t in self.trees), F.lit(self.base))


def fit_rating_model(
    train: DataFrame,
    depth: int = 5,
    rate: float = 0.1,
    trees: int = 100,
    seed: int = 553,
    min_rows_per_node: int = 50,
    min_gain: float = 0.01,
) -> BoostedTrees:
    """Fit boosted trees to ``label`` from the ``features`` array column, by squared error.

    A split must keep ``min_rows_per_node`` rows on each side and lower the squared error by at
    least ``min_gain``; on weakly informative features this keeps a hundred trees from fitting
    noise, so held-out error stays at or below that of predicting the mean. Fitting ends early when
    no split is left that does: every further tree would be the same constant, close to 0.
    """
    base = float(train.agg(F.avg("label")).first()[0] or 0.0)
    learner = DecisionTreeRegressor(
        featuresCol="_vector", labelCol="_error", maxDepth=depth, seed=seed, maxBins=64,
        minInstancesPerNode=min_rows_per_node, minInfoGain=min_gain,
    )
    model, gains = BoostedTrees(base, rate), []
    rows = cut_lineage(train.select("features", array_to_vector("features").alias("_vector"), (F.col("label") - F.lit(base)).cast("double").alias("_error")))
    if rows.isEmpty():
        return model
    for i in range(1, trees + 1):
        fitted = learner.fit(rows)
        if fitted.numNodes == 1:
            break
        model.trees.append(tree_expression(fitted._call_java("rootNode")))
        gains.append(fitted.featureImportances.toArray())
        left = rows.withColumn("_error", F.col("_error") - F.lit(rate) * F.expr(model.trees[-1]))
        rows = cut_lineage(left) if i % ROUNDS_A_PLAN == 0 else left
    model.importances = np.mean(gains, axis=0) if gains else None
    return model


def model_predict(model: BoostedTrees, scoring: DataFrame, keep: list[str]) -> DataFrame:
    """Score the ``features`` array of every row; returns ``keep`` columns and ``prediction``."""
    return scoring.select(*keep, model.prediction().alias("prediction"))
