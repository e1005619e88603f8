"""Helpers for training MLlib classifiers and evaluating them on shared cross-validation folds.

Training DataFrames have `features`, a 0/1 `label` and, for cross-validation, a 1-based `fold`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.errors import DataValidationError
from viewmill.functions.columns import map_values, fill_null
from viewmill.operators.evaluation import confusion_metrics, roc_auc
from viewmill.operators.frames import project, union_all, summarise
from viewmill.session import run_concurrently
from viewmill.sources.storage import materialize

NUM_FOLDS = 5

_MAX_PARTITION_ROWS = 200_000

# Fits on the first DataFrame and returns the second with `score` and boolean `predicted` columns.
Learner = Callable[[DataFrame, DataFrame], DataFrame]


class LightweightForestModel(RandomForestClassificationModel):
    """Random forest model that skips the per-tree Python wrappers PySpark 4.1 builds on every fit and load."""

    @property
    def trees(self) -> list:
        """Return the individual decision trees.

        Unlike the cached property it overrides, this is not evaluated when parameters are listed.
        """
        return RandomForestClassificationModel.trees.func(self)

    @classmethod
    def load(cls, path: str) -> LightweightForestModel:
        """Load a saved random forest model."""
        return cls(RandomForestClassificationModel.read()._jread.load(path))


class LightweightRandomForest(RandomForestClassifier):
    """MLlib random forest classifier that produces a `LightweightForestModel`."""

    def _create_model(self, java_model) -> LightweightForestModel:
        return LightweightForestModel(java_model)


def fit_model(estimator: Estimator, rows: DataFrame) -> Model:
    """Fit a model and drop its training summary so that it can be serialised to executors.

    MLlib's training summary references the session. Spark 4.1 cannot serialise a session once an `Observation` has
    been used in it, so keeping the summary would make the model unusable for scoring.
    """
    if rows.isEmpty():
        raise DataValidationError("There are no rows to train on")
    model = estimator.copy().fit(rows)
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(rows.sparkSession._jvm.scala.Option.empty())
    return model


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble the columns into an MLlib feature vector."""
    return array_to_vector(F.array(*[feature.cast("double") for feature in features]))


def repartition_deterministically(
    rows: DataFrame, *keys: str, min_partition_rows: int = 20_000
) -> DataFrame:
    """Materialize the rows with a partitioning and sort order that depend only on the keys and row count.

    MLlib seeds its sampling per partition, so a seed reproduces a model across clusters only with a fixed layout.
    Lower `min_partition_rows` for a model that is expensive per row and is not fitted concurrently with others.
    """
    row_count = rows.count()
    num_partitions = max(
        1,
        min(row_count // min_partition_rows, 8),
        math.ceil(row_count / _MAX_PARTITION_ROWS),
    )
    return materialize(
        rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )


def compute_class_weights(rows: DataFrame, label_col: str = "label") -> dict:
    """Return balanced class weights by label, normalised to a mean of 1 over the rows."""
    class_counts = dict(rows.groupBy(label_col).count().collect())
    return {
        label: sum(class_counts.values()) / (len(class_counts) * count)
        for label, count in sorted(class_counts.items())
    }


def with_balanced_weight(rows: DataFrame) -> DataFrame:
    """Add a `weight` column with each row's class weight from `compute_class_weights`."""
    return rows.withColumn(
        "weight", map_values("label", compute_class_weights(rows), 1.0)
    )


def positive_probability() -> Column:
    """Extract the probability of label 1 from a model's output, or 0 if that label was absent from training."""
    return fill_null(F.get(vector_to_array(F.col("probability")), 1), 0.0)


def majority_learner(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Predict the training set's majority class for every row."""
    positive_rate = train.agg(F.avg("label")).collect()[0][0] or 0.0
    return project(
        rows, "*", score=F.lit(positive_rate), predicted=F.lit(positive_rate > 0.5)
    )


def make_mllib_learner(
    estimator: Estimator, class_weights: Mapping[int, float] | None = None
) -> Learner:
    """Wrap an estimator as a learner. Training rows get a `weight` column, balanced unless `class_weights` is given."""

    def fit_predict(train: DataFrame, rows: DataFrame) -> DataFrame:
        balanced_weights = compute_class_weights(train)
        if len(balanced_weights) < 2:
            return majority_learner(train, rows)
        weighted = train.withColumn(
            "weight", map_values("label", class_weights or balanced_weights)
        )
        scored = fit_model(estimator, weighted).transform(rows)
        score = (
            positive_probability()
            if "probability" in scored.columns
            else vector_to_array(F.col("rawPrediction"))[1]
        )
        return project(
            scored, *rows.columns, score=score, predicted=F.col("prediction") == 1
        )

    return fit_predict


def cross_val_predict(
    rows: DataFrame,
    learners: Mapping[str | int, Learner],
    *,
    folds: int = NUM_FOLDS,
    score_training: bool = False,
) -> DataFrame:
    """Fit every learner once per fold, concurrently, and score the held-out rows.

    The result has all input columns except `features`, plus `learner`, `held_fold`, `score` and `predicted`. With
    `score_training`, it also includes predictions for each fit's training rows.
    """

    def predict_fold(learner_name: str | int, fold: int) -> DataFrame:
        is_held_out = F.col("fold") == fold
        scored = learners[learner_name](
            rows.filter(~is_held_out),
            rows if score_training else rows.filter(is_held_out),
        )
        return materialize(
            project(
                scored.drop("features"),
                "*",
                learner=F.lit(learner_name),
                held_fold=F.lit(fold),
            )
        )

    return union_all(
        run_concurrently(
            rows.sparkSession,
            [
                partial(predict_fold, name, fold)
                for name in learners
                for fold in range(1, folds + 1)
            ],
        )
    )


def compute_fold_metrics(predictions: DataFrame) -> DataFrame:
    """Compute `rows`, `auc` and `f1` per learner, fold and split (`held_out` or not). AUC is 0.5 for a single class."""
    keys = ["learner", "held_fold", "held_out"]
    actual = F.col("label") == 1
    split_predictions = predictions.withColumn(
        "held_out", F.col("fold") == F.col("held_fold")
    )
    metrics = summarise(
        split_predictions,
        *keys,
        rows=F.count("*"),
        f1=confusion_metrics(actual, "predicted")["f1"],
    )
    return metrics.join(roc_auc(split_predictions, keys, actual, "score"), keys).fillna(
        0.5, ["auc"]
    )
