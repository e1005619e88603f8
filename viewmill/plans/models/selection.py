"""Churn model selection: model comparison, feature selection and learning curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import SEED
from viewmill.functions.columns import (
    map_values,
    fill_null,
    seeded_hash,
    seeded_uniform,
)
from viewmill.operators.binned_forests import BinnedForestConfig
from viewmill.operators.frames import project, summarise
from viewmill.operators.learning import (
    NUM_FOLDS,
    LightweightRandomForest,
    Learner,
    cross_val_predict,
    feature_vector,
    fit_model,
    repartition_deterministically,
    compute_fold_metrics,
    majority_learner,
    make_mllib_learner,
)
from viewmill.operators.ordering import with_row_number
from viewmill.operators.sampling import sample_rows, stratified_split
from viewmill.plans.features.ranking import (
    BEHAVIOUR_COLUMNS,
    behaviour_features,
    candidate_features,
)
from viewmill.session import create_small_df
from viewmill.sources.raw import load


def build_behaviour_folds(
    samples: DataFrame, seed: int, test: float = 0.0
) -> DataFrame:
    """Assemble the four behaviour features and assign stratified folds. Any test rows are assigned to fold 0."""
    splits = stratified_split(
        samples.select("user_id", "churned", *BEHAVIOUR_COLUMNS),
        "user_id",
        "churned",
        test=test,
        seed=seed,
    )
    return project(
        splits,
        "user_id",
        label="churned",
        fold=fill_null("fold", 0),
        features=feature_vector(behaviour_features().values()),
    )


def _metric_for_split(held_out: bool, metric: str) -> Column:
    return F.when(F.col("held_out") == held_out, F.col(metric))


def _balanced_forest_learner(seed: int) -> Learner:
    return make_mllib_learner(
        LightweightRandomForest(numTrees=50, maxDepth=5, weightCol="weight", seed=seed)
    )


def churn_model_comparison(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Cross-validate seven model families on the same folds.

    A training AUC far above the validation AUC indicates overfitting.
    """

    def make_scaled_learner(estimator: Estimator) -> Learner:
        scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
        return make_mllib_learner(
            Pipeline(stages=[scaler, estimator.setFeaturesCol("scaled")])
        )

    # LinearSVC and LogisticRegression standardise features internally, so they need no scaler.
    learners = {
        "boosted": make_mllib_learner(
            GBTClassifier(
                maxIter=30,
                maxDepth=3,
                stepSize=0.2,
                validationIndicatorCol="monitors_boosting",
                seed=seed,
            )
        ),
        "neural": make_scaled_learner(
            MultilayerPerceptronClassifier(
                layers=[len(BEHAVIOUR_COLUMNS), 16, 8, 2],
                maxIter=30,
                blockSize=1024,
                seed=seed,
            )
        ),
        "linear_svm": make_mllib_learner(
            LinearSVC(regParam=0.01, maxIter=20, tol=1e-4, weightCol="weight")
        ),
        "logistic": make_mllib_learner(
            LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4, weightCol="weight")
        ),
        "forest": _balanced_forest_learner(seed),
        "tree": make_mllib_learner(
            DecisionTreeClassifier(maxDepth=3, weightCol="weight", seed=seed)
        ),
        "majority": majority_learner,
    }
    samples = build_behaviour_folds(load(spark, data_dir, "churn_samples"), seed)
    # Gradient boosting uses 20% of its training rows for early stopping, never the held-out fold.
    samples = samples.withColumn(
        "monitors_boosting", seeded_uniform(seed + 1, "user_id") < 0.2
    )
    return summarise(
        compute_fold_metrics(
            cross_val_predict(
                repartition_deterministically(samples, "user_id"),
                learners,
                score_training=True,
            )
        ),
        F.col("learner").alias("model"),
        scored_rows=F.sum(_metric_for_split(True, "rows")),
        auc_mean=F.avg(_metric_for_split(True, "auc")),
        auc_stddev=F.stddev_pop(_metric_for_split(True, "auc")),
        f1_mean=F.avg(_metric_for_split(True, "f1")),
        train_auc=F.avg(_metric_for_split(False, "auc")),
    )


def churn_learning_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (30, 44, 58, 72, 86, 100),
    seed: int = SEED,
) -> DataFrame:
    """Compute a learning curve by training on increasingly large, nested subsets of each fold.

    If validation AUC is still rising at the largest size, more training data would help.
    """
    samples = build_behaviour_folds(load(spark, data_dir, "churn_samples"), seed)
    ranked = with_row_number(
        samples,
        ["fold", "label"],
        [seeded_hash(seed + 1, "user_id"), "user_id"],
        "place",
        "places",
    )
    samples = project(
        ranked,
        *samples.columns,
        joins_at_pct=100 * (F.col("place") - 0.5) / F.col("places"),
    )
    forest = _balanced_forest_learner(seed)

    def make_subset_learner(percent: int) -> Learner:
        return lambda train_df, scoring_df: forest(
            train_df.filter(F.col("joins_at_pct") <= percent), scoring_df
        )

    predictions = cross_val_predict(
        repartition_deterministically(samples, "user_id"),
        {percent: make_subset_learner(percent) for percent in percents},
        score_training=True,
    )
    in_validation_or_train = (F.col("fold") == F.col("held_fold")) | (
        F.col("joins_at_pct") <= F.col("learner")
    )
    train_auc = F.avg(_metric_for_split(False, "auc"))
    validation_auc = F.avg(_metric_for_split(True, "auc"))
    return summarise(
        compute_fold_metrics(predictions.filter(in_validation_or_train)),
        F.col("learner").alias("train_pct"),
        train_rows=F.avg(_metric_for_split(False, "rows")),
        train_auc=train_auc,
        validation_auc=validation_auc,
        validation_stddev=F.stddev_pop(_metric_for_split(True, "auc")),
        gap=train_auc - validation_auc,
    )


def churn_bias_variance(
    spark: SparkSession,
    data_dir: str,
    *,
    max_training_rows: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Compare training and cross-validated AUC across model complexities to diagnose underfitting and overfitting.

    A 25% test split is held out and left unused. The models train on all remaining rows, or on a random sample if
    `max_training_rows` is set. `train_rows` reports the number of rows used.
    """
    samples = build_behaviour_folds(
        load(spark, data_dir, "churn_samples"), seed, test=0.25
    ).filter(F.col("fold") > 0)
    samples = repartition_deterministically(
        sample_rows(samples, "user_id", max_training_rows, seed + 1), "user_id"
    )
    tuned_config = BinnedForestConfig(
        trees=389, max_depth=5, min_leaf=7, positive_weight=None, all_features=True
    )
    learners = {
        "deep_forest": BinnedForestConfig(trees=100, max_depth=30).learner(
            "user_id", seed
        ),
        "tuned_forest": tuned_config.learner("user_id", seed),
        "stump": make_mllib_learner(
            DecisionTreeClassifier(maxDepth=1, weightCol="weight", seed=seed)
        ),
    }
    # The extra fold is empty, so holding it out trains the model on the full training set.
    fold_metrics = compute_fold_metrics(
        cross_val_predict(samples, learners, folds=NUM_FOLDS + 1, score_training=True)
    )
    is_full_fit = F.col("held_fold") > NUM_FOLDS
    train_auc = F.max(F.when(is_full_fit, F.col("auc")))
    validation_auc = F.avg(_metric_for_split(True, "auc"))
    return summarise(
        fold_metrics,
        F.col("learner").alias("model"),
        map_values(
            "learner", {name: rank for rank, name in enumerate(reversed(learners), 1)}
        ).alias("complexity"),
        train_rows=F.max(F.when(is_full_fit, F.col("rows"))),
        train_auc=train_auc,
        validation_auc=validation_auc,
        validation_stddev=F.stddev_pop(_metric_for_split(True, "auc")),
        gap=train_auc - validation_auc,
    )


def recursive_feature_elimination(
    spark: SparkSession, data_dir: str, *, keep: int = 8, seed: int = SEED
) -> DataFrame:
    """Select churn features by repeatedly fitting a random forest and dropping the least important feature."""
    samples = load(spark, data_dir, "churn_samples")
    features = candidate_features(samples)
    train_df = repartition_deterministically(
        samples, "user_id", min_partition_rows=2500
    )
    forest = LightweightRandomForest(
        labelCol="churned", numTrees=100, maxDepth=5, seed=seed
    )
    dropped = []
    while True:
        model = fit_model(
            forest, train_df.withColumn("features", feature_vector(features.values()))
        )
        importances = dict(zip(features, model.featureImportances.toArray().tolist()))
        if len(features) <= keep:
            break
        dropped.append(min(reversed(importances), key=importances.get))
        del features[dropped[-1]]
    if not any(importances.values()):
        importances = dict.fromkeys(features, 1 / len(features))
    return create_small_df(
        spark,
        [(name, True, None, importance) for name, importance in importances.items()]
        + [(name, False, step, None) for step, name in enumerate(dropped, start=1)],
        "feature string, selected boolean, dropped_in_round int, importance double",
    )
