"""The production churn model: training, persistence, scoring and the retention queue."""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import COUNTRIES, PLANS, REPORTING_DATE, SEED
from viewmill.errors import DataValidationError
from viewmill.functions.columns import (
    first_matching_label,
    is_one_of,
    is_true,
    fill_null,
    seeded_hash,
)
from viewmill.functions.timestamps import elapsed_time, timestamp_literal
from viewmill.operators.evaluation import confusion_metrics, log_loss, roc_auc
from viewmill.operators.frames import (
    project,
    repartition_small_scan,
    summarise,
    collect_aggregates,
)
from viewmill.operators.learning import (
    NUM_FOLDS,
    LightweightRandomForest,
    LightweightForestModel,
    cross_val_predict,
    feature_vector,
    fit_model,
    repartition_deterministically,
    make_mllib_learner,
    positive_probability,
    with_balanced_weight,
)
from viewmill.operators.reshaping import mode_per_group
from viewmill.operators.sampling import stratified_split
from viewmill.plans.features.preparation import TENURE_BUCKETS, SpendCleaningParams
from viewmill.plans.features.ranking import behaviour_features, engagement_score
from viewmill.sources.raw import load, load_many
from viewmill.sources.storage import materialize, stage
from viewmill.sources.warehouse import Warehouse

# The largest value that the model accepts for each input; none may be negative.
INPUT_LIMITS = {
    "tenure_months": 120,
    "watch_minutes_avg": 1000,
    "days_since_last_watch": 365,
    "support_tickets_count": 50,
}
SPEND_LIMIT = 200

# A false negative (a missed churner) costs more than a false positive, so the threshold is well below 0.5.
DECISION_THRESHOLD = 0.3
HIGH_RISK_THRESHOLD = 0.85


def rejection_reason() -> Column:
    """Return the name of the first input column that fails validation, or null if the row is valid."""
    return first_matching_label(
        {
            "country": ~is_one_of("country", COUNTRIES),
            "plan": ~is_one_of("plan", PLANS),
            **{
                name: ~is_true(F.col(name).between(0, limit))
                for name, limit in INPUT_LIMITS.items()
            },
            "monthly_spend_sgd": ~F.col("monthly_spend_sgd").between(0, SPEND_LIMIT),
        }
    )


def churn_features(spend_params: SpendCleaningParams) -> dict[str, Column]:
    """Return the feature expressions, shared by training and scoring to prevent training-serving skew."""
    return {
        **behaviour_features(),
        "monthly_spend_sgd": fill_null(spend_params.capped(), 0.0),
        "engagement_score": engagement_score(),
        "country_TH": F.col("country") == "TH",
        "country_VN": F.col("country") == "VN",
        "tenure_established": F.col("tenure_months").between(
            *TENURE_BUCKETS["established"]
        ),
    }


def _build_churn_forest(num_trees: int, seed: int) -> LightweightRandomForest:
    return LightweightRandomForest(
        numTrees=num_trees,
        maxDepth=5,
        minInstancesPerNode=7,
        weightCol="weight",
        seed=seed,
    )


@dataclass(frozen=True)
class ChurnModel:
    """A fitted random forest with its preprocessing parameters and metadata."""

    forest: LightweightForestModel
    spend: SpendCleaningParams
    feature_order: list[str]
    threshold: float
    version: str

    @classmethod
    def fit(
        cls, train: DataFrame, num_trees: int = 389, seed: int = SEED
    ) -> ChurnModel:
        """Fit the spend cleaning parameters and a class-balanced random forest on valid training rows."""
        spend_params = SpendCleaningParams.fit(train)
        features = churn_features(spend_params)
        train_df = project(
            train,
            "user_id",
            label="churned",
            features=feature_vector(features.values()),
        )
        train_df = with_balanced_weight(
            repartition_deterministically(train_df, "user_id", min_partition_rows=1500)
        )
        forest = fit_model(_build_churn_forest(num_trees, seed), train_df)
        return cls(
            forest,
            spend_params,
            list(features),
            DECISION_THRESHOLD,
            uuid.uuid4().hex[:12],
        )

    def save(self, store: Warehouse) -> None:
        """Save this model version. Metadata is written last, so `load` never finds a partially saved model."""
        self.forest.save(f"{store.root}/models/churn/{self.version}")
        metadata = {
            "spend": asdict(self.spend),
            "feature_order": self.feature_order,
            "threshold": self.threshold,
            "version": self.version,
        }
        store.report("churn_model", metadata)

    @classmethod
    def load(cls, store: Warehouse) -> ChurnModel:
        """Load the most recently saved model version."""
        metadata = store.latest_report("churn_model")
        if metadata is None:
            raise FileNotFoundError(f"No churn model has been saved in {store.root}")
        forest = LightweightForestModel.load(
            f"{store.root}/models/churn/{metadata['version']}"
        )
        return cls(
            forest, **{**metadata, "spend": SpendCleaningParams(**metadata["spend"])}
        )

    def score(
        self, valid_df: DataFrame, output_col: str = "churn_probability"
    ) -> DataFrame:
        """Add the predicted churn probability to validated rows as `output_col`."""
        features = churn_features(self.spend)
        features_df = valid_df.withColumn(
            "features", feature_vector(features[name] for name in self.feature_order)
        )
        return project(
            self.forest.transform(features_df),
            *valid_df.columns,
            **{output_col: positive_probability()},
        )


def train_churn_model(
    samples: DataFrame, store: Warehouse, seed: int = SEED
) -> DataFrame:
    """Train on 75% of the valid rows, report test metrics on the rest and save the model.

    Returns each valid user's `split` and, for test rows, the `trained_probability` predicted before saving.
    """
    valid_df = samples.filter(rejection_reason().isNull())
    split_df = stage(
        stratified_split(valid_df, "user_id", "churned", test=0.25, seed=seed)
    )
    train, test = (
        split_df.filter(F.col("split") == split_name)
        for split_name in ("train", "test")
    )
    model = ChurnModel.fit(train, seed=seed)
    scored = materialize(
        model.score(repartition_small_scan(test, "user_id"), "trained_probability")
    )

    churned = F.col("churned") == 1
    probability = F.col("trained_probability")
    report = collect_aggregates(
        scored,
        **confusion_metrics(churned, probability >= model.threshold),
        log_loss=log_loss(churned, probability),
    )
    report["auc"] = roc_auc(scored, [], churned, "trained_probability").first().auc
    report["feature_importances"] = dict(
        zip(model.feature_order, model.forest.featureImportances.toArray().tolist())
    )
    model.save(store)
    store.report("churn_training", {"version": model.version, **report})
    return scored.unionByName(train, allowMissingColumns=True).select(
        "user_id", "split", "trained_probability"
    )


def score_users(samples: DataFrame, store: Warehouse) -> DataFrame:
    """Score valid rows with the saved model and publish the scores. Quarantine invalid rows with a rejection reason."""
    model = ChurnModel.load(store)
    flagged_df = samples.withColumn("reason", rejection_reason())
    store.publish("churn_rejects", flagged_df.filter(F.col("reason").isNotNull()))
    scored = model.score(
        repartition_small_scan(flagged_df.filter(F.col("reason").isNull()), "user_id")
    )
    scores = store.publish(
        "churn_scores",
        project(
            scored,
            "user_id",
            "churn_probability",
            will_churn=F.col("churn_probability") >= model.threshold,
        ),
    )
    summary = collect_aggregates(
        scores,
        scored=F.count("*"),
        flagged_rate=F.avg(F.col("will_churn").cast("int")),
        mean_probability=F.avg("churn_probability"),
    )
    store.report("churn_scoring", {"version": model.version, **summary})
    return scores


def churn_train_and_score(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    seed: int = SEED,
) -> DataFrame:
    """Train, save and reload the churn model, score every valid user, and check that test set scores are unchanged."""
    samples = load(spark, data_dir, "churn_samples")
    store = Warehouse(spark, warehouse)
    scored = train_churn_model(samples, store, seed).join(
        score_users(samples, store), "user_id"
    )
    if mismatch_count := scored.filter(
        F.abs(F.col("trained_probability") - F.col("churn_probability")) > 1e-9
    ).count():
        raise DataValidationError(
            f"The reloaded model disagrees with the trained one on {mismatch_count} users"
        )
    return (
        samples.select("user_id")
        .join(scored, "user_id", "left")
        .select(
            "user_id",
            F.col("split").isNotNull().alias("valid"),
            "split",
            "churn_probability",
            "will_churn",
        )
    )


def summarise_user_viewing(
    events: DataFrame, movies: DataFrame, as_of: date | datetime | str
) -> DataFrame:
    """Return each user's session count, mean watch minutes, most watched genre and whole days since last watching."""
    activity = summarise(
        events,
        "user_id",
        sessions=F.count("*"),
        avg_minutes=F.avg("watch_minutes"),
        days_since_last_watch=F.floor(
            elapsed_time(
                F.max("watch_started"), timestamp_literal(as_of), timedelta(days=1)
            )
        ).cast("int"),
    )
    genres = project(
        events.join(movies, "movie_id", "left"),
        "user_id",
        top_genre=fill_null(F.nullif("genre", F.lit("")), "other"),
    )
    return activity.join(mode_per_group(genres, ["user_id"], "top_genre"), "user_id")


def churn_retention_queue(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    as_of: date | datetime | str = REPORTING_DATE,
    seed: int = SEED,
) -> DataFrame:
    """Return each user's churn score and viewing summary, and publish high-risk users to the retention queue.

    Scores are out-of-fold predictions, so each comes from a forest not trained on that user. Folds are assigned by
    hashing `user_id`, which keeps them independent of the label.
    """
    samples, events, movies = load_many(
        spark, data_dir, "churn_samples", "watch_events", "movies"
    )
    features_df = project(
        samples,
        "user_id",
        "plan",
        label="churned",
        fold=F.pmod(seeded_hash(seed, "user_id"), F.lit(NUM_FOLDS)) + 1,
        features=feature_vector(
            churn_features(SpendCleaningParams.fit(samples)).values()
        ),
    )
    forest = make_mllib_learner(_build_churn_forest(100, seed))
    scores = cross_val_predict(
        repartition_deterministically(features_df, "user_id"), {"forest": forest}
    )
    profiles = materialize(
        project(
            scores.join(
                summarise_user_viewing(events, movies, as_of), "user_id", "left"
            ),
            "user_id",
            "plan",
            churn_score="score",
            high_risk=F.col("score") >= HIGH_RISK_THRESHOLD,
            sessions=fill_null("sessions", 0),
            avg_minutes="avg_minutes",
            top_genre="top_genre",
            days_since_last_watch="days_since_last_watch",
        )
    )
    Warehouse(spark, warehouse).publish("retention_queue", profiles.filter("high_risk"))
    return profiles
