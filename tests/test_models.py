"""Evaluate models on held-out data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, query
from tests.support.tables import (
    frame,
    get_dataset_dir,
    read_dataset_rows,
    append_table_files,
)
from viewmill.functions.images import preprocess_image
from viewmill.operators.learning import (
    LightweightRandomForest,
    feature_vector,
    fit_model,
)
from viewmill.operators.sampling import stratified_split
from viewmill.plans.models.genre_tagging import (
    genre_embedding_tagger,
    genre_text_tagger,
)
from viewmill.plans.models.posters import poster_genre_tagger
from viewmill.plans.models.viewers import VIEWING_FEATURES
from viewmill.session import create_small_df
from viewmill.streaming.scoring import stream_churn_scores

VIEWING_FEATURES_SQL = """
    SELECT user_id, sum(watch_minutes) / 60, count(DISTINCT genre), count(DISTINCT watch_started::DATE)
    FROM watch_events LEFT JOIN movies USING (movie_id)
    WHERE user_id IS NOT NULL AND watch_started IS NOT NULL AND watch_minutes BETWEEN 1 AND 300 GROUP BY user_id"""


@pytest.fixture(scope="module")
def samples(data_dir):
    return pd.DataFrame(read_dataset_rows(data_dir, "churn_samples"))


def auc(labels: pd.Series, scores: pd.Series) -> float:
    return (
        np.sign(
            scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
        ).mean()
        + 1
    ) / 2


@pytest.mark.job("churn_model_comparison")
def test_all_models_outperform_majority_baseline(run, samples):
    models = run.table.set_index("model")
    assert set(models.index) == {
        "majority",
        "logistic",
        "linear_svm",
        "tree",
        "forest",
        "boosted",
        "neural",
    }
    assert (models.scored_rows == len(samples)).all()
    assert (
        models.auc_mean["majority"] == 0.5
        and models.auc_mean.drop("majority").min() >= 0.75
    )


@pytest.mark.job("churn_learning_curve")
def test_generalization_gap_shrinks_with_more_training_data(run, samples):
    curve = run.table.sort_values("train_pct")
    np.testing.assert_allclose(
        curve.train_rows,
        np.array([30, 44, 58, 72, 86, 100]) / 100 * 0.8 * len(samples),
        rtol=0.03,
    )
    assert (
        curve.validation_auc.min() >= 0.75
        and curve.gap.iloc[0] > curve.gap.iloc[-1] > 0
    )


@pytest.mark.job("churn_train_and_score")
def test_churn_model_fits_on_train_split_only_and_streaming_matches_batch(
    spark, run, samples, data_dir
):
    users = run.table.merge(samples, on="user_id", validate="1:1")
    valid = users[users.valid]
    train = users[users.split == "train"]
    test = users[users.split == "test"]
    assert (
        len(users) == len(samples)
        and users[~users.valid].churn_probability.isna().all()
    )
    assert run.store.read("churn_rejects").count() == (~users.valid).sum() > 0
    assert (
        test.churned.value_counts() - valid.churned.value_counts() / 4
    ).abs().max() <= 1
    assert run.store.latest_report("churn_training")["auc"] == pytest.approx(
        auc(test.churned, test.churn_probability)
    )
    assert auc(test.churned, test.churn_probability) >= 0.75
    assert (valid.will_churn == (valid.churn_probability >= 0.3)).all()
    assert run.store.latest_report("churn_model")["spend"]["medians"] == pytest.approx(
        train.groupby("plan").monthly_spend_sgd.median().to_dict()
    )
    assert_same_rows(
        stream_churn_scores(spark, data_dir, run.store.root, files_per_batch=1),
        run.store.read("churn_scores"),
    )


@pytest.mark.job("churn_retention_queue")
def test_retention_queue(run, samples, data_dir):
    users = run.table.merge(samples, on="user_id")
    assert auc(users.churned, users.churn_score) >= 0.75
    assert_same_rows(
        run.store.read("retention_queue"),
        [row for row in run.rows if row.churn_score >= 0.85],
    )
    summary_sql = """
        WITH views AS (SELECT *, coalesce(nullif(genre, ''), 'other') AS kind,
                              count(*) OVER (PARTITION BY user_id, kind) AS n
                       FROM watch_events LEFT JOIN movies USING (movie_id))
        SELECT user_id, count(n), avg(watch_minutes), first(kind ORDER BY n DESC, kind),
               floor(date_diff('microsecond', max(watch_started), TIMESTAMP '2025-07-01') / 86400e6)::INTEGER
        FROM churn_samples LEFT JOIN views USING (user_id) GROUP BY user_id"""
    assert_same_rows(
        [(row.user_id, *row[4:]) for row in run.rows], query(data_dir, summary_sql)
    )


@pytest.mark.job("recursive_feature_elimination")
def test_feature_elimination_selects_informative_features(run):
    selected = run.table[run.table.selected]
    dropped = run.table[~run.table.selected]
    assert len(selected) == 8 and {"days_since_last_watch", "tenure_months"} <= set(
        selected.feature
    )
    assert selected.importance.sum() == pytest.approx(1)
    assert sorted(dropped.dropped_in_round) == list(range(1, len(dropped) + 1))


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(name, marks=pytest.mark.job(name))
        for name in ("genre_text_tagger", "genre_embedding_tagger")
    ],
)
def test_tagger_accuracy_on_held_out_titles(name, run):
    titles = run.table
    english = titles[titles.split != "other"]
    test = titles[titles.split == "test"]
    assert len(english) == ((titles.original_lang == "en") & titles.genre.notna()).sum()
    assert (
        test.genre.value_counts()
        .sub(english.genre.value_counts() / 4, fill_value=0)
        .abs()
        .max()
        <= 1
    )
    assert (
        set(titles.predicted_genre) <= set(titles.genre[titles.split == "train"])
        and titles.confidence.between(0, 1).all()
    )
    metrics = (
        run.store.read(f"{name}_quality")
        .where(F.col("audience").isin("test", "en"))
        .first()
    )
    assert metrics["accuracy"] == pytest.approx(
        (test.genre == test.predicted_genre).mean()
    )
    assert metrics["accuracy"] > 0.7


@pytest.mark.job("viewer_segments")
def test_kmeans_segments_converge_with_near_optimal_inertia(run, data_dir):
    viewers = run.table
    assert_same_rows(
        [row[:4] for row in run.rows], query(data_dir, VIEWING_FEATURES_SQL)
    )
    assert viewers.groupby("segment").watch_hours.mean().is_monotonic_increasing
    points = viewers[list(VIEWING_FEATURES)].to_numpy(float)
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels):
        return np.square(
            points[:, None]
            - [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        ).sum(axis=2)

    inertias = []
    for seed in range(10):
        labels = (
            np.square(points[:, None] - np.random.default_rng(seed).choice(points, 3))
            .sum(axis=2)
            .argmin(axis=1)
        )
        for _ in range(100):
            labels = compute_squared_distances(labels).argmin(axis=1)
        inertias.append(compute_squared_distances(labels).min(axis=1).sum())
    segment_distances = compute_squared_distances(viewers.segment.to_numpy())
    assert (segment_distances.argmin(axis=1) + 1 == viewers.segment).mean() >= 0.99
    assert segment_distances.min(axis=1).sum() <= 1.1 * min(inertias)
    elbow = run.store.latest_report("viewer_segments")["within_cluster_squares"]
    assert (
        len(elbow) == 7
        and elbow["1"] == pytest.approx(points.size)
        and elbow["7"] < elbow["3"] < elbow["1"]
    )


@pytest.mark.job("segment_plan_agreement")
def test_segments_have_low_agreement_with_subscription_plans(run):
    np.testing.assert_allclose(
        run.table.groupby("segment").segment_share.sum(), [1, 1, 1]
    )
    assert abs(run.rows[0].adjusted_rand_index) < 0.3


@pytest.mark.job("viewer_outliers")
def test_flags_viewers_with_highest_anomaly_scores(run):
    viewers = run.table.sort_values(
        ["anomaly_score", "user_id"], ascending=[False, True]
    )
    num_flagged = math.ceil(len(viewers) * 3 / 100)
    assert viewers.flagged.tolist() == [True] * num_flagged + [False] * (
        len(viewers) - num_flagged
    )
    assert (
        viewers.flagged[viewers.watch_hours.idxmax()]
        and viewers.anomaly_score.between(0, 1).all()
    )
    assert viewers.groupby(list(VIEWING_FEATURES)).anomaly_score.nunique().max() == 1


@pytest.mark.job("watch_time_forest_regression")
def test_random_forest_has_lower_mae_than_ridge(run):
    errors = run.table.set_index("model")
    assert errors.mae["forest"] < errors.mae["ridge"]


@pytest.mark.job("stratified_split_folds")
def test_splits_are_stratified_and_depend_only_on_ids_and_seed(spark, run):
    for _, users in run.table.groupby("churned"):
        assert (
            users.split.value_counts()[["test", "validation"]] - len(users) / 5
        ).abs().max() <= 1
        assert users.fold.nunique() == 5 and np.ptp(users.fold.value_counts()) <= 1
        assert (users.fold.isna() == (users.split == "test")).all()
    reversed_df = create_small_df(
        spark, [row[:2] for row in reversed(run.rows)], "user_id bigint, churned int"
    )
    same_seed_rows, other_seed_rows = (
        set(
            stratified_split(
                reversed_df, "user_id", "churned", test=0.2, validation=0.2, seed=seed
            ).collect()
        )
        for seed in (42, 43)
    )
    assert same_seed_rows == set(run.rows) != other_seed_rows


@pytest.mark.job("poster_augmentation")
def test_poster_augmentation_parameters_are_within_bounds(run):
    variants = run.table
    assert 0.4 < variants.mirrored.mean() < 0.6
    assert (
        14 < variants.degrees.abs().max() <= 15
        and 0.11 < variants[["shift_x", "shift_y"]].abs().max(axis=None) <= 0.12
    )
    assert np.stack(variants.pixels).shape == (4 * variants.movie_id.nunique(), 1024)


def test_image_flip_rotation_and_translation(spark):
    pixels = np.arange(16).reshape(4, 4) * 17
    poster_df = frame(
        spark,
        "movies",
        [{"poster": {"height": 4, "width": 4, "pixels": pixels.ravel().tolist()}}],
    )
    cases = [
        ({"mirrored": True}, pixels[:, ::-1]),
        ({"degrees": 90.0}, np.rot90(pixels, -1)),
        ({"shift_x": 0.25}, np.pad(pixels, ((0, 0), (1, 0)))[:, :4]),
    ]
    actual = poster_df.select(
        *[preprocess_image("poster", 4, **options) for options, _ in cases]
    ).first()
    np.testing.assert_allclose(
        list(actual), [expected.ravel() / 127.5 - 1 for _, expected in cases], atol=1e-8
    )


@pytest.mark.job("churn_bias_variance")
def test_model_complexity_increases_train_auc_and_eventually_overfits(run, samples):
    models = run.table.sort_values("complexity").set_index("model")
    assert (
        list(models.index) == ["stump", "tuned_forest", "deep_forest"]
        and models.train_auc.is_monotonic_increasing
    )
    assert (models.train_rows - 0.75 * len(samples)).abs().max() <= 2
    assert (
        models.gap.idxmax() == "deep_forest"
        and (models.validation_auc >= [0.65, 0.75, 0.75]).all()
    )


def test_augmented_poster_tagger_is_robust_to_distortions(spark, store):
    tags = poster_genre_tagger(spark, get_dataset_dir("sf0.1"), store.root).toPandas()
    plain, augmented = (
        tags[(tags.training == name) & (tags.split == "test")]
        for name in ("plain", "augmented")
    )
    assert len(tags) == 2 * tags.movie_id.nunique() > 2000
    report = store.latest_report("poster_genre_accuracy")
    assert report["plain"]["undistorted"] == pytest.approx(
        (plain.predicted_genre == plain.genre).mean()
    )
    assert report["augmented"]["distorted"] == pytest.approx(
        (augmented.field_genre == augmented.genre).mean()
    )
    assert (
        report["plain"]["undistorted"]
        >= 0.9
        > 0.6
        > report["brightness"]["undistorted"]
    )
    assert report["augmented"]["distorted"] >= max(0.6, report["plain"]["distorted"])


def test_taggers_meet_quality_targets_on_1000_titles(spark, store):
    genre_text_tagger(spark, get_dataset_dir("sf0.1"), store.root)
    assert (
        store.read("genre_text_tagger_quality")
        .where("audience = 'test'")
        .first()
        .macro_f1
        >= 0.85
    )
    titles = (
        genre_embedding_tagger(spark, get_dataset_dir("sf0.1"), store.root)
        .toPandas()
        .dropna(subset="genre")
    )
    assert (titles.genre == titles.predicted_genre).groupby(
        titles.split
    ).mean().min() >= 0.8


def test_all_titles_are_tagged_when_training_rows_are_capped(spark, tmp_path):
    # The descriptions are synthetic test data.
    descriptions = {"Drama": "tears grief", "Comedy": "jokes laughs"}
    movies = [
        {
            "movie_id": movie_id,
            "genre": genre,
            "original_lang": "en",
            "description": descriptions[genre],
        }
        for movie_id, genre in enumerate([*descriptions] * 50)
    ]
    tags = genre_text_tagger(
        spark, append_table_files(tmp_path, movies=movies), max_training_rows=20
    ).collect()
    assert len(tags) == 100 and all(tag.genre == tag.predicted_genre for tag in tags)


def test_stream_scoring_raises_when_warehouse_has_no_model(spark, store, data_dir):
    with pytest.raises(FileNotFoundError, match="No churn model"):
        stream_churn_scores(spark, data_dir, store.root)


def test_model_transform_works_after_session_uses_observation(spark):
    df = (
        spark.newSession()
        .range(20)
        .select(
            (F.col("id") % 2).alias("label"),
            feature_vector([F.col("id") % 2]).alias("features"),
        )
    )
    df.observe(Observation(), F.count("*")).collect()
    model = fit_model(LightweightRandomForest(numTrees=2), df)
    assert len(model.trees) == 2
    assert model.transform(df).where("prediction = label").count() == 20
