"""Poster preprocessing, augmentation and genre classification."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import SEED
from viewmill.functions.columns import explode_literals, all_not_null, seeded_uniform
from viewmill.functions.images import (
    is_valid_image,
    preprocess_image,
    extract_texture_features,
)
from viewmill.operators.frames import (
    project,
    repartition_small_scan,
    union_all,
    summarise,
)
from viewmill.operators.sampling import stratified_split
from viewmill.plans.models.genre_tagging import fit_genre_classifier
from viewmill.session import run_concurrently
from viewmill.sources.raw import load
from viewmill.sources.storage import materialize
from viewmill.sources.warehouse import Warehouse

IMAGE_SIZE = 32
MAX_ROTATION_DEGREES = 15.0
MAX_SHIFT = 0.12

# Reserved variant IDs for the original poster and for a distorted copy that is never used in training.
_PLAIN, _FIELD = -2, -1


def _load_valid_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        load(spark, data_dir, "movies").filter(is_valid_image("poster")), "movie_id"
    )


def poster_preprocessing(
    spark: SparkSession, data_dir: str, *, side: int = IMAGE_SIZE
) -> DataFrame:
    """Resize each valid poster to the model's input shape and normalise it, returning original and mirrored copies."""
    posters = _load_valid_posters(spark, data_dir).withColumn(
        "mirrored", explode_literals([False, True])
    )
    return project(
        posters,
        "movie_id",
        "mirrored",
        pixels=preprocess_image("poster", side, mirrored=F.col("mirrored")),
    )


def random_augmentation_params(
    max_degrees: float, max_shift: float, seed: int
) -> dict[str, Column]:
    """Return augmentation parameters for `preprocess_image`, determined only by the seed, `movie_id` and `variant`."""

    def signed_uniform(salt: str) -> Column:
        return 2 * seeded_uniform(seed, "movie_id", "variant", F.lit(salt)) - 1

    return {
        "mirrored": signed_uniform("mirror") < 0,
        "degrees": signed_uniform("turn") * max_degrees,
        "shift_x": signed_uniform("across") * max_shift,
        "shift_y": signed_uniform("down") * max_shift,
    }


def poster_augmentation(
    spark: SparkSession,
    data_dir: str,
    *,
    variants: int = 4,
    max_degrees: float = MAX_ROTATION_DEGREES,
    max_shift: float = MAX_SHIFT,
    side: int = IMAGE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Generate training variants of each poster with a small random rotation and shift and a 50% chance of mirroring.

    Each row includes its augmentation parameters, which depend only on the seed, `movie_id` and `variant`.
    """
    posters = _load_valid_posters(spark, data_dir).withColumn(
        "variant", explode_literals(range(variants))
    )
    aug_params = random_augmentation_params(max_degrees, max_shift, seed)
    return project(
        posters,
        "movie_id",
        "variant",
        **aug_params,
        pixels=preprocess_image("poster", side, **aug_params),
    )


def poster_genre_tagger(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    variants: int = 15,
    seed: int = SEED,
) -> DataFrame:
    """Train genre classifiers with and without augmentation, and predict on each poster and one distorted copy.

    Reports the test accuracy of both models on original and distorted posters, alongside a mean-brightness baseline.
    """
    posters = materialize(
        _load_valid_posters(spark, data_dir).select("movie_id", "genre", "poster")
    )
    splits = stratified_split(
        posters.filter(all_not_null("genre")).drop("poster"),
        "movie_id",
        "genre",
        test=0.25,
        seed=seed,
    )
    posters = materialize(
        posters.join(splits.select("movie_id", "split"), "movie_id", "left").fillna(
            "other", "split"
        )
    )
    is_train = F.col("split") == "train"
    aug_params = random_augmentation_params(MAX_ROTATION_DEGREES, MAX_SHIFT, seed)

    def featurise_variants(
        df: DataFrame, variant_ids: Iterable[int], feature_array: Column
    ) -> DataFrame:
        exploded = df.withColumn("variant", explode_literals(variant_ids))
        return materialize(
            project(
                exploded,
                "movie_id",
                "variant",
                "genre",
                "split",
                features=array_to_vector(feature_array),
            )
        )

    original_features, distorted_features = (
        extract_texture_features(
            preprocess_image("poster", IMAGE_SIZE, **params), IMAGE_SIZE
        )
        for params in ({}, aug_params)
    )
    brightness = F.aggregate(
        "poster.pixels", F.lit(0.0), lambda acc, pixel: acc + pixel
    ) / F.size("poster.pixels")
    original_df = featurise_variants(posters, [_PLAIN], original_features)
    distorted_df = featurise_variants(posters, [_FIELD], distorted_features)
    brightness_df = featurise_variants(posters, [_PLAIN], F.array(brightness / 255))
    datasets = {
        "plain": (original_df, original_df.union(distorted_df)),
        "augmented": (
            featurise_variants(
                posters.filter(is_train), range(variants), distorted_features
            ),
            original_df.union(distorted_df),
        ),
        "brightness": (brightness_df, brightness_df),
    }

    def fit_and_predict(experiment: str) -> DataFrame:
        examples_df, scoring_df = datasets[experiment]
        predict = fit_genre_classifier(
            examples_df.filter(is_train), "movie_id", "variant"
        )
        return predict(scoring_df).withColumn("training", F.lit(experiment))

    prediction_aggs = {
        name: F.max(F.when(F.col("variant") == variant, F.col("predicted_genre")))
        for name, variant in (("predicted_genre", _PLAIN), ("field_genre", _FIELD))
    }
    predictions = union_all(
        run_concurrently(
            spark, [partial(fit_and_predict, experiment) for experiment in datasets]
        )
    )
    results = materialize(
        summarise(
            predictions, "movie_id", "training", "genre", "split", **prediction_aggs
        )
    )
    accuracy = summarise(
        results.filter(F.col("split") == "test"),
        "training",
        undistorted=F.avg((F.col("predicted_genre") == F.col("genre")).cast("int")),
        distorted=F.avg((F.col("field_genre") == F.col("genre")).cast("int")),
    )
    report = {
        row.training: {name: row[name] for name in accuracy.columns[1:]}
        for row in accuracy.collect()
    }
    Warehouse(spark, warehouse).report("poster_genre_accuracy", report)
    return results.filter(F.col("training") != "brightness")
