"""Genre classifiers trained on English titles and applied to the whole catalogue."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import NGram, StopWordsRemover
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import EMBEDDING_DIMENSIONS, SEED
from viewmill.functions.columns import (
    is_true,
    non_null_elements,
    map_values,
    fill_null,
    fill_unknown,
    all_not_null,
    record,
)
from viewmill.functions.vectors import has_direction, unit_length
from viewmill.operators.encoding import get_category_levels
from viewmill.operators.evaluation import per_class_metrics, overall_class_metrics
from viewmill.operators.frames import project, summarise
from viewmill.operators.joins import with_membership_flag
from viewmill.operators.learning import (
    fit_model,
    repartition_deterministically,
    with_balanced_weight,
)
from viewmill.operators.ordering import with_row_number
from viewmill.operators.sampling import sample_rows, stratified_split
from viewmill.operators.sharded_softmax import fit_sharded_softmax
from viewmill.operators.text_index import (
    smoothed_idf,
    term_counts,
    weighted_to_unit_length,
    word_terms,
)
from viewmill.sources.raw import load
from viewmill.sources.storage import materialize, stage
from viewmill.sources.warehouse import Warehouse

# MLlib collects a model-sized gradient to the driver on every iteration, so models above this size are sharded.
_DRIVER_COEFFICIENTS = 750_000

# L2 regularisation strength: the multiplier on half the squared coefficient norm, relative to the summed log loss.
REG_PARAM = 0.1

_MAX_ITERATIONS = 50
_TOLERANCE = 1e-4

_METADATA_COLUMNS = ("movie_id", "genre", "original_lang")


def _assign_split(
    titles: DataFrame, seed: int, max_training_rows: int | None = None
) -> DataFrame:
    """Split labelled English titles into train and test; mark the rest 'other'. `teaches` flags the training sample."""
    labelled = titles.filter(
        is_true(F.col("original_lang") == "en") & all_not_null("genre")
    ).select("movie_id", "genre")
    splits = stratified_split(
        labelled, "movie_id", "genre", test=0.25, seed=seed
    ).select("movie_id", "split")
    train_sample = sample_rows(
        splits.filter(F.col("split") == "train"),
        "movie_id",
        max_training_rows,
        seed + 1,
    )
    split_df = titles.join(splits, "movie_id", "left").withColumn(
        "split", fill_null("split", "other")
    )
    return materialize(
        with_membership_flag(split_df, train_sample, "movie_id", "teaches")
    )


def fit_genre_classifier(
    train: DataFrame, *keys: str
) -> Callable[[DataFrame], DataFrame]:
    """Fit a class-balanced logistic regression of `genre` on `features`. The `keys` columns identify each row.

    Returns a function that replaces a DataFrame's `features` column with `predicted_genre` and `confidence`.
    """
    train = repartition_deterministically(train, *keys)
    genres = get_category_levels(train, "genre")
    if len(genres) < 2:
        default_genre = F.lit(genres[0] if genres else None).cast("string")
        probability = F.when(default_genre.isNotNull(), 1.0)
        return lambda df: project(
            df.drop("features"),
            "*",
            predicted_genre=default_genre,
            confidence=probability,
        )
    labelled = with_balanced_weight(
        train.withColumn(
            "label",
            map_values("genre", {genre: index for index, genre in enumerate(genres)}),
        )
    )
    if train.first().features.size * len(genres) <= _DRIVER_COEFFICIENTS:
        predict_proba = _fit_small_model(labelled)
    else:
        model = fit_sharded_softmax(
            labelled,
            keys,
            len(genres),
            penalty=REG_PARAM,
            max_iterations=_MAX_ITERATIONS,
            tolerance=_TOLERANCE,
        )
        predict_proba = partial(model.transform, keys=keys)
    confidence = F.array_max("probabilities")
    return lambda df: project(
        predict_proba(df),
        *df.drop("features").columns,
        predicted_genre=F.get(
            F.lit(genres),
            (F.array_position("probabilities", confidence) - 1).cast("int"),
        ),
        confidence=confidence,
    )


def _fit_small_model(labelled: DataFrame) -> Callable[[DataFrame], DataFrame]:
    estimator = LogisticRegression(
        family="multinomial",
        regParam=REG_PARAM / labelled.count(),
        standardization=False,
        weightCol="weight",
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    model = fit_model(estimator, labelled)
    return lambda df: model.transform(df).withColumn(
        "probabilities", vector_to_array(F.col("probability"))
    )


def _predict_genres(titles: DataFrame) -> DataFrame:
    predict = fit_genre_classifier(titles.filter("teaches"), "movie_id")
    return materialize(predict(titles.select(*_METADATA_COLUMNS, "split", "features")))


def _publish_evaluation_metrics(
    predictions: DataFrame, segment: Column, store: Warehouse, name: str
) -> DataFrame:
    """Publish per-genre precision and recall for each segment, then publish and return its accuracy and macro F1.

    Only labelled rows outside the train split are evaluated.
    """
    eval_df = predictions.filter(
        (F.col("split") != "train") & all_not_null("genre", "predicted_genre")
    )
    by_genre = per_class_metrics(
        eval_df.withColumn("audience", segment),
        ["audience"],
        "genre",
        "predicted_genre",
    )
    return store.publish(
        name,
        overall_class_metrics(
            store.publish(f"{name}_by_genre", by_genre), ["audience"]
        ),
    )


def _with_text_features(titles: DataFrame) -> DataFrame:
    """Add sublinear TF-IDF `features` over the unigrams and bigrams found in at least two training descriptions."""
    tokenised = titles.withColumn("words", word_terms("description"))
    remover = StopWordsRemover(
        inputCol="words", outputCol="content", caseSensitive=True, locale="en_US"
    )
    ngrams = NGram(n=2, inputCol="content", outputCol="pairs").transform(
        remover.transform(tokenised)
    )
    counts = materialize(term_counts(ngrams, "movie_id", F.concat("content", "pairs")))

    train = titles.filter("teaches")
    doc_frequencies = summarise(
        counts.join(train, "movie_id", "left_semi"), "term", titles=F.count("*")
    )
    frequent_terms = doc_frequencies.filter(F.col("titles") >= 2)
    indexed_terms = with_row_number(frequent_terms, [], ["term"], "place")
    feature_index = (F.col("place") - 1).cast("int")
    idf = smoothed_idf(train.count(), "titles")
    vocabulary = materialize(
        project(indexed_terms, "term", slot=feature_index, idf=idf)
    )
    weights = weighted_to_unit_length(
        counts, "movie_id", vocabulary, 1 + F.log("count")
    )
    entries = summarise(
        weights,
        "movie_id",
        entries=F.sort_array(F.collect_list(F.struct("slot", "weight"))),
    )

    # Match the Parquet layout of a sparse MLlib vector, so it can be read back as a vector without a Python UDF.
    sparse_vector = record(
        type=F.lit(0).cast("tinyint"),
        size=max(1, vocabulary.count()),
        indices=non_null_elements("entries.slot"),
        values=non_null_elements("entries.weight"),
    )
    labels = titles.select(*_METADATA_COLUMNS, "split", "teaches")
    return stage(
        project(
            labels.join(entries, "movie_id", "left"),
            *labels.columns,
            features=sparse_vector,
        ),
        labels.schema.toNullable().add("features", VectorUDT()),
    )


def genre_text_tagger(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    max_training_rows: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Predict genres from descriptions with an English-trained model and report its performance gap on other languages.

    The model is fitted on the full train split, or on a random sample of it if `max_training_rows` is set.
    """
    titles = (
        load(spark, data_dir, "movies")
        .filter(F.col("description") != "")
        .select(*_METADATA_COLUMNS, "description")
    )
    predictions = _predict_genres(
        _with_text_features(_assign_split(titles, seed, max_training_rows))
    )
    store = Warehouse(spark, warehouse)
    metrics = {
        row.audience: row
        for row in _publish_evaluation_metrics(
            predictions, F.col("split"), store, "genre_text_tagger_quality"
        ).collect()
    }
    if metrics.keys() == {"test", "other"}:
        store.report(
            "genre_language_gap",
            {
                name: metrics["test"][name] - metrics["other"][name]
                for name in ("accuracy", "macro_f1")
            },
        )
    return predictions


def genre_embedding_tagger(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    seed: int = SEED,
) -> DataFrame:
    """Predict genres for titles in all languages with a model trained on the embeddings of English titles."""
    titles = load(spark, data_dir, "movies").filter(
        has_direction("embedding", EMBEDDING_DIMENSIONS)
    )
    predictions = _predict_genres(
        _assign_split(
            project(
                titles,
                *_METADATA_COLUMNS,
                features=array_to_vector(unit_length("embedding")),
            ),
            seed,
        )
    )
    _publish_evaluation_metrics(
        predictions,
        fill_unknown("original_lang"),
        Warehouse(spark, warehouse),
        "genre_embedding_tagger_quality",
    )
    return predictions
