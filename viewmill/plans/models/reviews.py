"""Sentiment analysis of viewer reviews."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from viewmill.functions.inference import (
    DigestClassifier,
    TokenClassifier,
    classify_text,
)
from viewmill.functions.text import ASCII_WHITESPACE, strip
from viewmill.operators.frames import repartition_small_scan
from viewmill.sources.raw import load


def review_sentiment_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    load_model: Callable[[], TokenClassifier] = DigestClassifier,
    labels: Sequence[str] = ("NEGATIVE", "POSITIVE"),
    batch_size: int = 256,
) -> DataFrame:
    """Classify each non-blank review as positive or negative, loading the model once per worker.

    The default model is a placeholder with meaningless predictions; pass a trained model's loader and its `labels`.
    """
    reviews = load(spark, data_dir, "ratings").filter(
        strip("review_text", ASCII_WHITESPACE) != ""
    )
    scored = repartition_small_scan(reviews, "rating_id").withColumn(
        "found", classify_text("review_text", load_model, labels, batch_size)
    )
    return scored.select("rating_id", "movie_id", "found.*")
