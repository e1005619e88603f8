"""Tests for text classification with a caller-supplied model. The reviews are synthetic."""

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pytest

from tests.support.compare import assert_same_rows
from tests.support.tables import read_dataset_rows, append_table_files
from viewmill.functions.inference import PAD_TOKEN, DigestClassifier, classify_text
from viewmill.plans.models.reviews import review_sentiment_scoring
from viewmill.session import create_small_df

REVIEWS = [
    "Great film",
    "GREAT\tfilm ",
    "[PAD] dull",
    "été\xa0à Paris",
    "slow " * 70_000,
    "so so so bad",
    " \n",
    None,
]


def reference_review_scores(ratings):
    for rating in ratings:
        if tokens := (rating["review_text"] or "").lower().encode().split():
            embedding = (
                np.mean([list(hashlib.md5(token).digest()) for token in tokens], axis=0)
                - 127.5
            ) / 128
            p = 1 / (1 + math.exp(embedding[:8].sum() - embedding[8:].sum()))
            label = "POSITIVE" if round(p, 9) > 0.5 else "NEGATIVE"
            yield rating["rating_id"], rating.get("movie_id"), len(
                tokens
            ), embedding.tolist(), label, max(p, 1 - p)


@pytest.mark.job("review_sentiment_scoring")
def test_review_scores_match_reference(run, data_dir):
    assert_same_rows(
        run.rows, list(reference_review_scores(read_dataset_rows(data_dir, "ratings")))
    )


@pytest.mark.parametrize("batch_size", [1, 3, 100])
def test_padding_vectors_do_not_affect_results(spark, tmp_path, batch_size):
    class NanPaddingClassifier(DigestClassifier):
        def token_vectors(self, tokens, mask):
            if (
                len(tokens) > batch_size
                or ((tokens == PAD_TOKEN) == mask).any()
                or (len(tokens) > 1 and mask.size > 2**16)
            ):
                raise ValueError("The batch is too large or wrongly masked")
            return np.where(
                mask[:, :, None], super().token_vectors(tokens, mask), np.nan
            )

    ratings = [
        {"rating_id": rating_id, "review_text": text}
        for rating_id, text in enumerate(REVIEWS + REVIEWS[:4] * 9)
    ]
    result_df = review_sentiment_scoring(
        spark,
        append_table_files(tmp_path, ratings=ratings),
        load_model=NanPaddingClassifier,
        batch_size=batch_size,
    )
    assert_same_rows(result_df, list(reference_review_scores(ratings)))


def test_each_worker_loads_the_model_once(spark, tmp_path):
    log_path = tmp_path / "loads"

    def load_model():
        with log_path.open("a") as log_file:
            print(os.getpid(), file=log_file)
        return DigestClassifier()

    texts_df = spark.range(2000, numPartitions=200).selectExpr("string(id) AS text")
    assert (
        len(
            texts_df.select(
                classify_text("text", load_model, ["no", "yes"], batch_size=4)
            ).collect()
        )
        == 2000
    )
    loads_by_pid = Counter(log_path.read_text().split())
    assert set(loads_by_pid.values()) == {1} and len(loads_by_pid) < 200


def test_multiclass_classification_handles_ties_and_empty_texts(spark):
    class TokenLengthClassifier:
        def token_vectors(self, tokens, mask):
            return np.vectorize(len)(tokens)[:, :, None]

        def logits(self, embeddings):
            return -abs(embeddings - [1, 3, 9])

    texts_df = create_small_df(
        spark,
        enumerate(["ab", "abc abcde", "wonderful", "", None]),
        "n int, text string",
    )
    result_df = texts_df.select(
        "n",
        classify_text("text", TokenLengthClassifier, ["short", "medium", "long"]).alias(
            "found"
        ),
    )
    assert_same_rows(
        result_df.select("n", "found.label"),
        list(enumerate(["short", "medium", "long", None, None])),
    )
