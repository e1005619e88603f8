"""A model too large for the driver is fitted in shards and converges to the same optimum."""

import numpy as np
from pyspark.ml.linalg import Vectors

from viewmill.plans.models import genre_tagging


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def fit_newton_reference(design, labels):
    weights = len(labels) / 3 / np.bincount(labels)[labels]
    coefs = np.zeros((design.shape[1], 3))
    penalties = np.repeat([genre_tagging.REG_PARAM] * (len(coefs) - 1) + [0], 3)
    for _ in range(15):
        probs = softmax(design @ coefs)
        gradient = (
            design.T * weights @ (probs - np.eye(3)[labels])
        ).ravel() + penalties * coefs.ravel()
        logit_hessians = (
            weights[:, None, None] * probs[:, :, None] * (np.eye(3) - probs[:, None])
        )
        hessian = np.einsum("ni,nab,nj->iajb", design, logit_hessians, design).reshape(
            coefs.size, -1
        )
        coefs -= np.linalg.solve(hessian + np.diag(penalties + 1e-9), gradient).reshape(
            -1, 3
        )
    return coefs


def test_large_model_converges_without_mllib(spark, monkeypatch):
    monkeypatch.setattr(genre_tagging, "_DRIVER_COEFFICIENTS", 100)
    monkeypatch.setattr(genre_tagging, "LogisticRegression", None)
    rng = np.random.default_rng(0)
    labels = rng.choice(3, 400, p=[0.6, 0.3, 0.1])
    features = (
        rng.random((400, 40)) < 0.05 + 0.15 * (np.arange(40) % 3 == labels[:, None])
    ) * rng.random((400, 40))
    features[[0, 399]] = 0
    vectors = [Vectors.sparse(40, row.nonzero()[0], row[row > 0]) for row in features]
    df = spark.createDataFrame(
        zip(range(400), map(str, labels), vectors), ["movie_id", "genre", "features"]
    )
    predictions = sorted(
        genre_tagging.fit_genre_classifier(df.filter("movie_id < 300"), "movie_id")(
            df
        ).collect()
    )

    design = np.c_[features, np.ones(400)]
    expected = softmax(design @ fit_newton_reference(design[:300], labels[:300]))
    np.testing.assert_allclose(
        [row.confidence for row in predictions], expected.max(axis=1), atol=0.02
    )
    predicted_class_probs = [
        expected[row.movie_id, int(row.predicted_genre)] for row in predictions
    ]
    np.testing.assert_allclose(predicted_class_probs, expected.max(axis=1), atol=0.02)
