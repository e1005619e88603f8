"""Text classification with a user-supplied model, such as a transformer with a classification head."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Protocol

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewmill.functions.columns import ColumnOrName, fill_null
from viewmill.functions.embedding import digest_encoder

PAD_TOKEN = "[PAD]"

_RESULT_SCHEMA = (
    "token_count bigint, embedding array<double>, label string, confidence double"
)


class TokenClassifier(Protocol):
    """Interface for the model returned by `load_model`."""

    def token_vectors(self, tokens: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return a vector for each position in a batch of padded texts. `mask` is true for non-padding tokens."""

    def logits(self, embeddings: np.ndarray) -> np.ndarray:
        """Return logits with one row per text embedding and one column per label."""


class DigestClassifier:
    """A classifier that needs no weights. Token vectors come from MD5, and each logit sums half of the embedding."""

    def token_vectors(self, tokens: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return digest_encoder(tokens.ravel()).reshape(*tokens.shape, -1) / 128

    def logits(self, embeddings: np.ndarray) -> np.ndarray:
        return embeddings.reshape(len(embeddings), 2, -1).sum(axis=2)


def classify_text(
    text: ColumnOrName,
    load_model: Callable[[], TokenClassifier],
    labels: Sequence[str],
    batch_size: int = 256,
    max_batch_tokens: int = 2**16,
) -> Column:
    """Classify text and return a struct of `token_count`, `embedding`, the predicted `label` and its `confidence`.

    Text is lowercased and tokenised on ASCII whitespace. The embedding is the mean of the token vectors, excluding
    padding. If probabilities tie at nine decimal places, the first label is chosen. Returns null if there are no tokens.

    Each Python worker calls `load_model` once and caches the model across tasks. Batches hold up to `batch_size`
    texts, or fewer if the padded batch would exceed `max_batch_tokens`. Texts are never truncated.
    """
    if batch_size < 1 or len(labels) < 2:
        raise ValueError(
            "A classifier needs a positive batch size and at least two labels"
        )

    def make_predict_fn() -> Callable[[np.ndarray], dict[str, np.ndarray]]:
        return partial(_predict, load_model(), labels, max_batch_tokens)

    classify = predict_batch_udf(
        make_predict_fn,
        return_type=StructType.fromDDL(_RESULT_SCHEMA),
        batch_size=batch_size,
    )
    prediction = classify(F.lower(fill_null(text, "")))
    return F.when(prediction["token_count"] > 0, prediction)


def _predict(
    model: TokenClassifier, labels: Sequence[str], positions: int, texts: np.ndarray
) -> dict[str, np.ndarray]:
    tokens = [[token.decode() for token in text.encode().split()] for text in texts]
    counts = np.array([len(text_tokens) for text_tokens in tokens])
    embeddings = np.zeros((len(texts), 1))
    probs = np.zeros((len(texts), len(labels)))
    if batches := list(_batch_by_length(counts, positions)):
        pooled = np.concatenate(
            [
                _mean_pool(model, [tokens[row] for row in batch], counts[batch])
                for batch in batches
            ]
        )
        embeddings = np.zeros((len(texts), pooled.shape[1]))
        rows = np.concatenate(batches)
        embeddings[rows], probs[rows] = pooled, _softmax(
            np.asarray(model.logits(pooled), float), len(labels)
        )
    label = np.array(labels, object)[probs.round(9).argmax(axis=1)]
    return {
        "token_count": counts,
        "embedding": embeddings,
        "label": label,
        "confidence": probs.max(axis=1),
    }


def _batch_by_length(counts: np.ndarray, positions: int) -> Iterator[np.ndarray]:
    """Yield batches of non-empty text indices, longest first, so one long text does not inflate padding for all."""
    remaining = np.argsort(-counts)[: np.count_nonzero(counts)]
    while len(remaining):
        batch, remaining = np.split(
            remaining, [max(positions // counts[remaining[0]], 1)]
        )
        yield batch


def _mean_pool(
    model: TokenClassifier, texts: Sequence[Sequence[str]], counts: np.ndarray
) -> np.ndarray:
    mask = np.arange(counts.max()) < counts[:, None]
    padded = np.full(mask.shape, PAD_TOKEN, object)
    padded[mask] = np.array([token for tokens in texts for token in tokens], object)
    return (
        np.asarray(model.token_vectors(padded, mask), float).sum(
            axis=1, where=mask[:, :, None]
        )
        / counts[:, None]
    )


def _softmax(logits: np.ndarray, width: int) -> np.ndarray:
    if logits.shape[1] != width:
        raise ValueError(
            f"The model scores {logits.shape[1]} labels, but {width} are named"
        )
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
