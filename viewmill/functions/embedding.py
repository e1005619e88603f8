"""Batched text embedding with a user-supplied model."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from viewmill.functions.arrow import from_matrix
from viewmill.functions.columns import ColumnOrName, fill_null

# Maps a batch of tokens to a matrix with one row per token.
TokenEncoder = Callable[[Sequence[str]], np.ndarray]

# Maps a batch of raw texts to a matrix with one row per text.
TextEncoder = Callable[[Sequence[str]], np.ndarray]


def digest_encoder(tokens: Sequence[str]) -> np.ndarray:
    """Encode each token as the 16 zero-centred bytes of its MD5 digest. No model is required.

    Texts that share words get similar embeddings.
    """
    digests = b"".join(
        hashlib.md5(token.encode(), usedforsecurity=False).digest() for token in tokens
    )
    return np.frombuffer(digests, np.uint8).reshape(-1, 16) - 127.5


def embed_text(
    text: ColumnOrName, encoder: TokenEncoder, batch_size: int = 4096
) -> Column:
    """Return a struct of `token_count` and `embedding`, the L2-normalised mean of the token vectors.

    Text is lowercased and tokenised on ASCII whitespace. Each distinct token is encoded once per Arrow batch.
    The embedding is null if there are no tokens or their vectors sum to zero.
    """

    def encode(tokens: list[str]) -> np.ndarray:
        batches = [
            encoder(tokens[start : start + batch_size])
            for start in range(0, len(tokens), batch_size)
        ]
        return np.concatenate(batches, dtype=float) if batches else np.zeros((0, 1))

    @F.arrow_udf("token_count bigint, embedding array<double>")
    def embed(texts: pa.Array) -> pa.Array:
        split_texts = pc.ascii_split_whitespace(texts)
        is_token = pc.not_equal(split_texts.flatten(), "")
        row_ids = np.asarray(pc.list_parent_indices(split_texts).filter(is_token))
        tokens = split_texts.flatten().filter(is_token).dictionary_encode()

        # Sum one dimension at a time to avoid materialising a matrix with a row for every token in the batch.
        dims = encode(tokens.dictionary.to_pylist()).T.copy()
        sums = np.stack(
            [
                np.bincount(row_ids, dim[np.asarray(tokens.indices)], len(texts))
                for dim in dims
            ],
            axis=1,
        )
        norms = np.linalg.norm(sums, axis=1)
        with np.errstate(invalid="ignore"):
            embeddings = from_matrix(sums / norms[:, None], missing=norms == 0)
        token_counts = pa.array(np.bincount(row_ids, minlength=len(texts)))
        return pa.StructArray.from_arrays(
            [token_counts, embeddings], ["token_count", "embedding"]
        )

    return embed(F.lower(fill_null(text, "")))


def phrase_count_encoder(texts: Sequence[str], width: int = 384) -> np.ndarray:
    """Encode each text as hashed unigram and bigram counts, so word order matters. No model is required."""
    counts = np.zeros((len(texts), width))
    for row, text in enumerate(texts):
        words = text.lower().encode().split()
        ngrams = chain(words, map(b" ".join, pairwise(words)))
        hash_prefixes = b"".join(
            hashlib.md5(ngram, usedforsecurity=False).digest()[:4] for ngram in ngrams
        )
        counts[row] = np.bincount(
            np.frombuffer(hash_prefixes, ">u4") % width, minlength=width
        )
    return counts


def encoded(text: ColumnOrName, encoder: TextEncoder, batch_size: int = 256) -> Column:
    """Encode the full text as a vector. Returns null for null or blank text, or if the vector is zero or non-finite."""

    @F.arrow_udf("array<double>")
    def encode(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrow_batches:
            for start in range(0, len(texts), batch_size):
                batch = texts[start : start + batch_size]
                has_words = np.asarray(
                    pc.not_equal(pc.ascii_trim_whitespace(batch), "").fill_null(False)
                )
                outputs = np.asarray(
                    (
                        encoder(batch.filter(has_words).to_pylist())
                        if has_words.any()
                        else [[]]
                    ),
                    float,
                )
                vectors = np.zeros((len(batch), outputs.shape[1]))
                vectors[has_words] = outputs
                yield from_matrix(
                    vectors,
                    missing=~(np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)),
                )

    return encode(text)
