"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Texts are encoded in bulk. Each task buffers its partition into shards, deduplicates the words in each shard, applies
the merges to all distinct words at once, and reassembles the texts from the encoded words. This takes a single pass
with no shuffle, and a failed task can simply be retried.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from viewmill.functions.columns import ColumnOrName, as_column
from viewmill.llm.merge_replay import MergeTable, apply_bpe_merges
from viewmill.llm.words import offsets, iter_slices

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits the size of the vocabulary sent to executors. Public vocabularies have at most about 250,000 tokens.
MAX_TOKENS = 2**21

SHARD_BYTES = 2**24

_DECODE_BATCH_ROWS = 256


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id (null for unused ids), the token id of each single byte, and the merge table."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: MergeTable

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Build a vocabulary with ranks as ids. Raises `ValueError` for duplicate or out-of-range ranks or missing bytes."""
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if (
            len(tokens_by_id) < len(ranks)
            or min(tokens_by_id) < 0
            or max(tokens_by_id) >= MAX_TOKENS
        ):
            raise ValueError(
                f"Ranks must be distinct numbers from 0 to {MAX_TOKENS - 1}"
            )
        tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )
        return cls(
            tokens,
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            MergeTable.implied_by(ranks),
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. A word in the vocabulary maps to one token, even if no merges produce it."""
        whole_word_ids = pc.index_in(words, self.tokens)
        word_bytes = pc.binary_join(
            pa.LargeListArray.from_arrays([0, len(words)], words),
            _empty_binary_scalar(),
        )[0].as_buffer()
        initial_ids = self.byte_ids[np.frombuffer(word_bytes, np.uint8)]
        ids, bounds = apply_bpe_merges(
            initial_ids, offsets(pc.binary_length(words).to_numpy()), self.merges
        )
        single_token_lists = pa.ListArray.from_arrays(
            np.arange(len(words) + 1), whole_word_ids
        )
        return pc.if_else(
            whole_word_ids.is_valid(),
            single_token_lists,
            pa.ListArray.from_arrays(bounds, ids),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Returns null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten()
        in_range_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))),
            flat_ids,
            None,
        )
        bounds = offsets(ids.value_lengths().fill_null(0).to_numpy())
        token_lists = pa.LargeListArray.from_arrays(
            bounds, self.tokens.take(in_range_ids), mask=ids.is_null()
        )
        return pc.binary_join(token_lists, _empty_binary_scalar())


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a `.tiktoken` file with one Base64 token and its rank per line. Only the driver needs access to the file."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Tokenizer:
    """Column functions for one vocabulary, which is sent to executors in the UDF closures.

    They work on any DataFrame, including an empty one, and do not affect other columns. Duplicate rows get identical
    results.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.vocabulary = Vocabulary.from_ranks(ranks)
        self.pattern = regex.compile(pattern)
        if self.pattern.groups:
            raise ValueError("The split pattern must not have capturing groups")

    def encode(self, text: ColumnOrName, shard_bytes: int = SHARD_BYTES) -> Column:
        """Encode each full text as an array of token ids. Each match of the split pattern is encoded independently.

        Null and empty texts give an empty array. Special token strings are treated as ordinary text, and invalid UTF-8
        is replaced with U+FFFD. Among equal pairs, the leftmost is merged first. `shard_bytes` limits how much text a
        task buffers and does not affect the result; a text longer than that is not split.
        """
        vocabulary = self.vocabulary
        pattern = self.pattern

        @F.arrow_udf("array<int>")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for shard in _split_into_shards(batches, pattern, shard_bytes):
                yield from _encode_shard(shard, vocabulary)

        return token_ids(as_column(text).cast("binary"))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode each array of ids. The result is binary because a token sequence may end mid-character.

        An empty array decodes to empty bytes. The result is null if the array is null or contains a null or unknown id.
        """
        vocabulary = self.vocabulary

        @F.arrow_udf("binary")
        def token_bytes(batch: pa.Array) -> pa.Array:
            starts = range(0, max(len(batch), 1), _DECODE_BATCH_ROWS)
            return pa.concat_arrays(
                [
                    vocabulary.decode(batch.slice(start, _DECODE_BATCH_ROWS))
                    for start in starts
                ]
            )

        return token_bytes(ids)

    def round_trip(self, text: ColumnOrName, shard_bytes: int = SHARD_BYTES) -> Column:
        """Return a struct of the `ids` from `encode` and their `decoded` bytes, using one Python worker instead of two."""
        vocabulary = self.vocabulary
        pattern = self.pattern

        @F.arrow_udf("ids array<int>, decoded binary")
        def decoded_token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for shard in _split_into_shards(batches, pattern, shard_bytes):
                for ids in _encode_shard(shard, vocabulary):
                    yield pa.StructArray.from_arrays(
                        [ids, vocabulary.decode(ids)], ["ids", "decoded"]
                    )

        return decoded_token_ids(as_column(text).cast("binary"))


def _split_into_shards(
    batches: Iterable[pa.Array], pattern: regex.Pattern, shard_bytes: int
) -> Iterator[list[pa.ListArray]]:
    """Split texts into words and yield shards: lists of batch slices totalling about `shard_bytes` bytes of text."""
    shard, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in iter_slices(batch, min(shard_bytes, 2**19)):
            texts = [
                (text or b"").decode(errors="replace")
                for text in batch[row_slice].to_pylist()
            ]
            words = [pattern.findall(text, concurrent=False) for text in texts]
            shard.append(pa.array(words, pa.list_(pa.binary())))
            buffered_bytes += batch[row_slice].nbytes
            if buffered_bytes >= shard_bytes:
                yield shard
                shard.clear()
                buffered_bytes = 0
    if shard:
        yield shard


def _encode_shard(
    shard: list[pa.ListArray], vocabulary: Vocabulary
) -> Iterator[pa.ListArray]:
    indexed_words = (
        pa.chunked_array([texts.values for texts in shard])
        .dictionary_encode()
        .combine_chunks()
    )
    ids_by_word = vocabulary.encode_words(
        indexed_words.dictionary.cast(pa.large_binary())
    )
    word_offset = 0
    for texts in shard:
        encoded_words = ids_by_word.take(
            indexed_words.indices.slice(word_offset, len(texts.values))
        )
        word_offset += len(encoded_words)
        yield pa.ListArray.from_arrays(
            encoded_words.offsets.take(texts.offsets), encoded_words.values
        )


def _empty_binary_scalar() -> pa.Scalar:
    return pa.scalar(b"", pa.large_binary())
