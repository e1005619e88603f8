"""Split text into overlapping chunks for retrieval. Each function returns an array of chunks per row."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from viewmill.functions.columns import ColumnOrName
from viewmill.functions.text import UNICODE_WHITESPACE

# Ordered from coarsest to finest.
SEPARATORS = ("\n\n", "\n", ". ", " ")

_CHARACTERS_PER_SLICE = 500_000

# Whitespace between sentence-ending punctuation and an uppercase Latin, accented Latin or Cyrillic letter.
_SENTENCE_BREAK = re.compile(
    rf"(?<=[.!?])[{UNICODE_WHITESPACE}]+(?=[A-Z\xc0-\U0000024f\U00000400-\U000004ff])"
)


def chunk_by_words(words: ColumnOrName, size: int, overlap: int) -> Column:
    """Split a word array into sliding windows of up to `size` elements with a stride of `size - overlap`.

    Returns null for an empty array.
    """
    if not 0 <= overlap < size:
        raise ValueError("overlap must be at least 0 and less than size")
    starts = F.sequence(F.lit(1), F.size(words), F.lit(size - overlap))
    return F.when(
        F.size(words) > 0,
        F.transform(starts, lambda start: F.slice(words, start, size)),
    )


def chunk_by_sentences(
    text: ColumnOrName, max_characters: int, overlap_sentences: int
) -> Column:
    """Group whole sentences into chunks with a target size of `max_characters`, overlapping by `overlap_sentences`."""

    def split_text(document: str) -> Iterator[str]:
        sentences = _SENTENCE_BREAK.split(document.strip(UNICODE_WHITESPACE))
        offsets = [0]
        start_index = 0
        for index, sentence in enumerate(sentences):
            offsets.append(offsets[-1] + len(sentence) + 1)
            if (
                index > start_index
                and offsets[-1] - offsets[start_index] > max_characters
            ):
                yield " ".join(sentences[start_index:index])
                start_index = max(start_index, index - overlap_sentences)
        yield " ".join(sentences[start_index:])

    return _apply_chunker(text, split_text)


def chunk_by_separators(
    text: ColumnOrName, max_characters: int, overlap_characters: int
) -> Column:
    """Split text on the coarsest separator it contains and merge the segments into overlapping chunks.

    Segments are never split, so a chunk can exceed `max_characters`. Only text without any separator falls back to
    fixed-size chunks.
    """
    if not 0 <= overlap_characters < max_characters:
        raise ValueError(
            "the overlap must be at least 0 and less than the chunk length"
        )

    def split_text(document: str) -> Iterator[str]:
        separator = next(
            (candidate for candidate in SEPARATORS if candidate in document), None
        )
        if len(document) <= max_characters:
            yield document
        elif separator is None:
            yield from (
                document[start : start + max_characters]
                for start in range(
                    0, len(document), max_characters - overlap_characters
                )
            )
        else:
            # Track the current chunk as document[start:end], so it is not copied until it is emitted.
            start = end = segment_start = 0
            for segment in document.split(separator):
                segment_end = segment_start + len(segment)
                if start < end and segment_end - start > max_characters:
                    yield document[start:end]
                    start = max(start, end - overlap_characters)
                if start == end:
                    start = segment_start
                end = segment_end
                segment_start = segment_end + len(separator)
            yield document[start:end]

    return _apply_chunker(text, split_text)


def _apply_chunker(
    text: ColumnOrName, chunker: Callable[[str], Iterator[str]]
) -> Column:
    @F.arrow_udf("array<string>")
    def chunk_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from _iter_chunk_slices(texts, chunker)

    return chunk_batches(text)


def _iter_chunk_slices(
    texts: pa.Array, chunker: Callable[[str], Iterator[str]]
) -> Iterator[pa.Array]:
    """Yield chunks for a few rows at a time to avoid materialising the whole batch as Python strings."""
    buffered_rows, buffered_characters = [], 0
    for row_number, text in enumerate(texts, start=1):
        stripped = (
            chunk.strip(UNICODE_WHITESPACE) for chunk in chunker(text.as_py() or "")
        )
        buffered_rows.append(list(filter(None, stripped)))
        buffered_characters += sum(map(len, buffered_rows[-1]))
        if buffered_characters >= _CHARACTERS_PER_SLICE or row_number == len(texts):
            yield pa.array(buffered_rows, pa.list_(pa.string()))
            buffered_rows, buffered_characters = [], 0
