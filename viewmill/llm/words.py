"""Finds and hashes the words of many texts at once, inside a task, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What separates words, as the inside of a character class and as a translation table from bytes to "is in a word".
WHITE_SPACE = r"\x20\x09-\x0D"
NOT_WHITE_SPACE = bytes(
    not (byte == 0x20 or 0x09 <= byte <= 0x0D) for byte in range(256)
)

SLICE_ROWS = 2048

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Word `i` is `data[starts[i]:ends[i]]`, and text `t` holds the words from `bounds[t]` up to `bounds[t + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def leading_bytes(self) -> np.ndarray:
        """Up to eight bytes from the start of each word, as one number."""
        return self._eight_bytes(self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        hashes = (
            splitmix64_mix(self.leading_bytes())
            + lengths.astype(np.uint64) * _GOLDEN_RATIO
        )
        longer = np.flatnonzero(lengths > 8)
        pieces = (lengths[longer] - 1) // 8
        word, piece = enumerate_runs(pieces)
        content = self._eight_bytes(
            self.starts[longer][word] + 8 * (piece + 1), self.ends[longer][word]
        )
        hashes[longer] += np.add.reduceat(
            splitmix64_mix(splitmix64_mix(content) + piece.astype(np.uint64)),
            offsets(pieces)[:-1],
        )
        return hashes

    def numbers(self) -> np.ndarray:
        """A 32-bit number for each word that is equal for equal words and for no others."""
        return self._words_and_gaps().indices.to_numpy()[::2].copy()

    def encoded(self) -> pa.DictionaryArray:
        """The words as `numbers`, with a dictionary that gives each number's string."""
        both = self._words_and_gaps()
        strings = both.dictionary.view(pa.large_string()).cast(pa.string())
        return pa.DictionaryArray.from_arrays(
            both.indices.to_numpy()[::2].copy(), strings
        )

    def joined(self, first: np.ndarray, end: np.ndarray) -> list[bytes]:
        """The words from each `first` up to its `end`, with one space between them."""
        places = offsets(self.ends - self.starts + 1)
        gaps = np.append(self.starts, len(self.data)) - np.append(0, self.ends + 1)
        lengths = np.column_stack([gaps, np.append(np.diff(places), 0)]).ravel()
        spaced = np.frombuffer(self.data, np.uint8)[
            np.repeat(np.tile([False, True], len(gaps)), lengths)
        ]
        spaced[places[1:] - 1] = ord(" ")
        line, starts = spaced.tobytes(), places[first]
        return [
            line[start:stop]
            for start, stop in zip(
                starts.tolist(), np.maximum(places[end] - 1, starts).tolist()
            )
        ]

    def _words_and_gaps(self) -> pa.DictionaryArray:
        edges = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(edges) - 1, buffers
        ).dictionary_encode()

    def _eight_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        at_each_byte = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        return at_each_byte[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]


def split_words(texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE) -> Words:
    """Split at every byte that the table `word_bytes` maps to zero. A null text has no words."""
    space, nothing = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
    spaced = pc.binary_join_element_wise(
        space, texts.cast(pa.large_binary()).fill_null(nothing), nothing
    )
    text_starts = offsets(pc.binary_length(spaced).to_numpy())
    data = b"".join(
        [memoryview(spaced.buffers()[2] or b"")[: text_starts[-1]], b" " * 8]
    )
    inside = np.frombuffer(data.translate(word_bytes), bool)
    starts, ends = np.ascontiguousarray(
        (np.flatnonzero(inside[1:] != inside[:-1]) + 1).reshape(-1, 2).T
    )
    return Words(data, starts, ends, np.searchsorted(starts, text_starts))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive values, including those that run from one text into the next."""
    count = max(len(hashes) - width + 1, 0)
    total = hashes[:count].copy()
    for step in range(1, width):
        total *= _GOLDEN_RATIO
        total += hashes[step : step + count]
    return splitmix64_mix(total)


def window_starts(owners: np.ndarray, width: int) -> np.ndarray:
    """The positions at which `width` consecutive words belong to one text."""
    return np.flatnonzero(
        owners[: max(len(owners) - width + 1, 0)] == owners[width - 1 :]
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit numbers, one to one, with the finaliser of SplitMix64."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive runs of these lengths: its run, and its position in that run."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) - offsets(lengths)[run]


def iter_slices(texts: pa.Array, size: int = 2**20) -> Iterator[slice]:
    """Cut a column into runs of about `size` bytes, which bounds working memory. No text is divided."""
    places = offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = min(
            int(np.searchsorted(places, places[start] + size)),
            start + SLICE_ROWS,
            len(texts),
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose `text` column holds about `size` bytes."""
    for batch in batches:
        for rows in iter_slices(batch["text"], size):
            yield batch[rows]
