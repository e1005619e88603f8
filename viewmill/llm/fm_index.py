"""A bidirectional FM-index over one vocabulary shard, for batched word searches within a task.

The indexed text is the concatenated words, each surrounded by delimiters. A pattern is represented by its suffix array
intervals in that text and in its reverse. The intervals are kept synchronised, so a match can be extended in either
direction (Lam et al., 2009), as required by search schemes (Kucherov, Salikhov and Tsur, 2016).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from viewmill.llm.words import offsets

LEFT, RIGHT = -1, 1
DELIMITER = 0

# Row indices of the partial match matrix, which has one column per match. `_NEXT` is the position of the query word's
# next character in the indexed text.
_FORWARD, _BACKWARD, _SIZE, _SEARCH, _NEXT = range(5)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the text's rotations in sorted order, using prefix doubling."""
    ranks = text.astype(np.int64)
    order = np.arange(len(text))
    prefix_length = 1
    while prefix_length < len(text):
        keys = ranks * (ranks.max() + 1) + np.roll(ranks, -prefix_length)
        order = keys.argsort()
        ranks[order] = offsets(np.diff(keys[order]) > 0)
        prefix_length = (
            len(text) if ranks[order[-1]] == len(text) - 1 else 2 * prefix_length
        )
    return order


class _BurrowsWheelerTransform:
    """The Burrows-Wheeler transform of a text, stored as a wavelet matrix that answers rank queries bit by bit."""

    def __init__(self, text: np.ndarray, suffix_array: np.ndarray):
        symbols = text[suffix_array - 1]
        self.levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            is_set = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, offsets(~is_set).astype(np.int32)))
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])
        _, first_indices, counts = np.unique(
            symbols, return_index=True, return_counts=True
        )
        self.to_rank = offsets(counts)[:-1] - first_indices

    def follow(
        self, start: np.ndarray, end: np.ndarray, symbol: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Extend each interval by its symbol; return its new start and size, and how many smaller symbols it held."""
        n_smaller = np.zeros_like(start)
        for bit, zero_ranks in self.levels:
            is_set = (symbol >> bit & 1).astype(bool)
            start_rank = zero_ranks[start]
            end_rank = zero_ranks[end]
            n_smaller += is_set * (end_rank - start_rank)
            start = np.where(is_set, zero_ranks[-1] + start - start_rank, start_rank)
            end = np.where(is_set, zero_ranks[-1] + end - end_rank, end_rank)
        return start + self.to_rank[symbol], end - start, n_smaller

    def choices(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct symbols in each interval, as parallel arrays of interval indices and symbols."""
        nodes = np.stack([start, end, np.arange(len(start)), np.zeros_like(start)])
        for bit, zero_ranks in self.levels:
            zero_child, one_child = nodes.copy(), nodes
            zero_child[:2] = zero_ranks[nodes[:2]]
            one_child[:2] += zero_ranks[-1] - zero_child[:2]
            one_child[3] |= 1 << bit
            nodes = np.hstack(
                [child[:, child[0] < child[1]] for child in (zero_child, one_child)]
            )
        return nodes[2], nodes[3]


class VocabularyIndex:
    """An index of distinct, non-empty words."""

    def __init__(self, words: Sequence[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = offsets(self.lengths + 1)[:-1] + 1
        _, symbols = np.unique(
            np.frombuffer("".join(words).encode("utf-32-le"), np.uint32),
            return_inverse=True,
        )
        # The text is circular, so the delimiter before the first word also terminates the last word.
        self.text = np.insert(
            symbols.astype(np.int32) + 1, offsets(self.lengths)[:-1], DELIMITER
        )
        self.order = build_suffix_array(self.text)
        self.sides = {
            LEFT: (
                _BurrowsWheelerTransform(self.text, self.order),
                _FORWARD,
                _BACKWARD,
            ),
            RIGHT: (
                _BurrowsWheelerTransform(
                    self.text[::-1], build_suffix_array(self.text[::-1])
                ),
                _BACKWARD,
                _FORWARD,
            ),
        }

    def near(
        self, word_ids: np.ndarray, edit_start: np.ndarray, edit_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, match) word id pairs that differ by one edit in the range [`edit_start`, `edit_end`).

        The range must lie within one half of the query word. An edit either deletes the first character of a run of
        equal characters or substitutes a character that sorts later. Each pair at edit distance 1 therefore has exactly
        one canonical edit and is found once.
        """
        middle = self.lengths[word_ids] // 2
        start = self.starts[word_ids]
        results = []
        for direction, selected in (
            (RIGHT, edit_start >= middle),
            (LEFT, edit_start < middle),
        ):
            (queries,) = selected.nonzero()
            # In the half that may contain the edit, the position closest to the middle of the word.
            pivot = start + middle - (direction == LEFT)
            matches = np.zeros((5, len(queries)), np.int64)
            matches[_SIZE], matches[_SEARCH], matches[_NEXT] = (
                len(self.text),
                queries,
                pivot[queries] - direction,
            )
            half_matches = self._to_delimiter(matches, -direction)
            half_matches[_NEXT] = pivot[half_matches[_SEARCH]]
            results.append(
                self._with_one_error(
                    half_matches, direction, start + edit_start, start + edit_end
                )
            )
        full_matches = np.hstack(results)
        return word_ids[full_matches[_SEARCH]], np.searchsorted(
            self.starts, self.order[full_matches[_FORWARD]]
        )

    def _to_delimiter(self, matches: np.ndarray, direction: int) -> np.ndarray:
        """Extend matches without edits, up to and including the delimiter."""
        results = [matches[:, :0]]
        while matches.size:
            completed, matches = self._advance(matches, direction)
            results.append(completed)
        return np.hstack(results)

    def _with_one_error(
        self,
        exact: np.ndarray,
        direction: int,
        edit_start: np.ndarray,
        edit_end: np.ndarray,
    ) -> np.ndarray:
        """Extend matches to the delimiter with exactly one edit, at a text position in [`edit_start`, `edit_end`)."""
        results, edited = [exact[:, :0]], exact[:, :0]
        while exact.size or edited.size:
            editable = exact[
                :,
                (edit_start[exact[_SEARCH]] <= exact[_NEXT])
                & (exact[_NEXT] < edit_end[exact[_SEARCH]]),
            ]
            if editable.size:
                edited = np.hstack(
                    [
                        edited,
                        self._skipping(editable, direction),
                        self._replacing(editable, direction),
                    ]
                )
            completed, edited = self._advance(edited, direction)
            _, exact = self._advance(exact, direction)
            results.append(completed)
        return np.hstack(results)

    def _skipping(self, matches: np.ndarray, direction: int) -> np.ndarray:
        skipped = matches[:, self.text[matches[_NEXT]] != self.text[matches[_NEXT] - 1]]
        skipped[_NEXT] += direction
        return skipped

    def _replacing(self, matches: np.ndarray, direction: int) -> np.ndarray:
        bwt, start_row, _ = self.sides[direction]
        match_indices, symbol = bwt.choices(
            matches[start_row], matches[start_row] + matches[_SIZE]
        )
        is_greater = symbol > self.text[matches[_NEXT, match_indices]]
        return self._extended(
            matches[:, match_indices[is_greater]], symbol[is_greater], direction
        )

    def _advance(
        self, matches: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Match one more symbol and split the remaining matches into those that reached the delimiter and the rest."""
        if not matches.size:
            return matches, matches
        symbol = self.text.take(matches[_NEXT], mode="wrap")
        extended = self._extended(matches, symbol, direction)
        has_match = extended[_SIZE] > 0
        is_delimiter = symbol == DELIMITER
        return (
            extended[:, has_match & is_delimiter],
            extended[:, has_match & ~is_delimiter],
        )

    def _extended(
        self, matches: np.ndarray, symbol: np.ndarray, direction: int
    ) -> np.ndarray:
        bwt, start_row, opposite_row = self.sides[direction]
        extended = matches.copy()
        extended[start_row], extended[_SIZE], n_smaller = bwt.follow(
            matches[start_row], matches[start_row] + matches[_SIZE], symbol
        )
        extended[opposite_row] += n_smaller
        extended[_NEXT] += direction
        return extended
