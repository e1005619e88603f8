"""Applies byte-pair encoding (BPE) merges to all distinct words of a corpus shard at once, within a single task.

Words are concatenated and stored as linked lists of tokens. An inverted index tracks the positions of each mergeable
pair. Merges run in rank order; each is applied at all its positions in one step, and only the adjacent pairs are
looked up again. No word is scanned twice, and a very long word costs no more per byte than a short one.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

NO_MERGE = 2**31 - 1


@dataclass(frozen=True)
class MergeTable:
    """Lookup table of the sorted token `pairs` that concatenate to another token, and the merged tokens' `ranks`."""

    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def implied_by(cls, ranks: Mapping[bytes, int]) -> MergeTable:
        """Infer merges from token ranks. Rank files list no merges, so every split into two valid tokens is one."""
        merges = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        pairs, merged_ranks = zip(*merges, (2**63 - 1, NO_MERGE))
        return cls(np.array(pairs, np.int64), np.array(merged_ranks, np.int32))

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the rank of the token that each pair merges into, or `NO_MERGE`."""
        pair_keys = np.asarray(left, np.int64) << 32 | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(self.pairs[indices] == pair_keys, self.ranks[indices], NO_MERGE)


def apply_bpe_merges(
    tokens: np.ndarray, offsets: np.ndarray, merges: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all possible merges to each word `tokens[offsets[i]:offsets[i + 1]]`; return the new tokens and offsets.

    This is equivalent to repeatedly merging each word's lowest-ranked pair, choosing the leftmost on ties.
    """
    linked_tokens = _LinkedTokens(
        np.insert(tokens.astype(np.int32), offsets, NO_MERGE), merges
    )
    while linked_tokens.due:
        linked_tokens.apply(heapq.heappop(linked_tokens.due))
    remaining = linked_tokens.token[linked_tokens.token >= 0]
    is_sentinel = remaining == NO_MERGE
    return remaining[~is_sentinel], np.flatnonzero(is_sentinel) - np.arange(
        len(offsets)
    )


class _LinkedTokens:
    """Doubly linked list of tokens with `NO_MERGE` sentinels around each word, plus an inverted index of its pairs."""

    def __init__(self, tokens: np.ndarray, merges: MergeTable):
        positions = np.arange(len(tokens), dtype=np.int32)
        self.merges = merges
        self.token = tokens
        self.before = positions - 1
        self.after = positions + 1
        # Rank of the pair starting at each position. Index entries that don't match it are stale.
        self.pending = np.full(len(tokens), NO_MERGE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        for chunk in np.array_split(positions[:-1], len(positions) // 2**19 + 1):
            self._enter(chunk)

    def apply(self, rank: int) -> None:
        """Merge the pairs with this rank, skipping stale index entries."""
        positions = np.concatenate(self.index.pop(rank))
        positions = positions[self.pending[positions] == rank]
        if not len(positions):
            return
        positions.sort()
        merge_positions = (
            self._in_turn(self._disjoint(positions), rank)
            if len(positions) > 1
            else positions
        )
        if merge_positions[-1] < positions[-1]:
            self._file(rank, positions[positions > merge_positions[-1]])
        right_positions = self.after[merge_positions]
        next_positions = self.after[right_positions]
        (
            self.token[merge_positions],
            self.token[right_positions],
            self.pending[right_positions],
        ) = (rank, -1, NO_MERGE)
        self.after[merge_positions], self.before[next_positions] = (
            next_positions,
            merge_positions,
        )
        prev_positions = self.before[merge_positions]
        self._enter(
            np.concatenate(
                [
                    merge_positions,
                    prev_positions[:1],
                    prev_positions[1:][prev_positions[1:] != merge_positions[:-1]],
                ]
            )
        )

    def _disjoint(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in "aaaa", by keeping every other pair starting from the left."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]

    def _in_turn(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Truncate `positions` after the first merge that creates a lower-ranked pair, which must be merged next.

        This only happens when the vocabulary ranks a token before its own parts.
        """
        prev_positions = self.before[positions]
        right_positions = self.after[positions]
        prev_tokens = self.token[prev_positions]
        prev_tokens[1:][prev_positions[1:] == right_positions[:-1]] = rank
        next_tokens = self.token[self.after[right_positions]]
        creates_lower_rank = (
            np.minimum(
                self.merges.rank_of(prev_tokens, rank),
                self.merges.rank_of(rank, next_tokens),
            )
            < rank
        )
        return (
            positions[: creates_lower_rank.argmax() + 1]
            if creates_lower_rank.any()
            else positions
        )

    def _enter(self, positions: np.ndarray) -> None:
        """Look up the pairs starting at these positions and index the mergeable ones."""
        ranks = self.pending[positions] = self.merges.rank_of(
            self.token[positions], self.token[self.after[positions]]
        )
        order = ranks.argsort()
        ranks = np.append(ranks[order], NO_MERGE)
        positions = positions[order]
        start = 0
        (run_ends,) = (ranks[1:] != ranks[:-1]).nonzero()
        for rank, run_end in zip(ranks[run_ends].tolist(), run_ends.tolist()):
            self._file(rank, positions[start : run_end + 1])
            start = run_end + 1

    def _file(self, rank: int, positions: np.ndarray) -> None:
        if rank not in self.index:
            self.index[rank] = []
            heapq.heappush(self.due, rank)
        self.index[rank].append(positions)
