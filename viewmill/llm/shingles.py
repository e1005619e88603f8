"""Computes exact word-shingle similarity for a bounded number of texts within a single task.

The first `n_reference` rows of a block are its reference rows. Results established against them are valid across all
blocks that start with the same reference rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewmill.llm.presence import SparseBinaryMatrix
from viewmill.llm.words import split_words, window_starts


def build_shingle_sets(texts: pa.Array, width: int) -> SparseBinaryMatrix:
    """Build each text's shingle set. Shingles are dictionary-encoded to avoid false matches from hash collisions."""
    return build_shingle_sets_with_decoder(texts, width)[0]


def build_shingle_sets_with_decoder(
    texts: pa.Array, width: int
) -> tuple[SparseBinaryMatrix, Callable[[np.ndarray], pa.Array]]:
    """Return the shingle sets, with ids in order of first appearance, and a function that decodes ids to words."""
    words = split_words(pc.ascii_lower(texts))
    row_indices = words.owners()
    starts = window_starts(row_indices, width)
    word_id_windows = np.lib.stride_tricks.sliding_window_view(words.numbers(), width)[
        starts
    ]
    shingles = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(4 * width), len(starts), [None, pa.py_buffer(word_id_windows)]
    )
    shingle_ids = shingles.dictionary_encode().indices.to_numpy().astype(np.int64)

    def decode_shingles(ids: np.ndarray) -> pa.Array:
        first_starts = starts[np.maximum.accumulate(shingle_ids).searchsorted(ids)]
        return pa.array(words.joined(first_starts, first_starts + width), pa.binary())

    return (
        SparseBinaryMatrix.of(shingle_ids << 32 | row_indices[starts], 32, len(texts)),
        decode_shingles,
    )


def linked_pairs(
    shingles: SparseBinaryMatrix,
    left_mask: np.ndarray,
    right_mask: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left row, right row and Jaccard similarity of each pair that meets `threshold`.

    The masks must be equal or disjoint.
    """
    sizes = shingles.sizes()
    shared = shingles.only_shared()
    is_candidate = shared.sizes() / sizes >= threshold
    left_mask = is_candidate & left_mask
    right_mask = is_candidate & right_mask
    intersection_sizes = shared.only_rows(left_mask).overlaps(
        shared.only_rows(right_mask)
    )
    jaccard = intersection_sizes / (
        sizes[left_mask][:, None] + sizes[right_mask] - intersection_sizes
    )
    is_match = jaccard >= threshold
    left_indices, right_indices = np.nonzero(
        np.triu(is_match, 1) if np.array_equal(left_mask, right_mask) else is_match
    )
    return (
        np.flatnonzero(left_mask)[left_indices],
        np.flatnonzero(right_mask)[right_indices],
        jaccard[left_indices, right_indices],
    )


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return each row's root: the row of its connected component that comes first in `order`."""
    rank = np.argsort(order)
    parents = np.arange(len(order))
    src = rank[src]
    dst = rank[dst]
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
        src, dst = parents[src], parents[dst]
        src, dst = src[src != dst], dst[src != dst]
    return order[parents[rank]]


def find_consensus_clique(
    shingles: SparseBinaryMatrix, n_reference: int, threshold: float
) -> np.ndarray:
    """Return a mask of the rows within half the allowed Jaccard distance of the consensus shingle set.

    Jaccard distance satisfies the triangle inequality, so any two of these rows meet the similarity threshold.
    """
    return distances_from_consensus(shingles, n_reference) < (1 - threshold) / 2 - 1e-12


def find_central_component(
    shingles: SparseBinaryMatrix, n_reference: int, threshold: float
) -> np.ndarray:
    """Return a mask of the connected component that contains the reference row closest to the consensus."""
    all_rows = np.ones(shingles.height, bool)
    src, dst, _ = linked_pairs(shingles, all_rows, all_rows, threshold)
    roots = find_component_roots(src, dst, np.arange(shingles.height))
    return (
        roots
        == roots[
            np.argmin(distances_from_consensus(shingles, n_reference)[:n_reference])
        ]
    )


def consensus_shingles(shingles: SparseBinaryMatrix, n_reference: int) -> np.ndarray:
    """Return a mask of the shingles in a majority of the reference rows, which filters out edits to any one text."""
    return (
        2
        * np.bincount(
            shingles.items[shingles.rows < n_reference],
            minlength=shingles.items[-1] + 1,
        )
        > n_reference
    )


def distances_from_consensus(
    shingles: SparseBinaryMatrix, n_reference: int
) -> np.ndarray:
    """Return each row's Jaccard distance from the `consensus_shingles` of the reference rows."""
    consensus_mask = consensus_shingles(shingles, n_reference)
    intersection_sizes = np.bincount(
        shingles.rows[consensus_mask[shingles.items]], minlength=shingles.height
    )
    return 1 - intersection_sizes / (
        shingles.sizes() + consensus_mask.sum() - intersection_sizes
    )
