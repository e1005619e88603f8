"""Sparse binary row-by-item matrices, multiplied one block of columns at a time."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_BLOCK_COLUMNS = 2048


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A COO matrix with `height` rows. The nonzero entries `(rows[i], items[i])` are distinct and sorted by item."""

    rows: np.ndarray
    items: np.ndarray
    height: int

    @staticmethod
    def of(
        packed_entries: np.ndarray, row_bits: int, height: int
    ) -> SparseBinaryMatrix:
        """Build a matrix from entries packed as `item << row_bits | row`, which may be unsorted or duplicated."""
        distinct = _deduplicate_sorted(np.sort(packed_entries))
        return SparseBinaryMatrix(
            (distinct & (2**row_bits - 1)).astype(np.intp), distinct >> row_bits, height
        )

    def sizes(self) -> np.ndarray:
        """Return the number of items in each row."""
        return np.bincount(self.rows, minlength=self.height)

    def columns(self) -> np.ndarray:
        """Return the distinct items in sorted order."""
        return _deduplicate_sorted(self.items)

    def only_rows(self, row_mask: np.ndarray) -> SparseBinaryMatrix:
        """Select the rows where `row_mask` is true and reindex them from zero."""
        entry_mask = row_mask[self.rows]
        return SparseBinaryMatrix(
            (np.cumsum(row_mask) - 1)[self.rows[entry_mask]],
            self.items[entry_mask],
            int(row_mask.sum()),
        )

    def only_shared(self) -> SparseBinaryMatrix:
        """Drop the items that occur in only one row."""
        duplicate_indices = np.flatnonzero(self.items[1:] == self.items[:-1])
        is_shared = np.zeros(len(self.items), bool)
        is_shared[duplicate_indices] = is_shared[duplicate_indices + 1] = True
        return SparseBinaryMatrix(
            self.rows[is_shared], self.items[is_shared], self.height
        )

    def overlaps(self, other: SparseBinaryMatrix) -> np.ndarray:
        """Return the intersection size of each row with each row of `other`."""
        common_items = np.intersect1d(
            self.columns(), other.columns(), assume_unique=True
        )
        counts = np.zeros((self.height, other.height))
        for (_, left_block), (_, right_block) in zip(
            self._blocks(common_items), other._blocks(common_items)
        ):
            counts += left_block @ right_block.T
        return counts

    def times(self, items: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row for each of the sorted `items`, treating missing rows as zero."""
        common_items, _, item_indices = np.intersect1d(
            self.columns(), items, assume_unique=True, return_indices=True
        )
        product = np.zeros((self.height, matrix.shape[1]))
        for column_slice, block in self._blocks(common_items):
            product += block @ matrix[item_indices[column_slice]]
        return product

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the transpose of this matrix by `matrix`, returning one row per item in `columns()`."""
        return np.concatenate(
            [
                matrix[:0],
                *(block.T @ matrix for _, block in self._blocks(self.columns())),
            ]
        )

    def _blocks(self, items: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(items), _BLOCK_COLUMNS):
            column_slice = slice(start, start + _BLOCK_COLUMNS)
            offsets = np.searchsorted(self.items, items[column_slice], "left")
            counts = np.searchsorted(self.items, items[column_slice], "right") - offsets
            column_indices = np.repeat(np.arange(len(counts)), counts)
            entry_indices = (
                np.arange(len(column_indices))
                + (offsets + counts - np.cumsum(counts))[column_indices]
            )
            block = np.zeros((len(counts), self.height), np.float32)
            block[column_indices, self.rows[entry_indices]] = 1
            yield column_slice, block.T


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[:1], values[1:].compress(values[1:] != values[:-1])])
