"""Contingency tables of term counts for each pair of sources in a language, computed by one-hot matrix products.

Each source is one-hot encoded with one row per term and one column per distinct count (level). The Gram matrix of this
encoding gives, for any two sources, the number of terms with each combination of counts. Any metric that depends only
on the two counts can then be evaluated per cell instead of per term.

The product is partitioned into blocks of terms and bands of sources. Terms of similar frequency share a block, so most
blocks have few levels. Tile size is fixed, regardless of the size of a language or source.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.functions.columns import integer_divide
from viewmill.operators.frames import project
from viewmill.session import get_shuffle_partitions

# A tile's product has at most (256 * 16)^2 cells. Each is at most 256, so single precision is exact.
BLOCK_TERMS = 256
BAND_SOURCES = 16

_TILE_KEYS = ["lang", "block", "low", "high"]
_CELL_SCHEMA = "lang string, first long, second long, first_count long, second_count long, terms long"


def compute_joint_counts(
    counts: DataFrame,
    shapes: DataFrame,
    block_terms: int = BLOCK_TERMS,
    band_sources: int = BAND_SOURCES,
) -> DataFrame:
    """Count the `terms` per `lang` with `first_count` in source `first` and `second_count` in a later source `second`.

    `shapes` has `n_terms` and `n_sources` for each `lang`. `counts` has the positive entries as (`lang`, `term_number`,
    `source_number`, `count`), with terms and sources indexed from 0. The output also includes cells for zero counts. A
    cell is emitted once per contributing block, and every source pair has a (0, 0) cell, even if it contains no terms.
    """
    last_band = integer_divide(F.col("n_sources") - 1, band_sources)
    tiles = (
        shapes.withColumn(
            "block",
            _explode_range(
                0,
                integer_divide(F.greatest(F.col("n_terms") - 1, F.lit(0)), block_terms),
            ),
        )
        .repartition(get_shuffle_partitions(shapes.sparkSession), "lang", "block")
        .withColumn("low", _explode_range(0, last_band))
        .withColumn("high", _explode_range(F.col("low"), last_band))
    )
    band = integer_divide("source_number", band_sources)
    entries = project(
        counts.join(shapes, "lang").withColumn("partner", _explode_range(0, last_band)),
        "source_number",
        "count",
        row=F.col("term_number") % block_terms,
        lang="lang",
        block=integer_divide("term_number", block_terms),
        low=F.least(band, "partner"),
        high=F.greatest(band, "partner"),
    )
    tiles, entries = (
        df.repartition(get_shuffle_partitions(df.sparkSession), *_TILE_KEYS).groupBy(
            *_TILE_KEYS
        )
        for df in (tiles.select(*_TILE_KEYS, "n_terms", "n_sources"), entries)
    )
    compute_counts = partial(
        _compute_tile_counts, block_terms=block_terms, band_sources=band_sources
    )
    return tiles.cogroup(entries).applyInArrow(
        lambda tile, rows: compute_counts(tile, rows), _CELL_SCHEMA
    )


def _explode_range(first: Column | int, last: Column) -> Column:
    return F.explode(F.sequence(F.lit(first).cast("long"), last))


def _compute_tile_counts(
    tile: pa.Table, entries: pa.Table, block_terms: int, band_sources: int
) -> pa.Table:
    (tile_spec,) = tile.to_pylist()
    n_rows = min(block_terms, tile_spec["n_terms"] - tile_spec["block"] * block_terms)
    row, source, count = (
        entries[name].to_numpy() for name in ("row", "source_number", "count")
    )

    def one_hot_encode(band: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a band's one-hot matrix, along with the source and level of each column."""
        columns = []
        for source_number in range(
            band * band_sources, min((band + 1) * band_sources, tile_spec["n_sources"])
        ):
            counts = np.zeros(n_rows, np.int64)
            source_mask = source == source_number
            counts[row[source_mask]] = count[source_mask]
            levels = np.union1d(counts, [0])
            columns.append(
                (
                    (counts[:, None] == levels).astype(np.float32),
                    np.full(len(levels), source_number),
                    levels,
                )
            )
        return tuple(map(np.hstack, zip(*columns)))

    (left, left_sources, left_levels), (right, right_sources, right_levels) = (
        one_hot_encode(tile_spec["low"]),
        one_hot_encode(tile_spec["high"]),
    )
    product = left.T @ right
    keep_mask = product > 0
    keep_mask[np.ix_(left_levels == 0, right_levels == 0)] = True
    left_indices, right_indices = np.divmod(
        np.flatnonzero(keep_mask & (left_sources[:, None] < right_sources)),
        len(right_sources),
    )
    return pa.table(
        {
            "lang": pa.repeat(tile_spec["lang"], len(left_indices)),
            "first": left_sources[left_indices],
            "second": right_sources[right_indices],
            "first_count": left_levels[left_indices],
            "second_count": right_levels[right_indices],
            "terms": product[left_indices, right_indices].astype(np.int64),
        }
    )
