"""Counts links within large groups of near-duplicates, such as pages from one template, using delta encoding.

A family is a set of texts close to the same consensus shingle set. Each text is encoded as a delta: the indices of the
consensus shingles it is missing, and the shingles it adds. The intersection size of two texts is the consensus size,
minus what each is missing, plus the overlap of their deltas, so exact Jaccard similarity needs neither full text.

Deltas are small, so many fit in a block. A family is split into only as many blocks as are needed to keep all tasks
busy. Shuffled rows grow linearly with family size until those blocks are full, and quadratically after that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.llm.presence import SparseBinaryMatrix
from viewmill.llm.shingles import (
    find_consensus_clique,
    consensus_shingles,
    distances_from_consensus,
    find_component_roots,
    build_shingle_sets_with_decoder,
)
from viewmill.llm.words import offsets
from viewmill.operators.frames import project, summarise
from viewmill.operators.joins import lookup_join
from viewmill.session import get_shuffle_partitions

MEMBER_SCHEMA = (
    "is_proven boolean, n_shingles long, lacking array<int>, added array<binary>"
)

# Beyond this distance from the consensus, a delta is no smaller than its text, so the text is compared directly.
_FAMILY_RADIUS = 0.3

_STRIPS_PER_BLOCK = 16
_TILE_KEYS = ["core", "low", "high"]


def find_family_members(
    texts: pa.Array, sample_size: int, width: int, threshold: float
) -> tuple[np.ndarray, dict]:
    """Return a family membership mask and the `MEMBER_SCHEMA` columns for all texts.

    The first `sample_size` texts define the consensus. Because they come first, their shingles get the same indices in
    every block. Any two texts marked `is_proven` are guaranteed to be linked.
    """
    shingles, decode = build_shingle_sets_with_decoder(texts, width)
    consensus = consensus_shingles(shingles, sample_size)
    is_proven = find_consensus_clique(shingles, sample_size, threshold)
    is_member = is_proven | (
        distances_from_consensus(shingles, sample_size) < _FAMILY_RADIUS
    )
    members = shingles.only_rows(is_member)
    in_consensus = consensus[members.items]

    def group_by_text(member_rows: np.ndarray, values: pa.Array) -> pa.ListArray:
        counts = np.bincount(
            np.flatnonzero(is_member)[member_rows], minlength=len(texts)
        )
        return pa.ListArray.from_arrays(
            offsets(counts), values.take(member_rows.argsort(kind="stable"))
        )

    is_missing = np.ones((members.height, consensus.sum()), bool)
    is_missing[
        members.rows[in_consensus], offsets(consensus)[members.items[in_consensus]]
    ] = False
    member_rows, missing_indices = is_missing.nonzero()
    return is_member, {
        "is_proven": is_proven,
        "n_shingles": shingles.sizes(),
        "lacking": group_by_text(member_rows, pa.array(missing_indices, pa.int32())),
        "added": group_by_text(
            members.rows[~in_consensus], decode(members.items[~in_consensus])
        ),
    }


def count_family_links(
    members: DataFrame, threshold: float, batch_size: int, block_shingles: int
) -> DataFrame:
    """Return (`node`, `anchor`, `links`) rows for the links within each family, excluding pairs of proven texts.

    `members` has `node`, `copies`, the family id `core`, and the `MEMBER_SCHEMA` columns. A node gets one row per tile
    in which it has links: `links` counts its linked rows in that tile, and `anchor` is its local component's root.
    """
    tiles = build_family_tiles(members, batch_size, block_shingles).repartition(
        get_shuffle_partitions(members.sparkSession), *_TILE_KEYS
    )
    return tiles.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: _count_tile_links(tile, threshold, batch_size),
        "node long, anchor long, links long",
    )


def build_family_tiles(
    members: DataFrame, batch_size: int, block_shingles: int
) -> DataFrame:
    """Assign each member a `block` and replicate it to every block pair (`low`, `high`) in which it is compared."""
    n_texts = F.count("*")
    total_delta_size = F.sum(F.size("lacking") + F.size("added"))
    blocks_for_size = F.greatest(
        total_delta_size / block_shingles, n_texts / (_STRIPS_PER_BLOCK * batch_size)
    )
    blocks_for_parallelism = F.least(
        2 * n_texts / batch_size,
        F.lit(math.isqrt(get_shuffle_partitions(members.sparkSession)) + 1),
    )
    block_counts = summarise(
        members,
        "core",
        "is_proven",
        blocks=F.ceil(F.greatest(blocks_for_size, blocks_for_parallelism)),
    )
    is_proven = F.col("is_proven")
    n_unproven_blocks = F.col("loose")
    n_blocks = F.col("blocks")
    layouts = summarise(
        block_counts,
        "core",
        loose=F.sum(F.when(~is_proven, n_blocks)),
        blocks=F.sum(n_blocks),
    ).filter(n_unproven_blocks > 0)

    # Unproven blocks are numbered first and pair with every block. Proven blocks pair only with unproven ones.
    node_hash = F.xxhash64("node")
    assigned = project(
        lookup_join(members, layouts, "core", "inner"),
        *members.columns,
        block=F.when(
            is_proven,
            n_unproven_blocks + F.pmod(node_hash, n_blocks - n_unproven_blocks),
        ).otherwise(F.pmod(node_hash, n_unproven_blocks)),
        partner=F.explode(
            F.sequence(
                F.lit(0), F.when(is_proven, n_unproven_blocks).otherwise(n_blocks) - 1
            )
        ),
    )
    return project(
        assigned,
        "*",
        low=F.least("block", "partner"),
        high=F.greatest("block", "partner"),
    ).drop("partner")


def _count_tile_links(tile: pa.Table, threshold: float, batch_size: int) -> pa.Table:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    links = np.zeros(len(tile))
    roots = np.arange(len(tile))
    order = np.argsort(nodes)
    for left, right in _iter_linked_pairs(tile, threshold, batch_size):
        links += np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        needs_merge = roots[left] != roots[right]
        if needs_merge.any():
            roots = find_component_roots(
                roots[left[needs_merge]], roots[right[needs_merge]], order
            )[roots]
    return pa.table(
        {"node": nodes, "anchor": nodes[roots], "links": links.astype(np.int64)}
    ).filter(links > 0)


def _iter_linked_pairs(
    tile: pa.Table, threshold: float, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield linked row indices across the tile's two blocks, or within its single block, one batch pair at a time."""
    missing = tile["lacking"].combine_chunks()
    added = tile["added"].combine_chunks()
    additions = _build_presence_matrix(
        added,
        2 * added.flatten().dictionary_encode().indices.to_numpy().astype(np.int64) + 1,
    )
    deletions, additions = (
        _build_presence_matrix(
            missing, 2 * missing.flatten().to_numpy().astype(np.int64)
        ),
        additions.only_shared(),
    )
    deltas = SparseBinaryMatrix.of(
        np.concatenate(
            [matrix.items << 32 | matrix.rows for matrix in (deletions, additions)]
        ),
        32,
        len(tile),
    )

    sizes = tile["n_shingles"].to_numpy()
    n_missing = deletions.sizes()
    n_in_consensus = sizes - added.value_lengths().to_numpy()
    is_candidate = (n_in_consensus + additions.sizes()) / sizes >= threshold

    def build_batches(side: str) -> list[tuple[np.ndarray, SparseBinaryMatrix]]:
        selected = is_candidate & pc.equal(tile["block"], tile[side]).to_numpy()
        batch_ids = np.where(selected, offsets(selected)[:-1] // batch_size, -1)
        return [
            (np.flatnonzero(batch_ids == n), deltas.only_rows(batch_ids == n))
            for n in range(batch_ids.max() + 1)
        ]

    is_single_block = tile["low"][0] == tile["high"][0]
    left_batches = build_batches("low")
    right_batches = left_batches if is_single_block else build_batches("high")
    for batch_id, (left_rows, left_deltas) in enumerate(left_batches):
        for right_rows, right_deltas in right_batches[
            batch_id if is_single_block else 0 :
        ]:
            intersection = (
                left_deltas.overlaps(right_deltas)
                + n_in_consensus[left_rows, None]
                - n_missing[right_rows]
            )
            is_linked = (
                intersection
                / (sizes[left_rows, None] + sizes[right_rows] - intersection)
                >= threshold
            )
            left, right = np.nonzero(
                np.triu(is_linked, 1) if left_rows is right_rows else is_linked
            )
            yield left_rows[left], right_rows[right]


def _build_presence_matrix(
    lists: pa.ListArray, items: np.ndarray
) -> SparseBinaryMatrix:
    return SparseBinaryMatrix.of(
        items << 32 | pc.list_parent_indices(lists).to_numpy(), 32, len(lists)
    )
