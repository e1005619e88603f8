"""Finds near-duplicate documents with a Jaccard similarity self-join on word shingles.

1. Documents with identical word sequences are deduplicated into one node, so each is sketched and compared once.
2. An LSH forest assigns potentially similar nodes to shared buckets.
3. Nodes that share buckets are packed into blocks of bounded size. A node is replicated to one tile (block pair) per
   block containing a candidate for it, so each candidate pair is compared exactly once and never materialised as a row.
4. Each tile compares the actual shingles using matrix products and emits only link counts and a spanning forest.

For a group spanning many blocks, the tile count would grow quadratically. Its texts are therefore first compared with a
small sample of the group. This identifies a core that is provably connected, and block pairs within a core are skipped.
When counting links, unproven texts near a core join it to form a family, which `families` compares by delta encoding.

Words are runs of characters other than ASCII whitespace, with A to Z lower-cased. A text too short for one shingle,
including an empty or null text, is linked only to texts with the same words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from viewmill.functions.columns import fill_null
from viewmill.llm.components import connected_components
from viewmill.llm.families import MEMBER_SCHEMA, find_family_members, count_family_links
from viewmill.llm.lsh_forest import LSHForest
from viewmill.llm.rows import ROW_KEY, keep_one_row_per_key, select_with_row_key
from viewmill.llm.shingles import (
    find_central_component,
    linked_pairs,
    build_shingle_sets,
    find_component_roots,
)
from viewmill.llm.words import (
    offsets,
    split_batches,
    split_words,
    window_hashes,
    window_starts,
)
from viewmill.operators.frames import project, union_all, summarise
from viewmill.operators.joins import lookup_join
from viewmill.operators.ordering import top_k_per_group
from viewmill.session import get_shuffle_partitions
from viewmill.sources.storage import Stage, scratch, stage

_PANEL_TEXTS = 5

# Core ids are node ids, which are non-negative, so -1 is a safe sentinel.
_NO_CORE = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the similarity join.

    Two texts are linked if the Jaccard similarity of their `shingle_words`-word shingle sets is at least `threshold`.

    A block holds about `block_texts` texts or `block_shingles` shingles, whichever limit is reached first. This bounds
    task memory without limiting the number of matches per text.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    forest: LSHForest = LSHForest()
    block_texts: int = 1024
    block_shingles: int = 400_000

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and self.shingle_words > 0):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word"
            )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `n_links` (the number of other linked rows) for each document.

    A cluster is a connected component of linked rows. Its `class_id` is its smallest id, or null if all ids are null.
    Duplicate rows are linked like any other copies, and the threshold is inclusive. Empty input returns no rows, and
    other columns are ignored. Texts are compared in full, regardless of length.
    """
    with scratch(docs.sparkSession) as step:
        sketches = step(_compute_sketches(docs, config))
        nodes = step(_assign_components(docs, sketches, config, step, count_links=True))
        clusters = summarise(
            nodes, "component", class_id=F.min("doc_id"), class_size=F.sum("copies")
        )
        clusters_by_digest = lookup_join(nodes, clusters, "component", "inner").select(
            "digest", "class_id", "class_size", "n_links"
        )
        return stage(
            sketches.select("doc_id", "digest")
            .join(clusters_by_digest, "digest")
            .drop("digest")
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_near_duplicates` cluster, with all its columns unchanged."""
    with scratch(docs.sparkSession) as step:
        nodes = _assign_components(
            docs, _compute_sketches(docs, config), config, step, count_links=False
        )
        first_keys = summarise(nodes, "component", first=F.min(F.struct(*ROW_KEY)))
        return keep_one_row_per_key(docs, stage(first_keys.select("first.*")))


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each linked pair of distinct texts once, as `doc_id`, `other_id` and their exact `jaccard` similarity.

    A text is identified by the smallest id among its copies. The output grows quadratically with the size of a
    near-duplicate group, which `cluster_near_duplicates` avoids.
    """

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        left, right, jaccard = _verify_candidates(tile, config)
        return pa.table(
            {
                "one": tile["doc_id"].take(left),
                "other": tile["doc_id"].take(right),
                "jaccard": jaccard,
            }
        )

    with scratch(docs.sparkSession) as step:
        members, blocks = _candidates(
            step(_build_nodes(_compute_sketches(docs, config))), config, step
        )
        pairs = _group_candidates_by_tile(docs, members, blocks).applyInArrow(
            find_tile_pairs, "one long, other long, jaccard double"
        )
        ids = F.array_sort(F.array("one", "other"))
        return stage(project(pairs, doc_id=ids[0], other_id=ids[1], jaccard="jaccard"))


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    width = config.shingle_words
    forest = config.forest

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 2**19):
            words = split_words(pc.ascii_lower(batch["text"]))
            shingles = window_hashes(words.hashes(), width)[
                window_starts(words.owners(), width)
            ]
            counts = np.maximum(words.counts() - width + 1, 0)
            stems, branches = forest.paths(shingles, offsets(counts)[:-1][counts > 0])
            signature_offsets = offsets((counts > 0) * forest.trees)
            texts = words.joined(words.bounds[:-1], words.bounds[1:])
            columns = {
                "digest": pa.array(
                    [hashlib.sha256(text).digest()[:16] for text in texts]
                ),
                "n_shingles": counts,
                "stems": pa.ListArray.from_arrays(signature_offsets, stems.ravel()),
                "branches": pa.ListArray.from_arrays(
                    signature_offsets, branches.ravel()
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", *ROW_KEY)} | columns
            )

    return select_with_row_key(
        docs, "text", doc_id=F.col("doc_id").cast("long")
    ).mapInArrow(
        sketch_batches,
        """doc_id long, id_key long, text_key long, digest binary, n_shingles long,
           stems array<long>, branches array<long>""",
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Deduplicate sketches by word sequence, keeping the first row's key and assigning a unique `node` id."""
    first = F.min(F.struct(*ROW_KEY, "doc_id", "n_shingles", "stems", "branches"))
    deduplicated = summarise(sketches, "digest", copies=F.count("*"), first=first)
    return project(
        deduplicated,
        "digest",
        "copies",
        "first.*",
        node=F.monotonically_increasing_id(),
    )


def _assign_components(
    docs: DataFrame,
    sketches: DataFrame,
    config: SimilarityConfig,
    step: Stage,
    *,
    count_links: bool,
) -> DataFrame:
    """Return the nodes with their `component` and per-row `n_links`, which is exact if `count_links` is set."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        left, right, _ = _verify_candidates(tile, config)
        node_ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        links = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        roots = node_ids[find_component_roots(left, right, np.argsort(node_ids))]
        return pa.table(
            {"node": node_ids, "anchor": roots, "links": links.astype(np.int64)}
        ).filter(links > 0)

    nodes = step(_build_nodes(sketches))
    members, blocks = _candidates(nodes, config, step)
    blocks, core_links = _split_core_blocks(docs, blocks, config, step, count_links)
    tile_links = _group_candidates_by_tile(docs, members, blocks).applyInArrow(
        count_tile_links, "node long, anchor long, links long"
    )
    partial_counts = step(union_all([tile_links, *core_links]))
    links = summarise(partial_counts, "node", links=F.sum("links"))
    components = connected_components(partial_counts, "node", "anchor", step)
    return project(
        nodes.join(links, "node", "left").join(components, "node", "left"),
        *("digest", "copies", "doc_id", *ROW_KEY),
        component=F.coalesce("component", "node"),
        n_links=fill_null("links", 0) + F.col("copies") - 1,
    )


def _candidates(
    nodes: DataFrame, config: SimilarityConfig, step: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the (`node`, `bucket`) memberships of buckets with multiple nodes, and those nodes' block assignments.

    Nodes are grouped by `leader`, the smallest node id in any of their buckets.
    """
    members = config.forest.buckets(nodes, config.threshold, step)
    shared_buckets = summarise(
        members, "bucket", leader=F.min("node"), size=F.count("*")
    ).filter(F.col("size") > 1)
    members = step(lookup_join(members, shared_buckets.drop("size"), "bucket", "inner"))
    candidate_nodes = summarise(members, "node", leader=F.min("leader")).join(
        nodes.drop("stems", "branches"), "node"
    )
    return members, step(
        _blocks(candidate_nodes.withColumn("core", F.lit(_NO_CORE)), config)
    )


def _blocks(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add a `block` id by hash-partitioning each (`leader`, `core`) group into enough `pieces` for the block limits."""
    block_fraction = F.greatest(
        F.col("n_shingles") / config.block_shingles, F.lit(1 / config.block_texts)
    )
    group_keys = ["leader", "core"]
    with_block_counts = lookup_join(
        nodes,
        summarise(nodes, *group_keys, pieces=F.ceil(F.sum(block_fraction))),
        group_keys,
        "inner",
    )
    return with_block_counts.withColumn(
        "block", F.xxhash64(*group_keys, F.pmod(F.xxhash64("digest"), "pieces"))
    )


def _split_core_blocks(
    docs: DataFrame,
    blocks: DataFrame,
    config: SimilarityConfig,
    step: Stage,
    count_links: bool,
) -> tuple[DataFrame, list[DataFrame]]:
    """Move the `core` of each multi-block leader group into separate blocks, and count the links within it."""

    def select_core_members(block: pa.Table) -> pa.Table:
        block = block.sort_by([("seat", "descending")])
        sample_size = np.count_nonzero(block["seat"].to_numpy())
        texts = block["text"].combine_chunks()
        if count_links:
            is_member, member_columns = find_family_members(
                texts, sample_size, config.shingle_words, config.threshold
            )
        else:
            is_member = find_central_component(
                build_shingle_sets(texts, config.shingle_words),
                sample_size,
                config.threshold,
            )
            member_columns = {"is_proven": is_member}
        node_columns = {
            "node": block["node"],
            "copies": block["copies"],
            "core": block["leader"],
        }
        return pa.table(node_columns | member_columns)[sample_size:].filter(
            is_member[sample_size:]
        )

    large_groups = blocks.filter(F.col("pieces") > 1).select(
        "node", "copies", "leader", "block", "digest", *ROW_KEY
    )
    if large_groups.isEmpty():
        return blocks, []
    texts = step(
        select_with_row_key(docs, "text").join(large_groups, ROW_KEY).distinct()
    )
    samples = top_k_per_group(
        texts.drop("block"), ["leader"], ["digest"], _PANEL_TEXTS, "seat"
    )
    block_samples = lookup_join(
        large_groups.select("leader", "block").distinct(), samples, "leader", "inner"
    )
    with_samples = _repartition_and_group(
        project(texts, "*", seat=F.lit(0)).unionByName(block_samples), "block"
    )
    member_schema = MEMBER_SCHEMA if count_links else "is_proven boolean"
    cores = step(
        with_samples.applyInArrow(
            select_core_members, f"node long, copies long, core long, {member_schema}"
        )
    )
    link_counts = [
        _count_proven_links(cores.filter("is_proven").select("node", "copies", "core"))
    ]
    if count_links:
        link_counts.append(
            count_family_links(
                cores, config.threshold, config.block_texts, config.block_shingles
            )
        )
    nodes = blocks.drop("core", "pieces", "block").join(
        cores.select("node", "core"), "node", "left"
    )
    return step(_blocks(nodes.fillna(_NO_CORE, "core"), config)), link_counts


def _count_proven_links(proven: DataFrame) -> DataFrame:
    """Derive link counts among each core's proven texts from their total row count, without comparing them."""
    cores = summarise(proven, "core", anchor=F.min("node"), rows=F.sum("copies"))
    return project(
        lookup_join(proven, cores, "core", "inner"),
        "node",
        "anchor",
        links=F.col("rows") - F.col("copies"),
    )


def _group_candidates_by_tile(
    docs: DataFrame, members: DataFrame, blocks: DataFrame
) -> GroupedData:
    """Group the candidate texts by the block pair in which they will be compared."""
    assigned = members.join(blocks.select("node", "block", "core"), "node")
    buckets = summarise(
        assigned, "bucket", blocks=F.collect_set(F.struct("block", "core"))
    )
    by_core = buckets.withColumn("core", F.explode(F.array_distinct("blocks.core")))
    blocks_outside_core = F.filter(
        "blocks",
        lambda other: (other["core"] != F.col("core")) | (other["core"] == _NO_CORE),
    )
    candidate_blocks = by_core.withColumn(
        "blocks", blocks_outside_core["block"]
    ).filter(F.size("blocks") > 0)
    with_candidates = lookup_join(
        assigned, candidate_blocks, ["bucket", "core"], "inner"
    )
    partner_blocks = summarise(
        with_candidates,
        "node",
        partners=F.array_distinct(F.flatten(F.collect_list("blocks"))),
    )
    texts = (
        select_with_row_key(docs, "text")
        .join(blocks.join(partner_blocks, "node"), ROW_KEY)
        .distinct()
    )
    tiled = project(
        texts.withColumn("partner", F.explode("partners")),
        *("node", "doc_id", "copies", "block", "text"),
        low=F.least("block", "partner"),
        high=F.greatest("block", "partner"),
    )
    return _repartition_and_group(tiled, "low", "high")


def _repartition_and_group(texts: DataFrame, *keys: str) -> GroupedData:
    return texts.repartition(get_shuffle_partitions(texts.sparkSession), *keys).groupBy(
        *keys
    )


def _verify_candidates(
    tile: pa.Table, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return linked row pairs and their similarities, across the tile's two blocks or within its single block."""
    shingles = build_shingle_sets(tile["text"].combine_chunks(), config.shingle_words)
    low_mask, high_mask = (
        pc.equal(tile["block"], tile[side]).to_numpy() for side in ("low", "high")
    )
    return linked_pairs(shingles, low_mask, high_mask, config.threshold)
