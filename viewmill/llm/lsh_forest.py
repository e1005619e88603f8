"""MinHash LSH forest that groups sets into candidate buckets for Jaccard similarity search.

Each tree is a trie over its own sequence of MinHash values. Two sets with similarity `s` share a prefix of length `d`
with probability `s ** d`. Matching starts at the leaves. Prefixes are then shortened greedily, always in the tree that
adds the fewest candidate pairs relative to the recall gained, until pairs at the threshold reach the target recall.
A tree in which boilerplate causes many collisions therefore keeps a long prefix, and the other trees compensate.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.llm.words import splitmix64_mix
from viewmill.operators.frames import project, summarise
from viewmill.operators.joins import lookup_join
from viewmill.sources.storage import Stage

_DIGIT_BITS = 8


@dataclass(frozen=True)
class LSHForest:
    """LSH forest with prefix lengths from `shortest` to `longest` and a target `recall` for pairs at the threshold.

    Each trie path is stored as a `stem` (a hash of its shortest prefix) and a `branch` (one digit per additional
    level), so sorting the paths puts them in trie order.
    """

    trees: int = 24
    shortest: int = 4
    longest: int = 8
    recall: float = 0.9999
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            self.trees > 0
            and 0 < self.shortest <= self.longest < self.shortest + 64 // _DIGIT_BITS
        ):
            raise ValueError(
                "A forest needs a tree, and prefixes whose lengths differ by less than 8"
            )

    def paths(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute stems and branches, one column per tree, for the non-empty sets starting at `offsets` in `hashes`."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=(self.longest, self.trees), dtype=np.uint32
            )
            | 1
        )
        hashes = (hashes >> 32).astype(np.uint32)
        permuted = np.empty_like(hashes)
        stems = np.tile(
            splitmix64_mix(np.arange(1, self.trees + 1, dtype=np.uint64)),
            (len(offsets), 1),
        )
        branches = np.zeros_like(stems)
        for level, level_multipliers in enumerate(multipliers):
            minhashes = [
                np.minimum.reduceat(
                    np.multiply(hashes, multiplier, out=permuted), offsets
                )
                for multiplier in level_multipliers
            ]
            level_hashes = splitmix64_mix(stems + np.column_stack(minhashes))
            if level < self.shortest:
                stems = level_hashes
            else:
                branches = branches << _DIGIT_BITS | level_hashes >> (64 - _DIGIT_BITS)
        return stems.view(np.int64), branches.view(np.int64)

    def buckets(
        self, signatures_df: DataFrame, threshold: float, stage: Stage
    ) -> DataFrame:
        """Map (`node`, `stems`, `branches`) rows to (`node`, `bucket`) rows, one per matched prefix."""
        paths_df = signatures_df.select(
            "node",
            F.posexplode(F.arrays_zip("stems", "branches")).alias("tree", "path"),
        )
        leaves_df = project(
            paths_df, "node", "tree", stem="path.stems", branch="path.branches"
        )
        shared_stems_df = (
            summarise(leaves_df, "stem", leaves=F.count("*"))
            .filter(F.col("leaves") > 1)
            .select("stem")
        )
        tries_df = stage(
            lookup_join(
                leaves_df, shared_stems_df, "stem", "inner"
            ).sortWithinPartitions("tree", "stem", "branch")
        )
        depth = F.lit(self.depths(self._candidates(tries_df), threshold))[F.col("tree")]
        return project(
            tries_df, "node", bucket=F.xxhash64("stem", self._branch_prefix(depth))
        )

    def depths(
        self, pair_counts: Mapping[tuple[int, int], float], threshold: float
    ) -> list[int]:
        """Choose the prefix length for each tree, given the candidate pair counts per (tree, prefix length)."""
        depths = [self.longest] * self.trees

        def marginal_cost(tree: int) -> tuple[float, int]:
            depth = depths[tree]
            added_pairs = pair_counts.get((tree, depth - 1), 0) - pair_counts.get(
                (tree, depth), 0
            )
            return (
                added_pairs
                / (
                    math.log1p(-(threshold**depth))
                    - math.log1p(-(threshold ** (depth - 1)))
                ),
                -depth,
            )

        while collision_probability(threshold, depths) < self.recall:
            eligible_trees = [
                tree for tree, depth in enumerate(depths) if depth > self.shortest
            ]
            if not eligible_trees:
                raise ValueError(
                    f"Recall {self.recall} at similarity {threshold} needs more trees or shorter prefixes"
                )
            depths[min(eligible_trees, key=marginal_cost)] -= 1
        return depths

    def _candidates(self, tries_df: DataFrame) -> dict[tuple[int, int], float]:
        """Count candidate pairs per (tree, depth) from each trie node's leaf count, without materializing the pairs."""
        levels = {
            f"level_{depth}": depth
            for depth in range(self.shortest + 1, self.longest + 1)
        }
        prefixes_df = tries_df.withColumns(
            {name: self._branch_prefix(F.lit(depth)) for name, depth in levels.items()}
        )
        nodes_df = prefixes_df.rollup("tree", "stem", *levels).agg(
            F.count("*").cast("double").alias("leaves"),
            (self.longest - F.bit_count(F.grouping_id())).alias("depth"),
        )
        pair_count = F.sum(F.col("leaves") * (F.col("leaves") - 1) / 2)
        pair_counts_df = summarise(
            nodes_df.filter(F.col("depth") >= self.shortest),
            "tree",
            "depth",
            pairs=pair_count,
        )
        return {(tree, depth): count for tree, depth, count in pair_counts_df.collect()}

    def _branch_prefix(self, depth: Column) -> Column:
        return F.call_function(
            "shiftright", F.col("branch"), _DIGIT_BITS * (self.longest - depth)
        )


def collision_probability(similarity: float, depths: Sequence[int]) -> float:
    """Return the probability that two sets share a prefix in at least one tree."""
    return 1 - math.prod(1 - similarity**depth for depth in depths)
