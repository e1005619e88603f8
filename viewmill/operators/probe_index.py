"""Approximate nearest neighbour search at a fixed cost per query, using an inverted file (IVF) index of k-means cells.

Each cell is a Parquet partition. A query probes only the cells of its nearest centroids, and partitions that no query
probes are pruned. With about as many cells as vectors per cell, the cost per query grows with the square root of the
index size. Cells are grouped into buckets, and a query is shuffled to a bucket once regardless of how many of its
cells it probes. Large or heavily probed buckets are split across multiple tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.arrow import from_matrix, to_matrix
from viewmill.functions.columns import ColumnOrName
from viewmill.operators.cell_tree import distance_slices, meet_by_cell, tile_rows
from viewmill.operators.frames import project
from viewmill.operators.joins import lookup_join
from viewmill.operators.sampling import sample_rows
from viewmill.operators.vector_index import (
    ANY_REACH,
    HIT_COLUMNS,
    closest,
    identity_of,
    tile_hits,
    visit_cells,
)
from viewmill.sources.storage import materialize
from viewmill.sources.warehouse import Table

# These limit only the broadcast centroids and their training sample. Every vector is still indexed.
MAX_CELLS = 2**14
MAX_TRAINING_VECTORS = 2**18

_TRAINING_VECTORS_PER_CELL = 64
_KMEANS_ITERATIONS = 20
_HITS_PER_STEP = 1_000_000


@dataclass(frozen=True)
class IVFIndex:
    """IVF index of `members` (`neighbour`, `vector`, `cell`), with cell centroids (`centres`) and counts (`sizes`)."""

    members: DataFrame
    centres: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def build(
        rows: DataFrame,
        key: str,
        vector: ColumnOrName,
        table: Table,
        cells: int | None = None,
        seed: int = 0,
    ) -> None:
        """Overwrite `table` with an index of the full vectors, partitioned into at most `cells` cells.

        Each vector is assigned to the cell of its nearest centroid.
        """
        if cells is not None and not 1 <= cells <= MAX_CELLS:
            raise ValueError(f"cells must be between 1 and {MAX_CELLS}")
        members = project(rows, neighbour=key, vector=vector)
        cells = cells or min(math.isqrt(members.count()) + 1, MAX_CELLS)
        sample = sample_rows(
            members,
            "neighbour",
            min(_TRAINING_VECTORS_PER_CELL * cells, MAX_TRAINING_VECTORS),
            seed,
        )
        centres = _fit_centroids(sample, cells, seed)
        assignments = materialize(
            members.withColumn(
                "cell", _nearest_cells(rows.sparkSession, "vector", centres, 1)[0]
            )
        )
        cell_counts = dict(assignments.groupBy("cell").count().collect())
        sizes = [cell_counts.get(cell, 0) for cell in range(len(centres))]
        table.replace(
            assignments,
            partition_by=["cell"],
            properties={"centres": centres.tolist(), "sizes": sizes},
        )

    @classmethod
    def load(cls, table: Table) -> IVFIndex:
        """Load an index written by `build`."""
        return cls(
            table.read(),
            np.array(table.properties["centres"]),
            np.array(table.properties["sizes"], np.int64),
        )

    def nearest(
        self,
        rows: DataFrame,
        key: str,
        vector: ColumnOrName,
        k: int,
        num_probes: int,
        *,
        rounded: bool = False,
        rows_per_task: int | None = None,
    ) -> DataFrame:
        """Find each row's `k` nearest neighbours within its `num_probes` nearest cells.

        The result has columns (key, `neighbour`, `distance`, `rank`). Distances are squared and, with `rounded`,
        rounded to nine decimal places; ties go to the smaller key. Query vectors are deduplicated before the search.
        The result is exact when every cell is probed.
        """
        query_id = identity_of(vector)
        distinct_queries = project(rows, query=query_id, vector=vector).distinct()
        metric = "rounded_squared" if rounded else "squared"
        task_size = rows_per_task or tile_rows(
            rows.sparkSession, int(self.sizes.sum()), self.centres.shape[-1]
        )
        if num_probes >= max(len(self.centres), 1):
            queries = project(
                materialize(distinct_queries),
                "*",
                cell=F.lit(0),
                reach=F.lit(ANY_REACH),
            )
            hits = visit_cells(
                queries, self.members.withColumn("cell", F.lit(0)), k, metric, task_size
            )
        else:
            hits = self._probe(distinct_queries, k, num_probes, metric, task_size)
        neighbours = lookup_join(
            project(rows, key, query=query_id), closest(hits, k), "query", "inner"
        )
        return neighbours.select(key, "neighbour", "distance", "rank")

    def _probe(
        self,
        queries: DataFrame,
        k: int,
        num_probes: int,
        metric: str,
        rows_per_task: int,
    ) -> DataFrame:
        cells = _nearest_cells(queries.sparkSession, "vector", self.centres, num_probes)
        routed_queries = materialize(
            project(queries, "*", cells=cells, reach=F.lit(ANY_REACH))
        )
        probed_cells = [
            cell
            for (cell,) in routed_queries.select(F.explode("cells"))
            .distinct()
            .collect()
        ]
        # Cell sizes are skewed, so leave headroom when sizing the buckets.
        num_buckets = int(1.25 * self.sizes[probed_cells].sum() / rows_per_task) + 1
        exploded_queries = routed_queries.withColumn(
            "cell",
            F.explode(
                F.array_distinct(
                    F.transform("cells", lambda cell_id: cell_id % num_buckets)
                )
            ),
        )
        bucketed_queries = exploded_queries.withColumn(
            "cells",
            F.filter("cells", lambda cell_id: cell_id % num_buckets == F.col("cell")),
        )
        candidates = self.members.filter(F.col("cell").isin(probed_cells))
        members = project(
            candidates,
            "neighbour",
            "vector",
            home="cell",
            cell=F.col("cell") % num_buckets,
        )
        cogrouped = meet_by_cell(
            bucketed_queries, "query", members, "neighbour", rows_per_task
        )
        return cogrouped.applyInArrow(
            lambda query_table, member_table: _search_local_top_k(
                query_table, member_table, k, metric
            ),
            HIT_COLUMNS,
        )

    def scanned(self, vector: ColumnOrName, num_probes: int) -> Column:
        """Return the number of indexed vectors that `nearest` compares with the query vector."""
        sizes = self.sizes

        @F.arrow_udf("bigint")
        def count_members(cells: pa.Array) -> pa.Array:
            return pa.array(
                sizes[cells.flatten().to_numpy()]
                .reshape(len(cells), min(num_probes, len(sizes)))
                .sum(axis=1)
            )

        return count_members(
            _nearest_cells(self.members.sparkSession, vector, self.centres, num_probes)
        )


def _search_local_top_k(
    queries: pa.Table, members: pa.Table, k: int, metric: str
) -> pa.Table:
    """Within a task, find each query's `k` nearest members among those whose `home` is in the query's `cells`."""
    top_k = tile_hits(queries[:0], members, k, metric)
    if not (len(queries) and len(members)):
        return top_k
    query_cells = queries["cells"].combine_chunks()
    member_cells = members["home"].to_numpy()
    query_indices = pc.list_parent_indices(query_cells).to_numpy()
    probed_cells = query_cells.flatten().to_numpy()
    queries, unique_cells = queries.drop_columns("cells").combine_chunks(), np.unique(
        member_cells
    )
    for cell_batch in np.array_split(
        unique_cells, 1 + len(probed_cells) * k // _HITS_PER_STEP
    ):
        batch_hits = [
            tile_hits(
                queries.take(query_indices[probed_cells == cell_id]),
                members.filter(member_cells == cell_id),
                k,
                metric,
            )
            for cell_id in cell_batch
        ]
        hits = pa.concat_tables([top_k, *batch_hits])
        hit_queries = pc.index_in(hits["query"], queries["query"]).to_numpy()
        order = np.lexsort(
            (hits["neighbour"].to_numpy(), hits["distance"].to_numpy(), hit_queries)
        )
        top_k = hits.take(
            order[
                np.arange(len(order))
                - hit_queries[order].searchsorted(hit_queries[order])
                < k
            ]
        )
    return top_k


def _nearest_cells(
    spark: SparkSession, vector: ColumnOrName, centres: np.ndarray, count: int
) -> Column:
    """Return the `count` nearest cells, ordered by distance and then cell ID, so a higher `count` only adds cells."""
    if count < 1:
        raise ValueError("At least one cell must be probed")
    broadcast_centres = spark.sparkContext.broadcast(centres)

    def select_nearest(sq_distances: np.ndarray) -> np.ndarray:
        return (
            sq_distances.argmin(axis=1, keepdims=True)
            if count == 1
            else sq_distances.argsort(kind="stable")[:, :count]
        )

    @F.arrow_udf("array<int>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        if not (len(vectors) and len(broadcast_centres.value)):
            return from_matrix(np.zeros((len(vectors), 0), np.int32))
        slices = distance_slices(
            to_matrix(vectors, broadcast_centres.value.shape[1]),
            broadcast_centres.value,
        )
        return from_matrix(
            np.concatenate(
                [
                    select_nearest(sq_distances).astype(np.int32)
                    for _, sq_distances in slices
                ]
            )
        )

    return assign_cells(vector)


def _fit_centroids(sample: DataFrame, cells: int, seed: int) -> np.ndarray:
    """Fit centroids with Lloyd's k-means, initialised from random distinct vectors. Empty clusters are dropped."""

    def fit_kmeans(sample_table: pa.Table) -> pa.Table:
        points = np.unique(
            to_matrix(sample_table["vector"], len(sample_table["vector"][0])), axis=0
        )
        centres = np.random.default_rng(seed).permutation(points)[:cells]
        for _ in range(_KMEANS_ITERATIONS):
            assignments = np.concatenate(
                [
                    sq_distances.argmin(axis=1)
                    for _, sq_distances in distance_slices(points, centres)
                ]
            )
            sizes = np.bincount(assignments)
            centres = np.column_stack(
                [
                    np.bincount(assignments, coords)[sizes > 0] / sizes[sizes > 0]
                    for coords in points.T
                ]
            )
        return pa.table({"centre": from_matrix(centres)})

    centres_df = (
        sample.withColumn("all", F.lit(True))
        .groupBy("all")
        .applyInArrow(fit_kmeans, "centre array<double>")
    )
    return np.array(centres_df.toArrow()["centre"].to_pylist())
