"""Tests comparing the IVF index and random-projection hashing with brute-force search."""

import re

import numpy as np
import pytest

from tests.support.compare import assert_same_rows, get_physical_plan
from viewmill.operators import probe_index
from viewmill.operators.probe_index import IVFIndex
from viewmill.session import create_small_df


def generate_clustered_points(num_points, seed):
    rng = np.random.default_rng(seed)
    return np.random.default_rng(0).normal(size=(20, 16))[
        rng.integers(20, size=num_points)
    ] + rng.normal(size=(num_points, 16))


def create_points_df(spark, points):
    return create_small_df(
        spark, enumerate(points.tolist()), "id bigint, point array<double>"
    )


def squared_distances(left, right):
    return np.array([np.square(right - point).sum(axis=1) for point in left])


def test_search_scans_exactly_the_probed_cells(spark, store):
    points = generate_clustered_points(900, 1)
    queries = generate_clustered_points(60, 2)
    points[600:], queries[40:] = points[0], points[0]
    IVFIndex.build(
        create_points_df(spark, points), "id", "point", store.table("index"), cells=25
    )
    index = IVFIndex.load(store.table("index"))
    queries_df = create_points_df(spark, queries)

    cells = squared_distances(points, index.centres).argmin(axis=1)
    probed_masks = [
        np.isin(cells, nearest[:3])
        for nearest in squared_distances(queries, index.centres).argsort()
    ]
    distances = np.where(probed_masks, squared_distances(queries, points), np.inf)
    expected = [
        (query_id, int(neighbour_id), row[neighbour_id], rank)
        for query_id, row in enumerate(distances)
        for rank, neighbour_id in enumerate(row.argsort(kind="stable")[:4], 1)
    ]
    assert_same_rows(
        index.nearest(queries_df, "id", "point", 4, 3, rows_per_task=50), expected
    )
    assert_same_rows(
        queries_df.select("id", index.scanned("point", 3)),
        list(enumerate(np.sum(probed_masks, 1).tolist())),
    )

    plan = get_physical_plan(
        index.nearest(queries_df.filter("id = 0"), "id", "point", 4, 3)
    )
    (partitions,) = re.findall(r"PartitionFilters: \[cell#\d+ IN \((.*?)\)", plan)
    assert set(map(int, partitions.split(","))) == set(cells[probed_masks[0]])


@pytest.mark.parametrize("probes", [10, 12])
def test_shuffled_row_count_does_not_grow_with_probes(
    spark, store, monkeypatch, probes
):
    shuffled_counts = []
    original_closest = probe_index.closest
    monkeypatch.setattr(
        probe_index,
        "closest",
        lambda hits_df, k: shuffled_counts.append(hits_df.count())
        or original_closest(hits_df, k),
    )
    IVFIndex.build(
        create_points_df(spark, generate_clustered_points(300, 1)),
        "id",
        "point",
        store.table("index"),
        cells=12,
    )
    IVFIndex.load(store.table("index")).nearest(
        create_points_df(spark, generate_clustered_points(20, 2)),
        "id",
        "point",
        4,
        probes,
    )
    assert shuffled_counts == [20 * 4]
