"""Connected components of an edge list, computed by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.functions.columns import explode_records, record
from viewmill.operators.frames import project, summarise
from viewmill.operators.joins import lookup_join
from viewmill.sources.storage import Stage


def connected_components(
    edges: DataFrame, src_col: str, dst_col: str, stage: Stage
) -> DataFrame:
    """Label each `node` with the smallest node in its `component`. That root node is omitted from the result.

    Edges are undirected; self-loops, duplicates and edges with a null endpoint are ignored. The number of steps is
    logarithmic in the longest path. Each step uses only min aggregations and joins, so a high-degree node's edges are
    never collected in one task. `stage` checkpoints each step, so losing an executor costs at most one step.
    """
    oriented_edges = project(
        edges, node=F.greatest(src_col, dst_col), component=F.least(src_col, dst_col)
    )
    current_edges = stage(
        oriented_edges.filter(F.col("node") != F.col("component")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = stage(_small_star(stage(_large_star(current_edges))))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = summarise(
        edges, "node", lowest=F.min("component")
    ).withColumnRenamed("node", "component")
    return project(
        lookup_join(edges, min_neighbours, "component"),
        "node",
        component=F.coalesce("lowest", "component"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = lookup_join(
        edges, summarise(edges, "node", lowest=F.min("component")), "node", "inner"
    )
    relinked_node = F.when(
        F.col("component") == F.col("lowest"), F.col("node")
    ).otherwise(F.col("component"))
    return project(edges_with_min, node=relinked_node, component="lowest").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.select(
        explode_records(
            [
                record(end=F.col("node"), upper=True),
                record(end=F.col("component"), upper=False),
            ]
        )
    )
    return (
        summarise(endpoints, "end", open=F.bool_or("upper") & (F.count("*") > 1))
        .filter("open")
        .isEmpty()
    )
