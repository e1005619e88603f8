"""Graph reachability over an edge list."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.functions.columns import fill_null, all_not_null
from viewmill.operators.frames import project, summarise
from viewmill.operators.joins import salted_join
from viewmill.sources.storage import stage

# Candidate paths allowed per known pair before an iteration falls back to a smaller step size.
_CANDIDATES_PER_PAIR = 16


def shortest_paths(
    edges: DataFrame,
    source: str,
    target: str,
    paths_per_task: int = 5_000_000,
    *,
    roots: DataFrame | None = None,
) -> DataFrame:
    """Return every node pair connected by a path of one or more edges, with its minimum `hops`. Cycles are allowed.

    If `roots`, a DataFrame of `source` values, is given, run a breadth-first search from those nodes only. Otherwise,
    use path doubling: extend the most distant pairs by known paths, so long chains converge in few iterations. In a
    dense graph, doubling would reach each pair through many intermediate nodes, so each iteration first counts its
    candidate paths and reduces the step size as needed. Each iteration writes only newly discovered pairs.
    """
    one_hop_paths = stage(
        project(
            edges.filter(all_not_null(source, target)),
            start=source,
            end=target,
            hops=F.lit(1),
        ).distinct()
    )
    frontier = (
        one_hop_paths
        if roots is None
        else stage(
            one_hop_paths.join(project(roots, start=source), "start", "left_semi")
        )
    )
    known_paths, distance = frontier, 1
    while True:
        longest_paths = project(
            frontier.filter(F.col("hops") == distance), "start", via="end"
        )
        paths = (known_paths if roots is None else one_hop_paths).withColumnRenamed(
            "start", "via"
        )
        if not (step_plan := _plan_step(longest_paths, paths)):
            return known_paths.withColumnsRenamed({"start": source, "end": target})
        step_size, max_node_candidates = step_plan
        extensions = paths.filter(F.col("hops") <= step_size)
        is_skewed = max_node_candidates > paths_per_task
        extended = (
            salted_join(longest_paths, extensions, "via", paths_per_task)
            if is_skewed
            else longest_paths.join(extensions, "via")
        )
        reachable_pairs = summarise(
            extended, "start", "end", hops=F.min("hops") + distance
        )
        frontier = stage(
            reachable_pairs.join(known_paths, ["start", "end"], "left_anti")
        )
        known_paths = known_paths.unionByName(frontier)
        distance = distance + step_size


def _plan_step(longest_paths: DataFrame, paths: DataFrame) -> tuple[int, float] | None:
    """Return the step size in hops and an upper bound on candidates per node, or None if no path can be extended."""
    incoming_counts = summarise(longest_paths, "via", arriving=F.count("*"))
    outgoing_counts = summarise(paths, "via", "hops", leaving=F.count("*"))
    node_candidates = F.col("leaving").cast("double") * fill_null("arriving", 0)
    hop_stats_df = summarise(
        outgoing_counts.join(incoming_counts, "via", "left"),
        "hops",
        pairs=F.sum("leaving"),
        candidates=F.sum(node_candidates),
        busiest=F.max(node_candidates),
    )
    hop_stats = sorted(hop_stats_df.collect())
    if not any(row.candidates for row in hop_stats):
        return None
    budget = _CANDIDATES_PER_PAIR * sum(row.pairs for row in hop_stats)
    step_size = max(
        1,
        sum(cost <= budget for cost in accumulate(row.candidates for row in hop_stats)),
    )
    return step_size, sum(row.busiest for row in hop_stats[:step_size])
