"""Test connected components against a union-find reference implementation."""

import random

import pytest

from tests.llm.corpus import documents
from tests.support.compare import assert_same_rows
from viewmill.llm.components import connected_components
from viewmill.sources.storage import stage


@pytest.mark.parametrize("random_edges", [400, 900])
def test_matches_union_find_with_hub_chain_self_loops_and_duplicate_edges(
    spark, random_edges
):
    rng = random.Random(random_edges)
    chain = rng.sample(range(1500), 100)
    edges = [(rng.randrange(1500), rng.randrange(1500)) for _ in range(random_edges)]
    edges += [
        *zip(chain, chain[1:]),
        *((700, rng.randrange(1500)) for _ in range(200)),
        (5, 5),
        *edges[:50],
    ]
    parents = list(range(1500))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted([find_root(src), find_root(dst)])
        parents[max_root] = min_root
    components_df = connected_components(
        documents(spark, [*edges, (1, None)], "a long, b long"), "a", "b", stage
    )
    assert_same_rows(
        components_df,
        [(node, find_root(node)) for node in range(1500) if find_root(node) != node],
    )
