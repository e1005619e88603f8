import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    mutate_text,
    fold,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import assert_same_rows
from viewmill.llm.components import connected_components
from viewmill.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from viewmill.llm.lsh_forest import LSHForest, collision_probability
from viewmill.llm.shingles import (
    find_central_component,
    find_consensus_clique,
    build_shingle_sets,
)
from viewmill.sources.storage import stage

BASE = generate_text("base", 200)
LONG = generate_text("long", 150_000)
DRIFT = generate_text("drift", 400).split()
STOCK = generate_text("stock", 70)
ROWS = [
    *[(i, mutate_text(BASE, i, i % 6)) for i in range(90)],
    *[(100 + step, " ".join(DRIFT[8 * step : 8 * step + 100])) for step in range(30)],
    *[(200 + i, f"{generate_text(i, 5 + i)} {STOCK}") for i in range(40)],
    *[(300 + i, generate_text(("alone", i), 60)) for i in range(40)],
    *[(400, "a b c d e f g h"), (401, "A  b\nc d e f g h i"), (402, "a b c d e f g")],
    *[
        (410, "too short"),
        (411, "Too\tshort "),
        (412, "too"),
        (413, None),
        (414, ""),
        (415, " "),
    ],
    *[(420, "x " * 50), (421, "x " * 5), (430, LONG), (431, mutate_text(LONG, 0, 100))],
    *[
        (None, BASE),
        (None, generate_text("nameless", 30)),
        (500, generate_text("twice", 30)),
        (500, generate_text("twice", 30)),
        (500, "other"),
    ],
]


def shingles(text):
    words = words_of(fold(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def min_non_null_id(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


@pytest.fixture(scope="module")
def links():
    """Return the brute-force Jaccard similarity of every pair of rows that meets the threshold."""
    shingle_sets = [shingles(text) for _, text in ROWS]
    overlaps = {
        pair: len(shingle_sets[pair[0]] & shingle_sets[pair[1]])
        for pair in itertools.combinations(range(len(ROWS)), 2)
    }
    jaccard = {
        (i, j): overlap / (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap)
        for (i, j), overlap in overlaps.items()
    }
    return {pair: score for pair, score in jaccard.items() if score >= 0.8}


@pytest.fixture(scope="module")
def classes(links):
    clusters = [{row_idx} for row_idx in range(len(ROWS))]
    for i, j in links:
        merged = clusters[i] | clusters[j]
        for row_idx in merged:
            clusters[row_idx] = merged
    return clusters


parametrize_block_sizes = pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(block_texts=7, block_shingles=1000)],
    ids=["whole", "tiled"],
)


@parametrize_block_sizes
def test_clusters_and_link_counts_match_brute_force(spark, links, classes, similarity):
    expected = [
        (
            doc_id,
            min_non_null_id(ROWS[member_idx][0] for member_idx in classes[row_idx]),
            len(classes[row_idx]),
            sum(row_idx in pair for pair in links),
        )
        for row_idx, (doc_id, _) in enumerate(ROWS)
    ]
    assert 0.8 in links.values()
    assert_same_rows(
        cluster_near_duplicates(
            with_conflicting_columns(documents(spark, ROWS)), similarity
        ),
        expected,
    )


def test_returns_each_similar_pair_of_distinct_texts_once(spark, links):
    token_lists = [words_of(fold(text)) for _, text in ROWS]
    canonical_ids = [
        min_non_null_id(
            row[0] for row, other in zip(ROWS, token_lists) if other == tokens
        )
        for tokens in token_lists
    ]
    expected = {
        (*sorted([canonical_ids[i], canonical_ids[j]]), score)
        for (i, j), score in links.items()
        if token_lists[i] != token_lists[j]
    }
    assert_same_rows(
        find_similar_pairs(documents(spark, ROWS), SimilarityConfig(block_texts=20)),
        list(expected),
    )


@parametrize_block_sizes
def test_keeps_one_row_per_cluster(spark, classes, similarity):
    docs = with_conflicting_columns(documents(spark, ROWS))
    deduped_df = drop_near_duplicates(docs, similarity)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id"),
        [
            (min_non_null_id(ROWS[i][0] for i in cluster),)
            for cluster in set(map(frozenset, classes))
        ],
    )
    assert_conflicting_columns_preserved(deduped_df)


def test_counts_are_exact_for_cluster_spanning_many_blocks(spark):
    rows = [(i, f"{mutate_text(BASE, i, 1)} {i}") for i in range(3000)]
    clusters_df = cluster_near_duplicates(
        documents(spark, [*rows, *rows[:10]]), SimilarityConfig(block_texts=20)
    )
    assert_same_rows(
        clusters_df.groupBy("class_id", "class_size", "n_links").count(),
        [(0, 3010, 3009, 3010)],
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_consensus_clique_is_pairwise_similar_across_blocks(threshold):
    texts = [mutate_text(BASE, i, i % 12) for i in range(120)]
    sample_texts = [generate_text("stranger", 200), *texts[1:5]]
    clique = []
    for block in (texts[:60], texts[60:]):
        clique += itertools.compress(
            block,
            find_consensus_clique(
                build_shingle_sets(pa.array(sample_texts + block), 5), 5, threshold
            )[5:],
        )
    assert {BASE} < set(clique) < set(texts)
    pairs = itertools.combinations(map(shingles, clique), 2)
    assert all(
        len(left & right) / len(left | right) >= threshold for left, right in pairs
    )


def test_central_component_expands_from_most_representative_sample_text():
    chain = [" ".join(DRIFT[8 * step : 8 * step + 100]) for step in range(12)]
    block = [generate_text("stranger", 100), *chain[:8], *chain[10:]]
    assert (
        find_central_component(build_shingle_sets(pa.array(block), 5), 3, 0.8).tolist()
        == [False] + [True] * 8 + [False] * 2
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_prefix_collision_rate_matches_theoretical_probability():
    forest, n_pairs = LSHForest(), 2000
    shingle_hashes = np.random.default_rng(0).integers(
        2**64, size=(n_pairs, 100), dtype=np.uint64
    )
    (left_prefixes, left_suffixes), (right_prefixes, right_suffixes) = (
        forest.paths(side.ravel(), np.arange(n_pairs) * 90)
        for side in (shingle_hashes[:, :90], shingle_hashes[:, 10:])
    )
    assert (left_prefixes == right_prefixes).mean() == pytest.approx(0.8**4, abs=0.01)
    assert (
        (left_prefixes == right_prefixes) & (left_suffixes == right_suffixes)
    ).mean() == pytest.approx(0.8**8, abs=0.01)


def test_prefixes_shorten_only_to_target_recall_and_skip_skewed_trees():
    forest = LSHForest(recall=0.999)
    depths = forest.depths(
        {(3, depth): 10.0 ** (12 - depth) for depth in range(4, 9)}, 0.8
    )
    assert depths[3] == 8 and depths.count(8) == 1
    assert 0.999 <= collision_probability(0.8, depths) < 0.9992
    with pytest.raises(ValueError, match="more trees"):
        forest.depths({}, 0.4)


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, spoke) for spoke in range(200, 400)],
        (700, 701),
        (701, 700),
        (800, 800),
        (None, 900),
    ]
    components_df = connected_components(
        documents(spark, edges, "one long, other long"), "one", "other", stage
    )
    assert sorted(components_df.collect()) == [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in [*range(201, 400), 500]),
        (701, 700),
    ]
