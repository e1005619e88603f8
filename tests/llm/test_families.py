import itertools

import numpy as np
import pyarrow as pa

from tests.llm.corpus import documents, mutate_text, generate_text
from tests.support.compare import assert_same_rows
from viewmill.llm.families import MEMBER_SCHEMA, find_family_members, build_family_tiles
from viewmill.llm.jaccard_join import SimilarityConfig, cluster_near_duplicates

TEMPLATE = generate_text("template", 300)


def shingles(text):
    words = text.lower().split()
    return {" ".join(words[i : i + 5]).encode() for i in range(len(words) - 4)}


def test_members_are_encoded_as_diffs_from_consensus_regardless_of_block_order():
    sample_texts = [TEMPLATE, mutate_text(TEMPLATE, 1, 2), TEMPLATE.upper()]
    texts = [
        mutate_text(TEMPLATE, 2, 5),
        generate_text("stranger", 300),
        f"{TEMPLATE}\tThe  End",
        mutate_text(TEMPLATE, 3, 40),
    ]
    consensus_shingles = [
        " ".join(TEMPLATE.split()[i : i + 5]).encode() for i in range(296)
    ]
    for step in (1, -1):
        is_member, columns = find_family_members(
            pa.array(sample_texts + texts[::step]), 3, 5, 0.8
        )
        assert is_member[3:].tolist() == [True, False, True, False][::step]
        assert columns["is_proven"][3:].tolist() == [False, False, True, False][::step]
        for text, row in itertools.compress(
            zip(texts[::step], pa.table(columns)[3:].to_pylist()), is_member[3:]
        ):
            assert set(consensus_shingles) - {
                consensus_shingles[i] for i in row["lacking"]
            } | set(row["added"]) == shingles(text)


def test_loosely_connected_group_matches_brute_force_links_and_clusters(spark):
    variants = [
        TEMPLATE,
        mutate_text(TEMPLATE, "branch", 3),
        f"{TEMPLATE} {generate_text('footer', 60)}",
    ]
    texts = [mutate_text(variants[i % 3], i, i % 13) for i in range(500)]
    texts += texts[:40]
    shingle_sets = list(map(shingles, texts))
    overlaps = np.array(
        [[len(left & right) for right in shingle_sets] for left in shingle_sets]
    )
    adjacency = (
        overlaps / (overlaps.diagonal()[:, None] + overlaps.diagonal() - overlaps)
        >= 0.8
    )
    labels = np.arange(len(texts))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(texts)).min(axis=1)
    ):
        labels = min_labels
    expected = np.column_stack(
        [
            np.arange(len(texts)),
            labels,
            np.bincount(labels)[labels],
            adjacency.sum(axis=1) - 1,
        ]
    )
    assert 0.05 < adjacency.mean() < 0.5 and len(set(labels)) > 20
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(block_texts=30)
    )
    assert_same_rows(clusters_df, expected.tolist())


def test_tile_row_count_scales_linearly_with_family_size(spark):
    def count_tile_rows(family_size):
        _, columns = find_family_members(
            pa.array([mutate_text(TEMPLATE, i, 5) for i in range(family_size)]),
            5,
            5,
            0.8,
        )
        members = pa.table(
            {
                "node": np.arange(family_size),
                "core": np.zeros(family_size, np.int64),
                **columns,
            }
        )
        members = spark.createDataFrame(
            members, f"node long, core long, {MEMBER_SCHEMA}"
        )
        return build_family_tiles(
            members, SimilarityConfig.block_texts, SimilarityConfig.block_shingles
        ).count()

    assert 8000 <= count_tile_rows(8000) <= 4.1 * count_tile_rows(2000)


def test_sample_of_unrelated_texts_yields_no_family_members():
    is_member, columns = find_family_members(
        pa.array([generate_text(i, 20) for i in range(8)]), 5, 5, 0.8
    )
    assert not is_member.any()
    assert columns["lacking"].to_pylist() == columns["added"].to_pylist() == [[]] * 8
