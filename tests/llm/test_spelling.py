"""Tests for spelling variant grouping against a brute-force reference. All words and misspellings are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import documents, with_conflicting_columns
from tests.llm.edits import reference_spelling_groups, find_edit_neighbours
from tests.support.compare import assert_same_rows
from viewmill.llm import spelling
from viewmill.llm.fm_index import VocabularyIndex
from viewmill.llm.spelling import group_variants, find_spelling_variants

COUNTS_SCHEMA = "word string, n long"


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("ab\0é😀", min_size=1, max_size=6), unique=True, min_size=1, max_size=40
    )
)
def test_index_finds_each_edit_neighbour_pair_exactly_once(words):
    queries = [
        (word_id, start, end)
        for word_id, word in enumerate(words)
        for start, end in ((0, len(word) // 2), (len(word) // 2, len(word)))
        if start < end
    ]
    id_pairs = zip(*VocabularyIndex(words).near(*np.array(queries).T))
    expected = [
        [word, neighbour]
        for word, neighbours in find_edit_neighbours(words).items()
        for neighbour in neighbours
        if word < neighbour
    ]
    assert sorted(
        sorted([words[left_id], words[right_id]]) for left_id, right_id in id_pairs
    ) == sorted(expected)


def test_groups_dense_vocabulary_with_ties_and_chains(spark):
    rng = random.Random(5)
    counts = {
        "".join(rng.choices("abç", k=rng.randint(1, 8))): 2 ** rng.randrange(12)
        for _ in range(3000)
    }
    counts |= {"z" * length: 2**length for length in range(1, 40)}
    assert_same_rows(
        group_variants(documents(spark, counts.items(), COUNTS_SCHEMA)),
        reference_spelling_groups(counts),
    )


def test_shards_words_with_common_prefix_without_losing_pairs(spark, monkeypatch):
    suffixes = [
        "".join(chars) for length in (5, 6) for chars in product("abc", repeat=length)
    ]
    counts = {"common" + suffix: i % 17 + 1 for i, suffix in enumerate(suffixes)}
    original_search = spelling._search_shard

    def search_with_size_check(rows):
        if len(rows) >= len(counts):
            raise ValueError("One task got the whole group")
        return original_search(rows)

    monkeypatch.setattr(spelling, "_search_shard", search_with_size_check)
    variants_df = group_variants(
        documents(spark, counts.items(), COUNTS_SCHEMA), shard_letters=1000
    )
    assert_same_rows(variants_df, reference_spelling_groups(counts))


def test_finds_variants_in_edge_case_texts(spark):
    long_word = "ab" * 1500
    texts = [
        None,
        "",
        "Colour colour,COLOUR9colour",
        *["color tiny colour"] * 3,
        "colours " * 2,
        "Étude étude " * 3,
    ]
    texts += [
        f"{long_word} " * 6 + f"{long_word[1:]} " * 3,
        "x" * 1_000_000,
        "x" * 1_000_000,
        "x" * 1_000_000,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    assert_same_rows(
        find_spelling_variants(docs_df.withColumns({"word": F.lit(1), "n": F.lit(2)})),
        [
            ("colour", None, "colour", 7, 1, None),
            ("color", "colour", "colour", 3, 1, 7),
            ("Étude", None, "Étude", 3, 1, None),
            ("étude", None, "étude", 3, 1, None),
            (long_word, None, long_word, 6, 1, None),
            (long_word[1:], long_word, long_word, 3, 1, 6),
            ("x" * 1_000_000, None, "x" * 1_000_000, 3, 0, None),
        ],
    )


def test_sums_duplicate_word_counts_and_drops_invalid_rows(spark):
    rows = [
        ("cat", 1),
        ("cat", 1),
        ("cot", 1),
        (None, 9),
        ("", 9),
        ("cut", None),
        ("cit", 0),
    ]
    assert_same_rows(
        group_variants(documents(spark, rows, COUNTS_SCHEMA)),
        reference_spelling_groups({"cat": 2, "cot": 1}),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_spelling_variants(documents(spark, [])).collect() == []


def test_rejects_dominance_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="circle"):
        group_variants(documents(spark, [], COUNTS_SCHEMA), dominance=1)
