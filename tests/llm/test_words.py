import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words_of
from viewmill.llm.presence import SparseBinaryMatrix
from viewmill.llm.words import iter_slices, split_words, window_hashes, window_starts

TEXTS_STRATEGY = st.lists(
    st.none()
    | st.text("ab\0é😀\xa0 \t\n", max_size=40)
    | st.text("ab", min_size=7, max_size=20),
    max_size=6,
)
SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 5000), max_size=60), min_size=1, max_size=5
)

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(TEXTS_STRATEGY)
def test_split_words_matches_regex_tokenization(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [words_of(text) for text in texts]
    assert words.counts().tolist() == list(map(len, expected))
    assert words.joined(words.bounds[:-1], words.bounds[1:]) == [
        " ".join(tokens).encode() for tokens in expected
    ]
    all_tokens = sum(expected, [])
    for codes in (words.hashes().tolist(), words.numbers().tolist()):
        assert (
            len(set(codes)) == len(set(all_tokens)) == len(set(zip(codes, all_tokens)))
        )


@hypothesis_settings
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_window_hashes_are_equal_iff_words_are_equal(texts, window_size):
    words = split_words(pa.array(texts, pa.string()))
    hashes = window_hashes(words.hashes(), window_size)[
        window_starts(words.owners(), window_size)
    ].tolist()
    windows = [
        tuple(tokens[i : i + window_size])
        for tokens in map(words_of, texts)
        for i in range(len(tokens) - window_size + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_slices_cover_column_without_splitting_texts():
    texts = pa.array(["x" * 30, None, "", "y" * 4, "z" * 7, None])
    assert list(iter_slices(texts, 10)) == [slice(0, 1), slice(1, 5), slice(5, 6)]


@hypothesis_settings
@given(SETS_STRATEGY, SETS_STRATEGY)
def test_overlaps_match_set_intersection_sizes(left, right):
    def build_matrix(sets):
        cells = [
            item << 8 | row
            for row, items in enumerate(sets)
            for item in [*items, *items]
        ]
        return SparseBinaryMatrix.of(np.array(cells, np.int64), 8, len(sets))

    left = [*left, set(range(5000))]
    right = [*right, set(range(1, 5000, 2))]
    assert build_matrix(left).overlaps(build_matrix(right)).tolist() == [
        [len(a & b) for b in right] for a in left
    ]
