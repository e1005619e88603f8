import random

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import assert_same_rows
from viewmill.llm.substring_dedup import remove_repeated_spans


def reference_substring_dedup(rows, window):
    def iter_ngrams(words):
        return (tuple(words[i : i + window]) for i in range(len(words) - window + 1))

    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for ngram in iter_ngrams(words_of(text)):
            min_doc_id_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = words_of(text)
        starts = [
            i
            for i, ngram in enumerate(iter_ngrams(words))
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def assert_matches_reference(spark, rows, window=13, seed_words=7):
    actual = remove_repeated_spans(documents(spark, rows), window, seed_words).collect()
    assert all(
        sum(span.end - span.start for span in row.removed_spans) == row.n_removed
        for row in actual
    )
    assert_same_rows(
        [
            (row.doc_id, row.n_words, row.n_removed, " ".join(words_of(row.text)))
            for row in actual
        ],
        list(reference_substring_dedup(rows, window)),
    )


def test_matches_reference_on_duplicates_shared_passages_and_edge_cases(spark):
    base_text = generate_text("base", 300)
    boilerplate = generate_text("stock", 55)
    long_text = generate_text("long", 100_000)
    rows = [
        *[(i, mutate_text(base_text, i, i % 5)) for i in range(-5, 40)],
        *[
            (
                100 + i,
                f"{generate_text(i, i)} {boilerplate}\n{generate_text(-i, i % 7)}",
            )
            for i in range(60)
        ],
        *[
            (200, generate_text(1, 12)),
            (201, generate_text("edge", 13)),
            (202, generate_text("edge", 14)),
            (203, generate_text("edge", 13).upper()),
        ],
        *[
            (210, "la " * 40),
            (211, "la " * 13),
            (212, "la " * 12),
            (213, f"{generate_text('self', 20)} " * 3),
        ],
        *[
            (220, None),
            (221, ""),
            (222, " \n"),
            (230, long_text),
            (231, mutate_text(long_text, 0, 30)),
        ],
        *[
            (None, base_text),
            (None, generate_text("nameless", 30)),
            (240, generate_text("nameless", 30)),
        ],
        *[
            (250, generate_text("twice", 30)),
            (250, generate_text("twice", 30)),
            (250, f"x {boilerplate}"),
            (250, f"x {boilerplate}"),
            (250, "short"),
        ],
    ]
    assert_matches_reference(spark, rows)


@pytest.mark.parametrize(
    ("window", "seed_words", "vocabulary"), [(13, 7, 2), (5, 4, 6), (2, 1, 90)]
)
def test_matches_reference_on_graph_with_many_branches_and_cycles(
    spark, window, seed_words, vocabulary
):
    rng = random.Random(window)
    rows = [
        (doc_id, generate_text(doc_id, rng.randrange(70), vocabulary))
        for doc_id in range(150)
    ]
    assert_matches_reference(spark, rows, window, seed_words)


def test_preserves_remaining_whitespace_and_input_columns(spark):
    rows = [
        (1, "one two three"),
        (2, " Title\n\none  two\nthree\tend é\n"),
        (3, "a\none two three \n"),
        (4, None),
    ]
    deduplicated_df = remove_repeated_spans(
        with_conflicting_columns(documents(spark, rows)), window=3, seed_words=2
    )
    assert sorted(
        (row.doc_id, row.text, row.removed_spans) for row in deduplicated_df.collect()
    ) == [
        (1, "one two three", []),
        (2, " Title\n\nend é\n", [(1, 4)]),
        (3, "a\n", [(1, 4)]),
        (4, None, []),
    ]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
