import hashlib
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    fold,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from viewmill.llm import exact_dedup
from viewmill.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_first_occurrences,
)

LONG_TEXT = generate_text("long", 300_000)
ROWS = [
    *enumerate(
        [
            "Same text",
            "same TEXT",
            "same  text",
            "same text ",
            "Éa",
            "éA",
            "ÉA",
            None,
            "",
            " ",
        ]
    ),
    *[(20, LONG_TEXT), (21, LONG_TEXT.upper()), (22, LONG_TEXT + "!")],
    *[(30, "twice"), (30, "twice"), (30, "Twice"), (30, "other")],
    *[
        (None, "same text"),
        (None, "no id"),
        (None, "no id"),
        (-5, "negative"),
        (None, "negative"),
    ],
]


def reference_exact_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[fold(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def test_duplicate_groups_match_brute_force(spark):
    assert_same_rows(
        find_exact_duplicates(with_conflicting_columns(documents(spark, ROWS))),
        list(reference_exact_duplicates(ROWS)),
    )


def test_oversized_buckets_are_repartitioned_recursively(spark, monkeypatch):
    calls, original_groups = [], exact_dedup._groups
    monkeypatch.setattr(
        exact_dedup,
        "_groups",
        lambda *args: calls.append(args) or original_groups(*args),
    )
    rows = [
        (
            doc_id,
            (
                generate_text("hot", 40)
                if doc_id % 3 == 0
                else generate_text(doc_id % 100, 20)
            ),
        )
        for doc_id in range(600)
    ]
    duplicates_df = find_exact_duplicates(
        documents(spark, rows).repartition(12), bucket_bytes=1500
    )
    assert_same_rows(duplicates_df, list(reference_exact_duplicates(rows)))
    assert len(calls) > 2


def test_hash_collisions_are_resolved_by_comparing_content():
    assert find_first_occurrences(
        [b"a", b"b", b"a", b"", b"b", b""], [7] * 6
    ).tolist() == [0, 1, 0, 3, 1, 3]


@pytest.mark.parametrize("fold_case", [True, False])
def test_keeps_one_row_per_text_and_preserves_columns(spark, fold_case):
    docs = with_conflicting_columns(documents(spark, ROWS))
    deduped_df = drop_exact_duplicates(docs, fold_case=fold_case)
    normalise = fold if fold_case else lambda text: text or ""
    assert deduped_df.columns == docs.columns
    assert sorted(normalise(row.text) for row in deduped_df.collect()) == sorted(
        {normalise(text) for _, text in ROWS}
    )
    assert_conflicting_columns_preserved(deduped_df)


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
