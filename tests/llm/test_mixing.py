import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import assert_same_rows
from viewmill.llm.mixing import (
    fixed_weights,
    mix_documents,
    plan_mix,
    cyclic_weights,
    with_exclusive_prefix_sums,
)

SCHEMA = "doc_id long, text string, source string"
ROWS = [
    *[(doc_id, generate_text(doc_id, 5 + doc_id % 40), "hot") for doc_id in range(200)],
    *[
        (300 + i, generate_text(i, 30), source)
        for i, source in enumerate([*"BBBa", "\uff5e", "😀", None, None] * 2)
    ],
    *[
        (400, None, "a"),
        (401, " \t\n", "blank"),
        (402, "one\xa0word", ""),
        (403, generate_text("long", 900), "z"),
    ],
    *[(500, "the same row", "a")] * 3,
    *[(None, "no id at all", "B")] * 2,
]


def expected_targets(rows, weights, total_words, max_epochs):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    targets, remaining_sources = {}, set(sizes)
    while remaining_sources:
        words_per_weight = (total_words - sum(targets.values())) / sum(
            weights[source] for source in remaining_sources
        )
        capped_sources = {
            source
            for source in remaining_sources
            if words_per_weight * weights[source] > max_epochs * sizes[source]
        }
        targets |= {
            source: min(max_epochs * sizes[source], words_per_weight * weights[source])
            for source in capped_sources or remaining_sources
        }
        remaining_sources -= set(targets)
    return sizes, targets


def test_plan_meets_word_target_for_each_source(spark, many_blocks):
    plan = plan_mix(
        with_conflicting_columns(documents(spark, ROWS, SCHEMA)),
        cyclic_weights([1, 2, 3]),
    ).collect()
    sorted_sources = ["", "B", "a", "blank", "hot", "z", "\uff5e", "😀", None]
    total_words = sum(len(words_of(text)) for _, text, _ in ROWS)
    sizes, targets = expected_targets(
        ROWS, dict(zip(sorted_sources, [1, 2, 3] * 3)), total_words, 3
    )

    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(words_of(row[1]))) for row in ROWS
    )
    assert [
        source for source in sorted_sources if targets[source] < 3 * sizes[source]
    ] == ["hot"]
    for source in sorted_sources:
        source_rows = [row for row in plan if row.source == source]
        assert {(row.source_size, round(row.target, 6)) for row in source_rows} == {
            (sizes[source], round(targets[source], 6))
        }
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 0.5
        assert sum(row.taken % row.size != 0 for row in source_rows if row.size) <= 1
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert max(epochs) <= min(3, min(epochs) + 1)


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark):
    def collect_plan(rows, n_partitions, seed):
        docs_df = documents(spark, rows, SCHEMA).repartition(n_partitions)
        return plan_mix(
            docs_df, fixed_weights({"hot": 3, "a": 1}), total_words=200, seed=seed
        ).collect()

    baseline = collect_plan(ROWS, 2, seed=1)
    assert_same_rows(
        baseline, collect_plan(random.Random(0).sample(ROWS, len(ROWS)), 7, seed=1)
    )
    assert set(baseline) != set(collect_plan(ROWS, 2, seed=2))
    assert {(row.source, row.target) for row in baseline if row.taken} == {
        ("hot", 150),
        ("a", 50),
    }


def test_mix_repeats_documents_per_epoch_and_truncates_last_text(spark):
    rows = [
        (1, " a b\n\nc\td ", "small"),
        (2, generate_text(2, 200_000), "large"),
        (3, None, "large"),
        (4, "left out", None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows, SCHEMA)).withColumn(
        "epoch", F.lit("old")
    )
    mixed_df = mix_documents(
        docs_df, fixed_weights({"small": 1, "large": 10_000}), total_words=110_011
    )
    assert sorted(
        (row.doc_id, row.epoch, row.n_words, row.text) for row in mixed_df.collect()
    ) == [
        (1, 0, 4, " a b\n\nc\td "),
        (1, 1, 4, " a b\n\nc\td "),
        (1, 2, 3, " a b\n\nc"),
        (2, 0, 110_000, generate_text(2, 110_000)),
    ]
    assert_conflicting_columns_preserved(mixed_df)


def test_prefix_sums_accumulate_across_blocks(spark, many_blocks):
    input_df = spark.range(300).withColumn("kind", F.when(F.col("id") % 3 > 0, "most"))
    prefix_sums_df = with_exclusive_prefix_sums(
        input_df, F.col("kind"), [F.desc("id")], before=F.col("id")
    )
    for row in prefix_sums_df.collect():
        assert row.before == sum(
            other_id
            for other_id in range(row.id + 1, 300)
            if (other_id % 3 > 0) == (row.id % 3 > 0)
        )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_plan_allocates_zero_words_for_empty_input_or_null_text(spark, rows):
    docs_df = documents(spark, rows, SCHEMA)
    assert plan_mix(docs_df, cyclic_weights([1, 2])).collect() == [
        (1, 0, 0, 0.0, 0, None)
    ] * len(rows)
