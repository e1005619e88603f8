"""Test benchmark decontamination. All benchmark questions are synthetic."""

import random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from viewmill.llm import decontamination
from viewmill.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contamination,
)
from viewmill.llm.templates import (
    NAME,
    NUMBER,
    UNIT,
    WORD,
    tokenize_literal_and_template,
)

WORD_PROBLEM_TEMPLATE = "{0} runs {2} {4} a day and {1} runs {3} {4}. After {5} days, how many more {4} has {6} run than {7}?"
PASSAGE = generate_text("item", 40)
BENCHMARK_ITEMS = [
    (1, WORD_PROBLEM_TEMPLATE.format("Tom", "Ann", 12, 7, "miles", 5, "Tom", "Ann")),
    (2, PASSAGE),
    (2, PASSAGE),
    (3, "What is the capital of Freedonia?"),
    (4, "Yes or no?"),
    (5, None),
    (6, ""),
    (None, generate_text("nameless", 20)),
    (7, " ; ".join(map(str, range(20)))),
]


def within_prose(text):
    return f"{generate_text('before', 30)} {text} {generate_text('after', 30)}"


CASES = {
    within_prose(BENCHMARK_ITEMS[0][1]): (1, "verbatim"),
    within_prose(
        WORD_PROBLEM_TEMPLATE.format(
            "Mary Jane", "Émile", "1,250.5", "three", "km", 30, "Mary Jane", "Émile"
        )
    ): (1, "template"),
    WORD_PROBLEM_TEMPLATE.format("Bo", "Al", 9, 4, "meters", 2, "Cy", "Di"): None,
    WORD_PROBLEM_TEMPLATE.format("Bo", "Al", 9, 4, "meters", 2, "Al", "Bo"): None,
    WORD_PROBLEM_TEMPLATE.format(
        "Bo", "Al", "Ed", "Flo", "Rome", "Gus", "Bo", "Al"
    ): None,
    within_prose(PASSAGE.upper().replace(" ", "!! “")): (2, "verbatim"),
    within_prose(" ".join(PASSAGE.split()[5:18])): (2, "verbatim"),
    within_prose(" ".join(PASSAGE.split()[5:17])): None,
    " extra ".join(
        " ".join(PASSAGE.split()[start : start + 10]) for start in range(0, 40, 10)
    ): (2, "verbatim"),
    f"{generate_text('long', 300_000)} {PASSAGE}": (2, "verbatim"),
    within_prose("what is the capital of freedonia"): (3, "verbatim"),
    within_prose("What is the capital of France?"): None,
    within_prose("yes or no"): (4, "verbatim"),
    generate_text("nameless", 20): (None, "verbatim"),
    " ; ".join(map(str, range(100, 120))): None,
    generate_text("clean", 500): None,
    "": None,
    None: None,
}


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return with_conflicting_columns(documents(spark, rows, "item_id long, text string"))


def test_slots_are_typed_and_may_span_tokens():
    verbatim, template = tokenize_literal_and_template(
        pa.array(["The Mary Ann sailed 1,200.5 miles in twenty-one days.", "Bob"])
    )
    assert template.kinds.tolist() == [
        WORD,
        NAME,
        WORD,
        NUMBER,
        UNIT,
        WORD,
        NUMBER,
        UNIT,
        NAME,
    ]
    assert (verbatim.bounds.tolist(), template.bounds.tolist()) == (
        [0, 12, 13],
        [0, 8, 9],
    )


@pytest.mark.parametrize(
    "filter_bits", [2**28, 64], ids=["roomy filter", "overfilled filter"]
)
def test_flags_only_verbatim_and_consistent_template_matches(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_BITS", filter_bits)
    docs = with_conflicting_columns(documents(spark, enumerate(CASES)))
    actual = sorted(flag_contamination(docs, benchmark(spark)).collect())
    assert [
        (row.item_id, row.match) if row.contaminated else None for row in actual
    ] == list(CASES.values())
    assert [(row.n_items, row.n_matched, row.coverage) for row in actual[5:9]] == [
        (1, 40, 1),
        (1, 13, 0.325),
        (0, 0, 0),
        (1, 40, 1),
    ]


def test_flags_short_and_number_heavy_questions_with_substituted_values(spark):
    median_prompt = "What is the median of the scores in the test? "
    items = [
        "Tom ran 5 miles in 2 hours 30 minutes. How fast was he?",
        "What is 12 times 7?",
        "Find the mean of 3, 5, 7, 9, 11, 13, 15, 17, 19.",
        "3, 5, 7, 9, 11, 13 and 15, 17, 19, 21, 23, 25",
        median_prompt + ", ".join(map(str, [1, 2, 3, 4, 5] * 4)),
    ]
    cases = {
        "Ann ran 8 km in 3 hours 15 minutes. How fast was he?": (0, "template", 13),
        "What is 31 times 4?": (1, "template", 5),
        "What is 31 plus 4?": (None, None, 0),
        "Find the mean of 2, 4, 6, 8, 10, 12, 14, 16, 18.": (2, "template", 13),
        "Find the mean of 2, 4, 6, 8, 10, 12, 14, 16.": (None, None, 0),
        "2, 4, 6, 8, 10, 12 and 14, 16, 18, 20, 22, 24": (None, None, 0),
        median_prompt + ", ".join(map(str, range(50, 70))): (4, "template", 30),
    }
    docs = documents(spark, enumerate(map(within_prose, cases)))
    actual = sorted(
        flag_contamination(docs, benchmark(spark, enumerate(items))).collect()
    )
    assert [(row.item_id, row.match, row.n_matched) for row in actual] == list(
        cases.values()
    )


def collect_best_matches(spark, items, texts):
    flagged_df = flag_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    return [
        (row.item_id, row.match) if row.contaminated else None
        for row in sorted(flagged_df.collect())
    ]


def test_handles_very_short_items_cjk_text_and_coincidentally_equal_numbers(spark):
    apples_template = "{} has {} apples and buys {} more at the market. How many apples does he have now?"
    cjk_template = "小明有{}个苹果，又在市场买了{}个，共几个？"
    items = [
        "Who wrote Hamlet?",
        "Defenestration",
        cjk_template.format(3, 4),
        apples_template.format("Tom", 3, 3),
    ]
    cases = {
        within_prose("Who wrote Hamlet?"): (0, "verbatim"),
        within_prose("Who wrote Macbeth?"): None,
        within_prose("(defenestration)"): (1, "verbatim"),
        f"今天的练习题是{items[2]}请认真回答": (2, "verbatim"),
        f"今天的练习题是{cjk_template.format(12, 9)}": (2, "template"),
        "小明今天在市场卖了很多个苹果": None,
        within_prose(apples_template.format("Ann", 5, 7)): (3, "template"),
    }
    assert collect_best_matches(spark, items, cases) == list(cases.values())


def test_shared_instruction_causes_no_false_positives_or_join_explosion(
    spark, monkeypatch
):
    instruction = generate_text("instruction", 15)
    shared_passage = generate_text("reading", 80)
    items = [f"{instruction} {generate_text(i, 3 + i % 20)}" for i in range(100)]
    items += [f"{shared_passage} {generate_text(-i, 9)}" for i in range(1, 9)]
    cases = {
        f"{instruction} {generate_text(f'other {i}', 30)}": None for i in range(200)
    }
    cases |= {within_prose(items[i]): (i, "verbatim") for i in (40, 59, 103)}
    cases |= {
        " ".join(items[59].split()[:17]): None,
        within_prose(shared_passage): (100, "verbatim"),
    }
    join_row_counts = []
    original_alignments = decontamination._alignments

    def spy_alignments(joined_df, evidence):
        join_row_counts.append(joined_df.count())
        return original_alignments(joined_df, evidence)

    monkeypatch.setattr(decontamination, "_alignments", spy_alignments)
    assert collect_best_matches(spark, items, cases) == list(cases.values())
    assert join_row_counts[0] < 25 * len(cases)


def test_template_matching_agrees_with_brute_force_alignment(spark):
    rng = random.Random(2)
    slot_values = {
        "number": list("23456"),
        "name": ["Al", "Bo", "Cy"],
        "unit": ["kg", "miles", "hours"],
    }
    slot_types = {
        value: slot_type
        for slot_type, values in slot_values.items()
        for value in values
    }

    def generate_question(seed):
        words = generate_text(seed, rng.randint(2, 16)).split()
        return [
            token
            for word in words
            for token in [word, rng.choice([*slot_types])][: rng.randint(1, 2)]
        ]

    def generate_variant(item):
        substitutions = {
            old: new
            for values in slot_values.values()
            for old, new in zip(values, rng.sample(values, len(values)))
        }
        noise_tokens = [
            rng.choice(slot_values.get(slot_types.get(token), ["typo"]))
            for token in item
        ]
        mutated = [
            noise if rng.random() < 0.06 else substitutions.get(token, token)
            for token, noise in zip(item, noise_tokens)
        ]
        return ["before", *mutated, "after"]

    def is_valid_alignment(pairs):
        slot_pairs = [pair for pair in pairs if pair[0] in slot_types]
        number_pairs = [pair for pair in slot_pairs if slot_types[pair[0]] == "number"]
        conflict_score = sum(
            weight
            * (
                2 * len(substitutions)
                - sum(len(set(side)) for side in zip(*substitutions))
            )
            for weight, substitutions in (
                (0.125, set(number_pairs)),
                (1, set(slot_pairs) - set(number_pairs)),
            )
        )
        n_words = len(pairs) - len(slot_pairs)
        has_enough_evidence = (
            n_words >= max(min(len(pairs), 8) / 2 - 1, 2)
            and n_words + 3 * len(number_pairs) >= 6
        )
        return has_enough_evidence and conflict_score <= 0.15 * len(slot_pairs)

    def contains_item(doc, item):
        ngram_size, covered = min(8, len(item)), set()
        for offset in range(-len(item), len(doc)):
            pairs = {
                pos: (token, doc[pos + offset])
                for pos, token in enumerate(item)
                if 0 <= pos + offset < len(doc)
            }
            matching = {
                pos
                for pos, (old, new) in pairs.items()
                if slot_types.get(old, old) == slot_types.get(new, new)
            }
            positions = set().union(
                *filter(
                    matching.issuperset,
                    (range(start, start + ngram_size) for start in matching),
                )
            )
            if is_valid_alignment([pairs[pos] for pos in positions]) or all(
                len(set(pairs[pos])) == 1 for pos in positions
            ):
                covered |= positions
        return len(covered) >= min(13, len(item))

    items = [generate_question(seed) for seed in range(25)]
    docs = [generate_variant(item) for item in items * 8]
    expected = {
        (doc_id, item_id)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if contains_item(doc, item)
    }
    doc_rows, item_rows = (
        enumerate(map(" ".join, token_lists)) for token_lists in (docs, items)
    )
    actual = find_benchmark_matches(
        documents(spark, doc_rows), benchmark(spark, item_rows)
    ).collect()
    assert 50 < len(expected) < 170
    assert {(row.id_key, row.item_id) for row in actual} == expected


def test_keeps_clean_rows_including_duplicates_and_null_ids(spark):
    rows = [
        (1, PASSAGE),
        (1, PASSAGE),
        (1, "clean"),
        (1, "clean"),
        (None, PASSAGE),
        (None, "nameless"),
        (2, ""),
    ]
    clean_df = drop_contaminated(
        with_conflicting_columns(documents(spark, rows)), benchmark(spark)
    )
    assert sorted(row.text for row in clean_df.collect()) == [
        "",
        "clean",
        "clean",
        "nameless",
    ]
    assert_conflicting_columns_preserved(clean_df)


def test_breaks_ties_by_smallest_item_id(spark):
    (row,) = flag_contamination(
        documents(spark, [(1, PASSAGE)]), benchmark(spark, [(9, PASSAGE), (8, PASSAGE)])
    ).collect()
    assert (row.n_items, row.item_id) == (2, 8)


def test_handles_empty_inputs(spark):
    assert flag_contamination(documents(spark, []), benchmark(spark)).collect() == []
    assert (
        drop_contaminated(
            documents(spark, [(1, PASSAGE)]), benchmark(spark, [])
        ).count()
        == 1
    )
