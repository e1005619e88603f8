"""Test the source divergence audit against a term-by-term reference implementation. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, fold, generate_text, with_conflicting_columns
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import get_dataset_dir
from viewmill.catalog import get_reference_sql
from viewmill.llm.divergence import audit_sources, fixed_point_ratio
from viewmill.llm.level_products import compute_joint_counts
from viewmill.llm.queries import source_divergence

SCHEMA = "lang string, source string, text string"

ROWS = [
    *[
        ("en", f"s{i % 7 if i % 3 else 0}", generate_text(i, 60, 40 + i % 7))
        for i in range(90)
    ],
    *[("en", "é", "Café CAFÉ café's x9y_z 東京 都")] * 3,
    *[
        (None, None, "same words"),
        ("", "", "same words"),
        (None, "\U0001f600", "same"),
        ("", "￿", "same"),
    ]
    * 2,
    ("en", "silent", None),
    ("en", "digits", "12 34"),
    ("en", "long", generate_text("long", 200_000, 60)),
    ("rare", "a", "once"),
    ("rare", "b", ""),
    *[("alone", "a", "only source")] * 3,
]


def reference_divergences(rows, min_documents, top_terms):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", fold(text))
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_smoothed_probs(counts, vocabulary):
        total = sum(counts[term] + 5 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary}

    for lang, source_counts in term_counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        p = {
            source: compute_smoothed_probs(counts, vocabulary)
            for source, counts in source_counts.items()
        }
        q = compute_smoothed_probs(sum(source_counts.values(), Counter()), vocabulary)
        for source, probs in p.items():
            distances = {
                other: sum(abs(probs[term] - p[other][term]) for term in vocabulary)
                for other in p
                if other != source
            }
            terms = {
                term: probs[term] - q[term]
                for term in vocabulary
                if source_counts[source][term] and probs[term] > q[term]
            }
            for section, scores, limit in (
                ("pair", distances, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                yield from (
                    (lang, source, section, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                )


@pytest.mark.parametrize("tiles", [{}, {"block_terms": 7, "band_sources": 3}])
def test_audit_matches_reference_regardless_of_tile_size(spark, tiles):
    docs = with_conflicting_columns(documents(spark, ROWS, SCHEMA)).withColumns(
        {"term": F.lit(1), "count": F.lit(2)}
    )
    assert_same_rows(
        audit_sources(docs, min_documents=3, top_terms=5, **tiles),
        list(reference_divergences(ROWS, 3, 5)),
    )


def test_joint_counts_match_brute_force_for_all_source_pairs(spark):
    rng = random.Random(3)
    count_matrix = [
        [rng.choice([0, 0, 1, 2, 2**40]) * (source < 3) for source in range(6)]
        for _ in range(23)
    ]
    entries = [
        ("x", term, source, n)
        for term, row in enumerate(count_matrix)
        for source, n in enumerate(row)
        if n
    ]
    joint_counts_df = compute_joint_counts(
        documents(
            spark,
            entries,
            "lang string, term_number long, source_number long, count long",
        ),
        documents(spark, [("x", 23, 6)], "lang string, n_terms long, n_sources long"),
        block_terms=5,
        band_sources=2,
    )
    expected = Counter(
        (a, b, row[a], row[b])
        for row in count_matrix
        for a, b in combinations(range(6), 2)
    )
    actual = (
        joint_counts_df.groupBy("first", "second", "first_count", "second_count")
        .sum("terms")
        .collect()
    )
    assert {row[:4]: row[4] for row in actual if row[4]} == expected


def test_fixed_point_ratio_is_exact_beyond_64_bits(spark):
    cases = [
        (1, 3),
        (9_223_372_035, 10**10),
        (9_223_372_037, 10**10 + 1),
        (10**18 - 1, 10**18),
    ]
    df = documents(spark, cases, "part long, whole long")
    ratios_df = df.select("*", fixed_point_ratio(F.col("part"), F.col("whole")))
    assert_same_rows(
        ratios_df, [(part, whole, 1 + 10**9 * part // whole) for part, whole in cases]
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(documents(spark, [], SCHEMA)).collect() == []


def test_report_matches_reference_sql(spark):
    sf_dir = get_dataset_dir("sf0.01")
    assert_matches_sql(
        source_divergence(spark, sf_dir), get_reference_sql(source_divergence), sf_dir
    )
