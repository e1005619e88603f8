"""Tests for the reports and pipeline on sample documents with injected duplicates and benchmark contamination."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import assert_matches_sql
from tests.support.tables import get_dataset_dir, read_dataset_rows, append_table_files
from viewmill.catalog import get_reference_sql
from viewmill.llm.queries import (
    benchmark_contamination,
    exact_copies,
    repeated_passages,
)
from viewmill.sources.raw import load
from viewmill.sources.storage import stage

ORIGINAL, EXACT_COPY, NEAR_COPY, LEAK, NO_LETTERS, NO_TEXT, VERY_LONG, CLEAN = range(
    10**6, 10**6 + 8
)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    doc_rows, benchmark_rows = (
        read_dataset_rows(get_dataset_dir("sf0.001"), table)
        for table in ("documents", "benchmark")
    )
    english_words = " ".join(
        row["text"] for row in doc_rows if row["lang"] == "en"
    ).split()
    original_text, leak_prefix, clean_text = (
        " ".join(english_words[start::7][:300]) for start in range(3)
    )
    injected_texts = {
        ORIGINAL: original_text,
        EXACT_COPY: original_text.replace("th", "TH"),
        NEAR_COPY: f"{original_text} and the end",
        LEAK: f"{leak_prefix} {benchmark_rows[0]['text']}",
        NO_LETTERS: "12 345",
        NO_TEXT: None,
        VERY_LONG: " ".join(random.Random(0).choices(english_words, k=100_000)),
        CLEAN: clean_text,
    }
    injected_rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]
    return append_table_files(
        tmp_path_factory.mktemp("corpus"),
        documents=[*doc_rows, *injected_rows, injected_rows[-1], {}],
        benchmark=benchmark_rows,
    )


@pytest.mark.parametrize("query", [exact_copies, repeated_passages])
def test_report_matches_reference_sql(spark, corpus, query):
    assert_matches_sql(query(spark, corpus), get_reference_sql(query), corpus)


def test_flags_documents_sharing_a_13_gram_with_benchmark(spark):
    def extract_ngrams(row):
        words = "".join(
            character if character.isalnum() else " "
            for character in row["text"].lower()
        ).split()
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    data_dir = get_dataset_dir("sf0.01")
    benchmark_ngrams = set().union(
        *map(extract_ngrams, read_dataset_rows(data_dir, "benchmark"))
    )
    expected = {
        row["doc_id"]: bool(extract_ngrams(row) & benchmark_ngrams)
        for row in read_dataset_rows(data_dir, "documents")
    }
    assert any(expected.values())
    assert (
        dict(
            benchmark_contamination(spark, data_dir)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )


def test_each_stage_removes_expected_injected_documents(spark, corpus):
    docs_df = with_conflicting_columns(load(spark, corpus, "documents"))
    injected_counts = Counter([*range(ORIGINAL, CLEAN + 1), CLEAN])
    removed_by_stage = {}
    for stage_name, transform in corpus_pipeline.STAGES[:-1]:
        output_df = stage(transform(spark, docs_df, corpus))
        assert output_df.dtypes == docs_df.dtypes
        docs_df, remaining_counts = output_df, Counter(
            row.doc_id for row in output_df.collect()
        )
        removed_by_stage[stage_name], injected_counts = (
            sorted(injected_counts - remaining_counts),
            injected_counts & remaining_counts,
        )
    assert removed_by_stage == {
        "language_id": [NO_LETTERS, NO_TEXT],
        "exact_dedup": [ORIGINAL, CLEAN],
        "jaccard_join": [NEAR_COPY],
        "decontamination": [LEAK],
    }
    assert (
        injected_counts == {EXACT_COPY: 1, VERY_LONG: 1, CLEAN: 1}
        and docs_df.count() > 160
    )
    assert_conflicting_columns_preserved(docs_df)

    mixed_rows = corpus_pipeline.run(spark, corpus).collect()
    assert {row.doc_id for row in mixed_rows} < set(remaining_counts)
    assert all(
        (len(words_of(row.text)), len(row.text)) == (row.n_words, row.n_chars)
        for row in mixed_rows
    )
    assert sum(row.n_words for row in mixed_rows) == pytest.approx(
        sum(len(words_of(row.text)) for row in docs_df.collect()), abs=11
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, append_table_files(tmp_path, documents=[], benchmark=[])
        ).collect()
        == []
    )
