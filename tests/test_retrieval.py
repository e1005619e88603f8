"""Check retrieval and recommendation jobs that have no SQL equivalent against Python reference implementations."""

import hashlib
import re

import numpy as np
import pandas as pd
import pytest

from tests.support.compare import assert_same_rows, query
from tests.support.tables import frame, read_dataset_rows, append_table_files
from viewmill.functions.embedding import digest_encoder, phrase_count_encoder
from viewmill.plans.retrieval.chunk_index import sync_chunk_index
from viewmill.plans.retrieval.keyword_search import corrective_retrieval
from viewmill.plans.retrieval.semantic_search import (
    index_descriptions,
    search_descriptions,
)
from viewmill.session import create_small_df


def load_valid_vectors(
    data_dir: str, table: str, key: str, column: str
) -> pd.DataFrame:
    vectors = {
        row[key]: row[column]
        for row in read_dataset_rows(data_dir, table)
        if len(row[column] or []) == 32
    }
    return (
        pd.DataFrame(vectors, dtype=float)
        .T.replace(np.inf, np.nan)
        .dropna()
        .sort_index()
    )


def query_matrix(data_dir: str, sql: str) -> pd.DataFrame:
    return (
        pd.DataFrame(query(data_dir, sql))
        .pivot(index=0, columns=1, values=2)
        .fillna(0)
        .astype(float)
    )


def reference_item_scores(data_dir: str) -> pd.DataFrame:
    minutes = query_matrix(
        data_dir,
        "SELECT user_id, movie_id, sum(watch_minutes) FROM watch_events "
        "WHERE user_id + movie_id IS NOT NULL AND watch_minutes BETWEEN 1 AND 300 GROUP BY ALL",
    )
    item_vectors = minutes / np.linalg.norm(minutes, axis=0)
    return (minutes @ (item_vectors.T @ item_vectors)).where(minutes == 0, 0)


def test_text_encoder_receives_each_new_text_once_and_unmodified(
    spark, store, tmp_path
):
    log_path = tmp_path / "seen"

    def encoder(texts):
        with log_path.open("a") as log_file:
            log_file.writelines(f"{text}|" for text in texts)
        return phrase_count_encoder(texts)

    # The descriptions are synthetic test data.
    texts = {1: "Dog bites man", 2: "man  BITES dog", 3: " ", 4: None}
    index = store.table("vectors")
    for batch in (texts, {1: texts[1], 5: "Cats sleep"}, {2: "Owls hunt"}):
        movies = [
            {"movie_id": movie_id, "description": text, "access_level": "open"}
            for movie_id, text in batch.items()
        ]
        index_descriptions(frame(spark, "movies", movies), index, encoder)
    assert sorted(log_path.read_text().split("|")) == [
        "",
        "Cats sleep",
        "Dog bites man",
        "Owls hunt",
        "man  BITES dog",
    ]
    request_df = frame(
        spark,
        "assistant_requests",
        [{"request_id": 7, "query_text": texts[2], "access_levels": ["open"]}],
    )
    assert_same_rows(
        search_descriptions(request_df, index),
        [(7, 1, 1, 0.6), (7, 2, 2, 0.0), (7, 3, 5, 0.0)],
    )
    chunks_df = sync_chunk_index(
        frame(spark, "movies", movies), store, text_encoder=phrase_count_encoder
    )
    assert (
        chunks_df.first().embedding == phrase_count_encoder(["Owls hunt"])[0].tolist()
    )


@pytest.mark.job("catalog_chunk_index")
def test_sentence_chunks_and_chunk_ids(run, data_dir):
    expected = []
    for movie in read_dataset_rows(data_dir, "movies"):
        chunks = [[]]
        for sentence in re.split(
            r"(?<=[.!?])\s+(?=[A-ZÀ-ɏЀ-ӿ])", (movie["description"] or "").strip()
        ):
            if (
                chunks[-1]
                and sum(len(text) + 1 for text in [*chunks[-1], sentence]) > 1200
            ):
                chunks.append(chunks[-1][-2:])
            chunks[-1].append(sentence)
        for index, text in enumerate(filter(None, map(" ".join, chunks))):
            expected.append(
                (
                    f"{movie['movie_id']}__c{index:04d}__{hashlib.sha256(text.encode()).hexdigest()[:8]}",
                    movie["movie_id"],
                    index,
                    text,
                )
            )
    assert_same_rows(run.rows, expected)


@pytest.mark.job("separator_chunks")
def test_separator_chunks(run, data_dir):
    expected = []
    for document in read_dataset_rows(data_dir, "documents"):
        text = document["text"] or ""
        separators = [
            separator for separator in ("\n\n", "\n", ". ", " ") if separator in text
        ]
        chunks = (
            [text]
            if len(text) <= 2048
            else [text[start : start + 2048] for start in range(0, len(text), 1792)]
        )
        if len(text) > 2048 and separators:
            chunks = [""]
            for segment in text.split(separators[0]):
                if (
                    len(chunks[-1])
                    + len(separators[0]) * bool(chunks[-1])
                    + len(segment)
                    > 2048
                ):
                    chunks.append(chunks[-1][-256:])
                chunks[-1] += separators[0] + segment if chunks[-1] else segment
        expected += [
            (document["doc_id"], *indexed_chunk)
            for indexed_chunk in enumerate(filter(None, map(str.strip, chunks)))
        ]
    assert_same_rows(run.rows, expected)


@pytest.mark.job("character_training_windows")
def test_training_windows_decode_to_source_text(run, data_dir):
    texts = {
        movie["movie_id"]: movie["description"] or ""
        for movie in read_dataset_rows(data_dir, "movies")
    }
    vocabulary = [
        row.character
        for row in sorted(run.store.read("character_vocabulary").collect())
    ]
    assert vocabulary == sorted(set("".join(texts.values())))
    assert sorted(row[:2] for row in run.rows) == sorted(
        (movie_id, index)
        for movie_id, text in texts.items()
        for index in range((len(text) - 1) // 32)
    )
    for row in run.rows:
        assert row.input_ids[1:] == row.target_ids[:-1] and len(row.target_ids) == 32
        assert (
            "".join(
                vocabulary[token_id] for token_id in row.input_ids[:1] + row.target_ids
            )
            == texts[row.movie_id][row.start_offset :][:33]
        )
    assert np.mean(
        [(row.start_offset + 0.5) / (len(texts[row.movie_id]) - 32) for row in run.rows]
    ) == pytest.approx(0.5, abs=0.03)


def test_chunk_index_syncs_updates_and_deletes(spark, store):
    def encoder(tokens):
        return np.where(
            np.array(tokens)[:, None] == "poison", np.nan, digest_encoder(tokens)
        )

    def sync(descriptions, **options):
        movies_df = frame(
            spark,
            "movies",
            [
                {"movie_id": movie_id, "description": text}
                for movie_id, text in descriptions.items()
            ],
        )
        index_df = sync_chunk_index(movies_df, store, encoder=encoder, **options)
        return (
            {row.movie_id: row.chunk_text for row in index_df.collect()},
            list(store.latest_report("catalog_chunks").values()),
        )

    assert sync(
        {1: "Stays", 2: "Changes", 3: "Vanishes", 4: "Is withdrawn", 5: "Has poison"}
    )[1] == [4, 0, 0]
    updated_descriptions = {1: "Stays", 2: "Changed", 4: "Is withdrawn"}
    deleted_df = create_small_df(spark, [(4,)], "movie_id bigint")
    assert sync(updated_descriptions, deleted=deleted_df) == (
        {1: "Stays", 2: "Changed"},
        [1, 1, 3],
    )
    files = store.read("catalog_chunks").inputFiles()
    assert sync(updated_descriptions, deleted=deleted_df)[1] == [0, 2, 0]
    assert store.read("catalog_chunks").inputFiles() == files


def test_corrective_retrieval_answers_rewrites_or_refuses(spark, tmp_path):
    # The movies and questions are synthetic test data.
    movies = [
        {"movie_id": 1, "title": "Monsoon", "description": "A wedding in the rain"},
        {"movie_id": 2, "description": "A comedy of errors"},
    ]
    questions = [
        "monsoon wedding",
        "something funny",
        "monsoon wedding rain q r s t u v w",
        "the",
        None,
    ]
    input_dir = append_table_files(
        tmp_path,
        movies=movies,
        assistant_requests=[
            {"request_id": request_id, "query_text": text}
            for request_id, text in enumerate(questions)
        ],
    )
    expected = [
        (0, "answered", 1.0, None, [1]),
        (1, "answered_after_rewrite", 0.0, 0.5, [2]),
        (2, "refused", 0.3, 0.3, []),
        (3, "refused", 0.0, 0.0, []),
    ]
    assert_same_rows(corrective_retrieval(spark, input_dir), expected)
