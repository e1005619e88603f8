"""Test byte-pair encoding against tiktoken. All texts and the small vocabularies are synthetic."""

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.tables import get_dataset_dir, read_dataset_rows
from viewmill.llm.byte_pairs import SPLIT_PATTERN, Tokenizer, Vocabulary, read_ranks
from viewmill.llm.queries import token_report

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "It's they'RE we'll 12,345.6 <|endoftext|>  two  \n\n lines \t\r\n",
    "again",
    "again",
    "naïve Straße 東京都 مرحبا 👩🏽‍🚀 é ½ Ⅷ",
    "a\x00b \x1c\x1d x\x85 y\xa0  z​﻿᠎  ",
    "a" * 20_001 + " " + "=" * 999 + "0" * 1000 + " " * 500 + "ha" * 3000,
    generate_text("long", 100_000),
]


def load_public_ranks(name="byte_bpe_50k"):
    return read_ranks(Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"))


def build_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(load_public_ranks())


@pytest.mark.parametrize(
    "name, shard_bytes", [("byte_bpe_50k", 2**25), ("byte_bpe_multi_50k", 40)]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name, shard_bytes):
    ranks = load_public_ranks(name)
    tokenizer = Tokenizer(ranks)
    reference_encoding = build_tiktoken_encoding(ranks)
    encoded_df = documents(spark, enumerate(EDGE_CASE_TEXTS)).withColumn(
        "ids", tokenizer.encode("text", shard_bytes)
    )
    rows = encoded_df.withColumn("back", tokenizer.decode("ids")).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for row in rows:
        assert row.ids == reference_encoding.encode_ordinary(row.text or "")
        assert row.back == (row.text or "").encode()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.lists(st.text("ab", min_size=1, max_size=25), max_size=12),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, words):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): 256 + i for i, token in enumerate(tokens)
    }
    actual = Vocabulary.from_ranks(ranks).encode_words(
        pa.array(words, pa.large_binary())
    )
    assert actual.to_pylist() == list(
        map(build_tiktoken_encoding(ranks, ".+").encode_ordinary, words)
    )


def test_million_character_word_round_trips(spark, tokenizer):
    word = "".join(random.Random(1).choices("etaoinshr", k=1_000_000))
    (row,) = (
        documents(spark, [(1, word)])
        .select(tokenizer.decode(tokenizer.encode("text")))
        .collect()
    )
    assert row[0] == word.encode()


def test_unknown_token_ids_decode_to_null(spark, tokenizer):
    id_lists = [[], None, [15496, 995], [15496, None], [-1], [50256], [127]]
    decoded_df = documents(spark, enumerate(id_lists), "n int, ids array<int>").select(
        "n", tokenizer.decode("ids")
    )
    assert [row[1] for row in sorted(decoded_df.collect())] == [
        b"",
        None,
        b"Hello world",
        None,
        None,
        None,
        b"\xc3",
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, tokenizer):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert (
        invalid_df.select(tokenizer.decode(tokenizer.encode("text"))).first()[0]
        == "a�b".encode()
    )


def test_handles_empty_input_and_empty_texts_and_preserves_columns(spark, tokenizer):
    assert (
        documents(spark, [])
        .select(tokenizer.decode(tokenizer.encode("text")))
        .collect()
        == []
    )
    empty_texts_df = with_conflicting_columns(documents(spark, [(None, None), (2, "")]))
    encoded_df = empty_texts_df.withColumn("ids", tokenizer.encode("text"))
    assert [row.ids for row in encoded_df.collect()] == [[], []]
    assert_conflicting_columns_preserved(encoded_df)


@pytest.mark.parametrize(
    "ranks",
    [{b"a": 0}, SINGLE_BYTE_RANKS | {b"ab": 7}, SINGLE_BYTE_RANKS | {b"ab": 2**40}],
)
def test_rejects_invalid_vocabularies(ranks):
    with pytest.raises(ValueError):
        Vocabulary.from_ranks(ranks)


def test_token_report_matches_tiktoken_hashes_and_encodes_once(spark):
    encoding = build_tiktoken_encoding(load_public_ranks())
    report_df = token_report(spark, get_dataset_dir("sf0.01"))

    def build_expected_row(row):
        ids = encoding.encode_ordinary(row["text"] or "")
        payloads = (" ".join(map(str, ids)).encode(), encoding.decode_bytes(ids))
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    assert get_physical_plan(report_df).count("token_ids(") == 1
    assert_same_rows(
        report_df,
        list(
            map(
                build_expected_row,
                read_dataset_rows(get_dataset_dir("sf0.01"), "documents"),
            )
        ),
    )
