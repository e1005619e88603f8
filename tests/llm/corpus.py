"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.session import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row id_key text_key serial size taken block group bucket content record node digest spans cut window position
    draw found scan weight address host verdict kept _first
""".split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_small_df(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in (*CONFLICTING_COLUMN_NAMES, "odd.name")}
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    rows = df.collect()
    assert rows
    assert all(
        row[name] == f"my {name}"
        for row in rows
        for name in (*CONFLICTING_COLUMN_NAMES, "odd.name")
    )


def generate_text(seed: object, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(str(seed))
    numeric_text = " ".join(f"{rng.randrange(vocab_size)}x" for _ in range(n_words))
    return numeric_text.translate(str.maketrans(digits, ascii_lowercase[:10]))


def mutate_text(text: str, seed: object, n_changes: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = generate_text(rng.random(), 1)
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
