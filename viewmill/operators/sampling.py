"""Deterministic samples, splits and folds that depend only on keys and a seed, regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.functions.columns import (
    first_matching_label,
    all_not_null,
    seeded_hash,
    seeded_uniform,
)
from viewmill.operators.ordering import with_row_number


def sample_keys(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample keys with probability `fraction` and return all of their rows, without a shuffle."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be between 0 and 1")
    return df.filter(all_not_null(key) & (seeded_uniform(seed, key) < fraction))


def sample_rows(df: DataFrame, key: str, size: int | None, seed: int) -> DataFrame:
    """Sample `size` rows from a DataFrame with unique keys. Return all rows if there are fewer or `size` is None.

    Rows are pre-sampled within each partition to reduce the amount of data to sort.
    """
    if size is None or (row_count := df.count()) <= size:
        return df
    fraction = min(1.0, (2 * size + 100) / row_count)
    return (
        sample_keys(df, key, fraction, seed)
        .orderBy(seeded_uniform(seed, key), key)
        .limit(size)
    )


def stratified_split(
    df: DataFrame,
    key: str,
    label_col: str | None,
    *,
    test: float = 0.0,
    validation: float = 0.0,
    folds: int = 5,
    seed: int,
) -> DataFrame:
    """Add a `split` column (train, validation or test) and a 1-based `fold`, which is null for test rows.

    Rows are ordered by a seeded hash within each label and assigned by row number, so split sizes are accurate to one
    row per label, which `sampleBy` does not guarantee. Without `label_col`, the whole table is one stratum.
    """
    if min(test, validation) < 0 or test + validation > 1:
        raise ValueError("test and validation must be shares that add up to 1 at most")
    numbered = with_row_number(
        df,
        [label_col] if label_col else [],
        [seeded_hash(seed, key), key],
        "_place",
        "_stratum",
    )
    row_number = F.col("_place")
    test_size, validation_size = (
        F.round(F.col("_stratum") * fraction).cast("bigint")
        for fraction in (test, validation)
    )
    split = first_matching_label(
        {
            "test": row_number <= test_size,
            "validation": row_number <= test_size + validation_size,
        },
        "train",
    )
    fold = F.when(
        row_number > test_size, (row_number - test_size - 1) % folds + 1
    ).cast("int")
    return numbered.select(*df.columns, split.alias("split"), fold.alias("fold"))
