"""Column profiles and content fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from viewmill.functions.columns import is_true, percent, record, seeded_hash
from viewmill.operators.frames import project, summarise, aggregate_to_rows
from viewmill.operators.missing import nan_to_null


def profile(
    df: DataFrame,
    *,
    attention_pct: float = 2,
    high_pct: float = 5,
    outlier_factor: float = 10,
) -> DataFrame:
    """Return one row per column with null and distinct counts, numeric range and warning flags, in a single scan."""

    def build_column_stats(name: str) -> Column:
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        numeric_value = (F.col(name) if is_numeric else F.lit(None)).cast("double")
        null_count = F.count("*") - F.count(name)
        return record(
            column_name=name,
            row_count=F.count("*"),
            null_count=null_count,
            missing_pct=percent(null_count, F.count("*")),
            distinct_count=F.count_distinct(name),
            min_value=F.min(numeric_value),
            max_value=F.max(numeric_value),
            mean_value=F.avg(numeric_value),
        )

    mean = F.col("mean_value")
    return project(
        aggregate_to_rows(nan_to_null(df), map(build_column_stats, df.columns)),
        "*",
        needs_attention=is_true(F.col("missing_pct") > attention_pct),
        high_missing=is_true(F.col("missing_pct") > high_pct),
        possible_outliers=is_true(
            (mean > 0) & (F.col("max_value") > mean * outlier_factor)
        ),
    )


def fingerprint(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return each group's `row_count` and a content checksum that is independent of row order and file layout.

    Two independent 64-bit hashes of each row are summed exactly. Unlike XOR, a sum does not cancel out duplicate rows.
    Spark's hash functions skip nulls, so a null indicator is also hashed for each column.
    """
    hash_inputs = [
        expr
        for name in sorted(df.columns)
        for expr in (F.col(name).isNull(), F.col(name))
    ]
    hash_sums = [
        F.sum(seeded_hash(seed, *hash_inputs).cast("decimal(28,0)")) for seed in (1, 2)
    ]
    return summarise(
        df,
        *group_by,
        row_count=F.count("*"),
        fingerprint=F.md5(F.concat_ws(":", F.count("*"), *hash_sums)),
    )
