"""PII masking and synthetic data generation from a table's distributions."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.functions.columns import (
    explode_records,
    fill_null,
    all_not_null,
    record,
    integer_divide,
)
from viewmill.functions.text import sha256_prefix, strip, zero_pad
from viewmill.operators.frames import project, summarise, collect_aggregates
from viewmill.operators.ordering import with_running_totals
from viewmill.sources.storage import stage

MASK = "***MASKED***"
MASKED_EMAIL_DOMAIN = "@masked.test"

_SAMPLING_BUCKETS = 4096


def mask_columns(df: DataFrame, key: str, pii_cols: Sequence[str]) -> DataFrame:
    """Mask `pii_cols`: `email` with a joinable hash, `name` with a key-based pseudonym and the rest with a constant."""
    if missing_cols := set(pii_cols) - set(df.columns):
        raise ValueError(f"No such columns to mask: {sorted(missing_cols)}")
    column_masks = {
        "email": F.concat(sha256_prefix("email", 10), F.lit(MASKED_EMAIL_DOMAIN)),
        "name": F.concat(F.lit("User_"), zero_pad(key, 4)),
    }
    return df.withColumns(
        {name: column_masks.get(name, F.lit(MASK)) for name in pii_cols}
    )


def find_leaked_rows(
    released_df: DataFrame, source_df: DataFrame, column: str
) -> DataFrame:
    """Return released rows whose `column` value appears in the source, ignoring case and surrounding whitespace."""
    normalised = F.lower(strip(column))
    sensitive_values = project(
        source_df.filter(all_not_null(column)), _folded=normalised
    ).distinct()
    return (
        released_df.withColumn("_folded", normalised)
        .join(sensitive_values, "_folded", "left_semi")
        .drop("_folded")
    )


def sample_synthetic_rows(
    source_df: DataFrame,
    column_groups: Sequence[Sequence[str]],
    key: str,
    seed: int,
    num_rows: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Sample `num_rows` synthetic rows, numbered from 1 in `key`.

    `weight` optionally names a frequency weight column. `num_rows` defaults to the source's (weighted) row count.

    Each column group keeps its joint distribution. Groups are sampled independently, so source rows are not copied
    whole. Sampling uses the inverse CDF: each value combination gets an index range as long as its count. Each group
    draws indices from a low-discrepancy sequence with its own irrational step, which matches the source
    proportions much more closely than random sampling.
    """
    source_df = source_df.withColumn("_copies", F.col(weight) if weight else F.lit(1))
    population_size = collect_aggregates(
        source_df, rows=fill_null(F.sum("_copies"), 0)
    )["rows"]
    bucket_width = max(1, math.ceil(population_size / _SAMPLING_BUCKETS))
    sampling_ranges = _build_sampling_ranges(source_df, column_groups, bucket_width)
    synthetic_df = source_df.sparkSession.range(
        1, (population_size if num_rows is None else num_rows) + 1
    ).toDF(key)
    rng = random.Random(seed)
    for index, group in enumerate(column_groups):
        step = 2 ** ((index + 1) / (len(column_groups) + 1))
        sample_index = F.floor((F.col(key) * step + rng.random()) % 1 * population_size)
        in_range = (
            integer_divide(sample_index, bucket_width) == F.col("_bucket")
        ) & sample_index.between(F.col("_first"), F.col("_last"))
        group_ranges = sampling_ranges.filter(F.col("_column_group") == index).select(
            "_bucket", "_first", "_last", *group
        )
        synthetic_df = synthetic_df.join(group_ranges, in_range).drop(
            "_bucket", "_first", "_last"
        )
    return synthetic_df


def _build_sampling_ranges(
    source_df: DataFrame, column_groups: Sequence[Sequence[str]], bucket_width: int
) -> DataFrame:
    """Build each value combination's index range, repeated per overlapping bucket so sampling can use an equi-join."""
    columns = [name for group in column_groups for name in group]
    combinations = source_df.select(
        "_copies",
        explode_records(
            record(
                _column_group=index,
                **{name: F.when(F.lit(name in group), F.col(name)) for name in columns},
            )
            for index, group in enumerate(column_groups)
        ),
    )
    counts = summarise(combinations, "_column_group", *columns, _count=F.sum("_copies"))
    first_index = F.col("_reached") - F.col("_count")
    last_index = F.col("_reached") - 1
    return stage(
        project(
            with_running_totals(counts, ["_column_group"], columns, _reached="_count"),
            "_column_group",
            *columns,
            _first=first_index,
            _last=last_index,
            _bucket=F.explode(
                F.sequence(
                    integer_divide(first_index, bucket_width),
                    integer_divide(last_index, bucket_width),
                )
            ),
        )
    )
