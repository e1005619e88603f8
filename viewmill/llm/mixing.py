"""Mixes data sources according to target weights, using only built-in DataFrame functions.

Each source gets a word budget and is repeated for as many full epochs as fit in it. To fill the remainder, its
documents are sorted by a seeded hash and selected until the cumulative word count meets the budget exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmill.functions.columns import (
    clip,
    map_values,
    fill_null,
    record,
    seeded_hash,
    integer_divide,
)
from viewmill.llm.rows import ROW_KEY, select_with_row_key
from viewmill.llm.words import WHITE_SPACE
from viewmill.operators.frames import project, summarise, collect_aggregates
from viewmill.operators.joins import lookup_join
from viewmill.sources.storage import materialize, stage

# Adds a `weight` column to a DataFrame with one row per `source`, e.g. by joining to a table of weights.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted sources, including the null source, get `default`."""
    return lambda sources_df: sources_df.withColumn(
        "weight", map_values("source", weights, default)
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources sorted by code point, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_exclusive_prefix_sums(
            sources_df, F.lit(0), [F.asc_nulls_last("source")], rank=F.lit(1)
        )
        return ranked_df.withColumn(
            "weight", F.lit(list(weights))[(F.col("rank") % len(weights)).cast("int")]
        ).drop("rank")

    return assign_weights


def plan_mix(
    docs_df: DataFrame,
    weight_fn: Weighting,
    *,
    total_words: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document.

    Returns `doc_id`, the document's `size`, its source's `source_size` and `target`, the words `taken`, and `source`.

    `total_words` (by default the corpus word count) is split across sources by weight. Each target is capped at
    `max_epochs` times the source size, and the excess is redistributed to the other sources by weight. For each source,
    `taken` sums to the rounded target.

    Null or blank text has size 0. Null sources and ids are treated like any other value. Sources without a positive
    weight contribute nothing. Duplicate rows are counted separately. The result depends only on the rows and the seed,
    not on row order or partitioning. Empty input produces empty output, and other columns are ignored. Texts are
    counted in full regardless of length, and ties in the sampling order are broken by id.
    """
    doc_sizes_df = materialize(
        select_with_row_key(
            docs_df,
            "doc_id",
            "source",
            size=word_count(F.col("text")),
            serial=_unique_row_id(),
        )
    )
    plan_df = _allocate_word_budget(
        doc_sizes_df, weight_fn, total_words, max_epochs, seed
    )
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def mix_documents(
    docs_df: DataFrame,
    weight_fn: Weighting,
    *,
    total_words: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by `plan_mix`: one row per sampled document and `epoch`, with its `n_words`.

    The text that exhausts a source's budget is truncated after the last sampled word. Documents with no words are
    dropped. All other columns are passed through; existing `epoch` or `n_words` columns are overwritten.
    """
    staged_df = stage(
        select_with_row_key(
            docs_df,
            "source",
            row=F.struct("*"),
            size=word_count(F.col("text")),
            serial=_unique_row_id(),
        )
    )
    plan_df = _allocate_word_budget(
        staged_df.drop("row"), weight_fn, total_words, max_epochs, seed
    ).filter(F.col("size") > 0)
    # In sampling order, rows before a source's cutoff row get one extra epoch. The cutoff row therefore determines the
    # source's whole plan, and joining to it alone avoids shuffling the texts.
    sort_key = F.struct(*_random_sort_keys(seed))
    cutoff = F.col("turn")
    cutoff_agg = F.min(
        record(
            epochs=integer_divide("taken", F.col("size")),
            place=sort_key,
            taken=F.col("taken"),
        )
    )
    with_cutoff_df = lookup_join(
        staged_df,
        stage(summarise(plan_df, "source", turn=cutoff_agg)),
        "source",
        "inner",
        match_nulls=True,
    )
    full_epoch_words = (
        cutoff["epochs"] + (sort_key < cutoff["place"]).cast("int")
    ) * F.col("size")
    allocated_df = with_cutoff_df.withColumn(
        "taken",
        F.when(sort_key == cutoff["place"], cutoff["taken"]).otherwise(
            full_epoch_words
        ),
    )
    epochs = F.sequence(
        F.lit(0), integer_divide(F.col("taken") - 1, F.col("size")).cast("int")
    )
    exploded_df = allocated_df.filter(F.col("taken") > 0).withColumn(
        "epoch", F.explode(epochs)
    )
    n_words = F.least("size", F.col("taken") - F.col("epoch") * F.col("size"))
    text = F.when(
        n_words < F.col("size"), _truncate_to_words(F.col("row.text"), n_words)
    ).otherwise(F.col("row.text"))
    output_row = (
        F.col("row")
        .withField("text", text)
        .withField("epoch", F.col("epoch"))
        .withField("n_words", n_words)
    )
    return project(exploded_df, row=output_row).select("row.*")


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Return 0 for null."""
    return fill_null(F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")), 0).cast("long")


def with_exclusive_prefix_sums(
    df: DataFrame, group_key: Column, order_by: Sequence[Column], **values: Column
) -> DataFrame:
    """Add the cumulative sum of each value over the preceding rows of its group. Scales to groups of any size.

    Rows are range-partitioned into evenly sized blocks. Each block computes its own running sum, offset by the totals
    of the preceding blocks. Range boundaries are sampled, so a checkpoint pins them before they are used twice.
    """
    partitioned_df = df.withColumn("group", F.struct(group_key)).repartitionByRange(
        "group", *order_by
    )
    blocks_df = materialize(partitioned_df.withColumn("block", F.spark_partition_id()))
    preceding_frame = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy("group").orderBy("block").rowsBetween(*preceding_frame)
    )
    row_window = (
        Window.partitionBy("group", "block")
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    block_totals_df = summarise(
        blocks_df,
        "group",
        "block",
        **{name: F.sum(value) for name, value in values.items()},
    )
    block_offsets = F.struct(
        *[fill_null(F.sum(name).over(block_window), 0).alias(name) for name in values]
    )
    prefix_sums = {
        name: F.col("carry")[name] + fill_null(F.sum(value).over(row_window), 0)
        for name, value in values.items()
    }
    with_offsets_df = blocks_df.join(
        project(block_totals_df, "group", "block", carry=block_offsets),
        ["group", "block"],
    )
    return project(with_offsets_df, *df.columns, **prefix_sums)


def _random_sort_keys(seed: int) -> list[Column]:
    return [seeded_hash(seed, *ROW_KEY), *map(F.col, ROW_KEY), F.col("serial")]


def _allocate_word_budget(
    doc_sizes_df: DataFrame,
    weight_fn: Weighting,
    total_words: int | None,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    sources_df = materialize(
        summarise(doc_sizes_df, "source", source_size=F.sum("size"))
    )
    targets_df = _compute_source_targets(
        weight_fn(sources_df), total_words, max_epochs
    ).withColumnRenamed("source", "target_source")
    sort_keys = _random_sort_keys(seed)
    cumulative_df = with_exclusive_prefix_sums(
        doc_sizes_df, F.col("source"), sort_keys, before=F.col("size")
    )
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    allocated_words = integer_divide(budget, epoch_size) * F.col("size") + clip(
        budget % epoch_size - F.col("before"), 0, F.col("size")
    )
    return cumulative_df.join(
        targets_df, F.col("source").eqNullSafe(F.col("target_source"))
    ).withColumn("taken", allocated_words)


def _compute_source_targets(
    sources_df: DataFrame, total_words: int | None, max_epochs: int
) -> DataFrame:
    """Split the word budget by weight, subject to a per-source cap (water-filling).

    Sources reach their caps in order of cap / weight. Assuming that all sources before a given one are capped yields a
    lower bound on the words per unit weight for the rest. This holds for one source, so the largest bound is exact.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    weighted_df = materialize(
        project(
            sources_df, "source", "source_size", weight=F.greatest(weight, F.lit(0.0))
        )
    )
    totals = collect_aggregates(
        weighted_df, words=fill_null(F.sum("source_size"), 0), weight=F.sum(weight)
    )
    budget = totals["words"] if total_words is None else total_words
    cumulative_df = with_exclusive_prefix_sums(
        weighted_df.filter(weight > 0),
        F.lit(0),
        [cap / weight, F.col("source")],
        full_words=cap,
        full_weight=weight,
    )
    lower_bound = F.try_divide(
        budget - F.col("full_words"), F.lit(totals["weight"]) - F.col("full_weight")
    )
    words_per_weight = collect_aggregates(
        cumulative_df, level=fill_null(F.max(lower_bound), 0.0)
    )["level"]
    return project(
        weighted_df,
        "source",
        "source_size",
        target=F.least(cap.cast("double"), weight * words_per_weight),
    )


def _unique_row_id() -> Column:
    """Return a unique row id so that duplicate rows can be spread across partitions. Materialize it before use."""
    return F.monotonically_increasing_id()


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    words_with_whitespace = F.split(text, f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])")
    return F.array_join(F.slice(words_with_whitespace, 1, n_words.cast("int")), "")
