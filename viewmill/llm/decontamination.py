"""Detect documents that contain benchmark items, either verbatim or with substituted numbers, names and units.

Items and documents are split into sliding token windows, in both verbatim and template form, and joined on the window
hashes. Template matches at the same offset between a document and an item form an alignment. An alignment is valid
only if its slot substitutions are consistent: names and units must map one-to-one between item and document. It must
also contain a few literal words, since slots alone would match any numeric table.

A window shared by many items, such as part of a common instruction, is joined only for the first of them. For the
others it is looked up at the offsets where their item-specific windows matched, which avoids a join explosion.

A size-limited Bloom filter of the item windows prunes nearly all of the corpus before the join. It has no false
negatives, so a benchmark that saturates it increases run time but does not change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmill.functions.arrow import from_matrix
from viewmill.functions.columns import fill_null, safe_divide, record
from viewmill.llm.rows import ROW_KEY, select_with_row_key, exclude_by_key
from viewmill.llm.templates import NUMBER, WORD, Tokens, tokenize_literal_and_template
from viewmill.llm.words import (
    splitmix64_mix,
    split_batches,
    window_hashes,
    window_starts,
)
from viewmill.operators.frames import project, summarise, collect_aggregates
from viewmill.operators.joins import lookup_join
from viewmill.sources.storage import scratch, stage

# The Bloom filter is capped at 2 ** 28 bits (32 MB). Each probe right-shifts the window hash by one of these amounts.
_MOST_FILTER_BITS = 2**28
_BLOOM_PROBE_SHIFTS = (0, 18, 36)

_WINDOW_SCHEMA = "window long, templated boolean, position long, slots array<long>"

# Mask for the low bits of a slot value, which store the slot kind.
_KIND_BITS = 3

# Question variants differ in their numbers, so each number adds as much template support as this many literal words.
_WORDS_PER_NUMBER = 3

# Conflicts between numbers get a low weight because two numbers in an item are often equal by chance.
_NUMBER_CONFLICT = 0.125


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of `window` tokens must cover `min_tokens` of the item, or the whole item if it is shorter. Every
    item with at least one token is searched for. A template alignment of any length needs `min_support` from its
    literal words and numbers, since a few words around a different name form a different question. `min_consistency`
    is the fraction of its slots that must be conflict-free.

    Text shared by more than `max_sharing` distinct items is weak evidence for any one of them. In that case the
    item's other windows must cover `min_tokens` on their own, or all match, unless total coverage reaches
    `min_shared_tokens`.
    """

    window: int = 8
    min_tokens: int = 13
    min_support: int = 6
    min_consistency: float = 0.85
    max_sharing: int = 3
    min_shared_tokens: int = 50


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    evidence: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document and matching `item_id`, with the document's `ROW_KEY`.

    `match` is `verbatim` if the verbatim match meets the thresholds, otherwise `template`. `n_matched` and `coverage`
    are the count and fraction of the item's tokens that matched. Case and punctuation are ignored.
    """
    with scratch(docs.sparkSession) as checkpoint:
        items = checkpoint(
            _with_window_sharing_stats(
                checkpoint(_build_item_windows(benchmark, evidence)), evidence
            )
        )
        window_matches = _join_matching_windows(
            checkpoint(_build_document_windows(docs, items)), items
        )
        windows = _alignments(window_matches, evidence).select(
            *ROW_KEY, "item", "templated", F.inline("starts")
        )
        coverage = summarise(
            windows,
            *ROW_KEY,
            "item",
            "templated",
            n_matched=_count_covered_tokens(),
            n_own=_count_covered_tokens("is_own"),
        )

        def meets_min_tokens(matched_col: str, total_col: str) -> Column:
            return F.col(matched_col) >= F.least(total_col, F.lit(evidence.min_tokens))

        is_distinctive = meets_min_tokens("n_own", "item.n_own") | (
            F.col("n_matched") >= evidence.min_shared_tokens
        )
        valid_matches = coverage.filter(
            meets_min_tokens("n_matched", "item.n_tokens") & is_distinctive
        )
        match = record(
            match=F.when(F.col("templated"), "template").otherwise("verbatim"),
            n_matched=F.col("n_matched"),
            coverage=F.col("n_matched") / F.col("item.n_tokens"),
        )
        best_matches = summarise(
            valid_matches, *ROW_KEY, "item.item_id", best=F.max(match)
        )
        return stage(best_matches.select(*ROW_KEY, "item_id", "best.*"))


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    evidence: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best match from `find_benchmark_matches` for each document.

    The best match has the most matched tokens, with ties broken by the smallest item id; clean documents have nulls
    and zeros in those columns. Null and empty texts never match, on either side. Duplicate rows get the same result,
    duplicate items count once, and ids may be null. If the benchmark is empty, all documents are clean. Other columns
    are ignored. Texts and items are never truncated.
    """
    matches = find_benchmark_matches(docs, benchmark, evidence)
    best_match = F.min(
        F.struct(-F.col("n_matched"), "item_id", "match", "n_matched", "coverage")
    )
    return project(
        select_with_row_key(docs, "doc_id").join(
            summarise(matches, *ROW_KEY, items=F.count("*"), best=best_match),
            ROW_KEY,
            "left",
        ),
        "doc_id",
        contaminated=F.col("best").isNotNull(),
        n_items=fill_null("items", 0),
        item_id="best.item_id",
        match="best.match",
        n_matched=fill_null("best.n_matched", 0),
        coverage=fill_null("best.coverage", 0.0),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    evidence: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows that `flag_contamination` reports as clean, with all columns unchanged."""
    return exclude_by_key(
        docs, find_benchmark_matches(docs, benchmark, evidence).select(ROW_KEY)
    )


def _build_item_windows(
    benchmark: DataFrame, evidence: ContaminationConfig
) -> DataFrame:
    def build_window_batch(
        tokens: Tokens, templated: bool, width: int, item_ids: pa.Array
    ) -> pa.RecordBatch:
        starts = window_starts(tokens.owners, width)
        lengths = np.diff(tokens.bounds)
        starts = starts[
            np.minimum(lengths, evidence.window)[tokens.owners[starts]] == width
        ]
        row_indices = tokens.owners[starts]
        windows = _build_window_columns(
            tokens,
            templated,
            width,
            starts,
            window_hashes(tokens.symbols(), width)[starts],
        )
        fingerprints = np.zeros(len(item_ids), np.uint64)
        np.add.at(
            fingerprints,
            row_indices,
            splitmix64_mix((windows["window"] + windows["position"]).view(np.uint64)),
        )
        item_columns = {
            "item_id": item_ids.take(row_indices),
            "wording": fingerprints[row_indices].view(np.int64),
            "n_tokens": lengths[row_indices],
        }
        return pa.record_batch(
            windows | item_columns | {"width": np.full(len(row_indices), width)}
        )

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            verbatim, template = tokenize_literal_and_template(batch["text"])
            for width in range(1, evidence.window + 1):
                yield build_window_batch(template, True, width, batch["item_id"])
                yield build_window_batch(verbatim, False, width, batch["item_id"])

    items = project(
        benchmark, item_id=F.col("item_id").cast("long"), text=F.make_valid_utf8("text")
    ).distinct()
    return project(
        items.mapInArrow(
            extract_windows,
            f"{_WINDOW_SCHEMA}, item_id long, wording long, n_tokens long, width long",
        ),
        "window",
        "templated",
        item=F.struct("item_id", "wording", "n_tokens", "width"),
        item_position="position",
        item_slots="slots",
    )


def _with_window_sharing_stats(
    items: DataFrame, evidence: ContaminationConfig
) -> DataFrame:
    """Flag item-specific windows (`is_own`), count the tokens they cover, and flag the windows that seed alignments.

    Items with identical wording count once. If all of an item's windows are shared, the least shared ones are treated
    as item-specific.
    """
    has_word = ~F.col("templated") | F.array_contains("item_slots", 0)
    window_stats = summarise(
        items,
        "window",
        "templated",
        sharing=F.count_distinct("item.wording"),
        first=F.min("item"),
    )
    min_sharing = F.min(F.when(has_word, F.col("sharing"))).over(
        Window.partitionBy("item", "templated")
    )
    is_item_specific = ~has_word | (
        F.col("sharing") <= F.greatest(min_sharing, F.lit(evidence.max_sharing))
    )
    flagged = lookup_join(
        items, window_stats, ["window", "templated"], "inner"
    ).withColumn("is_own", is_item_specific)
    return project(
        flagged.join(
            summarise(
                flagged, "item", "templated", n_own=_count_covered_tokens("is_own")
            ),
            ["item", "templated"],
        ),
        *("window", "templated", "item_position", "item_slots", "is_own"),
        is_seed=has_word & (F.col("is_own") | (F.col("item") == F.col("first"))),
        item=F.col("item").withField("n_own", F.col("n_own")),
    )


def _build_document_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Return the document windows that pass the Bloom filter."""
    item_stats = collect_aggregates(
        items,
        windows=F.count("*"),
        shapes=F.collect_set(F.struct("templated", "item.width")),
    )
    shapes = sorted(
        (shape["templated"], shape["width"]) for shape in item_stats["shapes"]
    )
    bloom = _build_bloom_filter(
        items, min(_MOST_FILTER_BITS, 128 << item_stats["windows"].bit_length())
    )

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokenizations = tokenize_literal_and_template(batch["text"])
            for templated, width in shapes:
                tokens = tokenizations[templated]
                hashes = window_hashes(tokens.symbols(), width)
                starts = _probe_bloom_filter(bloom, hashes)
                starts = starts[
                    tokens.owners[starts] == tokens.owners[starts + width - 1]
                ]
                keys = {
                    name: batch[name].take(tokens.owners[starts]) for name in ROW_KEY
                }
                yield pa.record_batch(
                    _build_window_columns(
                        tokens, templated, width, starts, hashes[starts]
                    )
                    | keys
                )

    return select_with_row_key(docs, text=F.make_valid_utf8("text")).mapInArrow(
        extract_candidates, f"{_WINDOW_SCHEMA}, id_key long, text_key long"
    )


def _build_window_columns(
    tokens: Tokens, templated: bool, width: int, starts: np.ndarray, hashes: np.ndarray
) -> dict:
    """Build the window columns. For templates, `slots` packs each slot's value and kind, with 0 for literal words."""
    token_indices = starts[:, None] + np.arange(width if templated else 0)
    kinds = tokens.kinds[token_indices]
    values = tokens.values[token_indices].view(np.int64)
    return {
        "window": hashes.view(np.int64),
        "templated": np.full(len(starts), templated),
        "position": starts - tokens.bounds[tokens.owners[starts]],
        "slots": from_matrix(np.where(kinds == WORD, 0, values & ~_KIND_BITS | kinds)),
    }


def _join_matching_windows(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Join document windows to matching item windows.

    Non-seed windows are looked up only at offsets where a seed matched. Joining them on the hash alone would pair all
    numeric tables with each other, and every text that quotes an instruction with every item that contains it.
    """
    seed_matches = lookup_join(
        windows, items.filter("is_seed"), ["window", "templated"], "inner"
    )
    offsets = project(
        seed_matches,
        *ROW_KEY,
        "item",
        "templated",
        offset=F.col("position") - F.col("item_position"),
    )
    non_seed_windows = lookup_join(
        offsets.distinct(), items.filter("not is_seed"), ["item", "templated"], "inner"
    )
    candidates = non_seed_windows.withColumn(
        "position", F.col("offset") + F.col("item_position")
    ).drop("offset")
    return seed_matches.unionByName(
        candidates.join(windows, [*ROW_KEY, "position", "window", "templated"])
    )


def _alignments(met: DataFrame, evidence: ContaminationConfig) -> DataFrame:
    """Group window matches by offset and keep the valid alignments. Each has at most one entry per item window.

    A template is aligned twice, on all its windows and on its prose windows only, so that conflicts in a numeric table
    do not mask a match on the surrounding question.
    """

    def has_enough_words(words: Column) -> Column:
        return F.size(words) >= F.greatest(F.col("item.width") / 2 - 1, F.lit(2))

    def build_substitution(value: Column, index: Column) -> Column:
        return record(
            place=F.col("item_position") + index,
            change=record(old=value, new=F.col("slots")[index]),
        )

    substitutions = F.filter(
        F.transform("item_slots", build_substitution),
        lambda slot: slot["change"]["old"] != 0,
    )
    word_positions = F.array_compact(
        F.transform(
            "item_slots",
            lambda slot, index: F.when(slot == 0, F.col("item_position") + index),
        )
    )
    alignment_modes = F.when(
        has_enough_words(word_positions), F.lit([True, False])
    ).otherwise(F.lit([True]))
    alignments = summarise(
        met.withColumn("whole", F.explode(alignment_modes)),
        *(
            *ROW_KEY,
            "item",
            "templated",
            "whole",
            (F.col("position") - F.col("item_position")).alias("offset"),
        ),
        starts=F.collect_set(F.struct("item_position", "is_own")),
        changes=F.array_distinct(F.flatten(F.collect_set(substitutions)))["change"],
        words=F.array_distinct(F.flatten(F.collect_set(word_positions))),
    )
    number_changes, other_changes = (
        F.filter(
            "changes",
            lambda change: (change["old"].bitwiseAND(_KIND_BITS) == NUMBER)
            == is_number,
        )
        for is_number in (True, False)
    )
    consistency = 1 - safe_divide(
        _NUMBER_CONFLICT * _count_conflicts(number_changes)
        + _count_conflicts(other_changes),
        F.size("changes"),
        0.0,
    )
    support = F.size("words") + _WORDS_PER_NUMBER * F.size(number_changes)
    is_valid = (
        has_enough_words(F.col("words"))
        & (support >= evidence.min_support)
        & (consistency >= evidence.min_consistency)
    )
    return alignments.filter(~F.col("templated") | is_valid)


def _count_conflicts(changes: Column) -> Column:
    """Count the distinct substitutions that violate a one-to-one mapping between old and new values."""
    n_pairs, n_old, n_new = (
        F.size(F.array_distinct(values))
        for values in (changes, changes["old"], changes["new"])
    )
    return 2 * n_pairs - n_old - n_new


def _count_covered_tokens(condition: str = "true") -> Column:
    """Return an aggregate that counts the item tokens covered by windows satisfying the SQL `condition`."""

    def add_window(acc: Column, start: Column) -> Column:
        end = start + F.col("item.width")
        return record(
            tokens=acc["tokens"] + end - F.greatest(start, acc["end"]), end=end
        )

    starts = F.sort_array(
        F.collect_set(F.when(F.expr(condition), F.col("item_position")))
    )
    zero = F.lit(0).cast("long")
    return F.aggregate(starts, record(tokens=zero, end=zero), add_window)["tokens"]


def _build_bloom_filter(items: DataFrame, bits: int) -> np.ndarray:
    probes = F.array(
        *[
            F.shiftright("window", shift).bitwiseAND(bits - 1)
            for shift in _BLOOM_PROBE_SHIFTS
        ]
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int")
    )
    set_bits = project(items, bit=F.explode(probes))
    bitmap_words = summarise(
        set_bits, F.shiftright("bit", 6).alias("word"), bits=F.bit_or(bit_mask)
    ).toArrow()
    bloom = np.zeros(bits // 64, np.int64)
    bloom[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bloom


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that pass every Bloom filter probe."""
    candidate_indices = np.arange(len(hashes))
    hashes = hashes.view(np.int64)
    for shift in _BLOOM_PROBE_SHIFTS:
        bit_indices = (hashes >> shift) & (64 * len(bloom) - 1)
        hits = np.flatnonzero((bloom[bit_indices >> 6] >> (bit_indices & 63)) & 1)
        candidate_indices = candidate_indices[hits]
        hashes = hashes[hits]
    return candidate_indices
