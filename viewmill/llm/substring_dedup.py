"""Deduplicates substrings across documents using a compacted word-level De Bruijn graph.

Each window of words is an edge from its prefix (all but the last word) to its suffix (all but the first word). The
graph branches where occurrences of an edge have different predecessors or successors. All edges of a non-branching
path (a unitig) occur together at the same locations, so each unitig is checked once, regardless of its length.

1. Minimizers filter the corpus to candidate segments whose windows may be duplicated. The filter has no false
   negatives, and avoids generating edges for most of the corpus.
2. Edges of the distinct segments are grouped to find branch points, which are joined back to their positions.
3. Each unitig is extracted from its source at those positions and compared exactly, so text is never removed based on
   a fingerprint alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmill.functions.columns import record
from viewmill.llm.rows import ROW_KEY, select_with_row_key, pack_rows
from viewmill.llm.words import (
    Words,
    offsets,
    splitmix64_mix,
    split_batches,
    iter_slices,
    split_words,
    window_hashes,
    window_starts,
)
from viewmill.operators.frames import project, summarise
from viewmill.operators.joins import lookup_join
from viewmill.sources.storage import Stage, scratch, stage

_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"


def remove_repeated_spans(
    docs: DataFrame, window: int = 13, seed_words: int = 7
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, and windows are matched against the original input. Each
    word is removed with its trailing whitespace; all other text is preserved. The columns `n_words`, `n_removed` and
    `removed_spans` (zero-based word positions, end exclusive) are added or replaced, and other columns pass through.
    `seed_words` is the minimizer length: larger values shuffle more hashes and produce fewer candidate segments,
    without changing the result. Texts are never truncated.

    Duplicates within a document or between rows with the same id are kept. Rows with a null id are excluded from
    matching. A null text stays null and has zero words. Empty input returns no rows.
    """
    if not 0 < seed_words < window:
        raise ValueError(
            "A minimizer needs at least one word, and fewer than the window"
        )
    with scratch(docs.sparkSession) as step:
        keyed_docs = select_with_row_key(
            docs.filter(F.col("doc_id").isNotNull()), "text"
        )
        segments = step(_find_candidate_segments(keyed_docs, window, seed_words))
        repeated_spans = stage(_find_repeated_spans(segments, window, step))

    docs_with_spans = pack_rows(docs).join(repeated_spans, ROW_KEY, "left")
    deduplicated = project(
        docs_with_spans, "row", cut=_remove_spans(F.col("row.text"), F.col("spans"))
    )
    row = F.col("row")
    for name in deduplicated.schema["cut"].dataType.names:
        row = row.withField(name, F.col("cut")[name])
    return project(deduplicated, row=row).select("row.*")


def _find_candidate_segments(
    docs: DataFrame, window: int, seed_words: int
) -> DataFrame:
    """Return the row key, `start`, `end`, `text` and `digest` of each run of windows with duplicated minimizers."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            text_indices = words.owners()
            is_window_start = np.zeros(len(text_indices), bool)
            is_window_start[window_starts(text_indices, window)] = True
            first, last = _find_run_bounds(
                _span_coverage_mask(words, batch["spans"]) & is_window_start,
                text_indices,
            )
            row_idx, texts = text_indices[first], words.joined(first, last + window)
            columns = {
                "start": (first - words.bounds[row_idx]).astype(np.int32),
                "end": (last + window - words.bounds[row_idx]).astype(np.int32),
                "text": pa.array(texts, pa.binary()),
                "digest": pa.array(
                    [hashlib.sha256(text).digest() for text in texts], pa.binary()
                ),
            }
            yield pa.record_batch(
                {name: batch[name].take(row_idx) for name in ROW_KEY} | columns
            )

    is_duplicate = F.col("shared") | (F.count("*").over(Window.partitionBy("seed")) > 1)
    candidates = (
        _compute_minimizers(docs, window, seed_words)
        .withColumn("recurs", is_duplicate)
        .filter("recurs")
    )
    spans_by_doc = summarise(
        candidates, "id_key", spans=F.collect_set(F.struct("start", "end"))
    )
    return docs.join(spans_by_doc, "id_key").mapInArrow(
        extract_segments,
        "id_key long, text_key long, start int, end int, text binary, digest binary",
    )


def _compute_minimizers(docs: DataFrame, window: int, seed_words: int) -> DataFrame:
    """Return one row per run of windows with the same minimizer (`seed`), the smallest hash of `seed_words` words.

    Seeds duplicated within a batch are flagged as `shared` before the shuffle. One row keeps the original seed and the
    rest are salted to avoid skew, so a very common passage contributes one row per batch to its key, not one per document.
    """

    def extract_minimizers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 2**22):
            words = split_words(batch["text"])
            text_indices = words.owners()
            hashes = window_hashes(words.hashes(), seed_words)
            for _ in range(window - seed_words):
                hashes = np.minimum(hashes[:-1], hashes[1:])
            starts = window_starts(text_indices, window)
            minimizers = hashes[starts]
            run_starts = np.flatnonzero(
                (minimizers != np.roll(minimizers, 1))
                | (starts != np.roll(starts, 1) + 1)
            )
            seeds = minimizers[run_starts]
            first = starts[run_starts]
            ids = batch["id_key"].to_numpy()[text_indices[first]]
            start = first - words.bounds[text_indices[first]]

            _, unique_idx, inverse, counts = np.unique(
                seeds, return_index=True, return_inverse=True, return_counts=True
            )
            salted_seeds = splitmix64_mix(seeds + ids.view(np.uint64)) + np.arange(
                len(seeds), dtype=np.uint64
            )
            salted_seeds[unique_idx] = seeds[unique_idx]
            columns = {
                "seed": salted_seeds.view(np.int64),
                "shared": counts[inverse] > 1,
                "id_key": ids,
                "start": start.astype(np.int32),
                "end": (start + np.diff(run_starts, append=len(starts))).astype(
                    np.int32
                ),
            }
            yield pa.record_batch(columns)

    texts = docs.select("id_key", "text")
    return texts.mapInArrow(
        extract_minimizers, "seed long, shared boolean, id_key long, start int, end int"
    )


def _find_repeated_spans(segments: DataFrame, window: int, step: Stage) -> DataFrame:
    """Return the word `spans` to remove from each document."""
    # Duplicate segments add no branch points, so only the earliest enters the graph. Later copies are removed in full.
    distinct_segments = summarise(segments, "digest", "text", first_id=F.min("id_key"))
    walks = step(distinct_segments.withColumn("walk", F.monotonically_increasing_id()))
    unitigs = step(
        _split_into_unitigs(
            walks.join(_find_branch_points(walks, window), "walk", "left"), window
        )
    )

    first_occurrences = summarise(unitigs, "text", origin_id=F.min("first_id"))
    duplicates = lookup_join(unitigs, first_occurrences, "text", "inner").filter(
        F.col("origin_id") < F.col("first_id")
    )
    spans_by_walk = summarise(
        duplicates, "walk", borrowed=F.collect_list(F.struct("start", "end"))
    )
    joined = segments.drop("text").join(
        walks.drop("text").join(spans_by_walk, "walk", "left"), "digest"
    )

    def to_document_span(span: Column) -> Column:
        return record(
            start=F.col("start") + span["start"], end=F.col("start") + span["end"]
        )

    full_span = F.array(F.struct("start", "end"))
    spans = F.when(F.col("first_id") < F.col("id_key"), full_span).otherwise(
        F.transform("borrowed", to_document_span)
    )
    return summarise(
        project(joined, *ROW_KEY, span=F.explode(spans)),
        *ROW_KEY,
        spans=F.collect_set("span"),
    )


def _find_branch_points(walks: DataFrame, window: int) -> DataFrame:
    """Return each walk's `cuts`: the positions of the edges that start a new unitig."""

    def extract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            text_indices = words.owners()
            hashes = words.hashes()
            starts = window_starts(text_indices, window)
            row_idx = text_indices[starts]
            padded_hashes = np.append(hashes.view(np.int64), 0)
            columns = {
                "edge": window_hashes(hashes, window)[starts].view(np.int64),
                "before": np.where(
                    starts > words.bounds[row_idx], padded_hashes[starts - 1], 0
                ),
                "after": np.where(
                    starts + window < words.bounds[row_idx + 1],
                    padded_hashes[starts + window],
                    0,
                ),
                "walk": batch["walk"].take(row_idx),
                "position": (starts - words.bounds[row_idx]).astype(np.int32),
            }
            yield pa.record_batch(columns)

    texts = walks.select("walk", "text")
    edges = texts.mapInArrow(
        extract_edges, "edge long, before long, after long, walk long, position int"
    )
    is_merge, is_fork = (F.min(side) != F.max(side) for side in ("before", "after"))
    branch_flags = summarise(edges, "edge", merges=is_merge, forks=is_fork)
    branch_edges = lookup_join(
        edges, branch_flags.filter(F.col("merges") | F.col("forks")), "edge", "inner"
    )
    split_points = F.array(
        F.when(F.col("merges"), F.col("position")),
        F.when(F.col("forks"), F.col("position") + 1),
    )
    return summarise(
        project(branch_edges, "walk", cut=F.explode(split_points)),
        "walk",
        cuts=F.collect_set("cut"),
    )


def _split_into_unitigs(walks: DataFrame, window: int) -> DataFrame:
    """Split each walk into unitigs (non-branching paths), returning their word offsets and text."""

    def extract_unitigs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            cuts = (
                words.bounds[pc.list_parent_indices(batch["cuts"]).to_numpy()]
                + batch["cuts"].flatten().to_numpy()
            )
            edge_range_ends = words.bounds[1:] - window + 1
            starts = np.setdiff1d(np.append(cuts, words.bounds[:-1]), edge_range_ends)
            ends = (
                np.setdiff1d(np.append(cuts, edge_range_ends), words.bounds[:-1])
                + window
                - 1
            )
            row_idx = words.owners()[starts]
            columns = {
                "walk": batch["walk"].take(row_idx),
                "first_id": batch["first_id"].take(row_idx),
                "start": (starts - words.bounds[row_idx]).astype(np.int32),
                "end": (ends - words.bounds[row_idx]).astype(np.int32),
                "text": pa.array(words.joined(starts, ends), pa.binary()),
            }
            yield pa.record_batch(columns)

    return walks.drop("digest").mapInArrow(
        extract_unitigs, "walk long, first_id long, start int, end int, text binary"
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    @F.arrow_udf(_DEDUP_RESULT_SCHEMA)
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            for row_slice in iter_slices(texts):
                yield _remove_spans_arrow(texts[row_slice], span_lists[row_slice])

    return remove_spans_udf(text, spans)


def _remove_spans_arrow(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    text_indices = words.owners()
    is_removed = _span_coverage_mask(words, spans)
    first, last = _find_run_bounds(is_removed, text_indices)
    row_idx = text_indices[first]

    # Each text in `words.data` is prefixed with one padding space.
    text_ends = offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    span_ends = np.minimum(
        np.append(words.starts, text_ends[-1])[last + 1], text_ends[row_idx + 1]
    )
    span_starts = words.starts[first]
    keep_ranges = zip(
        np.sort(np.append(text_ends[:-1] + 1, span_ends)),
        np.sort(np.append(text_ends[1:], span_starts)),
    )
    n_spans = np.bincount(row_idx, minlength=len(texts))
    chunks = pa.ListArray.from_arrays(
        offsets(n_spans + 1),
        pa.array([words.data[start:end] for start, end in keep_ranges]),
    )
    cleaned_texts = pc.if_else(
        texts.is_valid(), pc.binary_join(chunks, pa.scalar(b"")).view(pa.string()), None
    )

    positions = [
        (bound - words.bounds[row_idx]).astype(np.int32) for bound in (first, last + 1)
    ]
    merged_spans = pa.ListArray.from_arrays(
        offsets(n_spans), pa.StructArray.from_arrays(positions, ["start", "end"])
    )
    return pa.StructArray.from_arrays(
        [
            cleaned_texts,
            words.counts(),
            np.bincount(text_indices[is_removed], minlength=len(texts)),
            merged_spans,
        ],
        ["text", "n_words", "n_removed", "removed_spans"],
    )


def _span_coverage_mask(words: Words, spans: pa.Array) -> np.ndarray:
    """Return a mask of the words covered by their text's spans. Spans may overlap or extend past the text."""
    row_idx = pc.list_parent_indices(spans).to_numpy()
    flat_spans = spans.flatten()

    def count_boundaries(field: str) -> np.ndarray:
        positions = np.minimum(
            words.bounds[row_idx] + flat_spans.field(field).to_numpy(),
            words.bounds[row_idx + 1],
        )
        return np.bincount(positions, minlength=len(words.starts) + 1)

    return np.cumsum(count_boundaries("start") - count_boundaries("end"))[:-1] > 0


def _find_run_bounds(
    mask: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of True values in `mask`, splitting runs at text boundaries."""
    run_continues = np.append(
        mask[:-1] & mask[1:] & (text_indices[:-1] == text_indices[1:]), False
    )[: len(mask)]
    return np.flatnonzero(mask & ~np.roll(run_continues, 1)), np.flatnonzero(
        mask & ~run_continues
    )
