"""Measure term distribution divergence between the sources of each language, and find their distinctive terms.

A source's share of a term is its smoothed relative frequency as a fixed-point integer (parts per billion), so sums are
exact and independent of addition order. Sources are compared by the L1 distance between their shares over the
language's vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmill.functions.columns import (
    explode_records,
    fill_null,
    record,
    integer_divide,
)
from viewmill.llm.level_products import BAND_SOURCES, BLOCK_TERMS, compute_joint_counts
from viewmill.llm.words import split_batches, split_words
from viewmill.operators.frames import project, summarise
from viewmill.operators.ordering import top_k_per_group, with_row_number
from viewmill.sources.storage import Stage, scratch, stage

FIXED_POINT_SCALE = 10**9

# A term is a run of ASCII letters and non-ASCII characters.
_TERM_BYTES = bytes(byte >= 0x80 or chr(byte).isalpha() for byte in range(256))
_GROUP_KEYS = ["lang", "source"]


def audit_sources(
    docs: DataFrame,
    *,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    block_terms: int = BLOCK_TERMS,
    band_sources: int = BAND_SOURCES,
) -> DataFrame:
    """Return (`lang`, `source`, `part`, `item`, `value`, `rank`) rows for every source of every language.

    Part `pair` ranks the language's other sources by distance. Part `term` ranks the `top_terms` terms that occur in
    the source and whose share most exceeds their language-wide share. Only terms that appear in at least
    `min_documents` of the language's documents are included, and `smoothing` is added to each count. Ties are broken
    by item in ascending UTF-8 order.

    A null text, language or source is treated as ''. Texts are not truncated, duplicate rows are all counted, and
    other columns are ignored. A source with no terms is compared like any other; in a language with no terms, all
    distances are 0. Empty input returns no rows. Block and band sizes do not affect the result.
    """
    if smoothing < 1:
        raise ValueError("smoothing must be at least 1")
    with scratch(docs.sparkSession) as checkpoint:
        stats = TermStatistics.of(docs, min_documents, smoothing, checkpoint)
        order_by = [F.desc("value"), "item"]
        pairs = stats.distances(block_terms, band_sources).withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(*_GROUP_KEYS).orderBy(*order_by)),
        )
        terms = top_k_per_group(
            stats.excesses(), _GROUP_KEYS, order_by, top_terms, "rank"
        )
        report = pairs.withColumn("part", F.lit("pair")).unionByName(
            terms.withColumn("part", F.lit("term"))
        )
        return stage(report.select(*_GROUP_KEYS, "part", "item", "value", "rank"))


def compute_term_counts(docs: DataFrame) -> DataFrame:
    """Return the `count` and document frequency (`documents`) of each ASCII-lowercased `term` per `lang` and `source`."""
    texts = docs.select(
        *[fill_null(name, "").alias(name) for name in (*_GROUP_KEYS, "text")]
    )
    partial_counts = texts.mapInArrow(
        _count_terms,
        "lang string, source string, term string, count long, documents long",
    )
    return summarise(
        partial_counts,
        *_GROUP_KEYS,
        "term",
        count=F.sum("count"),
        documents=F.sum("documents"),
    )


@dataclass(frozen=True)
class TermStatistics:
    """Counts of the retained terms, with per-source and per-language totals."""

    counts: DataFrame
    sources: DataFrame
    languages: DataFrame
    smoothing: int

    @classmethod
    def of(
        cls, docs: DataFrame, min_documents: int, smoothing: int, keep: Stage = stage
    ) -> TermStatistics:
        """Count terms in one pass over the texts. Within a language, terms are indexed by frequency and sources by name."""
        counts = keep(compute_term_counts(docs))
        terms = summarise(
            counts,
            "lang",
            "term",
            lang_count=F.sum("count"),
            documents=F.sum("documents"),
        )
        terms = keep(
            terms.filter(F.col("documents") >= min_documents).drop("documents")
        )
        terms = _with_index_per_language(
            terms, [F.desc("lang_count"), "term"], "term_number"
        )
        counts = keep(counts.drop("documents").join(terms, ["lang", "term"]))

        source_keys = keep(
            docs.select(
                *[fill_null(name, "").alias(name) for name in _GROUP_KEYS]
            ).distinct()
        )
        source_totals = summarise(
            counts, *_GROUP_KEYS, total=F.sum("count"), n_terms=F.max("term_number") + 1
        )
        sources = keep(
            _with_index_per_language(source_keys, ["source"], "source_number")
            .join(source_totals, _GROUP_KEYS, "left")
            .fillna(0)
        )
        languages = keep(
            summarise(
                sources,
                "lang",
                lang_total=F.sum("total"),
                n_terms=F.max("n_terms"),
                n_sources=F.count("*"),
            )
        )
        return cls(
            counts,
            keep(sources.drop("n_terms").join(languages, "lang")),
            languages,
            smoothing,
        )

    def distances(
        self, block_terms: int = BLOCK_TERMS, band_sources: int = BAND_SOURCES
    ) -> DataFrame:
        """Compute the L1 distance (`value`) from each source to every other source (`item`) from their joint counts."""
        indexed_counts = self.counts.join(
            self.sources.select(*_GROUP_KEYS, "source_number"), _GROUP_KEYS
        )
        joint_counts = compute_joint_counts(
            indexed_counts, self.languages, block_terms, band_sources
        )
        first_sources = project(
            self.sources,
            "lang",
            "n_terms",
            first="source_number",
            one="source",
            first_total="total",
        )
        second_sources = project(
            self.sources,
            "lang",
            second="source_number",
            other="source",
            second_total="total",
        )
        abs_diff = F.abs(
            self._share("first_count", "first_total")
            - self._share("second_count", "second_total")
        )
        counts_with_totals = joint_counts.join(first_sources, ["lang", "first"]).join(
            second_sources, ["lang", "second"]
        )
        pair_distances = summarise(
            counts_with_totals,
            "lang",
            "one",
            "other",
            value=F.sum(F.col("terms") * abs_diff),
        )
        first, second = F.col("one"), F.col("other")
        return pair_distances.select(
            "lang",
            explode_records(
                [record(source=first, item=second), record(source=second, item=first)]
            ),
            "value",
        )

    def excesses(self) -> DataFrame:
        """Return each source's overrepresented terms (`item`), with source share minus language share as `value`."""
        excess = self._share("count", "total") - self._share("lang_count", "lang_total")
        return project(
            self.counts.join(self.sources, _GROUP_KEYS),
            *_GROUP_KEYS,
            item="term",
            value=excess,
        ).filter("value > 0")

    def _share(self, count_col: str, total_col: str) -> Column:
        smoothed_count = F.col(count_col) + self.smoothing
        smoothed_total = F.greatest(
            F.col(total_col) + self.smoothing * F.col("n_terms"), F.lit(1)
        )
        return fixed_point_ratio(smoothed_count, smoothed_total)


def fixed_point_ratio(numerator: Column, denominator: Column) -> Column:
    """Return 1 + floor(`FIXED_POINT_SCALE` * numerator / denominator).

    Decimal arithmetic is slow, so it is used only where 64-bit integers would overflow.
    """
    long_ratio, decimal_ratio = (
        integer_divide(numerator.cast(dtype) * FIXED_POINT_SCALE, denominator)
        for dtype in ("long", "decimal(20, 0)")
    )
    return 1 + F.when(numerator < 2**63 // FIXED_POINT_SCALE, long_ratio).otherwise(
        decimal_ratio
    )


def _with_index_per_language(
    df: DataFrame, order_by: list, index_col: str
) -> DataFrame:
    return with_row_number(df, ["lang"], order_by, index_col).withColumn(
        index_col, F.col(index_col) - 1
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial term counts per batch slice. Sorting keeps a source's texts together for map-side aggregation."""
    sorted_batches = (
        batch.sort_by([(name, "ascending") for name in _GROUP_KEYS])
        for batch in batches
    )
    for batch in split_batches(sorted_batches, 2**22):
        words = split_words(pc.ascii_lower(batch["text"]), _TERM_BYTES)
        if not len(words.starts):
            continue
        terms = words.encoded()
        n_terms = len(terms.dictionary)
        doc_term_keys, counts = np.unique(
            words.owners() * n_terms + terms.indices.to_numpy(), return_counts=True
        )
        lang_ids, source_ids = (
            batch[name].dictionary_encode().indices.to_numpy() for name in _GROUP_KEYS
        )
        _, first_rows, group_ids = np.unique(
            lang_ids * len(batch) + source_ids, return_index=True, return_inverse=True
        )
        entries = pa.table(
            {
                "key": first_rows[group_ids][doc_term_keys // n_terms] * n_terms
                + doc_term_keys % n_terms,
                "count": counts,
            }
        )
        aggregated = entries.group_by("key", use_threads=False).aggregate(
            [("count", "sum"), ("count", "count")]
        )
        row_indices, term_ids = np.divmod(aggregated["key"].to_numpy(), n_terms)
        key_columns = {name: batch[name].take(row_indices) for name in _GROUP_KEYS}
        count_columns = {
            "count": aggregated["count_sum"],
            "documents": aggregated["count_count"],
        }
        yield from pa.table(
            {**key_columns, "term": terms.dictionary.take(term_ids), **count_columns}
        ).to_batches()
