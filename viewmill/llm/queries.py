"""Report queries that apply the corpus operators to the raw tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.columns import is_true, fill_null
from viewmill.llm.byte_pairs import Tokenizer, read_ranks
from viewmill.llm.decontamination import flag_contamination
from viewmill.llm.divergence import audit_sources
from viewmill.llm.exact_dedup import find_exact_duplicates
from viewmill.llm.jaccard_join import cluster_near_duplicates
from viewmill.llm.language_id import fit_language_model, predict_language
from viewmill.llm.licenses import scan_licenses
from viewmill.llm.main_text import fit_extractor, main_text
from viewmill.llm.mixing import plan_mix, cyclic_weights
from viewmill.llm.page_layouts import generate_synthetic_pages
from viewmill.llm.personal_data import CORE_RECOGNIZERS, find_pii_spans
from viewmill.llm.substring_dedup import remove_repeated_spans
from viewmill.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from viewmill.llm.words import WHITE_SPACE
from viewmill.operators.frames import project, repartition_small_scan
from viewmill.sources.raw import load

SOURCE_WEIGHTS = (1.0, 2.0, 3.0)

URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# The license report includes counts and positions for these notices; all others only add labels.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding a quarter of them out of training to measure accuracy."""
    docs = _load_documents(spark, data_dir)
    is_held_out = is_true(F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    prediction = predict_language("text", fit_language_model(docs.filter(~is_held_out)))
    return project(docs, "doc_id", held_out=is_held_out, found=prediction).select(
        "doc_id", "held_out", "found.*"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, with source weights cycling 1, 2, 3."""
    return plan_mix(_load_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.8 on five-word shingles, and count each document's matches."""
    return cluster_near_duplicates(_load_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents, then count the removed words and hash the remaining text."""
    deduplicated = remove_repeated_spans(
        _load_documents(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = F.regexp_replace(
        fill_null("text", ""), rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]", " "
    )
    return project(
        deduplicated,
        "doc_id",
        "n_words",
        "n_removed",
        kept_sha256=F.sha2(F.trim(normalized_text), 256),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing menus, ads, comments and other boilerplate."""
    pages = repartition_small_scan(load(spark, data_dir, "pages"), "page_id")
    texts = project(
        pages,
        "page_id",
        "url",
        text=main_text("html", fit_extractor(generate_synthetic_pages(spark))),
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page according to `URL_RULES`, and also block alternate URLs of blocked pages."""
    return classify_urls(load(spark, data_dir, "pages"), URL_RULES)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return flag_contamination(
        _load_documents(spark, data_dir), load(spark, data_dir, "benchmark")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII counts and offsets for each document, without including the matched values."""
    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return project(
        project(
            _load_documents(spark, data_dir), "doc_id", found=find_pii_spans("text")
        ),
        "doc_id",
        **{f"n_{kind}": F.size(filter_spans(kind)).cast("long") for kind in core_kinds},
        base_sha256=F.sha2(format_spans(filter_spans(*core_kinds)), 256),
        spans=format_spans(F.col("found")),
        top_score=F.array_max("found.score"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, the positions of the base notices, and the resulting license terms."""
    scanned = project(
        _load_documents(spark, data_dir), "doc_id", scan=scan_licenses("text")
    )
    base_notices = F.filter(
        "scan.notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES)
    )
    return project(
        scanned.withColumn("base", base_notices),
        "doc_id",
        "scan.n_words",
        n_base=F.size("base").cast("long"),
        first_word=F.array_min("base.word"),
        last_word=F.array_max("base.word"),
        base_labels=F.array_join(F.sort_array(F.array_distinct("base.label")), ","),
        labels=F.array_join("scan.labels", ","),
        score="scan.score",
        terms="scan.terms",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents, ignoring ASCII case, and keep the largest id in each group."""
    return find_exact_duplicates(load(spark, data_dir, "documents"))


def token_report(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Round-trip every document through the tokenizer, count its tokens, and hash the ids and the decoded bytes.

    The vocabulary defaults to `$TOKENIZER_DIR/byte_bpe_50k.tiktoken`.
    """
    tokenizer = Tokenizer(
        read_ranks(
            ranks_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        )
    )
    return project(
        project(
            _load_documents(spark, data_dir),
            "doc_id",
            trip=tokenizer.round_trip("text"),
        ),
        "doc_id",
        n_tokens=F.size("trip.ids").cast("long"),
        ids_sha256=F.sha2(
            F.concat_ws(" ", F.col("trip.ids").cast("array<string>")), 256
        ),
        decoded_sha256=F.sha2("trip.decoded", 256),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and source, rank other sources by word-usage divergence and list its 50 characteristic terms."""
    return audit_sources(_load_documents(spark, data_dir))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(load(spark, data_dir, "documents"), "doc_id")
