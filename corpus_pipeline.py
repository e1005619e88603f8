"""Build a training mix from raw documents: language filtering, deduplication, decontamination and source weighting.

spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.llm.decontamination import drop_contaminated
from viewmill.llm.exact_dedup import drop_exact_duplicates
from viewmill.llm.jaccard_join import drop_near_duplicates
from viewmill.llm.language_id import fit_language_model, filter_by_language
from viewmill.llm.mixing import mix_documents, cyclic_weights
from viewmill.llm.queries import SOURCE_WEIGHTS
from viewmill.operators.frames import repartition_small_scan
from viewmill.session import build_session
from viewmill.sources.raw import load
from viewmill.sources.storage import stage, stage_result_and_clean_up


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and drop texts that match none of its languages.

    Null and empty texts are also dropped. Duplicate rows and rows with a null label or id are classified as usual.
    Long texts are classified using all their windows. Empty input returns no rows, and other columns are preserved.
    """
    return filter_by_language(
        repartition_small_scan(docs, "doc_id"), fit_language_model(docs)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id.

    Null and empty texts are treated as equal. Identical rows are reduced to one, and null ids rank last.
    Long texts are compared in full. Empty input returns no rows, and other columns are preserved.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 80% Jaccard similarity of five-word shingles and keep the smallest id in each cluster.

    Texts shorter than one shingle, including null texts, match only texts with the same words.
    Identical rows are reduced to one, and null ids rank last.
    Long texts are compared in full. Empty input returns no rows, and other columns are preserved.
    """
    return drop_near_duplicates(repartition_small_scan(docs, "doc_id"))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table, even with different numbers, names or units.

    Null and empty texts are never flagged. Duplicate rows are all kept or all dropped, even if their id is null.
    Long texts are searched in full. Empty input returns no rows, and other columns are preserved.
    """
    return drop_contaminated(
        repartition_small_scan(docs, "doc_id"), load(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its word budget, returning one row per document and `epoch` it appears in.

    Texts with no words are dropped. A null source is treated as its own source, and duplicate rows count separately.
    A long text may be truncated to fit the budget. Empty input returns no rows, and other columns are preserved.
    """
    mixed_df = mix_documents(docs, cyclic_weights(SOURCE_WEIGHTS))
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, staging each result as Parquet in the shared directory for the next stage.

    Intermediate results are cleaned up; only the final result is retained.
    """

    def apply_stages() -> DataFrame:
        docs = load(spark, sf_dir, "documents")
        *filter_stages, (_, final_transform) = STAGES
        for _, transform in filter_stages:
            docs = stage(transform(spark, docs, sf_dir))
        return final_transform(spark, docs, sf_dir)

    return stage_result_and_clean_up(spark, apply_stages)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
