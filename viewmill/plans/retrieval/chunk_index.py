"""Incrementally sync the retrieval index of description chunks with the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import CHARACTERS_PER_TOKEN
from viewmill.functions.chunking import chunk_by_sentences
from viewmill.functions.columns import is_finite
from viewmill.functions.embedding import (
    TextEncoder,
    TokenEncoder,
    digest_encoder,
    embed_text,
    encoded,
)
from viewmill.functions.text import sha256_prefix, zero_pad
from viewmill.operators.frames import count_labels, project, union_all
from viewmill.operators.joins import outer_join_with_presence
from viewmill.sources.raw import load
from viewmill.sources.storage import materialize
from viewmill.sources.warehouse import Warehouse

CHUNK_TOKENS = 300
OVERLAP_SENTENCES = 2


def chunk_descriptions(movies: DataFrame) -> DataFrame:
    """Chunk descriptions by sentence. IDs combine movie ID, chunk index and content hash, so an edit changes the ID."""
    chunk_array = chunk_by_sentences(
        "description", CHUNK_TOKENS * CHARACTERS_PER_TOKEN, OVERLAP_SENTENCES
    )
    chunks = movies.select(
        "movie_id",
        F.posexplode(chunk_array).alias("chunk_index", "chunk_text"),
        "original_lang",
        "release_year",
    )
    chunk_id = F.format_string(
        "%d__c%s__%s",
        "movie_id",
        zero_pad("chunk_index", 4),
        sha256_prefix("chunk_text", 8),
    )
    return chunks.select(chunk_id.alias("chunk_id"), "*")


def sync_chunk_index(
    movies: DataFrame,
    store: Warehouse,
    *,
    deleted: DataFrame | None = None,
    encoder: TokenEncoder = digest_encoder,
    text_encoder: TextEncoder | None = None,
    encoder_name: str | None = None,
) -> DataFrame:
    """Sync the stored index to match the chunks of `movies`, excluding titles in `deleted`, and return it.

    Only chunks that are new, or whose metadata or encoder changed, are embedded, and only files containing stale
    chunks are rewritten. Chunks with non-finite embeddings are dropped. If provided, `text_encoder` embeds each whole
    chunk instead of pooling token vectors from `encoder`.
    """
    index = store.table("catalog_chunks")
    if deleted is not None:
        movies = movies.join(deleted, "movie_id", "left_anti")
    model = text_encoder or encoder
    encoder_col = F.lit(
        encoder_name or getattr(model, "__qualname__", type(model).__qualname__)
    ).alias("encoder")
    source_chunks = chunk_descriptions(movies).withColumn(
        "revision",
        F.md5(
            F.to_json(
                F.struct("original_lang", "release_year", "chunk_text", encoder_col)
            )
        ),
    )

    join_keys = ["chunk_id", "revision"]
    diff_df = materialize(
        outer_join_with_presence(
            source_chunks, index.read(like=source_chunks).select(*join_keys), join_keys
        )
    )
    presence = F.col("presence")
    stale_ids = diff_df.filter(presence == "right_only").select("chunk_id")
    embedding = (
        encoded("chunk_text", text_encoder)
        if text_encoder
        else embed_text("chunk_text", encoder)["embedding"]
    )
    new_chunks = materialize(
        diff_df.filter(presence == "left_only").withColumn("embedding", embedding)
    )
    new_chunks = new_chunks.filter(F.forall("embedding", is_finite))

    sync_statuses = union_all(
        df.select("presence")
        for df in (new_chunks, diff_df.filter(presence != "left_only"))
    )
    counts = count_labels(
        sync_statuses, "presence", ["left_only", "both", "right_only"]
    )
    if counts["left_only"] or counts["right_only"] or not index.exists():
        index.replace_keys(stale_ids, new_chunks.drop("presence"))
    store.report(
        "catalog_chunks",
        {
            "new": counts["left_only"],
            "kept": counts["both"],
            "removed": counts["right_only"],
        },
    )
    return index.read()


def catalog_chunk_index(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    deletions_path: str | None = None,
    encoder: TokenEncoder = digest_encoder,
    text_encoder: TextEncoder | None = None,
) -> DataFrame:
    """Chunk and embed changed descriptions, and drop stale chunks and the titles in a Parquet deletion list."""
    deleted = spark.read.parquet(deletions_path) if deletions_path else None
    movies = load(spark, data_dir, "movies")
    store = Warehouse(spark, warehouse)
    index = sync_chunk_index(
        movies, store, deleted=deleted, encoder=encoder, text_encoder=text_encoder
    )
    return project(index, "chunk_id", "movie_id", "chunk_index", "chunk_text")
