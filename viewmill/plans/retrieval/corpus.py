"""Text preprocessing for retrieval and language models: vocabularies, chunks, embeddings and training windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import CHARACTERS_PER_TOKEN, SEED
from viewmill.functions.chunking import chunk_by_separators, chunk_by_words
from viewmill.functions.columns import record, seeded_uniform, integer_divide
from viewmill.functions.embedding import (
    TextEncoder,
    TokenEncoder,
    digest_encoder,
    embed_text,
    encoded,
)
from viewmill.functions.text import find_all, words
from viewmill.functions.vectors import unit_length
from viewmill.operators.frames import project, repartition_small_scan, summarise
from viewmill.operators.ordering import with_row_number
from viewmill.operators.text_index import search_terms, smoothed_idf, term_counts
from viewmill.session import create_small_df
from viewmill.sources.raw import load
from viewmill.sources.warehouse import Warehouse

# Character IDs are temporarily encoded as code points in the contiguous Unicode range starting here.
_FIRST_ID_CODE_POINT = 0xE000


def corpus_vocabulary(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish each document's bag of words and return the vocabulary with term IDs, counts and IDF."""
    documents = load(spark, data_dir, "documents")
    bags_of_words = Warehouse(spark, warehouse).publish(
        "bags_of_words", term_counts(documents, "doc_id", search_terms("text"))
    )
    term_stats = summarise(
        bags_of_words, "term", occurrences=F.sum("count"), document_count=F.count("*")
    )
    return project(
        with_row_number(term_stats, [], ["term"], "place"),
        "term",
        term_id=F.col("place") - 1,
        occurrences="occurrences",
        document_count="document_count",
        idf=smoothed_idf(documents.count(), "document_count"),
    )


def word_window_chunks(
    spark: SparkSession, data_dir: str, *, size: int = 12, overlap: int = 3
) -> DataFrame:
    """Split each document into word windows that overlap to preserve phrases spanning a chunk boundary."""
    documents = project(
        repartition_small_scan(load(spark, data_dir, "documents"), "doc_id"),
        "doc_id",
        words=words("text"),
    )
    windows = documents.select(
        "doc_id",
        F.posexplode(chunk_by_words("words", size, overlap)).alias(
            "chunk_index", "window"
        ),
    )
    return project(
        windows,
        "doc_id",
        "chunk_index",
        chunk_text=F.array_join("window", " "),
        word_count=F.size("window"),
    )


def separator_chunks(
    spark: SparkSession,
    data_dir: str,
    *,
    max_tokens: int = 512,
    overlap_tokens: int = 64,
) -> DataFrame:
    """Split long documents into overlapping chunks at paragraph, line, sentence or word boundaries."""
    chunks = chunk_by_separators(
        "text", max_tokens * CHARACTERS_PER_TOKEN, overlap_tokens * CHARACTERS_PER_TOKEN
    )
    return load(spark, data_dir, "documents").select(
        "doc_id", F.posexplode(chunks).alias("chunk_index", "chunk_text")
    )


def document_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    encoder: TokenEncoder = digest_encoder,
    text_encoder: TextEncoder | None = None,
) -> DataFrame:
    """Embed each document by mean pooling its token vectors, or directly with `text_encoder` if provided."""
    documents = repartition_small_scan(load(spark, data_dir, "documents"), "doc_id")
    if text_encoder is None:
        return project(documents, "doc_id", result=embed_text("text", encoder)).select(
            "doc_id", "result.*"
        )
    token_count = F.size(find_all("text", r"\S+")).cast("bigint")
    embeddings = project(
        documents,
        "doc_id",
        token_count=token_count,
        embedding=encoded("text", text_encoder),
    )
    return embeddings.withColumn("embedding", unit_length("embedding"))


def _split_characters(text: Column | str) -> Column:
    return find_all(text, "(?s).")


def character_training_windows(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    length: int = 32,
    seed: int = SEED,
) -> DataFrame:
    """Sample character ID windows from each description for next-character prediction and publish the vocabulary.

    The alphabet is safe to collect to the driver because Unicode bounds its size.
    """
    movies = repartition_small_scan(load(spark, data_dir, "movies"), "movie_id")
    distinct_chars = movies.select(
        F.explode(F.array_distinct(_split_characters("description"))).alias("character")
    ).distinct()
    alphabet = sorted(row.character for row in distinct_chars.collect())
    vocabulary = create_small_df(
        spark, enumerate(alphabet), "character_id int, character string"
    )
    Warehouse(spark, warehouse).publish("character_vocabulary", vocabulary.coalesce(1))

    # `translate` uses a hash lookup, whereas a map column would need a linear scan for each character.
    translated_text = F.translate(
        "description",
        "".join(alphabet),
        "".join(chr(_FIRST_ID_CODE_POINT + index) for index in range(len(alphabet))),
    )
    encoded_df = project(
        movies.filter(F.length("description") > length),
        "movie_id",
        ids=F.transform(
            _split_characters(translated_text),
            lambda character: F.ascii(character) - _FIRST_ID_CODE_POINT,
        ),
    )

    def sample_window(window_index: Column) -> Column:
        offset = F.floor(
            seeded_uniform(seed, "movie_id", window_index) * (F.size("ids") - length)
        ).cast("int")
        return record(
            window_index=window_index,
            start_offset=offset,
            input_ids=F.slice("ids", offset + 1, length),
            target_ids=F.slice("ids", offset + 2, length),
        )

    window_indices = F.sequence(
        F.lit(0), integer_divide(F.size("ids") - 1, length).cast("int") - 1
    )
    return encoded_df.select(
        "movie_id", F.inline(F.transform(window_indices, sample_window))
    )
