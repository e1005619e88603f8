"""Keyword search over the movie catalogue for logged queries.

`catalog_keyword_index` builds and saves the indexes. Searches that use the same warehouse reuse them without reading
the movies table. Missing indexes are built and saved first. Without a warehouse, each search builds its own indexes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmill.functions.columns import (
    explode_records,
    explode_literals,
    first_matching_label,
    non_null_elements,
    map_values,
    fill_null,
    all_not_null,
    collect_by_rank,
    safe_divide,
    record,
)
from viewmill.operators.frames import project, union_all, summarise
from viewmill.operators.joins import lookup_join
from viewmill.operators.sparse_search import top_matches
from viewmill.operators.text_index import (
    Bm25Index,
    KeywordIndex,
    TfidfIndex,
    fuse_rankings,
    search_terms,
    term_counts,
)
from viewmill.session import run_concurrently
from viewmill.sources.raw import load, load_many
from viewmill.sources.storage import materialize
from viewmill.sources.warehouse import Warehouse

# Maps each index name to its index class and the movie columns concatenated into a document.
INDEX_SPECS = {
    "tfidf": (TfidfIndex, ["description"]),
    "bm25": (Bm25Index, ["title", "description"]),
}

# Maps vague query terms to their equivalents in the catalogue's vocabulary.
QUERY_REWRITES = {
    "scary": "thriller suspense",
    "hacker": "hacker cybercrime",
    "funny": "comedy",
    "sad": "tragic drama",
}

# Expansion terms likely to appear in descriptions for each theme.
THEME_EXPANSIONS = {
    "rainy": "monsoon rain love story tender couple",
    "hacker": "cybercrime security breach unit",
    "courtroom": "trial verdict justice inheritance",
}

FUSED_LIST_LENGTH = 10


def rewrite_terms(
    terms: Column, rewrites: Mapping[str, str] = QUERY_REWRITES
) -> Column:
    """Replace terms found in `rewrites`, leaving other terms unchanged."""
    return F.flatten(
        F.transform(terms, lambda term: F.split(map_values(term, rewrites, term), " "))
    )


def expand_terms(terms: Column, themes: Mapping[str, str] = THEME_EXPANSIONS) -> Column:
    """Expand a query with theme terms and "film" so it more closely resembles a relevant description."""
    return F.array_append(
        rewrite_terms(
            terms, {term: f"{term} {expansion}" for term, expansion in themes.items()}
        ),
        "film",
    )


def _hash_terms(terms: Column) -> Column:
    return F.sha2(F.concat_ws(" ", F.sort_array(terms)), 256)


class QueryBatch:
    """A batch of requests with a `terms` array. Requests with the same terms are deduplicated into one query."""

    def __init__(self, rows: DataFrame):
        keyed_df = rows.withColumn("query", _hash_terms(F.col("terms")))
        self.askers = keyed_df.drop("terms")
        self.counts = materialize(
            term_counts(
                project(keyed_df, "query", terms=F.sort_array("terms")).distinct(),
                "query",
                "terms",
            )
        )

    def answered_with(self, hits: DataFrame) -> DataFrame:
        """Join each query's hits back to the original request rows."""
        return lookup_join(self.askers, hits, "query", "inner")


def _load_query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = load(spark, data_dir, "assistant_requests")
    return project(
        requests.filter(all_not_null("query_text")),
        "request_id",
        terms=search_terms("query_text"),
    )


def build_keyword_indexes(
    movies: DataFrame, store: Warehouse, index_names: Iterable[str] = INDEX_SPECS
) -> None:
    """Build and save the named movie indexes, replacing any existing versions."""

    def rebuild_index(name: str) -> None:
        _build_index(movies, name).save(store.table(f"{name}_index"))

    run_concurrently(
        store.spark, [partial(rebuild_index, name) for name in index_names]
    )


def load_keyword_index(store: Warehouse, name: str) -> KeywordIndex:
    """Load the latest saved version of the "tfidf" or "bm25" index."""
    return INDEX_SPECS[name][0].load(store.table(f"{name}_index"))


def search_titles(
    index: KeywordIndex, queries: DataFrame, k: int, text_col: str = "query_text"
) -> DataFrame:
    """Return the top `k` movies for each query row, adding `movie_id`, `rank`, `score` and `coverage`."""
    batch = QueryBatch(
        project(queries, row=F.struct("*"), terms=search_terms(text_col))
    )
    hits = batch.answered_with(index.search(batch.counts, k))
    return project(
        hits,
        "row.*",
        movie_id="document",
        rank="rank",
        score="score",
        coverage="coverage",
    )


def catalog_keyword_index(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build and save the catalogue's TF-IDF and BM25 indexes so later searches can skip reading the source text.

    Returns all postings from both indexes, read back from storage.
    """
    store = Warehouse(spark, warehouse)
    build_keyword_indexes(load(spark, data_dir, "movies"), store)
    postings = union_all(
        project(load_keyword_index(store, name).postings, "*", index_name=F.lit(name))
        for name in INDEX_SPECS
    )
    renamed_df = postings.withColumnsRenamed(
        {"document": "movie_id", "count": "term_count"}
    )
    return renamed_df.select(
        "index_name", "term", "movie_id", "term_count", "document_count", "weight"
    )


def _build_index(movies: DataFrame, name: str) -> KeywordIndex:
    index_cls, text_cols = INDEX_SPECS[name]
    return index_cls.build(
        movies, "movie_id", search_terms(F.concat_ws(" ", *text_cols))
    )


def _index(
    spark: SparkSession, data_dir: str, warehouse: str | None, name: str
) -> KeywordIndex:
    if warehouse is None:
        return _build_index(load(spark, data_dir, "movies"), name)
    store = Warehouse(spark, warehouse)
    if not store.table(f"{name}_index").exists():
        build_keyword_indexes(load(spark, data_dir, "movies"), store, [name])
    return load_keyword_index(store, name)


def _prepare_queries_and_indexes(
    queries: DataFrame, data_dir: str, warehouse: str | None, *index_names: str
) -> list:
    """Prepare the `QueryBatch` and the named indexes concurrently and return them in that order."""
    spark = queries.sparkSession
    index_loaders = [
        partial(_index, spark, data_dir, warehouse, name) for name in index_names
    ]
    return run_concurrently(spark, [partial(QueryBatch, queries), *index_loaders])


def _search_and_fuse(
    batch: QueryBatch, indexes: Iterable[KeywordIndex], k: int
) -> DataFrame:
    return fuse_rankings(
        [index.search(batch.counts, FUSED_LIST_LENGTH) for index in indexes], k
    )


def tfidf_search(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, *, k: int = 3
) -> DataFrame:
    """Find the top `k` descriptions for each query by TF-IDF cosine similarity."""
    batch, index = _prepare_queries_and_indexes(
        _load_query_terms(spark, data_dir), data_dir, warehouse, "tfidf"
    )
    hits = batch.answered_with(index.search(batch.counts, k))
    return project(
        hits, "request_id", hit_rank="rank", movie_id="document", score="score"
    )


def bm25_search_reranked(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, *, k: int = 4
) -> DataFrame:
    """Retrieve the top `k` movies for each query by BM25, then rerank them by query term coverage."""
    batch, index = _prepare_queries_and_indexes(
        _load_query_terms(spark, data_dir), data_dir, warehouse, "bm25"
    )
    candidates = index.search(batch.counts, k)
    reranked_df = candidates.withColumn(
        "final_rank",
        F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("coverage"), "rank")
        ),
    )
    return project(
        batch.answered_with(reranked_df),
        "request_id",
        movie_id="document",
        bm25_rank="rank",
        final_rank="final_rank",
        score="score",
        coverage="coverage",
    )


def hybrid_rank_fusion(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, *, k: int = 5
) -> DataFrame:
    """Fuse each query's TF-IDF and BM25 rankings and return the top `k` movies."""
    batch, *indexes = _prepare_queries_and_indexes(
        _load_query_terms(spark, data_dir), data_dir, warehouse, *INDEX_SPECS
    )
    fused_hits = _search_and_fuse(batch, indexes, k)
    return project(
        batch.answered_with(fused_hits),
        "request_id",
        fused_rank="rank",
        movie_id="document",
        fused_score="score",
    )


def expanded_query_search(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, *, k: int = 3
) -> DataFrame:
    """Search two variants of each query: one with vague terms rewritten and one with theme terms added."""
    variants = [
        record(variant="rewrite", terms=rewrite_terms(F.col("terms"))),
        record(variant="themes", terms=expand_terms(F.col("terms"))),
    ]
    expanded_queries = _load_query_terms(spark, data_dir).select(
        "request_id", explode_records(variants)
    )
    batch, index = _prepare_queries_and_indexes(
        expanded_queries, data_dir, warehouse, "tfidf"
    )
    hits = batch.answered_with(index.search(batch.counts, k))
    return project(
        hits,
        "request_id",
        "variant",
        hit_rank="rank",
        movie_id="document",
        score="score",
    )


def permitted_overlap_search(
    spark: SparkSession, data_dir: str, *, k: int = 3
) -> DataFrame:
    """Return the top `k` movies each caller can access, ranked by the number of distinct words shared with the query.

    Query and document terms are both tagged with an access level, so unauthorised movies can never match.
    """
    requests, movies = load_many(spark, data_dir, "assistant_requests", "movies")

    def tag_words(access_level: Column) -> Column:
        return F.transform(
            "words", lambda word: F.concat(word, F.lit("@"), F.hex(access_level))
        )

    queries = requests.filter(all_not_null("query_text")).withColumn(
        "words", F.array_distinct(search_terms("query_text"))
    )
    access_levels = F.array_distinct(non_null_elements("access_levels"))
    batch = QueryBatch(
        project(
            queries,
            "request_id",
            terms=F.flatten(F.transform(access_levels, tag_words)),
        )
    )
    documents = movies.filter(all_not_null("access_level")).withColumn(
        "words",
        F.array_distinct(search_terms(F.concat_ws(" ", "title", "description"))),
    )
    postings = materialize(
        project(
            documents,
            document="movie_id",
            term=F.explode(tag_words(F.col("access_level"))),
            weight=F.lit(1.0),
        )
    )
    hits = batch.answered_with(
        top_matches(batch.counts.withColumn("weight", F.lit(1.0)), postings, k)
    )
    return project(
        hits,
        "request_id",
        hit_rank="rank",
        movie_id="document",
        shared_words=F.col("score").cast("bigint"),
    )


def corrective_retrieval(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    k: int = 3,
    min_coverage: float = 0.30,
) -> DataFrame:
    """Retrieve relevant movies for each query, falling back to one rewrite and refusing if neither passes.

    A result set passes if one of its movies contains more than `min_coverage` of the query's distinct terms. Both
    variants are searched in one pass, since most queries are unchanged by the rewrite and need no extra search.
    """
    queries = _load_query_terms(spark, data_dir)
    variants = {"first": F.col("terms"), "retry": rewrite_terms(F.col("terms"))}
    expanded_queries = project(queries, terms=explode_literals(variants.values()))
    batch, tfidf_index, bm25_index = _prepare_queries_and_indexes(
        expanded_queries, data_dir, warehouse, "tfidf", "bm25"
    )
    fused_hits = _search_and_fuse(batch, [tfidf_index, bm25_index], k)
    candidates = materialize(
        summarise(
            bm25_index.with_matched_terms(fused_hits, batch.counts),
            "query",
            matched=F.max("matched"),
            titles=collect_by_rank("rank", "document"),
        )
    )
    for name, terms in variants.items():
        joined_df = lookup_join(
            queries.withColumn("query", _hash_terms(terms)), candidates, "query"
        )
        variant_result = record(
            coverage=safe_divide("matched", F.size(F.array_distinct(terms)), 0),
            titles=F.col("titles"),
        )
        queries = project(joined_df, *queries.columns, **{name: variant_result})

    first_passes, retry_passes = (
        F.col(f"{name}.coverage") > min_coverage for name in variants
    )
    return project(
        queries,
        "request_id",
        outcome=first_matching_label(
            {"answered": first_passes, "answered_after_rewrite": retry_passes},
            "refused",
        ),
        first_coverage="first.coverage",
        retry_coverage=F.when(~first_passes, F.col("retry.coverage")),
        movie_ids=fill_null(
            F.when(first_passes, F.col("first.titles")).when(
                retry_passes, F.col("retry.titles")
            ),
            F.array(),
        ),
    )
