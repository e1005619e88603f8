"""Semantic search over movie descriptions using a text encoder, such as a sentence embedding model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.columns import non_null_elements, all_not_null
from viewmill.functions.embedding import TextEncoder, encoded, phrase_count_encoder
from viewmill.operators.cell_tree import tile_rows
from viewmill.operators.frames import project, repartition_small_scan, summarise
from viewmill.operators.joins import lookup_join
from viewmill.operators.ordering import top_k_per_group
from viewmill.operators.vector_index import VectorIndex, identity_of
from viewmill.sources.raw import load_many
from viewmill.sources.storage import materialize
from viewmill.sources.warehouse import Table, Warehouse

MAX_RESULTS = 100


def index_descriptions(
    movies: DataFrame,
    index_table: Table,
    encoder: TextEncoder = phrase_count_encoder,
    max_k: int = MAX_RESULTS,
) -> None:
    """Upsert the vector and access level of each movie that is new or whose description or access level changed.

    Other movies are neither re-encoded nor removed. Movies with no words or no usable vector are omitted.
    All vectors are then partitioned into index cells, which are saved and support searches for up to `max_k` results.
    """
    revision = F.xxhash64(F.to_json(F.struct("description", "access_level")))
    source_df = project(
        repartition_small_scan(movies, "movie_id"),
        "movie_id",
        "access_level",
        "description",
        revision=revision,
    )
    changed_df = materialize(
        source_df.join(
            index_table.read(like=source_df), ["movie_id", "revision"], "left_anti"
        )
    )
    vectors = materialize(
        changed_df.withColumn("vector", encoded("description", encoder)).drop(
            "description"
        )
    )
    index_table.replace_keys(
        changed_df.select("movie_id"), vectors.filter(all_not_null("vector"))
    )
    stored_vectors = index_table.read()
    vector_index = VectorIndex.build(
        stored_vectors,
        "movie_id",
        "vector",
        "cosine",
        max_k,
        scope="access_level",
        long_vectors=True,
    )
    vector_index.save(_get_cells_table(index_table))


def _get_cells_table(index_table: Table) -> Table:
    return Table(index_table.spark, f"{index_table.path}/cells")


def search_descriptions(
    requests: DataFrame,
    index_table: Table,
    encoder: TextEncoder = phrase_count_encoder,
    k: int = 3,
) -> DataFrame:
    """Return the top `k` indexed movies by cosine similarity for each request, limited to the caller's access levels.

    Each distinct query is encoded once and searched once per access level held by its callers. Each caller gets the
    best hits across their own levels, which avoids joining vectors to requests.
    """
    access_levels = F.array_sort(F.array_distinct(non_null_elements("access_levels")))
    valid_requests = materialize(
        project(
            requests.filter(all_not_null("query_text")),
            "request_id",
            "query_text",
            levels=access_levels,
        )
    )
    grants = project(
        valid_requests, "query_text", "levels", level=F.explode_outer("levels")
    )
    queries = summarise(grants, "query_text", levels=F.collect_set("level"))
    query_vectors = materialize(
        queries.withColumn("vector", encoded("query_text", encoder))
    ).filter(all_not_null("vector"))

    search_key = identity_of("query_text", "level")
    scoped_queries = query_vectors.withColumn("level", F.explode("levels")).withColumn(
        "search", search_key
    )
    vector_index = VectorIndex.load(_get_cells_table(index_table))
    rows_per_task = tile_rows(
        index_table.spark,
        max(vector_index.members.count(), query_vectors.count()),
        vector_index.tree.root.shape[1],
    )
    neighbours = vector_index.nearest(
        scoped_queries,
        "search",
        "vector",
        k,
        scopes=F.array("level"),
        rows_per_task=rows_per_task,
        by_key=True,
    )

    keyed_grants = project(grants.distinct(), "query_text", "levels", search=search_key)
    permitted_hits = lookup_join(
        keyed_grants, neighbours.drop("rank"), "search", "inner"
    )
    top_hits = top_k_per_group(
        permitted_hits, ["query_text", "levels"], ["distance", "neighbour"], k, "rank"
    )
    hits = lookup_join(valid_requests, top_hits, ["query_text", "levels"], "inner")
    similarity = F.round(1 - F.col("distance"), 9)
    return project(
        hits, "request_id", hit_rank="rank", movie_id="neighbour", similarity=similarity
    )


def catalog_semantic_search(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    k: int = 3,
    encoder: TextEncoder = phrase_count_encoder,
    index_name: str = "description_vectors",
) -> DataFrame:
    """Embed new or changed descriptions, then find the most similar movies the caller can access for each query.

    Vectors from different encoders are not comparable, so use a separate `index_name` for each encoder.
    """
    requests, movies = load_many(spark, data_dir, "assistant_requests", "movies")
    index_table = Warehouse(spark, warehouse).table(index_name)
    index_descriptions(movies, index_table, encoder, max(k, MAX_RESULTS))
    return search_descriptions(requests, index_table, encoder, k)
