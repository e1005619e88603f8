"""Ingest catalogue data from external services."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.columns import all_not_null
from viewmill.operators.frames import summarise
from viewmill.sources.services import (
    RetryPolicy,
    PagedTransport,
    Record,
    enrich_from_service,
    pull_cursor_pages,
    pull_numbered_pages,
)

LISTING_SCHEMA = "movie_id bigint, title string, genre string"


def fetch_catalog(
    spark: SparkSession,
    transport: PagedTransport,
    paging: str = "offset",
    *,
    first_cursors: Sequence[str | None] = (None,),
    page_size: int = 100,
    backoff: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Fetch all titles using page-number ('offset') or 'cursor' pagination.

    Each cursor chain must be read sequentially. If the service provides multiple starting cursors, pass them as
    `first_cursors` to read the chains in parallel.
    """
    if paging not in ("offset", "cursor"):
        raise ValueError("paging must be 'offset' or 'cursor'")
    fetch_pages = (
        pull_numbered_pages
        if paging == "offset"
        else partial(pull_cursor_pages, first_cursors=first_cursors)
    )
    titles = fetch_pages(
        spark, transport, LISTING_SCHEMA, page_size=page_size, backoff=backoff
    )
    return titles.select(
        F.lit(paging).alias("paging"), "movie_id", "page", "title", "genre"
    )


def fetch_watched_title_ratings(
    events: DataFrame,
    client: Callable[[int], Record | None],
    *,
    max_in_flight: int = 10,
    backoff: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Fetch the external rating of each distinct watched title. `client` returns `{"ext_rating": ...}` or None."""
    titles = summarise(
        events.filter(all_not_null("movie_id")), "movie_id", views=F.count("*")
    )
    enriched_titles = enrich_from_service(
        titles,
        "movie_id",
        client,
        "ext_rating double",
        max_in_flight=max_in_flight,
        backoff=backoff,
    )
    return enriched_titles.select("movie_id", "status", "ext_rating", "views")
