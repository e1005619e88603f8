"""Tests for persisted keyword indexes, which are built once and queried without reading the catalogue."""

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.tables import frame
from viewmill.catalog import get_reference_sql
from viewmill.plans.retrieval.keyword_search import (
    bm25_search_reranked,
)
from viewmill.sources.warehouse import Warehouse


def test_search_without_warehouse_builds_index_on_the_fly(spark, data_dir):
    assert_matches_sql(
        bm25_search_reranked(spark, data_dir),
        get_reference_sql(bm25_search_reranked),
        data_dir,
    )
