"""Joins per-document results back to their source rows, even when ids are null or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.functions.columns import ColumnOrName, fill_null
from viewmill.operators.frames import project
from viewmill.operators.ordering import first_per_group
from viewmill.sources.storage import stage

# A non-null join key, equal only for rows with the same id and text. Sorting by it puts null ids last.
ROW_KEY = ["id_key", "text_key"]


def select_with_row_key(
    docs: DataFrame, /, *columns: ColumnOrName, **named_columns: ColumnOrName
) -> DataFrame:
    """Select the given columns and add the `ROW_KEY` columns."""
    id_key = fill_null(F.col("doc_id").cast("long"), 2**63 - 1)
    text_key = F.xxhash64("text", F.isnull("text"), F.isnull("doc_id"))
    return project(docs, *columns, **named_columns, id_key=id_key, text_key=text_key)


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each document into a `row` struct to avoid column name collisions, and add its `ROW_KEY`."""
    return select_with_row_key(docs, row=F.struct("*"))


def keep_one_row_per_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Keep one row per key in `selected_keys`, using the other columns to break ties on id and text.

    Duplicate and unselected rows are identified from their keys alone, so the remaining rows need not be shuffled.
    """
    key_counts = (
        select_with_row_key(docs)
        .groupBy(ROW_KEY)
        .count()
        .join(selected_keys.withColumn("is_chosen", F.lit(True)), ROW_KEY, "left")
    )
    affected_keys = stage(
        key_counts.filter((F.col("count") > 1) | F.col("is_chosen").isNull()).drop(
            "count"
        )
    )
    unique_docs = exclude_by_key(docs, affected_keys.select(ROW_KEY))
    duplicate_keys = affected_keys.filter("is_chosen")
    if duplicate_keys.isEmpty():
        return unique_docs
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    deduplicated = first_per_group(
        pack_rows(docs).join(duplicate_keys, ROW_KEY, "left_semi"),
        ROW_KEY,
        [tiebreaker],
    )
    return unique_docs.union(deduplicated.select("row.*"))


def exclude_by_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in `excluded_keys`."""
    return pack_rows(docs).join(excluded_keys, ROW_KEY, "left_anti").select("row.*")
