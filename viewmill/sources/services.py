"""Readers for external services: paginated endpoints and per-key lookups.

The caller supplies the client, which is sent to the executors. Each task makes a bounded number of requests and writes
the results to shared storage, so downstream steps never repeat them and only a lost executor's own requests are rerun.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any, Protocol, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewmill.errors import ServiceUnavailableError
from viewmill.session import create_small_df, get_task_slots
from viewmill.sources.storage import new_working_dir, stage

T = TypeVar("T")
Record = Mapping[str, Any]

# Caps the pages fetched per task, which limits how much must be refetched if an executor is lost.
PAGES_PER_TASK = 1000


@dataclass(frozen=True)
class RetryPolicy:
    """Retry calls with exponential backoff on the transient errors listed in `passing_errors`.

    `OSError` covers timeouts and connection failures, including those raised by common HTTP clients.
    """

    retries: int = 3
    first_pause_seconds: float = 1.0
    passing_errors: tuple[type[Exception], ...] = (ServiceUnavailableError, OSError)

    def call(self, func: Callable[..., T], *args: Any) -> T:
        """Call `func` and return its result, raising the last error once retries are exhausted."""
        for attempt in range(self.retries):
            try:
                return func(*args)
            except self.passing_errors:
                time.sleep(self.first_pause_seconds * 2**attempt)
        return func(*args)


class PagedTransport(Protocol):
    """A client for a paginated endpoint. Both methods raise `ServiceUnavailableError` when rate-limited."""

    def page(self, page_number: int, page_size: int) -> Sequence[Record]:
        """Return the records on a page. Page numbers start at 1."""

    def after(
        self, cursor: str | None, page_size: int
    ) -> tuple[Sequence[Record], str | None]:
        """Return the records at `cursor` and the next cursor, which is empty or None on the last page."""


def pull_numbered_pages(
    spark: SparkSession,
    transport: PagedTransport,
    schema: str,
    *,
    page_size: int = 100,
    backoff: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Fetch pages in parallel, up to and including the first partial or empty page. Adds a `page` column."""
    output_schema = StructType.fromDDL(f"page bigint, {schema}")
    arrow_schema = to_arrow_schema(output_schema)
    num_pages = _find_last_page(
        lambda page_number: len(backoff.call(transport.page, page_number, page_size))
        == page_size
    )

    def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page_number in batch["id"].to_pylist():
                records = backoff.call(transport.page, page_number, page_size)
                yield pa.RecordBatch.from_pylist(
                    [{**item, "page": page_number} for item in records], arrow_schema
                )

    num_tasks = max(
        min(num_pages, get_task_slots(spark)), math.ceil(num_pages / PAGES_PER_TASK)
    )
    return stage(
        spark.range(1, num_pages + 1, numPartitions=num_tasks).mapInArrow(
            fetch_pages, output_schema
        )
    )


def _find_last_page(is_full: Callable[[int], bool]) -> int:
    """Find the first partial or empty page in O(log n) requests using exponential search."""
    low, high = 0, 1
    while is_full(high):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if is_full(mid) else (low, mid)
    return high


def pull_cursor_pages(
    spark: SparkSession,
    transport: PagedTransport,
    schema: str,
    *,
    first_cursors: Sequence[str | None] = (None,),
    page_size: int = 100,
    pages_per_task: int = PAGES_PER_TASK,
    backoff: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Fetch all pages using cursor-based pagination. Adds a `page` column, numbered per starting cursor.

    Each page only provides the next cursor, so parallel reads require multiple starting cursors. Each cursor
    advances up to `pages_per_task` pages at a time, and the results are checkpointed with the cursor to resume from.
    """
    checkpoint_schema = StructType.fromDDL(
        f"page bigint, resume_at string, item struct<{schema}>"
    )
    arrow_schema = to_arrow_schema(checkpoint_schema)

    def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cursor_state in (row for batch in batches for row in batch.to_pylist()):
            cursor = cursor_state["resume_at"]
            for page_number in range(
                cursor_state["page"] + 1, cursor_state["page"] + 1 + pages_per_task
            ):
                records, cursor = backoff.call(transport.after, cursor, page_size)
                yield pa.RecordBatch.from_pylist(
                    [{"page": page_number, "item": item} for item in records],
                    arrow_schema,
                )
                if not cursor:
                    break
            else:
                yield pa.RecordBatch.from_pylist(
                    [{"page": page_number, "resume_at": cursor}], arrow_schema
                )

    cursors_df = create_small_df(
        spark,
        [(0, cursor) for cursor in first_cursors],
        "page bigint, resume_at string",
    )
    num_active_cursors = len(first_cursors)
    checkpoint_dirs = []
    while num_active_cursors:
        checkpoint_dirs.append(new_working_dir(spark, "pages"))
        cursors_df.repartition(num_active_cursors).mapInArrow(
            fetch_pages, checkpoint_schema
        ).write.parquet(checkpoint_dirs[-1])
        cursors_df = (
            spark.read.schema(checkpoint_schema)
            .parquet(checkpoint_dirs[-1])
            .where(F.col("resume_at").isNotNull())
            .drop("item")
        )
        num_active_cursors = cursors_df.count()
    return (
        spark.read.schema(checkpoint_schema)
        .parquet(*checkpoint_dirs)
        .where(F.col("resume_at").isNull())
        .select("page", "item.*")
    )


def enrich_from_service(
    df: DataFrame,
    key_col: str,
    client: Callable[[Any], Record | None],
    schema: str,
    *,
    max_in_flight: int = 10,
    keys_per_wave: int = 100_000,
    backoff: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Call `client` with each row's key and append the response fields and a `status` column.

    Pass one row per key. The status is `ok`, `not_found` if the client returns None, or `request_error` if it
    still raises after any retries allowed by `backoff`. Errors are logged on the executor, and no rows are dropped.

    Total concurrency (tasks times threads) never exceeds `max_in_flight`, regardless of cluster size. This allows
    only a few tasks, so keys are processed in sequential batches to avoid long-running tasks.
    """
    response_schema = StructType.fromDDL(f"status string, {schema}")
    arrow_schema = to_arrow_schema(response_schema)
    num_tasks = max(1, max_in_flight // 5)

    def fetch_record(key: Any) -> Record:
        try:
            response = backoff.call(client, key)
        except Exception as error:
            logging.getLogger(__name__).warning(
                "The lookup of %s %r failed: %r", key_col, key, error
            )
            return {"status": "request_error"}
        return (
            {"status": "not_found"}
            if response is None
            else {**response, "status": "ok"}
        )

    def enrich_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_in_flight // num_tasks) as pool:
            for batch in batches:
                responses = pa.RecordBatch.from_pylist(
                    list(pool.map(fetch_record, batch[key_col].to_pylist())),
                    arrow_schema,
                )
                yield pa.RecordBatch.from_arrays(
                    batch.columns + responses.columns,
                    batch.schema.names + arrow_schema.names,
                )

    output_schema = StructType(df.schema.fields + response_schema.fields)
    output_dirs = []
    for batch_df in _iter_batches(df, key_col, keys_per_wave):
        output_dirs.append(new_working_dir(df.sparkSession, "answers"))
        batch_df.repartition(num_tasks, key_col).sortWithinPartitions(
            key_col
        ).mapInArrow(enrich_partition, output_schema).write.parquet(output_dirs[-1])
    return df.sparkSession.read.schema(output_schema).parquet(*output_dirs)


def _iter_batches(df: DataFrame, key_col: str, batch_size: int) -> Iterator[DataFrame]:
    """Yield batches of about `batch_size` rows, partitioned on disk so reading one does not scan the others."""
    staged_df = stage(df)
    num_batches = math.ceil(staged_df.count() / batch_size)
    if num_batches <= 1:
        yield staged_df
        return
    staging_dir = new_working_dir(df.sparkSession, "waves")
    batched_df = staged_df.withColumn(
        "_wave", F.pmod(F.xxhash64(key_col), F.lit(num_batches))
    )
    batched_df.repartition("_wave").write.partitionBy("_wave").parquet(staging_dir)
    partitioned_df = df.sparkSession.read.schema(batched_df.schema).parquet(staging_dir)
    for batch_id in range(num_batches):
        yield partitioned_df.where(F.col("_wave") == batch_id).drop("_wave")
