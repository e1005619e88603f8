"""Exact deduplication by Grace hashing.

Records are spilled to the shared working directory and partitioned by content hash. Buckets that fit in memory are
deduplicated with an open-addressing hash table that compares full contents. Oversized buckets are spilled and
recursively repartitioned with a new hash seed until they all fit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.functions.columns import seeded_hash
from viewmill.llm.rows import ROW_KEY, keep_one_row_per_key, select_with_row_key
from viewmill.llm.words import offsets, split_batches
from viewmill.operators.frames import project, summarise, collect_aggregates
from viewmill.operators.joins import lookup_join
from viewmill.session import get_shuffle_partitions
from viewmill.sources.storage import Stage, scratch, stage

BUCKET_BYTES = 32 * 2**20

# A record represents `group_size` rows with the same content. It holds the key of the row to keep and its own record id.
_GROUP_COLUMNS = ["text_sha256", "keep_id", *ROW_KEY, "record", "group_size"]
_RECORD_COLUMNS = ["content", "n_bytes", *_GROUP_COLUMNS]
_RECORD_OVERHEAD_BYTES = 200
_COMBINE_BUFFER_BYTES = 8 * 2**20
_TASK_BYTES = 64 * 2**20


def find_exact_duplicates(
    docs: DataFrame, *, fold_case: bool = True, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the `text_sha256` of the normalised text for each document.

    Texts are duplicates if they are identical, after ASCII lowercasing when `fold_case` is set. Null texts are treated
    as empty. Exactly one row per group is kept: the one with the largest id, even if that id is duplicated. Null ids
    rank lowest. `bucket_bytes` limits the size of a task's hash table; a longer text gets its own bucket. Empty input
    returns no rows, and other columns are ignored.
    """
    with scratch(docs.sparkSession) as spill:
        records = spill(_records(docs, fold_case))
        groups = _groups(
            records.select(_RECORD_COLUMNS), spill, bucket_bytes
        ).withColumnRenamed("record", "best_record")
        records_with_groups = lookup_join(
            records.select("text_sha256", "record", "members"),
            groups,
            "text_sha256",
            "inner",
        )
        members = records_with_groups.select(
            "*", F.posexplode("members").alias("place", "doc_id")
        )
        is_kept = (F.col("record") == F.col("best_record")) & (F.col("place") == 0)
        return stage(
            members.select(
                "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
            )
        )


def drop_exact_duplicates(
    docs: DataFrame, *, fold_case: bool = True, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all columns unchanged."""
    with scratch(docs.sparkSession) as spill:
        records = spill(_records(docs, fold_case).select(_RECORD_COLUMNS))
        return keep_one_row_per_key(
            docs, stage(_groups(records, spill, bucket_bytes).select(ROW_KEY))
        )


def find_first_occurrences(
    contents: Sequence[bytes], hashes: Sequence[int]
) -> np.ndarray:
    """Return the index of each content's first occurrence, using linear probing with a load factor below 0.5."""
    slots = [-1] * (2 * len(contents) + 1)
    first_indices = np.empty(len(contents), np.int64)
    for index, (content, content_hash) in enumerate(zip(contents, hashes)):
        slot = content_hash % len(slots)
        while (stored_index := slots[slot]) >= 0 and (
            hashes[stored_index] != content_hash or contents[stored_index] != content
        ):
            slot = (slot + 1) % len(slots)
        if stored_index < 0:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices


def _records(docs: DataFrame, fold_case: bool) -> DataFrame:
    """Combine duplicates within each batch, so a heavily duplicated text is reduced to a few records before the shuffle."""

    def combine_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _COMBINE_BUFFER_BYTES):
            texts = batch["text"].fill_null("")
            contents = (pc.ascii_lower(texts) if fold_case else texts).cast(pa.binary())
            order, bounds = _group_equal_contents(contents, batch["doc_id"])
            keep_indices = order[bounds[:-1]]
            distinct_contents = contents.take(keep_indices)
            digests = pa.array(
                [
                    hashlib.sha256(content.as_buffer()).hexdigest()
                    for content in distinct_contents
                ]
            )
            members = pa.ListArray.from_arrays(bounds, batch["doc_id"].take(order))
            keys = {name: batch[name].take(keep_indices) for name in ROW_KEY}
            yield pa.record_batch(
                {
                    "content": distinct_contents,
                    "text_sha256": digests,
                    "members": members,
                    **keys,
                }
            )

    combined = select_with_row_key(
        docs, "text", doc_id=F.col("doc_id").cast("long")
    ).mapInArrow(
        combine_duplicates,
        "content binary, text_sha256 string, members array<long>, id_key long, text_key long",
    )
    return project(
        combined,
        "*",
        n_bytes=F.octet_length("content").cast("long") + _RECORD_OVERHEAD_BYTES,
        keep_id=F.get("members", 0),
        record=F.monotonically_increasing_id(),
        group_size=F.size("members").cast("long"),
    )


def _groups(
    records: DataFrame, spill: Stage, bucket_bytes: int, level: int = 0
) -> DataFrame:
    """Reduce spilled records to one row per distinct content."""
    n_bytes = collect_aggregates(records, n_bytes=F.sum("n_bytes"))["n_bytes"] or 0
    n_tasks = max(get_shuffle_partitions(records.sparkSession), n_bytes // _TASK_BYTES)
    n_buckets = n_tasks * max(4, 2 * n_bytes // (bucket_bytes * n_tasks) + 1)
    bucketed = records.withColumn(
        "bucket", F.pmod(seeded_hash(level, "text_sha256"), n_buckets)
    )
    # Sub-buckets average at least two records, so duplicates are always merged and the recursion terminates.
    n_sub_buckets = F.least(
        F.ceil(F.sum("n_bytes") / bucket_bytes), F.ceil(F.count("*") / 2)
    )
    oversized_buckets = spill(
        summarise(bucketed, "bucket", parts=n_sub_buckets).filter(F.col("parts") > 1)
    )
    if oversized_buckets.isEmpty():
        return _merge_buckets(bucketed, ["bucket"], _GROUP_COLUMNS, n_tasks)

    # A content hash cannot split duplicates of one text, so salt oversized buckets and pre-aggregate each sub-bucket.
    salted = bucketed.join(oversized_buckets, "bucket").withColumn(
        "part", F.pmod(seeded_hash(level, "record"), "parts")
    )
    partial_groups = spill(
        _merge_buckets(salted, ["bucket", "part"], _RECORD_COLUMNS, n_tasks)
    )
    complete_groups = _merge_buckets(
        bucketed.join(oversized_buckets, "bucket", "left_anti"),
        ["bucket"],
        _GROUP_COLUMNS,
        n_tasks,
    )
    return complete_groups.unionByName(
        _groups(partial_groups, spill, bucket_bytes, level + 1)
    )


def _merge_buckets(
    records: DataFrame, bucket: list[str], columns: list[str], n_tasks: int
) -> DataFrame:
    """Deduplicate each bucket or sub-bucket. They are assigned to tasks round-robin because hashing would cause skew."""

    def merge_duplicates(table: pa.Table) -> pa.Table:
        order, bounds = _group_equal_contents(table["content"], table["keep_id"])
        group_sizes = np.add.reduceat(
            table["group_size"].to_numpy()[order], bounds[:-1]
        )
        deduplicated = table.select(columns).take(order[bounds[:-1]])
        return deduplicated.set_column(
            columns.index("group_size"), "group_size", pa.array(group_sizes)
        )

    partitioned = records.withColumn(
        "task", (sum(map(F.col, bucket)) % n_tasks).cast("int")
    ).repartitionById(n_tasks, "task")
    return partitioned.groupBy("task", *bucket).applyInArrow(
        merge_duplicates, records.select(columns).schema
    )


def _group_equal_contents(
    contents: pa.Array, ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal contents together, largest id first, and the group boundaries."""
    values = contents.to_pylist()
    first_indices = find_first_occurrences(
        values, [xxhash.xxh3_64_intdigest(value) for value in values]
    )
    order = pc.sort_indices(
        pa.table({"first": first_indices, "id": ids}),
        [("first", "ascending"), ("id", "descending")],
    )
    return order.to_numpy(), offsets(np.unique(first_indices, return_counts=True)[1])
