"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory exposes partial writes to readers. Instead, each change is written to a new directory
and committed with a small manifest that lists the active directories and partitions. A job that fails before the commit
leaves the table unchanged. Each table assumes a single writer. Files are never deleted, so queries reading an older
version can run to completion.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewmill.functions.columns import integer_divide
from viewmill.operators.changes import batch_range_filter
from viewmill.session import create_small_df
from viewmill.sources.storage import (
    list_matching_paths,
    create_document,
    exists,
    get_last_matching_path,
    new_working_dir,
    read_json_file,
)

Properties = Mapping[str, Any] | None

ROWS_PER_FILE = 2_000_000

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000

_KEY_RANGE = "key_range"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict | None = None
    partition_by: Sequence[str] = ()
    buckets: Sequence = ()
    paths: Sequence[str] = ()
    properties: dict = field(default_factory=dict)


class Table:
    """A versioned Parquet table. `properties`, such as a load offset, are committed atomically with the data."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compression: str = "zstd",
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.compression = compression
        self.rows_per_file = rows_per_file
        self._last_seen: _TableVersion | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed write and has not been dropped since."""
        return self._current().schema is not None

    @property
    def properties(self) -> dict:
        """The properties of the current version."""
        return self._current().properties

    def read(self, *, like: DataFrame | str | None = None) -> DataFrame:
        """Read the current version. Given `like` (a DataFrame or DDL), a missing table is empty with that schema."""
        current = self._current()
        if current.schema:
            return self._scan(current, current.paths)
        if like is None:
            raise FileNotFoundError(f"No table at {self.path}")
        return create_small_df(
            self.spark, [], like if isinstance(like, str) else like.schema
        )

    def replace(
        self,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        buckets: Sequence = (),
        properties: Properties = None,
    ) -> None:
        """Overwrite the table with `rows`.

        `buckets` is (bucket column, number of buckets, sort column). Bucketing lets readers group by the bucket
        column without a shuffle.
        """
        layout = replace(
            self._current(), partition_by=list(partition_by), buckets=list(buckets)
        )
        self._commit(layout, rows.schema, self._write(layout, rows), properties)

    def append(self, rows: DataFrame, *, properties: Properties = None) -> None:
        """Append `rows` as a new data directory. Use `compact` to consolidate these directories."""
        current = self._accepting(rows)
        self._commit(
            current,
            rows.schema,
            [*current.paths, *self._write(current, rows)],
            properties,
        )

    def partitions(self) -> set[str]:
        """Return the distinct values of the first partition column as strings, without listing files."""
        current = self._current()
        return (
            set(map(_parse_partition_value, current.paths))
            if current.partition_by
            else set()
        )

    def replace_partitions(
        self, rows: DataFrame, column: str, cleared: Iterable = ()
    ) -> None:
        """Overwrite the partitions present in `rows`, and drop any in `cleared` that receive no new rows.

        Other partitions are neither read nor listed.
        """
        current = self._accepting(rows)
        if current.schema and list(current.partition_by) != [column]:
            raise ValueError(f"{self.path} is not partitioned by {column}")
        layout = replace(current, partition_by=[column])
        new_paths = self._write(layout, rows)
        replaced_partitions = {
            *map(_parse_partition_value, new_paths),
            *map(str, cleared),
        }
        retained_paths = [
            path
            for path in current.paths
            if _parse_partition_value(path) not in replaced_partitions
        ]
        self._commit(layout, rows.schema, [*retained_paths, *new_paths], None)

    def merge(
        self,
        keys: DataFrame,
        rewrite: Callable[[DataFrame | None], DataFrame],
        *,
        then_by: Sequence[str] = (),
        properties: Properties = None,
    ) -> None:
        """Run a copy-on-write merge, rewriting only the partitions that contain any of `keys`.

        `rewrite` receives all rows in those partitions (None if none match) and returns their replacements plus any
        inserts. The output is range-partitioned by key, then by `then_by` to split keys with many rows. Clustered
        keys, such as recent IDs and timestamps, therefore affect few partitions.
        """
        current = self._current()
        affected_paths: set[str] = set()
        if current.paths:
            candidates = self._scan(current, current.paths).filter(
                batch_range_filter(keys, keys.columns[0])
            )
            partition_path = F.regexp_extract(
                "_metadata.file_path", r".*/(write=.*)/", 1
            ).alias("_folder")
            matched = candidates.select(*keys.columns, partition_path).join(
                keys.distinct(), keys.columns, "left_semi"
            )
            affected_paths = {
                row[0] for row in matched.select("_folder").distinct().collect()
            }
        rows = rewrite(
            self._scan(current, sorted(affected_paths)) if affected_paths else None
        )
        new_paths = self._write_ranges(rows, [*keys.columns, *then_by])
        retained_paths = [path for path in current.paths if path not in affected_paths]
        self._commit(current, rows.schema, [*retained_paths, *new_paths], properties)

    def replace_keys(
        self,
        keys: DataFrame,
        rows: DataFrame,
        *,
        then_by: Sequence[str] = (),
        properties: Properties = None,
    ) -> None:
        """Delete existing rows that match `keys` and insert `rows`."""

        def delete_and_insert(existing: DataFrame | None) -> DataFrame:
            return (
                rows
                if existing is None
                else rows.unionByName(existing.join(keys, keys.columns, "left_anti"))
            )

        self.merge(keys, delete_and_insert, then_by=then_by, properties=properties)

    def compact(self, *keys: str) -> None:
        """Rewrite the table into evenly sized files. For a merge target, pass its `keys` to range-partition by them."""
        current, rows = self._current(), self.read()
        if keys:
            self._commit(current, rows.schema, self._write_ranges(rows, keys), None)
        else:
            self.replace(
                rows.hint("rebalance"),
                partition_by=current.partition_by,
                buckets=current.buckets,
            )

    def drop(self) -> None:
        """Mark the table as dropped without deleting its files."""
        self._announce(_TableVersion(number=self._current().number + 1))

    def superseded_folders(self) -> list[str]:
        """Return the data directories that the current version does not reference.

        They are safe to delete when there are no active readers or writers.
        """
        active_dirs = {path.partition("/")[0] for path in self._current().paths}
        return [
            directory
            for directory in list_matching_paths(self.spark, f"{self.path}/data/*")
            if directory.rpartition("/")[2] not in active_dirs
        ]

    def _current(self) -> _TableVersion:
        """Return the latest version. The first call lists manifests; later calls probe forward from the cached one."""
        if self._last_seen is None:
            manifest = get_last_matching_path(
                self.spark, f"{self.path}/versions/*.json"
            )
            self._last_seen = (
                _TableVersion(**read_json_file(self.spark, manifest))
                if manifest
                else _TableVersion()
            )
        while exists(
            self.spark, manifest := self._document(self._last_seen.number + 1)
        ):
            self._last_seen = _TableVersion(**read_json_file(self.spark, manifest))
        return self._last_seen

    def _document(self, number: int) -> str:
        return f"{self.path}/versions/{number:012d}.json"

    def _scan(self, version: _TableVersion, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        data_dirs = [f"{self.path}/data/{path}" for path in paths]
        if not data_dirs:
            return create_small_df(self.spark, [], schema.toNullable())
        if version.buckets:
            column, num_buckets, _ = version.buckets
            with _temp_table_name(self.spark) as name:
                self.spark.sql(
                    f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
                    f"CLUSTERED BY ({column}) INTO {num_buckets} BUCKETS LOCATION {sql_string_literal(*data_dirs)}"
                )
                return self.spark.table(name)
        reader = self.spark.read.schema(schema)
        reader = (
            reader.option("basePath", f"{self.path}/data")
            if version.partition_by
            else reader
        )
        return reader.parquet(*data_dirs).select(*schema.names)

    def _accepting(self, rows: DataFrame) -> _TableVersion:
        """Return the current version after validating that it is not bucketed and that `rows` matches its schema."""
        current = self._current()
        if current.buckets:
            raise ValueError(f"{self.path} is bucketed, and can only be replaced whole")
        if current.paths:
            expected = {
                column.name: column.dataType.simpleString()
                for column in StructType.fromJson(current.schema)
            }
            if expected != dict(rows.dtypes):
                raise ValueError(
                    f"{self.path} has columns {expected}, but the new rows have {dict(rows.dtypes)}"
                )
        return current

    def _write_ranges(self, rows: DataFrame, keys: Sequence[str]) -> list[str]:
        layout = self._accepting(rows)
        if layout.partition_by:
            raise ValueError(
                f"{self.path} has partitions of its own, and cannot be kept in ranges of a key"
            )
        sorted_rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
        key_range = integer_divide(F.monotonically_increasing_id(), self.rows_per_file)
        return self._write(
            layout, sorted_rows.withColumn(_KEY_RANGE, key_range), _KEY_RANGE
        )

    def _write(
        self, layout: _TableVersion, rows: DataFrame, *range_cols: str
    ) -> list[str]:
        """Write `rows` to a new directory and return its relative path, or its partition paths if partitioned."""
        write_dir = f"write=w{uuid.uuid4().hex}"
        partition_by = [*layout.partition_by, *range_cols]
        options = {
            "path": f"{self.path}/data/{write_dir}",
            "compression": self.compression,
            "format": "parquet",
        }
        if layout.buckets:
            column, num_buckets, sort_col = layout.buckets
            with _temp_table_name(self.spark) as name:
                rows.repartition(num_buckets, column).write.bucketBy(
                    num_buckets, column
                ).sortBy(sort_col).saveAsTable(name, **options)
            return [write_dir]
        # Rebalance to keep the file count per partition low while still splitting skewed partitions.
        output_rows = (
            rows.hint("rebalance", *layout.partition_by)
            if layout.partition_by
            else rows
        )
        output_rows.write.save(
            partitionBy=partition_by, maxRecordsPerFile=self.rows_per_file, **options
        )
        if not partition_by:
            return [write_dir]
        new_paths = list_matching_paths(
            self.spark,
            "/".join([options["path"], *(f"{name}=*" for name in partition_by)]),
        )
        return [path[path.rindex(write_dir) :] for path in new_paths]

    def _commit(
        self,
        base: _TableVersion,
        schema: StructType,
        paths: Sequence[str],
        properties: Properties,
    ) -> None:
        merged = {**base.properties, **(properties or {})}
        self._announce(
            replace(
                base,
                number=base.number + 1,
                schema=schema.jsonValue(),
                paths=paths,
                properties=merged,
            )
        )

    def _announce(self, version: _TableVersion) -> None:
        create_document(self.spark, self._document(version.number), asdict(version))


def sql_string_literal(text: str) -> str:
    """Quote and escape a string for SQL clauses that do not support parameter binding."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _parse_partition_value(path: str) -> str:
    return unquote(path.split("/")[1].partition("=")[2])


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, as bucketing needs the catalog. Dropping the external table keeps its files."""
    name = f"viewmill_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class Warehouse:
    """A directory of tables, exports and reports. `root` defaults to a new directory under the working root."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.spark = spark
        self.rows_per_file = rows_per_file
        self.root = (
            str(root).rstrip("/") if root else new_working_dir(spark, "warehouse")
        )

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(
            self.spark, f"{self.root}/{name}", rows_per_file=self.rows_per_file
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of the named table."""
        return self.table(name).read()

    def publish(
        self, name: str, rows: DataFrame, *, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the named table and read it back from storage."""
        table = self.table(name)
        table.replace(rows, partition_by=partition_by)
        return table.read()

    def new_export(self, name: str) -> str:
        """Return a timestamped export path so that runs do not overwrite each other."""
        return f"{self.root}/exports/{name}/{_run_timestamp()}"

    def latest_export(self, name: str) -> str | None:
        """Return the path of the latest successful export with this name, or None."""
        marker = get_last_matching_path(
            self.spark, f"{self.root}/exports/{name}/*/_SUCCESS"
        )
        return marker.removesuffix("/_SUCCESS") if marker else None

    def report(self, name: str, content: Any) -> None:
        """Save a small run summary as JSON alongside those of earlier runs."""
        create_document(
            self.spark, f"{self.root}/reports/{name}/{_run_timestamp()}.json", content
        )
        _log.info("%s: %s", name, content)

    def latest_report(self, name: str) -> Any:
        """Return the latest report with this name, or None."""
        report_path = get_last_matching_path(
            self.spark, f"{self.root}/reports/{name}/*.json"
        )
        return read_json_file(self.spark, report_path) if report_path else None


def _run_timestamp() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
