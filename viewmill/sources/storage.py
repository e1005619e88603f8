"""Shared storage utilities: working directories, reliable checkpoints and small JSON files."""

from __future__ import annotations

import json
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewmill.session import holding_settings, is_local_mode

Stage = Callable[[DataFrame], DataFrame]

_CHECKPOINT_SETUP_LOCK = threading.Lock()
_STAGING_DIR: ContextVar[str | None] = ContextVar("staging_folder", default=None)

_SCRATCH_SETTINGS = {
    # Delete each step's shuffle files once its table is written, so peak disk usage is that of the largest step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks that aggregate batch by batch may produce different output when retried after executor loss.
    # This makes Spark detect the mismatch and also rerun the consumers of the original output.
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
    # This rule short-circuits a join with an empty side, leaving the other side running on files about to be deleted.
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation",
}


def get_working_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_SETUP_LOCK:
        root_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not root_dir:
            if not is_local_mode(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that the whole cluster shares."
                )
            root_dir = tempfile.mkdtemp(prefix="viewmill-")
        checkpoint_dir = sc.getCheckpointDir()
        if (
            not checkpoint_dir
            or urlparse(root_dir).path.rstrip("/") not in checkpoint_dir
        ):
            sc.setCheckpointDir(root_dir)
    return root_dir.rstrip("/")


def new_working_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the working root."""
    return f"{get_working_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to reliable storage so it survives executor loss."""
    get_working_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Like `materialize`, but write Parquet so downstream steps get column pruning and accurate size estimates."""
    parent_dir = _STAGING_DIR.get() or get_working_root(rows.sparkSession)
    return _write_and_read_back(rows, f"{parent_dir}/stage-{uuid.uuid4().hex}", read_as)


def stage_result_and_clean_up(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Run `job`, stage its result and delete the intermediate tables it staged."""
    with _temp_dir(spark) as staging_dir:
        token = _STAGING_DIR.set(staging_dir)
        try:
            result = job()
        finally:
            _STAGING_DIR.reset(token)
        return stage(result)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Stage]:
    """Yield a staging function for intermediate tables, which are deleted on exit.

    Results needed outside the block must be written with `stage` instead.
    """
    with _temp_dir(spark) as scratch_dir:
        yield lambda rows: _write_and_read_back(
            rows, f"{scratch_dir}/{uuid.uuid4().hex}"
        )


@contextmanager
def _temp_dir(spark: SparkSession) -> Iterator[str]:
    scratch_dir = new_working_dir(spark, "scratch")
    filesystem, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    filesystem.mkdirs(hadoop_path)
    try:
        with holding_settings(spark, _SCRATCH_SETTINGS):
            yield scratch_dir
    finally:
        filesystem.delete(hadoop_path, True)


def _write_and_read_back(
    rows: DataFrame, path: str, read_as: StructType | None = None
) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(read_as or rows.schema).parquet(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, pattern: str):
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return filesystem.globStatus(hadoop_path) or []


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, in lexicographic order."""
    return [match.getPath().toString() for match in _glob(spark, pattern)]


def get_last_matching_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None."""
    matches = _glob(spark, pattern)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def read_json_file(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file from any Hadoop-compatible file system."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_document(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a JSON file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
