"""Build small raw tables from dictionaries. Omitted columns default to null."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from viewmill.sources.raw import SCHEMAS


def get_dataset_dir(scale_factor: str) -> str:
    """Return the test dataset directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def read_dataset_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def build_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pq.read_schema(Path(get_dataset_dir("sf0.001"), f"{table_name}.parquet")),
    )


def frame(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def append_table_files(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append a Parquet file to each table, with a later mtime than its existing files, and return `data_dir`."""
    for table_name, rows in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir()))
        path = table_dir / f"part-{part_index:03d}.parquet"
        pq.write_table(build_arrow_table(table_name, rows), path)
        os.utime(path, (path.stat().st_mtime + part_index,) * 2)
    return str(data_dir)
