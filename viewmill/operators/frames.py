"""Helpers for aggregating, unioning and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from viewmill.functions.columns import ColumnOrName, as_column, explode_records, record
from viewmill.session import get_shuffle_partitions, get_task_slots


def named(**columns: ColumnOrName) -> list[Column]:
    """Alias each column with its keyword."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def project(
    rows: DataFrame, /, *kept: ColumnOrName, **computed: ColumnOrName
) -> DataFrame:
    """Select the `kept` columns, plus computed columns aliased by keyword."""
    return rows.select(*kept, *named(**computed))


def summarise(
    rows: DataFrame, /, *group_by: ColumnOrName, **aggregates: Column
) -> DataFrame:
    """Apply `groupBy().agg()`, with aggregates aliased by keyword."""
    return rows.groupBy(*group_by).agg(*named(**aggregates))


def aggregate_to_rows(rows: DataFrame, records: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates, computed in a single pass, even if the input is empty."""
    return summarise(rows, _records=F.array(*records)).select(F.inline("_records"))


def collect_aggregates(rows: DataFrame, /, **aggregates: Column) -> dict:
    """Compute global aggregates and collect them to the driver as a dict."""
    return summarise(rows, **aggregates).collect()[0].asDict(recursive=True)


def count_labels(
    rows: DataFrame, column: str, labels: Sequence[str], total: str = "rows"
) -> dict[str, int]:
    """Return the total row count and the count for each of the given labels."""
    return collect_aggregates(
        rows,
        **{total: F.count("*")},
        **{label: F.count_if(F.col(column) == label) for label in labels},
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def with_global_aggregates(report_df: DataFrame, /, **aggregates: Column) -> DataFrame:
    """Add global aggregates to every row. Collects all rows into one array, so use only for fixed-size reports."""
    aggregated_df = summarise(
        report_df, _rows=F.collect_list(F.struct("*")), **aggregates
    )
    return aggregated_df.select(F.inline("_rows"), *aggregates)


def explode_dimensions(rows: DataFrame, dimensions: Mapping[str, Column]) -> DataFrame:
    """Repeat each row per dimension, adding `dimension` and `member`, so all dimensions aggregate in one pass."""
    return rows.select(
        "*",
        explode_records(
            record(dimension=name, member=member) for name, member in dimensions.items()
        ),
    )


def cogroup_by_tile(
    left_df: DataFrame, right_df: DataFrame, tile_id: Column, num_tiles: int, *keys: str
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by `tile_id`, which must be less than `num_tiles`, and by any additional keys.

    Tiles are small but compute-intensive, so they are partitioned round-robin instead of being hashed or coalesced.
    """
    num_partitions = max(
        1, min(num_tiles, 4 * get_shuffle_partitions(left_df.sparkSession))
    )

    def partition_and_group(rows: DataFrame) -> GroupedData:
        # `toDF` assigns new attribute IDs, avoiding an ambiguous self-join error when both sides share a source.
        tiled_df = project(
            rows.toDF(*rows.columns),
            "*",
            _tile=tile_id,
            _task=(tile_id % num_partitions).cast("int"),
        )
        return tiled_df.repartitionById(num_partitions, "_task").groupBy(
            "_task", "_tile", *keys
        )

    return partition_and_group(left_df).cogroup(partition_and_group(right_df))


def repartition_small_scan(rows: DataFrame, key: str) -> DataFrame:
    """Repartition before expensive per-row work, but only if the scan has fewer files than there are task slots."""
    spark = rows.sparkSession
    return (
        rows.repartition(get_task_slots(spark), key)
        if len(rows.inputFiles()) < get_task_slots(spark)
        else rows
    )
