from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.odd_rows import EDGE_CASE_ROWS
from tests.support.runs import JobRunner
from tests.support.tables import get_dataset_dir, read_dataset_rows, append_table_files
from viewmill.session import build_session
from viewmill.sources.warehouse import Warehouse

# Tests run many short queries, so the optimising JIT compiler costs more time than it saves.
FAST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m -XX:+UseParallelGC -Xms3g -Xmn1g"


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with daylight saving time to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_blocks(spark):
    """Disable AQE partition coalescing so that groups span partitions, as they do at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def store(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Return a directory containing the sample tables with edge-case rows appended."""
    tables_dir = tmp_path_factory.mktemp("tables")
    append_table_files(
        tables_dir,
        **{
            table: read_dataset_rows(get_dataset_dir("sf0.01"), table)
            for table in EDGE_CASE_ROWS
        },
    )
    return append_table_files(tables_dir, **EDGE_CASE_ROWS)


@pytest.fixture(scope="module")
def runs(request, spark, data_dir, tmp_path_factory):
    """Yield a job runner for `data_dir`, eagerly starting the jobs in the module's selected tests' `job` markers."""
    with ThreadPoolExecutor(5) as pool:
        runner = JobRunner(spark, data_dir, tmp_path_factory.mktemp("warehouses"), pool)
        for item in request.session.items:
            if item.module is request.module:
                for marker in item.iter_markers("job"):
                    runner.start(*marker.args)
        yield runner
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, runs):
    """Return the completed run of the job named in the test's `job` marker."""
    return runs.result(*request.node.get_closest_marker("job").args)
