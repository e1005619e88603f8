"""Check that seeded jobs are deterministic regardless of input order, file layout and partitioning."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_same_rows
from tests.support.runs import JobRunner
from tests.support.tables import read_dataset_rows, append_table_files

SEEDED_JOBS = (
    "recursive_feature_elimination",
    "viewer_segments",
    "viewer_outliers",
    "character_training_windows",
    "poster_augmentation",
    "training_data_fingerprint",
    "synthetic_churn_samples",
)


@pytest.fixture(scope="module")
def rearranged(spark, data_dir, tmp_path_factory):
    """Run the seeded jobs on the same rows, reversed and split into five files, with different shuffle partitioning."""
    input_dir = tmp_path_factory.mktemp("rearranged")
    tables = {
        table: read_dataset_rows(data_dir, table)[::-1]
        for table in ("churn_samples", "watch_events", "movies")
    }
    for file_index in range(5):
        append_table_files(
            input_dir, **{table: rows[file_index::5] for table, rows in tables.items()}
        )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with ThreadPoolExecutor(3) as pool:
        runner = JobRunner(session, str(input_dir), input_dir / "warehouses", pool)
        for name in SEEDED_JOBS:
            runner.start(name)
        yield runner


@pytest.mark.parametrize(
    "name", [pytest.param(name, marks=pytest.mark.job(name)) for name in SEEDED_JOBS]
)
def test_output_is_independent_of_input_layout(name, rearranged, run):
    assert_same_rows(rearranged.result(name).rows, run.rows)
