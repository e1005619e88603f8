"""Tests that the CLI forwards arguments and reports failed checks to a scheduler through its exit code."""

import inspect

import pytest

from tests.support.compare import assert_same_rows, query
from tests.support.tables import get_dataset_dir, append_table_files
from viewmill.catalog import jobs
from viewmill.cli import EXIT_CHECK_FAILED, main


def test_list_shows_every_job_with_description(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(jobs())
    assert all(inspect.getdoc(job) for job in jobs().values())


def test_run_applies_settings_and_writes_output(spark, tmp_path):
    args = [
        "run",
        "consumer_lag_report",
        "--data",
        get_dataset_dir("sf0.001"),
        "--set",
        "partitions=5",
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(args, spark) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


def test_sql_queries_raw_tables(spark, tmp_path):
    data_dir = get_dataset_dir("sf0.001")
    statement = "SELECT user_id FROM {users} WHERE plan = :plan"
    assert (
        main(
            [
                "sql",
                statement,
                "--data",
                data_dir,
                "--set",
                "plan=Basic",
                "--output",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        query(data_dir, "SELECT user_id FROM users WHERE plan = 'Basic'"),
    )


def test_failed_check_returns_dedicated_exit_code(spark, store, capsys):
    assert (
        main(
            [
                "run",
                "warehouse_readiness_gate",
                "--data",
                get_dataset_dir("sf0.001"),
                "--warehouse",
                store.root,
                "--set",
                "strict=true",
            ],
            spark,
        )
        == EXIT_CHECK_FAILED
    )
    assert "Refused: Reporting is held" in capsys.readouterr().err


def test_run_coerces_scalar_to_list_and_rejects_unknown_setting(
    spark, tmp_path, capsys
):
    args = [
        "run",
        "experiment_sizing",
        "--data",
        get_dataset_dir("sf0.001"),
        "--output",
        str(tmp_path / "out"),
        "--set",
    ]
    with pytest.raises(SystemExit):
        main([*args, "lift=4"], spark)
    assert "it takes: lift_points" in capsys.readouterr().err
    assert main([*args, "lift_points=4"], spark) == 0
    assert {
        row.lift_points for row in spark.read.parquet(str(tmp_path / "out")).collect()
    } == {4}


def test_search_queries_prebuilt_index(spark, store, tmp_path, capsys):
    data_dir = append_table_files(
        tmp_path / "data",
        movies=[
            {"movie_id": 4711, "title": "Owls"},
            {"movie_id": 815, "title": "Cats"},
        ],
    )
    assert (
        main(
            [
                "run",
                "catalog_keyword_index",
                "--data",
                data_dir,
                "--warehouse",
                store.root,
            ],
            spark,
        )
        == 0
    )
    capsys.readouterr()
    assert main(["search", "about owls", "--warehouse", store.root], spark) == 0
    stdout = capsys.readouterr().out
    assert " 4711|" in stdout and " 815|" not in stdout


def test_merge_succeeds_after_compaction(spark, store, capsys):
    table = store.table("numbers")
    for start in (0, 2):
        table.replace_keys(spark.range(start, start + 2), spark.range(start, start + 2))
    assert (
        main(["compact", "numbers", "--warehouse", store.root, "--keys", "id"], spark)
        == 0
    )
    assert capsys.readouterr().out.startswith("2 folders")
    table.replace_keys(spark.range(3), spark.range(1))
    assert sorted(table.read().collect()) == [(0,), (3,)]
