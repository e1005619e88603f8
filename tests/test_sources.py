"""Tests for warehouse tables, file I/O and external services."""

import time
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, PythonException
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, get_physical_plan
from viewmill.errors import ServiceUnavailableError
from viewmill.plans.ingest.catalog_services import (
    fetch_catalog,
    fetch_watched_title_ratings,
)
from viewmill.session import holding_settings, create_small_df
from viewmill.sources.files import read_csv, read_json, write_csv, write_json
from viewmill.sources.services import (
    RetryPolicy,
    enrich_from_service,
    pull_cursor_pages,
    pull_numbered_pages,
)
from viewmill.sources.storage import (
    create_document,
    exists,
    new_working_dir,
    read_json_file,
    scratch,
    stage,
    stage_result_and_clean_up,
)
from viewmill.sources.warehouse import Warehouse

NO_DELAY_BACKOFF = RetryPolicy(retries=2, first_pause_seconds=0)


def test_writes_are_atomic_and_reads_are_snapshot_isolated(spark, store):
    table = store.table("numbers")
    table.replace(spark.range(3), properties={"mark": 1})
    snapshot_df = table.read()
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()),
            properties={"mark": 2},
        )
    assert (table.read().count(), table.properties) == (3, {"mark": 1})
    table.replace(spark.range(5))
    assert (table.read().count(), snapshot_df.count()) == (5, 3)
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.range(1).toDF("other"))
    table.drop()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_merge_rewrites_only_files_with_matching_keys(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "path with spaces")).table("numbers")
    table.append(spark.range(0, 3, numPartitions=1))
    untouched_files = table.read().inputFiles()
    table.append(spark.range(3, 6, numPartitions=1))
    table.merge(
        spark.range(4, 5), lambda existing_df: existing_df.filter(F.col("id") != 4)
    )
    assert_same_rows(table.read(), list(zip([0, 1, 2, 3, 5])))
    assert set(untouched_files) < set(table.read().inputFiles())
    assert_same_rows(
        spark.read.parquet(*table.superseded_folders()), list(zip([3, 4, 5]))
    )
    table.compact()
    assert (len(table.read().inputFiles()), table.read().count()) == (1, 5)


def test_compaction_merges_appends_into_one_directory(spark, store):
    table = store.table("numbers")
    for number in range(5):
        table.append(spark.range(number, number + 1, numPartitions=1))
    table.compact()
    assert_same_rows(store.read("numbers"), list(zip(range(5))))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_single_key_can_be_written_by_multiple_tasks(spark, store, many_blocks):
    df = spark.range(1000).withColumn("run", F.lit("only"))
    store.table("scores").replace_keys(df.select("run"), df, then_by=["id"])
    assert (store.read("scores").count(), len(store.read("scores").inputFiles())) == (
        1000,
        4,
    )


def test_bucketed_table_aggregates_without_shuffle_and_leaves_catalog_unchanged(
    spark, tmp_path
):
    store = Warehouse(spark, str(tmp_path / "it's here"))
    tables_before = spark.catalog.listTables()
    store.table("digits").replace(
        spark.range(100).withColumn("digit", F.col("id") % 10),
        buckets=("digit", 4, "id"),
    )
    counts_df = (
        Warehouse(spark.newSession(), store.root)
        .read("digits")
        .groupBy("digit")
        .count()
    )
    assert_same_rows(counts_df, [(digit, 10) for digit in range(10)])
    assert (
        "Exchange" not in get_physical_plan(counts_df)
        and spark.catalog.listTables() == tables_before
    )


def test_overlapping_contexts_keep_setting_until_last_exit(spark):
    first, second = (holding_settings(spark, {"test.setting": "on"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("test.setting") == "on"
    assert spark.conf.get("test.setting", None) is None


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch(spark) as stage_temp:
        temp_df = stage_temp(spark.range(3))
        staged_df = stage(temp_df)
    assert staged_df.count() == 3 and not exists(spark, temp_df.inputFiles()[0])


def test_cleanup_deletes_intermediate_files_and_keeps_result(spark):
    files = []

    def job():
        intermediate_df = stage(spark.range(3))
        files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    assert stage_result_and_clean_up(spark, job).count() == 2 and not exists(
        spark, files[0]
    )


def test_partitions_are_replaced_cleared_and_pruned(spark, store):
    first, second, third = (date(2025, 1, day) for day in (1, 2, 3))
    table = store.table("days")
    table.replace_partitions(
        create_small_df(
            spark, [(first, 1), (second, 2), (third, 3)], "day date, n int"
        ),
        "day",
        [first, second, third],
    )
    table.replace_partitions(
        create_small_df(spark, [(second, 20)], "day date, n int"),
        "day",
        [second, third],
    )
    assert_same_rows(table.read(), [(first, 1), (second, 20)])
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(
        table.read().filter(F.col("day") == first)
    )
    table.replace_partitions(table.read().limit(0), "day", [first, second])
    assert table.read().count() == 0


def test_documents_are_never_overwritten(spark):
    path = f"{new_working_dir(spark, 'test')}/note.json"
    create_document(spark, path, {"text": "é"})
    with pytest.raises(FileExistsError):
        create_document(spark, path, {})
    assert read_json_file(spark, path) == {"text": "é"}


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    """Build a minimal session stub that records which checkpoint directory is set."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://shared/work/"}
    )
    assert new_working_dir(cluster_session, "test").startswith(
        "hdfs://shared/work/test-"
    )
    assert cluster_session.sparkContext.getCheckpointDir() == "hdfs://shared/work/"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_working_dir(make_stub_session("yarn", {}), "test")
    assert Path(
        new_working_dir(make_stub_session("local[2]", {}), "test")
    ).parent.is_dir()


@pytest.mark.parametrize(
    ("write", "read"), [(write_csv, read_csv), (write_json, read_json)]
)
def test_files_round_trip_exactly(spark, tmp_path, write, read):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "a,b",
        "\\",
        'end\\"',
        "one\ntwo",
        "one\r\ntwo",
        "\r",
        "#note",
        "null",
        "NaN",
        " 😀 ",
    ]
    rows = [
        (text, index, datetime(2024, 3, 10, 2, 30, 0, 123456), text)
        for index, text in enumerate(texts)
    ]
    source_df = create_small_df(
        spark, rows, "first string, id int, at timestamp_ntz, last string"
    )
    write(source_df, str(tmp_path / "out"))
    assert_same_rows(read(spark, str(tmp_path / "out"), source_df.schema), rows)


def test_reads_files_from_external_systems(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id;day\r\n1;2025-01-02\r\nN/A;-\r\n")
    (tmp_path / "b.csv").write_text("id,share\n1,0.5\n")
    (tmp_path / "c.json").write_text('[{"id": 1},\n {"id": 2}]')
    typed_df = read_csv(
        spark,
        str(tmp_path / "a*.csv"),
        "id int, day date",
        separator=";",
        null_tokens=["N/A", "-"],
    )
    assert_same_rows(typed_df, [(1, date(2025, 1, 2)), (None, None)])
    assert read_csv(spark, str(tmp_path / "b.csv")).dtypes == [
        ("id", "int"),
        ("share", "double"),
    ]
    assert_same_rows(
        read_json(spark, str(tmp_path / "c.json"), arrays=True), [(1,), (2,)]
    )


def make_fake_listing(size: int, always_busy: int | None = None):
    class FakeListing:
        def __init__(self):
            self.asked = set()

        def page(self, number, page_size):
            if number == always_busy or number not in self.asked:
                self.asked.add(number)
                raise ServiceUnavailableError("slow down")
            return [
                {"id": item, "movie_id": item}
                for item in range(size)[(number - 1) * page_size : number * page_size]
            ]

        def after(self, cursor, page_size):
            number = int(cursor or 1)
            return self.page(number, page_size), (
                str(number + 1) if number * page_size < size else ""
            )

    return FakeListing()


@pytest.mark.parametrize("size", [0, 40, 47])
def test_numbered_and_cursor_pagination_fetch_each_record_once(spark, size):
    expected = [(item // 10 + 1, item) for item in range(size)]
    assert_same_rows(
        pull_numbered_pages(
            spark,
            make_fake_listing(size),
            "id int",
            page_size=10,
            backoff=NO_DELAY_BACKOFF,
        ),
        expected,
    )
    assert_same_rows(
        pull_cursor_pages(
            spark,
            make_fake_listing(size),
            "id int",
            page_size=10,
            pages_per_task=2,
            backoff=NO_DELAY_BACKOFF,
        ),
        expected,
    )


def test_pagination_fails_when_retries_are_exhausted(spark):
    with pytest.raises((PythonException, Py4JJavaError), match="slow down"):
        pull_cursor_pages(
            spark,
            make_fake_listing(47, always_busy=3),
            "id int",
            page_size=10,
            backoff=NO_DELAY_BACKOFF,
        )


def test_backoff_delay_doubles_on_each_retry(monkeypatch):
    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)
    with pytest.raises(ServiceUnavailableError):
        RetryPolicy(retries=3, first_pause_seconds=0.5).call(
            make_fake_listing(1, always_busy=1).page, 1, 10
        )
    assert delays == [0.5, 1, 2]


@pytest.mark.parametrize("keys_per_wave", [1000, 15])
def test_lookups_run_once_within_concurrency_limit_and_preserve_rows(
    spark, tmp_path, keys_per_wave
):
    log_path = str(tmp_path / "calls")

    def client(key):
        start = time.monotonic()
        time.sleep(0.03)
        with open(log_path, "a") as log_file:
            log_file.write(f"{key} {start} {time.monotonic()}\n")
        if key < 2:
            raise ServiceUnavailableError("down") if key else KeyError("broken answer")
        return None if key == 2 else {"twice": key * 2}

    enriched_df = enrich_from_service(
        spark.range(40),
        "id",
        client,
        "twice int",
        max_in_flight=10,
        keys_per_wave=keys_per_wave,
        backoff=NO_DELAY_BACKOFF,
    )
    failures = [
        (0, "request_error", None),
        (1, "request_error", None),
        (2, "not_found", None),
    ]
    assert enriched_df.count() == 40
    assert_same_rows(
        enriched_df, failures + [(key, "ok", key * 2) for key in range(3, 40)]
    )
    calls = [
        tuple(map(float, line.split()))
        for line in Path(log_path).read_text().splitlines()
    ]
    assert sorted(key for key, _, _ in calls) == sorted([*range(40), 1, 1])
    assert (
        1
        < max(
            sum(start <= timestamp < end for _, start, end in calls)
            for _, timestamp, _ in calls
        )
        <= 10
    )


def test_fetch_catalog_starts_from_given_cursors(spark):
    titles_df = fetch_catalog(
        spark,
        make_fake_listing(25),
        "cursor",
        first_cursors=["3"],
        page_size=10,
        backoff=NO_DELAY_BACKOFF,
    )
    assert_same_rows(
        titles_df, [("cursor", movie_id, 1, None, None) for movie_id in range(20, 25)]
    )
    assert (
        fetch_catalog(
            spark, make_fake_listing(25), page_size=10, backoff=NO_DELAY_BACKOFF
        ).count()
        == 25
    )


def test_timeouts_and_connection_errors_are_retried(spark):
    failures = {
        1: [TimeoutError()],
        2: [ConnectionResetError(), TimeoutError()],
        3: [ValueError()],
    }

    def client(movie_id):
        if failures[movie_id]:
            raise failures[movie_id].pop()
        return {"ext_rating": movie_id / 2}

    events_df = create_small_df(spark, zip([1, 1, 2, 3, None]), "movie_id bigint")
    assert_same_rows(
        fetch_watched_title_ratings(events_df, client, backoff=NO_DELAY_BACKOFF),
        [(1, "ok", 0.5, 2), (2, "ok", 1.0, 1), (3, "request_error", None, 1)],
    )
