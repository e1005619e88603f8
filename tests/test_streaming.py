"""Streaming results must not depend on micro-batch boundaries, restarts or batch replays."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import read_dataset_rows, append_table_files
from viewmill import session
from viewmill.catalog import jobs, get_reference_sql
from viewmill.sources import warehouse
from viewmill.streaming.detectors import (
    stream_binge_alerts,
    stream_rate_limit,
    stream_still_watching_prompts,
)
from viewmill.streaming.ingest import stream_deduplicated_ingest
from viewmill.streaming.viewer_state import stream_resume_positions

STREAMING_JOBS = {
    name: job
    for name, job in jobs().items()
    if name.startswith("stream_") and get_reference_sql(job)
}
NOON = datetime(2025, 1, 10, 12)


def view(event_id: int, offset_hours: float, **overrides) -> dict:
    started_at = NOON + timedelta(hours=offset_hours)
    received_at = NOON + timedelta(days=1, seconds=event_id)
    return {
        "event_id": event_id,
        "user_id": 1,
        "movie_id": 1,
        "watch_minutes": 50,
        "completed": True,
        "watch_started": started_at,
        "received_at": received_at,
        **overrides,
    }


@pytest.fixture(scope="module")
def restarted(request, spark, data_dir, tmp_path_factory):
    """Run each selected stream on the earlier rows, restart it on the rest, and return result futures by job name."""
    events = sorted(
        read_dataset_rows(data_dir, "watch_events"),
        key=lambda row: (
            row["received_at"],
            row["event_id"] is None,
            row["event_id"] or 0,
        ),
    )
    requests = sorted(
        read_dataset_rows(data_dir, "assistant_requests"),
        key=lambda row: (row["requested_at"], row["request_id"]),
    )

    def run_with_restart(job, base_dir: Path):
        for event_rows, request_rows in (
            (events[:4000], requests[:700]),
            (events[4000:], requests[700:]),
        ):
            result_df = job(
                spark,
                append_table_files(
                    base_dir / "data",
                    watch_events=event_rows,
                    assistant_requests=request_rows,
                ),
                str(base_dir / "warehouse"),
            )
        return result_df

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if "restarted" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                run_with_restart, STREAMING_JOBS[name], tmp_path_factory.mktemp(name)
            )
            for name in selected
        }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_restart_does_not_change_results(name, restarted, data_dir):
    assert_matches_sql(
        restarted[name].result(), get_reference_sql(STREAMING_JOBS[name]), data_dir
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_still_watching_prompts, "still_watching_prompts"),
        (stream_deduplicated_ingest, "streamed_watch_events_without_id"),
    ],
)
def test_crash_after_commit_does_not_duplicate_rows(
    spark, store, tmp_path, monkeypatch, job, table
):
    commit = warehouse.create_document

    def commit_then_crash(session, path, content):
        commit(session, path, content)
        if f"/{table}/" in path:
            raise RuntimeError("lost the machine")

    input_dir = append_table_files(
        tmp_path / "data",
        watch_events=[
            view(1, 0),
            view(2, 0),
            view(3, 0, user_id=2),
            {**view(4, 0), "event_id": None},
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(warehouse, "create_document", commit_then_crash)
        job(spark, input_dir, store.root)
    append_table_files(
        tmp_path / "data", watch_events=[view(5, 0), view(6, 0, user_id=2)]
    )
    assert_matches_sql(
        job(spark, input_dir, store.root), get_reference_sql(job), input_dir
    )
    assert store.read(table).count() == store.read(table).distinct().count()


def test_prompt_timing_handles_small_negative_and_null_minutes(spark, store, tmp_path):
    minutes_by_user = {
        1: [3] * 40,
        2: [-500, *[60] * 20],
        3: [None] * 12 + [90],
        4: [10] * 7 + [20, -90, 90],
        5: [1] * 30,
    }
    events = [
        view(index * 10 + user_id, 0, user_id=user_id, watch_minutes=value)
        for user_id, values in minutes_by_user.items()
        for index, value in enumerate(values)
    ]
    append_table_files(
        tmp_path / "data", watch_events=[row for row in events if row["event_id"] < 20]
    )
    input_dir = append_table_files(
        tmp_path / "data", watch_events=[row for row in events if row["event_id"] >= 20]
    )
    prompts_df = stream_still_watching_prompts(
        spark, input_dir, store.root, files_per_batch=1
    )
    assert_same_rows(
        prompts_df.select("user_id", "events_seen"), [(1, 30), (2, 11), (3, 13), (4, 8)]
    )


def test_late_event_shifts_subsequent_binge_alerts(spark, store, tmp_path):
    input_dir = append_table_files(
        tmp_path / "data",
        watch_events=[
            view(index, hours)
            for index, hours in enumerate([-30, -30, -30, 1, 1.5, 2.9, 5, 5.5, 6])
        ],
    )
    append_table_files(tmp_path / "data", watch_events=[view(20, 0.5)])
    alerts_df = stream_binge_alerts(spark, input_dir, store.root, files_per_batch=1)
    assert_same_rows(
        alerts_df, [(1, NOON + timedelta(hours=hours), 3) for hours in (-30, 1.5, 6)]
    )


def test_rate_limit_window_persists_across_batches(spark, store, tmp_path):
    requests = [
        {
            "request_id": second,
            "client_key": "a",
            "requested_at": NOON + timedelta(seconds=second),
        }
        for second in (30, 50, 89, 90, 149)
    ]
    append_table_files(tmp_path / "data", assistant_requests=requests[:2])
    decisions_df = stream_rate_limit(
        spark,
        append_table_files(tmp_path / "data", assistant_requests=requests[2:]),
        store.root,
        limit=2,
        files_per_batch=1,
    )
    assert_same_rows(
        decisions_df.select("request_id", "request_number", "allowed"),
        [(30, 1, True), (50, 2, True), (89, 3, False), (90, 1, True), (149, 2, True)],
    )


def test_resume_positions_expire_by_stream_time(spark, store, tmp_path):
    append_table_files(
        tmp_path / "data",
        watch_events=[
            view(movie_id, 0, movie_id=movie_id, completed=False) for movie_id in (1, 2)
        ],
    )
    input_dir = append_table_files(
        tmp_path / "data",
        watch_events=[
            view(3, 0, movie_id=3, received_at=NOON + timedelta(days=8, seconds=1))
        ],
    )
    assert [
        row.movie_id
        for row in stream_resume_positions(
            spark, input_dir, store.root, as_of=None, files_per_batch=1
        ).collect()
    ] == [2]
    assert store.read("resume_positions").count() == 1


def test_long_running_stream_expires_positions_after_reporting_date(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        StreamingQuery, "awaitTermination", StreamingQuery.processAllAvailable
    )
    events = [
        view(day, 0, movie_id=day, completed=False, received_at=datetime(2026, 1, day))
        for day in (1, 9)
    ]
    positions_df = stream_resume_positions(
        spark,
        append_table_files(tmp_path / "data", watch_events=events),
        store.root,
        every="1 second",
    )
    assert [row.movie_id for row in positions_df.collect()] == [9]


def test_deduplication_keeps_earliest_received_event_across_batches(
    spark, store, tmp_path
):
    append_table_files(tmp_path / "data", watch_events=[view(1, 0), view(2, 0)])
    input_dir = append_table_files(
        tmp_path / "data",
        watch_events=[view(1, 0, watch_minutes=7, received_at=NOON), view(3, 0)],
    )
    events_df = stream_deduplicated_ingest(
        spark, input_dir, store.root, files_per_batch=1
    )
    assert_same_rows(
        events_df.select("event_id", "watch_minutes"), [(1, 7), (2, 50), (3, 50)]
    )


@pytest.mark.parametrize("job", [stream_still_watching_prompts, stream_rate_limit])
def test_job_without_retractions_fails_on_out_of_order_files(
    spark, store, tmp_path, job
):
    for record_id in (2, 1):
        request = {"request_id": record_id, "client_key": "a", "requested_at": NOON}
        input_dir = append_table_files(
            tmp_path / "data",
            watch_events=[view(record_id, 0)],
            assistant_requests=[request],
        )
    with pytest.raises(StreamingQueryException, match="already handled"):
        job(spark, input_dir, store.root, files_per_batch=1)
    assert job(spark, input_dir, store.root, check_order=False).count() > 0


def test_deduplicates_recent_events_from_state_and_old_events_from_table(
    spark, store, tmp_path
):
    def ingest(offset_days: int, *event_ids: int):
        received_at = NOON + timedelta(days=offset_days, seconds=len(event_ids))
        rows = [
            view(event_id, 0, received_at=received_at, watch_minutes=offset_days)
            for event_id in event_ids
        ]
        return stream_deduplicated_ingest(
            spark, append_table_files(tmp_path / "data", watch_events=rows), store.root
        )

    files = [Path(urlparse(file).path) for file in ingest(0, 10, 30).inputFiles()]
    original_contents = {file: file.read_bytes() for file in files}
    # Deliberately corrupt the table's files so that the next batch fails if it reads any of them.
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    ingest(0, 10, 20, 40)
    for file, content in original_contents.items():
        file.write_bytes(content)
    ingest(10, 50)
    assert (
        spark.read.format("statestore")
        .load(f"{store.root}/streams/streamed_watch_events")
        .count()
        == 1
    )
    events_df = ingest(11, 5, 30, 50).select("event_id", "watch_minutes")
    assert_same_rows(events_df, [(5, 11), (10, 0), (20, 0), (30, 0), (40, 0), (50, 10)])


def test_readers_track_progress_independently(spark, store, tmp_path):
    input_dir = append_table_files(tmp_path / "data", watch_events=[view(1, 0)])
    batch_ids = []
    for reader in ("first", "first", "second"):
        assert (
            stream_deduplicated_ingest(
                spark, input_dir, store.root, reader=reader
            ).count()
            == 1
        )
        batch_ids.append(
            store.table("first_watch_events").properties["batch of first_watch_events"]
        )
    # One batch reads the file, then a no-data batch runs to evict expired state.
    assert batch_ids == [1, 1, 1]
