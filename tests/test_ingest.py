"""Ingestion must produce the same tables when it is split into batches, replayed or restarted."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    query,
)
from tests.support.tables import frame, append_table_files
from viewmill.catalog import get_reference_sql
from viewmill.errors import DataValidationError
from viewmill.plans.ingest.billing_sync import subscription_sync, sync_billing_events
from viewmill.plans.ingest.crm_migration import legacy_crm_migration
from viewmill.plans.ingest.daily_load import load_days, load_event_files
from viewmill.plans.ingest.load_health import compute_daily_health, load_health_monitor
from viewmill.plans.ingest.orders import (
    load_order_export,
    merge_order_changes,
    order_change_merge,
)
from viewmill.plans.ingest.table_changes import insert_ratings, user_table_maintenance
from viewmill.plans.ingest.watch_events import (
    clean_events_table,
    load_incremental,
    read_clean_events,
    rebuild_clean_events,
    deterministic_event_sample,
    upsert_events,
    watch_event_upsert,
)
from viewmill.session import create_small_df
from viewmill.sources import warehouse
from viewmill.sources.files import read_csv, read_json, write_csv
from viewmill.sources.raw import load


def view(event_id: int, day: int, **overrides) -> dict:
    started_at = datetime(2025, 1, day, 12)
    defaults = {
        "user_id": 1,
        "watch_minutes": 45,
        "device": "TV",
        "country": "SG",
        "watch_started": started_at,
        "received_at": started_at,
    }
    return {"event_id": event_id, **defaults, **overrides}


def test_reload_overwrites_requested_days_and_preserves_blocked_days(
    spark, store, tmp_path
):
    initial_path = str(tmp_path / "first")
    reload_path = str(tmp_path / "second")
    write_csv(
        frame(spark, "watch_events", [view(day, day) for day in (1, 2, 3, 4)]),
        initial_path,
    )
    write_csv(
        frame(
            spark,
            "watch_events",
            [view(10, 1, watch_minutes=90), view(20, 2, device="Fridge"), view(40, 4)],
        ),
        reload_path,
    )
    load_event_files(spark, initial_path, store.root)
    with pytest.raises(DataValidationError, match=r"2025-01-02 \(device\)"):
        load_event_files(
            spark,
            reload_path,
            store.root,
            day="2025-01-01",
            until="2025-01-03",
            strict=True,
        )
    assert_same_rows(
        store.read("daily_watch_events").select("event_id", "session_bucket"),
        [(10, "long"), (2, "medium"), (4, "medium")],
    )


def test_single_day_reload_does_not_read_other_partitions(spark, store):
    load_days(frame(spark, "watch_events", [view(day, day) for day in (1, 2)]), store)
    (partition_dir,) = Path(store.root).glob(
        "daily_watch_events/data/*/event_date=2025-01-01"
    )
    moved_dir = partition_dir.rename(partition_dir.with_name("elsewhere"))
    load_days(
        frame(spark, "watch_events", [view(20, 2)]),
        store,
        (date(2025, 1, 2), date(2025, 1, 2)),
    )
    moved_dir.rename(partition_dir)
    assert_same_rows(store.read("daily_watch_events").select("event_id"), [(1,), (20,)])


def test_staged_rows_are_scanned_only_to_validate_publish_and_aggregate(
    spark, store, monkeypatch
):
    read_count = spark.sparkContext.accumulator(0)
    original_publish = store.publish
    count_reads_udf = F.udf(
        lambda: read_count.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        store,
        "publish",
        lambda name, rows: original_publish(name, rows).filter(count_reads_udf()),
    )
    events = [view(day, day) for day in (1, 2, 4, 5)]
    load_days(frame(spark, "watch_events", events), store).collect()
    assert read_count.value == 3 * len(events)


def test_backfill_range_includes_blocked_days_and_clears_only_empty_days(spark, store):
    load_days(
        frame(spark, "watch_events", [view(day, day) for day in range(1, 7)]), store
    )
    events = [
        view(None, 2, device=None),
        view(40, 4),
        view(50, 5),
        view(50, 5),
        view(60, 6, watch_started=None),
    ]
    assert_same_rows(
        load_days(frame(spark, "watch_events", events), store),
        [
            (
                date(2025, 1, 2),
                "blocked",
                "event_id_null,device",
                1,
                0,
                0,
                None,
                None,
                0,
                0,
                0,
            ),
            (date(2025, 1, 3), "empty", "", 0, 0, 0, None, None, 0, 0, 0),
            (date(2025, 1, 4), "loaded", "", 1, 1, 1, 45.0, 0.0, 0, 1, 0),
            (
                date(2025, 1, 5),
                "blocked",
                "event_id_repeated",
                2,
                0,
                0,
                None,
                None,
                0,
                0,
                0,
            ),
        ],
    )
    assert_same_rows(
        store.read("daily_watch_events").select("event_id"),
        [(1,), (2,), (40,), (5,), (6,)],
    )
    failed_days = {
        "2025-01-02": "event_id_null,device",
        "2025-01-05": "event_id_repeated",
    }
    assert store.latest_report("daily_load") == {"days": 4, "failed_days": failed_days}


def test_extract_without_dated_rows_clears_only_requested_days(spark, store):
    load_days(frame(spark, "watch_events", [view(day, day) for day in (1, 2)]), store)
    undated_df = frame(spark, "watch_events", [view(3, 3, watch_started=None)])
    assert load_days(undated_df, store).collect() == []
    assert store.latest_report("daily_load") == {"days": 0, "failed_days": {}}
    result_df = load_days(undated_df, store, (date(2025, 1, 2), date(2025, 1, 3)))
    assert [row.status for row in result_df.collect()] == ["empty", "empty"]
    assert_same_rows(store.read("daily_watch_events").select("event_id"), [(1,)])


def test_daily_health_classifies_volume_and_freshness(spark):
    baseline_counts = [3820, 3910, 3780, 4050, 3890, 3930, 3860]
    daily_counts = [
        (str(latest_count), datetime(2025, 1, 1 + day, 23), n)
        for latest_count in (3900, 4120, 210)
        for day, n in enumerate([*baseline_counts, latest_count])
    ]
    events_df = create_small_df(
        spark, daily_counts, "source string, at timestamp_ntz, n int"
    ).withColumn("copy", F.explode(F.sequence(F.lit(1), "n")))
    health = {
        (row.source, row.event_date.day): row
        for row in compute_daily_health(
            events_df, "source", "at", "2025-01-10"
        ).collect()
    }
    assert [
        (round(health[source, 8].z_score, 2), health[source, 8].severity)
        for source in ("3900", "4120", "210")
    ] == [(0.1, "P3"), (2.63, "P2"), (-42.28, "P1")]
    assert [health["3900", day].freshness for day in (8, 9, 10)] == [
        "ok",
        "late",
        "critical",
    ]


def test_health_monitor_raises_on_stale_feed(spark, tmp_path):
    input_dir = append_table_files(tmp_path, watch_events=[view(1, 1)])
    assert load_health_monitor(spark, input_dir, day="2025-01-01").count() == 1
    with pytest.raises(DataValidationError, match="P1"):
        load_health_monitor(spark, input_dir, day="2025-01-05")


def test_single_day_health_check_preserves_alerts_for_other_days(
    spark, store, tmp_path
):
    def get_alert_days():
        return sorted(row.event_date.day for row in store.read("load_alerts").collect())

    input_dir = append_table_files(
        tmp_path / "data", watch_events=[view(1, 1), view(2, 3), view(3, 6)]
    )
    load_health_monitor(spark, input_dir, store.root)
    assert get_alert_days() == [2, 4, 5]
    load_health_monitor(
        spark,
        append_table_files(tmp_path / "data", watch_events=[view(4, 2)]),
        store.root,
        day="2025-01-02",
    )
    assert get_alert_days() == [4, 5]


def test_large_extract_is_split_across_tasks(spark, store, tmp_path):
    write_csv(
        frame(
            spark, "watch_events", [view(event_id, 1) for event_id in range(3000)]
        ).coalesce(1),
        str(tmp_path / "csv"),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    assert (
        load_event_files(session, str(tmp_path / "csv"), store.root).first().loaded_rows
        == 3000
    )
    assert len(store.read("staged_watch_events").inputFiles()) >= 4


def test_merge_rewrites_only_affected_files(spark, tmp_path):
    def make_changes(op, order_ids, first_seq):
        rows = [
            {
                "seq": first_seq + order,
                "op": op,
                "order_id": f"{order:05d}",
                "changed": [],
            }
            for order in order_ids
        ]
        return frame(spark, "order_feed", rows).repartition(8)

    store = warehouse.Warehouse(spark, str(tmp_path), rows_per_file=100)
    initial_files = set(
        merge_order_changes(make_changes("insert", range(2000), 0), store).inputFiles()
    )
    merged_df = merge_order_changes(
        make_changes("delete", [700, *range(1980, 2000)], 5000), store
    )
    assert (
        len(initial_files),
        len(initial_files - set(merged_df.inputFiles())),
        merged_df.count(),
    ) == (20, 2, 1979)


def test_billing_sync_handles_overlapping_batches(spark, store, data_dir):
    events_df = load(spark, data_dir, "subscription_events")
    sync_billing_events(events_df.filter(F.col("seq") < 600), store)
    sync_billing_events(events_df, store)
    expected_rows = query(data_dir, get_reference_sql(subscription_sync))
    assert_same_rows(
        store.read("subscription_events").select("seq"),
        [row[:1] for row in expected_rows if row[-1] == "loaded"],
    )
    expected_rejects = [
        (row[0], row[-1])
        for row in expected_rows
        if row[-1] not in ("loaded", "skipped")
    ]
    assert_same_rows(
        store.read("rejected_subscription_events").select("seq", "reason"),
        expected_rejects,
    )
    assert store.latest_report("subscription_sync")["loaded"] == sum(
        row[0] >= 600 and row[-1] == "loaded" for row in expected_rows
    )


def test_cdc_merge_handles_replayed_batches(spark, store, data_dir):
    changes_df = load(spark, data_dir, "order_feed")
    seq = F.col("seq")
    with pytest.raises(DataValidationError):
        merge_order_changes(changes_df, store, strict=True)
    assert not store.table("orders").exists()
    for batch_filter in (seq < 1000, seq.between(1000, 2500), seq < 1000, seq > 2000):
        orders_df = merge_order_changes(changes_df.filter(batch_filter), store)
    assert_matches_sql(orders_df, get_reference_sql(order_change_merge), data_dir)
    invalid_changes_sql = "SELECT seq FROM order_feed WHERE (order_id IS NOT NULL AND op IN ('insert', 'update', 'delete')) IS NOT TRUE"
    assert_same_rows(
        store.read("unapplied_order_changes").select("seq"),
        query(data_dir, invalid_changes_sql),
    )


def test_upsert_handles_replayed_batches(spark, store, data_dir):
    events_df = load(spark, data_dir, "watch_events")
    is_before_2025 = F.year("received_at") < 2025
    for batch_filter in (is_before_2025, ~is_before_2025, is_before_2025):
        target_df = upsert_events(events_df.filter(batch_filter), store)
    assert_matches_sql(target_df, get_reference_sql(watch_event_upsert), data_dir)
    invalid_events_sql = (
        "SELECT event_id FROM watch_events "
        "WHERE event_id IS NULL OR user_id IS NULL OR watch_minutes NOT BETWEEN 0 AND 300"
    )
    assert_same_rows(
        store.read("quarantined_watch_events").select("event_id"),
        query(data_dir, invalid_events_sql),
    )


def test_crash_before_high_water_mark_commit_causes_no_data_loss_or_duplicates(
    spark, store, monkeypatch
):
    def simulate_crash(*_):
        raise KeyboardInterrupt

    target = store.table("events")
    events_df = frame(spark, "watch_events", [view(1, 1), view(2, 2), view(2, 2)])
    load_incremental(events_df.filter(F.col("event_id") == 1), target)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse, "create_document", simulate_crash)
        load_incremental(events_df, target)
    runs = [load_incremental(events_df, target) for _ in range(2)]
    assert [
        (run.loaded_rows, run.high_water_mark.day, run.target_rows) for run in runs
    ] == [(2, 2, 3), (0, 2, 3)]
    assert_same_rows(target.read(), events_df)


def test_order_export_preserves_raw_values_of_rejected_rows(spark, tmp_path):
    export_path, clean_path, rejected_path = (
        tmp_path / name for name in ("export.csv", "clean", "rejected")
    )
    export_path.write_text(
        "seq,order_id,user_id,plan,currency,amount_local\n"
        "1, 7 ,8,Basic,myr,1e1\n"
        '2,9,8,"Gold,\n""new""",MYR,1\n'
        "3,1,1,Free,SGD,NaN\n"
    )
    result = load_order_export(
        spark, str(export_path), str(clean_path), str(rejected_path)
    )
    assert (result.clean_rows, result.rejected_rows) == (1, 2)
    assert_same_rows(
        read_csv(spark, str(clean_path)), [(1, 7, 8, "Basic", "MYR", 10.0)]
    )
    assert_same_rows(
        read_json(spark, str(rejected_path)).select("plan", "reason"),
        [('Gold,\n"new"', "bad_plan"), ("Free", "bad_amount")],
    )


def test_crm_migration_row_counts_reconcile(spark, store, data_dir):
    result_df = legacy_crm_migration(spark, data_dir, store.root)
    audit = store.latest_report("contact_migration")
    assert (
        result_df.count()
        == audit["ingested"]
        == audit["kept"] + audit["duplicate"] + audit["quarantined"]
    )
    assert store.read("contacts").select("email").distinct().count() == audit["kept"]
    assert store.read("quarantined_contacts").count() == audit["quarantined"]
    premium_df = store.read("contact_words").filter(F.col("word") == "premium")
    assert (
        store.read("contacts")
        .filter(F.col("plan") == "Premium")
        .join(premium_df, "id", "left_anti")
        .isEmpty()
    )


def test_clean_events_rebuild_from_storage_and_support_partition_and_column_pruning(
    spark, store, tmp_path
):
    clean_events_table(
        spark,
        append_table_files(
            tmp_path / "data", watch_events=[view(1, 1), view(2, 1, watch_minutes=0)]
        ),
        store.root,
    )
    rebuild_clean_events(store, session_bounds=(10, 40))
    pruned_df = read_clean_events(
        store, ["session_bucket"], F.col("event_month") == date(2025, 1, 1)
    )
    assert_same_rows(pruned_df, [("long",)])
    assert "PartitionFilters: [isnotnull(event_month" in get_physical_plan(pruned_df)
    assert "ReadSchema: struct<session_bucket:string>" in get_physical_plan(pruned_df)


def test_insert_ratings_rejects_duplicates_of_existing_rows(spark, store):
    users_df = frame(spark, "users", [{"user_id": 1}])
    movies_df = frame(spark, "movies", [{"movie_id": 1}, {"movie_id": 2}])
    ratings = [
        {"rating_id": i, "user_id": 1, "movie_id": movie_id, "stars": 5}
        for i, movie_id in enumerate([1, 1, 2])
    ]
    insert_ratings(frame(spark, "ratings", ratings[:1]), users_df, movies_df, store)
    incoming_df = frame(spark, "ratings", ratings[1:])
    with pytest.raises(DataValidationError):
        insert_ratings(incoming_df, users_df, movies_df, store, strict=True)
    assert store.read("ratings").count() == 1
    assert_same_rows(
        insert_ratings(incoming_df, users_df, movies_df, store),
        [(1, "duplicate", None), (2, "inserted", date(2025, 7, 1))],
    )
    insert_ratings(incoming_df, users_df, movies_df, store)
    assert (store.read("ratings").count(), store.read("refused_ratings").count()) == (
        2,
        1,
    )


def test_user_maintenance_is_idempotent(spark, store, data_dir):
    user_table_maintenance(spark, data_dir, store.root)
    assert all(store.latest_report("user_maintenance").values())
    assert_matches_sql(
        user_table_maintenance(spark, data_dir, store.root),
        get_reference_sql(user_table_maintenance),
        data_dir,
    )
    assert not any(store.latest_report("user_maintenance").values())
    assert "email" in store.read("users").columns


def test_sample_includes_all_rows_per_id_and_is_stable_after_append(spark, tmp_path):
    input_dir = append_table_files(
        tmp_path, watch_events=[view(event_id, 1) for event_id in [*range(4000), None]]
    )
    sampled_ids = {
        row.event_id for row in deterministic_event_sample(spark, input_dir).collect()
    }
    assert 500 < len(sampled_ids) < 700 and None not in sampled_ids
    append_table_files(
        tmp_path,
        watch_events=[
            view(event_id, 2, received_at=datetime(2025, 1, 2) + timedelta(hours=1))
            for event_id in range(5000)
        ],
    )
    resampled_ids = [
        row.event_id for row in deterministic_event_sample(spark, input_dir).collect()
    ]
    assert sorted(event_id for event_id in resampled_ids if event_id < 4000) == sorted(
        [*sampled_ids, *sampled_ids]
    )
    assert {
        row.event_id
        for row in deterministic_event_sample(spark, input_dir, seed=7).collect()
    } != set(resampled_ids)
