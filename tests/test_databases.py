"""Tests for catalog tables and views that other sessions can query by name."""

import pytest

from tests.support.compare import assert_same_rows
from tests.support.tables import append_table_files
from viewmill.plans.modelling.analyst_views import analyst_event_views
from viewmill.sources.databases import Database


def test_events_are_staged_and_promoted_and_view_reflects_table_changes(
    spark, store, tmp_path
):
    events = [
        (1, 1, 30),
        (1, 1, 30),
        (1, None, 5),
        (1, 9, 5),
        (None, 1, 0),
        (2, 1, 5),
        (1, 1, 0),
        (1, 1, None),
    ]
    data_dir = append_table_files(
        tmp_path / "data",
        watch_events=[
            dict(zip(("user_id", "movie_id", "watch_minutes"), event))
            for event in events
        ],
        users=[{"user_id": 1, "name": " someone", "country": "sg"}],
        movies=[{"movie_id": 1, "title": "First"}],
    )
    for _ in range(2):
        enriched_df = analyst_event_views(spark, data_dir, store.root, database="team")
    assert enriched_df.sparkSession is not spark
    assert_same_rows(
        enriched_df.select("user_name", "user_country", "movie_title"),
        [(" someone", "sg", "First")] * 2,
    )
    assert store.latest_report("event_promotion") == {
        "staged": 8,
        "unknown_user": 2,
        "bad_minutes": 2,
        "promoted": 4,
    }

    analyst_session = spark.newSession()
    staged_counts_df = analyst_session.sql(
        "SELECT count(*), count_if(is_valid), count(reason) FROM team.staged_events"
    )
    assert staged_counts_df.first() == (8, 4, 4)
    analyst_session.sql("INSERT INTO team.movies (movie_id, title) VALUES (9, 'Added')")
    titles_df = spark.newSession().sql("SELECT movie_title FROM team.enriched_events")
    assert_same_rows(titles_df, [("First",), ("First",), ("Added",)])


def test_catalog_is_restored_from_warehouse_and_existing_readers_keep_snapshot(
    spark, store
):
    database = Database(store, "lasting")
    snapshot_df = database.publish_table("numbers", spark.range(2).toDF("other"))
    database.publish_table("numbers", spark.range(4))
    database.publish_view("odd", "SELECT id FROM {numbers} WHERE id % 2 = 1")
    spark.sql("DROP DATABASE lasting CASCADE")
    Database(store, "lasting").restore()
    assert_same_rows(spark.newSession().table("lasting.odd"), [(1,), (3,)])
    assert snapshot_df.count() == 2


def test_managed_table_is_never_replaced(spark, store):
    database = Database(store, "shared")
    spark.range(3).write.saveAsTable("shared.theirs")
    with pytest.raises(ValueError, match="external"):
        database.publish_table("theirs", spark.range(1))
    with pytest.raises(ValueError, match="plain"):
        database.publish_view("two words", "SELECT 1")
    assert spark.table("shared.theirs").count() == 3
