"""Named tables and views for analysts who work in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.columns import first_matching_label, is_true
from viewmill.operators.frames import count_labels, project
from viewmill.operators.joins import with_membership_flag
from viewmill.sources.databases import Database
from viewmill.sources.raw import load_many
from viewmill.sources.warehouse import Warehouse

ENRICHED_EVENTS_SQL = """
    SELECT e.event_id, e.user_id, u.name AS user_name, u.plan, u.country AS user_country,
           m.title AS movie_title, m.genre, e.watch_minutes, e.completed, e.device, e.watch_started
    FROM {events} e
    JOIN {users} u ON u.user_id = e.user_id
    JOIN {movies} m ON m.movie_id = e.movie_id
"""


def analyst_event_views(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    database: str = "analytics",
) -> DataFrame:
    """Stage and validate watch events, promote the valid ones, and register the tables and a joined view.

    Creates `staged_events` (all rows, with `is_valid` and `reason`), `events` (rows with a known user and positive
    minutes), `users`, `movies`, and the `enriched_events` view, which reflects changes to the last three tables.
    Returns the view, read by its qualified name from a new Spark session.
    """
    events, users, movies = load_many(
        spark, data_dir, "watch_events", "users", "movies"
    )
    store = Warehouse(spark, warehouse)
    db = Database(store, database)

    rejection_rules = {
        "unknown_user": ~F.col("has_user"),
        "bad_minutes": ~is_true(F.col("watch_minutes") > 0),
    }
    reason = first_matching_label(rejection_rules)
    flagged_events = with_membership_flag(events, users, "user_id", "has_user")
    staged_events = db.publish_table(
        "staged_events",
        project(
            flagged_events, *events.columns, is_valid=reason.isNull(), reason=reason
        ),
    )
    valid_events = db.publish_table(
        "events", staged_events.filter("is_valid").select(events.columns)
    )
    db.publish_table("users", users)
    db.publish_table("movies", movies)
    db.publish_view("enriched_events", ENRICHED_EVENTS_SQL)
    validation_counts = count_labels(
        staged_events, "reason", [*rejection_rules], "staged"
    )
    store.report(
        "event_promotion", validation_counts | {"promoted": valid_events.count()}
    )
    return spark.newSession().table(db.qualified("enriched_events"))
