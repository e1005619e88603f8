"""Constraint-checked inserts into the ratings table and maintenance of the users table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import BILLING_EVENT_TYPES, REPORTING_DATE
from viewmill.errors import DataValidationError
from viewmill.functions.columns import first_matching_label, all_not_null
from viewmill.functions.timestamps import truncate_to_day, timestamp_literal
from viewmill.operators.changes import (
    add_column,
    delete_where,
    get_first_row_per_new_key,
    get_unlogged_rows,
    update_where,
)
from viewmill.operators.frames import project, collect_aggregates
from viewmill.operators.joins import with_membership_flag
from viewmill.operators.ordering import first_per_group
from viewmill.sources.raw import load_many
from viewmill.sources.storage import materialize
from viewmill.sources.warehouse import Warehouse


def _validate_ratings(
    incoming_ratings: DataFrame,
    existing_ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
) -> DataFrame:
    """Add `outcome`: the first constraint a rating violates, or 'inserted' if it passes all checks."""
    violation = first_matching_label(
        {
            "null_field": ~all_not_null("user_id", "movie_id", "stars"),
            "bad_stars": ~F.col("stars").between(1, 5),
            "unknown_user": ~F.col("known_user"),
            "unknown_movie": ~F.col("known_movie"),
        }
    )
    with_fk_flags = with_membership_flag(
        incoming_ratings, users, "user_id", "known_user"
    )
    with_fk_flags = with_membership_flag(
        with_fk_flags, movies, "movie_id", "known_movie"
    )
    checked_ratings = materialize(
        project(with_fk_flags, *incoming_ratings.columns, broken_rule=violation)
    )
    valid_ratings = checked_ratings.filter(F.col("broken_rule").isNull())
    deduplicated_ratings = get_first_row_per_new_key(
        valid_ratings, existing_ratings, ["user_id", "movie_id"], ["rating_id"]
    )
    flagged_ratings = checked_ratings.join(
        project(deduplicated_ratings, "rating_id", accepted=F.lit("inserted")),
        "rating_id",
        "left",
    )
    return project(
        flagged_ratings,
        *incoming_ratings.columns,
        outcome=F.coalesce("broken_rule", "accepted", F.lit("duplicate")),
    )


def insert_ratings(
    incoming_ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    store: Warehouse,
    *,
    default_date: date | str = REPORTING_DATE,
    strict: bool = False,
) -> DataFrame:
    """Insert valid ratings, deduplicated by user and movie, and store rejected rows with the violated constraint.

    With `strict`, any violation raises `DataValidationError` before anything is written. Writes to both tables
    are idempotent.
    """
    ratings_table = store.table("ratings")
    rejected_table = store.table("refused_ratings")
    rated_on = F.coalesce(
        "rating_date", truncate_to_day(timestamp_literal(default_date))
    )
    dated_ratings = incoming_ratings.withColumn("rated_on", rated_on).drop(
        "rating_date"
    )
    existing_ratings = ratings_table.read(like=dated_ratings)
    outcomes = materialize(
        _validate_ratings(dated_ratings, existing_ratings, users, movies)
    )

    is_inserted = F.col("outcome") == "inserted"
    if strict and (violation_count := outcomes.filter(~is_inserted).count()):
        raise DataValidationError(
            f"{violation_count} ratings break a rule; nothing was inserted"
        )
    processed_ids = existing_ratings.select("rating_id").union(
        rejected_table.read(like=outcomes).select("rating_id")
    )
    rejected_table.append(
        get_unlogged_rows(outcomes.filter(~is_inserted), processed_ids, ["rating_id"])
    )
    ratings_table.append(outcomes.filter(is_inserted).drop("outcome"))
    return project(
        outcomes,
        "rating_id",
        "outcome",
        rated_on=F.when(is_inserted, F.col("rated_on")),
    )


def ratings_constrained_insert(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Insert submitted ratings, enforcing not-null, range, foreign key and uniqueness constraints."""
    tables = load_many(spark, data_dir, "ratings", "users", "movies")
    return insert_ratings(*tables, Warehouse(spark, warehouse), strict=strict)


def apply_user_maintenance(store: Warehouse, billing_events: DataFrame) -> DataFrame:
    """Apply each user's latest billing event to the users table, delete churned free accounts and add `currency`.

    All three changes are committed atomically and are idempotent.
    """
    valid_events = billing_events.filter(
        all_not_null("user_id", "occurred_at")
        & F.col("event_type").isin(*BILLING_EVENT_TYPES)
    )
    latest_events = first_per_group(
        valid_events, ["user_id"], [F.desc("occurred_at"), F.desc("seq")]
    )
    users = add_column(
        store.read("users"), "deleted_at", F.lit(None).cast("timestamp_ntz")
    )
    users_with_events = users.join(
        latest_events.select("user_id", "event_type", "new_plan", "occurred_at"),
        "user_id",
        "left",
    )

    is_cancellation = F.col("event_type") == "CANCEL"
    updated_users = project(
        users_with_events, "*", old_plan="plan", old_deleted_at="deleted_at"
    )
    updated_users = update_where(
        updated_users, ~is_cancellation, {"plan": F.col("new_plan")}
    )
    updated_users = materialize(
        update_where(
            updated_users, is_cancellation, {"deleted_at": F.col("occurred_at")}
        )
    )
    is_churned_free_user = F.col("churned") & (F.col("plan") == "Free")
    published_users = store.publish(
        "users",
        add_column(
            delete_where(updated_users, is_churned_free_user).select(*users.columns),
            "currency",
            "SGD",
        ),
    )
    store.report(
        "user_maintenance",
        collect_aggregates(
            updated_users,
            updated=F.count_if(~F.col("plan").eqNullSafe(F.col("old_plan"))),
            soft_deleted=F.count_if(
                ~F.col("deleted_at").eqNullSafe(F.col("old_deleted_at"))
            ),
            removed=F.count_if(is_churned_free_user),
        ),
    )
    return published_users


def user_table_maintenance(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Sync the warehouse users table with billing events, initialising it from the source on the first run."""
    store = Warehouse(spark, warehouse)
    users, billing_events = load_many(spark, data_dir, "users", "subscription_events")
    if not store.table("users").exists():
        store.publish("users", users)
    return apply_user_maintenance(store, billing_events).select(
        "user_id", "plan", "churned", "deleted_at", "currency"
    )
