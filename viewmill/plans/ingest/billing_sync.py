"""Sync billing events to the warehouse from a feed with at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import BILLING_EVENT_TYPES
from viewmill.functions.columns import first_matching_label, is_one_of, fill_null
from viewmill.operators.changes import get_first_row_per_new_key, get_unlogged_rows
from viewmill.operators.frames import count_labels, project
from viewmill.sources.raw import load
from viewmill.sources.storage import materialize
from viewmill.sources.warehouse import Warehouse


def sync_billing_events(feed: DataFrame, store: Warehouse) -> DataFrame:
    """Append the first valid record for each new event ID and return the outcome of every input row.

    The target table is the only deduplication state, so retrying after a failure at any point loads no duplicates.
    """
    is_malformed = (fill_null("event_id", "") == "") | (fill_null("user_id", 0) == 0)
    validated_df = feed.withColumn(
        "reason",
        first_matching_label(
            {
                "malformed": is_malformed,
                "unknown_type": ~is_one_of("event_type", BILLING_EVENT_TYPES),
            }
        ),
    )
    events_table = store.table("subscription_events")
    rejects_table = store.table("rejected_subscription_events")
    new_events = get_first_row_per_new_key(
        validated_df.filter(F.col("reason").isNull()),
        events_table.read(like=feed),
        ["event_id"],
        ["seq"],
    )
    outcomes = materialize(
        validated_df.join(
            project(new_events, "seq", accepted=F.lit("loaded")), "seq", "left"
        ).withColumn("outcome", F.coalesce("reason", "accepted", F.lit("skipped")))
    )
    rejected_df = outcomes.filter(F.col("reason").isNotNull()).select(
        *validated_df.columns
    )
    rejects_table.append(
        get_unlogged_rows(rejected_df, rejects_table.read(like=validated_df), ["seq"])
    )
    events_table.append(
        outcomes.filter(F.col("outcome") == "loaded").select(*feed.columns)
    )

    counts = count_labels(outcomes, "outcome", ["loaded", "skipped"], total="extracted")
    store.report(
        "subscription_sync",
        {
            **counts,
            "rejected": counts["extracted"] - counts["loaded"] - counts["skipped"],
        },
    )
    return outcomes.select("seq", "event_id", "user_id", "event_type", "outcome")


def subscription_sync(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load each valid billing event exactly once, skipping duplicate deliveries."""
    return sync_billing_events(
        load(spark, data_dir, "subscription_events"), Warehouse(spark, warehouse)
    )
