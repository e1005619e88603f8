"""Quality checks for incoming feeds: contracts, drift, join cardinality, freshness and completeness."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import REPORTING_DATE
from viewmill.functions.columns import (
    fill_null,
    fill_unknown,
    percent,
    all_not_null,
    record,
)
from viewmill.functions.timestamps import (
    HOUR,
    elapsed_time,
    timestamp_literal,
    truncate_to_month,
)
from viewmill.operators.contracts import (
    cast_to_declared_types,
    check_type_conformance,
    validate_against_contract,
)
from viewmill.operators.drift import detect_period_drift
from viewmill.operators.frames import project, union_all, summarise, aggregate_to_rows
from viewmill.operators.joins import key_multiplicity
from viewmill.operators.missing import drop_sparse_columns
from viewmill.plans.ingest.load_health import freshness
from viewmill.sources.raw import load, load_with_inferred_schema, load_many
from viewmill.sources.settings import read_settings
from viewmill.sources.storage import materialize
from viewmill.sources.warehouse import Warehouse

ORDER_TYPES = {"order_id": "bigint", "user_id": "bigint", "amount_local": "double"}

# Maps each feed to its timestamp column and expected update interval in hours.
FEED_INTERVALS = {
    "watch_events": ("received_at", 1),
    "assistant_requests": ("requested_at", 1),
    "query_log": ("started_at", 6),
    "subscription_events": ("occurred_at", 24),
    "support_tickets": ("created_at", 24),
}


def watch_contract_validation(
    spark: SparkSession, data_dir: str, *, contract_path: str | None = None
) -> DataFrame:
    """Count the viewing feed's violations of each rule in its data contract (version 2 by default)."""
    contract = read_settings(spark, contract_path, __package__, "viewing_feed.v2.json")
    return validate_against_contract(
        load_with_inferred_schema(spark, data_dir, "watch_events"), contract
    )


def order_schema_conformance(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Validate the order feed's strings against their declared types, and publish the typed table only if they conform."""
    feed = load_with_inferred_schema(spark, data_dir, "order_feed")
    report = materialize(check_type_conformance(feed, ORDER_TYPES, "seq"))
    if report.first().table_conforms:
        Warehouse(spark, warehouse).publish(
            "typed_order_feed", cast_to_declared_types(feed, ORDER_TYPES)
        )
    return report


def watch_observability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect month-over-month drift in viewing events to catch silent changes in the feed."""
    events = load(spark, data_dir, "watch_events").withColumn(
        "month_start", truncate_to_month("received_at")
    )
    return detect_period_drift(
        events,
        "month_start",
        ["watch_minutes"],
        ["device", "country", "completed_status", "subtitle_lang"],
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched rows and fan-out for the events-to-subscriptions join from key counts, without running it."""
    key_counts = key_multiplicity(
        *load_many(spark, data_dir, "watch_events", "subscriptions"), ["user_id"]
    )
    is_duplicate_key = F.col("right_rows") > 1

    def build_presence_metrics(label: str, presence: str) -> Column:
        in_group = F.col("presence") == presence
        sum_cols = {
            "event_rows": "left_rows",
            "subscription_rows": "right_rows",
            "joined_rows": "joined_rows",
        }
        return record(
            presence=label,
            user_ids=F.count(F.when(in_group, F.col("user_id"))),
            **{
                name: fill_null(F.sum(F.when(in_group, F.col(source_col))), 0)
                for name, source_col in sum_cols.items()
            },
            repeated_ids=F.count_if(in_group & is_duplicate_key),
            many_to_one=F.count_if(is_duplicate_key) == 0,
        )

    presence_by_label = {
        "both": "both",
        "events_only": "left_only",
        "subscriptions_only": "right_only",
    }
    return aggregate_to_rows(
        key_counts,
        [
            build_presence_metrics(label, presence)
            for label, presence in presence_by_label.items()
        ],
    )


def source_freshness(
    spark: SparkSession, data_dir: str, *, as_of: date | datetime | str = REPORTING_DATE
) -> DataFrame:
    """Classify each feed's freshness by the age of its latest row at `as_of`. An empty feed is critical."""
    latest_timestamps = union_all(
        project(
            summarise(
                load(spark, data_dir, table).filter(
                    F.col(column) <= timestamp_literal(as_of)
                ),
                latest_at=F.max(column),
            ),
            source=F.lit(table),
            expected_hours=F.lit(hours),
            latest_at="latest_at",
        )
        for table, (column, hours) in FEED_INTERVALS.items()
    )
    elapsed_hours = elapsed_time("latest_at", timestamp_literal(as_of), HOUR)
    return project(
        latest_timestamps,
        "*",
        elapsed_hours=elapsed_hours,
        freshness=freshness(elapsed_hours, F.col("expected_hours")),
    )


def complete_case_extract(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    max_missing: float = 0.5,
) -> DataFrame:
    """Publish null-free events for tools that cannot handle nulls, and report the rows retained per country.

    Sparse columns are dropped first; otherwise nearly every row would be filtered out.
    """
    events = load(spark, data_dir, "watch_events")
    dense_df = drop_sparse_columns(events, max_missing)
    Warehouse(spark, warehouse).publish("complete_watch_events", dense_df.dropna())
    complete_count = F.count_if(all_not_null(*dense_df.columns))
    return summarise(
        events,
        fill_unknown("country"),
        total_rows=F.count("*"),
        kept_rows=complete_count,
        kept_pct=percent(complete_count, F.count("*")),
    )
