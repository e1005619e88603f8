"""Schemas for the raw tables, with batch and streaming readers."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "users": """
        user_id bigint, name string, email string, country string, language_pref string, plan string,
        signup_date date, churned boolean""",
    "movies": """
        movie_id bigint, title string, original_lang string, genre string, release_year int, runtime_min int,
        description string, access_level string, feed string, attributes string, embedding array<float>,
        poster struct<height: int, width: int, pixels: array<int>>""",
    "watch_events": """
        event_id bigint, user_id bigint, movie_id bigint, watch_started timestamp_ntz, watch_minutes int,
        completed boolean, device string, country string, completed_status string, subtitle_lang string,
        received_at timestamp_ntz""",
    "ratings": "rating_id bigint, user_id bigint, movie_id bigint, stars int, review_text string, rating_date date",
    "subscriptions": """
        subscription_id bigint, user_id bigint, plan string, start_date date, end_date date,
        amount_local double, currency string, amount_sgd double""",
    "support_tickets": """
        ticket_id bigint, user_id bigint, created_at timestamp_ntz, category string, priority string,
        status string, description string""",
    "subscription_events": """
        seq bigint, event_id string, user_id bigint, event_type string, old_plan string, new_plan string,
        occurred_at timestamp_ntz""",
    "order_feed": """
        seq bigint, op string, order_id string, user_id string, plan string, currency string,
        amount_local string, status string, changed array<string>""",
    "legacy_contacts": "id bigint, name string, email string, notes string",
    "churn_samples": """
        user_id bigint, country string, plan string, watch_minutes_avg double, days_since_last_watch int,
        tenure_months int, support_tickets_count int, monthly_spend_sgd double, churned int""",
    "assistant_requests": """
        request_id bigint, requested_at timestamp_ntz, session_id string, client_key string,
        access_levels array<string>, prompt_version string, query_token_len int, refused boolean,
        top_chunk_score double, latency_ms double, prompt_tokens int, completion_tokens int, cost_sgd double,
        spans array<struct<name: string, start_ms: double, end_ms: double, status: string>>,
        eval_run string, query_text string, query_embedding array<float>,
        retrieved array<struct<chunk_id: string, text: string>>, answer string, claims array<string>,
        answer_relevance double,
        golden struct<should_refuse: boolean, relevant_chunk_ids: array<string>,
                      expected_keywords: array<string>, forbidden: array<string>>""",
    "query_log": """
        query_id bigint, started_at timestamp_ntz, team string, job string, source_table string,
        target_table string, bytes_scanned bigint, table_bytes bigint, is_partitioned boolean,
        columns_selected int, total_columns int,
        declared struct<owner_contact: string, sla_freshness_minutes: int,
                        fields: array<struct<name: string, type: string, nullable: boolean,
                                             allowed_values: array<string>, note: string>>>,
        incident struct<users_affected_pct: double, revenue_impact: boolean, workaround_exists: boolean,
                        data_loss: boolean, root_cause: string, on_call: string,
                        action_times: array<timestamp_ntz>>""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def load_many(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple raw tables and return them in the order given."""
    return [load(spark, data_dir, table) for table in tables]


def load_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a raw table as a stream, oldest file first. `files_per_batch` takes precedence over `bytes_per_batch`."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # Use a glob so a single file also matches; a plain path would have to be a directory.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def load_with_inferred_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a raw table with the schema inferred from its files, for use in schema validation jobs."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def run_sql(
    spark: SparkSession, data_dir: str, statement: str, **params: Any
) -> DataFrame:
    """Run Spark SQL over raw tables referenced as `{users}`, binding `:name` parameters from keyword arguments.

    The tables are scoped to this statement, so jobs that share a session cannot interfere with each other.
    """
    tables = {
        table: load(spark, data_dir, table)
        for table in SCHEMAS
        if f"{{{table}}}" in statement
    }
    return spark.sql(statement, args=params or None, **tables)
