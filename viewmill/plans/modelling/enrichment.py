"""Row-level enrichment: currency conversion, plan history, watch time imputation and JSON attribute extraction."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.columns import (
    explode_literals,
    first_matching_label,
    is_finite,
    map_values,
    all_not_null,
)
from viewmill.functions.documents import (
    get_json_array_length,
    get_json_number,
    parse_json_strict,
    get_json_string,
    get_json_integer,
)
from viewmill.operators.frames import project, summarise
from viewmill.operators.joins import point_in_time_join, lookup_join
from viewmill.operators.missing import with_filled_values
from viewmill.operators.quantiles import quantiles_from_frequencies, value_frequencies
from viewmill.sources.raw import load, load_many
from viewmill.sources.storage import materialize, stage
from viewmill.sources.warehouse import Warehouse

# Singapore dollars per unit of each supported currency, used when there are no quotes.
FALLBACK_RATES = {
    "SGD": 1.0,
    "MYR": 0.296,
    "IDR": 0.000087,
    "PHP": 0.024,
    "THB": 0.037,
    "VND": 0.000054,
    "INR": 0.016,
}
FALLBACK_SGD_PER_USD = 1.35


def get_sgd_rates(quotes: DataFrame | None) -> Mapping[str, float]:
    """Compute SGD cross rates from (`currency`, `per_usd`) quotes, or return the fallback rates if no quote is valid.

    Quotes are averaged per currency, so at most one row per supported currency is collected to the driver.
    """
    if quotes is None:
        return FALLBACK_RATES
    valid_quotes = quotes.filter(
        F.col("currency").isin(*FALLBACK_RATES)
        & is_finite("per_usd")
        & (F.col("per_usd") > 0)
    )
    per_usd = dict(
        summarise(valid_quotes, "currency", per_usd=F.avg("per_usd")).collect()
    )
    if not per_usd:
        return FALLBACK_RATES
    sgd_per_usd = per_usd.setdefault("SGD", FALLBACK_SGD_PER_USD)
    return {currency: sgd_per_usd / quote for currency, quote in per_usd.items()}


def convert_charges(charges: DataFrame, quotes: DataFrame | None = None) -> DataFrame:
    """Add `status` and `converted_sgd` to rows with a `currency` and an `amount_local`."""
    rate = map_values("currency", get_sgd_rates(quotes))
    status = first_matching_label(
        {
            "unsupported_currency": rate.isNull(),
            "missing_amount": F.col("amount_local").isNull(),
        },
        "ok",
    )
    return project(
        charges, "*", status=status, converted_sgd=F.col("amount_local") * rate
    )


def billing_currency_conversion(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    quotes_path: str | None = None,
) -> DataFrame:
    """Convert every subscription charge to Singapore dollars and store those that cannot be converted."""
    converted = convert_charges(
        load(spark, data_dir, "subscriptions"),
        spark.read.parquet(quotes_path) if quotes_path else None,
    )
    Warehouse(spark, warehouse).publish(
        "unconverted_charges",
        converted.filter(F.col("status") != "ok").drop("converted_sgd"),
    )
    return converted.select("subscription_id", "currency", "status", "converted_sgd")


def plan_at_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watch event with the current plan and the point-in-time plan, which later changes do not affect."""
    events, subscriptions, users = load_many(
        spark, data_dir, "watch_events", "subscriptions", "users"
    )
    watch_events = events.select("event_id", "user_id", "watch_started")
    plan_periods = subscriptions.select(
        "subscription_id", "user_id", "plan", "start_date", "end_date"
    )
    events_with_plan = point_in_time_join(
        watch_events,
        plan_periods,
        "user_id",
        "watch_started",
        valid_from="start_date",
        valid_to="end_date",
        tie_break="subscription_id",
    )
    return project(
        lookup_join(
            events_with_plan, project(users, "user_id", current_plan="plan"), "user_id"
        ),
        *watch_events.columns,
        "subscription_id",
        plan_at_time=F.when(all_not_null("subscription_id"), F.col("plan")).otherwise(
            "Unknown"
        ),
        current_plan="current_plan",
    )


def watch_minutes_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null minutes five ways: per-user forward fill, backward fill and interpolation; global mean and median."""
    order_by = ["watch_started", "event_id", "received_at"]
    events = load(spark, data_dir, "watch_events").filter(
        all_not_null("event_id", "user_id", "watch_started")
    )
    deduped = stage(events.select("user_id", *order_by, "watch_minutes").distinct())
    is_missing = F.col("watch_minutes").isNull()

    frequencies = materialize(value_frequencies(deduped, [], "watch_minutes"))
    mean = frequencies.agg(
        F.sum(F.col("value").cast("double") * F.col("frequency")) / F.sum("frequency")
    )
    median = quantiles_from_frequencies(frequencies, [], median=0.5)

    user_history = lookup_join(
        deduped,
        deduped.filter(is_missing).select("user_id").distinct(),
        "user_id",
        "left_semi",
    )
    return project(
        with_filled_values(user_history, ["user_id"], order_by, "watch_minutes").filter(
            is_missing
        ),
        "event_id",
        "received_at",
        "user_id",
        "forward_fill",
        "backward_fill",
        "interpolated",
        mean_fill=mean.scalar(),
        median_fill=median.scalar(),
    )


def catalog_attribute_search(
    spark: SparkSession, data_dir: str, *, price_below: float = 20.0
) -> DataFrame:
    """Filter titles by the price in their JSON attributes. Malformed JSON and type mismatches never fail the job."""
    # The explode blocks predicate pushdown, which would otherwise duplicate the JSON parsing in the filter below.
    documents = project(
        load(spark, data_dir, "movies"),
        "movie_id",
        document=explode_literals([parse_json_strict("attributes")]),
    )
    return project(
        documents,
        "movie_id",
        price_usd=get_json_number("document", "$.price_usd"),
        category=get_json_string("document", "$.category"),
        studio_name=get_json_string("document", "$.studio.name"),
        episodes=get_json_integer("document", "$.episodes"),
        format_count=get_json_array_length("document", "$.formats"),
    ).filter(F.col("price_usd") < price_below)
