"""Business constants and rules shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewmill.functions.columns import (
    ColumnOrName,
    as_column,
    first_matching_label,
    map_values,
)

PLANS = ("Free", "Basic", "Premium")
COUNTRIES = ("SG", "MY", "ID", "PH", "TH", "VN", "IN")
CURRENCIES = ("SGD", "MYR", "IDR", "PHP", "THB", "VND", "INR")
DEVICES = ("Mobile", "TV", "Tablet", "Web")
BILLING_EVENT_TYPES = ("UPGRADE", "DOWNGRADE", "CANCEL", "REACTIVATE")

# Monthly list prices in Singapore dollars; every other plan is free.
PLAN_PRICES = {"Basic": 8.90, "Premium": 12.90}

# Longer sessions come from players left running, not from actual viewing.
MAX_SESSION_MINUTES = 300

# A session is short below the first bound and long at or above the second.
SESSION_BOUNDS = (30, 90)

# Results never depend on wall-clock time. Jobs that need "today" take an `as_of` argument with this default.
REPORTING_DATE = date(2025, 7, 1)

SEED = 42

EMBEDDING_DIMENSIONS = 32

# Heuristic for converting token budgets to character counts.
CHARACTERS_PER_TOKEN = 4

MONEY_TYPE = "decimal(8,4)"


def is_active() -> Column:
    """Return true for users known not to have churned."""
    return ~F.col("churned")


def plan_price(plan: ColumnOrName, prices: Mapping[str, float] = PLAN_PRICES) -> Column:
    """Return the monthly price as a decimal, so that sums do not depend on row order."""
    return map_values(
        plan,
        {name: F.lit(price).cast(MONEY_TYPE) for name, price in prices.items()},
        F.lit(0).cast(MONEY_TYPE),
    )


def attributed_revenue(
    plan: ColumnOrName,
    completed: ColumnOrName,
    prices: Mapping[str, float] = PLAN_PRICES,
) -> Column:
    """Return the revenue attributed to one view: 1/30 of the monthly price if completed, otherwise zero."""
    daily_prices = {name: round(price / 30, 4) for name, price in prices.items()}
    return plan_price(F.when(as_column(completed), as_column(plan)), daily_prices)


def session_bucket(
    minutes: ColumnOrName, bounds: tuple[int, int] = SESSION_BOUNDS
) -> Column:
    """Bucket a session as short, medium or long, or as unknown if its duration is null."""
    minutes = as_column(minutes)
    medium_start, long_start = bounds
    return first_matching_label(
        {
            "short": minutes < medium_start,
            "medium": minutes < long_start,
            "long": minutes >= long_start,
        },
        "unknown",
    )


def clean_watch_minutes(minutes: ColumnOrName) -> Column:
    """Replace negative minutes with null and cap the rest at `MAX_SESSION_MINUTES`."""
    minutes = as_column(minutes)
    return F.when(minutes >= 0, F.least(minutes, F.lit(MAX_SESSION_MINUTES)))


def has_valid_minutes() -> Column:
    """Return true for events whose `watch_minutes` is between 1 and `MAX_SESSION_MINUTES`, inclusive."""
    return F.col("watch_minutes").between(1, MAX_SESSION_MINUTES)
