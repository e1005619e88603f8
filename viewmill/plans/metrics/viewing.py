"""Watch time, session length and device usage metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmill.domain import DEVICES
from viewmill.functions.columns import (
    sum_columns,
    is_one_of,
    map_values,
    fill_null,
    fill_unknown,
    all_not_null,
    safe_divide,
)
from viewmill.functions.timestamps import truncate_to_day, truncate_to_month
from viewmill.operators.frames import project, summarise
from viewmill.operators.joins import lookup_join
from viewmill.operators.ordering import (
    ntile_from_position,
    with_row_number,
    with_running_totals,
)
from viewmill.operators.quantiles import describe
from viewmill.operators.reshaping import crosstab
from viewmill.operators.series import (
    detrend,
    rolling_mean,
    with_ewma,
    yearly_change_pct,
)
from viewmill.sources.raw import load

# The time zone of each market; events from anywhere else stay in UTC.
TIME_ZONES = {
    "SG": "Asia/Singapore",
    "MY": "Asia/Kuala_Lumpur",
    "ID": "Asia/Jakarta",
    "PH": "Asia/Manila",
    "TH": "Asia/Bangkok",
    "VN": "Asia/Ho_Chi_Minh",
    "IN": "Asia/Kolkata",
}


def local_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewing by country and local date, since local evening peaks do not align with UTC days."""
    events = load(spark, data_dir, "watch_events").filter(all_not_null("watch_started"))
    local_time = F.convert_timezone(
        F.lit("UTC"), map_values("country", TIME_ZONES, "UTC"), "watch_started"
    )
    return summarise(
        events.withColumn("local_date", truncate_to_day(local_time)),
        fill_unknown("country"),
        "local_date",
        weekday=F.weekday("local_date") + 1,
        sessions=F.count("watch_minutes"),
        total_minutes=fill_null(F.sum("watch_minutes"), 0),
        moved_rows=F.count_if(F.col("local_date") != truncate_to_day("watch_started")),
    )


def viewer_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all viewers by watch time and assign quartiles, avoiding a single-partition sort."""
    events = load(spark, data_dir, "watch_events").filter(all_not_null("user_id"))
    viewers = summarise(
        events, "user_id", total_minutes=fill_null(F.sum("watch_minutes"), 0)
    )
    numbered_viewers = with_row_number(
        viewers, [], [F.desc("total_minutes"), "user_id"], "viewer_position", "viewers"
    )
    distinct_totals = summarise(
        numbered_viewers, "total_minutes", level_minutes=F.sum("total_minutes")
    )
    ranked_totals = with_running_totals(
        distinct_totals,
        [],
        [F.desc("total_minutes")],
        minutes_rank=F.lit(1),
        minutes="level_minutes",
    )
    return project(
        lookup_join(numbered_viewers, ranked_totals, "total_minutes", "inner"),
        "user_id",
        "total_minutes",
        "viewer_position",
        quartile=ntile_from_position("viewer_position", "viewers", 4),
        minutes_rank="minutes_rank",
        above_average=F.col("total_minutes") > safe_divide("minutes_total", "viewers"),
    )


def country_device_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate sessions by country and device, with a total row and each device's share."""
    events = load(spark, data_dir, "watch_events").select(
        fill_unknown("country"), "device"
    )
    device_conditions = {
        device.lower(): F.col("device") == device for device in DEVICES
    }
    column_conditions = {
        **device_conditions,
        "other_device": ~is_one_of("device", DEVICES),
    }
    total_sessions = sum_columns(map(F.col, column_conditions))
    shares = {
        f"{name}_share": safe_divide(name, total_sessions) for name in device_conditions
    }
    return project(
        crosstab(events, "country", column_conditions),
        "*",
        sessions=total_sessions,
        **shares,
    )


def watch_minutes_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of session length per device.

    Includes the mean and its confidence interval, standard deviation, exact quartiles and box plot whiskers.
    """
    events = load(spark, data_dir, "watch_events").select(
        fill_unknown("device"), "watch_minutes"
    )
    return describe(events, ["device"], "watch_minutes").select(
        "device",
        F.col("count").alias("sessions"),
        *[
            F.col(name).alias(f"{name}_minutes")
            for name in ("mean", "stddev", "min", "max")
        ],
        *[
            "q1",
            "median",
            "q3",
            "whisker_low",
            "whisker_high",
            "outliers",
            "ci_low",
            "ci_high",
        ],
    )


def approximate_monthly_reach(
    spark: SparkSession, data_dir: str, *, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct viewers, distinct titles and session length percentiles per month and country.

    Only fixed-size sketches are shuffled. With 14 bits, HyperLogLog distinct counts have a standard error of 0.8%.
    """
    percentiles = F.percentile_approx("watch_minutes", [0.5, 0.95], 2000)
    return summarise(
        load(spark, data_dir, "watch_events").filter(all_not_null("watch_started")),
        truncate_to_month("watch_started").alias("month_start"),
        fill_unknown("country"),
        sessions=F.count("*"),
        viewers=F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_bits)),
        titles=F.hll_sketch_estimate(F.hll_sketch_agg("movie_id", sketch_bits)),
        p50_minutes=percentiles[0],
        p95_minutes=percentiles[1],
    )


def daily_minutes_trend(
    spark: SparkSession, data_dir: str, *, span_days: int = 7
) -> DataFrame:
    """Compute daily watch time per country, with changes, running totals, and smoothed and detrended series."""
    events = load(spark, data_dir, "watch_events").filter(
        all_not_null("country", "watch_started", "watch_minutes")
    )
    daily_totals = summarise(
        events,
        "country",
        truncate_to_day("watch_started").alias("event_date"),
        total_minutes=F.sum("watch_minutes"),
    )
    date_window = Window.partitionBy("country").orderBy("event_date")
    return project(
        with_ewma(
            daily_totals,
            ["country"],
            ["event_date"],
            "total_minutes",
            span_days,
            "smoothed",
        ),
        *daily_totals.columns,
        change=F.col("total_minutes") - F.lag("total_minutes").over(date_window),
        running_total=F.sum("total_minutes").over(date_window),
        rolling_mean=rolling_mean("total_minutes", date_window, span_days),
        smoothed="smoothed",
        detrended=detrend("total_minutes", date_window, 3),
        yearly_change_pct=yearly_change_pct("total_minutes", ["country"], "event_date"),
    )
