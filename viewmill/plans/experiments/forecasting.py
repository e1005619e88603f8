"""Monthly forecasts and their backtests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.columns import (
    ColumnOrName,
    explode_literals,
    fill_null,
    all_not_null,
)
from viewmill.functions.forecasts import (
    array_stddev_pop,
    holt_forecast,
    holt_state,
    last_value_forecast,
    mean_absolute_error,
    rolling_mean_forecast,
    trend_forecast,
)
from viewmill.functions.timestamps import truncate_to_day
from viewmill.operators.frames import project, union_all, summarise
from viewmill.session import get_shuffle_partitions
from viewmill.sources.raw import load, load_many

FIRST_MONTH = date(2024, 1, 1)
HISTORY_MONTHS = 18

# Holt's first one-step errors only reflect its initial state, so they are excluded from the error band.
WARM_UP_ERRORS = 3


def _month_index(time_col: ColumnOrName, first_month: date | str) -> Column:
    start = date.fromisoformat(str(first_month))
    return (
        (F.year(truncate_to_day(time_col)) - start.year) * 12
        + F.month(truncate_to_day(time_col))
        - start.month
    )


def build_monthly_kpi_series(
    users: DataFrame,
    subscriptions: DataFrame,
    events: DataFrame,
    tickets: DataFrame,
    first_month: date | str,
    months: int,
) -> DataFrame:
    """Build one monthly `series` array per country and metric. Each fact adds its amount to every month in its range."""

    def to_facts(
        df: DataFrame,
        metric: str,
        amount: Column,
        start_month: Column,
        end_month: Column,
    ) -> DataFrame:
        return project(
            df,
            "user_id",
            metric=F.lit(metric),
            first=start_month,
            last=end_month,
            amount=amount.cast("double"),
        )

    watch_month = _month_index("watch_started", first_month)
    ticket_month = _month_index("created_at", first_month)
    # A subscription counts towards a month if it is active on the first day of that month.
    first_billed_month = _month_index(F.date_sub("start_date", 1), first_month) + 1
    last_billed_month = fill_null(
        _month_index(F.date_sub("end_date", 1), first_month), months
    )
    sources = {
        "watch_minutes": (events, F.col("watch_minutes"), watch_month, watch_month),
        "tickets": (tickets, F.lit(1), ticket_month, ticket_month),
        "mrr_sgd": (
            subscriptions,
            F.col("amount_sgd"),
            first_billed_month,
            last_billed_month,
        ),
    }
    user_countries = users.filter(all_not_null("country")).select("user_id", "country")
    facts = union_all(
        to_facts(df, metric, *fact_cols) for metric, (df, *fact_cols) in sources.items()
    )
    user_totals = summarise(
        facts, "user_id", "metric", "first", "last", amount=F.sum("amount")
    ).join(user_countries, "user_id")
    country_totals = summarise(
        user_totals, "country", "metric", "first", "last", amount=F.sum("amount")
    )
    series_keys = (
        user_countries.select("country")
        .distinct()
        .withColumn("metric", explode_literals(sources))
    )
    monthly_totals = [
        F.sum(
            F.when(F.lit(month).between(F.col("first"), F.col("last")), F.col("amount"))
        )
        for month in range(months)
    ]
    return summarise(
        country_totals.unionByName(series_keys, allowMissingColumns=True),
        "country",
        "metric",
        series=F.array(*[fill_null(total, 0.0) for total in monthly_totals]),
    )


def kpi_holt_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date | str = FIRST_MONTH,
    months: int = HISTORY_MONTHS,
    horizon: int = 6,
) -> DataFrame:
    """Forecast each country's revenue, watch time and tickets, with bounds at two standard deviations of past errors."""
    tables = load_many(
        spark, data_dir, "users", "subscriptions", "watch_events", "support_tickets"
    )
    smoothed = build_monthly_kpi_series(*tables, first_month, months).withColumn(
        "state", holt_state("series")
    )
    forecasts = project(
        smoothed,
        "country",
        "metric",
        F.posexplode(holt_forecast("state", horizon)).alias("step", "expected"),
        band=2 * array_stddev_pop(F.slice("state.errors", WARM_UP_ERRORS + 1, months)),
    )
    point_forecast = F.col("expected")
    margin = F.col("band")
    return project(
        forecasts,
        "country",
        "metric",
        horizon=F.col("step") + 1,
        forecast=F.round(point_forecast, 6),
        lower_bound=F.round(point_forecast - margin, 6),
        upper_bound=F.round(point_forecast + margin, 6),
    )


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date | str = FIRST_MONTH,
    months: int = HISTORY_MONTHS,
    folds: int = 4,
) -> DataFrame:
    """Backtest four forecasting methods on each title's monthly views, using an expanding training window."""
    horizon = months // (folds + 1)
    events = load(spark, data_dir, "watch_events").withColumn(
        "month", _month_index("watch_started", first_month)
    )
    monthly_views = summarise(
        events.filter(all_not_null("movie_id") & F.col("month").between(0, months - 1)),
        "movie_id",
        series=F.array(
            *[F.count_if(F.col("month") == month) for month in range(months)]
        ).cast("array<double>"),
    )
    train_months = months - (folds - F.col("fold") + 1) * horizon
    splits = project(
        monthly_views.repartition(get_shuffle_partitions(spark), "movie_id").withColumn(
            "fold", explode_literals(range(1, folds + 1))
        ),
        "movie_id",
        "fold",
        past=F.slice("series", 1, train_months),
        future=F.slice("series", train_months + 1, horizon),
    ).withColumn("state", holt_state("past"))
    forecasts = {
        "last": last_value_forecast("past", horizon),
        "rolling": rolling_mean_forecast("past", horizon),
        "trend": trend_forecast("past", horizon),
        "holt": holt_forecast("state", horizon),
    }
    errors = {
        f"{name}_mae": F.round(mean_absolute_error("future", predicted), 9)
        for name, predicted in forecasts.items()
    }
    return project(splits, "movie_id", "fold", **errors)
