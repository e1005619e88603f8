"""Detect distribution drift between two cohorts or across consecutive periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmill.functions.columns import (
    explode_records,
    is_true,
    non_null_elements,
    all_not_null,
    safe_divide,
    record,
)
from viewmill.functions.distributions import kolmogorov_p_value
from viewmill.operators.frames import project, summarise
from viewmill.operators.joins import lookup_join
from viewmill.operators.ordering import with_running_totals
from viewmill.session import create_small_df
from viewmill.sources.storage import materialize


def detect_numeric_drift(
    df: DataFrame,
    is_current: Column,
    features: Sequence[str],
    *,
    mean_shift: float = 0.15,
    alpha: float = 0.05,
) -> DataFrame:
    """Compare current and baseline rows per feature, using the mean and the two-sample Kolmogorov-Smirnov test.

    The statistic is exact, computed with a distributed prefix sum over value counts; the p-value is asymptotic.
    """
    unpivoted_df = project(
        df,
        explode_records(
            record(feature=name, value=F.col(name).cast("double")) for name in features
        ),
        current=is_current,
    )
    counts_df = summarise(
        unpivoted_df.filter(all_not_null("value")),
        "feature",
        "value",
        old=F.count_if(~F.col("current")),
        new=F.count_if("current"),
    )
    stats_df = summarise(
        with_running_totals(
            counts_df, ["feature"], ["value"], old_below="old", new_below="new"
        ),
        "feature",
        baseline_count=F.sum("old"),
        current_count=F.sum("new"),
        baseline_mean=safe_divide(F.sum(F.col("value") * F.col("old")), F.sum("old")),
        current_mean=safe_divide(F.sum(F.col("value") * F.col("new")), F.sum("new")),
        gap=F.max(
            F.abs(
                safe_divide("old_below", "old_below_total")
                - safe_divide("new_below", "new_below_total")
            )
        ),
    )
    all_features_df = create_small_df(
        df.sparkSession, zip(features), "feature string"
    ).join(stats_df, "feature", "left")
    n = F.col("baseline_count").cast("double")
    m = F.col("current_count").cast("double")
    p_value = kolmogorov_p_value(F.col("gap") * F.sqrt(safe_divide(n * m, n + m)))
    return project(
        all_features_df.fillna(0, ["baseline_count", "current_count"]),
        "*",
        mean_shifted=F.abs(F.col("current_mean") - F.col("baseline_mean"))
        > mean_shift * F.abs("baseline_mean"),
        ks_statistic="gap",
        p_value=p_value,
        drifted=p_value < alpha,
    ).drop("gap")


def detect_categorical_drift(
    df: DataFrame, is_current: Column, columns: Sequence[str], tolerance: float = 0.10
) -> DataFrame:
    """Return each value's share of current and baseline rows, `flagged` where they differ by more than `tolerance`.

    Null is treated as its own category.
    """
    unpivot_expr = explode_records(
        record(column_name=name, value=F.col(name).cast("string")) for name in columns
    )
    unpivoted_df = project(df, unpivot_expr, current=is_current)
    counts_df = materialize(
        summarise(
            unpivoted_df,
            "column_name",
            "value",
            old=F.count_if(~F.col("current")),
            new=F.count_if("current"),
        )
    )
    totals_df = summarise(
        counts_df, "column_name", old_rows=F.sum("old"), new_rows=F.sum("new")
    )
    baseline_share = safe_divide("old", "old_rows", 0)
    current_share = safe_divide("new", "new_rows", 0)
    return project(
        lookup_join(counts_df, totals_df, "column_name"),
        "column_name",
        "value",
        baseline_share=baseline_share,
        current_share=current_share,
        flagged=F.round(F.abs(current_share - baseline_share), 12) > tolerance,
    )


def detect_period_drift(
    df: DataFrame,
    period_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    *,
    null_threshold: float = 0.05,
) -> DataFrame:
    """Report period-over-period drift per column: null rate changes, new and missing values, and widened ranges.

    The input is scanned once to aggregate counts per period and value, which all comparisons reuse.
    """
    counts_df = materialize(
        _counts_per_period(df, period_col, numeric_cols, categorical_cols)
    )
    periods_df = _period_changes(counts_df, period_col)
    value_changes_df = _value_changes(counts_df, periods_df, period_col)
    null_drift = F.abs("change") > F.lit(null_threshold).cast("decimal(9,8)")
    new_values = non_null_elements("appeared")
    missing_values = non_null_elements("vanished")
    return project(
        periods_df.filter(all_not_null("change")).join(
            value_changes_df, [period_col, "column_name"], "left"
        ),
        period_col,
        "column_name",
        null_rate=F.col("null_rate").cast("double"),
        null_rate_change=F.col("change").cast("double"),
        null_drift=null_drift,
        new_values=new_values,
        missing_values=missing_values,
        range_widened="range_widened",
        any_drift=null_drift
        | F.col("range_widened")
        | (F.size(new_values) + F.size(missing_values) > 0),
    )


def _counts_per_period(
    df: DataFrame,
    period_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Aggregate to one row per period and value for categorical columns, and one per period for numeric columns."""

    def build_record(
        name: str, value: Column | None = None, number: Column | None = None
    ) -> Column:
        return record(
            column_name=name,
            value=F.lit(value).cast("string"),
            number=F.lit(number).cast("double"),
        )

    numeric_records = [build_record(name, number=F.col(name)) for name in numeric_cols]
    categorical_records = [
        build_record(name, value=F.col(name)) for name in categorical_cols
    ]
    return summarise(
        df.select(period_col, explode_records(numeric_records + categorical_records)),
        period_col,
        "column_name",
        "value",
        rows=F.count("*"),
        nulls=F.count_if(F.col("value").isNull() & F.col("number").isNull()),
        low=F.min("number"),
        high=F.max("number"),
    )


def _period_changes(counts_df: DataFrame, period_col: str) -> DataFrame:
    """Compare null rates and ranges with the previous period. Rates are decimals so threshold checks are exact."""
    period_window = Window.partitionBy("column_name").orderBy(period_col)

    def get_previous(name: str) -> Column:
        return F.lag(name).over(period_window)

    null_rate = F.round(F.sum("nulls").cast("decimal(20,0)") / F.sum("rows"), 4)
    return project(
        summarise(
            counts_df,
            period_col,
            "column_name",
            null_rate=null_rate,
            low=F.min("low"),
            high=F.max("high"),
        ),
        period_col,
        "column_name",
        "null_rate",
        change=F.col("null_rate") - get_previous("null_rate"),
        range_widened=is_true(
            (F.col("low") < get_previous("low"))
            | (F.col("high") > get_previous("high"))
        ),
        next_period=F.lead(period_col).over(period_window),
    )


def _value_changes(
    counts_df: DataFrame, periods_df: DataFrame, period_col: str
) -> DataFrame:
    """Find new and missing values. Each counts +1 in its period and -1 in the next, so unchanged values sum to zero."""
    # Safe to broadcast: one row per calendar period and column, regardless of table size.
    next_periods_df = F.broadcast(
        periods_df.select(period_col, "column_name", "next_period")
    )
    deltas_df = (
        counts_df.filter(all_not_null("value"))
        .join(next_periods_df, [period_col, "column_name"])
        .select(
            "column_name",
            "value",
            explode_records(
                [
                    record(at=F.col(period_col), vote=1),
                    record(at=F.col("next_period"), vote=-1),
                ]
            ),
        )
    )
    net_changes_df = summarise(
        deltas_df.filter(all_not_null("at")),
        F.col("at").alias(period_col),
        "column_name",
        "value",
        balance=F.sum("vote"),
    )

    def collect_values(net_change: int) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col("balance") == net_change, F.col("value")))
        )

    comparable_df = lookup_join(
        net_changes_df,
        periods_df.filter(all_not_null("change")),
        [period_col, "column_name"],
        "left_semi",
    )
    return summarise(
        comparable_df,
        period_col,
        "column_name",
        appeared=collect_values(1),
        vanished=collect_values(-1),
    )
