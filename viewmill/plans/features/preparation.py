"""Feature preparation for churn samples: imputation, outlier capping, scaling, binning and splitting."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import PLANS, SEED
from viewmill.functions.columns import (
    clip,
    first_matching_label,
    map_values,
    safe_divide,
)
from viewmill.operators.encoding import (
    bucketize,
    get_category_levels,
    one_hot_encode,
    rescale,
)
from viewmill.operators.frames import project, summarise, collect_aggregates
from viewmill.operators.quantiles import outlier_fences, collect_quantiles, quantiles
from viewmill.operators.sampling import stratified_split
from viewmill.sources.raw import load
from viewmill.sources.settings import read_settings
from viewmill.sources.warehouse import Warehouse

# Inclusive tenure range of each bucket, in months.
TENURE_BUCKETS = {
    "new": (0, 2),
    "growing": (3, 11),
    "established": (12, 23),
    "veteran": (24, 36),
}


@dataclass(frozen=True)
class SpendCleaningParams:
    """Parameters for cleaning monthly spend: per-plan imputation values and outlier bounds."""

    medians: Mapping[str, float]
    cap: float | None = None
    floor: float | None = None

    @classmethod
    def fit(
        cls, samples: DataFrame, fallback_medians: Mapping[str, float] | None = None
    ) -> SpendCleaningParams:
        """Compute the exact median per plan, then the outlier fences of the imputed values."""
        samples_with_plan = samples.filter(
            F.col("plan").isin(get_category_levels(samples, "plan"))
        )
        medians = {
            **(fallback_medians or {}),
            **dict(
                quantiles(
                    samples_with_plan, ["plan"], "monthly_spend_sgd", median=0.5
                ).collect()
            ),
        }
        floor, cap = outlier_fences(samples, cls(medians).filled())
        return cls(medians, cap, floor)

    def filled(self) -> Column:
        """Return monthly spend with nulls imputed from the plan's median."""
        return F.coalesce("monthly_spend_sgd", map_values("plan", self.medians))

    def capped(self, *, both_ends: bool = False) -> Column:
        """Clip imputed spend to the upper bound, and also to the lower bound if `both_ends` is set."""
        return clip(self.filled(), self.floor if both_ends else None, self.cap)


def churn_feature_preparation(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Derive engagement scores and tenure buckets, clean spend, encode categoricals and report cleaning metrics."""
    samples = load(spark, data_dir, "churn_samples")
    spend_params = SpendCleaningParams.fit(samples)
    imputed_spend = spend_params.filled()
    capped_spend = spend_params.capped(both_ends=True)
    cleaning_stats = summarise(
        samples,
        "plan",
        missing_rate=F.avg(F.col("monthly_spend_sgd").isNull().cast("int")),
        capped=F.count_if(imputed_spend != capped_spend),
    ).collect()
    Warehouse(spark, warehouse).report(
        "spend_repairs",
        {
            "missing_rate": {row.plan: row.missing_rate for row in cleaning_stats},
            "capped_rows": sum(row.capped for row in cleaning_stats),
        },
    )
    return project(
        samples,
        "user_id",
        engagement_score=safe_divide(
            "watch_minutes_avg", F.col("days_since_last_watch") + 1.0
        ),
        tenure_bucket=first_matching_label(
            {
                name: F.col("tenure_months").between(*month_range)
                for name, month_range in TENURE_BUCKETS.items()
            }
        ),
        spend_filled=imputed_spend,
        spend_capped=capped_spend,
        plan_level=map_values(
            "plan", {plan: level for level, plan in enumerate(PLANS)}
        ),
        country_flags=F.array(*one_hot_encode(samples, "country").values()).cast(
            "array<int>"
        ),
    )


def feature_scaling_binning(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "watch_minutes_avg",
    bins: int = 3,
) -> DataFrame:
    """Apply standard, min-max, robust and log scaling to a feature, plus equal-width and equal-frequency binning."""
    samples = load(spark, data_dir, "churn_samples")
    x = F.col(column)
    cut_fractions = {f"cut_{index}": index / bins for index in range(1, bins)}
    raw_stats = collect_aggregates(
        samples, mean=F.avg(x), deviation=F.stddev_pop(x), low=F.min(x), high=F.max(x)
    )
    raw_stats |= collect_quantiles(
        samples, x, q1=0.25, median=0.5, q3=0.75, **cut_fractions
    )
    stats = {name: value or 0.0 for name, value in raw_stats.items()}
    value_range = stats["high"] - stats["low"]
    return project(
        samples,
        "user_id",
        standard=F.round(rescale(x, stats["mean"], stats["deviation"]), 9),
        min_max=F.round(rescale(x, stats["low"], value_range), 9),
        robust=F.round(rescale(x, stats["median"], stats["q3"] - stats["q1"]), 9),
        log_scaled=F.round(F.when(x >= 0, F.log1p(x)), 9),
        width_bin=bucketize(
            x,
            [
                round(stats["low"] + value_range * fraction, 9)
                for fraction in cut_fractions.values()
            ],
        ),
        frequency_bin=bucketize(x, [round(stats[name], 9) for name in cut_fractions]),
    )


def serving_skew_report(
    spark: SparkSession, data_dir: str, *, constants_path: str | None = None
) -> DataFrame:
    """Report training-serving skew in cleaned spend: frozen training parameters versus a refit on current data."""
    frozen_params = SpendCleaningParams(
        **read_settings(spark, constants_path, __package__, "frozen_spend.json")
    )
    samples = load(spark, data_dir, "churn_samples").filter(F.col("plan").isin(*PLANS))
    refit_params = SpendCleaningParams.fit(samples, frozen_params.medians)
    abs_diff = F.abs(frozen_params.capped() - refit_params.capped())
    return summarise(
        samples,
        "plan",
        total_users=F.count("*"),
        refit_median=map_values("plan", refit_params.medians),
        refit_cap=F.lit(refit_params.cap).cast("double"),
        frozen_mean=F.avg(frozen_params.capped()),
        refit_mean=F.avg(refit_params.capped()),
        max_gap=F.round(F.max(abs_diff), 9),
        skewed_users=F.count_if(abs_diff > 1e-6),
    )


def stratified_split_folds(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Assign labelled users to train, validation and test splits and to five folds, stratified by churn label."""
    labels = load(spark, data_dir, "churn_samples").select("user_id", "churned")
    return stratified_split(
        labels, "user_id", "churned", test=0.2, validation=0.2, seed=seed
    )
