"""Significance tests and measures of association, computed from aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmill.functions.columns import (
    ColumnOrName,
    explode_records,
    is_true,
    all_not_null,
    safe_divide,
    record,
)
from viewmill.functions.distributions import chi_square_p_value, student_p_value
from viewmill.operators.frames import (
    project,
    summarise,
    aggregate_to_rows,
    collect_aggregates,
)
from viewmill.operators.joins import lookup_join
from viewmill.operators.ordering import with_running_totals
from viewmill.session import create_small_df
from viewmill.sources.storage import materialize

# Normal quantiles for a two-sided 5% test with 80% power.
Z_ALPHA, Z_POWER = 1.96, 0.842

_PAIR_KEY = ["column_a", "column_b"]


def t_tests(
    df: DataFrame, control: Column, treatment: Column, metrics: Sequence[str]
) -> DataFrame:
    """Run Welch's and pooled t-tests for each metric in a single pass. Undefined results are null."""

    def compute_moments(metric: str, arm: Column) -> Column:
        value = F.when(arm, F.col(metric).cast("double"))
        return record(n=F.count(value), mean=F.avg(value), variance=F.var_samp(value))

    arm_stats = aggregate_to_rows(
        df,
        [
            record(
                metric=name,
                a=compute_moments(name, control),
                b=compute_moments(name, treatment),
            )
            for name in metrics
        ],
    )
    n_a, n_b, variance_a, variance_b = map(
        F.col, ("a.n", "b.n", "a.variance", "b.variance")
    )
    se_sq_a = safe_divide(variance_a, n_a)
    se_sq_b = safe_divide(variance_b, n_b)
    effect = F.col("b.mean") - F.col("a.mean")
    welch_t = safe_divide(effect, F.sqrt(se_sq_a + se_sq_b))
    welch_dof = safe_divide(
        (se_sq_a + se_sq_b) ** 2,
        safe_divide(se_sq_a**2, n_a - 1) + safe_divide(se_sq_b**2, n_b - 1),
    )
    pooled_variance = safe_divide(
        (n_a - 1) * variance_a + (n_b - 1) * variance_b, n_a + n_b - 2
    )
    return project(
        arm_stats,
        "metric",
        control_count=n_a,
        treatment_count=n_b,
        control_mean="a.mean",
        treatment_mean="b.mean",
        welch_t=welch_t,
        welch_dof=welch_dof,
        p_value=student_p_value(welch_t, welch_dof),
        pooled_t=safe_divide(
            effect,
            F.sqrt(
                safe_divide(pooled_variance, n_a) + safe_divide(pooled_variance, n_b)
            ),
        ),
    )


def sample_size_per_arm(baseline: Column, target: Column) -> Column:
    """Return the sample size per arm required to detect the difference between two proportions."""
    pooled_rate = (baseline + target) / 2
    variance_sum = F.greatest(
        baseline * (1 - baseline) + target * (1 - target), F.lit(0.0)
    )
    return F.ceil(
        (
            Z_ALPHA * F.sqrt(2 * pooled_rate * (1 - pooled_rate))
            + Z_POWER * F.sqrt(variance_sum)
        )
        ** 2
        / (target - baseline) ** 2
    )


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return Pearson's r as an aggregate. Zero variance gives null, whereas `corr` raises in ANSI mode."""
    return safe_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r as `strength` for each column pair, using rows where both are non-null."""
    pairs = [
        record(
            column_a=a,
            column_b=b,
            pair_rows=F.count_if(all_not_null(a, b)),
            strength=correlation(a, b),
        )
        for a, b in combinations(sorted(columns), 2)
    ]
    return aggregate_to_rows(df, pairs)


def spearman_correlations(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute Spearman's rho as `strength` for each column pair, using rows where both are non-null.

    Tied values get their average rank.
    """
    pair_keys = [*group_by, *_PAIR_KEY]
    points = [
        record(
            column_a=a, column_b=b, x=F.col(a).cast("double"), y=F.col(b).cast("double")
        )
        for a, b in combinations(sorted(columns), 2)
    ]
    complete_pairs = df.select(*group_by, explode_records(points)).filter(
        all_not_null("x", "y")
    )
    joint_counts = materialize(complete_pairs.groupBy(*pair_keys, "x", "y").count())
    unpivoted = joint_counts.unpivot([*pair_keys, "count"], ["x", "y"], "side", "at")
    marginal_counts = summarise(
        unpivoted, *pair_keys, "side", "at", tied=F.sum("count")
    )
    cumulative_counts = with_running_totals(
        marginal_counts, [*pair_keys, "side"], ["at"], reached="tied"
    )
    centred_rank = (F.col("reached") - F.col("tied") / 2) / F.col("reached_total") - 0.5
    ranks = materialize(
        project(cumulative_counts, *pair_keys, "side", "at", rank=centred_rank)
    )
    for side in ("x", "y"):
        side_ranks = project(
            ranks.filter(F.col("side") == side),
            *pair_keys,
            **{side: "at", f"{side}_rank": "rank"},
        )
        joint_counts = lookup_join(
            joint_counts, side_ranks, [*pair_keys, side], match_nulls=True
        )
    x = F.col("x_rank")
    y = F.col("y_rank")
    weight = F.col("count")
    denominator = F.sqrt(F.sum(weight * x * x) * F.sum(weight * y * y))
    return summarise(
        joint_counts,
        *pair_keys,
        strength=safe_divide(F.sum(weight * x * y), denominator),
    )


def stratified_correlation(
    df: DataFrame, stratum_col: str, x: str, y: str
) -> DataFrame:
    """Compute Pearson's r per stratum and compare it with the pooled value, which is reported as stratum 'All'."""
    aggregates = {
        "pair_rows": F.count_if(all_not_null(x, y)),
        "correlation": correlation(x, y),
    }
    strata = summarise(
        df,
        F.col(stratum_col).cast("string").alias("stratum"),
        is_pooled=F.lit(False),
        **aggregates,
    )
    pooled = collect_aggregates(df, **aggregates)
    pooled_corr = F.lit(pooled["correlation"]).cast("double")
    return project(
        strata.union(
            create_small_df(
                df.sparkSession, [("All", True, *pooled.values())], strata.schema
            )
        ),
        "*",
        pooled_correlation=pooled_corr,
        gap=F.col("correlation") - pooled_corr,
        reversed=is_true(F.round("correlation", 9) * F.round(pooled_corr, 9) < 0),
    )


def _contingency_summaries(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each column pair's contingency table size, shape, uncorrected `statistic` and largest deviation (`gap`).

    Empty cells are never materialized. Each contributes its expected count to the chi-square statistic, so together
    they contribute the total count minus the expected counts of the non-empty cells.
    """
    levels = explode_records(
        record(
            column_a=a, column_b=b, a=F.col(a).cast("string"), b=F.col(b).cast("string")
        )
        for a, b in pairs
    )
    cells = summarise(
        df.select(levels).filter(all_not_null("a", "b")),
        *_PAIR_KEY,
        "a",
        "b",
        observed=F.count("*"),
    )

    def marginal_total(*level_cols: str) -> Column:
        return (
            F.sum("observed")
            .over(Window.partitionBy(*_PAIR_KEY, *level_cols))
            .cast("double")
        )

    deviation = F.abs(F.col("observed") - F.col("expected"))
    num_levels_a = F.count_distinct("a")
    num_levels_b = F.count_distinct("b")
    empty_cell_term = F.when(
        F.count("*") < num_levels_a * num_levels_b,
        F.sum("observed") - F.sum("expected"),
    ).otherwise(0)
    return summarise(
        cells.withColumn(
            "expected", marginal_total("a") * marginal_total("b") / marginal_total()
        ),
        *_PAIR_KEY,
        pair_rows=F.sum("observed"),
        fewest_levels=F.least(num_levels_a, num_levels_b),
        dof=(num_levels_a - 1) * (num_levels_b - 1),
        statistic=F.sum(deviation**2 / F.col("expected")) + empty_cell_term,
        gap=F.max(deviation),
    )


def chi_square_tests(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run a chi-square test of independence for each pair of categorical columns, with Cramer's V as `strength`."""
    pairs = list(combinations(sorted(columns), 2))
    pairs_df = create_small_df(
        df.sparkSession, pairs, "column_a string, column_b string"
    )
    summaries = pairs_df.join(
        _contingency_summaries(df, pairs), _PAIR_KEY, "left"
    ).fillna(0, ["pair_rows", "dof"])
    uncorrected = F.when(F.col("dof") > 0, F.col("statistic"))
    # In a 2x2 table all four absolute deviations are equal, so Yates' correction scales the whole statistic.
    yates_factor = (
        safe_divide(F.greatest(F.col("gap") - 0.5, F.lit(0.0)), "gap", 0) ** 2
    )
    corrected = F.when(F.col("dof") == 1, uncorrected * yates_factor).otherwise(
        uncorrected
    )
    return project(
        summaries,
        *_PAIR_KEY,
        "pair_rows",
        strength=F.sqrt(
            safe_divide(uncorrected, F.col("pair_rows") * (F.col("fewest_levels") - 1))
        ),
        chi_square=corrected,
        dof="dof",
        p_value=chi_square_p_value(corrected, "dof"),
    )
