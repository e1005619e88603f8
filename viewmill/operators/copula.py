"""Generate synthetic data with a Gaussian copula, preserving marginal distributions and numeric correlations.

Fitting ranks each measure within its stratum using a distributed prefix sum. This yields quantiles and a normal score
per value; products of the scores give a small correlation matrix. Sampling multiplies independent normal draws by the
Cholesky factor of that matrix, then maps them back to values by joining to the quantile table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.functions.columns import (
    explode_records,
    all_not_null,
    safe_divide,
    record,
    seeded_uniform,
)
from viewmill.functions.distributions import normal_cdf, normal_pdf_at_quantile
from viewmill.functions.vectors import weighted_sum
from viewmill.operators.frames import project, summarise, collect_aggregates
from viewmill.operators.joins import lookup_join
from viewmill.operators.ordering import with_running_totals
from viewmill.operators.privacy import sample_synthetic_rows
from viewmill.sources.storage import materialize, stage
from viewmill.sources.warehouse import Table


@dataclass(frozen=True)
class GaussianCopula:
    """A fitted model that can generate any number of rows without access to the source table.

    `mix` holds each category combination with its count (`_rows`) and `_stratum`. `quantiles` holds the `_value` at
    each `_step` of each `_measure` per stratum, and the measure's non-null fraction (`_known`). `settings` holds
    the column names and the `correlations` matrix.
    """

    mix: DataFrame
    quantiles: DataFrame
    settings: dict

    @classmethod
    def fit(
        cls,
        source_df: DataFrame,
        categories: Sequence[str],
        measures: Sequence[str],
        strata: Sequence[str] = (),
        *,
        num_quantiles: int = 1000,
        min_stratum_size: int = 20,
    ) -> GaussianCopula:
        """Fit the joint distribution of `categories` and, per stratum, those of the finite numeric `measures`.

        `strata` must be a subset of `categories`. Strata with fewer than `min_stratum_size` rows are merged into the
        largest to avoid disclosing individual records. The model is independent of row order and partitioning.
        """
        if not (categories and measures and set(strata) <= set(categories)):
            raise ValueError(
                "A copula needs categories and measures, and its strata must be among the categories"
            )
        category_counts_df = stage(
            _count_stratified_combinations(
                source_df, categories, strata, min_stratum_size
            )
        )
        stratified_df = lookup_join(
            source_df.select(*categories, *measures),
            category_counts_df,
            categories,
            match_nulls=True,
        )
        unpivoted_df = stratified_df.select(
            "_stratum",
            explode_records(
                record(_measure=name, _value=F.col(name).cast("double"))
                for name in measures
            ),
        )
        value_counts_df = summarise(
            unpivoted_df,
            "_stratum",
            "_measure",
            "_value",
            _all=F.count("*"),
            _here=F.count("_value"),
        )
        cumulative_df = with_running_totals(
            value_counts_df,
            ["_stratum", "_measure"],
            ["_value"],
            _through="_here",
            _of="_all",
        )
        ecdf_df = materialize(
            project(
                cumulative_df.filter(all_not_null("_value")),
                *("_stratum", "_measure", "_value"),
                _below=(F.col("_through") - F.col("_here")) / F.col("_through_total"),
                _up_to=F.col("_through") / F.col("_through_total"),
                _known=F.col("_through_total") / F.col("_of_total"),
            )
        )
        start, end = (
            F.ceil(F.col(bound) * num_quantiles - 0.5) for bound in ("_below", "_up_to")
        )
        quantiles_df = ecdf_df.filter(start < end).withColumn(
            "_step", F.explode(F.sequence(start, end - 1))
        )
        settings = {
            "categories": list(categories),
            "measures": {name: dict(source_df.dtypes)[name] for name in measures},
            "steps": num_quantiles,
            "correlations": _latent_correlations(
                stratified_df, ecdf_df, measures
            ).tolist(),
        }
        return cls(category_counts_df, quantiles_df.drop("_below", "_up_to"), settings)

    def save(self, table: Table) -> None:
        """Overwrite the table with this model in a single commit."""
        table.replace(
            self.mix.unionByName(self.quantiles, allowMissingColumns=True),
            properties=self.settings,
        )

    @classmethod
    def load(cls, table: Table) -> GaussianCopula:
        """Load a model written by `save`."""
        model_df = table.read()
        categories = table.properties["categories"]
        category_counts_df = model_df.filter(all_not_null("_rows")).select(
            *categories, "_rows", "_stratum"
        )
        return cls(
            category_counts_df,
            model_df.filter(all_not_null("_step")).drop(*categories, "_rows"),
            table.properties,
        )

    def sample(self, key: str, seed: int, size: int | None = None) -> DataFrame:
        """Generate `size` rows, numbered from 1 in `key`. Defaults to the row count of the training data."""
        categories, measures, num_quantiles = (
            self.settings[name] for name in ("categories", "measures", "steps")
        )
        noise = {
            f"_noise_{axis}": _standard_normal(seed, key, axis)
            for axis in range(len(measures))
        }
        sample_df = sample_synthetic_rows(
            self.mix, [[*categories, "_stratum"]], key, seed, size, weight="_rows"
        ).withColumns(noise)
        for (name, data_type), weights in zip(
            measures.items(), np.linalg.cholesky(self.settings["correlations"])
        ):
            quantile_index = F.least(
                F.floor(normal_cdf("_latent") * num_quantiles), F.lit(num_quantiles - 1)
            )
            indexed_df = sample_df.withColumn(
                "_latent", weighted_sum(list(noise), weights)
            ).withColumn("_step", quantile_index)
            joined_df = indexed_df.join(
                self.quantiles.filter(F.col("_measure") == name),
                ["_stratum", "_step"],
                "left",
            )
            value = F.when(
                seeded_uniform(seed, key, F.lit(name)) < F.col("_known"),
                F.col("_value").cast(data_type),
            )
            sample_df = project(joined_df, *sample_df.columns, **{name: value})
        return sample_df.select(key, *categories, *measures)


def _count_stratified_combinations(
    df: DataFrame, categories: Sequence[str], strata: Sequence[str], min_size: int
) -> DataFrame:
    stratum_hash = F.xxhash64(F.lit(0), *strata, *map(F.isnull, strata))
    category_counts_df = materialize(
        summarise(df, *categories, _rows=F.count("*")).withColumn("_own", stratum_hash)
    )
    stratum_sizes_df = summarise(category_counts_df, "_own", _size=F.sum("_rows"))
    largest_stratum = stratum_sizes_df.agg(
        F.max(F.struct("_size", "_own"))["_own"]
    ).scalar()
    stratum = F.when(F.col("_size") >= min_size, F.col("_own")).otherwise(
        largest_stratum
    )
    return project(
        lookup_join(category_counts_df, stratum_sizes_df, "_own"),
        *categories,
        "_rows",
        _stratum=stratum,
    )


def _latent_correlations(
    df: DataFrame, ecdf_df: DataFrame, measures: Sequence[str]
) -> np.ndarray:
    """Estimate the correlation matrix of the measures' latent normal variables.

    A value's score is the mean of the standard normal over its quantile interval. Ties reduce the variance of the
    scores and attenuate each covariance by the product of both variances, so the estimate is divided by that product.
    """
    density_diff = normal_pdf_at_quantile("_below") - normal_pdf_at_quantile("_up_to")
    scores_df = ecdf_df.withColumn(
        "_score", density_diff / (F.col("_up_to") - F.col("_below"))
    )
    for name in measures:
        measure_scores_df = scores_df.filter(F.col("_measure") == name).select(
            "_stratum", "_value", "_score"
        )
        joined_df = lookup_join(
            df.withColumn("_value", F.col(name).cast("double")),
            measure_scores_df,
            ["_stratum", "_value"],
        )
        df = joined_df.withColumn(name, F.col("_score")).drop("_value", "_score")

    pairs = {f"{i}_{j}": (i, j) for i, j in combinations(range(len(measures)), 2)}
    matrix = np.eye(len(measures))
    score_cols = [F.col(name) for name in measures]

    def aggregate_moments(x: Column, y: Column) -> Column:
        return record(
            seen=F.sum(x * y), possible=F.count(x * y) * F.avg(x**2) * F.avg(y**2)
        )

    if pairs:
        moments = {
            name: aggregate_moments(score_cols[i], score_cols[j])
            for name, (i, j) in pairs.items()
        }
        stratum_moments_df = summarise(df, "_stratum", **moments)
        pooled = {
            name: safe_divide(
                F.sum(F.col(name)["seen"]), F.sum(F.col(name)["possible"]), 0
            )
            for name in pairs
        }
        for (i, j), value in zip(
            pairs.values(), collect_aggregates(stratum_moments_df, **pooled).values()
        ):
            # Round to remove floating-point differences caused by summation order.
            matrix[i, j] = matrix[j, i] = np.clip(round(value, 6), -1, 1)
    return _make_positive_definite(matrix)


def _make_positive_definite(matrix: np.ndarray) -> np.ndarray:
    """Return a nearby positive definite correlation matrix, since pairwise estimates may not form one."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    repaired = (eigenvectors * eigenvalues.clip(1e-9)) @ eigenvectors.T
    return repaired / np.sqrt(np.outer(repaired.diagonal(), repaired.diagonal()))


def _standard_normal(seed: int, key: str, axis: int) -> Column:
    """Generate a standard normal value by applying the Box-Muller transform to two deterministic uniform draws."""
    u1, u2 = (
        seeded_uniform(seed, key, F.lit(axis), F.lit(draw_index))
        for draw_index in (0, 1)
    )
    return F.sqrt(-2 * F.log1p(-u1)) * F.cos(2 * math.pi * u2)
