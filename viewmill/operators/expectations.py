"""Declarative data quality rules, evaluated together in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.functions.columns import (
    all_matching_labels,
    all_of,
    explode_records,
    is_true,
    fill_null,
    percent,
    record,
)
from viewmill.operators.frames import summarise

EXPECTATION_KINDS = (
    "not_null",
    "unique",
    "in_set",
    "between",
    "greater_than",
    "satisfies",
    "row_count",
    "columns",
)


@dataclass(frozen=True)
class Expectation:
    """A data quality rule for a table.

    - `not_null`, `unique`: apply to `column`; each duplicate after a value's first occurrence is a violation.
    - `in_set`: `column` is one of `values`.
    - `between`: `column` is between `min` and `max`, inclusive; either bound may be omitted.
    - `greater_than`: `column` is greater than the column `other`.
    - `satisfies`: the SQL `condition` is true.
    - `row_count`: the table has between `min` and `max` rows.
    - `columns`: the table has exactly the columns in `values`, in that order.

    Value checks skip nulls unless `nulls` is "fail". A rule passes if there are no violations or, when
    `tolerance` is set, if the violation rate among checked rows is strictly below it. For pre-aggregated
    input, `weight` names the column holding the number of source rows that each row represents.
    """

    name: str
    kind: str
    column: str | None = None
    values: Sequence = ()
    min: float | None = None
    max: float | None = None
    other: str | None = None
    condition: str | None = None
    nulls: str = "skip"
    tolerance: float | None = None
    critical: bool = True
    weight: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in EXPECTATION_KINDS:
            raise ValueError(f"{self.name}: kind must be one of {EXPECTATION_KINDS}")
        if self.nulls not in ("skip", "fail"):
            raise ValueError(f"{self.name}: nulls must be 'skip' or 'fail'")

    def tally(self, table_columns: Sequence[str]) -> Column:
        """Build an aggregate struct with the fields `checked_rows`, `unexpected_count` and `passed`."""
        checked, unexpected = (
            count.cast("bigint") for count in self._counts(table_columns)
        )
        passed = (
            unexpected == 0
            if self.tolerance is None
            else is_true(F.try_divide(unexpected, checked) < self.tolerance)
        )
        return record(checked_rows=checked, unexpected_count=unexpected, passed=passed)

    def _counts(self, table_columns: Sequence[str]) -> tuple[Column, Column]:
        total_count = self._rows_where(F.lit(True))
        if self.kind == "unique":
            non_null_count = self._rows_where(F.col(self.column).isNotNull())
            return non_null_count, non_null_count - F.count_distinct(self.column)
        if self.kind == "row_count":
            return F.lit(1), ~self._within(total_count)
        if self.kind == "columns":
            return F.lit(1), F.lit(list(table_columns) != list(self.values))
        is_valid = self._row_condition()
        if self.nulls == "fail":
            return total_count, self._rows_where(~is_true(is_valid))
        return self._rows_where(is_valid.isNotNull()), self._rows_where(~is_valid)

    def _rows_where(self, condition: Column) -> Column:
        return (
            fill_null(F.sum(F.when(condition, F.col(self.weight))), 0)
            if self.weight
            else F.count_if(condition)
        )

    def _row_condition(self) -> Column:
        if self.kind == "satisfies":
            return F.expr(self.condition)
        value = F.col(self.column)
        if self.kind == "not_null":
            return value.isNotNull()
        if self.kind == "in_set":
            return value.isin(*self.values)
        return (
            self._within(value) if self.kind == "between" else value > F.col(self.other)
        )

    def _within(self, value: Column) -> Column:
        min_checks = [] if self.min is None else [value >= self.min]
        max_checks = [] if self.max is None else [value <= self.max]
        return all_of(min_checks + max_checks)


def _aggregate_violations(
    df: DataFrame, expectations: Sequence[Expectation], group_by: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    aggregates = {
        f"_rule_{index}": rule.tally(df.columns)
        for index, rule in enumerate(expectations)
    }
    return summarise(df, *group_by, total_rows=F.count("*"), **aggregates), [
        F.col(name) for name in aggregates
    ]


def check_expectations(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Return counts and pass/fail status per expectation. `batch_passed` is true if all critical ones passed."""
    summary_df, rule_stats = _aggregate_violations(df, expectations, [])
    results = [
        record(
            expectation=rule.name,
            checked_rows=stats["checked_rows"],
            unexpected_count=stats["unexpected_count"],
            unexpected_percent=percent(
                stats["unexpected_count"], stats["checked_rows"], 0
            ),
            passed=stats["passed"],
        )
        for rule, stats in zip(expectations, rule_stats)
    ]
    batch_passed = all_of(
        stats["passed"]
        for rule, stats in zip(expectations, rule_stats)
        if rule.critical
    )
    return summary_df.select(
        explode_records(results), batch_passed.alias("batch_passed")
    )


def count_violations(
    df: DataFrame, expectations: Sequence[Expectation]
) -> dict[str, int]:
    """Return the number of violations for each expectation."""
    return {
        result.expectation: result.unexpected_count
        for result in check_expectations(df, expectations).collect()
    }


def failures_by_group(
    df: DataFrame, expectations: Sequence[Expectation], group_by: Sequence[str]
) -> DataFrame:
    """Validate each group independently, returning `total_rows` and the names of the `failed` expectations."""
    summary_df, rule_stats = _aggregate_violations(df, expectations, group_by)
    failed = all_matching_labels(
        {rule.name: ~stats["passed"] for rule, stats in zip(expectations, rule_stats)}
    )
    return summary_df.select(*group_by, "total_rows", failed.alias("failed"))
