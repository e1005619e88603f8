"""Column helpers for null-safe predicates, labels, ratios and deterministic random values."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(as_column(condition), F.lit(False))


def is_one_of(column: ColumnOrName, values: Iterable) -> Column:
    """Test membership in `values`, returning false instead of null for null input."""
    return is_true(as_column(column).isin(*values))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return all_of(as_column(column).isNotNull() for column in columns)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)


def first_matching_label(cases: Mapping[Any, Column], default: Any = None) -> Column:
    """Return the label of the first true condition, or `default` if none match."""
    return _build_case_when(
        [(condition, label) for label, condition in cases.items()], default
    )


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, in the order given."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in cases.items()])
    )


def map_values(column: ColumnOrName, mapping: Mapping, default: Any = None) -> Column:
    """Map values using a small lookup dictionary."""
    return _build_case_when(
        [(as_column(column) == key, value) for key, value in mapping.items()], default
    )


def _build_case_when(branches: list[tuple[Column, Any]], default: Any) -> Column:
    if not branches:
        return F.lit(default)
    case_expr = F.when(*branches[0])
    for condition, value in branches[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def fill_null(column: ColumnOrName, default: Any) -> Column:
    """Replace nulls with a constant."""
    return F.coalesce(as_column(column), F.lit(default))


def fill_unknown(name: str) -> Column:
    """Replace nulls in a grouping column with 'unknown', preserving the column name."""
    return fill_null(name, "unknown").alias(name)


def non_null_elements(array: ColumnOrName) -> Column:
    """Remove null elements from an array, returning an empty array for null input."""
    return F.coalesce(F.array_compact(array), F.array())


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, default: float | None = None
) -> Column:
    """Divide in double precision, returning `default` where the result is undefined."""
    quotient = F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
    return quotient if default is None else fill_null(quotient, float(default))


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, default: float | None = None
) -> Column:
    """Return `numerator` as a percentage of `denominator`."""
    return safe_divide(as_column(numerator) * 100.0, denominator, default)


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division, truncating towards zero. The result stays exact beyond 2^53."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def clip(
    column: ColumnOrName, low: Column | float | None, high: Column | float | None
) -> Column:
    """Clip values to a range. Null values stay null and null bounds are ignored."""
    value = as_column(column)
    low = F.lit(low)
    high = F.lit(high)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def is_finite(column: ColumnOrName) -> Column:
    """Return true for finite values and false for null, NaN and infinities."""
    return is_true(F.abs(as_column(column)) < float("inf"))


def sigmoid(column: ColumnOrName) -> Column:
    """Apply the logistic function."""
    return 1 / (1 + F.exp(-as_column(column)))


def seeded_hash(seed: int, *keys: ColumnOrName) -> Column:
    """Return a deterministic 64-bit hash of the seed and keys."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *keys)


def seeded_uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Return a uniform value in [0, 1). Unlike `rand`, it is deterministic across repartitioning and task retries."""
    return F.shiftrightunsigned(seeded_hash(seed, *keys), 11) / float(2**53)


def record(**fields: Any) -> Column:
    """Build a struct from named columns and literals. Strings are treated as literals, not column names."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def explode_records(records: Iterable[Column]) -> Column:
    """Expand each input row into one output row per record."""
    return F.inline(F.array(*records))


def collect_by_rank(rank_col: str, value_col: str) -> Column:
    """Aggregate values into an array ordered by rank. Use only on groups already limited to their top N rows."""
    return F.sort_array(F.collect_list(F.struct(rank_col, value_col)))[value_col]


def explode_literals(values: Iterable) -> Column:
    """Expand each input row into one output row per literal value."""
    return F.explode(F.array(*[F.lit(value) for value in values]))
