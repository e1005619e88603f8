"""Check that distributed prefix scans match built-in window functions, including for groups spanning many blocks."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, get_physical_plan
from viewmill.operators.missing import with_filled_values
from viewmill.operators.ordering import (
    ntile_from_position,
    top_k_per_group,
    with_preceding_max,
    with_row_number,
    with_running_totals,
)
from viewmill.operators.quantiles import outlier_fences, quantiles
from viewmill.operators.series import with_ewma
from viewmill.operators.timeline import throttle_events, with_trailing_sum
from viewmill.session import create_small_df

pytestmark = pytest.mark.usefixtures("many_blocks")


def in_order():
    return Window.partitionBy("key").orderBy("id")


@pytest.fixture(scope="module")
def records():
    rng = random.Random(1)
    keys = ["hot"] * 12 + ["a", "z", None]
    # The long run of nulls produces all-null blocks, which have no value of their own to propagate.
    return [
        (
            index,
            rng.choice(keys),
            None if 60 < index < 240 or rng.random() < 0.3 else rng.randint(-9, 99),
        )
        for index in range(300)
    ]


@pytest.fixture
def rows(spark, records):
    return create_small_df(spark, records, "id int, key string, value int")


def test_row_number_and_ntile(rows):
    actual = with_row_number(rows, ["key"], ["id"], "place", "size").select(
        "id", "place", ntile_from_position("place", "size", 7)
    )
    assert_same_rows(
        actual,
        rows.select("id", F.row_number().over(in_order()), F.ntile(7).over(in_order())),
    )


def test_running_totals(rows):
    amount = F.coalesce("value", F.lit(0))
    expected = rows.select(
        "*",
        F.sum(amount).over(in_order()),
        F.sum(amount).over(Window.partitionBy("key")),
    )
    assert_same_rows(
        with_running_totals(rows, ["key"], ["id"], so_far="value"), expected
    )


def test_preceding_max(rows):
    expected = rows.select(
        "*", F.max("value").over(in_order().rowsBetween(Window.unboundedPreceding, -1))
    )
    assert_same_rows(
        with_preceding_max(rows, ["key"], ["id"], "value", "largest"), expected
    )


def test_fills_propagate_across_all_null_blocks(rows, records):
    actual = (
        with_filled_values(rows, ["key"], ["id"], "value").toPandas().sort_values("id")
    )
    groups = pd.DataFrame(records, columns=rows.columns).groupby("key", dropna=False)[
        "value"
    ]
    np.testing.assert_allclose(actual["forward_fill"], groups.ffill())
    np.testing.assert_allclose(actual["backward_fill"], groups.bfill())
    np.testing.assert_allclose(
        actual["interpolated"], groups.transform(pd.Series.interpolate), atol=1e-9
    )


def test_quantiles_are_exact(rows, records):
    probabilities = {
        "low": 0.0,
        "third": 1 / 3,
        "median": 0.5,
        "tail": 0.99,
        "high": 1.0,
    }
    expected = [
        (
            key,
            *np.quantile(
                [value for _, k, value in records if k == key and value is not None],
                list(probabilities.values()),
            ),
        )
        for key in ("hot", "a", "z", None)
    ]
    assert_same_rows(quantiles(rows, ["key"], "value", **probabilities), expected)


def test_outlier_fences(spark):
    df = create_small_df(spark, zip([12, 14, 15, 13, 16, 14, 15, 95, 13, 14]), "x int")
    assert outlier_fences(df, "x") == (10.625, 17.625)
    assert outlier_fences(df.limit(0), "x") == (None, None)


def test_top_k_applies_partial_limit_before_shuffle(rows):
    plan = get_physical_plan(top_k_per_group(rows, ["key"], ["id"], 2, "rank"))
    assert plan.index("Exchange") < plan.index("Partial")


@pytest.fixture(scope="module")
def timelines():
    rng = random.Random(2)
    hot_key_events = [
        ("busy", time)
        for time in rng.sample(range(-9000, 9000), 4000)
        if not 2000 < time < 2700
    ]
    return hot_key_events + [
        (key, rng.randrange(200)) for key in "abc" for _ in range(15)
    ]


@pytest.mark.parametrize("times_per_task", [10_000, 40])
def test_throttling_matches_sequential_scan_with_and_without_key_splitting(
    spark, timelines, times_per_task
):
    expected = []
    for key, time in sorted(timelines):
        if not expected or expected[-1][0] != key or time >= expected[-1][1] + 11:
            expected.append((key, time))
    df = create_small_df(spark, timelines, "key string, time bigint")
    assert_same_rows(throttle_events(df, "key", "time", 11, times_per_task), expected)


def test_trailing_sum_spans_time_buckets(spark, timelines):
    df = create_small_df(spark, timelines, "key string, time bigint").withColumn(
        "amount", F.col("time") % 5
    )
    expected = df.select(
        "*",
        F.sum("amount").over(
            Window.partitionBy("key").orderBy("time").rangeBetween(-19, 0)
        ),
    )
    assert_same_rows(
        with_trailing_sum(df, "key", "time", "amount", 20, "recent"), expected
    )


@pytest.mark.parametrize("span", [7, 200_000])
def test_ewma_of_long_series_matches_sequential_recurrence(spark, many_blocks, span):
    rng = random.Random(4)
    decay = 1 - 2 / (span + 1)
    expected = []
    for series, length in ((None, 3), ("long", 100_000), ("short", 50)):
        total = weight = 0.0
        for step in range(length):
            value = rng.randrange(1000) if step % 11 else None
            if value is not None:
                total = total * decay + value
                weight = weight * decay + 1
            expected.append((series, step, value, total / weight if weight else None))
    df = create_small_df(
        spark, [row[:3] for row in expected[::-1]], "series string, step int, value int"
    )
    assert_same_rows(
        with_ewma(df, ["series"], ["step"], "value", span, "mean"), expected
    )
