"""Tests for joins, row-level changes, expectations and graph reachability."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, get_physical_plan
from viewmill.errors import DataValidationError
from viewmill.operators.changes import (
    add_column,
    apply_change_log,
    delete_where,
    update_where,
)
from viewmill.operators.expectations import Expectation, count_violations
from viewmill.operators.graph import shortest_paths
from viewmill.operators.joins import (
    lookup_join,
    outer_join_with_presence,
    validated_join,
)
from viewmill.operators.missing import drop_sparse_columns, nan_to_null
from viewmill.session import create_small_df

FORCE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_aqe_splits_skewed_key_for_lookup_join_but_not_plain_join(spark):
    session = spark.newSession()
    for name, value in FORCE_SKEW_JOIN_CONF.items():
        session.conf.set(name, value)
    df = session.range(0, 20_000, numPartitions=4).withColumn(
        "key", F.when(F.col("id") % 20 == 0, F.col("id")).otherwise(1)
    )
    counts_df = df.groupBy("key").count()
    for joined_df, is_split in (
        (lookup_join(df, counts_df, "key"), True),
        (df.join(counts_df, "key", "left"), False),
    ):
        assert len(joined_df.collect()) == 20_000
        assert ("skew=true" in get_physical_plan(joined_df)) == is_split


def test_null_safe_key_matching_is_opt_in(spark):
    df = create_small_df(spark, [(1,), (None,)], "key int")
    lookup_df = create_small_df(spark, [(1, "a"), (None, "b")], "key int, label string")
    assert_same_rows(lookup_join(df, lookup_df, "key"), [(1, "a"), (None, None)])
    assert_same_rows(
        lookup_join(df, lookup_df, "key", match_nulls=True), [(1, "a"), (None, "b")]
    )
    assert_same_rows(
        outer_join_with_presence(df, lookup_df, ["key"]),
        [(1, "a", "both"), (None, None, "left_only"), (None, "b", "right_only")],
    )


def test_validated_join_enforces_cardinality(spark):
    duplicate_keys_df = create_small_df(spark, zip([1, 1, 2]), "key int")
    unique_keys_df = create_small_df(spark, zip([1, 2]), "key int")
    assert (
        validated_join(duplicate_keys_df, unique_keys_df, ["key"], "m:1").count() == 3
    )
    with pytest.raises(DataValidationError, match="right side"):
        validated_join(unique_keys_df, duplicate_keys_df, ["key"], "m:1")


def test_update_delete_and_add_column_follow_sql_semantics(spark):
    df = create_small_df(spark, [(1, 2), (None, 3), (9, 9)], "a int, b int")
    swapped_df = update_where(df, F.col("a") < 5, {"a": F.col("b"), "b": F.col("a")})
    actual = add_column(
        add_column(delete_where(swapped_df, F.col("a") > 5), "c", "new"), "c", "ignored"
    )
    assert_same_rows(actual, [(2, 1, "new"), (None, 3, "new")])


def test_apply_change_log_matches_sequential_replay(spark):
    rng = random.Random(4)
    operations = ["insert", "update", "update", "update", "delete", "merge"]
    log = [
        (
            seq,
            rng.choice(operations),
            rng.choice([0, rng.randrange(150)]),
            *rng.choices([None, seq], k=2),
            rng.sample("abc", rng.randrange(3)),
        )
        for seq in range(1500)
    ]
    expected = {}
    for seq, operation, key, a, b, changed_columns in log:
        old_a, old_b, _ = expected.get(key, (None, None, None))
        if operation == "delete":
            expected.pop(key, None)
        elif operation == "insert":
            expected[key] = (a, b, seq)
        elif operation == "update":
            expected[key] = (
                a if "a" in changed_columns else old_a,
                b if "b" in changed_columns else old_b,
                seq,
            )
    log_df = create_small_df(
        spark,
        log,
        "seq bigint, op string, key int, a int, b int, changed array<string>",
    )
    snapshot_df = apply_change_log(
        None, log_df.filter(F.col("seq") < 1000), "key", ["a", "b"]
    )
    final_df = apply_change_log(
        snapshot_df, log_df.filter(F.col("seq") >= 1000), "key", ["a", "b"]
    )
    assert_same_rows(final_df, [(key, *row) for key, row in expected.items()])


def test_nan_counts_as_missing(spark):
    df = nan_to_null(
        create_small_df(
            spark,
            [(1, float("nan"), None), (2, 1.0, None)],
            "full int, half double, empty string",
        )
    )
    assert drop_sparse_columns(df).columns == ["full"]
    assert drop_sparse_columns(df, 0.5).columns == ["full", "half"]


def test_counts_violations_for_each_expectation_kind(spark):
    df = create_small_df(
        spark, [(1, 0), (1, 1), (1, None), (None, 2), (7, 2)], "a int, b int"
    )
    expected = {
        Expectation("not_null", "not_null", "a"): 1,
        Expectation("unique", "unique", "a"): 2,
        Expectation("in_set", "in_set", "a", (1,)): 1,
        Expectation("in_set_strictly", "in_set", "a", (1,), nulls="fail"): 2,
        Expectation("between", "between", "b", min=1, max=2): 1,
        Expectation("greater", "greater_than", "a", other="b"): 1,
        Expectation("condition", "satisfies", condition="a + b < 9"): 1,
        Expectation("enough_rows", "row_count", min=6): 1,
        Expectation("columns", "columns", values=("b", "a")): 1,
    }
    assert count_violations(df, list(expected)) == {
        rule.name: count for rule, count in expected.items()
    }
    with pytest.raises(ValueError, match="kind"):
        Expectation("typo", "not_nul", "a")


def test_shortest_paths_match_bfs_on_chain_and_dense_subgraph(spark):
    rng = random.Random(3)
    edges = (
        [(node, node + 1) for node in range(12)]
        + [(rng.randrange(12, 60), rng.randrange(12, 60)) for _ in range(400)]
        + [(5, 5)]
    )
    expected = []
    for start in {source for source, _ in edges}:
        visited, frontier, hops = set(), {start}, 0
        while (
            frontier := {target for source, target in edges if source in frontier}
            - visited
        ):
            visited, hops = visited | frontier, hops + 1
            expected += [(start, node, hops) for node in frontier]
    assert_same_rows(
        shortest_paths(
            create_small_df(spark, [*edges, (None, 1)], "a int, b int"), "a", "b"
        ),
        expected,
    )


def test_shortest_paths_with_hub_split_across_tasks(spark):
    edges = [(node, 0) for node in range(1, 30)] + [(0, -node) for node in range(1, 30)]
    expected = [(*edge, 1) for edge in edges] + [
        (start, -end, 2) for start in range(1, 30) for end in range(1, 30)
    ]
    assert_same_rows(
        shortest_paths(
            create_small_df(spark, edges, "a int, b int"), "a", "b", paths_per_task=100
        ),
        expected,
    )
