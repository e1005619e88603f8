"""Every job with reference SQL must match that query's result and use scalable physical plans."""

import pytest

from tests.support.compare import assert_matches_sql, get_physical_plan
from viewmill.catalog import jobs, get_reference_sql
from viewmill.sources.storage import materialize, stage

JOBS_WITH_SQL = [
    pytest.param(name, marks=pytest.mark.job(name))
    for name, job in jobs().items()
    if get_reference_sql(job)
]

# Cross joins, nested loop joins and row-at-a-time Python UDFs.
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def with_plan_check(action):
    def wrapper(df, *args, **kwargs):
        plan = get_physical_plan(df)
        violations = [node for node in UNSCALABLE_NODES if node in plan]
        assert not violations, f"This step cannot scale:\n{plan}"
        return action(df, *args, **kwargs)

    return wrapper


@pytest.fixture(scope="module", autouse=True)
def every_step_is_checked(spark):
    """Check every plan that a job checkpoints, writes or collects, since the result's plan shows only the last step."""
    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(df_class, name, with_plan_check(getattr(df_class, name)))
        patch.setattr(df_class, "write", property(with_plan_check(df_class.write.fget)))
        yield


@pytest.mark.parametrize("store_step", [materialize, stage])
def test_detects_cross_join_in_materialized_step(spark, store_step):
    with pytest.raises(AssertionError, match="cannot scale"):
        store_step(spark.range(3).crossJoin(spark.range(3).toDF("other")))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(name, run, data_dir):
    assert run.rows
    assert_matches_sql(run.frame, get_reference_sql(jobs()[name]), data_dir, run.rows)
