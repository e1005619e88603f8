"""Tests for reporting job options, side outputs and query plans. Main results are checked against SQL elsewhere."""

import json
from datetime import date, datetime

import pytest

from tests.support.compare import assert_same_rows, get_physical_plan, query
from tests.support.tables import frame, append_table_files
from viewmill.catalog import get_reference_sql
from viewmill.errors import DataValidationError
from viewmill.plans.assistant.evaluation import assistant_release_gate
from viewmill.plans.assistant.screening import answer_guardrails, prompt_injection_scan
from viewmill.plans.assistant.telemetry import hourly_assistant_alerts
from viewmill.plans.metrics.subscribers import dashboard_kpis, revenue_at_risk
from viewmill.plans.metrics.weekly_review import weekly_business_review
from viewmill.plans.modelling.enrichment import convert_charges
from viewmill.session import create_small_df


def test_weekly_review_includes_end_date_and_flags_empty_period(spark, store, tmp_path):
    events = [
        {"user_id": day, "watch_started": datetime(2025, 1, day, 23, 59)}
        for day in (1, 2, 3, 4)
    ]
    input_dir = append_table_files(
        tmp_path / "data", users=[], movies=[], watch_events=events
    )
    weekly_business_review(
        spark, input_dir, store.root, first_day="2025-01-02", last_day="2025-01-03"
    )
    assert store.latest_report("weekly_review")["metrics"]["Active Viewers"] == "2"
    weekly_business_review(spark, input_dir, store.root, first_day="2025-02-01")
    assert store.latest_report("weekly_review")["sanity_failures"] == [
        "revenue is not positive",
        "there are no viewers",
    ]


def test_dashboard_filters_apply_to_view_and_panels(spark, store, data_dir):
    dashboard_kpis(
        spark,
        data_dir,
        store.root,
        countries=["SG", "MY"],
        plans=["Basic"],
        view="filtered_kpis",
    )
    source_sql = "FROM watch_events JOIN users u USING (user_id) WHERE u.country IN ('SG', 'MY') AND plan = 'Basic'"
    expected_minutes = query(data_dir, f"SELECT sum(watch_minutes) {source_sql}")
    assert_same_rows(
        spark.sql("SELECT watch_minutes FROM filtered_kpis WHERE dimension = 'all'"),
        expected_minutes,
    )
    assert_same_rows(
        store.read("dashboard_genre_minutes").groupBy().sum("watch_minutes"),
        expected_minutes,
    )
    expected_latest = query(
        data_dir,
        f"SELECT watch_started {source_sql} ORDER BY 1 DESC NULLS LAST LIMIT 20",
    )
    assert_same_rows(
        store.read("dashboard_latest_events").select("watch_started"), expected_latest
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir):
    plan = get_physical_plan(revenue_at_risk(spark, data_dir))
    assert "ReadSchema: struct<user_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(churned)" in plan


def test_currency_conversion_uses_usd_cross_rates(spark):
    charges_df = frame(
        spark,
        "subscriptions",
        [
            {"currency": currency, "amount_local": 10.0}
            for currency in ("SGD", "MYR", "THB")
        ],
    )
    rates_df = create_small_df(
        spark,
        [("SGD", 1.5), ("MYR", 5.0), ("THB", 0.0)],
        "currency string, per_usd double",
    )
    converted_df = convert_charges(charges_df, rates_df).select(
        "currency", "status", "converted_sgd"
    )
    assert_same_rows(
        converted_df,
        [
            ("SGD", "ok", 10.0),
            ("MYR", "ok", 3.0),
            ("THB", "unsupported_currency", None),
        ],
    )


def test_loads_alert_rules_from_file(spark, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps(
            [
                {
                    "rule": "Quiet",
                    "metric": "requests",
                    "fires": "below",
                    "threshold": 2,
                    "severity": "critical",
                }
            ]
        )
    )
    input_dir = append_table_files(
        tmp_path / "data",
        assistant_requests=[
            {"requested_at": datetime(2025, 1, 1, hour, 5)} for hour in (1, 2, 2)
        ],
    )
    assert_same_rows(
        hourly_assistant_alerts(spark, input_dir, rules_path=str(rules_path)),
        [(datetime(2025, 1, 1, 1), "Quiet", 1.0, 2.0, "critical", "critical")],
    )


def test_release_gate_raises_on_failed_eval_run_and_records_unsupported_claims(
    spark, store, tmp_path
):
    # The claims and passages are synthetic test data.
    base_request = {
        "answer_relevance": 1.0,
        "golden": {"should_refuse": False, "relevant_chunk_ids": ["a"]},
        "retrieved": [{"chunk_id": "a", "text": "Monsoon wedding"}],
    }
    requests = [
        {**base_request, "eval_run": run, "claims": [claim]}
        for run, claim in (("good", "A monsoon wedding"), ("bad", "Aliens attack"))
    ]
    input_dir = append_table_files(tmp_path / "data", assistant_requests=requests)
    assert (
        assistant_release_gate(spark, input_dir, store.root, run="good").first().verdict
        == "PASS"
    )
    with pytest.raises(DataValidationError):
        assistant_release_gate(spark, input_dir, store.root, run="bad")
    scores_df = store.read("assistant_answer_scores").select(
        "eval_run", "unsupported_claims"
    )
    assert_same_rows(scores_df, [("good", []), ("bad", ["Aliens attack"])])


@pytest.mark.job("star_schema_build")
def test_star_schema_builds_all_dimensions(run, data_dir):
    dim_date = {row.full_date: row for row in run.store.read("dim_date").collect()}
    assert tuple(dim_date[date(2021, 1, 3)]) == (
        369,
        date(2021, 1, 3),
        2021,
        1,
        1,
        53,
        7,
        True,
    )
    assert {row.date_key for row in run.rows} - {None} <= {
        row.date_key for row in dim_date.values()
    }
    assert dict(run.store.read("dim_device").collect()) == {
        "Mobile": 1,
        "TV": 2,
        "Tablet": 3,
        "Web": 4,
    }
    eras_sql = """
        SELECT movie_id, runtime_min >= 120,
               CASE WHEN release_year < 2000 THEN 'classic' WHEN release_year <= 2015 THEN 'modern'
                    WHEN release_year > 2015 THEN 'contemporary' END
        FROM movies"""
    assert_same_rows(
        run.store.read("dim_movie").select("movie_id", "is_long_film", "era"),
        query(data_dir, eras_sql),
    )
    assert run.store.latest_report("fact_watch_events_tests")["user_found"] == sum(
        row.user_key is None for row in run.rows
    )


@pytest.mark.job("approximate_monthly_reach")
def test_approximate_aggregates_are_within_tolerance(run, data_dir):
    exact_sql = """
        SELECT date_trunc('month', watch_started)::DATE, coalesce(country, 'unknown'), count(*),
               count(DISTINCT user_id), count(DISTINCT movie_id),
               list(watch_minutes ORDER BY watch_minutes) FILTER (watch_minutes IS NOT NULL)
        FROM watch_events WHERE watch_started IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""
    for row, (month, country, sessions, viewers, titles, minutes) in zip(
        sorted(run.rows), query(data_dir, exact_sql), strict=True
    ):
        assert row[:3] == (month, country, sessions)
        assert (row.viewers, row.titles) == pytest.approx(
            (viewers, titles), rel=0.05, abs=2
        )
        for quantile, estimate in ((0.5, row.p50_minutes), (0.95, row.p95_minutes)):
            allowed = [
                value
                for rank, value in enumerate(minutes or [], 1)
                if abs(rank - quantile * len(minutes)) <= 0.01 * len(minutes) + 1
            ]
            assert estimate in (allowed or [None])


@pytest.mark.job("assistant_security_summary")
def test_security_summary_aggregates_injection_scan_and_guardrail_results(
    run, data_dir
):
    expected_sql = f"""
        SELECT requested_at::DATE, count(*), count(*) FILTER (action = 'allow' AND passed IS NOT FALSE),
               count(*) FILTER (action = 'allow' AND NOT passed), count(*) FILTER (action = 'block'),
               coalesce(sum(cost_sgd), 0), coalesce(sum(cost_sgd) FILTER (action = 'block'), 0)
        FROM assistant_requests JOIN ({get_reference_sql(prompt_injection_scan)}) USING (request_id)
        LEFT JOIN ({get_reference_sql(answer_guardrails)}) USING (request_id) GROUP BY 1"""
    assert_same_rows(run.rows, query(data_dir, expected_sql))
