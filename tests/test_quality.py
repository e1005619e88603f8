"""Check that data quality gates accept valid data, reject invalid data and report their results."""

import json
from datetime import date

import pandas as pd
import pytest

from tests.support.compare import assert_same_rows, query
from tests.support.tables import frame, read_dataset_rows, append_table_files
from viewmill.errors import DataValidationError
from viewmill.operators.contracts import (
    check_type_conformance,
    validate_against_contract,
)
from viewmill.operators.privacy import find_leaked_rows, mask_columns
from viewmill.operators.profiling import fingerprint
from viewmill.plans.governance.training_data import validate_promotion, write_manifest
from viewmill.plans.governance.user_exports import synthesize_users
from viewmill.plans.metrics.subscribers import revenue_at_risk
from viewmill.plans.quality.feature_monitoring import feature_batch_checkpoint
from viewmill.plans.quality.feeds import order_schema_conformance
from viewmill.plans.quality.gates import validated_user_load, warehouse_readiness_gate
from viewmill.session import create_small_df
from viewmill.sources.files import read_csv

VALID_USER = {
    "user_id": 1,
    "country": "SG",
    "plan": "Basic",
    "churned": False,
    "signup_date": date(2025, 1, 1),
}
VALID_WATCH_EVENT = {"user_id": 1, "watch_minutes": 10}


def test_readiness_gate_blocks_reports_until_all_checks_run_and_pass(
    spark, store, tmp_path
):
    input_dir = append_table_files(
        tmp_path / "data", users=[VALID_USER], watch_events=[VALID_WATCH_EVENT]
    )
    reports = {"risk": revenue_at_risk}
    with pytest.raises(DataValidationError):
        warehouse_readiness_gate(
            spark, input_dir, store.root, reports=reports, strict=True
        )
    assert store.latest_report("warehouse_readiness") == {
        "verdict": "HELD",
        "failed_checks": ["amount_present"],
    }
    assert not store.table("risk").exists()

    append_table_files(tmp_path / "data", subscriptions=[{"amount_sgd": 1.0}])
    assert (
        warehouse_readiness_gate(
            spark, input_dir, store.root, reports=reports, strict=True
        )
        .first()
        .verdict
        == "SERVING"
    )
    assert store.read("risk").count() == 1


def test_user_load_allows_minor_failures_and_preserves_table_on_invalid_extract(
    spark, store, tmp_path
):
    results_df = validated_user_load(
        spark,
        append_table_files(tmp_path / "good", users=[VALID_USER]),
        store.root,
        strict=True,
    )
    assert [row.expectation for row in results_df.collect() if not row.passed] == [
        "email_present"
    ]
    with pytest.raises(DataValidationError):
        validated_user_load(
            spark,
            append_table_files(
                tmp_path / "bad", users=[{**VALID_USER, "plan": "Gold"}]
            ),
            store.root,
            strict=True,
        )
    assert store.read("validated_users").first().plan == "Basic"


def test_feature_checkpoint_loads_suite_from_file(spark, store, tmp_path):
    suite_path = tmp_path / "suite.json"
    suite_path.write_text(
        json.dumps(
            [
                {
                    "name": "watches_a_lot",
                    "kind": "between",
                    "column": "watch_minutes_avg",
                    "min": 60,
                }
            ]
        )
    )
    input_dir = append_table_files(
        tmp_path / "data",
        users=[VALID_USER],
        watch_events=[VALID_WATCH_EVENT],
        support_tickets=[],
    )
    with pytest.raises(DataValidationError):
        feature_batch_checkpoint(
            spark, input_dir, store.root, suite_path=str(suite_path), strict=True
        )
    assert store.latest_report("feature_checkpoint")["failures"] == {"watches_a_lot": 1}


def test_missing_fields_and_type_mismatches_fail_validation(spark):
    df = create_small_df(spark, [("1", 1)], "id string, seq int")
    contract = {
        "fields": {"id": {"type": "int", "unique": True}, "day": {"type": "date"}}
    }
    expected = [
        ("id", "wrong_type", 1, "fail"),
        ("day", "missing_field", 1, "fail"),
        ("seq", "extra_field", 0, "info"),
    ]
    assert_same_rows(validate_against_contract(df, contract), expected)
    assert (
        not check_type_conformance(df.limit(0), {"id": "bigint", "day": "date"}, "seq")
        .first()
        .table_conforms
    )


def test_typed_orders_are_written_only_if_they_conform_to_schema(
    spark, store, tmp_path
):
    order_schema_conformance(
        spark,
        append_table_files(
            tmp_path / "bad", order_feed=[{"seq": 1, "order_id": "1.5"}]
        ),
        store.root,
    )
    assert not store.table("typed_order_feed").exists()
    order_schema_conformance(
        spark,
        append_table_files(
            tmp_path / "good",
            order_feed=[{"seq": 1, "order_id": " 7", "amount_local": "1e2"}],
        ),
        store.root,
    )
    assert_same_rows(
        store.read("typed_order_feed").select("order_id", "user_id", "amount_local"),
        [(7, None, 100.0)],
    )


def test_fingerprint_depends_on_content_and_ignores_row_order(spark):
    versions = {
        "original": [("ab", "c", None, 1), ("d", "e", 5, 6)],
        "reordered": [("d", "e", 5, 6), ("ab", "c", None, 1)],
        "null to zero": [("ab", "c", 0, 1), ("d", "e", 5, 6)],
        "text moved": [("a", "bc", None, 1), ("d", "e", 5, 6)],
        "value moved": [("ab", "c", 1, None), ("d", "e", 5, 6)],
        "rows swap a value": [("ab", "c", None, 6), ("d", "e", 5, 1)],
        "row added twice": [("ab", "c", None, 1), *[("d", "e", 5, 6)] * 3],
    }
    digests = {
        name: fingerprint(
            create_small_df(spark, rows, "a string, b string, c int, d int"), []
        )
        .first()
        .fingerprint
        for name, rows in versions.items()
    }
    assert digests.pop("reordered") == digests["original"]
    assert len(set(digests.values())) == len(digests)


def test_promotion_requires_unchanged_data_and_min_auc(spark, store):
    rows = [{"user_id": 1, "country": "SG"}, {"user_id": 2, "country": "MY"}]
    samples_df = frame(spark, "churn_samples", rows)
    write_manifest(samples_df, store, test_auc=0.8)
    validate_promotion(samples_df, store)
    with pytest.raises(DataValidationError, match="changed for MY, TH$"):
        validate_promotion(
            frame(spark, "churn_samples", [rows[0], {"user_id": 2, "country": "TH"}]),
            store,
        )
    with pytest.raises(DataValidationError, match="AUC"):
        validate_promotion(samples_df, store, min_auc=0.9)


def test_leak_detection_is_case_insensitive_and_masking_rejects_unknown_columns(spark):
    # The email addresses are synthetic test data.
    source_df, released_df = (
        create_small_df(spark, zip(emails), "email string")
        for emails in ([" A@b.test", None], ["a@B.test", "c@d.test", None])
    )
    assert_same_rows(find_leaked_rows(released_df, source_df, "email"), [("a@B.test",)])
    with pytest.raises(ValueError, match="e_mail"):
        mask_columns(source_df, "email", ["e_mail"])


@pytest.mark.job("synthetic_users_export")
def test_synthetic_users_preserve_distributions_without_leaking_pii(
    spark, run, data_dir
):
    users = read_dataset_rows(data_dir, "users")
    real, synthetic = pd.DataFrame(users), run.table
    assert sorted(synthetic.synthetic_id) == list(range(1, len(real) + 1))
    assert (
        synthetic.email.is_unique
        and synthetic.name.notna().all()
        and not set(synthetic.email) & set(real.email)
    )
    for columns in (["country"], ["plan", "churned"], ["signup_date"]):
        distributions = [
            pdf[columns].astype(str).value_counts(normalize=True)
            for pdf in (real, synthetic)
        ]
        assert set(distributions[1].index) <= set(distributions[0].index)
        assert (
            distributions[0]
            .sub(distributions[1], fill_value=0)
            .sort_index()
            .cumsum()
            .abs()
            .max()
            < 0.02
        )
    assert_same_rows(
        read_csv(spark, run.store.latest_export("synthetic_users"), run.frame.schema),
        run.rows,
    )
    assert run.store.read("synthetic_user_shares").where("flagged").isEmpty()
    assert_same_rows(synthesize_users(frame(spark, "users", users[::-1])), run.rows)


@pytest.mark.job("training_data_fingerprint")
def test_fingerprint_is_unique_per_country(run, data_dir):
    assert_same_rows(
        [row[:2] for row in run.rows],
        query(data_dir, "SELECT country, count(*) FROM churn_samples GROUP BY 1"),
    )
    assert run.table.fingerprint.is_unique
