"""User table exports that can be shared outside the data team."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import SEED, is_active
from viewmill.errors import DataValidationError
from viewmill.functions.columns import fill_null, seeded_hash
from viewmill.operators.drift import detect_categorical_drift
from viewmill.operators.frames import project, collect_aggregates
from viewmill.operators.privacy import (
    sample_synthetic_rows,
    find_leaked_rows,
    mask_columns,
)
from viewmill.operators.profiling import fingerprint
from viewmill.sources.files import read_csv, read_json, write_csv, write_json
from viewmill.sources.raw import load
from viewmill.sources.storage import materialize
from viewmill.sources.warehouse import Warehouse

PII_COLUMNS = ("name", "email", "language_pref")

# Sample plan and churn jointly to preserve per-plan churn rates.
SYNTHETIC_COLUMN_GROUPS = (("country",), ("plan", "churned"), ("signup_date",))

_SYLLABLES = [consonant + vowel for consonant in "bdklmnrstv" for vowel in "aeiou"]


def premium_user_export(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Export active Premium users as CSV and JSON, verify that both match when read back, and return the CSV rows."""
    store = Warehouse(spark, warehouse)
    users = load(spark, data_dir, "users").filter(
        is_active() & (F.col("plan") == "Premium")
    )
    export_df = users.select("user_id", "name", "country", "signup_date")
    csv_path = store.new_export("premium_users_csv")
    json_path = store.new_export("premium_users_json")
    write_csv(export_df, csv_path)
    write_json(export_df, json_path)

    csv_df = read_csv(spark, csv_path, export_df.schema)
    json_df = read_json(spark, json_path, export_df.schema)
    csv_fingerprint, json_fingerprint = (
        fingerprint(csv_df, []).union(fingerprint(json_df, [])).collect()
    )
    if csv_fingerprint != json_fingerprint:
        raise DataValidationError(
            f"{csv_path} and {json_path} do not hold the same rows"
        )
    store.report(
        "premium_user_export",
        {
            "rows": csv_fingerprint.row_count,
            "csv_path": csv_path,
            "json_path": json_path,
        },
    )
    return csv_df


def masked_user_copy(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    personal: Sequence[str] = PII_COLUMNS,
) -> DataFrame:
    """Publish a PII-masked user table for development. Email masking is deterministic, so joins still work."""
    return Warehouse(spark, warehouse).publish(
        "masked_users",
        mask_columns(load(spark, data_dir, "users"), "user_id", personal),
    )


def _generate_fake_word(seed: int, positions: range) -> Column:
    syllables = F.split(F.lit(" ".join(_SYLLABLES)), " ")
    syllable_indices = [
        F.pmod(
            seeded_hash(seed, "synthetic_id", F.lit(pos)), F.lit(len(_SYLLABLES))
        ).cast("int")
        for pos in positions
    ]
    return F.initcap(F.concat(*[F.get(syllables, index) for index in syllable_indices]))


def synthesize_users(users: DataFrame, seed: int = SEED) -> DataFrame:
    """Generate synthetic users matching the real row count and country, plan, churn and signup date distributions."""
    # Derive the email domain from a hash of all real addresses to avoid colliding with any of them.
    emails = users.select("email").distinct()
    digest = collect_aggregates(
        emails, digest=F.hex(fill_null(F.bit_xor(F.xxhash64("email")), 0))
    )["digest"]
    return project(
        sample_synthetic_rows(users, SYNTHETIC_COLUMN_GROUPS, "synthetic_id", seed),
        "synthetic_id",
        name=F.concat_ws(
            " ",
            _generate_fake_word(seed, range(3)),
            _generate_fake_word(seed, range(3, 7)),
        ),
        email=F.format_string(f"person%d@x{digest.lower()}.invalid", "synthetic_id"),
        country="country",
        plan="plan",
        signup_date="signup_date",
        churned="churned",
    )


def synthetic_users_export(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    seed: int = SEED,
) -> DataFrame:
    """Export synthetic users that preserve the real distributions, after checking that no real email leaks."""
    store = Warehouse(spark, warehouse)
    users = load(spark, data_dir, "users")
    synthetic_df = materialize(synthesize_users(users, seed))
    if leak_count := find_leaked_rows(synthetic_df, users, "email").count():
        raise DataValidationError(f"{leak_count} synthetic users have a real email")
    write_csv(synthetic_df, store.new_export("synthetic_users"))
    combined_df = users.unionByName(synthetic_df, allowMissingColumns=True)
    category_shares = detect_categorical_drift(
        combined_df, F.col("synthetic_id").isNotNull(), ["country", "plan", "churned"]
    )
    store.publish(
        "synthetic_user_shares",
        category_shares.withColumnsRenamed(
            {"baseline_share": "real_share", "current_share": "synthetic_share"}
        ),
    )
    return synthetic_df
