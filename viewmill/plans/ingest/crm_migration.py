"""Migrate legacy CRM contacts, extracting structured fields from free-text notes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.columns import sum_columns, first_matching_label
from viewmill.functions.text import (
    find_all,
    find_first,
    extract_first_date,
    normalise_whitespace,
    title_case,
)
from viewmill.operators.frames import count_labels, project, repartition_small_scan
from viewmill.operators.ordering import first_per_group
from viewmill.session import run_concurrently
from viewmill.sources.raw import load
from viewmill.sources.storage import materialize
from viewmill.sources.warehouse import Warehouse

# Patterns for extracting plans, INR amounts and dates from the notes. Date formats are tried in order.
PLAN_PATTERN = r"(?Ui)\b(premium|basic|free)\b"
AMOUNT_PATTERN = r"(?U)\b([0-9]{2,5}) ?(?:INR|inr)\b"
DATE_FORMATS = (
    (r"(?U)\b([0-9]{2}/[0-9]{2}/[0-9]{4})\b", "dd/MM/yyyy"),
    (r"(?U)\b([0-9]{4}-[0-9]{2}-[0-9]{2})\b", "yyyy-MM-dd"),
    (r"(?U)\b([A-Z][a-z]{2} [0-9]{1,2} [0-9]{4})\b", "MMM d yyyy"),
)

NOTE_FIELDS = ("plan", "amount_inr", "signed_date")
QUARANTINE_REASONS = ("no_email", "no_fields")


def parse_contacts(raw_contacts: DataFrame) -> DataFrame:
    """Clean each contact, extract fields from its notes and assign an `outcome`.

    Valid rows are deduplicated by email, keeping the row with the most extracted fields and breaking ties by lowest ID.
    """
    cleaned_df = project(
        repartition_small_scan(raw_contacts, "id"),
        "id",
        email=F.lower(normalise_whitespace("email")),
        name=title_case(normalise_whitespace("name")),
        notes=normalise_whitespace("notes"),
    )
    parsed_df = materialize(
        project(
            cleaned_df,
            "*",
            plan=F.initcap(find_first("notes", PLAN_PATTERN)),
            amount_inr=find_first("notes", AMOUNT_PATTERN).cast("int"),
            signed_date=extract_first_date("notes", DATE_FORMATS),
        )
    )
    field_count = sum_columns(
        F.col(name).isNotNull().cast("int") for name in NOTE_FIELDS
    )
    quarantine_reason = first_matching_label(
        {"no_email": ~F.col("email").contains("@"), "no_fields": field_count == 0}
    )
    deduplicated_df = first_per_group(
        parsed_df.filter(quarantine_reason.isNull()),
        ["email"],
        [field_count.desc(), "id"],
    )
    flagged_df = parsed_df.join(
        project(deduplicated_df, "id", winner=F.lit("kept")), "id", "left"
    )
    return flagged_df.select(
        "id",
        F.coalesce(quarantine_reason, "winner", F.lit("duplicate")).alias("outcome"),
        "email",
        "name",
        *NOTE_FIELDS,
        "notes",
    )


def migrate_contacts(raw_contacts: DataFrame, store: Warehouse) -> DataFrame:
    """Publish deduplicated contacts, an inverted index of their notes, quarantined rows and reconciliation counts."""
    contacts = materialize(parse_contacts(raw_contacts))
    deduplicated_df = contacts.filter(F.col("outcome") == "kept").drop("outcome")
    quarantined_df = project(
        contacts.filter(F.col("outcome").isin(*QUARANTINE_REASONS)),
        "id",
        reason="outcome",
    )
    outputs = {
        "contacts": deduplicated_df,
        "quarantined_contacts": raw_contacts.join(quarantined_df, "id"),
        "contact_words": project(
            deduplicated_df,
            word=F.explode(F.array_distinct(find_all(F.lower("notes"), r"(?U)\w+"))),
            id="id",
        ),
    }
    run_concurrently(
        store.spark, [partial(store.publish, name, df) for name, df in outputs.items()]
    )
    counts = count_labels(
        contacts,
        "outcome",
        ["kept", "duplicate", *QUARANTINE_REASONS],
        total="ingested",
    )
    store.report(
        "contact_migration",
        {**counts, "quarantined": sum(counts[reason] for reason in QUARANTINE_REASONS)},
    )
    return contacts.drop("notes")


def legacy_crm_migration(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Migrate the legacy CRM export to one structured record per email and return the outcome of every input row."""
    return migrate_contacts(
        load(spark, data_dir, "legacy_contacts"), Warehouse(spark, warehouse)
    )
