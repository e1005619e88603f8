"""Order ingestion from the untyped CSV export and the order system's change data capture (CDC) log."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import CURRENCIES, PLANS
from viewmill.errors import DataValidationError
from viewmill.functions.columns import (
    first_matching_label,
    is_one_of,
    is_true,
    all_not_null,
)
from viewmill.functions.text import ASCII_WHITESPACE, cast_strict, strip
from viewmill.operators.changes import (
    apply_change_log,
    is_applicable_change,
    get_unlogged_rows,
)
from viewmill.operators.frames import named, collect_aggregates
from viewmill.sources.files import read_csv, write_csv, write_json
from viewmill.sources.raw import load
from viewmill.sources.storage import materialize
from viewmill.sources.warehouse import Warehouse

EXPORT_SCHEMA = "seq bigint, order_id string, user_id string, plan string, currency string, amount_local string"
ORDER_COLUMNS = ("user_id", "plan", "currency", "amount_local", "status")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportLoadResult:
    """Per-row validation outcomes for an export, with clean and rejected row counts."""

    outcomes: DataFrame
    clean_rows: int
    rejected_rows: int


def parse_orders(raw_orders: DataFrame) -> DataFrame:
    """Add `reason`, the first failed validation check, and `order`, a struct of typed values for valid rows."""
    typed_orders = raw_orders.withColumn(
        "order",
        F.struct(
            *named(
                order_id=cast_strict("order_id", "bigint"),
                user_id=cast_strict("user_id", "bigint"),
                plan=strip("plan", ASCII_WHITESPACE),
                currency=F.upper(strip("currency", ASCII_WHITESPACE)),
                amount_local=cast_strict("amount_local", "double"),
            )
        ),
    )
    reason = first_matching_label(
        {
            "bad_id": ~all_not_null("order.order_id", "order.user_id"),
            "bad_plan": ~is_one_of("order.plan", PLANS),
            "bad_currency": ~is_one_of("order.currency", CURRENCIES),
            "bad_amount": ~is_true(F.col("order.amount_local") >= 0),
        }
    )
    return typed_orders.withColumn("reason", reason).withColumn(
        "order", F.when(F.col("reason").isNull(), F.col("order"))
    )


def load_order_export(
    spark: SparkSession, export_path: str, clean_path: str, rejected_path: str
) -> ExportLoadResult:
    """Validate a CSV export, writing typed orders to CSV and rejected rows (raw values and reason) to JSON."""
    parsed_orders = materialize(
        parse_orders(read_csv(spark, export_path, EXPORT_SCHEMA))
    )
    is_clean = F.col("reason").isNull()
    write_csv(parsed_orders.filter(is_clean).select("seq", "order.*"), clean_path)
    write_json(parsed_orders.filter(~is_clean).drop("order"), rejected_path)
    clean_rows, rejected_rows = collect_aggregates(
        parsed_orders, clean=F.count_if(is_clean), rejected=F.count_if(~is_clean)
    ).values()
    _log.info(
        "%s: %d clean and %d rejected orders", export_path, clean_rows, rejected_rows
    )
    return ExportLoadResult(
        parsed_orders.select("seq", "reason", "order.*"), clean_rows, rejected_rows
    )


def merge_order_changes(
    change_log: DataFrame, store: Warehouse, *, strict: bool = False
) -> DataFrame:
    """Merge pending change log entries into the orders table and return its contents.

    The table checkpoints the last processed sequence number, so replayed entries are skipped and cannot restore
    a deleted order. Entries with a missing order ID or an unknown operation are quarantined. With `strict`, they
    raise `DataValidationError` instead.
    """
    orders_table = store.table("orders")
    quarantine_table = store.table("unapplied_order_changes")
    last_applied_seq = orders_table.properties.get("applied_through")
    pending_changes = (
        change_log
        if last_applied_seq is None
        else change_log.filter(F.col("seq") > last_applied_seq)
    )
    is_applicable = is_applicable_change("order_id")
    batch_stats = collect_aggregates(
        pending_changes, last_seq=F.max("seq"), unusable=F.count_if(~is_applicable)
    )
    if strict and batch_stats["unusable"]:
        raise DataValidationError(
            f"{batch_stats['unusable']} entries of the change log cannot be applied"
        )
    if batch_stats["last_seq"] is not None or not orders_table.exists():
        quarantine_table.append(
            get_unlogged_rows(
                pending_changes.filter(~is_applicable),
                quarantine_table.read(like=change_log),
                ["seq"],
            )
        )
        orders_table.merge(
            pending_changes.filter(is_applicable).select("order_id"),
            lambda existing_orders: apply_change_log(
                existing_orders, pending_changes, "order_id", ORDER_COLUMNS
            ),
            properties={"applied_through": batch_stats["last_seq"]},
        )
    return orders_table.read()


def order_change_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Apply inserts, partial updates and deletes from the change log to the orders table."""
    return merge_order_changes(
        load(spark, data_dir, "order_feed"), Warehouse(spark, warehouse), strict=strict
    )
