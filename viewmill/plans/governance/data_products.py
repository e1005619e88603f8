"""Data contract changes, compliance audits and table lineage, derived from the query log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import REPORTING_DATE
from viewmill.functions.columns import (
    all_matching_labels,
    explode_records,
    explode_literals,
    is_true,
    non_null_elements,
    fill_null,
    all_not_null,
    record,
)
from viewmill.functions.timestamps import elapsed_time, timestamp_literal
from viewmill.operators.frames import project, summarise
from viewmill.operators.graph import shortest_paths
from viewmill.operators.ordering import first_per_group, with_row_number
from viewmill.plans.ingest.load_health import freshness
from viewmill.session import create_small_df
from viewmill.sources.raw import load

BREAKING_CHANGES = ("removed", "type_changed", "now_required", "values_removed")

_LINEAGE_DIRECTIONS = {
    "downstream": ("source_table", "target_table"),
    "upstream": ("target_table", "source_table"),
}


def diff_field(old: Column, new: Column) -> Column:
    """Return an array of change types between two definitions of a field. Either definition may be null."""

    def has_extra_values(left: Column, right: Column) -> Column:
        return (
            F.array_size(
                F.array_except(
                    F.array_compact(left["allowed_values"]), right["allowed_values"]
                )
            )
            > 0
        )

    was_nullable = fill_null(old["nullable"], True)
    is_nullable = fill_null(new["nullable"], True)
    changes = all_matching_labels(
        {
            "type_changed": ~old["type"].eqNullSafe(new["type"]),
            "now_required": was_nullable & ~is_nullable,
            "now_nullable": ~was_nullable & is_nullable,
            "values_removed": has_extra_values(old, new),
            "values_added": has_extra_values(new, old),
        }
    )
    return (
        F.when(old.isNull(), F.array(F.lit("added")))
        .when(new.isNull(), F.array(F.lit("removed")))
        .otherwise(changes)
    )


def diff_schemas(old_fields: Column, new_fields: Column) -> Column:
    """Diff two field lists into an array of (`field`, `change`) structs. Duplicate names use their first entry."""

    def get_field_changes(name: Column) -> Column:
        old, new = (
            F.get(fields, F.array_position(fields["name"], name).cast("int") - 1)
            for fields in (old_fields, new_fields)
        )
        return F.transform(
            diff_field(old, new), lambda change: record(field=name, change=change)
        )

    field_names = F.array_union(
        non_null_elements(old_fields["name"]), non_null_elements(new_fields["name"])
    )
    return F.flatten(F.transform(field_names, get_field_changes))


def schema_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List schema changes between consecutive contract versions of each table and flag breaking changes."""
    query_log = load(spark, data_dir, "query_log").filter(
        all_not_null("target_table", "declared")
    )
    contracts = query_log.select(
        "target_table", "started_at", "query_id", "declared.fields"
    )
    versions = with_row_number(
        contracts, ["target_table"], ["started_at", "query_id"], "version"
    )
    previous_versions = project(
        versions, "target_table", version=F.col("version") + 1, old_fields="fields"
    )
    schema_diffs = project(
        versions.join(previous_versions, ["target_table", "version"]),
        "query_id",
        "target_table",
        changes=diff_schemas(F.col("old_fields"), F.col("fields")),
    )
    has_breaking_change = F.exists(
        "changes", lambda entry: entry["change"].isin(*BREAKING_CHANGES)
    )
    return project(
        project(
            schema_diffs,
            "query_id",
            F.inline("changes"),
            "target_table",
            version_breaking=has_breaking_change,
        ),
        "query_id",
        "field",
        "change",
        "target_table",
        breaking=F.col("change").isin(*BREAKING_CHANGES),
        version_breaking="version_breaking",
    )


def data_product_audit(
    spark: SparkSession, data_dir: str, *, as_of: date | datetime | str = REPORTING_DATE
) -> DataFrame:
    """Audit each table's latest contract for an owner, one primary key, UTC timestamps and an SLA; check freshness."""
    writes = load(spark, data_dir, "query_log").filter(all_not_null("target_table"))
    fields = non_null_elements("declared.fields")
    contracts = project(
        writes.filter(all_not_null("declared")),
        "target_table",
        "started_at",
        "query_id",
        missing_owner=fill_null("declared.owner_contact", "") == "",
        primary_keys=F.size(
            F.filter(fields, lambda field: field["note"].startswith("primary key"))
        ),
        undocumented_timestamps=F.size(
            F.filter(
                fields,
                lambda field: (field["type"] == "TIMESTAMP")
                & ~is_true(field["note"].contains("UTC")),
            )
        ),
        deadline="declared.sla_freshness_minutes",
    )
    latest_contracts = first_per_group(
        contracts, ["target_table"], [F.desc("started_at"), F.desc("query_id")]
    )
    has_sla = is_true(F.col("deadline") > 0)
    age_minutes = elapsed_time(
        "last_write", timestamp_literal(as_of), timedelta(minutes=1)
    )
    return project(
        latest_contracts.join(
            summarise(writes, "target_table", last_write=F.max("started_at")),
            "target_table",
        ),
        "target_table",
        "missing_owner",
        "primary_keys",
        "undocumented_timestamps",
        missing_sla=~has_sla,
        compliant=~F.col("missing_owner")
        & has_sla
        & (F.col("primary_keys") == 1)
        & (F.col("undocumented_timestamps") == 0),
        elapsed_minutes=age_minutes,
        freshness=F.when(has_sla, freshness(age_minutes, F.col("deadline"))).otherwise(
            "unknown"
        ),
    )


def lineage_closure(
    spark: SparkSession, data_dir: str, *, roots: Sequence[str] | None = None
) -> DataFrame:
    """Compute the transitive closure of downstream lineage for all tables, or only for `roots` if given."""
    edges = project(
        load(spark, data_dir, "query_log"),
        upstream_table="source_table",
        downstream_table="target_table",
    )
    roots_df = (
        None
        if roots is None
        else create_small_df(spark, zip(roots), "upstream_table string")
    )
    return shortest_paths(edges, "upstream_table", "downstream_table", roots=roots_df)


def trace_lineage(
    query_log: DataFrame, roots: DataFrame, direction: str = "both"
) -> DataFrame:
    """Return the tables reachable from each `root_table` at any depth: downstream, upstream or both."""
    if direction not in (*_LINEAGE_DIRECTIONS, "both"):
        raise ValueError("direction must be 'downstream', 'upstream' or 'both'")

    # Tag nodes with their direction to form disjoint subgraphs, so a single traversal covers both directions.
    def make_node(tag: str, table_col: str) -> Column:
        return record(direction=tag, table=F.col(table_col))

    edge_cols = {
        tag: endpoints
        for tag, endpoints in _LINEAGE_DIRECTIONS.items()
        if direction in (tag, "both")
    }
    edge_records = explode_records(
        record(root=make_node(tag, src), related=make_node(tag, dst))
        for tag, (src, dst) in edge_cols.items()
    )
    edges = query_log.filter(all_not_null("source_table", "target_table")).select(
        edge_records
    )
    root_nodes = project(
        roots, root=explode_literals(make_node(tag, "root_table") for tag in edge_cols)
    )
    paths = shortest_paths(edges, "root", "related", roots=root_nodes)
    return project(
        paths,
        root_table="root.table",
        direction="root.direction",
        related_table="related.table",
        hops="hops",
    )


def incident_impact_lineage(
    spark: SparkSession,
    data_dir: str,
    *,
    roots: Sequence[str] | None = None,
    direction: str = "both",
) -> DataFrame:
    """Trace the downstream and upstream lineage of tables with incidents, or of `roots` if given."""
    query_log = load(spark, data_dir, "query_log")
    incident_tables = project(
        query_log.filter(all_not_null("incident")), root_table="target_table"
    )
    return trace_lineage(
        query_log,
        (
            incident_tables
            if roots is None
            else create_small_df(spark, zip(roots), "root_table string")
        ),
        direction,
    )
