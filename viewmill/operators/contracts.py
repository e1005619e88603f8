"""Validate tables against data contracts and cast string columns to their declared types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.functions.columns import all_of, explode_records, map_values, record
from viewmill.functions.text import cast_strict
from viewmill.operators.expectations import Expectation, check_expectations
from viewmill.operators.frames import project, summarise
from viewmill.session import create_small_df

# Accepted Spark types for each contract type.
CONTRACT_TYPES = {
    "int": ("tinyint", "smallint", "int", "bigint"),
    "float": ("float", "double"),
    "str": ("string",),
    "bool": ("boolean",),
    "date": ("date",),
    "timestamp": ("timestamp", "timestamp_ntz"),
}


def validate_against_contract(df: DataFrame, contract: Mapping) -> DataFrame:
    """Return one row per field and rule with its `violations` and a `status` of pass, fail or info.

    `contract["fields"]` maps each name to its `type` and, optionally, `nullable`, `unique`, `min` and
    `allowed_values`. Missing or wrongly typed fields fail without further checks; extra fields are reported as info.
    """
    actual_types = dict(df.dtypes)
    fields = contract["fields"]
    schema_findings = [
        (name, "extra_field", 0, "info") for name in actual_types if name not in fields
    ]
    rules: dict[tuple[str, str], Expectation] = {}
    for name, spec in fields.items():
        if name not in actual_types:
            schema_findings.append((name, "missing_field", 1, "fail"))
        elif actual_types[name] not in CONTRACT_TYPES[spec["type"]]:
            schema_findings.append((name, "wrong_type", 1, "fail"))
        else:
            rules |= {
                (name, rule): expectation
                for rule, expectation in _build_field_rules(name, spec).items()
            }
    schema_findings_df = create_small_df(
        df.sparkSession,
        schema_findings,
        "field string, rule string, violations bigint, status string",
    )
    if not rules:
        return schema_findings_df
    return project(
        check_expectations(df, list(rules.values())),
        field=map_values(
            "expectation",
            {expectation.name: name for (name, _), expectation in rules.items()},
        ),
        rule=map_values(
            "expectation",
            {expectation.name: rule for (_, rule), expectation in rules.items()},
        ),
        violations="unexpected_count",
        status=F.when(F.col("passed"), "pass").otherwise("fail"),
    ).unionByName(schema_findings_df)


def _build_field_rules(name: str, spec: Mapping) -> dict[str, Expectation]:
    rules = {}
    if not spec.get("nullable", True):
        rules["not_null"] = Expectation(f"{name} not_null", "not_null", name)
    if spec.get("unique"):
        rules["unique"] = Expectation(f"{name} unique", "unique", name)
    if "min" in spec:
        rules["min"] = Expectation(f"{name} min", "between", name, min=spec["min"])
    if "allowed_values" in spec:
        values = [value for value in spec["allowed_values"] if value is not None]
        rules["allowed_values"] = Expectation(
            f"{name} allowed_values", "in_set", name, values
        )
    return rules


def check_type_conformance(
    df: DataFrame, declared_types: Mapping[str, str], position_col: str
) -> DataFrame:
    """Count null, castable and invalid values per declared column, and report `position_col` of the first failure.

    If a declared column is missing from the DataFrame, every row counts as a failure.
    """
    aggregates = {}
    for name, data_type in declared_types.items():
        raw_value = F.col(name) if name in df.columns else F.lit("")
        cast_value = (
            cast_strict(raw_value, data_type) if name in df.columns else F.lit(None)
        )
        cast_failed = raw_value.isNotNull() & cast_value.isNull()
        aggregates[name] = record(
            column_name=name,
            declared_type=data_type,
            null_values=F.count_if(raw_value.isNull()),
            cast_values=F.count(raw_value) - F.count_if(cast_failed),
            failed_values=F.count_if(cast_failed),
            **{
                f"first_failed_{position_col}": F.min(
                    F.when(cast_failed, F.col(position_col))
                )
            },
        )
    conforms = all_of(
        (F.col(name)["failed_values"] == 0) & F.lit(name in df.columns)
        for name in declared_types
    )
    return project(
        summarise(df, **aggregates),
        explode_records(map(F.col, declared_types)),
        table_conforms=conforms,
    )


def cast_to_declared_types(
    df: DataFrame, declared_types: Mapping[str, str]
) -> DataFrame:
    """Cast string columns to their declared types. Run `check_type_conformance` first: invalid values become null."""
    return df.withColumns(
        {
            name: cast_strict(name, data_type)
            for name, data_type in declared_types.items()
        }
    )
