"""Typed access to JSON documents whose schema varies between rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewmill.functions.columns import ColumnOrName, as_column


def _wrap_with_checksum(text: Column) -> Column:
    """Wrap the text in a JSON array whose second element holds the text's checksum.

    Spark's parsers stop after the first value and ignore trailing content. The checksum (the `seal` field) is parsed
    as the second element only if the text is exactly one JSON value.
    """
    return F.concat(
        F.lit("["), text, F.lit(',{"seal":"'), _checksum(text), F.lit('"}]')
    )


def _checksum(text: Column) -> Column:
    return F.hex(F.xxhash64(text))


def _evaluate_once(expression: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, regardless of how many times `func` references it."""
    return F.transform(F.array(expression), func)[0]


def parse_json_strict(text: ColumnOrName) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one JSON value."""
    text = as_column(text)
    return _evaluate_once(
        F.try_parse_json(_wrap_with_checksum(text)),
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1].seal", "string") == _checksum(text),
            F.try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def get_json_keys(text: ColumnOrName) -> Column:
    """Return the distinct top-level keys, or null if the text is not exactly one JSON object.

    Unlike variant parsing, this accepts duplicate keys.
    """
    text = as_column(text)
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return _evaluate_once(
        F.from_json(
            _wrap_with_checksum(text), "array<map<string,string>>", strict_options
        ),
        lambda pair: F.when(
            F.try_element_at(F.get(pair, 1), F.lit("seal")) == _checksum(text),
            F.array_distinct(F.map_keys(pair[0])),
        ),
    )


def _get_typed_field(
    document: ColumnOrName, path: str, json_type: str, data_type: str
) -> Column:
    stored_type = F.schema_of_variant(F.try_variant_get(document, path, "variant"))
    return F.when(
        stored_type.rlike(f"^({json_type})"),
        F.try_variant_get(document, path, data_type),
    )


def get_json_string(document: ColumnOrName, path: str) -> Column:
    """Return the JSON string at `path`, or null for any other type."""
    return _get_typed_field(document, path, "STRING", "string")


def get_json_number(document: ColumnOrName, path: str) -> Column:
    """Return the JSON number at `path`, or null for any other type, including quoted numbers."""
    return _get_typed_field(document, path, "BIGINT|DECIMAL|DOUBLE", "double")


def get_json_integer(document: ColumnOrName, path: str) -> Column:
    """Return the JSON number at `path` as a bigint if it has no fractional part, otherwise null."""
    return F.when(
        get_json_number(document, path) % 1 == 0,
        F.try_variant_get(document, path, "bigint"),
    )


def get_json_array_length(document: ColumnOrName, path: str) -> Column:
    """Return the length of the JSON array at `path`, or null for any other type."""
    return F.array_size(_get_typed_field(document, path, "ARRAY", "array<variant>"))
