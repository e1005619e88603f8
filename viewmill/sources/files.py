"""Readers and writers for CSV and JSON files exchanged with other teams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# With the default `nullValue` (the empty string), the reader would also parse a quoted "" as null.
_NULL_SENTINEL = "\x00null\x00"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    separator: str = ",",
    null_tokens: Sequence[str] = (),
    quoted_line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files with a header, inferring the schema in an extra pass if none is provided.

    Unquoted empty fields and `null_tokens` are read as null. A malformed row or a header that does not match
    the schema fails the read. Pass `quoted_line_breaks=False` for feeds without multiline fields so large
    files can be split across tasks.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS,
        sep=separator,
        multiLine=quoted_line_breaks,
        nullValue=_NULL_SENTINEL,
        mode="FAILFAST",
        enforceSchema=False,
    )
    if not null_tokens:
        return reader.csv(path, schema=schema, inferSchema=schema is None)
    if schema is None:
        raise ValueError(
            "null_tokens need a declared schema, or they would make numeric columns look like text."
        )
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    raw_df = reader.csv(
        path, schema=", ".join(f"`{field.name}` string" for field in fields)
    )
    cleaned_df = raw_df.replace(list(null_tokens), None)
    return cleaned_df.select(
        *[cleaned_df[field.name].cast(field.dataType) for field in fields]
    )


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    arrays: bool = False,
) -> DataFrame:
    """Read JSON Lines files, or one JSON array of records per file if `arrays` is true."""
    return spark.read.json(path, schema=schema, multiLine=arrays, mode="FAILFAST")


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files to a new directory in a format that round-trips losslessly through `read_csv`."""
    rows.write.options(**_CSV_OPTIONS, timestampNTZFormat=_TIMESTAMP_FORMAT).csv(path)


def write_json(rows: DataFrame, path: str) -> None:
    """Write JSON Lines files to a new directory."""
    rows.write.options(
        ignoreNullFields=False, timestampNTZFormat=_TIMESTAMP_FORMAT
    ).json(path)
