"""Helpers for defining small, hand-computed test cases as tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime


def table(columns: str, *rows) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def build_rows_with_ids(id_column: str, columns: str, *rows, **constants) -> list[dict]:
    """Build rows like `table`, adding sequential IDs starting at 1 and any constant columns."""
    return [
        {id_column: row_id, **constants, **row}
        for row_id, row in enumerate(table(columns, *rows), 1)
    ]


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


@dataclass(frozen=True)
class Example:
    """A job's raw input tables and its expected output rows, limited to the columns under test."""

    tables: dict[str, list[dict]]
    expected: list[dict]


def example(*, gives: list[dict], **tables: list[dict]) -> Example:
    return Example(tables, gives)
