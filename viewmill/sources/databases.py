"""Register tables and views in the Spark catalog so any session can query them with SQL.

Tables are external and stored in warehouse directories, so republishing or dropping one never deletes files. With a
metastore, catalog entries persist across applications. Without one, `restore` recreates them from the definitions
stored alongside the data.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from viewmill.sources.warehouse import Warehouse, sql_string_literal


class Database:
    """A database (schema) in the Spark catalog, created if it does not exist."""

    def __init__(self, store: Warehouse, name: str):
        self.store = store
        self.spark = store.spark
        self.name = _validate_identifier(name)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {sql_string_literal(f'{store.root}/databases/{name}')}"
        )

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"`{self.name}`.`{_validate_identifier(name)}`"

    def publish_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` to a new directory, point the table at it once the write completes, and return the table.

        Sessions that have read an earlier version must run `REFRESH TABLE` to see the new data.
        """
        folder = self.store.new_export(f"{self.name}.{_validate_identifier(name)}")
        df.write.parquet(folder, compression="zstd")
        self._define(
            name, {"columns": df.schema.toNullable().toDDL(), "folder": folder}
        )
        return self.spark.table(self.qualified(name))

    def publish_view(self, name: str, statement: str) -> None:
        """Create or replace a view. Reference tables in this database with placeholders such as `{events}`."""
        self._define(name, {"statement": statement})

    def restore(self) -> None:
        """Re-register this database's tables and views from their warehouse definitions without reading table data."""
        for name, definition in self._definitions().items():
            self._enter(name, **definition)

    def _definitions(self) -> dict[str, dict]:
        return self.store.latest_report(f"database_{self.name}") or {}

    def _define(self, name: str, definition: dict) -> None:
        self._enter(name, **definition)
        self.store.report(
            f"database_{self.name}", self._definitions() | {name: definition}
        )

    def _enter(
        self, name: str, columns: str = "", folder: str = "", statement: str = ""
    ) -> None:
        catalog = self.spark.catalog
        target = self.qualified(name)
        if statement:
            query = re.sub(
                r"\{([A-Za-z_]\w*)\}", lambda match: self.qualified(match[1]), statement
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW {target} AS {query}")
            return
        if catalog.tableExists(target):
            if catalog.getTable(target).tableType != "EXTERNAL":
                raise ValueError(
                    f"{target} exists and is not an external table, so it will not be replaced"
                )
            if self.spark.table(target).schema.toDDL() == columns:
                self.spark.sql(
                    f"ALTER TABLE {target} SET LOCATION {sql_string_literal(folder)}"
                )
                return
            self.spark.sql(f"DROP TABLE {target}")
        self.spark.sql(
            f"CREATE TABLE {target} ({columns}) USING parquet LOCATION {sql_string_literal(folder)}"
        )


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain SQL name")
    return name
