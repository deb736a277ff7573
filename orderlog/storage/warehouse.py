"""A store whose tables, views and functions can be queried by name in Spark SQL.

Each table is registered in the catalog as ``<table>_parts``, an external Parquet table with one
partition per directory. A view named after the table exposes the current rows of the committed
partitions. One small view lists those partitions for all tables, so commits are also atomic for
SQL readers.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from importlib import resources
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from orderlog.schema import (
    EVENT_STAGING,
    REJECTED_EVENTS,
    STORED_TABLES,
    TIME,
    TOTALS_TABLES,
    Table,
)
from orderlog.storage.files import SharedPath
from orderlog.storage.store import (
    APPEND,
    DELETE,
    PART_COLUMN,
    Part,
    Snapshot,
    Store,
    bulk_append,
    supersedes_predicate,
)

WAREHOUSE_TABLES = (EVENT_STAGING, *STORED_TABLES)
VIEWS = ("hourly_sales", "daily_sales", "menu_performance", "satisfaction_summary")
DATABASES = ("raw_data", "staging", "analytics")

_CATALOG_TABLES = (*WAREHOUSE_TABLES, REJECTED_EVENTS, *TOTALS_TABLES)


class Warehouse(Store):
    """A drop-in ``Store`` that creates any missing catalog objects on initialization.

    ``prefix`` is prepended to the three database names so that stores can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(f"not a database prefix: {prefix!r}")
        super().__init__(spark, root)
        self.databases = {layer: prefix + layer for layer in DATABASES}
        self._committed = self.name_of("committed_parts")

        for layer in DATABASES:
            self._create_area(layer)
        missing_tables = [
            table for table in _CATALOG_TABLES if not self._is_declared(table)
        ]
        for table in missing_tables:
            self._create_parts_table(table)
        self._partitions = {
            table: set() if table in missing_tables else self._registered(table)
            for table in _CATALOG_TABLES
        }
        self._show(self.snapshot())
        self._create_views(missing_tables)

    def name_of(self, name: str, layer: str = "analytics") -> str:
        return f"{self.databases[layer]}.{name}"

    def load(self, rows_by_table: Mapping[Table, DataFrame]) -> None:
        """Bulk load rows into tables that were never written, without validation or auditing."""
        base = self.snapshot()
        if new_tables := [
            table for table in rows_by_table if table.name not in base.tables
        ]:
            self.commit(
                base, [bulk_append(table, rows_by_table[table]) for table in new_tables]
            )

    def adopt(self, paths: Mapping[Table, str]) -> Snapshot:
        """Import Parquet data by copying it; the catalog only references files under the root."""
        self.load(
            {t: self.spark.read.schema(t.schema).parquet(paths[t]) for t in paths}
        )
        return self.snapshot()

    def _create_area(self, layer: str) -> None:
        database = self.databases[layer]
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} COMMENT {_quote_sql_string(self.root)}"
            f" LOCATION {_quote_sql_string(f'{self.root}/areas/{layer}')}"
        )
        if self.spark.catalog.getDatabase(database).description != self.root:
            raise ValueError(
                f"the database {database} belongs to another store; give a prefix"
            )

    def _create_parts_table(self, table: Table) -> None:
        table_dir = f"{self.root}/{table.name}"
        SharedPath(self.spark, table_dir).make_folder()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._parts_table(table)} ({table.schema}, {PART_COLUMN} string)"
            f" USING parquet PARTITIONED BY ({PART_COLUMN}) LOCATION {_quote_sql_string(table_dir)}"
        )

    def _create_views(self, tables: list[Table]) -> None:
        for table in tables:
            name = self.name_of(table.name, table.area)
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {name} AS {self._current_rows(table)}"
            )
        ddl = resources.files(__package__).joinpath("warehouse.sql").read_text()
        for statement in ddl.format(**self.databases).split(";")[:-1]:
            self.spark.sql(statement)

    def _publish(
        self, base: Snapshot, tables: Mapping[str, list[Part]], marks: Mapping[str, Any]
    ) -> Snapshot:
        snapshot = super()._publish(base, tables, marks)
        self._show(snapshot)
        return snapshot

    def _show(self, snapshot: Snapshot) -> None:
        """Sync the catalog: add partitions, switch all tables atomically, drop stale partitions."""
        select_exprs, active_partitions = [], {}
        for table in _CATALOG_TABLES:
            parts = snapshot.parts(table)
            active_partitions[table] = {part.id for part in parts}
            self._alter(
                table,
                "ADD IF NOT EXISTS",
                " ",
                active_partitions[table] - self._partitions[table],
            )
            ids_sql = ", ".join(_quote_sql_string(part.id) for part in parts)
            select_exprs.append(
                f"CAST(array({ids_sql}) AS array<string>) AS {table.name}"
            )
            if table.expires_by:
                cutoffs = [
                    (part.id, part.expired_before)
                    for part in parts
                    if part.expired_before
                ]
                cutoffs_sql = ", ".join(
                    _quote_sql_string(text) for pair in cutoffs for text in pair
                )
                select_exprs.append(
                    f"CAST(map({cutoffs_sql}) AS map<string, {TIME}>) AS {table.name}_cutoffs"
                )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._committed} AS SELECT {', '.join(select_exprs)}"
        )
        # The tables are external, so dropping a partition does not delete its files.
        for table in _CATALOG_TABLES:
            self._alter(
                table,
                "DROP IF EXISTS",
                ", ",
                self._partitions[table] - active_partitions[table],
            )
        self._partitions = active_partitions

    def _alter(
        self, table: Table, action: str, separator: str, part_ids: set[str]
    ) -> None:
        if part_ids:
            partitions = separator.join(
                f"PARTITION ({PART_COLUMN} = {_quote_sql_string(part_id)})"
                for part_id in part_ids
            )
            self.spark.sql(
                f"ALTER TABLE {self._parts_table(table)} {action} {partitions}"
            )

    def _registered(self, table: Table) -> set[str]:
        partitions = self.spark.sql(
            f"SHOW PARTITIONS {self._parts_table(table)}"
        ).collect()
        return {row.partition.removeprefix(f"{PART_COLUMN}=") for row in partitions}

    def _is_declared(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.name_of(table.name, table.area))

    def _parts_table(self, table: Table) -> str:
        return self.name_of(f"{table.name}_parts", table.area)

    def _current_rows(self, table: Table) -> str:
        def select_committed_except(kind: str) -> str:
            return (
                f"(SELECT * FROM {self._parts_table(table)} WHERE {PART_COLUMN} NOT LIKE '%-{kind}-%'"
                f" AND array_contains((SELECT {table.name} FROM {self._committed}), {PART_COLUMN}))"
            )

        query = f"SELECT {', '.join(table.columns)} FROM {select_committed_except(DELETE)} old"
        query += f" LEFT ANTI JOIN {select_committed_except(APPEND)} new ON {supersedes_predicate(table)}"
        if table.expires_by:
            cutoff = f"try_element_at((SELECT {table.name}_cutoffs FROM {self._committed}), {PART_COLUMN})"
            query += f" WHERE ({table.expires_by} < {cutoff}) IS NOT TRUE"
        return query


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
