"""A Parquet table store with atomic multi-table commits.

Plain Parquet has no transactions, so a job writes each change to a new directory and then
publishes one small commit file that lists the active directories::

    root/<table>/part=<id>/*.parquet
    root/commits/<version>.json

Directories left by an interrupted job are unreferenced and invisible to readers. Nothing is ever
overwritten or deleted. A commit also stores progress markers (``marks``), such as the last feed
line applied, so data and source offsets stay consistent. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.functions.times import timestamp_literal
from orderlog.schema import Table
from orderlog.session import run_concurrently
from orderlog.storage.files import SharedPath

PART_COLUMN = "part"
APPEND = "append"
UPSERT = "upsert"
DELETE = "delete"

RowFilter = Callable[[DataFrame], DataFrame]


class ConcurrentCommitError(RuntimeError):
    """Another job committed after this one took its snapshot. No changes were applied."""


class Part(NamedTuple):
    """A directory of data files. IDs sort in write order. Only external parts have a ``path``.

    Rows older than ``expired_before``, an ISO timestamp, are excluded from reads.
    """

    id: str
    kind: str
    path: str | None = None
    expired_before: str | None = None

    @property
    def version(self) -> int:
        """The commit version this part was written for."""
        return int(self.id.split("-")[0])


@dataclass(frozen=True)
class TableChange:
    """Rows to write to a table, and the existing parts to drop or partially expire."""

    table: Table
    rows: DataFrame | None
    kind: str = APPEND
    retires: frozenset[str] = frozenset()
    retires_all: bool = False
    split_by: Column | None = None
    expires: Mapping[str, str] = field(default_factory=dict)


def append(table: Table, rows: DataFrame) -> TableChange:
    return TableChange(table, rows)


def bulk_append(
    table: Table, rows: DataFrame, retired_ids: frozenset[str] = frozenset()
) -> TableChange:
    """Build a multi-day append, laid out for file skipping and per-day retention."""
    if table.clustered_by:
        sort_columns = (table.clustered_by, *table.key)
        rows = rows.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
    else:
        rows = rows.hint("rebalance")
    return TableChange(
        table, rows, retires=retired_ids, split_by=day_partition_column(table)
    )


def day_partition_column(table: Table) -> Column | None:
    return F.to_date(table.expires_by) if table.expires_by else None


def upsert(table: Table, rows: DataFrame) -> TableChange:
    """Build a change that inserts ``rows``, replacing existing rows with the same key."""
    return TableChange(table, rows, UPSERT)


def delete(table: Table, keys: DataFrame) -> TableChange:
    return TableChange(table, keys, DELETE)


def replace(table: Table, rows: DataFrame) -> TableChange:
    return TableChange(table, rows, retires_all=True)


def truncate(table: Table) -> TableChange:
    return TableChange(table, None, retires_all=True)


@dataclass(frozen=True)
class Snapshot:
    """All tables and marks as of one commit. A table that was never written is empty."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: Mapping[str, list[Part]] = field(default_factory=dict)
    marks: Mapping[str, Any] = field(default_factory=dict)

    def parts(self, table: Table) -> list[Part]:
        return self.tables.get(table.name, [])

    def path(self, table: Table, part: Part) -> str:
        return part.path or f"{self.root}/{table.name}/{PART_COLUMN}={part.id}"

    def read(self, table: Table, only: RowFilter | None = None) -> DataFrame:
        """Read the table, applying the ``only`` filter at the scan, before any shuffle."""
        return self.live_rows(table, self.parts(table), only).drop(PART_COLUMN)

    def live_rows(
        self, table: Table, parts: Sequence[Part], only: RowFilter | None = None
    ) -> DataFrame:
        """Merge ``parts`` on read, excluding rows that a later part updates or deletes."""
        rows = self.scan(table, [part for part in parts if part.kind != DELETE])
        rows = only(rows) if only else rows
        revision_parts = [part for part in parts[1:] if part.kind != APPEND]
        return (
            self._join_revisions(table, rows, revision_parts, "left_anti")
            if revision_parts
            else rows
        )

    def extends(self, base: Snapshot, table: Table) -> bool:
        """Return whether the table is unchanged since ``base`` except for added parts."""
        return self.parts(table)[: len(base.parts(table))] == base.parts(table)

    def parts_since(self, base: Snapshot, table: Table) -> list[Part]:
        """Return the parts added since ``base``, which this snapshot must extend."""
        return self.parts(table)[len(base.parts(table)) :]

    def gained_since(self, base: Snapshot, table: Table) -> DataFrame:
        """Return the post-images of rows inserted or updated since ``base``."""
        return self.live_rows(table, self.parts_since(base, table)).drop(PART_COLUMN)

    def lost_since(self, base: Snapshot, table: Table) -> DataFrame:
        """Return the pre-images of rows updated or deleted since ``base``."""
        return self.revised_rows(
            table, base.parts(table), self.parts_since(base, table)
        )

    def revised_rows(
        self, table: Table, old_parts: Sequence[Part], new_parts: Sequence[Part]
    ) -> DataFrame:
        """Return the live rows of ``old_parts`` that ``new_parts`` update or delete."""
        revision_parts = [part for part in new_parts if part.kind != APPEND]
        old_rows = self.live_rows(table, old_parts if revision_parts else [])
        return self._join_revisions(table, old_rows, revision_parts, "left_semi").drop(
            PART_COLUMN
        )

    def _join_revisions(
        self,
        table: Table,
        rows: DataFrame,
        revision_parts: Sequence[Part],
        join_type: str,
    ) -> DataFrame:
        revisions = self.scan(table, revision_parts).select(*table.key, PART_COLUMN)
        return rows.alias("old").join(
            revisions.alias("new"), F.expr(supersedes_predicate(table)), join_type
        )

    def scan(self, table: Table, parts: Sequence[Part]) -> DataFrame:
        """Return all unexpired rows written to ``parts``, each with its part ID."""
        scans = []
        for cutoff in dict.fromkeys(part.expired_before for part in parts) or [None]:
            rows = self._files(
                table, [part for part in parts if part.expired_before == cutoff]
            )
            if cutoff:
                timestamp = F.col(table.expires_by)
                rows = rows.filter(
                    timestamp.isNull()
                    | (timestamp >= timestamp_literal(datetime.fromisoformat(cutoff)))
                )
            scans.append(rows)
        return reduce(DataFrame.unionByName, scans)

    def _files(self, table: Table, parts: Sequence[Part]) -> DataFrame:
        scans = [
            self.spark.read.schema(table.schema)
            .parquet(part.path)
            .withColumn(PART_COLUMN, F.lit(part.id))
            for part in parts
            if part.path
        ]
        managed_paths = [self.path(table, part) for part in parts if not part.path]
        if managed_paths:
            reader = self.spark.read.schema(f"{table.schema}, {PART_COLUMN} string")
            scans.append(
                reader.option("basePath", f"{self.root}/{table.name}").parquet(
                    *managed_paths
                )
            )
        if not scans:
            null_exprs = [
                f"CAST(NULL AS {column.spark_type}) AS `{column.name}`"
                for column in table.fields
            ]
            return (
                self.spark.range(1)
                .selectExpr(*null_exprs, f"'' AS {PART_COLUMN}")
                .limit(0)
            )
        return reduce(DataFrame.unionByName, scans)


def supersedes_predicate(table: Table) -> str:
    """Return the SQL join condition under which row ``new`` supersedes row ``old``."""
    key_conditions = [
        f"old.{key.name} {'=' if key.required else '<=>'} new.{key.name}"
        for key in table.pick(*table.key)
    ]
    return " AND ".join([*key_conditions, f"old.{PART_COLUMN} < new.{PART_COLUMN}"])


class Store:
    """A versioned collection of tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = SharedPath(spark, root).qualified()
        self._latest = Snapshot(spark, self.root)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot as of commit ``version``, by default the latest."""
        if version is None:
            self._latest = self.snapshot(self._latest_version())
            return self._latest
        if version == self._latest.version:
            return self._latest
        if version == 0:
            return Snapshot(self.spark, self.root)
        manifest = json.loads(self._commit_file(version).read_text())
        tables = {
            name: [Part(*part) for part in parts]
            for name, parts in manifest["tables"].items()
        }
        return Snapshot(self.spark, self.root, version, tables, manifest["marks"])

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def adopt(self, paths: Mapping[Table, str]) -> Snapshot:
        """Initialize tables from existing Parquet data without copying or modifying it."""
        base = self.snapshot()
        external_tables = {
            table.name: [Part("0", APPEND, SharedPath(self.spark, path).qualified())]
            for table, path in paths.items()
        }
        return self._publish(base, {**external_tables, **base.tables}, base.marks)

    def commit(
        self,
        base: Snapshot,
        changes: Iterable[TableChange],
        marks: Mapping[str, Any] | None = None,
    ) -> Snapshot:
        """Write ``changes``, computed against ``base``, and commit them atomically."""
        changes = list(changes)
        write_tasks = [
            partial(self._write, change, f"{base.version + 1:010d}-{index:03d}")
            for index, change in enumerate(changes)
        ]
        tables = dict(base.tables)
        for change, new_parts in zip(
            changes, run_concurrently(self.spark, write_tasks)
        ):
            existing_parts = (
                [] if change.retires_all else tables.get(change.table.name, [])
            )
            retained_parts = [
                part._replace(
                    expired_before=change.expires.get(part.id, part.expired_before)
                )
                for part in existing_parts
                if part.id not in change.retires
            ]
            tables[change.table.name] = retained_parts + new_parts
        return self._publish(base, tables, {**base.marks, **(marks or {})})

    def _write(self, change: TableChange, id_prefix: str) -> list[Part]:
        if change.rows is None:
            return []
        table = change.table
        table_dir = f"{self.root}/{change.table.name}"
        if change.kind != APPEND and not table.key:
            raise ValueError(f"{table.name} has no key to {change.kind} by")
        rows = change.rows.selectExpr(
            *(
                f"CAST(`{column.name}` AS {column.spark_type}) AS `{column.name}`"
                for column in (
                    table.pick(*table.key) if change.kind == DELETE else table.fields
                )
            )
        )
        part_id = f"{id_prefix}-{change.kind}-{uuid.uuid4().hex[:12]}"
        if change.split_by is None:
            rows.write.parquet(f"{table_dir}/{PART_COLUMN}={part_id}")
            return [Part(part_id, change.kind)]
        rows = rows.withColumn(
            PART_COLUMN, F.concat_ws("-", F.lit(part_id), change.split_by)
        )
        rows.write.mode("append").partitionBy(PART_COLUMN).parquet(table_dir)
        partition_dirs = SharedPath(
            self.spark, f"{table_dir}/{PART_COLUMN}={part_id}*"
        ).matches()
        return [
            Part(name.removeprefix(f"{PART_COLUMN}="), change.kind)
            for name in partition_dirs
        ]

    def _publish(
        self, base: Snapshot, tables: Mapping[str, list[Part]], marks: Mapping[str, Any]
    ) -> Snapshot:
        version = base.version + 1
        try:
            self._commit_file(version).publish_text(
                json.dumps({"tables": tables, "marks": marks})
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.root} is already at version {version}"
            ) from error
        self._latest = Snapshot(self.spark, self.root, version, tables, marks)
        return self._latest

    def _latest_version(self) -> int:
        """Find the latest version by exponential search; contiguous versions need no listing."""
        version, step = self._latest.version, 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/commits/{version:010d}.json")
