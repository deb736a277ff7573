"""Compaction and maintenance for a store that receives many small commits."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from itertools import takewhile

from orderlog.plans.refresh import SUMMARIES, is_current
from orderlog.schema import Table
from orderlog.storage.files import SharedPath
from orderlog.storage.store import (
    APPEND,
    PART_COLUMN,
    TableChange,
    Part,
    Snapshot,
    Store,
    bulk_append,
    delete,
)

MAX_SMALL_PARTS = 32
SMALL_BYTES = 2**30

_DATE_SUFFIX_PATTERN = re.compile(r"-\d{4}-\d\d-\d\d$")


def compact(
    store: Store,
    tables: Iterable[Table],
    max_parts: int = MAX_SMALL_PARTS,
    small_bytes: float = SMALL_BYTES,
) -> None:
    """Merge each table's latest small parts once there are more than ``max_parts`` of them.

    Large parts are skipped, so the cost does not grow with table size. Tables with a retention
    period are merged into one part per day, which later runs also skip. Pass an infinite
    ``small_bytes`` for a full rewrite, which also purges superseded, deleted and expired rows.
    """
    snapshot, changes = store.snapshot(), []
    for table in tables:
        if len(snapshot.parts(table)) > max_parts:
            small_parts = _get_latest_small_parts(snapshot, table, small_bytes)
            changes += (
                _merge_parts(snapshot, table, small_parts)
                if len(small_parts) > max_parts
                else []
            )
    if changes:
        # Compaction does not change the data, so up-to-date summaries remain current.
        current_marks = [
            summary.mark
            for summary in SUMMARIES
            if is_current(store, snapshot, summary)
        ]
        store.commit(
            snapshot, changes, dict.fromkeys(current_marks, snapshot.version + 1)
        )


def _get_latest_small_parts(
    snapshot: Snapshot, table: Table, small_bytes: float
) -> list[Part]:
    def is_small(part: Part) -> bool:
        if _DATE_SUFFIX_PATTERN.search(part.id):
            return math.isinf(small_bytes)
        return (
            SharedPath(snapshot.spark, snapshot.path(table, part)).size() < small_bytes
        )

    return list(takewhile(is_small, reversed(snapshot.parts(table))))[::-1]


def _merge_parts(
    snapshot: Snapshot, table: Table, parts: list[Part]
) -> list[TableChange]:
    """Build the changes that replace the latest ``parts`` with their live rows.

    Keys they updated or deleted in older parts are written as deletes first. Most updates arrive
    soon after the original row and are resolved by the merge, so few such keys remain.
    """
    merged = bulk_append(
        table, snapshot.live_rows(table, parts), frozenset(part.id for part in parts)
    )
    older_parts = snapshot.parts(table)[: -len(parts)]
    if not older_parts or all(part.kind == APPEND for part in parts):
        return [merged]
    return [delete(table, snapshot.revised_rows(table, older_parts, parts)), merged]


def unused_folders(store: Store, keep_versions: int = 1) -> list[str]:
    """List directories that no retained version references: superseded parts and failed job output.

    This library never deletes stored files; pass the list to an external cleanup process.
    Directories of jobs that are still running are excluded.
    """
    latest = store.snapshot()
    versions = range(max(latest.version - keep_versions, 0) + 1, latest.version)
    retained = [latest, *map(store.snapshot, versions)]
    referenced_ids = {
        part.id
        for snapshot in retained
        for parts in snapshot.tables.values()
        for part in parts
    }
    unused = []
    for table_name in latest.tables:
        for directory in SharedPath(
            store.spark, f"{store.root}/{table_name}/{PART_COLUMN}=*"
        ).matches():
            part_id = directory.removeprefix(f"{PART_COLUMN}=")
            if (
                part_id not in referenced_ids
                and int(part_id.split("-")[0]) <= latest.version
            ):
                unused.append(f"{store.root}/{table_name}/{directory}")
    return unused
