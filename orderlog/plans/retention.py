"""Age-based and count-based retention for the raw log. Other data tables are not affected."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlog.functions.times import as_utc, timestamp_literal
from orderlog.reports.log_reading import BUFFER_CAPACITY, latest_offsets_predicate
from orderlog.schema import EVENTS_RAW, RAW_LOG_REFUSALS, Table
from orderlog.session import run_concurrently
from orderlog.storage.store import PART_COLUMN, TableChange, Part, Snapshot, Store

RETENTION_DAYS = 7
# Commit metadata (marks) key for the cumulative count of expired events.
EVENTS_EXPIRED = "events_expired"


def expire_raw_log(
    store: Store,
    now: datetime,
    days: float = RETENTION_DAYS,
    marks: Mapping[str, Any] | None = None,
) -> int:
    """Delete events ingested more than ``days`` before ``now`` and return the number deleted.

    Rows exactly at the cutoff or with a null ingestion time are retained. The same cutoff applies
    to ``RAW_LOG_REFUSALS``. This is a metadata-only delete: a part is removed once all its rows have
    expired, and until then the cutoff is applied on read. ``marks`` are included in the commit.
    """
    if days < 0:
        raise ValueError(f"retention must not be negative, got {days} days")
    base = store.snapshot()
    cutoff = as_utc(now) - timedelta(days=days)
    tables = (EVENTS_RAW, RAW_LOG_REFUSALS)
    tasks = [
        partial(
            _find_affected_parts,
            base,
            t,
            F.col(t.expires_by) < timestamp_literal(cutoff),
        )
        for t in tables
    ]
    results = run_concurrently(store.spark, tasks)
    changes = [
        TableChange(
            table,
            None,
            retires=fully_matched_ids,
            expires={part.id: cutoff.isoformat() for part in partially_matched_parts},
        )
        for table, (delete_count, fully_matched_ids, partially_matched_parts) in zip(
            tables, results
        )
        if delete_count
    ]
    expired_count = results[0][0]
    if changes:
        counter_marks = {
            EVENTS_EXPIRED: base.marks.get(EVENTS_EXPIRED, 0) + expired_count
        }
        store.commit(base, changes, {**(marks or {}), **counter_marks})
    return expired_count


def trim_raw_log(store: Store, capacity: int = BUFFER_CAPACITY) -> int:
    """Delete all but the ``capacity`` events with the highest offsets and return the number deleted.

    Only parts that contain both deleted and retained rows are rewritten.
    """
    base = store.snapshot()
    is_retained = latest_offsets_predicate(base.read(EVENTS_RAW), capacity)
    delete_count, fully_matched_ids, partially_matched_parts = _find_affected_parts(
        base, EVENTS_RAW, ~is_retained
    )
    if delete_count:
        retained_rows = (
            base.scan(EVENTS_RAW, partially_matched_parts).filter(is_retained)
            if partially_matched_parts
            else None
        )
        store.commit(
            base,
            [
                TableChange(
                    EVENTS_RAW,
                    retained_rows,
                    retires=fully_matched_ids
                    | {part.id for part in partially_matched_parts},
                )
            ],
        )
    return delete_count


def _find_affected_parts(
    base: Snapshot, table: Table, doomed: Column
) -> tuple[int, frozenset[str], list[Part]]:
    """Return the matching row count, the fully matched part ids and the partially matched parts.

    ``doomed`` is the delete predicate. It is pushed down to the scan, so files with no matching
    rows are skipped using their statistics. One row per affected part is collected to the driver.
    """
    parts = base.parts(table)
    counts_by_part = dict(
        base.scan(table, parts).filter(doomed).groupBy(PART_COLUMN).count().collect()
    )
    affected_parts = [part for part in parts if part.id in counts_by_part]
    retained_rows = base.scan(table, affected_parts).filter(
        ~F.coalesce(doomed, F.lit(False))
    )
    partially_matched_ids = (
        {
            row[PART_COLUMN]
            for row in retained_rows.select(PART_COLUMN).distinct().collect()
        }
        if counts_by_part
        else set()
    )
    fully_matched_ids = frozenset(counts_by_part) - partially_matched_ids
    return (
        sum(counts_by_part.values()),
        fully_matched_ids,
        [part for part in affected_parts if part.id in partially_matched_ids],
    )
