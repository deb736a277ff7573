"""Entry point for one scheduled pipeline run. Call it from cron or any workflow orchestrator."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Row

from orderlog.plans import ingest as ingestion
from orderlog.plans.compaction import compact, unused_folders
from orderlog.plans.refresh import SUMMARIES, refresh
from orderlog.plans.retention import EVENTS_EXPIRED, RETENTION_DAYS, expire_raw_log
from orderlog.plans.retry import MAX_RETRIES, RETRY_DELAY, with_retries
from orderlog.reports.monitoring import ingest_health, warn_if_no_recent_events
from orderlog.reports.quality import quality_report
from orderlog.schema import EVENTS_RAW, ORDER_ITEMS, ORDERS, PAYMENTS
from orderlog.session import run_concurrently
from orderlog.sources.feed import (
    BATCH_SIZE,
    END_OF_INPUT,
    MAX_EVENTS,
    RUN_EVENTS,
    TIMEOUT,
    read_feed,
)
from orderlog.storage.store import Snapshot, Store

# Store version at the start of an unfinished run, so a retry can resume it and report full totals.
RUN_STARTED_AT_KEY = "run_began_at"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Metrics and check results for a run. Timings cover only the call that completed it."""

    events_processed: int
    orphaned_order_items: int
    payment_amount_mismatches: int
    negative_amounts: int
    recent_events: int
    last_ingestion: datetime | None
    event_types: int
    status: str
    deleted_events: int
    kept_events: int
    stop_reason: str
    last_line_no: int | None
    batches_processed: int
    dropped_lines: int
    unknown_types: list[str]
    execution_time_seconds: float
    events_per_second: float
    unused_folders: int


def scheduled_run(
    store: Store,
    feed_path: str,
    now: datetime | None = None,
    retention_days: float | None = RETENTION_DAYS,
    retries: int = MAX_RETRIES,
    retry_delay: timedelta = RETRY_DELAY,
    max_events: int | None = None,
    max_time: timedelta | None = None,
    apply_late: bool = False,
) -> RunReport:
    """Check and ingest the feed, run quality and health checks, refresh the views and clean up.

    Each task is retried independently and starts only after its upstream tasks succeed. Issues
    found by the checks are logged and reported but do not fail the run. ``now`` defaults to the
    raw log's latest ingestion time, and ``retention_days=None`` skips the cleanup. Ingestion reads
    at most ``max_events`` events and starts no commit after ``max_time``; the next run resumes
    where it stopped.
    """
    start_time = time.monotonic()
    run_task = partial(with_retries, retries=retries, delay=retry_delay)
    lines = run_task("feed check", partial(read_feed, store.spark, feed_path))
    start_snapshot = store.snapshot(store.snapshot().marks.get(RUN_STARTED_AT_KEY))
    run_marks = {RUN_STARTED_AT_KEY: start_snapshot.version}

    def get_counter_delta(key: str) -> int:
        return store.snapshot().marks.get(key, 0) - start_snapshot.marks.get(key, 0)

    def ingest_remaining() -> str:
        remaining_events = (
            None
            if max_events is None
            else max_events - get_counter_delta(ingestion.EVENTS_READ)
        )
        deadline = None if max_time is None else start_time + max_time.total_seconds()
        ingest_fn = partial(
            ingestion.ingest, store, lines, marks=run_marks, apply_late=apply_late
        )
        return _ingest_within_limits(ingest_fn, remaining_events, deadline)

    stop_reason = run_task("ingest", ingest_remaining)
    ingested_snapshot = store.snapshot()
    quality, health, unknown_types, _ = run_concurrently(
        store.spark,
        [
            partial(
                run_task,
                "quality check",
                partial(_collect_quality_counts, ingested_snapshot),
            ),
            partial(
                run_task,
                "health check",
                partial(_check_ingest_health, ingested_snapshot, now),
            ),
            partial(
                ingestion.type_names,
                ingestion.get_unknown_types_since(start_snapshot, ingested_snapshot),
            ),
            partial(run_task, "view refresh", partial(refresh, store)),
        ],
    )

    now = now or health.last_ingestion
    if now and retention_days is not None:
        run_task(
            "cleanup", partial(expire_raw_log, store, now, retention_days, run_marks)
        )
    written_tables = [
        *ingestion.INGEST_TABLES,
        *ingestion.INGEST_METADATA_TABLES,
        *(summary.table for summary in SUMMARIES),
    ]
    run_task("compaction", partial(compact, store, written_tables))
    event_count = get_counter_delta(ingestion.EVENTS_READ)
    elapsed_seconds = time.monotonic() - start_time
    report = RunReport(
        events_processed=event_count,
        **quality,
        **health.asDict(),
        deleted_events=get_counter_delta(EVENTS_EXPIRED),
        kept_events=store.read(EVENTS_RAW).count(),
        stop_reason=stop_reason,
        last_line_no=ingested_snapshot.marks.get(ingestion.LAST_EVENT_LINE),
        batches_processed=math.ceil(event_count / BATCH_SIZE),
        dropped_lines=get_counter_delta(ingestion.LINES_DROPPED),
        unknown_types=unknown_types,
        execution_time_seconds=elapsed_seconds,
        events_per_second=event_count / elapsed_seconds,
        unused_folders=len(unused_folders(store)),
    )
    if store.snapshot().marks.get(RUN_STARTED_AT_KEY) is not None:
        run_task(
            "closing",
            lambda: store.commit(store.snapshot(), [], {RUN_STARTED_AT_KEY: None}),
        )
    log.info("%s", report)
    return report


def _ingest_within_limits(
    ingest_fn: Callable[..., int], remaining_events: int | None, deadline: float | None
) -> str:
    """Ingest until the end of input, the event limit or the deadline, and return the stop reason.

    With a deadline, each commit is sized from the time left and the previous commit's throughput.
    """
    time_based_limit = None if deadline is None else RUN_EVENTS
    while remaining_events is None or remaining_events > 0:
        limit = min(
            (size for size in (remaining_events, time_based_limit) if size is not None),
            default=None,
        )
        start_time = time.monotonic()
        event_count = ingest_fn(max_events=limit)
        end_time = time.monotonic()
        if event_count != limit:
            return END_OF_INPUT
        remaining_events = (
            None if remaining_events is None else remaining_events - event_count
        )
        if deadline is not None:
            time_based_limit = int(
                event_count * (deadline - end_time) / (end_time - start_time)
            )
            if time_based_limit < BATCH_SIZE and remaining_events != 0:
                return TIMEOUT
    return MAX_EVENTS


def _check_ingest_health(snapshot: Snapshot, now: datetime | None) -> Row:
    return warn_if_no_recent_events(ingest_health(snapshot.read(EVENTS_RAW), now))


def _collect_quality_counts(snapshot: Snapshot) -> dict[str, int]:
    report = quality_report(
        *(snapshot.read(table) for table in (ORDERS, ORDER_ITEMS, PAYMENTS))
    )
    counts = {check["check_name"]: check["count"] for check in report.collect()}
    if any(counts.values()):
        log.warning("quality checks found problems: %s", counts)
    return counts
