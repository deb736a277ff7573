"""Run streaming queries indefinitely, or in bounded runs that resume from the checkpoint."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlog.plans.compaction import compact
from orderlog.schema import Table
from orderlog.session import is_local_mode
from orderlog.sources.feed import END_OF_INPUT, MAX_EVENTS, TIMEOUT
from orderlog.storage.scratch import ScratchSpace
from orderlog.storage.store import TableChange, Snapshot, Store

# For state that grows with the data: keep it on disk, and upload only each batch's changelog.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SINGLE_BATCH_TRIGGER_INTERVAL = "100000 days"
_WAITING_FOR_TRIGGER_STATUS = "Waiting for next trigger"
_POLL_SECONDS = 0.05

BatchSink = Callable[[DataFrame, int], int | None]
# Takes a batch (or None to drain the backlog from earlier runs) and a maximum event count.
LimitedSink = Callable[[DataFrame | None, int | None], int]
BatchPlan = Callable[
    [DataFrame, Snapshot, ScratchSpace], tuple[list[TableChange], dict[str, Any]]
]


@dataclass
class RunSummary:
    """Metrics for one run. Events are counted only if the sink returns an event count."""

    events_processed: int = 0
    batches_processed: int = 0
    execution_time_seconds: float = 0.0
    stop_reason: str = END_OF_INPUT

    @property
    def events_per_second(self) -> float:
        seconds = self.execution_time_seconds
        return self.events_processed / seconds if seconds else 0.0


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its ``foreachBatch`` sink and checkpoint directory."""

    rows: DataFrame
    sink: BatchSink
    checkpoint: str
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)
    limited_sink: LimitedSink | None = None

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the query in the background, for example with ``processingTime="1 minute"``."""
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self.sink
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with _with_default_conf(self.rows.sparkSession, self.settings):
            return writer.start(checkpointLocation=self.checkpoint)

    def run(
        self, max_events: int | None = None, max_time: timedelta | None = None
    ) -> RunSummary:
        """Process all currently available input, stopping early if a limit is reached.

        No batch starts after ``max_time``. A job with a ``limited_sink`` processes at most
        ``max_events``; other jobs stop after the batch that reaches that limit.
        """
        summary = RunSummary()
        start_time = time.monotonic()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if self.limited_sink and max_events is not None:
                event_count = self.limited_sink(
                    batch, max_events - summary.events_processed
                )
            else:
                event_count = self.sink(batch, batch_id)
            summary.events_processed += event_count or 0
            summary.batches_processed += 1

        def get_stop_reason() -> str | None:
            if max_events is not None and summary.events_processed >= max_events:
                return MAX_EVENTS
            timed_out = (
                max_time is not None
                and time.monotonic() - start_time > max_time.total_seconds()
            )
            return TIMEOUT if timed_out and summary.batches_processed else None

        if self.limited_sink and (backlog_count := self.limited_sink(None, max_events)):
            summary.events_processed, summary.batches_processed = backlog_count, 1
        instrumented_job = replace(self, sink=process_batch)
        if max_events is None and max_time is None:
            instrumented_job._run_available()
        else:
            previous_batch_count = None
            while (
                not get_stop_reason()
                and summary.batches_processed != previous_batch_count
            ):
                previous_batch_count = summary.batches_processed
                instrumented_job._run_one_batch()
            summary.stop_reason = get_stop_reason() or END_OF_INPUT
        summary.execution_time_seconds = time.monotonic() - start_time
        return summary

    def _run_available(self) -> None:
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _run_one_batch(self) -> None:
        """Fire one trigger and stop while waiting for the next, so no batch is interrupted."""
        query = self.start(processingTime=_SINGLE_BATCH_TRIGGER_INTERVAL)
        try:
            while (
                not query.lastProgress
                and query.status["message"] != _WAITING_FOR_TRIGGER_STATUS
            ):
                if query.awaitTermination(_POLL_SECONDS):
                    break
        finally:
            query.stop()


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them at startup."""
    defaults = dict(settings)
    # The checkpoint pins the shuffle partition count, so don't tie it to a cluster's current size.
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_conf = {
        key: value for key, value in defaults.items() if not spark.conf.get(key, None)
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)


def get_batch_marks(
    base: Snapshot, job_name: str, batch_id: int
) -> dict[str, Any] | None:
    """Return the marks that record the current batch as applied, or None if already committed.

    Spark replays a batch if the query stopped before checkpointing its completion. Batch IDs are
    scoped to a checkpoint, so a job cannot resume in the same store with a different checkpoint.
    """
    mark_key = f"{job_name}_batch"
    query_id = base.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    last_query_id, last_batch_id = base.marks.get(mark_key, (query_id, -1))
    if last_query_id != query_id:
        raise RuntimeError(
            f"{job_name} was filled under another checkpoint; use that or a new store"
        )
    return {mark_key: (query_id, batch_id)} if batch_id > last_batch_id else None


def exactly_once_sink(store: Store, target_table: Table, plan: BatchPlan) -> BatchSink:
    """Build an idempotent sink for ``target_table`` that commits ``plan``'s changes and marks."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        base = store.snapshot()
        batch_marks = get_batch_marks(base, target_table.name, batch_id)
        if batch_marks is None:
            # Stateful operators save their state only when the batch is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        with ScratchSpace(store.spark) as scratch:
            changes, marks = plan(batch, base, scratch)
            store.commit(base, changes, marks | batch_marks)
        compact(store, {change.table for change in changes})

    return write_batch


def table_sink(
    store: Store, table: Table, build_change: Callable[[Table, DataFrame], TableChange]
) -> BatchSink:
    """Build a sink that appends or upserts each batch unchanged, exactly once."""
    return exactly_once_sink(
        store, table, lambda batch, _base, _scratch: ([build_change(table, batch)], {})
    )
