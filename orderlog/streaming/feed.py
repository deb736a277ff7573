"""Streaming ingestion and deduplication of captured feed lines."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.functions.times import MICROS_PER_SECOND, epoch_micros
from orderlog.operators.processors import Processors
from orderlog.plans.backlog import FEED_BACKLOG, drain_backlog, enqueue_new_lines
from orderlog.plans.compaction import compact
from orderlog.plans.ingest import (
    INGEST_TABLES,
    LAST_EVENT_LINE,
    INGEST_METADATA_TABLES,
    IngestTargets,
    ingest,
)
from orderlog.plans.position import get_min_position
from orderlog.plans.refresh import IncrementalSummary, refresh
from orderlog.schema import EVENT_COLUMNS, EVENTS_RAW, FEED_LINES, Table
from orderlog.sources.feed import parse_events, read_feed
from orderlog.storage.store import Store, append
from orderlog.streaming.job import LARGE_STATE_CONF, LimitedSink, StreamJob, table_sink

DEDUPLICATED_EVENTS = Table(
    "deduplicated_events", (*FEED_LINES.omit("line"), *EVENTS_RAW.pick(*EVENT_COLUMNS))
)
DEDUP_WINDOW = timedelta(hours=1)
DEDUP_SALT_BUCKETS = 256


def ingest_stream(
    lines: DataFrame,
    store: Store,
    checkpoint: str,
    tables: Collection[Table] = INGEST_TABLES,
    summaries: Sequence[IncrementalSummary] = (),
    processors: Processors | None = None,
    folder: str | None = None,
    apply_late: bool = False,
) -> StreamJob:
    """Build a job that ingests a stream of feed lines and refreshes ``summaries``.

    Each micro-batch runs the batch ingest job, so results do not depend on batch boundaries. All
    state lives in the stored tables: the stream is stateless and no event is too old to process.

    If ``lines`` is a file stream, pass its directory as ``folder``. Files can then be discovered in
    any order, since each batch also reads earlier lines from that directory. Lines that arrive
    after later ones were applied fail the stream unless ``apply_late`` is set.
    """
    targets = IngestTargets(tables, processors or Processors())
    output_tables = [
        *tables,
        *INGEST_METADATA_TABLES,
        *targets.processors.tables,
        *(summary.table for summary in summaries),
    ]
    run_ingest = partial(
        ingest, store, tables=tables, processors=processors, apply_late=apply_late
    )

    def process_batch(batch: DataFrame | None, max_events: int | None) -> int:
        event_count = drain_backlog(
            store, partial(run_ingest, max_events=max_events), max_events
        )
        if batch is not None:
            if folder:
                position = get_min_position(store.snapshot(), targets.positions)
                batch = _backfill_earlier_lines(
                    batch, read_feed(store.spark, folder), position
                )
            event_count += run_ingest(
                batch, max_events=max_events and max_events - event_count
            )
            if event_count == max_events:
                base = store.snapshot()
                remaining_lines = batch.filter(
                    F.col("line_no") > base.marks[LAST_EVENT_LINE]
                )
                store.commit(base, [append(FEED_BACKLOG, remaining_lines)])
        refresh(store, summaries)
        compact(store, output_tables)
        return event_count

    return _build_feed_job(lines, process_batch, checkpoint)


def _backfill_earlier_lines(
    batch: DataFrame, available_lines: DataFrame, position: int | None
) -> DataFrame:
    """Extend the batch with all available lines between ``position`` and the batch's last line."""
    line_no = F.col("line_no")
    candidate_lines = available_lines.filter(
        line_no <= batch.agg(F.max(line_no)).first()[0]
    )
    if position is None:
        return candidate_lines
    return candidate_lines.filter(line_no > position).unionByName(
        batch.filter(line_no <= position)
    )


def ingest_text_stream(
    text_stream: DataFrame, store: Store, checkpoint: str
) -> StreamJob:
    """Build a job that ingests text files from ``read_capture`` into all tables as they arrive.

    The text has no line numbers, so each batch continues numbering from the last consumed line.
    """

    def process_batch(batch: DataFrame | None, max_events: int | None) -> int:
        if batch is not None:
            enqueue_new_lines(store, batch)
        event_count = drain_backlog(
            store, partial(ingest, store, max_events=max_events), max_events
        )
        compact(store, [*INGEST_TABLES, *INGEST_METADATA_TABLES])
        return event_count

    return _build_feed_job(text_stream, process_batch, checkpoint)


def _build_feed_job(lines: DataFrame, sink: LimitedSink, checkpoint: str) -> StreamJob:
    return StreamJob(
        lines, lambda batch, _batch_id: sink(batch, None), checkpoint, limited_sink=sink
    )


def deduplicate_stream(
    lines: DataFrame,
    store: Store,
    checkpoint: str,
    dedup_window: timedelta = DEDUP_WINDOW,
) -> StreamJob:
    """Build a job that emits well-formed events, deduplicated by ID within ``dedup_window``.

    Lines must arrive in ``received_at`` order. Events are first deduplicated on a salted key, so a
    hot event ID is spread across many tasks and only a few duplicates reach the final stage.
    """
    # Clamp the timestamp: Spark's watermark starts at the Unix epoch and would drop earlier rows.
    watermark_time = F.timestamp_micros(
        F.greatest(epoch_micros("received_at"), F.lit(MICROS_PER_SECOND))
    )
    deduplicated = (
        parse_events(lines)
        .filter("well_formed")
        .select(*DEDUPLICATED_EVENTS.columns)
        .withColumns(
            {
                "clock": watermark_time,
                "salt": F.pmod(F.hash("line_no"), DEDUP_SALT_BUCKETS),
            }
        )
        .withWatermark("clock", f"{dedup_window.total_seconds()} seconds")
        .dropDuplicatesWithinWatermark(["event_id", "salt"])
        .dropDuplicatesWithinWatermark(["event_id"])
    )
    sink = table_sink(store, DEDUPLICATED_EVENTS, append)
    # The next data batch evicts expired IDs from state, so no-data batches are unnecessary.
    settings = LARGE_STATE_CONF | {
        "spark.sql.streaming.noDataMicroBatches.enabled": "false"
    }
    return StreamJob(deduplicated, sink, checkpoint, settings=settings)
