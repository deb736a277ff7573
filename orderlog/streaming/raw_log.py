"""Streaming jobs that monitor the raw event log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.functions.json_text import with_json_fields
from orderlog.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
    start_of_minute,
)
from orderlog.operators.ordered import with_window_columns
from orderlog.reports.monitoring import HEALTH_PERIOD
from orderlog.schema import (
    BIGINT,
    FEEDBACK_SUBMITTED,
    ITEM_ADDED,
    ORDER_CREATED,
    PAYMENT_CAPTURED,
    TEXT,
    TIME,
    Table,
)
from orderlog.storage.scratch import ScratchSpace
from orderlog.storage.store import Snapshot, Store, append, upsert
from orderlog.streaming.job import (
    LARGE_STATE_CONF,
    StreamJob,
    exactly_once_sink,
    table_sink,
)

EVENTS_BY_MINUTE = Table.of(
    "events_by_minute",
    key=("minute", "event_type"),
    minute=TIME,
    event_type=TEXT,
    event_count=BIGINT,
    last_offset=BIGINT,
)
SILENCE_ALERTS = Table.of(
    "silence_alerts", silent_from=TIME, resumed_at=TIME, silent_seconds="double"
)
PROGRESS_COUNTS = {
    "created_events": ORDER_CREATED,
    "item_events": ITEM_ADDED,
    "payment_events": PAYMENT_CAPTURED,
    "feedback_events": FEEDBACK_SUBMITTED,
}
ORDER_PROGRESS = Table.of(
    "order_progress",
    key=("order_id",),
    order_id=TEXT,
    **dict.fromkeys(PROGRESS_COUNTS, BIGINT),
    first_ts=TIME,
    last_ts=TIME,
    stage=TEXT,
)

_LAST_INGESTION_KEY = "last_ingestion_micros"


def ingest_rate_stream(events: DataFrame, store: Store, checkpoint: str) -> StreamJob:
    """Count events per minute and type, in any order. Read the result with ``live_ingest_rate``.

    No watermark is set, so late rows are never dropped. State grows by a few rows per minute.
    """
    counts = (
        events.filter(F.col("ingested_at").isNotNull())
        .groupBy(start_of_minute("ingested_at").alias("minute"), "event_type")
        .agg(
            F.count("*").alias("event_count"),
            F.max("event_offset").alias("last_offset"),
        )
    )
    sink = table_sink(store, EVENTS_BY_MINUTE, upsert)
    return StreamJob(counts, sink, checkpoint, "update")


def live_ingest_rate(store: Store) -> DataFrame:
    return (
        store.read(EVENTS_BY_MINUTE)
        .groupBy("minute")
        .agg(
            F.sum("event_count").alias("events_per_minute"),
            F.count("*").alias("event_types"),
            F.max("last_offset").alias("last_offset"),
        )
    )


def silence_alert_stream(
    events: DataFrame,
    store: Store,
    checkpoint: str,
    longer_than: timedelta = HEALTH_PERIOD,
) -> StreamJob:
    """Append an alert when an ingestion gap ends. Events must arrive in ``ingested_at`` order.

    A gap exceeding ``longer_than`` cannot fit in a tumbling window of that size, so each batch is
    reduced to the min and max ingestion time per window. Only the latest time is kept as state.
    """
    threshold_micros = longer_than // timedelta(microseconds=1)

    def plan_batch(batch_df: DataFrame, snapshot: Snapshot, scratch: ScratchSpace):
        last_ingestion = F.lit(snapshot.marks.get(_LAST_INGESTION_KEY)).cast(BIGINT)
        windows = scratch.stage(
            batch_df.filter(F.coalesce(F.col("time") > last_ingestion, F.lit(True)))
            .groupBy(F.expr(f"time - pmod(time, {threshold_micros})"))
            .agg(F.min("time").alias("first"), F.max("time").alias("last"))
            .select("first", "last"),
            last=F.max("last"),
        )
        if not windows.count:
            return [], {}
        gap_start = F.coalesce("previous.last", last_ingestion)
        alerts = (
            with_window_columns(
                windows.rows, ["first"], previous=["last"], row_count=windows.count
            )
            .filter(F.col("first") - gap_start > threshold_micros)
            .select(
                from_epoch_micros(gap_start).alias("silent_from"),
                from_epoch_micros(F.col("first")).alias("resumed_at"),
                ((F.col("first") - gap_start) / MICROS_PER_SECOND).alias(
                    "silent_seconds"
                ),
            )
        )
        return [append(SILENCE_ALERTS, alerts)], {
            _LAST_INGESTION_KEY: windows.observed["last"]
        }

    ingestion_times = events.select(epoch_micros("ingested_at").alias("time")).dropna()
    return StreamJob(
        ingestion_times,
        exactly_once_sink(store, SILENCE_ALERTS, plan_batch),
        checkpoint,
    )


def order_progress_stream(
    events: DataFrame, store: Store, checkpoint: str
) -> StreamJob:
    """Maintain each order's event counts and lifecycle stage. Events may arrive out of order."""
    order_events = events.filter(F.col("event_type").isin(*PROGRESS_COUNTS.values()))
    stage = (
        F.when(F.expr("created_events = 0"), "no_order")
        .when(F.expr("payment_events > 0 AND feedback_events > 0"), "reviewed")
        .when(F.expr("payment_events > 0"), "paid")
        .when(F.expr("item_events > 0"), "ordered")
        .otherwise("created")
    )
    count_exprs = [
        F.count_if(F.col("event_type") == event_type).alias(name)
        for name, event_type in PROGRESS_COUNTS.items()
    ]
    progress = (
        with_json_fields(order_events, "fields", F.col("payload"), ["order_id"])
        .filter("fields.order_id IS NOT NULL")
        .groupBy(F.lower("fields.order_id").alias("order_id"))
        .agg(*count_exprs, F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .withColumn("stage", stage)
    )
    sink = table_sink(store, ORDER_PROGRESS, upsert)
    return StreamJob(progress, sink, checkpoint, "update", LARGE_STATE_CONF)
