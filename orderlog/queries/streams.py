"""Streaming jobs that run over a replay of their source tables and return the final result."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.plans.refresh import HOURLY_SALES
from orderlog.schema import (
    AUDIT_LOG,
    EVENTS_RAW,
    FEED_LINES,
    FEEDBACK,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    STORED_TABLES,
    Table,
)
from orderlog.sources.feed import END_OF_INPUT, MAX_RUN_DURATION, parse_events
from orderlog.sources.inbox import StreamReplay, stream_table_files
from orderlog.sources.tables import (
    read_for_parsing,
    read_table,
    table_path,
    create_scratch_store,
)
from orderlog.storage.files import SharedPath
from orderlog.storage.scratch import ScratchSpace
from orderlog.storage.store import Store
from orderlog.streaming import feed, orders, raw_log
from orderlog.streaming.job import StreamJob

NUM_MICRO_BATCHES = 2
# Line count divisor for the per-run event limit. At four lines per frame, gives about three runs.
LINES_PER_RUN_EVENT = 10


class _StreamReplayContext(ScratchSpace):
    """Context manager that replays a data directory's tables as streams and owns a checkpoint."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark)
        self.data_dir = data_dir
        self.checkpoint = self.new_path("checkpoint")

    def replay(
        self,
        table: Table,
        order_by: str,
        columns: Sequence[str] = (),
        batches: int = NUM_MICRO_BATCHES,
    ) -> StreamReplay:
        """Replay a table sorted by ``order_by``, optionally selecting its key and ``columns``."""
        df = read_table(self.spark, self.data_dir, table)
        if columns:
            df = df.select(*dict.fromkeys([*table.key, *columns]))
        return StreamReplay(
            df, self, list(dict.fromkeys([order_by, *table.key])), batches
        )

    def ordered(
        self, table: Table, order_by: str, columns: Sequence[str] = ()
    ) -> DataFrame:
        return self.replay(table, order_by, columns).deliver().stream

    def ingest(
        self, replay: StreamReplay, store: Store, *targets: Sequence
    ) -> StreamJob:
        stream, input_dir = replay.stream, replay.inbox
        return feed.ingest_stream(
            stream, store, self.checkpoint, *targets, folder=input_dir
        )

    def unordered(self, table: Table, *columns: str) -> DataFrame:
        """Stream a multi-file table in place, or split a single-file table into batches first."""
        path = table_path(self.data_dir, table)
        if SharedPath(self.spark, path).is_folder():
            return stream_table_files(
                self.spark, path, table.schema, NUM_MICRO_BATCHES
            ).select(*columns)
        df = read_table(self.spark, self.data_dir, table).select(*columns)
        return StreamReplay(df, self, batches=NUM_MICRO_BATCHES).deliver().stream


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into all tables, stopping after the first batch and resuming.

    Returns every order with its item, payment, feedback and audit entry counts.
    """
    store = create_scratch_store(spark, data_dir, *STORED_TABLES)
    with _StreamReplayContext(spark, data_dir) as context:
        job = context.ingest(
            context.replay(FEED_LINES, "line_no", batches=3).deliver(), store
        )
        job.run(max_time=timedelta(0))
        job.run()

    snapshot = store.snapshot()
    related_dfs = {
        "item_count": snapshot.read(ORDER_ITEMS),
        "payment_count": snapshot.read(PAYMENTS),
        "feedback_count": snapshot.read(FEEDBACK),
        "audit_count": snapshot.read(AUDIT_LOG).withColumnRenamed(
            "record_id", "order_id"
        ),
    }
    result = snapshot.read(ORDERS).select(
        "order_id", "service_type", "location_code", "total"
    )
    for name, df in related_dfs.items():
        counts = df.groupBy("order_id").agg(F.count("*").alias(name))
        result = result.join(counts, "order_id", "left")
    return result.fillna(0, list(related_dfs))


def stream_raw_log_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to the raw log in bounded runs, with new lines arriving between runs.

    Returns the appended events.
    """
    store = create_scratch_store(spark, data_dir, EVENTS_RAW)
    initial_snapshot = store.snapshot()
    with _StreamReplayContext(spark, data_dir) as context:
        replay = context.replay(FEED_LINES, "line_no")
        job = context.ingest(replay, store, [EVENTS_RAW])
        max_events = (
            read_table(spark, data_dir, FEED_LINES).count() // LINES_PER_RUN_EVENT + 1
        )
        caught_up = False
        while not (replay.finished and caught_up):
            replay.deliver(batches=1)
            caught_up = (
                job.run(max_events, MAX_RUN_DURATION).stop_reason == END_OF_INPUT
            )
    return (
        store.snapshot()
        .gained_since(initial_snapshot, EVENTS_RAW)
        .drop("payload", "ingested_by")
    )


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events within one hour and return input and output counts per event ID."""
    store = create_scratch_store(spark, data_dir)
    with _StreamReplayContext(spark, data_dir) as context:
        lines = context.ordered(FEED_LINES, "received_at")
        feed.deduplicate_stream(lines, store, context.checkpoint).run()

    events = parse_events(read_for_parsing(spark, data_dir, FEED_LINES), payload=False)
    received = events.filter("well_formed").selectExpr("event_id", "false AS passed")
    emitted = store.read(feed.DEDUPLICATED_EVENTS).selectExpr(
        "event_id", "true AS passed"
    )
    return (
        received.union(emitted)
        .groupBy("event_id")
        .agg(
            F.expr("count_if(NOT passed) AS copies"),
            F.expr("count_if(passed) AS passed_on"),
        )
    )


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly sales incrementally from the feed, starting with no stored orders."""
    store = create_scratch_store(spark, data_dir)
    with _StreamReplayContext(spark, data_dir) as context:
        replay = context.replay(FEED_LINES, "line_no").deliver()
        context.ingest(replay, store, [ORDERS], [HOURLY_SALES]).run()
    return HOURLY_SALES.read(store.snapshot())


def stream_ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of events ingested per minute."""
    store = create_scratch_store(spark, data_dir)
    with _StreamReplayContext(spark, data_dir) as context:
        events = context.unordered(
            EVENTS_RAW, "event_offset", "event_type", "ingested_at"
        )
        raw_log.ingest_rate_stream(events, store, context.checkpoint).run()
    return raw_log.live_ingest_rate(store)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period of more than five minutes in which nothing was ingested."""
    store = create_scratch_store(spark, data_dir)
    with _StreamReplayContext(spark, data_dir) as context:
        events = context.ordered(EVENTS_RAW, "ingested_at", ["ingested_at"])
        raw_log.silence_alert_stream(events, store, context.checkpoint).run()
    return store.read(raw_log.SILENCE_ALERTS)


def stream_order_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's progress through creation, items, payment and feedback."""
    store = create_scratch_store(spark, data_dir)
    with _StreamReplayContext(spark, data_dir) as context:
        events = context.unordered(EVENTS_RAW, "event_type", "ts", "payload")
        raw_log.order_progress_stream(events, store, context.checkpoint).run()
    return store.read(raw_log.ORDER_PROGRESS)


def stream_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily satisfaction per location from streamed feedback and stored orders."""
    store = create_scratch_store(spark, data_dir, ORDERS)
    with _StreamReplayContext(spark, data_dir) as context:
        feedback = context.unordered(
            FEEDBACK, "order_id", "rating", "nps", "created_ts"
        )
        orders.satisfaction_stream(
            feedback, store.read(ORDERS), store, context.checkpoint
        ).run()
    return orders.live_satisfaction(store)


def stream_unpaid_orders(
    spark: SparkSession, data_dir: str, grace_period: timedelta = orders.GRACE_PERIOD
) -> DataFrame:
    """Find orders with no payment within the grace period."""
    store = create_scratch_store(spark, data_dir)
    with _StreamReplayContext(spark, data_dir) as context:
        order_stream = context.ordered(
            ORDERS, "order_ts", ["location_code", "order_ts"]
        )
        payment_stream = context.ordered(
            PAYMENTS, "processed_at", ["order_id", "processed_at"]
        )
        orders.unpaid_orders_stream(
            order_stream, payment_stream, store, context.checkpoint, grace_period
        ).run()
    orders.close_unpaid_orders(store)
    return store.read(orders.UNPAID_ORDERS)


def stream_audit_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain order count and revenue per location, using the audit log as a CDC stream."""
    store = create_scratch_store(spark, data_dir)
    with _StreamReplayContext(spark, data_dir) as context:
        columns = ("audit_id", "operation", "table_name", "record_id", "new_values")
        audit_entries = context.unordered(AUDIT_LOG, *columns)
        orders.revenue_stream(audit_entries, store, context.checkpoint).run()
    return store.read(orders.LOCATION_REVENUE)
