"""End-to-end and per-table ingestion jobs."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.operators import customer_scores
from orderlog.operators.keyed import join_lookup, union_all
from orderlog.operators.processors import Processors
from orderlog.plans import backfill, landing, recovery, scheduled, strict
from orderlog.plans.ingest import (
    INGEST_TABLES,
    ingest,
    ingest_feed,
    get_unknown_types_since,
)
from orderlog.plans.quarantine import replay_quarantine
from orderlog.queries.results import metric_literal, build_metrics_row, summarize_tables
from orderlog.reports.quarantine import triage_rejected_events
from orderlog.schema import (
    AUDIT_LOG,
    EVENT_STAGING,
    EVENTS_RAW,
    FEED_LINES,
    FEED_PAGES,
    FEEDBACK,
    FEEDBACK_SUBMITTED,
    MONEY,
    MONEY_SUM,
    ORDER_ITEMS,
    ORDER_TABLES,
    ORDERS,
    PAYMENTS,
    REJECTED_EVENTS,
    STEADY_FEED_LINES,
    STORED_TABLES,
    Table,
)
from orderlog.sources.feed import parse_events
from orderlog.sources.tables import read_for_parsing, table_path, create_scratch_store
from orderlog.storage.scratch import ScratchSpace

CATCH_UP_RUNS = 3
_RUN_REPORT_FIELDS = (
    "events_processed orphaned_order_items payment_amount_mismatches negative_amounts "
    "recent_events last_ingestion event_types status deleted_events kept_events"
).split()
_RUN_COUNT_FIELDS = (
    "events_processed",
    "last_line_no",
    "batches_processed",
    "dropped_lines",
)


def _ingest_and_read_table(
    spark: SparkSession, data_dir: str, table: Table, *seed_tables: Table
) -> DataFrame:
    """Seed a store with ``seed_tables``, ingest the feed into ``table`` only and return it."""
    store = create_scratch_store(spark, data_dir, *seed_tables)
    ingest(store, read_for_parsing(spark, data_dir, FEED_LINES), [table])
    return store.read(table)


def feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the captured feed into one typed envelope per event."""
    return parse_events(read_for_parsing(spark, data_dir, FEED_LINES)).drop("line")


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the full feed into all tables and return row counts and monetary totals per table."""
    store = create_scratch_store(spark, data_dir, *STORED_TABLES)
    before = store.snapshot()
    ingest_feed(spark, table_path(data_dir, FEED_LINES), store.root)
    after = store.snapshot()
    dfs_by_table = {
        table: (before.read(table), after.read(table)) for table in INGEST_TABLES
    }
    return summarize_tables(
        spark, ("rows_before", "rows_after"), dfs_by_table
    ).selectExpr(
        "table_name",
        "rows_before",
        "rows_after - rows_before AS rows_added",
        "rows_after",
        "money AS money_after",
    )


def scheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute one scheduled run end to end and return its report as a single row."""
    store = create_scratch_store(spark, data_dir, *STORED_TABLES)
    feed_path = table_path(data_dir, FEED_LINES)
    report = scheduled.scheduled_run(store, feed_path, retry_delay=timedelta(seconds=1))
    return build_metrics_row(
        spark, {name: getattr(report, name) for name in _RUN_REPORT_FIELDS}
    )


def backlog_catch_up(
    spark: SparkSession, data_dir: str, num_runs: int = CATCH_UP_RUNS
) -> DataFrame:
    """Process the backlog in successive size-limited scheduled runs and return one row per run.

    Retention is disabled so that duplicates are detected across any number of runs.
    """
    store = create_scratch_store(spark, data_dir, *STORED_TABLES)
    feed_path = table_path(data_dir, FEED_LINES)
    backlog_size = parse_events(
        read_for_parsing(spark, data_dir, FEED_LINES), payload=False
    ).count()
    max_events = max(1, math.ceil(backlog_size / num_runs))
    type_names = F.array_join(F.sort_array(F.collect_set("event_type")), ",")
    run_summaries = []
    for run_no in range(1, max(1, math.ceil(backlog_size / max_events)) + 1):
        before = store.snapshot()
        report = scheduled.scheduled_run(
            store,
            feed_path,
            retention_days=None,
            retry_delay=timedelta(0),
            max_events=max_events,
        )
        after = store.snapshot()
        order_totals = after.read(ORDERS).selectExpr(
            "count(*) AS orders_after",
            f"CAST(coalesce(sum(total), 0) AS {MONEY_SUM}) AS revenue_after",
        )
        counts = [
            metric_literal(getattr(report, name) or 0).alias(name)
            for name in _RUN_COUNT_FIELDS
        ]
        unknown_types = (
            get_unknown_types_since(before, after)
            .agg(type_names)
            .scalar()
            .alias("unknown_types")
        )
        run_summaries.append(
            order_totals.select(
                metric_literal(run_no).alias("run_no"), *counts, unknown_types, "*"
            )
        )
    return union_all(run_summaries).filter("events_processed > 0")


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected events, each with its first applicable rejection reason."""
    quarantine = _ingest_and_read_table(spark, data_dir, REJECTED_EVENTS, ORDERS)
    return quarantine.select("line_no", "event_type", "reason")


def quarantine_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected events, each with the remediation needed to load its record."""
    store = create_scratch_store(spark, data_dir, *ORDER_TABLES)
    target_tables = (REJECTED_EVENTS, *ORDER_TABLES)
    ingest(store, read_for_parsing(spark, data_dir, FEED_LINES), target_tables)
    return triage_rejected_events(*map(store.snapshot().read, target_tables))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, replay the events that arrived before their order and return each one's outcome."""
    store = create_scratch_store(spark, data_dir, *STORED_TABLES)
    ingest(store, read_for_parsing(spark, data_dir, FEED_LINES))
    outcomes = replay_quarantine(store, ScratchSpace(spark))
    totals = store.read(ORDERS).selectExpr("order_id", "total AS order_total")
    return join_lookup(outcomes, totals, "order_id", "left")


def raw_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw log after ingestion, deduplicated by offset and by event ID."""
    return _ingest_and_read_table(spark, data_dir, EVENTS_RAW, EVENTS_RAW)


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserted orders: the first creation wins and the last payment sets the amounts."""
    return _ingest_and_read_table(spark, data_dir, ORDERS, ORDERS)


def order_items_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order items after ingestion, keeping the first valid write per key."""
    return _ingest_and_read_table(spark, data_dir, ORDER_ITEMS, ORDERS, ORDER_ITEMS)


def payments_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments after ingestion, keeping the first valid write per key."""
    return _ingest_and_read_table(spark, data_dir, PAYMENTS, ORDERS, PAYMENTS)


def feedback_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guest feedback after ingestion. Scores and the order reference may be null."""
    return _ingest_and_read_table(spark, data_dir, FEEDBACK, ORDERS, FEEDBACK)


def audit_trail_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit entries added by ingestion, each with its row image's total or amount."""
    audit_log = _ingest_and_read_table(
        spark, data_dir, AUDIT_LOG, ORDERS, PAYMENTS, AUDIT_LOG
    )
    row_image = F.from_json("new_values", f"total {MONEY}, amount {MONEY}")
    return (
        audit_log.filter("line_no IS NOT NULL")
        .withColumn("image", row_image)
        .select(
            "line_no",
            "table_name",
            "audit_id",
            "logged_at",
            "operation",
            "record_id",
            "old_values",
            "new_values",
            F.coalesce("image.total", "image.amount").alias("image_amount"),
        )
    )


def atomic_batch_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each run's events in atomic batches of 50 and return one row per batch."""
    store = create_scratch_store(spark, data_dir)
    landing.land_in_batches(store, read_for_parsing(spark, data_dir, FEED_LINES))
    return landing.build_landing_report(store.snapshot())


def strict_feed_ingest(
    spark: SparkSession, data_dir: str, feed: Table = FEED_LINES
) -> DataFrame:
    """Ingest with no quarantine and unlimited retries, and return one row per 50-event batch."""
    store = create_scratch_store(spark, data_dir, *STORED_TABLES)
    strict.ingest_strict(store, read_for_parsing(spark, data_dir, feed), retries=None)
    return store.read(strict.STRICT_BATCHES)


def strict_steady_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``strict_feed_ingest`` on the feed with few violations, where most batches commit."""
    return strict_feed_ingest(spark, data_dir, STEADY_FEED_LINES)


def custom_event_processors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw log with a loyalty processor added and the feedback processor overridden.

    Returns the output of both processors, aggregated by event type and customer.
    """
    scores_table = customer_scores.CUSTOMER_SCORES
    processors = Processors()
    processors.register("loyalty_points_earned", into=scores_table)(
        customer_scores.loyalty_points
    )
    processors.register(FEEDBACK_SUBMITTED, into=scores_table)(
        customer_scores.recommendation_scores
    )
    store = create_scratch_store(spark, data_dir, EVENTS_RAW)
    recovery.replay_raw_log(
        read_for_parsing(spark, data_dir, EVENTS_RAW), store, processors
    )
    return (
        store.read(scores_table)
        .groupBy("event_type", "customer_id")
        .agg(F.count("*").alias("event_count"), F.sum("score").alias("total_score"))
    )


def page_poll_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw log from the polled pages and return the inserted events."""
    store = create_scratch_store(spark, data_dir, EVENTS_RAW)
    pages = read_for_parsing(spark, data_dir, FEED_PAGES)
    return backfill.backfill_from_pages(store, pages, ScratchSpace(spark))


def staging_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending staged events into the raw log and return each event's outcome."""
    store = create_scratch_store(spark, data_dir, EVENT_STAGING, EVENTS_RAW)
    return backfill.drain_staging(store, ScratchSpace(spark))
