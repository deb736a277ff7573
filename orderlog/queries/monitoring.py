"""Queries for monitoring ingestion and its sources, and for reading the raw log."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlog.operators.runs import split_into_runs
from orderlog.plans.exports import export_pages
from orderlog.queries.results import metric_literal, build_metrics_row
from orderlog.reports import estimates, feed_checks, log_reading, monitoring
from orderlog.schema import (
    AUDIT_LOG,
    EVENTS_RAW,
    FEED_LINES,
    FEED_PAGES,
    ORDERS,
    PAYMENTS,
)
from orderlog.sources.feed import RUN_EVENTS, MAX_RUN_DURATION, parse_events
from orderlog.sources.tables import read_for_parsing, read_table, read_tables
from orderlog.storage.scratch import ScratchSpace

UNTIPPED_CARD_PAYMENTS = {"method": "charge_card", "tip": 0}


def ingest_health(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Count events and event types in the last five minutes, and warn if there are none."""
    health = monitoring.ingest_health(read_table(spark, data_dir, EVENTS_RAW), now)
    return build_metrics_row(
        spark, monitoring.warn_if_no_recent_events(health).asDict()
    )


def ingest_rate(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Count the events ingested per minute over the last hour."""
    return monitoring.ingest_rate(read_table(spark, data_dir, EVENTS_RAW), now)


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily percentiles of the lag between sending and ingesting an event."""
    return estimates.ingest_lag(read_table(spark, data_dir, EVENTS_RAW))


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently ingested events."""
    return monitoring.recent_events(read_table(spark, data_dir, EVENTS_RAW))


def store_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, last ingestion time, recent events and the resume offset in one row."""
    tables = read_tables(spark, data_dir, EVENTS_RAW, ORDERS, PAYMENTS, AUDIT_LOG)
    return monitoring.store_status(*tables)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the throughput of each reader run."""
    return feed_checks.run_summary(read_for_parsing(spark, data_dir, FEED_LINES))


def lost_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frames that declare an event but contain no parseable one."""
    return feed_checks.find_lost_frames(
        read_for_parsing(spark, data_dir, FEED_LINES), ScratchSpace(spark)
    )


def resume_position_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feed events resuming from the latest stored offset would read, skip or lose."""
    lines = read_for_parsing(spark, data_dir, FEED_LINES)
    return feed_checks.check_resume_position(
        lines, read_table(spark, data_dir, EVENTS_RAW)
    )


def bounded_run_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the captured backlog into successive runs of at most 5,000 events or 300 seconds."""
    events = parse_events(read_for_parsing(spark, data_dir, FEED_LINES), payload=False)
    return split_into_runs(events, RUN_EVENTS, MAX_RUN_DURATION, ScratchSpace(spark))


def page_cursor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous ranges of the feed read by the poller."""
    return feed_checks.find_cursor_chains(
        read_table(spark, data_dir, FEED_PAGES), ScratchSpace(spark)
    )


def event_page(
    spark: SparkSession,
    data_dir: str,
    since: int = 0,
    limit: int = log_reading.DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of the raw log after a cursor, with the next cursor in every row."""
    page = log_reading.read_page(read_table(spark, data_dir, EVENTS_RAW), since, limit)
    return page.events.withColumn("next_since", metric_literal(page.next_since))


def event_pages_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full raw log as JSON pages and return one row per page."""
    raw_log = read_table(spark, data_dir, EVENTS_RAW)
    scratch = ScratchSpace(spark)
    return export_pages(raw_log, scratch.new_path("pages"), scratch)


def retained_buffer(
    spark: SparkSession, data_dir: str, capacity: int = log_reading.BUFFER_CAPACITY
) -> DataFrame:
    """Return the latest events by offset, up to the buffer's capacity."""
    return log_reading.get_latest_events(
        read_table(spark, data_dir, EVENTS_RAW), capacity
    )


def payload_search(
    spark: SparkSession,
    data_dir: str,
    pattern: Mapping[str, log_reading.JsonScalar] = UNTIPPED_CARD_PAYMENTS,
) -> DataFrame:
    """Return the events whose payload contains the given fields and values."""
    return log_reading.search_payloads(read_table(spark, data_dir, EVENTS_RAW), pattern)
