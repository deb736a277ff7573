"""Ingestion health and progress metrics.

When ``now`` is omitted, it defaults to the latest ingestion timestamp in the raw log. That works
for a snapshot of the log; live monitoring should pass the current time.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderlog.functions.times import (
    EPOCH,
    interval_literal,
    timestamp_literal,
    start_of_minute,
)

HEALTH_PERIOD = timedelta(minutes=5)
RATE_PERIOD = timedelta(hours=1)

log = logging.getLogger(__name__)


def _current_time_literal(raw_log: DataFrame, now: datetime | None) -> Column:
    """Return the reference time as a literal so that filters using it can be pushed down."""
    return timestamp_literal(now or last_ingestion(raw_log) or EPOCH)


def _latest_offset_column() -> Column:
    return F.coalesce(F.max("event_offset"), F.lit(0))


def get_latest_offset(raw_log: DataFrame) -> int:
    """Return the offset to resume the feed from: the maximum stored offset, or 0 if none."""
    return raw_log.agg(_latest_offset_column()).first()[0]


def last_ingestion(raw_log: DataFrame) -> datetime | None:
    return raw_log.agg(F.max("ingested_at")).first()[0]


def ingest_health(raw_log: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return one row of event metrics and a status for the last five minutes (start inclusive)."""
    recent = raw_log.filter(
        F.col("ingested_at")
        >= _current_time_literal(raw_log, now) - interval_literal(HEALTH_PERIOD)
    )
    return recent.agg(
        F.count("*").alias("recent_events"),
        F.max("ingested_at").alias("last_ingestion"),
        F.count_distinct("event_type").alias("event_types"),
        F.when(F.count("*") > 0, "healthy").otherwise("warning").alias("status"),
    )


def warn_if_no_recent_events(health: DataFrame) -> Row:
    """Return the ``ingest_health`` row, logging a warning if there are no recent events."""
    row = health.first()
    if row.status != "healthy":
        log.warning("nothing was ingested in the past %s", HEALTH_PERIOD)
    return row


def ingest_rate(raw_log: DataFrame, now: datetime | None = None) -> DataFrame:
    """Count events per minute over the last hour (start exclusive), latest minute first."""
    recent = raw_log.filter(
        F.col("ingested_at")
        > _current_time_literal(raw_log, now) - interval_literal(RATE_PERIOD)
    )
    return (
        recent.groupBy(start_of_minute("ingested_at").alias("minute"))
        .agg(F.count("*").alias("events_per_minute"))
        .orderBy(F.desc("minute"))
    )


def recent_events(raw_log: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently ingested events, breaking ties by descending offset."""
    return raw_log.orderBy(
        F.desc_nulls_last("ingested_at"), F.desc("event_offset")
    ).limit(limit)


def store_status(
    raw_log: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    audit_log: DataFrame,
    now: datetime | None = None,
) -> DataFrame:
    """Return a single-row summary for verifying a load.

    Includes row counts, the last ingestion time, the resume offset and the recent event count.
    """
    recent = raw_log.filter(
        F.col("ingested_at")
        > _current_time_literal(raw_log, now) - interval_literal(HEALTH_PERIOD)
    )

    def count_rows(df: DataFrame, alias: str) -> Column:
        return df.agg(F.count("*")).scalar().alias(alias)

    return raw_log.agg(
        F.count("*").alias("events_raw_count"),
        F.max("ingested_at").alias("last_ingested"),
        _latest_offset_column().alias("latest_offset"),
    ).select(
        "events_raw_count",
        count_rows(orders, "orders_count"),
        count_rows(payments, "payments_count"),
        count_rows(audit_log, "audit_count"),
        "last_ingested",
        "latest_offset",
        count_rows(recent, "recent_events"),
    )
