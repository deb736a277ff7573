"""Backfill the raw log from non-streaming sources: polled pages and staged uploads."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.functions.times import timestamp_literal, utc_now
from orderlog.operators.raw_log import LOADED, as_raw_rows, with_outcome
from orderlog.schema import EVENT_COLUMNS, EVENT_STAGING, EVENTS_RAW, FEED_PAGES, Table
from orderlog.sources.feed import WELL_FORMED_PREDICATE
from orderlog.sources.pages import read_pages
from orderlog.storage.scratch import ScratchSpace
from orderlog.storage.store import Store, append, upsert

UNREADABLE_PAGES = Table(
    "unreadable_pages",
    FEED_PAGES.pick("page_id", "fetched_at", "since"),
    key=("page_id",),
)

log = logging.getLogger(__name__)


def backfill_from_pages(
    store: Store, pages: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Append polled events missing from the raw log and return them with their page and position.

    Events from retried or overlapping pages are deduplicated. Unreadable pages are recorded in
    ``UNREADABLE_PAGES``.
    """
    snapshot = store.snapshot()
    arrival_columns = ["page_id", "position"]
    entries = scratch.stage(
        read_pages(pages).filter("well_formed OR NOT readable"),
        unreadable=F.expr("count_if(NOT readable)"),
    )
    events = entries.rows.filter("well_formed")
    classified = with_outcome(
        events,
        F.struct(*arrival_columns),
        entries.count,
        snapshot.read(EVENTS_RAW),
        scratch,
    )

    changes = [append(EVENTS_RAW, as_raw_rows(classified, F.col("fetched_at")))]
    if unreadable_count := entries.observed["unreadable"]:
        log.warning(
            "skipped %d unreadable pages; see %s",
            unreadable_count,
            UNREADABLE_PAGES.name,
        )
        changes.append(upsert(UNREADABLE_PAGES, entries.rows.filter("NOT readable")))
    store.commit(snapshot, changes)
    loaded = classified.filter(F.col("outcome") == LOADED)
    return loaded.select(
        *EVENT_COLUMNS, *arrival_columns, F.col("fetched_at").alias("ingested_at")
    )


def drain_staging(
    store: Store, scratch: ScratchSpace, now: datetime | None = None
) -> DataFrame:
    """Load the pending staged events and mark them processed in a single commit.

    Returns each pending row's outcome: 'incomplete', 'known_offset', 'known_id' or 'loaded'.
    """
    snapshot = store.snapshot()
    pending = snapshot.read(EVENT_STAGING).filter(
        "processed IS NULL OR processed = false"
    )
    pending_count = pending.count()
    complete = pending.filter(WELL_FORMED_PREDICATE).fillna({"payload": "{}"})
    classified = with_outcome(
        complete, F.col("staging_id"), pending_count, snapshot.read(EVENTS_RAW), scratch
    )
    if pending_count:
        loaded = as_raw_rows(classified, timestamp_literal(now or utc_now()))
        processed = pending.withColumn("processed", F.lit(True))
        store.commit(
            snapshot, [append(EVENTS_RAW, loaded), upsert(EVENT_STAGING, processed)]
        )
    incomplete = pending.filter(f"NOT ({WELL_FORMED_PREDICATE})").withColumn(
        "outcome", F.lit("incomplete")
    )
    return classified.union(incomplete).select("staging_id", "event_offset", "outcome")
