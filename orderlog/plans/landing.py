"""Strict landing of feed events: each reader batch is committed in full or rolled back."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.operators.ordered import with_window_columns
from orderlog.operators.validation import validate
from orderlog.schema import (
    BIGINT,
    EVENT_COLUMNS,
    EVENTS_RAW,
    FEED_LINES,
    TEXT,
    Field,
    Table,
)
from orderlog.sources.feed import BATCH_SIZE, parse_events
from orderlog.storage.scratch import ScratchSpace
from orderlog.storage.store import Snapshot, Store, replace

LANDED_EVENTS = Table(
    "landed_events",
    (
        *FEED_LINES.omit("line"),
        Field("batch_no", BIGINT),
        *EVENTS_RAW.pick(*EVENT_COLUMNS),
    ),
)
LANDING_BATCHES = Table.of(
    "landing_batches",
    run_id=BIGINT,
    batch_no=BIGINT,
    event_count=BIGINT,
    first_line_no=BIGINT,
    last_line_no=BIGINT,
    bad_events=BIGINT,
    status=TEXT,
)

log = logging.getLogger(__name__)


def land_in_batches(
    store: Store, lines: DataFrame, batch_size: int = BATCH_SIZE
) -> None:
    """Split each run's events into batches and land the batches that contain only valid events.

    Order references and duplicate keys are not checked, so batches are independent. Both landing
    tables describe a single feed capture and are overwritten by the next one.
    """
    with ScratchSpace(store.spark) as scratch:
        columns = [field.name for field in LANDED_EVENTS.omit("batch_no")]
        events = scratch.stage(validate(parse_events(lines)).select(*columns, "reason"))
        numbered_events = with_window_columns(
            events.rows.select("run_id", "line_no", "reason"),
            ["line_no"],
            group_by=["run_id"],
            number="place",
            row_count=events.count,
        )
        batches = scratch.stage(
            numbered_events.groupBy(
                "run_id", F.expr(f"(place - 1) div {batch_size} + 1 AS batch_no")
            ).agg(
                F.count("*").alias("event_count"),
                F.min("line_no").alias("first_line_no"),
                F.max("line_no").alias("last_line_no"),
                F.count("reason").alias("bad_events"),
                F.expr("if(count(reason) = 0, 'committed', 'rolled_back') AS status"),
                F.collect_list("line_no").alias("lines"),
            ),
            rolled_back=F.expr("count_if(bad_events > 0)"),
        )
        committed_lines = batches.rows.filter("bad_events = 0").select(
            "batch_no", F.explode("lines").alias("line_no")
        )
        landed_events = events.rows.join(committed_lines, "line_no")
        changes = [
            replace(LANDED_EVENTS, landed_events),
            replace(LANDING_BATCHES, batches.rows),
        ]
        store.commit(store.snapshot(), changes)
    if rollback_count := batches.observed["rolled_back"]:
        log.warning(
            "%d batches were rolled back; see %s", rollback_count, LANDING_BATCHES.name
        )


def build_landing_report(snapshot: Snapshot) -> DataFrame:
    """Return each batch with its status and its event count in the landing table."""
    batch_keys = ["run_id", "batch_no"]
    landed_counts = (
        snapshot.read(LANDED_EVENTS)
        .groupBy(*batch_keys)
        .agg(F.count("*").alias("landed_events"))
    )
    return (
        snapshot.read(LANDING_BATCHES)
        .join(landed_counts, batch_keys, "left")
        .fillna({"landed_events": 0})
    )
