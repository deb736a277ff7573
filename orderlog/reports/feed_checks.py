"""Data quality checks on the captured feed and polled pages, run before or alongside ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.functions.numbers import ratio
from orderlog.functions.times import seconds_between
from orderlog.operators.graph import resolve_chain_ends
from orderlog.operators.keyed import join_lookup
from orderlog.operators.ordered import with_window_columns
from orderlog.reports.monitoring import get_latest_offset
from orderlog.sources.feed import (
    BATCH_SIZE,
    DATA_PREFIX,
    ID_PREFIX,
    extract_after_prefix,
    parse_events,
    with_envelope,
)
from orderlog.sources.pages import extract_page_cursors
from orderlog.storage.scratch import ScratchSpace

ANNOUNCED_OFFSET_PATTERN = r"^[0-9]{1,18}\z"


def run_summary(lines: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Return the event count, duration, throughput and batch count for each reader run."""
    duration_seconds = seconds_between(F.min("received_at"), F.max("received_at")).cast(
        "double"
    )
    event_count = F.count_if("is_event")
    parsed = with_envelope(lines, extract_after_prefix(DATA_PREFIX), payload=False)
    return parsed.groupBy("run_id").agg(
        event_count.alias("events_processed"),
        duration_seconds.alias("execution_time_seconds"),
        F.zeroifnull(ratio(event_count, duration_seconds)).alias("events_per_second"),
        F.ceil(event_count / batch_size).alias("batches_processed"),
    )


def find_lost_frames(lines: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Find frames that announced an offset but had no well-formed event and need refetching.

    In a run's sequence of ID lines and well-formed events, a lost frame is an ID line that is not
    immediately followed by an event.
    """
    raw_offset = extract_after_prefix(ID_PREFIX)
    offset = F.when(
        raw_offset.rlike(ANNOUNCED_OFFSET_PATTERN), raw_offset.cast("bigint")
    )
    id_lines = lines.filter(F.col("line").startswith(ID_PREFIX)).select(
        "line_no",
        "run_id",
        offset.alias("event_offset"),
        F.lit(False).alias("delivered"),
    )
    events = parse_events(lines, payload=False).filter("well_formed")
    staged = scratch.stage(
        id_lines.union(events.select(*id_lines.columns[:-1], F.lit(True)))
    )
    lost_frames = with_window_columns(
        staged.rows,
        ["line_no"],
        group_by=["run_id"],
        following=["delivered"],
        row_count=staged.count,
    ).filter("NOT delivered AND following.delivered IS NOT TRUE")
    delivered_offsets = (
        staged.rows.filter("delivered")
        .selectExpr("event_offset", "true AS seen")
        .distinct()
    )
    return join_lookup(
        lost_frames, delivered_offsets, "event_offset", "left", nulls_by="line_no"
    ).selectExpr(
        "line_no",
        "run_id",
        "event_offset AS announced_offset",
        "seen IS NOT NULL AS seen_elsewhere",
    )


def check_resume_position(lines: DataFrame, raw_log: DataFrame) -> DataFrame:
    """Count feed events that resuming after the latest stored offset would ingest, skip or lose."""
    resume_offset = F.lit(get_latest_offset(raw_log)).cast("bigint")
    events = parse_events(lines, payload=False).filter("well_formed")
    stored_events = raw_log.select("event_offset", F.col("event_id").alias("stored_id"))
    status = (
        F.when(F.col("event_offset") > resume_offset, "new")
        .when(F.col("stored_id") == F.col("event_id"), "stored")
        .when(F.col("stored_id").isNotNull(), "offset_reused")
        .otherwise("missed")
    )
    return (
        join_lookup(events, stored_events, "event_offset", "left")
        .groupBy(status.alias("verdict"))
        .agg(
            resume_offset.alias("resume_offset"),
            F.count("*").alias("event_count"),
            F.count_distinct("event_offset").alias("distinct_offsets"),
            F.min("line_no").alias("first_line_no"),
        )
    )


def find_cursor_chains(pages: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Follow pagination cursors to find the contiguous feed ranges that the poller read."""
    advancing_cursors = extract_page_cursors(pages).filter("next_since > since")
    edges = scratch.stage(
        advancing_cursors.groupBy(F.col("since").alias("node")).agg(
            F.max("next_since").alias("target")
        )
    ).rows
    in_degrees = edges.groupBy(F.col("target").alias("node")).count()
    return (
        resolve_chain_ends(edges, scratch)
        .join(in_degrees, "node", "left")
        .filter("count IS NULL")
        .selectExpr("node AS start_since", "target AS end_since", "hops AS link_count")
    )
