"""Deduplicate events for the raw log, which stores each offset and each event id once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlog.operators.keyed import (
    is_broadcastable,
    broadcast_if_small,
    narrow_to_batch,
)
from orderlog.schema import EVENT_COLUMNS
from orderlog.storage.scratch import ScratchSpace

LOADED = "loaded"
KNOWN_OFFSET = "known_offset"
KNOWN_ID = "known_id"


def with_outcome(
    events: DataFrame,
    arrival_order: Column,
    batch_size: int,
    raw_log: DataFrame,
    scratch: ScratchSpace,
    closed_offsets: DataFrame | None = None,
    offset_range: Column | None = None,
) -> DataFrame:
    """Add a deduplication ``outcome`` to each well-formed event. ``arrival_order`` must be unique.

    The outcome is 'known_offset' if the offset is already stored, is in ``closed_offsets``, or
    occurred earlier in the batch. Among the remaining events, it is 'known_id' if the id is
    already stored or occurred earlier, and 'loaded' otherwise.

    Duplicate keys are normally rare. In that case the events are not shuffled and are written in
    their original order, which preserves file pruning by offset and time. ``offset_range`` is an
    optional predicate that all event offsets satisfy; stored offsets outside it are not read.
    """
    offsets = raw_log.select("event_offset")
    if closed_offsets is not None:
        offsets = offsets.union(closed_offsets.select("event_offset"))
    if offset_range is not None:
        offsets = offsets.filter(offset_range)
    dedup_rules = (
        ("event_offset", offsets, KNOWN_OFFSET),
        ("event_id", raw_log.select("event_id"), KNOWN_ID),
    )

    classified = events.withColumn("outcome", F.lit(LOADED))
    max_duplicate_keys = 0
    is_loaded = F.col("outcome") == LOADED
    for key, stored_keys, outcome in dedup_rules:
        stored_keys = narrow_to_batch(stored_keys, events, key, batch_size)
        duplicate_keys = scratch.stage(
            _find_duplicate_keys(
                classified.filter(is_loaded), stored_keys, key, arrival_order
            )
        )
        max_duplicate_keys = max(max_duplicate_keys, duplicate_keys.count)
        is_duplicate = (
            is_loaded & F.col("contested") & ~arrival_order.eqNullSafe(F.col("winner"))
        )
        classified = classified.join(
            broadcast_if_small(duplicate_keys.rows, duplicate_keys.count), key, "left"
        ).select(
            *events.columns,
            F.when(is_duplicate, outcome).otherwise(F.col("outcome")).alias("outcome"),
        )
    if is_broadcastable(max_duplicate_keys):
        return classified
    # The joins above will shuffle. Run them on the keys only, so payloads are shuffled just once.
    duplicates = scratch.stage(
        classified.filter(~is_loaded).select(arrival_order.alias("loser"), "outcome")
    ).rows
    flagged = events.join(duplicates, arrival_order == F.col("loser"), "left")
    return flagged.drop("loser").fillna({"outcome": LOADED})


def _find_duplicate_keys(
    events: DataFrame, stored_keys: DataFrame, key: str, arrival_order: Column
) -> DataFrame:
    """Return duplicate event keys with the first arrival as ``winner`` (null if already stored)."""
    batch_keys = events.select(key, arrival_order.alias("arrival"))
    return (
        batch_keys.unionByName(stored_keys, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            F.min("arrival").alias("first"),
            F.count("arrival").alias("arrivals"),
            F.count("*").alias("claims"),
        )
        .filter("arrivals > 0 AND claims > 1")
        .selectExpr(
            key, "true AS contested", "if(arrivals = claims, first, NULL) AS winner"
        )
    )


def as_raw_rows(classified: DataFrame, ingested_at: Column) -> DataFrame:
    """Convert events whose outcome is 'loaded' to raw log rows."""
    return classified.filter(F.col("outcome") == LOADED).select(
        *EVENT_COLUMNS,
        ingested_at.alias("ingested_at"),
        F.current_user().alias("ingested_by"),
    )


def as_events(raw_log: DataFrame) -> DataFrame:
    """Convert raw log rows to feed events, using the offset as ``line_no`` and payload as ``line``."""
    return raw_log.select(
        F.col("event_offset").alias("line_no"),
        F.col("ingested_at").alias("received_at"),
        F.col("payload").alias("line"),
        *EVENT_COLUMNS,
        F.lit(True).alias("is_event"),
        F.lit(True).alias("well_formed"),
    )
