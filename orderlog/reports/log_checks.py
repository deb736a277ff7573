"""Data quality checks on the raw log: profiling, completeness and table reconciliation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.functions.business import is_location_code
from orderlog.functions.json_text import json_type, with_json, with_json_fields
from orderlog.functions.numbers import percentage
from orderlog.operators import audit
from orderlog.operators.keyed import join_lookup
from orderlog.operators.ordered import with_window_columns
from orderlog.operators.routing import by_route, union_stored_keys, with_is_stored
from orderlog.schema import ROUTES
from orderlog.storage.scratch import ScratchSpace

log = logging.getLogger(__name__)


def routing_report(raw_log: DataFrame) -> DataFrame:
    """Summarize each event type in the log and the table it is routed to, if any."""
    target_table = by_route(lambda route: route.table.name)
    return raw_log.groupBy("event_type").agg(
        target_table.alias("target_table"),
        target_table.isNotNull().alias("known"),
        F.count("*").alias("event_count"),
        F.min("event_offset").alias("first_offset"),
        F.max("event_offset").alias("last_offset"),
        F.max("ts").alias("last_ts"),
    )


def warn_about_unknown_types(routing: DataFrame) -> None:
    """Log one warning if ``routing_report`` shows types that no processor knows."""
    type_count, event_count, most_common_type = (
        routing.filter("NOT known")
        .agg(F.count("*"), F.sum("event_count"), F.max_by("event_type", "event_count"))
        .first()
    )
    if type_count:
        log.warning(
            "%d events of %d types have no processor, mostly %r",
            event_count,
            type_count,
            most_common_type,
        )


def find_offset_gaps(raw_log: DataFrame) -> DataFrame:
    """Find gaps between stored offsets, with the event timestamps before and after each gap."""
    offsets = raw_log.select("event_offset", "ts")
    return (
        with_window_columns(offsets, ["event_offset"], previous=["event_offset", "ts"])
        .filter("event_offset > previous.event_offset + 1")
        .selectExpr(
            "previous.event_offset + 1 AS gap_start",
            "event_offset - 1 AS gap_end",
            "event_offset - 1 - previous.event_offset AS missing_count",
            "previous.ts AS ts_before",
            "ts AS ts_after",
        )
    )


def check_location_keys(raw_log: DataFrame, orders: DataFrame) -> DataFrame:
    """Check that each partition key is a valid location code and matches its orders' location."""
    event_counts = (
        with_json_fields(raw_log, "fields", F.col("payload"), ["order_id"])
        .groupBy("partition_key", F.lower("fields.order_id").alias("order_id"))
        .count()
    )
    is_linked = F.col("location_code").isNotNull()
    is_wrong_location = is_linked & ~F.col("location_code").eqNullSafe(
        F.col("partition_key")
    )
    return (
        join_lookup(
            event_counts, orders.select("order_id", "location_code"), "order_id", "left"
        )
        .groupBy("partition_key")
        .agg(
            is_location_code(F.col("partition_key")).alias("valid_format"),
            F.sum("count").alias("event_count"),
            F.sum(F.when(is_linked, F.col("count")).otherwise(0)).alias(
                "linked_events"
            ),
            F.sum(F.when(is_wrong_location, F.col("count")).otherwise(0)).alias(
                "wrong_location"
            ),
        )
    )


def payload_field_drift(raw_log: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Profile top-level payload fields by event type and JSON type to detect schema drift."""
    parsed = with_json(raw_log, "fields", F.col("payload"), "map<string, variant>")
    # Keep the last value for duplicate keys. Append a null sentinel entry to each event so that
    # the same aggregation also counts the events of each type.
    entries_sql = """CASE WHEN size(array_distinct(map_keys(fields))) = size(fields)
        THEN map_entries(fields)
        ELSE filter(map_entries(fields), (entry, index) ->
            NOT array_contains(slice(map_keys(fields), index + 2, size(fields)), entry.key)) END"""
    fields = parsed.filter("fields IS NOT NULL").selectExpr(
        "event_type",
        "event_offset",
        f"inline(array_append({entries_sql}, NULL)) AS (field, value)",
    )
    value_type = json_type(F.col("value")).alias("value_kind")
    counts = fields.groupBy("event_type", "field", value_type).agg(
        F.count("*").alias("event_count"),
        F.min("event_offset").alias("first_offset"),
        F.max("event_offset").alias("last_offset"),
    )
    counts = scratch.stage(counts).rows
    event_totals = counts.filter("field IS NULL").selectExpr(
        "event_type", "event_count AS events"
    )
    field_counts = join_lookup(
        counts.filter("field IS NOT NULL"), event_totals, "event_type"
    )
    return field_counts.select(
        *counts.columns, percentage("event_count", "events").alias("share")
    )


def find_missing_records(
    raw_log: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    feedback: DataFrame,
    audit_log: DataFrame,
) -> DataFrame:
    """Find events with no record in their target table, flagging audited order deletions."""
    routed = raw_log.filter(
        F.col("event_type").isin([route.event_type for route in ROUTES])
    )
    key_columns = [route.table.key[0] for route in ROUTES]
    events = with_json_fields(routed, "fields", F.col("payload"), key_columns).select(
        "event_offset",
        "event_type",
        F.lower(by_route(lambda route: F.col("fields")[route.table.key[0]])).alias(
            "row_id"
        ),
        F.lower("fields.order_id").alias("order_id"),
    )
    stored_keys = union_stored_keys(orders, items, payments, feedback)
    deleted_orders = (
        audit.get_order_changes(audit_log)
        .filter(F.col("operation") == audit.DELETE)
        .select("order_id", F.lit(True).alias("order_deleted"))
        .distinct()
    )
    missing = with_is_stored(events, stored_keys, "event_offset").filter(
        "NOT is_stored"
    )
    flagged = join_lookup(
        missing.drop("is_stored"), deleted_orders, "order_id", "left", "event_offset"
    )
    return flagged.fillna({"order_deleted": False})
