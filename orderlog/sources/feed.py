"""Parse server-sent event (SSE) text into typed event envelopes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.functions.convert import to_utc_time, to_uuid, to_whole_number
from orderlog.functions.json_text import (
    escape_numbers,
    unescape_numbers,
    with_json_fields,
)
from orderlog.schema import FEED_LINES
from orderlog.session import repartition_small_scan
from orderlog.storage.files import SharedPath

DATA_PREFIX = "data: "
ID_PREFIX = "id: "
# Reader limits: events per batch, events per run and run duration.
BATCH_SIZE = 50
RUN_EVENTS = 5000
MAX_RUN_DURATION = timedelta(seconds=300)
# Run termination reasons.
END_OF_INPUT = "end_of_input"
MAX_EVENTS = "max_events"
TIMEOUT = "timeout"
HEADER_FIELDS = ("offset", "event_id", "event_type", "ts", "partition_key")
WELL_FORMED_PREDICATE = (
    "event_offset IS NOT NULL AND event_id IS NOT NULL"
    " AND event_type IS NOT NULL AND ts IS NOT NULL"
)

_JSON_OBJECT_START_PATTERN = r'^\s*\{\s*"'
_QUOTED_PAYLOAD_PATTERN = r'"payload"\s*:\s*"'


class FeedUnavailableError(RuntimeError):
    """Raised when the feed capture path does not exist."""


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read captured feed lines from a Parquet file or directory."""
    if not SharedPath(spark, path).exists():
        raise FeedUnavailableError(f"no captured feed at {path}")
    return repartition_small_scan(
        spark.read.schema(FEED_LINES.schema).parquet(path), "line_no"
    )


def extract_after_prefix(prefix: str) -> Column:
    """Strip ``prefix`` from ``line``, or return null if it doesn't start with that exact prefix."""
    return F.when(
        F.col("line").startswith(prefix), F.substr("line", F.lit(len(prefix) + 1))
    )


def with_envelope(rows: DataFrame, text: Column, payload: bool = True) -> DataFrame:
    """Add event envelope columns parsed from the JSON in ``text``, keeping every row.

    ``is_event`` is true if the text is a single complete, non-empty JSON object. Fields that are
    missing or fail conversion are null, and ``well_formed`` is true if all required fields are
    non-null. Pass ``payload=False`` to avoid copying the payload.
    """
    fields = (*HEADER_FIELDS, "payload") if payload else HEADER_FIELDS
    has_fields = F.isnotnull("_event.offset") | text.rlike(_JSON_OBJECT_START_PATTERN)
    columns = [
        (F.isnotnull("_event") & has_fields).alias("is_event"),
        to_whole_number("_event.offset").alias("event_offset"),
        to_uuid("_event.event_id").alias("event_id"),
        unescape_numbers(F.col("_event.event_type")).alias("event_type"),
        to_utc_time("_event.ts", shortcut=True).alias("ts"),
        unescape_numbers(F.col("_event.partition_key")).alias("partition_key"),
    ]
    if payload:
        columns.append(
            _extract_payload_json(text, F.col("_event.payload")).alias("payload")
        )
    parsed = with_json_fields(rows, "_event", escape_numbers(text), fields)
    return parsed.select(*rows.columns, *columns).withColumn(
        "well_formed", F.expr(WELL_FORMED_PREDICATE)
    )


def _extract_payload_json(event_json: Column, parsed_payload: Column) -> Column:
    """Return the payload as JSON, reparsing the rare string payloads ``from_json`` unquotes."""
    payload_variant = F.try_variant_get(
        F.try_parse_json(event_json), "$.payload", "variant"
    )
    is_string = event_json.rlike(_QUOTED_PAYLOAD_PATTERN) & (
        F.schema_of_variant(payload_variant) == "STRING"
    )
    quoted_payload = F.when(
        parsed_payload.isNotNull() & is_string, F.to_json(payload_variant)
    )
    return unescape_numbers(F.coalesce(quoted_payload, parsed_payload, F.lit("{}")))


def parse_data_lines(lines: DataFrame, payload: bool = True) -> DataFrame:
    """Filter to SSE data lines and add the ``with_envelope`` columns."""
    data_lines = lines.filter(F.col("line").startswith(DATA_PREFIX))
    return with_envelope(data_lines, extract_after_prefix(DATA_PREFIX), payload)


def parse_events(lines: DataFrame, payload: bool = True) -> DataFrame:
    """Parse batch or streaming feed lines into one row per event, keeping the input columns.

    Non-event lines are dropped, never concatenated with adjacent lines. Duplicate events are kept.
    """
    return parse_data_lines(lines, payload).filter("is_event").drop("is_event")
