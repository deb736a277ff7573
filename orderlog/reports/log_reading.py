"""Consumer queries on the raw log: pagination, latest events and payload search."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlog.functions.json_text import json_type, may_contain_any, with_json_fields
from orderlog.operators.threshold import kth_largest
from orderlog.schema import EVENT_COLUMNS

DEFAULT_PAGE_SIZE = 1000
MAX_PAGE_SIZE = 5000
BUFFER_CAPACITY = 100_000

JsonScalar = str | int | float | Decimal | bool


@dataclass(frozen=True)
class Page:
    """A page of events in offset order, with the cursor for the next page."""

    events: DataFrame
    next_since: int


def check_page_size(size: int) -> None:
    if not 1 <= size <= MAX_PAGE_SIZE:
        raise ValueError(f"a page holds 1 to {MAX_PAGE_SIZE} events, not {size}")


def read_page(
    raw_log: DataFrame, since: int = 0, limit: int = DEFAULT_PAGE_SIZE
) -> Page:
    """Return the first ``limit`` events after offset ``since``.

    The end offset is computed from the offset column alone, so payloads are only read for the
    page's range. An empty page leaves the cursor unchanged.
    """
    if since < 0:
        raise ValueError(f"since must not be negative, got {since}")
    check_page_size(limit)
    remaining_events = raw_log.filter(F.col("event_offset") > since)
    offsets = (
        remaining_events.select("event_offset").orderBy("event_offset").limit(limit)
    )
    next_since = offsets.agg(F.max("event_offset")).first()[0] or since
    events = remaining_events.filter(F.col("event_offset") <= next_since).select(
        *EVENT_COLUMNS
    )
    return Page(events.orderBy("event_offset").limit(limit), next_since)


def latest_offsets_predicate(raw_log: DataFrame, capacity: int) -> Column:
    """Return a predicate that matches the ``capacity`` rows with the highest offsets."""
    if capacity < 1:
        raise ValueError(f"capacity must be positive, got {capacity}")
    min_offset = kth_largest(raw_log, "event_offset", capacity)
    return F.lit(True) if min_offset is None else F.col("event_offset") >= min_offset


def get_latest_events(raw_log: DataFrame, capacity: int = BUFFER_CAPACITY) -> DataFrame:
    """Return the latest ``capacity`` events by offset."""
    return raw_log.filter(latest_offsets_predicate(raw_log, capacity)).select(
        *EVENT_COLUMNS
    )


def search_payloads(raw_log: DataFrame, pattern: Mapping[str, JsonScalar]) -> DataFrame:
    """Return events whose top-level payload fields match every key-value pair in ``pattern``.

    Numbers are compared by value and never match strings. Payloads are prefiltered so that only
    those that may contain the search strings, literally or escaped, are parsed.
    """
    payload = F.col("payload")
    for term in [
        *pattern,
        *(value for value in pattern.values() if isinstance(value, str)),
    ]:
        raw_log = raw_log.filter(may_contain_any(payload, term))
    matches = with_json_fields(raw_log, "fields", payload, pattern, "variant")
    for name, expected in pattern.items():
        matches = matches.filter(_json_value_equals(F.col("fields")[name], expected))
    return matches.filter("fields IS NOT NULL").select(*EVENT_COLUMNS)


def _json_value_equals(value: Column, expected: JsonScalar) -> Column:
    value_type = json_type(value)
    if isinstance(expected, str):
        return (value_type == "string") & (value.try_cast("string") == expected)
    if isinstance(expected, bool):
        return (value_type == "boolean") & (value.try_cast("boolean") == expected)
    if expected is None:
        return F.lit(False)
    if not isinstance(expected, int | float | Decimal):
        raise TypeError(f"a pattern must be flat, got {expected!r}")
    # Doubles cover the full range; decimals distinguish numbers that round to the same double.
    number = F.lit(str(expected))
    is_equal = [
        value.try_cast(t).eqNullSafe(number.try_cast(t))
        for t in ("double", "decimal(38,18)")
    ]
    return (value_type == "number") & is_equal[0] & is_equal[1]
