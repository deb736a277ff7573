"""Date and time arithmetic on UTC ``timestamp_ntz`` columns.

``date_trunc``, ``timestampdiff`` and ``date_format`` convert through the session time zone, which
shifts timestamps in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlog.schema import TIME

MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1)
MAX_DAY_RANGES = 32


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def as_utc(value: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive input is assumed to be UTC."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def timestamp_literal(value: datetime) -> Column:
    """Return ``value`` as a UTC timestamp literal."""
    return F.lit(as_utc(value).isoformat()).cast(TIME)


def interval_literal(value: timedelta) -> Column:
    return F.expr(f"INTERVAL {value // timedelta(microseconds=1)} MICROSECONDS")


def start_of_day(col_name: str) -> Column:
    return F.to_date(col_name).cast(TIME)


def start_of_hour(col_name: str) -> Column:
    return F.timestamp_add("HOUR", F.hour(col_name), start_of_day(col_name))


def start_of_minute(col_name: str) -> Column:
    return F.timestamp_add("MINUTE", F.minute(col_name), start_of_hour(col_name))


def epoch_day(col_name: str) -> Column:
    return F.unix_date(F.to_date(col_name))


def day_range_filter(col_name: str, epoch_days: Iterable[int]) -> Column:
    """Build a filter that covers at least the given days and supports Parquet predicate pushdown.

    Consecutive days form one range; beyond MAX_DAY_RANGES, the oldest ranges are merged.
    """
    ranges: list[list[int]] = []
    for day in sorted(epoch_days, reverse=True):
        if ranges and (ranges[-1][0] == day + 1 or len(ranges) == MAX_DAY_RANGES):
            ranges[-1][0] = day
        else:
            ranges.append([day, day + 1])
    midnight = f"CAST(date_from_unix_date({{}}) AS {TIME})".format
    predicates = [
        f"{col_name} >= {midnight(start)} AND {col_name} < {midnight(end)}"
        for start, end in ranges
    ]
    return F.expr(" OR ".join(predicates) or "false")


def start_of_week(col_name: str) -> Column:
    return F.trunc(F.to_date(col_name), "week")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as an exact decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def micros_between(start: Column, end: Column) -> Column:
    return (seconds_between(start, end) * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(col_name: str) -> Column:
    return micros_between(timestamp_literal(EPOCH), F.col(col_name))


def from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_add(
        "MICROSECOND", micros.cast("bigint"), timestamp_literal(EPOCH)
    )
