"""Strict casts from JSON field strings to column types. Invalid input returns null.

Spark's casts are lenient (``2025`` is a valid timestamp, for example), so a regex guards each one.
Every function takes the name of a string column. The casts are SQL strings because a batch needs
about thirty, and building them with the Column API would take longer than running a small batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlog.schema import BIGINT, INTEGER, MONEY, TEXT, TIME, UUID, Field

UUID_PATTERN = (
    r"^\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)
INTEGER_PATTERN = r"^[+-]?\d+\z"
NUMBER_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?0*\d{1,4})?\z"
CANONICAL_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}\+00:00\z"
# Groups 1 to 7 capture the year through fractional seconds; group 8 captures the UTC offset. The
# basic format (no separators) requires a time part, since eight digits alone are just a number.
ISO_8601_PATTERN = (
    r"^(?=\d{4}-\d\d-|\d{8}T)(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?)?"
    r"(?:Z|([+-](?:(?:0\d|1[0-7])(?::?[0-5]\d)?|18(?::?00)?)))?\z"
)


def to_uuid(text: str) -> Column:
    """Validate a UUID (8-4-4-4-12 hex digits, case-insensitive) and convert it to lowercase."""
    return _if_matches(text, UUID_PATTERN, f"lower({text})")


def to_whole_number(text: str, data_type: str = BIGINT) -> Column:
    """Parse an integer with no fractional part or exponent."""
    return _if_matches(text, INTEGER_PATTERN, f"try_cast({text} AS {data_type})")


def to_money(text: str) -> Column:
    """Parse a number and round it to cents, with ties away from zero."""
    return _if_matches(text, NUMBER_PATTERN, f"try_cast({text} AS {MONEY})")


def to_rounded_integer(text: str) -> Column:
    """Parse a number and round it to a 32-bit integer, with ties away from zero."""
    return _if_matches(
        text, NUMBER_PATTERN, f"try_cast(try_cast({text} AS decimal(10,0)) AS int)"
    )


def to_utc_time(text: str, shortcut: bool = False) -> Column:
    """Parse an ISO-8601 string as a microsecond UTC timestamp, assuming UTC if it has no offset.

    ``shortcut`` adds a fast path for the feed's canonical format, at the cost of more generated
    code. Across the many fields of a payload, that code would be too large for the JIT compiler.
    """
    # Missing parts leave trailing separators. Non-matching text gets no date, so the cast fails.
    normalized = (
        f"regexp_replace({text}, r'{ISO_8601_PATTERN}|(?s).+', '$1-$2-$3T$4:$5:$6.$7')"
    )
    local_ts = f"try_cast(trim(TRAILING 'T:.' FROM {normalized}) AS {TIME})"
    source_tz = f"'UTC' || regexp_extract({text}, r'{ISO_8601_PATTERN}', 8)"
    utc_ts = f"convert_timezone({source_tz}, 'UTC', {local_ts})"
    if not shortcut:
        return F.expr(utc_ts)
    return _if_matches(
        text, CANONICAL_TIMESTAMP_PATTERN, f"try_cast({text} AS {TIME})", utc_ts
    )


def _if_matches(text: str, pattern: str, value: str, otherwise: str = "NULL") -> Column:
    return F.expr(f"if({text} RLIKE r'{pattern}', {value}, {otherwise})")


_CONVERSIONS = {
    UUID: to_uuid,
    MONEY: to_money,
    INTEGER: to_rounded_integer,
    BIGINT: to_whole_number,
    TIME: to_utc_time,
    TEXT: F.expr,
}


def cast_to_field_type(text: str, field: Field) -> Column:
    """Cast ``text`` to the declared type of ``field`` and alias it to the field's name."""
    return _CONVERSIONS[field.type](text).alias(field.name)
