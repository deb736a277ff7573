"""Small numeric expressions used by most reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles to avoid decimal rounding. Return null if ``denominator`` is 0."""
    return F.try_divide(_to_double(numerator), _to_double(denominator))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    return F.try_divide(_to_double(numerator) * 100, _to_double(denominator))


def zero_if_null(col_name: str) -> Column:
    """Replace nulls with 0, keeping the column name."""
    return F.coalesce(col_name, F.lit(0)).alias(col_name)
