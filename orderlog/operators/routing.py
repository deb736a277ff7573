"""Match events to their target tables by event type."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlog.operators.keyed import join_lookup, union_all
from orderlog.schema import ROUTES, EventRoute


def by_route(get_value: Callable[[EventRoute], Column | str]) -> Column:
    """Return ``get_value(route)`` for the row's event type, or null if the type has no route."""
    cases = [
        F.when(F.col("event_type") == route.event_type, get_value(route))
        for route in ROUTES
    ]
    return F.coalesce(*cases)


def union_stored_keys(
    orders: DataFrame, items: DataFrame, payments: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Return every stored row's key as ``row_id``, with the ``event_type`` routed to its table."""
    return union_all(
        rows.select(F.lit(route.event_type), *route.table.key).toDF(
            "event_type", "row_id"
        )
        for route, rows in zip(ROUTES, (orders, items, payments, feedback))
    )


def with_is_stored(
    events: DataFrame, stored_keys: DataFrame, salt_column: str
) -> DataFrame:
    """Add ``is_stored``: whether ``union_stored_keys`` has the event's ``row_id`` (false if null)."""
    join_key = F.when(F.isnotnull("row_id"), F.struct("event_type", "row_id")).alias(
        "record"
    )
    lookup = stored_keys.select(join_key, F.lit(True).alias("is_stored"))
    joined = join_lookup(
        events.select("*", join_key), lookup, "record", "left", nulls_by=salt_column
    )
    return joined.drop("record").fillna({"is_stored": False})
