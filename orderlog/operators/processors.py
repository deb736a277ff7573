"""Register custom processors for event types.

A processor is a DataFrame transformation, so it runs on the cluster like the built-in ones::

    processors = Processors()

    @processors.register("table_cleared", into=CLEARED_TABLES)
    def extract_cleared_tables(events):
        return events.select("ts", F.get_json_object("payload", "$.table").alias("table_no"))

    ingest(store, lines, processors=processors)
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.schema import EVENT_COLUMNS, ROUTES, EventRoute, Table

Transform = Callable[[DataFrame], DataFrame]


class Processors:
    """Registry of processors keyed by exact event type. Custom processors override built-in ones."""

    def __init__(self) -> None:
        self._registered: dict[str, tuple[Table, Transform]] = {}

    def register(
        self, event_type: str, into: Table
    ) -> Callable[[Transform], Transform]:
        """Return a decorator that registers a transform whose output is appended to ``into``.

        The transform receives the well-formed events of ``event_type``, including duplicates,
        with ``line_no``, ``received_at`` and the envelope columns.
        """

        def decorator(transform: Transform) -> Transform:
            self._registered[event_type] = (into, transform)
            return transform

        return decorator

    @property
    def event_types(self) -> list[str]:
        return list(self._registered)

    @property
    def tables(self) -> list[Table]:
        return list(dict.fromkeys(table for table, _ in self._registered.values()))

    @property
    def built_in_routes(self) -> list[EventRoute]:
        return [route for route in ROUTES if route.event_type not in self._registered]

    def dispatch(self, events: DataFrame) -> list[tuple[Table, DataFrame]]:
        """Apply each processor to its events and return (target table, output rows) pairs."""
        input_events = events.select("line_no", "received_at", *EVENT_COLUMNS)
        return [
            (table, transform(input_events.filter(F.col("event_type") == event_type)))
            for event_type, (table, transform) in self._registered.items()
        ]
