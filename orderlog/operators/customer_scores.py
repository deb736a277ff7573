"""Two processors that extract customer scores and serve as examples for custom processors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.functions.convert import to_whole_number
from orderlog.functions.json_text import with_json_fields
from orderlog.schema import INTEGER, TEXT, Table

CUSTOMER_SCORES = Table.of(
    "customer_scores", event_type=TEXT, customer_id=TEXT, score=INTEGER
)


def loyalty_points(events: DataFrame) -> DataFrame:
    """Extract the points awarded by each loyalty event."""
    return _extract_scores(events, "points")


def recommendation_scores(events: DataFrame) -> DataFrame:
    """Extract the NPS rating from each feedback event, ignoring the rest of the feedback."""
    return _extract_scores(events, "nps")


def _extract_scores(events: DataFrame, score_field: str) -> DataFrame:
    parsed = with_json_fields(
        events, "fields", F.col("payload"), ["customer_id", score_field]
    )
    return parsed.filter("fields.customer_id IS NOT NULL").select(
        "event_type",
        F.lower("fields.customer_id").alias("customer_id"),
        to_whole_number(f"fields.{score_field}", INTEGER).alias("score"),
    )
