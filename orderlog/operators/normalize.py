"""Normalize validated events into the four order tables.

The result is equivalent to applying the events sequentially in ``line_no`` order: the first write
of a key wins, the last payment sets an order's amounts, and a row may only reference an order that
already exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.operators.keyed import first_by_key
from orderlog.operators.validation import NO_ORDER
from orderlog.schema import (
    ORDER_CREATED,
    ORDER_AMOUNT_COLUMNS,
    PAYMENT_CAPTURED,
    REJECTED_EVENTS,
    EventRoute,
)

ORDER_HEADER = ("visit_id", "service_type", "order_ts", "location_code")
# Predicates on the output of ``merge_order_events``.
IS_NEW = "NOT was_stored AND created_line IS NOT NULL"
IS_UPDATED = "was_stored AND was_paid"
IS_REFERENCED_BEFORE_CREATION = (
    "NOT was_stored AND (created_line IS NULL OR first_line < created_line)"
)

_PRECEDES_ORDER_CREATION = (
    "order_id = absent_id AND (absent_until IS NULL OR line_no < absent_until)"
)


def merge_order_events(valid_events: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Merge valid events with stored orders and return the final state of each referenced order.

    In addition to the order columns, the result has ``was_stored`` (the order already existed),
    ``stored`` (its previous row), ``was_paid`` (paid in this batch), ``created_line`` (line of its
    first creation event) and ``first_line`` (first line that references it). For stored orders
    with no payment in the batch, ``stored_orders`` only needs to supply the id.
    """
    creation_line = f"CASE WHEN event_type = '{ORDER_CREATED}' THEN line_no END"
    payment_line = f"CASE WHEN event_type = '{PAYMENT_CAPTURED}' THEN line_no END"
    header_columns = ", ".join(ORDER_HEADER)
    amount_columns = ", ".join(ORDER_AMOUNT_COLUMNS)
    order_events = valid_events.filter("order_id IS NOT NULL")
    aggregated = order_events.groupBy("order_id").agg(
        F.expr("min(line_no) AS first_line"),
        F.expr(f"min({creation_line}) AS created_line"),
        F.expr(f"max({payment_line}) AS paid_line"),
        F.expr(
            f"min_by(struct(received_at, {header_columns}), {creation_line}) AS created"
        ),
        F.expr(
            f"max_by(struct(received_at, {amount_columns}), {payment_line}) AS paid"
        ),
    )
    previous_state = stored_orders.selectExpr(
        "order_id", "true AS found", "struct(*) AS stored"
    )
    # Checking the last payment is enough: if it precedes the order's creation, so do all others.
    joined = aggregated.join(previous_state, "order_id", "left").selectExpr(
        "*",
        "found IS NOT NULL AS was_stored",
        "paid_line IS NOT NULL AND (found OR paid_line > created_line) IS TRUE AS was_paid",
    )
    return joined.selectExpr(
        "order_id",
        *(
            f"if(was_stored, stored.{name}, created.{name}) AS {name}"
            for name in ORDER_HEADER
        ),
        *(
            f"if(was_paid, paid.{name}, stored.{name}) AS {name}"
            for name in ORDER_AMOUNT_COLUMNS
        ),
        "if(was_stored, stored.created_at, created.received_at) AS created_at",
        """CASE WHEN was_paid THEN paid.received_at
                WHEN was_stored THEN stored.updated_at
                ELSE created.received_at END AS updated_at""",
        "stored",
        "was_stored",
        "was_paid",
        "created_line",
        "first_line",
    )


def find_missing_orders(merged_orders: DataFrame) -> DataFrame:
    """Return the orders that are referenced before they exist. The result is normally small."""
    return merged_orders.filter(IS_REFERENCED_BEFORE_CREATION).selectExpr(
        "order_id AS absent_id", "created_line AS absent_until"
    )


def filter_accepted_events(
    valid_events: DataFrame, missing_orders: DataFrame
) -> DataFrame:
    return valid_events.join(
        missing_orders, F.expr(_PRECEDES_ORDER_CREATION), "left_anti"
    )


def build_quarantine_rows(validated: DataFrame, missing_orders: DataFrame) -> DataFrame:
    """Build quarantine rows for invalid events and events whose order did not exist yet."""
    invalid = validated.filter("reason IS NOT NULL")
    orphans = (
        validated.filter("reason IS NULL")
        .join(missing_orders, F.expr(_PRECEDES_ORDER_CREATION), "left_semi")
        .withColumn("reason", F.lit(NO_ORDER))
    )
    return invalid.select(*REJECTED_EVENTS.columns).union(
        orphans.select(*REJECTED_EVENTS.columns)
    )


def get_new_rows(
    accepted: DataFrame, route: EventRoute, stored: DataFrame
) -> DataFrame:
    """Return the first accepted event for each new key, as a table row with its ``line_no``."""
    (key,) = route.table.key
    *data_columns, timestamp_column = route.table.columns
    rows = accepted.filter(F.col("event_type") == route.event_type).selectExpr(
        "line_no", *data_columns, f"received_at AS {timestamp_column}"
    )
    return first_by_key(rows, key, ["line_no"]).join(
        stored.select(key), key, "left_anti"
    )
