"""Triage report for quarantined events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.operators.keyed import join_lookup
from orderlog.operators.routing import by_route, union_stored_keys, with_is_stored
from orderlog.operators.validation import NO_ORDER, validate
from orderlog.sources.feed import parse_events


def triage_rejected_events(
    rejected: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    feedback: DataFrame,
) -> DataFrame:
    """Return each rejected event with its record key and a recommended ``action``.

    - 'none': the record is already stored, from either an earlier or a corrected event.
    - 'resend': the only problem was a missing parent order, which has since arrived.
    - 'repair': all other cases.
    """
    events = validate(
        parse_events(rejected.selectExpr("line_no", "line", "reason AS refused_for"))
    )
    keyed_events = events.withColumn(
        "row_id", by_route(lambda route: F.col(*route.table.key))
    )
    keyed_events = with_is_stored(
        keyed_events, union_stored_keys(orders, items, payments, feedback), "line_no"
    )
    existing_orders = orders.selectExpr("order_id", "true AS has_order")
    keyed_events = join_lookup(
        keyed_events, existing_orders, "order_id", "left", nulls_by="line_no"
    )
    action = (
        F.when(F.col("is_stored"), "none")
        .when(F.col("has_order") & (F.col("refused_for") == NO_ORDER), "resend")
        .otherwise("repair")
    )
    return keyed_events.select(
        "line_no",
        "event_type",
        F.expr("refused_for AS reason"),
        "row_id",
        action.alias("action"),
    )
