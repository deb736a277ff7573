"""Order-level metrics derived from line items, payments and feedback.

Child tables are always aggregated per order before joining. This prevents join fan-out from
multiple payments or feedback rows, and shrinks skewed orders before the shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlog.functions.business import (
    TOLERANCE,
    is_paid,
    line_price,
    order_total,
    sales_tax,
)
from orderlog.functions.convert import to_uuid
from orderlog.functions.numbers import zero_if_null
from orderlog.operators.keyed import narrow_to_batch
from orderlog.schema import MONEY_SUM


def _item_metric_columns() -> list[Column]:
    return [
        F.count("*").alias("item_count"),
        F.sum("qty").alias("total_items"),
        F.sum("extended_price").alias("calculated_subtotal"),
    ]


def order_metrics(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute item count, quantity and subtotal per order (0, null and null if it has no items)."""
    item_metrics = items.groupBy("order_id").agg(*_item_metric_columns())
    return (
        orders.select("order_id")
        .join(item_metrics, "order_id", "left")
        .fillna({"item_count": 0})
    )


def requested_order_metrics(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Compute ``order_metrics`` for each distinct valid UUID requested, even for unknown orders."""
    order_ids = (
        requests.select(to_uuid("order_id").alias("order_id")).dropna().distinct()
    )
    return order_metrics(
        order_ids, narrow_to_batch(items, order_ids, "order_id", requests.count())
    )


def single_order_metrics(items: DataFrame, order_id: str) -> DataFrame:
    """Compute ``order_metrics`` for one ID using predicate pushdown. Always returns one row."""
    if not re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", order_id.lower()):
        raise ValueError(f"not a UUID: {order_id!r}")
    order_id_literal = F.lit(order_id.lower())
    metrics = items.filter(F.col("order_id") == order_id_literal).agg(
        *_item_metric_columns()
    )
    return metrics.select(order_id_literal.alias("order_id"), "*")


def check_order_amounts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Recompute each paid order's subtotal, tax and total and compare them to the stored values."""
    expected_price = line_price(F.col("unit_price"), F.col("qty"))
    item_totals = items.groupBy("order_id").agg(
        F.count_if(F.col("extended_price") != expected_price).alias("mispriced_lines"),
        F.sum(expected_price).alias("line_sum"),
    )
    subtotal = F.coalesce("line_sum", F.lit(0)).cast(MONEY_SUM)
    tax = sales_tax(subtotal)
    expected = {
        "subtotal": subtotal,
        "tax": tax,
        "total": order_total(subtotal, tax, F.col("tip")),
    }
    return (
        orders.filter(is_paid())
        .join(item_totals, "order_id", "left")
        .select(
            "order_id",
            zero_if_null("mispriced_lines"),
            *(
                value.cast(MONEY_SUM).alias(f"expected_{name}")
                for name, value in expected.items()
            ),
            *(
                F.equal_null(name, value).alias(f"{name}_ok")
                for name, value in expected.items()
            ),
        )
    )


def reconcile_order_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each order against the sum of its payments, so split payments count as settled."""
    charges = payments.groupBy("order_id", "method", "amount", "auth_code").agg(
        F.count("*").alias("times")
    )
    charge_count = F.col("times")
    payment_totals = charges.groupBy("order_id").agg(
        F.sum(charge_count).alias("payment_count"),
        F.sum(F.col("amount") * charge_count).cast(MONEY_SUM).alias("paid"),
        F.sum(F.when(F.col("auth_code").isNotNull(), charge_count - 1)).alias(
            "repeated_charges"
        ),
    )
    balance = (F.col("total") - F.coalesce("paid", F.lit(0))).cast(MONEY_SUM)
    status = (
        F.when(F.col("payment_count").isNull(), "unpaid")
        .when(~is_paid(), "no_total")
        .when(balance > TOLERANCE, "short")
        .when(balance < -TOLERANCE, "over")
        .otherwise("settled")
    )
    return orders.join(payment_totals, "order_id", "left").select(
        "order_id",
        zero_if_null("payment_count"),
        zero_if_null("paid"),
        balance.alias("balance"),
        status.alias("status"),
        zero_if_null("repeated_charges"),
    )


def order_facts(
    orders: DataFrame, items: DataFrame, payments: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Build a denormalized fact table with one row per order.

    ``main_category`` is the category of the line item with the highest extended price.
    """
    price_desc_key = F.struct(-F.col("extended_price"), "order_item_id")
    item_metrics = items.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        F.sum("extended_price").alias("item_revenue"),
        F.min_by("category", price_desc_key).alias("main_category"),
    )
    payment_metrics = payments.groupBy("order_id").agg(
        F.count("*").alias("payment_count"), F.sum("amount").alias("paid")
    )
    feedback_metrics = feedback.groupBy("order_id").agg(
        F.count("*").alias("feedback_count"), F.avg("rating").alias("avg_rating")
    )
    return (
        orders.join(item_metrics, "order_id", "left")
        .join(payment_metrics, "order_id", "left")
        .join(feedback_metrics, "order_id", "left")
        .select(
            "order_id",
            F.to_date("order_ts").alias("order_date"),
            "location_code",
            "service_type",
            "total",
            zero_if_null("item_count"),
            "item_revenue",
            "main_category",
            zero_if_null("payment_count"),
            "paid",
            zero_if_null("feedback_count"),
            "avg_rating",
        )
    )
