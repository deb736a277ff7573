"""Data quality checks that find and count violations in the order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.functions.business import TOLERANCE
from orderlog.operators.keyed import join_lookup, union_all
from orderlog.schema import MONEY_SUM

# Message templates for the consistency checks; %d is the violation count.
CONSISTENCY_MESSAGES = {
    "orders_without_items": "Found %d orders without items",
    "payment_amount_mismatches": "Found %d orders where payment amount != order total",
}


def find_orphaned_rows(child_rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Return rows whose non-null ``order_id`` has no matching order."""
    rows_with_order_id = child_rows.filter(F.col("order_id").isNotNull())
    return join_lookup(
        rows_with_order_id, orders.select("order_id"), "order_id", "left_anti"
    )


def _count_items_per_order(items: DataFrame) -> DataFrame:
    """Count items per order to shrink skewed orders before the shuffle.

    Spark would optimize away a plain ``distinct``.
    """
    return items.groupBy("order_id").agg(F.count("*").alias("lines"))


def find_orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    orders_with_counts = orders.join(_count_items_per_order(items), "order_id", "left")
    return orders_with_counts.filter("lines IS NULL").drop("lines")


def find_mismatched_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return payments that differ from the order total, including each part of a split payment."""
    joined = join_lookup(payments, orders.select("order_id", "total"), "order_id")
    return joined.filter(F.abs(F.col("amount") - F.col("total")) > TOLERANCE)


def find_orders_with_negative_amounts(orders: DataFrame) -> DataFrame:
    """Return orders with a negative total, subtotal or tax. Tips are not checked."""
    return orders.filter("total < 0 OR subtotal < 0 OR tax < 0")


def _count_violations(
    check_name: str, violations: DataFrame, weight: str = "1"
) -> DataFrame:
    return violations.selectExpr(
        f"'{check_name}' AS check_name", f"coalesce(sum({weight}), 0) AS count"
    )


def quality_report(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count orphaned items, payment mismatches and negative amounts. All should be zero."""
    orphaned = _count_items_per_order(items).join(orders, "order_id", "left_anti")
    counts = [
        _count_violations("orphaned_order_items", orphaned, weight="lines"),
        _count_violations(
            "payment_amount_mismatches", find_mismatched_payments(payments, orders)
        ),
        _count_violations(
            "negative_amounts", find_orders_with_negative_amounts(orders)
        ),
    ]
    return union_all(counts).selectExpr("*", "0L AS expected", "count = 0 AS passed")


def check_consistency(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Check for orders without items and mismatched payments, with a status and message each."""
    counts = _count_violations(
        "orders_without_items", find_orders_without_items(orders, items)
    ).union(
        _count_violations(
            "payment_amount_mismatches", find_mismatched_payments(payments, orders)
        )
    )
    messages = [
        F.when(F.col("check_name") == name, F.format_string(template, "count"))
        for name, template in CONSISTENCY_MESSAGES.items()
    ]
    return counts.select(
        "check_name",
        F.when(F.col("count") > 0, "WARNING").otherwise("OK").alias("status"),
        F.coalesce(*messages).alias("details"),
    )


def find_violations(
    orders: DataFrame, items: DataFrame, payments: DataFrame, feedback: DataFrame
) -> DataFrame:
    """List quality, consistency and referential integrity violations with the affected amounts."""
    checks = {
        "orphaned_order_items": (
            find_orphaned_rows(items, orders),
            "order_item_id",
            "extended_price",
        ),
        "orphaned_payments": (
            find_orphaned_rows(payments, orders),
            "payment_id",
            "amount",
        ),
        "orphaned_feedback": (
            find_orphaned_rows(feedback, orders),
            "feedback_id",
            "NULL",
        ),
        "orders_without_items": (
            find_orders_without_items(orders, items),
            "order_id",
            "total",
        ),
        "payment_amount_mismatches": (
            find_mismatched_payments(payments, orders),
            "payment_id",
            "amount - total",
        ),
        "negative_amounts": (
            find_orders_with_negative_amounts(orders),
            "order_id",
            "least(total, subtotal, tax)",
        ),
    }
    return union_all(
        violations.selectExpr(
            f"'{name}' AS check_name",
            f"{id_column} AS row_id",
            "order_id",
            f"CAST({amount_expr} AS {MONEY_SUM}) AS amount",
        )
        for name, (violations, id_column, amount_expr) in checks.items()
    )
