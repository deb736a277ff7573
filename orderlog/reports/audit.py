"""Audit log reports. Changes are ordered by ``audit_id`` because timestamps often tie."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.functions.times import timestamp_literal
from orderlog.operators.audit import (
    DELETE,
    UPDATE,
    get_latest_order_changes,
    get_order_changes,
    with_order_image,
)
from orderlog.operators.ordered import with_window_columns
from orderlog.schema import ORDER_AMOUNT_COLUMNS
from orderlog.storage.scratch import ScratchSpace


def daily_activity(audit_log: DataFrame) -> DataFrame:
    """Count audit entries and changed records by day, table, operation and user."""
    day = F.to_date("logged_at").alias("day")
    return audit_log.groupBy(day, "table_name", "operation", "user_name").agg(
        F.count("*").alias("entry_count"),
        F.count_distinct("record_id").alias("record_count"),
        F.min("audit_id").alias("first_audit_id"),
        F.max("audit_id").alias("last_audit_id"),
    )


def orders_as_of(audit_log: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct the orders table from each order's latest row image at or before ``as_of``."""
    fields = ("service_type", "order_ts", "location_code", *ORDER_AMOUNT_COLUMNS)
    latest_changes = get_latest_order_changes(
        audit_log.filter(F.col("logged_at") <= timestamp_literal(as_of))
    )
    not_deleted = latest_changes.filter(F.col("operation") != DELETE)
    return with_order_image(not_deleted, "new_values", *fields).select(
        "order_id", "audit_id", *fields
    )


def change_history(audit_log: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Build an SCD Type 2 order history with each version's validity period and old/new totals."""
    operation = F.col("operation")
    changes = get_order_changes(audit_log).select(
        "audit_id",
        "order_id",
        "operation",
        "logged_at",
        "new_values",
        F.when(operation == DELETE, F.col("old_values")).alias("old_values"),
    )
    for image_col, total_col in (
        ("old_values", "deleted_total"),
        ("new_values", "new_total"),
    ):
        changes = with_order_image(changes, image_col, "total").withColumnRenamed(
            "total", total_col
        )
    staged = scratch.stage(changes)
    versions = with_window_columns(
        staged.rows,
        ["audit_id"],
        group_by=["order_id"],
        number="version_no",
        previous=["new_total"],
        following=["logged_at"],
        row_count=staged.count,
    )
    old_total = F.when(operation == UPDATE, F.col("previous.new_total"))
    return versions.select(
        "audit_id",
        "order_id",
        "version_no",
        "operation",
        F.col("logged_at").alias("valid_from"),
        F.col("following.logged_at").alias("valid_to"),
        old_total.otherwise(F.col("deleted_total")).alias("old_total"),
        "new_total",
        (F.col("following").isNull() & (operation != DELETE)).alias("is_current"),
    )


def find_unaudited_changes(audit_log: DataFrame, orders: DataFrame) -> DataFrame:
    """Reconcile the orders table with each order's latest audit entry and return mismatches."""
    latest_changes = with_order_image(
        get_latest_order_changes(audit_log), "new_values", *ORDER_AMOUNT_COLUMNS
    )
    stored_orders = orders.select(
        "order_id", F.struct(*ORDER_AMOUNT_COLUMNS).alias("stored")
    )
    is_stored = F.col("stored").isNotNull()
    is_deleted = F.col("operation") == DELETE
    finding = (
        F.when(F.col("audit_id").isNull(), "not_audited")
        .when(~is_stored & ~is_deleted, "missing_row")
        .when(is_stored & is_deleted, "deleted_but_present")
        .when(
            is_stored & (F.col("stored") != F.struct(*ORDER_AMOUNT_COLUMNS)),
            "money_differs",
        )
    )
    return (
        stored_orders.join(latest_changes, "order_id", "full")
        .select(
            "order_id",
            finding.alias("finding"),
            F.col("audit_id").alias("last_audit_id"),
            F.col("stored.total").alias("stored_total"),
        )
        .filter("finding IS NOT NULL")
    )
