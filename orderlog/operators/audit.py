"""Build and query the audit log for the orders and payments tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlog.functions.convert import cast_to_field_type
from orderlog.functions.json_text import to_json_object, with_json_fields
from orderlog.operators.keyed import last_by_key, join_lookup, union_all
from orderlog.operators.normalize import IS_NEW, ORDER_HEADER
from orderlog.operators.ordered import with_window_columns
from orderlog.schema import (
    MONEY,
    ORDER_AMOUNT_COLUMNS,
    ORDERS,
    PAYMENT_CAPTURED,
    PAYMENTS,
    Table,
)
from orderlog.storage.scratch import StagedTable

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
# Table names as recorded in the audit log.
AUDIT_TABLE_NAMES = {ORDERS: "analytics.orders", PAYMENTS: "analytics.payments"}


def audit_entry_columns(
    table: Table, operation: str, logged_at: Column
) -> list[Column]:
    """Return the audit entry columns for a row of ``table``, excluding ``audit_id``.

    Deletes record the before image; other operations record the after image. Payments use their
    order's id as ``record_id``.
    """
    row_image = to_json_object(*table.columns)
    null_string = F.lit(None).cast("string")
    return [
        logged_at.alias("logged_at"),
        F.current_user().alias("user_name"),
        F.lit(operation).alias("operation"),
        F.lit(AUDIT_TABLE_NAMES[table]).alias("table_name"),
        F.col("order_id").alias("record_id"),
        (row_image if operation == DELETE else null_string).alias("old_values"),
        (null_string if operation == DELETE else row_image).alias("new_values"),
        null_string.alias("details"),
    ]


def build_ingest_audit_entries(
    merged_orders: DataFrame, accepted: DataFrame, new_payments: DataFrame
) -> DataFrame:
    """Build one batch's audit entries, whose logical order is ``line_no``, then ``step`` (0 or 1).

    A payment overwrites all of an order's amount columns, so the after image depends only on the
    order header and that event. An order's events therefore do not need to be sorted.
    """
    header_columns = ("order_id", *ORDER_HEADER, "created_at")
    created = merged_orders.filter(IS_NEW).selectExpr(
        *header_columns,
        *(f"CAST(NULL AS {MONEY}) AS {name}" for name in ORDER_AMOUNT_COLUMNS),
        "created_at AS updated_at",
        "created_line AS line_no",
    )
    payments = accepted.filter(F.col("event_type") == PAYMENT_CAPTURED).selectExpr(
        "order_id", *ORDER_AMOUNT_COLUMNS, "received_at AS updated_at", "line_no"
    )
    updated = join_lookup(
        payments, merged_orders.filter("was_paid").select(*header_columns), "order_id"
    )

    def build_entries(
        rows: DataFrame, table: Table, operation: str, timestamp_column: str, step: int
    ) -> DataFrame:
        entry_columns = audit_entry_columns(table, operation, F.col(timestamp_column))
        return rows.select("line_no", F.lit(step).alias("step"), *entry_columns)

    return union_all(
        [
            build_entries(created, ORDERS, INSERT, "created_at", step=0),
            build_entries(updated, ORDERS, UPDATE, "updated_at", step=0),
            build_entries(new_payments, PAYMENTS, INSERT, "processed_at", step=1),
        ]
    )


def next_audit_id(audit_log: DataFrame, min_id: int = 1) -> int:
    """Return the smallest id that is at least ``min_id`` and greater than all stored ids."""
    max_id = (
        audit_log.filter(F.col("audit_id") >= min_id).agg(F.max("audit_id")).first()[0]
    )
    return min_id if max_id is None else max_id + 1


def assign_audit_ids(
    entries: StagedTable, order_by: Sequence[str], audit_log: DataFrame
) -> DataFrame:
    """Assign sequential ids following the last stored id. ``order_by`` must be a unique sort key."""
    numbered = with_window_columns(
        entries.rows, order_by, number="audit_id", row_count=entries.count
    )
    if "line_no" not in numbered.columns:
        numbered = numbered.withColumn("line_no", F.lit(None))
    return numbered.withColumn(
        "audit_id", F.col("audit_id") + (next_audit_id(audit_log) - 1)
    )


def get_order_changes(audit_log: DataFrame) -> DataFrame:
    """Return the audit entries for order changes, with ``record_id`` renamed to ``order_id``."""
    return audit_log.filter(
        (F.col("table_name") == AUDIT_TABLE_NAMES[ORDERS])
        & F.col("operation").isin(INSERT, UPDATE, DELETE)
        & F.col("record_id").isNotNull()
    ).withColumnRenamed("record_id", "order_id")


def get_latest_order_changes(audit_log: DataFrame) -> DataFrame:
    """Return each order's latest entry by ``audit_id``, so earlier row images need not be parsed."""
    changes = get_order_changes(audit_log).select(
        "order_id", "audit_id", "operation", "new_values"
    )
    return last_by_key(changes, "order_id", ["audit_id"])


def with_order_image(entries: DataFrame, image_column: str, *fields: str) -> DataFrame:
    """Replace the JSON ``image_column`` with the given order columns; unparseable values are null."""
    parsed = with_json_fields(entries, "_image", F.col(image_column), fields)
    columns = [
        cast_to_field_type(f"_image.{field.name}", field)
        for field in ORDERS.pick(*fields)
    ]
    return parsed.select("*", *columns).drop("_image", image_column)
