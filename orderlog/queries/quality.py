"""Data quality checks on the order tables, the raw log and the audit trail."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlog.reports import audit, log_checks, orders, quality
from orderlog.schema import (
    AUDIT_LOG,
    EVENTS_RAW,
    ORDER_ITEMS,
    ORDER_TABLES,
    ORDERS,
    PAYMENTS,
    STORED_TABLES,
)
from orderlog.sources.tables import read_for_parsing, read_table, read_tables
from orderlog.storage.scratch import ScratchSpace


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned items, payment mismatches and negative amounts."""
    return quality.quality_report(
        *read_tables(spark, data_dir, ORDERS, ORDER_ITEMS, PAYMENTS)
    )


def consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for orders without items and mismatched payments, with a status and message each."""
    return quality.check_consistency(
        *read_tables(spark, data_dir, ORDERS, ORDER_ITEMS, PAYMENTS)
    )


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that fail the quality checks, plus all broken order references."""
    return quality.find_violations(*read_tables(spark, data_dir, *ORDER_TABLES))


def order_money_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each paid order's subtotal, tax and total and compare with the stored values."""
    return orders.check_order_amounts(
        *read_tables(spark, data_dir, ORDERS, ORDER_ITEMS)
    )


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order against all its payments and report any double charges."""
    return orders.reconcile_order_payments(
        *read_tables(spark, data_dir, ORDERS, PAYMENTS)
    )


def location_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each partition key is a location code matching that of its events' orders."""
    return log_checks.check_location_keys(
        *read_tables(spark, data_dir, EVENTS_RAW, ORDERS)
    )


def event_routing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target table for each event type, and log a warning for unrouted types."""
    routing = log_checks.routing_report(read_table(spark, data_dir, EVENTS_RAW))
    routing = ScratchSpace(spark).stage(routing).rows
    log_checks.warn_about_unknown_types(routing)
    return routing


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event type's payload fields by JSON type to reveal schema drift."""
    raw_log = read_for_parsing(spark, data_dir, EVENTS_RAW)
    return log_checks.payload_field_drift(raw_log, ScratchSpace(spark))


def raw_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw events with no record in the order tables, and whether a deletion explains it."""
    return log_checks.find_missing_records(
        *read_tables(spark, data_dir, *STORED_TABLES)
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the raw log."""
    return log_checks.find_offset_gaps(read_table(spark, data_dir, EVENTS_RAW))


def audit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changed records by day, table and user."""
    return audit.daily_activity(read_table(spark, data_dir, AUDIT_LOG))


def orders_as_of(
    spark: SparkSession, data_dir: str, time: datetime = datetime(2025, 11, 1, 19)
) -> DataFrame:
    """Reconstruct the orders table as of ``time`` using only the audit row images."""
    return audit.orders_as_of(read_table(spark, data_dir, AUDIT_LOG), time)


def order_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each order, with its validity period and previous total."""
    return audit.change_history(
        read_for_parsing(spark, data_dir, AUDIT_LOG), ScratchSpace(spark)
    )


def audit_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose stored state does not match the audit trail."""
    return audit.find_unaudited_changes(
        *read_tables(spark, data_dir, AUDIT_LOG, ORDERS)
    )
