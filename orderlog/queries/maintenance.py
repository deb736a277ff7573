"""Store maintenance jobs: bootstrap, cleanup, repair and summary refresh."""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.operators.keyed import join_lookup, narrow_to_batch, union_all
from orderlog.plans import corrections, deletion, recovery, retention
from orderlog.plans.ingest import ingest
from orderlog.plans.refresh import (
    DAILY_SALES,
    HOURLY_SALES,
    MENU_PERFORMANCE,
    SATISFACTION_SUMMARY,
    IncrementalSummary,
    refresh,
)
from orderlog.queries.results import metric_literal, summarize_tables
from orderlog.reports.monitoring import last_ingestion
from orderlog.schema import (
    AUDIT_LOG,
    EVENTS_RAW,
    FEED_LINES,
    MONEY_SUM,
    ORDER_DELETIONS,
    ORDER_AMOUNT_COLUMNS,
    ORDER_TABLES,
    ORDERS,
    PAYMENTS,
    REJECTED_EVENTS,
    ROUTES,
)
from orderlog.sources.tables import read_for_parsing, read_table, create_scratch_store
from orderlog.storage.scratch import ScratchSpace
from orderlog.storage.warehouse import VIEWS, WAREHOUSE_TABLES, Warehouse


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load a warehouse twice, then count each table's and view's rows by SQL name."""
    root = ScratchSpace(spark).new_path("warehouse")
    prefix = f"w{uuid.uuid4().hex[:12]}_"
    source_dfs = {
        table: read_table(spark, data_dir, table) for table in WAREHOUSE_TABLES
    }
    for _ in range(2):
        warehouse = Warehouse(spark, root, prefix)
        warehouse.load(source_dfs)
    objects = [(table.name, table.area, "table") for table in WAREHOUSE_TABLES]
    objects += [(view, "analytics", "view") for view in VIEWS]
    count_queries = [
        f"SELECT '{name}' AS object_name, '{area}' AS area, '{kind}' AS kind, count(*) AS row_count"
        f" FROM {warehouse.name_of(name, area)}"
        for name, area, kind in objects
    ]
    return spark.sql(" UNION ALL ".join(count_queries))


def raw_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete events ingested over seven days before the latest one and return a summary row."""
    store = create_scratch_store(spark, data_dir, EVENTS_RAW)
    now = last_ingestion(store.read(EVENTS_RAW))
    deleted_count = retention.expire_raw_log(store, now) if now else 0
    return store.read(EVENTS_RAW).agg(
        metric_literal(now and now - timedelta(days=retention.RETENTION_DAYS)).alias(
            "cutoff"
        ),
        metric_literal(deleted_count).alias("deleted_events"),
        F.count("*").alias("kept_events"),
        F.min("ingested_at").alias("oldest_kept"),
    )


def raw_log_reset_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the raw log, reload it from the feed and return one summary row per stage."""
    store = create_scratch_store(spark, data_dir, EVENTS_RAW)
    stages = {"before": store.read(EVENTS_RAW)}
    recovery.reset_raw_log(store)
    stages["after_reset"] = store.read(EVENTS_RAW)
    ingest(store, read_for_parsing(spark, data_dir, FEED_LINES), [EVENTS_RAW])
    stages["after_reload"] = store.read(EVENTS_RAW)
    return union_all(
        raw_log.selectExpr(
            f"'{stage}' AS stage",
            "count(*) AS row_count",
            "coalesce(max(event_offset), 0) AS latest_offset",
            "max(ingested_at) AS last_ingested",
        )
        for stage, raw_log in stages.items()
    )


def raw_log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four order tables from the raw log alone and return one summary row per table."""
    raw_log = read_table(spark, data_dir, EVENTS_RAW)
    store = create_scratch_store(spark, data_dir)
    recovery.replay_raw_log(read_for_parsing(spark, data_dir, EVENTS_RAW), store)
    rejected = store.read(REJECTED_EVENTS)
    dfs_by_table = {}
    for route in ROUTES:
        matches_route = F.col("event_type") == route.event_type
        dfs_by_table[route.table] = (
            raw_log.filter(matches_route),
            rejected.filter(matches_route),
            store.read(route.table),
        )
    return summarize_tables(
        spark, ("events_read", "events_refused", "row_count"), dfs_by_table
    )


def order_delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete the requested orders and return one row per deleted or unlinked record."""
    store = create_scratch_store(spark, data_dir, *ORDER_TABLES, AUDIT_LOG)
    requests = read_table(spark, data_dir, ORDER_DELETIONS)
    return deletion.delete_orders(store, requests, ScratchSpace(spark))


def double_charge_void(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete and audit duplicate charges, and return one row per deleted payment."""
    store = create_scratch_store(spark, data_dir, PAYMENTS, ORDERS, AUDIT_LOG)
    scratch = ScratchSpace(spark)
    duplicates = scratch.stage(
        corrections.find_double_charges(store.read(PAYMENTS), store.read(ORDERS))
    )
    voided = corrections.void_payments(store, duplicates.rows, scratch)
    remaining_payments = narrow_to_batch(
        store.read(PAYMENTS), voided, "order_id", duplicates.count
    )
    paid_totals = remaining_payments.groupBy("order_id").agg(
        F.sum("amount").alias("paid_after")
    )
    payment_columns = ("payment_id", "order_id", "amount")
    audit_columns = ("audit_id", "old_values")
    voided_with_totals = join_lookup(
        voided.join(duplicates.rows, "payment_id"), paid_totals, "order_id"
    )
    return voided_with_totals.select(
        *payment_columns, "kept_payment_id", "paid_after", *audit_columns
    )


def order_restore_from_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing or silently modified orders from the audit trail and return one row each."""
    store = create_scratch_store(spark, data_dir, ORDERS, AUDIT_LOG)
    return corrections.restore_orders(store, ScratchSpace(spark))


def _read_summary_before_and_after_ingest(
    spark: SparkSession, data_dir: str, summary: IncrementalSummary
) -> tuple[DataFrame, DataFrame]:
    store = create_scratch_store(spark, data_dir, ORDERS, *summary.sources)
    before = refresh(store, [summary])
    ingest(store, read_for_parsing(spark, data_dir, FEED_LINES), summary.sources)
    return summary.read(before), summary.read(refresh(store, [summary]))


def hourly_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh hourly sales after ingestion and label each row 'added', 'changed' or 'same'."""
    before, after = _read_summary_before_and_after_ingest(spark, data_dir, HOURLY_SALES)
    join_keys = list(HOURLY_SALES.table.key)
    metrics = F.struct("order_count", *ORDER_AMOUNT_COLUMNS)
    refresh_state = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("before") == metrics, "same")
        .otherwise("changed")
    )
    joined = after.join(
        before.select(*join_keys, metrics.alias("before")), join_keys, "left"
    )
    return joined.select(*after.columns, refresh_state.alias("refresh_state"))


def menu_performance_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh menu performance after ingestion and add each menu item's revenue change."""
    before, after = _read_summary_before_and_after_ingest(
        spark, data_dir, MENU_PERFORMANCE
    )
    join_keys = list(MENU_PERFORMANCE.table.key)
    revenue_change = (F.col("total_revenue") - F.zeroifnull("before")).cast(MONEY_SUM)
    joined = after.join(
        before.selectExpr(*join_keys, "total_revenue AS before"), join_keys, "left"
    )
    return joined.select(*after.columns, revenue_change.alias("revenue_change"))


def daily_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh daily sales after ingestion, restating earlier days for late-arriving payments."""
    return _read_summary_before_and_after_ingest(spark, data_dir, DAILY_SALES)[1]


def satisfaction_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the satisfaction summary with the newly ingested feedback."""
    return _read_summary_before_and_after_ingest(spark, data_dir, SATISFACTION_SUMMARY)[
        1
    ]
