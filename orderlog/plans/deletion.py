"""Delete orders on request, cascading to dependent tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.functions.times import timestamp_literal, utc_now
from orderlog.operators import audit
from orderlog.operators.keyed import broadcast_if_small, union_all
from orderlog.plans.refresh import build_preimage_changes
from orderlog.schema import AUDIT_LOG, FEEDBACK, ORDER_ITEMS, ORDERS, PAYMENTS, Table
from orderlog.storage.scratch import ScratchSpace
from orderlog.storage.store import Snapshot, Store, append, delete, upsert


def delete_orders(
    store: Store,
    requests: DataFrame,
    scratch: ScratchSpace,
    now: datetime | None = None,
) -> DataFrame:
    """Delete the requested orders with their items and payments, and unlink their feedback.

    IDs match case-insensitively. Unknown IDs are ignored, even if orphaned rows reference them.
    All four tables and the audit log change in a single commit. Returns one row per changed row.
    """
    snapshot = store.snapshot()
    requested_ids = requests.select(F.lower("order_id").alias("order_id")).distinct()
    orders = scratch.stage(snapshot.read(ORDERS).join(requested_ids, "order_id"))
    order_ids = broadcast_if_small(orders.rows.select("order_id"), orders.count)
    affected = {ORDERS: orders.rows} | {
        table: snapshot.read(table).join(order_ids, "order_id", "left_semi")
        for table in (ORDER_ITEMS, PAYMENTS, FEEDBACK)
    }
    if orders.count:
        changes = [
            delete(table, affected[table]) for table in (ORDERS, ORDER_ITEMS, PAYMENTS)
        ]
        changes.append(
            upsert(FEEDBACK, affected[FEEDBACK].withColumn("order_id", F.lit(None)))
        )
        changes.append(
            append(
                AUDIT_LOG,
                _build_audit_entries(snapshot, affected, now or utc_now(), scratch),
            )
        )
        for table, old_rows in affected.items():
            changes += build_preimage_changes(snapshot, table, old_rows)
        store.commit(snapshot, changes)
    return union_all(
        df.select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key[0]).alias("row_id"),
            "order_id",
            F.lit("unlinked" if table is FEEDBACK else "deleted").alias("action"),
            F.lit(table in audit.AUDIT_TABLE_NAMES).alias("audited"),
        )
        for table, df in affected.items()
    )


def _build_audit_entries(
    snapshot: Snapshot,
    affected: dict[Table, DataFrame],
    now: datetime,
    scratch: ScratchSpace,
) -> DataFrame:
    audit_entries = scratch.stage(
        union_all(
            affected[table].select(
                F.col(table.key[0]).alias("row_id"),
                *audit.audit_entry_columns(table, audit.DELETE, timestamp_literal(now)),
            )
            for table in audit.AUDIT_TABLE_NAMES
        )
    )
    sort_columns = ["record_id", "table_name", "row_id"]
    return audit.assign_audit_ids(audit_entries, sort_columns, snapshot.read(AUDIT_LOG))
