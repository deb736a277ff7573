"""Validate corrections to payments and orders, and commit them with their audit entries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.functions.convert import to_uuid
from orderlog.functions.json_text import to_json_object
from orderlog.functions.times import timestamp_literal, utc_now
from orderlog.operators import audit
from orderlog.operators.keyed import join_lookup, union_all
from orderlog.operators.validation import validate_fields
from orderlog.plans.ingest import lookup_existing_rows
from orderlog.plans.refresh import build_preimage_changes
from orderlog.reports.audit import find_unaudited_changes
from orderlog.schema import AUDIT_LOG, ORDER_AMOUNT_COLUMNS, ORDERS, PAYMENTS
from orderlog.storage.scratch import ScratchSpace
from orderlog.storage.store import Snapshot, Store, append, delete, upsert

REFUSED = "refused"
INSERTED = "inserted"
STALE = "stale"
UPDATED = "updated"
_AUDIT_OPERATION_BY_OUTCOME = {INSERTED: audit.INSERT, UPDATED: audit.UPDATE}


def void_payments(
    store: Store,
    requests: DataFrame,
    scratch: ScratchSpace,
    now: datetime | None = None,
) -> DataFrame:
    """Delete the payments listed in ``requests.payment_id``, ignoring unknown IDs.

    Returns each deleted payment with the ``audit_id`` and ``old_values`` of its audit entry.
    """
    snapshot = store.snapshot()
    voided = snapshot.read(PAYMENTS).join(
        requests.select("payment_id").distinct(), "payment_id"
    )
    audit_columns = audit.audit_entry_columns(
        PAYMENTS, audit.DELETE, timestamp_literal(now or utc_now())
    )
    staged = scratch.stage(voided.select("*", *audit_columns))
    audit_entries = audit.assign_audit_ids(
        staged, ["payment_id"], snapshot.read(AUDIT_LOG)
    )
    if staged.count:
        store.commit(
            snapshot, [delete(PAYMENTS, staged.rows), append(AUDIT_LOG, audit_entries)]
        )
    return audit_entries.select(*PAYMENTS.columns, "audit_id", "old_values")


def find_double_charges(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return duplicate authorised payments for known orders, each with the payment ID to keep.

    Duplicates share the same order, method, amount and authorisation code. The earliest is kept.
    """
    charge_key = F.struct("order_id", "method", "amount", "auth_code")
    authorised = payments.filter("auth_code IS NOT NULL").withColumn(
        "charge", charge_key
    )
    earliest = F.min(F.struct(F.isnull("processed_at"), "processed_at", "payment_id"))
    duplicate_groups = (
        authorised.groupBy("order_id", "charge")
        .agg(
            earliest["payment_id"].alias("kept_payment_id"), F.count("*").alias("times")
        )
        .filter("times > 1")
    )
    matched_groups = join_lookup(
        duplicate_groups, orders.select("order_id"), "order_id", "left_semi"
    ).drop("order_id")
    duplicates = join_lookup(authorised, matched_groups, "charge").filter(
        "payment_id <> kept_payment_id"
    )
    return duplicates.select("payment_id", "kept_payment_id")


def correct_orders(
    store: Store,
    corrections: DataFrame,
    scratch: ScratchSpace,
    now: datetime | None = None,
) -> DataFrame:
    """Upsert full order rows, one per order, and return the ``outcome`` of each.

    - 'refused': the row violates the table's types, required columns or check constraints.
    - 'inserted': the order did not exist.
    - 'stale': ``updated_at`` is older than the stored value, or either value is null.
    - 'updated': the amount columns were overwritten; all other columns are unchanged.
    """
    row_images = corrections.select(
        to_uuid("order_id").alias("order_id"),
        to_json_object(*corrections.columns).alias("image"),
    )
    if (
        not row_images.dropna()
        .groupBy("order_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        raise ValueError("an order may be corrected only once at a time")
    return _upsert_order_images(store, store.snapshot(), row_images, scratch, now)


def restore_orders(
    store: Store, scratch: ScratchSpace, now: datetime | None = None
) -> DataFrame:
    """Restore missing orders and revert unaudited amount changes from the last audited row images.

    Returns each affected order with its ``finding`` and ``outcome`` (see ``correct_orders``).
    """
    snapshot = store.snapshot()
    audit_log = snapshot.read(AUDIT_LOG)
    findings = find_unaudited_changes(audit_log, snapshot.read(ORDERS))
    repairable = findings.filter("finding IN ('missing_row', 'money_differs')")
    audit_entries = audit_log.selectExpr(
        "audit_id AS last_audit_id", "new_values AS image"
    )
    row_images = repairable.join(audit_entries, "last_audit_id").select(
        "order_id", "finding", "image"
    )
    return _upsert_order_images(store, snapshot, row_images, scratch, now)


def _upsert_order_images(
    store: Store,
    snapshot: Snapshot,
    row_images: DataFrame,
    scratch: ScratchSpace,
    now: datetime | None,
) -> DataFrame:
    incoming = scratch.stage(
        validate_fields(row_images, F.col("image"), ORDERS.omit("order_id"))
    )
    existing = lookup_existing_rows(snapshot, ORDERS, incoming.rows, incoming.count)
    outcome = (
        F.when(F.expr("reason IS NOT NULL OR order_id IS NULL"), REFUSED)
        .when(F.isnull("stored"), INSERTED)
        .when(F.col("stored.updated_at") <= F.col("updated_at"), UPDATED)
        .otherwise(STALE)
    )
    joined = incoming.rows.join(
        existing.selectExpr("order_id", "struct(*) stored"), "order_id", "left"
    )
    is_applied = F.col("outcome").isin(*_AUDIT_OPERATION_BY_OUTCOME)
    classified = scratch.stage(
        joined.withColumn("outcome", outcome), applied=F.count_if(is_applied)
    )

    if classified.observed["applied"]:
        to_insert, to_update = (
            classified.rows.filter(F.col("outcome") == name)
            for name in _AUDIT_OPERATION_BY_OUTCOME
        )
        unchanged_columns = [
            f"stored.{field.name}" for field in ORDERS.omit(*ORDER_AMOUNT_COLUMNS)
        ]
        updated = to_update.select(*unchanged_columns, *ORDER_AMOUNT_COLUMNS)
        logged_at = timestamp_literal(now or utc_now())
        audit_entries = union_all(
            df.select(*audit.audit_entry_columns(ORDERS, operation, logged_at))
            for df, operation in zip(
                (to_insert, updated), _AUDIT_OPERATION_BY_OUTCOME.values()
            )
        )
        entries_with_ids = audit.assign_audit_ids(
            scratch.stage(audit_entries), ["record_id"], snapshot.read(AUDIT_LOG)
        )
        changes = [
            append(ORDERS, to_insert),
            upsert(ORDERS, updated),
            append(AUDIT_LOG, entries_with_ids),
        ]
        store.commit(
            snapshot,
            changes
            + build_preimage_changes(snapshot, ORDERS, to_update.select("stored.*")),
        )

    operations = [
        F.when(F.col("outcome") == name, operation)
        for name, operation in _AUDIT_OPERATION_BY_OUTCOME.items()
    ]
    return classified.rows.select(
        *row_images.drop("image").columns,
        "outcome",
        F.col("stored.total").alias("total_before"),
        F.when(is_applied, F.col("total"))
        .otherwise(F.col("stored.total"))
        .alias("total_after"),
        F.coalesce(*operations).alias("audit_operation"),
    )
