"""Replay quarantined events whose order has arrived since they were rejected."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.functions.times import timestamp_literal, utc_now
from orderlog.operators import audit, normalize
from orderlog.operators.keyed import join_lookup, narrow_to_batch, union_all
from orderlog.operators.routing import by_route
from orderlog.operators.validation import NO_ORDER, validate
from orderlog.plans.ingest import TARGET_TABLES_KEY, lookup_existing_rows
from orderlog.plans.refresh import build_preimage_changes
from orderlog.schema import (
    AUDIT_LOG,
    FEEDBACK_ROUTE,
    ITEM_ROUTE,
    ORDERS,
    PAYMENT_CAPTURED,
    PAYMENT_ROUTE,
    REJECTED_EVENTS,
)
from orderlog.sources.feed import parse_events
from orderlog.storage.scratch import ScratchSpace, StagedTable
from orderlog.storage.store import Snapshot, Store, append, delete, upsert


def replay_quarantine(
    store: Store, scratch: ScratchSpace, now: datetime | None = None
) -> DataFrame:
    """Replay, in line order, the events rejected as 'no_order' whose order now exists.

    Returns every 'no_order' event with its ``outcome``: 'waiting' if the order is still missing,
    'known' if its row already exists, otherwise 'inserted'. A payment updates its order's amounts
    unless a later payment was applied. Replayed events are deleted from quarantine in the same commit.
    """
    base = store.snapshot()
    if AUDIT_LOG.name not in base.marks.get(TARGET_TABLES_KEY, [AUDIT_LOG.name]):
        raise ValueError(
            "without an audit trail, an old payment could undo a newer one"
        )
    quarantined = base.read(REJECTED_EVENTS).filter(F.col("reason") == NO_ORDER)
    events = scratch.stage(
        validate(parse_events(quarantined.select("line_no", "received_at", "line")))
    )
    orders = scratch.stage(
        lookup_existing_rows(base, ORDERS, events.rows, events.count)
    ).rows
    replayable = scratch.stage(
        join_lookup(events.rows, orders.select("order_id"), "order_id", "left_semi")
    )

    new_rows_by_route = {}
    for route in (ITEM_ROUTE, PAYMENT_ROUTE, FEEDBACK_ROUTE):
        existing = lookup_existing_rows(
            base, route.table, replayable.rows, replayable.count
        )
        new_rows_by_route[route] = scratch.stage(
            normalize.get_new_rows(replayable.rows, route, existing)
        ).rows

    if replayable.count:
        payments = scratch.stage(_filter_unsuperseded_payments(base, replayable)).rows
        paid_orders = scratch.stage(normalize.merge_order_events(payments, orders)).rows
        entries = audit.build_ingest_audit_entries(
            paid_orders, payments, new_rows_by_route[PAYMENT_ROUTE]
        )
        entries = scratch.stage(
            entries.withColumn("logged_at", timestamp_literal(now or utc_now()))
        )
        entries_with_ids = audit.assign_audit_ids(
            entries, ["line_no", "step"], base.read(AUDIT_LOG)
        )
        changes = [append(route.table, df) for route, df in new_rows_by_route.items()]
        changes += [
            upsert(ORDERS, paid_orders),
            *build_preimage_changes(base, ORDERS, paid_orders.select("stored.*")),
        ]
        changes += [
            append(AUDIT_LOG, entries_with_ids),
            delete(REJECTED_EVENTS, replayable.rows),
        ]
        store.commit(base, changes)

    inserted = union_all(
        df.selectExpr("line_no", "'inserted' AS new")
        for df in new_rows_by_route.values()
    )
    replayed = replayable.rows.selectExpr("line_no", "'known' AS old").join(
        inserted, "line_no", "left"
    )
    return events.rows.join(replayed, "line_no", "left").select(
        "line_no",
        "event_type",
        "order_id",
        by_route(lambda route: F.col(*route.table.key)).alias("row_id"),
        F.coalesce("new", "old", F.lit("waiting")).alias("outcome"),
    )


def _filter_unsuperseded_payments(base: Snapshot, replayable: StagedTable) -> DataFrame:
    """Return the payments whose line follows their order's latest payment in the audit log, if any."""
    updates = audit.get_order_changes(base.read(AUDIT_LOG)).filter(
        F.col("operation") == audit.UPDATE
    )
    candidate_updates = narrow_to_batch(
        updates.dropna(subset="line_no"), replayable.rows, "order_id", replayable.count
    )
    latest_updates = candidate_updates.groupBy("order_id").agg(
        F.max("line_no").alias("latest")
    )
    payments = replayable.rows.filter(F.col("event_type") == PAYMENT_CAPTURED)
    return join_lookup(payments, latest_updates, "order_id", "left").filter(
        "coalesce(line_no > latest, true)"
    )
