"""Tests that void, correct, restore and quarantine replay are audited, atomic and idempotent."""

from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal

import pytest

from orderlog.plans.corrections import (
    correct_orders,
    find_double_charges,
    restore_orders,
    void_payments,
)
from orderlog.plans.ingest import ingest
from orderlog.plans.quarantine import replay_quarantine
from orderlog.plans.refresh import DAILY_SALES, refresh
from orderlog.schema import (
    AUDIT_LOG,
    FEED_LINES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    REJECTED_EVENTS,
)
from orderlog.storage.store import delete, upsert
from tests.samples import (
    START,
    created,
    feed,
    make_df,
    item_event,
    order_row,
    payment_event,
    payment_row,
    uid,
)

HOUR = timedelta(hours=1)


def refresh_and_get_revenue(store) -> Decimal:
    return DAILY_SALES.read(refresh(store, [DAILY_SALES])).first().total_revenue


def test_voiding_double_charges_is_atomic_and_audited(stocked, scratch, crash):
    payments = [
        payment_row(1, 10, auth_code="A", processed_at=None),
        payment_row(1, 11, auth_code="A"),
        payment_row(1, 12, auth_code="A"),
        *(payment_row(1, key) for key in (13, 14)),
        *(payment_row(9, key, auth_code="A") for key in (15, 16)),
    ]
    existing_entry = {"audit_id": 70, "operation": "NOTE"}
    store = stocked(
        {ORDERS: [order_row(1)], PAYMENTS: payments, AUDIT_LOG: [existing_entry]}
    )

    def void_double_charges() -> list:
        duplicates_df = find_double_charges(store.read(PAYMENTS), store.read(ORDERS))
        return sorted(
            void_payments(store, duplicates_df, scratch)[
                "payment_id", "audit_id"
            ].collect()
        )

    crash()
    with pytest.raises(OSError):
        void_double_charges()
    assert [void_double_charges(), void_double_charges()] == [
        [(uid(10), 71), (uid(12), 72)],
        [],
    ]
    assert store.read(PAYMENTS).count() == 5
    entry = store.read(AUDIT_LOG).filter("audit_id = 71").first()
    assert entry[3:6] == ("DELETE", "analytics.payments", uid(1)) and entry.user_name
    assert (
        list(json.loads(entry.old_values)) == PAYMENTS.columns
        and entry.new_values is None
    )


def test_corrections_are_validated_audited_and_restorable(spark, stocked, scratch):
    store = stocked({ORDERS: [order_row(n, updated_at=START) for n in (1, 2, 3)]})
    assert refresh_and_get_revenue(store) == 30
    corrections = [
        order_row(1, "12.00", updated_at=START, location_code="ignored"),
        order_row(2, "12.00", updated_at=START - HOUR),
        order_row(3, "12.00", updated_at=START, service_type="drone"),
        order_row(4, "5.00"),
        order_row(5, order_id="no id"),
    ]
    outcomes_df = correct_orders(
        store, make_df(spark, ORDERS, corrections), scratch
    ).sort("order_id")
    expected = ["refused", "updated", "stale", "refused", "inserted"]
    assert [
        row.outcome for row in outcomes_df.collect()
    ] == expected and refresh_and_get_revenue(store) == 37
    audited_orders = sorted(store.read(ORDERS).collect())
    assert {row.location_code for row in audited_orders} == {"LOC-ON-001"}

    tampered_df = make_df(spark, ORDERS, [order_row(1, "99.00", updated_at=START)])
    deleted_df = make_df(spark, ORDERS, [order_row(4)])
    store.commit(
        store.snapshot(), [upsert(ORDERS, tampered_df), delete(ORDERS, deleted_df)]
    )
    assert refresh_and_get_revenue(store) == 119
    assert sorted(row[1:] for row in restore_orders(store, scratch).collect()) == [
        ("missing_row", "inserted", None, 5, "INSERT"),
        ("money_differs", "updated", 99, 12, "UPDATE"),
    ]
    assert sorted(store.read(ORDERS).collect()) == audited_orders
    assert (restore_orders(store, scratch).count(), store.read(AUDIT_LOG).count()) == (
        0,
        4,
    )


def test_quarantine_replay_does_not_overwrite_newer_payments(spark, store, scratch):
    early_events = [
        payment_event(1, 10, total=1),
        payment_event(2, 11, total=2),
        payment_event(2, 11, total=3),
        item_event(2, 12),
    ]
    later_events = [
        item_event(9, 13),
        item_event(2, 14, qty=0),
        created(1),
        created(2),
        payment_event(1, 15, total=4),
    ]
    ingest(store, make_df(spark, FEED_LINES, feed(*early_events, *later_events)))
    assert refresh_and_get_revenue(store) == 4

    outcomes = [
        row.outcome
        for row in replay_quarantine(store, scratch).sort("line_no").collect()
    ]

    assert outcomes == ["inserted", "inserted", "known", "inserted", "waiting"]
    assert [row.total for row in store.read(ORDERS).sort("order_id").collect()] == [
        4,
        3,
    ]
    assert [store.read(table).count() for table in (PAYMENTS, ORDER_ITEMS)] == [3, 1]
    assert sorted(row.line_no for row in store.read(REJECTED_EVENTS).collect()) == [
        5,
        6,
    ]
    audit_rows = (
        store.read(AUDIT_LOG).sort("audit_id").select("line_no", "operation").collect()
    )
    assert audit_rows[4:] == [
        (1, "INSERT"),
        (2, "UPDATE"),
        (2, "INSERT"),
        (3, "UPDATE"),
    ]
    assert refresh_and_get_revenue(store) == 7
    version = store.snapshot().version
    assert (replay_quarantine(store, scratch).count(), store.snapshot().version) == (
        1,
        version,
    )
