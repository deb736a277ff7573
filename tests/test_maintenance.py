"""Tests for store state after maintenance jobs, including failures and reruns."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from orderlog.plans.backfill import UNREADABLE_PAGES, backfill_from_pages, drain_staging
from orderlog.plans.compaction import compact
from orderlog.plans.deletion import delete_orders
from orderlog.plans.exports import export_pages, publish_order_facts
from orderlog.plans.ingest import ingest
from orderlog.plans.recovery import replay_raw_log, reset_raw_log
from orderlog.plans.refresh import HOURLY_SALES, SUMMARIES, refresh
from orderlog.plans.retention import expire_raw_log, trim_raw_log
from orderlog.schema import (
    AUDIT_LOG,
    EVENT_COLUMNS,
    EVENT_STAGING,
    EVENTS_RAW,
    FEED_LINES,
    FEED_PAGES,
    FEEDBACK,
    ORDER_DELETIONS,
    ORDER_ITEMS,
    ORDER_TABLES,
    ORDERS,
    PAYMENTS,
    RAW_LOG_REFUSALS,
    REJECTED_EVENTS,
)
from tests.compare import assert_same_rows
from tests.samples import (
    START,
    AdversarialTableGenerator,
    created,
    data_line,
    envelope,
    feed,
    make_df,
    item_event,
    item_row,
    order_row,
    payment_event,
    payment_row,
    raw_row,
    uid,
)

DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


def keys(store, table) -> list:
    return sorted(row[0] for row in store.read(table).collect())


def test_retention_keeps_cutoff_and_null_timestamp_rows(stocked, crash):
    timestamps = [START - 7 * DAY - TICK, START - 7 * DAY, None, START - DAY, START]
    store = stocked(
        {EVENTS_RAW: [raw_row(n, ingested_at=ts) for n, ts in enumerate(timestamps)]}
    )
    crash()
    with pytest.raises(OSError):
        expire_raw_log(store, START)
    assert keys(store, EVENTS_RAW) == [0, 1, 2, 3, 4]

    assert [expire_raw_log(store, START), expire_raw_log(store, START)] == [1, 0]
    assert keys(store, EVENTS_RAW) == [1, 2, 3, 4]

    compact(store, [EVENTS_RAW], max_parts=0)
    daily_parts = store.snapshot().parts(EVENTS_RAW)
    compact(store, [EVENTS_RAW], max_parts=0)
    assert expire_raw_log(store, START, days=2) == 1
    assert set(store.snapshot().parts(EVENTS_RAW)) < set(daily_parts)
    assert keys(store, EVENTS_RAW) == [2, 3, 4]


def test_retention_is_metadata_only_and_keeps_later_inserts(stocked, tmp_path):
    store = stocked(
        {EVENTS_RAW: [raw_row(n, ingested_at=START + n * TICK) for n in range(5)]}
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    assert [expire_raw_log(store, START + n * TICK, days=0) for n in (1, 3, 2)] == [
        1,
        2,
        0,
    ]
    assert set(tmp_path.rglob("*.parquet")) == files_before
    assert keys(stocked({EVENTS_RAW: [raw_row(9)]}), EVENTS_RAW) == [3, 4, 9]


def test_retention_also_expires_raw_log_refusals(spark, store):
    lines = feed(created(1), data_line(2, created(2), event_id=uid(10**9 + 1)))
    ingest(store, make_df(spark, FEED_LINES, lines), [EVENTS_RAW])
    assert keys(store, RAW_LOG_REFUSALS) == [2]
    assert expire_raw_log(store, START + 8 * DAY) == 1
    assert keys(store, RAW_LOG_REFUSALS) == []


def test_trimming_counts_rows_not_offsets(stocked):
    store = stocked(
        {EVENTS_RAW: [raw_row(offset) for offset in (-5, 1, 2, 900, 2**50)]}
    )
    assert [trim_raw_log(store, 3), trim_raw_log(store, 3)] == [2, 0]
    assert keys(store, EVENTS_RAW) == [2, 900, 2**50]


def test_ingest_after_reset_reloads_only_raw_log(spark, store):
    ingest(store, make_df(spark, FEED_LINES, feed(created(1), payment_event(1, 2))))
    reset_raw_log(store)
    assert (store.read(EVENTS_RAW).columns, keys(store, EVENTS_RAW)) == (
        EVENTS_RAW.columns,
        [],
    )

    ingest(
        store,
        make_df(spark, FEED_LINES, feed(created(1), payment_event(1, 2), created(3))),
    )
    assert keys(store, EVENTS_RAW) == [1, 2, 3]
    assert sorted(row.line_no for row in store.read(AUDIT_LOG).collect()) == [
        1,
        2,
        2,
        3,
    ]


def test_replay_raw_log_is_idempotent(spark, store):
    events = [item_event(1, 5), created(1), item_event(1, 6)]
    rows = [
        raw_row(n, json.dumps(payload), event_type=event_type)
        for n, (event_type, payload) in enumerate(events)
    ]
    for _ in range(2):
        replay_raw_log(make_df(spark, EVENTS_RAW, rows), store)
        tables = (ORDERS, ORDER_ITEMS, REJECTED_EVENTS)
        assert [keys(store, table) for table in tables] == [[uid(1)], [uid(6)], [0]]


def test_drain_staging_loads_once_and_marks_all_rows_processed(stocked, scratch, crash):
    staged_rows = [
        raw_row(1, None, staging_id=1),
        raw_row(1, staging_id=2, processed=False),
        raw_row(2, staging_id=3, ts=None),
        raw_row(3, staging_id=4, processed=True),
    ]
    store = stocked({EVENT_STAGING: staged_rows})
    crash()
    with pytest.raises(OSError):
        drain_staging(store, scratch)

    assert [drain_staging(store, scratch, START).count() for _ in range(2)] == [3, 0]
    loaded_df = store.read(EVENTS_RAW).select("event_offset", "payload", "ingested_at")
    assert loaded_df.collect() == [(1, "{}", START)]
    assert [row.processed for row in store.read(EVENT_STAGING).collect()] == [True] * 4


def test_backfill_is_idempotent_and_records_unreadable_pages(spark, store, scratch):
    body = json.dumps({"events": [envelope(1, created(1))], "next_since": 1})
    pages_df = make_df(
        spark, FEED_PAGES, [(1, START, 0, 9, body[:-5]), (2, START, 0, 9, body)]
    )
    assert [
        backfill_from_pages(store, pages_df, scratch).count() for _ in range(2)
    ] == [1, 0]
    assert keys(store, EVENTS_RAW) == keys(store, UNREADABLE_PAGES) == [1]


def test_delete_orders_cascades_unlinks_feedback_and_writes_audit_log(
    spark, stocked, scratch
):
    store = stocked(
        {
            ORDERS: [order_row(1), order_row(2)],
            ORDER_ITEMS: [item_row(1, 10), item_row(2, 11), item_row(9, 12)],
            PAYMENTS: [payment_row(1, 20), payment_row(2, 21)],
            FEEDBACK: [(uid(30), uid(1), None, 4, 8, "fine", START)],
            AUDIT_LOG: [{"audit_id": 70, "operation": "NOTE"}],
        }
    )
    requests_df = make_df(
        spark, ORDER_DELETIONS, [(uid(1).upper(),), (uid(1),), (uid(9),), (None,)]
    )

    assert [delete_orders(store, requests_df, scratch).count() for _ in range(2)] == [
        4,
        0,
    ]

    remaining_keys = [[uid(2)], [uid(11), uid(12)], [uid(21)], [uid(30)]]
    assert [keys(store, table) for table in ORDER_TABLES] == remaining_keys
    assert store.read(FEEDBACK).select("order_id", "comment").collect() == [
        (None, "fine")
    ]
    audit_rows = (
        store.read(AUDIT_LOG).filter("operation = 'DELETE'").sort("audit_id").collect()
    )
    assert [(row.audit_id, row.record_id) for row in audit_rows] == [
        (71, uid(1)),
        (72, uid(1)),
    ]
    preimage_columns = [list(json.loads(row.old_values)) for row in audit_rows]
    assert preimage_columns == [ORDERS.columns, PAYMENTS.columns]
    assert [row.new_values for row in audit_rows] == [None, None]


def test_incremental_refresh_matches_full_recompute(spark, stocked, scratch):
    tables = AdversarialTableGenerator(seed=4).tables()
    store = stocked({table: tables[table] for table in ORDER_TABLES})
    lines = sorted(tables[FEED_LINES])
    refresh(store)
    ingest(store, make_df(spark, FEED_LINES, lines[:400]), ORDER_TABLES)
    refresh(store)
    compact(store, ORDER_TABLES, max_parts=1)
    assert store.snapshot().version == refresh(store).version
    delete_orders(
        store, make_df(spark, ORDER_DELETIONS, tables[ORDER_DELETIONS]), scratch
    )
    ingest(store, make_df(spark, FEED_LINES, lines), ORDER_TABLES)

    snapshot = refresh(store)
    for summary in SUMMARIES:
        recomputed_df = summary.present(
            summary.totals(*map(snapshot.read, summary.sources))
        )
        assert_same_rows(summary.read(snapshot).collect(), recomputed_df.collect())
    assert refresh(store).version == snapshot.version


def test_refresh_drops_empty_groups_and_sets_empty_sums_to_null(spark, stocked):
    store = stocked(
        {ORDERS: [order_row(1, tip=1), order_row(2, location_code="LOC-ON-002")]}
    )
    refresh(store, [HOURLY_SALES])
    lines = feed(payment_event(1, 3, tip=None), payment_event(2, 4, total=None))
    ingest(store, make_df(spark, FEED_LINES, lines), [ORDERS])
    [hourly_row] = HOURLY_SALES.read(refresh(store, [HOURLY_SALES])).collect()
    assert (hourly_row.location_code, hourly_row.order_count, hourly_row.tip) == (
        "LOC-ON-001",
        1,
        None,
    )


def test_publish_order_facts_overwrites_previous_output(stocked):
    store = stocked({ORDERS: [order_row(1)]})
    assert [publish_order_facts(store).count() for _ in range(2)] == [1, 1]


def test_raw_log_round_trips_through_export_and_backfill(
    spark, store, scratch, tmp_path, tiny_slices
):
    payloads = ['{"a":\r\n [1.10, "x\\ny"]}', "{}", '"text"', "[1]"]
    rows = [raw_row(n * n, payloads[n % 4], ts=START + n * TICK) for n in range(1, 26)]
    raw_log_df = make_df(spark, EVENTS_RAW, rows)

    export_pages(raw_log_df, str(tmp_path / "pages"), scratch, page_size=10)

    bodies = [row.value for row in spark.read.text(str(tmp_path / "pages")).collect()]
    pages = sorted(map(json.loads, bodies), key=lambda page: page["next_since"])
    assert [page["next_since"] for page in pages] == [100, 400, 625]
    exported_offsets = [event["offset"] for page in pages for event in page["events"]]
    assert exported_offsets == [row["event_offset"] for row in rows]
    page_rows = [(i, START, 0, 10, body) for i, body in enumerate(bodies)]
    restored_df = backfill_from_pages(
        store, make_df(spark, FEED_PAGES, page_rows), scratch
    )
    expected, actual = (
        df.select(*EVENT_COLUMNS).collect() for df in (raw_log_df, restored_df)
    )
    assert_same_rows(actual, expected, EVENT_COLUMNS)


def test_malformed_payload_is_exported_as_string(spark, scratch, tmp_path):
    payloads = ['{"cut": ', "{} x", ""]
    rows = [raw_row(offset, text) for offset, text in enumerate([*payloads, "null"], 1)]
    export_pages(make_df(spark, EVENTS_RAW, rows), str(tmp_path / "pages"), scratch)
    page = json.loads(spark.read.text(str(tmp_path / "pages")).first().value)
    assert [event["payload"] for event in page["events"]] == [*payloads, None]
