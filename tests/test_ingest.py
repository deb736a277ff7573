"""Tests for ingest against a sequential reference model, including reruns and failures."""

from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from orderlog.operators import keyed
from orderlog.operators.customer_scores import (
    CUSTOMER_SCORES,
    loyalty_points,
    recommendation_scores,
)
from orderlog.operators.processors import Processors
from orderlog.plans.ingest import INGEST_TABLES, ingest
from orderlog.plans.landing import LANDED_EVENTS, land_in_batches
from orderlog.plans.refresh import HOURLY_SALES
from orderlog.plans.scheduled import scheduled_run
from orderlog.schema import (
    AUDIT_LOG,
    EVENTS_RAW,
    FEED_LINES,
    FEEDBACK,
    ORDER_ITEMS,
    ORDER_TABLES,
    ORDERS,
    PAYMENTS,
    RAW_LOG_REFUSALS,
    REJECTED_EVENTS,
    STORED_TABLES,
)
from orderlog.sources.feed import FeedUnavailableError
from orderlog.sources.inbox import StreamReplay
from orderlog.streaming.feed import ingest_stream
from tests.compare import assert_same_rows
from tests.model import ReferenceModel, read_time
from tests.samples import (
    AdversarialTableGenerator,
    created,
    data_line,
    feed,
    make_df,
    item_event,
    payment_event,
    feedback_event,
    uid,
)

NO_DELAY = timedelta(0)


def build_reference_model(store) -> ReferenceModel:
    tables = {
        table.name: {row[0]: row.asDict() for row in store.read(table).collect()}
        for table in (EVENTS_RAW, *ORDER_TABLES)
    }
    return ReferenceModel(**tables)


def parse_row_image(text: str) -> dict:
    image = json.loads(text, parse_float=Decimal)
    return image | {
        name: read_time(image[name]) for name in image if name.endswith(("_at", "_ts"))
    }


def assert_store_equals(store, model: ReferenceModel) -> None:
    for table in (EVENTS_RAW, *ORDER_TABLES):
        actual_df = store.read(table).drop("payload", "ingested_by")
        model_rows = getattr(model, table.name).values()
        expected = [[row[name] for name in actual_df.columns] for row in model_rows]
        assert_same_rows(actual_df.collect(), expected)
    rejected_df = store.read(REJECTED_EVENTS).select("line_no", "event_type", "reason")
    assert_same_rows(rejected_df.collect(), model.rejected)
    assert {
        row[0] for row in store.read(RAW_LOG_REFUSALS).collect()
    } == model.refused_offsets

    audit_rows = store.read(AUDIT_LOG).sort("audit_id").collect()
    assert len({row.audit_id for row in audit_rows}) == len(audit_rows)
    new_audit_rows = audit_rows[sum(row.line_no is None for row in audit_rows) :]
    entries = [
        (e.line_no, e.table_name, e.operation, parse_row_image(e.new_values))
        for e in new_audit_rows
    ]
    assert entries == model.audit
    assert all(row.user_name and row.old_values is None for row in new_audit_rows)


@pytest.fixture
def hostile(stocked):
    """Return a store seeded with adversarial data, sorted feed lines and the expected final state."""
    tables = AdversarialTableGenerator(seed=2).tables()
    store = stocked({table: tables[table] for table in STORED_TABLES})
    lines = sorted(AdversarialTableGenerator(seed=3).lines(1500))
    return store, lines, build_reference_model(store).apply_lines(lines)


def test_single_large_batch_matches_reference_model(spark, hostile, monkeypatch):
    monkeypatch.setattr(keyed, "BROADCAST_KEYS", 0)
    store, lines, expected = hostile
    ingest(store, make_df(spark, FEED_LINES, lines[::-1]))
    assert_store_equals(store, expected)


def test_overlapping_batches_with_failure_match_reference_model(spark, hostile, crash):
    store, lines, expected = hostile
    ingest(store, make_df(spark, FEED_LINES, lines[:400]))
    row_counts = [store.read(table).count() for table in INGEST_TABLES]
    crash()
    with pytest.raises(OSError):
        ingest(store, make_df(spark, FEED_LINES, lines[300:900]))
    assert [store.read(table).count() for table in INGEST_TABLES] == row_counts

    ingest(store, make_df(spark, FEED_LINES, lines))
    version = store.snapshot().version
    assert ingest(store, make_df(spark, FEED_LINES, lines)) == 0
    assert store.snapshot().version == version
    assert_store_equals(store, expected)


def test_stream_matches_reference_model_after_post_commit_failure(
    spark, hostile, scratch, crash
):
    store, lines, expected = hostile
    replay = StreamReplay(
        make_df(spark, FEED_LINES, lines), scratch, ["line_no"], batches=3
    ).deliver()
    job = ingest_stream(replay.stream, store, scratch.new_path("checkpoint"))
    crash(2, after=True)
    with pytest.raises(StreamingQueryException):
        job.run()
    assert job.run().batches_processed == 2
    assert_store_equals(store, expected)


def test_order_uses_first_create_event_and_latest_valid_payment(spark, store):
    lines = feed(
        item_event(1, 10, qty=7),
        created(1),
        item_event(1, 10),
        item_event(1, 10, qty=9),
        payment_event(1, 20),
        created(1, service_type="takeout"),
        payment_event(1, 20, amount=5, tip=None, total=5),
        payment_event(1, 21, amount=0, total=99),
    )
    assert ingest(store, make_df(spark, FEED_LINES, lines)) == 8

    order = store.read(ORDERS).first()
    assert (order.service_type, order.tip, order.total) == ("dine_in", None, 5)
    assert (order.created_at, order.updated_at) == (lines[1][2], lines[6][2])
    assert [row.qty for row in store.read(ORDER_ITEMS).collect()] == [2]
    assert [row.amount for row in store.read(PAYMENTS).collect()] == [Decimal("11.17")]
    rejected_rows = (
        store.read(REJECTED_EVENTS).sort("line_no").select("reason", "line").collect()
    )
    assert rejected_rows == [("no_order", lines[0][3]), ("failed_check", lines[7][3])]


def test_duplicate_offset_skips_raw_log_but_loads_order_tables(spark, store):
    duplicate_offset_line = data_line(1, created(2), event_id=uid(5))
    ingest(store, make_df(spark, FEED_LINES, feed(created(1), duplicate_offset_line)))
    assert (store.read(EVENTS_RAW).count(), store.read(ORDERS).count()) == (1, 2)


def test_unknown_event_type_is_stored_in_raw_log_with_warning(spark, store, caplog):
    ingest(store, make_df(spark, FEED_LINES, feed(("Order_Created", created(1)[1]))))
    assert [store.read(table).count() for table in INGEST_TABLES] == [
        1,
        0,
        0,
        0,
        0,
        0,
        0,
    ]
    assert "1 events have a type that no processor knows" in caplog.text


def test_single_table_ingest_handles_unicode_escaped_event_type(spark, store):
    line = data_line(1, created(1)).replace("order_created", "order\\u005fcreated")
    assert (
        ingest(
            store, make_df(spark, FEED_LINES, feed(line, item_event(1, 2))), [ORDERS]
        )
        == 1
    )
    assert store.read(ORDERS).count() == 1


def test_audit_ids_do_not_overflow_with_extreme_line_numbers(spark, store):
    events = [
        data_line(n, event)
        for n, event in enumerate(
            [created(1), payment_event(1, 2), payment_event(1, 3)]
        )
    ]
    ingest(
        store,
        make_df(spark, FEED_LINES, feed(*events, first_line=-(2**63), step=2**63 - 1)),
    )
    audit_df = store.read(AUDIT_LOG).sort("line_no", "table_name")
    assert [row.audit_id for row in audit_df.collect()] == [1, 2, 3, 4, 5]


def test_registered_processor_overrides_builtin(spark, store):
    processors = Processors()
    processors.register("feedback_submitted", into=CUSTOMER_SCORES)(
        recommendation_scores
    )
    processors.register("loyalty_points_earned", into=CUSTOMER_SCORES)(loyalty_points)
    loyalty_event = ("loyalty_points_earned", {"customer_id": "B", "points": "12"})
    lines = feed(
        created(1), feedback_event(9, 2, customer_id="A", nps=99), loyalty_event
    )

    ingest(store, make_df(spark, FEED_LINES, lines), processors=processors)

    assert dict(row[1:] for row in store.read(CUSTOMER_SCORES).collect()) == {
        "a": 99,
        "b": 12,
    }
    tables = (EVENTS_RAW, ORDERS, FEEDBACK, REJECTED_EVENTS)
    assert [store.read(table).count() for table in tables] == [3, 1, 0, 0]


def test_landing_rejects_all_events_in_invalid_batch(spark, store):
    lines = feed(
        created(1),
        item_event(7, 1),
        "id: 3",
        created(2),
        item_event(2, 2, qty=0),
        created(3),
    )
    for _ in range(2):
        land_in_batches(store, make_df(spark, FEED_LINES, lines), batch_size=2)
    landed_rows = store.read(LANDED_EVENTS).select("line_no", "batch_no").collect()
    assert sorted(landed_rows) == [(1, 1), (2, 1), (6, 3)]


def test_scheduled_run_retries_are_idempotent(spark, store, tmp_path, crash):
    path = str(tmp_path / "feed")
    make_df(
        spark, FEED_LINES, feed(created(1), payment_event(1, 2, amount=3))
    ).write.parquet(path)
    crash()
    report = scheduled_run(store, path, retry_delay=NO_DELAY)
    assert (report.events_processed, report.payment_amount_mismatches) == (2, 1)
    assert store.read(AUDIT_LOG).count() == 3
    assert HOURLY_SALES.read(store.snapshot()).first().total == Decimal("11.17")

    later_report = scheduled_run(
        store, path, now=report.last_ingestion + timedelta(days=8)
    )
    assert (
        later_report.events_processed,
        later_report.status,
        later_report.deleted_events,
    ) == (0, "warning", 2)
    assert store.read(ORDERS).count() == 1


def test_scheduled_run_fails_before_writing_when_feed_is_missing(
    store, tmp_path, caplog
):
    with pytest.raises(FeedUnavailableError):
        scheduled_run(store, str(tmp_path / "absent"), retry_delay=NO_DELAY)
    assert caplog.text.count("feed check failed") == 3
    assert not (tmp_path / "store").exists()
