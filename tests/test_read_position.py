"""Tests that feed lines are processed exactly once, regardless of arrival order or batching."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from orderlog.plans import scheduled
from orderlog.plans.backlog import drain_backlog, enqueue_new_lines
from orderlog.plans.ingest import ingest
from orderlog.plans.position import LateEventsError
from orderlog.plans.scheduled import scheduled_run
from orderlog.schema import AUDIT_LOG, EVENTS_RAW, FEED_LINES, ORDERS, PAYMENTS
from orderlog.sources.capture import read_capture
from orderlog.sources.inbox import stream_inbox
from orderlog.streaming.feed import ingest_stream
from tests.model import ReferenceModel
from tests.samples import (
    START,
    AdversarialTableGenerator,
    created,
    data_line,
    feed,
    make_df,
    payment_event,
    uid,
)
from tests.test_ingest import NO_DELAY, assert_store_equals


def test_late_event_raises_unless_apply_late_is_set(spark, store):
    lines = feed(created(1), created(2), "id: 3", created(3), first_line=-70, step=50)
    ingest(store, make_df(spark, FEED_LINES, [lines[0], lines[3]]))
    assert ingest(store, make_df(spark, FEED_LINES, lines[2:])) == 0
    all_lines_df = make_df(spark, FEED_LINES, lines)
    with pytest.raises(LateEventsError, match="1 events, from line -20"):
        ingest(store, all_lines_df)

    assert [
        ingest(store, all_lines_df, apply_late=True),
        ingest(store, all_lines_df),
    ] == [1, 0]
    assert [store.read(table).count() for table in (EVENTS_RAW, ORDERS)] == [3, 3]
    audit_rows = store.read(AUDIT_LOG).sort("audit_id").collect()
    assert [row.line_no for row in audit_rows] == [-70, 80, -20]


def test_changing_target_tables_is_rejected(spark, store):
    lines_df = make_df(spark, FEED_LINES, feed(created(1), payment_event(1, 2)))
    ingest(store, lines_df, [ORDERS])
    with pytest.raises(ValueError, match="order_headers.*payments"):
        ingest(store, lines_df, [PAYMENTS])


def test_stream_accepts_out_of_order_files_but_rejects_late_files(
    spark, store, scratch
):
    lines = sorted(AdversarialTableGenerator(seed=7).lines(300))
    feed_dir = scratch.new_path("feed")

    def write_feed_file(rows):
        make_df(spark, FEED_LINES, rows).coalesce(1).write.mode("append").parquet(
            feed_dir
        )

    for start in (100, 0, 200):
        write_feed_file(lines[start : start + 100])
    stream_df = stream_inbox(spark, feed_dir, FEED_LINES.schema, files_per_batch=1)
    job = ingest_stream(
        stream_df, store, scratch.new_path("checkpoint"), folder=feed_dir
    )
    assert job.run().batches_processed == 3
    assert_store_equals(store, ReferenceModel().apply_lines(lines))

    write_feed_file(feed(created(1), first_line=10**6))
    with pytest.raises(StreamingQueryException, match="after later lines were applied"):
        job.run()


def test_text_capture_handles_appends_rotation_and_new_directories(
    spark, store, tmp_path
):
    line1, line2, line3, line4 = (f"{data_line(n, created(n))}\n" for n in range(1, 5))

    def write_and_ingest(dir_name: str, files: dict[str, str]) -> int:
        (tmp_path / dir_name).mkdir(exist_ok=True)
        for name, text in files.items():
            (tmp_path / dir_name / name).write_text(text)
        enqueue_new_lines(store, read_capture(spark.read, str(tmp_path / dir_name)))
        return drain_backlog(store, partial(ingest, store, tables=[ORDERS]))

    assert write_and_ingest("monday", {"feed.txt": line1 + line2[:30]}) == 1
    assert (
        write_and_ingest("monday", {"feed.txt": line3, "feed.txt.1": line1 + line2})
        == 2
    )
    assert write_and_ingest("tuesday", {"feed.txt": line4}) == 1
    assert write_and_ingest("monday", {}) == 0
    assert {row.order_id for row in store.read(ORDERS).collect()} == set(
        map(uid, range(1, 5))
    )


def test_run_report_includes_work_committed_before_retry(spark, store, scratch, crash):
    path = scratch.new_path("feed")
    lines = feed("data: {", created(1), ("refund", {}), "data: []", created(2))
    make_df(spark, FEED_LINES, lines).write.parquet(path)
    run = partial(
        scheduled_run, store, path, START + timedelta(days=9), retry_delay=NO_DELAY
    )
    crash(after=True)
    with pytest.raises(OSError):
        run(retries=0, max_events=2)

    crash(2, after=True)
    report = run(max_events=2)
    assert (report.events_processed, report.deleted_events, report.dropped_lines) == (
        2,
        2,
        1,
    )
    assert (report.last_line_no, report.stop_reason) == (3, "max_events")
    assert report.unknown_types == ["refund"] and report.unused_folders > 0
    assert report.events_per_second == 2 / report.execution_time_seconds


def test_scheduled_run_stops_on_timeout(spark, store, scratch, monkeypatch, caplog):
    monkeypatch.setattr(scheduled, "RUN_EVENTS", 2)
    path = scratch.new_path("feed")
    lines = feed(created(1), *["data: {"] * 40, ("refund", {}), created(3))
    make_df(spark, FEED_LINES, lines).write.parquet(path)
    report = scheduled_run(store, path, max_time=timedelta(0))
    assert (report.events_processed, report.stop_reason) == (2, "timeout")
    assert "dropped 40 data lines" in caplog.text and "knows: ['refund']" in caplog.text
