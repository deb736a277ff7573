"""Tests for micro-batch behavior: intermediate results, run limits, restarts and batch replays."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from orderlog.queries import load_reference_sql, streams
from orderlog.schema import (
    AUDIT_LOG,
    EVENTS_RAW,
    FEED_LINES,
    FEEDBACK,
    ORDERS,
    PAYMENTS,
)
from orderlog.sources.capture import read_capture
from orderlog.sources.inbox import StreamReplay, stream_inbox
from orderlog.sources.tables import read_table
from orderlog.streaming import orders, raw_log
from orderlog.streaming.feed import (
    DEDUPLICATED_EVENTS,
    deduplicate_stream,
    ingest_stream,
    ingest_text_stream,
)
from tests.compare import assert_matches_sql, fetch
from tests.samples import (
    START,
    created,
    data_line,
    feed,
    make_df,
    order_row,
    payment_event,
    payment_row,
    raw_row,
    uid,
)

HOUR = timedelta(hours=1)


class FileStreamSource:
    """A streaming source that tests populate one Parquet file at a time."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.table = table
        self.folder = folder / table.name
        self.folder.mkdir()
        self.stream = stream_inbox(
            spark, str(self.folder), table.schema, files_per_batch=1
        )

    def drop(self, rows) -> None:
        single_partition_df = make_df(self.spark, self.table, rows).coalesce(1)
        single_partition_df.write.mode("append").parquet(str(self.folder))


@pytest.fixture
def checkpoint(scratch) -> str:
    return scratch.new_path("checkpoint")


def make_table_reader(table):
    return lambda store: store.read(table)


def after_closing(store):
    orders.close_unpaid_orders(store)
    return store.read(orders.UNPAID_ORDERS)


# Maps each reference SQL name to (job builder, {input table: sort column}, result reader).
# Inputs without a sort column are read as static tables.
JOBS = {
    "events_by_minute": (
        raw_log.ingest_rate_stream,
        {EVENTS_RAW: "event_id"},
        raw_log.live_ingest_rate,
    ),
    "silences": (
        raw_log.silence_alert_stream,
        {EVENTS_RAW: "ingested_at"},
        make_table_reader(raw_log.SILENCE_ALERTS),
    ),
    "order_progress": (
        raw_log.order_progress_stream,
        {EVENTS_RAW: "event_id"},
        make_table_reader(raw_log.ORDER_PROGRESS),
    ),
    "location_satisfaction": (
        orders.satisfaction_stream,
        {FEEDBACK: "rating", ORDERS: None},
        orders.live_satisfaction,
    ),
    "location_revenue": (
        orders.revenue_stream,
        {AUDIT_LOG: "logged_at"},
        make_table_reader(orders.LOCATION_REVENUE),
    ),
    "unpaid_orders": (
        orders.unpaid_orders_stream,
        {ORDERS: "order_ts", PAYMENTS: "processed_at"},
        after_closing,
    ),
}


@pytest.mark.parametrize("result", JOBS)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, hostile_dir, store, scratch, checkpoint, crash, result
):
    build_job, inputs, read_result = JOBS[result]
    input_dfs = []
    for table, sort_column in inputs.items():
        df = read_table(spark, hostile_dir, table)
        if sort_column:
            df = (
                StreamReplay(df, scratch, [sort_column, *table.key], batches=4)
                .deliver()
                .stream
            )
        input_dfs.append(df)
    job = build_job(*input_dfs, store, checkpoint)
    for after_commit in (False, True):
        crash(2, after_commit)
        with pytest.raises(StreamingQueryException):
            job.run()
    job.run()
    assert_matches_sql(read_result(store), hostile_dir, load_reference_sql(result))


def test_restart_with_different_checkpoint_is_rejected(spark, tmp_path, store, scratch):
    source = FileStreamSource(spark, tmp_path, EVENTS_RAW)
    source.drop([raw_row(1)])
    raw_log.silence_alert_stream(source.stream, store, scratch.new_path("first")).run()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        raw_log.silence_alert_stream(
            source.stream, store, scratch.new_path("second")
        ).run()


def test_multi_file_table_is_streamed_in_place(spark, hostile_dir, tmp_path):
    raw_log_df = read_table(spark, hostile_dir, EVENTS_RAW).repartition(5)
    raw_log_df.write.parquet(str(tmp_path / "events_raw.parquet"))
    result_df = streams.stream_ingest_rate(spark, str(tmp_path))
    assert_matches_sql(result_df, hostile_dir, load_reference_sql("events_by_minute"))


def test_runs_stop_at_their_limits_and_resume(spark, tmp_path, store, checkpoint):
    source = FileStreamSource(spark, tmp_path, FEED_LINES)
    lines = feed(*map(created, range(7)))
    for start in (0, 2, 4, 6):
        source.drop(lines[start : start + 2])
    job = ingest_stream(source.stream, store, checkpoint, [EVENTS_RAW])

    outcomes = []
    for limits in (
        {"max_events": 3},
        {"max_time": timedelta(0)},
        {"max_events": 3},
        {},
    ):
        summary = job.run(**limits)
        outcomes.append((summary.events_processed, summary.stop_reason))
        assert store.read(EVENTS_RAW).count() == sum(count for count, _ in outcomes)
    assert outcomes == [
        (3, "max_events"),
        (1, "timeout"),
        (3, "max_events"),
        (0, "end_of_input"),
    ]


def test_text_files_are_ingested_exactly_once_despite_failure(
    spark, tmp_path, store, checkpoint, crash
):
    (tmp_path / "text").mkdir()
    stream_df = read_capture(spark.readStream, str(tmp_path / "text"))
    job = ingest_text_stream(stream_df, store, checkpoint)

    (tmp_path / "text" / "1.txt").write_text(f"id: 1\n{data_line(1, created(1))}\n\n")
    job.run()
    (tmp_path / "text" / "2.txt").write_text(
        f"id: 2\n{data_line(2, payment_event(1, 2))}\n\n"
    )
    crash(after=True)
    with pytest.raises(StreamingQueryException):
        job.run()
    job.run()

    audit_df = store.read(AUDIT_LOG).sort("audit_id").select("line_no", "operation")
    assert audit_df.collect() == [(2, "INSERT"), (4, "UPDATE"), (4, "INSERT")]


def test_dedup_state_survives_restarts_then_expires(spark, tmp_path, store, checkpoint):
    source = FileStreamSource(spark, tmp_path, FEED_LINES)
    job = deduplicate_stream(source.stream, store, checkpoint)
    batches = [
        [(3, datetime(1960, 1, 1)), (1, START), (1, START)],
        [(1, START + HOUR - timedelta(microseconds=1)), (2, START + 5 * HOUR)],
        [(2, START + 5 * HOUR)],
        [(1, START + 6 * HOUR)],
    ]
    emitted_offsets = []
    for batch in batches:
        source.drop(
            (n, 1, ts, data_line(offset, created(1)))
            for n, (offset, ts) in enumerate(batch)
        )
        job.run()
        emitted_offsets.append(
            sorted(
                row.event_offset for row in store.read(DEDUPLICATED_EVENTS).collect()
            )
        )
    assert emitted_offsets == [[1, 3], [1, 2, 3], [1, 2, 3], [1, 1, 2, 3]]


def test_deduplicates_within_one_hour_without_losing_event_ids(spark, folder):
    sql = f"""SELECT event_id, count(*), max(received_at) - min(received_at)
              FROM ({load_reference_sql("feed_events")}) WHERE well_formed GROUP BY ALL"""
    stats_by_event_id = {event_id: stats for event_id, *stats in fetch(folder, sql)}
    for row in streams.stream_event_dedup(spark, folder).collect():
        received_count, time_span = stats_by_event_id.pop(row.event_id)
        assert row.copies == received_count
        assert 1 <= row.passed_on <= (1 if time_span < HOUR else received_count)
    assert not stats_by_event_id


def test_unpaid_orders_are_flagged_only_after_payment_watermark_passes_deadline(
    spark, tmp_path, store, checkpoint
):
    order_source = FileStreamSource(spark, tmp_path, ORDERS)
    payment_source = FileStreamSource(spark, tmp_path, PAYMENTS)
    job = orders.unpaid_orders_stream(
        order_source.stream, payment_source.stream, store, checkpoint
    )

    def run_and_get_unpaid_ids() -> list[str]:
        job.run()
        return [row.order_id for row in store.read(orders.UNPAID_ORDERS).collect()]

    payment_at_deadline = payment_row(1, 1, processed_at=START + 2 * HOUR)
    payment_source.drop([payment_at_deadline, payment_row(3, 2, processed_at=None)])
    assert run_and_get_unpaid_ids() == []
    order_source.drop(
        [
            order_row(1),
            order_row(2),
            order_row(3),
            order_row(4, order_ts=START + 9 * HOUR),
        ]
    )
    assert run_and_get_unpaid_ids() == []
    payment_source.drop(
        [payment_row(n, n + 1, processed_at=START + n * HOUR) for n in (2, 3)]
    )
    assert run_and_get_unpaid_ids() == [uid(3)]
    assert sorted(row.order_id for row in after_closing(store).collect()) == [
        uid(3),
        uid(4),
    ]
