"""Tests for ingest with max_events: limit enforcement and parsing parallelism."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlog.plans.ingest import LAST_EVENT_LINE, LINES_DROPPED, ingest
from orderlog.schema import EVENTS_RAW, FEED_LINES
from orderlog.sources import feed as source
from tests.samples import created, feed, make_df


@pytest.fixture
def parsed(monkeypatch) -> list:
    """Record the line number and partition ID of every line passed to the JSON parser."""
    parsed_rows = []
    original_with_envelope = source.with_envelope

    def spy_with_envelope(df, *args):
        parsed_rows.extend(
            df.select("line_no", F.spark_partition_id().alias("task")).collect()
        )
        return original_with_envelope(df, *args)

    monkeypatch.setattr(source, "with_envelope", spy_with_envelope)
    return parsed_rows


def test_single_partition_input_is_parsed_once_across_all_cores(
    spark, store, tiny_slices, parsed
):
    lines_df = make_df(spark, FEED_LINES, feed(*map(created, range(4000)))).coalesce(1)
    assert ingest(store, lines_df, [EVENTS_RAW], max_events=500) == 500
    assert len({row.task for row in parsed}) == spark.sparkContext.defaultParallelism
    assert len({row.line_no for row in parsed}) == len(parsed) < 2000


def test_max_events_is_exact_for_sparse_feed(spark, store):
    # The malformed lines are synthetic.
    keep_alives = [": keep-alive"] * 1500
    entries = [
        created(1),
        *keep_alives,
        "data: {",
        created(2),
        "data: [",
        *keep_alives * 5,
        created(3),
    ]
    lines_df = make_df(
        spark, FEED_LINES, feed(*entries, created(4), *keep_alives, "data: ?")
    )
    outcomes = []
    for _ in range(2):
        event_count = ingest(store, lines_df, [EVENTS_RAW], max_events=2)
        progress = store.snapshot().marks
        outcomes.append(
            (event_count, progress[LAST_EVENT_LINE], progress[LINES_DROPPED])
        )
    assert outcomes == [(2, 1503, 1), (2, 9006, 3)]
    assert sorted(row[0] for row in store.read(EVENTS_RAW).collect()) == [
        1,
        1503,
        9005,
        9006,
    ]
