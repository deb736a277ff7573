from __future__ import annotations

import random
import re

import pytest

from orderlog.operators import keyed
from orderlog.plans.strict import STRICT_BATCHES, RetriesExhaustedError, ingest_strict
from orderlog.queries.ingest import strict_feed_ingest, strict_steady_ingest
from orderlog.schema import (
    AUDIT_LOG,
    EVENTS_RAW,
    FEED_LINES,
    ORDER_ITEMS,
    ORDERS,
    REJECTED_EVENTS,
)
from orderlog.storage.scratch import ScratchSpace
from tests.compare import fetch
from tests.model import ReferenceModel, read_event
from tests.samples import (
    created,
    data_line,
    feed,
    make_df,
    item_event,
    payment_event,
    uid,
)

BATCHES = [
    (created(1), item_event(1, 10)),
    (created(2), item_event(1, 11, qty=0)),
    (created(3), item_event(2, 12)),
    (payment_event(1, 20), item_event(1, 13)),
    (item_event(3, 14), created(4)),
    (created(2), item_event(2, 15)),
    (created(5), data_line(99, created(6), event_id=uid(10**9 + 1))),
    (item_event(2, 16),),
]
EXPECTED_OUTCOMES = [
    (1, None),
    (1, "failed_check"),
    (2, "no_order"),
    (3, None),
    (3, "no_order"),
    (4, None),
    (4, "repeated_event_id"),
    (5, None),
]


@pytest.fixture
def lines(spark):
    return make_df(
        spark, FEED_LINES, feed(*(event for batch in BATCHES for event in batch))
    )


def assert_only_clean_batches_are_stored(store):
    assert {row[0] for row in store.read(ORDERS).collect()} == {uid(1), uid(2)}
    assert {row[0] for row in store.read(ORDER_ITEMS).collect()} == set(
        map(uid, (10, 13, 15, 16))
    )
    tables = (EVENTS_RAW, AUDIT_LOG, REJECTED_EVENTS)
    assert [store.read(table).count() for table in tables] == [7, 4, 0]


def test_constraint_violation_rolls_back_batch_and_its_dependents(store, lines):
    ingest_strict(store, lines, batch_size=2, retries=None)
    batches_df = store.read(STRICT_BATCHES).sort("batch_no")
    assert batches_df.select("attempt_no", "reason").collect() == EXPECTED_OUTCOMES
    assert_only_clean_batches_are_stored(store)


def test_run_fails_when_retries_are_exhausted_and_next_run_resumes(store, lines):
    with pytest.raises(RetriesExhaustedError, match="by line 10"):
        ingest_strict(store, lines, batch_size=2, retries=2)
    assert store.read(EVENTS_RAW).count() == 4
    ingest_strict(store, lines, batch_size=2, retries=2)
    assert_only_clean_batches_are_stored(store)


def test_rollback_cascades_through_long_dependency_chain(spark, store):
    chained_events = [
        event for n in range(1, 500) for event in (created(n), item_event(n - 1, n))
    ]
    ingest_strict(
        store,
        make_df(spark, FEED_LINES, feed(*chained_events, created(900))),
        2,
        retries=None,
    )
    assert store.read(STRICT_BATCHES).filter("reason = 'no_order'").count() == 499
    assert [row.order_id for row in store.read(ORDERS).collect()] == [uid(900)]


def replay_batches_sequentially(
    tables: ReferenceModel, events: list, batch_size: int
) -> list[str]:
    statuses = []
    for start in range(0, len(events), batch_size):
        candidate_tables = tables.copy().apply_lines(events[start : start + batch_size])
        failed = candidate_tables.rejected or candidate_tables.refused_offsets
        statuses.append("rolled_back" if failed else "committed")
        tables = tables if failed else candidate_tables
    return statuses


def test_ids_from_rolled_back_batches_can_be_reused(spark, store):
    def make_order_created_line(offset: int, order_number: int, **overrides) -> str:
        return data_line(
            offset, created(order_number, **overrides), event_id=uid(order_number)
        )

    rng = random.Random(1)
    retry_events = [
        make_order_created_line(101, 101, service_type="x"),
        make_order_created_line(102, 102),
        make_order_created_line(103, 101),
        created(9),
    ]
    lines = feed(
        *retry_events,
        *(
            make_order_created_line(rng.randrange(30), rng.randrange(30))
            for _ in range(60)
        ),
    )
    ingest_strict(store, make_df(spark, FEED_LINES, lines), batch_size=2, retries=None)
    statuses = [
        row.status for row in store.read(STRICT_BATCHES).sort("batch_no").collect()
    ]
    assert statuses[:2] == ["rolled_back", "committed"]
    assert statuses == replay_batches_sequentially(ReferenceModel(), lines, 2)


def test_any_committed_order_creation_satisfies_later_foreign_keys(spark, store):
    rng = random.Random(2)

    def make_random_event(key: int) -> tuple:
        order = key // 8 + rng.randrange(2)
        candidates = [
            created(order),
            item_event(order, key),
            item_event(order, key, qty=0),
        ]
        return rng.choices(candidates, [4, 5, 1])[0]

    lines = feed(*map(make_random_event, range(160)))
    ingest_strict(store, make_df(spark, FEED_LINES, lines), batch_size=2, retries=None)
    statuses = [
        row.status for row in store.read(STRICT_BATCHES).sort("batch_no").collect()
    ]
    assert statuses == replay_batches_sequentially(ReferenceModel(), lines, 2)


def test_large_feed_is_filtered_without_shuffling_payloads(
    store, lines, settings, monkeypatch, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(keyed, "BROADCAST_KEYS", 0)
    staged_plans = []
    original_stage = ScratchSpace.stage

    def capture_plan_and_stage(scratch, df, **aggregates):
        if "payload" in df.columns:
            df.explain()
            staged_plans.append(capsys.readouterr().out)
        return original_stage(scratch, df, **aggregates)

    monkeypatch.setattr(ScratchSpace, "stage", capture_plan_and_stage)
    ingest_strict(store, lines, batch_size=2, retries=None)
    assert staged_plans and not re.search(r"\bExchange", " ".join(staged_plans))
    assert_only_clean_batches_are_stored(store)


@pytest.mark.parametrize(
    ("query", "table"),
    [(strict_feed_ingest, "feed_lines"), (strict_steady_ingest, "steady_feed_lines")],
)
def test_full_feed_ingest_matches_sequential_batch_replay(
    spark, data_root, query, table
):
    data_dir = data_root / "sf0.01"
    events = [
        row for row in fetch(data_dir, f"FROM {table} ORDER BY 1") if read_event(row[3])
    ]
    model = ReferenceModel(
        events_raw={
            row[0]: {"event_id": row[1]} for row in fetch(data_dir, "FROM events_raw")
        },
        order_headers={row[0]: {} for row in fetch(data_dir, "FROM order_headers")},
    )
    result = query(spark, str(data_dir)).sort("batch_no").collect()
    assert [row.status for row in result] == replay_batches_sequentially(
        model, events, 50
    )
