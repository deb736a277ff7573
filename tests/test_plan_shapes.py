"""Tests for physical plan properties that affect performance at scale but not query results."""

from __future__ import annotations

import json
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from orderlog.operators import keyed
from orderlog.operators.keyed import join_lookup, narrow_to_batch
from orderlog.operators.ordered import with_window_columns
from orderlog.operators.validation import validate
from orderlog.plans.exports import build_page_bodies, build_page_index
from orderlog.plans.ingest import ingest as apply_lines
from orderlog.plans.refresh import DAILY_SALES, HOURLY_SALES, MENU_PERFORMANCE, refresh
from orderlog.queries import ingest, monitoring, quality, sales
from orderlog.schema import EVENTS_RAW, FEED_LINES, ORDER_ITEMS, ORDERS
from orderlog.sources.feed import parse_events
from orderlog.sources.tables import read_table, create_scratch_store
from orderlog.storage.scratch import ScratchSpace
from tests.samples import (
    START,
    feed,
    make_df,
    item_event,
    item_row,
    order_row,
    payment_event,
    raw_row,
    write_tables,
)


@pytest.fixture
def plan(capsys):
    def get_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows share one key."""
    return spark.range(100_000).selectExpr(
        "id", "if(id % 2 = 0, 'hot', string(id)) AS key"
    )


def test_skew_join_is_applied_between_aggregations_on_join_key(skewed, settings, plan):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    joined_df = join_lookup(skewed, skewed.groupBy("key").count(), "key")
    aggregated_df = joined_df.groupBy("key").max("id", "count").groupBy().max()
    assert aggregated_df.collect() == [(99_999, 50_000)]
    assert "skew=true" in plan(aggregated_df)


def test_row_numbering_spreads_skewed_group_across_partitions(
    skewed, settings, monkeypatch
):
    monkeypatch.setattr("orderlog.operators.ordered.MIN_SLICE_ROWS", 1000)
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    )
    numbered_df = with_window_columns(skewed, ["id"], group_by=["key"], number="place")
    partition_stats = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("place"))
        .collect()
    )
    assert max(row[2] for row in partition_stats) == 50_000
    assert max(row[1] for row in partition_stats) < 25_000


def test_each_json_string_is_parsed_once(spark, hostile_dir, plan):
    events_df = parse_events(read_table(spark, hostile_dir, FEED_LINES)).filter(
        "well_formed"
    )
    assert plan(validate(events_df).filter("reason IS NULL")).count("from_json(") == 2


def test_validation_codegen_stays_below_jit_method_size_limit(spark, hostile_dir, plan):
    validated_df = validate(parse_events(read_table(spark, hostile_dir, FEED_LINES)))
    assert (
        max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", plan(validated_df, "codegen")),
            )
        )
        < 8000
    )


@pytest.mark.parametrize(
    ("query", "pushed", "not_read"),
    [
        (sales.hourly_sales, "IsNotNull(total)", "order_id"),
        (sales.menu_performance, "IsNotNull(total)", "menu_item_id"),
        (ingest.feed_parse, "StringStartsWith(line,data: )", "payload"),
        (monitoring.ingest_rate, "GreaterThan(ingested_at,2025", "payload"),
        (monitoring.event_page, "LessThanOrEqual(event_offset", "ingested_by"),
        (quality.orders_as_of, "LessThanOrEqual(logged_at", "old_values"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, hostile_dir, plan, query, pushed, not_read
):
    plan_text = plan(query(spark, hostile_dir))
    assert pushed in " ".join(re.findall("PushedFilters: .*", plan_text))
    assert not_read not in " ".join(re.findall("ReadSchema: .*", plan_text))


def find_table_scans(table, plan_text: str) -> list[str]:
    """Return the scan nodes in a formatted plan that read the table's historical data."""
    return [
        node for node in plan_text.split("\n\n") if f"/{table.name}.parquet]" in node
    ]


def test_incremental_ingest_and_refresh_limit_history_scans(
    spark, tmp_path, monkeypatch, plan
):
    history = {
        EVENTS_RAW: [raw_row(1)],
        ORDERS: [order_row(n, order_ts=START - timedelta(days=n)) for n in range(9)],
        ORDER_ITEMS: [item_row(1, 1)],
    }
    store = create_scratch_store(spark, str(write_tables(tmp_path, history)), *history)
    previous_snapshot = refresh(store)
    staged_plans = []
    original_stage = ScratchSpace.stage

    def capture_plan_and_stage(scratch, df, **aggregates):
        staged_plans.append(plan(df))
        return original_stage(scratch, df, **aggregates)

    monkeypatch.setattr(ScratchSpace, "stage", capture_plan_and_stage)
    apply_lines(
        store,
        make_df(
            spark,
            FEED_LINES,
            feed(payment_event(3, 1), item_event(5, 2), first_line=70),
        ),
    )

    ingest_plans = "\n\n".join(staged_plans)
    [offset_scan] = [
        scan
        for scan in find_table_scans(EVENTS_RAW, ingest_plans)
        if "event_offset" in scan
    ]
    assert (
        "GreaterThanOrEqual(event_offset,70), LessThanOrEqual(event_offset,71)"
        in offset_scan
    )
    [full_row_scan] = [
        scan for scan in find_table_scans(ORDERS, ingest_plans) if "subtotal" in scan
    ]
    assert re.findall(r"\(order_ts,([\d-]+)", full_row_scan) == [
        "2025-11-07",
        "2025-11-08",
    ]

    current_snapshot = store.snapshot()
    for summary, expected_scans in (
        (HOURLY_SALES, 0),
        (DAILY_SALES, 0),
        (MENU_PERFORMANCE, 1),
    ):
        changed_df = summary.changed_totals(previous_snapshot, current_snapshot)
        assert {
            len(find_table_scans(table, plan(changed_df)))
            for table in (ORDERS, ORDER_ITEMS)
        } == {expected_scans}
        assert changed_df.count() == 1


def test_large_batch_filters_stored_table_without_shuffling_it(
    spark, monkeypatch, plan
):
    monkeypatch.setattr(keyed, "BROADCAST_KEYS", 0)
    filtered_df = narrow_to_batch(spark.range(100_000), spark.range(1000), "id", 1000)
    assert "BroadcastHashJoin" in plan(
        filtered_df
    ) and "hashpartitioning(id" not in plan(filtered_df)
    assert (
        filtered_df.filter("id < 1000").count() == 1000 and filtered_df.count() < 3000
    )


def test_order_metrics_lookup_applies_semi_join_before_aggregation(
    spark, hostile_dir, plan
):
    plan_text = plan(sales.order_metrics_lookup(spark, hostile_dir), "simple")
    assert plan_text.index("partial_sum") < plan_text.index("LeftSemi")


def test_export_builds_complete_pages_with_one_shuffle(
    spark, scratch, tiny_slices, plan
):
    offsets = [n**3 for n in range(1, 200)] + [2**63 - 1]
    events_df = make_df(
        spark, EVENTS_RAW, [raw_row(1, "{}") | {"event_offset": n} for n in offsets]
    )
    bodies_df = build_page_bodies(
        events_df, scratch.stage(build_page_index(events_df, 3)), 3
    )
    assert plan(bodies_df, "simple").count("Exchange") == 1
    pages = [json.loads(row.body)["events"] for row in bodies_df.collect()]
    page_offsets = sorted([event["offset"] for event in page] for page in pages)
    assert page_offsets == [
        offsets[start : start + 3] for start in range(0, len(offsets), 3)
    ]
