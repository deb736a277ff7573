"""Brute-force checks for reports without reference SQL, plus parameter, sort and warning tests."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from orderlog.queries import monitoring, quality, load_reference_sql, sales
from orderlog.reports import baskets
from orderlog.reports.guests import PLACEHOLDER_CUSTOMER, PLACEHOLDER_VISIT
from orderlog.reports.log_reading import read_page, search_payloads
from orderlog.reports.orders import single_order_metrics
from orderlog.schema import EVENTS_RAW, ORDER_ITEMS, ORDERS
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows, fetch
from tests.samples import (
    START,
    make_df,
    item_row,
    order_row,
    raw_row,
    uid,
    write_tables,
)


def test_guest_order_groups_match_brute_force(spark, folder):
    totals = dict(fetch(folder, "SELECT order_id, total FROM order_headers"))
    edges = fetch(
        folder,
        f"""SELECT order_id, 'visit ' || visit_id FROM order_headers
            WHERE visit_id <> '{PLACEHOLDER_VISIT}'
            UNION ALL
            SELECT order_id, 'guest ' || customer_id
            FROM feedback JOIN order_headers USING (order_id)
            WHERE customer_id <> '{PLACEHOLDER_CUSTOMER}'""",
    )
    expected = []
    for component in brute_force.components([*edges, *zip(totals, totals)]):
        order_ids = [node for node in component if node in totals]
        amounts = [
            totals[order_id] for order_id in order_ids if totals[order_id] is not None
        ]
        revenue = sum(amounts) if amounts else None
        expected += [
            (order_id, order_ids[0], len(order_ids), revenue) for order_id in order_ids
        ]
    assert_same_rows(sales.guest_order_groups(spark, folder).collect(), expected)


def test_cursor_chains_match_brute_force(spark, folder):
    sql = r"""SELECT since, max(answer::BIGINT)
              FROM (SELECT since, if(json_valid(body), body, NULL) ->> '$.next_since' AS answer
                    FROM feed_pages)
              WHERE regexp_full_match(answer, '-?\d+') GROUP BY since"""
    links = {
        since: next_since
        for since, next_since in fetch(folder, sql)
        if next_since > since
    }
    start_cursors = set(links) - set(links.values())
    expected = [
        (cursor, *brute_force.follow_links(links, cursor)) for cursor in start_cursors
    ]
    assert_same_rows(monitoring.page_cursor_chains(spark, folder).collect(), expected)


def test_bounded_runs_match_brute_force(spark, folder):
    events = fetch(
        folder,
        f"SELECT received_at, line_no FROM ({load_reference_sql('feed_events')})",
    )
    expected = brute_force.runs(events, 5000, timedelta(seconds=300))
    assert_same_rows(monitoring.bounded_run_split(spark, folder).collect(), expected)


def assert_frequent_sets(spark, data_dir):
    order_items = fetch(
        data_dir,
        f"SELECT order_id, item_name FROM ({load_reference_sql('paid_lines')})",
    )
    order_count = len({order_id for order_id, _ in order_items})
    itemset_counts = brute_force.frequent_itemsets(
        order_items, max(3, math.ceil(order_count / 2000))
    )
    expected = [
        (" | ".join(itemset), len(itemset), n, n / order_count)
        for itemset, n in itemset_counts.items()
    ]
    assert_same_rows(sales.frequent_item_sets(spark, data_dir).collect(), expected)


def test_frequent_item_sets_match_brute_force(spark, folder):
    assert_frequent_sets(spark, folder)


@pytest.mark.parametrize("dishes_per_tile", [150, 1024])
def test_large_basket_is_not_truncated(spark, tmp_path, monkeypatch, dishes_per_tile):
    monkeypatch.setattr(baskets, "DISHES_PER_TILE", dishes_per_tile)
    order_items = [(0, item) for item in range(600)]
    order_items += [
        (order, (order + step) % 600) for order in range(1, 601) for step in range(4)
    ]
    tables = {
        ORDERS: [order_row(order) for order in range(601)],
        ORDER_ITEMS: [
            item_row(order, n, f"dish {item}")
            for n, (order, item) in enumerate(order_items)
        ],
    }
    data_dir = str(write_tables(tmp_path, tables))
    assert_matches_sql(
        sales.menu_item_pairs(spark, data_dir),
        data_dir,
        load_reference_sql("item_pairs"),
    )
    assert_frequent_sets(spark, data_dir)


def test_visit_estimates_are_within_five_percent(spark, folder):
    exact_counts = fetch(
        folder,
        """SELECT if(grouping(location_code) = 0, 'location', 'chain'), week,
                  coalesce(location_code, ''), count(*), count(DISTINCT visit_id)
           FROM (SELECT *, date_trunc('week', order_ts)::DATE AS week FROM order_headers)
           GROUP BY GROUPING SETS ((week, location_code), (week))""",
    )
    estimates = {
        row[:4]: row[4] for row in sales.approx_distinct_visits(spark, folder).collect()
    }
    assert set(estimates) == {row[:4] for row in exact_counts}
    assert all(
        abs(estimates[row[:4]] - row[4]) <= max(2, row[4] / 20) for row in exact_counts
    )


def group_rows(rows) -> dict[tuple, list]:
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def assert_percentiles(row, values, *percentiles):
    for percentile in percentiles:
        estimate = row[f"p{percentile}"]
        assert sum(value <= estimate for value in values) >= (
            percentile - 0.5
        ) / 100 * len(values)
        assert sum(value < estimate for value in values) <= (
            percentile + 0.5
        ) / 100 * len(values)


def test_order_value_quantiles(spark, folder):
    sql = "SELECT location_code, service_type, total FROM order_headers WHERE total IS NOT NULL"
    groups = group_rows(fetch(folder, sql))
    for row in sales.approx_order_value_quantiles(spark, folder).collect():
        totals = groups.pop(row[:2])
        assert row[2:5] == (len(totals), min(totals), max(totals))
        assert_percentiles(row, totals, 50, 90, 99)
    assert not groups


def test_ingest_lag_quantiles(spark, folder):
    sql = """SELECT ingested_at::DATE, event_type, epoch_us(ingested_at) - epoch_us(ts)
             FROM events_raw WHERE ingested_at IS NOT NULL"""
    groups = group_rows(fetch(folder, sql))
    for row in monitoring.approx_ingest_lag(spark, folder).collect():
        lags = groups.pop(row[:2])
        assert row[2:5] == (len(lags), sum(0 <= lag < 10**6 for lag in lags), max(lags))
        assert_percentiles(row, lags, 50, 95, 99)
    assert not groups


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (sales.hourly_sales, "hour"),
        (sales.daily_sales, "day"),
        (sales.menu_performance, "total_revenue"),
        (sales.satisfaction_summary, "day"),
        (monitoring.ingest_rate, "minute"),
        (monitoring.recent_events, "ingested_at"),
    ],
)
def test_reports_are_sorted_descending(spark, data_root, query, column):
    values = [row[column] for row in query(spark, str(data_root / "sf0.01")).collect()]
    assert values == sorted(values, reverse=True)


def test_pagination_handles_offset_gaps(spark):
    raw_log_df = make_df(
        spark, EVENTS_RAW, [raw_row(offset) for offset in (9, 0, 2**40, 1, 5)]
    )
    since, pages = 0, []
    for _ in range(3):
        page = read_page(raw_log_df, since, limit=3)
        since = page.next_since
        pages.append(([row.event_offset for row in page.events.collect()], since))
    assert pages == [([1, 5, 9], 9), ([2**40], 2**40), ([], 2**40)]
    for since, limit in ((-1, 1), (0, 0), (0, 5001)):
        with pytest.raises(ValueError):
            read_page(raw_log_df, since, limit)


def test_payload_search_compares_json_values(spark):
    payloads = [
        '{"n": 1.50, "a.b`": "é/"}',
        '{"\\u006e": 15e-1, "a.b`": "\\u00e9\\/"}',
        '{"n": "1.5", "ok": true}',
        '{"inner": {"n": 1.5}, "ok": 1}',
        '{"n": 9007199254740993}',
        '{"n": 1.5} x',
        "[]",
    ]
    raw_log_df = make_df(
        spark, EVENTS_RAW, [raw_row(*row) for row in enumerate(payloads)]
    )
    cases = [
        ({"n": Decimal("1.5"), "a.b`": "é/"}, [0, 1]),
        ({"n": "1.5"}, [2]),
        ({"ok": True}, [2]),
        ({"ok": 1}, [3]),
        ({"n": 9007199254740992}, []),
        ({"n": None}, []),
        ({}, [0, 1, 2, 3, 4]),
    ]
    for pattern, offsets in cases:
        assert (
            sorted(row[0] for row in search_payloads(raw_log_df, pattern).collect())
            == offsets
        )


def test_single_order_metrics(spark):
    items_df = make_df(
        spark, ORDER_ITEMS, [item_row(1, 1), item_row(1, 2), item_row(2, 3)]
    )
    assert single_order_metrics(items_df, uid(1).upper()).collect() == [
        (uid(1), 2, 4, 20)
    ]
    assert single_order_metrics(items_df, uid(7)).collect() == [(uid(7), 0, None, None)]
    with pytest.raises(ValueError):
        single_order_metrics(items_df, "7")


def test_warns_on_stalled_ingestion_and_unknown_event_types(spark, tmp_path, caplog):
    data_dir = str(write_tables(tmp_path, {EVENTS_RAW: [raw_row(1)]}))
    cutoff = START + timedelta(minutes=5)
    assert monitoring.ingest_health(spark, data_dir, cutoff).first().status == "healthy"
    assert not caplog.text
    health_df = monitoring.ingest_health(
        spark, data_dir, cutoff + timedelta(microseconds=1)
    )
    assert health_df.collect() == [(0, None, 0, "warning")]
    assert quality.event_routing_report(spark, data_dir).count() == 1
    assert "nothing was ingested" in caplog.text and "'ping'" in caplog.text
