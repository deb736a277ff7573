"""Tests for type conversions, feed parsing and capture files. Malformed inputs are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlog.functions import convert
from orderlog.operators.validation import validate
from orderlog.schema import FEED_LINES, FEED_PAGES
from orderlog.sources.capture import load_capture, assign_line_numbers, read_capture
from orderlog.sources.feed import parse_events
from orderlog.sources.pages import read_pages
from tests.samples import (
    START,
    created,
    data_line,
    feed,
    make_df,
    item_event,
    payment_event,
    feedback_event,
    uid,
)

CONVERSION_CASES = {
    convert.to_uuid: {
        uid(1).upper(): uid(1),
        uid(1) + "\n": None,
        uid(1)[:-1]: None,
        "": None,
    },
    convert.to_whole_number: {
        "-7": -7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "3.0": None,
    },
    convert.to_money: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.5E2": Decimal("150.00"),
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": None,
        "1e0002": Decimal("100.00"),
        "1e-4000": Decimal("0.00"),
        "1,50": None,
        "1e-999999999": None,
        "NaN": None,
        "٣": None,
    },
    convert.to_rounded_integer: {
        "2.5": 3,
        "-2.5": -3,
        "2.4999": 2,
        "2147483647.5": None,
    },
    convert.to_utc_time: {
        "2025-03-09T02:30:00.123456+00:00": datetime(2025, 3, 9, 2, 30, 0, 123456),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09 02:30Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-08T21:30:00-05:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T08:00+0530": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T20:30+18:00": datetime(2025, 3, 9, 2, 30),
        "20251110T120000Z": datetime(2025, 11, 10, 12),
        "20251110T010203.04-01": datetime(2025, 11, 10, 2, 2, 3, 40000),
        "2025-11-10T12:00:00,5Z": datetime(2025, 11, 10, 12, 0, 0, 500000),
        "2025-11-10T12Z": datetime(2025, 11, 10, 12),
        "20251110": None,
        "2025-03-09": datetime(2025, 3, 9),
        "2025-02-30T00:00:00.000000+00:00": None,
        "2025-03-09T02:30:00+25:00": None,
        "2025": None,
        "now": None,
        "": None,
        "2025-03-09\n": None,
    },
}


def parse_entries(spark, *entries):
    return parse_events(make_df(spark, FEED_LINES, feed(*entries)))


@pytest.mark.parametrize("conversion", CONVERSION_CASES, ids=lambda func: func.__name__)
def test_conversions(spark, conversion):
    input_df = spark.range(1).select(
        F.explode(F.lit(list(CONVERSION_CASES[conversion]))).alias("text")
    )
    assert (
        dict(input_df.select("text", conversion("text")).collect())
        == CONVERSION_CASES[conversion]
    )


def test_event_line_requires_single_valid_non_empty_json_object(spark):
    valid_line = data_line(1, created(1))
    suffixes = ["}", "]", "]}", " x", ",{}", valid_line[6:], '],"closed":true} junk']
    invalid_bodies = [
        "",
        "{ }",
        "[]",
        "null",
        "0",
        '"ping"',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    invalid_bodies += [
        '{"payload": {"a": tru}, "offset": 1}',
        '{"payload": {"a" 1}, "offset": 1}',
    ]
    invalid_bodies += [
        "{1.5: 2}",
        '{"a": 01.5}',
        '{"a": 1.}',
        '{"a": 1.5e}',
        '{"a": 1.5.5}',
        '{"a": -.5}',
    ]
    invalid_lines = [
        valid_line[:-1],
        valid_line.replace(" ", "", 1),
        " " + valid_line,
        valid_line.upper(),
        "id: 5",
        "",
    ]
    invalid_lines += [valid_line + suffix for suffix in suffixes] + [
        "data: " + body for body in invalid_bodies
    ]
    valid_lines = [
        valid_line,
        valid_line,
        valid_line + " \r",
        'data:  { "other": null }',
    ]
    assert [
        row.line
        for row in parse_entries(spark, *invalid_lines, *valid_lines)
        .sort("line_no")
        .collect()
    ] == valid_lines


def test_failed_conversions_yield_null_without_dropping_row(spark):
    line = 'data: {"Offset": 1, "event_id": "soon", "ts": 5, "event_type": " X", "payload": null}'
    row = parse_entries(spark, line).first()
    assert (row.event_offset, row.event_id, row.ts) == (None, None, None)
    assert (row.event_type, row.payload, row.well_formed) == (" X", "{}", False)


def test_duplicate_json_key_uses_last_value(spark):
    assert (
        parse_entries(spark, 'data: {"offset": 1, "offset": "2"}').first().event_offset
        == 2
    )


def test_parsing_preserves_payload_json_values(spark):
    payloads = [
        "text",
        '{"a": 1}',
        "",
        7,
        [1],
        {"payload": "x", "n": 2**70, "s": "é\n\U0001f600"},
    ]
    rows = (
        parse_entries(spark, *(("ping", payload) for payload in payloads))
        .sort("line_no")
        .collect()
    )
    assert [json.loads(row.payload) for row in rows] == payloads


def test_unquoted_numbers_are_preserved_verbatim_in_lines_and_pages(spark):
    payloads = ['{"a":12345678901234567.89,"b":[1e400,-0.10],"c":"x\\":1.10,"}', "1.10"]
    events = [
        f'{{"partition_key": 2.50, "payload": {payload} }}' for payload in payloads
    ]
    page_df = make_df(
        spark, FEED_PAGES, [(1, START, 0, 9, f'{{"events": [{", ".join(events)}]}}')]
    )
    for df in (
        parse_entries(spark, *(f"data: {event}" for event in events)),
        read_pages(page_df),
    ):
        actual = df.select("partition_key", "payload").collect()
        assert actual == [("2.50", payload) for payload in payloads]


def test_unquoted_numbers_convert_like_quoted_numbers(spark):
    line = data_line(1, item_event(1, 1, unit_price="PRICE", item_name="NAME"))
    line = line.replace('"PRICE"', "1.00499999999999999999").replace('"NAME"', "1.10")
    row = validate(parse_entries(spark, line)).first()
    assert (row.unit_price, row.item_name, row.reason) == (
        Decimal("1.00"),
        "1.10",
        None,
    )


def test_validate_reports_first_matching_rejection_reason(spark):
    cases = [
        (data_line(1, item_event(1, 1, qty="two"), ts=None), "bad_envelope"),
        (item_event(1, 1, qty="two", category=None, unit_price=0), "bad_value"),
        (item_event(1, 1, category=None, unit_price=0), "missing_value"),
        (item_event(1, 1, unit_price=0.004), "failed_check"),
        (item_event(1, 1, extended_price=-0.004, tip="not read for items"), None),
        (payment_event(1, 1, total=1e8), "bad_value"),
        (feedback_event(1, 1, rating=None, nps=10.4, order_id=None), None),
        (created(1, service_type="Dine_In"), "failed_check"),
        (("order_created", json.dumps(created(1)[1])), "missing_value"),
        (("Order_Created", {"order_id": "x"}), None),
    ]
    rows = (
        validate(parse_entries(spark, *(entry for entry, _ in cases)))
        .sort("line_no")
        .collect()
    )
    assert [row.reason for row in rows] == [reason for _, reason in cases]


def test_load_capture_lands_files_and_summarizes_all_lines(spark, tmp_path, caplog):
    event = data_line(1, created(1))
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "a.txt").write_text(
        f"id: 1\r\n{event}\r\n\r\n \t\ndata: é", "utf-8"
    )
    (tmp_path / "text" / "b.txt").write_text(f'{event}\ndata: {{"a":1}}\n')

    summary_df = load_capture(spark, str(tmp_path / "text"), str(tmp_path / "landing"))

    assert sorted(summary_df.collect()) == [
        ("blank", "", 2, 2),
        ("dropped", "", 1, 8),
        ("event", "", 1, 13),
        ("event", "order_created", 2, 2 * len(event)),
        ("other", "", 1, 5),
    ]
    assert spark.read.parquet(str(tmp_path / "landing/kind=event")).count() == 3
    dropped_df = spark.read.parquet(str(tmp_path / "landing/kind=dropped"))
    assert dropped_df.first().dropped_line == "data: é"
    assert "dropped 1 unreadable" in caplog.text


def test_capture_lines_are_numbered_across_files_and_splits(
    spark, tmp_path, scratch, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "200"})
    lines = [f"line {number}" for number in range(150)]
    (tmp_path / "1.txt").write_text("\n".join(lines[:30]))
    (tmp_path / "2.txt").write_text("\n".join(lines[30:]))
    capture_df = read_capture(spark.read, str(tmp_path))
    rows = assign_line_numbers(capture_df, scratch).sort("line_no").collect()
    assert [(row.line_no, row.line) for row in rows] == list(enumerate(lines, 1))
    assert [row.run_id for row in rows] == [1] * 30 + [2] * 120
