"""Builders for small test inputs. All IDs, names and deliberately malformed text are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderlog import schema
from orderlog.schema import Table

START = datetime(2025, 11, 10)

_ARROW_TYPES = {
    schema.TEXT: pa.string(),
    schema.INTEGER: pa.int32(),
    schema.BIGINT: pa.int64(),
    schema.BOOLEAN: pa.bool_(),
    schema.MONEY: pa.decimal128(10, 2),
    schema.TIME: pa.timestamp("us"),
}
INPUT_TABLES = (
    schema.FEED_LINES,
    schema.FEED_PAGES,
    schema.EVENT_STAGING,
    schema.ORDER_DELETIONS,
    *schema.STORED_TABLES,
)


def uid(number: int) -> str:
    return f"abcdef00-0000-4000-8000-{number:012x}"


def make_arrow_table(table: Table, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling missing columns with nulls."""
    rows = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    arrow_fields = [
        (field.name, _ARROW_TYPES[field.spark_type]) for field in table.fields
    ]
    return pa.Table.from_pylist(rows, pa.schema(arrow_fields))


def make_df(spark, table: Table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(output_dir: Path, rows_by_table: dict[Table, list]) -> Path:
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            output_dir / f"{table.name}.parquet",
        )
    return output_dir


def created(order: int, **changes) -> tuple[str, dict]:
    payload = {
        "order_id": uid(order),
        "service_type": "dine_in",
        "order_ts": "2025-11-10T12:30:00.123456+00:00",
        "location_code": "LOC-ON-001",
    }
    return "order_created", payload | changes


def item_event(order: int, key: int, **changes) -> tuple[str, dict]:
    payload = {"order_item_id": uid(key), "order_id": uid(order), "category": "soup"}
    payload |= {"item_name": "Broth", "unit_price": 4.5, "qty": 2, "extended_price": 9}
    return "order_item_added", payload | changes


def payment_event(order: int, key: int, **changes) -> tuple[str, dict]:
    payload = {
        "payment_id": uid(key),
        "order_id": uid(order),
        "method": "cash",
        "amount": 11.17,
    }
    payload |= {"subtotal": 9, "tax": 1.17, "tip": 1, "total": 11.17}
    return "payment_captured", payload | changes


def feedback_event(order: int, key: int, **changes) -> tuple[str, dict]:
    payload = {"feedback_id": uid(key), "order_id": uid(order), "rating": 5, "nps": 9}
    return (
        "feedback_submitted",
        payload | {"created_ts": "2025-11-11T08:00:00Z"} | changes,
    )


def envelope(number: int, event: tuple[str, object], **changes) -> dict:
    fields = {"offset": number, "event_id": uid(10**9 + number), "event_type": event[0]}
    fields |= {"ts": "2025-11-10T12:30:00+00:00", "partition_key": "LOC-ON-001"}
    return fields | {"payload": event[1]} | changes


def data_line(number: int, event: tuple[str, object], **changes) -> str:
    return "data: " + json.dumps(envelope(number, event, **changes))


def feed(*entries, first_line: int = 1, step: int = 1) -> list[tuple]:
    """Build feed rows one second apart from raw lines or events.

    Each event's offset is ``first_line`` plus its index in ``entries``.
    """
    return [
        (
            first_line + index * step,
            1,
            START + timedelta(seconds=index),
            entry if isinstance(entry, str) else data_line(first_line + index, entry),
        )
        for index, entry in enumerate(entries)
    ]


def order_row(number: int, total: str | None = "10.00", **changes) -> dict:
    row = {
        "order_id": uid(number),
        "service_type": "dine_in",
        "location_code": "LOC-ON-001",
    }
    return row | {"order_ts": START, "total": total and Decimal(total)} | changes


def item_row(order: int, key: int, name: str = "Broth", **changes) -> dict:
    row = {
        "order_item_id": uid(key),
        "order_id": uid(order),
        "category": "soup",
        "item_name": name,
    }
    return (
        row
        | {"unit_price": Decimal(5), "qty": 2, "extended_price": Decimal(10)}
        | changes
    )


def payment_row(order: int, key: int, **changes) -> dict:
    row = {"payment_id": uid(key), "order_id": uid(order), "method": "cash"}
    return row | {"amount": Decimal(10), "processed_at": START} | changes


def raw_row(offset: int, payload: str = "{}", **changes) -> dict:
    row = {
        "event_offset": offset,
        "event_id": uid(10**9 + offset % 10**9),
        "event_type": "ping",
    }
    return row | {"ts": START, "payload": payload, "ingested_at": START} | changes


class AdversarialTableGenerator:
    """Generate random edge-case tables that satisfy only the guaranteed input constraints.

    The data has low key cardinality and many collisions and nulls.
    """

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *edge_cases, share: float = 0.15):
        return self.pick(*edge_cases) if self.random.random() < share else default

    def order(self) -> int:
        """Return a skewed order key, with about a third of references going to one order."""
        return 1 if self.random.random() < 1 / 3 else self.random.randrange(60)

    def keys(self, count: int) -> list[int]:
        """Return unique, unsorted keys with large gaps."""
        return self.random.sample(
            [*range(-2, count), *range(2**40, 2**40 + count)], count
        )

    def time(self) -> datetime:
        """Return a timestamp near one of several boundaries, including Toronto's DST gap."""
        boundary = self.pick(
            datetime(2025, 3, 9, 2, 30), datetime(2025, 11, 1, 19), START
        )
        minutes = self.pick(0, 0, 1, 5, 10, 60, 120, 1440, 7 * 1440)
        return boundary - timedelta(minutes=minutes, microseconds=self.pick(0, 0, 1))

    def money(self) -> Decimal:
        return Decimal(
            self.pick("0", "10", "10", "10.01", "10.02", "-3.50", "0.50", "99999999.99")
        )

    def location(self) -> str:
        return self.mostly(
            self.pick("LOC-ON-001", "LOC-ON-002"), "LOC-ON-001\n", "loc-on-001", ""
        )

    def dish(self) -> str:
        return self.pick(
            "Broth", "broth", "Broth ", "Ragù", "Ragù", "\U0001f35c", "Ａ", ""
        )

    def event(self) -> tuple[str, object]:
        order = self.order()
        key = self.random.randrange(120)
        customer_id = self.pick(uid(7), uid(7).upper(), uid(8), None)
        points = self.pick(3, "4", 2.0, "x", 2**31, None)
        utc_offset = self.pick("", "Z", "-05:00", "+05:30")
        service_type = self.pick("dine_in", "takeout")
        event_type, payload = self.pick(
            created(order, service_type=service_type, location_code=self.location()),
            created(order, order_ts=self.time().isoformat() + utc_offset),
            item_event(
                order, key, item_name=self.dish(), qty=self.pick(1, "3", 2.5, 0.4)
            ),
            item_event(
                order,
                key,
                unit_price=self.pick(1.005, "2.675", 0.004, 99999999.995, 1e3),
            ),
            payment_event(
                order,
                key,
                total=self.pick(5, "7.125", None, -2),
                tip=self.pick(0, None, 1),
            ),
            payment_event(
                order,
                key,
                method="charge_card",
                tip=self.pick(0, 0.0, "0", False, 1e-9),
            ),
            feedback_event(
                order,
                key,
                nps=self.pick(0, 10.4, 10.5, None),
                comment='a "b"\n\U0001f600',
            ),
            feedback_event(
                order, key, customer_id=customer_id, rating=self.pick(1, 0.5, 6, None)
            ),
            ("loyalty_points_earned", {"customer_id": customer_id, "points": points}),
            (
                "Order_Created",
                {"order_id": uid(order), "extra": {"order_id": uid(2), "tip": 0}},
            ),
        )
        field_name = self.pick(*payload)
        edge_cases = (
            None,
            "",
            "n/a",
            True,
            [1],
            {"a": 1},
            str(payload[field_name]).upper(),
        )
        payload[field_name] = self.mostly(payload[field_name], *edge_cases, share=0.25)
        return event_type, self.mostly(
            payload, None, {}, [payload], 7, json.dumps(payload), share=0.05
        )

    def envelope(self) -> dict:
        offset = self.random.randrange(400)
        fields = envelope(
            offset, self.event(), partition_key=self.mostly(self.location(), None)
        )
        edge_case_offsets = (str(offset), offset + 400, None, 1.5, 2**63)
        fields["offset"] = self.mostly(offset, *edge_case_offsets, share=0.1)
        fields["event_id"] = self.mostly(
            fields["event_id"], uid(10**9 + 5).upper(), "x", share=0.1
        )
        fields["ts"] = self.mostly(self.time().isoformat(), None, "soon", share=0.03)
        return fields

    def line(self) -> str:
        text = json.dumps(self.envelope())
        malformed_events = (
            text[:-1],
            text[:40],
            text + "}",
            text * 2,
            f"[{text}]",
            "{}",
            "null",
            '{"a":1}',
        )
        framing_lines = (
            f"id: {self.random.randrange(400)}",
            "id: x",
            "",
            " \t",
            ": hi",
            f"data:{text}",
        )
        return self.mostly(
            "data: " + self.mostly(text, *malformed_events, share=0.1),
            *framing_lines,
            share=0.3,
        )

    def lines(self, count: int) -> list[tuple]:
        return [
            (line_no, self.pick(1, 1, 2, 3), self.time(), self.line())
            for line_no in self.keys(count)
        ]

    def page(self, page_id: int) -> tuple:
        since = self.random.randrange(30)
        events = [self.envelope() for _ in range(self.random.randrange(6))]
        events = [
            self.mostly(event, None, 5, [event], json.dumps(event)) for event in events
        ]
        cursor = self.mostly(
            since + self.pick(-1, 0, 1, 2, 5), str(since + 1), None, since + 0.5
        )
        body = json.dumps(
            {"events": self.mostly(events, {}, "none", None), "next_since": cursor}
        )
        return (
            page_id,
            self.time(),
            since,
            10,
            self.mostly(body, None, body[:-2], body + "]", "[]"),
        )

    def raw_event(self, offset: int, number: int) -> tuple:
        event_type, payload = self.event()
        payload_json = self.mostly(
            json.dumps(payload), "", '{"order_id": "', "{} x", share=0.05
        )
        partition_key = self.mostly(self.location(), None)
        ingested_at = self.mostly(self.time(), None)
        return (
            offset,
            uid(10**9 + number),
            event_type,
            self.time(),
            partition_key,
            payload_json,
            ingested_at,
            "me",
        )

    def audit_entry(self, audit_id: int) -> tuple:
        row_image = created(0, location_code=self.mostly(self.location(), None))[1]
        row_image |= {
            name: self.pick(10, "10.005", None, "x", 1e9)
            for name in schema.ORDER_AMOUNT_COLUMNS
        }
        before_image, after_image = (
            self.mostly(json.dumps(row_image), None, "{", "[]") for _ in range(2)
        )
        return (
            audit_id,
            self.mostly(self.time(), None),
            self.pick("me", None),
            self.pick("INSERT", "UPDATE", "UPDATE", "DELETE", "NOTE", "delete"),
            self.mostly("analytics.orders", "analytics.payments", None),
            self.mostly(uid(self.order()), None, uid(1).upper()),
            before_image,
            after_image,
        )

    def tables(self) -> dict[Table, list]:
        def inject_nulls(*values) -> list:
            return [self.mostly(value, None) for value in values]

        def generate_foreign_key(placeholder: str) -> str | None:
            return self.mostly(
                uid(self.random.randrange(40)), None, placeholder, share=0.4
            )

        orders = []
        items = []
        payments = []
        feedback = []
        staging = []
        for number in range(40):
            visit_id = generate_foreign_key("00000000-0000-4000-8000-000000000000")
            service_type = self.pick("dine_in", "x")
            amounts = inject_nulls(*(self.money() for _ in schema.ORDER_AMOUNT_COLUMNS))
            orders.append(
                (
                    uid(number),
                    visit_id,
                    service_type,
                    self.time(),
                    self.location(),
                    *amounts,
                )
            )
        for number, staging_id in enumerate(self.keys(90)):
            key, menu_item = uid(number), (self.pick("soup", "Soup"), self.dish())
            pricing = (self.money(), self.pick(1, 2, -1), self.money())
            items.append((key, uid(self.order()), None, *menu_item, *pricing))
            provider, auth_code, processed_at = inject_nulls("Bank", "A1", self.time())
            payments.append(
                (
                    key,
                    uid(self.order()),
                    "card",
                    provider,
                    self.money(),
                    auth_code,
                    processed_at,
                )
            )
            order_id, *scores = inject_nulls(
                uid(self.order()), self.pick(1, 4, 9), self.pick(6, 7, 9)
            )
            customer_id = generate_foreign_key("ffffffff-0000-4000-8000-00000000c0de")
            feedback.append((key, order_id, customer_id, *scores, None, self.time()))
            event = self.raw_event(
                self.random.randrange(100, 180), self.random.randrange(130, 190)
            )
            staging.append(
                (staging_id, *inject_nulls(*event[:6], self.mostly(False, True)))
            )
        deletion_requests = [
            uid(1).upper(),
            uid(1),
            uid(3),
            uid(50),
            f" {uid(4)}",
            uid(5) + "\n",
            None,
            "x",
        ]
        return {
            schema.FEED_LINES: self.lines(700),
            schema.FEED_PAGES: [self.page(key) for key in self.keys(50)],
            schema.EVENT_STAGING: staging,
            schema.ORDER_DELETIONS: [
                (order_id, None) for order_id in deletion_requests
            ],
            schema.EVENTS_RAW: [
                self.raw_event(key, n) for n, key in enumerate(self.keys(150))
            ],
            schema.ORDERS: orders,
            schema.ORDER_ITEMS: items,
            schema.PAYMENTS: payments,
            schema.FEEDBACK: feedback,
            schema.AUDIT_LOG: [self.audit_entry(key) for key in self.keys(200)],
        }
