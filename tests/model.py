"""Ingest in plain Python, one event at a time: what the set-based jobs must agree with."""

from __future__ import annotations

import copy
import json
import re
from dataclasses import dataclass, field
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

SERVICE_TYPES = ("dine_in", "takeout", "delivery")
MONEY_FIELDS = ("subtotal", "tax", "tip", "total")


def read_uuid(value):
    shape = r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    return (
        value.lower()
        if isinstance(value, str) and re.fullmatch(shape, value.lower())
        else None
    )


def read_time(value):
    try:
        time = datetime.fromisoformat(value)
    except (TypeError, ValueError):
        return None
    return time.astimezone(timezone.utc).replace(tzinfo=None) if time.tzinfo else time


def read_number(value, unit, limit):
    try:
        number = Decimal(str(value)).quantize(Decimal(unit), ROUND_HALF_UP)
        return number if abs(number) < limit else None
    except InvalidOperation:
        return None


def read_money(value):
    return read_number(value, "0.01", 10**8)


def read_integer(value):
    number = read_number(value, "1", 2**31)
    return None if number is None else int(number)


def read_text(value):
    return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))


def read_offset(value):
    whole = re.fullmatch(r"[+-]?[0-9]+", str(value))
    return int(value) if whole and -(2**63) <= int(value) < 2**63 else None


# Per event type and payload field: its reader, whether it is required, and its check.
PAYLOAD_SPECS = {
    "order_created": {
        "order_id": (read_uuid, True, None),
        "visit_id": (read_uuid, False, None),
        "service_type": (read_text, True, lambda value: value in SERVICE_TYPES),
        "order_ts": (read_time, True, None),
        "location_code": (read_text, True, None),
    },
    "order_item_added": {
        "order_item_id": (read_uuid, True, None),
        "order_id": (read_uuid, True, None),
        "menu_item_id": (read_uuid, False, None),
        "category": (read_text, True, None),
        "item_name": (read_text, True, None),
        "unit_price": (read_money, True, lambda value: value > 0),
        "qty": (read_integer, True, lambda value: value > 0),
        "extended_price": (read_money, True, lambda value: value >= 0),
    },
    "payment_captured": {
        "payment_id": (read_uuid, True, None),
        "order_id": (read_uuid, True, None),
        "method": (read_text, True, None),
        "provider": (read_text, False, None),
        "amount": (read_money, True, lambda value: value > 0),
        "auth_code": (read_text, False, None),
        **dict.fromkeys(MONEY_FIELDS, (read_money, False, None)),
    },
    "feedback_submitted": {
        "feedback_id": (read_uuid, True, None),
        "order_id": (read_uuid, False, None),
        "customer_id": (read_uuid, False, None),
        "rating": (read_integer, False, lambda value: 1 <= value <= 5),
        "nps": (read_integer, False, lambda value: 0 <= value <= 10),
        "comment": (read_text, False, None),
        "created_ts": (read_time, True, None),
    },
}


def read_event(line: str) -> dict | None:
    """The typed envelope on a line, or None if the line carries no event."""
    try:
        given = json.loads(line[6:]) if line.startswith("data: ") else None
    except ValueError:
        return None
    if not isinstance(given, dict) or not given:
        return None
    event = {
        "event_offset": read_offset(given.get("offset")),
        "event_id": read_uuid(given.get("event_id")),
        "event_type": given.get("event_type"),
        "ts": read_time(given.get("ts")),
    }
    return event | {
        "well_formed": None not in event.values(),
        "partition_key": given.get("partition_key"),
        "payload": {} if given.get("payload") is None else given["payload"],
    }


def read_payload(event: dict) -> tuple[dict, str | None]:
    """The typed payload fields, and the first row-level reason to refuse the event."""
    if not event["well_formed"]:
        return {}, "bad_envelope"
    given = event["payload"] if isinstance(event["payload"], dict) else {}
    values, reasons = {}, set()
    for name, (read, required, check) in PAYLOAD_SPECS.get(
        event["event_type"], {}
    ).items():
        values[name] = None if given.get(name) is None else read(given[name])
        if given.get(name) is None:
            reasons.add("missing_value" if required else None)
        elif values[name] is None:
            reasons.add("bad_value")
        elif check and not check(values[name]):
            reasons.add("failed_check")
    ranked = (
        name
        for name in ("bad_value", "missing_value", "failed_check")
        if name in reasons
    )
    return values, next(ranked, None)


@dataclass
class ReferenceModel:
    """The tables as dictionaries by key; the audit trail and the quarantine as lists."""

    events_raw: dict = field(default_factory=dict)
    order_headers: dict = field(default_factory=dict)
    order_items: dict = field(default_factory=dict)
    payments: dict = field(default_factory=dict)
    feedback: dict = field(default_factory=dict)
    audit: list = field(default_factory=list)
    rejected: list = field(default_factory=list)
    refused_offsets: set = field(default_factory=set)

    def copy(self) -> ReferenceModel:
        return ReferenceModel(
            **{name: copy.copy(table) for name, table in vars(self).items()}
        )

    def apply_lines(self, lines) -> ReferenceModel:
        """Apply ``(line_no, run_id, received_at, line)`` rows in line order."""
        event_ids = {row["event_id"] for row in self.events_raw.values()}
        for line_no, _, received_at, line in sorted(lines):
            if event := read_event(line):
                self._log(event, received_at, event_ids)
                self._normalize(event, line_no, received_at)
        return self

    def _log(self, event, now, event_ids):
        offset = event["event_offset"]
        if (
            not event["well_formed"]
            or offset in self.events_raw
            or offset in self.refused_offsets
        ):
            return
        if event["event_id"] in event_ids:
            self.refused_offsets.add(offset)
        else:
            event_ids.add(event["event_id"])
            self.events_raw[offset] = event | {"ingested_at": now}

    def _normalize(self, event, line_no, now):
        kind = event["event_type"]
        row, reason = read_payload(event)
        order_id = row.get("order_id")
        needs_order = order_id and kind != "order_created"
        if not reason and needs_order and order_id not in self.order_headers:
            reason = "no_order"
        if reason:
            self.rejected.append((line_no, kind, reason))
        elif kind == "order_created" and order_id not in self.order_headers:
            row |= dict.fromkeys(MONEY_FIELDS) | {"created_at": now, "updated_at": now}
            self.order_headers[order_id] = row
            self.audit.append((line_no, "analytics.orders", "INSERT", row))
        elif kind == "order_item_added":
            self.order_items.setdefault(row["order_item_id"], row | {"created_at": now})
        elif kind == "feedback_submitted":
            self.feedback.setdefault(row["feedback_id"], row | {"processed_at": now})
        elif kind == "payment_captured":
            money = {name: row.pop(name) for name in MONEY_FIELDS}
            order = self.order_headers[order_id] | money | {"updated_at": now}
            self.order_headers[order_id] = order
            self.audit.append((line_no, "analytics.orders", "UPDATE", order))
            if row["payment_id"] not in self.payments:
                self.payments[row["payment_id"]] = row = row | {"processed_at": now}
                self.audit.append((line_no, "analytics.payments", "INSERT", row))
