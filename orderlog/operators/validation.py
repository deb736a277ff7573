"""Row-level validation of events against their target table schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlog.functions.convert import cast_to_field_type
from orderlog.functions.json_text import with_json_columns
from orderlog.schema import ROUTES, TEXT, Field, EventRoute

BAD_ENVELOPE = "bad_envelope"
BAD_VALUE = "bad_value"
MISSING_VALUE = "missing_value"
FAILED_CHECK = "failed_check"
NO_ORDER = "no_order"


def validate(events: DataFrame, routes: Sequence[EventRoute] = ROUTES) -> DataFrame:
    """Add the typed payload fields and the first rejection ``reason`` (null for valid events).

    Event types not in ``routes`` only need a well-formed envelope; their fields stay null.
    Order references require a join and are checked in :mod:`orderlog.operators.normalize`.
    """
    fields = {field.name: field for route in ROUTES for field in route.fields}
    is_routed = F.col("event_type").isin([route.event_type for route in routes])
    cases = [f"WHEN NOT well_formed THEN '{BAD_ENVELOPE}'"]
    cases += [
        f"WHEN event_type = '{r.event_type}' THEN {_rejection_reason_sql(r.fields)}"
        for r in routes
    ]
    payload = F.when(is_routed, F.col("payload"))
    reason_sql = f"CASE {' '.join(cases)} END"
    return _with_fields(events, payload, list(fields.values()), reason_sql)


def validate_fields(
    df: DataFrame, json_col: Column, fields: Sequence[Field]
) -> DataFrame:
    """Add the typed ``fields`` of a JSON object and the first rejection ``reason``."""
    return _with_fields(df, json_col, fields, _rejection_reason_sql(fields))


def _with_fields(
    df: DataFrame, json_col: Column, fields: Sequence[Field], reason_sql: str
) -> DataFrame:
    field_names = [field.name for field in fields]
    return (
        with_json_columns(df, "given_", json_col, field_names)
        .select(
            "*", *(cast_to_field_type(f"given_{field.name}", field) for field in fields)
        )
        .withColumn("reason", F.expr(reason_sql))
        .select(*df.columns, *field_names, "reason")
    )


def _rejection_reason_sql(fields: Sequence[Field]) -> str:
    """Build a CASE expression naming the first violated rule. Nulls pass check constraints."""
    violations = {
        BAD_VALUE: [
            f"given_{field.name} IS NOT NULL AND {field.name} IS NULL"
            for field in fields
            if field.type != TEXT
        ],
        MISSING_VALUE: [f"{field.name} IS NULL" for field in fields if field.required],
        FAILED_CHECK: [f"NOT ({field.check})" for field in fields if field.check],
    }
    cases = [
        f"WHEN {' OR '.join(predicates)} THEN '{reason}'"
        for reason, predicates in violations.items()
        if predicates
    ]
    return f"CASE {' '.join(cases)} END"
