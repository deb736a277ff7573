"""Table schemas, constraints, and the routing of event types to target tables."""

from __future__ import annotations

from dataclasses import dataclass

UUID = "uuid"
TEXT = "string"
JSON = "string"
INTEGER = "int"
BIGINT = "bigint"
BOOLEAN = "boolean"
MONEY = "decimal(10,2)"
MONEY_SUM = "decimal(20,2)"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A column definition. ``required`` and ``check`` are enforced on new rows at ingestion."""

    name: str
    type: str
    required: bool = False
    check: str | None = None

    @property
    def spark_type(self) -> str:
        return TEXT if self.type == UUID else self.type


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns, primary key and catalog database (``area``).

    ``expires_by`` is the timestamp column used for retention. Bulk writes are sorted by
    ``clustered_by``, so that filters on that column can skip most files.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    area: str = "analytics"
    expires_by: str | None = None
    clustered_by: str | None = None

    @classmethod
    def of(
        cls, name: str, /, *, key: tuple[str, ...] = (), **column_types: str
    ) -> Table:
        """Declare a table without constraints from ``column=type`` arguments."""
        return cls(name, tuple(Field(*column) for column in column_types.items()), key)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{field.name}` {field.spark_type}" for field in self.fields)

    def pick(self, *names: str) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.name in names)

    def omit(self, *names: str) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.name not in names)


FEED_LINES = Table.of(
    "feed_lines",
    key=("line_no",),
    line_no=BIGINT,
    run_id=BIGINT,
    received_at=TIME,
    line=TEXT,
)

FEED_PAGES = Table.of(
    "feed_pages",
    key=("page_id",),
    page_id=BIGINT,
    fetched_at=TIME,
    since=BIGINT,
    page_limit=INTEGER,
    body=JSON,
)

ORDER_DELETIONS = Table.of("order_deletions", order_id=TEXT, requested_at=TIME)

# A second feed capture covering the same weeks, with few data quality violations.
STEADY_FEED_LINES = Table("steady_feed_lines", FEED_LINES.fields, FEED_LINES.key)

PAYMENT_REVIEWS = Table.of(
    "payment_reviews",
    review_id=BIGINT,
    payment_id=UUID,
    reviewed_at=TIME,
    irregular=BOOLEAN,
)

EVENT_STAGING = Table(
    "event_staging",
    area="staging",
    key=("staging_id",),
    fields=(
        Field("staging_id", BIGINT, required=True),
        Field("event_offset", BIGINT),
        Field("event_id", UUID),
        Field("event_type", TEXT),
        Field("ts", TIME),
        Field("partition_key", TEXT),
        Field("payload", JSON),
        Field("processed", BOOLEAN),
        Field("created_at", TIME),
    ),
)

EVENTS_RAW = Table(
    "events_raw",
    area="raw_data",
    key=("event_offset",),
    expires_by="ingested_at",
    clustered_by="ingested_at",
    fields=(
        Field("event_offset", BIGINT, required=True),
        Field("event_id", UUID, required=True),
        Field("event_type", TEXT, required=True),
        Field("ts", TIME, required=True),
        Field("partition_key", TEXT),
        Field("payload", JSON, required=True),
        Field("ingested_at", TIME),
        Field("ingested_by", TEXT),
    ),
)

ORDERS = Table(
    "order_headers",
    key=("order_id",),
    clustered_by="order_ts",
    fields=(
        Field("order_id", UUID, required=True),
        Field("visit_id", UUID),
        Field(
            "service_type",
            TEXT,
            required=True,
            check="service_type IN ('dine_in', 'takeout', 'delivery')",
        ),
        Field("order_ts", TIME, required=True),
        Field("location_code", TEXT, required=True),
        Field("subtotal", MONEY),
        Field("tax", MONEY),
        Field("tip", MONEY),
        Field("total", MONEY),
        Field("created_at", TIME),
        Field("updated_at", TIME),
    ),
)

ORDER_ITEMS = Table(
    "order_items",
    key=("order_item_id",),
    fields=(
        Field("order_item_id", UUID, required=True),
        Field("order_id", UUID, required=True),
        Field("menu_item_id", UUID),
        Field("category", TEXT, required=True),
        Field("item_name", TEXT, required=True),
        Field("unit_price", MONEY, required=True, check="unit_price > 0"),
        Field("qty", INTEGER, required=True, check="qty > 0"),
        Field("extended_price", MONEY, required=True, check="extended_price >= 0"),
        Field("created_at", TIME),
    ),
)

PAYMENTS = Table(
    "payments",
    key=("payment_id",),
    fields=(
        Field("payment_id", UUID, required=True),
        Field("order_id", UUID, required=True),
        Field("method", TEXT, required=True),
        Field("provider", TEXT),
        Field("amount", MONEY, required=True, check="amount > 0"),
        Field("auth_code", TEXT),
        Field("processed_at", TIME),
    ),
)

FEEDBACK = Table(
    "feedback",
    key=("feedback_id",),
    fields=(
        Field("feedback_id", UUID, required=True),
        Field("order_id", UUID),
        Field("customer_id", UUID),
        Field("rating", INTEGER, check="rating BETWEEN 1 AND 5"),
        Field("nps", INTEGER, check="nps BETWEEN 0 AND 10"),
        Field("comment", TEXT),
        Field("created_ts", TIME, required=True),
        Field("processed_at", TIME),
    ),
)

AUDIT_LOG = Table(
    "audit_log",
    key=("audit_id",),
    fields=(
        Field("audit_id", BIGINT, required=True),
        Field("logged_at", TIME),
        Field("user_name", TEXT),
        Field("operation", TEXT, required=True),
        Field("table_name", TEXT),
        Field("record_id", TEXT),
        Field("old_values", JSON),
        Field("new_values", JSON),
        Field("details", JSON),
        # The feed line that caused the change; null for all other entries.
        Field("line_no", BIGINT),
    ),
)

REJECTED_EVENTS = Table.of(
    "rejected_events",
    key=("line_no",),
    line_no=BIGINT,
    received_at=TIME,
    event_type=TEXT,
    reason=TEXT,
    line=TEXT,
)

RAW_LOG_REFUSALS = Table(
    "raw_log_refusals",
    (
        *EVENTS_RAW.pick("event_offset", "event_id"),
        *FEED_LINES.pick("line_no", "received_at"),
    ),
    key=("event_offset",),
    expires_by="received_at",
)

# Summary tables store additive totals; the first column after the key is the row count.
HOURLY_TOTALS = Table.of(
    "hourly_sales_totals",
    key=("hour", "location_code", "service_type"),
    hour=TIME,
    location_code=TEXT,
    service_type=TEXT,
    order_count=BIGINT,
    **dict.fromkeys(("subtotal", "tax", "tip", "total"), MONEY_SUM),
    **dict.fromkeys(("subtotal_count", "tax_count", "tip_count"), BIGINT),
)
DAILY_TOTALS = Table.of(
    "daily_sales_totals",
    key=("day", "location_code"),
    day=TIME,
    location_code=TEXT,
    order_count=BIGINT,
    total_revenue=MONEY_SUM,
    total_tips=MONEY_SUM,
    total_tips_count=BIGINT,
)
MENU_TOTALS = Table.of(
    "menu_performance_totals",
    key=("category", "item_name"),
    category=TEXT,
    item_name=TEXT,
    times_ordered=BIGINT,
    total_quantity_sold=BIGINT,
    total_revenue=MONEY_SUM,
    unit_price_sum=MONEY_SUM,
)
SATISFACTION_TOTALS = Table.of(
    "satisfaction_totals",
    key=("day",),
    day=TIME,
    **dict.fromkeys(("feedback_count", "rating_sum", "nps_sum"), BIGINT),
    **dict.fromkeys(("satisfied", "promoters", "detractors"), BIGINT),
)
TOTALS_TABLES = (HOURLY_TOTALS, DAILY_TOTALS, MENU_TOTALS, SATISFACTION_TOTALS)

ORDER_TABLES = (ORDERS, ORDER_ITEMS, PAYMENTS, FEEDBACK)
STORED_TABLES = (EVENTS_RAW, *ORDER_TABLES, AUDIT_LOG)

EVENT_COLUMNS = (
    "event_offset",
    "event_id",
    "event_type",
    "ts",
    "partition_key",
    "payload",
)
ORDER_AMOUNT_COLUMNS = ("subtotal", "tax", "tip", "total")

ORDER_CREATED = "order_created"
ITEM_ADDED = "order_item_added"
PAYMENT_CAPTURED = "payment_captured"
FEEDBACK_SUBMITTED = "feedback_submitted"


@dataclass(frozen=True)
class EventRoute:
    """The target table and payload fields for an event type."""

    event_type: str
    table: Table
    fields: tuple[Field, ...]


ORDER_ROUTE = EventRoute(
    ORDER_CREATED,
    ORDERS,
    ORDERS.omit(*ORDER_AMOUNT_COLUMNS, "created_at", "updated_at"),
)
ITEM_ROUTE = EventRoute(ITEM_ADDED, ORDER_ITEMS, ORDER_ITEMS.omit("created_at"))
PAYMENT_ROUTE = EventRoute(
    PAYMENT_CAPTURED,
    PAYMENTS,
    PAYMENTS.omit("processed_at") + ORDERS.pick(*ORDER_AMOUNT_COLUMNS),
)
FEEDBACK_ROUTE = EventRoute(FEEDBACK_SUBMITTED, FEEDBACK, FEEDBACK.omit("processed_at"))
ROUTES = (ORDER_ROUTE, ITEM_ROUTE, PAYMENT_ROUTE, FEEDBACK_ROUTE)
