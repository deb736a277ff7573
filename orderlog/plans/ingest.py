"""Ingest feed lines into the raw log, order tables, audit log and quarantine.

Lines are parsed and validated once, then staged in a scratch table. The changes to each target
table are derived from it and committed atomically with a record of the applied lines. Later runs
skip those lines, which makes the job idempotent.

From the stored tables, a batch reads only key columns, raw log offsets within its own range, and
full order rows for the order dates its payments affect. No stored table is shuffled in full.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlog.functions.json_text import may_contain_any
from orderlog.functions.times import epoch_day, day_range_filter
from orderlog.operators import audit, normalize, raw_log
from orderlog.operators.keyed import (
    is_broadcastable,
    broadcast_if_small,
    narrow_to_batch,
)
from orderlog.operators.ordered import rebalance_by_range
from orderlog.operators.processors import Processors
from orderlog.operators.threshold import kth_largest
from orderlog.operators.validation import validate
from orderlog.plans.position import (
    APPLIED_LINES,
    ORDERS_POSITION,
    RAW_LOG_POSITION,
    FeedReadState,
    start_reading,
)
from orderlog.plans.refresh import build_preimage_changes
from orderlog.schema import (
    AUDIT_LOG,
    BIGINT,
    EVENTS_RAW,
    ORDER_ROUTE,
    ORDER_TABLES,
    ORDERS,
    PAYMENT_CAPTURED,
    PAYMENT_ROUTE,
    RAW_LOG_REFUSALS,
    REJECTED_EVENTS,
    ROUTES,
    STORED_TABLES,
    TEXT,
    EventRoute,
    Table,
)
from orderlog.session import run_concurrently
from orderlog.sources.feed import parse_data_lines, parse_events, read_feed
from orderlog.storage.scratch import ScratchSpace, StagedTable
from orderlog.storage.store import (
    TableChange,
    Snapshot,
    Store,
    append,
    day_partition_column,
    upsert,
)

INGEST_TABLES = (*STORED_TABLES, REJECTED_EVENTS)
# Counts of well-formed events that have no processor, by commit and event type.
UNKNOWN_TYPES = Table.of(
    "unknown_event_types", version=BIGINT, event_type=TEXT, count=BIGINT
)
INGEST_METADATA_TABLES = (APPLIED_LINES, RAW_LOG_REFUSALS, UNKNOWN_TYPES)

# Commit metadata (marks) keys. Both counters are cumulative over the store's lifetime.
EVENTS_READ = "events_read"
LINES_DROPPED = "lines_dropped"
LAST_EVENT_LINE = "last_event_line"
TARGET_TABLES_KEY = "filled_tables"
AUDIT_ID_SHIFT_KEY = "audit_id_shift"

MAX_LOGGED_EVENT_TYPES = 20
_AUDIT_ID_HEADROOM = 2**62
# Pad the estimated chunk size slightly to avoid having to read another chunk.
_STRETCH_MARGIN, _SPARE_LINES = 1.02, 1_000
_MAX_CHUNK_GROWTH_FACTOR = 5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestTargets:
    """A job's target tables and processors, used to prune unneeded events and columns early."""

    tables: Collection[Table] = INGEST_TABLES
    processors: Processors = field(default_factory=Processors)

    def any_of(self, *tables: Table) -> bool:
        return any(table in self.tables for table in tables)

    @property
    def routes(self) -> list[EventRoute]:
        dependent_tables = {
            ORDER_ROUTE: (*ORDER_TABLES, AUDIT_LOG),
            PAYMENT_ROUTE: (ORDERS, AUDIT_LOG),
        }
        return [
            route
            for route in self.processors.built_in_routes
            if self.any_of(
                route.table, REJECTED_EVENTS, *dependent_tables.get(route, ())
            )
        ]

    @property
    def takes_every_type(self) -> bool:
        return self.any_of(EVENTS_RAW, REJECTED_EVENTS)

    @property
    def event_types(self) -> list[str]:
        return [route.event_type for route in self.routes] + self.processors.event_types

    @property
    def positions(self) -> list[str]:
        return list(_get_ingest_steps(self))

    @property
    def filled(self) -> list[str]:
        """The names of the target tables that share the orders read position."""
        all_tables = (*self.tables, *self.processors.tables)
        return sorted({table.name for table in all_tables} - {EVENTS_RAW.name})

    def may_concern(self, lines: DataFrame) -> DataFrame:
        """Filter out lines that cannot contain an event type these targets need."""
        if self.takes_every_type:
            return lines
        return lines.filter(may_contain_any(F.col("line"), *self.event_types))

    def is_wanted(self) -> Column:
        return (
            F.lit(True)
            if self.takes_every_type
            else F.col("event_type").isin(self.event_types)
        )

    def is_unknown(self) -> Column:
        known_types = [
            *(route.event_type for route in ROUTES),
            *self.processors.event_types,
        ]
        return F.col("well_formed") & ~F.col("event_type").isin(known_types)


@dataclass(frozen=True)
class StagedBatch:
    """Staged, validated events with their counts, line number range and offset range."""

    events: DataFrame
    size: int
    dropped: int
    unknown: int
    first_line: int
    last_line: int
    last_event_line: int
    first_offset: int | None = None
    last_offset: int | None = None


@dataclass
class PendingCommit:
    """Table changes and marks accumulated for a single commit."""

    changes: list[TableChange] = field(default_factory=list)
    marks: dict[str, Any] = field(default_factory=dict)


def ingest_feed(spark: SparkSession, feed_path: str, store_root: str) -> int:
    """Ingest the feed captured at ``feed_path`` into all tables of the store at ``store_root``."""
    return ingest(Store(spark, store_root), read_feed(spark, feed_path))


def ingest(
    store: Store,
    lines: DataFrame,
    tables: Collection[Table] = INGEST_TABLES,
    processors: Processors | None = None,
    marks: Mapping[str, Any] | None = None,
    max_events: int | None = None,
    apply_late: bool = False,
) -> int:
    """Ingest the lines the store has not yet applied and return their event count.

    Row order within a call does not matter. An unapplied event behind the read position raises
    ``LateEventsError``, unless ``apply_late`` is set to treat it as arriving now. ``max_events``
    limits the batch size. ``tables`` selects the target tables; all except the raw log share a read
    position, so a store rejects a different selection later. ``marks`` are committed with the batch.
    """
    targets = IngestTargets(tables, processors or Processors())
    with ScratchSpace(store.spark) as scratch:
        read_state = open_feed(store.snapshot(), lines, targets, scratch, apply_late)
        unread_lines = read_state.unread(lines)
        if max_events is None:
            batch = stage_batch(
                scratch, parse_data_lines(targets.may_concern(unread_lines)), targets
            )
        else:
            batch = _stage_first_events(unread_lines, max_events, targets, scratch)
        if batch.size:
            commit_batch(
                store,
                read_state,
                batch,
                targets,
                scratch,
                PendingCommit(marks=dict(marks or {})),
            )
        return batch.size


def open_feed(
    base: Snapshot,
    lines: DataFrame,
    targets: IngestTargets,
    scratch: ScratchSpace,
    apply_late: bool = False,
) -> FeedReadState:
    """Return the read state for ``lines`` after checking that no unapplied line would be skipped."""
    recorded_tables = base.marks.get(TARGET_TABLES_KEY, targets.filled)
    if ORDERS_POSITION in targets.positions and recorded_tables != targets.filled:
        raise ValueError(
            f"this store's read position is for {recorded_tables}, not for {targets.filled}"
        )
    return start_reading(base, lines, targets.positions, scratch, apply_late)


def _stage_first_events(
    lines: DataFrame, limit: int, targets: IngestTargets, scratch: ScratchSpace
) -> StagedBatch:
    """Stage the lines through the first ``limit`` events, or all lines if no more events follow.

    Lines are staged in chunks until there are enough events, which avoids parsing a large backlog
    in full or any line twice. Each chunk is sized from the event density of the previous one.
    """
    if limit < 1:
        raise ValueError(f"an event limit must be at least 1, got {limit}")

    chunks = []
    remaining = limit + 1
    chunk_size = limit + _SPARE_LINES
    while True:
        end_line = _get_nth_line_no(lines, chunk_size)
        chunk = (
            lines if end_line is None else lines.filter(F.col("line_no") <= end_line)
        )
        parsed = parse_data_lines(
            targets.may_concern(rebalance_by_range(chunk, "line_no"))
        )
        chunks.append(
            scratch.stage(
                _validate_events(parsed, targets), events=F.count_if("is_event")
            )
        )
        event_count = chunks[-1].observed["events"]
        remaining -= event_count
        if remaining <= 0 or end_line is None:
            break
        growth_factor = (
            _STRETCH_MARGIN * remaining / event_count if event_count else math.inf
        )
        chunk_size = (
            math.ceil(chunk_size * min(growth_factor, _MAX_CHUNK_GROWTH_FACTOR))
            + _SPARE_LINES
        )
        lines = lines.filter(F.col("line_no") > end_line)

    df = scratch.read_all(chunks)
    if remaining <= 0:
        df = df.filter(
            F.col("line_no") <= _get_nth_line_no(df.filter("is_event"), limit)
        )
    metric_columns = [
        column.alias(name)
        for name, column in _batch_metric_columns(df, targets).items()
    ]
    return _build_staged_batch(df, df.agg(*metric_columns).first().asDict(), targets)


def _get_nth_line_no(df: DataFrame, n: int) -> int | None:
    inverted_line_no = kth_largest(df.selectExpr("~line_no AS flipped"), "flipped", n)
    return None if inverted_line_no is None else ~inverted_line_no


def stage_batch(
    scratch: ScratchSpace, data_lines: DataFrame, targets: IngestTargets
) -> StagedBatch:
    """Validate parsed lines and stage them in scratch space to avoid parsing the JSON twice."""
    validated = _validate_events(data_lines, targets)
    staged = scratch.stage(validated, **_batch_metric_columns(validated, targets))
    return _build_staged_batch(staged.rows, staged.observed, targets)


def _validate_events(data_lines: DataFrame, targets: IngestTargets) -> DataFrame:
    df = data_lines.filter(~F.col("is_event") | targets.is_wanted())
    if targets.routes:
        df = validate(df, targets.routes)
    if REJECTED_EVENTS not in targets.tables:
        df = df.drop("line")
    if EVENTS_RAW not in targets.tables and not targets.processors.event_types:
        df = df.drop("event_offset", "event_id", "ts", "partition_key", "payload")
    return df


def _batch_metric_columns(
    validated: DataFrame, targets: IngestTargets
) -> dict[str, Column]:
    is_event = F.col("is_event")
    metrics = {
        "size": F.count_if(is_event),
        "dropped": F.count_if(~is_event),
        "unknown": F.count_if(targets.is_unknown()),
        "first_line": F.min(F.when(is_event, F.col("line_no"))),
        "last_line": F.max("line_no"),
        "last_event_line": F.max(F.when(is_event, F.col("line_no"))),
    }
    if "event_offset" in validated.columns:
        metrics |= {
            "first_offset": F.min("event_offset"),
            "last_offset": F.max("event_offset"),
        }
    return metrics


def _build_staged_batch(
    staged: DataFrame, metrics: Mapping[str, Any], targets: IngestTargets
) -> StagedBatch:
    batch = StagedBatch(staged.filter("is_event").drop("is_event"), **metrics)
    if batch.dropped:
        log.warning("dropped %d data lines that hold no readable event", batch.dropped)
    if batch.unknown:
        unknown_types = type_names(batch.events.filter(targets.is_unknown()))
        log.warning(
            "%d events have a type that no processor knows: %s",
            batch.unknown,
            unknown_types,
        )
    return batch


def type_names(events: DataFrame) -> list[str]:
    """Return up to ``MAX_LOGGED_EVENT_TYPES`` distinct event types, sorted, for logging."""
    event_types = (
        events.select("event_type")
        .distinct()
        .orderBy("event_type")
        .limit(MAX_LOGGED_EVENT_TYPES)
    )
    return [row.event_type for row in event_types.collect()]


def get_unknown_types_since(previous: Snapshot, current: Snapshot) -> DataFrame:
    return current.read(UNKNOWN_TYPES).filter(F.col("version") > previous.version)


def commit_batch(
    store: Store,
    read_state: FeedReadState,
    batch: StagedBatch,
    targets: IngestTargets,
    scratch: ScratchSpace,
    extra: PendingCommit,
) -> None:
    """Atomically commit a staged batch along with the changes and marks in ``extra``."""
    base = read_state.base
    applied_lines_change, advanced_positions = read_state.advance_to(batch.last_line)
    pending = PendingCommit(
        [applied_lines_change, *extra.changes], extra.marks | advanced_positions
    )
    pending.marks[EVENTS_READ] = base.marks.get(EVENTS_READ, 0) + batch.size
    pending.marks[LINES_DROPPED] = base.marks.get(LINES_DROPPED, 0) + batch.dropped
    pending.marks[LAST_EVENT_LINE] = batch.last_event_line
    if ORDERS_POSITION in targets.positions:
        pending.marks[TARGET_TABLES_KEY] = targets.filled
    if batch.unknown:
        type_counts = (
            batch.events.filter(targets.is_unknown()).groupBy("event_type").count()
        )
        version = F.lit(base.version + 1)
        pending.changes.append(
            append(UNKNOWN_TYPES, type_counts.withColumn("version", version))
        )

    steps = [
        partial(
            step, base, replace(batch, events=read_state.unread(batch.events, position))
        )
        for position, step in _get_ingest_steps(targets).items()
        if position in advanced_positions or read_state.missed is not None
    ]
    for update in run_concurrently(
        store.spark, [partial(step, targets, scratch) for step in steps]
    ):
        pending.changes += update.changes
        pending.marks |= update.marks
    store.commit(base, pending.changes, pending.marks)


def lookup_existing_rows(
    base: Snapshot, table: Table, batch_df: DataFrame, row_count: int
) -> DataFrame:
    """Return the stored rows whose key occurs in ``batch_df``. The result may include other rows."""
    return base.read(
        table, lambda df: narrow_to_batch(df, batch_df, *table.key, row_count)
    )


def _get_ingest_steps(
    targets: IngestTargets,
) -> dict[str, Callable[..., PendingCommit]]:
    """Return the independent ingest steps that ``targets`` requires, keyed by read position name."""
    steps = {}
    if EVENTS_RAW in targets.tables:
        steps[RAW_LOG_POSITION] = _build_raw_log_update
    if targets.event_types:
        steps[ORDERS_POSITION] = dispatch_update
    if not steps:
        raise ValueError("none of the given tables is filled by ingest")
    return steps


def _build_raw_log_update(
    base: Snapshot, batch: StagedBatch, _: IngestTargets, scratch: ScratchSpace
) -> PendingCommit:
    """Build the raw log changes, recording events with a duplicate id in ``RAW_LOG_REFUSALS``.

    That table reports the duplicates and keeps their offsets unused regardless of batch boundaries.
    """
    events = batch.events.filter("well_formed")
    existing = base.read(EVENTS_RAW)
    rejected = base.read(RAW_LOG_REFUSALS)
    offset_filter = F.col("event_offset").between(batch.first_offset, batch.last_offset)
    arrival_order = F.col("line_no")
    classified = raw_log.with_outcome(
        events, arrival_order, batch.size, existing, scratch, rejected, offset_filter
    )
    new_rows = raw_log.as_raw_rows(classified, F.col("received_at"))
    duplicates = classified.filter(F.col("outcome") == raw_log.KNOWN_ID)
    # Compaction partitions small batches by day later but skips large ones, so partition those now.
    partition_column = (
        None if is_broadcastable(batch.size) else day_partition_column(EVENTS_RAW)
    )
    return PendingCommit(
        [
            TableChange(EVENTS_RAW, new_rows, split_by=partition_column),
            append(RAW_LOG_REFUSALS, duplicates),
        ]
    )


def dispatch_update(
    base: Snapshot, batch: StagedBatch, targets: IngestTargets, scratch: ScratchSpace
) -> PendingCommit:
    """Dispatch each event to the processor registered for its type, defaulting to the built-in one."""
    update = (
        _build_order_tables_update(base, batch, targets, scratch)
        if targets.routes
        else PendingCommit()
    )
    if targets.processors.event_types:
        outputs = targets.processors.dispatch(batch.events.filter("well_formed"))
        update.changes += [append(table, df) for table, df in outputs]
    return update


def _build_order_tables_update(
    base: Snapshot, batch: StagedBatch, targets: IngestTargets, scratch: ScratchSpace
) -> PendingCommit:
    has_route = F.col("event_type").isin([route.event_type for route in targets.routes])
    valid_events = batch.events.filter(has_route & F.col("reason").isNull())
    if targets.any_of(ORDERS, AUDIT_LOG):
        orders = normalize.merge_order_events(
            valid_events,
            _lookup_referenced_orders(base, valid_events, batch.size, scratch),
        )
    else:
        orders = normalize.merge_order_events(
            valid_events, lookup_existing_rows(base, ORDERS, valid_events, batch.size)
        )
        orders = orders.drop("stored", *ORDERS.columns[1:])
    merged = scratch.stage(
        orders,
        absent=F.expr(f"count_if({normalize.IS_REFERENCED_BEFORE_CREATION})"),
        updated=F.expr(f"count_if({normalize.IS_UPDATED})"),
    )
    missing_orders = broadcast_if_small(
        normalize.find_missing_orders(merged.rows), merged.observed["absent"]
    )
    accepted_events = normalize.filter_accepted_events(valid_events, missing_orders)

    def get_rows_to_insert(route: EventRoute) -> DataFrame:
        existing = lookup_existing_rows(base, route.table, valid_events, batch.size)
        return normalize.get_new_rows(accepted_events, route, existing)

    update = PendingCommit()
    if ORDERS in targets.tables:
        update.changes.append(append(ORDERS, merged.rows.filter(normalize.IS_NEW)))
        if merged.observed["updated"]:
            updated_orders = merged.rows.filter(normalize.IS_UPDATED)
            update.changes.append(upsert(ORDERS, updated_orders))
            update.changes += build_preimage_changes(
                base, ORDERS, updated_orders.select("stored.*")
            )
    for route in targets.routes:
        if route is not ORDER_ROUTE and route.table in targets.tables:
            update.changes.append(append(route.table, get_rows_to_insert(route)))
    if REJECTED_EVENTS in targets.tables:
        rejected_events = normalize.build_quarantine_rows(batch.events, missing_orders)
        update.changes.append(append(REJECTED_EVENTS, rejected_events))
    if AUDIT_LOG in targets.tables:
        entries = audit.build_ingest_audit_entries(
            merged.rows, accepted_events, get_rows_to_insert(PAYMENT_ROUTE)
        )
        entries_with_ids, update.marks[AUDIT_ID_SHIFT_KEY] = _with_audit_ids(
            entries, base, batch, scratch
        )
        update.changes.append(append(AUDIT_LOG, entries_with_ids))
    return update


def _lookup_referenced_orders(
    base: Snapshot, valid_events: DataFrame, batch_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the referenced stored orders: the full row if paid in this batch, otherwise only the id."""
    is_payment = F.col("event_type") == PAYMENT_CAPTURED
    referenced = valid_events.groupBy("order_id").agg(
        F.bool_or(is_payment).alias("gets_paid")
    )
    order_timestamps = lookup_existing_rows(
        base, ORDERS, valid_events, batch_size
    ).select("order_id", "order_ts")
    paid_order_days = F.collect_set(F.when(F.col("gets_paid"), epoch_day("order_ts")))
    matched = scratch.stage(
        order_timestamps.join(referenced, "order_id"), days=paid_order_days
    )
    paid_ids = broadcast_if_small(
        matched.rows.filter("gets_paid").select("order_id"), matched.count
    )
    day_filter = day_range_filter("order_ts", matched.observed["days"])
    full_rows = base.read(
        ORDERS, lambda df: df.filter(day_filter).join(paid_ids, "order_id", "semi")
    )
    id_only_rows = matched.rows.filter("NOT gets_paid").select("order_id")
    return full_rows.unionByName(id_only_rows, allowMissingColumns=True)


def _with_audit_ids(
    entries: DataFrame, base: Snapshot, batch: StagedBatch, scratch: ScratchSpace
) -> tuple[DataFrame, int | None]:
    """Assign increasing ids above all stored ids, and return the entries and the shift to persist.

    The id is ``2 * line_no + step + shift``, which avoids a sort. The shift is constant across
    batches unless other entries were written in between. Falls back to consecutive ids only when
    the line numbers are far enough apart to exhaust the id range.
    """
    shift = base.marks.get(AUDIT_ID_SHIFT_KEY)
    expected_id = 1 if shift is None else 2 * batch.first_line + shift
    in_range = 1 <= expected_id < _AUDIT_ID_HEADROOM
    first_id = audit.next_audit_id(base.read(AUDIT_LOG), expected_id if in_range else 1)
    if first_id + 2 * (batch.last_line - batch.first_line) < _AUDIT_ID_HEADROOM:
        audit_id = (F.col("line_no") - batch.first_line) * 2 + F.col("step") + first_id
        return entries.withColumn("audit_id", audit_id), first_id - 2 * batch.first_line
    staged = scratch.stage(entries)
    return (
        audit.assign_audit_ids(staged, ["line_no", "step"], base.read(AUDIT_LOG)),
        None,
    )
