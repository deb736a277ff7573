"""Ingest without a quarantine: a batch with any violation is rolled back and fails the run.

A retry resumes after the failed batch, whose line range is recorded so that the lines can be
repaired and resent. Failures cascade to later batches that depend on an order from the failed
batch, so this mode is only suitable for clean feeds.
"""

from __future__ import annotations

import itertools
import logging
import math
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlog.operators.graph import resolve_chain_ends
from orderlog.operators.keyed import (
    broadcast_if_small,
    join_lookup,
    narrow_to_batch,
    union_all,
)
from orderlog.operators.ordered import with_window_columns
from orderlog.operators.validation import NO_ORDER
from orderlog.plans.ingest import (
    IngestTargets,
    PendingCommit,
    commit_batch,
    open_feed,
    stage_batch,
    lookup_existing_rows,
)
from orderlog.plans.position import filter_by_line_numbers
from orderlog.plans.retry import MAX_RETRIES
from orderlog.schema import BIGINT, EVENTS_RAW, ORDER_CREATED, ORDERS, TEXT, Table
from orderlog.sources.feed import BATCH_SIZE, parse_data_lines
from orderlog.storage.scratch import ScratchSpace, StagedTable
from orderlog.storage.store import Snapshot, Store, append

REPEATED_EVENT_ID = "repeated_event_id"
PASSES_PER_FAILURE_PROPAGATION = 8

STRICT_BATCHES = Table.of(
    "strict_batches",
    batch_no=BIGINT,
    attempt_no=BIGINT,
    first_line_no=BIGINT,
    last_line_no=BIGINT,
    event_count=BIGINT,
    status=TEXT,
    reason=TEXT,
    violation_line_no=BIGINT,
)

log = logging.getLogger(__name__)


class RetriesExhaustedError(RuntimeError):
    """Raised when the last retry fails. Earlier batches are committed; a new run resumes here."""


def ingest_strict(
    store: Store,
    lines: DataFrame,
    batch_size: int = BATCH_SIZE,
    retries: int | None = MAX_RETRIES,
    apply_late: bool = False,
) -> None:
    """Ingest the unread lines in batches of ``batch_size`` events and record each batch's status.

    With ``retries=None`` the run retries until it reaches the last line. Attempts are not executed
    sequentially: failed batches are identified with joins, and all other batches are written in a
    single commit.
    """
    snapshot = store.snapshot()
    targets = IngestTargets()
    with ScratchSpace(store.spark) as scratch:
        read_state = open_feed(snapshot, lines, targets, scratch, apply_late)
        parsed = parse_data_lines(read_state.unread(lines))
        # The raw line text is only needed for the quarantine, which valid batches never write to.
        feed = stage_batch(scratch, parsed.withColumn("line", F.lit("")), targets)
        if not feed.size:
            return
        event_keys = feed.events.select(
            "line_no", "event_offset", "event_id", "event_type", "order_id", "reason"
        )
        numbered = with_window_columns(
            event_keys, ["line_no"], number="place", row_count=feed.size
        )
        events = scratch.stage(
            numbered.withColumn("batch_no", F.expr(f"(place - 1) div {batch_size} + 1"))
        )

        failed = _find_failed_batches(events, snapshot, retries, scratch)
        batch_count = math.ceil(feed.size / batch_size)
        report = _build_batch_report(events.rows, failed.rows, batch_count)
        if retries is not None:
            report = report.filter(F.col("attempt_no") <= retries + 1)
        attempted_batches = scratch.stage(report, last_line=F.max("last_line_no"))

        valid_batches = attempted_batches.rows.filter("reason IS NULL").select(
            "batch_no"
        )
        valid_batches = broadcast_if_small(valid_batches, batch_count - failed.count)
        valid_keys = events.rows.join(valid_batches, "batch_no", "left_semi")
        valid_events = scratch.stage(
            filter_by_line_numbers(feed.events, valid_keys, scratch)
        )
        batch = replace(
            feed,
            events=valid_events.rows,
            size=valid_events.count,
            **attempted_batches.observed,
        )
        pending_commit = PendingCommit([append(STRICT_BATCHES, attempted_batches.rows)])
        commit_batch(store, read_state, batch, targets, scratch, pending_commit)

    if retries is not None and failed.count > retries:
        raise RetriesExhaustedError(
            f"{retries + 1} batches were rolled back by line {batch.last_line}"
        )
    if failed.count:
        log.warning(
            "%d batches were rolled back; see %s", failed.count, STRICT_BATCHES.name
        )


def _find_failed_batches(
    events: StagedTable, snapshot: Snapshot, retries: int | None, scratch: ScratchSpace
) -> StagedTable:
    """Return the first violation of each failed batch, iterating to a fixed point.

    Each pass validates every batch against those that had not failed in the previous pass. A
    batch's status depends only on earlier batches, so results converge in batch order and are
    final for the prefix on which two consecutive passes agree. Longer feeds need more passes, so
    order references are reduced to batch dependencies up front, and each pass shuffles only
    failures and conflicting keys.
    """
    valid = events.rows.filter("reason IS NULL")
    invalid = events.rows.filter("reason IS NOT NULL")
    duplicate_candidates = _find_duplicate_id_candidates(
        valid, events.count, snapshot.read(EVENTS_RAW), scratch
    )
    stored_orders = lookup_existing_rows(snapshot, ORDERS, valid, events.count)
    deps, order_creators = _build_order_dependencies(valid, stored_orders, scratch)
    deps = deps.withColumn("reason", F.lit(NO_ORDER))
    direct_failures = scratch.stage(
        _get_first_violations(invalid, deps.filter("creator IS NULL"))
    )
    single_creator_deps = deps.filter("creator IS NOT NULL AND order_id IS NULL")
    multi_creator_deps = deps.filter("creator IS NOT NULL AND order_id IS NOT NULL")

    failed = direct_failures
    for pass_no in itertools.count(1):
        known_failures = failed
        if pass_no % PASSES_PER_FAILURE_PROPAGATION == 0:
            cascading_failures = _find_cascading_failures(
                failed, single_creator_deps, scratch
            )
            known_failures = scratch.stage(
                failed.rows.select("batch_no").union(cascading_failures)
            )
        failed_creators = broadcast_if_small(
            known_failures.rows.selectExpr("batch_no AS creator"), known_failures.count
        )
        valid_creators = order_creators.join(failed_creators, "creator", "left_anti")
        first_creators = valid_creators.groupBy("order_id").agg(
            F.min("creator").alias("created_in")
        )
        affected_deps = join_lookup(
            multi_creator_deps.join(failed_creators, "creator", "left_semi"),
            first_creators,
            "order_id",
            "left",
        )
        unmet_deps = affected_deps.filter("coalesce(batch_no <= created_in, true)")
        orphaned_deps = single_creator_deps.join(
            failed_creators, "creator", "left_semi"
        )
        previous_failed = failed
        duplicates = _find_duplicate_event_ids(
            duplicate_candidates, previous_failed.rows
        )
        failed = scratch.stage(
            _get_first_violations(
                direct_failures.rows, orphaned_deps, unmet_deps, duplicates
            )
        )
        if _have_same_failures(previous_failed, failed, retries):
            return failed


def _build_order_dependencies(
    events: DataFrame, stored_orders: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return batch dependencies and every ``creator`` of orders created in multiple batches.

    A dependency records the first line at which a batch relies on ``creator``, the first batch to
    create an order it references. ``creator`` is null if no earlier batch creates that order.
    ``order_id`` is set only if another batch also creates the order and could satisfy the
    dependency instead.
    """
    creation_line = F.when(F.col("event_type") == ORDER_CREATED, F.col("line_no"))
    order_refs = (
        events.filter("order_id IS NOT NULL")
        .groupBy("batch_no", "order_id")
        .agg(
            F.min("line_no").alias("line_no"),
            F.min(creation_line).alias("created_line"),
        )
    )
    created_orders = events.filter(creation_line.isNotNull()).selectExpr(
        "order_id", "batch_no AS creator"
    )
    order_origins = scratch.stage(
        created_orders.unionByName(
            stored_orders.select("order_id"), allowMissingColumns=True
        )
        .groupBy("order_id")
        .agg(
            F.expr("bool_or(creator IS NULL) AS is_stored"),
            F.expr("min(creator) AS first"),
            F.expr("min(creator) < max(creator) AS repeated"),
        ),
        repeated=F.count_if("repeated"),
    )
    deps = (
        join_lookup(
            order_refs.filter("NOT line_no <=> created_line"),
            order_origins.rows,
            "order_id",
            "left",
        )
        .filter("is_stored IS NOT TRUE")
        .groupBy(
            "batch_no",
            F.expr("if(first < batch_no, first, NULL) AS creator"),
            F.expr("if(repeated, order_id, NULL) AS order_id"),
        )
        .agg(F.min("line_no").alias("line_no"))
    )
    duplicate_orders = order_origins.rows.filter("repeated").select("order_id")
    duplicate_orders = broadcast_if_small(
        duplicate_orders, order_origins.observed["repeated"]
    )
    order_creators = join_lookup(
        created_orders, duplicate_orders, "order_id", "left_semi"
    ).distinct()
    return scratch.stage(deps).rows, scratch.stage(order_creators).rows


def _have_same_failures(
    previous: StagedTable, current: StagedTable, retries: int | None
) -> bool:
    """Return whether the same batches failed, up to the one that exhausts the retries."""
    batch_numbers = [failed.rows.select("batch_no") for failed in (previous, current)]
    if retries is None:
        return (
            previous.count == current.count
            and batch_numbers[0].subtract(batch_numbers[1]).isEmpty()
        )
    first_failures = [
        batches.sort("batch_no").take(retries + 1) for batches in batch_numbers
    ]
    return first_failures[0] == first_failures[1]


def _find_cascading_failures(
    failed: StagedTable, deps: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return batches whose chain of single-creator dependencies leads to a failed batch.

    One missing order can cascade through any number of batches; resolving the chains here avoids
    running one pass per batch.
    """
    failed_batches = broadcast_if_small(failed.rows.select("batch_no"), failed.count)
    edges = (
        deps.join(failed_batches, "batch_no", "left_anti")
        .groupBy(F.col("batch_no").alias("node"))
        .agg(F.max("creator").alias("target"))
    )
    chain_ends = resolve_chain_ends(scratch.stage(edges).rows, scratch)
    cascading_failures = join_lookup(
        chain_ends,
        failed_batches.selectExpr("batch_no AS target"),
        "target",
        "left_semi",
    )
    return cascading_failures.selectExpr("node AS batch_no")


def _find_duplicate_id_candidates(
    events: DataFrame, event_count: int, raw_log: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each batch's first event at every new offset that may carry a duplicate event ID."""
    stored_events = narrow_to_batch(raw_log, events, "event_id", event_count)
    id_occurrences = union_all(
        df.select("event_id", "event_offset", F.lit(is_stored).alias("is_stored"))
        for df, is_stored in ((events, False), (stored_events, True))
    )
    id_flags = id_occurrences.groupBy("event_id").agg(
        F.expr(
            "min(event_offset) < max(event_offset) OR bool_or(event_offset IS NULL) AS moved"
        ),
        F.bool_or("is_stored").alias("is_stored"),
    )
    staged_conflicts = scratch.stage(id_flags.filter("moved").drop("moved"))
    conflicting_ids = broadcast_if_small(staged_conflicts.rows, staged_conflicts.count)
    offsets = (
        join_lookup(events, conflicting_ids, "event_id")
        .select("event_offset")
        .distinct()
    )
    new_offsets = scratch.stage(offsets.join(raw_log, "event_offset", "left_anti"))
    candidates = (
        join_lookup(
            events,
            broadcast_if_small(new_offsets.rows, new_offsets.count),
            "event_offset",
        )
        .groupBy("batch_no", "event_offset")
        .agg(
            F.min("line_no").alias("line_no"),
            F.min_by("event_id", "line_no").alias("event_id"),
        )
    )
    return scratch.stage(
        join_lookup(candidates, conflicting_ids, "event_id", "left")
    ).rows


def _find_duplicate_event_ids(candidates: DataFrame, failed: DataFrame) -> DataFrame:
    """Return events whose ID would already be in the raw log when they are inserted.

    Each batch is checked against the stored log, earlier successful batches and its own events.
    """

    def get_first_valid_lines(df: DataFrame, key: str) -> DataFrame:
        valid = df.join(failed, "batch_no", "left_anti")
        return valid.groupBy(key).agg(F.min("line_no").alias(f"{key}_line"))

    inserts = join_lookup(
        candidates,
        get_first_valid_lines(candidates, "event_offset"),
        "event_offset",
        "left",
    )
    inserts = inserts.filter("coalesce(line_no <= event_offset_line, true)")
    first_line_in_batch = F.min("line_no").over(
        Window.partitionBy("batch_no", "event_id")
    )
    return (
        join_lookup(
            inserts, get_first_valid_lines(inserts, "event_id"), "event_id", "left"
        )
        .withColumn("first_line", F.least("event_id_line", first_line_in_batch))
        .filter("is_stored OR first_line < line_no")
        .withColumn("reason", F.lit(REPEATED_EVENT_ID))
    )


def _get_first_violations(*violations: DataFrame) -> DataFrame:
    all_violations = union_all(
        df.select("batch_no", "line_no", "reason") for df in violations
    )
    first_violation = F.min(F.struct("line_no", "reason")).alias("violation")
    return (
        all_violations.groupBy("batch_no")
        .agg(first_violation)
        .select("batch_no", "violation.*")
    )


def _build_batch_report(
    events: DataFrame, failed: DataFrame, batch_count: int
) -> DataFrame:
    """Build a report with one row per batch. Each attempt ends at its first failed batch."""
    batches = (
        events.groupBy("batch_no")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.count("*").alias("event_count"),
        )
        .join(
            failed.withColumnRenamed("line_no", "violation_line_no"), "batch_no", "left"
        )
        .withColumn("status", F.expr("if(reason IS NULL, 'committed', 'rolled_back')"))
    )
    ranked = with_window_columns(
        batches, ["batch_no"], group_by=["status"], number="nth", row_count=batch_count
    )
    return ranked.withColumn(
        "attempt_no", F.expr("if(reason IS NULL, batch_no - nth + 1, nth)")
    )
