"""Incrementally refresh the four materialized views from changed rows.

Each summary records the store version it reflects. A refresh adds the totals of rows written since
that version and subtracts those of the rows they replaced, so a late payment corrects its order's
original hour. Jobs that replace rows save their preimages to avoid a scan of the table history.
Only the groups that changed are written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog import schema
from orderlog.functions.business import is_paid
from orderlog.operators.keyed import join_lookup, narrow_to_batch
from orderlog.operators.totals import drop_empty_groups, compute_affected_totals
from orderlog.reports import views
from orderlog.schema import FEEDBACK, ORDER_ITEMS, ORDERS, Table
from orderlog.storage.store import (
    APPEND,
    DELETE,
    PART_COLUMN,
    TableChange,
    Snapshot,
    Store,
    append,
    replace,
    truncate,
    upsert,
)


@dataclass(frozen=True)
class IncrementalSummary:
    """Materializes ``totals(*sources)`` in ``table``. ``totals`` must be additive in each source."""

    table: Table
    sources: tuple[Table, ...]
    totals: Callable[..., DataFrame]
    present: Callable[[DataFrame], DataFrame]

    @property
    def mark(self) -> str:
        return f"{self.table.name}_version"

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the view's rows as of the last refresh."""
        return self.present(drop_empty_groups(self.table, snapshot.read(self.table)))

    def changed_totals(self, previous: Snapshot, current: Snapshot) -> DataFrame:
        """Return the updated totals for the groups that changed between two snapshots."""
        added, removed = map(
            self.totals, _diff_snapshots(previous, current, *self.sources)
        )
        return compute_affected_totals(
            self.table, current.read(self.table), [added], [removed]
        )


class _MenuSummary(IncrementalSummary):
    def changed_totals(self, previous: Snapshot, current: Snapshot) -> DataFrame:
        """Return the updated totals for the menu items that changed between two snapshots.

        The delta covers changed items of currently paid orders, plus existing items of orders whose
        paid status changed. Each table is scanned once and filtered to the affected orders.
        """
        item_deltas = _union_with_sign(*_diff_snapshots(previous, current, ORDER_ITEMS))
        paid_deltas = _union_with_sign(
            *_diff_snapshots(previous, current, ORDERS)
        ).filter(is_paid())
        status_changes = (
            paid_deltas.groupBy("order_id")
            .agg(F.sum("sign").alias("sign"))
            .filter("sign <> 0")
        )
        prefilter = partial(
            narrow_to_batch,
            key="order_id",
            batch_size=max(item_deltas.count(), paid_deltas.count()),
        )
        orders = current.read(ORDERS, only=partial(prefilter, batch=item_deltas))
        previous_items = previous.read(
            ORDER_ITEMS, only=partial(prefilter, batch=status_changes)
        )
        signed_items = views.paid_lines(item_deltas, orders).unionByName(
            join_lookup(previous_items, status_changes, "order_id")
        )
        delta_totals = views.menu_item_totals(signed_items, weight=F.col("sign"))
        return compute_affected_totals(
            self.table, current.read(self.table), [delta_totals]
        )


HOURLY_SALES = IncrementalSummary(
    schema.HOURLY_TOTALS, (ORDERS,), views.hourly_totals, views.present_hourly
)
DAILY_SALES = IncrementalSummary(
    schema.DAILY_TOTALS, (ORDERS,), views.daily_totals, views.present_daily
)
MENU_PERFORMANCE = _MenuSummary(
    schema.MENU_TOTALS, (ORDER_ITEMS, ORDERS), views.menu_totals, views.present_menu
)
SATISFACTION_SUMMARY = IncrementalSummary(
    schema.SATISFACTION_TOTALS,
    (FEEDBACK,),
    views.satisfaction_totals,
    views.present_satisfaction,
)
SUMMARIES = (HOURLY_SALES, DAILY_SALES, MENU_PERFORMANCE, SATISFACTION_SUMMARY)

_PREIMAGE_TABLES = {
    source: Table(f"{source.name}_replaced", source.fields)
    for summary in SUMMARIES
    for source in summary.sources
}


def build_preimage_changes(
    base: Snapshot, table: Table, old_rows: DataFrame
) -> list[TableChange]:
    """Return the changes to commit with an update or delete so summaries can subtract the old rows.

    Summaries are still correct without these preimages, but must scan the table to find the rows.
    """
    return (
        [append(_PREIMAGE_TABLES[table], old_rows)]
        if _get_dependent_summaries(base, table)
        else []
    )


def refresh(
    store: Store, summaries: Sequence[IncrementalSummary] = SUMMARIES
) -> Snapshot:
    """Refresh the stale summaries in a single commit and return the resulting snapshot."""
    current = store.snapshot()
    stale = [
        summary for summary in summaries if not is_current(store, current, summary)
    ]
    if not stale:
        return current
    changes = [
        _update(summary, _get_last_refresh_snapshot(store, current, summary), current)
        for summary in stale
    ]
    for source, preimage_table in _PREIMAGE_TABLES.items():
        dependents = _get_dependent_summaries(current, source)
        if all(
            summary in stale or is_current(store, current, summary)
            for summary in dependents
        ):
            changes.append(truncate(preimage_table))
    return store.commit(
        current, changes, {summary.mark: current.version for summary in stale}
    )


def is_current(store: Store, current: Snapshot, summary: IncrementalSummary) -> bool:
    previous = _get_last_refresh_snapshot(store, current, summary)
    return all(
        previous.parts(source) == current.parts(source) for source in summary.sources
    )


def _get_dependent_summaries(
    snapshot: Snapshot, table: Table
) -> list[IncrementalSummary]:
    return [
        summary
        for summary in SUMMARIES
        if table in summary.sources and summary.mark in snapshot.marks
    ]


def _get_last_refresh_snapshot(
    store: Store, current: Snapshot, summary: IncrementalSummary
) -> Snapshot:
    return store.snapshot(current.marks.get(summary.mark, 0))


def _update(
    summary: IncrementalSummary, previous: Snapshot, current: Snapshot
) -> TableChange:
    """Build a full refresh on the first run or after a source rewrite, else an incremental upsert."""
    if previous.version and all(
        current.extends(previous, source) for source in summary.sources
    ):
        return upsert(summary.table, summary.changed_totals(previous, current))
    return replace(summary.table, summary.totals(*map(current.read, summary.sources)))


def _diff_snapshots(
    previous: Snapshot, current: Snapshot, source: Table
) -> tuple[DataFrame, DataFrame]:
    """Return the rows added to and removed from ``source`` between two snapshots."""
    new_parts = current.parts_since(previous, source)
    preimage_parts = [
        part
        for part in current.parts(_PREIMAGE_TABLES[source])
        if part.version > previous.version
    ]
    if {part.version for part in new_parts if part.kind != APPEND} != {
        part.version for part in preimage_parts
    }:
        return current.gained_since(previous, source), current.lost_since(
            previous, source
        )
    added = current.scan(source, [part for part in new_parts if part.kind != DELETE])
    return added.drop(PART_COLUMN), current.scan(
        _PREIMAGE_TABLES[source], preimage_parts
    ).drop(PART_COLUMN)


def _union_with_sign(added: DataFrame, removed: DataFrame) -> DataFrame:
    return added.selectExpr("*", "1L AS sign").unionByName(
        removed.selectExpr("*", "-1L AS sign")
    )
