"""Recovery procedures: truncate the raw log, or rebuild the order tables from it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlog.operators.processors import Processors
from orderlog.operators.raw_log import as_events
from orderlog.plans.ingest import IngestTargets, dispatch_update, stage_batch
from orderlog.plans.position import APPLIED_LINES, RAW_LOG_POSITION
from orderlog.schema import EVENTS_RAW, ORDER_TABLES, RAW_LOG_REFUSALS, REJECTED_EVENTS
from orderlog.storage.scratch import ScratchSpace
from orderlog.storage.store import Snapshot, Store, replace, truncate


def reset_raw_log(store: Store) -> None:
    """Truncate the raw log and reset its read position.

    The next ingest reloads the log from its first input line. The order tables keep their own
    position, so they do not reprocess any lines. A stream needs a new checkpoint to start over.
    """
    base = store.snapshot()
    retained_bitmaps = base.read(APPLIED_LINES).filter(
        f"position <> '{RAW_LOG_POSITION}'"
    )
    changes = [
        truncate(EVENTS_RAW),
        truncate(RAW_LOG_REFUSALS),
        replace(APPLIED_LINES, retained_bitmaps),
    ]
    store.commit(base, changes, {RAW_LOG_POSITION: None})


def replay_raw_log(
    raw_log: DataFrame, store: Store, processors: Processors | None = None
) -> None:
    """Overwrite the order tables and quarantine in ``store`` by replaying the log in offset order.

    The tables of registered processors are rebuilt as well. Events are rejected if their order's
    creation event has expired from the log, so replay into a separate store and compare first.
    """
    targets = IngestTargets(
        (*ORDER_TABLES, REJECTED_EVENTS), processors or Processors()
    )
    base = store.snapshot()
    empty_snapshot = Snapshot(store.spark, store.root)
    with ScratchSpace(store.spark) as scratch:
        batch = stage_batch(scratch, as_events(raw_log), targets)
        truncations = [
            truncate(table) for table in (*targets.tables, *targets.processors.tables)
        ]
        store.commit(
            base,
            truncations
            + dispatch_update(empty_snapshot, batch, targets, scratch).changes,
        )
