"""Command-line interface. Run with ``python -m orderlog COMMAND`` or through spark-submit."""

from __future__ import annotations

import argparse
import json
import logging
import math
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from orderlog import schema
from orderlog.functions.times import utc_now
from orderlog.plans import (
    backfill,
    compaction,
    corrections,
    deletion,
    exports,
    recovery,
    retention,
)
from orderlog.plans.backlog import drain_backlog, enqueue_new_lines
from orderlog.plans.ingest import INGEST_TABLES, INGEST_METADATA_TABLES, ingest
from orderlog.plans.position import LateEventsError
from orderlog.plans.quarantine import replay_quarantine
from orderlog.plans.scheduled import scheduled_run
from orderlog.plans.strict import RetriesExhaustedError, ingest_strict
from orderlog.reports.monitoring import store_status
from orderlog.session import build_session
from orderlog.sources.capture import read_capture
from orderlog.sources.feed import FeedUnavailableError, read_feed
from orderlog.sources.inbox import create_file_stream_reader, stream_inbox
from orderlog.sources.tables import read_table, table_path
from orderlog.storage.files import SharedPath
from orderlog.storage.scratch import ScratchSpace
from orderlog.storage.store import ConcurrentCommitError, Store
from orderlog.storage.warehouse import WAREHOUSE_TABLES, Warehouse
from orderlog.streaming.feed import ingest_stream, ingest_text_stream

Options = argparse.Namespace


def load(store: Warehouse, options: Options) -> DataFrame:
    """Load tables from a data directory, skipping any that the store has already written."""
    spark, data_dir = store.spark, options.path
    source_tables = [
        t
        for t in WAREHOUSE_TABLES
        if SharedPath(spark, table_path(data_dir, t)).exists()
    ]
    store.load({table: read_table(spark, data_dir, table) for table in source_tables})
    return status(store, options)


def ingest_feed(store: Warehouse, options: Options) -> DataFrame:
    """Ingest the unprocessed lines of a captured feed."""
    ingest_fn = ingest_strict if options.strict else ingest
    ingest_batch = partial(ingest_fn, store, apply_late=options.apply_late)
    if options.text:
        enqueue_new_lines(store, read_capture(store.spark.read, options.path))
    drain_backlog(store, ingest_batch)
    if not options.text:
        ingest_batch(read_feed(store.spark, options.path))
    return status(store, options)


def run(store: Warehouse, options: Options) -> dict:
    """Run the scheduled job once: ingest, quality and health checks, view refresh and cleanup."""
    run_kwargs = {"apply_late": options.apply_late, **_get_run_limits(options)}
    return asdict(
        scheduled_run(store, options.path, options.now, options.days, **run_kwargs)
    )


def _get_run_limits(options: Options) -> dict:
    max_time = (
        None if options.max_seconds is None else timedelta(seconds=options.max_seconds)
    )
    return {"max_events": options.max_events, "max_time": max_time}


def stream(store: Warehouse, options: Options) -> dict | None:
    """Stream the available feed files from a directory, or run continuously with --every."""
    spark = store.spark
    checkpoint = options.checkpoint or f"{store.root}/checkpoints/feed"
    if options.text:
        text_stream = read_capture(
            create_file_stream_reader(spark, options.batch_files), options.path
        )
        job = ingest_text_stream(text_stream, store, checkpoint)
    else:
        lines = stream_inbox(
            spark, options.path, schema.FEED_LINES.schema, options.batch_files
        )
        job = ingest_stream(
            lines, store, checkpoint, folder=options.path, apply_late=options.apply_late
        )
    if options.every:
        return job.start(processingTime=options.every).awaitTermination()
    summary = job.run(**_get_run_limits(options))
    return asdict(summary) | {"events_per_second": summary.events_per_second}


def backfill_pages(store: Warehouse, options: Options) -> dict:
    """Backfill missing events into the raw log from a table of polled pages."""
    pages = store.spark.read.schema(schema.FEED_PAGES.schema).parquet(options.path)
    return {
        "added": backfill.backfill_from_pages(
            store, pages, ScratchSpace(store.spark)
        ).count()
    }


def drain_staging(store: Warehouse, options: Options) -> DataFrame:
    """Load the pending staged events into the raw log."""
    outcomes = backfill.drain_staging(store, ScratchSpace(store.spark), options.now)
    return outcomes.groupBy("outcome").count()


def delete_orders(store: Warehouse, options: Options) -> DataFrame:
    """Delete the orders listed in a request table, cascading to their items and payments."""
    requests = store.spark.read.schema(schema.ORDER_DELETIONS.schema).parquet(
        options.path
    )
    changes = deletion.delete_orders(
        store, requests, ScratchSpace(store.spark), options.now
    )
    return changes.groupBy("table_name", "action").count()


def void_payments(store: Warehouse, options: Options) -> dict:
    """Delete and audit the payments listed in a table of ids, or all double charges by default."""
    if options.ids:
        requests = store.spark.read.parquet(options.ids)
    else:
        requests = corrections.find_double_charges(
            *map(store.read, (schema.PAYMENTS, schema.ORDERS))
        )
    voided = corrections.void_payments(
        store, requests, ScratchSpace(store.spark), options.now
    )
    return {"voided": voided.count()}


def correct_orders(store: Warehouse, options: Options) -> DataFrame:
    """Validate, apply and audit a table of corrected orders."""
    corrected = store.spark.read.parquet(options.path)
    outcomes = corrections.correct_orders(
        store, corrected, ScratchSpace(store.spark), options.now
    )
    return outcomes.groupBy("outcome").count()


def restore_orders(store: Warehouse, options: Options) -> DataFrame:
    """Use the audit trail to restore missing orders and revert unaudited changes to amounts."""
    outcomes = corrections.restore_orders(store, ScratchSpace(store.spark), options.now)
    return outcomes.groupBy("outcome").count()


def release(store: Warehouse, options: Options) -> DataFrame:
    """Replay the quarantined events whose order has since arrived."""
    return (
        replay_quarantine(store, ScratchSpace(store.spark), options.now)
        .groupBy("outcome")
        .count()
    )


def cleanup(store: Warehouse, options: Options) -> dict:
    """Delete raw events older than the retention period."""
    return {
        "deleted_events": retention.expire_raw_log(store, options.now, options.days)
    }


def compact(store: Warehouse, _options: Options) -> dict:
    """Compact the tables to remove obsolete rows, and list the directories that can be deleted."""
    tables = (
        schema.EVENT_STAGING,
        *INGEST_TABLES,
        *INGEST_METADATA_TABLES,
        *schema.TOTALS_TABLES,
    )
    compaction.compact(store, tables, 1, math.inf)
    return {"unused_folders": compaction.unused_folders(store)}


def reset_raw_log(store: Warehouse, options: Options) -> DataFrame:
    """Truncate the raw log and reset its read offset."""
    recovery.reset_raw_log(store)
    return status(store, options)


def replay(store: Warehouse, options: Options) -> dict:
    """Rebuild the order tables from the raw log, into another store at the given path."""
    target = Store(store.spark, options.path)
    if target.root == store.root:
        raise SystemExit(
            "replay into another store: orders older than the raw log would be lost"
        )
    recovery.replay_raw_log(store.read(schema.EVENTS_RAW), target)
    return {table.name: target.read(table).count() for table in schema.ORDER_TABLES}


def export_pages(store: Warehouse, options: Options) -> dict:
    """Export the raw log as JSON pages to a new directory."""
    with ScratchSpace(store.spark) as scratch:
        page_index = exports.export_pages(
            store.read(schema.EVENTS_RAW), options.path, scratch
        )
        return {"pages": page_index.count()}


def status(store: Warehouse, options: Options) -> DataFrame:
    """Report row counts, the last ingestion and the offset to resume from."""
    tables = (schema.EVENTS_RAW, schema.ORDERS, schema.PAYMENTS, schema.AUDIT_LOG)
    return store_status(*map(store.snapshot().read, tables), options.now)


def sql(store: Warehouse, options: Options) -> DataFrame:
    """Run a SQL query over the store's tables, views and functions."""
    store.spark.catalog.setCurrentDatabase(store.databases["analytics"])
    return store.spark.sql(options.query)


_ARGUMENTS = {
    "path": {},
    "query": {},
    "--text": {
        "action": "store_true",
        "help": "the feed is plain text files, not Parquet",
    },
    "--strict": {
        "action": "store_true",
        "help": "roll back batches instead of quarantining",
    },
    "--days": {
        "type": float,
        "default": retention.RETENTION_DAYS,
        "help": "raw log retention",
    },
    "--checkpoint": {"help": "by default a folder in the store"},
    "--batch-files": {"type": int, "help": "most files per batch"},
    "--every": {"help": "trigger interval, such as '1 minute'"},
    "--max-events": {"type": int, "help": "take at most this many events"},
    "--apply-late": {
        "action": "store_true",
        "help": "take lines that are behind applied ones",
    },
    "--ids": {"help": "a Parquet table with a payment_id column"},
    "--max-seconds": {"type": float, "help": "start no batch after this long"},
}
_RUN_OPTIONS = "--max-events --max-seconds --apply-late"
_COMMANDS = {
    "load": (load, "path"),
    "ingest": (ingest_feed, "path --text --strict --apply-late"),
    "run": (run, f"path --days {_RUN_OPTIONS}"),
    "stream": (
        stream,
        f"path --text --checkpoint --batch-files --every {_RUN_OPTIONS}",
    ),
    "backfill-pages": (backfill_pages, "path"),
    "drain-staging": (drain_staging, ""),
    "delete-orders": (delete_orders, "path"),
    "void-payments": (void_payments, "--ids"),
    "correct-orders": (correct_orders, "path"),
    "restore-orders": (restore_orders, ""),
    "release": (release, ""),
    "cleanup": (cleanup, "--days"),
    "compact": (compact, ""),
    "reset-raw-log": (reset_raw_log, ""),
    "replay": (replay, "path"),
    "export-pages": (export_pages, "path"),
    "status": (status, ""),
    "sql": (sql, "query"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderlog")
    parser.add_argument("--store", required=True, help="root folder of the store")
    parser.add_argument(
        "--prefix", default="", help="put before its database names in SQL"
    )
    parser.add_argument(
        "--now", type=datetime.fromisoformat, default=utc_now(), help="UTC"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="most result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result = options.handler(
            Warehouse(build_session(), options.store, options.prefix), options
        )
    except (
        FeedUnavailableError,
        LateEventsError,
        RetriesExhaustedError,
        ConcurrentCommitError,
    ) as error:
        raise SystemExit(str(error)) from error
    if isinstance(result, DataFrame):
        result.show(options.rows, truncate=False)
    else:
        print(json.dumps(result, default=str))
