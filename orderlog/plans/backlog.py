"""Backlog of feed lines that a store has read from the source but not yet applied.

It buffers plain-text lines after line numbers are assigned, and the remainder of a streaming
micro-batch when a run reaches its limit mid-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.operators.keyed import join_lookup
from orderlog.plans.position import last_line
from orderlog.schema import BIGINT, FEED_LINES, Table
from orderlog.sources.capture import assign_line_numbers
from orderlog.sources.feed import DATA_PREFIX
from orderlog.storage.scratch import ScratchSpace
from orderlog.storage.store import Store, append, replace, truncate

FEED_BACKLOG = Table("feed_backlog", FEED_LINES.fields)
# Prefix fingerprints of ingested files: hash of the first data line, line count and checksum.
CAPTURED_TEXT = Table.of("captured_text", head=BIGINT, length=BIGINT, checksum=BIGINT)


def drain_backlog(
    store: Store, apply_batch: Callable[..., int | None], max_events: int | None = None
) -> int:
    """Pass the backlog to ``apply_batch``, then truncate it unless ``max_events`` was reached."""
    snapshot = store.snapshot()
    if not snapshot.parts(FEED_BACKLOG):
        return 0
    event_count = apply_batch(snapshot.read(FEED_BACKLOG)) or 0
    if event_count != max_events:
        store.commit(store.snapshot(), [truncate(FEED_BACKLOG)])
    return event_count


def enqueue_new_lines(store: Store, raw_lines: DataFrame) -> None:
    """Append the lines from ``read_capture`` to the backlog, skipping those already ingested.

    Files are identified by content, not by name. An appended or renamed file contributes only its
    new lines; a file that was replaced, or is in a new directory, contributes all of its lines.
    """
    snapshot = store.snapshot()
    max_backlog_line = snapshot.read(FEED_BACKLOG).agg(F.max("line_no")).first()[0] or 0
    known_prefixes = snapshot.read(CAPTURED_TEXT)
    with ScratchSpace(store.spark) as scratch:
        lines = scratch.stage(
            assign_line_numbers(
                raw_lines, scratch, max(last_line(snapshot), max_backlog_line)
            )
        ).rows
        data_line_no = F.when(F.col("line").startswith(DATA_PREFIX), F.col("line_no"))
        file_stats = lines.groupBy("run_id").agg(
            F.min("line_no").alias("first"),
            F.count("*").alias("size"),
            F.zeroifnull(F.min_by(F.xxhash64("line"), data_line_no)).alias("head"),
        )
        files = scratch.stage(file_stats).rows

        # A file's last line may be partially written, so also fingerprint the prefix without it.
        current_lengths = files.withColumn(
            "length", F.explode(F.expr("array(size, size - 1)"))
        )
        prefix_lengths = current_lengths.unionByName(
            files.join(known_prefixes.drop("checksum"), "head")
        ).distinct()
        prefixes = scratch.stage(
            lines.join(prefix_lengths.filter("length <= size"), "run_id")
            .filter("line_no - first < length")
            .groupBy(*prefix_lengths.columns)
            .agg(F.expr("bit_xor(xxhash64(line_no - first, line)) AS checksum"))
        ).rows
        matched_prefixes = prefixes.join(
            known_prefixes, CAPTURED_TEXT.columns, "left_semi"
        )
        resume_positions = matched_prefixes.groupBy("run_id").agg(
            F.expr("max(first + length) AS resume_at")
        )
        new_lines = join_lookup(lines, resume_positions, "run_id", "left").filter(
            "coalesce(line_no >= resume_at, true)"
        )

        current_prefixes = prefixes.filter("length >= size - 1").select(
            *CAPTURED_TEXT.columns
        )
        unmatched_prefixes = known_prefixes.join(
            prefixes, CAPTURED_TEXT.columns, "left_anti"
        )
        prefix_change = replace(
            CAPTURED_TEXT, unmatched_prefixes.unionByName(current_prefixes.distinct())
        )
        store.commit(snapshot, [append(FEED_BACKLOG, new_lines), prefix_change])
