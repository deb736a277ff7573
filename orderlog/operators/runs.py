"""Split a sequence of events into runs bounded by an event count and a time limit.

Each run's start depends on all earlier runs, but the work can still be parallelized. Events are
numbered and partitioned into blocks. A run has at most ``max_events`` events, so the first run that
starts in a block does so within its first ``max_events`` events. Each block maps every possible
entry offset to the resulting entry offset in the next block. Composing these small mappings gives
each block its actual entry offset, from which its runs are enumerated.
"""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.functions.times import epoch_micros, from_epoch_micros
from orderlog.operators.ordered import with_window_columns, choose_slice_count
from orderlog.session import runs_in_tasks
from orderlog.storage.scratch import ScratchSpace

# Number of entry offset mappings composed in one task.
FAN_IN = 128
# A block spans at least this many full runs, which limits the overlap between blocks.
RUNS_PER_BLOCK = 2


def split_into_runs(
    events: DataFrame, max_events: int, max_time: timedelta, scratch: ScratchSpace
) -> DataFrame:
    """Split events ordered by ``received_at`` and ``line_no`` into runs, returning one row per run.

    A run accepts events while it has fewer than ``max_events`` and the next event is at most
    ``max_time`` after its first.
    """
    if max_events < 1 or max_time < timedelta(0):
        raise ValueError("a run must be able to take at least one event")
    limits = (max_events, max_time // timedelta(microseconds=1))
    event_times = scratch.stage(
        events.select(epoch_micros("received_at").alias("time"), "line_no")
    )
    slice_count = choose_slice_count(event_times.rows, event_times.count)
    size = max(RUNS_PER_BLOCK * max_events, math.ceil(event_times.count / slice_count))
    block_count = math.ceil(event_times.count / size)

    # Copy each block's leading events to the previous block, whose last run may include them.
    numbered = with_window_columns(
        event_times.rows,
        ["time", "line_no"],
        number="place",
        row_count=event_times.count,
    )
    block_ids = f"sequence(greatest(place - 1 - {max_events}, 0) div {size}, (place - 1) div {size})"
    block_events = numbered.withColumn("block", F.explode(F.expr(block_ids)))
    if block_count > 1:
        block_events = scratch.stage(block_events).rows
        exits = block_events.groupBy("block").applyInPandas(
            lambda block: _compute_block_exits(block, size, *limits),
            "block bigint, exits array<int>",
        )
        with_entry_offsets = block_events.join(
            _resolve_block_entries(scratch.stage(exits).rows, block_count), "block"
        )
    else:
        with_entry_offsets = block_events.withColumn("entry", F.lit(0))

    runs = scratch.stage(
        with_entry_offsets.groupBy("block").applyInPandas(
            lambda block: _build_block_runs(block, size, *limits),
            "place bigint, time bigint, first_line_no bigint, last_line_no bigint, size bigint",
        )
    )
    return with_window_columns(
        runs.rows, ["place"], number="run_no", row_count=runs.count
    ).select(
        "run_no",
        from_epoch_micros(F.col("time")).alias("started_at"),
        "first_line_no",
        "last_line_no",
        F.col("size").alias("event_count"),
        F.when(F.col("size") == max_events, "max_events")
        .when(F.col("place") + F.col("size") > event_times.count, "end_of_input")
        .otherwise("timeout")
        .alias("stop_reason"),
    )


def _resolve_block_entries(exits: DataFrame, block_count: int) -> DataFrame:
    """Resolve each block's entry offset by recursively composing the mappings of groups of blocks."""
    groups = exits.groupBy(F.expr(f"block div {FAN_IN} AS block")).agg(
        F.expr("sort_array(collect_list(struct(block, exits))) AS members")
    )
    if block_count > FAN_IN:
        composed_exits = """aggregate(slice(members, 2, size(members)), members[0].exits,
            (so_far, member) -> transform(so_far, entry -> get(member.exits, entry))) AS exits"""
        group_entries = _resolve_block_entries(
            groups.selectExpr("block", composed_exits), math.ceil(block_count / FAN_IN)
        )
        groups = groups.join(group_entries, "block")
    else:
        groups = groups.withColumn("entry", F.lit(0))
    return groups.selectExpr(
        """inline(transform(members, (member, index) -> struct(member.block AS block,
            aggregate(slice(members, 1, index), entry, (at, m) -> get(m.exits, at)) AS entry)))"""
    )


def _next_run_starts(
    times: np.ndarray, block_end: int, max_events: int, max_micros: int
) -> np.ndarray:
    """Map each possible run start to the next one. Indices from ``block_end`` on map to themselves."""
    starts = np.arange(len(times) + 1)
    timeout_indices = np.searchsorted(
        times, times[:block_end] + max_micros, side="right"
    )
    starts[:block_end] = np.minimum(starts[:block_end] + max_events, timeout_indices)
    return starts


@runs_in_tasks
def _compute_block_exits(
    block: pd.DataFrame, size: int, max_events: int, max_micros: int
) -> pd.DataFrame:
    block_end = min(size, len(block))
    jumps = _next_run_starts(
        np.sort(block["time"].to_numpy()), block_end, max_events, max_micros
    )
    while jumps[0] < block_end:
        jumps = jumps[jumps]
    return pd.DataFrame(
        {"block": [block["block"].iloc[0]], "exits": [jumps[:max_events] - block_end]}
    )


@runs_in_tasks
def _build_block_runs(
    block: pd.DataFrame, size: int, max_events: int, max_micros: int
) -> pd.DataFrame:
    block, block_end = block.sort_values("place"), min(size, len(block))
    row_numbers, times, line_numbers = (
        block[name].to_numpy() for name in ("place", "time", "line_no")
    )
    jumps = next_starts = _next_run_starts(times, block_end, max_events, max_micros)
    starts = block["entry"].to_numpy()[:1]
    while starts[-1] < block_end:
        starts = np.concatenate([starts, jumps[starts]])
        jumps = jumps[jumps]
    starts = starts[starts < block_end]
    return pd.DataFrame(
        {
            "place": row_numbers[starts],
            "time": times[starts],
            "first_line_no": line_numbers[starts],
            "last_line_no": line_numbers[next_starts[starts] - 1],
            "size": next_starts[starts] - starts,
        }
    )
