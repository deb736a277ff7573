"""Track the feed lines a store has applied, for exactly-once processing.

A *position* is a high-water mark: the highest line number applied so far. Line numbers have gaps,
so it does not prove that a lower number was applied. Applied line numbers are therefore also stored
in a bitmap, 64 per row, and every input line at or below the position is checked against it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.operators.keyed import FILTER_WORDS, broadcast_if_small, union_all
from orderlog.schema import BIGINT, TEXT, Table
from orderlog.sources.feed import parse_events
from orderlog.storage.scratch import ScratchSpace
from orderlog.storage.store import TableChange, Snapshot, append

# The raw log has its own position so that it can be reset and reloaded independently.
RAW_LOG_POSITION = "raw_log_line"
ORDERS_POSITION = "orders_line"

APPLIED_LINES = Table.of("applied_lines", position=TEXT, block=BIGINT, bits=BIGINT)
_BLOCK = "shiftright(line_no, 6)"
_BIT = "shiftleft(1L, int(line_no & 63))"
_BIT_IS_SET_SQL = f"{_BLOCK} = block AND bits & {_BIT} <> 0"

log = logging.getLogger(__name__)


class LateEventsError(RuntimeError):
    """Raised when events arrive after later ones were applied. The store is left unchanged."""


@dataclass(frozen=True)
class FeedReadState:
    """The state of the input lines (``given``) relative to a store's read ``positions``.

    ``missed`` is a bitmap of late lines, which are behind a position but should still be applied.
    """

    base: Snapshot
    given: DataFrame
    positions: Sequence[str]
    missed: DataFrame | None = None

    def unread(self, df: DataFrame, *positions: str) -> DataFrame:
        """Return the rows still unapplied for at least one of ``positions`` (default: all)."""
        positions = positions or self.positions
        min_position = get_min_position(self.base, positions)
        if min_position is None:
            return df
        new_rows = df.filter(F.col("line_no") > min_position)
        if self.missed is None:
            return new_rows
        return new_rows.union(
            self.late(df.filter(F.col("line_no") <= min_position), positions)
        )

    def late(self, df: DataFrame, positions: Sequence[str]) -> DataFrame:
        late_bitmap = self.missed.filter(F.col("position").isin(*positions))
        return df.join(late_bitmap, F.expr(_BIT_IS_SET_SQL), "left_semi")

    def advance_to(self, last_line: int) -> tuple[TableChange, dict[str, int]]:
        """Return the table change and marks that record all lines through ``last_line`` as applied."""
        line_numbers = self.unread(
            self.given.select("line_no").filter(F.col("line_no") <= last_line)
        )
        bitmap = _build_line_bitmap(line_numbers).withColumn(
            "position", F.explode(F.lit(list(self.positions)))
        )
        current_positions = {name: self.base.marks.get(name) for name in self.positions}
        advanced_positions = [
            name
            for name, line in current_positions.items()
            if line is None or line < last_line
        ]
        return append(APPLIED_LINES, bitmap), dict.fromkeys(
            advanced_positions, last_line
        )


def get_min_position(base: Snapshot, positions: Sequence[str]) -> int | None:
    """Return the lowest line number among ``positions``, or None if any of them is unset."""
    line_numbers = [base.marks.get(name) for name in positions]
    return None if None in line_numbers else min(line_numbers)


def last_line(snapshot: Snapshot) -> int:
    """Return the highest line number applied to any table, or 0 if there is none."""
    return max(
        snapshot.marks.get(name) or 0 for name in (RAW_LOG_POSITION, ORDERS_POSITION)
    )


def start_reading(
    base: Snapshot,
    lines: DataFrame,
    positions: Sequence[str],
    scratch: ScratchSpace,
    apply_late: bool,
) -> FeedReadState:
    """Build the read state for ``lines`` and check for late events.

    Raises ``LateEventsError`` if there are unapplied events behind a position, unless
    ``apply_late`` is set. Only line numbers are read, unless late lines are found.
    """
    read_state = FeedReadState(base, lines, positions)
    candidate_bitmaps = [
        _build_line_bitmap(
            lines.filter(F.col("line_no") <= high_water_mark)
        ).withColumn("position", F.lit(name))
        for name in positions
        if (high_water_mark := base.marks.get(name)) is not None
    ]
    if not candidate_bitmaps:
        return read_state
    candidates = scratch.stage(
        union_all(candidate_bitmaps), low=F.min("block"), high=F.max("block")
    )
    if not candidates.count:
        return read_state
    min_block = candidates.observed["low"]
    max_block = candidates.observed["high"]
    applied_bitmap = base.read(APPLIED_LINES).filter(
        F.col("block").between(min_block, max_block)
    )
    combined = candidates.rows.unionByName(
        applied_bitmap.withColumnRenamed("bits", "applied"), True
    )
    unapplied_bits = F.expr("bit_or(bits) & ~coalesce(bit_or(applied), 0) AS bits")
    late_bitmap = scratch.stage(
        combined.groupBy("position", "block").agg(unapplied_bits).filter("bits <> 0")
    )
    if not late_bitmap.count:
        return read_state

    read_state = replace(
        read_state, missed=broadcast_if_small(late_bitmap.rows, late_bitmap.count)
    )
    late_events = parse_events(read_state.late(lines, positions), payload=False)
    late_count, first_line = late_events.agg(F.count("*"), F.min("line_no")).first()
    if late_count:
        message = f"{late_count} events, from line {first_line} on, arrived after later lines were applied"
        if not apply_late:
            raise LateEventsError(
                f"{message}; pass apply_late to take them out of order"
            )
        log.warning("%s; applying them out of order", message)
    return read_state


def filter_by_line_numbers(
    df: DataFrame, lines: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the rows whose ``line_no`` occurs in ``lines``.

    The bitmap packs 64 line numbers per word, so even many millions can be broadcast, which avoids
    shuffling wide rows.
    """
    bitmap = scratch.stage(_build_line_bitmap(lines))
    lookup = F.broadcast(bitmap.rows) if bitmap.count <= FILTER_WORDS else bitmap.rows
    return df.join(lookup, F.expr(_BIT_IS_SET_SQL), "left_semi")


def _build_line_bitmap(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.expr(f"{_BLOCK} AS block")).agg(
        F.expr(f"bit_or({_BIT}) AS bits")
    )
