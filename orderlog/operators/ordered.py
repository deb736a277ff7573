"""Scalable ``row_number``, ``lag`` and ``lead`` for groups of any size, including a whole table.

A standard window sorts each group in a single task. Here the rows are range-partitioned into
similarly sized slices using sampled boundaries, and the window is evaluated per slice. The few
groups that span a boundary are corrected using a summary of at most two rows per slice. Sampling
only affects load balancing: any boundaries give the same result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from orderlog.functions.json_text import LOSSLESS_JSON_OPTIONS

MIN_SLICE_ROWS = 2_000
MAX_SLICE_ROWS = 2_000_000
MAX_SLICES = 50_000
SLICES_PER_CORE = 8
SAMPLES_PER_SLICE = 20
# Repartition when the largest partition exceeds this multiple of the average rows per core.
MAX_IMBALANCE = 1.5


def choose_slice_count(rows: DataFrame, row_count: int) -> int:
    """Choose a slice count that uses every core while avoiding oversized or tiny slices."""
    target_parallelism = (
        SLICES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    )
    slice_count = max(
        min(target_parallelism, row_count // MIN_SLICE_ROWS),
        math.ceil(row_count / MAX_SLICE_ROWS),
    )
    return max(1, min(slice_count, MAX_SLICES))


def rebalance_by_range(rows: DataFrame, column: str) -> DataFrame:
    """Repartition skewed input into one range of ``column`` per core, ahead of expensive work.

    A range filter over sorted files causes such skew, however many tasks the scan has. Unlike
    ``repartitionByRange``, this reads only ``column`` to compute the boundaries.
    """
    core_count = rows.sparkSession.sparkContext.defaultParallelism
    points = rows.select(column)
    partition_sizes = points.groupBy(F.spark_partition_id()).count()
    row_count, max_partition_rows = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    if not row_count or max_partition_rows <= MAX_IMBALANCE * max(
        MIN_SLICE_ROWS, row_count / core_count
    ):
        return rows
    boundaries, _ = _compute_slice_boundaries(points, F.lit(0), row_count)
    partition_id = F.expr(
        f"int(bigint(_slice) * {core_count} div {len(boundaries) + 1})"
    )
    return (
        with_slice(rows, points.schema, boundaries)
        .repartitionById(core_count, partition_id)
        .select(*rows.columns)
    )


def with_window_columns(
    rows: DataFrame,
    order_by: Sequence[str],
    *,
    group_by: Sequence[str] = (),
    number: str | None = None,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add ``row_number``, ``lag`` and ``lead`` columns without forcing a group into a single task.

    ``number`` names the column for the 1-based row number within each group. The struct columns
    ``previous`` and ``following`` hold the listed columns of the adjacent rows and are null at
    group boundaries. ``order_by`` must be unique within a group. The input is read several
    times, so stage it first if it is expensive to compute.
    """
    points = rows.select(*group_by, *order_by)
    group_hash = F.xxhash64(F.lit(0), *group_by)
    boundaries, split_groups = _compute_slice_boundaries(
        points, group_hash, rows.count() if row_count is None else row_count
    )
    sliced = with_slice(rows, points.schema, boundaries)

    # For each output column: its slice-local value and the carry-over from the group's other slices.
    local_columns, carry_columns = {}, {}
    slice_window = Window.partitionBy("_slice", *group_by).orderBy(*order_by)
    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(*order_by)
    if number:
        local_columns[number] = F.row_number().over(slice_window).cast("bigint")
        carry_columns[number] = F.sum(F.count("*")).over(group_window) - F.count("*")
    if previous:
        local_columns["previous"] = F.lag(F.struct(*previous)).over(slice_window)
        last_row = F.struct(
            *(F.max_by(name, sort_key).alias(name) for name in previous)
        )
        carry_columns["previous"] = F.lag(last_row).over(group_window)
    if following:
        local_columns["following"] = F.lead(F.struct(*following)).over(slice_window)
        first_row = F.struct(
            *(F.min_by(name, sort_key).alias(name) for name in following)
        )
        carry_columns["following"] = F.lead(first_row).over(group_window)

    result = sliced.withColumns(local_columns)
    if boundaries:
        join_key = F.struct("_slice", *group_by)
        summary = (
            sliced.withColumn("_group", group_hash)
            .filter(f"_group IN ({', '.join(f'{value}L' for value in split_groups)})")
            .groupBy("_slice", *group_by)
            .agg(*(value.alias(name) for name, value in carry_columns.items()))
            .select(
                join_key.alias("_piece"), F.struct(*carry_columns).alias("_carried")
            )
        )
        corrected_columns = {
            name: F.coalesce(name, f"_carried.{name}") for name in carry_columns
        }
        if number:
            corrected_columns[number] = F.col(number) + F.zeroifnull(
                f"_carried.{number}"
            )
        result = result.join(F.broadcast(summary), join_key == F.col("_piece"), "left")
        result = result.withColumns(corrected_columns)
    return result.select(*rows.columns, *local_columns)


def _compute_slice_boundaries(
    points: DataFrame, group_hash: Column, row_count: int
) -> tuple[list[str], set[int]]:
    """Sample evenly spaced sort keys and return them as JSON boundaries, with their group hashes.

    The boundaries are collected once so that every task and retry uses the same slices.
    """
    slice_count = choose_slice_count(points, row_count)
    if slice_count == 1:
        return [], set()
    sample = points.sample(
        min(1.0, slice_count * SAMPLES_PER_SLICE / row_count), seed=0
    )
    sample_struct = F.struct(
        F.struct(*points.columns).alias("point"), group_hash.alias("group")
    )
    evenly_spaced = F.filter(
        F.sort_array(F.collect_list(sample_struct)),
        lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0,
    )
    boundary_points = sample.agg(F.inline(evenly_spaced))
    boundaries = boundary_points.select(
        F.to_json("point", LOSSLESS_JSON_OPTIONS), "group"
    ).collect()
    return [point for point, _ in boundaries], {group for _, group in boundaries}


def with_slice(
    rows: DataFrame, sort_key_schema: StructType, boundaries: list[str]
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or before the row, using binary search.

    ``boundaries`` must be JSON objects matching ``sort_key_schema``, in sort order. The search is
    unrolled into projections, which support code generation; a loop in ``aggregate`` does not.
    """
    sliced = rows.withColumns(
        {"_slice": F.lit(0), "_point": F.struct(*sort_key_schema.names)}
    )
    bisect_expr = F.expr("_slice * 2 + if(get(_middles, _slice) <= _point, 1, 0)")
    for step in (2**power for power in reversed(range(len(boundaries).bit_length()))):
        midpoints_json = F.lit(f"[{','.join(boundaries[step - 1 :: 2 * step])}]")
        midpoints = F.from_json(
            midpoints_json, ArrayType(sort_key_schema), LOSSLESS_JSON_OPTIONS
        )
        sliced = sliced.withColumn("_middles", midpoints).withColumn(
            "_slice", bisect_expr
        )
    return sliced
