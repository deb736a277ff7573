"""Split rows into contiguous shards of near-equal size using global prefix sums of row sizes.

Rows are range-partitioned. Per-partition totals, one row each, give every partition its starting
byte offset, so each task only processes its own range. Uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlog.storage.scratch import ScratchSpace


def assign_shards(
    df: DataFrame,
    sort_key: Column,
    row_size: Column,
    num_shards: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add ``shard`` (0 to ``num_shards`` - 1) and ``slot`` (0-based index in the shard) to ``df``.

    Rows are ordered by ``sort_key`` and split into equal byte ranges. Each row is assigned to the
    range containing its midpoint, so every shard is within one row's size of the target. A very
    large row, or too few rows, leaves some shards empty.

    Null keys sort first. Tied and duplicate rows get distinct slots and may be split across shards,
    so they cannot cause skew. Sizes that are null or below 1 are treated as 1. Existing ``shard``
    and ``slot`` columns are replaced. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    sized_df = df.select(
        F.struct("*").alias("row"),
        sort_key.alias("key"),
        F.greatest(row_size.cast("long"), F.lit(1)).alias("size"),
        F.monotonically_increasing_id().alias("tie"),
    )
    # Every job resamples the range boundaries, so materialize the partitions to keep them stable.
    partitioned_df = scratch.stage(sized_df).rows.repartitionByRange("key", "tie")
    staged = scratch.stage(
        partitioned_df.withColumn("part", F.spark_partition_id()), total=F.sum("size")
    )

    partition_window = Window.partitionBy("part").orderBy("key", "tie")
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_df = staged.rows.join(
        F.broadcast(_partition_offsets(staged.rows)), "part"
    ).select(
        "row",
        "size",
        (F.col("bytes_before") + F.sum("size").over(running_window)).alias("end"),
        (F.col("rows_before") + F.row_number().over(partition_window)).alias("rank"),
    )
    total_bytes = staged.observed["total"] or 1
    shard_expr = (
        f"int(CAST(2 * end - size AS DECIMAL(20)) * {num_shards} DIV {2 * total_bytes})"
    )
    sharded_df = cumulative_df.withColumn("shard", F.expr(shard_expr))
    shard_starts_df = sharded_df.groupBy("shard").agg(F.min("rank").alias("first"))
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return sharded_df.join(F.broadcast(shard_starts_df), "shard").select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        "shard",
        F.expr("rank - first AS slot"),
    )


def _partition_offsets(partitioned_df: DataFrame) -> DataFrame:
    """Return each partition's byte and row offsets. The global window has one row per partition."""
    totals_df = partitioned_df.groupBy("part").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    return totals_df.selectExpr(
        "part",
        "sum(bytes) OVER (ORDER BY part) - bytes AS bytes_before",
        "sum(rows) OVER (ORDER BY part) - rows AS rows_before",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one ``shard=N`` directory per shard. Files sorted by name give the rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
