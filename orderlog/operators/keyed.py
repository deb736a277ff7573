"""Skew-tolerant operators for deduplicating, filtering and joining rows by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of fixed-width keys to broadcast (a few tens of megabytes).
BROADCAST_KEYS = 500_000
# Larger key sets are broadcast as a Bloom filter of at most FILTER_WORDS 64-bit words.
FILTER_WORDS, KEYS_PER_WORD = 1 << 22, 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def first_by_key(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row per key. Partial aggregation deduplicates map-side before the shuffle."""
    return _deduplicate_by_key(rows, key, F.min_by, order_by)


def last_by_key(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key, preserving null fields."""
    return _deduplicate_by_key(rows, key, F.max_by, order_by)


def _deduplicate_by_key(
    rows: DataFrame, key: str, agg_func, order_by: Sequence[str]
) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name != key))
    return (
        rows.groupBy(key)
        .agg(agg_func(values, F.struct(*order_by)).alias("row"))
        .select(key, "row.*")
    )


def join_lookup(
    rows: DataFrame,
    unique: DataFrame,
    key: str,
    how: str = "inner",
    nulls_by: str | None = None,
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to a lookup table with at most one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning. Joining on a copy of the
    key ensures both, as Spark cannot infer that the copy has the same partitioning as the key.
    Null keys never match; ``nulls_by`` names a column used to salt them across all tasks.
    """
    join_key = F.greatest(key, key)
    lookup = unique.withColumn("_key", join_key).drop(key)
    condition = join_key == F.col("_key")
    if nulls_by:
        salt = F.when(F.isnull(key), F.hash(nulls_by)).otherwise(0)
        condition &= salt == F.isnull("_key").cast("int")
    return rows.join(lookup, condition, how).drop("_key")


def is_broadcastable(key_count: int) -> bool:
    return key_count <= BROADCAST_KEYS


def broadcast_if_small(keys: DataFrame, max_row_count: int) -> DataFrame:
    """Add a broadcast hint if ``max_row_count``, a known upper bound on the row count, is small."""
    return F.broadcast(keys) if is_broadcastable(max_row_count) else keys


def narrow_to_batch(
    stored: DataFrame, batch: DataFrame, key: str, batch_size: int
) -> DataFrame:
    """Prefilter stored rows to the keys in the batch. The result may include false positives.

    Filtering during the scan avoids shuffling the whole stored table in a subsequent join. Small
    batches broadcast their keys; larger ones broadcast a Bloom filter of the keys.
    """
    if is_broadcastable(batch_size):
        return stored.join(F.broadcast(batch.select(key)), key, "left_semi")
    word_count = min(batch_size // KEYS_PER_WORD + 1, FILTER_WORDS)
    word_index = f"pmod(shiftright(xxhash64({key}), 18), {word_count})"
    bit_positions = (
        f"int(shiftright(xxhash64({key}), {shift}) & 63)" for shift in (0, 6, 12)
    )
    bit_mask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    bloom_filter = batch.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    might_contain = F.expr(f"{word_index} = _word AND ({bit_mask}) & ~_bits = 0")
    return stored.join(F.broadcast(bloom_filter), might_contain, "left_semi")
