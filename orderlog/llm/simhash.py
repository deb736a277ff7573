"""Near-duplicate detection with SimHash and a bit-sliced Hamming distance search.

Fingerprints are deduplicated first. By the pigeonhole principle, two fingerprints that differ in at
most r bits match on at least one of r + 1 disjoint bit blocks, so only those that share a block are
compared. Oversized buckets are split the same way on their remaining bits, without losing matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlog.llm.arrays import bounded_slices, offsets, ranges, segment_sums
from orderlog.llm.frames import ascii_lower, join_groups, map_batches
from orderlog.operators.graph import connected_components
from orderlog.storage.scratch import ScratchSpace

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BUCKET_LIMIT = 1024
VALUES_PER_SLICE = 1 << 16
ALL_LANES = np.uint64(2**64 - 1)
LOW_LANES = np.array([2**count - 1 for count in range(65)], np.uint64)


def find_near_duplicates(
    docs: DataFrame,
    scratch: ScratchSpace,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return ``doc_id``, a 64-bit ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``radius`` are connected, and each connected component is
    identified by its smallest id. Null, empty and blank texts get fingerprint 0, which is matched
    like any other; long texts are not truncated. Duplicate rows are preserved. ``component_id`` is
    null only if every id in the component is null. Empty input produces an empty result.
    """
    return group_fingerprints(
        compute_fingerprints(docs, shingle_words), scratch, radius, bucket_limit
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each text's SimHash: the bits set in more than half of its XXH64 shingle hashes.

    A-Z are lowercased first. A text with fewer words than a shingle is treated as one shingle.
    """
    word_array = F.regexp_extract_all(
        ascii_lower(F.col("text")), F.lit(WORD_PATTERN), 0
    )
    tokenized = docs.select(F.col("doc_id").cast("long"), word_array.alias("words"))
    shingle_sql = ", ".join(
        f"get(words, at + {offset})" for offset in range(shingle_words)
    )
    last_start_sql = f"greatest(size(words) - {shingle_words}, 0)"
    starts_sql = f"if(size(words) > 0, sequence(0, {last_start_sql}), array())"
    hashes_sql = f"transform({starts_sql}, at -> xxhash64(concat_ws(' ', {shingle_sql}))) AS hashes"
    return map_batches(
        tokenized.selectExpr("doc_id", hashes_sql),
        _simhash_batches,
        "doc_id long, fingerprint long",
    )


def _list_slices(lists: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (row slice, flattened uint64 values, list lengths) without splitting any list."""
    lengths = lists.value_lengths().to_numpy()
    for row_slice in bounded_slices(lengths, VALUES_PER_SLICE):
        yield row_slice, lists[row_slice].flatten().to_numpy().view(np.uint64), lengths[
            row_slice
        ]


def _simhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, hashes, lengths in _list_slices(batch["hashes"]):
            bounds = offsets(lengths)
            halves = np.zeros((len(lengths), 2), np.uint32)
            # Each pass counts one bit position in both 32-bit halves of the hashes.
            for bit in range(32):
                bit_counts = segment_sums(
                    (hashes >> np.uint64(bit)) & np.uint64(1 << 32 | 1), bounds
                )
                is_majority = (
                    bit_counts.view(np.uint32).reshape(-1, 2) > lengths[:, None] // 2
                )
                halves |= is_majority.astype(np.uint32) << np.uint32(bit)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "fingerprint": halves.view(np.int64).ravel(),
                }
            )


def group_fingerprints(
    fingerprints: DataFrame,
    scratch: ScratchSpace,
    radius: int,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Add ``component_id`` to rows of ``(doc_id, fingerprint)``."""
    if radius < 0 or bucket_limit < 2**radius:
        raise ValueError(
            "radius must not be negative, nor bucket_limit below 2 ** radius"
        )
    docs = scratch.stage(fingerprints).rows
    aggregates = [F.min("doc_id").alias("doc_id"), F.count("*").alias("members")]
    deduplicated = scratch.stage(docs.groupBy("fingerprint").agg(*aggregates)).rows

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, values, sizes in _list_slices(batch["bucket"]):
                pairs = find_close_pairs(
                    values, np.repeat(offsets(sizes)[1:], sizes), radius
                )
                roots = _find_component_roots(len(values), *pairs)
                signed = values.view(np.int64)
                non_roots = np.flatnonzero(roots != np.arange(len(values)))
                yield pa.record_batch(
                    {"a": signed[non_roots], "b": signed[roots[non_roots]]}
                )

    buckets = _build_candidate_buckets(
        deduplicated.select("fingerprint"), scratch, radius, bucket_limit
    )
    labels = connected_components(
        buckets.mapInArrow(build_edges, "a long, b long"), scratch
    )
    linked = scratch.stage(
        deduplicated.join(labels.toDF("fingerprint", "component"), "fingerprint")
    )
    component_stats = scratch.stage(linked.rows.groupBy("component").agg(*aggregates))
    linked_counts = linked.rows.selectExpr(
        "fingerprint", "component", "members AS copies"
    )
    labelled = join_groups(linked_counts, component_stats, ["component"]).select(
        "fingerprint", "doc_id", "copies"
    )
    unlinked = deduplicated.filter("members > 1").join(
        linked.rows, "fingerprint", "left_anti"
    )
    groups = scratch.stage(
        unlinked.union(labelled).withColumnRenamed("doc_id", "least_id")
    )
    return join_groups(docs, groups, ["fingerprint"]).selectExpr(
        "doc_id", "fingerprint", "coalesce(least_id, doc_id) AS component_id"
    )


def _build_candidate_buckets(
    fingerprints: DataFrame, scratch: ScratchSpace, radius: int, limit: int
) -> DataFrame:
    """Build buckets of 2 to ``limit`` distinct fingerprints so that every close pair shares one.

    A bucket holds fingerprints that are equal under a bit mask. Each level masks more bits, and f
    free bits allow at most 2 ** f members, so a few levels always suffice.
    """
    keys, masks, completed_levels = ["mask", "key"], {0}, []
    pending = fingerprints.withColumn("mask", F.lit(0).cast("long"))
    while True:
        child_masks = {mask: _refine_mask(mask, radius + 1) for mask in masks}
        mask_col = F.explode(_as_map(child_masks)[F.col("mask")]).alias("mask")
        keyed = pending.select("fingerprint", mask_col).selectExpr(
            "*", "fingerprint & mask AS key"
        )
        bucket_sizes = keyed.groupBy(*keys).agg(F.count("*").alias("members"))
        oversized = scratch.stage(bucket_sizes.filter(F.col("members") > limit))
        if not oversized.count:
            break
        with_sizes = scratch.stage(join_groups(keyed, oversized, keys)).rows
        completed_levels.append(with_sizes.filter("members IS NULL").drop("members"))
        pending = with_sizes.filter("members IS NOT NULL")
        masks = {mask for children in child_masks.values() for mask in children}

    bucket_agg = F.collect_set("fingerprint").alias("bucket")
    levels = [
        level.groupBy(*keys).agg(bucket_agg) for level in (*completed_levels, keyed)
    ]
    return reduce(DataFrame.union, levels).filter("size(bucket) > 1").select("bucket")


def _refine_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the free bits evenly into blocks; return ``mask`` plus each block, as signed int64."""
    free_bits = [
        1 << bit if bit < 63 else -(1 << 63) for bit in range(64) if not mask >> bit & 1
    ]
    return [mask + sum(free_bits[block::num_blocks]) for block in range(num_blocks)]


def _as_map(mapping: dict[int, list[int]]) -> Column:
    entries = (
        f"{key}L, array({'L, '.join(map(str, values))}L)"
        for key, values in mapping.items()
    )
    return F.expr(f"map({', '.join(entries)})")


def find_close_pairs(
    values: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs ``i < j < ends[i]`` whose values are within Hamming distance ``radius``.

    Values are stored as 64 bit planes, so one machine word holds one bit from each of 64 values.
    Distances from a probe to a whole block are accumulated at once in bit-sliced counters that
    overflow when the radius is exceeded. A block is pruned once all of its lanes overflow.
    """
    padded = np.pad(values, (0, -len(values) % 64))
    planes = np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        np.uint64
    )
    probes = np.flatnonzero(ends > np.arange(len(values)) + 1)
    block_counts = (ends[probes] - 1) // 64 - (probes + 1) // 64 + 1
    probe, block = np.repeat(probes, block_counts), ranges(
        (probes + 1) // 64, block_counts
    )
    rejected = LOW_LANES[np.clip(probe + 1 - 64 * block, 0, 64)]
    rejected |= ~LOW_LANES[np.clip(ends[probe] - 64 * block, 0, 64)]

    counter_bits = max(1, radius.bit_length())
    counters = np.zeros((counter_bits, len(probe)), np.uint64)
    counters[[digit for digit in range(counter_bits) if not radius >> digit & 1]] = (
        ALL_LANES
    )
    for plane in range(0, 64, 2):
        first_diff, second_diff = (
            planes[bit, block]
            ^ (values[probe] >> np.uint64(bit) & np.uint64(1)) * ALL_LANES
            for bit in (plane, plane + 1)
        )
        # Add two planes with a carry-save adder, so only its carry needs to propagate.
        parity = first_diff ^ second_diff
        carry = (first_diff & second_diff) | (parity & counters[0])
        counters[0] ^= parity
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        rejected |= carry
        is_active = rejected != ALL_LANES
        probe, block, rejected = probe[is_active], block[is_active], rejected[is_active]
        counters = counters[:, is_active]
    row, lane = np.nonzero(_unpack_bits(~rejected))
    return probe[row], 64 * block[row] + lane


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node to its component's lowest index, so buckets emit star graphs, not all pairs."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
