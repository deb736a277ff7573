"""Computes global counts for the keys in each block of a corpus.

Each block sends its distinct 64-bit keys and their local counts to the shards that own them. A
shard sums the counts and returns them in each request's key order, so responses can omit the keys.
The full key set is never collected on a single node.

A hot key appears in every block. To bound the fan-in per shard, blocks are grouped into cohorts,
each with its own shards. Those shards get the other cohorts' counts by acting as blocks at the
next level of a tree aggregation. Each level takes two shuffles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from orderlog.llm.arrays import from_binary, offsets, run_start_mask, to_binary

REQUEST_SCHEMA = "block long, shard long, gaps binary, counts binary"
RESPONSE_SCHEMA = "block long, shard long, counts binary"
COHORT_BLOCKS = 8192


@dataclass(frozen=True)
class ExchangeLevel:
    """Request routing for one level, with ``ranges`` key ranges and ``peers`` blocks per range.

    Blocks are numbered ``peer * ranges + range`` and shards ``cohort * shards + subrange``.
    """

    peers: int
    cohort_blocks: int = COHORT_BLOCKS
    shards_per_block: int = 1
    ranges: int = 1

    @property
    def shards(self) -> int:
        """The number of shards per cohort."""
        return self.ranges * min(self.peers, self.cohort_blocks) * self.shards_per_block

    def owners(self, block_id: int, keys: np.ndarray) -> np.ndarray:
        local_shard_ids = (keys >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(
            32
        )
        return (
            block_id // self.ranges // self.cohort_blocks * self.shards
            + local_shard_ids.view(np.int64)
        )

    def above(self) -> ExchangeLevel | None:
        """Return the parent level, or None if a single cohort already covers all blocks."""
        num_cohorts = math.ceil(self.peers / self.cohort_blocks)
        return (
            ExchangeLevel(num_cohorts, self.cohort_blocks, ranges=self.shards)
            if num_cohorts > 1
            else None
        )


def build_requests(
    block_id: int, keys: np.ndarray, counts: np.ndarray, level: ExchangeLevel
) -> pa.Table:
    """Build one request per shard that owns any of the sorted ``keys``, delta-encoding the keys."""
    shard_ids = level.owners(block_id, keys)
    starts = np.flatnonzero(run_start_mask(shard_ids))
    deltas = np.diff(keys, prepend=np.uint64(0))
    bounds = np.append(starts, len(keys))
    deltas[starts] = keys[starts]
    return pa.table(
        {
            "block": np.full(len(starts), block_id),
            "shard": shard_ids[starts],
            "gaps": encode_varints(deltas, bounds),
            "counts": encode_varints(counts, bounds),
        }
    )


def process_requests(requests: DataFrame, level: ExchangeLevel) -> DataFrame:
    """Return one response per request, with its keys' counts summed over all blocks."""

    # Each use needs a fresh projection, or Spark treats the cogroup as an ambiguous self-join.
    def group_by_shard() -> GroupedData:
        return requests.toDF(*requests.columns).groupBy("shard")

    parent_level = level.above()
    if parent_level is None:
        return group_by_shard().applyInArrow(_process_shard_requests, RESPONSE_SCHEMA)

    def build_parent_requests(group: pa.Table) -> pa.Table:
        keys, key_indices, _ = _decode_request_keys(group)
        return build_requests(
            group["shard"][0].as_py(),
            keys,
            _sum_counts_by_key(group, key_indices),
            parent_level,
        )

    responses = process_requests(
        group_by_shard().applyInArrow(build_parent_requests, REQUEST_SCHEMA),
        parent_level,
    )
    return (
        group_by_shard()
        .cogroup(responses.groupBy("block"))
        .applyInArrow(_propagate_totals, RESPONSE_SCHEMA)
    )


def _decode_request_keys(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, the inverse indices and the offsets of the requests."""
    deltas, bounds = decode_varints(requests["gaps"].combine_chunks())
    keys = np.cumsum(deltas)
    keys -= np.repeat(keys[bounds[:-1]] - deltas[bounds[:-1]], np.diff(bounds))
    return *np.unique(keys, return_inverse=True), bounds


def _sum_counts_by_key(requests: pa.Table, key_indices: np.ndarray) -> np.ndarray:
    totals = np.zeros(key_indices.max() + 1, np.uint64)
    np.add.at(
        totals, key_indices, decode_varints(requests["counts"].combine_chunks())[0]
    )
    return totals


def _process_shard_requests(requests: pa.Table) -> pa.Table:
    _, key_indices, bounds = _decode_request_keys(requests)
    return _encode_responses(
        requests, _sum_counts_by_key(requests, key_indices)[key_indices], bounds
    )


def _propagate_totals(requests: pa.Table, from_above: pa.Table) -> pa.Table:
    _, key_indices, bounds = _decode_request_keys(requests)
    return _encode_responses(
        requests, decode_responses(from_above)[key_indices], bounds
    )


def _encode_responses(
    requests: pa.Table, counts: np.ndarray, bounds: np.ndarray
) -> pa.Table:
    return requests.select(["block", "shard"]).append_column(
        "counts", encode_varints(counts, bounds)
    )


def decode_responses(responses: pa.Table) -> np.ndarray:
    """Decode the global counts of one block's keys, in key order."""
    return decode_varints(responses.sort_by("shard")["counts"].combine_chunks())[
        0
    ].view(np.int64)


def encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each sequence as LEB128 varints: seven data bits and a continuation bit per byte."""
    remaining = values.astype(np.uint64)
    thresholds = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)
    starts = offsets(thresholds.searchsorted(remaining, "right") + 1)
    data = np.zeros(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(positions):
        data[positions] = remaining.astype(np.uint8) | 0x80
        has_more = remaining > 0x7F
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> np.uint64(7)
    data[starts[1:] - 1] &= 0x7F
    return to_binary(data, starts[bounds])


def decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_bounds = from_binary(encoded)
    last_byte_idx = np.flatnonzero(data < 0x80)
    values = data[last_byte_idx].astype(np.uint64)
    sizes = np.diff(last_byte_idx, prepend=-1)
    for offset in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > offset)
        values[pending] = (
            values[pending] << np.uint64(7)
            | data[last_byte_idx[pending] - offset] & 0x7F
        )
    return values, last_byte_idx.searchsorted(byte_bounds)
