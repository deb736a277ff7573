"""Best-fit packing of tokenized documents into fixed-length training sequences.

Only documents longer than a sequence are split. Chunks are hash-partitioned into pools of bounded
size, and each pool is packed with best-fit decreasing. Pools share the same length distribution,
so packing them independently adds only about one sequence per pool.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlog.llm.arrays import offsets, ranges, to_binary
from orderlog.llm.frames import map_batches, readable, text_slices
from orderlog.llm.tokenization import TextEncoder
from orderlog.storage.scratch import ScratchSpace

CHUNKS_PER_POOL = 50_000


def tokenize_and_chunk(
    docs_df: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per token chunk: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as its token ids followed by ``end_id``, stored in ``ids`` as
    little-endian uint32. Documents longer than ``capacity`` are split so that only the first chunk
    may be partial. Null or empty text yields just ``end_id``. Each row is a separate document, even
    with a null or duplicate id. The tokenizer file is read on the driver and sent to the tasks.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json)
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                ids, bounds = encoder.encode(batch["text"][row_slice])
                ids = np.insert(ids, bounds[1:], end_id)
                doc_lengths = np.diff(bounds) + 1
                chunk_counts = -(-doc_lengths // capacity)
                doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
                chunk_idx = ranges(0, chunk_counts)
                chunk_ends = (
                    doc_lengths[doc_idx]
                    - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
                )
                chunk_lengths = np.minimum(chunk_ends, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "piece": chunk_idx.astype(np.int32),
                        "start": chunk_ends - chunk_lengths,
                        "length": chunk_lengths,
                        "ids": to_binary(
                            ids.astype("<u4", copy=False), offsets(chunk_lengths)
                        ),
                    }
                )

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), readable("text").alias("text")
    )
    return map_batches(
        texts_df,
        chunk_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class OpenBins:
    """Bins indexed by remaining capacity, backed by a range-maximum segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._update(free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` and return its id and free space, or None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        self._update(free_space)
        return bin_id, free_space

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        max_free = free_space if self._bins[free_space] else 0
        while node and self._largest[node] != max_free:
            self._largest[node] = max_free
            node, max_free = node // 2, max(max_free, self._largest[node ^ 1])


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and offset in that bin. Equal sizes are placed in input order."""
    bin_ids, starts = np.zeros((2, len(sizes)), np.int64)
    open_bins, num_bins = OpenBins(capacity), 0
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_space = open_bins.take_tightest(size) or (num_bins, capacity)
        num_bins += bin_id == num_bins
        bin_ids[item_idx], starts[item_idx] = bin_id, capacity - free_space
        open_bins.add(bin_id, free_space - size)
    return bin_ids, starts


def pack_chunks(
    chunks_df: DataFrame,
    capacity: int,
    scratch: ScratchSpace,
    pool_pieces: int = CHUNKS_PER_POOL,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Only ``length`` is read, and it must be between 1 and ``capacity``. Other columns are passed
    through, except existing ``sequence_id`` and ``offset`` columns, which are replaced. Duplicate
    rows are each packed. Empty input returns an empty result.
    """
    indexed_df = chunks_df.select(
        F.struct("*").alias("row"),
        F.col("length").cast("long"),
        F.monotonically_increasing_id().alias("number"),
    )
    staged = scratch.stage(
        indexed_df, fitting=F.count_if(F.col("length").between(1, capacity))
    )
    if staged.observed["fitting"] != staged.count:
        raise ValueError(f"every length must lie between 1 and {capacity}")

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("number")
        bin_ids, starts = best_fit_decreasing(pool["length"].to_numpy(), capacity)
        sequence_ids = (pool["pool"].to_numpy() << 32) + bin_ids
        return pa.table(
            {"number": pool["number"], "sequence_id": sequence_ids, "offset": starts}
        )

    num_pools = max(1, math.ceil(staged.count / pool_pieces))
    pooled_df = staged.rows.selectExpr(
        "number", "length", f"pmod(xxhash64(number), {num_pools}) AS pool"
    )
    assignments_df = pooled_df.groupBy("pool").applyInArrow(
        pack_pool, "number long, sequence_id long, offset long"
    )
    passthrough_cols = [
        name
        for name in chunks_df.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    return staged.rows.join(assignments_df.hint("merge"), "number").select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences_df.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )
