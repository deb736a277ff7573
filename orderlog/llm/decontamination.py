"""Detects benchmark contamination in documents using word-level fuzzy matching.

An item that allows k edits is split into k + 1 pieces; exact matches of the pieces are verified
with Myers' edit distance algorithm (see ``piece_index``). An edit inserts, deletes or replaces a
word; case, punctuation and whitespace are ignored.

The benchmark's size is measured first. A small one is shipped to the tasks as a single index, so
the corpus only needs a scan. A larger one stays distributed, and its pieces are joined to the
candidate n-grams from the corpus. Both strategies give the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlog.llm.arrays import bounded_slices
from orderlog.llm.frames import (
    SLICE_BYTES,
    join_salted,
    map_batches,
    map_texts,
    readable,
    text_slices,
)
from orderlog.llm.piece_index import PieceFilter, PieceIndex, hash_words
from orderlog.operators.keyed import narrow_to_batch
from orderlog.storage.scratch import ScratchSpace, StagedTable

EDIT_RATE = 0.2
MIN_WORDS = 5
INDEX_BYTES, ITEM_OVERHEAD = 16 << 20, 16
MATCHES_SCHEMA = "array<struct<edits: int, item_id: long>>"

Indexer = Callable[[pa.Array], PieceIndex]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` (see ``with_matches``) for every row.

    Null and empty texts are never flagged, and long texts are not truncated. Each row is checked
    independently, even if its id is null or duplicated. An empty input produces an empty output.
    """
    matches_df = with_matches(docs, F.col("doc_id"), benchmark, **options)
    return matches_df.selectExpr(
        "carried AS doc_id", "size(matches) > 0 AS contaminated", "matches"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags, preserving all columns."""
    matches_df = with_matches(docs, F.struct("*"), benchmark, **options)
    return matches_df.filter("size(matches) = 0").select("carried.*")


def with_matches(
    docs: DataFrame,
    passthrough_col: Column,
    benchmark: DataFrame,
    edit_rate: float = EDIT_RATE,
    min_words: int = MIN_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Find the items of ``benchmark (item_id, text)`` that occur in each row's text.

    The result has ``passthrough_col`` as ``carried``, and ``matches`` as an array of
    ``(edits, item_id)`` sorted by edit distance. An item of n words matches with up to
    ``edit_rate * n`` edits, rounded down. Null items are ignored, as are items shorter than
    ``min_words``, which would cause false positives. Benchmark rows are deduplicated, and an empty
    benchmark matches nothing. A benchmark larger than ``index_bytes`` is joined rather than
    collected to the driver.
    """
    if not 0 <= edit_rate < 1 or min(min_words, index_bytes) < 1:
        raise ValueError(
            "edit_rate must lie in [0, 1); min_words and index_bytes must be positive"
        )
    indexer = partial(PieceIndex, edit_rate=edit_rate, min_words=min_words)
    items = benchmark.select(
        F.col("item_id").cast("long"), readable("text").alias("text")
    )
    benchmark_bytes = (
        items.agg(F.sum(F.octet_length("text") + ITEM_OVERHEAD)).first()[0] or 0
    )
    if benchmark_bytes <= index_bytes:
        matches = _scanned(items.distinct().toArrow(), indexer)
        return docs.select(passthrough_col.alias("carried"), matches.alias("matches"))

    scratch = ScratchSpace(docs.sparkSession)
    digest = F.unhex(F.sha2(readable("text"), 256)).alias("digest")
    texts = docs.select(digest, readable("text").alias("text"))
    items = scratch.stage(
        items.distinct().withColumn("item", F.monotonically_increasing_id())
    ).rows
    candidates = _find_candidate_pairs(texts, items, indexer, scratch)
    num_buckets = math.ceil(benchmark_bytes / min(index_bytes, SLICE_BYTES))
    matches_df = scratch.stage(
        _verify_candidates(texts, items, candidates, num_buckets, indexer, scratch)
    ).rows
    keyed_docs = docs.select("doc_id", digest, passthrough_col.alias("carried"))
    return join_salted(
        keyed_docs, matches_df, "digest", "doc_id", scratch, "left"
    ).selectExpr("carried", "coalesce(matches, array()) AS matches")


def _scanned(items: pa.Table, indexer: Indexer) -> Column:
    index = indexer(items["text"].combine_chunks())
    item_ids = items["item_id"].combine_chunks()

    def search(texts: pa.Array) -> pa.Array:
        text_idx, item_idx, edits = index.search(texts)
        matches = pa.StructArray.from_arrays(
            [edits, item_ids.take(item_idx)], ["edits", "item_id"]
        )
        bounds = text_idx.searchsorted(np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(bounds, matches)

    return F.sort_array(map_texts(F.col("text"), search, MATCHES_SCHEMA))


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, indexer: Indexer, scratch: ScratchSpace
) -> StagedTable:
    """Find ``(digest, item)`` pairs that share a piece, prefiltering n-grams before the join."""

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                index = indexer(batch["text"][row_slice])
                piece_items = batch["item"][row_slice].take(index.owners)
                keys = index.keys.view(np.int64)
                yield pa.record_batch(
                    {"item": piece_items, "key": keys, "length": index.lengths}
                )

    pieces_df = map_batches(items, extract_pieces, "item long, key long, length long")
    pieces = scratch.stage(pieces_df, lengths=F.collect_set("length"))
    piece_filter = PieceFilter(pieces.observed["lengths"], pieces.count)
    by_cell = pieces.rows.groupBy(
        F.shiftrightunsigned("key", piece_filter.shift).alias("cell")
    )
    cells = by_cell.agg(
        F.expr("bit_or(shiftleft(1L, int(key & 63))) AS bits")
    ).toArrow()
    piece_filter.cells[cells["cell"].to_numpy()] = (
        cells["bits"].to_numpy().view(np.uint64)
    )

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                for text_idx, _, keys in piece_filter.hits(
                    *hash_words(batch["text"][row_slice])
                ):
                    digests = batch["digest"][row_slice].take(text_idx)
                    yield pa.record_batch(
                        {"digest": digests, "key": keys.view(np.int64)}
                    )

    hits = scratch.stage(
        map_batches(texts, probe_filter, "digest binary, key long").distinct()
    ).rows
    piece_matches = join_salted(hits, pieces.rows, "key", "digest", scratch)
    return scratch.stage(piece_matches.select("digest", "item").distinct())


def _verify_candidates(
    texts: DataFrame,
    items: DataFrame,
    candidates: StagedTable,
    num_buckets: int,
    indexer: Indexer,
    scratch: ScratchSpace,
) -> DataFrame:
    """Verify each text's candidates one hash bucket at a time and return ``(digest, matches)``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(batch["bytes"].to_numpy(), SLICE_BYTES):
                item_batch = pa.RecordBatch.from_struct_array(
                    batch["items"][row_slice].flatten()
                )
                item_batch = item_batch.take(
                    np.unique(item_batch["item"].to_numpy(), return_index=True)[1]
                )
                text_idx, item_idx, edits = indexer(item_batch["text"]).search(
                    batch["text"][row_slice]
                )
                match_batch = item_batch.select(["item", "item_id"]).take(item_idx)
                match_batch = match_batch.append_column(
                    "digest", batch["digest"][row_slice].take(text_idx)
                )
                yield match_batch.append_column("edits", pa.array(edits))

    candidate_items = join_salted(candidates.rows, items, "item", "digest", scratch)
    item_buckets = candidate_items.groupBy(
        "digest", F.pmod(F.xxhash64("item"), F.lit(num_buckets))
    ).agg(
        F.expr("collect_list(struct(item, item_id, text)) AS items"),
        F.expr("sum(octet_length(text)) AS bytes"),
    )
    candidate_texts = narrow_to_batch(
        texts, candidates.rows, "digest", candidates.count
    ).distinct()
    joined_df = item_buckets.join(candidate_texts, "digest").selectExpr(
        "digest", "text", "items", "bytes + octet_length(text) AS bytes"
    )
    matches_df = map_batches(
        joined_df, verify, "item long, item_id long, digest binary, edits int"
    )
    matches = F.expr("sort_array(collect_list(struct(edits, item_id))) AS matches")
    return matches_df.distinct().groupBy("digest").agg(matches)
