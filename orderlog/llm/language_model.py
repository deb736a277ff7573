"""Score texts with a corpus-wide n-gram language model, evaluated as a weighted backoff automaton.

Each context seen in training is a state, with an arc for each token observed after it and a failure
arc to the next shorter context. N-grams are not pruned, so the automaton grows with the corpus and
is never fully materialized: each block of documents fetches the counts for its own n-grams, then
builds and traverses only the reachable part of the automaton.

Smoothing uses Witten-Bell-style interpolation. For a context h with count c(h), P(w | h) is
``(c(h w) + s * P(w | shorter h)) / (c(h) + s)``. The backoff weight s grows as a power of c(h),
as the number of distinct continuations does. Unigrams use add-0.1 smoothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlog.llm.arrays import distinct, ngram_hashes, segment_sums
from orderlog.llm.count_exchange import (
    COHORT_BLOCKS,
    REQUEST_SCHEMA,
    ExchangeLevel,
    process_requests,
    build_requests,
    decode_responses,
)
from orderlog.llm.frames import readable, text_slices
from orderlog.llm.words import TokenizedTexts, split_words

ADDITIVE_SMOOTHING = 0.1
BACKOFF_SCALE, BACKOFF_POWER = 8.0, 0.75
BLOCK_BYTES, ROW_BYTES = 4 << 20, 16
LANE_TOKENS = 128
ROOT_STATE = 0
# Words never contain whitespace, so this token cannot collide with one.
END_TOKEN = "\n"

RESULT_SCHEMA = (
    "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def score_texts(
    docs_df: DataFrame,
    train: Column,
    order: int = 2,
    block_bytes: int = BLOCK_BYTES,
    cohort_blocks: int = COHORT_BLOCKS,
) -> DataFrame:
    """Train an n-gram model of the given ``order`` on rows matching ``train`` and score every row.

    Texts are split on whitespace, ASCII-lowercased and terminated with an end token. Returns
    ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens``, and
    the log10 probability under the unigram model (``base_score``) and the full model (``score``).
    N-grams are keyed by 64-bit hashes. ``block_bytes`` and ``cohort_blocks`` (the number of blocks
    whose counts are aggregated in one task) bound task memory and do not affect the result.

    Null and empty texts yield a single end token, and long texts are not truncated. A null
    ``train`` is treated as false. Duplicate rows and rows with null ids are counted and scored.
    With no training rows every score is 0, and empty input returns an empty result.
    """
    if order < 1 or cohort_blocks < 2:
        raise ValueError("order must be at least 1 and cohort_blocks at least 2")
    input_df = docs_df.select(
        F.col("doc_id").cast("long"),
        readable("text").alias("text"),
        F.coalesce(train, F.lit(False)).alias("trained"),
    )
    train_tokens, vocab_size = _count_training_tokens(input_df)
    total_bytes = (
        input_df.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    level = ExchangeLevel(num_blocks, cohort_blocks, shards_per_block=order)

    def request_counts(block: pa.Table) -> pa.Table:
        tokens = _tokenize(block["text"].combine_chunks())
        keys, end_positions = _extract_ngrams(tokens, order)
        train_mask = np.repeat(block["trained"].to_numpy(), tokens.lengths)
        train_keys, train_counts = np.unique(
            keys[train_mask[np.concatenate(end_positions)]], return_counts=True
        )
        keys = distinct(keys)
        counts = np.zeros(len(keys), np.int64)
        counts[keys.searchsorted(train_keys)] = train_counts
        return build_requests(block["block"][0].as_py(), keys, counts, level)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        tokens = _tokenize(block["text"].combine_chunks())
        automaton = BackoffAutomaton(
            tokens, order, decode_responses(responses), train_tokens, vocab_size
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "trained": block["trained"],
                "n_tokens": tokens.lengths,
                "n_known": segment_sums(
                    automaton.knows[tokens.ids].astype(np.int64), tokens.bounds
                ),
                "train_tokens": np.full(len(block), train_tokens),
                "base_score": segment_sums(
                    automaton.root_weights[tokens.ids], tokens.bounds
                ),
                "score": segment_sums(automaton.traverse(tokens.ids), tokens.bounds),
            }
        )

    # Assign blocks by content hash so that a retried task produces identical requests.
    # Both consumers of the blocks reuse the same shuffle.
    def assign_blocks() -> DataFrame:
        return input_df.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
        )

    responses_df = process_requests(
        assign_blocks().groupBy("block").applyInArrow(request_counts, REQUEST_SCHEMA),
        level,
    )
    return (
        assign_blocks()
        .groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(score_block, RESULT_SCHEMA)
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(pc.ascii_lower(texts))
    ids = np.insert(words.ids, words.bounds[1:], len(words.vocabulary))
    return TokenizedTexts(
        [*words.vocabulary, END_TOKEN], ids, words.bounds + np.arange(len(words.bounds))
    )


def _count_training_tokens(df: DataFrame) -> tuple[int, int]:
    """Return the number of training tokens and the vocabulary size."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], 3 * BLOCK_BYTES):
                tokens = _tokenize(batch["text"][row_slice])
                keys = tokens.hashes().view(np.int64)
                yield pa.record_batch({"token": keys, "uses": np.bincount(tokens.ids)})

    counts_df = (
        df.filter("trained")
        .select("text")
        .mapInArrow(count_tokens, "token long, uses long")
    )
    num_tokens, vocab_size = counts_df.agg(
        F.sum("uses"), F.count_distinct("token")
    ).first()
    return num_tokens or 0, vocab_size


def _extract_ngrams(
    tokens: TokenizedTexts, order: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return all n-gram keys, shortest first, and the end positions for each n-gram length.

    The previous text's end token acts as the start symbol; n-grams never extend back past it.
    """
    positions = tokens.places()
    end_positions = [
        np.flatnonzero(positions >= context_len - 1).astype(np.int32)
        for context_len in range(order)
    ]
    hashes = ngram_hashes(tokens.hashes()[tokens.ids], order)
    return (
        np.concatenate([keys[ends] for keys, ends in zip(hashes, end_positions)]),
        end_positions,
    )


class BackoffAutomaton:
    """The states and arcs reachable from one block's tokens. Weights are log10 probabilities.

    The block's distinct n-grams get 1-based ids in key order, matching the order of ``counts``.
    An id identifies both a state and the arc from the n-gram's context on its last token.
    """

    def __init__(
        self,
        tokens: TokenizedTexts,
        order: int,
        counts: np.ndarray,
        train_tokens: int,
        vocab_size: int,
    ):
        self._order = order
        self._symbols = len(tokens.vocabulary)
        keys, end_positions = _extract_ngrams(tokens, order)
        remaining_ids = np.unique(keys, return_inverse=True)[1].astype(np.int32) + 1
        counts = np.concatenate([[0], counts])
        backoff_mass = BACKOFF_SCALE * np.maximum(counts, 1) ** BACKOFF_POWER
        self._failure_weights = np.log10(backoff_mass / (counts + backoff_mass))
        self._failures, targets = np.full((2, len(counts)), ROOT_STATE, np.int32)
        probs = np.ones(len(counts))
        labels = np.full(len(counts), -1)

        # Id of the longest n-gram processed so far that ends at each position.
        longest_ngram = np.full(len(tokens.ids), ROOT_STATE, np.int32)
        for length, ends in enumerate(end_positions, 1):
            ngram_ids = remaining_ids[: len(ends)]
            remaining_ids = remaining_ids[len(ends) :]
            # Out-of-vocabulary tokens keep an arc at the root so that backoff always terminates.
            ngram_positions = np.full(len(counts), -1, np.int32)
            ngram_positions[ngram_ids] = ends
            arc_ids = np.flatnonzero(
                (ngram_positions >= 0) & ((counts > 0) | (length == 1))
            )
            pos = ngram_positions[arc_ids]
            token_ids = tokens.ids[pos]
            context_ids = longest_ngram[pos - 1]
            suffix_ids = longest_ngram[pos]
            if length == 1:
                pseudocount = ADDITIVE_SMOOTHING
                total = train_tokens + ADDITIVE_SMOOTHING * (vocab_size + 1)
                unigram_ids = arc_ids[np.argsort(token_ids)]
            else:
                pseudocount = backoff_mass[context_ids] * probs[suffix_ids]
                total = (counts + backoff_mass)[context_ids]
            probs[arc_ids] = (counts[arc_ids] + pseudocount) / total
            labels[arc_ids] = context_ids.astype(np.int64) * self._symbols + token_ids
            is_extendable = (length == 1) | (token_ids != self._symbols - 1)
            is_state = (length < order) & (counts[arc_ids] > 0) & is_extendable
            targets[arc_ids] = np.where(is_state, arc_ids, targets[suffix_ids])
            self._failures[arc_ids] = suffix_ids
            longest_ngram[ends] = ngram_ids

        arcs = np.flatnonzero(labels >= 0)
        arcs = arcs[np.argsort(labels[arcs])]
        self._labels = labels[arcs]
        self._targets = targets[arcs]
        self._weights = np.log10(probs[arcs])
        self.root_weights = np.log10(probs[unigram_ids])
        self.knows = counts[unigram_ids] > 0

    def traverse(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given its preceding context.

        An end token transitions to the start state, so a block's texts form a single stream. It is
        split into lanes that advance in lockstep. The state depends only on the last ``order - 1``
        tokens, so each lane initializes its state by reading that many preceding tokens.
        """
        lane_starts = np.arange(0, len(token_ids), LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT_STATE, np.int64)
        weights = [
            self._advance(states, token_ids.take(lane_starts + step, mode="wrap"))
            for step in range(1 - self._order, LANE_TOKENS)
        ]
        return np.column_stack(weights[self._order - 1 :]).ravel()[: len(token_ids)]

    def _advance(self, states: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
        """Advance each state in place by one token, following failure arcs until an arc matches."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            lookup_keys = states[pending] * self._symbols + token_ids[pending]
            arcs = self._labels.searchsorted(lookup_keys).clip(
                max=len(self._labels) - 1
            )
            has_arc = self._labels[arcs] == lookup_keys
            matched = pending[has_arc]
            arcs = arcs[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failures[states[pending]]
        return weights
