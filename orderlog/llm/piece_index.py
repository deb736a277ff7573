"""Approximate matching of items against texts within a single task, using pigeonhole filtering.

An item allowed up to k edits is split into k + 1 pieces, so at least one piece must match exactly.
Exact piece matches are found by hashing, and the text around each candidate is verified with
Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex

from orderlog.llm.arrays import ngram_hashes, ranges
from orderlog.llm.words import fold, split_words

# A filter has between 2 ** 16 and 2 ** 22 cells of 64 bits: 32 MB at most.
MIN_FILTER_BITS, MAX_FILTER_BITS = 16, 22
ONE, LOW_SIX = np.uint64(1), np.uint64(63)

PUNCTUATION = regex.compile(r"[^\p{L}\p{M}\p{N}\n]+")
# In scripts that are written without spaces, each character counts as a word.
UNSPACED_SCRIPTS = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]")


def _normalize_words(words: str) -> str:
    return UNSPACED_SCRIPTS.sub(r" \g<0> ", PUNCTUATION.sub(" ", fold(words)))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of normalized word hashes and the boundary offsets of each text."""
    words = split_words(texts).resplit(_normalize_words)
    return words.hashes()[words.ids], words.bounds


def _hash_word_ngrams(
    words: np.ndarray, lengths: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(length, hashes)`` for the word n-grams of each requested length."""
    hashes_by_length = enumerate(ngram_hashes(words, max(lengths, default=1)), 1)
    return (
        (length, hashes) for length, hashes in hashes_by_length if length in lengths
    )


class PieceFilter:
    """Single-hash Bloom filter: a key's high bits select the cell and its low six select the bit.

    There are no false negatives, and the false positive rate grows as the filter fills.
    """

    def __init__(self, lengths: Collection[int], num_pieces: int):
        self._lengths = set(lengths)
        self.shift = 64 - min(
            max(num_pieces.bit_length() + 1, MIN_FILTER_BITS), MAX_FILTER_BITS
        )
        self.cells = np.zeros(1 << (64 - self.shift), np.uint64)

    def add(self, keys: np.ndarray) -> None:
        np.bitwise_or.at(
            self.cells, keys >> np.uint64(self.shift), ONE << (keys & LOW_SIX)
        )

    def hits(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the text indices, end offsets and keys of the candidate n-grams for each length."""
        for _, keys in _hash_word_ngrams(words, self._lengths):
            cells = self.cells.take((keys >> np.uint64(self.shift)).view(np.int64))
            candidates = np.flatnonzero(cells >> (keys & LOW_SIX) & ONE == ONE)
            yield bounds.searchsorted(candidates, "right") - 1, candidates + 1, keys[
                candidates
            ]


class PieceIndex:
    """Index of item pieces, storing their hashed ``keys``, ``lengths`` and items (``owners``)."""

    def __init__(self, items: pa.Array, edit_rate: float, min_words: int):
        self._words, self._bounds = hash_words(items)
        item_lengths = np.diff(self._bounds)
        self._budgets = (edit_rate * item_lengths).astype(np.int64)

        piece_counts = np.where(item_lengths >= min_words, self._budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(item_lengths)), piece_counts)
        piece_idx = ranges(0, piece_counts)
        ends = item_lengths[item_idx] * (piece_idx + 1) // piece_counts[item_idx]
        lengths = ends - item_lengths[item_idx] * piece_idx // piece_counts[item_idx]
        self._filter = PieceFilter(np.unique(lengths).tolist(), len(lengths))
        keys = np.zeros(len(item_idx), np.uint64)
        for length, hashes in _hash_word_ngrams(self._words, set(lengths.tolist())):
            keys[lengths == length] = hashes[
                (self._bounds[item_idx] + ends - 1)[lengths == length]
            ]
        self._filter.add(keys)

        order = np.argsort(keys)
        self.keys = keys[order]
        self.owners = item_idx[order]
        self.lengths = lengths[order]
        # Maximum number of words a match can span before and after the end of each piece.
        self._before = (ends + self._budgets[item_idx])[order]
        self._after = (item_lengths[item_idx] - ends + self._budgets[item_idx])[order]

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return matches sorted by text, as a 3 x N array of text index, item index and distance."""
        words, bounds = hash_words(texts)
        windows = defaultdict(list)
        for text_indices, ends, keys in self._filter.hits(words, bounds):
            key_starts = self.keys.searchsorted(keys)
            counts = self.keys.searchsorted(keys, "right") - key_starts
            piece_idx = ranges(key_starts, counts)
            text_indices = text_indices.repeat(counts)
            ends = ends.repeat(counts)
            starts = np.maximum(ends - self._before[piece_idx], bounds[text_indices])
            stops = np.minimum(ends + self._after[piece_idx], bounds[text_indices + 1])
            candidates = np.column_stack(
                [text_indices, self.owners[piece_idx], starts, stops]
            )
            for text_idx, item_idx, start, stop in candidates.tolist():
                windows[text_idx, item_idx].append((start, stop))

        matches = []
        for (text_idx, item_idx), spans in sorted(windows.items()):
            pattern = self._words[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ].tolist()
            distance = min(
                substring_edit_distance(pattern, words[a:b].tolist())
                for a, b in _merge_spans(spans)
            )
            if distance <= self._budgets[item_idx]:
                matches.append((text_idx, item_idx, distance))
        return np.array(matches, np.int32).reshape(-1, 3).T.copy()


def _merge_spans(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping spans so that no word is verified twice for the same item."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` (Myers, 1999).

    Each column of the DP matrix is encoded as two bit vectors of positive and negative vertical
    deltas. Python's arbitrary-precision integers allow patterns of any length.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance
