"""Encode texts as token ids, caching ids per distinct word when that gives identical results."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from orderlog.llm.arrays import from_binary, offsets, to_binary

REMEMBERED_CHUNKS = 1_000_000
CACHE_BYTES = 16 << 20
CHUNKS_PER_STRING, STRINGS_PER_CALL = 64, 16
PUNCTUATION = ".,!?;:"


class TextEncoder:
    """Encoder that produces the same ids as ``tokenizers`` with ``add_special_tokens=False``.

    A byte-level tokenizer's tokens never cross the end of a word, so texts are split there into
    chunks whose ids are cached. For any other tokenizer, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _splits_at_word_boundaries(self._tokenizer)
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._may_cut:
            return self._tokenize(texts)
        data, text_bounds = from_binary(texts)
        split_mask = _safe_split_mask(data)
        split_mask[text_bounds] = True
        splits = np.flatnonzero(split_mask)
        chunks = to_binary(data, splits).dictionary_encode()
        ids = self._look_up(chunks.dictionary).take(chunks.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[splits.searchsorted(text_bounds)],
        )

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        if len(self._chunks) > REMEMBERED_CHUNKS or self._chunks.nbytes > CACHE_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(chunks, self._chunks).fill_null(-1).to_numpy().copy()
        )
        data, bounds = from_binary(chunks)
        cache_misses = np.flatnonzero(cache_indices < 0)
        # Sort by first byte so chunks that start with a space are adjacent and can be concatenated.
        cache_misses = cache_misses[
            np.argsort(data[bounds[cache_misses]], kind="stable")
        ]
        cache_indices[cache_misses] = len(self._chunks) + np.arange(len(cache_misses))
        new_chunks = chunks.take(cache_misses)
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._ids = pa.concat_arrays([self._ids, self._tokenize_chunks(new_chunks)])
        return self._ids.take(cache_indices)

    def _tokenize_chunks(self, chunks: pa.Array) -> pa.Array:
        """Tokenize chunks concatenated at safe split points, as fewer, longer strings are faster."""
        data, bounds = from_binary(chunks)
        is_string_boundary = ~_safe_split_mask(data)[bounds]
        is_string_boundary[::CHUNKS_PER_STRING] = is_string_boundary[-1] = True
        ids, _ = self._tokenize(to_binary(data, bounds[is_string_boundary]))
        token_offsets = offsets(self._token_bytes[ids].astype(np.int64)).searchsorted(
            bounds
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        starts = range(0, len(strings), STRINGS_PER_CALL)
        batches = (strings[start : start + STRINGS_PER_CALL] for start in starts)
        encode = self._tokenizer.encode_batch_fast
        id_lists = [
            encoding.ids
            for batch in batches
            for encoding in encode(batch, add_special_tokens=False)
        ]
        lengths = np.fromiter(map(len, id_lists), np.int64)
        return np.fromiter(chain.from_iterable(id_lists), np.uint32), offsets(lengths)


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(tokenizer.model, models.BPE)
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and all(
            token.content.isascii() and not (token.lstrip or token.rstrip)
            for token in added_tokens
        )
        and all(
            set(token.content).isdisjoint(f" \n{PUNCTUATION}") for token in added_tokens
        )
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a byte-level tokenizer always starts a new token.

    These are a space or line feed after a visible character (printable ASCII, or two bytes from
    U+00C0 on), punctuation after an ASCII letter, and an ASCII letter after such a line feed.
    """
    lowercased = data | 0x20
    is_line_feed = data == 0x0A
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    mask = np.zeros(len(data) + 1, bool)
    mask[1:] = (data > 0x20) & (data < 0x7F)
    mask[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    mask[:-1] &= (data == 0x20) | is_line_feed
    mask[1:-1] |= mask[:-2] & is_line_feed[:-1] & is_letter[1:]
    for punctuation_byte in PUNCTUATION.encode():
        mask[1:-1] |= is_letter[:-1] & (data[1:] == punctuation_byte)
    return mask
