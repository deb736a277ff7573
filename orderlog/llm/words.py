"""Split batches of texts into dictionary-encoded words.

Words repeat, so string operations run once per distinct word and the rest uses integer arrays.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from orderlog.llm.arrays import offsets, ranges

Rewrite = Callable[[str], str]


@dataclass(frozen=True)
class TokenizedTexts:
    """Text ``i`` consists of the ``vocabulary`` entries ``ids[bounds[i]:bounds[i + 1]]``."""

    vocabulary: list[str]
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def places(self) -> np.ndarray:
        """Return each word's zero-based position in its text."""
        return ranges(0, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across batches."""
        digests = map(xxhash.xxh3_64_intdigest, map(str.encode, self.vocabulary))
        return np.fromiter(digests, np.uint64, len(self.vocabulary))

    def mapped(self, rewrite: Rewrite) -> TokenizedTexts:
        """Transform each word. ``rewrite`` takes one word per line and must preserve the lines."""
        encoded = self._rewritten(rewrite).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return TokenizedTexts(
            vocabulary, encoded.indices.to_numpy()[self.ids], self.bounds
        )

    def resplit(self, rewrite: Rewrite) -> TokenizedTexts:
        """Like ``mapped``, but split the output again, so each word yields zero or more words."""
        parts = split_words(self._rewritten(rewrite))
        counts = parts.lengths[self.ids]
        ids = parts.ids[ranges(parts.bounds[self.ids], counts)]
        return TokenizedTexts(parts.vocabulary, ids, offsets(counts)[self.bounds])

    def _rewritten(self, rewrite: Rewrite) -> pa.Array:
        lines = (
            rewrite("\n".join(self.vocabulary)).split("\n") if self.vocabulary else []
        )
        return pa.array(lines, pa.large_string())


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    ids = encoded.indices.to_numpy()
    bounds = offsets(pc.list_value_length(word_lists).to_numpy())
    if "" in vocabulary:
        empty_id = vocabulary.index("")
        empty_indices = np.flatnonzero(ids == empty_id)
        ids = np.delete(ids - (ids > empty_id), empty_indices)
        bounds = bounds - empty_indices.searchsorted(bounds)
        del vocabulary[empty_id]
    return TokenizedTexts(vocabulary, ids, bounds)


def fold(text: str) -> str:
    """Case-fold the text and normalize it to Unicode NFC."""
    return unicodedata.normalize("NFC", text.casefold())
