"""Fuzzy lexicon lookup that intersects each word's Levenshtein automaton with a trie of terms."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np

from orderlog.llm.arrays import code_points, offsets, ranges

# A word's automaton has one state per letter, and all of them must fit into 64 bits.
MAX_TERM_LETTERS = 60
MAX_EDITS = 2
# Maximum number of (word, node) pairs, or letter position masks, held in memory at a time.
FRONTIER_LIMIT = 1 << 19
NO_TERM = -1
# A term with this suffix is a stem: it matches any word that starts with it.
STEM = "-"
ONE, ALL_BITS = np.uint64(1), ~np.uint64(0)


def allowed_edits(term: str) -> int:
    """Return the term's maximum edit distance, lower for short terms to limit false positives."""
    length = len(term.removesuffix(STEM))
    return 0 if length < 5 else 1 if length < 9 else MAX_EDITS


def _letter_bitmasks(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode each word's set of letters as a 64-bit mask. Letters that share a bit count as one."""
    return np.bitwise_or.reduceat(
        ONE << (letters % 64).astype(np.uint64), offsets(lengths)[:-1]
    )


class LexiconTrie:
    """Array-backed trie of terms. Nodes are numbered in level order, so siblings are adjacent."""

    def __init__(self, terms: Sequence[str]):
        self.is_stem = np.array([term.endswith(STEM) for term in terms], bool)
        terms = [term.removesuffix(STEM) for term in terms]
        if not all(0 < len(term) <= MAX_TERM_LETTERS for term in terms):
            raise ValueError(f"a term has 1 to {MAX_TERM_LETTERS} characters")
        prefixes = {term[:end] for term in terms for end in range(1, len(term) + 1)}
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        nodes = {
            prefix: node_id for node_id, prefix in enumerate(["", *sorted_prefixes])
        }
        parents = np.array([nodes[prefix[:-1]] for prefix in sorted_prefixes], np.int64)
        self._children = np.bincount(parents, minlength=len(nodes))
        self._first_child = offsets(self._children) + 1
        last_letters = code_points(
            "\0" + "".join(prefix[-1] for prefix in sorted_prefixes)
        )
        self._alphabet, self._letter = np.unique(last_letters, return_inverse=True)

        self._term = np.full(len(nodes), NO_TERM)
        self._term_edits = np.array([allowed_edits(term) for term in terms], np.int64)
        self._edits_below = np.zeros(len(nodes), np.int64)
        self._shared_letters = np.full(len(nodes), ALL_BITS)
        letter_masks = _letter_bitmasks(
            code_points("".join(terms)), np.fromiter(map(len, terms), np.int64)
        )
        for term_id, term in enumerate(terms):
            if self._term[nodes[term]] == NO_TERM or self.is_stem[term_id]:
                self._term[nodes[term]] = term_id
            path = [nodes[term[:end]] for end in range(len(term) + 1)]
            self._edits_below[path] = np.maximum(
                self._edits_below[path], allowed_edits(term)
            )
            self._shared_letters[path] &= letter_masks[term_id]
        self._shortest = min(
            (len(term) - allowed_edits(term) for term in terms), default=1
        )
        self._longest = max(
            (len(term) + allowed_edits(term) for term in terms), default=0
        )
        self._width = max(len(self._alphabet), *Counter(map(len, nodes)).values())

    def nearest(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and edit distance of the closest term for each word.

        The index is NO_TERM if no term is within its allowed edits. A stem is compared with the
        word's closest prefix and overrides a whole-word term with the same spelling. Ties go to
        the term listed first.
        """
        term_ids = np.full(len(words), NO_TERM)
        edits = np.zeros(len(words), np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        within_max_length = (lengths <= self._longest) | self.is_stem.any()
        eligible = np.flatnonzero((lengths >= self._shortest) & within_max_length)
        # One letter past the longest possible match rules out whole-word terms, so truncate there.
        max_letters = self._longest + 1
        batch_size = max(1, FRONTIER_LIMIT // self._width)
        for start in range(0, len(eligible), batch_size):
            batch = eligible[start : start + batch_size]
            letters = code_points(
                "".join([words[word_id][:max_letters] for word_id in batch.tolist()])
            )
            best = self._walk(letters, lengths[batch].clip(max=max_letters))
            best_edits, best_term_ids = np.divmod(best, len(self._term))
            is_match = best_edits <= MAX_EDITS
            term_ids[batch[is_match]], edits[batch[is_match]] = (
                best_term_ids[is_match],
                best_edits[is_match],
            )
        return term_ids, edits

    def _walk(self, letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run all automata over the trie and return each word's minimum ``edits * nodes + term``.

        Bit i of ``states[e]`` is set if the path to a node is within e edits of the word's first
        i letters. A branch is pruned once no state within its terms' edit limit remains. It is
        skipped if the letters common to its terms but missing from the word exceed that limit.
        """
        word_ids = np.arange(len(lengths))
        letter_ids = self._alphabet.searchsorted(letters).clip(
            max=len(self._alphabet) - 1
        )
        bits = (ONE << ranges(1, lengths).astype(np.uint64)) * (
            self._alphabet[letter_ids] == letters
        )
        position_masks = np.zeros((len(word_ids), len(self._alphabet)), np.uint64)
        np.add.at(
            position_masks.ravel(),
            np.repeat(word_ids, lengths) * len(self._alphabet) + letter_ids,
            bits,
        )
        accepting = ONE << lengths.astype(np.uint64)
        absent_letters = ~_letter_bitmasks(letters, lengths)

        best = np.full(len(word_ids), (MAX_EDITS + 1) * len(self._term))
        node_ids = np.zeros(len(word_ids), np.int64)
        states = [
            np.full(len(word_ids), (2 << edits) - 1, np.uint64)
            for edits in range(MAX_EDITS + 1)
        ]
        while len(word_ids):
            fanout = self._children[node_ids]
            parent_idx, node_ids = np.repeat(np.arange(len(fanout)), fanout), ranges(
                self._first_child[node_ids], fanout
            )
            num_missing = np.bitwise_count(
                self._shared_letters[node_ids] & absent_letters[word_ids][parent_idx]
            )
            candidates = np.flatnonzero(num_missing <= self._edits_below[node_ids])
            parent_idx, node_ids = parent_idx[candidates], node_ids[candidates]
            word_ids, prev_states = word_ids[parent_idx], [
                row[parent_idx] for row in states
            ]
            match_mask = position_masks[word_ids, self._letter[node_ids]]
            states = [prev_states[0] << ONE & match_mask]
            for fewer_edits, same_edits in zip(prev_states, prev_states[1:]):
                states.append(
                    same_edits << ONE & match_mask
                    | fewer_edits
                    | (fewer_edits | states[-1]) << ONE
                )

            terminals = np.flatnonzero(self._term[node_ids] != NO_TERM)
            term_ids = self._term[node_ids[terminals]]
            accept_mask = np.where(
                self.is_stem[term_ids], ALL_BITS, accepting[word_ids[terminals]]
            )
            edits = sum(row[terminals] & accept_mask == 0 for row in states)
            is_match = edits <= self._term_edits[term_ids]
            np.minimum.at(
                best,
                word_ids[terminals[is_match]],
                (edits * len(self._term) + term_ids)[is_match],
            )

            active = np.flatnonzero(
                sum(row == 0 for row in states) <= self._edits_below[node_ids]
            )
            word_ids, node_ids, states = (
                word_ids[active],
                node_ids[active],
                [row[active] for row in states],
            )
        return best
