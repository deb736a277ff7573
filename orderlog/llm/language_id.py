"""Language identification with span-level labels for mixed-language text.

A word's script determines its candidate languages, and each candidate is scored from character
n-grams. Viterbi decoding then finds the best label sequence, with a penalty per language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlog.llm.arrays import (
    code_points,
    mix64,
    ngram_hashes,
    offsets,
    ranges,
    run_start_mask,
    segment_sums,
)
from orderlog.llm.frames import (
    SLICE_BYTES,
    map_batches,
    map_texts,
    readable,
    text_slices,
)
from orderlog.llm.words import TokenizedTexts, fold, split_words

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
SEGMENT_WORDS = 64
NGRAM_ORDER, NGRAM_BITS = 4, 17
NGRAM_BUCKETS = 1 << NGRAM_BITS
MAX_LANGUAGES = 256

# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.01
EXCLUDED_LOG_PROB = -1e4
# Interpolation weight of the pooled distribution in each language's n-gram distribution.
SMOOTHING = 0.01

# The main Unicode ranges of each script. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}
NUM_SCRIPTS = len(SCRIPT_RANGES) + 1

NOT_LETTERS = regex.compile(
    r"[^\p{L}\p{M}\n][^\p{L}\n]*|^\p{M}[^\p{L}\n]*", regex.MULTILINE
)
RESULT_SCHEMA = "lang string, score double, spans array<struct<lang: string, start: long, words: long>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Hashed n-gram log-probabilities, scripts and log prior for each language."""

    languages: list[str]
    ngram_scores: np.ndarray
    uses_script: np.ndarray
    priors: np.ndarray

    def word_scores(self, vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a language-by-word score matrix and a mask of words with a candidate language.

        Words with no letters, or in a script that no language uses, score 0 for every language.
        """
        buckets, bounds, scripts = _extract_word_features(vocabulary)
        candidates = self.uses_script.take(scripts, axis=1) & (np.diff(bounds) > 2)
        has_candidate = candidates.any(axis=0)
        scores = np.where(
            has_candidate & ~candidates, np.float32(EXCLUDED_LOG_PROB), np.float32(0)
        )
        for lang_id in np.flatnonzero(candidates.any(axis=1)):
            char_scores = self.ngram_scores[lang_id].take(buckets).mean(axis=0)
            scores[lang_id] += segment_sums(char_scores, bounds) * has_candidate
        return scores, has_candidate


def fit_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Fit profiles from n-gram and script counts in ``docs (text, lang)``, skipping null ``lang``.

    Each profile has a fixed size; more than MAX_LANGUAGES languages raises ``ValueError``.
    Duplicate rows are counted each time, and null texts contribute nothing.
    """
    labelled_df = docs.select(readable("text").alias("text"), "lang").filter(
        "lang IS NOT NULL"
    )
    lang_rows = labelled_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(row.lang for row in lang_rows)

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(NGRAM_BUCKETS + NUM_SCRIPTS))
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in text_slices(texts, SLICE_BYTES):
                    totals[languages.index(lang.as_py())] += _count_features(
                        texts[chunk]
                    )
        for lang_id, counts in totals.items():
            feature_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": lang_id * len(counts) + feature_ids,
                    "count": counts[feature_ids],
                }
            )

    partial_counts_df = map_batches(
        labelled_df, count_partition_features, "cell long, count double"
    )
    table = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((max(len(languages), 1), NGRAM_BUCKETS + NUM_SCRIPTS))
    counts.flat[table["cell"].to_numpy()] = table["count"].to_numpy()
    ngram_counts = counts[:, :NGRAM_BUCKETS]
    script_counts = counts[:, NGRAM_BUCKETS:]

    lang_probs = ngram_counts / np.maximum(ngram_counts.sum(axis=1, keepdims=True), 1)
    pooled_probs = (ngram_counts.sum(axis=0) + 1) / (ngram_counts.sum() + NGRAM_BUCKETS)
    scores = np.log((1 - SMOOTHING) * lang_probs / pooled_probs + SMOOTHING).astype(
        np.float32
    )
    word_counts = script_counts.sum(axis=1) + 1
    return LanguageProfiles(
        languages or [UNDETERMINED],
        np.pad(scores, ((0, 0), (0, 1))),
        script_counts >= MIN_SCRIPT_SHARE * word_counts[:, None],
        np.log(word_counts / word_counts.sum()),
    )


def identify_language(
    text: Column, profiles: LanguageProfiles, switch_penalty: float = SWITCH_PENALTY
) -> Column:
    """Return a struct of ``lang``, ``score`` and ``spans (lang, start, words)`` for each text.

    Spans are measured in whitespace-separated words, indexed from 0. ``lang`` is the language
    assigned to the most letters, with ties broken alphabetically. ``score`` is its fraction of the
    letters multiplied by the posterior probability that those letters are in that language.

    Null texts and texts without letters return ``und`` with score 0 and no spans, as do all texts
    if the profiles are empty. A text entirely in unknown scripts gets the most common language and
    score 0. Long texts are not truncated. The result does not depend on any other row or column.
    """
    limit = SLICE_BYTES // max(1, len(profiles.languages) // 16)
    return map_texts(
        text,
        lambda texts: _identify_batch(texts, profiles, switch_penalty),
        RESULT_SCHEMA,
        limit,
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts).mapped(lambda words: fold(NOT_LETTERS.sub("", words)))


def _extract_word_features(
    vocabulary: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram buckets by order and position, the word offsets, and each word's script.

    Words are padded with a space on each side. An n-gram that would start before its word is
    assigned to the padding bucket at index NGRAM_BUCKETS.
    """
    chars = code_points(f" {'  '.join(vocabulary)} " if vocabulary else "")
    padded_lengths = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary)) + 2
    bounds = offsets(padded_lengths)
    positions = ranges(0, padded_lengths)
    buckets = np.empty((NGRAM_ORDER, len(chars)), np.int32)
    for lookback, hashes in enumerate(
        ngram_hashes(mix64(chars.astype(np.uint64)), NGRAM_ORDER)
    ):
        buckets[lookback] = np.where(
            positions >= lookback, hashes >> np.uint64(64 - NGRAM_BITS), NGRAM_BUCKETS
        )

    first_chars = chars[bounds[:-1] + 1]
    scripts = np.full(len(vocabulary), NUM_SCRIPTS - 1)
    for script_id, unicode_ranges in enumerate(SCRIPT_RANGES.values()):
        for low, high in unicode_ranges:
            scripts[(first_chars >= low) & (first_chars <= high)] = script_id
    return buckets, bounds, scripts


def _count_features(texts: pa.Array) -> np.ndarray:
    """Return the count for each n-gram bucket, followed by the word count for each script."""
    words = _tokenize(texts)
    buckets, bounds, scripts = _extract_word_features(words.vocabulary)
    word_counts = np.bincount(words.ids, minlength=len(scripts)) * (np.diff(bounds) > 2)
    weights = np.repeat(word_counts.astype(float), np.diff(bounds))
    ngram_counts = sum(
        np.bincount(order_buckets, weights, NGRAM_BUCKETS + 1)
        for order_buckets in buckets
    )
    return np.concatenate(
        [ngram_counts[:NGRAM_BUCKETS], np.bincount(scripts, word_counts, NUM_SCRIPTS)]
    )


def split_independent_segments(
    words: TokenizedTexts, scores: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of word segments that can be decoded independently.

    If a word's top language leads by more than twice the switch penalty, every optimal path
    assigns it that language. Texts are split at these anchor words, about SEGMENT_WORDS apart,
    and the anchor belongs to both adjacent segments.
    """
    num_candidates = (scores >= scores.max(axis=0) - 2 * penalty).sum(axis=0)
    anchors = np.flatnonzero((num_candidates == 1)[words.ids])
    positions = anchors - words.bounds[words.bounds.searchsorted(anchors, "right") - 1]
    split_points = anchors[
        run_start_mask(anchors - positions % SEGMENT_WORDS)
        & (positions >= SEGMENT_WORDS)
    ]
    starts = np.sort(np.concatenate([words.bounds[:-1], split_points]))
    return (
        starts,
        np.sort(np.concatenate([words.bounds[1:], split_points + 1])) - starts,
    )


def viterbi(
    words: TokenizedTexts, scores: np.ndarray, priors: np.ndarray, penalty: float
) -> np.ndarray:
    """Decode the best language for each word, given ``scores`` by language and vocabulary entry.

    Segments from all texts are decoded together, one word per step. They are sorted longest first,
    so the active segments always form a prefix. The switch penalty is constant, so a path either
    keeps its language or switches from the best path of the previous step.
    """
    starts, lengths = split_independent_segments(words, scores, penalty)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    active_counts = (-lengths).searchsorted(-np.arange(lengths.max(initial=0))).tolist()
    path_scores = np.repeat(priors[:, None], len(order), axis=1)
    backpointers = []
    for step, num_active in enumerate(active_counts):
        active_scores = path_scores[:, :num_active]
        switch_scores = active_scores.max(axis=0) - penalty
        backpointers.append(
            (active_scores < switch_scores, active_scores.argmax(axis=0))
        )
        np.maximum(active_scores, switch_scores, out=active_scores)
        active_scores += scores.take(words.ids.take(starts[:num_active] + step), axis=1)

    labels = np.zeros(len(words.ids), np.int64)
    current_labels = path_scores.argmax(axis=0)
    segment_ids = np.arange(len(order))
    for step in reversed(range(len(active_counts))):
        num_active, (switched, best_prev_labels) = (
            active_counts[step],
            backpointers.pop(),
        )
        active_labels = current_labels[:num_active]
        labels[starts[:num_active] + step] = active_labels
        np.copyto(
            active_labels,
            best_prev_labels,
            where=switched[active_labels, segment_ids[:num_active]],
        )
    return labels


def _identify_batch(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float
) -> pa.Array:
    words = _tokenize(texts)
    num_langs = len(profiles.languages)
    scores, has_candidate = profiles.word_scores(words.vocabulary)
    labels = viterbi(words, scores, profiles.priors, penalty)
    text_ids = words.owners()

    word_lengths = np.fromiter(
        map(len, words.vocabulary), np.int64, len(has_candidate)
    )[words.ids]
    letter_counts = np.bincount(
        text_ids * num_langs + labels,
        word_lengths * has_candidate[words.ids],
        len(texts) * num_langs,
    )
    letter_counts = letter_counts.reshape(-1, num_langs)
    total_letters = segment_sums(word_lengths, words.bounds)
    top_langs = np.where(
        letter_counts.any(axis=1),
        letter_counts.argmax(axis=1),
        profiles.priors.argmax(),
    )

    is_top_lang = labels == top_langs[text_ids]
    rows = np.arange(len(texts))
    logits = np.column_stack(
        [
            segment_sums(row.take(words.ids) * is_top_lang, words.bounds)
            for row in scores
        ]
    )
    logits = logits + profiles.priors
    posterior = np.exp(logits[rows, top_langs] - np.logaddexp.reduce(logits, axis=1))
    score = posterior * letter_counts[rows, top_langs] / np.maximum(total_letters, 1)

    lang_names = pa.array([*profiles.languages, UNDETERMINED])
    span_starts = np.flatnonzero(run_start_mask(text_ids * num_langs + labels))
    span_lengths = np.diff(span_starts, append=len(labels))
    is_valid_span = (total_letters > 0)[
        text_ids[span_starts]
    ] & profiles.uses_script.any()
    span_starts = span_starts[is_valid_span]
    span_lengths = span_lengths[is_valid_span]
    spans = pa.StructArray.from_arrays(
        [
            lang_names.take(labels[span_starts]),
            span_starts - words.bounds[text_ids[span_starts]],
            span_lengths,
        ],
        ["lang", "start", "words"],
    )
    spans = pa.ListArray.from_arrays(
        span_starts.searchsorted(words.bounds).astype(np.int32), spans
    )
    lang = lang_names.take(np.where(total_letters > 0, top_langs, num_langs))
    return pa.StructArray.from_arrays([lang, score, spans], ["lang", "score", "spans"])
