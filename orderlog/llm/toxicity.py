"""Toxicity scoring with a lexicon of abusive terms, fuzzy matching and context windows.

The lexicon is learned from all labelled documents and may be seeded. Its terms are whole words
and stems such as "idiot-", which cover inflections and compounds. A hit is a word that matches a
term exactly or within a small edit distance. Each hit is scored as quotation or abuse from its
context window, and a logistic model converts a document's hits into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlog.llm.arrays import distinct
from orderlog.llm.frames import (
    bounded_sample,
    join_groups,
    map_batches,
    map_texts,
    text_slices,
    with_labels,
)
from orderlog.llm.fuzzy_lexicon import MAX_TERM_LETTERS, NO_TERM, STEM, LexiconTrie
from orderlog.llm.logistic import fit_logistic, sigmoid
from orderlog.llm.words import TokenizedTexts, fold, split_words
from orderlog.storage.scratch import ScratchSpace, StagedTable

LEXICON_TERMS, LOOKALIKE_WORDS = 20_000, 200_000
SAMPLE_ROWS, SAMPLE_BYTES = 20_000, 64 << 20

# Priors: the odds that a word is abusive, and the fraction of such a word's uses that are toxic.
TERM_ODDS, TERM_PRECISION = 1e-3, 0.95
MIN_TERM_WEIGHT = 0.05
# A term must rank in the top N candidates, by log-odds, of at least one toxic document.
EXPLANATORY_TERM_COUNT = 3
# Each such document lets at most this many of the term's toxic documents count as evidence.
CREDITED_TERMS_PER_DOCUMENT = 4
STEM_LENGTHS = range(3, 11)

CONTEXT_WINDOW = 6
OPENING, CLOSING = "“", "”"
# Context cues for reported speech or discussion of a word, and for direct address.
REPORTED_SPEECH_WORDS = frozenset(
    "called phrase quote quoted reported said says slur term word writes wrote "
    "genannt sagte schrieb wort dijo escribió llamó palabra dit écrit mot terme".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dein deine bist tú eres usted toi vous".split()
)
# The baseline log-odds that a hit is abuse, and the adjustment for each cue in its context window.
ABUSE_ODDS = 2.0
QUOTED = -5.0
REPORTED = -2.0
ADDRESSED = 1.5
ACCOMPANIED = 1.0
# Prior coefficients for the document features, which dominate when there are few labels.
DEFAULT_CALIBRATION = (-4.0, 4.0, 4.0, 0.0)

OPENING_QUOTE = regex.compile(r"""^[(\[]*["'“‘„«](?=.)|^[“«]$""", regex.MULTILINE)
CLOSING_QUOTE = regex.compile(
    r"""(?<=.)(?:["”“»]|(?<!s)['’])(?=[^\w\n]*$)|^[”»]""", regex.MULTILINE
)
# Symbols that substitute for letters, as in "st*pid", are not separators when inside a word.
SEPARATORS = regex.compile(
    r"[^\w\n*@$!]+[*@$!]*|[*@$!]+(?![\w*@$!])|^[*@$!]+", regex.MULTILINE
)

RESULT_SCHEMA = (
    "score double, "
    "hits array<struct<word: string, term: string, edits: long, place: long, abuse: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with exact and fuzzy match weights, and an allowlist of harmless lookalikes."""

    terms: list[str]
    trie: LexiconTrie
    exact_weights: np.ndarray
    misspelt_weights: np.ndarray
    lookalikes: frozenset[str]
    link: Sequence[float] = DEFAULT_CALIBRATION

    def examine(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's features (intercept, total evidence, max evidence, length) and hits."""
        words = _tokenize(texts)
        term_ids, edits = self.trie.nearest(words.vocabulary)
        for word_id in np.flatnonzero(term_ids != NO_TERM).tolist():
            if words.vocabulary[word_id] in self.lookalikes:
                term_ids[word_id] = NO_TERM
        hits = np.flatnonzero((term_ids != NO_TERM)[words.ids])
        text_indices = words.bounds.searchsorted(hits, "right") - 1
        word_ids = words.ids[hits]
        abuse_probs = _abuse_in_context(words, term_ids != NO_TERM, hits, text_indices)
        hit_terms = term_ids[word_ids]
        is_fuzzy = edits[word_ids] > 0
        evidence = abuse_probs * np.where(
            is_fuzzy, self.misspelt_weights[hit_terms], self.exact_weights[hit_terms]
        )

        max_evidence = np.zeros(len(texts))
        np.maximum.at(max_evidence, text_indices, evidence)
        total_evidence = np.bincount(text_indices, evidence, len(texts))
        features = [
            np.ones(len(texts)),
            np.log1p(total_evidence),
            max_evidence,
            np.log1p(words.lengths / 100),
        ]
        hit_fields = {
            "word": pa.array(
                [words.vocabulary[word_id] for word_id in word_ids.tolist()],
                pa.string(),
            ),
            "term": pa.array(self.terms, pa.string()).take(hit_terms),
            "edits": edits[word_ids],
            "place": hits - words.bounds[text_indices],
            "abuse": abuse_probs,
        }
        hit_structs = pa.StructArray.from_arrays(
            list(hit_fields.values()), list(hit_fields)
        )
        bounds = hits.searchsorted(words.bounds).astype(np.int32)
        return np.column_stack(features), pa.ListArray.from_arrays(bounds, hit_structs)

    def assess(self, texts: pa.Array) -> pa.Array:
        features, hits = self.examine(texts)
        return pa.StructArray.from_arrays(
            [sigmoid(features @ self.link), hits], ["score", "hits"]
        )


def assess_toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return a struct of ``score`` (0 to 1) and ``hits (word, term, edits, place, abuse)`` per text.

    Null and empty texts have no hits and score like any short text without hits. Long texts are
    not truncated. The result does not depend on any other row or column.
    """
    return map_texts(text, model.assess, RESULT_SCHEMA)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Iterable[str] = (),
    lexicon_terms: int = LEXICON_TERMS,
    lookalike_words: int = LOOKALIKE_WORDS,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a model on the documents that ``labels (doc_id, label)`` marks 1 (toxic) or 0 (clean).

    Words are counted over all labelled documents, deduplicated by text and label.
    The model contains ``seed_terms``, every learned term and the ``lookalike_words`` most frequent
    harmless lookalikes. Learning more than ``lexicon_terms`` terms raises a ValueError.
    The four logistic coefficients are fitted on at most ``sample_rows`` rows and ``sample_bytes``
    of text. Null ids and labels are ignored. Without toxic examples, only seed terms are matched.
    A seed that ends in a hyphen is treated as a stem.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        examples = _deduplicate_examples(with_labels(docs, labels, scratch), scratch)
        word_counts = _aggregate_word_counts(examples, scratch)
        weights = _learn_terms(word_counts, examples, lexicon_terms, scratch)
        weights |= dict.fromkeys(map(fold, seed_terms), 1.0)
        trie = LexiconTrie(list(weights))
        exact_weights = np.array(list(weights.values()))
        fuzzy_precision, lookalikes = _learn_spelling_variants(
            word_counts.rows, trie, lookalike_words, scratch
        )
        model = ToxicityModel(
            list(weights),
            trie,
            exact_weights,
            exact_weights * fuzzy_precision,
            lookalikes,
        )
        return _calibrate(model, bounded_sample(examples, sample_rows, sample_bytes))


def _deduplicate_examples(examples: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Deduplicate by text and label, keeping the smallest id and adding a unique ``example`` id.

    Duplicates add no evidence, but would bias the toxic base rate that terms are scored against.
    Partial aggregation runs before the shuffle, so duplicate groups can be of any size.
    """
    deduplicated = examples.groupBy("text", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    return scratch.stage(
        deduplicated.withColumn("example", F.monotonically_increasing_id())
    ).rows


def _calibrate(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(model.examine(texts)[0].tolist(), pa.list_(pa.float64()))

    features = map_texts(F.col("text"), extract_features, "array<double>").alias(
        "features"
    )
    table = sample.select("draw", "label", features).toArrow().sort_by("draw")
    design_matrix = np.array(table["features"].to_pylist()).reshape(
        -1, len(DEFAULT_CALIBRATION)
    )
    coefficients = fit_logistic(
        design_matrix, table["label"].to_numpy(), DEFAULT_CALIBRATION, pull=0.3
    )
    return replace(model, link=coefficients)


def _normalize_words(words: str) -> str:
    """Case-fold words and strip punctuation, keeping quotation marks as separate tokens."""
    # Case-folded text has no capitals, so "O" and "C" are safe placeholders for the quotes.
    marked = CLOSING_QUOTE.sub(" C ", OPENING_QUOTE.sub(" O ", fold(words)))
    return SEPARATORS.sub(" ", marked).replace("O", OPENING).replace("C", CLOSING)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts).resplit(_normalize_words)


def _abuse_in_context(
    words: TokenizedTexts,
    is_hit: np.ndarray,
    hits: np.ndarray,
    text_indices: np.ndarray,
) -> np.ndarray:
    """Estimate each hit's abuse probability from the ``CONTEXT_WINDOW`` words on either side."""
    distances = np.arange(1, CONTEXT_WINDOW + 1)
    positions = hits[:, None] + np.concatenate([-distances, distances])
    in_bounds = (positions >= words.bounds[text_indices, None]) & (
        positions < words.bounds[text_indices + 1, None]
    )
    context_ids = words.ids.take(positions, mode="clip")

    def match_cues(cues: Iterable[str]) -> np.ndarray:
        is_cue = np.zeros(len(words.vocabulary), bool)
        is_cue[
            [word_id for word_id in distinct_ids if words.vocabulary[word_id] in cues]
        ] = True
        return is_cue[context_ids] & in_bounds

    def find_first(matches: np.ndarray) -> np.ndarray:
        return np.where(matches.any(axis=1), matches.argmax(axis=1), CONTEXT_WINDOW)

    distinct_ids = distinct(context_ids.ravel()).tolist()
    opening = match_cues({OPENING})
    closing = match_cues({CLOSING})
    opens_before = find_first(opening[:, :CONTEXT_WINDOW]) < find_first(
        closing[:, :CONTEXT_WINDOW]
    )
    closes_after = find_first(closing[:, CONTEXT_WINDOW:]) < find_first(
        opening[:, CONTEXT_WINDOW:]
    )
    is_quoted = opens_before | closes_after
    return sigmoid(
        ABUSE_ODDS
        + QUOTED * is_quoted
        + REPORTED * match_cues(REPORTED_SPEECH_WORDS).any(axis=1)
        + ADDRESSED * (match_cues(SECOND_PERSON_WORDS).any(axis=1) & ~is_quoted)
        + ACCOMPANIED * (is_hit[context_ids] & in_bounds).any(axis=1)
    )


def _aggregate_word_counts(examples: DataFrame, scratch: ScratchSpace) -> StagedTable:
    """Stage each word's ``clean`` and ``toxic`` document counts, with totals as observed metrics."""
    texts = examples.select("text", "label")
    partial_counts = map_batches(
        texts, _count_words, "word string, clean long, toxic long"
    )
    totals = {"clean": F.sum("clean"), "toxic": F.sum("toxic")}
    word_counts = partial_counts.groupBy("word").agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return scratch.stage(word_counts, **totals)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            words = _tokenize(batch["text"][row_slice])
            vocab_size = len(words.vocabulary)
            text_indices, word_ids = np.divmod(
                distinct(words.owners() * vocab_size + words.ids), vocab_size
            )
            word_label_keys = (
                2 * word_ids + batch["label"][row_slice].to_numpy()[text_indices]
            )
            clean, toxic = (
                np.bincount(word_label_keys, minlength=2 * vocab_size).reshape(-1, 2).T
            )
            word_array = pa.array(words.vocabulary, pa.string())
            yield pa.record_batch({"word": word_array, "clean": clean, "toxic": toxic})


def _learn_terms(
    word_counts: StagedTable, examples: DataFrame, limit: int, scratch: ScratchSpace
) -> dict[str, float]:
    """Map terms to the probability that they are abusive, ordered by unadjusted log-odds, descending.

    Every rare word in a toxic text with near-duplicates looks abusive, but only co-occurs with
    stronger terms. A term is therefore kept only if it is top-ranked in some toxic document.
    """
    toxic_total = word_counts.observed["toxic"]
    clean_total = word_counts.observed["clean"]
    if not toxic_total or not clean_total:
        return {}
    base_rate = toxic_total / (toxic_total + clean_total)
    log_odds = (
        math.log(TERM_ODDS)
        + F.col("toxic") * math.log(TERM_PRECISION / base_rate)
        + F.col("clean") * math.log((1 - TERM_PRECISION) / (1 - base_rate))
    )
    words = word_counts.rows.filter(F.length("word").between(2, MAX_TERM_LETTERS))
    # Greater structs rank higher, so ties between stems with the same forms go to the longer stem.
    candidate = F.struct(log_odds.alias("odds"), "word", "toxic").alias("candidate")
    whole_words = words.filter(log_odds >= math.log(MIN_TERM_WEIGHT)).withColumn(
        "candidate", candidate
    )
    stems = (
        _count_stem_forms(words)
        .filter(log_odds >= 0)
        .withColumn("candidate", candidate)
    )
    matched_words = _match_words_to_candidates(
        word_counts.rows, whole_words, stems, scratch
    )
    selected = scratch.stage(_find_top_ranked_candidates(matched_words, examples))
    if selected.count > limit:
        raise ValueError(
            f"the labels call for {selected.count} terms, but lexicon_terms is {limit}"
        )
    weights = {}
    for (raw_log_odds, term, toxic_count), top_rank_count, doc_count in sorted(
        selected.rows.collect(), reverse=True
    ):
        # A document may contain many forms of a stem, but only one counts as evidence.
        evidence_cap = (
            doc_count
            if term.endswith(STEM)
            else CREDITED_TERMS_PER_DOCUMENT * top_rank_count
        )
        excess = max(0, toxic_count - evidence_cap)
        weights[term] = float(
            sigmoid(raw_log_odds - excess * math.log(TERM_PRECISION / base_rate))
        )
    return weights


def _count_stem_forms(word_counts: DataFrame) -> DataFrame:
    """Count the mostly ``clean`` and mostly ``toxic`` word forms that share each prefix.

    Counts distinct forms rather than occurrences, since predicting an unseen form takes many forms.
    """
    forms = _explode_stems(word_counts, F.col("word"))
    return forms.groupBy(F.col("stem").alias("word")).agg(
        F.expr("count_if(clean >= toxic) AS clean"),
        F.expr("count_if(toxic > clean) AS toxic"),
    )


def _explode_stems(df: DataFrame, word: Column) -> DataFrame:
    """Explode each row into one row per ``stem`` that is a prefix of its word."""
    stem_length = F.explode(F.lit(list(STEM_LENGTHS))).alias("letters")
    exploded = df.select("*", stem_length).filter(F.col("letters") <= F.length(word))
    return exploded.withColumn("stem", F.concat(F.left(word, "letters"), F.lit(STEM)))


def _match_words_to_candidates(
    word_counts: DataFrame,
    whole_words: DataFrame,
    stems: DataFrame,
    scratch: ScratchSpace,
) -> StagedTable:
    """Map words in toxic documents to their ``candidate`` term, dropping unmatched words.

    A stem is discarded if it is a prefix of a higher-ranked stem. Each word maps to its shortest
    remaining stem, falling back to its whole-word candidate if there is none.
    """
    by_prefix = _explode_stems(stems, F.substring_index("word", STEM, 1)).groupBy(
        "stem"
    )
    best_per_prefix = by_prefix.agg(
        F.max("candidate").alias("candidate"), F.max("toxic").alias("members")
    )
    retained_stems = scratch.stage(best_per_prefix.filter("candidate.word = stem"))
    forms = join_groups(
        _explode_stems(word_counts.filter("toxic > 0"), F.col("word")),
        retained_stems,
        ["stem"],
    )
    fallback = whole_words.withColumn("letters", F.lit(STEM_LENGTHS.stop))
    matches = forms.dropna(subset="candidate").unionByName(
        fallback, allowMissingColumns=True
    )
    shortest_match = F.min_by("candidate", "letters").alias("candidate")
    return scratch.stage(
        matches.groupBy("word").agg(shortest_match, F.max("toxic").alias("members"))
    )


def _find_top_ranked_candidates(
    matched_words: StagedTable, examples: DataFrame
) -> DataFrame:
    """Return top-ranked candidates, counting the toxic documents they rank top in and occur in."""
    toxic_examples = examples.filter("label = 1").select("example", "text")
    words = map_batches(toxic_examples, _list_words, "example long, word string")
    matches = join_groups(words, matched_words, ["word"]).dropna(subset="candidate")
    # Each form of a stem occupies one of the top ranks.
    rank = F.rank().over(Window.partitionBy("example").orderBy(F.desc("candidate")))
    ranked = matches.select("example", "candidate", rank.alias("place")).distinct()
    top_rank_count = F.count_if(F.col("place") <= EXPLANATORY_TERM_COUNT).alias(
        "explained"
    )
    candidate_stats = ranked.groupBy("candidate").agg(
        top_rank_count, F.count("*").alias("holding")
    )
    return candidate_stats.filter("explained > 0")


def _list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            words = _tokenize(batch["text"][row_slice])
            vocab_size = len(words.vocabulary)
            text_indices, word_ids = np.divmod(
                distinct(words.owners() * vocab_size + words.ids), vocab_size
            )
            word_array = pa.array(words.vocabulary, pa.string()).take(word_ids)
            yield pa.record_batch(
                {
                    "example": batch["example"][row_slice].take(text_indices),
                    "word": word_array,
                }
            )


def _learn_spelling_variants(
    word_counts: DataFrame, trie: LexiconTrie, limit: int, scratch: ScratchSpace
) -> tuple[np.ndarray, frozenset[str]]:
    """Return each term's estimated precision on unseen misspellings, and the harmless lookalikes.

    Unseen variants of a term are assumed to behave like those seen only once. A word that starts
    with a stem needs one more clean document than a misspelling does to count as harmless.
    """

    def match_variants(words: pa.Array) -> pa.Array:
        term_ids, edits = trie.nearest(words.to_pylist())
        is_variant = (edits > 0) | np.isin(term_ids, np.flatnonzero(trie.is_stem))
        return pa.StructArray.from_arrays(
            [pa.array(term_ids, mask=~is_variant), edits], ["term", "edits"]
        )

    variants = word_counts.withColumn(
        "near", map_texts(F.col("word"), match_variants, "term long, edits long")
    )
    variants = scratch.stage(variants.filter("near.term IS NOT NULL")).rows
    singletons = variants.filter("near.edits > 0 AND clean + toxic = 1").groupBy(
        "near.term"
    )
    fuzzy_precision = np.ones(len(trie.is_stem))
    for term_id, toxic_rate in singletons.agg(
        F.expr("(sum(toxic) + 0.25) / (count(*) + 0.25D)")
    ).collect():
        fuzzy_precision[term_id] = toxic_rate
    harmless = variants.filter("clean > toxic + int(near.edits = 0)").orderBy(
        F.desc("clean"), "word"
    )
    return fuzzy_precision, frozenset(
        harmless.limit(limit).select("word").toArrow()["word"].to_pylist()
    )
