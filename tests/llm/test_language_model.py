from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlog.llm import queries
from orderlog.llm.count_exchange import ExchangeLevel, encode_varints, decode_varints
from orderlog.llm.language_model import BACKOFF_POWER, BACKOFF_SCALE, score_texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    split_words,
    generate_text,
)


class ReferenceModel:
    """Recursive reference n-gram model that uses dictionaries instead of an automaton."""

    def __init__(self, texts, order):
        self.order = order
        longest_ngrams = [ngram for text in texts for ngram in self.grams(text)]
        ngrams = [
            ngram[start:] for ngram in longest_ngrams for start in range(len(ngram))
        ]
        self.counts = Counter(ngrams)
        self.histories = Counter(ngram[:-1] for ngram in ngrams)
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.counts)

    def grams(self, text):
        tokens = (" start", *split_words(text), " end")
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def chance(self, ngram):
        history_count = self.histories[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.1) / (
                history_count + 0.1 * (self.vocabulary + 1)
            )
        backoff_mass = BACKOFF_SCALE * history_count**BACKOFF_POWER or 1
        return (self.counts[ngram] + backoff_mass * self.chance(ngram[1:])) / (
            history_count + backoff_mass
        )

    def figures(self, text):
        ngrams = self.grams(text)
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            self.histories[()],
            sum(math.log10(self.chance(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.chance(ngram)) for ngram in ngrams),
        )


def assert_matches_reference(actual, rows, is_training_doc, order):
    model = ReferenceModel(
        [text for doc_id, text in rows if is_training_doc(doc_id)], order
    )
    text_by_id = dict(rows)
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        assert row[2:] == pytest.approx(model.figures(text_by_id[row.doc_id]), rel=1e-9)


def test_varint_encoding_round_trips():
    numbers = np.array([0, 127, 128, 2**14, 2**56 - 1, 2**63, 2**64 - 1], np.uint64)
    decoded, bounds = decode_varints(encode_varints(numbers, np.array([0, 2, 2, 7])))
    assert (decoded.tolist(), bounds.tolist()) == (numbers.tolist(), [0, 2, 2, 7])


@pytest.mark.parametrize(
    "order, block_bytes", [(1, 10**7), (2, 900), (3, 50_000), (4, 10**7)]
)
def test_automaton_matches_reference_model(spark, order, block_bytes):
    rows = EDGE_CASE_ROWS + [
        (100 + n, generate_text(n % 50, n % 13)) for n in range(150)
    ]
    actual = score_texts(
        make_documents_df(spark, rows), F.col("doc_id") % 4 != 0, order, block_bytes
    )
    assert_matches_reference(
        actual.collect(), rows, lambda doc_id: doc_id is not None and doc_id % 4, order
    )


@pytest.mark.parametrize("cohort_blocks", [3, 10])
def test_multi_level_count_exchange_matches_reference_model(spark, cohort_blocks):
    rows = EDGE_CASE_ROWS + [
        (100 + n, generate_text(n % 50, n % 13)) for n in range(150)
    ]
    actual = score_texts(
        make_documents_df(spark, rows), F.col("doc_id") % 4 != 0, 2, 7000, cohort_blocks
    )
    assert_matches_reference(
        actual.collect(), rows, lambda doc_id: doc_id is not None and doc_id % 4, 2
    )


def test_hot_key_fan_in_per_shard_is_bounded_by_cohort_size():
    key = np.array([2**64 - 5], np.uint64)
    level, requesters = ExchangeLevel(
        1001, cohort_blocks=10, shards_per_block=2
    ), range(1001)
    while level:
        requesters = Counter(int(level.owners(block, key)[0]) for block in requesters)
        assert max(requesters.values()) <= 10
        level = level.above()
    assert len(requesters) == 1


def test_probabilities_sum_to_one():
    model = ReferenceModel(["a b a c", "b a", ""], 3)
    for history in [(" start",), ("b", "a"), ("c", "c"), ("a", "unseen")]:
        total = sum(
            model.chance((*history, token))
            for token in ["a", "b", "c", " end", "unseen"]
        )
        assert total == pytest.approx(1)


def test_scores_are_zero_without_training_rows(spark):
    actual = score_texts(
        make_documents_df(spark, EDGE_CASE_ROWS), F.lit(False)
    ).collect()
    assert [row[3:] for row in actual] == [(0, 0, 0, 0)] * len(EDGE_CASE_ROWS)


def test_sample_documents_match_reference_model(spark, sample_dir, capsys):
    scores_df = queries.language_model_scores(spark, sample_dir)
    actual = scores_df.collect()
    rows = (
        queries.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert_matches_reference(
        actual, rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10, 2
    )
    held_out = [row for row in actual if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    scores_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out
