from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlog.llm import queries
from orderlog.llm.arrays import offsets
from orderlog.llm.language_id import (
    fit_language_profiles,
    identify_language,
    split_independent_segments,
    viterbi,
)
from orderlog.llm.words import TokenizedTexts
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, make_documents_df, generate_text

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(generate_text(n, 80, lang), lang) for lang in SYLLABLES for n in range(20)]
    rows += [(generate_text(0, 80), "aa"), (None, "bb"), ("unlabelled", None)]
    return fit_language_profiles(make_documents_df(spark, rows, LABELLED_SCHEMA))


def identify_languages(spark, profiles, texts):
    prediction_col = identify_language(F.col("text"), profiles)
    return [
        row[0]
        for row in make_documents_df(spark, enumerate(texts))
        .select(prediction_col)
        .collect()
    ]


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 7, 1, 7, 5, 0])
    scores = rng.normal(size=(3, 12))
    priors = rng.normal(size=3)
    words = TokenizedTexts(
        [""] * 12, rng.integers(12, size=lengths.sum()), offsets(lengths)
    )
    labels = viterbi(words, scores, priors, penalty=0.7)

    def score_path(word_ids, path):
        return (
            priors[path[0]]
            + scores[path, word_ids].sum()
            - 0.7 * np.count_nonzero(np.diff(path))
        )

    for start, end in itertools.pairwise(np.unique(words.bounds)):
        word_ids = words.ids[start:end]
        best_score = max(
            score_path(word_ids, path)
            for path in itertools.product(range(3), repeat=len(word_ids))
        )
        assert score_path(word_ids, labels[start:end]) == pytest.approx(best_score)


@pytest.mark.parametrize("languages, penalty", [(1, 1.0), (2, 0.0), (3, 0.4), (5, 0.9)])
def test_segmented_viterbi_matches_full_sequence_score(languages, penalty):
    rng = np.random.default_rng(2)
    lengths = np.array([0, 5000, 65, 0, 64, 129, 1, 700])
    scores = rng.normal(size=(languages, 400))
    priors = rng.normal(size=languages)
    words = TokenizedTexts(
        [""] * 400, rng.integers(400, size=lengths.sum()), offsets(lengths)
    )
    transition_costs = penalty * (1 - np.eye(languages))
    labels = viterbi(words, scores, priors, penalty)

    assert split_independent_segments(words, scores, penalty)[1].max() < 400
    for start, end in itertools.pairwise(np.unique(words.bounds)):
        word_ids = words.ids[start:end]
        path = labels[start:end]
        best_scores = priors
        for word_id in word_ids:
            best_scores = (best_scores - transition_costs).max(axis=1) + scores[
                :, word_id
            ]
        initial_score = (priors - transition_costs[path[0]]).max()
        path_score = (
            initial_score
            + scores[path, word_ids].sum()
            - transition_costs[path[:-1], path[1:]].sum()
        )
        assert path_score == pytest.approx(best_scores.max(), abs=1e-8)


def test_mixed_text_is_labelled_span_by_span(spark, profiles):
    mixed_text = f"{generate_text(90, 30)} {generate_text(91, 60, 'bb')}\n{generate_text(92, 1, 'cc')}"
    text_with_foreign_word = f"{generate_text(93, 20)} öl {generate_text(94, 20)}"
    first, second = identify_languages(
        spark, profiles, [mixed_text, text_with_foreign_word]
    )
    assert first.spans == [("aa", 0, 30), ("bb", 30, 60), ("cc", 90, 1)]
    assert first.lang == "bb" and 0.6 < first.score < 0.9
    assert second.spans == [("aa", 0, 41)] and second.score == pytest.approx(1)


def test_unicode_script_restricts_candidate_languages(spark, profiles):
    unseen_letters, unknown_script = identify_languages(
        spark, profiles, ["щюэ", "γειά σου"]
    )
    assert unseen_letters[:2] == ("cc", 1)
    assert unknown_script[:2] == ("aa", 0)


def test_handles_edge_case_texts(spark, profiles):
    texts = [text for _, text in EDGE_CASE_ROWS] + ["́ ½ ™", "1a"]
    for text, prediction in zip(
        texts, identify_languages(spark, profiles, texts), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert (
                prediction.lang in SYLLABLES
                and 0 <= prediction.score <= 1
                and prediction.spans
            )
        else:
            assert prediction == ("und", 0, [])


def test_language_is_undetermined_without_training_labels(spark):
    empty_profiles = fit_language_profiles(
        make_documents_df(spark, [("text", None)], LABELLED_SCHEMA)
    )
    assert (
        identify_languages(spark, empty_profiles, ["text", None])
        == [("und", 0, [])] * 2
    )


def test_held_out_accuracy(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).toPandas()
    docs = queries.read(spark, sample_dir, "documents").toPandas()
    held_out = predictions[predictions.held_out].merge(docs)
    assert len(predictions) == len(docs) and predictions.score.between(0, 1).all()
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98
