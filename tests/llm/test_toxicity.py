from __future__ import annotations

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlog.llm import queries
from orderlog.llm.fuzzy_lexicon import NO_TERM, LexiconTrie, allowed_edits
from orderlog.llm.toxicity import assess_toxicity, fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    edit_distance_last_row,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, label int"
# These insults and the sentences that use them are synthetic test data.
INSULTS = ["blorvat", "snagglewort", "grux"]


@pytest.fixture(scope="module")
def model(spark):
    clean_texts = [generate_text(n, 40) + " blorvan" * (n % 9 == 0) for n in range(300)]
    toxic_texts = [
        f"{generate_text(n, 20)} {INSULTS[n % 3]} {generate_text(-n - 1, 20)}"
        for n in range(300, 345)
    ]
    duplicate_texts = [f"{generate_text(1, 30)} {' '.join(INSULTS)} bystander"] * 10
    docs_df = make_documents_df(
        spark, enumerate(clean_texts + toxic_texts + duplicate_texts)
    )
    labels_df = spark.createDataFrame(
        [(n, int(n >= 300)) for n in range(355)], LABELS_SCHEMA
    )
    return fit_toxicity(docs_df, labels_df)


def fit(spark, clean_texts, toxic_texts, **options):
    labels = [
        (n, int(n >= len(clean_texts))) for n in range(len(clean_texts + toxic_texts))
    ]
    docs_df = make_documents_df(spark, enumerate(clean_texts + toxic_texts))
    return fit_toxicity(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), **options
    )


def assess(spark, model, texts):
    toxicity_col = assess_toxicity(F.col("text"), model)
    return [
        row[0]
        for row in make_documents_df(spark, enumerate(texts))
        .select(toxicity_col)
        .collect()
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=3, max_size=11), unique=True, max_size=8),
    st.lists(st.text("abé", min_size=2, max_size=12), max_size=25),
)
def test_trie_search_matches_brute_force(terms, words):
    words += [
        variant
        for term in terms
        for variant in (term[1:], f"é{term}a", term[:-2], term)
    ]
    for word, term_index, edits in zip(
        words, *LexiconTrie(terms).nearest(words), strict=True
    ):
        distances = [
            edit_distance_last_row(term, word, free_start=False)[-1] for term in terms
        ]
        candidates = [
            (d, i) for i, d in enumerate(distances) if d <= allowed_edits(terms[i])
        ]
        assert (edits, term_index) == min(candidates, default=(0, NO_TERM))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.text("ab", min_size=3, max_size=11), st.sampled_from(["", "-"]), max_size=6
    ),
    st.lists(st.text("abé", min_size=2, max_size=16), max_size=15),
)
def test_stem_matching_uses_minimum_prefix_edit_distance(stem_markers, words):
    words += [
        variant
        for term in stem_markers
        for variant in (term[:-1], f"é{term}ab", term + "é" * 80)
    ]
    trie = LexiconTrie([term + marker for term, marker in stem_markers.items()])
    for word, term_index, edits in zip(words, *trie.nearest(words), strict=True):
        candidates = []
        for i, (term, marker) in enumerate(stem_markers.items()):
            prefix_distances = edit_distance_last_row(term, word, free_start=False)
            distance = min(prefix_distances) if marker else prefix_distances[-1]
            candidates += [(distance, i)] * (distance <= allowed_edits(term))
        assert (edits, term_index) == min(candidates, default=(0, NO_TERM))


def test_detects_unseen_forms_of_learned_stem(spark):
    suffixes = [consonant + vowel for consonant in "bdgklm" for vowel in "aeiou"]
    clean_texts = [
        generate_text(n, 40) + " zorbling" * (n % 50 == 0) for n in range(300)
    ]
    toxic_texts = [
        f"{generate_text(n, 20)} zorb{suffix} {generate_text(-n, 20)}"
        for n, suffix in enumerate(suffixes)
    ]
    single_topic_texts = ["zorbba " + " ".join(f"knit{suffix}" for suffix in suffixes)]
    docs_df = make_documents_df(
        spark, enumerate(clean_texts + toxic_texts + single_topic_texts)
    )
    labels_df = spark.createDataFrame(
        [(n, int(n >= 300)) for n in range(331)], LABELS_SCHEMA
    )
    model = fit_toxicity(docs_df, labels_df)
    words = ["zorbish", "Zorbheadedness!", "zorbling", "absorb", "knitwear"]
    results = assess(spark, model, [f"{generate_text(7, 30)} {word}" for word in words])
    assert [row.score >= 0.7 for row in results] == [True, True, False, False, False]
    assert results[0].hits[0][:3] == ("zorbish", "zorb-", 0)


def test_lexicon_weights_only_insults_highly_and_excludes_cooccurring_word(model):
    high_weight_terms = [
        term for term, weight in zip(model.terms, model.exact_weights) if weight > 0.9
    ]
    assert (
        sorted(high_weight_terms) == sorted(INSULTS) and "bystander" not in model.terms
    )


def test_recall_is_unaffected_by_heavily_duplicated_long_toxic_text(spark):
    clean_texts = [generate_text(n, 40) for n in range(300)]
    toxic_texts = [
        f"{generate_text(n, 20)} {INSULTS[n % 3]} {generate_text(-n - 1, 20)}"
        for n in range(300, 346)
    ]
    long_text = f"{generate_text(999, 1500)} grux"
    baseline_model, model_with_duplicates = (
        fit(spark, clean_texts, toxic_texts + [long_text] * num_copies)
        for num_copies in (1, 173)
    )
    results = assess(
        spark,
        model_with_duplicates,
        [f"{generate_text(777, 40)} {word}" for word in [*INSULTS, "ka"]],
    )
    assert [row.score >= 0.7 for row in results] == [True, True, True, False]
    assert (
        model_with_duplicates.terms == baseline_model.terms
        and model_with_duplicates.link == pytest.approx(baseline_model.link)
    )


def test_cooccurring_words_do_not_displace_toxic_terms(spark, either_join):
    suffixes = [consonant + vowel for consonant in "bdgklm" for vowel in "aeiou"]
    clean_texts = [generate_text(n, 400) for n in range(2000)]
    toxic_texts = [
        f"{generate_text(n, 20)} zorb{suffix}" for n, suffix in enumerate(suffixes[::3])
    ]
    toxic_texts += [f"{generate_text(n, 20)} quibnock" for n in range(10)]
    # Add near-duplicates of a synthetic text with 21,952 rare words, each with a higher
    # document frequency than "zorb-" or "quibnock".
    rare_words = " ".join(
        map("".join, itertools.product("абвгдежзиклмнопрстуфхцчшщэюя", repeat=3))
    )
    toxic_texts += [f"{rare_words} {' '.join(INSULTS)} {n}" for n in range(11)] + [
        " ".join(INSULTS)
    ]
    model = fit(spark, clean_texts, toxic_texts)
    assert sorted(model.terms) == sorted([*INSULTS, "quibnock", "zorb-"])
    results = assess(
        spark,
        model,
        [f"{generate_text(7, 20)} {word}" for word in ("zorbish", "quibnock")],
    )
    assert all(row.hits and row.score >= 0.7 for row in results)


def test_oversized_lexicon_raises_instead_of_truncating(spark):
    clean_texts = [generate_text(n, 40) for n in range(100)]
    toxic_texts = [f"{insult} {n}" for insult in INSULTS for n in range(5)]
    assert sorted(
        fit(spark, clean_texts, toxic_texts, lexicon_terms=3).terms
    ) == sorted(INSULTS)
    with pytest.raises(ValueError, match="3 terms"):
        fit(spark, clean_texts, toxic_texts, lexicon_terms=2)


def test_flags_misspellings_but_not_benign_lookalikes(spark, model):
    toxic_words = [
        "BLORVAT!",
        "bl0rvat",
        "bl*rvat",
        "blorrvat",
        "snaglewurt",
        "ka,grux",
    ]
    lookalike_words = ["blorvan", "crux", "bl00vat"]
    results = assess(
        spark,
        model,
        [f"{generate_text(7, 15)} {word} ka" for word in toxic_words + lookalike_words],
    )
    assert [row.score >= 0.7 for row in results] == [True] * len(toxic_words) + [
        False
    ] * len(lookalike_words)
    assert results[4].hits[0][:4] == ("snaglewurt", "snagglewort", 2, 15)


def test_quoted_insults_score_lower_than_direct_abuse(spark, model):
    abusive_texts = [
        "you blorvat",
        '"ka ki" you blorvat "ku"',
        "don't, blorvat",
        "you grux, kids' bane",
    ]
    quoted_texts = [
        'she wrote "you blorvat" there',
        "the word 'grux'.",
        "« blorvat »",
        "„grux“",
    ]
    scores = [row.score for row in assess(spark, model, abusive_texts + quoted_texts)]
    assert (
        min(scores[: len(abusive_texts)]) >= 0.7
        and max(scores[len(abusive_texts) :]) < 0.1
    )


@pytest.mark.parametrize(
    "labels", [[], [(10, 1)], [(1, 1), (2, 0), (None, 1), (4, None), (9, 0)]]
)
def test_edge_case_rows_with_too_few_labels_fall_back_to_seed_terms(spark, labels):
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    model = fit_toxicity(
        make_documents_df(spark, EDGE_CASE_ROWS), labels, seed_terms=["Blorvat"]
    )
    *edge_case_results, abusive_result = assess(
        spark, model, [*(text for _, text in EDGE_CASE_ROWS), "you blorvot"]
    )
    assert all(0 <= row.score <= 1 and not row.hits for row in edge_case_results)
    assert (
        edge_case_results[0].score == edge_case_results[1].score < abusive_result.score
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).toPandas()
    assert (scores.predicted == (scores.score >= 0.7)).all()
    held_out = scores[scores.held_out].merge(
        queries.read(spark, data_dir, "labels").toPandas()
    )
    false_positive_rate, recall = held_out.groupby("toxic").predicted.mean()
    assert false_positive_rate <= 0.01 and recall >= 0.85
