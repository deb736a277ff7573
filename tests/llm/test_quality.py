from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlog.llm import queries
from orderlog.llm.frames import bounded_sample
from orderlog.llm.quality import (
    dual_coordinate_descent,
    fit_quality,
    log_count_ratios,
    ngram_indicators,
    quality_score,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text

LABELS_SCHEMA = "doc_id long, label int"


def test_coordinate_descent_maximizes_margin():
    points = np.array([[2.0], [5.0], [-2.0], [-3.0]], np.float32)
    labels = np.array([1, 1, -1, -1])
    weights, bias = dual_coordinate_descent(
        [np.array([7])] * 4, list(points), labels, cost=10
    )
    assert (weights[7], bias) == pytest.approx((0.5, 0), abs=0.05)
    assert np.count_nonzero(weights) == 1


def test_log_count_ratios_are_near_zero_for_unseen_and_balanced_features():
    ratios = log_count_ratios(np.array([[0, 100, 100, 0], [0, 1000, 0, 1000.0]]))
    assert ratios[:2] == pytest.approx(0, abs=0.01)
    assert ratios[2] < -4 and ratios[3] > 4


def test_ngram_features_are_independent_of_batching():
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + ["same", "same"]
    features, offsets = ngram_indicators(pa.array(texts))
    for text, text_features in zip(texts, np.split(features, offsets[1:-1])):
        assert text_features.tolist() == ngram_indicators(pa.array([text]))[0].tolist()


def test_bounded_sample_respects_row_and_byte_limits(spark):
    docs_df = make_documents_df(spark, [(n, "x" * 10) for n in range(100)] * 2)
    assert bounded_sample(docs_df, max_rows=20, max_bytes=10**6).count() == 10
    assert bounded_sample(docs_df, max_rows=20, max_bytes=45).count() == 2


def test_held_out_accuracy(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir).toPandas()
    assert len(scores) == queries.read(spark, sample_dir, "documents").count()
    assert (scores.predicted == (scores.score >= 0.7)).all()
    held_out = scores[scores.held_out].merge(
        queries.read(spark, sample_dir, "labels").toPandas()
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.85


@pytest.mark.parametrize(
    "labels, low, high",
    [
        ([], 0.5, 0.5),
        ([(4, 1), (6, 1), (10, 1)], 0.5, 1),
        (
            [(1, 0), (2, 0), (4, None), (None, 1), (5, 7), (9, 1), (10, 1), (10, 0)],
            0,
            1,
        ),
    ],
)
def test_scores_stay_in_range_for_edge_case_rows_and_labels(spark, labels, low, high):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    model = fit_quality(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    rows = docs_df.select("doc_id", quality_score(F.col("text"), model)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(low <= score <= high for _, score in rows)
    assert dict(rows)[1] == dict(rows)[2]


def test_log_count_ratios_use_all_labels_regardless_of_sample_size(spark, either_join):
    docs_df = make_documents_df(spark, [(n, generate_text(n, 9)) for n in range(40)])
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(40)], LABELS_SCHEMA)
    features, offsets = ngram_indicators(
        pa.array([generate_text(n, 9) for n in range(40)])
    )
    model = fit_quality(docs_df, labels_df, sample_rows=4)
    counts = np.zeros((2, len(model.ratios)))
    np.add.at(counts, (np.repeat(np.arange(40) % 2, np.diff(offsets)), features), 1)
    assert np.array_equal(model.ratios, log_count_ratios(counts))
