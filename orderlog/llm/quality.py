"""Quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Features are binary indicators of hashed word and word-shape n-grams. Each indicator is scaled by
its log-count ratio between the classes, computed over all labelled rows. A linear model with hinge
loss is then fitted to a bounded sample by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlog.llm.arrays import (
    distinct,
    mix64,
    ngram_hashes,
    offsets,
    run_start_mask,
    segment_sums,
)
from orderlog.llm.frames import (
    bounded_sample,
    map_batches,
    map_texts,
    text_slices,
    with_labels,
)
from orderlog.llm.logistic import fit_logistic, sigmoid
from orderlog.llm.words import split_words
from orderlog.storage.scratch import ScratchSpace

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS
WORD_ORDER, SHAPE_ORDER = 2, 4
SLICE_BYTES = 2 << 20

SAMPLE_ROWS, SAMPLE_BYTES = 10_000, 32 << 20
MAX_EPOCHS, TOLERANCE = 20, 0.1
NUM_FOLDS = 3
# Prior intercept and slope that map margins to log-odds when there are too few labels to calibrate.
DEFAULT_CALIBRATION = (0.0, 3.0)

# Word shape examples: "Hello," becomes "Aa," and "HTML5" becomes "AA0".
SHAPE_RULES = (
    (regex.compile(r"[\p{Ll}\p{Lo}\p{M}]+"), "a"),
    (regex.compile(r"\p{Lu}"), "A"),
    (regex.compile(r"AAA+"), "AA"),
    (regex.compile(r"\p{N}+"), "0"),
)


@dataclass(frozen=True)
class QualityModel:
    """Fitted NBSVM parameters. The model size is independent of the training data."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    link: Sequence[float] = DEFAULT_CALIBRATION

    def margins(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        scaled = self.ratios[features]
        norms = np.sqrt(segment_sums(scaled * scaled, bounds))
        dot_products = segment_sums(scaled * self.weights[features], bounds).astype(
            float
        )
        return dot_products / np.where(norms > 0, norms, 1) + self.bias

    def scores(self, texts: pa.Array) -> pa.Array:
        intercept, slope = self.link
        return pa.array(
            sigmoid(intercept + slope * self.margins(*ngram_indicators(texts)))
        )


def quality_score(text: Column, model: QualityModel) -> Column:
    """Return the predicted probability that a text has label 1.

    Null and empty texts have no features and are scored from the model's bias. Long texts are not
    truncated. The score does not depend on any other row or column.
    """
    return map_texts(text, model.scores, "double", SLICE_BYTES)


def fit_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    cost: float = 1.0,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Train the classifier on the documents labelled 0 or 1 in ``labels_df (doc_id, label)``.

    Log-count ratios use all labelled documents. The SVM, with penalty ``cost``, is fitted on at
    most ``sample_rows`` rows and ``sample_bytes`` of text, and probabilities are calibrated by
    cross-validation on that sample. Null ids and labels are ignored. With no labels every text
    scores 0.5; with a single class, scores are biased towards that class.
    """
    features_col = map_texts(F.col("text"), _feature_lists, "array<int>", SLICE_BYTES)
    with ScratchSpace(docs_df.sparkSession) as scratch:
        labelled_df = with_labels(docs_df, labels_df, scratch)
        counts = _count_features_by_class(labelled_df)
        sample_df = bounded_sample(labelled_df, sample_rows, sample_bytes)
        table = (
            sample_df.select("draw", "label", features_col.alias("features"))
            .toArrow()
            .sort_by("draw")
        )
    rows = [features.values.to_numpy() for features in table["features"]]
    labels = table["label"].to_numpy()

    margins = _held_out_margins(counts, rows, labels, cost)
    design_matrix = np.column_stack([np.ones(len(rows)), margins])
    calibration = fit_logistic(design_matrix, labels, DEFAULT_CALIBRATION, pull=0.1)
    return replace(_fit(counts, rows, labels, cost), link=calibration)


def _to_word_shapes(words: str) -> str:
    for pattern, symbol in SHAPE_RULES:
        words = pattern.sub(symbol, words)
    return words


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices in one flat array, with the boundary offsets."""
    words = split_words(texts)
    shapes = words.mapped(_to_word_shapes)
    positions = words.places()
    # The shape hash also encodes whether the word repeats the previous one.
    is_repeat = ~run_start_mask(words.ids) & (positions > 0)
    streams = (
        (words.hashes()[words.ids], WORD_ORDER),
        (mix64(shapes.hashes()[shapes.ids] + is_repeat), SHAPE_ORDER),
    )
    text_prefixes = words.owners() << FEATURE_BITS
    shift = np.uint64(64 - FEATURE_BITS)
    ngram_keys = [
        (text_prefixes | (hashes >> shift).view(np.int64))[positions >= context_len]
        for symbols, order in streams
        for context_len, hashes in enumerate(ngram_hashes(symbols, order))
    ]
    keys = distinct(np.concatenate(ngram_keys))
    return keys & (NUM_FEATURES - 1), keys.searchsorted(
        np.arange(len(texts) + 1) << FEATURE_BITS
    )


def _feature_lists(texts: pa.Array) -> pa.Array:
    features, bounds = ngram_indicators(texts)
    return pa.ListArray.from_arrays(bounds.astype(np.int32), features.astype(np.int32))


def _count_features_by_class(labelled_df: DataFrame) -> np.ndarray:
    """Return the document frequency of each feature in each class."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * NUM_FEATURES, np.int64)
        for batch in batches:
            for row_slice in text_slices(batch["text"], SLICE_BYTES):
                features, bounds = ngram_indicators(batch["text"][row_slice])
                labels = np.repeat(
                    batch["label"][row_slice].to_numpy(), np.diff(bounds)
                )
                np.add.at(totals, labels.astype(np.int64) * NUM_FEATURES + features, 1)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "docs": totals[cells]})

    partial_counts_df = map_batches(
        labelled_df.select("text", "label"), count_features, "cell long, docs long"
    )
    table = partial_counts_df.groupBy("cell").agg(F.sum("docs").alias("docs")).toArrow()
    counts = np.zeros(2 * NUM_FEATURES)
    counts[table["cell"].to_numpy()] = table["docs"].to_numpy()
    return counts.reshape(2, NUM_FEATURES)


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in class 1 versus class 0.

    Smoothing is proportional to class size, so unseen features get a log ratio of 0.
    """
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    rates = counts / class_totals + 1 / class_totals.min()
    return np.log(rates[1] / rates[0]).astype(np.float32)


def _fit(
    counts: np.ndarray, rows: list[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    ratios = log_count_ratios(counts)
    scaled = (ratios[features] for features in rows)
    values = [row / (np.linalg.norm(row) or 1) for row in scaled]
    return QualityModel(
        ratios, *dual_coordinate_descent(rows, values, 2 * labels - 1, cost)
    )


def _held_out_margins(
    counts: np.ndarray, rows: list[np.ndarray], labels: np.ndarray, cost: float
) -> np.ndarray:
    """Return out-of-fold margins, excluding each fold from both the ratios and the weights."""
    margins = np.zeros(len(rows))
    for fold in range(min(NUM_FOLDS, len(rows))):
        held_out, train_idx = rows[fold::NUM_FOLDS], np.flatnonzero(
            np.arange(len(rows)) % NUM_FOLDS != fold
        )
        features = np.concatenate(held_out)
        sizes = np.array([len(row) for row in held_out])
        train_counts = counts.copy()
        np.subtract.at(
            train_counts, (np.repeat(labels[fold::NUM_FOLDS], sizes), features), 1
        )
        model = _fit(
            train_counts, [rows[row] for row in train_idx], labels[train_idx], cost
        )
        margins[fold::NUM_FOLDS] = model.margins(features, offsets(sizes))
    return margins


def dual_coordinate_descent(
    features: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimizing half their squared norm plus ``cost`` * hinge loss.

    Each step solves the dual exactly for one row's Lagrange multiplier (Hsieh et al., 2008).
    """
    weights = np.zeros(NUM_FEATURES, np.float32)
    bias = 0.0
    alphas = [0.0] * len(signs)
    hessian_diag = [float(row @ row) + 1 for row in values]
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(signs)).tolist():
            sign = int(signs[row])
            gradient = (
                sign * (float(weights.take(features[row]) @ values[row]) + bias) - 1
            )
            new_alpha = min(max(alphas[row] - gradient / hessian_diag[row], 0.0), cost)
            if new_alpha != alphas[row]:
                step = (new_alpha - alphas[row]) * sign
                weights[features[row]] += step * values[row]
                bias, alphas[row], max_violation = (
                    bias + step,
                    new_alpha,
                    max(max_violation, abs(gradient)),
                )
        if max_violation < TOLERANCE:
            break
    return weights, bias
