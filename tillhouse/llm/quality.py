"""Score document quality with a naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Each text is represented by binary hashed n-gram features. Each feature is scaled by its log-count
ratio between high- and low-quality texts, and a linear hinge-loss model is fitted on the result by
dual coordinate descent (Hsieh et al., 2008). N-grams are built from both words and word shapes, so
all-caps text, stray symbols and repetition are detected regardless of vocabulary.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillhouse.llm.arrays import first_occurrence_mask, splitmix64, sorted_distinct
from tillhouse.llm.batches import make_text_udf, iter_text_slices
from tillhouse.llm.training import (
    Calibration,
    SampleLimits,
    fit_calibration,
    draw_training_sample,
)
from tillhouse.llm.words import Words

FEATURE_BITS = 20

_CALIBRATION_FOLDS = 3
_LONG_WORD_LENGTH = 5


@dataclass(frozen=True)
class LinearSVM:
    """A linear SVM over binary features that are scaled by ``ratios`` and then L2-normalized."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(
        self, text_indices: np.ndarray, features: np.ndarray, text_count: int
    ) -> np.ndarray:
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(text_indices, values * values, text_count))
        dot_products = np.bincount(
            text_indices, values * self.weights[features], text_count
        )
        return dot_products / np.where(norms > 0, norms, 1) + self.bias


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier, serialized in the task closure. ``FEATURE_BITS`` fixes its size."""

    separator: LinearSVM
    calibration: Calibration

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality; 0 if null or without words."""

        def score_batch(texts: list[str]) -> pa.Array:
            text_indices, features = extract_ngram_features(texts)
            margins = self.separator.margins(text_indices, features, len(texts))
            has_words = np.bincount(text_indices, minlength=len(texts)) > 0
            return pa.array(self.calibration(margins) * has_words)

        return make_text_udf(score_batch, "double")(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    cost: float = 10.0,
) -> QualityModel:
    """Fit a quality classifier on a sample of labeled documents, bounded by ``limits``.

    ``labels`` has ``(doc_id, label)`` rows with a label of 1 or 0. ``cost`` is the penalty for
    margin violations (the SVM's C parameter). Scores are calibrated on out-of-fold margins. If only
    one class is present, every text scores the smoothed class prior; with no labels, it scores 0.5.
    """
    sample = draw_training_sample(docs, labels, limits)
    examples: list[np.ndarray] = []
    for _, texts in iter_text_slices(sample.texts):
        text_indices, features = extract_ngram_features(texts)
        examples += np.split(
            features, np.searchsorted(text_indices, np.arange(1, len(texts)))
        )

    def fit(indices: np.ndarray) -> LinearSVM:
        return fit_linear_svm(
            [examples[i] for i in indices], sample.labels[indices], cost
        )

    indices_by_label = np.argsort(sample.labels, kind="stable")
    margins = np.zeros(len(examples))
    for fold in range(_CALIBRATION_FOLDS):
        validation_indices = indices_by_label[fold::_CALIBRATION_FOLDS]
        svm = fit(np.setdiff1d(indices_by_label, validation_indices))
        for i in validation_indices:
            margins[i] = svm.margins(np.zeros_like(examples[i]), examples[i], 1)[0]
    return QualityModel(fit(indices_by_label), fit_calibration(margins, sample))


def extract_ngram_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features as parallel arrays: sorted text indices, feature ids."""
    words = Words(texts)
    shapes = _word_shape_features(words)
    ngrams = [
        words.ngrams(1),
        words.ngrams(2),
        *(words.ngrams(size, shapes) for size in (1, 3)),
    ]
    keys = [
        words.text_of[starts] << FEATURE_BITS
        | (hashes >> np.uint64(64 - FEATURE_BITS)).astype(int)
        for starts, hashes in ngrams
    ]
    distinct_keys = sorted_distinct(np.concatenate(keys))
    return distinct_keys >> FEATURE_BITS, (
        distinct_keys & (2**FEATURE_BITS - 1)
    ).astype(np.int32)


def _word_shape_features(words: Words) -> np.ndarray:
    """Hash each word's case, length bucket, trailing punctuation and repeated-trigram flag."""
    trigram_starts, trigram_hashes = words.ngrams(3)
    is_repeat = np.zeros(len(words), int)
    is_repeat[trigram_starts] = ~first_occurrence_mask(
        words.text_of[trigram_starts], trigram_hashes
    )
    is_long = words.ends - words.starts >= _LONG_WORD_LENGTH
    case_code = words.kinds[words.starts] * 8 + words.kinds[words.ends - 1]
    shape_code = (is_repeat * 2 + is_long) * 64 + case_code
    return splitmix64(
        shape_code.astype(np.uint64) + words.span_hashes(words.ends, words.gap_ends())
    )


def log_count_ratios(examples: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Compute the log ratio of each feature's smoothed frequency in class 1 to that in class 0.

    Unseen features get 0.
    """
    counts = np.zeros((2, 2**FEATURE_BITS), np.float32)
    for features, label in zip(examples, labels):
        counts[label, features] += 1
    seen = counts.any(axis=0)
    frequencies = counts[:, seen] + 1
    frequencies /= frequencies.sum(axis=1, keepdims=True, dtype=float)
    ratios = np.zeros(len(seen), np.float32)
    ratios[seen] = np.log(frequencies[1] / frequencies[0])
    return ratios


def fit_linear_svm(
    examples: list[np.ndarray],
    labels: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 100,
) -> LinearSVM:
    """Minimize ``||w||^2 / 2 + cost * sum(hinge_loss)`` by dual coordinate descent.

    Training stops when no projected gradient exceeds ``tolerance``, or after ``max_epochs`` epochs.
    """
    ratios = log_count_ratios(examples, labels)
    scaled_values = [ratios[features] for features in examples]
    for values in scaled_values:
        values /= np.linalg.norm(values) or 1
    signs = (2.0 * labels - 1).tolist()
    duals = [0.0] * len(examples)
    weights = np.zeros(len(ratios), np.float32)
    bias = 0.0
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)):
            features, values = examples[i], scaled_values[i]
            active_weights = weights.take(features)
            gradient = signs[i] * (float(active_weights @ values) + bias) - 1
            new_dual = min(
                max(duals[i] - gradient / (float(values @ values) + 1), 0), cost
            )
            if new_dual != duals[i]:
                step = (new_dual - duals[i]) * signs[i]
                weights.put(features, active_weights + step * values)
                bias, duals[i], max_gradient = (
                    bias + step,
                    new_dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient <= tolerance:
            break
    return LinearSVM(ratios, weights, bias)
