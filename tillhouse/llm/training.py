"""Draw bounded training samples of labelled texts, and calibrate classifier scores."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    crc32,
    length,
    lit,
    xxhash64,
)

from tillhouse.llm.arrays import first_occurrence_mask, splitmix64
from tillhouse.llm.batches import iter_text_slices
from tillhouse.llm.frames import text_or_empty
from tillhouse.llm.words import Words
from tillhouse.operators.execution import materialize
from tillhouse.operators.joins import union_all

_NUM_MINHASHES = 12


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of documents and of total characters to sample from each class."""

    documents: int = 3_000
    characters: int = 8_000_000


@dataclass(frozen=True)
class TrainingSample:
    """Full texts with binary labels, and sample weights that restore the true class proportions.

    ``ids`` holds the smallest id among each text's duplicates, used only to look up annotations.
    """

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray
    ids: pa.Array


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing sigmoid that maps raw classifier scores to the probability of label 1."""

    slope: float
    intercept: float

    def __call__(self, raw_scores: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * raw_scores + self.intercept)


def is_held_out(doc_id: Column) -> Column:
    """Return whether an id is in the 20% holdout split. Null ids are never held out."""
    return coalesce(crc32(doc_id.cast("string")) % 5 == 0, lit(False))


def draw_training_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> TrainingSample:
    """Draw a deterministic pseudo-random sample, stratified by ``labels`` of ``(doc_id, label)``.

    Null, non-binary and conflicting labels are ignored, as are empty texts. Exact and near
    duplicates count once, so that a large duplicate cluster isn't treated as independent evidence.
    """
    label = col("label").cast("double")
    valid_labels = materialize(
        labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label).alias("label"))
        .filter(label.isin(0, 1))
    )
    class_counts = np.array(
        valid_labels.agg(count_if(label == 0), count_if(label == 1)).first()
    )
    sampled_labels = union_all(
        valid_labels.filter(label == value)
        .orderBy(xxhash64("doc_id"))
        .limit(limits.documents)
        for value in (0, 1)
    )
    candidates = materialize(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "text", "label", xxhash64("text", "label"), length("text"))
        .toDF("doc_id", "text", "label", "draw", "size")
    )
    selected_keys = union_all(
        _apply_sample_limits(candidates.filter(label == value), limits)
        for value in (0, 1)
    )
    selected_docs = candidates.join(
        broadcast(selected_keys), ["draw", "doc_id"]
    ).distinct()
    table = selected_docs.toArrow().sort_by("draw")
    table = table.filter(_novel_text_mask(table["text"].combine_chunks()))
    classes = table["label"].to_numpy().astype(int)
    weights = class_counts[classes] / np.bincount(classes)[classes]
    weights *= len(table) / (weights.sum() or 1)
    return TrainingSample(
        table["text"].combine_chunks(),
        classes,
        weights,
        table["doc_id"].combine_chunks(),
    )


def _apply_sample_limits(candidates: DataFrame, limits: SampleLimits) -> DataFrame:
    """Return the ``draw`` hash and smallest ``doc_id`` of each distinct text, up to the limits."""
    return (
        candidates.filter(col("size").between(1, limits.characters))
        .groupBy("label", "draw", "size")
        .agg(F.min("doc_id").alias("doc_id"))
        .orderBy("draw")
        .limit(limits.documents)
        .withColumn(
            "so_far", F.sum("size").over(Window.partitionBy("label").orderBy("draw"))
        )
        .filter(col("so_far") <= limits.characters)
        .select("draw", "doc_id")
    )


def _novel_text_mask(texts: pa.Array) -> np.ndarray:
    """Return whether over half of each text's word-trigram MinHashes occur in no earlier text."""
    signatures = np.full((_NUM_MINHASHES, len(texts)), 2**64 - 1, np.uint64)
    for rows, batch in iter_text_slices(texts):
        words = Words(batch)
        ngram_starts, hashes = words.ngrams(3)
        for signature in signatures[:, rows]:
            np.minimum.at(
                signature, words.text_of[ngram_starts], hashes := splitmix64(hashes)
            )
    group_ids = np.zeros(len(texts), int)
    novel_counts = sum(
        first_occurrence_mask(group_ids, signature) for signature in signatures
    )
    return (novel_counts > _NUM_MINHASHES // 2) | (signatures[0] == 2**64 - 1)


def fit_calibration(raw_scores: np.ndarray, sample: TrainingSample) -> Calibration:
    """Fit Platt scaling by Newton's method. Uninformative scores fall back to the base rate."""
    num_positive = sample.labels.sum()
    num_negative = (1 - sample.labels).sum()
    targets = np.where(
        sample.labels == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (num_negative + 2),
    )
    inputs = np.column_stack([raw_scores, np.ones(len(raw_scores))])
    l2_penalty = 1e-3

    def loss(params: np.ndarray) -> float:
        logits = inputs @ params
        log_losses = np.logaddexp(0, logits) - targets * logits
        return sample.weights @ log_losses + l2_penalty * (params @ params) / 2

    params = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(inputs @ params)
        gradient = inputs.T @ (sample.weights * (probs - targets)) + l2_penalty * params
        hessian = (inputs.T * (sample.weights * probs * (1 - probs))) @ inputs
        step = np.linalg.solve(hessian + l2_penalty * np.eye(2), gradient)
        params = min((params - step / 2**halvings for halvings in range(8)), key=loss)
    if params[0] > 0 and num_positive and num_negative:
        return Calibration(*map(float, params))
    base_rate = np.average(targets, weights=sample.weights) if len(raw_scores) else 0.5
    return Calibration(0.0, float(np.log(base_rate / (1 - base_rate))))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
