"""An IDF encoder fitted to the corpus, so rare terms such as product names outweigh boilerplate.

Terms are word unigrams and bigrams. Each is weighted by its inverse document frequency (IDF) and
added to the vector using signed feature hashing.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, log

from tillhouse.retrieval.encoders import hashed_words, unit_vectors
from tillhouse.sources.warehouse import Warehouse

WEIGHTS_TABLE = "term_weights"
DIMENSION = 1_024

# A fixed number of hash buckets caps the weights at 16 MB regardless of corpus size.
NUM_TERM_BUCKETS = 2**22
_PAIR_MULTIPLIER = 1_000_003


@dataclass(frozen=True)
class TermWeightEncoder:
    """Encodes text using the weights of sorted term buckets. Out-of-vocabulary terms are ignored."""

    slots: np.ndarray
    weights: np.ndarray

    def __call__(self, texts: pa.Array) -> np.ndarray:
        bucket_weights = np.zeros(NUM_TERM_BUCKETS, np.float32)
        bucket_weights[self.slots] = self.weights
        rows, buckets = _hash_terms(texts)
        signs = 1 - 2 * (buckets // DIMENSION % 2)
        shape = (len(texts), DIMENSION)
        return unit_vectors(
            shape, rows, buckets % DIMENSION, bucket_weights[buckets] * signs
        )


def fit_encoder(warehouse: Warehouse, documents_df: DataFrame) -> TermWeightEncoder:
    """Fit IDF weights on the ``text`` of stored documents, publish them and return the encoder."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(NUM_TERM_BUCKETS, np.int64)
        for batch in batches:
            np.add.at(doc_counts, _hash_terms(batch["text"])[1], 1)
        buckets = np.flatnonzero(doc_counts)
        yield pa.record_batch({"slot": buckets, "documents": doc_counts[buckets]})

    idf = log(lit(documents_df.count() + 1) / F.sum("documents"))
    weights_df = (
        documents_df.select("text")
        .mapInArrow(count_terms, "slot long, documents long")
        .groupBy("slot")
        .agg(idf.cast("float").alias("weight"))
    )
    warehouse.replace(WEIGHTS_TABLE, weights_df)
    return load_encoder(warehouse)


def load_encoder(warehouse: Warehouse) -> TermWeightEncoder:
    """Load the most recently fitted encoder."""
    table = warehouse.read(WEIGHTS_TABLE).toArrow()
    return TermWeightEncoder(
        table["slot"].to_numpy().astype(np.int32), table["weight"].to_numpy()
    )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hash buckets of each text's distinct terms."""
    rows, unigrams = hashed_words(texts)
    is_same_text = rows[:-1] == rows[1:]
    bigrams = (unigrams[:-1] * _PAIR_MULTIPLIER + unigrams[1:])[is_same_text]
    term_rows = np.concatenate([rows, rows[1:][is_same_text]])
    buckets = np.concatenate([unigrams, bigrams]) % NUM_TERM_BUCKETS
    return np.divmod(
        np.unique(term_rows * NUM_TERM_BUCKETS + buckets), NUM_TERM_BUCKETS
    )
