"""A size-bounded bitset that lets tasks filter out most hashes missing from a large table."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftrightunsigned

MAX_SIEVE_WORDS = 2**22


@dataclass(frozen=True)
class Sieve:
    """A single-hash Bloom filter. False positives are possible, so follow it with an exact join."""

    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> "Sieve":
        """Build a filter of at most 32 MiB from a materialized one-column table of 64-bit hashes."""
        num_words = min(1 << hashes.count().bit_length(), MAX_SIEVE_WORDS)
        nonzero_words = (
            hashes.toDF("hash")
            .groupBy(shiftrightunsigned("hash", 6).bitwiseAND(num_words - 1))
            .agg(expr("bit_or(shiftleft(1L, int(hash & 63)))"))
            .toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words.view(np.uint64))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        words = self.words[
            (hashes >> np.uint64(6)).astype(np.intp) & (len(self.words) - 1)
        ]
        return (words >> (hashes & np.uint64(63)) & np.uint64(1)).astype(bool)
