"""Cross-polytope hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Each vector is rotated by three rounds of sign flips and fast Hadamard transforms, then hashed to
the nearest vertex of a cross-polytope: its largest-magnitude coordinate and that coordinate's sign.
Each table concatenates several such hashes. Multi-probing the next-nearest vertices reduces the
number of tables needed.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from tillhouse.llm.arrays import splitmix64

SKETCH_BITS = 128

# Cap each polytope at 64 coordinates so that hashes behave the same for any input dimension.
_MAX_POLYTOPE_BITS = 7
_MIN_PADDED_SIZE = 64
_SIMULATION_PAIRS = 2000


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Multi-probe LSH: ``tables`` tables of ``2**bits`` buckets, with ``probes`` probes each."""

    bits: int
    probes: int
    tables: int = 1
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return a row of ``tables * probes`` non-negative bucket keys for each vector."""
        dim = vectors.shape[1]
        padded = _padded_columns(vectors)
        keys = [
            splitmix64(
                splitmix64(self._probe(padded, table)) + np.uint64(dim << 32 | table)
            )
            for table in range(self.tables)
        ]
        return (np.hstack(keys) >> np.uint64(1)).view(np.int64)

    def reaching(self, recall: float, cosine: float) -> "CrossPolytopeHash":
        """Return a copy with enough tables to reach ``recall`` on simulated pairs at ``cosine``."""
        left, orthogonal = np.random.default_rng(self.seed).normal(
            size=(2, _SIMULATION_PAIRS, 128)
        )
        left /= np.linalg.norm(left, axis=1, keepdims=True)
        orthogonal -= left * (left * orthogonal).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        lsh = replace(self, tables=1)
        collides = (lsh.buckets(left)[:, :, None] == lsh.buckets(right)[:, None]).any(
            axis=(1, 2)
        )
        miss_rate = (np.count_nonzero(~collides) + 1) / (_SIMULATION_PAIRS + 2)
        return replace(
            self, tables=max(1, math.ceil(math.log(1 - recall) / math.log(miss_rate)))
        )

    def _probe(self, columns: np.ndarray, table: int) -> np.ndarray:
        """Return the top combinations of one vertex per polytope, ranked by summed coordinates."""
        count = columns.shape[1]
        num_polytopes = math.ceil(self.bits / _MAX_POLYTOPE_BITS)
        codes = np.zeros((count, 1), np.int64)
        scores = np.zeros((count, 1))
        for polytope in range(num_polytopes):
            bits = (self.bits + polytope) // num_polytopes
            rng = np.random.default_rng([self.seed, table, polytope])
            rotated = random_rotate(columns, rng)[: 2 ** (bits - 1)].T
            vertices, similarity = self._best(np.hstack([rotated, -rotated]))
            candidates = (codes[:, :, None] << bits | vertices[:, None]).reshape(
                count, -1
            )
            top, scores = self._best(
                (scores[:, :, None] + similarity[:, None]).reshape(count, -1)
            )
            codes = np.take_along_axis(candidates, top, axis=1)
        return codes

    def _best(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of each row's top ``probes`` scores.

        The stable sort makes tie-breaking deterministic across machines.
        """
        top = np.argsort(-scores, axis=1, kind="stable")[:, : self.probes]
        return top, np.take_along_axis(scores, top, axis=1)


def sign_sketches(vectors: np.ndarray) -> np.ndarray:
    """Pack the signs of ``SKETCH_BITS`` rotated coordinates of each vector into longs."""
    padded = _padded_columns(vectors)
    rng = np.random.default_rng(SKETCH_BITS)
    signs = np.vstack(
        [random_rotate(padded, rng)[:64] > 0 for _ in range(SKETCH_BITS // 64)]
    )
    return np.ascontiguousarray(np.packbits(signs.T, axis=1)).view(np.int64)


def sketch_radius(recall: float, cosine: float) -> int:
    """Return the sketch Hamming radius needed to reach ``recall`` for pairs at ``cosine``."""
    flip_prob = math.acos(cosine) / math.pi
    distance_pmf = [
        math.comb(SKETCH_BITS, bits)
        * flip_prob**bits
        * (1 - flip_prob) ** (SKETCH_BITS - bits)
        for bits in range(SKETCH_BITS)
    ]
    return int(np.searchsorted(np.cumsum(distance_pmf), recall)) + 1


def _padded_columns(vectors: np.ndarray) -> np.ndarray:
    count, dim = vectors.shape
    padded = np.zeros((max(1 << (dim - 1).bit_length(), _MIN_PADDED_SIZE), count))
    padded[:dim] = vectors.T
    return padded


def random_rotate(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Apply a pseudo-random rotation to each column in O(d log d); d must be a power of two."""
    dim = len(columns)
    for _ in range(3):
        columns = columns * (rng.choice([-1.0, 1.0], (dim, 1)) / math.sqrt(dim))
        for level in range(dim.bit_length() - 1):
            halves = columns.reshape(2**level, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return columns
