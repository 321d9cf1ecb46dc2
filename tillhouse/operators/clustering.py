"""Deterministic k-means clustering, independent of row order and partitioning."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, posexplode, xxhash64
from pyspark.sql.types import StructType

from tillhouse.functions.vectors import from_matrix, squared_distances, to_matrix

# Each fit broadcasts its anchors. More cells than this require a second level of clustering.
MAX_CELLS_PER_FIT = 8_192
_CANDIDATES_PER_SEED = 4
_ROWS_PER_DISTANCE_BLOCK = 2_048


@dataclass(frozen=True)
class Cells:
    """Fitted k-means cells. Vectors are assigned to the nearest anchor; centres are cell means."""

    anchors: np.ndarray
    centres: np.ndarray


def fit_cells(
    vectors: DataFrame, k: int, *, restless_share: float = 0.01, max_passes: int = 1_000
) -> Cells:
    """Cluster the ``embedding`` column into at most ``k`` cells.

    Runs Lloyd's algorithm on all rows until the fraction reassigned is at most ``restless_share``,
    and raises ``RuntimeError`` if it doesn't converge within ``max_passes`` iterations. Each
    iteration is a single scan that returns a sum and a count per cell.
    """
    if not 1 <= k <= MAX_CELLS_PER_FIT:
        raise ValueError(
            f"k must be from 1 to {MAX_CELLS_PER_FIT}, so that anchors can be broadcast"
        )
    anchors = _select_seeds(vectors, k)
    if not len(anchors):
        return Cells(anchors, anchors)
    centroids, _ = _run_lloyd_iteration(vectors, anchors, anchors)
    for _ in range(max_passes):
        next_centroids, reassigned_fraction = _run_lloyd_iteration(
            vectors, centroids, anchors
        )
        if reassigned_fraction <= restless_share:
            return Cells(anchors, centroids)
        anchors, centroids = centroids, next_centroids
    raise RuntimeError(f"The cells were not stable after {max_passes} passes")


def assign_cells(vectors: DataFrame, cells: Cells) -> DataFrame:
    """Add each row's ``cell`` and its squared ``distance`` from that cell's centroid."""
    broadcast_cells = vectors.sparkSession.sparkContext.broadcast(
        (cells.anchors, cells.centres)
    )

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, centroids = broadcast_cells.value
        for batch in batches:
            matrix = to_matrix(batch["embedding"])
            cell_ids = _find_nearest_cells(matrix, anchors).astype(np.int32)
            distance = np.square(matrix - centroids[cell_ids]).sum(axis=1)
            yield batch.append_column("cell", cell_ids).append_column(
                "distance", distance
            )

    schema = (
        StructType(list(vectors.schema))
        .add("cell", "integer")
        .add("distance", "double")
    )
    return vectors.mapInArrow(assign, schema)


def iter_anchor_distances(
    matrix: np.ndarray, anchors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield squared distances from each row to every anchor, in bounded blocks of rows."""
    # Casting to float32 drops a mean's low-order bits, which vary with summation order.
    anchors = anchors.astype(np.float32)
    for start in range(0, len(matrix), _ROWS_PER_DISTANCE_BLOCK):
        yield squared_distances(
            matrix[start : start + _ROWS_PER_DISTANCE_BLOCK], anchors
        )


def _find_nearest_cells(matrix: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [block.argmin(axis=1) for block in iter_anchor_distances(matrix, anchors)]
    )


def _select_seeds(vectors: DataFrame, k: int) -> np.ndarray:
    """Select up to ``k`` distinct seeds by farthest-first traversal of the lowest-hash vectors."""
    hashed = vectors.select("embedding", xxhash64("embedding").alias("hash"))
    lowest_hashes = (
        hashed.select("hash").distinct().orderBy("hash").limit(k * _CANDIDATES_PER_SEED)
    )
    candidates = (
        hashed.join(broadcast(lowest_hashes), "hash")
        .distinct()
        .toArrow()
        .sort_by("hash")
    )
    if not len(candidates):
        return np.empty((0, 0))
    matrix = to_matrix(candidates["embedding"].combine_chunks()).astype(np.float64)
    min_distances = np.full(len(matrix), np.inf)
    seed_indices = []
    for _ in range(min(k, len(matrix))):
        seed_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, squared_distances(matrix, matrix[seed_indices[-1:]])[:, 0]
        )
        min_distances[seed_indices[-1]] = -np.inf
    return matrix[seed_indices]


def _run_lloyd_iteration(
    vectors: DataFrame, anchors: np.ndarray, previous_anchors: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the new centroids and the fraction of rows reassigned since ``previous_anchors``."""
    broadcast_anchors = vectors.sparkSession.sparkContext.broadcast(
        (anchors, previous_anchors)
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current, previous = broadcast_anchors.value
        sums = np.zeros((len(current), current.shape[1] + 2))
        for batch in batches:
            matrix = to_matrix(batch["embedding"])
            cell_ids = _find_nearest_cells(matrix, current)
            reassigned = cell_ids != _find_nearest_cells(matrix, previous)
            sort_order = cell_ids.argsort(kind="stable")
            nonempty_cells, offsets = np.unique(cell_ids[sort_order], return_index=True)
            terms = np.column_stack([np.ones(len(cell_ids)), reassigned, matrix])
            sums[nonempty_cells] += np.add.reduceat(terms[sort_order], offsets)
        nonempty_cells = np.flatnonzero(sums[:, 0])
        yield pa.record_batch(
            {"cell": nonempty_cells, "sums": from_matrix(sums[nonempty_cells])}
        )

    totals = (
        vectors.select("embedding")
        .mapInArrow(compute_partial_sums, "cell long, sums array<double>")
        .select("cell", posexplode("sums").alias("position", "value"))
        .groupBy("cell", "position")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    broadcast_anchors.destroy()
    sums = np.zeros((len(anchors), anchors.shape[1] + 2))
    sums[totals["cell"].to_numpy(), totals["position"].to_numpy()] = totals[
        "value"
    ].to_numpy()
    cell_sizes = sums[:, :1]
    reassigned = sums[:, 1]
    coordinate_sums = sums[:, 2:]
    centroids = np.divide(
        coordinate_sums, cell_sizes, out=anchors.copy(), where=cell_sizes > 0
    )
    return centroids, reassigned.sum() / cell_sizes.sum()
