"""Find cliques of similar vectors without pairwise comparisons.

Angular distance obeys the triangle inequality, so vectors within half the threshold angle of a
centroid are within the full angle of each other. One cosine per vector therefore verifies all of
its edges in the clique.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from tillhouse.functions.vectors import from_matrix
from tillhouse.llm.frames import with_lookup
from tillhouse.operators.execution import materialize

ROWS_PER_CHUNK = 512

# Much larger than any rounding error, so a pair below the threshold never becomes an edge.
_COSINE_MARGIN = 1e-9


def find_dense_cores(candidates_df: DataFrame, min_cosine: float) -> DataFrame:
    """Return ``(node, copies, core)`` for vectors close to the centroid of their candidate core.

    ``candidates_df`` must have those columns and a finite, non-zero ``embedding``. Any two vectors
    returned with the same ``core`` have a cosine similarity above ``min_cosine``.
    """
    schema = "node long, copies long, core long, direction array<double>"
    df = candidates_df.select("node", "copies", "core", "embedding").mapInArrow(
        _normalize_batches, schema
    )
    df = materialize(df)
    coordinates = sort_array(collect_list(struct("pos", "value")))
    centroids_df = (
        df.select("core", posexplode("direction"))
        .groupBy("core", "pos")
        .agg(F.sum("col").alias("value"))
        .groupBy("core")
        .agg(coordinates["value"].alias("total"))
        .withColumn("norm", sqrt(_dot_product("total", "total")))
        .filter(col("norm") > 1)
        .select("core", struct("total", "norm"))
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _COSINE_MARGIN
    is_in_core = _dot_product("direction", "centre.total") >= half_angle_cosine * col(
        "centre.norm"
    )
    joined_df = with_lookup(df, col("core"), centroids_df, "centre")
    return materialize(joined_df.filter(is_in_core).select("node", "copies", "core"))


def build_core_edges(cores_df: DataFrame) -> DataFrame:
    """Return ``(node, root, partners)`` edges from each node to the smallest node in its core.

    ``partners`` counts the vectors in the core, excluding the node's own copies.
    """
    summary = struct(F.min("node").alias("root"), F.sum("copies").alias("size"))
    joined_df = with_lookup(
        cores_df, col("core"), cores_df.groupBy("core").agg(summary), "all"
    )
    neighbor_count = col("all.size") - col("copies")
    return joined_df.select("node", "all.root", neighbor_count.alias("partners"))


def group_by_dimension(embeddings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and float64 vectors for each distinct embedding dimension.

    Each vector is scaled by a power of two, which is exact and prevents overflow when squaring.
    """
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        vectors = (
            embeddings.take(indices).flatten().to_numpy().astype(float).reshape(-1, dim)
        )
        yield indices, np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )


def _normalize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_CHUNK):
            chunk = batch.slice(start, ROWS_PER_CHUNK)
            for rows, vectors in group_by_dimension(chunk["embedding"]):
                normed = from_matrix(
                    vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                )
                yield chunk.drop_columns("embedding").take(rows).append_column(
                    "direction", normed
                )


def _dot_product(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda a, b: a + b
    )
