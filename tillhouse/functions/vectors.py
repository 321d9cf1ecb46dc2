"""Validate embedding columns and convert them between Arrow and NumPy within tasks."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_max, array_min, lit, size


def is_valid_vector(vector: Column | str, dimension: int) -> Column:
    """Check whether the vector has exactly ``dimension`` elements, all finite and non-null."""
    # With no match, array_contains returns null rather than false if the array contains a null.
    has_no_null_or_nan = array_contains(vector, lit(math.nan).cast("float")).eqNullSafe(
        False
    )
    is_finite = (array_max(vector) < math.inf) & (array_min(vector) > -math.inf)
    return (size(vector) == dimension) & has_no_null_or_nan & is_finite


def is_zero(vector: Column | str) -> Column:
    """Check whether every element of the vector is 0."""
    return (array_max(vector) == 0) & (array_min(vector) == 0)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow list array of equal-length vectors to a matrix of row vectors."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one vector per row."""
    num_rows, dimension = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * dimension, matrix.ravel()
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared L2 distances between left and right rows with one matrix product."""
    left = np.asarray(left, np.float64)
    right = np.asarray(right, np.float64)
    distances = left @ right.T
    distances *= -2.0
    distances += squared_norms(left)[:, None]
    distances += squared_norms(right)
    return distances


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)
