"""Vectorized helpers for ragged arrays: many short lists stored as one flat array."""

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the SplitMix64 finalizer, which is bijective."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a hash for each sliding window of ``window_size`` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:num_windows]
    for shift in range(1, window_size):
        window_hashes = splitmix64(window_hashes) + hashes[shift : shift + num_windows]
    return window_hashes


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert list sizes to start offsets in the flat array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, end)`` ranges into parallel arrays of range indices and values."""
    sizes = np.maximum(ends - starts, 0)
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - sizes_to_offsets(sizes)[:-1])[range_ids],
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[is_run_start(values)]


def first_occurrence_mask(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each hash within its group."""
    is_first = np.zeros(len(hashes), bool)
    keys = splitmix64(group_ids) + hashes
    order = np.argsort(keys)
    is_first[np.minimum.reduceat(order, np.flatnonzero(is_run_start(keys[order])))] = (
        True
    )
    return is_first


def build_struct_lists(row_ids: np.ndarray, num_rows: int, **fields) -> pa.Array:
    """Group ``fields`` into one list of structs per row. ``row_ids`` must be sorted ascending."""
    offsets = np.searchsorted(row_ids, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, records(**fields))


def records(**fields) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
