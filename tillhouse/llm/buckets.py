"""Skew-tolerant pairwise comparison of rows within each bucket.

An oversized bucket is split into tiles, and each pair of tiles forms a cell. Every pair of rows is
compared in exactly one cell, no cell holds more than about two tiles, and the cells of a hot bucket
are distributed across all tasks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import is_run_start
from tillhouse.llm.frames import with_lookup
from tillhouse.operators.joins import get_salt_bucket_count

_ONLY_TILE, _LOWER_TILE, _UPPER_TILE = range(3)


@dataclass(frozen=True)
class CellBatch:
    """A batch of complete cells. Compare row i with rows ``[first_partner[i], cell_end[i])``."""

    rows: pa.RecordBatch
    starts: np.ndarray
    first_partner: np.ndarray
    cell_end: np.ndarray


class UnionFind:
    """Union-find over a task's rows, so the task emits one edge per row instead of one per pair."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        root = self.root
        while (is_disjoint := root[left] != root[right]).any():
            left = root[left[is_disjoint]]
            right = root[right[is_disjoint]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root[:] = root[root]


def compare_within_buckets(
    df: DataFrame,
    compare: Callable[[CellBatch], pa.RecordBatch],
    schema: str,
    rows_per_tile: int,
    is_compared: Column | None = None,
) -> DataFrame:
    """Apply ``compare`` within each bucket and return its output.

    ``df`` must have a ``bucket`` column and a ``node`` column that is unique within each bucket.

    Rows where ``is_compared`` is true don't need to be compared with each other. They are assigned
    to the last tiles of their bucket, which are paired only with tiles of the other (pending) rows.
    """
    is_compared = lit(False) if is_compared is None else is_compared
    tile_counts = (
        ceil(count_if(cond) / rows_per_tile) for cond in (~is_compared, is_compared)
    )
    hot_buckets_df = (
        df.groupBy("bucket")
        .agg(array(*tile_counts).alias("tiles"), count("*").alias("size"))
        .filter(col("size") > rows_per_tile)
        .drop("size")
    )
    pending_tiles = coalesce(col("tiles")[0], lit(1))
    compared_tiles = coalesce(col("tiles")[1], lit(0))
    total_tiles = pending_tiles + compared_tiles
    salt = xxhash64("node")
    tile = when(
        is_compared & (compared_tiles > 0), pending_tiles + pmod(salt, compared_tiles)
    )
    own, other = col("own"), col("other")
    paired_tiles = when(own < pending_tiles, total_tiles).otherwise(pending_tiles)
    side = (
        when(own < other, _LOWER_TILE)
        .when(own > other, _UPPER_TILE)
        .otherwise(_ONLY_TILE)
    )
    cell = least(own, other) * total_tiles + greatest(own, other)

    def compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            compare(_build_cell_batch(batch)) for batch in _rebatch_by_cell(batches)
        )

    return (
        with_lookup(df, col("bucket"), hot_buckets_df, "tiles")
        .filter(pending_tiles > 0)
        .withColumn("own", tile.otherwise(pmod(salt, pending_tiles)))
        .withColumn("other", explode(sequence(lit(0), paired_tiles - 1)))
        .select(*df.columns, cell.alias("cell"), side.alias("side"))
        .repartition(get_salt_bucket_count(df.sparkSession), "bucket", "cell")
        .sortWithinPartitions("bucket", "cell", "side")
        .mapInArrow(compare_cells, schema)
    )


def _cell_starts(batch: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(
        is_run_start(batch["bucket"].to_numpy(), batch["cell"].to_numpy())
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no cell spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*buffered, batch])
        last_cell_start = _cell_starts(combined)[-1]
        if last_cell_start:
            yield combined.slice(0, last_cell_start)
        buffered = [combined.slice(last_cell_start)]
    yield from buffered


def _build_cell_batch(batch: pa.RecordBatch) -> CellBatch:
    starts = _cell_starts(batch)
    side = batch["side"].to_numpy()
    sizes = np.diff(starts, append=len(batch))
    cell_end = np.repeat(starts + sizes, sizes)
    upper_start = np.repeat(
        starts + np.add.reduceat(side == _LOWER_TILE, starts), sizes
    )
    next_row = np.arange(1, len(batch) + 1)
    return CellBatch(
        batch, starts, np.choose(side, [next_row, upper_start, cell_end]), cell_end
    )
