"""A persisted inverted file (IVF) index that searches only the cells nearest to each query."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    inline,
    lit,
    rank,
)

from tillhouse.functions.vectors import from_matrix, to_matrix
from tillhouse.operators.clustering import (
    MAX_CELLS_PER_FIT,
    iter_anchor_distances,
    assign_cells,
    fit_cells,
)
from tillhouse.operators.execution import materialize
from tillhouse.operators.joins import union_all
from tillhouse.operators.neighbors import (
    ITEMS_PER_BLOCK,
    QUERIES_PER_BLOCK,
    block_of,
    every_block,
    search_in_place,
    search_tiles,
)
from tillhouse.retrieval.encoders import DIMENSION
from tillhouse.retrieval.search import HITS, usable_vectors
from tillhouse.sources.warehouse import Warehouse

INDEX_NAME = "vector_index"
MIN_PROBES = 8
PROBE_DISTANCE_RATIO = 2.0

# Probing several cells compensates for vectors that another iteration would still reassign.
_REASSIGNMENT_TOLERANCE = 0.05

_CELLS = "index_cells"
_CELL_SCHEMA = "cell int, anchor array<double>, documents long"
_VECTORS = "index_vectors"
_VECTOR_SCHEMA = "doc_id long, embedding array<float>, cell int"


def build_index(
    warehouse: Warehouse,
    documents_df: DataFrame,
    dimension: int = DIMENSION,
    cells_per_fit: int = MAX_CELLS_PER_FIT,
) -> None:
    """Cluster valid ``(doc_id, embedding)`` rows into about sqrt(n) cells and publish the index."""
    vectors_df = usable_vectors(documents_df, "doc_id", dimension)
    assigned_dfs, anchor_dfs, cell_offset = [], [], 0
    for df, anchors in _partition_vectors(
        vectors_df, max(1, math.isqrt(documents_df.count())), cells_per_fit
    ):
        cell_ids = np.arange(cell_offset, cell_offset + len(anchors), dtype=np.int32)
        anchor_table = pa.table({"cell": cell_ids, "anchor": from_matrix(anchors)})
        anchor_dfs.append(materialize(warehouse.spark.createDataFrame(anchor_table)))
        assigned_dfs.append(df.withColumn("cell", col("cell") + cell_offset))
        cell_offset += len(anchors)
    with warehouse.release(INDEX_NAME) as release:
        stored_df = release.write(_VECTORS, _rebalance_by_cell(union_all(assigned_dfs)))
        cell_sizes_df = stored_df.groupBy("cell").agg(count("*").alias("documents"))
        release.write(_CELLS, union_all(anchor_dfs).join(cell_sizes_df, "cell"))


def _partition_vectors(
    vectors_df: DataFrame, k: int, cells_per_fit: int
) -> Iterator[tuple[DataFrame, np.ndarray]]:
    """Yield the assigned rows and anchors of each coarse cluster, with about ``k`` cells in total.

    If ``k`` exceeds ``cells_per_fit``, the vectors are first split into coarse clusters, which are
    then partitioned recursively. Every fit is refined on all of its vectors.
    """
    is_coarse = k > cells_per_fit
    num_cells = min(math.ceil(2 * k / cells_per_fit), cells_per_fit) if is_coarse else k
    cells = fit_cells(vectors_df, num_cells, restless_share=_REASSIGNMENT_TOLERANCE)
    assigned_df = assign_cells(vectors_df, cells).drop("distance")
    cell_sizes = []
    if is_coarse:
        assigned_df = materialize(_rebalance_by_cell(assigned_df))
        cell_sizes = sorted(assigned_df.groupBy("cell").count().collect())
    if len(cell_sizes) < 2:
        yield assigned_df, cells.anchors
        return
    total = sum(size for _, size in cell_sizes)
    for cell_id, size in cell_sizes:
        members_df = assigned_df.filter(col("cell") == cell_id).drop("cell")
        yield from _partition_vectors(
            members_df, max(1, k * size // total), cells_per_fit
        )


def _rebalance_by_cell(df: DataFrame) -> DataFrame:
    """Rebalance to split skewed cells across files, and sort by cell to enable data skipping."""
    return df.hint("rebalance", "cell").sortWithinPartitions("cell")


def search_index(
    warehouse: Warehouse,
    queries_df: DataFrame,
    k: int = HITS,
    *,
    min_probes: int = MIN_PROBES,
    distance_ratio: float = PROBE_DISTANCE_RATIO,
    dimension: int = DIMENSION,
    queries_per_block: int = QUERIES_PER_BLOCK,
    documents_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return ``(query_id, rank, doc_id, distance)`` for each query's approximate top ``k`` documents.

    Distances are exact; a neighbor is missed only if its cell isn't probed. A query probes its
    ``min_probes`` nearest cells, and every cell within ``distance_ratio`` times the nearest cell's
    squared distance (Chen et al., "SPANN", 2021). Queries well inside a cluster scan few cells,
    while queries between clusters scan more to preserve recall.

    If the probes fit in one block, they are broadcast to the stored vectors. Otherwise, large or
    frequently probed cells are split into blocks, and each pair of blocks becomes a bounded task.
    """
    release = warehouse.latest(INDEX_NAME)
    cells_df = release.read(_CELLS, _CELL_SCHEMA)
    queries_df = usable_vectors(queries_df, "query_id", dimension)
    # No stored cell is empty, so k probes always cover k documents if the index has that many.
    probes_df = select_probe_cells(
        queries_df, cells_df, max(k, min_probes), distance_ratio
    )
    documents_df = release.read(_VECTORS, _VECTOR_SCHEMA)
    probe_block = probes_df.limit(queries_per_block + 1).toArrow()
    if len(probe_block) > queries_per_block:
        return _search_in_tiles(
            documents_df, cells_df, probes_df, k, queries_per_block, documents_per_block
        )
    is_probed = col("cell").isin(probe_block["cell"].unique().to_pylist())
    return search_in_place(documents_df.filter(is_probed), probe_block, "cell", k)


def select_probe_cells(
    queries_df: DataFrame,
    cells_df: DataFrame,
    min_probes: int,
    distance_ratio: float,
    anchors_per_block: int = MAX_CELLS_PER_FIT,
) -> DataFrame:
    """Return one row per query and probed ``cell``. Anchors are broadcast one block at a time."""
    num_blocks = math.ceil(cells_df.count() / anchors_per_block)
    if num_blocks <= 1:
        return _find_candidate_cells(
            queries_df, cells_df, min_probes, distance_ratio
        ).drop("gap")
    block_dfs = (
        cells_df.filter(col("cell") % num_blocks == block)
        for block in range(num_blocks)
    )
    candidates_df = union_all(
        materialize(
            _find_candidate_cells(
                queries_df, block_df, min_probes, distance_ratio
            ).drop("embedding")
        )
        for block_df in block_dfs
    )
    window = Window.partitionBy("query_id").orderBy("gap")
    distance = col("gap")
    is_probed = (rank().over(window) <= min_probes) | (
        distance <= F.min(distance).over(window) * distance_ratio
    )
    probes_df = (
        candidates_df.withColumn("is_probed", is_probed)
        .filter("is_probed")
        .select("query_id", "cell")
    )
    return queries_df.join(probes_df, "query_id")


def _find_candidate_cells(
    queries_df: DataFrame, cells_df: DataFrame, min_probes: int, distance_ratio: float
) -> DataFrame:
    """Return one row per query and candidate ``cell``, with the squared distance as ``gap``."""
    anchor_table = cells_df.select("cell", "anchor").toArrow().sort_by("cell")
    if not len(anchor_table):
        return queries_df.withColumns({"cell": lit(0), "gap": lit(0.0)}).limit(0)
    broadcast_anchors = queries_df.sparkSession.sparkContext.broadcast(
        (
            anchor_table["cell"].to_numpy(),
            to_matrix(anchor_table["anchor"].combine_chunks()),
        )
    )
    kth = min(min_probes, len(anchor_table)) - 1

    @arrow_udf("array<struct<cell: int, gap: double>>")
    def find_nearest_cells(embeddings: pa.Array) -> pa.Array:
        cell_ids, anchors = broadcast_anchors.value
        probe_chunks = []
        for distances in iter_anchor_distances(to_matrix(embeddings), anchors):
            thresholds = np.maximum(
                distances.min(axis=1) * distance_ratio,
                np.partition(distances, kth)[:, kth],
            )
            query_idx, cell_idx = np.nonzero(distances <= thresholds[:, None])
            probes = pa.StructArray.from_arrays(
                [cell_ids[cell_idx], distances[query_idx, cell_idx]], ["cell", "gap"]
            )
            offsets = np.searchsorted(query_idx, np.arange(len(distances) + 1)).astype(
                np.int32
            )
            probe_chunks.append(pa.ListArray.from_arrays(offsets, probes))
        return pa.concat_arrays(probe_chunks)

    return queries_df.select("*", inline(find_nearest_cells("embedding")))


def _search_in_tiles(
    documents_df: DataFrame,
    cells_df: DataFrame,
    probes_df: DataFrame,
    k: int,
    queries_per_block: int,
    documents_per_block: int,
) -> DataFrame:
    probes_df = materialize(probes_df)
    # Safe to broadcast: three numbers per probed cell, and a trillion vectors need a million cells.
    block_counts_df = broadcast(
        probes_df.groupBy("cell")
        .agg(ceil(count("*") / queries_per_block).alias("query_blocks"))
        .join(cells_df, "cell")
        .withColumn("blocks", ceil(col("documents") / documents_per_block))
        .select("cell", "query_blocks", "blocks")
    )
    tile_keys = ["cell", "block", "query_block"]
    documents_df = (
        documents_df.join(block_counts_df, "cell")
        .withColumn("block", block_of("doc_id", col("blocks")))
        .withColumn("query_block", every_block(col("query_blocks")))
        .select("doc_id", "embedding", *tile_keys)
    )
    probes_df = (
        probes_df.join(block_counts_df, "cell")
        .withColumn("block", every_block(col("blocks")))
        .withColumn("query_block", block_of("query_id", col("query_blocks")))
        .select("query_id", "embedding", *tile_keys)
    )
    return search_tiles(documents_df, probes_df, tile_keys, k)
