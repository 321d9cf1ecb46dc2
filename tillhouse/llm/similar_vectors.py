"""Near-duplicate embedding detection using cross-polytope LSH and exact cosine verification.

Identical vectors are deduplicated first. Buckets are then prefiltered with 128-bit sketches, so a
full vector is shuffled only to buckets where it has a candidate match. A pair that collides in
several buckets is counted only in the one with the lowest key. Tasks emit a neighbor count and one
spanning edge per vector, so the full list of pairs is never materialized.

A dense cluster of near-duplicates in a hot bucket forms a core, whose edges are derived from one
cosine per vector. A core acts as a bucket with a lower key than any LSH bucket, so its members
never need pairwise comparison.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_append,
    array_contains,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    forall,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.functions.vectors import from_matrix
from tillhouse.llm.arrays import records
from tillhouse.llm.buckets import CellBatch, UnionFind, compare_within_buckets
from tillhouse.llm.cross_polytope import CrossPolytopeHash, sign_sketches, sketch_radius
from tillhouse.llm.directions import (
    ROWS_PER_CHUNK,
    group_by_dimension,
    build_core_edges,
    find_dense_cores,
)
from tillhouse.llm.frames import hash_key, with_lookup
from tillhouse.operators.components import connected_components
from tillhouse.operators.execution import materialize
from tillhouse.operators.joins import union_all

ROWS_PER_BUCKET = 256
ROWS_PER_TILE = 2048

_MIN_BITS = 7


def embedding_groups(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    probes: int = 4,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Vectors are linked when their double-precision cosine similarity is at least ``min_cosine``,
    with no false positives. Regardless of table size, a pair at the threshold is found with
    probability ``recall``, and more similar pairs with higher probability. ``component_id`` is the
    smallest id in the connected component, and the vector with that id is marked ``kept``.

    Only vectors of the same dimension are compared. A row has no links if its id is null, or if its
    vector is null, empty, all zeros or contains a null or non-finite value. Duplicate rows are
    linked to each other.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and 0 < probes <= 2**_MIN_BITS):
        raise ValueError(
            "min_cosine must be in (0, 1], recall in (0, 1) and probes in [1, 128]"
        )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    key = when(is_valid & col("vec_id").isNotNull(), hash_key(col("embedding")))
    keyed_df = vectors.select("vec_id", "embedding", key.alias("key"))
    distinct_df = materialize(
        keyed_df.filter(col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.min("vec_id").cast("long").alias("node"),
            count("*").alias("copies"),
            any_value("embedding").alias("embedding"),
        )
    )
    bits = max(
        _MIN_BITS, (distinct_df.count() * probes // ROWS_PER_BUCKET).bit_length()
    )
    stage_recall = math.sqrt(recall)
    hasher = CrossPolytopeHash(bits, probes).reaching(stage_recall, min_cosine)
    radius = sketch_radius(stage_recall, min_cosine)
    edges_df = _find_similarity_edges(
        distinct_df,
        _hash_vectors(distinct_df, hasher),
        min_cosine,
        radius,
        rows_per_tile,
    )

    link_count = col("copies") - 1 + coalesce("partners", lit(0))
    groups_df = (
        distinct_df.select("key", "node", "copies")
        .join(
            edges_df.groupBy("node").agg(F.sum("partners").alias("partners")),
            "node",
            "left",
        )
        .join(connected_components(edges_df.select("node", "root")), "node", "left")
        .filter(link_count > 0)
        .select(
            "key",
            struct(link_count.alias("links"), coalesce("root", "node").alias("root")),
        )
    )
    component_id = coalesce("group.root", "vec_id")
    return with_lookup(
        keyed_df.drop("embedding"), col("key"), groups_df, "group"
    ).select(
        "vec_id",
        coalesce("group.links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _hash_vectors(distinct_df: DataFrame, hasher: CrossPolytopeHash) -> DataFrame:
    """Compute the LSH ``buckets`` and sign ``sketch`` for each ``node``."""

    @arrow_udf("buckets array<long>, sketch array<long>")
    def compute_hashes(embeddings: pa.Array) -> pa.Array:
        keys, sketches = (
            _map_vectors(embeddings, fn) for fn in (hasher.buckets, sign_sketches)
        )
        return records(buckets=from_matrix(keys), sketch=from_matrix(sketches))

    hashed_df = distinct_df.select("node", compute_hashes("embedding").alias("hashes"))
    return materialize(hashed_df).select("node", "hashes.*")


def _find_similarity_edges(
    distinct_df: DataFrame,
    hashed_df: DataFrame,
    min_cosine: float,
    radius: int,
    rows_per_tile: int,
) -> DataFrame:
    """Return ``(node, root, partners)`` spanning edges, counting each of a node's links once."""
    exploded_df = hashed_df.select("node", explode("buckets").alias("bucket"))
    hot_buckets_df = materialize(
        exploded_df.groupBy("bucket").count().filter(col("count") > rows_per_tile)
    )
    core_edge_dfs, overlaps_df = [], None
    node_cores_df = hashed_df.select(
        "node", lit(None).cast("long").alias("core")
    ).limit(0)
    if not hot_buckets_df.isEmpty():
        cores_df = find_dense_cores(
            distinct_df.join(
                _assign_largest_hot_bucket(exploded_df, hot_buckets_df), "node"
            ),
            min_cosine,
        )
        core_edge_dfs = [build_core_edges(cores_df)]
        node_cores_df = cores_df.select("node", "core")
        overlaps_df = _find_overlapping_buckets(
            hashed_df.join(node_cores_df, "node", "left"), hot_buckets_df
        )
    with_cores_df = hashed_df.join(node_cores_df, "node", "left")
    candidate_buckets_df = _find_candidate_buckets(
        with_cores_df, overlaps_df, radius, rows_per_tile
    )
    candidates_df = materialize(
        distinct_df.drop("key")
        .join(candidate_buckets_df, "node")
        .join(node_cores_df, "node", "left")
    )
    bucket_keys = _append_core_bucket("visits.bucket").alias("visited")
    verified_edges_df = compare_within_buckets(
        candidates_df.select(
            "node", "copies", "embedding", bucket_keys, inline("visits")
        ),
        partial(_verify, min_cosine=min_cosine),
        "node long, root long, partners long",
        rows_per_tile,
        col("have_met"),
    )
    return materialize(union_all([verified_edges_df, *core_edge_dfs]))


def _assign_largest_hot_bucket(
    exploded_df: DataFrame, hot_buckets_df: DataFrame
) -> DataFrame:
    """Assign each ``node`` in a hot bucket to its largest, encoded as a negative ``core`` key."""
    return (
        with_lookup(exploded_df, col("bucket"), hot_buckets_df, "size")
        .filter(col("size").isNotNull())
        .groupBy("node")
        .agg(bitwise_not(F.max(struct("size", "bucket"))["bucket"]).alias("core"))
    )


def _append_core_bucket(buckets: str) -> Column:
    return when(col("core").isNull(), col(buckets)).otherwise(
        array_append(buckets, col("core"))
    )


def _find_candidate_buckets(
    hashed_df: DataFrame, overlaps_df: DataFrame | None, radius: int, rows_per_tile: int
) -> DataFrame:
    """Return each ``node``'s buckets that hold another sketch within Hamming distance ``radius``.

    Nodes with no such bucket are omitted.
    """
    exploded_df = hashed_df.withColumn("bucket", explode("buckets"))
    already_compared = lit(False)
    if overlaps_df is not None:
        exploded_df = with_lookup(exploded_df, col("bucket"), overlaps_df, "earlier")
        lower_bucket = col("earlier")
        already_compared = (col("core") == lower_bucket) | array_contains(
            "buckets", lower_bucket
        )
    candidates_df = compare_within_buckets(
        exploded_df.select(
            "node",
            "bucket",
            already_compared.eqNullSafe(True).alias("have_met"),
            "sketch",
        ),
        partial(_filter_by_sketch_distance, radius=radius),
        "node long, bucket long, have_met boolean",
        rows_per_tile,
        col("have_met"),
    )
    candidate_buckets = collect_set(struct("bucket", "have_met"))
    return candidates_df.groupBy("node").agg(candidate_buckets.alias("visits"))


def _find_overlapping_buckets(
    hashed_df: DataFrame, hot_buckets_df: DataFrame
) -> DataFrame:
    """For each hot bucket, find the core or lower-keyed bucket sharing the most vectors with it.

    A large cluster of near-duplicates creates a hot bucket in every hash table, but only needs to
    be compared in one of them.
    """
    bucket_keys = _append_core_bucket("buckets").alias("places")
    exploded_df = hashed_df.select(bucket_keys, explode("buckets").alias("bucket"))
    return (
        with_lookup(exploded_df, col("bucket"), hot_buckets_df, "size")
        .filter(col("size").isNotNull())
        .select("bucket", explode("places").alias("earlier"))
        .filter(col("earlier") < col("bucket"))
        .groupBy("bucket", "earlier")
        .count()
        .groupBy("bucket")
        .agg(max_by("earlier", "count"))
    )


def _filter_by_sketch_distance(cells: CellBatch, radius: int) -> pa.RecordBatch:
    n_rows = len(cells.rows)
    sketches = (
        cells.rows["sketch"]
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(n_rows, -1)
        .T.copy()
    )
    is_candidate = np.zeros(n_rows, bool)
    for start in cells.starts:
        end = cells.cell_end[start]
        for offset in range(start, end, ROWS_PER_CHUNK):
            left = slice(offset, min(offset + ROWS_PER_CHUNK, end))
            right = slice(cells.first_partner[offset], end)
            distances = sum(
                np.bitwise_count(bits[left, None] ^ bits[right]) for bits in sketches
            )
            in_radius = (distances <= radius) & (
                np.r_[right] >= cells.first_partner[left, None]
            )
            is_candidate[left] |= in_radius.any(axis=1)
            is_candidate[right] |= in_radius.any(axis=0)
    return cells.rows.select(["node", "bucket", "have_met"]).filter(is_candidate)


def _verify(cells: CellBatch, min_cosine: float) -> pa.RecordBatch:
    nodes, copies, bucket = (
        cells.rows[name].to_numpy() for name in ("node", "copies", "bucket")
    )
    neighbor_counts = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(len(nodes))
    for left, right, is_similar in _find_similar_pairs(cells, min_cosine):
        bucket_lists = (cells.rows["visited"].take(side) for side in (left, right))
        is_edge = is_similar & ~_share_lower_bucket(bucket[left[0]], *bucket_lists)
        neighbor_counts[left] += is_edge @ copies[right]
        neighbor_counts[right] += copies[left] @ is_edge
        while (
            unmerged := is_edge
            & (union_find.root[left][:, None] != union_find.root[right])
        ).any():
            left_mask = unmerged.any(axis=1)
            right_mask = unmerged.any(axis=0)
            union_find.link(left[left_mask], right[unmerged.argmax(axis=1)[left_mask]])
            union_find.link(
                left[unmerged.argmax(axis=0)[right_mask]], right[right_mask]
            )
    linked = np.flatnonzero(neighbor_counts)
    return pa.record_batch(
        {
            "node": nodes[linked],
            "root": nodes[union_find.root[linked]],
            "partners": neighbor_counts[linked],
        }
    )


def _find_similar_pairs(
    cells: CellBatch, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield matched left indices, right indices and their pairwise match mask in bounded chunks."""
    for start in cells.starts:
        end = cells.cell_end[start]
        for rows, vectors in group_by_dimension(cells.rows["embedding"][start:end]):
            rows = rows + start
            squared_norms = np.einsum("ij,ij->i", vectors, vectors)
            query_indices = np.flatnonzero(cells.first_partner[rows] < end)
            for offset in range(0, len(query_indices), ROWS_PER_CHUNK):
                left = query_indices[offset : offset + ROWS_PER_CHUNK]
                first_candidate = cells.first_partner[rows[left]]
                right = slice(np.searchsorted(rows, first_candidate[0]), None)
                norms = np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
                is_similar = vectors[left] @ vectors[right].T / norms >= min_cosine
                is_similar &= rows[right] >= first_candidate[:, None]
                left_mask = is_similar.any(axis=1)
                right_mask = is_similar.any(axis=0)
                if left_mask.any():
                    yield rows[left][left_mask], rows[right][right_mask], is_similar[
                        left_mask
                    ][:, right_mask]


def _share_lower_bucket(bucket: int, left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return a pairwise mask of left and right bucket lists that share a key below ``bucket``."""
    shares_bucket = np.zeros((len(left), len(right)), bool)
    left_keys = left.flatten().to_numpy()
    right_keys = right.flatten().to_numpy()
    left_rows, right_rows = (
        side.value_parent_indices().to_numpy() for side in (left, right)
    )
    for key in np.intersect1d(left_keys[left_keys < bucket], right_keys):
        right_has_key = (
            np.bincount(right_rows[right_keys == key], minlength=len(right)) > 0
        )
        shares_bucket[left_rows[left_keys == key]] |= right_has_key
    return shares_bucket


def _map_vectors(
    embeddings: pa.Array, fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``fn`` to vectors batched by dimension and return one row per vector in input order."""
    row_indices, results = [], []
    for start in range(0, len(embeddings), ROWS_PER_CHUNK):
        for rows, vectors in group_by_dimension(
            embeddings[start : start + ROWS_PER_CHUNK]
        ):
            row_indices.append(start + rows)
            results.append(fn(vectors))
    return np.vstack(results)[np.argsort(np.concatenate(row_indices))]
