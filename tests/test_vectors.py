"""Test nearest-neighbour search, clustering and the stored index against brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.support import row_multiset, records
from tillhouse.operators.clustering import assign_cells, fit_cells
from tillhouse.plans import retrieval
from tillhouse.plans.inputs import read_auxiliary_table
from tillhouse.retrieval.index import (
    MIN_PROBES,
    PROBE_DISTANCE_RATIO,
    build_index,
    select_probe_cells,
    search_index,
)


def make_embeddings_df(spark, id_col: str, vectors):
    embeddings = pa.array(list(vectors), pa.list_(pa.float32()))
    return spark.createDataFrame(
        pa.table({id_col: np.arange(len(vectors)), "embedding": embeddings})
    )


def make_clustered_vectors(count: int, seed: int) -> np.ndarray:
    """Generate vectors around 12 centroids; every third vector duplicates the first centroid."""
    centroids = np.random.default_rng(0).normal(size=(12, 16))
    rng = np.random.default_rng(seed)
    vectors = centroids[rng.integers(12, size=count)] + rng.normal(0, 0.3, (count, 16))
    vectors[::3] = centroids[0]
    return vectors.astype(np.float32)


def brute_force_knn(documents: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    hits = []
    for query_id, query in enumerate(queries.astype(np.float64)):
        distances = np.square(query - documents).sum(axis=1)
        nearest = np.argsort(distances, kind="stable")[:k]
        hits += [
            (query_id, rank, doc, distances[doc])
            for rank, doc in enumerate(nearest, start=1)
        ]
    return hits


@pytest.mark.parametrize(
    "queries_per_block", [1_000, 16], ids=["broadcast", "in blocks"]
)
def test_index_is_exact_when_all_cells_are_probed(spark, warehouse, queries_per_block):
    documents = make_clustered_vectors(900, 1)
    queries = make_clustered_vectors(30, 2)
    build_index(warehouse, make_embeddings_df(spark, "doc_id", documents), dimension=16)
    hits = search_index(
        warehouse,
        make_embeddings_df(spark, "query_id", queries),
        min_probes=1_000,
        dimension=16,
        queries_per_block=queries_per_block,
        documents_per_block=50,
    )
    assert row_multiset(hits) == row_multiset(brute_force_knn(documents, queries, 5))


def test_in_cluster_queries_probe_few_cells(spark, warehouse):
    build_index(
        warehouse,
        make_embeddings_df(spark, "doc_id", make_clustered_vectors(10_000, 1)),
        dimension=16,
    )
    cells = warehouse.read("index_cells")
    queries = make_embeddings_df(spark, "query_id", make_clustered_vectors(30, 2))
    assert (
        select_probe_cells(queries, cells, MIN_PROBES, PROBE_DISTANCE_RATIO).count()
        < 0.15 * 30 * cells.count()
    )


def test_index_reaches_90_percent_recall_on_sample_queries(spark, data_root):
    sample_dir = str(data_root / "sf0.1")
    exact_hits = records(retrieval.knn_search(spark, sample_dir))
    kth_distances = {
        hit["query_id"]: hit["distance"] for hit in exact_hits if hit["rank"] == 5
    }
    hits = records(retrieval.ann_search(spark, sample_dir))
    assert len({(hit["query_id"], hit["doc_id"]) for hit in hits}) == len(exact_hits)
    assert (
        np.mean([hit["distance"] <= kth_distances[hit["query_id"]] for hit in hits])
        >= 0.9
    )


def test_index_reaches_90_percent_recall_on_unclustered_vectors(spark, warehouse):
    vectors = np.random.default_rng(5).normal(size=(2_100, 48)).astype(np.float32)
    documents = vectors[:2_000]
    queries = vectors[2_000:]
    build_index(warehouse, make_embeddings_df(spark, "doc_id", documents), dimension=48)
    hits = search_index(
        warehouse, make_embeddings_df(spark, "query_id", queries), dimension=48
    )
    expected = row_multiset(
        [(hit[0], hit[2]) for hit in brute_force_knn(documents, queries, 5)]
    )
    assert (
        row_multiset(hits, "query_id", "doc_id") & expected
    ).total() >= 0.9 * expected.total()


@pytest.mark.parametrize("cells_per_fit", [8_192, 128], ids=["one level", "two levels"])
def test_large_index_stores_all_vectors_and_reaches_90_percent_recall(
    spark, warehouse, cells_per_fit
):
    documents = make_clustered_vectors(30_000, 1)
    queries = make_clustered_vectors(60, 2)
    build_index(
        warehouse, make_embeddings_df(spark, "doc_id", documents), 16, cells_per_fit
    )
    cells = warehouse.read("index_cells")
    queries_df = make_embeddings_df(spark, "query_id", queries)
    assert warehouse.read("index_vectors").count() == 30_000 and cells.count() > 128
    hits = row_multiset(
        search_index(warehouse, queries_df, dimension=16), "query_id", "doc_id"
    )
    expected = row_multiset(
        [(hit[0], hit[2]) for hit in brute_force_knn(documents, queries, 5)]
    )
    assert (hits & expected).total() >= 0.9 * expected.total()
    single_block, multi_block = (
        select_probe_cells(
            queries_df, cells, MIN_PROBES, PROBE_DISTANCE_RATIO, block_size
        )
        for block_size in (999, 100)
    )
    assert row_multiset(single_block, "query_id", "cell") == row_multiset(
        multi_block, "query_id", "cell"
    )


def test_fit_cells_raises_when_not_converged(spark):
    vectors = make_embeddings_df(
        spark, "doc_id", np.random.default_rng(1).normal(size=(500, 2)).astype("f4")
    )
    with pytest.raises(RuntimeError, match="not stable"):
        fit_cells(vectors, 8, restless_share=0, max_passes=1)


def test_cells_converge_and_report_distances_to_centroids(spark, data_dir):
    vectors = read_auxiliary_table(spark, data_dir, "doc_vectors")
    rows = (
        retrieval.vector_index_cells(spark, data_dir).join(vectors, "doc_id").toArrow()
    )
    matrix = np.array(rows["embedding"].to_pylist())
    cell_ids = rows["cell"].to_numpy()
    unique_cells, centroid_indices = np.unique(cell_ids, return_inverse=True)
    centroids = np.array(
        [matrix[cell_ids == cell_id].mean(axis=0) for cell_id in unique_cells]
    )
    distances = np.square(matrix[:, None] - centroids).sum(axis=2)
    assigned_distances = distances[np.arange(len(cell_ids)), centroid_indices]
    assert len(rows) == vectors.filter("size(embedding) = 384").count()
    assert 8 <= len(unique_cells) and unique_cells.max() < 16
    assert rows["distance"].to_numpy() == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-6) >= 0.98


def test_cell_assignments_are_independent_of_partitioning(spark):
    vectors = make_embeddings_df(spark, "doc_id", make_clustered_vectors(600, 3))
    single_partition, multi_partition = (
        row_multiset(assign_cells(df, fit_cells(df, 8)), "doc_id", "cell")
        for df in (vectors.coalesce(1), vectors.repartition(5))
    )
    assert single_partition == multi_partition
    assert len({cell for doc_id, cell in single_partition if doc_id % 3 == 0}) == 1


def test_fewer_distinct_vectors_than_cells(spark):
    vectors = make_embeddings_df(spark, "doc_id", [[0.0, 0.0], [1.0, 1.0], [0.0, 0.0]])
    assert row_multiset(
        assign_cells(vectors, fit_cells(vectors, 16)), "distance"
    ) == row_multiset([(0.0,)] * 3)
