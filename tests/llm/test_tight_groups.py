"""Test that large near-duplicate clusters get exact link counts without pairwise comparison."""

import numpy as np
import pyarrow as pa

from tests.llm.corpus import reference_connected_components
from tests.support import records
from tillhouse.llm import similar_vectors
from tillhouse.llm.directions import find_dense_cores


def make_near_duplicate_vectors(
    seed: int, noise: np.ndarray, dim: int = 64
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(size=dim) + noise[:, None] * rng.normal(size=(len(noise), dim))


def pairwise_cosine_similarity(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def table(spark, vectors: np.ndarray):
    columns = {"vec_id": np.arange(len(vectors)), "embedding": vectors.tolist()}
    return spark.createDataFrame(pa.table(columns))


def test_all_core_pairs_meet_similarity_threshold_regardless_of_magnitude(spark):
    cluster = make_near_duplicate_vectors(1, np.linspace(0, 0.6, 200))
    scaled = cluster * 10.0 ** np.random.default_rng(1).integers(-200, 200, (200, 1))
    opposite_vectors = [[1.0, 0.0], [-1.0, 1e-200]]
    columns = {
        "node": range(202),
        "copies": [1] * 202,
        "core": [-1] * 200 + [-2] * 2,
        "embedding": scaled.tolist() + opposite_vectors,
    }
    cores_df = find_dense_cores(spark.createDataFrame(pa.table(columns)), 0.9)
    core_nodes = [row["node"] for row in records(cores_df)]
    assert 50 < len(core_nodes) and max(core_nodes) < 200
    assert (
        pairwise_cosine_similarity(cluster[core_nodes]).min()
        >= 0.9
        > pairwise_cosine_similarity(cluster).min()
    )


def test_cores_border_points_and_exact_duplicates_match_brute_force(spark):
    loose_cluster = make_near_duplicate_vectors(2, np.linspace(0, 0.4, 150))
    dense_cluster = make_near_duplicate_vectors(3, np.full(100, 0.05))
    outliers = np.random.default_rng(4).normal(size=(100, 64))
    vectors = np.vstack([loose_cluster, dense_cluster, dense_cluster[:9], outliers])
    np.random.default_rng(5).shuffle(vectors)
    vectors_df = table(spark, vectors)
    groups_df = similar_vectors.embedding_groups(
        vectors_df, recall=1 - 1e-7, rows_per_tile=64
    )
    actual = records(groups_df.orderBy("vec_id"))
    adjacency = pairwise_cosine_similarity(vectors) >= 0.9
    assert [row["n_links"] for row in actual] == (adjacency.sum(axis=1) - 1).tolist()
    expected_components = reference_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )
    assert [row["component_id"] for row in actual] == expected_components


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def fail_on_verify(cells, **_):
        raise AssertionError(f"{len(cells.rows)} rows were compared")

    monkeypatch.setattr(similar_vectors, "_verify", fail_on_verify)
    vectors_df = table(spark, make_near_duplicate_vectors(6, np.full(500, 1e-6)))
    actual = records(similar_vectors.embedding_groups(vectors_df, rows_per_tile=64))
    assert {(row["n_links"], row["component_id"]) for row in actual} == {(499, 0)}
