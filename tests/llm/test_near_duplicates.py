"""Test SimHash and embedding near-duplicate groups against brute-force pairwise comparison."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    assert_conflicting_columns_unchanged,
    documents,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import row_multiset, records, settings
from tillhouse.llm import queries
from tillhouse.llm.cross_polytope import CrossPolytopeHash, random_rotate
from tillhouse.llm.simhash import (
    band_masks,
    drop_near_duplicates,
    find_near_pairs,
    simhash_groups,
)
from tillhouse.llm.similar_vectors import embedding_groups


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_simhash_groups(fingerprints: list[int]) -> list[int]:
    pairs = ((a, b) for a in range(len(fingerprints)) for b in range(a))
    near_pairs = (
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    return reference_connected_components(len(fingerprints), near_pairs)


def make_embeddings_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    embeddings = pa.array(list(vectors), pa.list_(pa.float32()))
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": embeddings}))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_counters_match_brute_force_hamming_distance(radius):
    rng = np.random.default_rng(radius)
    bit_flips = (
        np.packbits(rng.random((500, 64)) < 0.04, axis=1).view(np.uint64).ravel()
    )
    fingerprints = (
        bit_flips ^ rng.integers(2**64, size=3, dtype=np.uint64)[np.arange(500) % 3]
    )
    starts, ends = rng.integers(501, size=(2, 500))
    actual = [
        pair
        for batch in find_near_pairs(fingerprints, starts, ends, radius)
        for pair in zip(*batch)
    ]
    assert actual and sorted(actual) == [
        (a, b)
        for a in range(500)
        for b in range(starts[a], ends[a])
        if int(fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize("count", [10, 10**9, 10**12])
def test_near_fingerprints_share_a_bucket_at_any_corpus_size(count):
    rng = random.Random(1)
    masks = band_masks(count, 3, 4_096)
    assert count / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 4 * 4_096
    for _ in range(2_000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & differing_bits == 0 for mask in masks)


def test_fingerprints_match_reference_on_edge_case_texts(spark, tmp_path):
    texts = [
        None,
        "",
        " \t\x0b",
        "One",
        "one\x0cTWO",
        "É é\xa0x\x1f y z",
        "a b c d",
        "a a a a a b",
    ]
    texts += [generate_text(1, 30_000), generate_text(1, 30_000).upper()]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = list(map(plain_fingerprint, texts))
    expected = zip(
        range(len(texts)),
        (f"{bits:016x}" for bits in fingerprints),
        reference_simhash_groups(fingerprints),
    )
    assert row_multiset(
        queries.simhash_duplicates(spark, str(tmp_path))
    ) == row_multiset(list(expected))


def test_transitive_groups_match_brute_force_when_hot_buckets_are_tiled(spark):
    rng = random.Random(2)
    texts = [generate_text(n, 150) for n in range(4)]
    for _ in range(250):
        words = rng.choice(texts).split()
        words[rng.randrange(150)] = str(rng.random())
        texts.append(" ".join(words))
    rng.shuffle(texts)
    expected = reference_simhash_groups(list(map(plain_fingerprint, texts)))
    assert 4 < len(set(expected)) < 200
    with settings(spark, NO_BROADCAST_CONF):
        actual = simhash_groups(documents(spark, texts), rows_per_tile=4)
        assert row_multiset(actual, "doc_id", "component_id") == row_multiset(
            list(enumerate(expected))
        )


def test_deduplication_keeps_one_full_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c, d = (generate_text(n, 50) for n in range(4))
    rows = [(5, a), (3, a.upper()), (None, a), (7, b), (7, b), (7, c), (None, d)]
    rows += [(8, ""), (9, None)]
    docs = with_conflicting_columns(
        documents(spark, [r[1] for r in rows], [r[0] for r in rows])
    )
    actual = records(drop_near_duplicates(docs))
    expected = [(3, a.upper()), (7, b), (7, c), (None, d), (8, "")]
    assert row_multiset(
        [(row["doc_id"], row["text"]) for row in actual]
    ) == row_multiset(expected)
    assert_conflicting_columns_unchanged(actual)


def test_hadamard_rotation_is_orthogonal():
    rotated = random_rotate(np.eye(64), np.random.default_rng(1))
    assert rotated.T @ rotated == pytest.approx(np.eye(64))


@pytest.mark.parametrize(("bits", "dimension"), [(7, 3), (12, 64), (24, 200)])
def test_lsh_meets_target_recall_for_small_and_large_hash_tables(bits, dimension):
    vectors, orthogonal = np.random.default_rng(9).normal(size=(2, 600, dimension))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal -= vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    neighbours = 0.9 * vectors + math.sqrt(0.19) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )
    hasher = CrossPolytopeHash(bits, probes=4).reaching(0.99, 0.9)
    collisions = [
        bool({*a} & {*b})
        for a, b in zip(hasher.buckets(vectors), hasher.buckets(neighbours))
    ]
    assert np.mean(collisions) >= 0.97
    assert hasher.tables < CrossPolytopeHash(bits, probes=1).reaching(0.99, 0.9).tables


@pytest.mark.parametrize("rows_per_tile", [2_048, 40], ids=["whole buckets", "tiles"])
def test_links_are_counted_once_and_meet_similarity_threshold(spark, rows_per_tile):
    rng = np.random.default_rng(3)
    cluster_ids = np.where(np.arange(600) % 3, rng.integers(100, size=600), 0)
    vectors = rng.normal(size=(100, 48))[cluster_ids] + rng.normal(0, 0.3, (600, 48))
    vectors[::10] = vectors[0]
    vectors = vectors.astype(np.float32)
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    is_similar = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(600, dtype=bool)
    groups = embedding_groups(
        make_embeddings_df(spark, vectors), rows_per_tile=rows_per_tile
    )
    actual = groups.toArrow().sort_by("vec_id")
    n_links = actual["n_links"].to_numpy()
    components = actual["component_id"].to_numpy()
    assert (
        n_links <= is_similar.sum(axis=1)
    ).all() and n_links.sum() >= 0.995 * is_similar.sum()
    assert (
        np.mean(
            components
            == reference_connected_components(600, zip(*np.nonzero(is_similar)))
        )
        >= 0.99
    )
    assert (actual["kept"].to_numpy() == (components == np.arange(600))).all()


def test_invalid_vectors_have_no_links_and_threshold_is_inclusive(spark):
    invalid = [
        None,
        [],
        [0, 0, 0],
        [1, None, 0],
        [math.nan, 1, 0],
        [math.inf, 1, 0],
    ] * 2
    valid = [
        [3, 1, 0],
        [3, 0, 1],
        [3, 1],
        [3e30, 1e30],
        [-1, 0, 0],
        [-1, 0, 0],
        [3, 1, 0],
    ]
    vectors = make_embeddings_df(spark, invalid + valid, [*range(16), 16, 16, None])
    expected = [(n, 0, n, True) for n in range(12)] + [
        (12, 1, 12, True),
        (13, 1, 12, False),
        (14, 1, 14, True),
        (15, 1, 14, False),
        (16, 1, 16, True),
        (16, 1, 16, True),
        (None, 0, None, True),
    ]
    assert row_multiset(
        embedding_groups(with_conflicting_columns(vectors))
    ) == row_multiset(expected)
    assert embedding_groups(vectors.limit(0)).isEmpty()
