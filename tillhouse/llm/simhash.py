"""Near-duplicate document detection with SimHash and bit-sliced Hamming distances.

Fingerprints within Hamming distance d differ in at most d bands, so bucketing them by every
combination of all but d bands (Manku et al., 2007) finds every matching pair. Identical
fingerprints are deduplicated first. Within a bucket, fingerprints are stored as bit planes: one
machine word holds the same bit of 64 fingerprints, carry-save adders compute 64 distances at once,
and a block is pruned as soon as all of its counters have overflowed.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import sizes_to_offsets, expand_ranges, is_run_start
from tillhouse.llm.batches import make_text_udf
from tillhouse.llm.buckets import CellBatch, UnionFind, compare_within_buckets
from tillhouse.llm.frames import (
    hash_key,
    repartition_if_small,
    text_or_empty,
    with_lookup,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.execution import materialize
from tillhouse.operators.joins import unique_column_name

SHINGLE_SEED = 42
ROWS_PER_TILE = 4096

_MAX_TABLES = 64
_BLOCKS_PER_CHUNK = 16_384
_PLANES_PER_CHECK = 8
_ALL_LANES_MASK = np.uint64(2**64 - 1)
_LOW_LANE_MASKS = np.array([2**lanes - 1 for lanes in range(65)], np.uint64)


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row of ``docs``.

    Documents match when their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest ID in the connected component. Texts without words have
    fingerprint 0 and are matched as usual. Duplicate rows are preserved. Rows with a null ID still
    connect other rows; ``component_id`` is null only if every ID in the component is null.
    """
    grouped = _assign_duplicate_groups(
        docs, [col("doc_id")], shingle_words, max_distance, rows_per_tile
    )
    component_id = coalesce("keeper.doc_id", "doc_id")
    return grouped.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the full row with the smallest ID (nulls last) in each ``simhash_groups`` component.

    Different texts with the same ID count as different documents. Duplicate rows collapse to one.
    """
    key = hash_key(col("doc_id"), text_or_empty())
    id_cols = [col("doc_id"), key.alias("key")]
    keep_flags = materialize(
        _assign_duplicate_groups(
            docs, id_cols, shingle_words, max_distance, ROWS_PER_TILE
        )
        .filter(col("keeper").isNotNull())
        .groupBy("key", (col("key") == col("keeper.key")).alias("stays"))
        .count()
        .filter(~col("stays") | (col("count") > 1))
        .drop("count")
    )
    keep_col = unique_column_name("stays", docs)
    flagged_df = with_lookup(docs, key, keep_flags, keep_col)
    unique_df = flagged_df.filter(col(keep_col).isNull()).drop(keep_col)
    if keep_flags.filter("stays").isEmpty():
        return unique_df
    duplicates_df = flagged_df.filter(keep_col).withColumn(keep_col, key)
    return unique_df.unionByName(
        duplicates_df.dropDuplicates([keep_col]).drop(keep_col)
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash as a long: the bitwise majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    return make_text_udf(
        lambda texts: [_compute_simhash(doc, shingle_words) for doc in texts], "long"
    )(text)


def _compute_simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    majority = _unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int.from_bytes(
        np.packbits(majority, bitorder="little"), "little", signed=True
    )


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, rows_per_tile: int
) -> DataFrame:
    """Return edges spanning each near-duplicate group of the distinct fingerprints in ``node``."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    masks = band_masks(nodes.count(), max_distance, rows_per_tile)
    buckets = [xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks]
    bucketed_df = nodes.select("node", explode(array(*buckets)).alias("bucket"))
    find_edges = partial(_find_spanning_edges, radius=max_distance)
    return compare_within_buckets(
        bucketed_df, find_edges, "node long, root long", rows_per_tile
    )


def band_masks(num_fingerprints: int, radius: int, rows_per_bucket: int) -> list[int]:
    """Return signed bit masks such that fingerprints within ``radius`` match under at least one.

    Larger inputs use more and wider masks, so that a typical bucket fits in one tile.
    """
    num_bands = radius + 1
    while (
        num_fingerprints
        > rows_per_bucket * 2 ** (64 * (num_bands - radius) // num_bands)
        and math.comb(num_bands + 1, radius) <= _MAX_TABLES
    ):
        num_bands += 1
    band_bits = [
        sum(1 << bit for bit in range(band, 64, num_bands)) for band in range(num_bands)
    ]
    masks = map(sum, combinations(band_bits, num_bands - radius))
    return [mask - 2**64 if mask >= 2**63 else mask for mask in masks]


def _assign_duplicate_groups(
    docs: DataFrame,
    id_cols: list[Column],
    shingle_words: int,
    radius: int,
    rows_per_tile: int,
) -> DataFrame:
    """Return each row's IDs, fingerprint and canonical record (``keeper``, null for singletons)."""
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        repartition_if_small(docs).select(*id_cols, fingerprint_col)
    )
    sort_key = struct(
        col("doc_id").isNull().alias("unnamed"), *fingerprints.columns[:-1]
    )
    nodes = materialize(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min(sort_key).alias("keeper"), count("*").alias("size")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(nodes.select("node"), radius, rows_per_tile)
    )
    components = roots.union(roots.select("root", "root").distinct())
    members = materialize(
        nodes.join(components, "node", "left")
        .filter(col("root").isNotNull() | (col("size") > 1))
        .select("node", coalesce("root", "node").alias("root"), "keeper")
    )
    canonical_df = with_lookup(
        members, col("root"), members.groupBy("root").agg(F.min("keeper")), "keeper"
    )
    return with_lookup(
        fingerprints,
        col("fingerprint"),
        canonical_df.select("node", "keeper"),
        "keeper",
    )


def _find_spanning_edges(cells: CellBatch, radius: int) -> pa.RecordBatch:
    nodes = cells.rows["node"].to_numpy()
    union_find = UnionFind(len(nodes))
    for pair in find_near_pairs(
        nodes.view(np.uint64), cells.first_partner, cells.cell_end, radius
    ):
        union_find.link(*pair)
    non_roots = np.flatnonzero(union_find.root != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes[non_roots], "root": nodes[union_find.root[non_roots]]}
    )


def find_near_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of pairs (i, j) within ``radius`` where ``starts[i] <= j < ends[i]``."""
    planes = _to_bit_planes(fingerprints)
    first_block = starts // 64
    end_block = np.where(starts < ends, (ends + 63) // 64, starts // 64)
    chunk_ids = sizes_to_offsets(end_block - first_block)[:-1] // _BLOCKS_PER_CHUNK
    for rows in np.split(
        np.arange(len(fingerprints)), np.flatnonzero(is_run_start(chunk_ids))[1:]
    ):
        range_idx, block = expand_ranges(first_block[rows], end_block[rows])
        row = rows[range_idx]
        before_start, before_end = (
            _LOW_LANE_MASKS[np.clip(bound[row] - 64 * block, 0, 64)]
            for bound in (starts, ends)
        )
        matches, lanes = _find_matching_lanes(
            radius, fingerprints[row], planes, block, before_start | ~before_end
        )
        match_idx, lane = np.nonzero(_unpack_bits(lanes))
        yield row[matches[match_idx]], 64 * block[matches[match_idx]] + lane


def _find_matching_lanes(
    radius: int,
    queries: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    excluded: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of queries with a match in their block, and masks of the matching lanes.

    Each lane has a bit-sliced counter, initialized to overflow into ``excluded`` at ``radius + 1``.
    """
    width = max(radius.bit_length(), 1)
    initial_count = 2**width - 1 - radius
    counters = np.zeros((width, len(queries)), np.uint64)
    counters[[digit for digit in range(width) if initial_count >> digit & 1]] = (
        _ALL_LANES_MASK
    )
    query_idx = np.arange(len(queries))
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[plane][blocks]
            ^ ((queries >> np.uint64(plane)) & np.uint64(1)) * _ALL_LANES_MASK
            for plane in (bit, bit + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (counters[0] & partial_sum)
        counters[0] ^= partial_sum
        for digit in range(1, width):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        excluded = excluded | carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(excluded != _ALL_LANES_MASK)
            query_idx, queries, blocks = (
                query_idx[active],
                queries[active],
                blocks[active],
            )
            excluded = excluded[active]
            counters = counters[:, active]
            if not len(query_idx):
                break
    return query_idx, ~excluded


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so ``planes[b, k]`` holds bit b of fingerprints 64k to 64k + 63, one per lane."""
    bit_matrix = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64))).T
    return np.ascontiguousarray(
        np.packbits(bit_matrix, axis=1, bitorder="little")
    ).view(np.uint64)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)
