"""Connected components using alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest path, and the edge list never grows.
Each step is a ``min`` aggregation and a join, so no task has to collect a node's adjacency list.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from tillhouse.operators.execution import RollingMaterializer
from tillhouse.operators.joins import HotKeys, skew_join

EDGES_PER_LOCAL_CONTRACTION = 500_000


def connected_components(
    input_edges: DataFrame, batch_size: int = EDGES_PER_LOCAL_CONTRACTION
) -> DataFrame:
    """Return ``(node, root)`` for every non-root node. A root is its component's smallest node.

    ``input_edges`` has two columns of the same type. Edges are undirected and may be duplicated.
    """
    materializer = RollingMaterializer()
    edges = materializer.store(_canonicalize_edges(input_edges, *input_edges.columns))
    coalesced_edges = edges.coalesce(edges.count() // batch_size + 1)
    edges = materializer.store(_contract_locally(coalesced_edges, batch_size))
    while not _is_star_forest(edges):
        edges = materializer.store(_large_star(edges))
        edges = materializer.store(_contract_locally(_small_star(edges), batch_size))
    return edges


def _canonicalize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``root``, dropping self-loops and duplicates."""
    return (
        edges.filter(col(src) != col(dst))
        .select(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's smallest neighbour, if that is smaller than the root."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return skew_join(edges, min_roots, "root", "left", hot=HotKeys(edges)).select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its roots to the smallest of those roots."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    redirected = skew_join(edges, min_roots, "node", hot=HotKeys(edges)).select(
        "root", "smallest"
    )
    return _canonicalize_edges(min_roots.union(redirected), "node", "smallest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("is_root", "id"))
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("uses"), F.min("is_root").alias("only_root")
    )
    return degrees.filter((col("uses") > 1) & (col("only_root") == 0)).isEmpty()


def _contract_locally(edges: DataFrame, batch_size: int) -> DataFrame:
    """Contract paths within each bounded batch of edges to reduce the number of iterations."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                buffer.append(batch.slice(start, batch_size))
                if sum(map(len, buffer)) >= batch_size:
                    yield _contract_batch(pa.concat_batches(buffer))
                    buffer = []
        if buffer:
            yield _contract_batch(pa.concat_batches(buffer))

    return edges.mapInArrow(contract_partition, edges.schema)


def _contract_batch(edges: pa.RecordBatch) -> pa.RecordBatch:
    ids = pc.unique(pa.concat_arrays(edges.columns)).sort()
    src, dst = (pc.index_in(endpoints, ids).to_numpy() for endpoints in edges.columns)
    root = np.arange(len(ids))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(ids)))
    return pa.record_batch(
        {"node": ids.take(non_roots), "root": ids.take(root[non_roots])}
    )
