"""Materialize shared intermediate results and run independent Spark jobs concurrently."""

import math
import threading
from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.joins import estimate_size_bytes, get_salt_bucket_count
from tillhouse.sources.folders import Folder, TemporaryFolder, create_scratch_folder

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_BYTES_PER_CORE = 4 * 2**20
_MIN_BYTES_PER_TASK = 2**19

# Compressed ids and amounts expand about 4x in a shuffle, and 20x once joined and sorted.
_MAX_BYTES_PER_TASK = 16 * 2**20
_STORED_BYTES_PER_PARTITION = 4 * 2**20


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back.

    Unlike a cache, the result survives executor loss, supports column pruning for each reader, and
    gives the planner an accurate size for choosing a join strategy.
    """
    return _store(rows, create_scratch_folder(rows.sparkSession, "stage"))


class MaterializedSteps:
    """Materializes each named step once, even when concurrent jobs request it."""

    def __init__(self) -> None:
        self._locks: dict[Hashable, threading.Lock] = {}
        self._stored: dict[Hashable, DataFrame] = {}

    def get(self, name: Hashable, build_step: Callable[[], DataFrame]) -> DataFrame:
        """Return the step's materialized result. Callers block only on the step they request."""
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._stored:
                self._stored[name] = materialize(build_step())
            return self._stored[name]


class RollingMaterializer:
    """Materializes successive steps, keeping only the latest in scratch storage."""

    def __init__(self) -> None:
        self._latest: TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous step, which can no longer be read."""
        folder = create_scratch_folder(rows.sparkSession, "step")
        materialized = _store(rows, folder)
        if self._latest:
            self._latest.discard()
        self._latest = folder
        return materialized


def _store(rows: DataFrame, folder: Folder) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a table only if it is too small to give every core an input split."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    num_partitions = min(size_bytes // _MIN_BYTES_PER_TASK, num_cores)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _BYTES_PER_CORE
        else rows
    )


def get_partition_size_settings(
    spark: SparkSession, stored_bytes: int
) -> dict[str, int]:
    """Return Spark settings that scale partition count rather than partition size, to avoid spills.

    Session settings that already produce smaller partitions are preserved.
    """
    num_partitions = max(
        get_salt_bucket_count(spark),
        math.ceil(stored_bytes / _STORED_BYTES_PER_PARTITION),
    )
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    config_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    capped_sizes = {
        name: min(parse_bytes(spark.conf.get(name)), _MAX_BYTES_PER_TASK)
        for name in config_keys
    }
    return capped_sizes | {"spark.sql.shuffle.partitions": num_partitions}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job(item)`` concurrently for each item, so that small jobs can use idle cores.

    The first error is raised after all jobs finish. Jobs inherit the caller's job group.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run the given jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
