"""Keyed tables that incremental jobs write one numbered batch at a time.

A committed batch is never rewritten, and a job can read a table's state before a given batch.
Together these make batch replay idempotent, regardless of where the batch was interrupted.

Rows are stored sorted by the hash bucket of their key. Lookups push bucket predicates down to
Parquet, which skips most other data, so small batches stay cheap as the history grows.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, shiftright
from pyspark.sql.types import StructType

from tillhouse.operators.execution import materialize
from tillhouse.operators.joins import skew_join
from tillhouse.operators.keys import member_hash
from tillhouse.operators.ranking import deduplicate_by_key
from tillhouse.sources.warehouse import RESTATED_SUFFIX, Warehouse, get_active_parts

BATCH_ID_COLUMN = "_batch"
DELETED_COLUMN = "_deleted"

_BUCKET_COLUMN = "_bucket"
_BUCKET_BITS = 20
_MAX_FILTER_BUCKETS = 1_024
_BUCKETS_PER_PREDICATE = 8
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2_000}


def batch_label(batch_id: int) -> str:
    """Return a zero-padded part label that sorts in batch order."""
    return f"{batch_id:012d}"


class BatchLog:
    """An append-only table supporting lookups by ``key`` as of the batch written by ``extend``.

    Every ``fan_in`` parts at the same level are compacted into one, so the number of parts to read
    grows logarithmically with the batch count and their paths need no directory listing.
    """

    def __init__(self, warehouse: Warehouse, name: str, key: str, fan_in: int = 8):
        self._warehouse = warehouse
        self._name = name
        self._key = key
        self._fan_in = fan_in

    def extend(self, df: DataFrame, batch_id: int) -> "LogView":
        """Append a batch. Every batch from 0 onward must be written, even if it is empty."""
        df = _rebalance_by_bucket(
            df.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("long")), [self._key]
        )

        def read_batches(batch_ranges: list[range]) -> DataFrame:
            paths = [
                self._warehouse.part_path(*self._place(batch_range))
                for batch_range in batch_ranges
            ]
            return self._warehouse.spark.read.schema(df.schema).parquet(*paths)

        end, size = batch_id + 1, 1
        self._warehouse.append(
            self._name, df, batch_label(batch_id), **_SMALL_PAGE_OPTIONS
        )
        while end % (size * self._fan_in) == 0:
            compaction_range = range(end - size * self._fan_in, end)
            merged_df = read_batches(
                [range(start, start + size) for start in compaction_range[::size]]
            )
            name, label = self._place(compaction_range)
            self._warehouse.append(
                name,
                _rebalance_by_bucket(merged_df, [self._key]),
                label,
                **_SMALL_PAGE_OPTIONS,
            )
            size = len(compaction_range)
        return LogView(
            read_batches([range(batch_id, end)]),
            read_batches(self._cover(end)),
            self._key,
            batch_id,
        )

    def _cover(self, end: int) -> list[range]:
        """Return the batch ranges of the fewest parts that cover all batches before ``end``."""
        batch_ranges, size = [], 1
        while end:
            while end % (size * self._fan_in):
                batch_ranges.append(range(end - size, end))
                end -= size
            size *= self._fan_in
        return batch_ranges

    def _place(self, batch_range: range) -> tuple[str, str]:
        """Return the table name and part label for a batch range."""
        if len(batch_range) == 1:
            return self._name, batch_label(batch_range.start)
        return f"{self._name}_by_{len(batch_range)}", batch_label(batch_range.start)


class LogView:
    """A snapshot of a log as of a given batch, with that batch's rows flagged by ``is_new``."""

    def __init__(
        self, batch_df: DataFrame, snapshot_df: DataFrame, key: str, batch_id: int
    ):
        self._so_far = snapshot_df
        self._key = key
        self._batch_id = batch_id
        self.new = self._flagged(batch_df)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``keys_df``."""
        if not self._batch_id:
            return skew_join(
                self.new, keys_df.select(self._key).distinct(), self._key, "left_semi"
            )
        return self._flagged(_filter_by_keys(self._so_far, keys_df.select(self._key)))

    def _flagged(self, df: DataFrame) -> DataFrame:
        return df.withColumn("is_new", col(BATCH_ID_COLUMN) == self._batch_id).drop(
            BATCH_ID_COLUMN, _BUCKET_COLUMN
        )


class KeyedTable:
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    A merge writes only changed rows, and readers select the latest row for each key. Periodic
    compaction writes a full snapshot, which bounds how much data a reader must scan.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: list[str],
        schema: str,
        merges_per_compaction: int = 16,
    ):
        self._warehouse = warehouse
        self._name = f"{name}_changes"
        self._keys = keys
        self._schema = StructType.fromDDL(
            f"{schema}, {BATCH_ID_COLUMN} long, {DELETED_COLUMN} boolean"
        )
        self._merges_per_compaction = merges_per_compaction
        self.columns = self._schema.fieldNames()[:-2]

    def read(
        self,
        *,
        before: int | None = None,
        matching: DataFrame | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the current rows, or the snapshot preceding batch ``before``.

        ``matching`` filters the result to the keys it contains. ``columns`` selects which columns
        to return in addition to the key columns.
        """
        df = self.history(before=before)
        if matching is not None and self._live_parts(before):
            df = _filter_by_keys(df, matching.select(*self._keys))
        if len(self._live_parts(before)) > 1:
            df = deduplicate_by_key(df, self._keys, [desc(BATCH_ID_COLUMN)])
        output_columns = self.columns if columns is None else [*self._keys, *columns]
        return df.filter(~col(DELETED_COLUMN)).select(*output_columns)

    def history(
        self, *, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read current rows plus any uncompacted versions and tombstones, without a shuffle.

        If ``near`` is given, rows outside the hash buckets of its keys may be pruned.
        """
        labels = self._live_parts(before)
        schema = StructType([*self._schema]).add(_BUCKET_COLUMN, "long")
        df = self._warehouse.read_parts(self._name, labels, schema)
        if near is None or not labels:
            return df
        return _prune_buckets(df, near.select(*self._keys))

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert changes, expecting at most one row per key. A true ``_deleted`` deletes the key."""
        if DELETED_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED_COLUMN, lit(False))
        self._store(
            changes_df.withColumn(BATCH_ID_COLUMN, lit(batch_id)), batch_label(batch_id)
        )
        if len(self._live_parts(batch_id + 1)) > self._merges_per_compaction:
            value_columns = [
                name
                for name in [*self.columns, BATCH_ID_COLUMN]
                if name not in self._keys
            ]
            snapshot_df = self.read(before=batch_id + 1, columns=value_columns)
            label = batch_label(batch_id) + RESTATED_SUFFIX
            self._store(snapshot_df.withColumn(DELETED_COLUMN, lit(False)), label)

    def next_batch(self) -> int:
        """Return the next batch ID, or 0 if no batch has been written."""
        labels = self._warehouse.parts(self._name)
        return int(labels[-1].removesuffix(RESTATED_SUFFIX)) + 1 if labels else 0

    def _store(self, df: DataFrame, label: str) -> None:
        columns = [col(field.name).cast(field.dataType) for field in self._schema]
        df = _rebalance_by_bucket(df.select(*columns), self._keys)
        self._warehouse.append(self._name, df, label, **_SMALL_PAGE_OPTIONS)

    def _live_parts(self, before: int | None) -> list[str]:
        labels = self._warehouse.parts(self._name)
        if before is not None:
            labels = [label for label in labels if label < batch_label(before)]
        return get_active_parts(labels)


def _bucket(keys: Sequence[str]) -> Column:
    return shiftright(member_hash(*keys), 63 - _BUCKET_BITS)


def _rebalance_by_bucket(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebalance and sort by bucket, splitting skewed buckets across files and merging small ones."""
    bucketed_df = df.withColumn(_BUCKET_COLUMN, _bucket(keys))
    return bucketed_df.hint("rebalance", _BUCKET_COLUMN).sortWithinPartitions(
        _BUCKET_COLUMN
    )


def _filter_by_keys(stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    keys_df = materialize(keys_df.distinct())
    return skew_join(
        _prune_buckets(stored_df, keys_df), keys_df, keys_df.columns, "left_semi"
    )


def _prune_buckets(stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter rows to the keys' buckets, unless there are more than ``_MAX_FILTER_BUCKETS``."""
    buckets = (
        keys_df.select(_bucket(keys_df.columns))
        .distinct()
        .take(_MAX_FILTER_BUCKETS + 1)
    )
    if len(buckets) > _MAX_FILTER_BUCKETS:
        return stored_df
    # Parquet prunes pages by each value of a short IN list, but only by the min/max of a long one.
    bucket_chunks = batched(
        sorted(str(row[0]) for row in buckets), _BUCKETS_PER_PREDICATE
    )
    predicates = [
        expr(f"{_BUCKET_COLUMN} IN ({', '.join(chunk)})") for chunk in bucket_chunks
    ] or [lit(False)]
    while len(predicates) > 1:
        predicates = [reduce(or_, pair) for pair in batched(predicates, 2)]
    return stored_df.filter(predicates[0])
