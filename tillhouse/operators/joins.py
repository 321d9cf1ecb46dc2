"""Join and union helpers that mitigate data skew by spreading hot keys across tasks."""

import math
import zlib
from collections.abc import Iterable
from functools import cache, cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, StringType, TimestampType

MAX_HOT_KEYS = 1_000

# Tables below this size are too small to cause stragglers. Larger ones are sampled down to it.
SAMPLE_BYTES = 4 * 2**20

# Hashing a few columns distinguishes rows well enough, and lets Spark prune the rest.
_SALT_COLUMNS = 4
_SALT_TYPES = (NumericType, StringType, DateType, TimestampType)
_MIN_SAMPLE_OCCURRENCES = 8


class HotKeys:
    """Detects hot values in a table's key columns, sampling lazily when a join first needs them.

    Pass a table that is cheap to scan, such as the stored source of a join input.
    The sample only affects how work is distributed, never the result.
    """

    def __init__(self, table: DataFrame):
        self._table = table
        self.of = cache(self._sample)

    @cached_property
    def are_possible(self) -> bool:
        return estimate_size_bytes(self._table) > SAMPLE_BYTES

    def matches(self, key: str) -> Column | None:
        """Return a predicate matching hot values of ``key``, or None if there are none."""
        return col(key).isin(self.of(key)) if self.of(key) else None

    def _sample(self, key: str) -> list:
        """Return up to ``MAX_HOT_KEYS`` values that would each fill half a shuffle partition.

        Nulls are excluded because they never match in a join.
        """
        if not self.are_possible:
            return []
        fraction = min(SAMPLE_BYTES / estimate_size_bytes(self._table), 0.01)
        counts = self._table.select(key).sample(fraction, seed=0).groupBy(key).count()
        max_keys = min(
            2 * get_salt_bucket_count(self._table.sparkSession), MAX_HOT_KEYS
        )
        candidates = counts.filter(
            col("count") * max_keys >= counts.agg(F.sum("count")).scalar()
        )
        hot_keys = candidates.filter(
            col(key).isNotNull() & (col("count") >= _MIN_SAMPLE_OCCURRENCES)
        )
        return [row[key] for row in hot_keys.collect()]


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    hot_on_right: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join where either side may be skewed.

    The right side is broadcast if Spark estimates it is small enough. Otherwise, keys found by
    ``hot`` are salted: left rows are spread across salt buckets and right rows are replicated to
    every bucket. ``hot_on_right`` does the reverse within the same join, for single-key inner and
    left joins. A key that is hot on both sides is spread over a square grid of salt buckets.

    Remaining skew is left to adaptive query execution (AQE). AQE splits a partition only if both
    inputs come directly from a shuffle and nothing downstream relies on the join's partitioning,
    which rules out aggregating by the join key just before or after the join. The join condition
    therefore also includes a hash of the key, giving the join its own partitioning. Hashes don't
    compress, so the hash is computed on demand and never shuffled.
    """
    keys = [on] if isinstance(on, str) else on
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise TypeError(
            f"{keys} must have the same types on both sides, or their hashes differ"
        )
    key = keys[0]
    null_salt_col, left_salt_col, right_salt_col, matched_col = (
        unique_column_name(name, left, right)
        for name in ("null_lane", "left_lane", "right_lane", "matched")
    )

    def may_need_salting(hot_keys: HotKeys | None) -> bool:
        return bool(hot_keys and hot_keys.are_possible and not is_small(right))

    can_replicate_left = how in ("inner", "left") and len(keys) == 1
    left_hot_values = hot.of(key) if may_need_salting(hot) else []
    right_hot_values = (
        hot_on_right.of(key)
        if can_replicate_left and may_need_salting(hot_on_right)
        else []
    )
    if right_hot_values and how == "left":
        # Unmatched replicas are dropped later, so only salt keys known to exist on the right.
        existing_keys = (
            right.filter(col(key).isin(right_hot_values)).select(key).distinct()
        )
        right_hot_values = [row[0] for row in existing_keys.collect()]

    salt_cols = []
    if left_hot_values:
        left, right = _salt_hot_keys(
            left, right, key, left_hot_values, right_hot_values, left_salt_col
        )
        salt_cols.append(left_salt_col)
    if right_hot_values:
        right, left = _salt_hot_keys(
            right, left, key, right_hot_values, left_hot_values, right_salt_col
        )
        right = right.withColumn(matched_col, lit(True))
        salt_cols.append(right_salt_col)
    right_aliases = {
        name: unique_column_name(f"partner_{n}", left, right)
        for n, name in enumerate(keys + salt_cols)
    }
    if how in ("left", "left_anti") and may_need_salting(hot):
        # Hashing skips nulls, so this salt only redistributes rows with a null join key.
        left = left.withColumn(
            null_salt_col, when(col(key).isNull(), spark_partition_id())
        )
        salt_cols.append(null_salt_col)
    seed = lit(zlib.crc32(repr((left.columns, right.columns, how)).encode()))
    hash_condition = xxhash64(seed, *keys, *salt_cols) == xxhash64(
        seed, *right_aliases.values()
    )
    key_conditions = [col(name) == col(right_aliases[name]) for name in keys]
    left, right = _move_keys_first(left, keys), right.withColumnsRenamed(right_aliases)
    joined = left.join(right, [hash_condition, *key_conditions], how)
    if right_hot_values and how == "left":
        joined = joined.filter(
            coalesce(matched_col, ~col(key).isin(right_hot_values), lit(True))
        )
    return joined.drop(matched_col, *salt_cols, *right_aliases.values())


def partition_columns(key: str) -> list[Column]:
    """Return partition expressions that co-locate rows by key, hash first for faster sorting."""
    return [xxhash64(key), col(key)]


def copartitioned_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Equi-join unskewed inputs, keeping the result partitioned by ``partition_columns(key)``."""
    right_key = unique_column_name("partner", left, right)
    conditions = [
        left_col == right_col
        for left_col, right_col in zip(
            partition_columns(key), partition_columns(right_key)
        )
    ]
    return (
        _move_keys_first(left, [key])
        .join(right.withColumnRenamed(key, right_key), conditions, how)
        .drop(right_key)
    )


def _move_keys_first(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.select(
        *keys, *[_quote_identifier(name) for name in rows.columns if name not in keys]
    )


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: str,
    hot_values: list,
    other_hot_values: list,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each hot row of ``skewed_df``; replicate those of ``other_df`` per salt.

    The salt is derived from row values and the input partition, so unlike a random salt it is
    stable across task retries.
    """
    max_buckets = get_salt_bucket_count(skewed_df.sparkSession)
    num_buckets = when(
        col(key).isin(other_hot_values), math.isqrt(max_buckets - 1) + 1
    ).otherwise(max_buckets)
    is_hot = col(key).isin(hot_values)
    scalar_cols = [
        field.name
        for field in skewed_df.schema
        if isinstance(field.dataType, _SALT_TYPES)
    ]
    row_hash = xxhash64(
        spark_partition_id(), *map(_quote_identifier, scalar_cols[:_SALT_COLUMNS])
    )
    row_salt = when(is_hot, pmod(row_hash, num_buckets).cast("int")).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_buckets - 1).otherwise(0)))
    return skewed_df.withColumn(salt_col, row_salt), other_df.withColumn(
        salt_col, all_salts
    )


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name not used by any of the DataFrames, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets needed to spread a hot key over all shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)


def is_small(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate in bytes. For a stored table, this is its total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
