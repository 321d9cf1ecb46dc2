"""Top-k, deduplication and ranking without shuffling a whole group or table to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from tillhouse.operators.execution import materialize

SortOrder = Sequence[Column | str]


def ascending(*col_names: str) -> list[Column]:
    """Build ascending, nulls-last sort expressions for tie-breaking. Strings sort by code point."""
    return [asc_nulls_last(name) for name in col_names]


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with a leading 1-based ``rank``. Each task emits only its top k."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit on the map side (for k up to 1,000 by default), so each task
    shuffles at most k rows per group, even for skewed keys.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def count_with_smallest(
    df: DataFrame, keys: Sequence[str], value: Column, k: int
) -> DataFrame:
    """Compute each group's ``count`` and ``k`` ``smallest`` values in one scan, keeping duplicates.

    Each partition is sorted and assigned round-robin to ``k`` buckets, so each of a group's k
    smallest values is the minimum of a bucket. Only the bucket minimums and counts are shuffled.
    Keys and values must not be null.
    """
    bucket = struct(spark_partition_id(), monotonically_increasing_id() % k)
    bucket_stats = materialize(
        df.select(*keys, value.alias("_value"))
        .sortWithinPartitions(*keys, "_value")
        .withColumn("_lane", bucket)
        .groupBy(*keys, "_lane")
        .agg(count("*").alias("count"), F.min("_value").alias("_value"))
        .drop("_lane")
    )
    smallest = (
        top_k_per_group(bucket_stats, keys, ["_value"], k)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_value")).alias("smallest"))
    )
    return (
        bucket_stats.groupBy(*keys)
        .agg(F.sum("count").alias("count"))
        .join(smallest, list(keys))
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Keep the first row for each key according to ``order_by``."""
    return top_k_per_group(df, keys, order_by, 1).drop("rank")


def rank_all(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Return all rows with a leading ``rank`` column, numbered consecutively from 1.

    Each range partition is sorted and numbered independently, then offset by the row count of
    the preceding partitions. Partitions are materialized first so task retries can't renumber rows.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    rows_before = F.sum("_size").over(Window.orderBy("_range")) - col("_size")
    offsets = (
        partitioned_df.groupBy("_range")
        .agg(count("*").alias("_size"), F.min("_serial").alias("_first"))
        .select("_range", (rows_before - col("_first") + 1).alias("_shift"))
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of input size.
    return partitioned_df.join(broadcast(offsets), "_range").select(
        (col("_serial") + col("_shift")).alias("rank"), *df.columns
    )
