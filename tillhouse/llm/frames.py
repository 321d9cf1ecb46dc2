"""Join results back to their source rows, shuffling text only when unavoidable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, concat_ws, lit, xxhash64

from tillhouse.operators.execution import materialize
from tillhouse.operators.joins import (
    HotKeys,
    estimate_size_bytes,
    unique_column_name,
    skew_join,
)

BROADCAST_ROWS_SETTING = "spark.tillhouse.llm.broadcastRows"
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 16 * 2**20

_BYTES_PER_CORE = 4 * 2**20


def with_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    output_col: str,
    *,
    is_even: bool = False,
) -> DataFrame:
    """Left join ``lookup_df`` on ``join_key``, adding its value (or null) as ``output_col``.

    ``lookup_df`` must have two columns: a unique key and a value. It is materialized, then
    broadcast if it fits within ``BROADCAST_BYTES`` and the row limit. Otherwise both sides are
    shuffled and the hot keys of ``df`` are salted. Set ``is_even`` for an evenly distributed key to
    skip salting, so the shuffled rows stay partitioned by that key.
    """
    key_col = unique_column_name(f"{output_col}_key", df)
    value_col = unique_column_name(f"{output_col}_value", df)
    materialized_df = materialize(lookup_df.toDF(key_col, value_col))
    keyed_df = df.withColumn(key_col, join_key)
    if is_broadcastable(materialized_df):
        joined_df = keyed_df.join(broadcast(materialized_df), key_col, "left")
    elif is_even:
        joined_df = df.join(materialized_df, join_key == col(key_col), "left")
    else:
        joined_df = skew_join(
            keyed_df, materialized_df, key_col, "left", hot=HotKeys(keyed_df)
        )
    return joined_df.withColumn(output_col, col(value_col)).drop(key_col, value_col)


def is_broadcastable(df: DataFrame) -> bool:
    """Check if a materialized, uniquely keyed table fits ``BROADCAST_BYTES`` and the row limit."""
    row_limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(BROADCAST_ROWS))
    )
    size_bytes = estimate_size_bytes(df)
    # Each unique key takes at least one byte, so skip the count if the size is within the limit.
    return size_bytes <= BROADCAST_BYTES and (
        size_bytes <= row_limit or df.count() <= row_limit
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it is too small to give each core a file split."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_size_bytes(df) < num_cores * _BYTES_PER_CORE
        else df
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def hash_key(*columns: Column) -> Column:
    """Hash the columns into a 128-bit join key that is never null, even for null inputs."""
    return concat_ws(":", *(F.hex(xxhash64(lit(seed), *columns)) for seed in (1, 2)))
