"""Distributed percentiles for groups that are too large for a single task."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    lit,
    log1p,
    percentile_approx,
    signum,
)

_BUCKETS_PER_LOG_UNIT = 1024
APPROXIMATE_ACCURACY = 10_000


def exact_percentile(
    rows: DataFrame, keys: list[str], value: str, fraction: float
) -> DataFrame:
    """Compute the exact discrete percentile of each group as a ``percentile`` column.

    The result is the smallest value whose cumulative frequency reaches ``fraction``. Values are
    binned into logarithmic buckets with a relative width of about 0.1%. Bucket counts identify
    the bucket containing the percentile, so only its distinct values need to be sorted.
    Null values are ignored, and the ``keys`` columns must not be null.
    """
    as_double = col(value).cast("double")
    bucket = floor(signum(as_double) * log1p(F.abs(as_double)) * _BUCKETS_PER_LOG_UNIT)
    value_counts = (
        rows.filter(col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(count("*").alias("_count"))
        .withColumn("_band", bucket)
    )
    window = Window.partitionBy(*keys)
    target_rank = greatest(
        ceil(F.sum("_size").over(window) * Decimal(str(fraction))), lit(1)
    )
    rows_before = F.sum("_size").over(window.orderBy("_band")) - col("_size")
    target_buckets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_count").alias("_size"))
        .withColumn("_position", target_rank - rows_before)
        .filter(col("_position").between(1, col("_size")))
    )
    return (
        value_counts.join(target_buckets, [*keys, "_band"])
        .withColumn("_reached", F.sum("_count").over(window.orderBy(value)))
        .filter(col("_reached") >= col("_position"))
        .groupBy(*keys)
        .agg(F.min(value).alias("percentile"))
    )


def approximate_percentile(
    rows: DataFrame, keys: list[str], value: str, fraction: float
) -> DataFrame:
    """Approximate ``exact_percentile`` in one pass, with a relative rank error of at most 0.01%."""
    estimate = percentile_approx(value, fraction, APPROXIMATE_ACCURACY)
    return rows.groupBy(*keys).agg(estimate.alias("percentile"))
