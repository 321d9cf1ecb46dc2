"""Compute approximate distinct counts in bounded memory."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

# A sketch retains the 2**14 smallest hashes: exact up to that cardinality, and within 0.8% (one
# standard error) above it. Row order and duplicates do not affect its contents.
SKETCH_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a theta sketch for use with ``theta_sketch_estimate``."""
    # Hash first so empty strings are counted; the sketch would otherwise skip them.
    return theta_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)


def estimate_union_cardinality(sketch: Column | str) -> Column:
    """Aggregate sketches by union and estimate the combined distinct count."""
    return theta_sketch_estimate(theta_union_agg(sketch, SKETCH_BITS))
