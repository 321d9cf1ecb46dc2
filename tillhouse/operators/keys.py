"""Generate deterministic, collision-free surrogate keys.

A plain 64-bit hash starts to collide at a few billion rows, and a global row number requires a
global sort. Instead, a key's high bits identify a hash bucket and its low bits are assigned among
that bucket's few rows, so keys are unique and independent of row order and partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from tillhouse.operators.joins import partition_columns

_MEMBER_COUNTER_BITS = 16
_ROW_COUNTER_BITS = 42
COPIES_PER_RUN = 10_000


def member_hash(*ids: str) -> Column:
    """Return a non-negative 63-bit hash of a dimension member's natural key."""
    return xxhash64(*ids).bitwiseAND(2**63 - 1)


def with_member_key(
    members: DataFrame, natural_key: str, key: str, taken: DataFrame | None = None
) -> DataFrame:
    """Prepend a surrogate ``key`` column to rows that are unique by ``natural_key``.

    The surrogate key is the natural key's ``member_hash``, so it is stable when other columns
    change. Collisions are resolved by linear probing to the next free key. ``taken`` holds the keys
    already assigned to existing members.
    """
    bucketed = members.withColumn(
        "_bucket", _bucket(member_hash(natural_key), _MEMBER_COUNTER_BITS)
    )
    existing_keys = array().cast("array<long>")
    if taken is not None:
        keys_by_bucket = (
            taken.select(key, _bucket(col(key), _MEMBER_COUNTER_BITS).alias("_bucket"))
            .join(bucketed, "_bucket", "left_semi")
            .groupBy("_bucket")
            .agg(collect_set(key).alias("_taken"))
        )
        bucketed = bucketed.join(keys_by_bucket, "_bucket", "left")
        existing_keys = coalesce("_taken", existing_keys)

    def assign_next_free_key(used_keys: Column, preferred_key: Column) -> Column:
        start = col("_bucket")
        size = lit(2**_MEMBER_COUNTER_BITS)
        offsets = sequence(lit(0), F.size(used_keys))
        probes = transform(
            offsets, lambda offset: start + pmod(preferred_key - start + offset, size)
        )
        return array_append(used_keys, array_except(probes, used_keys)[0])

    bucket_window = Window.partitionBy("_bucket").orderBy(natural_key)
    assigned_keys = aggregate("_wishes", existing_keys, assign_next_free_key)
    return bucketed.withColumn(
        "_wishes", collect_list(member_hash(natural_key)).over(bucket_window)
    ).select(element_at(assigned_keys, -1).alias(key), *members.columns)


def with_row_key(
    rows: DataFrame,
    key: str,
    *,
    is_hot: Column | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Prepend a surrogate ``key`` column that is unique per row, even for exact duplicates.

    This requires one shuffle, which sends duplicates to the same bucket and task. Rows matching
    ``is_hot`` are pre-aggregated to counts, then redistributed and expanded in chunks afterwards,
    which scales to billions of duplicates. ``is_hot`` doesn't change the keys. ``carried`` columns
    must be functionally dependent on the others and are excluded from key generation.
    """
    columns = rows.columns
    hash_cols = [name for name in columns if name not in carried]
    bucket = _bucket(xxhash64(*hash_cols), _ROW_COUNTER_BITS)
    cumulative_window = (
        Window.partitionBy("_bucket")
        .orderBy(*hash_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    if is_hot is None:
        row_key = col("_bucket") + count("*").over(cumulative_window)
        return rows.withColumn("_bucket", bucket).select(row_key.alias(key), *columns)

    first_key = col("_first")
    last_key = col("_last")
    copies = col("_copies")
    hot_counts = rows.filter(is_hot).groupBy(*columns).agg(count("*").alias("_copies"))
    numbered = (
        rows.filter(~is_hot.eqNullSafe(True))
        .withColumn("_copies", lit(1))
        .unionByName(hot_counts)
        .withColumn("_bucket", bucket)
        .withColumn("_last", col("_bucket") + F.sum(copies).over(cumulative_window))
    )
    chunk_keys = sequence(first_key, least(first_key + (COPIES_PER_RUN - 1), last_key))
    duplicates = (
        numbered.filter(copies > 1)
        .withColumn(
            "_first",
            explode(sequence(last_key - copies + 1, last_key, lit(COPIES_PER_RUN))),
        )
        .repartition("_first")
        .select(explode(chunk_keys), *columns)
    )
    return (
        numbered.filter(copies == 1)
        .select(last_key.alias(key), *columns)
        .union(duplicates)
    )


def with_row_key_in_place(
    rows: DataFrame,
    key: str,
    *,
    carried: Sequence[str] = (),
    derived: Sequence[str] = (),
) -> DataFrame:
    """Add the keys of ``with_row_key`` to a ``copartitioned_join`` result without reshuffling it.

    Rows in a bucket are numbered by the first column, which is the join key and must not be null.
    The join key and bucket thus determine each group's surrogate keys, so only they are shuffled.
    The keys are then joined back to their group and assigned in sorted row order. The input join
    runs twice, reusing the same shuffle files. Carried columns that are ``derived`` after those
    shuffles are computed only once.
    """
    hash_cols = [name for name in rows.columns if name not in carried]
    shuffled_cols = [name for name in carried if name not in derived]
    join_key = hash_cols[0]
    join_key_hash, _ = partition_columns(join_key)
    bucket = _bucket(xxhash64(*hash_cols), _ROW_COUNTER_BITS)
    bucketed = rows.withColumns({"_hash": join_key_hash, "_bucket": bucket})
    # Tie order is irrelevant, but Spark only reuses a shuffle if its readers need the same columns.
    bucket_window = Window.partitionBy("_bucket").orderBy(
        join_key, xxhash64(join_key, *shuffled_cols) == 0
    )
    row_key = col("_bucket") + row_number().over(bucket_window)
    keys_by_group = (
        bucketed.select(join_key, row_key.alias("_key"))
        .repartition(*partition_columns(join_key))
        .groupBy(join_key_hash.alias("_hash"), join_key)
        .agg(sort_array(collect_list("_key")).alias("_keys"))
    )
    group_row_number = row_number().over(
        Window.partitionBy("_hash", join_key).orderBy("_bucket", *hash_cols)
    )
    return (
        bucketed.withColumn("_turn", group_row_number)
        .join(keys_by_group.hint("merge"), ["_hash", join_key])
        .select(element_at("_keys", col("_turn")).alias(key), *rows.columns)
    )


def _bucket(hash_value: Column, counter_bits: int) -> Column:
    """Return the hash bucket by clearing the sign bit and the lowest ``counter_bits`` bits."""
    return hash_value.bitwiseAND(2**63 - 2**counter_bits)
