"""Tests for generic operators against brute-force results and under data skew."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    nullif,
    raise_error,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import (
    assert_same_rows,
    row_multiset,
    get_executed_plan,
    records,
    settings,
)
from tillhouse.operators import joins, keys
from tillhouse.operators.components import connected_components
from tillhouse.operators.execution import RollingMaterializer, map_concurrently
from tillhouse.operators.joins import HotKeys, skew_join
from tillhouse.operators.percentiles import approximate_percentile, exact_percentile
from tillhouse.operators.ranking import (
    ascending,
    deduplicate_by_key,
    count_with_smallest,
    rank_all,
    top_k,
)
from tillhouse.sources.folders import Folder

# Makes a few megabytes behave like a table that is too large to broadcast or to fit one task.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5_000)
    with settings(spark, LARGE_TABLE_CONF):
        yield spark.range(0, 150_000, 1, 16).select(key, xxhash64("id")).toDF(
            "key", "value"
        )


def max_partition_share(df) -> float:
    partition_sizes = [
        row["count"] for row in records(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(skewed, how):
    counts_df = skewed.groupBy("key").count().filter("count > 1")
    plain_join_df = (
        skewed.join(counts_df, "key", how).groupBy("key").agg(F.max(xxhash64("*")))
    )
    skew_join_df = (
        skew_join(skewed, counts_df, "key", how)
        .groupBy("key")
        .agg(F.max(xxhash64("*")))
    )
    assert "skew=true" not in get_executed_plan(plain_join_df)
    assert "skew=true" in get_executed_plan(skew_join_df)
    assert row_multiset(skew_join_df) == row_multiset(plain_join_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_salts_sampled_hot_key_without_aqe(spark, skewed, how, monkeypatch):
    monkeypatch.setattr(joins, "SAMPLE_BYTES", 100_000)
    lookup_df = (
        spark.range(4_000)
        .union(spark.range(2))
        .select(col("id").alias("key"), lit("name"))
    )
    hot_keys = HotKeys(skewed)
    assert hot_keys.of("key") == [0]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        salted_df = skew_join(skewed, lookup_df, "key", how, hot=hot_keys)
        assert row_multiset(salted_df) == row_multiset(
            skewed.join(lookup_df, "key", how)
        )
        assert max_partition_share(salted_df) < 0.12


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_salts_hot_key_on_right_side(spark, skewed, how, monkeypatch):
    monkeypatch.setattr(joins, "SAMPLE_BYTES", 100_000)
    left_df = spark.range(-5, 4_000).select("id", nullif("id", lit(7)).alias("key"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        salted_df = skew_join(left_df, skewed, "key", how, hot_on_right=HotKeys(skewed))
        assert_same_rows(salted_df, left_df.join(skewed, "key", how))
        assert max_partition_share(salted_df) < 0.12


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_salts_hot_keys_on_both_sides_in_one_join(spark, how, monkeypatch):
    """Key 0 is hot on the left, 1 on the right, 2 on both, and 3 was filtered from the right."""
    monkeypatch.setattr(joins, "SAMPLE_BYTES", 1)
    row_counts = {
        0: (30_000, 1),
        1: (1, 30_000),
        2: (200, 200),
        3: (5, 0),
        None: (50, 50),
        9: (2, 2),
    }
    left_df, right_df = (
        spark.createDataFrame(
            [
                (key, n)
                for key, counts in row_counts.items()
                for n in range(counts[side])
            ],
            ["key", name],
        ).coalesce(1)
        for side, name in enumerate(["left", "right"])
    )
    left_hot_keys = HotKeys(left_df)
    right_hot_keys = HotKeys(right_df)
    left_hot_keys.of, right_hot_keys.of = lambda key: [0, 2], lambda key: [1, 2, 3]
    with settings(spark, LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        salted_df = skew_join(
            left_df,
            right_df,
            "key",
            how,
            hot=left_hot_keys,
            hot_on_right=right_hot_keys,
        )
        assert_same_rows(salted_df, left_df.join(right_df, "key", how))
        assert max_partition_share(salted_df) < 0.08
        assert get_executed_plan(salted_df).count("Exchange hashpartitioning") == 2


def test_null_is_never_a_hot_key(skewed, monkeypatch):
    monkeypatch.setattr(joins, "SAMPLE_BYTES", 100_000)
    assert HotKeys(skewed.withColumn("key", nullif("key", lit(0)))).of("key") == []


def test_left_join_keeps_null_keys_unmatched(spark):
    left_df = spark.createDataFrame([(None, 1), ("a", 2)], "key string, left int")
    right_df = spark.createDataFrame(
        [(None, 3), ("a", 4), ("a", 5)], "key string, right int"
    )
    expected = [(None, 1, None), ("a", 2, 4), ("a", 2, 5)]
    assert row_multiset(skew_join(left_df, right_df, "key", "left")) == row_multiset(
        expected
    )


def test_deduplicate_by_key_applies_partial_limit_before_shuffle(skewed):
    deduplicated_df = deduplicate_by_key(skewed, ["key"], ["value"])
    assert "1, Partial" in get_executed_plan(deduplicated_df)
    assert row_multiset(deduplicated_df) == row_multiset(
        skewed.groupBy("key").agg(F.min("value"))
    )


def test_count_with_smallest_matches_per_group_sort(skewed):
    df = skewed.filter("key < 10 OR value % 10 = 0").withColumn(
        "value", col("value") % 50
    )
    df = df.union(skewed.filter("key = 0").withColumn("key", lit(-1)))
    smallest = F.slice(sort_array(collect_list("value")), 1, 3).alias("smallest")
    expected_df = df.groupBy("key").agg(count("*").alias("count"), smallest)
    actual_df = count_with_smallest(df, ["key"], col("value"), 3)
    assert records(actual_df.orderBy("key")) == records(expected_df.orderBy("key"))


def test_ranks_are_consecutive_across_partitions(skewed):
    ranked_df = rank_all(skewed, [desc("key"), "value"])
    rows = sorted(row_multiset(skewed).elements(), key=lambda row: (-row[0], row[1]))
    assert row_multiset(ranked_df) == row_multiset(
        [(rank, *row) for rank, row in enumerate(rows, start=1)]
    )
    assert len(ranked_df.inputFiles()) > 16


def test_top_k_sorts_nulls_last_and_gives_ties_distinct_ranks(spark):
    df = spark.createDataFrame([(None,), ("b",), ("B",), ("b",)], "name string")
    assert row_multiset(top_k(df, ascending("name"), 3)) == row_multiset(
        [(1, "B"), (2, "b"), (3, "b")]
    )


def test_duplicate_rows_get_unique_surrogate_keys_without_skew(skewed, monkeypatch):
    monkeypatch.setattr(keys, "COPIES_PER_RUN", 100)
    duplicates_df = skewed.select("key")
    keyed_df = keys.with_row_key(duplicates_df, "sk", is_hot=col("key") == 0)
    assert len(row_multiset(keyed_df, "sk")) == 150_000
    assert row_multiset(keyed_df, "key") == row_multiset(duplicates_df)
    assert row_multiset(keyed_df) == row_multiset(
        keys.with_row_key(duplicates_df.repartition(3), "sk")
    )
    assert row_multiset(keyed_df) == row_multiset(
        keys.with_row_key(duplicates_df, "sk", is_hot=lit(True))
    )
    with settings(
        skewed.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert max_partition_share(keyed_df) < 0.05


def test_surrogate_keys_stay_unique_when_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(keys, "_ROW_COUNTER_BITS", 61)
    monkeypatch.setattr(
        keys, "member_hash", lambda name: 2**63 - 1 - col(name) % 5 * 2**15
    )
    assert (
        len(
            row_multiset(
                keys.with_row_key(spark.range(500).union(spark.range(9)), "sk"), "sk"
            )
        )
        == 509
    )
    existing_df = keys.with_member_key(spark.range(300), "id", "sk")
    new_df = keys.with_member_key(spark.range(300, 500), "id", "sk", taken=existing_df)
    assert len(row_multiset(existing_df.union(new_df), "sk")) == 500


def test_surrogate_keys_are_stable_when_dimension_members_are_added(spark):
    before, after = (
        row_multiset(keys.with_member_key(spark.range(n), "id", "sk"))
        for n in (100, 1_000)
    )
    assert before < after


@pytest.mark.parametrize("fraction", [0.0, 0.1, 0.25, 0.75, 1.0])
def test_exact_percentile_matches_nearest_rank_reference(spark, fraction):
    rng = random.Random(3)
    groups = {
        "one": [4.0],
        "eight": [float(n) for n in range(1, 9)],
        "thirty": [float(n) for n in range(30)],
        "ties": [float(rng.randrange(3)) for _ in range(400)],
        "one band": [1e9 + rng.randrange(10_000) / 100 for _ in range(401)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 200) for _ in range(999)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "name string, value double")
    expected = [
        (
            name,
            sorted(values)[
                max(math.ceil(Fraction(str(fraction)) * len(values)), 1) - 1
            ],
        )
        for name, values in groups.items()
    ]
    assert row_multiset(
        exact_percentile(df, ["name"], "value", fraction)
    ) == row_multiset(expected)


def test_approximate_percentile_is_within_rank_error_bound(spark):
    df = spark.range(1, 400_001).withColumn("group", lit("all")).repartition(8)
    estimate = approximate_percentile(df, ["group"], "id", 0.25).first().percentile
    assert abs(estimate - 100_000) <= 400


@pytest.mark.parametrize("edges_per_shortcut", [1, 40, 100_000])
def test_connected_components_match_min_label_propagation(spark, edges_per_shortcut):
    rng = random.Random(4)
    chain = rng.sample([f"c{n}" for n in range(150)], 150)
    edges = [
        *zip(chain, chain[1:]),
        *[("zz hub", f"s{n}") for n in range(80)],
        ("loop", "loop"),
    ]
    edges += [(f"r{rng.randrange(120)}", f"r{rng.randrange(120)}") for _ in range(70)]
    edges += [("\uff41", "\U0001f33f"), ("\U0001f33f", "\uff41")]
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    actual_df = connected_components(
        spark.createDataFrame(edges, ["a", "b"]), edges_per_shortcut
    )
    assert row_multiset(actual_df) == row_multiset(
        [(node, label) for node, label in labels.items() if node != label]
    )


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_rolling_materializer_deletes_previous_output_only_after_successful_write(
    spark,
):
    materializer = RollingMaterializer()
    first_df = materializer.store(spark.range(5))
    first_file = Folder(spark, first_df.inputFiles()[0])
    with pytest.raises(Exception, match="broken step"):
        materializer.store(
            first_df.select(raise_error("broken step").cast("long").alias("id"))
        )
    assert first_file.exists()
    second_df = materializer.store(first_df.filter("id > 2"))
    assert not first_file.exists() and row_multiset(second_df) == row_multiset(
        [(3,), (4,)]
    )
