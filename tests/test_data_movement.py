"""Test that publishing minimizes shuffles and scans without changing the output tables."""

import re

import pytest
from pyspark.sql.functions import col, isnotnull, isnull, when

from tests.support import (
    assert_same_rows,
    row_multiset,
    get_executed_plan,
    settings,
    write_raw_tables,
)
from tillhouse.jobs import publishing
from tillhouse.metrics.revenue import monthly_revenue_by_region, segment_profitability
from tillhouse.metrics.vendors import return_rate_by_vendor, vendor_product_performance
from tillhouse.model import facts
from tillhouse.model.dimensions import CUSTOMER, PRODUCT, VENDOR
from tillhouse.model.star import SharedModel, StoredModel, order_totals
from tillhouse.operators import execution, keys
from tillhouse.operators.joins import copartitioned_join, skew_join
from tillhouse.plans import reports
from tillhouse.plans.inputs import load_clean_tables, load_raw_tables, load_star_model
from tillhouse.plans.statements import statement
from tillhouse.quality.entities import TRANSACTIONS
from tillhouse.sources.warehouse import Warehouse

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("published")))
    with settings(spark, NO_BROADCAST_CONF):
        publishing.publish_model(
            warehouse, load_clean_tables(spark, awkward_dir), aggregates=False
        )
    return warehouse


@pytest.fixture
def stored(published) -> StoredModel:
    return StoredModel(published.latest(publishing.MODEL))


def most_common_values(df, column: str) -> list[str]:
    return [value for (value,), _ in row_multiset(df, column).most_common(2)]


def test_skew_join_shuffles_only_input_columns(spark):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(skew_join(spark.range(9), spark.range(5), "id"))
    assert plan.count("Exchange hashpartitioning(xxhash64(") == 2
    assert not re.search(r"xxhash64\([^)]*\) AS ", plan)


@pytest.mark.parametrize("counter_bits", [42, 61])
def test_in_place_surrogate_keys_match_shuffle_based_keys(
    spark, monkeypatch, counter_bits
):
    monkeypatch.setattr(keys, "_ROW_COUNTER_BITS", counter_bits)
    left = spark.range(600).selectExpr(
        "nullif(id % 3, 0) AS kind", "nullif(id % 50, 7) AS group"
    )
    right = spark.range(80).selectExpr("id % 40 AS group", "id", "-id AS remark")
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = copartitioned_join(left, right, "group")
        keyed_df = keys.with_row_key_in_place(joined_df, "sk", carried=["remark"])
        assert get_executed_plan(keyed_df).count("ReusedExchange") == 2
        expected = keys.with_row_key(left.join(right.drop("remark"), "group"), "sk")
        assert_same_rows(keyed_df, expected.withColumn("remark", -col("id")))


def test_fact_sales_matches_across_shuffle_broadcast_and_salted_joins(
    spark, awkward_dir, stored
):
    clean_tables = load_clean_tables(spark, awkward_dir)
    hot_keys = most_common_values(stored.sales(), "order_id")
    dimensions = [
        stored.members(dimension) for dimension in (CUSTOMER, PRODUCT, VENDOR)
    ]
    assert_same_rows(facts.fact_sales(clean_tables, *dimensions), stored.sales())
    with settings(spark, NO_BROADCAST_CONF):
        shuffled_df = facts.fact_sales(clean_tables, *dimensions, notes=True)
        scans = re.findall(
            r"FileScan parquet \[[^\]]*(payment|ship)_", get_executed_plan(shuffled_df)
        )
        assert sorted(scans) == ["payment", "ship"]
        clean_tables.hot(TRANSACTIONS).of = lambda key: (
            hot_keys if key == "order_id" else []
        )
        salted_df = facts.fact_sales(clean_tables, *dimensions, notes=True)
        assert_same_rows(salted_df, shuffled_df.drop(facts.REPEAT_NOTE))


def test_regional_sales_shuffles_stored_order_lines_once(spark, awkward_dir, stored):
    expected = (
        load_star_model(spark, awkward_dir).regional_sales(VENDOR, PRODUCT).toArrow()
    )
    with settings(spark, NO_BROADCAST_CONF):
        totals_df = stored.regional_sales(VENDOR, PRODUCT)
        assert get_executed_plan(totals_df).count("Exchange hashpartitioning") == 1
    assert_same_rows(totals_df, expected)
    hot_keys = most_common_values(stored.sales(), "product_id")
    stored.hot_in_sales.of = lambda key: hot_keys
    assert_same_rows(stored.regional_sales(VENDOR, PRODUCT), expected)


def test_regional_sales_uses_surrogate_keys_and_avoids_distinct_count_of_all_orders(
    stored,
):
    plan = get_executed_plan(stored.regional_sales(VENDOR, PRODUCT))
    assert re.search(r"_note_product_sk#\d+L AS product_sk", plan)
    assert not re.search(r"count\(distinct order_id", plan)


def test_order_totals_reaggregates_only_multi_row_orders(published):
    annotated_df = published.latest(publishing.MODEL).read("fact_sales", notes=True)
    multi_row_sales = when(isnotnull(facts.REPEAT_NOTE), col("sales"))
    totals_df = order_totals(annotated_df.withColumn("sales", multi_row_sales))
    assert len(row_multiset(totals_df.select(isnull(facts.REPEAT_NOTE)))) == 2
    assert_same_rows(
        totals_df.drop(facts.REPEAT_NOTE), order_totals(published.read("fact_sales"))
    )


def test_partition_settings_scale_with_input_size_in_isolated_session(
    spark, awkward_dir, warehouse
):
    partitions_key = "spark.sql.shuffle.partitions"
    split_size_key = "spark.sql.files.maxPartitionBytes"
    counts = [
        execution.get_partition_size_settings(spark, size)[partitions_key]
        for size in (0, 2**30, 2**33)
    ]
    assert counts == [8, 256, 2_048]
    with settings(spark, {split_size_key: "1m"}):
        assert execution.get_partition_size_settings(spark, 0)[split_size_key] == 2**20
    with settings(spark, {split_size_key: "1g"}):
        tuned_warehouse = publishing.tune_for_input_size(
            warehouse, load_raw_tables(spark, awkward_dir)
        )
        assert (
            tuned_warehouse.spark.conf.get(split_size_key),
            spark.conf.get(split_size_key),
        ) == (str(2**24), "1g")


def test_product_sales_join_returns_and_names_with_one_shuffle(spark, stored):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(vendor_product_performance(stored))
    post_aggregation_plan = plan.split("HashAggregate")[0]
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(.*product_id", post_aggregation_plan
            )
        )
        == 1
    )


def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, published, warehouse
):
    def get_codecs(df) -> set[str]:
        return {path.split(".")[-2] for path in df.inputFiles()}

    warehouse.append("numbers", spark.range(9), "first")
    assert (
        get_codecs(warehouse.read("numbers"))
        == get_codecs(published.read("fact_sales"))
        == {"zstd"}
    )
    with settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert get_codecs(warehouse.replace("others", spark.range(9))) == {"snappy"}


def test_render_prompts_parses_transactions_once_each_for_model_and_audit(
    spark, tmp_path, monkeypatch
):
    input_dir = write_raw_tables(tmp_path)
    questions_df = spark.createDataFrame([(1, "Teapot?")], ["question_id", "question"])
    questions_df.write.parquet(f"{input_dir}/questions.parquet")
    materialized_dfs = []
    original_store = execution._store

    def store_spy(df, output_dir):
        materialized_dfs.append(df)
        return original_store(df, output_dir)

    monkeypatch.setattr(execution, "_store", store_spy)
    reports.render_prompts(spark, input_dir)
    assert (
        sum("raw_transactions" in "".join(df.inputFiles()) for df in materialized_dfs)
        == 2
    )


def test_shared_model_aggregates_match_derived_model(spark, awkward_dir):
    shared = SharedModel(load_clean_tables(spark, awkward_dir))
    derived = load_star_model(spark, awkward_dir)
    for dimensions in ((PRODUCT,), (VENDOR, PRODUCT)):
        assert_same_rows(
            shared.regional_sales(*dimensions), derived.regional_sales(*dimensions)
        )
    expected = derived.order_sales(CUSTOMER)
    assert_same_rows(shared.order_sales(CUSTOMER).select(*expected.columns), expected)
