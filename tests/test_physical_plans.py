"""Tests for physical plan properties that keep queries efficient on larger-than-memory data."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import get_executed_plan, settings
from tillhouse.cli import get_builtin_queries
from tillhouse.model import facts
from tillhouse.model.dimensions import PRODUCT
from tillhouse.operators import joins
from tillhouse.plans import metrics, model, quality
from tillhouse.plans.inputs import load_clean_tables, load_star_model
from tillhouse.quality.entities import PRODUCTS, TRANSACTIONS


@pytest.mark.parametrize(
    "name",
    [
        "fact_sales",
        "fact_returns",
        "bridge_return_products",
        "fact_sales_deduplicated",
        "monthly_revenue_by_region",
        "return_rate_by_vendor",
        "vendor_product_performance",
        "product_return_impact",
        "customer_return_history",
        "model_integrity_check",
    ],
)
def test_model_queries_avoid_python_udfs_forced_broadcasts_and_cross_joins(
    spark, awkward_dir, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(get_builtin_queries()[name](spark, awkward_dir))
    assert not re.search("Python|Arrow|Broadcast|Cartesian", plan)


def test_validated_fields_are_parsed_once_and_null_filters_are_pushed_down(
    spark, awkward_dir
):
    plan = get_executed_plan(
        quality.clean_transactions(spark, awkward_dir).select("sales")
    )
    assert plan.count("regexp_replace") == 1
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(product_id)]" in plan


def test_revenue_scans_each_table_once_with_column_pruning(spark, awkward_dir):
    plan = get_executed_plan(metrics.monthly_revenue_by_region(spark, awkward_dir))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert len(scans) == 5
    assert not re.search("payment_type|postal_code|upc|brand", "".join(scans))


def test_order_totals_are_shuffled_once(spark, awkward_dir):
    plan = get_executed_plan(load_star_model(spark, awkward_dir).order_sales())
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*order_id", plan)) == 2


def test_hot_product_key_is_spread_across_partitions_with_cluster_conf(
    spark, data_root, monkeypatch
):
    """Some raw IDs are null. Line items are scanned once, and key generation adds one shuffle."""
    monkeypatch.setattr(joins, "SAMPLE_BYTES", 100_000)
    input_dir = str(data_root / "sf0.1")
    cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, cluster_conf):
        plan = (
            model.fact_sales(spark, input_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        clean_tables = load_clean_tables(spark, input_dir)
        product_ids_df = clean_tables(PRODUCTS).select(PRODUCT.id)
        line_items_df = facts.look_up(
            clean_tables, clean_tables(TRANSACTIONS), PRODUCT, product_ids_df
        )
        partition_sizes = (
            line_items_df.groupBy(spark_partition_id())
            .count()
            .toArrow()["count"]
            .to_pylist()
        )
    assert len(re.findall(r"FileScan parquet \[[^\]]*payment_type", plan)) == 1
    assert (
        len(re.findall(r"Exchange hashpartitioning", plan.split("SortMergeJoin")[0]))
        == 1
    )
    assert max(partition_sizes) < 0.02 * sum(partition_sizes)
