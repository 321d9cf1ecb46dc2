"""Queries that build, publish and audit the dimensional model."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import publishing
from tillhouse.model import audits, dimensions, facts, history, identity
from tillhouse.plans.inputs import load_clean_tables, load_raw_tables, load_star_model
from tillhouse.quality.entities import CUSTOMERS, ORDERS, PRODUCTS, RETURNS, VENDORS
from tillhouse.sources.warehouse import Warehouse


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, deduplicated by customer ID across regional systems."""
    return dimensions.dim_customers(load_clean_tables(spark, data_dir)(CUSTOMERS))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history, with validity intervals based on load timestamps."""
    return history.build_customer_history(load_clean_tables(spark, data_dir)(CUSTOMERS))


def point_in_time_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sales line with the customer's region and segment as of the order time."""
    return history.build_point_in_time_sales(load_clean_tables(spark, data_dir))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension by adding a surrogate key to every clean product row."""
    return dimensions.dim_products(load_clean_tables(spark, data_dir)(PRODUCTS))


def dim_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vendor dimension by adding a surrogate key to every clean vendor row."""
    return dimensions.dim_vendors(load_clean_tables(spark, data_dir)(VENDORS))


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension of full calendar years covering every order and return."""
    clean_tables = load_clean_tables(spark, data_dir)
    return dimensions.dim_dates(clean_tables(ORDERS), clean_tables(RETURNS))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: order lines with order attributes and all four dimension keys."""
    dim_tables = (
        build(spark, data_dir) for build in (dim_customers, dim_products, dim_vendors)
    )
    return facts.fact_sales(load_clean_tables(spark, data_dir), *dim_tables)


def fact_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the returns fact table with each order's customer and vendor.

    Returns with no matching order are retained.
    """
    dim_tables = (build(spark, data_dir) for build in (dim_customers, dim_vendors))
    return facts.fact_returns(load_clean_tables(spark, data_dir), *dim_tables)


def bridge_return_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each refund across its order's lines in proportion to their sales."""
    return load_star_model(spark, data_dir).keyed_bridge()


def fact_sales_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sales lines without join fan-out from duplicate orders, products and vendors."""
    return facts.build_deduplicated_sales(load_clean_tables(spark, data_dir))


def gold_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten model tables to a temporary warehouse and return their control totals."""
    warehouse = publishing.tune_for_input_size(
        Warehouse.temporary(spark), load_raw_tables(spark, data_dir)
    )
    publishing.publish_model(warehouse, load_clean_tables(warehouse.spark, data_dir))
    return publishing.compute_control_totals(
        warehouse, publishing.MODEL_CONTROL_COLUMNS
    )


def model_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each relationship for orphans and duplicate keys that drop or fan out fact rows."""
    return audits.check_referential_integrity(load_clean_tables(spark, data_dir))


def revenue_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate customer rows would inflate each region's revenue."""
    model = load_star_model(spark, data_dir)
    return audits.revenue_overstatement(model, model.clean(CUSTOMERS))


def refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each returned order's refunds against its sales and bridge table allocations."""
    return audits.refund_reconciliation(load_star_model(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs that are transitively linked by email, or by name and city."""
    return identity.build_identity_clusters(
        load_clean_tables(spark, data_dir)(CUSTOMERS)
    )
