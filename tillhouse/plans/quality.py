"""Queries that profile, clean and quarantine the raw data."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.inputs import (
    load_clean_tables,
    load_raw_tables,
    read_auxiliary_table,
)
from tillhouse.quality import accounting, profiling, repairs
from tillhouse.quality.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    PRODUCTS,
    RETURNS,
    TRANSACTIONS,
    VENDORS,
)
from tillhouse.quality.rules import Entity
from tillhouse.sources.tables import read_table


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: nulls, padding, maximum length and approximate distinct count."""
    tables = {
        entity.name: read_table(spark, data_dir, entity.raw_table)
        for entity in ENTITIES
    }
    return profiling.profile_columns(tables)


def code_mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each coded field's raw values and mapped labels to identify unmapped codes."""
    return profiling.code_mapping_coverage(load_raw_tables(spark, data_dir))


def swapped_column_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect customer files with swapped city and state columns, using only their values."""
    customers = load_raw_tables(spark, data_dir)(CUSTOMERS)
    return profiling.detect_swapped_city_state(
        customers, read_auxiliary_table(spark, data_dir, "known_states")
    )


def alias_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are overridden by a conflicting source column for the same field."""
    return repairs.find_alias_conflicts(load_raw_tables(spark, data_dir))


def date_format_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date formats and number of unparseable dates for each source system."""
    return repairs.date_format_usage(load_raw_tables(spark, data_dir))


def lossy_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales and refund amounts whose format passes validation but parses incorrectly."""
    return repairs.find_lossy_amounts(load_raw_tables(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file's records under a new name."""
    return repairs.find_duplicate_files(
        cache(lambda entity: read_table(spark, data_dir, entity.raw_table))
    )


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers from all systems in a common schema, with an ID, name, segment and region."""
    return load_clean_tables(spark, data_dir)(CUSTOMERS)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders with an ID, a customer, a valid ship mode and status, and a parseable date."""
    return load_clean_tables(spark, data_dir)(ORDERS)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order lines with both IDs and parsed, in-range sales, quantity and discount values."""
    return load_clean_tables(spark, data_dir)(TRANSACTIONS)


def clean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load returns from both schemas with an order, refund, valid status, reason and date."""
    return load_clean_tables(spark, data_dir)(RETURNS)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trimmed product rows with an ID and a name, normalizing barcodes to plain digits."""
    return load_clean_tables(spark, data_dir)(PRODUCTS)


def clean_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trimmed vendor rows with an ID and a name."""
    return load_clean_tables(spark, data_dir)(VENDORS)


def flag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate every raw row with the fields that fail validation, without dropping any rows."""
    return accounting.flag_all(load_raw_tables(spark, data_dir)).drop("_load_timestamp")


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that pass and fail each of the 23 data quality rules."""
    return accounting.expectation_metrics(load_raw_tables(spark, data_dir))


def reconciliation_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw, clean and rejected row counts by entity to verify that no records are lost."""
    return accounting.reconcile_raw(load_raw_tables(spark, data_dir))


def rejected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each rule violation in the customers table, with the record as JSON."""
    return _get_rejected_records(spark, data_dir, CUSTOMERS)


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each rule violation in the orders table, with the record as JSON."""
    return _get_rejected_records(spark, data_dir, ORDERS)


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each rule violation in the transactions table, with parsed and raw values as JSON."""
    return _get_rejected_records(spark, data_dir, TRANSACTIONS)


def rejected_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each rule violation in the returns table, with parsed and raw values as JSON."""
    return _get_rejected_records(spark, data_dir, RETURNS)


def rejection_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities and issue types by rejection count."""
    return accounting.rejection_ranking(
        accounting.quarantine_all(load_raw_tables(spark, data_dir))
    )


def _get_rejected_records(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    return entity.quarantine(load_raw_tables(spark, data_dir)(entity)).drop(
        "is_first_failure"
    )
