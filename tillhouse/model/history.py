"""Customer history (SCD Type 2) for attributing sales to their point-in-time region and segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    try_element_at,
)

from tillhouse.model import facts
from tillhouse.model.clean_tables import CleanTables
from tillhouse.model.dimensions import CUSTOMER, PRODUCT, VENDOR, customer_dedup_order
from tillhouse.operators.ranking import deduplicate_by_key
from tillhouse.quality.entities import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    TRANSACTIONS,
    VENDORS,
)


def build_customer_history(clean_customers: DataFrame) -> DataFrame:
    """Return one row per customer version, effective from ``valid_from`` until ``valid_to``.

    Rows are deduplicated before the window shuffle, so a customer has at most one row per load.
    """
    customer_window = Window.partitionBy(CUSTOMER.id).orderBy("valid_from")
    attributes = struct(*CUSTOMER.attributes)
    valid_to = lead("valid_from").over(customer_window)
    return (
        deduplicate_by_key(
            clean_customers, [CUSTOMER.id, "_load_timestamp"], customer_dedup_order()
        )
        .withColumnRenamed("_load_timestamp", "valid_from")
        .withColumn(
            "is_unchanged", attributes.eqNullSafe(lag(attributes).over(customer_window))
        )
        .filter(~col("is_unchanged"))
        .select(
            CUSTOMER.id,
            row_number().over(customer_window).alias("version"),
            *CUSTOMER.attributes,
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def build_point_in_time_sales(tables: CleanTables) -> DataFrame:
    """Join each sales fact to the customer version in effect at the time of the order.

    Orders that predate the first version fall back to it. Versions are resolved once per order,
    using an equi-join to a single row per customer, so the lookup can't drop or duplicate lines.
    """
    version = struct("version", "valid_from", "region", "segment")
    customer_versions = (
        build_customer_history(tables(CUSTOMERS))
        .groupBy(CUSTOMER.id)
        .agg(sort_array(collect_list(version)).alias("versions"))
    )
    ordered_at = col("order_purchase_date")
    as_of_index = array_size(F.filter("versions", lambda v: v.valid_from <= ordered_at))
    orders = tables(ORDERS).select(
        "order_id", CUSTOMER.id, VENDOR.id, "order_purchase_date"
    )
    orders = facts.look_up(tables, orders, VENDOR, tables(VENDORS).select(VENDOR.id))
    orders = facts.look_up(tables, orders, CUSTOMER, customer_versions).select(
        "order_id",
        CUSTOMER.id,
        "order_purchase_date",
        try_element_at("versions", greatest(as_of_index, lit(1))).alias("then"),
        try_element_at("versions", lit(-1)).region.alias("current_region"),
        as_of_index.eqNullSafe(0).alias("before_first_version"),
    )
    lines = tables(TRANSACTIONS).select("order_id", PRODUCT.id, "sales")
    lines = facts.look_up(tables, lines, PRODUCT, tables(PRODUCTS).select(PRODUCT.id))
    return facts.join_lines_to_orders(tables, lines, orders).select(
        "order_id",
        CUSTOMER.id,
        PRODUCT.id,
        "order_purchase_date",
        "sales",
        "then.version",
        "then.region",
        "then.segment",
        "current_region",
        "before_first_version",
    )
