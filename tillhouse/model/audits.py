"""Audits for referential integrity, join fan-out and refund reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tillhouse.functions import exact
from tillhouse.model.dimensions import CUSTOMER
from tillhouse.model.star import StarModel
from tillhouse.operators.joins import union_all
from tillhouse.quality.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    PRODUCTS,
    RETURNS,
    TRANSACTIONS,
    VENDORS,
)
from tillhouse.quality.rules import Entity, EntityTables

# Each entry is (child entity, parent entity, join key).
RELATIONS = (
    (TRANSACTIONS, ORDERS, "order_id"),
    (ORDERS, TRANSACTIONS, "order_id"),
    (RETURNS, ORDERS, "order_id"),
    (TRANSACTIONS, PRODUCTS, "product_id"),
    (ORDERS, CUSTOMERS, "customer_id"),
    (ORDERS, VENDORS, "vendor_id"),
)


def check_referential_integrity(tables: EntityTables) -> DataFrame:
    """Count child rows per relation with a null join key, no parent or multiple parents.

    No joins are needed: each table is scanned once, and a single shuffle counts the occurrences
    of each key in each table.
    """
    key_counts = (
        union_all(_unpivot_join_keys(entity, tables(entity)) for entity in ENTITIES)
        .groupBy("id_name", "id")
        .agg(*[count_if(col("entity") == e.name).alias(e.name) for e in ENTITIES])
    )
    findings = array(*[_relation_counts(*relation) for relation in RELATIONS])
    return (
        key_counts.agg(findings.alias("findings")).select(inline("findings")).fillna(0)
    )


def _unpivot_join_keys(entity: Entity, df: DataFrame) -> DataFrame:
    join_keys = sorted(
        {key for child, parent, key in RELATIONS if entity in (child, parent)}
    )
    return df.unpivot(lit(entity.name).alias("entity"), join_keys, "id_name", "id")


def _relation_counts(child: Entity, parent: Entity, join_key: str) -> Column:
    child_count = col(child.name)
    parent_count = col(parent.name)
    is_child = (col("id_name") == join_key) & (child_count > 0)
    has_id = col("id").isNotNull()
    is_orphan = is_child & has_id & (parent_count == 0)
    return struct(
        lit(f"{child.name}->{parent.name}").alias("relation"),
        F.sum(when(is_child, child_count)).alias("child_rows"),
        F.sum(when(is_child & ~has_id, child_count)).alias("null_key_rows"),
        F.sum(when(is_orphan, child_count)).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        F.sum(when(is_child & has_id & (parent_count > 1), child_count)).alias(
            "multi_match_rows"
        ),
    )


def revenue_overstatement(model: StarModel, clean_customers: DataFrame) -> DataFrame:
    """Compare each region's revenue with and without customer deduplication."""
    row_counts = (
        union_all(
            [
                clean_customers.select("customer_id", "region", lit(1).alias("naive")),
                model.members(CUSTOMER).select(
                    "customer_id", "region", lit(1).alias("actual")
                ),
            ]
        )
        .groupBy("customer_id", "region")
        .agg(count("naive").alias("naive"), count("actual").alias("actual"))
    )
    spend = (
        model.order_sales()
        .groupBy("customer_id")
        .agg(exact.total("sales").alias("spent"))
    )
    scenarios = ("naive", "actual")
    return (
        spend.join(row_counts, "customer_id")
        .withColumns(
            {scenario: exact.times("spent", scenario) for scenario in scenarios}
        )
        .groupBy("region")
        .agg(*[exact.total(scenario).alias(scenario) for scenario in scenarios])
        .withColumn("excess", exact.subtract_amounts("naive", "actual"))
        .select(
            "region",
            F.round("naive", 2).alias("naive_revenue"),
            F.round("actual", 2).alias("true_revenue"),
            exact.percent("excess", "actual").alias("overstatement_pct"),
        )
    )


def refund_reconciliation(model: StarModel) -> DataFrame:
    """Reconcile each returned order's refunds against its sales and bridge table allocations."""
    refunded = col("refunded")
    order_sales = col("sold")
    refunds = (
        model.returns()
        .groupBy("order_id")
        .agg(exact.total("refund_amount").alias("refunded"))
    )
    allocations = (
        model.allocations()
        .groupBy("order_id")
        .agg(
            F.max("total_order_sales").alias("sold"),
            exact.total("allocated_refund").alias("allocated"),
        )
    )
    outcome = (
        when(order_sales.isNull(), "no_lines")
        .when(order_sales == 0, "zero_sales")
        .when(refunded > order_sales, "over_refunded")
        .otherwise("allocated")
    )
    return (
        refunds.join(allocations, "order_id", "left")
        .fillna(0, "allocated")
        .select(
            "order_id",
            F.round(refunded, 2).alias("refunded"),
            F.round(order_sales, 2).alias("order_sales"),
            F.round("allocated", 2).alias("allocated"),
            F.round(exact.subtract_amounts("refunded", "allocated"), 2).alias(
                "unallocated"
            ),
            outcome.alias("outcome"),
        )
    )
