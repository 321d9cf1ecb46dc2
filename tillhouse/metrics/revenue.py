"""Revenue metrics by month, region, segment and customer, using deduplicated customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_format,
    desc,
    lit,
    month,
    trunc,
    when,
)

from tillhouse.functions import exact
from tillhouse.functions.dates import utc_date
from tillhouse.functions.sketches import distinct_sketch, estimate_union_cardinality
from tillhouse.model.clean_tables import CleanTables
from tillhouse.model.dimensions import CUSTOMER, current_customers
from tillhouse.model.star import DerivedModel, StarModel, order_count
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.operators.ranking import top_k
from tillhouse.quality.entities import CUSTOMERS, ORDERS, REGIONS, RETURNS, TRANSACTIONS


def monthly_revenue_by_region(model: StarModel) -> DataFrame:
    """Build the revenue audit table. ``avg_order_value`` is averaged per line, not per order."""
    orders = model.order_sales(CUSTOMER)
    return (
        orders.groupBy(trunc("order_date_key", "month").alias("first_day"), "region")
        .agg(
            order_count(orders).alias("order_count"),
            exact.rounded_total("sales").alias("total_revenue"),
            exact.rounded_total("profit").alias("total_profit"),
            F.sum("quantity").alias("total_quantity"),
            count_distinct("customer_id").alias("unique_customers"),
            exact.mean("sales", counts="line_count").alias("avg_order_value"),
        )
        .select(
            F.year("first_day").alias("year"),
            month("first_day").alias("month"),
            date_format("first_day", "MMMM").alias("month_name"),
            "*",
        )
        .drop("first_day")
    )


def revenue_by_region(model: StarModel) -> DataFrame:
    """Aggregate orders, sales, profit, units and customers by month and region."""
    return as_revenue_by_region(monthly_revenue_by_region(model))


def as_revenue_by_region(monthly_revenue: DataFrame) -> DataFrame:
    """Convert ``monthly_revenue_by_region`` output to the ``revenue_by_region`` schema."""
    return monthly_revenue.withColumnRenamed("total_revenue", "total_sales").drop(
        "avg_order_value"
    )


def net_revenue_by_region(tables: CleanTables) -> DataFrame:
    """Compute monthly revenue by region, net of canceled orders and approved refunds.

    Refunds for canceled orders are excluded. A refund is attributed to the month of its return,
    even if its order has no lines.
    """
    is_canceled = col("order_status") == "canceled"
    sales = (
        DerivedModel(tables)
        .order_sales(CUSTOMER)
        .select(
            col("order_date_key").alias("day"),
            "region",
            col("sales").alias("gross_revenue"),
            when(is_canceled, col("sales")).alias("canceled_revenue"),
            when(~is_canceled, col("sales")).alias("net_revenue"),
        )
    )
    refund_tables = tables.where(ORDERS, ~is_canceled).where(
        RETURNS, col("return_status") == "Approved"
    )
    refunds = (
        DerivedModel(refund_tables)
        .returns(CUSTOMER)
        .select(
            utc_date("return_date").alias("day"),
            "region",
            col("refund_amount").alias("approved_refunds"),
            (-col("refund_amount")).alias("net_revenue"),
        )
    )
    measures = ("gross_revenue", "canceled_revenue", "approved_refunds", "net_revenue")
    return (
        union_all([sales, refunds])
        .groupBy(F.year("day").alias("year"), month("day").alias("month"), "region")
        .agg(
            *[
                coalesce(exact.rounded_total(name), lit(0.0)).alias(name)
                for name in measures
            ]
        )
    )


def segment_profitability(model: StarModel) -> DataFrame:
    """Compute revenue, profit, margin and average discount by customer segment and region."""
    orders = model.order_sales(CUSTOMER)
    return (
        orders.groupBy("segment", "region")
        .agg(
            order_count(orders).alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            exact.total("sales").alias("sales"),
            exact.total("profit").alias("profit"),
            exact.mean("discount", 4, counts="line_count").alias("avg_discount"),
        )
        .select(
            "segment",
            "region",
            "order_count",
            "customer_count",
            F.round("sales", 2).alias("total_revenue"),
            F.round("profit", 2).alias("total_profit"),
            exact.percent("profit", "sales").alias("profit_margin_pct"),
            "avg_discount",
        )
    )


def regions_ranked_in_year(model: StarModel, year: int) -> DataFrame:
    """Rank regions by revenue for the given calendar year."""
    total_revenue = exact.total("sales").alias("total_revenue")
    regional_revenue = model.sales_of_year(year).groupBy("region").agg(total_revenue)
    ranked = top_k(regional_revenue, [desc("total_revenue"), "region"], len(REGIONS))
    return ranked.select("region", "total_revenue", "rank")


def top_customers_by_spend(model: StarModel, k: int) -> DataFrame:
    """Return the top ``k`` customers by total sales, before refunds."""
    spend = (
        model.order_sales()
        .groupBy("customer_id")
        .agg(exact.total("sales").alias("total_spend"))
    )
    customers = model.members(CUSTOMER).select("customer_id", "customer_name", "region")
    return top_k(
        customers.join(spend, "customer_id"), [desc("total_spend"), "customer_id"], k
    )


def unique_customers_rollup(tables: CleanTables) -> DataFrame:
    """Estimate distinct customers and orders at each level of a region, year and month rollup.

    Sketches are built once per region and month, then merged for the subtotals and grand total.
    """
    line_order_ids = tables(TRANSACTIONS).select("order_id").distinct()
    orders = skew_join(
        tables(ORDERS), line_order_ids, "order_id", "left_semi", hot=tables.hot(ORDERS)
    )
    customer_regions = current_customers(tables(CUSTOMERS)).select(
        "customer_id", "region"
    )
    order_date = utc_date("order_purchase_date")
    return (
        skew_join(orders, customer_regions, "customer_id", hot=tables.hot(ORDERS))
        .groupBy(
            "region", F.year(order_date).alias("year"), month(order_date).alias("month")
        )
        .agg(
            distinct_sketch(col("customer_id")).alias("customers"),
            distinct_sketch(col("order_id")).alias("orders"),
        )
        .rollup("region", "year", "month")
        .agg(
            estimate_union_cardinality("customers").alias("unique_customers"),
            estimate_union_cardinality("orders").alias("order_count"),
        )
    )
