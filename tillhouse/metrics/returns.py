"""Return and refund metrics by customer, reason, product and category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    sort_array,
)

from tillhouse.functions import exact
from tillhouse.model.dimensions import CUSTOMER, PRODUCT
from tillhouse.model.star import StarModel, order_count
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import top_k


def customer_return_history(model: StarModel) -> DataFrame:
    """Summarize the return history of each known customer with at least one return."""
    reasons = sort_array(collect_list("return_reason"))
    profiles = (
        _aggregate_by_customer_and_reason(model)
        .groupBy("customer_id")
        .agg(
            F.sum("returns").alias("total_returns"),
            exact.rounded_total("refunded").alias("total_refund_value"),
            exact.mean("refunded", counts="returns").alias("avg_refund_per_return"),
            count("*").alias("distinct_reason_count"),
            concat_ws(", ", reasons).alias("return_reasons"),
            F.sum("approved").alias("approved_count"),
            exact.percent("sum(approved)", "sum(returns)").alias("approval_rate_pct"),
            F.min("first_return_date").alias("first_return_date"),
            F.max("last_return_date").alias("last_return_date"),
        )
    )
    customers = model.members(CUSTOMER).select(
        "customer_id", "customer_name", "segment", "region"
    )
    return customers.join(profiles, "customer_id")


def return_reason_analysis(model: StarModel) -> DataFrame:
    """Aggregate returns, refunds, customers and outcomes by return reason and region."""
    customer_regions = model.members(CUSTOMER).select("customer_id", "region")
    return (
        skew_join(
            _aggregate_by_customer_and_reason(model), customer_regions, "customer_id"
        )
        .groupBy("return_reason", "region")
        .agg(
            F.sum("returns").alias("return_count"),
            exact.rounded_total("refunded").alias("total_refunded"),
            exact.mean("refunded", counts="returns").alias("avg_refund"),
            count("*").alias("unique_customers"),
            F.sum("approved").alias("approved_count"),
            F.sum("rejected").alias("rejected_count"),
        )
    )


def _aggregate_by_customer_and_reason(model: StarModel) -> DataFrame:
    """Pre-aggregate additive measures to one row per customer and reason, which limits skew."""
    status = col("return_status")
    return (
        model.returns()
        .groupBy("customer_id", "return_reason")
        .agg(
            count("*").alias("returns"),
            exact.total("refund_amount").alias("refunded"),
            count_if(status == "Approved").alias("approved"),
            count_if(status == "Rejected").alias("rejected"),
            F.min("return_date").alias("first_return_date"),
            F.max("return_date").alias("last_return_date"),
        )
    )


def product_return_impact(model: StarModel) -> DataFrame:
    """Aggregate allocated refunds by product and region."""
    order_regions = (
        model.returned_orders(CUSTOMER).select("order_id", "region").distinct()
    )
    allocated_lines_expr = "if(allocated_refund IS NULL, 0, line_count)"
    return (
        skew_join(
            model.allocations(PRODUCT),
            order_regions,
            "order_id",
            hot=model.hot_in_sales,
        )
        .groupBy("product_id", "product_name", "brand", "region")
        .agg(
            F.sum("line_count").alias("return_line_count"),
            exact.total("allocated_refund").alias("total_return_cost"),
            exact.mean("allocated_refund", counts=allocated_lines_expr).alias(
                "avg_return_cost"
            ),
            exact.total("allocation_weight").alias("total_allocation_weight"),
        )
    )


def category_return_costs(model: StarModel) -> DataFrame:
    """Compare allocated refunds with sales by category. Null categories form their own group."""
    sales = model.sales(PRODUCT).select("category", "sales")
    refunds = model.allocations(PRODUCT).select(
        "category", "line_count", "allocated_refund"
    )
    return (
        sales.unionByName(refunds, allowMissingColumns=True)
        .fillna(0)
        .groupBy("category")
        .agg(
            exact.rounded_total("sales").alias("total_sales"),
            F.sum("line_count").alias("return_line_count"),
            exact.rounded_total("allocated_refund").alias("total_allocated_refund"),
            exact.total("sales").alias("sold"),
        )
        .withColumn("refund_share_pct", exact.percent("total_allocated_refund", "sold"))
        .drop("sold")
    )


def summarize_sales_and_returns(model: StarModel, group_key: str) -> DataFrame:
    """Compute orders, sales, returned orders, refunds and return rate per ``group_key`` value.

    Includes keys found in either fact table. Each table is aggregated before the join, so returns
    never fan out sales.
    """

    def aggregate_fact(
        df: DataFrame, amount_col: str, count_alias: str, sum_alias: str
    ) -> DataFrame:
        return (
            df.dropna(subset=group_key)
            .groupBy(group_key)
            .agg(
                order_count(df).alias(count_alias),
                exact.rounded_total(amount_col).alias(sum_alias),
            )
        )

    sales_totals = aggregate_fact(
        model.order_sales(), "sales", "order_count", "total_sales"
    )
    return_totals = aggregate_fact(
        model.returns(), "refund_amount", "return_order_count", "total_refunded"
    )
    summary = sales_totals.join(return_totals, group_key, "full").fillna(0)
    return summary.withColumn(
        "return_rate_pct", exact.percent("return_order_count", "order_count")
    )


def customer_value_vs_returns(model: StarModel) -> DataFrame:
    """Compute revenue and return rate for every customer. The rate is null if they have no orders."""
    return (
        model.members(CUSTOMER)
        .select("customer_id", "region")
        .join(summarize_sales_and_returns(model, "customer_id"), "customer_id", "left")
        .fillna(
            0, ["order_count", "total_sales", "return_order_count", "total_refunded"]
        )
    )


def top_refund_customers(model: StarModel, k: int) -> DataFrame:
    """Return the top ``k`` customers by refunds, combining those with the same name and region."""
    refunds = (
        model.returns(CUSTOMER)
        .groupBy("customer_name", "region")
        .agg(exact.total("refund_amount").alias("total_refunded"))
    )
    return top_k(refunds, [desc("total_refunded"), "customer_name", "region"], k)


def top_refund_products(model: StarModel, k: int) -> DataFrame:
    """Return the top ``k`` product names by allocated refunds."""
    refunds = (
        model.allocations(PRODUCT)
        .groupBy("product_name")
        .agg(exact.total("allocated_refund").alias("total_allocated_refund"))
    )
    return top_k(refunds, [desc("total_allocated_refund"), "product_name"], k)
