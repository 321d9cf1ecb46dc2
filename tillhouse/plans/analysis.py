"""Analytical queries on the star schema: rankings, fraud indicators, inventory and return risk."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.metrics import fraud, inventory, return_risk, returns, revenue, vendors
from tillhouse.operators.execution import materialize
from tillhouse.plans import metrics
from tillhouse.plans.inputs import load_clean_tables, load_star_model
from tillhouse.quality.entities import ORDERS, RETURNS
from tillhouse.sources.warehouse import Warehouse


def revenue_by_region_for_year(
    spark: SparkSession, data_dir: str, year: int = 2018
) -> DataFrame:
    """Rank regions by revenue for the given calendar year."""
    return revenue.regions_ranked_in_year(load_star_model(spark, data_dir), year)


def net_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue by region, gross and net of canceled orders and approved refunds."""
    return revenue.net_revenue_by_region(load_clean_tables(spark, data_dir))


def top_customers_by_spend(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` customers by total sales."""
    return revenue.top_customers_by_spend(load_star_model(spark, data_dir), k)


def unique_customers_rollup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and order counts by region for each month, year and all time."""
    return revenue.unique_customers_rollup(load_clean_tables(spark, data_dir))


def top_refund_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` customer names by total refunds."""
    return returns.top_refund_customers(load_star_model(spark, data_dir), k)


def top_refund_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` product names by allocated refunds."""
    return returns.top_refund_products(load_star_model(spark, data_dir), k)


def customer_value_vs_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and return rate for each customer."""
    return returns.customer_value_vs_returns(load_star_model(spark, data_dir))


def category_return_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute refunds as a share of sales for each product category."""
    return returns.category_return_costs(load_star_model(spark, data_dir))


def vendors_by_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all vendors by order return rate."""
    return vendors.vendors_by_return_rate(
        metrics.return_rate_by_vendor(spark, data_dir)
    )


def vendor_return_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each vendor's refunds are across its products."""
    return vendors.return_concentration(
        metrics.vendor_product_performance(spark, data_dir)
    )


def slow_movers_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all slow-moving product-region pairs, slowest first."""
    return inventory.slow_movers_list(metrics.slow_moving_products(spark, data_dir))


def slow_moving_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag slow-moving products using an approximate regional percentile, which saves one pass."""
    sales = inventory.product_region_sales(load_star_model(spark, data_dir))
    units_sold = sales.drop("total_sales", "order_count", "total_profit")
    return inventory.flag_slow_movers(units_sold, approximate=True)


def top_products_in_region(
    spark: SparkSession, data_dir: str, region: str = "West", k: int = 5
) -> DataFrame:
    """Return the top ``k`` products by sales in the given region."""
    sales = inventory.product_region_sales(load_star_model(spark, data_dir))
    return inventory.top_products_in_region(sales, region, k)


def inventory_reallocation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best-selling region for each product that is slow-moving in a region."""
    return inventory.reallocation_candidates(
        metrics.slow_moving_products(spark, data_dir)
    )


def anomaly_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 75th percentiles above which a customer's return metrics are anomalous."""
    return_history = metrics.customer_return_history(spark, data_dir)
    return fraud.thresholds(
        materialize(return_history.select(*fraud.THRESHOLDS.values()))
    )


def anomaly_thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``anomaly_thresholds`` in a single pass."""
    return fraud.approximate_thresholds(
        metrics.customer_return_history(spark, data_dir)
    )


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anomaly score (0-100) and violated rules for each customer with returns."""
    scored_df = fraud.score(metrics.customer_return_history(spark, data_dir))
    return scored_df.select("customer_id", "anomaly_score", "rules_violated")


def cross_region_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose returned orders span source systems, which no single system can see."""
    return fraud.cross_region_returns(load_clean_tables(spark, data_dir))


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict return probability for the latest year's orders, training on earlier years."""
    clean_tables = load_clean_tables(spark, data_dir)
    labeled_orders = return_risk.label_orders(
        clean_tables(ORDERS), clean_tables(RETURNS)
    )
    return return_risk.backtest(Warehouse.temporary(spark), labeled_orders)
