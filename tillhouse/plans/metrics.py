"""Queries for the published aggregates and metric tables, and the KPIs derived from them."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import publishing
from tillhouse.metrics import inventory, kpis, returns, revenue, vendors
from tillhouse.plans.inputs import load_clean_tables, load_raw_tables, load_star_model
from tillhouse.sources.warehouse import Warehouse


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, sales, profit, units and customers by region and month."""
    return revenue.revenue_by_region(load_star_model(spark, data_dir))


def return_rate_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders, sales, returned orders, refunds and return rate by vendor."""
    return vendors.return_rate_by_vendor(load_star_model(spark, data_dir))


def slow_moving_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product and region, flagging each region's bottom quartile by units."""
    return inventory.slow_moving_products(load_star_model(spark, data_dir))


def monthly_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue audit table: monthly revenue, profit, units and customers by region."""
    return revenue.monthly_revenue_by_region(load_star_model(spark, data_dir))


def segment_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, profit, margin and average discount by customer segment and region."""
    return revenue.segment_profitability(load_star_model(spark, data_dir))


def customer_return_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize returns by customer: counts, refunds, reasons, approvals, first and last date."""
    return returns.customer_return_history(load_star_model(spark, data_dir))


def return_reason_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returns, refunds, customers and outcomes by return reason and region."""
    return returns.return_reason_analysis(load_star_model(spark, data_dir))


def vendor_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by vendor, product and region, with returns at the vendor-product grain."""
    return vendors.vendor_product_performance(load_star_model(spark, data_dir))


def product_return_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute allocated return cost by product and region."""
    return returns.product_return_impact(load_star_model(spark, data_dir))


def metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the model and its six metric tables, and return the metric tables' control totals."""
    warehouse = publishing.tune_for_input_size(
        Warehouse.temporary(spark), load_raw_tables(spark, data_dir)
    )
    publishing.publish_model(
        warehouse, load_clean_tables(warehouse.spark, data_dir), aggregates=False
    )
    publishing.publish_metrics(warehouse)
    return publishing.compute_control_totals(
        warehouse, publishing.METRIC_CONTROL_COLUMNS
    )


def kpi_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grand totals of revenue, profit, units and orders."""
    return kpis.revenue_totals(monthly_revenue_by_region(spark, data_dir))


def kpi_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time revenue and profit by region."""
    return kpis.revenue_by_region(monthly_revenue_by_region(spark, data_dir))


def kpi_segment_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and average regional margin by customer segment."""
    return kpis.segment_margin(segment_profitability(spark, data_dir))


def kpi_vendor_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, returned lines and refunds by vendor for the procurement summary."""
    return kpis.vendor_returns(vendor_product_performance(spark, data_dir))


def kpi_return_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and average return costs across products and regions."""
    return kpis.return_impact(product_return_impact(spark, data_dir))


def kpi_top_return_products(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` product-region pairs by return cost."""
    return kpis.top_return_products(product_return_impact(spark, data_dir), k)
