"""Vendor sales performance and return rate metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    struct,
    when,
)

from tillhouse.functions import exact
from tillhouse.metrics.returns import summarize_sales_and_returns
from tillhouse.model.dimensions import PRODUCT, VENDOR
from tillhouse.model.star import StarModel
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.operators.ranking import rank_all


def return_rate_by_vendor(model: StarModel) -> DataFrame:
    """Compute the order return rate of vendors with sales, with one row per dimension row."""
    vendor_metrics = (
        summarize_sales_and_returns(model, "vendor_id")
        .filter(col("order_count") > 0)
        .withColumnRenamed("order_count", "total_orders")
    )
    return skew_join(
        model.members(VENDOR).select(*VENDOR.columns), vendor_metrics, "vendor_id"
    )


def vendors_by_return_rate(return_rates: DataFrame) -> DataFrame:
    """Rank all rows of ``return_rate_by_vendor`` by descending return rate."""
    rates = return_rates.drop("total_sales", "total_refunded")
    ranked = rank_all(rates, [desc("return_rate_pct"), "vendor_id", "vendor_name"])
    return ranked.withColumn("rank", col("rank").cast("int"))


def vendor_product_performance(model: StarModel) -> DataFrame:
    """Aggregate sales by vendor, product and region, with return metrics per vendor and product.

    Return metrics aren't split by region: the full totals are repeated on each region's row.
    """
    order_vendors = model.returned_orders().select("order_id", "vendor_id").distinct()
    returns = (
        skew_join(
            model.allocations(), order_vendors, "order_id", hot=model.hot_in_sales
        )
        .groupBy("vendor_id", "product_id")
        .agg(
            F.sum("line_count").alias("lines"),
            exact.total("allocated_refund").alias("refunded"),
        )
    )
    vendors = (
        model.members(VENDOR)
        .groupBy("vendor_id", "vendor_name")
        .agg(count("*").alias("vendor_copies"))
    )
    products = (
        model.members(PRODUCT)
        .groupBy("product_id", "product_name", "brand")
        .agg(count("*").alias("product_copies"))
    )
    # Each product is already aggregated to one row per vendor and region, so a single shuffle on
    # product_id can co-locate its sales, returns and dimension attributes.
    vendor_product_window = Window.partitionBy("product_id", "vendor_id")
    metrics = (
        union_all([model.regional_sales(VENDOR, PRODUCT), returns])
        .repartition("product_id")
        .withColumns(
            {
                name: F.max(name).over(vendor_product_window)
                for name in ("lines", "refunded")
            }
        )
        .dropna(subset="order_count")
    )
    fanout = col("vendor_copies") * col("product_copies")
    # Join dimension attributes last to avoid shuffling them with the order lines.
    enriched = skew_join(metrics.join(products, "product_id"), vendors, "vendor_id")
    return enriched.withColumn("copies", fanout).select(
        "vendor_id",
        "vendor_name",
        "product_id",
        "product_name",
        "brand",
        "region",
        "order_count",
        F.round(exact.times("sales", "copies"), 2).alias("total_sales"),
        (col("quantity") * fanout).alias("total_quantity"),
        F.round(exact.times("profit", "copies"), 2).alias("total_profit"),
        coalesce("lines", lit(0)).alias("return_count"),
        coalesce("refunded", lit(0.0)).alias("total_allocated_refund"),
    )


def return_concentration(vendor_products: DataFrame) -> DataFrame:
    """Find each vendor's most-refunded product and its share of the vendor's total refunds."""
    refund = col("total_allocated_refund")
    total_refund = exact.total("total_allocated_refund")
    top_product_id = min_by("product_id", struct(-refund, "product_id"))
    return (
        vendor_products.select("vendor_id", "product_id", refund)
        .distinct()
        .groupBy("vendor_id")
        .agg(
            count("*").alias("product_count"),
            count_if(refund > 0).alias("refunded_product_count"),
            total_refund.alias("total_allocated_refund"),
            when(total_refund != 0, top_product_id).alias("top_product_id"),
            F.max(refund).alias("top_refund"),
        )
        .withColumn(
            "top_share_pct", exact.percent("top_refund", "total_allocated_refund")
        )
        .drop("top_refund")
    )
