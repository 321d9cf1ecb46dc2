"""Inventory metrics: slow-moving products by region, and candidates for reallocation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, struct, when

from tillhouse.functions import exact
from tillhouse.model.dimensions import PRODUCT
from tillhouse.model.star import StarModel
from tillhouse.operators.execution import materialize
from tillhouse.operators.joins import skew_join
from tillhouse.operators.percentiles import approximate_percentile, exact_percentile
from tillhouse.operators.ranking import ascending, rank_all, top_k

SLOW_MOVER_QUANTILE = 0.25

_PRODUCT_COLUMNS = ("product_id", "product_name", "brand")


def product_region_sales(model: StarModel) -> DataFrame:
    """Aggregate sales by catalog product and region.

    Every fact row counts once per catalog row with its id, so a duplicate id, which has already
    fanned out the facts, fans them out again. Both multipliers are applied to the aggregates, which
    avoids joining order lines to the catalog.
    """
    variants = (
        model.members(PRODUCT)
        .groupBy(*_PRODUCT_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    id_counts = variants.groupBy("product_id").agg(F.sum("copies").alias("rows_of_id"))
    copies = col("copies")
    catalog = skew_join(variants, id_counts, "product_id").withColumn(
        "copies", copies * id_counts.rows_of_id
    )
    return skew_join(model.regional_sales(PRODUCT), catalog, "product_id").select(
        *_PRODUCT_COLUMNS,
        "region",
        F.round(exact.times("sales", "copies"), 2).alias("total_sales"),
        (col("quantity") * copies).alias("total_quantity"),
        "order_count",
        F.round(exact.times("profit", "copies"), 2).alias("total_profit"),
    )


def flag_slow_movers(
    product_regions: DataFrame, *, approximate: bool = False
) -> DataFrame:
    """Add ``threshold``, the region's 25th percentile of units sold, and ``is_slow_moving``."""
    sales = materialize(product_regions)
    percentile_fn = approximate_percentile if approximate else exact_percentile
    thresholds = percentile_fn(sales, ["region"], "total_quantity", SLOW_MOVER_QUANTILE)
    # Safe to broadcast: the data quality rules allow five regions, so there are at most five rows.
    return sales.join(broadcast(thresholds), "region").select(
        *sales.columns,
        col("percentile").alias("threshold"),
        (col("total_quantity") <= col("percentile")).alias("is_slow_moving"),
    )


def slow_moving_products(model: StarModel) -> DataFrame:
    """Return sales by product and region, flagging the bottom quartile by units, ties included."""
    return flag_slow_movers(product_region_sales(model)).drop("threshold")


def slow_movers_list(flagged_sales: DataFrame) -> DataFrame:
    """Rank all slow-moving product-region pairs by units sold, ascending."""
    sort_order = ascending(
        "total_quantity", "product_id", "region", "product_name", "brand"
    )
    slow_movers = flagged_sales.filter("is_slow_moving")
    slow_mover_totals = slow_movers.select(
        *_PRODUCT_COLUMNS, "region", "total_sales", "total_quantity"
    )
    return rank_all(slow_mover_totals, sort_order).drop("brand")


def top_products_in_region(
    product_regions: DataFrame, region: str, k: int
) -> DataFrame:
    """Return the top ``k`` products by sales in the given region."""
    region_sales = product_regions.filter(col("region") == region).select(
        *_PRODUCT_COLUMNS, "total_sales"
    )
    return top_k(region_sales, [desc("total_sales"), *ascending(*_PRODUCT_COLUMNS)], k)


def reallocation_candidates(flagged_sales: DataFrame) -> DataFrame:
    """Match each regional slow mover to the best-selling region where it isn't slow-moving."""
    quantity = col("total_quantity")
    is_slow = col("is_slow_moving")
    destination = when(~is_slow, struct(-quantity, "region", quantity))
    # A product has at most one row per region, so the window partitions are tiny.
    with_best_region = flagged_sales.withColumn(
        "best", F.min(destination).over(Window.partitionBy(*_PRODUCT_COLUMNS))
    )
    return with_best_region.filter(
        is_slow & (col("best.total_quantity") > quantity)
    ).select(
        *_PRODUCT_COLUMNS,
        col("region").alias("from_region"),
        quantity.alias("from_quantity"),
        col("best.region").alias("to_region"),
        col("best.total_quantity").alias("to_quantity"),
    )
