"""Publish the dimensional model, the metric tables and reports, each as one atomic version."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, current_timestamp, lit

from tillhouse.functions import exact
from tillhouse.metrics import inventory, returns, revenue, vendors
from tillhouse.model import dimensions, facts
from tillhouse.model.clean_tables import CleanTables
from tillhouse.model.dimensions import CUSTOMER, PRODUCT, VENDOR
from tillhouse.model.star import (
    ORDER_TOTALS,
    REGIONAL_TOTALS,
    StarModel,
    StoredModel,
    order_totals,
)
from tillhouse.operators.execution import (
    map_concurrently,
    run_concurrently,
    get_partition_size_settings,
)
from tillhouse.operators.joins import estimate_size_bytes, union_all
from tillhouse.quality.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    PRODUCTS,
    RETURNS,
    VENDORS,
)
from tillhouse.quality.rules import EntityTables
from tillhouse.sources.warehouse import Release, Warehouse

MODEL = "model"
METRICS = "metrics"

# Stored with the model because both a model aggregate and a metric table use these totals.
MONTHLY_TOTALS = "monthly_totals"

METRIC_TABLES: dict[str, Callable[[StarModel], DataFrame]] = {
    "monthly_revenue_by_region": revenue.monthly_revenue_by_region,
    "segment_profitability": revenue.segment_profitability,
    "customer_return_history": returns.customer_return_history,
    "return_reason_analysis": returns.return_reason_analysis,
    "vendor_product_performance": vendors.vendor_product_performance,
    "product_return_impact": returns.product_return_impact,
}

# Fact tables are partitioned by the year of these date keys.
FACT_DATE_KEYS = {"fact_sales": "order_date_key", "fact_returns": "return_date_key"}

# Map each published table to the column summed for its control total.
MODEL_CONTROL_COLUMNS = {
    "dim_customers": None,
    "dim_products": None,
    "dim_vendors": None,
    "dim_dates": None,
    "fact_sales": "sales",
    "fact_returns": "refund_amount",
    "bridge_return_products": "allocated_refund",
    "revenue_by_region": "total_sales",
    "return_rate_by_vendor": "total_sales",
    "slow_moving_products": "total_sales",
}
METRIC_CONTROL_COLUMNS = {
    "monthly_revenue_by_region": "total_revenue",
    "segment_profitability": "total_revenue",
    "customer_return_history": "total_refund_value",
    "return_reason_analysis": "total_refunded",
    "vendor_product_performance": "total_sales",
    "product_return_impact": "total_return_cost",
}


def tune_for_input_size(warehouse: Warehouse, raw_tables: EntityTables) -> Warehouse:
    """Return the warehouse with partition settings that keep tasks small at any raw input size."""
    input_bytes = sum(estimate_size_bytes(raw_tables(entity)) for entity in ENTITIES)
    return warehouse.with_settings(
        get_partition_size_settings(warehouse.spark, input_bytes)
    )


def publish_model(
    warehouse: Warehouse, clean_tables: CleanTables, *, aggregates: bool = True
) -> None:
    """Atomically replace the dimensions, facts, bridge table and three aggregate tables.

    Each step reads the previous step's stored output, so facts use the stored dimension keys.
    Sales lines are pre-aggregated once into ``order_totals`` for all order-level metrics, and
    once into ``regional_totals`` for all product-level metrics.
    """
    with warehouse.release(MODEL) as release:
        model = StoredModel(release)
        _write_tables_concurrently(
            release,
            dim_customers=lambda: dimensions.dim_customers(clean_tables(CUSTOMERS)),
            dim_products=lambda: dimensions.dim_products(clean_tables(PRODUCTS)),
            dim_vendors=lambda: dimensions.dim_vendors(clean_tables(VENDORS)),
            dim_dates=lambda: dimensions.dim_dates(
                clean_tables(ORDERS), clean_tables(RETURNS)
            ),
        )
        customer_dim, product_dim, vendor_dim = map(
            model.members, (CUSTOMER, PRODUCT, VENDOR)
        )
        _write_tables_concurrently(
            release,
            fact_sales=lambda: facts.fact_sales(
                clean_tables,
                customer_dim,
                product_dim,
                vendor_dim,
                notes=True,
                for_sums=True,
            ),
            fact_returns=lambda: facts.fact_returns(
                clean_tables, customer_dim, vendor_dim
            ),
        )
        annotated_sales = release.read("fact_sales", notes=True)

        def build_revenue_by_region() -> DataFrame:
            monthly_totals = release.write(
                MONTHLY_TOTALS, revenue.monthly_revenue_by_region(model)
            )
            return revenue.as_revenue_by_region(monthly_totals)

        def write_order_aggregates() -> None:
            release.write(ORDER_TOTALS, order_totals(annotated_sales))
            if aggregates:
                _write_tables_concurrently(
                    release,
                    revenue_by_region=build_revenue_by_region,
                    return_rate_by_vendor=lambda: vendors.return_rate_by_vendor(model),
                )

        def write_product_aggregates() -> None:
            if aggregates:
                release.write(REGIONAL_TOTALS, model.regional_totals())
                release.write(
                    "slow_moving_products", inventory.slow_moving_products(model)
                )

        def write_bridge_table() -> None:
            returned_sales = annotated_sales.filter(facts.RETURNED_NOTE)
            bridge_df = facts.bridge_return_products(
                model.returns(), returned_sales, model.hot_in_sales
            )
            release.write("bridge_return_products", bridge_df)

        run_concurrently(
            warehouse.spark,
            write_order_aggregates,
            write_product_aggregates,
            write_bridge_table,
        )


def publish_metrics(warehouse: Warehouse) -> None:
    """Atomically replace the six metric tables, all built from the same stored model version."""
    model_release = warehouse.latest(MODEL)
    model = StoredModel(model_release)
    builders = dict(METRIC_TABLES)
    if MONTHLY_TOTALS in model_release.names():
        builders["monthly_revenue_by_region"] = lambda _: model_release.read(
            MONTHLY_TOTALS
        )
    with warehouse.release(METRICS) as release:
        map_concurrently(
            warehouse.spark,
            lambda name: release.write(name, builders[name](model)),
            builders,
        )


def publish_report(warehouse: Warehouse, name: str, report: DataFrame) -> DataFrame:
    """Replace a report, adding ``generated_at``, and read back its original columns."""
    stored_df = warehouse.replace(
        name, report.withColumn("generated_at", current_timestamp())
    )
    return stored_df.select(*report.columns)


def compute_control_totals(
    warehouse: Warehouse, control_columns: Mapping[str, str | None]
) -> DataFrame:
    """Return the ``row_count`` and control column sum of each named warehouse table."""

    def summarize_table(name: str) -> DataFrame:
        return warehouse.read(name).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            exact.total(control_columns[name] or "double(NULL)").alias("control_total"),
        )

    return union_all(
        map_concurrently(warehouse.spark, summarize_table, control_columns)
    )


def _write_tables_concurrently(
    release: Release, **builders: Callable[[], DataFrame]
) -> None:
    def write_table(name: str) -> None:
        release.write(name, builders[name](), FACT_DATE_KEYS.get(name))

    map_concurrently(release.folder.spark, write_table, builders)
