"""Maintain monthly regional revenue incrementally as new, late and changed rows arrive.

A batch affects an order if it contains rows or line items for it, or changes its customer's region.
Only affected orders are recomputed, once before and once after the batch, and the delta is applied
to the stored table. State is kept in narrow Parquet logs rather than in a state store, since any
order may change at any time.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, lit, month, when, year

from tillhouse.functions import exact
from tillhouse.functions.dates import utc_date
from tillhouse.model.dimensions import current_customers, customer_dedup_order
from tillhouse.operators.execution import (
    cached,
    map_concurrently,
    materialize,
    run_concurrently,
)
from tillhouse.operators.joins import HotKeys, skew_join, union_all
from tillhouse.operators.ranking import deduplicate_by_key
from tillhouse.quality.entities import CUSTOMERS, ORDERS, TRANSACTIONS
from tillhouse.quality.rules import LINEAGE_COLUMNS
from tillhouse.sources.keyed import DELETED_COLUMN, BatchLog, KeyedTable, LogView
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runs import (
    for_each_batch,
    multiplex_streams,
    read_raw_streams,
    demultiplex_batch,
)

LIVE_REVENUE_TABLE = "live_revenue"

_GRAIN = ["year", "month", "region"]


def live_revenue(warehouse: Warehouse) -> DataFrame:
    """Return order count, sales and quantity by UTC month and region, as of the last update."""
    sales = F.round("sales", 2).alias("total_sales")
    return (
        _get_totals_table(warehouse)
        .read()
        .select(*_GRAIN, "order_count", sales, "total_quantity")
    )


def update_revenue(warehouse: Warehouse, max_files: int | None = None) -> DataFrame:
    """Process new raw customers, orders and line items, and return the updated revenue table."""
    read_raw = read_raw_streams(warehouse, max_files)
    order_date = utc_date("order_purchase_date")
    stream_df = multiplex_streams(
        {
            "customers": CUSTOMERS.clean(read_raw(CUSTOMERS)),
            "orders": ORDERS.clean(read_raw(ORDERS)).select(
                "order_id",
                "customer_id",
                year(order_date).alias("year"),
                month(order_date).alias("month"),
            ),
            "lines": TRANSACTIONS.clean(read_raw(TRANSACTIONS)).select(
                "order_id", "sales", "quantity"
            ),
        }
    )
    for_each_batch(
        warehouse, LIVE_REVENUE_TABLE, stream_df, partial(_apply_batch, warehouse)
    )
    return live_revenue(warehouse)


def _get_totals_table(warehouse: Warehouse) -> KeyedTable:
    schema = "year int, month int, region string, order_count long, sales double, total_quantity long"
    return KeyedTable(warehouse, LIVE_REVENUE_TABLE, _GRAIN, schema)


def _apply_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    customers_log, orders_log, purchases_log, lines_log = _append_to_logs(
        warehouse, batch, batch_id
    )
    affected_orders_df = orders_log.new
    if batch_id:
        changed_dfs = [
            orders_log.new,
            lines_log.new,
            purchases_log.matching(_find_region_changes(customers_log)),
        ]
        affected_orders_df = materialize(
            orders_log.matching(union_all(df.select("order_id") for df in changed_dfs))
        )
    totals_table = _get_totals_table(warehouse)
    deltas_df = _compute_revenue_deltas(customers_log, affected_orders_df, lines_log)
    changes_df = (
        union_all(
            [
                totals_table.read(before=batch_id),
                deltas_df.withColumn("is_new", lit(True)),
            ]
        )
        .groupBy(*_GRAIN)
        .agg(
            F.sum("order_count").alias("order_count"),
            exact.total("sales").alias("sales"),
            F.sum("total_quantity").alias("total_quantity"),
            bool_or("is_new").alias("is_touched"),
        )
        .filter("is_touched")
    )
    totals_table.merge(
        changes_df.withColumn(DELETED_COLUMN, col("order_count") == 0), batch_id
    )


def _append_to_logs(
    warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> list[LogView]:
    """Append the batch to the state logs and return a view of each.

    Each log is keyed by its first column; ``purchases`` indexes orders by customer.
    """
    with cached(batch):
        orders_df = demultiplex_batch(batch, "orders")
        log_inputs = {
            "customers": current_customers(
                demultiplex_batch(batch, "customers").select(
                    *CUSTOMERS.clean_fields, *LINEAGE_COLUMNS
                )
            ),
            "orders": orders_df.groupBy("order_id", "customer_id", "year", "month").agg(
                count("*").alias("copies")
            ),
            "purchases": orders_df.select("customer_id", "order_id"),
            "lines": demultiplex_batch(batch, "lines")
            .groupBy("order_id")
            .agg(
                exact.total("sales").alias("sales"), F.sum("quantity").alias("quantity")
            ),
        }

        def append_to_log(name: str) -> LogView:
            log = BatchLog(
                warehouse, f"{LIVE_REVENUE_TABLE}_{name}", log_inputs[name].columns[0]
            )
            return log.extend(log_inputs[name], batch_id)

        return map_concurrently(warehouse.spark, append_to_log, log_inputs)


def _find_region_changes(customers_log: LogView) -> DataFrame:
    """Return customers whose region is changed or first set by this batch."""
    return (
        _get_regions_before_and_after(customers_log, customers_log.new)
        .groupBy("customer_id", "region")
        .agg(F.sum("sign").alias("change"))
        .filter(col("change") != 0)
    )


def _compute_revenue_deltas(
    customers_log: LogView, orders_df: DataFrame, lines_log: LogView
) -> DataFrame:
    """Return each order's post-batch contribution and its negated pre-batch contribution."""
    sign, hot_keys = col("sign"), HotKeys(orders_df)
    regions_df, lines_df = run_concurrently(
        orders_df.sparkSession,
        lambda: _get_regions_before_and_after(customers_log, orders_df),
        lambda: lines_log.matching(orders_df),
    )
    regional_orders_df = (
        skew_join(
            _union_signed_snapshots(orders_df),
            regions_df,
            ["customer_id", "sign"],
            hot=hot_keys,
        )
        .groupBy("order_id", "sign", *_GRAIN)
        .agg(F.sum("copies").alias("copies"))
    )
    order_totals_df = (
        _union_signed_snapshots(lines_df)
        .groupBy("order_id", "sign")
        .agg(exact.total("sales").alias("sales"), F.sum("quantity").alias("quantity"))
    )
    return regional_orders_df.join(order_totals_df, ["order_id", "sign"]).select(
        *_GRAIN,
        sign.alias("order_count"),
        (sign * exact.times("sales", "copies")).alias("sales"),
        (sign * col("copies") * col("quantity")).alias("total_quantity"),
    )


def _get_regions_before_and_after(
    customers_log: LogView, keys_df: DataFrame
) -> DataFrame:
    """Return the region before and after the batch for each customer in ``keys_df``."""
    snapshots_df = _union_signed_snapshots(customers_log.matching(keys_df))
    deduplicated_df = deduplicate_by_key(
        snapshots_df, ["customer_id", "sign"], customer_dedup_order()
    )
    return deduplicated_df.select("customer_id", "sign", "region")


def _union_signed_snapshots(log_df: DataFrame) -> DataFrame:
    """Union the log's pre-batch snapshot (``sign`` -1) and post-batch snapshot (``sign`` 1)."""
    signs = when(col("is_new"), lit([1])).otherwise(lit([-1, 1]))
    return log_df.withColumn("sign", explode(signs)).drop("is_new")
