"""Maintain customer return profiles incrementally from streams of returns and orders.

A return references only its order, so it is retained in a log indefinitely to handle late-arriving
orders. Once both have arrived, the return is attributed to each of the order's customers.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lit

from tillhouse.functions import exact
from tillhouse.operators.execution import cached, materialize, run_concurrently
from tillhouse.operators.joins import HotKeys, skew_join, union_all
from tillhouse.quality.entities import ORDERS, RETURNS
from tillhouse.sources.keyed import BatchLog, KeyedTable, LogView
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runs import (
    for_each_batch,
    multiplex_streams,
    read_raw_streams,
    demultiplex_batch,
)

LIVE_PROFILES_TABLE = "live_return_profiles"

_ORDER_CUSTOMER_COLUMNS = ("order_id", "customer_id")


def live_return_profiles(warehouse: Warehouse) -> KeyedTable:
    """Return the profile table: one row per customer ID with returns, including unknown IDs."""
    schema = (
        "customer_id string, total_returns long, total_refund_value double, "
        "distinct_reason_count long, approved_count long, last_return_date timestamp"
    )
    return KeyedTable(warehouse, LIVE_PROFILES_TABLE, ["customer_id"], schema)


def update_return_profiles(
    warehouse: Warehouse, max_files: int | None = None
) -> DataFrame:
    """Process new raw returns and orders, and return the updated profiles."""
    read_raw = read_raw_streams(warehouse, max_files)
    stream_df = multiplex_streams(
        {
            "owners": ORDERS.clean(read_raw(ORDERS)).select(*_ORDER_CUSTOMER_COLUMNS),
            "returns": RETURNS.clean(read_raw(RETURNS)).select(
                "order_id",
                "return_reason",
                lit(1).alias("returns"),
                col("refund_amount").alias("refunded"),
                (col("return_status") == "Approved").cast("int").alias("approved"),
                "return_date",
            ),
        }
    )
    for_each_batch(
        warehouse, LIVE_PROFILES_TABLE, stream_df, partial(_apply_batch, warehouse)
    )
    return live_return_profiles(warehouse).read()


def _apply_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    def append_to_log(name: str, df: DataFrame) -> LogView:
        log = BatchLog(warehouse, f"{LIVE_PROFILES_TABLE}_{name}", key=df.columns[0])
        return log.extend(df, batch_id)

    with cached(batch):
        order_customers_log, returns_log = run_concurrently(
            warehouse.spark,
            lambda: append_to_log(
                "owners",
                demultiplex_batch(batch, "owners")
                .select(*_ORDER_CUSTOMER_COLUMNS)
                .distinct(),
            ),
            lambda: append_to_log(
                "returns",
                _aggregate_returns(demultiplex_batch(batch, "returns"), "order_id"),
            ),
        )
    customer_returns_log = append_to_log(
        "credits",
        _aggregate_returns(
            _get_new_customer_returns(order_customers_log, returns_log), "customer_id"
        ),
    )
    profiles_df = (
        _aggregate_returns(
            customer_returns_log.matching(customer_returns_log.new), "customer_id"
        )
        .groupBy("customer_id")
        .agg(
            F.sum("returns").alias("total_returns"),
            exact.total("refunded").alias("total_refund_value"),
            count("*").alias("distinct_reason_count"),
            F.sum("approved").alias("approved_count"),
            F.max("return_date").alias("last_return_date"),
        )
    )
    live_return_profiles(warehouse).merge(profiles_df, batch_id)


def _get_new_customer_returns(
    order_customers_log: LogView, returns_log: LogView
) -> DataFrame:
    """Join returns to customers, keeping only pairs first matched in this batch."""
    affected_order_ids_df = union_all(
        log.new.select("order_id") for log in (order_customers_log, returns_log)
    )
    returns_df = materialize(returns_log.matching(affected_order_ids_df))
    is_new_owner = bool_and("is_new").alias("is_new_owner")
    order_customers_df = (
        order_customers_log.matching(returns_df)
        .groupBy(*_ORDER_CUSTOMER_COLUMNS)
        .agg(is_new_owner)
    )
    customer_returns_df = skew_join(
        returns_df, order_customers_df, "order_id", hot=HotKeys(returns_df)
    )
    return customer_returns_df.filter("is_new OR is_new_owner")


def _aggregate_returns(returns_df: DataFrame, key: str) -> DataFrame:
    return returns_df.groupBy(key, "return_reason").agg(
        F.sum("returns").alias("returns"),
        exact.total("refunded").alias("refunded"),
        F.sum("approved").alias("approved"),
        F.max("return_date").alias("return_date"),
    )
