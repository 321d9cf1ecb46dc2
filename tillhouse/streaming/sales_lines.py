"""Join order lines to orders that are loaded up to a month before or after them.

Both sides are stored in append-only logs, and each batch reads only the load time range that its
rows can match. No Spark watermark drops late data, so a row is matched however far out of order it
arrives. Hot join keys are detected again in every batch.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, timestamp_micros, unix_micros

from tillhouse.operators.execution import cached, map_concurrently
from tillhouse.operators.joins import HotKeys, skew_join, union_all
from tillhouse.quality.entities import ORDERS, TRANSACTIONS
from tillhouse.sources.keyed import BATCH_ID_COLUMN, batch_label
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runs import (
    for_each_batch,
    multiplex_streams,
    read_raw_streams,
    demultiplex_batch,
)

SALES_LINES_TABLE = "sales_lines"
WITHDRAWN_LINES_TABLE = "sales_lines_withdrawn"
MAX_WAIT = timedelta(hours=720)
GRACE_PERIOD = timedelta(days=1)

_LINE_SCHEMA = "order_id string, product_id string, sales double, quantity int, line_loaded_at timestamp"
_ORDER_SCHEMA = "customer_id string, vendor_id string, order_purchase_date timestamp"
_LINE_ARRIVAL_KEYS = ["order_id", "line_loaded_at"]
_CLOCK = "sales_lines_clock"
_CLOCK_SCHEMA = "_load_timestamp timestamp"
_WATERMARKS_TABLE = "sales_lines_horizons"
_MICROSECOND = timedelta(microseconds=1)
_MIN_WATERMARK_MICROS = -(2**62)


def sales_lines(warehouse: Warehouse) -> DataFrame:
    """Return all matches so far, plus expired lines that are still unmatched."""
    lines_df = warehouse.read(
        SALES_LINES_TABLE, f"{_LINE_SCHEMA}, matched boolean, {_ORDER_SCHEMA}"
    )
    if not warehouse.parts(WITHDRAWN_LINES_TABLE):
        return lines_df
    withdrawn_df = warehouse.read(WITHDRAWN_LINES_TABLE)
    unmatched_df = skew_join(
        lines_df.filter("NOT matched"), withdrawn_df, _LINE_ARRIVAL_KEYS, "left_anti"
    )
    return lines_df.filter("matched").unionByName(unmatched_df)


def update_sales_lines(
    warehouse: Warehouse,
    max_wait: timedelta = MAX_WAIT,
    grace_period: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Append new matches and lines with no order within ``max_wait``, then return the table.

    A line expires once load times are ``grace_period`` past the end of its join window. If its
    order arrives after that, the match is appended and the line's unmatched row is withdrawn.
    ``max_wait`` must not change once the job has run.
    """
    read_raw = read_raw_streams(warehouse)
    stream_df = multiplex_streams(
        {
            "lines": TRANSACTIONS.clean(read_raw(TRANSACTIONS)).select(
                "order_id", "product_id", "sales", "quantity", "_load_timestamp"
            ),
            "orders": ORDERS.clean(read_raw(ORDERS)).select(
                "order_id",
                "customer_id",
                "vendor_id",
                "order_purchase_date",
                "_load_timestamp",
            ),
            "ticks": warehouse.read_stream(_CLOCK, _CLOCK_SCHEMA),
        }
    )
    batch_handler = partial(
        _apply_batch, warehouse, max_wait // _MICROSECOND, grace_period // _MICROSECOND
    )
    for_each_batch(warehouse, SALES_LINES_TABLE, stream_df, batch_handler)
    return sales_lines(warehouse)


def close_sales_lines(
    warehouse: Warehouse,
    max_wait: timedelta = MAX_WAIT,
    grace_period: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """End the stream: handle the last rows, and give up on every line that is still waiting."""
    load_times_df = union_all(
        warehouse.read(entity.raw_table, _CLOCK_SCHEMA)
        for entity in (ORDERS, TRANSACTIONS)
    )
    flush_micros = (
        unix_micros(F.max("_load_timestamp"))
        + (max_wait + grace_period) // _MICROSECOND
        + 1
    )
    tick_df = load_times_df.agg(
        timestamp_micros(flush_micros).alias("_load_timestamp")
    ).dropna()
    warehouse.append(_CLOCK, tick_df, batch_label(len(warehouse.parts(_CLOCK))))
    return update_sales_lines(warehouse, max_wait, grace_period)


def _apply_batch(
    warehouse: Warehouse,
    wait_micros: int,
    grace_micros: int,
    batch: DataFrame,
    batch_id: int,
) -> None:
    """Write the matches, expired unmatched lines and withdrawals for one micro-batch.

    Times are in microseconds. Lines loaded before the job's stored watermark are expired.
    """
    load_micros = unix_micros("_load_timestamp")
    label = batch_label(batch_id)
    with cached(batch):
        min_micros, max_micros = batch.agg(
            F.min(load_micros), F.max(load_micros)
        ).first()
        if min_micros is None:
            return
        all_lines_df, all_orders_df = _append_to_logs(warehouse, batch, batch_id)
    previous_watermark, watermark = _advance_watermark(
        warehouse, label, max_micros - wait_micros - grace_micros
    )

    is_new = col(BATCH_ID_COLUMN) == batch_id
    line_loaded_at = col("line_loaded_at")
    lines_df = all_lines_df.filter(
        _is_between_micros(
            line_loaded_at, min_micros - wait_micros, max_micros + wait_micros
        )
    )
    orders_df = all_orders_df.filter(
        _is_between_micros(
            col("order_loaded_at"), min_micros - wait_micros, max_micros + wait_micros
        )
    )
    join_inputs = (lines_df.filter(is_new), orders_df), (
        lines_df.filter(~is_new),
        orders_df.filter(is_new),
    )
    skew_kwargs = {"hot": HotKeys(lines_df), "hot_on_right": HotKeys(orders_df)}
    new_line_matches_df, old_line_matches_df = (
        skew_join(
            left_df.drop(BATCH_ID_COLUMN),
            right_df.drop(BATCH_ID_COLUMN),
            "order_id",
            **skew_kwargs,
        ).filter(_is_within_join_window(wait_micros))
        for left_df, right_df in join_inputs
    )

    start_micros = min(min_micros, previous_watermark)
    expired_lines_df = all_lines_df.filter(
        _is_between_micros(line_loaded_at, start_micros, watermark - 1)
    )
    expired_lines_df = expired_lines_df.filter(
        is_new | (line_loaded_at >= _micros_to_timestamp(previous_watermark))
    )
    candidate_orders_df = all_orders_df.filter(
        _is_between_micros(
            col("order_loaded_at"), start_micros - wait_micros, watermark + wait_micros
        )
    )
    result_df = union_all(
        [
            new_line_matches_df,
            old_line_matches_df,
            _find_unmatched_lines(expired_lines_df, candidate_orders_df, wait_micros),
        ]
    )
    result_df = result_df.select(
        "order_id",
        "product_id",
        "sales",
        "quantity",
        "line_loaded_at",
        isnotnull("order_loaded_at").alias("matched"),
        "customer_id",
        "vendor_id",
        "order_purchase_date",
    )
    warehouse.append(SALES_LINES_TABLE, result_df, label)
    if min_micros - wait_micros < previous_watermark:
        late_matches_df = old_line_matches_df.filter(
            line_loaded_at < _micros_to_timestamp(previous_watermark)
        )
        warehouse.append(
            WITHDRAWN_LINES_TABLE,
            late_matches_df.select(*_LINE_ARRIVAL_KEYS).distinct(),
            label,
        )


def _append_to_logs(
    warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> list[DataFrame]:
    """Append the batch to the line and order logs, and return both logs in full."""
    loaded_at = col("_load_timestamp")
    columns_by_stream = {
        "lines": ["product_id", "sales", "quantity", loaded_at.alias("line_loaded_at")],
        "orders": [
            "customer_id",
            "vendor_id",
            "order_purchase_date",
            loaded_at.alias("order_loaded_at"),
        ],
    }

    def append_to_log(stream_name: str) -> DataFrame:
        batch_id_col = lit(batch_id).cast("long").alias(BATCH_ID_COLUMN)
        new_rows_df = demultiplex_batch(batch, stream_name).select(
            "order_id", *columns_by_stream[stream_name], batch_id_col
        )
        warehouse.append(
            f"{SALES_LINES_TABLE}_{stream_name}", new_rows_df, batch_label(batch_id)
        )
        return warehouse.read(f"{SALES_LINES_TABLE}_{stream_name}", new_rows_df.schema)

    return map_concurrently(warehouse.spark, append_to_log, columns_by_stream)


def _advance_watermark(
    warehouse: Warehouse, label: str, candidate_watermark: int
) -> tuple[int, int]:
    """Persist the watermark and return its values before and after the batch. It never decreases."""
    previous_parts = [
        part for part in warehouse.parts(_WATERMARKS_TABLE) if part < label
    ][-1:]
    previous_row = warehouse.read_parts(
        _WATERMARKS_TABLE, previous_parts, "micros long"
    ).first()
    previous_watermark = previous_row.micros if previous_row else _MIN_WATERMARK_MICROS
    watermark_col = (
        lit(max(previous_watermark, candidate_watermark)).cast("long").alias("micros")
    )
    warehouse.append(
        _WATERMARKS_TABLE,
        warehouse.spark.range(0, 1, 1, 1).select(watermark_col),
        label,
    )
    return (
        previous_watermark,
        warehouse.read_parts(_WATERMARKS_TABLE, [label], "micros long").first()[0],
    )


def _find_unmatched_lines(
    lines_df: DataFrame, orders_df: DataFrame, wait_micros: int
) -> DataFrame:
    """Return lines with no matching order within the join window.

    Both sides are deduplicated on order ID and load time, so duplicate orders and multi-line
    orders don't cause join fan-out.
    """
    order_arrivals_df = orders_df.select("order_id", "order_loaded_at").distinct()
    matched_df = skew_join(
        lines_df.select(*_LINE_ARRIVAL_KEYS).distinct(), order_arrivals_df, "order_id"
    ).filter(_is_within_join_window(wait_micros))
    return skew_join(
        lines_df,
        matched_df.select(*_LINE_ARRIVAL_KEYS),
        _LINE_ARRIVAL_KEYS,
        "left_anti",
        hot=HotKeys(lines_df),
    )


def _is_within_join_window(wait_micros: int) -> Column:
    return (
        F.abs(unix_micros("line_loaded_at") - unix_micros("order_loaded_at"))
        <= wait_micros
    )


def _is_between_micros(
    timestamp_col: Column, start_micros: int, end_micros: int
) -> Column:
    return timestamp_col.between(
        _micros_to_timestamp(start_micros), _micros_to_timestamp(end_micros)
    )


def _micros_to_timestamp(micros: int) -> Column:
    return timestamp_micros(lit(micros))
