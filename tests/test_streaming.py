"""Test that incremental jobs match batch results regardless of batching, row order or failures."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from tests.awkward import generate_edge_case_rows
from tests.support import (
    assert_same_rows,
    row_multiset,
    crashing_after_append,
    raw_rows,
    count_input_rows,
    run_sql,
)
from tillhouse.plans.statements import statement
from tillhouse.quality.entities import ENTITIES
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.customers import live_customers, update_customers
from tillhouse.streaming.rejection_alerts import update_rejection_alerts
from tillhouse.streaming.return_profiles import update_return_profiles
from tillhouse.streaming.revenue import update_revenue
from tillhouse.streaming.sales_lines import close_sales_lines, update_sales_lines


def append_raw_batch(warehouse, **rows: list[dict]) -> None:
    for entity in ENTITIES:
        if entity.name in rows:
            df = warehouse.spark.createDataFrame(raw_rows(entity, rows[entity.name]))
            part_label = str(len(warehouse.parts(entity.raw_table)))
            warehouse.append(entity.raw_table, df.coalesce(1), part_label)


def make_shuffled_batches(num_batches: int = 3) -> list[dict[str, list[dict]]]:
    """Shuffle the edge-case rows and split them into batches, ignoring load timestamps."""
    tables = generate_edge_case_rows()
    for rows in tables.values():
        random.Random(1).shuffle(rows)
    return [
        {name: rows[i::num_batches] for name, rows in tables.items()}
        for i in range(num_batches)
    ]


@pytest.fixture
def expected(awkward_dir):
    return lambda name: run_sql(awkward_dir, statement(name))


@pytest.mark.parametrize(
    ("update", "result", "crash_after"),
    [
        (update_customers, "current_customers", "live_customers_changes"),
        (update_revenue, "live_revenue", "live_revenue_orders"),
        (update_revenue, "live_revenue", "live_revenue_changes"),
        (
            update_return_profiles,
            "live_return_profiles",
            "live_return_profiles_credits",
        ),
    ],
)
def test_live_tables_match_batch_after_out_of_order_rows_and_crash(
    warehouse, expected, update, result, crash_after
):
    first_batch, second_batch, third_batch = make_shuffled_batches()
    append_raw_batch(warehouse, **first_batch)
    update(warehouse)
    append_raw_batch(warehouse, **second_batch)
    with crashing_after_append(crash_after), pytest.raises(StreamingQueryException):
        update(warehouse)
    append_raw_batch(warehouse, **third_batch)
    assert_same_rows(update(warehouse).drop("customer_sk"), expected(result))


def test_late_rows_update_daily_rejection_rate(warehouse, expected):
    for batch in make_shuffled_batches(2):
        append_raw_batch(warehouse, **batch)
        alerts = update_rejection_alerts(warehouse)
    assert_same_rows(alerts, expected("rejection_alerts"))


def test_alert_requires_unrounded_rate_above_threshold(warehouse):
    def make_daily_rows(day: int, num_valid: int, num_invalid: int) -> list[dict]:
        return [{"day": day}] * num_valid + [
            {"day": day, "vendor_id": None}
        ] * num_invalid

    append_raw_batch(
        warehouse, vendors=make_daily_rows(0, 19, 1) + make_daily_rows(1, 1_899, 100)
    )
    alerts = row_multiset(
        update_rejection_alerts(warehouse), "raw_rows", "rejection_rate_pct", "is_alert"
    )
    assert alerts == row_multiset([(20, 5.0, False), (1_999, 5.0, True)])


def test_customer_upsert_preserves_surrogate_key_and_skips_stale_or_duplicate_rows(
    warehouse,
):
    append_raw_batch(warehouse, customers=[{"day": 5}, {"customer_id": "C2", "day": 5}])
    keys = row_multiset(update_customers(warehouse), "customer_id", "customer_sk")
    append_raw_batch(
        warehouse,
        customers=[
            {"day": 6, "region": "West"},
            {"customer_id": "C2", "day": 5},
            {"customer_id": "C2", "day": 4, "region": "North"},
        ],
    )
    customers = update_customers(warehouse)
    assert row_multiset(customers, "customer_id", "customer_sk") == keys
    assert row_multiset(customers, "customer_id", "region") == row_multiset(
        [("C1", "West"), ("C2", "East")]
    )
    assert live_customers(warehouse).history().count() == 3


def test_surrogate_keys_ignore_arrival_order_for_near_colliding_hashes(spark):
    ids, keys = ["KW-001162771", "KW-018662483"], []
    for arrival_order in (ids, reversed(ids)):
        warehouse = Warehouse.temporary(spark)
        for customer_id in arrival_order:
            append_raw_batch(warehouse, customers=[{"customer_id": customer_id}])
            customers = update_customers(warehouse)
        keys.append(row_multiset(customers, "customer_id", "customer_sk"))
    assert keys[0] == keys[1]


def test_single_row_batch_avoids_full_history_scan(spark, warehouse):
    num_rows = 100_000
    id_col = col("id").cast("string")
    for entity in ENTITIES[:3]:
        (row,) = raw_rows(entity, [{}]).to_pylist()
        columns = {name: lit(value).cast("string") for name, value in row.items()}
        columns |= {name: id_col for name in ("order_id", "customer_id") if name in row}
        columns["_load_timestamp"] = lit(row["_load_timestamp"])
        warehouse.append(
            entity.raw_table, spark.range(num_rows).withColumns(columns).drop("id"), "0"
        )
    update_revenue(warehouse)
    append_raw_batch(
        warehouse, customers=[{"customer_id": "77", "region": "West", "day": 1}]
    )
    assert (
        0
        < count_input_rows(spark, lambda: update_revenue(warehouse))
        < 0.1 * 3 * num_rows
    )
    counts = row_multiset(update_revenue(warehouse), "region", "order_count")
    assert counts == row_multiset([("East", num_rows - 1), ("West", 1)])


def test_revenue_handles_late_arriving_customer_and_region_change(warehouse):
    append_raw_batch(warehouse, orders=[{}], transactions=[{}, {}])
    assert update_revenue(warehouse).isEmpty()
    append_raw_batch(warehouse, customers=[{}])
    assert row_multiset(update_revenue(warehouse)) == row_multiset(
        [(2018, 3, "East", 1, 20.0, 2)]
    )
    append_raw_batch(warehouse, customers=[{"region": "West", "day": 1}])
    assert row_multiset(update_revenue(warehouse)) == row_multiset(
        [(2018, 3, "West", 1, 20.0, 2)]
    )


def test_returns_are_counted_once_with_late_and_duplicate_orders(warehouse):
    append_raw_batch(warehouse, returns=[{}, {}])
    assert update_return_profiles(warehouse).isEmpty()
    for day in (400, 401):
        append_raw_batch(warehouse, orders=[{"day": day}])
        profiles = update_return_profiles(warehouse)
        assert row_multiset(profiles, "customer_id", "total_returns") == row_multiset(
            [("C1", 2)]
        )


def test_lines_join_orders_across_batches_and_flush_on_close(warehouse, expected):
    rows = generate_edge_case_rows()
    for days in ([0], [7, 30], [31, 37]):
        append_raw_batch(
            warehouse,
            **{
                name: [row for row in rows[name] if row["day"] in days]
                for name in ("orders", "transactions")
            },
        )
        update_sales_lines(warehouse)
    final_batch = {
        name: [row for row in table if row["day"] > 37] for name, table in rows.items()
    }
    append_raw_batch(warehouse, **final_batch)
    assert_same_rows(close_sales_lines(warehouse), expected("sales_lines"))


def test_rows_far_out_of_order_are_still_matched(warehouse):
    append_raw_batch(
        warehouse, orders=[{"day": 10}, {"day": 90}], transactions=[{"order_id": "O2"}]
    )
    assert row_multiset(
        update_sales_lines(warehouse), "order_id", "matched"
    ) == row_multiset([("O2", False)])
    append_raw_batch(
        warehouse,
        orders=[{"order_id": "O2", "day": 3}],
        transactions=[{}, {"order_id": "O3"}],
    )
    lines = row_multiset(update_sales_lines(warehouse), "order_id", "matched")
    assert lines == row_multiset([("O1", True), ("O2", True), ("O3", False)])


def test_line_is_emitted_unmatched_after_join_window_expires(warehouse):
    append_raw_batch(
        warehouse, transactions=[{"order_id": "in time"}, {"order_id": "too late"}]
    )
    assert update_sales_lines(warehouse).isEmpty()
    append_raw_batch(
        warehouse,
        orders=[
            {"order_id": "in time", "day": 30},
            {"order_id": "too late", "day": 33},
        ],
        transactions=[{"order_id": "still waiting", "day": 33}],
    )
    lines = row_multiset(update_sales_lines(warehouse), "order_id", "matched")
    assert lines == row_multiset([("in time", True), ("too late", False)])
