"""Tests for dimension, fact and bridge tables, and the invariants of the published model."""

import re
from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    row_multiset,
    get_executed_plan,
    records,
    run_sql,
    write_raw_tables,
)
from tillhouse.jobs import publishing
from tillhouse.metrics.revenue import monthly_revenue_by_region, regions_ranked_in_year
from tillhouse.model.star import ORDER_TOTALS, StoredModel
from tillhouse.plans import metrics, model
from tillhouse.plans.inputs import load_clean_tables
from tillhouse.plans.statements import statement
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def published(spark, awkward_dir) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    publishing.publish_model(warehouse, load_clean_tables(spark, awkward_dir))
    publishing.publish_metrics(warehouse)
    return warehouse


def test_dim_customers_keeps_latest_valid_row_with_email_as_tiebreaker(spark, tmp_path):
    email = {"customer_email": "ada@example.test"}
    customers = [
        email | {"day": 1, "city": "older"},
        {"day": 2, "city": "newer"},
        {"day": 3, "city": "rejected", "region": "E"},
        {"customer_id": "C2", "file": "a", "city": "without email"},
        email | {"customer_id": "C2", "file": "b", "city": "with email"},
    ]
    dimension_df = model.dim_customers(
        spark, write_raw_tables(tmp_path, customers=customers)
    )
    assert row_multiset(dimension_df, "customer_id", "city") == row_multiset(
        [("C1", "newer"), ("C2", "with email")]
    )


def test_dim_dates_spans_full_years(spark, tmp_path):
    input_dir = write_raw_tables(
        tmp_path,
        orders=[{"order_purchase_date": "2016-01-01"}],
        returns=[{"return_date": "2018-01-05"}],
    )
    assert len(row_multiset(model.dim_dates(spark, input_dir), "date_sk")) == 1_096


def test_refunds_are_prorated_and_rounding_remainder_stays_unallocated(spark, tmp_path):
    sales = {"split": ["60", "40"], "thirds": ["5"] * 3, "free": ["0"], "no lines": []}
    input_dir = write_raw_tables(
        tmp_path,
        orders=[{"order_id": order_id} for order_id in sales],
        transactions=[
            {"order_id": o, "sales": s} for o, amounts in sales.items() for s in amounts
        ],
        returns=[
            {"order_id": order_id, "refund_amount": "100"}
            for order_id in [*sales, "unknown"]
        ],
    )
    bridge_df = model.bridge_return_products(spark, input_dir)
    assert row_multiset(
        bridge_df, "order_id", "allocation_weight", "allocated_refund"
    ) == row_multiset(
        [
            ("split", 0.6, 60.0),
            ("split", 0.4, 40.0),
            *[("thirds", 0.3333, 33.33)] * 3,
            ("free", None, None),
        ]
    )
    reconciled_df = model.refund_reconciliation(spark, input_dir)
    assert row_multiset(
        reconciled_df, "order_id", "unallocated", "outcome"
    ) == row_multiset(
        [
            ("split", 0.0, "allocated"),
            ("thirds", 0.01, "over_refunded"),
            ("free", 100.0, "zero_sales"),
            ("no lines", 100.0, "no_lines"),
            ("unknown", 100.0, "no_lines"),
        ]
    )


@pytest.mark.parametrize(
    ("table", "columns", "dimension"),
    [
        ("fact_sales", ("customer_sk", "customer_id"), "dim_customers"),
        ("fact_sales", ("product_sk", "product_id"), "dim_products"),
        ("fact_sales", ("vendor_sk", "vendor_id"), "dim_vendors"),
        ("fact_sales", ("order_date_sk", "order_date_key"), "dim_dates"),
        ("fact_returns", ("customer_sk", "customer_id"), "dim_customers"),
        ("fact_returns", ("vendor_sk", "vendor_id"), "dim_vendors"),
        ("fact_returns", ("return_date_sk", "return_date_key"), "dim_dates"),
        ("bridge_return_products", ("product_sk", "product_id"), "dim_products"),
        ("bridge_return_products", ("return_date_sk", "return_date_key"), "dim_dates"),
    ],
)
def test_foreign_keys_match_one_dimension_row_and_are_null_only_for_unknown_ids(
    published, table, columns, dimension
):
    dimension_df = published.read(dimension)
    id_by_sk = dict(list(row_multiset(dimension_df, *dimension_df.columns[:2])))
    assert len(id_by_sk) == dimension_df.count()
    for sk, business_id in row_multiset(published.read(table), *columns):
        assert (
            business_id not in id_by_sk.values()
            if sk is None
            else id_by_sk[sk] == business_id
        )


@pytest.mark.parametrize(
    ("table", "key"), [("fact_sales", "sales_sk"), ("fact_returns", "return_sk")]
)
def test_fact_surrogate_keys_are_unique_for_duplicate_rows(published, table, key):
    assert max(row_multiset(published.read(table).drop(key)).values()) > 1
    assert set(
        row_multiset(published.read(table).dropna(subset=key), key).values()
    ) == {1}


@pytest.mark.parametrize(
    "name", [*publishing.MODEL_CONTROL_COLUMNS, *publishing.METRIC_CONTROL_COLUMNS]
)
def test_published_tables_match_on_demand_queries(spark, awkward_dir, published, name):
    query = getattr(model, name, None) or getattr(metrics, name)
    assert_same_rows(published.read(name), query(spark, awkward_dir))


def test_control_totals_equal_exact_sums_of_stored_columns(published):
    control_columns = (
        publishing.MODEL_CONTROL_COLUMNS | publishing.METRIC_CONTROL_COLUMNS
    )
    expected = []
    for name, column in control_columns.items():
        rows = records(published.read(name))
        amounts = [
            Decimal(repr(row[column])) for row in rows if row.get(column) is not None
        ]
        expected.append((name, len(rows), float(sum(amounts)) if column else None))
    assert len(expected) == 16 and sum(bool(total) for *_, total in expected) == 12
    assert row_multiset(
        publishing.compute_control_totals(published, control_columns)
    ) == row_multiset(expected)


def test_year_filter_prunes_fact_partitions(spark, awkward_dir, published):
    ranked_df = regions_ranked_in_year(
        StoredModel(published.latest(publishing.MODEL)), 2018
    )
    assert re.search(r"PartitionFilters: \[[^\]]*2018", get_executed_plan(ranked_df))
    assert_same_rows(
        ranked_df, run_sql(awkward_dir, statement("revenue_by_region_for_year"))
    )


def test_revenue_uses_order_totals_and_falls_back_to_line_items(published, warehouse):
    with warehouse.release(publishing.MODEL) as release_without_totals:
        for name in ("fact_sales", "dim_customers"):
            release_without_totals.write(name, published.read(name))
    from_totals_df, from_lines_df = (
        monthly_revenue_by_region(StoredModel(source.latest(publishing.MODEL)))
        for source in (published, warehouse)
    )
    scanned_tables = {path.split("/")[-2] for path in from_totals_df.inputFiles()}
    assert scanned_tables == {ORDER_TOTALS, "dim_customers"}
    assert_same_rows(from_totals_df, from_lines_df)


def test_republishing_leaves_no_stale_rows(spark, tmp_path, warehouse):
    for region in ("East", "West"):
        input_dir = write_raw_tables(tmp_path / region, customers=[{"region": region}])
        publishing.publish_model(warehouse, load_clean_tables(spark, input_dir))
        publishing.publish_metrics(warehouse)
    assert row_multiset(
        warehouse.read("segment_profitability"), "region"
    ) == row_multiset([("West",)])
    totals = row_multiset(
        publishing.compute_control_totals(warehouse, publishing.MODEL_CONTROL_COLUMNS)
    )
    assert {("dim_dates", 365, None), ("fact_sales", 1, 10.0)} < set(totals)


def test_customer_ids_are_linked_transitively_by_email_or_name_and_location(
    spark, tmp_path
):
    def make_customer(customer_id, name, email=None, city="Ashby", state="Marl"):
        values = (customer_id, name, email, city, state)
        columns = ("customer_id", "customer_name", "customer_email", "city", "state")
        return dict(zip(columns, values))

    customers = [
        make_customer("C3", "Ada", "ada@example.test"),
        make_customer("C2", "A. Quill", " ADA@example.test"),
        make_customer("C2", "Quill"),
        make_customer("C1", " quill ", city="ASHBY"),
        make_customer("C4", "Bo", "none", city=""),
        make_customer("C5", "Bo", "none", city=""),
        make_customer("C6", "Cy", state=None),
        make_customer("C7", "Cy", state=None),
        make_customer("C8", "Di A", city="shby"),
        make_customer("C9", "Di", city="Ashby"),
    ]
    input_dir = write_raw_tables(tmp_path, customers=customers)
    clusters_df = model.customer_identity_clusters(spark, input_dir)
    singletons = [(f"C{n}", f"C{n}", 1) for n in range(4, 10)]
    assert row_multiset(clusters_df) == row_multiset(
        [("C1", "C1", 3), ("C2", "C1", 3), ("C3", "C1", 3), *singletons]
    )


def test_identity_clusters_match_set_union_reference_on_sample_data(spark, data_dir):
    groups: list[set] = []
    for row in records(run_sql(data_dir, statement("clean_customers"))):
        email, *name_location = (
            (row[column] or "").strip(" ").lower()
            for column in ("customer_email", "customer_name", "city", "state")
        )
        identifiers = {
            row["customer_id"],
            *[(email,)] * ("@" in email),
            *[tuple(name_location)] * all(name_location),
        }
        merged = identifiers.union(*[group for group in groups if group & identifiers])
        groups = [group for group in groups if not group & identifiers] + [merged]
    clusters = [
        [member for member in group if isinstance(member, str)] for group in groups
    ]
    expected = [(member, min(ids), len(ids)) for ids in clusters for member in ids]
    assert row_multiset(
        model.customer_identity_clusters(spark, data_dir)
    ) == row_multiset(expected)
