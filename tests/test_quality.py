"""Tests for validation rules, quarantine, reconciliation and raw data profiling."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support import row_multiset, raw_rows, records, write_raw_tables
from tillhouse.plans import quality
from tillhouse.quality import profiling
from tillhouse.quality.entities import CUSTOMERS, ENTITIES, RETURNS, VENDORS

# For each validated field, a synthetic value that violates its rule.
INVALID_VALUES = {
    "segment": "consumer",
    "region": "E",
    "ship_mode": "std",
    "order_status": "lost",
    "order_purchase_date": "02/30/2018",
    "sales": "-$5",
    "quantity": "0",
    "discount": "20",
    "refund_amount": "-1",
    "return_status": "approved",
    "return_reason": " ? ",
    "return_date": "2018/01/01",
}


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_each_rule_independently_rejects_invalid_and_null_values(spark, entity):
    fields = [rule.field for rule in entity.rules]
    invalid_rows = [
        {field: value}
        for field in fields
        for value in (INVALID_VALUES.get(field), None)
    ]
    raw_df = spark.createDataFrame(
        raw_rows(entity, [{}, *invalid_rows, dict.fromkeys(fields)])
    )
    expected_failures = [
        ("",),
        *[(field,) for field in fields] * 2,
        (",".join(sorted(fields)),),
    ]
    assert row_multiset(entity.flag(raw_df), "failed_fields") == row_multiset(
        expected_failures
    )
    assert row_multiset(entity.quarantine(raw_df), "affected_field") == row_multiset(
        [(field,) for field in fields] * 3
    )
    assert entity.clean(raw_df).count() == 1


def test_source_columns_are_optional_and_case_insensitive(spark):
    raw_df = spark.createDataFrame(
        [("C7", "Ada Quill", "HO", "w", "a.csv", None)],
        "CustomerID string, Full_Name string, SEGMENT string, region string, "
        "_source_file string, _load_timestamp timestamp",
    )
    clean_rows = row_multiset(
        CUSTOMERS.clean(raw_df), "customer_id", "customer_email", "segment", "region"
    )
    assert clean_rows == row_multiset([("C7", None, "Home Office", "West")])


def test_city_and_state_are_swapped_only_on_exact_directory_match(spark):
    swapped_paths = ["/in/Region 4/a.csv", "/in/Region%204/a.csv", "Region4/a.csv"]
    unaffected_paths = ["/in/Region 40/a.csv", "/in/MyRegion4/a.csv", "/in/Region 4"]
    rows = [
        {"file": path, "city": "Marl", "state": "Ashby"}
        for path in swapped_paths + unaffected_paths
    ]
    clean_df = CUSTOMERS.clean(spark.createDataFrame(raw_rows(CUSTOMERS, rows)))
    assert row_multiset(clean_df, "_source_file", "city", "state") == row_multiset(
        [(path, "Ashby", "Marl") for path in swapped_paths]
        + [(path, "Marl", "Ashby") for path in unaffected_paths]
    )


def test_quarantined_records_include_parsed_and_raw_values(spark):
    row = {
        "return_reason": "?",
        "refund_amount": None,
        "amount": "?",
        "return_status": "lost",
    }
    failures = records(
        RETURNS.quarantine(spark.createDataFrame(raw_rows(RETURNS, [row])))
    )
    assert [failure["is_first_failure"] for failure in failures] == [True, False, False]
    assert json.loads(failures[0]["record_data"]) == {
        "order_id": "O1",
        "return_reason": "Unknown",
        "return_status": "lost",
        "refund_amount": "NULL",
        "return_date": "2018-03-09 00:00:00",
        "_raw_return_reason": "?",
        "_raw_return_status": "lost",
        "_raw_refund_amount": "?",
        "_raw_return_date": "2018-03-09",
    }


def test_audit_log_counts_rejected_keys_and_rows_separately(spark, tmp_path):
    transactions = [
        {},
        {"sales": "-1"},
        {"quantity": "0"},
        {"order_id": None},
        {"order_id": None},
    ]
    input_dir = write_raw_tables(tmp_path, transactions=transactions, returns=[])
    audit_log = row_multiset(quality.reconciliation_audit_log(spark, input_dir))
    assert {("transactions", 5, 1, 2, 2, 4), ("returns", 0, 0, 0, 0, 0)} < set(
        audit_log
    )


def test_column_profiles_match_python_reference(spark, awkward_dir):
    expected = []
    for entity in ENTITIES:
        table = pq.read_table(f"{awkward_dir}/{entity.raw_table}.parquet")
        for column in entity.source_columns:
            values = table[column].drop_null().to_pylist()
            expected.append(
                (
                    entity.name,
                    column,
                    len(table),
                    table[column].null_count,
                    sum(value != value.strip(" ") for value in values),
                    max(map(len, values), default=None),
                    len(set(values)),
                )
            )
    assert row_multiset(quality.raw_column_profile(spark, awkward_dir)) == row_multiset(
        expected
    )


def test_high_cardinality_estimate_is_accurate_and_ignores_order_and_duplicates(spark):
    df = spark.range(200_000).select(col("id").cast("string"))
    tables = {"once": df.coalesce(1), "twice": df.union(df).repartition(7)}
    (estimate,) = {
        row["distinct_estimate"] for row in records(profiling.profile_columns(tables))
    }
    assert estimate == pytest.approx(200_000, rel=0.03)


def test_detects_files_with_swapped_city_and_state_from_values(spark):
    locations_by_file = {
        "Region 1/swapped.csv": [
            (" MARL ", "Ashby"),
            ("Nore", "Brill"),
            ("Ashby", "Marl"),
        ],
        "Region 4/half.csv": [("Marl", "Ashby"), ("Marl", "Nore")],
        "unchecked.csv": [("Marl", None)],
    }
    rows = [
        {"file": f, "city": c, "state": s}
        for f, pairs in locations_by_file.items()
        for c, s in pairs
    ]
    states_df = spark.createDataFrame(
        [("Marl",), ("marl ",), ("Nore",)], "state_name string"
    )
    customers_df = spark.createDataFrame(raw_rows(CUSTOMERS, rows))
    actual_df = profiling.detect_swapped_city_state(customers_df, states_df)
    assert row_multiset(actual_df) == row_multiset(
        [
            ("Region 1/swapped.csv", 3, 2, True),
            ("Region 4/half.csv", 2, 1, False),
            ("unchecked.csv", 0, 0, False),
        ]
    )


def test_only_lossy_amount_formats_are_reported(spark, tmp_path):
    sales = ["$1,250.50", "USD 3", "(12.00)", "($3.00)", "2.4E3", "€18,90", None]
    input_dir = write_raw_tables(
        tmp_path,
        transactions=[{"sales": text} for text in sales]
        + [{"sales": "(9.00)", "quantity": "0"}],
        returns=[{"refund_amount": None, "amount": "1,5", "file": "returns_1.json"}],
    )
    assert row_multiset(quality.lossy_amounts(spark, input_dir)) == row_multiset(
        [
            ("transactions", "Region1", "brackets", 2, 15.0, "($3.00)"),
            ("transactions", "Region1", "exponent", 1, 2.43, "2.4E3"),
            ("transactions", "Region1", "decimal_comma", 1, 1890.0, "€18,90"),
            ("returns", "", "decimal_comma", 1, 15.0, "1,5"),
        ]
    )


def test_detects_duplicate_files_regardless_of_row_order(spark, tmp_path):
    files = {
        ("z", 0): [("V1", None), ("V2", "Oak")],
        ("copy", 1): [("V2", "Oak"), ("V1", None)],
        ("shifted", 2): [(None, "V1"), ("V2", "Oak")],
        ("longer", 3): [("V1", None), ("V2", "Oak"), ("V2", "Oak")],
    }
    vendors = [
        {"file": name, "day": day, "vendor_id": vendor_id, "vendor_name": vendor_name}
        for (name, day), rows in files.items()
        for vendor_id, vendor_name in rows
    ]
    actual_df = quality.resent_files(spark, write_raw_tables(tmp_path, vendors=vendors))
    assert row_multiset(actual_df) == row_multiset([("vendors", "copy", "z", 2)])


def test_files_differing_only_in_added_column_are_not_duplicates(spark, tmp_path):
    input_dir = write_raw_tables(tmp_path)
    vendors = raw_rows(
        VENDORS, [{"file": name, "day": day} for day, name in enumerate("abc")]
    )
    vendors_with_terms = vendors.append_column("terms", [["30", "60", "30"]])
    pq.write_table(vendors_with_terms, tmp_path / "raw_vendors.parquet")
    assert row_multiset(quality.resent_files(spark, input_dir)) == row_multiset(
        [("vendors", "c", "a", 1)]
    )
