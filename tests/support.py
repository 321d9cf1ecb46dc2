"""Test helpers for building small raw tables and comparing results regardless of row order."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillhouse.quality.entities import ENTITIES
from tillhouse.sources.warehouse import Warehouse

FIRST_LOAD_TIMESTAMP = datetime(2018, 1, 1, tzinfo=UTC)

# One valid row per entity. All people, companies and addresses in the tests are fictional.
VALID_ROWS = {
    "customers": {
        "customer_id": "C1",
        "customer_name": "Ada Quill",
        "segment": "Consumer",
        "region": "East",
    },
    "orders": {
        "order_id": "O1",
        "customer_id": "C1",
        "vendor_id": "V1",
        "ship_mode": "Same Day",
        "order_status": "delivered",
        "order_purchase_date": "2018-03-01",
    },
    "transactions": {
        "order_id": "O1",
        "product_id": "P1",
        "sales": "10",
        "quantity": "1",
        "discount": "0",
        "profit": "1",
    },
    "returns": {
        "order_id": "O1",
        "return_reason": "Broken",
        "return_status": "Approved",
        "refund_amount": "10",
        "return_date": "2018-03-09",
    },
    "products": {"product_id": "P1", "product_name": "Teapot", "brand": "Elm"},
    "vendors": {"vendor_id": "V1", "vendor_name": "Elm Freight"},
}


def raw_rows(entity, rows: list[dict]) -> pa.Table:
    """Build a raw table from overrides of a valid row; ``day`` and ``file`` set lineage columns."""
    string_fields = [
        (name, pa.string()) for name in (*entity.source_columns, "_source_file")
    ]
    schema = pa.schema([*string_fields, ("_load_timestamp", pa.timestamp("us", "UTC"))])
    unknown_columns = {name for row in rows for name in row} - {
        *schema.names,
        "day",
        "file",
    }
    assert not unknown_columns, f"{entity.raw_table} has no columns {unknown_columns}"
    populated_rows = [
        VALID_ROWS[entity.name]
        | row
        | {
            "_source_file": row.get("file", f"/landing/Region 1/{entity.name}_1.csv"),
            "_load_timestamp": FIRST_LOAD_TIMESTAMP + timedelta(days=row.get("day", 0)),
        }
        for row in rows
    ]
    return pa.Table.from_pylist(populated_rows, schema)


def write_raw_tables(output_dir: Path, **rows: list[dict]) -> str:
    """Write all six raw tables, defaulting to one valid row for each unspecified entity."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for entity in ENTITIES:
        table = raw_rows(entity, rows.get(entity.name, [{}]))
        pq.write_table(table, output_dir / f"{entity.raw_table}.parquet")
    return str(output_dir)


def write_landing_files(landing_dir: Path, files: dict[str, str]) -> None:
    """Write files under the landing directory without newline translation."""
    for path, content in files.items():
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_bytes(content.encode())


@contextmanager
def crashing_after_append(table: str):
    """Simulate a job crash immediately after an append to ``table``."""
    original_append = Warehouse.append

    def append_then_crash(warehouse, name, rows, label, **options):
        original_append(warehouse, name, rows, label, **options)
        if name == table:
            raise RuntimeError("simulated crash")

    with mock.patch.object(Warehouse, "append", append_then_crash):
        yield


def count_input_rows(spark, job) -> int:
    """Run ``job`` and return the number of rows its tasks read from files and caches."""
    sc = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.dagScheduler().nextStageId()

    first_stage_id = get_next_stage_id()
    job()
    stage_ids = range(first_stage_id, get_next_stage_id())
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = (
                f"{table_path}/*.parquet" if table_path.is_dir() else str(table_path)
            )
            connection.read_parquet(files).create_view(table_path.stem)
        return pa.table(connection.sql(statement))


def records(result: DataFrame | pa.Table) -> list[dict]:
    return _to_arrow(result).to_pylist()


def row_multiset(result: DataFrame | pa.Table | list[tuple], *columns: str) -> Counter:
    """Count the occurrences of each row, optionally selecting only ``columns``."""
    if isinstance(result, list):
        return Counter(result)
    table = _to_arrow(result)
    values = [
        map(_to_hashable, table[name].to_pylist())
        for name in columns or table.column_names
    ]
    return Counter(zip(*values))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have identical columns and rows, ignoring row order."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    actual_rows = row_multiset(actual)
    expected_rows = row_multiset(expected)
    extra = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert (extra[:3], missing[:3]) == (
        [],
        [],
    ), f"{len(extra)} surplus, {len(missing)} missing"


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, overrides: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _to_hashable(value):
    if isinstance(value, list):
        return tuple(value)
    return float(value) if isinstance(value, Decimal) else value
