"""Maintain the customer dimension by upserting each batch of new raw rows."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from tillhouse.model.dimensions import CUSTOMER, current_customers, customer_dedup_order
from tillhouse.operators.execution import cached
from tillhouse.operators.joins import union_all
from tillhouse.operators.keys import with_member_key
from tillhouse.operators.ranking import ascending
from tillhouse.quality.entities import CUSTOMERS
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runs import for_each_batch, read_raw_streams

LIVE_CUSTOMERS_TABLE = "live_customers"


def live_customers(warehouse: Warehouse) -> KeyedTable:
    """Return the customer dimension: one row per customer ID, with a stable surrogate key."""
    string_columns_ddl = ", ".join(
        f"{name} string" for name in (*CUSTOMER.columns, "_source_file")
    )
    schema = f"{CUSTOMER.key} long, {string_columns_ddl}, _load_timestamp timestamp"
    return KeyedTable(warehouse, LIVE_CUSTOMERS_TABLE, [CUSTOMER.id], schema)


def update_customers(warehouse: Warehouse, max_files: int | None = None) -> DataFrame:
    """Insert new customers, update those with a higher-ranked incoming row, and return the table."""
    table = live_customers(warehouse)
    stream_df = CUSTOMERS.clean(read_raw_streams(warehouse, max_files)(CUSTOMERS))
    for_each_batch(
        warehouse, LIVE_CUSTOMERS_TABLE, stream_df, partial(merge_customers, table)
    )
    return table.read()


def merge_customers(
    table: KeyedTable, clean_customers: DataFrame, batch_id: int
) -> None:
    """Upsert only customers that are new or outrank their stored row in deduplication order."""
    stored_df = table.read(before=batch_id, matching=clean_customers)
    candidates_df = union_all([stored_df, current_customers(clean_customers)])
    # Each ID has at most two candidates. Only the stored row has a surrogate key, and it wins ties.
    customer_window = Window.partitionBy(CUSTOMER.id)
    row_number = F.row_number().over(
        customer_window.orderBy(*customer_dedup_order(), *ascending(CUSTOMER.key))
    )
    flagged_df = candidates_df.withColumns(
        {
            "is_change": (row_number == 1) & isnull(CUSTOMER.key),
            CUSTOMER.key: F.max(CUSTOMER.key).over(customer_window),
        }
    )
    with cached(flagged_df.filter("is_change")) as changes_df:
        new_customers_df = changes_df.filter(isnull(CUSTOMER.key)).drop(CUSTOMER.key)
        # Surrogate keys and buckets use the same hash, so collision checks can prune by bucket.
        existing_keys_df = table.history(before=batch_id, near=new_customers_df)
        inserts_df = with_member_key(
            new_customers_df, CUSTOMER.id, CUSTOMER.key, existing_keys_df
        )
        table.merge(
            changes_df.dropna(subset=CUSTOMER.key).unionByName(inserts_df), batch_id
        )
