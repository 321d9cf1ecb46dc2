"""Sales facts at order line grain, returns facts at order grain, and their bridge table.

Customer and vendor are order-level attributes, so they are looked up once per order, before the
join that fans orders out to their lines.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from tillhouse.functions import exact
from tillhouse.functions.dates import date_sk, utc_date
from tillhouse.model.clean_tables import CleanTables
from tillhouse.model.dimensions import CUSTOMER, PRODUCT, VENDOR, DimensionSpec
from tillhouse.operators.execution import materialize
from tillhouse.operators.joins import (
    HotKeys,
    copartitioned_join,
    partition_columns,
    is_small,
    skew_join,
)
from tillhouse.operators.keys import with_row_key, with_row_key_in_place
from tillhouse.operators.ranking import ascending, deduplicate_by_key
from tillhouse.quality.entities import ORDERS, PRODUCTS, RETURNS, TRANSACTIONS, VENDORS
from tillhouse.quality.rules import Entity
from tillhouse.sources.warehouse import METADATA_PREFIX, get_metadata_columns

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "vendor_id",
    "ship_mode",
    "order_status",
    "order_purchase_date",
)
LINE_COLUMNS = (
    "order_id",
    "product_id",
    "sales",
    "quantity",
    "discount",
    "profit",
    "payment_type",
)
RETURN_COLUMNS = (
    "order_id",
    "refund_amount",
    "return_reason",
    "return_status",
    "return_date",
)

# Metadata columns on the stored sales fact: the customer's region, a returned flag, and the order
# ID if the order has multiple rows (otherwise null). The last is omitted if it requires a shuffle.
REGION_NOTE = f"{METADATA_PREFIX}region"
RETURNED_NOTE = f"{METADATA_PREFIX}returned"
REPEAT_NOTE = f"{METADATA_PREFIX}repeat"

# Also omitted whenever REPEAT_NOTE is: a flag for duplicate (order, product) pairs; the surrogate
# key of a product or vendor whose ID has multiple dimension rows (otherwise null); and order-level
# totals, populated on one line per order.
REPEATED_PAIR_COLUMN = f"{METADATA_PREFIX}repeated_pair"
KEY_METADATA_COLUMNS = {
    dimension.key: f"{METADATA_PREFIX}{dimension.key}"
    for dimension in (PRODUCT, VENDOR)
}
COUNTS = ("line_count", "quantity")
AMOUNTS = ("sales", "profit", "discount")
ORDER_TOTAL_METADATA_COLUMNS = {
    name: f"{METADATA_PREFIX}order_{name}" for name in (*COUNTS, *AMOUNTS)
}

_WHOLE_ORDER_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_SAME_ID_FRAME = "RANGE BETWEEN CURRENT ROW AND CURRENT ROW"


def look_up(
    tables: CleanTables,
    df: DataFrame,
    dimension: DimensionSpec,
    dim_df: DataFrame,
    how: str = "left",
) -> DataFrame:
    """Join order or line rows to a dimension on its business key. Duplicate keys cause fan-out."""
    if dimension is PRODUCT:
        line_hot_keys = tables.hot(TRANSACTIONS)
        product_hot_keys = tables.hot(PRODUCTS)
        return skew_join(
            df,
            dim_df,
            dimension.id,
            how,
            hot=line_hot_keys,
            hot_on_right=product_hot_keys,
        )
    return skew_join(df, dim_df, dimension.id, how, hot=tables.hot(ORDERS))


def join_lines_to_orders(
    tables: CleanTables, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Join each line to every matching order row."""
    line_hot_keys = tables.hot(TRANSACTIONS)
    order_hot_keys = tables.hot(ORDERS)
    return skew_join(
        lines, orders, "order_id", hot=line_hot_keys, hot_on_right=order_hot_keys
    )


def fact_sales(
    tables: CleanTables,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    dim_vendors: DataFrame,
    *,
    notes: bool = False,
    for_sums: bool = False,
) -> DataFrame:
    """Build the sales fact: one row per line and matching order row, with all four dimension keys.

    ``notes`` adds metadata columns, which are looked up once per order here because deriving each
    one later would shuffle the fact table. ``for_sums`` extends that metadata with columns that
    speed up aggregation by order and by product.
    """
    customers = dim_customers.select(
        CUSTOMER.id, CUSTOMER.key, col("region").alias(REGION_NOTE)
    )
    orders = _with_surrogate_key(
        tables, tables(ORDERS).select(*ORDER_COLUMNS), VENDOR, dim_vendors
    )
    orders = look_up(
        tables, orders, CUSTOMER, customers if notes else customers.drop(REGION_NOTE)
    )
    lines = _with_surrogate_key(
        tables, tables(TRANSACTIONS).select(*LINE_COLUMNS), PRODUCT, dim_products
    )
    is_hot = _hot_key_condition(tables, TRANSACTIONS, ORDERS, PRODUCTS)
    # Keeping the facts partitioned by order runs the join twice, so only do it for stored facts.
    # Neither a salted join nor a broadcast join produces that partitioning.
    if notes and is_hot is None and not is_small(tables.raw(ORDERS)):
        orders = _with_order_metadata(
            orders, [_key_metadata_column(VENDOR)] if for_sums else []
        )
        orders = copartitioned_join(orders, _returned(tables), "order_id", "left")
        lines = _with_line_metadata(lines) if for_sums else lines
        sales = copartitioned_join(lines, orders.hint("merge"), "order_id")
        carried_cols = get_metadata_columns(sales)
        derived_cols = get_metadata_columns(lines)
        sales = with_row_key_in_place(
            sales, "sales_sk", carried=carried_cols, derived=derived_cols
        )
    else:
        if notes:
            orders = skew_join(
                orders, _returned(tables), "order_id", "left", hot=tables.hot(ORDERS)
            )
        sales = join_lines_to_orders(tables, lines, orders)
        sales = with_row_key(
            sales, "sales_sk", is_hot=is_hot, carried=get_metadata_columns(sales)
        )
    order_date = utc_date("order_purchase_date")
    return sales.select(
        "sales_sk",
        "order_id",
        "customer_sk",
        "customer_id",
        "product_sk",
        "product_id",
        "vendor_sk",
        "vendor_id",
        date_sk(order_date).alias("order_date_sk"),
        order_date.alias("order_date_key"),
        "sales",
        "quantity",
        "discount",
        "profit",
        "ship_mode",
        "order_status",
        "order_purchase_date",
        "payment_type",
        *get_metadata_columns(sales),
    )


def join_returns_to_orders(tables: CleanTables, orders: DataFrame) -> DataFrame:
    """Left join each return to every matching order row to add customer and vendor IDs."""
    order_keys = orders.select("order_id", "customer_id", "vendor_id")
    returns = tables(RETURNS).select(*RETURN_COLUMNS)
    return_hot_keys = tables.hot(RETURNS)
    order_hot_keys = tables.hot(ORDERS)
    return skew_join(
        returns,
        order_keys,
        "order_id",
        "left",
        hot=return_hot_keys,
        hot_on_right=order_hot_keys,
    )


def fact_returns(
    tables: CleanTables, dim_customers: DataFrame, dim_vendors: DataFrame
) -> DataFrame:
    """Build the returns fact with customer, vendor and return date surrogate keys."""
    returns = join_returns_to_orders(tables, tables.of_returned_orders(ORDERS))
    returns = _with_surrogate_key(tables, returns, VENDOR, dim_vendors)
    returns = _with_surrogate_key(tables, returns, CUSTOMER, dim_customers)
    return_date = utc_date("return_date")
    return with_row_key(
        returns, "return_sk", is_hot=_hot_key_condition(tables, RETURNS, ORDERS)
    ).select(
        "return_sk",
        "order_id",
        "customer_sk",
        "customer_id",
        "vendor_sk",
        "vendor_id",
        date_sk(return_date).alias("return_date_sk"),
        return_date.alias("return_date_key"),
        "refund_amount",
        "return_reason",
        "return_status",
        "return_date",
    )


def refund_allocation_columns() -> dict[str, Column]:
    """Return expressions for a line's share of order sales and its prorated refund.

    Each line is rounded independently, and rounding remainders aren't redistributed. Both values
    are null when the order's total sales are zero.
    """
    return {
        "allocation_weight": exact.prorate("1", "sales", "total_order_sales", 4),
        "allocated_refund": exact.prorate(
            "refund_amount", "sales", "total_order_sales", 2
        ),
    }


def allocate_refunds(
    returns: DataFrame, sales: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Allocate each refund across its order's lines in proportion to their sales.

    Returns have no product ID, so this is the only way to attribute refunds to products.
    Order totals are aggregated and joined because a window would put a huge order in one task.
    """
    order_totals = sales.groupBy("order_id").agg(
        exact.total("sales").alias("total_order_sales")
    )
    refunds = skew_join(returns.select(*RETURN_COLUMNS), order_totals, "order_id")
    lines = sales.select("order_id", PRODUCT.key, PRODUCT.id, "sales")
    return_date = utc_date("return_date")
    return skew_join(lines, refunds, "order_id", hot=hot_keys).select(
        "order_id",
        PRODUCT.key,
        PRODUCT.id,
        date_sk(return_date).alias("return_date_sk"),
        return_date.alias("return_date_key"),
        "return_reason",
        "return_status",
        "refund_amount",
        col("sales").alias("line_sales"),
        "total_order_sales",
        *[expr.alias(name) for name, expr in refund_allocation_columns().items()],
    )


def bridge_return_products(
    returns: DataFrame, sales: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Build the bridge table that allocates refunds in the returns fact to sales fact rows."""
    returned_ids = returns.select("order_id").distinct()
    lines = sales.select("order_id", PRODUCT.key, PRODUCT.id, "sales")
    returned_lines = materialize(
        skew_join(lines, returned_ids, "order_id", "left_semi", hot=hot_keys)
    )
    return allocate_refunds(returns, returned_lines, hot_keys)


def build_deduplicated_sales(tables: CleanTables) -> DataFrame:
    """Join clean lines to their latest order, product and vendor, dropping lines with no order."""
    vendors = _latest(tables, VENDORS).select("vendor_id", "vendor_name")
    products = _latest(tables, PRODUCTS).select("product_id", "product_name")
    orders = _latest(tables, ORDERS).select(*ORDER_COLUMNS)
    orders = skew_join(orders, vendors, "vendor_id", "left", hot=tables.hot(ORDERS))
    lines = tables(TRANSACTIONS).select(*LINE_COLUMNS)
    line_hot_keys = tables.hot(TRANSACTIONS)
    lines = skew_join(lines, orders, "order_id", hot=line_hot_keys)
    return skew_join(lines, products, "product_id", "left", hot=line_hot_keys).select(
        "order_id",
        "customer_id",
        "vendor_id",
        "vendor_name",
        "product_id",
        "product_name",
        "order_status",
        "order_purchase_date",
        "sales",
        "quantity",
    )


def _hot_key_condition(tables: CleanTables, *entities: Entity) -> Column | None:
    """Match facts with a hot key in any source entity; only these can be heavily duplicated."""
    conditions = [
        cond for e in entities if (cond := tables.hot(e).matches(e.key)) is not None
    ]
    return reduce(or_, conditions) if conditions else None


def _returned(tables: CleanTables) -> DataFrame:
    return (
        tables(RETURNS)
        .select("order_id")
        .distinct()
        .withColumn(RETURNED_NOTE, lit(True))
    )


def _with_order_metadata(orders: DataFrame, extra_cols: list[Column]) -> DataFrame:
    is_duplicate = F.expr(
        f"count(*) OVER ({_order_window_sql(VENDOR)} {_WHOLE_ORDER_FRAME}) > 1"
    )
    duplicate_id = when(is_duplicate, col("order_id")).alias(REPEAT_NOTE)
    return orders.repartition(*partition_columns("order_id")).select(
        "*", *extra_cols, duplicate_id
    )


def _with_line_metadata(lines: DataFrame) -> DataFrame:
    """Add metadata columns to lines, reusing the partitioning by order that the join requires."""
    window_sql = _order_window_sql(PRODUCT)
    full_window_sql = f"{window_sql} {_WHOLE_ORDER_FRAME}"
    order_totals = {
        "line_count": F.expr(f"count(*) OVER ({full_window_sql})"),
        "quantity": F.expr(f"sum(quantity) OVER ({full_window_sql})"),
    } | {name: exact.total(name, window=full_window_sql) for name in AMOUNTS}
    enriched = lines.repartition(*partition_columns("order_id")).select(
        "*",
        _key_metadata_column(PRODUCT),
        F.expr(f"count(*) OVER ({window_sql} {_SAME_ID_FRAME}) > 1").alias(
            REPEATED_PAIR_COLUMN
        ),
        F.expr(f"row_number() OVER ({window_sql}) = 1").alias("_is_first"),
        *[
            total.alias(ORDER_TOTAL_METADATA_COLUMNS[name])
            for name, total in order_totals.items()
        ],
    )
    totals_on_first_line = {
        name: when(col("_is_first"), col(name))
        for name in ORDER_TOTAL_METADATA_COLUMNS.values()
    }
    return enriched.withColumns(totals_on_first_line).drop("_is_first")


def _key_metadata_column(dimension: DimensionSpec) -> Column:
    """Return the surrogate key if its business key has multiple dimension rows, otherwise null.

    A per-order window is enough because the dimension join has already matched each order to
    every surrogate key for that business key.
    """
    key = dimension.key
    over_clause = f"OVER ({_order_window_sql(dimension)} {_SAME_ID_FRAME})"
    has_multiple_keys = F.expr(f"min({key}) {over_clause} != max({key}) {over_clause}")
    return when(has_multiple_keys, col(key)).alias(KEY_METADATA_COLUMNS[key])


def _order_window_sql(dimension: DimensionSpec) -> str:
    """Return a SQL window spec partitioned by ``partition_columns("order_id")``.

    Windows that differ only in their frame share one sort.
    """
    return f"PARTITION BY xxhash64(order_id), order_id ORDER BY {dimension.id}"


def _with_surrogate_key(
    tables: CleanTables, df: DataFrame, dimension: DimensionSpec, dim_df: DataFrame
) -> DataFrame:
    return look_up(tables, df, dimension, dim_df.select(dimension.id, dimension.key))


def _latest(tables: CleanTables, entity: Entity) -> DataFrame:
    order_by = [
        desc("_load_timestamp"),
        *ascending("_source_file", *entity.clean_fields),
    ]
    return deduplicate_by_key(tables(entity), [entity.key], order_by)
