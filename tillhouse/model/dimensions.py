"""Customer, product, vendor and date dimensions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    dayofweek,
    desc,
    explode,
    lit,
    make_date,
    month,
    quarter,
    sequence,
    weekday,
    year,
)

from tillhouse.functions.dates import date_sk, utc_date
from tillhouse.operators.joins import HotKeys
from tillhouse.operators.keys import with_member_key, with_row_key
from tillhouse.operators.ranking import ascending, deduplicate_by_key


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension's table name and its business key, surrogate key and attribute columns."""

    table: str
    id: str
    key: str
    attributes: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.id, *self.attributes)


CUSTOMER = DimensionSpec(
    "dim_customers",
    "customer_id",
    "customer_sk",
    ("customer_name", "customer_email", "segment", "city", "state", "region"),
)
PRODUCT = DimensionSpec(
    "dim_products",
    "product_id",
    "product_sk",
    ("product_name", "brand", "category", "upc"),
)
VENDOR = DimensionSpec("dim_vendors", "vendor_id", "vendor_sk", ("vendor_name",))


def customer_dedup_order() -> list[Column]:
    """Return the deduplication order: latest load, non-null email, deterministic tiebreakers."""
    return [
        desc("_load_timestamp"),
        col("customer_email").isNull(),
        *ascending("_source_file", *CUSTOMER.attributes),
    ]


def current_customers(clean_customers: DataFrame) -> DataFrame:
    """Return the latest record for each customer ID, keeping all columns."""
    return deduplicate_by_key(clean_customers, [CUSTOMER.id], customer_dedup_order())


def dim_customers(clean_customers: DataFrame) -> DataFrame:
    """Deduplicate customers by ID across source systems and assign surrogate keys."""
    customers = current_customers(clean_customers).select(*CUSTOMER.columns)
    return with_member_key(customers, CUSTOMER.id, CUSTOMER.key)


def dim_products(clean_products: DataFrame) -> DataFrame:
    """Assign a surrogate key to every clean product row. Duplicate IDs are preserved."""
    return _build_dimension_with_row_keys(clean_products, PRODUCT)


def dim_vendors(clean_vendors: DataFrame) -> DataFrame:
    """Assign a surrogate key to every clean vendor row. Duplicate IDs are preserved."""
    return _build_dimension_with_row_keys(clean_vendors, VENDOR)


def dim_dates(clean_orders: DataFrame, clean_returns: DataFrame) -> DataFrame:
    """Build a daily date dimension for the full calendar years spanned by orders and returns."""
    timestamps = clean_orders.select("order_purchase_date").union(
        clean_returns.select("return_date")
    )
    min_year, max_year = (
        year(utc_date(agg_fn("instant"))) for agg_fn in (F.min, F.max)
    )
    days = sequence(
        make_date(min_year, lit(1), lit(1)), make_date(max_year, lit(12), lit(31))
    )
    calendar = timestamps.toDF("instant").agg(days.alias("days"))
    date_key = col("date_key")
    return calendar.select(explode("days").alias("date_key")).select(
        date_sk(date_key).alias("date_sk"),
        date_key,
        year(date_key).alias("year"),
        quarter(date_key).alias("quarter"),
        month(date_key).alias("month"),
        date_format(date_key, "MMMM").alias("month_name"),
        dayofmonth(date_key).alias("day"),
        dayofweek(date_key).alias("day_of_week"),
        (weekday(date_key) >= 5).alias("is_weekend"),
    )


def _build_dimension_with_row_keys(
    clean_df: DataFrame, dimension: DimensionSpec
) -> DataFrame:
    is_hot = HotKeys(clean_df).matches(dimension.id)
    return with_row_key(
        clean_df.select(*dimension.columns), dimension.key, is_hot=is_hot
    )
