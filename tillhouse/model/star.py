"""Query interface over the star schema: facts joined to the dimensions each metric requests.

Each metric is written once against ``StarModel``. Scheduled jobs pass a ``StoredModel``, which
joins published tables on their surrogate keys. Ad hoc queries pass a ``DerivedModel``, which
returns the same rows directly from the clean tables without generating surrogate keys.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from tillhouse.functions import exact
from tillhouse.functions.dates import utc_date
from tillhouse.model import facts
from tillhouse.model.clean_tables import CleanTables
from tillhouse.model.dimensions import (
    CUSTOMER,
    PRODUCT,
    VENDOR,
    DimensionSpec,
    current_customers,
    dim_products,
)
from tillhouse.operators.execution import (
    MaterializedSteps,
    map_concurrently,
    materialize,
)
from tillhouse.operators.joins import HotKeys, is_small, skew_join
from tillhouse.quality.entities import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    RETURNS,
    TRANSACTIONS,
    VENDORS,
)
from tillhouse.quality.rules import Entity
from tillhouse.sources.warehouse import Release

Dimensions = tuple[DimensionSpec, ...]

ORDER_TOTALS = "order_totals"
REGIONAL_TOTALS = "regional_totals"

_ORDER_ID_COLUMNS = ("order_id", "customer_id", "vendor_id")
_COUNTS, _AMOUNTS = facts.COUNTS, facts.AMOUNTS
_BY_VENDOR = "by_vendor"
_ALLOCATION_COLUMNS = ("allocation_weight", "allocated_refund")


class StarModel(ABC):
    """Fact table views. Requesting a dimension adds its attributes and drops unknown members."""

    @property
    @abstractmethod
    def hot_in_sales(self) -> HotKeys:
        """The hot order and product keys in the sales fact."""

    @abstractmethod
    def members(self, dimension: DimensionSpec) -> DataFrame:
        """Return a dimension's rows, including at least its id and attributes."""

    @abstractmethod
    def sales(self, *dimensions: DimensionSpec) -> DataFrame:
        """Return the sales fact rows."""

    @abstractmethod
    def sales_of_year(self, year: int) -> DataFrame:
        """Return ``region`` and ``sales`` for known customers' orders placed in the given year."""

    @abstractmethod
    def order_sales(self, *dimensions: DimensionSpec) -> DataFrame:
        """Return the sales fact rolled up across products, as in ``aggregate_lines``.

        Rows include the order, customer and vendor ids, ``order_status`` and ``order_date_key``. A
        duplicated order may have multiple rows. Only the customer dimension is supported.
        """

    @abstractmethod
    def regional_sales(self, *dimensions: DimensionSpec) -> DataFrame:
        """Return sales to known customers by ``region``, product id and, if requested, vendor id.

        Measures are those of ``aggregate_lines``, plus ``order_count``. This view adds no
        attributes, may retain unknown ids, and counts an id with multiple dimension rows only once.
        """

    @abstractmethod
    def returns(self, *dimensions: DimensionSpec) -> DataFrame:
        """Return the rows of the returns fact."""

    @abstractmethod
    def returned_orders(self, *dimensions: DimensionSpec) -> DataFrame:
        """Return every customer and vendor of each returned order, possibly with duplicates."""

    @abstractmethod
    def allocations(self, *dimensions: DimensionSpec) -> DataFrame:
        """Return the refund bridge table. Only the product dimension is supported.

        Each row represents ``line_count`` identical rows and sums their rounded allocations.
        """


def aggregate_lines(
    lines: DataFrame, *keys: str, count_orders: bool = False
) -> DataFrame:
    """Aggregate ``line_count`` and unrounded quantity, sales, profit and discount by ``keys``."""
    measures = [F.sum(name).alias(name) for name in _COUNTS]
    measures += [exact.total(name).alias(name) for name in _AMOUNTS]
    if count_orders:
        measures.append(order_count(lines).alias("order_count"))
    return (
        _scale_measures_by_copies(lines.withColumn("line_count", lit(1)))
        .groupBy(*keys)
        .agg(*measures)
    )


def order_totals(fact_sales: DataFrame) -> DataFrame:
    """Roll up the sales fact across products. Stored with the model because many metrics read it.

    If the facts include precomputed order totals, only duplicated orders are shuffled.
    """
    keys = [*_ORDER_ID_COLUMNS, "order_status", "order_date_key", CUSTOMER.key]
    if facts.REPEATED_PAIR_COLUMN not in fact_sales.columns:
        return aggregate_lines(fact_sales, *keys)
    keys.append(facts.REPEAT_NOTE)
    totals = [
        col(metadata_col).alias(name)
        for name, metadata_col in facts.ORDER_TOTAL_METADATA_COLUMNS.items()
    ]
    unique_orders = fact_sales.filter(isnull(facts.REPEAT_NOTE)).select(*keys, *totals)
    duplicate_orders = aggregate_lines(
        fact_sales.dropna(subset=facts.REPEAT_NOTE), *keys
    )
    return unique_orders.dropna(subset="line_count").unionByName(duplicate_orders)


def order_count(df: DataFrame) -> Column:
    """Build a distinct order count over returns, ``order_sales`` rows or a product's lines.

    If duplicated orders are flagged, the rest use a plain row count that doesn't need their ids.
    """
    if facts.REPEAT_NOTE not in df.columns:
        return count_distinct("order_id")
    return count_distinct(facts.REPEAT_NOTE) + count_if(isnull(facts.REPEAT_NOTE))


def _aggregate_by_region(
    lines: DataFrame,
    hot_keys: HotKeys,
    id_cols: Sequence[str],
    key_cols: Sequence[str] = (),
    *,
    also_by_vendor: bool = False,
) -> DataFrame:
    """Compute ``regional_sales`` from stored lines, which repeat per surrogate key (``key_cols``).

    A single shuffle co-locates each group's lines for both the sums and the order count. Only
    lines for hot products are first distributed by order, which requires additional shuffles.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        group_cols = list(id_cols)
        if also_by_vendor:
            vendor_cols = {
                n: when(col(_BY_VENDOR), col(n)) for n in (VENDOR.id, VENDOR.key)
            }
            df = df.withColumn(_BY_VENDOR, explode(lit([True, False]))).withColumns(
                vendor_cols
            )
            group_cols = [_BY_VENDOR, VENDOR.id, *id_cols]
        totals = aggregate_lines(
            df, *group_cols, *key_cols, "region", count_orders=True
        )
        # All surrogate keys of a duplicated id have the same facts, so their totals are identical.
        return (
            totals.drop(*key_cols).dropDuplicates([*group_cols, "region"])
            if key_cols
            else totals
        )

    is_hot = hot_keys.matches(PRODUCT.id)
    if is_hot is None:
        return aggregate(lines.repartition(*id_cols, "region"))
    non_hot_lines = lines.filter(~is_hot.eqNullSafe(True)).repartition(
        *id_cols, "region"
    )
    return aggregate(non_hot_lines).unionByName(aggregate(lines.filter(is_hot)))


def _scale_measures_by_copies(
    df: DataFrame, counts: Sequence[str] = _COUNTS, amounts: Sequence[str] = _AMOUNTS
) -> DataFrame:
    """Multiply each row's measures by its ``copies`` value, if present."""
    if "copies" not in df.columns:
        return df
    scaled_counts = {name: expr(f"{name} * coalesce(copies, 1)") for name in counts}
    return df.withColumns(
        scaled_counts | {name: exact.times(name, "copies") for name in amounts}
    )


class StoredModel(StarModel):
    """A star model backed by the tables of one published release."""

    def __init__(self, release: Release):
        self._release = release
        self._table = cache(release.read)
        self._hot = cache(lambda name: HotKeys(self._table(name)))

    @property
    def hot_in_sales(self) -> HotKeys:
        return self._hot("fact_sales")

    def members(self, dimension: DimensionSpec) -> DataFrame:
        return self._table(dimension.table)

    def sales(self, *dimensions: DimensionSpec) -> DataFrame:
        return self._describe(self._table("fact_sales"), dimensions, self.hot_in_sales)

    def sales_of_year(self, year: int) -> DataFrame:
        return self._describe(
            self._table("fact_sales", year=year), (CUSTOMER,), self.hot_in_sales
        )

    def order_sales(self, *dimensions: DimensionSpec) -> DataFrame:
        if ORDER_TOTALS not in self._release.names():
            return self._describe(
                order_totals(self.sales()), dimensions, self.hot_in_sales
            )
        totals = self._table(ORDER_TOTALS, notes=True)
        return self._describe(totals, dimensions, self._hot(ORDER_TOTALS))

    def regional_sales(self, *dimensions: DimensionSpec) -> DataFrame:
        id_cols = [d.id for d in dimensions]
        key_cols = [d.key for d in dimensions]
        if REGIONAL_TOTALS not in self._release.names():
            return _aggregate_by_region(
                self._regional_lines(), self.hot_in_sales, id_cols, key_cols
            )
        totals = self._table(REGIONAL_TOTALS).filter(
            col(_BY_VENDOR) == (VENDOR in dimensions)
        )
        return totals.select(*id_cols, "region", *_COUNTS, *_AMOUNTS, "order_count")

    def regional_totals(self) -> DataFrame:
        """Compute ``regional_sales`` both with and without vendors, shuffling the lines once."""
        lines = self._regional_lines()
        key_cols = [VENDOR.key, PRODUCT.key]
        totals = _aggregate_by_region(
            lines, self.hot_in_sales, [PRODUCT.id], key_cols, also_by_vendor=True
        )
        # Sorting by id improves compression, both in files and in downstream shuffles.
        return totals.sortWithinPartitions(_BY_VENDOR, PRODUCT.id, "region", VENDOR.id)

    def returns(self, *dimensions: DimensionSpec) -> DataFrame:
        return self._describe(
            self._table("fact_returns"), dimensions, self._hot("fact_returns")
        )

    def returned_orders(self, *dimensions: DimensionSpec) -> DataFrame:
        return self.returns(*dimensions)

    def allocations(self, *dimensions: DimensionSpec) -> DataFrame:
        bridge_table = "bridge_return_products"
        df = self._table(bridge_table).withColumn("line_count", lit(1))
        return self._describe(df, dimensions, self._hot(bridge_table))

    def _regional_lines(self) -> DataFrame:
        """Return known customers' facts. With metadata, only duplicates keep keys and order ids."""
        lines = self._table("fact_sales", notes=True)
        if facts.REGION_NOTE not in lines.columns:
            return self.sales(CUSTOMER)
        lines = lines.dropna(subset=CUSTOMER.key).withColumnRenamed(
            facts.REGION_NOTE, "region"
        )
        if facts.REPEATED_PAIR_COLUMN not in lines.columns:
            return lines.drop(facts.REPEAT_NOTE)
        duplicate_order_id = coalesce(
            facts.REPEAT_NOTE, when(col(facts.REPEATED_PAIR_COLUMN), col("order_id"))
        )
        key_cols = {
            key: col(metadata_col)
            for key, metadata_col in facts.KEY_METADATA_COLUMNS.items()
        }
        return lines.withColumns(key_cols | {facts.REPEAT_NOTE: duplicate_order_id})

    def _describe(
        self, df: DataFrame, dimensions: Dimensions, hot_keys: HotKeys
    ) -> DataFrame:
        for dimension in dimensions:
            # The surrogate key determines the id, so drop the id from the facts before the shuffle.
            dim_df = self.members(dimension).select(dimension.key, *dimension.columns)
            column_order = dict.fromkeys(
                [dimension.key, *df.columns, *dimension.attributes]
            )
            joined = skew_join(
                df.drop(dimension.id), dim_df, dimension.key, hot=hot_keys
            )
            df = joined.select(*column_order)
        return df


class DerivedModel(StarModel):
    """A star model computed from clean tables, equivalent to the one they would publish."""

    def __init__(self, clean: CleanTables):
        self.clean = clean
        self._lock = threading.Lock()

    @property
    def hot_in_sales(self) -> HotKeys:
        return self.clean.hot(TRANSACTIONS)

    def members(self, dimension: DimensionSpec) -> DataFrame:
        if dimension is CUSTOMER:
            return current_customers(self.clean(CUSTOMERS))
        return self.clean(PRODUCTS if dimension is PRODUCT else VENDORS)

    def sales(self, *dimensions: DimensionSpec) -> DataFrame:
        lines = self._as_facts(self.clean(TRANSACTIONS), dimensions, PRODUCT)
        orders = self._as_facts(self._orders, dimensions, VENDOR, CUSTOMER)
        return facts.join_lines_to_orders(self.clean, lines, orders)

    def sales_of_year(self, year: int) -> DataFrame:
        orders = self._with_copies(
            self._orders.filter(F.year("order_date_key") == year), VENDOR
        )
        lines = self._with_copies(self.clean(TRANSACTIONS), PRODUCT)
        lines = _scale_measures_by_copies(lines, counts=[], amounts=["sales"]).select(
            "order_id", "sales"
        )
        joined = facts.join_lines_to_orders(
            self.clean, lines, self._describe(orders, CUSTOMER)
        )
        return _scale_measures_by_copies(joined, counts=[], amounts=["sales"])

    def order_sales(self, *dimensions: DimensionSpec) -> DataFrame:
        totals = aggregate_lines(
            self._with_copies(self.clean(TRANSACTIONS), PRODUCT), "order_id"
        )
        orders = self._describe(self._with_copies(self._orders, VENDOR), *dimensions)
        # Use a sort-merge join: both sides scale with order volume, so broadcasting won't pay off.
        totals = totals.hint("merge")
        hot_keys = self.clean.hot(ORDERS)
        if hot_keys.of("order_id"):
            return _scale_measures_by_copies(
                skew_join(orders, totals, "order_id", hot=hot_keys)
            )
        # Joining on the plain key reuses the aggregation's partitioning, avoiding another shuffle.
        return _scale_measures_by_copies(orders.join(totals, "order_id"))

    def regional_sales(self, *dimensions: DimensionSpec) -> DataFrame:
        orders = (
            self._orders
            if VENDOR in dimensions
            else self._with_copies(self._orders, VENDOR)
        )
        orders = self._describe(orders, CUSTOMER)
        lines = facts.join_lines_to_orders(self.clean, self.clean(TRANSACTIONS), orders)
        return aggregate_lines(
            lines, *[d.id for d in dimensions], "region", count_orders=True
        )

    def returns(self, *dimensions: DimensionSpec) -> DataFrame:
        returns = facts.join_returns_to_orders(
            self.clean, self.clean.of_returned_orders(ORDERS)
        )
        return self._as_facts(returns, dimensions, VENDOR, CUSTOMER)

    def returned_orders(self, *dimensions: DimensionSpec) -> DataFrame:
        return self._describe(self._returned(ORDERS), *dimensions)

    def allocations(self, *dimensions: DimensionSpec) -> DataFrame:
        lines = self._with_copies(self._returned(TRANSACTIONS), PRODUCT)
        refunds = self._refunds_to_allocate(lines)
        if dimensions:
            lines = self._describe(self._returned(TRANSACTIONS), PRODUCT)
        joined = skew_join(lines, refunds, "order_id", hot=self.hot_in_sales)
        allocated = _scale_measures_by_copies(
            joined, counts=["line_count"], amounts=[]
        ).withColumns(facts.refund_allocation_columns())
        return allocated.withColumns(
            {name: exact.times(name, "line_count") for name in _ALLOCATION_COLUMNS}
        )

    def keyed_bridge(self) -> DataFrame:
        """Build the refund bridge table exactly as published, including surrogate keys."""
        product_keys = dim_products(self.clean(PRODUCTS)).select(
            PRODUCT.key, PRODUCT.id
        )
        lines = facts.look_up(
            self.clean, self._returned(TRANSACTIONS), PRODUCT, product_keys
        )
        orders = self._as_facts(self._returned(ORDERS), (), VENDOR)
        sales = facts.join_lines_to_orders(self.clean, lines, orders)
        returns = facts.join_returns_to_orders(self.clean, orders)
        return facts.allocate_refunds(returns, sales, self.hot_in_sales)

    def _refunds_to_allocate(self, lines: DataFrame) -> DataFrame:
        """Return each order's distinct refunds and the number of bridge rows each yields per line.

        A duplicated order fans out both its returns and its lines, so the bridge grows
        quadratically with the duplicates. Counting them avoids materializing that fan-out.
        """
        order_multiplicity = (
            self._with_copies(self._returned(ORDERS), VENDOR)
            .groupBy("order_id")
            .agg(F.sum(coalesce("copies", lit(1))).alias("repeats"))
        )
        lines = _scale_measures_by_copies(lines, counts=[], amounts=["sales"])
        sales_by_order = lines.groupBy("order_id").agg(
            exact.total("sales").alias("sold")
        )
        refunds = self.clean(RETURNS).groupBy("order_id", "refund_amount").count()
        return skew_join(
            refunds, sales_by_order.join(order_multiplicity, "order_id"), "order_id"
        ).select(
            "order_id",
            "refund_amount",
            exact.times("sold", "repeats").alias("total_order_sales"),
            expr("count * repeats * repeats").alias("line_count"),
        )

    def _describe(self, df: DataFrame, *dimensions: DimensionSpec) -> DataFrame:
        for dimension in dimensions:
            dim_df = self.members(dimension).select(*dimension.columns)
            df = facts.look_up(self.clean, df, dimension, dim_df, "inner")
        return df

    def _as_facts(
        self, df: DataFrame, requested: Dimensions, *related: DimensionSpec
    ) -> DataFrame:
        """Join each related dimension that is requested, or whose duplicate ids fan out facts."""
        for dimension in related:
            if dimension in requested:
                df = self._describe(df, dimension)
            elif dimension is not CUSTOMER:
                ids = self.members(dimension).select(dimension.id)
                df = facts.look_up(self.clean, df, dimension, ids)
        return df

    def _with_copies(self, df: DataFrame, dimension: DimensionSpec) -> DataFrame:
        """Add a ``copies`` multiplier for duplicate dimension ids, so sums need no join fan-out."""
        counts = (
            self.members(dimension)
            .groupBy(dimension.id)
            .agg(count("*").alias("copies"))
        )
        duplicates = counts.filter(col("copies") > 1)
        if not is_small(duplicates):
            # Materializing gives an accurate size, which may allow a broadcast and avoid a shuffle.
            duplicates = materialize(duplicates)
        hot_keys = self.clean.hot(TRANSACTIONS if dimension is PRODUCT else ORDERS)
        return skew_join(df, duplicates, dimension.id, "left", hot=hot_keys)

    @cached_property
    def _orders(self) -> DataFrame:
        order_date = utc_date("order_purchase_date").alias("order_date_key")
        return self.clean(ORDERS).select(*_ORDER_ID_COLUMNS, "order_status", order_date)

    def _returned(self, entity: Entity) -> DataFrame:
        """Get the small subset of returned orders or lines, materialized for the bridge to reuse."""
        with self._lock:
            return self._stored_returned[entity]

    @cached_property
    def _stored_returned(self) -> dict[Entity, DataFrame]:
        columns = {
            ORDERS: _ORDER_ID_COLUMNS,
            TRANSACTIONS: ("order_id", "product_id", "sales"),
        }

        def materialize_returned(entity: Entity) -> DataFrame:
            return materialize(
                self.clean.of_returned_orders(entity).select(*columns[entity])
            )

        return dict(
            zip(
                columns,
                map_concurrently(
                    self.clean(ORDERS).sparkSession, materialize_returned, columns
                ),
            )
        )


class SharedModel(DerivedModel):
    """A derived model shared by multiple metrics, which materializes each expensive step once.

    These steps are parsing orders, lines and returns, selecting each customer's current record,
    aggregating lines per order, and joining lines to orders.
    """

    def __init__(self, clean: CleanTables):
        self._steps = MaterializedSteps()

        def load_clean_table(entity: Entity) -> DataFrame:
            if entity.name not in (ORDERS.name, TRANSACTIONS.name, RETURNS.name):
                return clean(entity)
            return self._steps.get(
                entity.name, lambda: clean(entity).select(*entity.clean_fields)
            )

        super().__init__(CleanTables(clean.raw, load_clean_table))

    def members(self, dimension: DimensionSpec) -> DataFrame:
        dim_df = super().members(dimension)
        if dimension is not CUSTOMER:
            return dim_df
        return self._steps.get(CUSTOMER, lambda: dim_df.select(*CUSTOMER.columns))

    def order_sales(self, *dimensions: DimensionSpec) -> DataFrame:
        return self._describe(
            self._steps.get(ORDER_TOTALS, super().order_sales), *dimensions
        )

    def regional_sales(self, *dimensions: DimensionSpec) -> DataFrame:
        lines = self._steps.get("regional_lines", self._regional_lines)
        lines = lines.drop("copies") if VENDOR in dimensions else lines
        return _aggregate_by_region(
            lines, self.hot_in_sales, [d.id for d in dimensions]
        )

    def _regional_lines(self) -> DataFrame:
        """Return known customers' lines, with a ``copies`` multiplier for duplicate vendors."""
        orders = self._describe(self._with_copies(self._orders, VENDOR), CUSTOMER)
        lines = facts.join_lines_to_orders(self.clean, self.clean(TRANSACTIONS), orders)
        id_cols = ("order_id", VENDOR.id, PRODUCT.id)
        return lines.select(*id_cols, "region", "copies", "quantity", *_AMOUNTS)
