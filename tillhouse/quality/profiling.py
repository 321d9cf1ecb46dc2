"""Profile raw data to show data stewards which repairs and mappings the feeds need."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    lower,
    map_from_arrays,
    map_keys,
    struct,
    theta_sketch_estimate,
    trim,
    when,
)

from tillhouse.functions.sketches import distinct_sketch
from tillhouse.functions.text import quoted
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.quality.entities import (
    CUSTOMER_ALIASES,
    CUSTOMERS,
    ORDERS,
    RETURN_ALIASES,
    RETURNS,
)
from tillhouse.quality.rules import (
    LINEAGE_COLUMNS,
    EXTRA_FIELDS_COLUMN,
    Entity,
    EntityTables,
)

# Categorical fields of each entity, mapped to their source columns.
_CODED_FIELDS = {
    CUSTOMERS: {"segment": CUSTOMER_ALIASES["segment"], "region": ("region",)},
    ORDERS: {"ship_mode": ("ship_mode",), "order_status": ("order_status",)},
    RETURNS: {"return_status": RETURN_ALIASES["return_status"]},
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, padded and approximate distinct counts and max length per entity and column."""
    return union_all(
        _profile_table(entity_name, raw_df) for entity_name, raw_df in tables.items()
    )


def _profile_table(entity_name: str, raw_df: DataFrame) -> DataFrame:
    def build_column_stats(name: str) -> Column:
        column = quoted(name)
        is_padded = column.startswith(" ") | column.endswith(" ")
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(column)).alias("null_count"),
            count(when(is_padded, 1)).alias("padded_count"),
            F.max(length(column)).alias("max_length"),
            theta_sketch_estimate(distinct_sketch(column)).alias("distinct_estimate"),
        )

    profile_df = raw_df.agg(
        array(*map(build_column_stats, data_columns(raw_df))).alias("columns")
    )
    return profile_df.select(lit(entity_name).alias("entity"), inline("columns"))


def detect_schema_drift(
    tables: Mapping[str, DataFrame], files_df: DataFrame
) -> DataFrame:
    """Report the completeness of each populated column and the first file to populate it.

    ``tables`` maps entity names to raw tables, and ``files_df`` holds each file's ``path`` and
    ``modified_at``. Rows are pre-aggregated to per-file counts before any shuffle.
    """
    files_df = files_df.select(col("path").alias("_source_file"), "modified_at")
    value_counts_df = union_all(
        _count_values_by_file(name, raw_df) for name, raw_df in tables.items()
    )
    row_counts_df = union_all(
        raw_df.agg(lit(name).alias("entity"), count("*").alias("records"))
        for name, raw_df in tables.items()
    )
    return (
        value_counts_df.filter(col("count") > 0)
        .join(files_df, "_source_file")
        .groupBy("entity", "column_name")
        .agg(
            F.sum("count").alias("value_count"),
            count("*").alias("file_count"),
            F.min(struct("modified_at", "_source_file"))["_source_file"].alias(
                "first_file"
            ),
        )
        .join(row_counts_df, "entity")
        .withColumn("null_count", col("records") - col("value_count"))
        .select(
            "entity",
            "column_name",
            "value_count",
            "null_count",
            "file_count",
            "first_file",
        )
    )


def _count_values_by_file(entity_name: str, raw_df: DataFrame) -> DataFrame:
    """Count values by file and ``column_name``, including those in the extra fields map."""
    names = data_columns(raw_df)
    non_null_counts = map_from_arrays(
        lit(names), array(*[count(quoted(name)) for name in names])
    )
    counts_df = (
        raw_df.groupBy("_source_file")
        .agg(non_null_counts.cast("map<string,long>").alias("filled"))
        .select("_source_file", explode("filled").alias("column_name", "count"))
    )
    if EXTRA_FIELDS_COLUMN in raw_df.columns:
        keys_df = raw_df.select(
            "_source_file", explode(map_keys(EXTRA_FIELDS_COLUMN)).alias("column_name")
        )
        counts_df = counts_df.union(keys_df.groupBy(*keys_df.columns).count())
    return counts_df.withColumn("entity", lit(entity_name))


def code_mapping_coverage(raw_tables: EntityTables) -> DataFrame:
    """Report each categorical field's raw values, their mapped values and whether those are valid."""
    return union_all(
        _count_raw_codes(entity, raw_tables(entity), fields)
        for entity, fields in _CODED_FIELDS.items()
    )


def _count_raw_codes(
    entity: Entity, raw_df: DataFrame, fields: dict[str, tuple[str, ...]]
) -> DataFrame:
    mapping_structs = [
        struct(
            lit(rule.field).alias("field"),
            coalesce(*fields[rule.field]).alias("raw_value"),
            entity.fields[rule.field].alias("mapped_value"),
            rule.accepts(entity.fields[rule.field]).eqNullSafe(True).alias("is_valid"),
        )
        for rule in entity.rules
        if rule.field in fields
    ]
    # Aggregate first so each combination of raw values is mapped once rather than once per row.
    return (
        raw_df.groupBy(*[name for columns in fields.values() for name in columns])
        .count()
        .select(inline(array(*mapping_structs)), "count")
        .groupBy("field", "raw_value", "mapped_value", "is_valid")
        .agg(F.sum("count").alias("row_count"))
    )


def detect_swapped_city_state(
    raw_customers_df: DataFrame, known_states_df: DataFrame
) -> DataFrame:
    """Flag customer files where most rows have a known state in ``city`` but not in ``state``."""

    def normalize(name: str) -> Column:
        return lower(trim(name)).alias(name)

    states_df = known_states_df.select(normalize("state_name"), lit(True)).distinct()
    locations_df = raw_customers_df.groupBy(
        "_source_file", normalize("city"), normalize("state")
    ).count()
    for name in ("city", "state"):
        locations_df = skew_join(
            locations_df, states_df.toDF(name, f"{name}_is_state"), name, "left"
        )
    has_city_and_state = col("city").isNotNull() & col("state").isNotNull()
    is_swapped = (
        has_city_and_state & col("city_is_state") & col("state_is_state").isNull()
    )
    return (
        locations_df.groupBy("_source_file")
        .agg(
            F.sum(when(has_city_and_state, col("count")).otherwise(0)).alias(
                "checked_rows"
            ),
            F.sum(when(is_swapped, col("count")).otherwise(0)).alias("swapped_rows"),
        )
        .withColumn("is_swapped", col("swapped_rows") * 2 > col("checked_rows"))
    )


def data_columns(raw_df: DataFrame) -> list[str]:
    """Return a raw table's column names, excluding lineage columns and the extra fields map."""
    return [
        name
        for name in raw_df.columns
        if name not in (*LINEAGE_COLUMNS, EXTRA_FIELDS_COLUMN)
    ]
