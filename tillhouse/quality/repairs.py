"""Audit values that harmonization silently overrides, infers or double-counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    map_entries,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions import exact, parsing
from tillhouse.functions.codes import source_system
from tillhouse.functions.text import quoted
from tillhouse.operators.execution import materialize
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.quality import entities
from tillhouse.quality.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    RETURNS,
    TRANSACTIONS,
)
from tillhouse.quality.profiling import data_columns
from tillhouse.quality.rules import (
    LINEAGE_COLUMNS,
    EXTRA_FIELDS_COLUMN,
    Entity,
    EntityTables,
)

# Amount notations that are misparsed when only digits, decimal points and minus signs are kept.
LOSSY_NOTATIONS = {
    "brackets": r"\(.*[0-9].*\)",
    "exponent": r"[0-9][eE][+-]?[0-9]",
    "decimal_comma": r"[0-9],[0-9][0-9]?([^0-9]|$)",
}


def find_alias_conflicts(raw_tables: EntityTables) -> DataFrame:
    """Find rows where source columns for the same field hold conflicting values."""
    entity_aliases = (
        (CUSTOMERS, entities.CUSTOMER_ALIASES),
        (RETURNS, entities.RETURN_ALIASES),
    )
    return union_all(
        _find_entity_alias_conflicts(entity, raw_tables(entity), aliases)
        for entity, aliases in entity_aliases
    )


def _find_entity_alias_conflicts(
    entity: Entity, raw_df: DataFrame, aliases: dict[str, tuple[str, ...]]
) -> DataFrame:
    distinct_values = [
        array_distinct(array_compact(array(*columns))).alias(field)
        for field, columns in aliases.items()
    ]
    id_columns = [coalesce(*aliases[entity.key]).alias("record_key"), "_source_file"]
    return (
        raw_df.unpivot(id_columns, distinct_values, "field", "versions")
        .filter(size("versions") > 1)
        .select(
            lit(entity.name).alias("entity"),
            "record_key",
            "field",
            col("versions")[0].alias("kept_value"),
            explode(F.slice("versions", 2, size("versions"))).alias("ignored_value"),
            "_source_file",
        )
    )


def date_format_usage(raw_tables: EntityTables) -> DataFrame:
    """Count total and unparseable dates by entity, source system and date format.

    ``date_format`` is null for values that match no known format. Null dates are excluded.
    """
    return_date = coalesce(*entities.RETURN_ALIASES["return_date"])
    return union_all(
        [
            _count_date_formats(
                ORDERS,
                raw_tables,
                col("order_purchase_date"),
                entities.ORDER_DATE_FORMATS,
            ),
            _count_date_formats(
                RETURNS, raw_tables, return_date, entities.RETURN_DATE_FORMATS
            ),
        ]
    )


def _count_date_formats(
    entity: Entity, raw_tables: EntityTables, raw_date: Column, formats: Sequence[str]
) -> DataFrame:
    matched_format = coalesce(
        *[when(parsing.matches_format(raw_date, fmt), fmt) for fmt in formats]
    )
    return (
        raw_tables(entity)
        .filter(raw_date.isNotNull())
        .groupBy(
            lit(entity.name).alias("entity"),
            source_system(col("_source_file")).alias("source_system"),
            matched_format.alias("date_format"),
        )
        .agg(
            count("*").alias("row_count"),
            count_if(parsing.parse_timestamp(raw_date, formats).isNull()).alias(
                "unreadable_count"
            ),
        )
    )


def find_lossy_amounts(raw_tables: EntityTables) -> DataFrame:
    """Summarize misparsed sales and refund amounts such as ``(12.00)``, ``2.4E3`` or ``18,90``.

    These pass validation but parse as 12, 2.43 and 1890. Quarantined rows are excluded.
    """
    amount_columns = {
        TRANSACTIONS: col("sales"),
        RETURNS: RETURNS.fields["_raw_refund_amount"],
    }
    raw_amount = col("text")
    notation = coalesce(
        *[
            when(raw_amount.rlike(pattern), name)
            for name, pattern in LOSSY_NOTATIONS.items()
        ]
    )
    is_lossy = notation.isNotNull()
    return (
        union_all(
            entity.harmonize(
                raw_tables(entity).withColumn("text", column).filter(is_lossy), "text"
            )
            .filter(entity.passes)
            .select(lit(entity.name).alias("entity"), "text", *LINEAGE_COLUMNS)
            for entity, column in amount_columns.items()
        )
        .withColumn("amount", parsing.parse_money(raw_amount))
        .groupBy(
            "entity",
            source_system(col("_source_file")).alias("source_system"),
            notation.alias("notation"),
        )
        .agg(
            count("*").alias("row_count"),
            exact.rounded_total("amount").alias("amount_as_read"),
            F.min(raw_amount).alias("example"),
        )
    )


def find_duplicate_files(raw_tables: EntityTables) -> DataFrame:
    """Find files that duplicate an earlier file of the same entity, causing double counting.

    A file's fingerprint is its record count and the sum of its record hashes. It is independent
    of record order and header spelling, and only one row per file is shuffled.
    """
    fingerprint_columns = ["entity", "record_count", "hash_sum"]
    files_df = union_all(
        raw_tables(entity)
        .groupBy("_source_file")
        .agg(
            lit(entity.name).alias("entity"),
            count("*").alias("record_count"),
            F.sum(_record_hash(raw_tables(entity)).cast("decimal(28,0)")).alias(
                "hash_sum"
            ),
            F.min("_load_timestamp").alias("loaded_at"),
        )
        for entity in ENTITIES
    )
    files_df = materialize(files_df)
    earliest_file = F.min(struct("loaded_at", "_source_file"))["_source_file"]
    originals_df = files_df.groupBy(*fingerprint_columns).agg(
        earliest_file.alias("original_file")
    )
    return (
        skew_join(files_df, originals_df, fingerprint_columns)
        .filter(col("_source_file") != col("original_file"))
        .select("entity", "_source_file", "original_file", "record_count")
    )


def _record_hash(raw_df: DataFrame) -> Column:
    """Hash all data values in a row, adding null indicators because ``xxhash64`` skips nulls."""
    values = [quoted(name) for name in data_columns(raw_df)]
    if EXTRA_FIELDS_COLUMN in raw_df.columns:
        values.append(sort_array(map_entries(EXTRA_FIELDS_COLUMN)))
    return xxhash64(*values, *map(isnull, values))
