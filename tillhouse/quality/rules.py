"""Entities and their data quality rules. All operations support batch and streaming DataFrames."""

import operator
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    struct,
    to_json,
    when,
)

from tillhouse.functions.dates import utc_text
from tillhouse.functions.text import quoted

LINEAGE_COLUMNS = ("_source_file", "_load_timestamp")

# Map column in raw tables for source fields that have no dedicated column.
EXTRA_FIELDS_COLUMN = "_surplus"


@dataclass(frozen=True)
class Rule:
    """A named validation check on one harmonized field. A null value fails every rule."""

    name: str
    field: str
    issue_type: str
    accepts: Callable[[Column], Column]

    @cached_property
    def holds(self) -> Column:
        return coalesce(self.accepts(col(self.field)), lit(False))


def present(field: str) -> Rule:
    return Rule(f"{field}_present", field, "missing_value", isnotnull)


def one_of(name: str, field: str, allowed_values: Collection[str]) -> Rule:
    return Rule(name, field, "invalid_value", lambda value: value.isin(*allowed_values))


def in_range(name: str, field: str, predicate: Callable[[Column], Column]) -> Rule:
    return Rule(name, field, "out_of_range", predicate)


def parsed(name: str, field: str) -> Rule:
    return Rule(name, field, "parse_failure", isnotnull)


@dataclass(frozen=True)
class Entity:
    """A record type, with its mapping from raw columns to fields and its validation rules.

    ``derive`` returns the computed fields; other source columns pass through unchanged.
    ``clean_fields`` are kept for valid rows, ``evidence_fields`` for invalid ones. Each entry in
    ``fallbacks`` lists a source column followed by the columns to use when it is null.
    """

    name: str
    key: str
    source_columns: tuple[str, ...]
    derive: Callable[[], dict[str, Column]]
    rules: tuple[Rule, ...]
    clean_fields: tuple[str, ...]
    evidence_fields: tuple[str, ...]
    fallbacks: tuple[tuple[str, ...], ...] = ()

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def clean_table(self) -> str:
        return f"clean_{self.name}"

    @property
    def raw_schema(self) -> str:
        columns = [
            f"`{name.replace('`', '``')}` string" for name in self.source_columns
        ]
        return ", ".join([*columns, "_source_file string", "_load_timestamp timestamp"])

    @cached_property
    def fields(self) -> dict[str, Column]:
        return self.derive()

    @cached_property
    def passes(self) -> Column:
        """Whether a harmonized row passes every rule; never null."""
        return reduce(operator.and_, (rule.holds for rule in self.rules))

    def harmonize(self, raw_df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Unify, parse and map the fields of every raw row, retaining ``passthrough_columns``.

        Missing source columns are filled with nulls.
        """
        input_columns = {name.lower() for name in raw_df.columns}
        if missing_columns := [
            name for name in self.source_columns if name not in input_columns
        ]:
            raw_df = raw_df.withColumns(
                dict.fromkeys(missing_columns, lit(None).cast("string"))
            )
        if self.fallbacks:
            raw_df = raw_df.withColumns(
                {names[0]: coalesce(*map(quoted, names)) for names in self.fallbacks}
            )
        return raw_df.select(*self._projection, *passthrough_columns)

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Return the harmonized rows that pass every rule, without deduplicating."""
        return (
            self.harmonize(raw_df)
            .filter(self.passes)
            .select(*self.clean_fields, *LINEAGE_COLUMNS)
        )

    def flag(self, raw_df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Return a validation result for every raw row, listing the fields that failed."""
        sorted_rules = sorted(self.rules, key=lambda rule: rule.field)
        failed_fields = [when(~rule.holds, rule.field) for rule in sorted_rules]
        return self.harmonize(raw_df, *passthrough_columns).select(
            lit(self.name).alias("entity"),
            col(self.key).alias("record_key"),
            concat_ws(",", *failed_fields).alias("failed_fields"),
            (~self.passes).alias("has_any_failure"),
            *LINEAGE_COLUMNS,
            *passthrough_columns,
        )

    def quarantine(self, raw_df: DataFrame) -> DataFrame:
        """Return one row per raw row and failed rule, with the record as JSON.

        ``is_first_failure`` marks one failure per raw row, so invalid rows can be counted later.
        """
        invalid_df = self.harmonize(raw_df).filter(~self.passes)
        return self._by_failure(invalid_df, lit(True)).drop("_load_timestamp")

    def verdicts(self, raw_df: DataFrame) -> DataFrame:
        """Return the ``quarantine`` rows with load timestamps, plus one row per valid record.

        Valid records have a null ``affected_field``.
        """
        return self._by_failure(self.harmonize(raw_df), ~self.passes)

    def _by_failure(self, df: DataFrame, is_invalid: Column) -> DataFrame:
        dtypes = dict(df.dtypes)
        evidence_columns = [
            _format_as_string(name, dtypes[name]).alias(name)
            for name in self.evidence_fields
        ]
        # Removing a sentinel with array_remove supports codegen; filtering with a lambda does not.
        rule_indices = [
            when(rule.holds, -1).otherwise(i) for i, rule in enumerate(self.rules)
        ]
        failed_indices = when(is_invalid, array_remove(array(*rule_indices), -1))
        fields, issue_types = zip(
            *((rule.field, rule.issue_type) for rule in self.rules)
        )
        return df.select(
            when(is_invalid, col(self.key)).alias("record_key"),
            when(is_invalid, to_json(struct(*evidence_columns))).alias("record_data"),
            when(is_invalid, col("_source_file")).alias("_source_file"),
            "_load_timestamp",
            posexplode_outer(failed_indices).alias("position", "failure"),
        ).select(
            lit(self.clean_table).alias("source_table"),
            "record_key",
            get(lit(list(fields)), "failure").alias("affected_field"),
            get(lit(list(issue_types)), "failure").alias("issue_type"),
            "record_data",
            "_source_file",
            coalesce(col("position") == 0, lit(True)).alias("is_first_failure"),
            "_load_timestamp",
        )

    @cached_property
    def _projection(self) -> list[Column | str]:
        names = dict.fromkeys(
            [*self.clean_fields, *self.evidence_fields, *LINEAGE_COLUMNS]
        )
        columns = {n: self.fields[n].alias(n) if n in self.fields else n for n in names}
        rule_columns = [
            columns.pop(rule.field) for rule in self.rules if rule.field in self.fields
        ]
        # Catalyst inlines a projected expression into every filter that references it. A generator
        # acts as an optimization barrier, so each validated field is parsed only once.
        return [*columns.values(), inline(array(struct(*rule_columns)))]


EntityTables = Callable[[Entity], DataFrame]
"""A callable that returns an entity's table in one layer, such as raw or clean."""


def _format_as_string(name: str, data_type: str) -> Column:
    text = utc_text(name) if data_type == "timestamp" else col(name).cast("string")
    return coalesce(text, lit("NULL"))
