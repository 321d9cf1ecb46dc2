"""Standardize code values and column layouts across source systems."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    trim,
    try_element_at,
    upper,
    when,
)


def standardize(
    text: Column, labels: Mapping[str, str], *, ignore_case: bool
) -> Column:
    """Map codes and known typos to labels; return unmapped values with spaces trimmed."""
    trimmed = trim(text)
    lookup = map_from_arrays(
        lit([code.upper() if ignore_case else code for code in labels]),
        lit(list(labels.values())),
    )
    code = upper(trimmed) if ignore_case else trimmed
    return coalesce(try_element_at(lookup, code), trimmed)


def swap_when(
    condition: Column, first: Column, second: Column
) -> tuple[Column, Column]:
    """Return both columns with their values swapped where the condition is true."""
    return when(condition, second).otherwise(first), when(condition, first).otherwise(
        second
    )


def source_system(path: Column) -> Column:
    """Return the parent directory name without plain or URL-encoded spaces; empty if absent."""
    return regexp_replace(regexp_extract(path, r"([^/]*+)/[^/]*+\z", 1), " |%20", "")
