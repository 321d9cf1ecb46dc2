"""Parse raw feed strings into typed values.

Malformed input returns null regardless of the session's ANSI mode or time zone.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nanvl,
    regexp_replace,
    replace,
    try_to_timestamp,
    when,
)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number such as ``.25`` or ``1e-1``, ignoring surrounding spaces."""
    # A plain cast would also accept "NaN", "1d" and hexadecimal.
    return _to_finite_double(when(~text.rlike("[^0-9.eE+ -]"), text))


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign, ignoring surrounding spaces."""
    return when(text.rlike(r"^ *[+-]?\d+ *\z"), text).try_cast("int")


def strip_non_numeric(text: Column) -> Column:
    """Remove all characters except digits, decimal points and minus signs."""
    return regexp_replace(text, "[^0-9.-]", "")


def parse_money(text: Column) -> Column:
    """Parse an amount, stripping currency symbols and separators: ``$1,250.50`` becomes 1250.5.

    Parentheses and exponent markers are also stripped, so ``(12.00)`` becomes 12 and ``1.5E3``
    becomes 1.53.
    """
    return _to_finite_double(strip_non_numeric(text))


def parse_fraction(text: Column) -> Column:
    """Parse a fraction written as a decimal (``0.2``) or a percentage (``20%``)."""
    number = parse_number(replace(text, lit("%")))
    return number / when(text.contains("%"), 100.0).otherwise(1.0)


def parse_barcode(text: Column) -> Column:
    """Convert a spreadsheet-formatted barcode (``1.23456E+11``, ``123456.0``) to a digit string."""
    number = parse_number(text)
    return when(number < 2.0**63, number).try_cast("long").cast("string")


def parse_timestamp(text: Column, formats: Sequence[str]) -> Column:
    """Parse a UTC timestamp that fully matches one of the fixed-width numeric formats.

    A regex match selects the format, avoiding repeated failed parse attempts on each row.
    """
    # Reject the invalid year 0000, which Spark would otherwise accept.
    text_with_zone = when(~text.contains("0000"), concat(text, lit("Z")))
    candidates = [
        when(
            matches_format(text, fmt), try_to_timestamp(text_with_zone, lit(f"{fmt}X"))
        )
        for fmt in formats
    ]
    return coalesce(*candidates)


def matches_format(text: Column, fmt: str) -> Column:
    """Check whether the text has exactly the digits and separators of a numeric date format."""
    pattern = re.sub("[yMdHms]", "[0-9]", fmt.replace("'", ""))
    return text.rlike(rf"^{pattern}\z")


def _to_finite_double(text: Column) -> Column:
    # Modulo infinity preserves finite values and maps overflow to NaN, so only one cast is needed.
    return nanvl(text.try_cast("double") % math.inf, lit(None))
