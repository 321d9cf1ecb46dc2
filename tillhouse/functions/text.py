"""Build documents and prompts from column values."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    length,
    lit,
    lower,
    octet_length,
    translate,
    when,
)


def render_template(
    template: str, *, missing: str = "unknown", **values: Column
) -> Column:
    """Replace each ``{name}`` with ``values[name]``, falling back to the column of that name.

    ``{name:2}`` formats a number to two decimal places, rounding half up, without separators or
    an exponent. Values are not truncated or escaped, and nulls render as ``missing``.
    """
    parts = []
    for literal, name, decimals, _ in string.Formatter().parse(template):
        parts.append(lit(literal))
        if name is not None:
            value = values[name] if name in values else col(name)
            if decimals:
                value = _format_fixed_point(value, decimals)
            parts.append(coalesce(value.cast("string"), lit(missing)))
    return concat(*parts)


def _format_fixed_point(number: Column, decimals: str) -> Column:
    decimal_text = number.try_cast(f"decimal(38,{decimals})").cast("string")
    return coalesce(
        decimal_text, when(number.isNotNull(), format_string(f"%.{decimals}f", number))
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
