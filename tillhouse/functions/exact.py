"""Exact decimal arithmetic on amounts stored as doubles.

Each double is interpreted as its full printed decimal value. Plain floating-point arithmetic
would introduce rounding errors that depend on summation order, and therefore on partitioning.
These functions compute on the decimal values and return the double nearest to the exact result,
which is lossless up to 15 significant digits. Results can therefore be reused as inputs, and
``round`` rounds their ties away from zero.

Products and quotients are exact at any magnitude. Sums and differences are exact across the 37
digits from 1e14 down to 1e-22; digits outside that range are added as doubles, never truncated.

Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_DECIMAL = "decimal(37, 22)"
_CENTS_PER_MILLION = "1e8"


def total(amounts: str, *, window: str | None = None) -> Column:
    """Aggregate non-null amounts into an unrounded sum, or null if there are none.

    Pass a SQL ``window`` spec, such as ``PARTITION BY order_id``, to use it as a window function.
    """
    over_clause = f" OVER ({window})" if window else ""
    decimal_sum, double_sum = _sums(amounts, over_clause)
    residual_sum = f"sum(if({_is_whole_cents(amounts)}, 0D, {_decimal_residual(amounts)})){over_clause}"
    return _sum_with_decimal_fallback(
        amounts, f"double({decimal_sum}) + {residual_sum}", double_sum, over_clause
    )


def rounded_total(amounts: str) -> Column:
    """Aggregate amounts like ``total`` and round to the nearest cent."""
    decimal_sum, double_sum = _sums(amounts)
    return _sum_with_decimal_fallback(
        amounts, f"double(round({decimal_sum}, 2))", double_sum
    )


def mean(amounts: str, scale: int = 2, *, counts: str | None = None) -> Column:
    """Aggregate non-null amounts into a rounded mean, or null if there are none.

    If the amounts are subtotals, ``counts`` gives the number of values in each subtotal.
    """
    decimal_sum, double_sum = _sums(amounts)
    count = f"sum({counts})" if counts else f"count({amounts})"
    denominator = f"{count} * 1e-{scale + 1}BD"
    return expr(
        _divide_and_round(
            decimal_sum, denominator, scale, f"try_divide({double_sum}, {count})"
        )
    )


def percent(part: str, whole: str) -> Column:
    """Return ``100 * part / whole`` to 2 decimals for amounts or counts; null if ``whole`` is 0."""
    return prorate("100", part, whole, 2)


def times(amount: str, count: str) -> Column:
    """Multiply an amount by an integer count, treating a null count as 1."""
    cents = f"rint(({amount}) * 100D) * ({count})"
    product = f"try_cast(concat({_significand(amount)} * ({count}), 'e', {_exponent(amount)}) AS double)"
    return expr(
        f"CASE WHEN coalesce({count}, 1) = 1 THEN {amount}"
        f" WHEN {_is_whole_cents(amount)} AND abs({cents}) < 1e15 THEN {cents} / 100D"
        f" ELSE coalesce({product}, ({amount}) * ({count})) END"
    )


def subtract_amounts(left: str, right: str) -> Column:
    """Return ``left - right`` using decimal arithmetic."""
    difference = f"double({_to_decimal(left)} - {_to_decimal(right)}) + ({_decimal_residual(left)} - {_decimal_residual(right)})"
    return expr(f"coalesce({difference}, {left} - ({right}))")


def prorate(amount: str, part: str, whole: str, scale: int) -> Column:
    """Return ``amount * part / whole``, rounded once, or null if ``whole`` is 0.

    This runs on every fact row, so decimal division is used only when the floating-point
    estimate is large or close to a rounding boundary.
    """
    estimate = f"({amount}) * try_divide(double({part}), {whole})"
    scaled = f"{estimate} * 1e{scale}"
    is_safe_to_round = (
        f"abs({scaled} - rint({scaled})) < 0.499D AND abs({scaled}) < 1e11"
    )
    numerator = f"{_significand(amount)} * {_significand(part)} * 1000"
    exponent_shift = (
        f"{_exponent(whole)} - {_exponent(amount)} - {_exponent(part)} + {2 - scale}"
    )
    multiplier = f"try_cast(concat('1', repeat('0', least({exponent_shift}, 38))) AS decimal(38, 0))"
    quotient = _divide_and_round(
        numerator, f"try_multiply({_significand(whole)}, {multiplier})", scale, estimate
    )
    return expr(f"if({is_safe_to_round}, rint({scaled}) / 1e{scale} + 0D, {quotient})")


def _sums(amounts: str, over_clause: str = "") -> tuple[str, str]:
    """Build SQL for the decimal sum (null on overflow) and the double sum of cent-rounded amounts.

    Summing high-precision decimals is slow, so amounts are split into components that sum exactly
    as primitive types: whole millions, the remaining cents, and the next 8 and 12 decimal places
    for the few amounts with sub-cent digits.
    """
    cents = f"rint(({amounts}) * 100D)"
    millions = f"rint({cents} / {_CENTS_PER_MILLION}) * {_CENTS_PER_MILLION}"
    remaining_cents = f"try_cast({cents} - {millions} AS bigint)"
    double_sum = (
        f"(sum({millions}){over_clause} + sum({remaining_cents}){over_clause}) / 100D"
    )
    subcent_high = _to_decimal(f"{_sum_subcent_digits(amounts)}{over_clause} * 1e-10BD")
    subcent_low = _to_decimal(
        f"sum(double({_subcent_remainder(amounts)} % 1e-10BD DIV 1e-22BD)){over_clause} / 1e22"
    )
    return (
        f"{_to_decimal(double_sum)} + coalesce({_to_decimal(f'{subcent_high} + {subcent_low}')}, 0BD)",
        double_sum,
    )


def _sum_with_decimal_fallback(
    amounts: str, precise_sum: str, double_sum: str, over_clause: str = ""
) -> Column:
    """Use the slower decimal sum only for groups with sub-cent digits; others are already exact."""
    has_subcents = f"{_sum_subcent_digits(amounts)}{over_clause} IS NOT NULL"
    return expr(f"coalesce(if({has_subcents}, {precise_sum}, NULL), {double_sum})")


def _sum_subcent_digits(amounts: str) -> str:
    """Build SQL to sum the first 8 sub-cent digits as an integer; null if no amount has any."""
    return f"sum({_subcent_remainder(amounts)} DIV 1e-10BD)"


def _subcent_remainder(amount: str) -> str:
    """Build SQL for the amount's difference from the nearest cent; null for whole cents."""
    nearest_cent = _to_decimal(f"rint(({amount}) * 100D) / 100D")
    return (
        f"if({_is_whole_cents(amount)}, NULL, {_to_decimal(amount)} - {nearest_cent})"
    )


def _divide_and_round(
    numerator: str, denominator: str, scale: int, estimate: str
) -> str:
    """Build SQL to round the quotient of two decimals, pre-scaled to give one guard digit.

    Integer division is exact, and the guard digit alone determines the rounding.
    """
    scaled_quotient = (
        f"if(abs({estimate}) < 1e{17 - scale}, ({numerator}) DIV ({denominator}), NULL)"
    )
    return f"coalesce(round({scaled_quotient}, -1) / 1e{scale + 1}, round({estimate}, {scale}))"


def _is_whole_cents(amount: str) -> str:
    return f"rint(({amount}) * 100D) / 100D = {amount}"


def _to_decimal(amount: str) -> str:
    """Build a decimal cast that returns null if the amount has more than 15 integer digits."""
    return f"try_cast({amount} AS {_DECIMAL})"


def _decimal_residual(amount: str) -> str:
    """Build SQL for the residual lost when a very small amount is cast to decimal."""
    return f"if(abs({amount}) < 1e-5, ({amount}) - double({_to_decimal(amount)}), 0D)"


def _significand(amount: str) -> str:
    """Build SQL for the 17-digit integer ``s`` such that ``amount = s * 10 ** _exponent``."""
    return f"try_cast(replace(split_part({_to_scientific_notation(amount)}, 'e', 1), '.') AS decimal(17, 0))"


def _exponent(amount: str) -> str:
    return (
        f"(try_cast(split_part({_to_scientific_notation(amount)}, 'e', 2) AS int) - 16)"
    )


def _to_scientific_notation(amount: str) -> str:
    return f"format_string('%.16e', double({amount}))"
