"""Exact arithmetic on monetary amounts, and rounding rules for computed metrics."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import AMOUNT, AMOUNT_SUM

# Statistics below this magnitude are floating-point noise and are treated as zero.
ZERO_TOLERANCE = 1e-9


def line_total(price: Column, quantity: Column) -> Column:
    """Return the signed line amount, or null if either input is null or the product overflows."""
    return (price * quantity).try_cast(AMOUNT)


def sum_amounts(amount: Column | str) -> Column:
    """Aggregate the non-null amounts into an exact sum, returning 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(amount.cast(AMOUNT_SUM)), F.lit(0).cast(AMOUNT_SUM))


def count_lines(n_lines: str | None = None) -> Column:
    """Count the lines in a group. For pre-aggregated rows, ``n_lines`` names the count column to sum."""
    return F.count("*") if n_lines is None else F.sum(n_lines)


def mean_amount(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a double, or null if the count is 0.

    Both operands are scaled to integer thousandths, so the result is rounded once and equal means compare equal.
    """
    scale_factor = 10**AMOUNT.scale
    return F.try_divide(
        (total * scale_factor).cast("double"), count.cast("double") * scale_factor
    )


def round_half_even(
    value: Column, digits: int = 2, divisor: Column | None = None
) -> Column:
    """Round a decimal or integer ``value`` half to even, optionally dividing by a positive ``divisor`` first.

    Ties are detected from the remainder, because a quotient limited to six decimal places can give a false tie.
    """
    if divisor is None:
        return F.bround(value, digits)
    scaled = value.cast(AMOUNT_SUM) * 10**digits
    remainder = F.pmod(scaled, divisor)
    quotient = ((scaled - remainder) / divisor).cast("decimal(30,0)")
    should_round_up = (2 * remainder > divisor) | (
        (2 * remainder == divisor) & (F.pmod(quotient, 2) == 1)
    )
    return (quotient + should_round_up.cast("int")) * F.lit(Decimal(1).scaleb(-digits))


def zero_if_negligible(value: Column, tolerance: float = ZERO_TOLERANCE) -> Column:
    """Replace doubles whose absolute value is below ``tolerance`` with 0; other values and nulls are unchanged."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)
