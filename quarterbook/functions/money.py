"""Exact monetary arithmetic. Source amounts are doubles, whose sums would depend on row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

# Amounts of this magnitude or greater are treated as placeholders or data errors.
AMOUNT_LIMIT = 1e15


def is_valid_amount(amount: Column) -> Column:
    """Return false for null, NaN, infinite and out-of-range amounts."""
    return amount.isNotNull() & (F.abs(amount) < AMOUNT_LIMIT)


def to_cents(amount: Column) -> Column:
    """Convert to a two-place decimal, rounding half away from zero. Invalid amounts become null."""
    # Casting a double to decimal goes through a string, which is slow. Nearly all amounts are whole
    # cents with at most 15 digits, and for those integer arithmetic gives the same result.
    cents = rint(amount * 100)
    is_whole_cents = (F.abs(cents) < 1e15) & (cents / 100 == amount)
    from_cents = cents.try_cast("bigint").try_cast("decimal(15,0)") * Decimal("0.01")
    return when(is_whole_cents, from_cents).when(
        is_valid_amount(amount), amount.try_cast(AMOUNT_TYPE)
    )


def coalesce_to_zero(amount: Column) -> Column:
    """Replace null with zero and cast to `TOTAL_TYPE`."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum the amounts, optionally filtered by `where`. Return zero if there are none."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce_to_zero(F.sum(amount if where is None else when(where, amount)))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if `denominator` is zero or null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
