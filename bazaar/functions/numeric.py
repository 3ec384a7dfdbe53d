"""Money and ratio expressions with exact half-away-from-zero rounding.

Money stays ``decimal(18,2)``.  Ratios are divided as decimals and rounded with
Spark's ``round``, which rounds decimals half away from zero.  Operands are
first narrowed to ``decimal(22,2)`` so that Spark's division keeps at least
twelve decimal places; rounding a quotient that precise to four or fewer places
gives the same answer as rounding the exact quotient.  Doubles are never used
on the way, so ``1.005`` rounds to ``1.01``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(places: int, precision: int = 18) -> T.DecimalType:
    return T.DecimalType(precision, places)


def money(c: Column | str) -> Column:
    """NULL becomes 0, as ``decimal(18,2)``."""
    return F.coalesce(_col(c).cast(MONEY), F.lit(0).cast(MONEY))


def exact_ratio(
    num: Column | str, den: Column | str, places: int, factor: int = 1, scale: int = 2
) -> Column:
    """``factor * num / den`` rounded half away from zero to ``places``.

    ``scale`` is the largest number of decimal places of either operand.  The
    caller guards the denominator; a zero denominator raises under ANSI mode
    instead of producing a silent NULL.
    """
    operand = T.DecimalType(20 + scale, scale)
    n = _col(num).cast(operand)
    if factor != 1:
        n = n * F.lit(factor).cast(T.DecimalType(len(str(abs(factor))), 0))
    return F.round(n / _col(den).cast(operand), places)


def safe_ratio(
    num: Column | str,
    den: Column | str,
    places: int,
    factor: int = 1,
    default: Column | float | int | None = 0,
    scale: int = 2,
) -> Column:
    """``exact_ratio`` when the denominator is positive, else ``default``."""
    fallback = default if isinstance(default, Column) else F.lit(default)
    return F.when(_col(den) > 0, exact_ratio(num, den, places, factor, scale)).otherwise(fallback)


def round_half_up(c: Column | str, places: int) -> Column:
    """Round a decimal half away from zero (doubles are converted first)."""
    return F.round(_col(c).cast(T.DecimalType(38, 10)), places)


def cents_to_dollars(cents: Column | str, places: int = 2) -> Column:
    """Integer cents to currency: divide by 100, rounded half away from zero."""
    return F.round(_col(cents).cast(T.DecimalType(20, 0)) / F.lit(100).cast(T.DecimalType(3, 0)), places).cast(
        dec(places)
    )


def flag(predicate: Column) -> Column:
    """A predicate as a boolean that is never NULL (NULL counts as false)."""
    return F.coalesce(predicate, F.lit(False))


def days_of_supply(quantity: Column | str, units_sold: Column | str, days: int) -> Column:
    """Stock divided by daily sales (``units_sold / days``), rounded half away
    from zero to one place; NULL unless sales are positive.  Computed as
    ``days * quantity / units_sold`` so no rounded daily rate is divided."""
    return F.when(_col(units_sold) > 0, exact_ratio(quantity, units_sold, 1, factor=days, scale=0)).cast(dec(1))


def to_cents(c: Column | str) -> Column:
    """A 2-place amount as a whole number of cents (exact)."""
    return (_col(c).cast(MONEY) * F.lit(100).cast(T.DecimalType(3, 0))).cast(T.LongType())


def money_sum(c: Column | str) -> Column:
    """Exact sum of a 2-place amount, added up as ``long`` cents.

    Summing ``decimal(18,2)`` directly widens to ``decimal(28,2)``, past the
    18-digit limit of Spark's long-backed decimals, so every addition would
    run on ``BigDecimal``; integer cents keep the aggregation buffer a primitive.
    """
    return (F.sum(to_cents(c)).cast(T.DecimalType(20, 0)) / F.lit(100).cast(T.DecimalType(3, 0))).cast(MONEY)


def money_mean(c: Column | str, places: int) -> Column:
    """Mean of the non-NULL values of a 2-place amount, rounded half away from
    zero to ``places``; NULL when there are none."""
    n = F.count(_col(c))
    return F.when(n > 0, exact_ratio(F.sum(to_cents(c)), n * 100, places, scale=0)).cast(dec(places))
