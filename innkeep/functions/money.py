"""Money arithmetic: exact decimal discounts and the single-precision parity mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from innkeep.schema import MONEY


def money(c: Column) -> Column:
    return c.cast(MONEY)


def from_cents(c: Column) -> Column:
    """A whole number of cents as money, in decimal arithmetic."""
    return (c.cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")).cast(MONEY)


def discounted(base: Column, percent: Column) -> Column:
    """base x (100 - percent) / 100, exact, rounded half up to cents."""
    factor = (F.lit(100) - percent.cast("int")).cast("decimal(6,0)")
    exact = base.cast(MONEY) * factor / F.lit(100).cast("decimal(3,0)")
    return F.round(exact, 2).cast(MONEY)


def _float32(c: Column) -> Column:
    return c.cast("float")


def float32_factor(percent: Column) -> Column:
    """1 - percent / 100 with every step rounded to IEEE single precision.

    Each operand is a float32; the exact result of one division or subtraction of
    two float32 values, rounded to double and then to float32, equals the
    correctly rounded float32 result, so double arithmetic plus a cast is exact.
    """
    q = _float32(_float32(percent).cast("double") / F.lit(100.0))
    return _float32(F.lit(1.0) - q.cast("double")).cast("double")


def _round_15_significant(x: Column) -> Column:
    """A double as the decimal written with 15 significant digits."""
    dec = x.cast("decimal(38,18)")
    digits = F.length(F.floor(F.abs(dec)).cast("bigint").cast("string"))
    small = F.abs(dec) < F.lit(1)
    out = F.when(small, F.round(dec, 15))
    for n in range(1, 20):
        out = out.when(digits == n, F.round(dec, 15 - n))
    return out


def discounted_float32(base: Column, percent: Column) -> Column:
    """Room charge as a store using a float32 discount factor would hold it.

    With percent 0 the base is kept exactly.  Otherwise the base, as a double,
    times the float32 factor widened to double, is written with 15 significant
    digits and rounded half away from zero to cents.
    """
    product = base.cast(MONEY).cast("double") * float32_factor(percent)
    rounded = F.round(_round_15_significant(product), 2).cast(MONEY)
    return F.when(percent.cast("int") == 0, base.cast(MONEY)).otherwise(rounded)
