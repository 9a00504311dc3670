"""Exact rounding and money helpers.

All rates and money amounts are rounded half away from zero on exact decimal
values, never on binary doubles: ``1 of 16`` gives ``6.3`` and ``2.675`` gives
``2.68``.  Counts go through integer arithmetic; money goes through
``DECIMAL(28, 6)`` (a double's shortest decimal form, so ``19.99`` is exactly
``19.99``) and Spark's decimal ``round``, which is half-up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: Column | str) -> Column:
    """The double, or null when it is NaN or infinite."""
    c = _col(c)
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None).cast("double")).otherwise(c)


def money(c: Column | str) -> Column:
    """A double as an exact decimal of its shortest decimal form; NaN and infinity become null.

    An amount of 10^22 or more is no money amount: it raises, so that no sum leaves it out unseen.
    """
    return clean_double(c).cast(MONEY)


def round_dec(c: Column | str, places: int) -> Column:
    """Half-up rounding of a decimal column, returned as a double."""
    return F.round(_col(c), places).cast("double")


def _idiv(a: Column, b: Column) -> Column:
    # floor(a / b) for a >= 0, b > 0, exact for values below 2**53
    return ((a - a % b) / b).cast("long")


def int_ratio(num: Column | str, den: Column | str, places: int, scale: int = 100) -> Column:
    """``round(scale * num / den, places)`` half away from zero, exactly, for integer inputs.

    Null when ``den`` is null or 0.  Uses ``(2*|num|*scale*10^p + den) div (2*den)``,
    so no intermediate double can land on the wrong side of a tie.
    """
    num = _col(num).cast("long")
    den = _col(den).cast("long")
    unit = 10**places
    a = F.abs(num) * (2 * scale * unit)
    d = F.abs(den)
    q = _idiv(a + d, d * 2)
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(None).cast("double")).otherwise(
        (q * sign) / float(unit)
    )


def dec_ratio(num: Column | str, den: Column | str, places: int, scale: int = 1) -> Column:
    """``round(scale * num / den, places)`` on decimals, half-up; null when ``den`` is 0 or null."""
    num = _col(num)
    den = _col(den)
    # (26,12) operands keep 12 fractional digits in the quotient, so the final
    # half-up rounding is not preceded by a coarser intermediate rounding
    q = F.try_divide(num.cast("decimal(26,12)"), den.cast("decimal(26,12)")) * F.lit(scale)
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(round_dec(q, places))


def tenths(c: Column | str) -> Column:
    """A one-decimal double (such as a rounded rate) as an exact count of tenths."""
    return (F.round(money(c), 1) * 10).cast("long")


def floor_div(a: Column | str, b: int) -> Column:
    """Exact ``floor(a / b)`` of a non-negative long by a positive constant."""
    a = _col(a).cast("long")
    return _idiv(a, F.lit(b).cast("long"))
