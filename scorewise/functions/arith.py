"""Column expressions for the derived customer features.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation. Spark runs in ANSI mode, where a double divided by zero
raises an error, so every division guards its denominator explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_INF = float("inf")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``n / d`` by IEEE rules, but NULL when ``d`` is zero or either is NULL.

    NaN stays NaN and an infinite numerator gives an infinity.
    """
    return F.try_divide(_col(numerator), _col(denominator))


def ieee_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``n / d`` by IEEE rules with every NaN result replaced by 1.

    A positive number over zero is +Infinity, a negative one -Infinity, and
    0/0 or a NaN input gives 1. NULL when either side is NULL. The sign of a
    zero denominator counts as in IEEE division (5 / -0.0 is -Infinity); a
    negative zero is the only zero whose text starts with a minus sign.
    """
    n, d = _col(numerator), _col(denominator)
    signed_inf = F.when(d.cast("string").startswith("-"), F.lit(-_INF)).otherwise(F.lit(_INF))
    ratio = F.when(d == 0, n * signed_inf).otherwise(n / d)
    return F.nanvl(ratio, F.lit(1.0))


def fill_missing(value: ColumnOrName, fill: float) -> Column:
    """Replace NULL and NaN by ``fill``; infinities and other values stay."""
    v = F.lit(float(fill))
    return F.nanvl(F.coalesce(_col(value), v), v)


def row_sum(*terms: ColumnOrName) -> Column:
    """Sum of the terms, NULL when any is NULL (IEEE for NaN and infinities)."""
    cols = [_col(t) for t in terms]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def is_missing(value: ColumnOrName) -> Column:
    """True for NULL or NaN."""
    c = _col(value)
    return c.isNull() | F.isnan(c)


def is_infinite(value: ColumnOrName) -> Column:
    """True for +Infinity or -Infinity (false for NULL)."""
    c = _col(value)
    return F.coalesce(F.abs(c) == F.lit(_INF), F.lit(False))
