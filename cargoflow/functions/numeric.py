"""Exact arithmetic on Columns.

Percentages and means are computed from integer numerators and
denominators and rounded exactly, so a value is never rounded twice (a
decimal division that first rounds to six places and then to two can turn
``12.3449996`` into ``12.35``). Results are doubles converted from the exact
decimal, which gives the same double a database produces for that decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _floor_div(x: Column, y: Column) -> Column:
    """floor(x / y) for a non-negative x and positive y, both integer-valued."""
    return ((x - F.pmod(x, y)) / y).cast(_WIDE)


def round_half_away(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as double.

    Both arguments must be integer-valued (counts, sums of whole days, sums
    of cents). NULL when the denominator is 0 or NULL.
    """
    scale = 10**places
    n = num.cast(_WIDE) * F.lit(scale).cast(_WIDE)
    d = den.cast(_WIDE)
    q = _floor_div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, (signed.cast(_WIDE) / F.lit(scale)).cast("double"))


def round_half_even(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half to even to ``places`` decimals, as double."""
    scale = 10**places
    n = num.cast(_WIDE) * F.lit(scale).cast(_WIDE)
    d = den.cast(_WIDE)
    a, b = F.abs(n), F.abs(d)
    q = _floor_div(a, b)
    rem2 = (a - q * b) * 2
    up = (rem2 > b) | ((rem2 == b) & (F.pmod(q, F.lit(2)) == 1))
    r = F.when(up, q + 1).otherwise(q)
    signed = F.when((n < 0) != (d < 0), -r).otherwise(r)
    return F.when(d != 0, (signed.cast(_WIDE) / F.lit(scale)).cast("double"))


def cents(amount: Column) -> Column:
    """A decimal(p,2) money amount as an exact integer number of cents."""
    return (amount * 100).cast(_WIDE)


def pct(part: Column, whole: Column) -> Column:
    """Unrounded ``part * 100 / whole`` as double; NULL when ``whole`` is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def div0(part: Column, whole: Column) -> Column:
    """A dashboard ratio: ``part * 100 / whole``, or 0 when there is no whole."""
    return F.coalesce(pct(part, whole), F.lit(0.0))


def ratio(num: Column, den: Column) -> Column:
    """Unrounded ``num / den`` as double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_like_pandas(x: Column, places: int = 2) -> Column:
    """Round a double as ``pandas.Series.round`` does: scale, round half even, unscale."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def clamp(c: Column, dtype: str, lower=None, upper=None) -> Column:
    """Clamp to the bounds, keep NULL and keep the column's type.

    ``greatest``/``least`` would turn NULL into the bound, so a ``when``
    chain is used instead.
    """
    out = F.when(F.lit(False), F.lit(None))
    if lower is not None:
        out = out.when(c < F.lit(lower).cast(dtype), F.lit(lower).cast(dtype))
    if upper is not None:
        out = out.when(c > F.lit(upper).cast(dtype), F.lit(upper).cast(dtype))
    return out.otherwise(c).cast(dtype)
