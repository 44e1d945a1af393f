"""Exact arithmetic and half-up rounding.

Money stays ``decimal`` until the final projection so that sums do not depend
on partition order. Ratios and means are rounded from exact integers:
for ``q = n / d`` the value rounded half away from zero to ``k`` places is
``sign(q) * ((2*|n|*10^k + |d|) div (2*|d|)) / 10^k``. SQL ``div`` on decimals
and longs is an exact integral division, so nothing is rounded twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> Column:
    """A date literal from ``'yyyy-MM-dd'`` text, a ``date`` or a Column."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def money(col: Column, places: int = 2) -> Column:
    """Round an exact decimal half up and present it as a double."""
    return F.round(col, places).cast("double")


def to_units(col: Column, scale: int) -> Column:
    """Exact integer number of ``10^-scale`` units in a decimal or integer column."""
    return (col.cast("decimal(38,10)") * F.lit(10**scale)).cast("decimal(38,0)")


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def rounded_units(num: Column, den: Column, places: int = 1, factor: int = 100,
                  scale: int = 2) -> Column:
    """``factor * num / den`` in units of ``10^-places``, rounded half up, as a long.

    ``num`` and ``den`` are exact decimals or integers with at most ``scale``
    decimal places. Null when either is null or ``den`` is 0.
    """
    n = to_units(num, scale)
    d = to_units(den, scale)
    mult = F.lit(factor * 10**places).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    quotient = _div((two * F.abs(n) * mult + F.abs(d)).cast("decimal(38,0)"),
                    (two * F.abs(d)).cast("decimal(38,0)"))
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    return F.when(d != 0, signed)


def ratio_half_up(num: Column, den: Column, places: int = 1, factor: int = 100,
                  scale: int = 2) -> Column:
    """``factor * num / den`` rounded half up to ``places`` decimals, as a double.

    Null when either side is null or ``den`` is 0; exact for decimal inputs
    with at most ``scale`` places.
    """
    units = rounded_units(num, den, places=places, factor=factor, scale=scale)
    return units.cast("double") / F.lit(float(10**places))


def mean_half_up(total: Column, count: Column, places: int, scale: int = 0) -> Column:
    """``total / count`` rounded half up to ``places`` decimals; null when count is 0."""
    return ratio_half_up(total, count, places=places, factor=1, scale=scale)


def exact_mean(total: Column, count: Column) -> Column:
    """Unrounded mean as a double; null when count is 0."""
    return F.when(count != 0, total.cast("double") / count.cast("double"))
