"""Exact numeric helpers that stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _units(c: Column, scale: int) -> Column:
    """Integer count of 10**-scale units of a decimal or integer column, as decimal(38,0)."""
    if scale:
        c = c * F.lit(10**scale)
    return c.cast("decimal(38,0)")


def ratio_half_up(num: Column, den: Column, places: int = 4, num_scale: int = 0, den_scale: int = 0) -> Column:
    """``num / den`` rounded half up to ``places`` decimals, computed exactly.

    ``num`` and ``den`` are non-negative integers or decimals with the given
    scales. The quotient is rounded with integer arithmetic,
    ``floor((2 * n * 10**p + d) / (2 * d))``, so no binary or decimal
    intermediate can move a value across a tie. NULL when ``den`` is 0 or
    either side is NULL.
    """
    n = _units(num, num_scale)
    d = _units(den, den_scale)
    shift = places + den_scale - num_scale
    if shift >= 0:
        top = n * F.lit(2 * 10**shift) + d
        bottom = d * F.lit(2)
    else:
        top = n * F.lit(2) + d * F.lit(10 ** (-shift))
        bottom = d * F.lit(2 * 10 ** (-shift))
    top = top.cast("decimal(38,0)")
    bottom = bottom.cast("decimal(38,0)")
    # top - (top mod bottom) is a multiple of bottom, so this decimal division is exact.
    safe = F.when(bottom != 0, bottom)
    q = ((top - top % safe) / safe).cast("long")
    return F.when(d != 0, q.cast("double") / F.lit(float(10**places)))


def wall_epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock timestamp, with no time-zone shift."""
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(86400)
        + F.hour(ts).cast("long") * F.lit(3600)
        + F.minute(ts).cast("long") * F.lit(60)
        + F.second(ts).cast("long")
    )


def fixed2(x: Column) -> Column:
    """Format a non-negative double with exactly two decimals, rounding its exact binary value half to even.

    ``p = fl(x * 100)`` is compared with the exact product through a Veltkamp
    split of ``x``: both partial products are exact, so the sign of the
    rounding error tells on which side of a ``k + 0.5`` tie the true product
    lies. Java's ``%.2f`` rounds ties up and reads the shortest decimal form,
    so it is not used.
    """
    p = x * F.lit(100.0)
    c = x * F.lit(134217729.0)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(100.0) - p) + lo * F.lit(100.0)
    fl = F.floor(p)
    frac = p - fl
    at_half = frac == F.lit(0.5)
    odd = (fl % 2) != 0
    up = (
        F.when(at_half & (err > 0), F.lit(True))
        .when(at_half & (err < 0), F.lit(False))
        .when(at_half, odd)
        .otherwise(frac > F.lit(0.5))
    )
    n = (fl + F.when(up, 1).otherwise(0)).cast("long")
    return F.format_string("%d.%02d", F.floor(n / 100).cast("long"), n % 100)
