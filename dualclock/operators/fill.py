"""Filling missing values along the day order of a daily table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_along(df: DataFrame, cols: Sequence[str], order: str = "day", fill: str = "backward", keys: Sequence[str] = ()) -> DataFrame:
    """Replace NULLs in each column by its nearest non-NULL value along ``order``.

    ``backward`` takes the next later value (trailing NULLs stay), ``forward``
    the nearest earlier one, ``zero`` puts 0. Gaps between dates are ignored:
    only the order of the rows counts. The window runs per ``keys`` series;
    a daily table has one row per date, so a series is bounded by the
    calendar.
    """
    if fill == "zero":
        return df.fillna(0, subset=list(cols))
    if fill == "backward":
        w = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    elif fill == "forward":
        w = Window.partitionBy(*keys).orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        raise ValueError(f"unknown fill {fill!r}")
    return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(w) for c in cols})


def fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Zero-fill the given columns."""
    return df.fillna(0, subset=list(cols))
