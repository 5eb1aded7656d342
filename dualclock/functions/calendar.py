"""Calendar parts and cyclical encodings of a wall-clock timestamp."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TWO_PI = 2.0 * math.pi


def cyclical(value: Column, period: int) -> tuple[Column, Column]:
    """sin and cos of the angle 2*pi*value/period for 1-based values."""
    angle = F.lit(TWO_PI) * value.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def is_weekend(day: Column) -> Column:
    """1 on Saturday and Sunday (Spark's weekday 7 and 1), else 0."""
    return F.dayofweek(day).isin(1, 7).cast("int")


def day_encodings(day: Column) -> dict[str, Column]:
    """Month (period 12) and day-of-month (period 31 in every month) encodings of a date."""
    m_sin, m_cos = cyclical(F.month(day), 12)
    d_sin, d_cos = cyclical(F.dayofmonth(day), 31)
    return {"month_sin": m_sin, "month_cos": m_cos, "day_of_month_sin": d_sin, "day_of_month_cos": d_cos}


def calendar_features(txn: DataFrame) -> DataFrame:
    """Per transaction: date, month, hour, weekday (1 = Sunday), day of month, encodings, weekend flag."""
    ts = F.col("transaction_datetime")
    day = F.to_date(ts)
    m_sin, m_cos = cyclical(F.month(ts), 12)
    d_sin, d_cos = cyclical(F.dayofmonth(ts), 31)
    return txn.select(
        "id",
        day.alias("day"),
        F.month(ts).alias("month"),
        F.hour(ts).alias("hour"),
        F.dayofweek(ts).alias("weekday"),
        F.dayofmonth(ts).alias("day_of_month"),
        m_sin.alias("month_sin"),
        m_cos.alias("month_cos"),
        d_sin.alias("dom_sin"),
        d_cos.alias("dom_cos"),
        is_weekend(day).alias("is_weekend"),
    )
