"""Train/test split by date, peak oversampling, cross-validation folds and horizon prefixes.

All of these run on the daily table, one row per date, so their unpartitioned
windows are bounded by the calendar length.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRAIN_RANGE = (dt.date(2023, 6, 1), dt.date(2024, 12, 31))
TEST_RANGE = (dt.date(2025, 1, 1), dt.date(2025, 4, 30))


def time_split(days: DataFrame, train=TRAIN_RANGE, test=TEST_RANGE, day_col: str = "day") -> DataFrame:
    """Add ``split`` ('train' / 'test') by inclusive date ranges; other days are dropped."""
    d = F.col(day_col)
    split = F.when(d.between(F.lit(train[0]), F.lit(train[1])), "train").when(
        d.between(F.lit(test[0]), F.lit(test[1])), "test"
    )
    return days.withColumn("split", split).filter(F.col("split").isNotNull())


def oversample_peaks(train_days: DataFrame, threshold: float = 100000.0, copies: int = 5, value: str = "corrected_accepted_fraud_amount") -> DataFrame:
    """Repeat days whose value exceeds ``threshold`` (strictly) ``copies`` times; NULL values drop out."""
    v = F.col(value)
    peak = (v > F.lit(threshold)).cast("int")
    n = F.when(peak == 1, F.lit(copies)).otherwise(F.lit(1))
    return (
        train_days.filter(v.isNotNull())
        .withColumn("is_peak", peak)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), n)))
    )


def cv_folds(rows: DataFrame, folds: int = 3, grouping: str = "position") -> DataFrame:
    """Contiguous folds over rows ordered by (is_peak, copy, day).

    ``position`` cuts the ordered rows into ``folds`` blocks, the first
    ``m mod folds`` one row longer (so copies of one day can land in several
    folds). ``day`` cuts the ordered distinct days instead and gives every copy
    of a day its day's fold.
    """
    if grouping == "position":
        w = Window.orderBy("is_peak", "copy", "day")
        return rows.withColumn("fold", (F.ntile(folds).over(w) - 1).cast("int"))
    if grouping == "day":
        days = rows.groupBy("day").agg(F.max("is_peak").alias("_p"))
        w = Window.orderBy("_p", "day")
        fd = days.withColumn("fold", (F.ntile(folds).over(w) - 1).cast("int")).select("day", "fold")
        return rows.join(fd, "day", "left")
    raise ValueError(f"unknown grouping {grouping!r}")


def horizon_rows(test_days: DataFrame, horizons: Sequence[int] = (1, 7, 30), day_col: str = "day") -> DataFrame:
    """(horizon, position, day) for the first ``h`` test days of each horizon that fits."""
    w = Window.orderBy(day_col)
    numbered = test_days.select(day_col).withColumn("position", F.row_number().over(w).cast("int"))
    # A horizon longer than the test period is dropped; each row joins every horizon it falls within.
    total = numbered.select(F.count(F.lit(1))).scalar()
    hs = F.array(*[F.lit(int(h)) for h in horizons])
    return (
        numbered.withColumn("_n", total)
        .select(
            F.explode(F.filter(hs, lambda h: (h <= F.col("_n")) & (F.col("position") <= h))).alias("horizon"),
            "position",
            F.col(day_col).alias("day"),
        )
    )
