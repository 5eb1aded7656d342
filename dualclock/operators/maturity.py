"""Label maturity: how long fraud labels take to arrive, and the correction of recent totals.

The labelling curve gives, for each whole-day delay, the share of training
fraud rows labelled within it. A day ``a`` days before the data date has, on
average, only that share of its fraud labelled yet, so its accepted fraud
amount is divided by the share. The delay histogram has one row per distinct
delay, a few hundred at most, so the curve's running sum is a small window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dualclock.functions.labels import fraud_label
from dualclock.functions.numeric import wall_epoch_seconds

DEFAULT_AS_OF = dt.date(2025, 6, 6)


def label_delay(train: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per training fraud row: elapsed days from payment to label, and its floor (NULL when never labelled)."""
    fraud = train.filter(fraud_label(F.col("fraud_sp")) == 1)
    secs = wall_epoch_seconds(F.col("fraud_classification_datetime")) - wall_epoch_seconds(F.col("transaction_datetime"))
    days = secs.cast("double") / F.lit(86400.0)
    return fraud.select(
        *keys,
        "id",
        days.alias("label_delay_days"),
        F.floor(secs / F.lit(86400)).cast("long").alias("delay_days_rounded"),
    )


def delay_histogram(delays: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows per whole-day delay, negative and NULL delays included."""
    return delays.groupBy(*keys, F.col("delay_days_rounded").alias("delay_days")).agg(
        F.count(F.lit(1)).alias("labelled_count")
    )


def label_curve(hist: DataFrame, drop_invalid: bool = False, keys: Sequence[str] = ()) -> DataFrame:
    """Cumulative percentage labelled by delay, one curve per ``keys`` segment.

    NULL delays sort first, so with the default they and the negative delays
    count as labelled by day 0. ``drop_invalid`` removes them before counting.
    A segment's histogram has one row per distinct delay, so its window is small.
    """
    h = hist.filter(F.col("delay_days").isNotNull() & (F.col("delay_days") >= 0)) if drop_invalid else hist
    w = Window.partitionBy(*keys).orderBy(F.col("delay_days").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*keys)
    return (
        h.withColumn("_cum", F.sum("labelled_count").over(w))
        .withColumn("_n", F.sum("labelled_count").over(total))
        .filter(F.col("delay_days") >= 0)
        .select(*keys, "delay_days", (F.lit(100.0) * F.col("_cum").cast("double") / F.col("_n").cast("double")).alias("pct_labelled"))
    )


def corrected_target(
    daily: DataFrame,
    curve: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    lookup: str = "exact",
) -> DataFrame:
    """Add ``days_since_transaction``, ``correction_factor`` and ``corrected_accepted_fraud_amount``.

    The age is capped above at the curve's largest delay. ``lookup="exact"``
    takes the factor of that very delay (NULL in a gap of the curve or for a
    negative age); ``"step"`` takes the nearest smaller delay. An empty curve
    gives NULLs. The curve is a few hundred rows, so it is broadcast.
    """
    if lookup not in ("exact", "step"):
        raise ValueError(f"unknown lookup {lookup!r}")
    max_delay = curve.select(F.max("delay_days").cast("int")).scalar()
    age_raw = F.datediff(F.lit(as_of), F.col("day"))
    aged = daily.withColumn(
        "days_since_transaction",
        F.when(max_delay.isNotNull(), F.least(age_raw, max_delay)).cast("int"),
    )
    c = curve.select(F.col("delay_days").cast("int").alias("_d"), (F.col("pct_labelled") / 100.0).alias("_f"))
    if lookup == "step":
        # Spread each observed delay's factor over the missing delays up to the next observed one,
        # so the lookup stays an equi-join on the age.
        nxt = F.lead("_d").over(Window.orderBy("_d"))
        c = c.withColumn("_next", nxt).select(
            F.explode(F.sequence("_d", F.coalesce(F.col("_next") - 1, F.col("_d")))).alias("_d"), "_f"
        )
    joined = aged.join(F.broadcast(c), aged["days_since_transaction"] == c["_d"], "left").withColumnRenamed(
        "_f", "correction_factor"
    )
    corrected = F.col("fraud_amount_accepted").cast("double") / F.col("correction_factor")
    return joined.withColumn(
        "corrected_accepted_fraud_amount",
        F.when(F.col("correction_factor").isNotNull() & (F.col("correction_factor") != 0), corrected),
    ).drop("_d")
