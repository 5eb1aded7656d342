"""Merchant-category (MCC) risk profile fitted on training rows.

The fraud rate of a category counts rows, not money: fraud rows over all rows
of the group, unknown and rejected rows included. Categories are ranked by
their rounded rate and flagged when the rate reaches a percentile of the
category rates, one vote per category. The table has one row per category
code, a few thousand at most, so its windows run on one small partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dualclock.functions.labels import fraud_label
from dualclock.functions.numeric import ratio_half_up
from dualclock.session import materialize


def mcc_fraud_rate(train: DataFrame) -> DataFrame:
    """``round_half_up(100 * fraud rows / rows, 4)`` per mcc, NULL mcc as one group."""
    lab = fraud_label(F.col("fraud_sp"))
    agg = train.groupBy("mcc").agg(
        F.count(F.lit(1)).alias("_rows"), F.count(F.when(lab == 1, 1)).alias("_fraud")
    )
    rate = ratio_half_up(F.col("_fraud") * F.lit(100), F.col("_rows"), places=4)
    return agg.select("mcc", rate.alias("mcc_fraud_rate"))


def mcc_risk_rank(rates: DataFrame) -> DataFrame:
    """Dense rank of the rounded rate, ascending: 1 is the safest category."""
    w = Window.orderBy("mcc_fraud_rate")
    return rates.withColumn("fraud_risk_rank", F.dense_rank().over(w).cast("int"))


def high_risk_threshold_exact(rates: DataFrame, q: float = 0.95) -> DataFrame:
    """One row: the smallest rate ``v`` with at least ``q * n`` groups at or below it."""
    counts = rates.groupBy("mcc_fraud_rate").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy("mcc_fraud_rate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_le", F.sum("_c").over(w)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy())
    )
    return cum.filter(F.col("_le") >= F.lit(q) * F.col("_n")).agg(F.min("mcc_fraud_rate").alias("threshold"))


def high_risk_threshold_approx(rates: DataFrame, q: float = 0.95, rel_err: float = 0.01) -> DataFrame:
    """One row: Spark's ``percentile_approx`` of the rates with accuracy ``1 / rel_err``."""
    acc = max(1, int(round(1.0 / rel_err)))
    return rates.agg(F.percentile_approx("mcc_fraud_rate", q, acc).alias("threshold"))


def high_risk_mcc(rates: DataFrame, q: float = 0.95, rel_err: float | None = None) -> DataFrame:
    """Flag groups whose rate is at least the ``q`` percentile of group rates (exact unless ``rel_err``)."""
    thr = high_risk_threshold_exact(rates, q) if rel_err is None else high_risk_threshold_approx(rates, q, rel_err)
    # The threshold is one value, computed once as a scalar subquery.
    threshold = thr.select(F.col("threshold").cast("double")).scalar()
    return rates.select(
        "mcc",
        "mcc_fraud_rate",
        threshold.alias("threshold"),
    ).select(
        "mcc",
        "mcc_fraud_rate",
        "threshold",
        F.when(F.col("mcc_fraud_rate") >= F.col("threshold"), 1).otherwise(0).cast("int").alias("is_high_risk_merchant"),
    )


def mcc_risk_profile(train: DataFrame, q: float = 0.95, rel_err: float | None = None) -> DataFrame:
    """The fitted category table: rate, risk rank and high-risk flag per training mcc group."""
    # One row per category, read three times below, so it is computed from the training rows once.
    rates = materialize(mcc_fraud_rate(train))
    ranked = mcc_risk_rank(rates)
    flags = high_risk_mcc(rates, q, rel_err).select("mcc", "is_high_risk_merchant")
    return ranked.join(flags, ranked["mcc"].eqNullSafe(flags["mcc"]), "inner").select(
        ranked["mcc"], "mcc_fraud_rate", "fraud_risk_rank", "is_high_risk_merchant"
    )
