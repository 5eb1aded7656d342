"""Forecast error over horizon prefixes of the test days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dualclock.operators.sampling import horizon_rows


def horizon_metrics(
    pred: DataFrame,
    horizons: Sequence[int] = (1, 7, 30),
    under_weight: float = 1.0,
    actual: str = "actual",
    predicted: str = "predicted",
) -> DataFrame:
    """MAE, MAPE and penalized MAE over the first ``h`` rows by day, for each horizon that fits.

    MAPE terms with a zero actual are +infinity unless the prediction is also
    0, in which case they are skipped. The penalized error weighs
    under-predictions by ``under_weight``.
    """
    hr = horizon_rows(pred.select("day"), horizons)
    j = hr.join(pred, "day", "inner")
    a = F.col(actual).cast("double")
    p = F.col(predicted).cast("double")
    err = F.abs(a - p)
    ape = F.when((a == 0) & (p == 0), F.lit(None).cast("double")).when(a == 0, F.lit(float("inf"))).otherwise(F.abs((a - p) / a))
    w = F.when(p < a, F.lit(float(under_weight))).otherwise(F.lit(1.0))
    return j.groupBy("horizon").agg(
        F.avg(err).alias("mae"),
        (F.lit(100.0) * F.avg(ape)).alias("mape"),
        F.avg(err * w).alias("penalized_mae"),
    )
