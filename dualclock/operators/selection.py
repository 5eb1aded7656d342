"""Feature scoring by mutual information with the daily target.

The estimator is the nearest-neighbour one of Kraskov, Stoegbauer and
Grassberger (Phys. Rev. E 69, 066138, 2004) with ``k`` neighbours in the
max-norm. Each feature and the target are scaled to unit (population)
variance and receive independent jitter far below the scale, a fixed function
of the date, so ties break the same way on every run. With ``H`` the harmonic numbers,

    MI = max(0, H(n - 1) + H(k - 1) - mean(H(nx) + H(ny)))

which equals the digamma form ``psi(n) + psi(k) - mean(psi(nx+1) + psi(ny+1))``.

Scaling and jitter run in Spark on the long (feature, day) table; the
neighbour search then runs per feature in NumPy, in blocks, after a shuffle
by feature. A feature's series has one value per training day, so a group is
bounded by the calendar and never by the volume of transactions, and the
features are scored in parallel tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dualclock.session import ship_package

EULER_GAMMA = 0.5772156649015329
# Harmonic numbers H(0)..H(7), exact; larger arguments use the asymptotic series.
SMALL_HARMONIC = [0.0, 1.0, 1.5, 11 / 6, 25 / 12, 137 / 60, 49 / 20, 363 / 140]


# Scores are means over this many draws of the jitter, which steadies columns with many ties.
DRAWS = 16


def _jitter(day: Column, series: Column) -> Column:
    """Reproducible values between -1 and 1 from the date, one for each draw, independent for each series."""
    hashes = [F.pmod(F.xxhash64(day, series, F.lit(draw)), F.lit(2**40)) for draw in range(DRAWS)]
    return F.array(*[h / F.lit(float(2**39)) - 1 for h in hashes])


def mutual_information(
    table: DataFrame,
    features: Sequence[str],
    target: str,
    k: int = 3,
    day_col: str = "day",
    noise: float = 1e-10,
) -> DataFrame:
    """One row per feature: ``feature``, ``mi_score`` (nats) against ``target``, over all rows of ``table``."""
    feats = list(features)
    base = table.select(
        F.col(day_col).alias("day"),
        F.col(target).cast("double").alias("y"),
        *[F.col(f).cast("double").alias(f) for f in feats],
    )
    long = base.unpivot(["day", "y"], feats, "feature", "x")

    by_f = Window.partitionBy("feature")

    def scaled(c: str, w: Window) -> Column:
        sd = F.stddev_pop(F.col(c)).over(w)
        return F.col(c) / F.when((sd.isNull()) | (sd == 0), F.lit(1.0)).otherwise(sd)

    long = long.withColumn("xs", scaled("x", by_f)).withColumn("ys", scaled("y", by_f))
    for c in ("xs", "ys"):
        long = long.withColumn(f"{c}_size", F.lit(noise) * F.greatest(F.lit(1.0), F.avg(F.abs(c)).over(by_f)))

    def jittered(c: str, series: Column) -> Column:
        return F.transform(_jitter(F.col("day"), series), lambda j: F.col(c) + j * F.col(f"{c}_size"))

    pts = long.select("feature", jittered("xs", F.col("feature")).alias("xs"), jittered("ys", F.lit("")).alias("ys"))
    ship_package(table.sparkSession)

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        x, y = np.stack(pdf["xs"]), np.stack(pdf["ys"])
        draws = [ksg_mi(x[:, i], y[:, i], k) for i in range(DRAWS)]
        return pd.DataFrame({"feature": [pdf["feature"].iloc[0]], "mi_score": [float(np.mean(draws))]})

    return pts.groupBy("feature").applyInPandas(score, "feature string, mi_score double")


def _harmonic_np(m: np.ndarray) -> np.ndarray:
    m = np.asarray(m, dtype=np.float64)
    out = np.empty_like(m)
    small = m < len(SMALL_HARMONIC)
    out[small] = np.asarray(SMALL_HARMONIC)[m[small].astype(int)]
    x = m[~small]
    out[~small] = np.log(x) + EULER_GAMMA + 0.5 / x - 1 / (12 * x * x) + 1 / (120 * x**4) - 1 / (252 * x**6)
    return out


def ksg_mi(x: np.ndarray, y: np.ndarray, k: int = 3, block: int = 512) -> float:
    """KSG estimate for one series: max-norm k-th neighbour radius, strict counts per axis.

    Rows are processed in blocks, so memory is ``block x n`` whatever the
    series length.
    """
    n = len(x)
    if n <= k:
        return 0.0
    nx = np.empty(n, dtype=np.int64)
    ny = np.empty(n, dtype=np.int64)
    for lo in range(0, n, block):
        hi = min(n, lo + block)
        dx = np.abs(x[lo:hi, None] - x[None, :])
        dy = np.abs(y[lo:hi, None] - y[None, :])
        d = np.maximum(dx, dy)
        rows = np.arange(hi - lo)
        d[rows, lo + rows] = np.inf
        eps = np.partition(d, k - 1, axis=1)[:, k - 1]
        nx[lo:hi] = (dx < eps[:, None]).sum(axis=1) - 1
        ny[lo:hi] = (dy < eps[:, None]).sum(axis=1) - 1
    mi = _harmonic_np(np.array([n - 1]))[0] + _harmonic_np(np.array([k - 1]))[0] - np.mean(_harmonic_np(nx) + _harmonic_np(ny))
    return float(max(0.0, mi))


def top_features(scores: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` highest scores, ranked 1..k by score descending, ties by feature name."""
    w = Window.orderBy(F.col("mi_score").desc(), F.col("feature").asc())
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "rank", "feature", "mi_score"
    )
