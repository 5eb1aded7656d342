"""As-known daily fraud sums and the rolling and lag features built from them.

For a target day ``t`` and an earlier day ``d``::

    S(t, d) = sum of y over rows with day = d and known_day <= t

and the pair exists only when at least one row qualifies. An ordinary window
over payment dates would count labels that arrive after ``t``; this one never
does.

Instead of a range join of rows against target days, rows are first summed by
(day, known_day) -- at most days x label-days pairs, whatever the row count.
Each such sum starts counting on ``t0 = max(known_day, day + 1)``. The pairs
(t, d) are generated per ``d`` by a calendar ``explode`` and an equi-join to
the target days, and a running sum per ``d`` over increments and pairs in
date order gives ``S``. Every window partition holds one payment day, so its
size is bounded by the calendar, never by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dualclock.session import materialize

MONEY = "decimal(28,2)"


def target_days(txn: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct observed payment dates (per segment when ``keys`` are given), as ``target_day``."""
    day = F.to_date("transaction_datetime") if "day" not in txn.columns else F.col("day")
    return txn.select(*keys, day.alias("target_day")).distinct()


def _join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], extra: Sequence[str], how: str) -> DataFrame:
    """Join on segment keys (NULL is a segment of its own, so keys match null-safely) and plain columns."""
    if not keys:
        return left.join(right, list(extra), how)
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_k_{k}"]) for k in keys] + [left[c] == r[c] for c in extra]
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    for c in extra:
        out = out.drop(r[c])
    return out.drop(*[f"_k_{k}" for k in keys])


def _with_days(txn: DataFrame) -> DataFrame:
    cols = {}
    if "day" not in txn.columns:
        cols["day"] = F.to_date("transaction_datetime")
    if "known_day" not in txn.columns:
        cols["known_day"] = F.to_date("fraud_classification_datetime")
    return txn.withColumns(cols) if cols else txn


def pair_sums(txn: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``y`` summed by (keys..., day, known_day) over every row, unlabelled ones under a NULL known_day.

    This is the only pass over the transactions: target days and label
    increments are both read from it. It holds at most days x label-days rows
    per segment, so it is checkpointed to the shared folder; otherwise the
    optimizer would push each branch's filter into its own scan of the
    transactions.
    """
    rows = _with_days(txn)
    return materialize(rows.groupBy(*keys, "day", "known_day").agg(F.sum("fraud_amount_accepted").alias("inc")))


def as_known_daily(txn: DataFrame, max_lookback: int | None = None, keys: Sequence[str] = (), pairs: DataFrame | None = None) -> DataFrame:
    """``S(t, d)`` as rows (keys..., target_day, day, daily_fraud_sum).

    ``txn`` carries ``fraud_amount_accepted`` and the payment and label times
    (or ``day``/``known_day``). ``max_lookback`` keeps only pairs with
    ``t - d <= max_lookback``; ``None`` keeps every pair.
    """
    keys = list(keys)
    pairs = pairs if pairs is not None else pair_sums(txn, keys)
    targets = pairs.select(*keys, F.col("day").alias("target_day")).distinct()

    inc = pairs.filter(F.col("known_day").isNotNull()).withColumn(
        "t0", F.greatest(F.col("known_day"), F.date_add(F.col("day"), 1))
    )
    if max_lookback is not None:
        inc = inc.filter(F.col("t0") <= F.date_add(F.col("day"), max_lookback))

    starts = inc.groupBy(*keys, "day").agg(F.min("t0").alias("start"))
    if max_lookback is not None:
        stop = F.date_add(F.col("day"), max_lookback)
        grid_src = starts.withColumn("stop", stop)
    else:
        if keys:
            last = targets.groupBy(*keys).agg(F.max("target_day").alias("last_target"))
            grid_src = _join_keys(starts, last, keys, [], "inner")
        else:
            grid_src = starts.withColumn("last_target", targets.select(F.max("target_day")).scalar())
        grid_src = grid_src.withColumn("stop", F.col("last_target")).drop("last_target")
    grid = (
        grid_src.filter(F.col("start") <= F.col("stop"))
        .select(*keys, "day", F.explode(F.sequence("start", "stop")).alias("target_day"))
    )
    grid = _join_keys(grid, targets, keys, ["target_day"], "left_semi")

    events = inc.select(
        *keys,
        "day",
        F.col("t0").alias("target_day"),
        F.col("inc"),
        F.lit(0).alias("kind"),
    ).unionByName(
        grid.select(*keys, "day", "target_day", F.lit(None).cast(MONEY).alias("inc"), F.lit(1).alias("kind"))
    )
    w = (
        Window.partitionBy(*keys, "day")
        .orderBy("target_day", "kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.withColumn("running", F.sum("inc").over(w))
        .filter(F.col("kind") == 1)
        .select(*keys, "target_day", "day", F.col("running").cast(MONEY).alias("daily_fraud_sum"))
    )


def _stats(v, suffix: int) -> list:
    return [
        (F.sum(v.cast("double")) / F.count(v)).alias(f"rolling_mean_{suffix}"),
        F.max(v).cast(MONEY).alias(f"rolling_max_{suffix}"),
        F.min(v).cast(MONEY).alias(f"rolling_min_{suffix}"),
        F.sum(v).cast(MONEY).alias(f"rolling_sum_{suffix}"),
        F.stddev_samp(v.cast("double")).alias(f"rolling_std_{suffix}"),
        F.count(v).alias(f"_n_{suffix}"),
    ]


def known_history(
    txn: DataFrame,
    windows: Sequence[int] = (7, 14),
    lags: Sequence[int] = (1, 7, 14),
    keys: Sequence[str] = (),
    all_days: bool = True,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Rolling statistics over each window and lags of ``S``, one row per (keys..., day).

    Rolling ``w`` uses the ``S`` rows with ``1 <= t - d <= w`` (absent days are
    skipped, not zero; sample deviation, NULL for one day); ``lag_k`` is
    ``S(t, t - k)``. With ``all_days`` every target day appears and missing
    features are NULL; otherwise only days with at least one ``S`` row in the
    widest range.
    """
    keys = list(keys)
    reach = max([*windows, *lags])
    pairs = pairs if pairs is not None else pair_sums(txn, keys)
    s = as_known_daily(txn, max_lookback=reach, keys=keys, pairs=pairs).withColumn(
        "offset", F.datediff(F.col("target_day"), F.col("day"))
    )
    v = F.col("daily_fraud_sum")
    aggs = []
    for w in windows:
        aggs += _stats(F.when(F.col("offset") <= w, v), w)
    for k in lags:
        aggs.append(F.sum(F.when(F.col("offset") == k, v)).cast(MONEY).alias(f"lag_{k}"))
    feats = s.groupBy(*keys, "target_day").agg(*aggs)
    if all_days:
        days = pairs.select(*keys, F.col("day").alias("target_day")).distinct()
        feats = _join_keys(days, feats, keys, ["target_day"], "left")
    cols = []
    for w in windows:
        cols += [f"rolling_{n}_{w}" for n in ("mean", "max", "min", "sum", "std")]
    cols += [f"lag_{k}" for k in lags]
    return feats.select(*keys, F.col("target_day").alias("day"), *cols, *[f"_n_{w}" for w in windows])


def rolling_known(txn: DataFrame, window: int = 7, keys: Sequence[str] = ()) -> DataFrame:
    """The five rolling statistics of one window; a target day without any ``S`` row in range has no row."""
    h = known_history(txn, windows=(window,), lags=(), keys=keys, all_days=False)
    return h.filter(F.col(f"_n_{window}") > 0).select(
        *keys,
        F.col("day").alias("target_day"),
        *[f"rolling_{n}_{window}" for n in ("mean", "max", "min", "sum", "std")],
    )


def lag_known(txn: DataFrame, lag: int = 1, keys: Sequence[str] = ()) -> DataFrame:
    """``lag_k = S(t, t - k)`` in calendar days; no row when that pair is absent."""
    keys = list(keys)
    s = as_known_daily(txn, max_lookback=lag, keys=keys)
    return s.filter(F.datediff("target_day", "day") == lag).select(
        *keys, "target_day", F.col("daily_fraud_sum").alias(f"lag_{lag}")
    )


KNOWN_FEATURES = [
    "rolling_mean_7",
    "rolling_max_7",
    "rolling_min_7",
    "rolling_sum_7",
    "rolling_std_7",
    "rolling_mean_14",
    "rolling_max_14",
    "rolling_min_14",
    "rolling_sum_14",
    "rolling_std_14",
    "lag_1",
    "lag_7",
    "lag_14",
]


def known_history_features(txn: DataFrame) -> DataFrame:
    """All thirteen as-known features for every target day, NULL where absent."""
    return known_history(txn).select("day", *KNOWN_FEATURES)


def daily_fraud_known_week(txn: DataFrame) -> DataFrame:
    """Per day: the accepted fraud amount and ``sum of S(t, d)`` over the previous seven days."""
    pairs = pair_sums(txn)
    daily = pairs.groupBy("day").agg(F.sum("inc").cast(MONEY).alias("fraud_amount_accepted"))
    week = known_history(txn, windows=(7,), lags=(), all_days=False, pairs=pairs).select(
        "day", F.col("rolling_sum_7").alias("known_sum_7")
    )
    return daily.join(week, "day", "left")
