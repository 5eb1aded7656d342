"""Forecast days whose own payments are still to come, from what is known when the forecast is made.

The forecast learns from earlier dates at which it could have been made: what was known at each of them, and the fraud that
followed as it is known now. The late-label correction is replayed for all these dates in one pass over the payments.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dualclock.operators.label_replay import replay_correction
from dualclock.operators.model import SEED
from dualclock.session import materialize

#: Days between two dates that a forecast learns from, and how many of them.
STEP, SNAPSHOTS = 14, 26

#: Days over which the recent level is taken.
SPANS = (7, 28, 56)


def snapshots_before(origin: dt.date) -> list[dt.date]:
    return [origin - dt.timedelta(days=STEP * k) for k in range(1, SNAPSHOTS + 1)]


def in_one_order(rows: DataFrame, *columns: str) -> DataFrame:
    """A few rows in one sorted partition. They are moved there, so that whatever makes them still runs in tasks of its own."""
    return rows.repartition(1).sortWithinPartitions(*columns)


def forecast_ahead(txn: DataFrame, origins: Sequence[dt.date], days: int = 30) -> DataFrame:
    """Fraud amount of each of the ``days`` days from every origin on: origin, day, horizon and predicted (never negative).

    Only payments made before the origin and labels that had arrived by then have any influence. Without earlier payments the
    forecast is 0.
    """
    dates = sorted({d for origin in origins for d in (origin, *snapshots_before(origin))})
    longest = STEP * SNAPSHOTS + max(SPANS)
    seen = replay_correction(txn, dates, lookback=longest)
    amount = F.coalesce("estimated_amount", F.col("known_amount").cast("double"))
    seen = materialize(seen.select("checkpoint", "day", "age", amount.alias("amount")))

    recent = seen.where(F.col("age") <= max(SPANS))
    levels = recent.groupBy("checkpoint").agg(*[F.coalesce(F.avg(F.when(F.col("age") <= s, F.col("amount"))), F.lit(0.0)).alias(f"mean_{s}") for s in SPANS])
    weekdays = recent.groupBy("checkpoint", F.dayofweek("day").alias("weekday")).agg(F.avg("amount").alias("same_weekday"))
    ahead = levels.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(days)))).withColumn("day", F.date_add("checkpoint", F.col("horizon") - 1))
    ahead = ahead.withColumn("weekday", F.dayofweek("day")).join(weekdays, ["checkpoint", "weekday"], "left")
    inputs = F.array(*[F.col(f"mean_{s}") for s in SPANS], F.coalesce("same_weekday", F.lit(0.0)), F.col("horizon").cast("double"), F.col("weekday").cast("double"), F.dayofmonth("day").cast("double"))
    ahead = materialize(ahead.select("checkpoint", "day", "horizon", array_to_vector(inputs).alias("inputs")))

    forest = RandomForestRegressor(featuresCol="inputs", labelCol="amount", predictionCol="predicted", numTrees=100, maxDepth=5, minInstancesPerNode=15, seed=SEED)
    found = None
    for origin in origins:
        known = seen.where(F.col("checkpoint") == F.lit(origin)).select("day", "amount")
        learned = ahead.where(F.col("checkpoint").isin(snapshots_before(origin))).join(known, "day").select("checkpoint", "day", "inputs", "amount")
        learned = materialize(in_one_order(learned, "checkpoint", "day"))  # the same rows give the same trees
        asked = ahead.where(F.col("checkpoint") == F.lit(origin))
        made = asked.withColumn("predicted", F.lit(0.0)) if learned.isEmpty() else forest.fit(learned).transform(asked)
        made = made.select(F.col("checkpoint").alias("origin"), "day", "horizon", F.greatest(F.lit(0.0), "predicted").alias("predicted"))
        found = made if found is None else found.union(made)
    return found
