"""What was known about fraud at earlier dates, and how long labels take when the slow ones are still missing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dualclock.functions.labels import with_targets
from dualclock.functions.numeric import wall_epoch_seconds
from dualclock.operators.maturity import DEFAULT_AS_OF, label_curve
from dualclock.session import materialize


def replay_correction(txn: DataFrame, checkpoints: Sequence[dt.date], lookback: int = 30) -> DataFrame:
    """The late-label correction as it would have been at each checkpoint, beside what finally became known.

    At a checkpoint only payments made before it exist, and only labels that had arrived by that date are known. Returns one row
    for each checkpoint and each of the ``lookback`` days before it that has payments: checkpoint, day, age, known_amount,
    correction_factor, estimated_amount and final_amount. The factor comes from the labelling curve of the checkpoint, at the
    nearest delay that is no larger than the age; it is null where there is none.

    The payments are read once, into sums by payment day, label day and delay. All checkpoints are taken from these sums, so
    their number adds no pass over the payments.
    """
    rows = with_targets(txn).select(
        F.to_date("transaction_datetime").alias("day"),
        F.when(F.col("fraud_label") == 1, F.to_date("fraud_classification_datetime")).alias("known_day"),
        F.when(
            F.col("fraud_label") == 1,
            F.floor((wall_epoch_seconds(F.col("fraud_classification_datetime")) - wall_epoch_seconds(F.col("transaction_datetime"))) / 86400),
        ).alias("delay_days"),
        F.col("fraud_amount_accepted").alias("y"),
    )
    sums = materialize(rows.groupBy("day", "known_day", "delay_days").agg(F.sum("y").cast("decimal(28,2)").alias("y"), F.count("*").alias("n")))

    dates = F.array(*[F.lit(c) for c in checkpoints]).cast("array<date>")
    known = sums.select("*", F.explode(F.filter(dates, lambda c: (c > F.col("day")) & (c >= F.col("known_day")))).alias("checkpoint"))
    curve = label_curve(known.groupBy("checkpoint", "delay_days").agg(F.sum("n").alias("labelled_count")), keys=["checkpoint"])
    following = F.lead("delay_days").over(Window.partitionBy("checkpoint").orderBy("delay_days"))
    last = F.coalesce(F.col("next") - 1, F.greatest("delay_days", F.lit(lookback)))
    curve = curve.withColumn("next", following).select("checkpoint", F.explode(F.sequence("delay_days", last)).alias("age"), (F.col("pct_labelled") / 100).alias("correction_factor"))

    days = sums.groupBy("day").agg(F.sum("y").cast("decimal(28,2)").alias("final_amount"))
    within = F.filter(dates, lambda c: F.datediff(c, F.col("day")).between(1, lookback))
    days = days.select("day", "final_amount", F.explode(within).alias("checkpoint")).withColumn("age", F.datediff("checkpoint", "day"))
    amounts = known.groupBy("checkpoint", "day").agg(F.sum("y").alias("known_amount"))
    found = days.join(amounts, ["checkpoint", "day"], "left").join(curve, ["checkpoint", "age"], "left")
    amount = F.coalesce("known_amount", F.lit(0)).cast("decimal(28,2)")
    return found.select(
        "checkpoint",
        "day",
        "age",
        amount.alias("known_amount"),
        "correction_factor",
        (amount.cast("double") / F.col("correction_factor")).alias("estimated_amount"),
        "final_amount",
    )


def correction_errors(replay: DataFrame) -> DataFrame:
    """Mean absolute error by age of the day, with and without the correction; a missing estimate counts as the known amount."""
    final, known = F.col("final_amount").cast("double"), F.col("known_amount").cast("double")
    return replay.groupBy("age").agg(
        F.count("*").alias("days"),
        F.avg(F.abs(F.coalesce("estimated_amount", known) - final)).alias("mae_corrected"),
        F.avg(F.abs(known - final)).alias("mae_uncorrected"),
    )


def label_delay_distribution(txn: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Share of fraud labelled within each delay, estimated from labels that could have been seen by ``as_of``.

    Recent fraud can only show short delays, which makes labelling look faster than it is. The product-limit estimate in reverse
    time compares the labels of each delay only with payments old enough to have shown it. Returns delay_days, labelled, at_risk
    and pct_labelled. There are at most as many rows as days, so the running sums and products are small.
    """
    day, known = F.to_date("transaction_datetime"), F.to_date("fraud_classification_datetime")
    fraud = with_targets(txn).where((F.col("fraud_label") == 1) & (day < F.lit(as_of)) & (known < F.lit(as_of)))
    delay, window = F.greatest(F.lit(0), F.datediff(known, day)), F.datediff(F.lit(as_of), day) - 1
    counts = materialize(fraud.groupBy(delay.alias("delay_days"), window.alias("window")).agg(F.count("*").alias("n")))
    # A payment is at risk from its delay up to its window.
    ends = counts.select((F.col("window") + 1).alias("delay_days"), (-F.col("n")).alias("change"), F.lit(0).alias("labelled"))
    changes = counts.select("delay_days", F.col("n").alias("change"), F.col("n").alias("labelled")).union(ends)
    changes = changes.groupBy("delay_days").agg(F.sum("change").alias("change"), F.sum("labelled").alias("labelled"))
    at_risk = F.sum("change").over(Window.orderBy("delay_days"))
    found = changes.withColumn("at_risk", at_risk).where("labelled > 0")
    later = Window.orderBy(F.desc("delay_days")).rowsBetween(Window.unboundedPreceding, -1)
    share = F.coalesce(F.product(1 - F.col("labelled") / F.col("at_risk")).over(later), F.lit(1.0))
    return found.select("delay_days", "labelled", "at_risk", (100 * share).alias("pct_labelled"))
