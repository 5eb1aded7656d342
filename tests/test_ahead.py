"""Forecasts of days to come use nothing that was not known, and beat repeating the week before."""

from __future__ import annotations

import datetime as dt

from pyspark import TaskContext
from pyspark.sql import functions as F

from dualclock.functions.labels import with_targets
from dualclock.operators.ahead import forecast_ahead, in_one_order
from dualclock.plans import forest_jobs
from dualclock.sources.tables import load_transactions


def test_forecasts_beat_the_week_before(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = forest_jobs.forecast_ahead_job(spark, folder)
    assert found.count() > 100
    assert found.where("predicted IS NULL OR predicted < 0").isEmpty()
    txn = with_targets(load_transactions(spark, f"{folder}/card_txn_hist.parquet", f"{folder}/card_txn_recent.parquet"))
    day = F.to_date("transaction_datetime")
    sums = txn.groupBy(day.alias("source"), F.to_date("fraud_classification_datetime").alias("known")).agg(F.sum("fraud_amount_accepted").cast("double").alias("y"))
    week = found.withColumn("source", F.date_sub("origin", 7 - F.pmod(F.col("horizon") - 1, F.lit(7))))
    naive = week.join(sums, "source", "left").groupBy("origin", "day", "actual", "predicted").agg(F.coalesce(F.sum(F.when(F.col("known") <= F.col("origin"), F.col("y"))), F.lit(0.0)).alias("naive"))
    errors = naive.agg(F.avg((F.col("predicted") - F.col("actual")) ** 2).alias("ours"), F.avg((F.col("naive") - F.col("actual")) ** 2).alias("naive")).first()
    assert errors.ours < errors.naive


def test_what_is_unknown_changes_nothing(spark, data_root):
    """Drop later payments, and labels that came after the origin."""
    folder, origin = f"{data_root}/sf0.001", dt.date(2025, 2, 1)
    txn = load_transactions(spark, f"{folder}/card_txn_hist.parquet", f"{folder}/card_txn_recent.parquet")
    late = F.to_date("fraud_classification_datetime") > F.lit(origin)
    known = txn.where(F.to_date("transaction_datetime") < F.lit(origin)).withColumns({"fraud_sp": F.when(late, F.lit(-1.0)).otherwise(F.col("fraud_sp")), "fraud_classification_datetime": F.when(~late, F.col("fraud_classification_datetime"))})
    one, two = (sorted(map(tuple, forecast_ahead(t, [origin]).collect())) for t in (txn, known.repartition(5)))
    assert one == two and len(one) == 30


def test_without_payments(spark, data_root):
    txn = spark.read.parquet(f"{data_root}/sf0.001/card_txn_hist.parquet").where("false")
    assert forecast_ahead(txn, [dt.date(2025, 1, 1)]).where("predicted != 0").isEmpty()


def test_rows_to_learn_from_are_made_in_tasks_of_their_own(spark):
    """One task that makes all partitions itself would hold the sorters of all of them at once."""
    task = F.udf(lambda i: TaskContext.get().taskAttemptId(), "long")
    found = in_one_order(spark.range(40, numPartitions=4).select((-F.col("id")).alias("n"), task("id").alias("task")), "n")
    assert found.rdd.getNumPartitions() == 1
    rows = found.collect()
    assert [r.n for r in rows] == list(range(-39, 1)) and len({r.task for r in rows}) == 4
