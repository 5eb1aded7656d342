"""Jobs that look into the fitted forest: why it forecasts what it does, and how sure it can be."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dualclock.operators.ahead import forecast_ahead
from dualclock.operators.model import MODEL_FEATURES, best_setting, fit_forest, save_model
from dualclock.operators.trees import explain_forest, forest_nodes, leaf_intervals
from dualclock.plans.daily_table import corrected_days, load_inputs, test_labels
from dualclock.plans.jobs import forest_search
from dualclock.session import output_dir
from dualclock.sources.tables import write_table

MONTH_STARTS_2025 = [dt.date(2025, month, 1) for month in range(1, 5)]


def _fitted(spark: SparkSession, folder: str, search: tuple[DataFrame, DataFrame] | None) -> tuple[RandomForestRegressionModel, DataFrame, DataFrame]:
    """The best forest of the search, refitted, with the training and test rows."""
    rows, results = search or forest_search(spark, folder)
    train, test = (rows.where(F.col("split") == split) for split in ("train", "test"))
    model = fit_forest(train, best_setting(results))
    save_model(model, output_dir(spark, "forest_model"))
    return model, train, test


def forecast_explanations_job(spark: SparkSession, folder: str, search: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """What each feature adds to every test-day forecast; writes a ranking of the features by their mean absolute contribution."""
    model, _, test = _fitted(spark, folder, search)
    found = explain_forest(forest_nodes(model), test, MODEL_FEATURES)
    found = spark.read.parquet(write_table(found, output_dir(spark, "explanations")))
    ranking = found.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    write_table(ranking.orderBy(F.desc("mean_abs_contribution"), "feature"), output_dir(spark, "feature_ranking"))
    return found


def forecast_intervals_job(spark: SparkSession, folder: str, search: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The range that each test day's fraud should fall into four times out of five; writes how often it does."""
    model, train, test = _fitted(spark, folder, search)
    found = spark.read.parquet(write_table(leaf_intervals(model, train, test), output_dir(spark, "intervals")))
    inside = F.col("actual").between(F.col("lower"), F.col("upper")).cast("double")
    write_table(found.agg(F.count("*").alias("days"), F.avg(inside).alias("share_inside")), output_dir(spark, "interval_coverage"))
    return found


def forecast_ahead_job(spark: SparkSession, folder: str, origins: Sequence[dt.date] = MONTH_STARTS_2025) -> DataFrame:
    """The next 30 days as forecast at each origin, beside the test labels; writes the error over the first 1, 7 and 30 days."""
    inputs = load_inputs(spark, folder)
    actual = test_labels(corrected_days(inputs))
    found = forecast_ahead(inputs.txn, origins).join(actual, "day").select("origin", "day", "horizon", "actual", "predicted")
    found = spark.read.parquet(write_table(found, output_dir(spark, "forecast_ahead")))
    error = F.abs(F.col("actual") - F.col("predicted"))
    write_table(found.groupBy("origin").agg(*[F.avg(F.when(F.col("horizon") <= n, error)).alias(f"mae_{n}") for n in (1, 7, 30)]), output_dir(spark, "forecast_ahead_errors"))
    return found
