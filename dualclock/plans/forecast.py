"""The whole fraud-loss flow over DataFrames, for callers that bring their own tables.

transactions and card log -> daily feature table -> label correction ->
feature scores -> grid-searched random forest -> test predictions -> metrics.
Every intermediate table is written below ``out_dir`` (a shared folder), and
the daily table is materialized once and reused by every later step.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dualclock.functions.labels import with_targets
from dualclock.operators.maturity import DEFAULT_AS_OF
from dualclock.operators.metrics import horizon_metrics
from dualclock.operators.model import GRID, best_setting, fit_forest, grid_search, predict, save_model
from dualclock.operators.sampling import TEST_RANGE, TRAIN_RANGE, time_split
from dualclock.operators.selection import mutual_information, top_features
from dualclock.plans.daily_table import (
    SCORED_FEATURES,
    Inputs,
    corrected_days,
    daily_feature_table,
    daily_raw,
    feature_vectors,
    filled_features,
)
from dualclock.session import materialize
from dualclock.sources.tables import align_columns, union_periods, write_table


@dataclass
class Forecast:
    """Results of one run of the flow; every DataFrame is read back from where it was written."""

    daily: DataFrame
    scores: DataFrame
    top_scores: DataFrame
    search: DataFrame
    model: RandomForestRegressionModel
    predictions: DataFrame
    metrics: DataFrame


def fraud_forecast(
    train_txn: DataFrame,
    recent_txn: DataFrame,
    card_log: DataFrame,
    out_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    threshold: float = 100000.0,
    copies: int = 5,
    grid: dict = GRID,
    train=TRAIN_RANGE,
    test=TEST_RANGE,
) -> Forecast:
    """Run the flow on a training extract, a later extract and a card-status log."""
    spark = train_txn.sparkSession
    txn = with_targets(union_periods(train_txn, align_columns(recent_txn, train_txn)))
    inp = Inputs(txn, card_log, train_txn)

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_table(df, f"{out_dir.rstrip('/')}/{name}"))

    raw = materialize(daily_raw(inp))
    filled = materialize(filled_features(raw))
    corrected = materialize(corrected_days(inp, as_of=as_of))
    daily = stored(daily_feature_table(inp, as_of, raw=raw), "daily_features")
    scores = stored(mutual_information(time_split(filled, train, test).filter(F.col("split") == "train"), SCORED_FEATURES, "fraud_amount_accepted"), "feature_scores")
    rows = materialize(feature_vectors(filled, corrected, threshold, copies, train, test, with_folds=True))
    search = stored(grid_search(rows.filter(F.col("split") == "train"), grid=grid), "grid_search")
    model = fit_forest(rows.filter(F.col("split") == "train"), best_setting(search))
    save_model(model, f"{out_dir.rstrip('/')}/model")
    predictions = stored(predict(model, rows.filter(F.col("split") == "test")), "predictions")
    metrics = stored(horizon_metrics(predictions), "metrics")
    return Forecast(daily, scores, top_features(scores), search, model, predictions, metrics)
