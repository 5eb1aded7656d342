"""The whole forecast flow on a small folder: every table that it stores, and what ties them together."""

from __future__ import annotations

import math

from pyspark.ml.regression import RandomForestRegressionModel

from dualclock.plans.daily_table import SCORED_FEATURES, daily_feature_table, load_inputs
from dualclock.plans.forecast import fraud_forecast
from dualclock.sources.tables import TXN_SCHEMA, load_card_status, read_checked, table_path

GRID = {"num_trees": (4,), "max_depth": (4,), "min_split": (2, 5), "min_leaf": (1,), "max_features": ("sqrt",)}


def test_flow_stores_consistent_tables(spark, data_root, tmp_path):
    folder, out = f"{data_root}/sf0.001", str(tmp_path / "flow")
    txn = [read_checked(spark, table_path(folder, name), TXN_SCHEMA) for name in ("card_txn_hist", "card_txn_recent")]
    log = load_card_status(spark, table_path(folder, "card_status_hist"), table_path(folder, "card_status_recent"))
    result = fraud_forecast(*txn, log, out, grid=GRID)

    daily = spark.read.parquet(f"{out}/daily_features")
    expected = daily_feature_table(load_inputs(spark, folder))
    assert daily.columns == expected.columns
    key = [c for c in daily.columns if dict(daily.dtypes)[c] != "double"]
    assert daily.select(key).exceptAll(expected.select(key)).isEmpty() and daily.count() == expected.count()

    scores = spark.read.parquet(f"{out}/feature_scores")
    assert {r["feature"] for r in scores.collect()} == set(SCORED_FEATURES)
    search = spark.read.parquet(f"{out}/grid_search")
    assert search.count() == 2 and search.where("is_best = 1").count() == 1

    predictions = spark.read.parquet(f"{out}/predictions")
    assert predictions.count() == predictions.select("day").distinct().count() > 0
    assert RandomForestRegressionModel.load(f"{out}/model").getNumTrees == 4

    errors = [abs(r["actual"] - r["predicted"]) for r in predictions.orderBy("day").collect()]
    for row in spark.read.parquet(f"{out}/metrics").collect():
        assert math.isclose(row["mae"], sum(errors[: row["horizon"]]) / row["horizon"], rel_tol=1e-9)
    assert result.metrics.count() == 3
