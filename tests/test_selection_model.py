"""Feature scores find a planted signal; the forest beats a constant forecast on planted data."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from dualclock.operators.model import best_setting, cut_back, fit_forest, grid_search, predict
from dualclock.operators.selection import ksg_mi, mutual_information, top_features


def _brute_mi(x, y, k=3):
    n = len(x)
    total = 0.0
    for i in range(n):
        d = sorted(max(abs(x[i] - x[j]), abs(y[i] - y[j])) for j in range(n) if j != i)
        eps = d[k - 1]
        nx = sum(1 for j in range(n) if j != i and abs(x[i] - x[j]) < eps)
        ny = sum(1 for j in range(n) if j != i and abs(y[i] - y[j]) < eps)
        total += sum(1.0 / m for m in range(1, nx + 1)) + sum(1.0 / m for m in range(1, ny + 1))
    def h(m):
        return sum(1.0 / j for j in range(1, m + 1))

    return max(0.0, h(n - 1) + h(k - 1) - total / n)


def test_ksg_matches_brute_force():
    rng = np.random.default_rng(1)
    x = rng.normal(size=120)
    y = x + 0.5 * rng.normal(size=120)
    assert math.isclose(ksg_mi(x, y, block=17), _brute_mi(list(x), list(y)), rel_tol=1e-9)


def test_planted_feature_ranks_first(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        signal = rng.gauss(0, 1)
        rows.append((dt.date(2024, 1, 1) + dt.timedelta(days=i), signal, rng.gauss(0, 1), 3 * signal + rng.gauss(0, 0.3)))
    df = spark.createDataFrame(rows, "day date, planted double, noise double, y double")
    scores = {r["feature"]: r["mi_score"] for r in mutual_information(df, ["planted", "noise"], "y").collect()}
    assert scores["planted"] > 1.0 and scores["noise"] < 0.1
    top = top_features(mutual_information(df, ["planted", "noise"], "y"), k=1).collect()
    assert [r["feature"] for r in top] == ["planted"]


def test_forest_beats_constant_forecast(spark):
    rng = random.Random(9)
    rows = []
    for i in range(240):
        a, b = rng.uniform(0, 10), rng.uniform(0, 10)
        rows.append((dt.date(2024, 1, 1) + dt.timedelta(days=i), [a, b, rng.uniform(0, 1)], 100 * a + rng.gauss(0, 5)))
    df = spark.createDataFrame(rows, "day date, features array<double>, label double")
    train = df.filter(F.col("day") < dt.date(2024, 7, 1)).withColumn("fold", F.pmod(F.dayofyear("day"), F.lit(3)))
    test = df.filter(F.col("day") >= dt.date(2024, 7, 1))
    grid = {"num_trees": (10,), "max_depth": (4,), "min_split": (2, 5), "min_leaf": (1,), "max_features": ("sqrt",)}
    res = grid_search(train, grid=grid)
    assert res.count() == 2 and res.filter("is_best = 1").count() == 1
    model = fit_forest(train, best_setting(res))
    pred = predict(model, test)
    mae = pred.select(F.avg(F.abs(F.col("actual") - F.col("predicted")))).first()[0]
    mean_label = train.select(F.avg("label")).first()[0]
    base = pred.select(F.avg(F.abs(F.col("actual") - F.lit(mean_label)))).first()[0]
    assert mae < 0.5 * base
    lo, hi = train.select(F.min("label"), F.max("label")).first()
    assert all(lo <= r["predicted"] <= hi for r in pred.collect())


def test_constant_and_tied_columns_tell_nothing(spark):
    """With most target values zero, neither a constant nor an unrelated, mostly zero column scores."""
    start = dt.date(2023, 6, 1)
    rng = np.random.default_rng(1)
    rows = [(start + dt.timedelta(days=i), 5.0, float(rng.random() < 0.05), float(rng.random() < 0.1) * (1 + i)) for i in range(570)]
    table = spark.createDataFrame(rows, "day date, constant double, rare double, y double")
    scores = mutual_information(table, ["constant", "rare"], "y").collect()
    assert all(r.mi_score < 0.05 for r in scores)


def test_forests_differ_by_the_rows_that_a_split_needs(spark):
    """Noise on single rows is learned by small nodes only, so both the trees and the scores depend on min_split."""
    rng = random.Random(2)
    rows = [([rng.random(), rng.random()], rng.gauss(0, 10), i % 3) for i in range(90)]
    train = spark.createDataFrame(rows, "features array<double>, label double, fold int")
    grid = {"num_trees": (5,), "max_depth": (10,), "min_split": (2, 5), "min_leaf": (1,), "max_features": ("sqrt",)}
    scores = {r["min_split"]: r["mean_cv_mae"] for r in grid_search(train, grid=grid).collect()}
    assert scores[2] != scores[5]

    setting = {"num_trees": 5, "max_depth": 10, "min_split": 2, "min_leaf": 1, "max_features": "sqrt"}
    full = fit_forest(train, setting)
    cut = cut_back(full, [5])[5]
    assert cut.totalNumNodes < full.totalNumNodes
    assert cut.totalNumNodes == fit_forest(train, setting | {"min_split": 5}).totalNumNodes
    assert cut_back(full, [10**6])[10**6].totalNumNodes == 5  # every tree is one leaf
