"""Readings of fitted forests, against brute-force versions on small ones."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dualclock.operators.model import fit_forest, predict, with_vector
from dualclock.operators.trees import cut_predictions, explain_forest, forest_nodes, leaf_intervals
from dualclock.plans import forest_jobs, jobs

FEATURES = ["a", "b", "c", "d"]
SETTING = {"num_trees": 25, "max_depth": 6, "min_split": 2, "min_leaf": 2, "max_features": "log2"}


@pytest.fixture(scope="module")
def fitted(spark):
    rng = random.Random(3)
    rows = []
    for i in range(150):
        x = [rng.choice([0.0, 1.0, 2.0]), rng.random(), rng.random(), 7.0]
        rows.append((dt.date(2024, 1, 1) + dt.timedelta(days=i), x, 50 * x[0] * x[1] + 10 * x[2]))
    train = spark.createDataFrame(rows, "day date, features array<double>, label double")
    return fit_forest(train, SETTING), train, train.where(F.dayofmonth("day") < 6)


def known_value(tree, at, x, known):
    """The tree's prediction when only some features are known."""
    node = tree[at]
    if node.left < 0:
        return node.value
    if node.feature in known:
        return known_value(tree, node.left if x[node.feature] <= node.threshold else node.right, x, known)
    left, right = tree[node.left], tree[node.right]
    return sum(child.rows * known_value(tree, child.node, x, known) for child in (left, right)) / (left.rows + right.rows)


def test_contributions_equal_the_average_over_all_orders(spark, fitted):
    model, _, test = fitted
    nodes = forest_nodes(model)
    trees = {}
    for node in nodes.collect():
        trees.setdefault(node.tree, {})[node.node] = node
    found = {}
    for r in explain_forest(nodes, test, FEATURES).collect():
        found.setdefault(r.day, {})[r.feature] = r
    predicted = {r.day: r.predicted for r in predict(model, test).collect()}
    orders = list(itertools.permutations(range(4)))
    for row in test.collect():
        x, got = row.features, found[row.day]
        value = {s: np.mean([known_value(t, 0, x, s) for t in trees.values()]) for n in range(5) for s in map(frozenset, itertools.combinations(range(4), n))}
        for j, name in enumerate(FEATURES):
            want = np.mean([value[frozenset(o[: o.index(j) + 1])] - value[frozenset(o[: o.index(j)])] for o in orders])
            assert got[name].contribution == pytest.approx(want, abs=1e-9) and got[name].feature_value == x[j]
        assert got["a"].base_value == pytest.approx(value[frozenset()])
        assert got["a"].base_value + sum(r.contribution for r in got.values()) == pytest.approx(predicted[row.day])
        assert got["d"].contribution == 0


def test_whole_trees_predict_as_the_forest(fitted):
    """Uncut trees give the forest's own predictions, trees cut at the root the mean of their rows."""
    model, _, test = fitted
    rows = test.collect()
    nodes = forest_nodes(model)
    sums = {n: total for _, n, total in cut_predictions(nodes.withColumn("fit", F.lit(0)), [np.array([r.features for r in rows])], [(20, 2), (0, 2)], [10, 25])}
    predicted = {r.day: r.predicted for r in predict(model, test).collect()}
    assert sums[25][0] / 25 == pytest.approx([predicted[r.day] for r in rows])
    roots = [r.value for r in nodes.where("node = 0").orderBy("tree").collect()]
    assert sums[10][1] == pytest.approx([sum(roots[:10])] * len(rows))


def test_intervals_equal_the_definition(spark, fitted):
    model, train, test = fitted
    days, asked = train.collect(), test.collect()
    leaf = {r.day: list(r.leaves) for r in model.copy().setLeafCol("leaves").transform(with_vector(train)).collect()}
    got = {r.day: r for r in leaf_intervals(model, train.union(train), test).collect()}
    for row in asked:
        weights = dict.fromkeys((d.day for d in days), 0.0)
        for tree, place in enumerate(leaf[row.day]):
            same = [d for d in weights if leaf[d][tree] == place]
            for d in same:
                weights[d] += 1 / len(same) / 25
        for level, name in ((0.1, "lower"), (0.5, "median"), (0.9, "upper")):
            labels = sorted(d.label for d in days)
            want = next(v for v in labels if sum(weights[d.day] for d in days if d.label <= v) >= level - 1e-9)
            assert math.isclose(got[row.day][name], want)
        assert got[row.day].actual == row.label


def test_jobs(spark, data_root):
    """One search serves both jobs; contributions add up to the forecast, and the ranges cover most days."""
    folder = f"{data_root}/sf0.1"
    search = jobs.forest_search(spark, folder)
    assert search[1].count() == 32 and search[1].where("is_best = 1").count() == 1
    found = forest_jobs.forecast_explanations_job(spark, folder, search)
    sums = found.groupBy("day").agg((F.sum("contribution") + F.first("base_value")).alias("total"), F.count("*").alias("n"))
    both = jobs.forest_fit_predict_job(spark, folder, search).join(sums, "day").collect()
    assert len(both) > 100 and all(r.n == 48 and r.total == pytest.approx(r.predicted, rel=1e-6, abs=1e-6) for r in both)
    ranges = forest_jobs.forecast_intervals_job(spark, folder, search).collect()
    assert all(r.lower <= r.median <= r.upper for r in ranges)
    assert sum(r.lower <= r.actual <= r.upper for r in ranges) >= 0.7 * len(ranges)
