"""What a fitted forest holds: predictions of smaller forests, contributions of features, and ranges from its leaves.

A forest is read as a table of nodes. Its size is bounded by the settings and the training days, so blocks of trees are handed to
tasks, each with the few design rows (one per day) that are asked about.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dualclock.session import output_dir, ship_package

#: Trees that one task takes at a time.
_BLOCK = 20


def forest_nodes(model: RandomForestRegressionModel) -> DataFrame:
    """Every node of every tree: its prediction, the training rows that reached it (bootstrap repeats counted), its split."""
    path = output_dir(SparkSession.active(), "forest")
    model.write().save(path)
    node = F.col("nodeData")
    return SparkSession.active().read.parquet(f"{path}/data").select(
        F.col("treeID").cast("int").alias("tree"),
        node["id"].alias("node"),
        node["prediction"].alias("value"),
        node["rawCount"].alias("rows"),
        node["leftChild"].alias("left"),
        node["rightChild"].alias("right"),
        node["split"]["featureIndex"].alias("feature"),
        F.get(node["split"]["leftCategoriesOrThreshold"], 0).alias("threshold"),
    )


def _trees(nodes: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The nodes of each tree, where a node's place is its number; leaves have no left child."""
    for _, tree in nodes.groupby("tree"):
        yield tree.sort_values("node")


def cut_predictions(nodes: DataFrame, rows: Sequence[np.ndarray], cuts: Sequence[tuple[int, int]], sizes: Sequence[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Summed predictions of the first ``n`` trees of several forests, for each n in ``sizes`` and each cut of the trees.

    ``nodes`` has the forests' nodes with their number in ``fit``; ``rows`` has the design rows for each. A cut is the deepest
    level and the fewest rows with which a node may still split. Yields fit, n and an array of cuts by rows.
    """
    ship_package(nodes.sparkSession)
    edges = sorted(sizes)

    def walk(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        x = rows[key[0]]
        total = np.zeros((len(cuts), len(x)))
        for tree in _trees(block):
            value, count, left, right, feature, threshold = (tree[c].to_numpy() for c in ("value", "rows", "left", "right", "feature", "threshold"))
            at, level, every = np.zeros(len(x), np.int64), 0, np.arange(len(x))
            reached = np.zeros((len(cuts), len(x)), np.int64)
            going = np.ones((len(cuts), len(x)), bool)
            while going.any():
                for k, (deepest, fewest) in enumerate(cuts):
                    reached[k, going[k]] = at[going[k]]
                    going[k] &= (left[at] >= 0) & (count[at] >= fewest) & (level < deepest)
                inner = left[at] >= 0
                lower = x[every, np.maximum(feature[at], 0)] <= threshold[at]
                at, level = np.where(inner, np.where(lower, left[at], right[at]), at), level + 1
            total += value[reached]
        return pd.DataFrame({"fit": key[0], "part": key[1], "total": [total.ravel()]})

    part = F.lit(sum((F.col("tree") >= edge).cast("int") for edge in edges)).alias("part")
    blocks = nodes.select("*", part).where(F.col("part") < len(edges)).groupBy("fit", "part", F.floor(F.col("tree") / _BLOCK).alias("block"))
    found = blocks.applyInPandas(walk, "fit int, part int, total array<double>").toPandas()
    for fit, parts in found.groupby("fit"):
        for part_number, size in enumerate(edges):
            yield int(fit), size, np.sum(np.stack(parts.loc[parts["part"] <= part_number, "total"]), 0).reshape(len(cuts), -1)


def _leaves(tree: pd.DataFrame) -> Iterator[tuple[float, dict[int, tuple[float, float, float]]]]:
    """Value of every leaf, and for each feature split on above it the range that leads there and the share of rows that took it."""
    value, count, left, right, feature, threshold = (tree[c].tolist() for c in ("value", "rows", "left", "right", "feature", "threshold"))
    open_nodes = [(0, {})]
    while open_nodes:
        at, path = open_nodes.pop()
        if left[at] < 0:
            yield value[at], path
            continue
        low, high, share = path.get(feature[at], (-np.inf, np.inf, 1.0))
        both = count[left[at]] + count[right[at]]
        for child, bounds in ((left[at], (low, min(high, threshold[at]))), (right[at], (max(low, threshold[at]), high))):
            open_nodes.append((child, path | {feature[at]: (*bounds, share * count[child] / both)}))


def tree_contributions(tree: pd.DataFrame, x: np.ndarray) -> tuple[float, np.ndarray]:
    """Value without any feature known, and the Shapley value of every feature for every row of ``x``, for one tree.

    What a leaf adds to the prediction is a product with one factor for each feature on its path: whether the row lies in the
    leaf's range if the feature is known, else the share of training rows that did. The Shapley value of a product is the
    integral, over the chance u that each other feature is known, of the mixed factors; they form a polynomial in u, for which
    Gauss-Legendre points give the exact integral.
    """
    base, found = 0.0, np.zeros(x.shape)
    for value, path in _leaves(tree):
        if value == 0:
            continue
        features = list(path)
        low, high, share = np.array(list(path.values())).reshape(-1, 3).T
        base += value * share.prod()
        inside = ((x[:, features] > low) & (x[:, features] <= high)).astype(float)
        points, weights = np.polynomial.legendre.leggauss(len(features) // 2 + 1)
        u = (points + 1) / 2
        mixed = inside[:, :, None] * u + (share[:, None] * (1 - u))[None]
        found[:, features] += value * (inside - share) * ((mixed.prod(1)[:, None] / mixed) @ (weights / 2))
    return base, found


def explain_forest(nodes: DataFrame, rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """How much each feature adds to or takes from the forest's prediction for each day.

    ``rows`` has day and features, one row per day. Returns day, feature, feature_value, base_value and contribution; a day's
    base and contributions add up to its prediction.
    """
    ship_package(nodes.sparkSession)
    asked = rows.select("day", "features").toPandas()
    x = np.stack(asked["features"]) if len(asked) else np.empty((0, len(features)))

    def explain(block: pd.DataFrame) -> pd.DataFrame:
        parts = [tree_contributions(tree, x) for tree in _trees(block)]
        base, found = sum(p[0] for p in parts), sum(p[1] for p in parts)
        row, column = np.indices(x.shape).reshape(2, -1)
        return pd.DataFrame({"row": row, "column": column, "trees": len(parts), "base": base, "found": found.ravel()})

    blocks = nodes.groupBy(F.floor(F.col("tree") / _BLOCK)).applyInPandas(explain, "row int, column int, trees long, base double, found double")
    trees = F.sum("trees")
    means = blocks.groupBy("row", "column").agg((F.sum("base") / trees).alias("base_value"), (F.sum("found") / trees).alias("contribution"))
    days = nodes.sparkSession.createDataFrame([(i, d) for i, d in enumerate(asked["day"])], "row int, day date")
    values = days.join(rows, "day").select("row", "day", F.posexplode("features").alias("column", "feature_value"))
    name = F.get(F.array(*map(F.lit, features)), F.col("column")).alias("feature")
    return values.join(means, ["row", "column"]).select("day", name, "feature_value", "base_value", "contribution")


def leaf_intervals(model: RandomForestRegressionModel, train: DataFrame, test: DataFrame, levels: Sequence[float] = (0.1, 0.5, 0.9)) -> DataFrame:
    """Quantiles of the training labels that share leaves with each test day: day, actual, lower, median, upper.

    Both tables have day, features and label. In every tree the training days in the leaf of a test day share a weight of one; a
    day counts once, however often it is repeated. A quantile is the smallest label up to which the mean weights reach the level.
    """
    model = model.copy().setLeafCol("leaves")

    def leaves(rows: DataFrame) -> DataFrame:
        found = model.transform(rows.withColumn("vec", array_to_vector("features")))
        return found.select("day", "label", F.posexplode(vector_to_array("leaves")).alias("tree", "leaf"))

    trained = leaves(train.groupBy("day").agg(F.min("features").alias("features"), F.min("label").alias("label")))
    sizes = trained.groupBy("tree", "leaf").agg((1 / F.count("*") / model.getNumTrees).alias("weight"))
    trained = trained.join(sizes, ["tree", "leaf"]).select("tree", "leaf", F.col("label").alias("value"), "weight")
    weights = leaves(test).withColumnRenamed("label", "actual").join(trained, ["tree", "leaf"]).groupBy("day", "actual", "value").agg(F.sum("weight").alias("weight"))
    reached = weights.withColumn("reached", F.sum("weight").over(Window.partitionBy("day").orderBy("value")))
    names = ("lower", "median", "upper")
    return reached.groupBy("day", "actual").agg(*[F.min(F.when(F.col("reached") >= q - 1e-9, F.col("value"))).alias(n) for n, q in zip(names, levels, strict=True)])
