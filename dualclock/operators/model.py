"""Design rows, random-forest grid search and fit/predict with MLlib.

The daily table has one row per date, so training data stays small at any
volume of transactions; MLlib still fits every tree on the cluster, and the
grid's fits run in parallel threads of one session.

MLlib has no setting for the fewest rows that a node needs to split. A forest
grown with one is the full forest with every smaller inner node made a leaf.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dualclock.operators.trees import cut_predictions, forest_nodes
from dualclock.session import output_dir

# The 48 model inputs, in the order the design vector holds them.
MODEL_FEATURES = [
    "unique_cards",
    "total_rejected",
    "total_accepted",
    "mcc_4829_count",
    "total_operation_amount",
    "total_tx",
    "remote_tx",
    "unique_merchant_card_pairs",
    "new_merchant_tx",
    "total_cancellations",
    "month_sin",
    "month_cos",
    "is_weekend",
    "number_tx_exceeded",
    "cash_withdrawal_exceeded",
    "card_number_invalid",
    "invalid_pin",
    "invalid_cvv",
    "rejected_accepted_ratio",
    "remote_ratio",
    "amount_transaction_ratio",
    "avg_transaction_per_merchant",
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
    "day_of_month_cos",
    "day_of_month_sin",
    "mcc_6051_amount",
    "mcc_4829_amount",
    "small_merchant_amount",
    "big_merchant_amount",
    "new_merchant_amount",
    "mcc_7995_amount",
    "mcc_5999_amount",
    "mcc_4722_amount",
    "penalized_total_operation_amount",
    "avg_pen_amount_per_card",
    "avg_pen_amount_norm",
]

# Search space of the forest: trees, depth, min split, min leaf, features per split.
GRID = {
    "num_trees": (100, 300),
    "max_depth": (10, 20),
    "min_split": (2, 5),
    "min_leaf": (1, 2),
    "max_features": ("sqrt", "log2"),
}

SEED = 42


def feature_array(features: Sequence[str] = MODEL_FEATURES) -> F.Column:
    """The design row as array<double>, NULLs as 0."""
    return F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features])


def grid_settings(grid: dict = GRID) -> list[dict]:
    """Every setting of the grid, in listed order (first axis slowest)."""
    names = list(grid)
    return [dict(zip(names, vals)) for vals in itertools.product(*[grid[n] for n in names])]


def _forest(setting: dict, seed: int = SEED, label: str = "label") -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol="vec",
        labelCol=label,
        numTrees=int(setting["num_trees"]),
        maxDepth=int(setting["max_depth"]),
        minInstancesPerNode=int(setting["min_leaf"]),
        featureSubsetStrategy=str(setting["max_features"]),
        maxBins=64,
        maxMemoryInMB=1024,
        cacheNodeIds=True,
        seed=seed,
    )


def with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("vec", array_to_vector(F.col("features")))


def cut_back(model: RandomForestRegressionModel, min_splits: Sequence[int]) -> dict[int, RandomForestRegressionModel]:
    """For each value, the forest whose inner nodes all hold at least so many training rows, counting bootstrap repeats.

    The model is stored with its table of nodes; smaller inner nodes lose their children there, and the forest is
    read back.
    """
    spark = SparkSession.active()
    out = {n: model for n in min_splits if n <= 2}  # a node of one row never splits
    for n in min_splits:
        if n in out:
            continue
        full, cut = output_dir(spark, "forest"), output_dir(spark, "forest")
        model.write().save(full)
        model.write().save(cut)
        node = F.col("nodeData")
        leaf = node.withField("leftChild", F.lit(-1)).withField("rightChild", F.lit(-1))
        nodes = spark.read.parquet(f"{full}/data").withColumn("nodeData", F.when(node["rawCount"] < n, leaf).otherwise(node))
        nodes.write.mode("overwrite").parquet(f"{cut}/data")
        out[n] = RandomForestRegressionModel.load(cut)
    return out


def grid_search(train: DataFrame, grid: dict = GRID, folds: int = 3, seed: int = SEED, parallelism: int = 12) -> DataFrame:
    """Mean MAE over the folds of ``train`` (columns features, label, fold) for every setting.

    Only the settings that change how a tree grows are fitted apart. The rest are read off the largest forest: its first
    trees are a smaller forest, and a tree that stops at an earlier level or at small nodes is the full tree cut there. The
    fits are independent MLlib jobs and run from a thread pool; all settings are then scored in one pass over the trees.
    Returns one row per setting with ``mean_cv_mae`` and ``is_best`` (lowest mean, ties to the first listed setting).
    """
    from concurrent.futures import ThreadPoolExecutor

    spark = train.sparkSession
    data = with_vector(train).select("vec", "features", F.col("label").cast("double").alias("label"), F.col("fold").cast("int").alias("fold"))
    data = data.coalesce(1).cache()
    settings = grid_settings(grid)
    grown = list(itertools.product(range(folds), grid["min_leaf"], grid["max_features"]))
    largest = {"num_trees": max(grid["num_trees"]), "max_depth": max(grid["max_depth"])}

    def nodes_of(fit: int) -> DataFrame:
        fold, min_leaf, max_features = grown[fit]
        model = _forest(largest | {"min_leaf": min_leaf, "max_features": max_features}, seed).fit(data.where(F.col("fold") != fold))
        return forest_nodes(model).withColumn("fit", F.lit(fit))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        nodes = functools.reduce(DataFrame.union, pool.map(nodes_of, range(len(grown))))
    rows = data.select("features", "label", "fold").toPandas()  # one row per training day and copy
    data.unpersist()
    held_out = [rows[rows["fold"] == fold] for fold, _, _ in grown]
    cuts = list(itertools.product(grid["max_depth"], grid["min_split"]))
    sums = cut_predictions(nodes, [np.stack(r["features"]) if len(r) else np.empty((0, 1)) for r in held_out], cuts, grid["num_trees"])
    maes: dict = {}
    for fit, num_trees, total in sums:
        fold, min_leaf, max_features = grown[fit]
        errors = np.abs(total / num_trees - held_out[fit]["label"].to_numpy()).mean(1)
        for (max_depth, min_split), mae in zip(cuts, errors, strict=True):
            maes.setdefault((num_trees, max_depth, min_split, min_leaf, max_features), []).append(float(mae))
    scores = [float(np.mean(maes[tuple(s.values())])) for s in settings]
    best = int(np.argmin(scores))
    out = [(*s.values(), score, int(i == best)) for i, (s, score) in enumerate(zip(settings, scores, strict=True))]
    return spark.createDataFrame(out, "num_trees int, max_depth int, min_split int, min_leaf int, max_features string, mean_cv_mae double, is_best int")


def best_setting(results: DataFrame) -> dict:
    """The chosen setting as a dict (one row is read from a 32-row result table)."""
    r = results.filter(F.col("is_best") == 1).first()
    return {k: r[k] for k in ("num_trees", "max_depth", "min_split", "min_leaf", "max_features")}


def fit_forest(train: DataFrame, setting: dict, seed: int = SEED) -> RandomForestRegressionModel:
    """Fit one forest on all training rows (columns features, label)."""
    data = with_vector(train).select("vec", F.col("label").cast("double").alias("label")).coalesce(1)
    min_split = int(setting["min_split"])
    return cut_back(_forest(setting, seed).fit(data), [min_split])[min_split]


def predict(model: RandomForestRegressionModel, test: DataFrame) -> DataFrame:
    """Per test row: day, actual (its label) and the forest's prediction."""
    out = model.transform(with_vector(test))
    return out.select("day", F.col("label").cast("double").alias("actual"), F.col("prediction").alias("predicted"))


def save_model(model: RandomForestRegressionModel, path: str) -> str:
    model.write().save(path)
    return path


def load_model(spark: SparkSession, path: str) -> RandomForestRegressionModel:
    del spark
    return RandomForestRegressionModel.load(path)
