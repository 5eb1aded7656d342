"""The daily feature table and the model inputs derived from it.

One row per observed date: 46 daily measures, 13 as-known fraud features,
backfilled along the date order, plus label age, correction factor and the
corrected target. Profiles learned from data (merchant sizes, category risk,
label curve) are fitted once and applied by joins.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dualclock.functions.labels import with_targets
from dualclock.operators.categories import mcc_risk_profile
from dualclock.operators.daily import DAILY_MEASURES, daily_measures
from dualclock.operators.fill import fill_along
from dualclock.operators.maturity import DEFAULT_AS_OF, corrected_target, delay_histogram, label_curve, label_delay
from dualclock.operators.model import MODEL_FEATURES, feature_array
from dualclock.operators.point_in_time import KNOWN_FEATURES, known_history_features
from dualclock.operators.sampling import TEST_RANGE, TRAIN_RANGE, cv_folds, oversample_peaks, time_split
from dualclock.sources.tables import TXN_SCHEMA, load_card_status, load_transactions, read_checked, table_path

# The 59 scored features: the weekend flag, the 45 measures other than the target, and the as-known features.
SCORED_FEATURES = ["is_weekend"] + [m for m in DAILY_MEASURES if m != "fraud_amount_accepted"] + KNOWN_FEATURES


@dataclass
class Inputs:
    """The three inputs of the flow: unified transactions with targets, card log, training rows."""

    txn: DataFrame
    card_log: DataFrame
    train: DataFrame


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    txn = load_transactions(spark, table_path(data_dir, "card_txn_hist"), table_path(data_dir, "card_txn_recent"))
    log = load_card_status(spark, table_path(data_dir, "card_status_hist"), table_path(data_dir, "card_status_recent"))
    train = read_checked(spark, table_path(data_dir, "card_txn_hist"), TXN_SCHEMA)
    return Inputs(with_targets(txn), log, train)


def curve_from_training(train: DataFrame, drop_invalid: bool = False) -> DataFrame:
    return label_curve(delay_histogram(label_delay(train)), drop_invalid=drop_invalid)


def daily_raw(inp: Inputs) -> DataFrame:
    """Measures and as-known features side by side, before any fill."""
    measures = daily_measures(inp.txn, inp.card_log, None, mcc_risk_profile(inp.train))
    known = known_history_features(inp.txn)
    return measures.join(known, "day", "left")


def filled_features(raw: DataFrame, fill: str = "backward") -> DataFrame:
    """Every feature column backfilled along the dates, remaining NULLs 0 (the scoring and model view)."""
    cols = [c for c in raw.columns if c != "day"]
    return fill_along(raw, cols, fill=fill).fillna(0, subset=cols)


def daily_feature_table(inp: Inputs, as_of: dt.date = DEFAULT_AS_OF, lookup: str = "exact", raw: DataFrame | None = None) -> DataFrame:
    """The stored daily table: backfilled features, then age, factor and corrected target. ``raw`` may pass a stored ``daily_raw``."""
    raw = daily_raw(inp) if raw is None else raw
    cols = [c for c in raw.columns if c != "day"]
    filled = fill_along(raw, cols)
    return corrected_target(filled, curve_from_training(inp.train), as_of=as_of, lookup=lookup)


def corrected_days(inp: Inputs, as_of: dt.date = DEFAULT_AS_OF, lookup: str = "exact") -> DataFrame:
    """Per target day: accepted fraud amount, age, factor and corrected amount (nothing filled)."""
    daily = inp.txn.groupBy(F.to_date("transaction_datetime").alias("day")).agg(
        F.sum("fraud_amount_accepted").cast("decimal(28,2)").alias("fraud_amount_accepted")
    )
    return corrected_target(daily, curve_from_training(inp.train), as_of=as_of, lookup=lookup).select(
        "day", "fraud_amount_accepted", "days_since_transaction", "correction_factor", "corrected_accepted_fraud_amount"
    )


def test_labels(corrected: DataFrame, train=TRAIN_RANGE, test=TEST_RANGE) -> DataFrame:
    """What a forecast of each test day is measured against: its corrected amount, else that of the next test day, else 0."""
    days = fill_along(time_split(corrected, train, test).where("split = 'test'"), ["corrected_accepted_fraud_amount"])
    return days.select("day", F.coalesce("corrected_accepted_fraud_amount", F.lit(0.0)).alias("actual"))


def peak_rows(corrected: DataFrame, threshold: float = 100000.0, copies: int = 5, train=TRAIN_RANGE, test=TEST_RANGE) -> DataFrame:
    days = time_split(corrected, train, test).filter(F.col("split") == "train")
    return oversample_peaks(days, threshold, copies).select("day", "copy", "is_peak", "corrected_accepted_fraud_amount")


def feature_vectors(
    filled: DataFrame,
    corrected: DataFrame,
    threshold: float = 100000.0,
    copies: int = 5,
    train=TRAIN_RANGE,
    test=TEST_RANGE,
    with_folds: bool = False,
    folds: int = 3,
) -> DataFrame:
    """Design rows: oversampled training rows and test days, 48 features and the corrected target."""
    feats = filled.select("day", feature_array(MODEL_FEATURES).alias("features"))
    tr = peak_rows(corrected, threshold, copies, train, test)
    if with_folds:
        tr = cv_folds(tr, folds)
    tr = tr.withColumn("label", F.col("corrected_accepted_fraud_amount")).withColumn("split", F.lit("train"))
    te = time_split(corrected, train, test).filter(F.col("split") == "test")
    te = fill_along(te, ["corrected_accepted_fraud_amount"]).select(
        "day",
        F.lit(1).alias("copy"),
        F.coalesce(F.col("corrected_accepted_fraud_amount"), F.lit(0.0)).alias("label"),
        F.lit("test").alias("split"),
    )
    cols = ["split", "day", F.col("copy").cast("int").alias("copy"), "features", F.col("label").cast("double").alias("label")]
    if with_folds:
        te = te.withColumn("fold", F.lit(None).cast("int"))
        cols.append("fold")
    rows = tr.select("split", "day", "copy", "label", *(["fold"] if with_folds else [])).unionByName(
        te.select("split", "day", "copy", "label", *(["fold"] if with_folds else []))
    )
    return rows.join(feats, "day", "inner").select(*cols)
