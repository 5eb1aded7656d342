"""Jobs on labels that change: merged payments, avoidable fraud, replayed corrections and the delay distribution."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dualclock.operators.label_replay import correction_errors, label_delay_distribution, replay_correction
from dualclock.operators.maturity import DEFAULT_AS_OF
from dualclock.operators.updates import avoidable_card_fraud, merge_label_updates, quarantined_rows
from dualclock.session import output_dir
from dualclock.sources.tables import TXN_SCHEMA, load_card_status, load_transactions, read_checked, table_path, write_table

MONTH_STARTS_2024 = [dt.date(2024, month, 1) for month in range(1, 13)]


def merge_label_updates_job(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per payment. Payments whose rows disagree are left out; all their rows are written to ``quarantine``."""
    hist, recent = (read_checked(spark, table_path(folder, name), TXN_SCHEMA) for name in ("card_txn_hist", "card_txn_recent"))
    out = output_dir(spark, "merged_transactions")
    # Merged once, and written apart by whether the rows of an id agree.
    merged = spark.read.parquet(write_table(merge_label_updates(hist, recent), f"{out}/by_conflict", partition_by=["conflict"]))
    write_table(quarantined_rows(hist, recent, merged.where("conflict = 'true'")), f"{out}/quarantine")
    return merged.where("conflict = 'false'").drop("conflict")


def avoidable_card_fraud_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per defrauded card, how much fraud was accepted although it could have been stopped."""
    log = load_card_status(spark, table_path(folder, "card_status_hist"), table_path(folder, "card_status_recent"))
    return avoidable_card_fraud(merge_label_updates_job(spark, folder), log)


def label_correction_backtest_job(spark: SparkSession, folder: str, checkpoints: Sequence[dt.date] = MONTH_STARTS_2024, lookback: int = 30) -> DataFrame:
    """The correction of late labels at past month starts against the final amounts; writes its errors by age."""
    train = read_checked(spark, table_path(folder, "card_txn_hist"), TXN_SCHEMA)
    replay = spark.read.parquet(write_table(replay_correction(train, checkpoints, lookback), output_dir(spark, "correction_replay")))
    write_table(correction_errors(replay), output_dir(spark, "correction_errors"))
    return replay


def label_delay_distribution_job(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How long fraud labels take, with recent fraud counted only for the delays that it can have shown."""
    txn = load_transactions(spark, table_path(folder, "card_txn_hist"), table_path(folder, "card_txn_recent"))
    found = label_delay_distribution(txn, as_of)
    return found.select(F.col("delay_days").cast("int").alias("delay_days"), "labelled", "at_risk", "pct_labelled")
