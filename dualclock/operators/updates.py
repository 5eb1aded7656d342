"""One current row per payment from extracts that repeat payments with newer labels, and what fraud on a card could be avoided."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dualclock.functions.labels import with_targets
from dualclock.operators.cards import CANCELLED_STATUSES
from dualclock.session import DEFAULT_BROADCAST_ROWS, materialize
from dualclock.sources.tables import TXN_SCHEMA

LABEL_COLUMNS = ["fraud_sp", "fraud_classification_datetime"]


def merge_label_updates(hist: DataFrame, recent: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """One row per id with its payment columns, its newest label and ``conflict``.

    Both labels columns come from one row of the id: a row with a score before one without, then the latest label time, then
    ``recent`` before ``hist``, then the largest score. NaN scores are null. ``conflict`` is true where the rows of an id
    disagree on a payment column (nulls agree with each other); such a row holds one of the versions and should be set aside.
    Repeating or reordering rows changes nothing. An id that a large share of the rows has is merged before the shuffle.

    Ids with a single row have nothing to merge and are not shuffled, as long as at most ``max_broadcast_rows`` ids have several.
    """
    columns = [f.name for f in TXN_SCHEMA]
    rows = hist.select(*columns, F.lit(False).alias("is_recent")).unionByName(recent.select(*columns, F.lit(True).alias("is_recent")))
    rows = rows.withColumn("fraud_sp", F.when(~F.isnan("fraud_sp"), F.col("fraud_sp")))
    repeated = materialize(rows.groupBy("id").count().where("count > 1").select(F.col("id").alias("repeated")))
    if repeated.count() > max_broadcast_rows:
        return _one_per_id(rows)
    same = F.col("id").eqNullSafe(F.col("repeated"))
    single = rows.join(F.broadcast(repeated), same, "left_anti").select(*columns, F.lit(False).alias("conflict"))
    return single.union(_one_per_id(rows.join(F.broadcast(repeated), same, "left_semi")))


def _one_per_id(rows: DataFrame) -> DataFrame:
    payment = [f.name for f in TXN_SCHEMA if f.name not in ("id", *LABEL_COLUMNS)]
    label = F.struct(F.col("fraud_sp").isNotNull(), "fraud_classification_datetime", "is_recent", "fraud_sp")
    per_id = rows.select("id", F.struct(*payment).alias("payment"), label.alias("label")).groupBy("id")
    per_id = per_id.agg(F.min("payment").alias("payment"), F.max("payment").alias("other"), F.max("label").alias("label"))
    merged = per_id.select("id", "payment.*", *[f"label.{c}" for c in LABEL_COLUMNS], (~F.col("payment").eqNullSafe(F.col("other"))).alias("conflict"))
    return merged.select(*[f.name for f in TXN_SCHEMA], "conflict")


def quarantined_rows(hist: DataFrame, recent: DataFrame, conflicts: DataFrame) -> DataFrame:
    """All rows of the ids in ``conflicts``, with the extract that each comes from in ``source_table``."""
    rows = hist.withColumn("source_table", F.lit("hist")).unionByName(recent.withColumn("source_table", F.lit("recent")), allowMissingColumns=True)
    ids = conflicts.select("id")
    return rows.join(F.broadcast(ids) if ids.count() <= DEFAULT_BROADCAST_ROWS else ids, "id", "left_semi")


def avoidable_card_fraud(merged: DataFrame, card_log: DataFrame, cancelled: Sequence[str] = CANCELLED_STATUSES) -> DataFrame:
    """Per card with fraud: accepted fraud in all, after its first fraud was known, and after the card was cancelled.

    ``merged`` has one row per payment. The cancellation is the first one at or after the first fraud. Only fraud rows and
    cancellations are shuffled.
    """
    fraud = with_targets(merged).where("fraud_label = 1").select("pan_encrypted", "transaction_datetime", "fraud_classification_datetime", F.col("fraud_amount_accepted").alias("y"))
    cards = fraud.groupBy("pan_encrypted").agg(F.min("transaction_datetime").alias("first_fraud_at"), F.min("fraud_classification_datetime").alias("known_at"))
    log = card_log.where(F.col("new_card_status").isin(*cancelled)).select("pan_encrypted", F.col("transaction_datetime").alias("at"))
    first = log.join(cards, "pan_encrypted").where("at >= first_fraud_at").groupBy("pan_encrypted").agg(F.min("at").alias("cancelled_at"))
    cards = cards.join(first, "pan_encrypted", "left")

    def total(condition=F.lit(True)):
        return F.sum(F.when(condition, F.col("y")).otherwise(0)).cast("decimal(28,2)")

    made = F.col("transaction_datetime")
    return (
        fraud.select("pan_encrypted", "transaction_datetime", "y")
        .join(cards, "pan_encrypted")
        .groupBy("pan_encrypted", "first_fraud_at", "known_at", "cancelled_at")
        .agg(
            total().alias("fraud_amount"),
            total(made > F.col("known_at")).alias("amount_after_known"),
            total(made > F.col("cancelled_at")).alias("amount_after_cancelled"),
        )
    )
