"""Merchant profiles: frequency, first-seen date and size class.

Merchants are keyed by the exact ``merchant_name``; all NULL names form one
group. One merchant can hold a large share of all rows, so nothing here
groups raw rows by merchant alone: rows are first summed by (day, merchant),
which leaves at most one row per merchant and day, and the per-merchant
figures are taken from that.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dualclock.session import DEFAULT_BROADCAST_ROWS, materialize


def day_merchant_totals(txn: DataFrame) -> DataFrame:
    """Rows and amount per (day, merchant_name), NULL names as one group."""
    day = F.col("day") if "day" in txn.columns else F.to_date("transaction_datetime")
    return (
        txn.select(day.alias("day"), "merchant_name", "operation_amount")
        .groupBy("day", "merchant_name")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("operation_amount").alias("amount"))
    )


def merchant_stats(day_merchant: DataFrame) -> DataFrame:
    """Per merchant: ``tx_count`` over all rows and ``first_seen_date``."""
    return day_merchant.groupBy("merchant_name").agg(
        F.sum("n").alias("tx_count"), F.min("day").alias("first_seen_date")
    )


def merchant_frequency(txn: DataFrame) -> DataFrame:
    """Number of rows per merchant over every row given (both periods in the unified table)."""
    return merchant_stats(day_merchant_totals(txn)).select("merchant_name", "tx_count")


def size_classes(freq: DataFrame, cut: float = 0.05) -> DataFrame:
    """Percent rank and small/big class per merchant from its ``tx_count``.

    ``percent_rank = (r - 1) / (n - 1)`` with ``r`` one plus the number of
    merchants with a strictly smaller count. It is computed from the histogram
    of counts -- one row per distinct count, far fewer than merchants -- and
    joined back on the count, so no window ever holds all merchants.
    """
    hist = freq.groupBy("tx_count").agg(F.count(F.lit(1)).alias("groups"))
    w = Window.orderBy("tx_count").rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        hist.withColumn("below", F.coalesce(F.sum("groups").over(w), F.lit(0)))
        .withColumn("n_all", F.sum("groups").over(Window.partitionBy()))
        .withColumn(
            "percent_rank",
            F.when(F.col("n_all") <= 1, F.lit(0.0)).otherwise(
                F.col("below").cast("double") / (F.col("n_all") - 1).cast("double")
            ),
        )
        .select("tx_count", "percent_rank")
    )
    small = (F.col("percent_rank") <= F.lit(cut)).cast("int")
    # One row per distinct count: at most sqrt(2 * rows) rows, so broadcasting is bounded.
    return (
        freq.join(F.broadcast(ranks), "tx_count", "left")
        .withColumn("small_merchant", small)
        .withColumn("big_merchant", 1 - small)
        .select("merchant_name", "tx_count", "percent_rank", "small_merchant", "big_merchant")
    )


def merchant_table(txn: DataFrame, cut: float = 0.05, day_merchant: DataFrame | None = None) -> DataFrame:
    """One row per merchant: tx_count, first_seen_date, percent_rank and size flags.

    ``day_merchant`` may pass rows already summed by (day, merchant_name[, ...])
    with columns ``n`` and ``amount``, so the transactions are not read again.
    """
    dm = day_merchant if day_merchant is not None else day_merchant_totals(txn)
    stats = merchant_stats(dm)
    sizes = size_classes(stats.select("merchant_name", "tx_count"), cut)
    return stats.join(sizes.drop("tx_count"), stats["merchant_name"].eqNullSafe(sizes["merchant_name"]), "inner").drop(
        sizes["merchant_name"]
    )


def attach_per_row(
    txn: DataFrame,
    merchants: DataFrame,
    cols: list[str],
    null_safe: bool,
    hot_rows: int | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join merchant columns to every transaction row without a hot-key straggler.

    A merchant table under ``max_broadcast_rows`` rows is broadcast. A larger
    one goes through a shuffle join on (merchant, salt): merchants with more
    than ``hot_rows`` rows (known exactly from ``tx_count``) are copied to
    ``ceil(tx_count / hot_rows)`` salts on the merchant side, and their
    transactions are spread over those salts by a hash of the row. The list
    of hot merchants is at most ``total_rows / hot_rows`` long, so it is
    broadcast safely.
    """
    side = merchants.select("merchant_name", "tx_count", *cols).withColumnRenamed("merchant_name", "_m")
    cond_key = F.col("merchant_name").eqNullSafe(F.col("_m")) if null_safe else F.col("merchant_name") == F.col("_m")
    n_side = side.count()
    if n_side <= max_broadcast_rows:
        return txn.join(F.broadcast(side.drop("tx_count")), cond_key, "left").drop("_m")

    total = side.agg(F.sum("tx_count")).first()[0] or 0
    if hot_rows is None:
        parts = int(txn.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hot_rows = max(1, math.ceil(total / (4 * parts)))
    salts = F.greatest(F.lit(1), F.ceil(F.col("tx_count") / F.lit(hot_rows))).cast("int")
    hot = side.filter(F.col("tx_count") > hot_rows).select("_m", salts.alias("_salts"))
    side_salted = side.withColumn("_side_salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("tx_count")
    row_hash = F.xxhash64(*[F.col(c) for c in txn.columns])
    # At most total_rows / hot_rows merchants are hot, so this list is small by construction.
    keyed = (
        txn.join(F.broadcast(hot), cond_key, "left")
        .withColumn("_row_salt", F.when(F.col("_salts").isNull(), 0).otherwise(F.pmod(row_hash, F.col("_salts"))).cast("int"))
        .drop("_m", "_salts")
    )
    if not null_safe:
        # Rows without a merchant match nothing, so they can go anywhere: spread them by their hash.
        spread = F.pmod(row_hash, F.lit(1024)).cast("int")
        keyed = keyed.withColumn("_row_salt", F.when(F.col("merchant_name").isNull(), spread).otherwise(F.col("_row_salt")))
    cond = cond_key & (F.col("_row_salt") == F.col("_side_salt"))
    return keyed.join(side_salted, cond, "left").drop("_m", "_row_salt", "_side_salt")


def merchant_first_seen(txn: DataFrame, merchants: DataFrame | None = None) -> DataFrame:
    """Per transaction: the first date its merchant appears in ``txn`` and whether the row is on it."""
    day = F.to_date("transaction_datetime")
    rows = txn.select("id", "merchant_name", day.alias("day"))
    merchants = merchants if merchants is not None else materialize(merchant_stats(day_merchant_totals(txn)))
    out = attach_per_row(rows, merchants, ["first_seen_date"], null_safe=True)
    return out.select(
        "id",
        "merchant_name",
        "day",
        "first_seen_date",
        (F.col("day") == F.col("first_seen_date")).cast("int").alias("is_new_merchant"),
    )
