"""The 46 daily measures, grouped in families.

Each family is a set of aggregate expressions over the day's rows. Row-level
measures come from one ``groupBy(day)`` (partial aggregation on the map side,
so only one small row per day and task crosses the shuffle). Measures that
need a merchant or category profile are taken from rows pre-summed by
(day, merchant, mcc), joined to the profile at that grain: a merchant holding
a third of all rows contributes one row per day to that join, not a third of
the data.

Ratios are rounded half up to four places with exact integer arithmetic and
are NULL when the divisor is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dualclock.functions.calendar import day_encodings, is_weekend
from dualclock.functions.codes import RESPONSE_CODE_FLAGS, is_remote
from dualclock.functions.labels import with_targets
from dualclock.functions.numeric import ratio_half_up
from dualclock.session import materialize

MONEY = "decimal(28,2)"


def _zero():
    return F.lit(0).cast(MONEY)

# Merchant categories watched by the daily table: codes counted by rows, and codes summed by amount.
WATCH_MCC_COUNTS = ("6051", "4829")
WATCH_MCC_AMOUNTS = ("6051", "4829", "7995", "5999", "4722", "5944")

# Watched merchants: output column and lower-case substring; then output column and exact name.
WATCH_MERCHANT_SUBSTRINGS = (
    ("vinted_amount", "vinted"),
    ("binance_amount", "binance.com"),
    ("bifinity_amount", "bifinity"),
)
WATCH_MERCHANT_EXACT = (("betano_pt_amount", "BETANO PT"),)


def _prepare(txn: DataFrame) -> DataFrame:
    rows = txn if "fraud_amount_accepted" in txn.columns else with_targets(txn)
    return rows.withColumn("day", F.to_date("transaction_datetime")) if "day" not in rows.columns else rows


def row_level_daily(txn: DataFrame) -> DataFrame:
    """Measures that need only the day's rows: counts, sums, distinct cards and pairs, code flags.

    Plain sums and counts run as one partial aggregation. The two exact
    distinct counts are taken from rows first reduced to distinct (day, card,
    merchant), so Spark's distinct-aggregate expansion copies those few rows
    instead of every transaction with all its measure inputs.
    """
    rows = _prepare(txn).withColumn("_code", F.trim(F.col("authorisation_response_cde")).try_cast("int"))
    status = F.col("response_status_cde")
    aggs = [
        F.count(F.lit(1)).alias("total_tx"),
        F.sum("fraud_amount_accepted").cast(MONEY).alias("fraud_amount_accepted"),
        F.sum("operation_amount").cast(MONEY).alias("total_operation_amount"),
        F.count(F.when(status == "RJCT", 1)).alias("total_rejected"),
        F.count(F.when(status == "ACCP", 1)).alias("total_accepted"),
        F.sum(is_remote(F.col("fraud_acceptor_cde"))).cast("long").alias("remote_tx"),
    ]
    for name, code in RESPONSE_CODE_FLAGS.items():
        # A flag is never NULL, so its count is the row count; the sum counts the rows with that code.
        aggs.append(F.count(F.lit(1)).alias(f"{name}__count"))
        aggs.append(F.count(F.when(F.col("_code") == F.lit(code), 1)).alias(f"{name}__sum"))
    plain = rows.groupBy("day").agg(*aggs)
    pairs = F.concat_ws("_", F.col("pan_encrypted"), F.col("merchant_name"))
    distinct = (
        rows.select("day", "pan_encrypted", "merchant_name")
        .distinct()
        .groupBy("day")
        .agg(F.count_distinct("pan_encrypted").alias("unique_cards"), F.count_distinct(pairs).alias("unique_merchant_card_pairs"))
    )
    return plain.join(distinct, "day", "inner")


def row_level_daily_approx(txn: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct counts per day by HyperLogLog++ sketches; register-wise merges make them order-independent."""
    rows = _prepare(txn)
    pair = F.concat_ws("_", F.col("pan_encrypted"), F.col("merchant_name"))
    return rows.groupBy("day").agg(
        F.approx_count_distinct("pan_encrypted", rsd).alias("unique_cards"),
        F.approx_count_distinct("merchant_name", rsd).alias("unique_merchants"),
        F.approx_count_distinct("mcc", rsd).alias("mcc_distinct_counts"),
        F.approx_count_distinct(pair, rsd).alias("unique_merchant_card_pairs"),
    )


def day_merchant_mcc(txn: DataFrame) -> DataFrame:
    """Rows and amount per (day, merchant_name, mcc); NULLs form their own groups."""
    rows = _prepare(txn)
    return rows.groupBy("day", "merchant_name", "mcc").agg(
        F.count(F.lit(1)).alias("n"), F.sum("operation_amount").alias("amount")
    )


def merchant_daily(
    dmm: DataFrame,
    merchants: DataFrame | None,
    substrings: Sequence[tuple[str, str]] = WATCH_MERCHANT_SUBSTRINGS,
    exact: Sequence[tuple[str, str]] = WATCH_MERCHANT_EXACT,
) -> DataFrame:
    """Per day: distinct merchants, watched-merchant amounts and, with a merchant table, the size and new mix."""
    dm = dmm.groupBy("day", "merchant_name").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    name = F.col("merchant_name")
    low = F.lower(F.translate(name, "\u0130\u03a3", "i\u03c3"))  # these two lower to more, or to other, letters inside words
    aggs = [F.count(name).alias("unique_merchants")]
    for col, s in substrings:
        aggs.append(F.coalesce(F.sum(F.when(low.contains(F.lit(s)), F.col("amount"))), _zero()).cast(MONEY).alias(col))
    for col, e in exact:
        aggs.append(F.coalesce(F.sum(F.when(name == F.lit(e), F.col("amount"))), _zero()).cast(MONEY).alias(col))
    if merchants is not None:
        m = merchants.select(
            F.col("merchant_name").alias("_m"), "first_seen_date", "small_merchant", "big_merchant"
        )
        dm = dm.join(m, name.eqNullSafe(F.col("_m")), "left")
        named = name.isNotNull()
        new = F.col("day") == F.col("first_seen_date")
        amt = F.col("amount")
        aggs += [
            F.coalesce(F.sum(F.when(named & (F.col("small_merchant") == 1), amt)), _zero()).cast(MONEY).alias("small_merchant_amount"),
            F.coalesce(F.sum(F.when(named & (F.col("big_merchant") == 1), amt)), _zero()).cast(MONEY).alias("big_merchant_amount"),
            F.coalesce(F.sum(F.when(new, amt)), _zero()).cast(MONEY).alias("new_merchant_amount"),
            F.coalesce(F.sum(F.when(new, F.col("n"))), F.lit(0)).cast("long").alias("new_merchant_tx"),
        ]
    return dm.groupBy("day").agg(*aggs)


def mcc_daily(
    dmm: DataFrame,
    profile: DataFrame | None,
    count_codes: Sequence[str] = WATCH_MCC_COUNTS,
    amount_codes: Sequence[str] = WATCH_MCC_AMOUNTS,
) -> DataFrame:
    """Per day: distinct categories, watched-category counts and amounts and, with a profile, risk sums."""
    dc = dmm.groupBy("day", "mcc").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    mcc = F.col("mcc")
    aggs = [F.count(mcc).alias("mcc_distinct_counts")]
    for code in count_codes:
        aggs.append(F.coalesce(F.sum(F.when(mcc == F.lit(code), F.col("n"))), F.lit(0)).cast("long").alias(f"mcc_{code}_count"))
    for code in amount_codes:
        aggs.append(F.coalesce(F.sum(F.when(mcc == F.lit(code), F.col("amount"))), _zero()).cast(MONEY).alias(f"mcc_{code}_amount"))
    if profile is not None:
        p = F.broadcast(profile.select(F.col("mcc").alias("_c"), "fraud_risk_rank", "is_high_risk_merchant"))
        # The profile has one row per category code seen in training: a few thousand rows at most.
        dc = dc.join(p, mcc == F.col("_c"), "left")
        aggs += [
            F.sum(F.col("amount") * F.col("fraud_risk_rank")).cast("decimal(38,2)").alias("penalized_total_operation_amount"),
            F.coalesce(F.sum(F.when(F.col("is_high_risk_merchant") == 1, F.col("n"))), F.lit(0)).alias("_high_risk_rows"),
        ]
    return dc.groupBy("day").agg(*aggs)


def assemble_daily(
    base: DataFrame,
    merch: DataFrame,
    cats: DataFrame,
    cancels: DataFrame | None,
    flag_agg: str = "count",
    cancellations: str = "weighted",
) -> DataFrame:
    """Join the family parts on ``day`` and derive ratios: one row per target day, 46 measures."""
    d = base.join(merch, "day", "left").join(cats, "day", "left")
    if cancels is not None:
        d = d.join(cancels, "day", "left")
    tx = F.col("total_tx")
    amt = F.col("total_operation_amount")
    cards = F.col("unique_cards")
    merchants = F.col("unique_merchants")
    pen = F.col("penalized_total_operation_amount")
    cols = {
        "is_weekend": is_weekend(F.col("day")),
        "amount_transaction_ratio": ratio_half_up(amt, tx, num_scale=2),
        "avg_unique_card_amount": ratio_half_up(amt, cards, num_scale=2),
        "avg_transaction_per_merchant": ratio_half_up(tx, merchants),
        "avg_rejected_tx_merchant": ratio_half_up(F.col("total_rejected"), merchants),
        "rejected_accepted_ratio": ratio_half_up(F.col("total_rejected"), F.col("total_accepted")),
        "remote_ratio": ratio_half_up(F.col("remote_tx"), tx),
    }
    if "penalized_total_operation_amount" in d.columns:
        cols["avg_pen_amount_per_card"] = ratio_half_up(pen, cards, num_scale=2)
        cols["avg_pen_amount_norm"] = ratio_half_up(pen, amt, num_scale=2, den_scale=2)
        cols["high_risk_tx_ratio"] = ratio_half_up(F.col("_high_risk_rows"), tx)
    if cancels is not None:
        weighted = F.col("cancelled_count") * tx if cancellations == "weighted" else F.col("cancelled_count")
        cols["total_cancellations"] = weighted.cast("long")
    suffix = "__count" if flag_agg == "count" else "__sum"
    for name in RESPONSE_CODE_FLAGS:
        cols[name] = F.col(name + suffix)
    cols.update(day_encodings(F.col("day")))
    return d.withColumns(cols)


DAILY_MEASURES = [
    "total_tx",
    "fraud_amount_accepted",
    "total_operation_amount",
    "amount_transaction_ratio",
    "unique_cards",
    "unique_merchants",
    "mcc_distinct_counts",
    "unique_merchant_card_pairs",
    "avg_unique_card_amount",
    "avg_transaction_per_merchant",
    "total_rejected",
    "total_accepted",
    "avg_rejected_tx_merchant",
    "rejected_accepted_ratio",
    "small_merchant_amount",
    "big_merchant_amount",
    "new_merchant_amount",
    "new_merchant_tx",
    "penalized_total_operation_amount",
    "avg_pen_amount_per_card",
    "avg_pen_amount_norm",
    "high_risk_tx_ratio",
    "remote_tx",
    "remote_ratio",
    "total_cancellations",
    "number_tx_exceeded",
    "cash_withdrawal_exceeded",
    "card_number_invalid",
    "invalid_pin",
    "invalid_cvv",
    "month_sin",
    "month_cos",
    "day_of_month_cos",
    "day_of_month_sin",
    "mcc_6051_count",
    "mcc_4829_count",
    "mcc_6051_amount",
    "mcc_4829_amount",
    "mcc_7995_amount",
    "mcc_5999_amount",
    "mcc_4722_amount",
    "mcc_5944_amount",
    "vinted_amount",
    "binance_amount",
    "bifinity_amount",
    "betano_pt_amount",
]


def daily_measures(
    txn: DataFrame,
    card_log: DataFrame,
    merchants: DataFrame | None,
    profile: DataFrame,
    flag_agg: str = "count",
    cancellations: str = "weighted",
) -> DataFrame:
    """All 46 measures plus ``day`` and ``is_weekend``, one row per target day.

    Without a ``merchants`` table one is fitted from the same (day, merchant,
    mcc) sums the measures use.
    """
    from dualclock.operators.cards import daily_cancellations

    from dualclock.operators.merchants import merchant_table

    rows = _prepare(txn)
    # The merchant table and both profile families read these sums; storing them once keeps the
    # transactions to one pass for all of them instead of one pruned scan per reader.
    dmm = materialize(day_merchant_mcc(rows))
    if merchants is None:
        merchants = merchant_table(rows, day_merchant=dmm)
    d = assemble_daily(
        row_level_daily(rows),
        merchant_daily(dmm, merchants),
        mcc_daily(dmm, profile),
        daily_cancellations(card_log),
        flag_agg=flag_agg,
        cancellations=cancellations,
    )
    return d.select("day", "is_weekend", *DAILY_MEASURES)
