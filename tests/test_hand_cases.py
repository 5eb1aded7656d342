"""Hand-worked cases: two clocks, NULLs, ties, gaps and boundaries."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dualclock.functions.labels import fraud_label, with_targets
from dualclock.functions.numeric import fixed2, ratio_half_up
from dualclock.operators.daily import assemble_daily, day_merchant_mcc, mcc_daily, merchant_daily, row_level_daily
from dualclock.operators.fill import fill_along
from dualclock.operators.maturity import corrected_target, delay_histogram, label_curve, label_delay
from dualclock.operators.merchants import attach_per_row, merchant_stats, day_merchant_totals, size_classes
from dualclock.operators.metrics import horizon_metrics
from dualclock.operators.point_in_time import as_known_daily, known_history
from dualclock.operators.sampling import oversample_peaks
from dualclock.sources.tables import TXN_SCHEMA


def _txn(spark, rows):
    """Transactions from (day of January 2024, amount, score, status, classified day or None); all at noon."""
    out = []
    for i, (d, amt, score, status, known) in enumerate(rows):
        ts = dt.datetime(2024, 1, d, 12)
        kts = dt.datetime(2024, 1, known, 12) if known is not None else None
        out.append((i, ts, kts, score, Decimal(str(amt)).quantize(Decimal("0.01")), status, "00", "POS", "M1", "5000", "CARD"))
    return spark.createDataFrame(out, TXN_SCHEMA)


TWO_CLOCKS = [
    (1, 100, 1.0, "ACCP", 2),
    (1, 50, 1.0, "ACCP", 4),
    (1, 70, 1.0, "RJCT", 1),
    (2, 30, 0.0, "ACCP", 2),
    (3, 40, 1.0, "ACCP", None),
    (4, 20, None, "ACCP", None),
    (8, 10, 1.0, "ACCP", 8),
]


def test_two_clocks_rolling_and_lags(spark):
    txn = with_targets(_txn(spark, TWO_CLOCKS))
    h = {r["day"].day: r for r in known_history(txn, windows=(7,), lags=(1, 7)).collect()}
    assert h[1]["rolling_mean_7"] is None and h[1]["lag_1"] is None
    assert h[2]["rolling_mean_7"] == 100 and h[2]["rolling_std_7"] is None and float(h[2]["lag_1"]) == 100
    assert h[3]["rolling_mean_7"] == 50 and float(h[3]["rolling_min_7"]) == 0 and float(h[3]["rolling_sum_7"]) == 100
    assert math.isclose(h[3]["rolling_std_7"], 70.7107, abs_tol=1e-4) and float(h[3]["lag_1"]) == 0
    assert h[4]["rolling_mean_7"] == 75 and math.isclose(h[4]["rolling_std_7"], 106.0660, abs_tol=1e-4) and h[4]["lag_1"] is None
    assert h[8]["rolling_mean_7"] == 75 and float(h[8]["lag_7"]) == 150 and h[8]["lag_1"] is None


def test_late_label_never_changes_earlier_target_day(spark):
    base = with_targets(_txn(spark, TWO_CLOCKS))
    later = with_targets(_txn(spark, TWO_CLOCKS[:-1] + [(8, 10, 1.0, "ACCP", 8), (3, 999, 1.0, "ACCP", 9)]))
    a = {(r["target_day"], r["day"]): r["daily_fraud_sum"] for r in as_known_daily(base).collect()}
    b = {(r["target_day"], r["day"]): r["daily_fraud_sum"] for r in as_known_daily(later).collect() if r["target_day"].day < 9}
    assert a == b


def test_label_curve_and_corrected_target(spark):
    # Training fraud rows with delays of 0, 0, 0, 1, 3 whole days give 60 / 80 / 100 percent.
    rows = [(1, 100, 1.0, "ACCP", 1), (2, 0, 1.0, "ACCP", 2), (3, 0, 1.0, "ACCP", 3), (1, 50, 1.0, "ACCP", 2), (4, 0, 1.0, "ACCP", 7)]
    train = _txn(spark, rows)
    curve = {r["delay_days"]: r["pct_labelled"] for r in label_curve(delay_histogram(label_delay(train))).collect()}
    assert curve == {0: 60.0, 1: 80.0, 3: 100.0}
    daily = spark.createDataFrame(
        [(dt.date(2024, 1, d), Decimal(v)) for d, v in [(1, "150"), (2, "0"), (3, "40"), (4, "0"), (8, "10")]],
        "day date, fraud_amount_accepted decimal(28,2)",
    )
    c = label_curve(delay_histogram(label_delay(train)))
    got = {r["day"].day: r["corrected_accepted_fraud_amount"] for r in corrected_target(daily, c, as_of=dt.date(2024, 1, 5)).collect()}
    assert got == {1: 150.0, 2: 0.0, 3: None, 4: 0.0, 8: None}
    step = {r["day"].day: r["corrected_accepted_fraud_amount"] for r in corrected_target(daily, c, as_of=dt.date(2024, 1, 5), lookup="step").collect()}
    assert step[3] == 50.0 and step[8] is None


def test_fraud_label_signs(spark):
    df = spark.createDataFrame([(2.0,), (0.0,), (-1.0,), (None,), (float("nan"),)], "s double")
    assert [r[0] for r in df.select(fraud_label(F.col("s"))).collect()] == [1, -1, -1, 0, 0]


def test_size_class_ties(spark):
    freq = spark.createDataFrame([(f"m{i}", i) for i in range(1, 22)], "merchant_name string, tx_count long")
    small = sorted(r["merchant_name"] for r in size_classes(freq).collect() if r["small_merchant"] == 1)
    assert small == ["m1", "m2"]
    same = spark.createDataFrame([(f"m{i}", 5) for i in range(10)], "merchant_name string, tx_count long")
    assert all(r["small_merchant"] == 1 for r in size_classes(same).collect())


def _daily_rows(spark, codes=("00",), merchants=("M1",), cards=("CARD",)):
    rows = []
    for i, code in enumerate(codes):
        rows.append((i, dt.datetime(2024, 1, 1, 12), None, None, Decimal("1.00"), "ACCP", code, "POS", merchants[i % len(merchants)], "5000", cards[i % len(cards)]))
    return with_targets(spark.createDataFrame(rows, TXN_SCHEMA))


def test_response_flags_counted_or_summed(spark):
    txn = _daily_rows(spark, codes=("55", "00", "N7"))
    dmm = day_merchant_mcc(txn)
    count = assemble_daily(row_level_daily(txn), merchant_daily(dmm, None), mcc_daily(dmm, None), None).first()
    summed = assemble_daily(row_level_daily(txn), merchant_daily(dmm, None), mcc_daily(dmm, None), None, flag_agg="sum").first()
    assert count["invalid_pin"] == 3 and summed["invalid_pin"] == 1


def test_cancellations_weighted_and_daily(spark):
    txn = _daily_rows(spark, codes=("00", "00", "00"))
    cancels = spark.createDataFrame([(dt.date(2024, 1, 1), 2)], "day date, cancelled_count long")
    dmm = day_merchant_mcc(txn)
    parts = (row_level_daily(txn), merchant_daily(dmm, None), mcc_daily(dmm, None), cancels)
    assert assemble_daily(*parts).first()["total_cancellations"] == 6
    assert assemble_daily(*parts, cancellations="daily").first()["total_cancellations"] == 2


def test_pair_keys_collide_and_skip_nulls(spark):
    txn = _daily_rows(spark, codes=("00", "00", "00"), merchants=("c", "b_c", None), cards=("a_b", "a", "a"))
    assert row_level_daily(txn).first()["unique_merchant_card_pairs"] == 2


def test_backfill_next_later_value(spark):
    vals = [None, 5, None, None, 7, None]
    df = spark.createDataFrame([(dt.date(2024, 1, i + 1), v) for i, v in enumerate(vals)], "day date, v int")
    got = [r["v"] for r in fill_along(df, ["v"]).orderBy("day").collect()]
    assert got == [5, 5, 7, 7, 7, None]
    fwd = [r["v"] for r in fill_along(df, ["v"], fill="forward").orderBy("day").collect()]
    assert fwd == [None, 5, 5, 5, 7, 7]


def test_oversample_copies(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, i + 1), v) for i, v in enumerate([50.0, 100000.0, 100001.0, None])], "day date, corrected_accepted_fraud_amount double")
    counts = {r["day"].day: r["n"] for r in oversample_peaks(df).groupBy("day").agg(F.count("*").alias("n")).collect()}
    assert counts == {1: 1, 2: 1, 3: 5}


def test_horizon_metrics(spark):
    pred = spark.createDataFrame([(dt.date(2025, 1, 1), 100.0, 80.0), (dt.date(2025, 1, 2), 200.0, 220.0)], "day date, actual double, predicted double")
    got = {r["horizon"]: r for r in horizon_metrics(pred, horizons=(2, 7)).collect()}
    assert set(got) == {2}
    assert got[2]["mae"] == 20 and math.isclose(got[2]["mape"], 15) and got[2]["penalized_mae"] == 20
    w = horizon_metrics(pred, horizons=(2,), under_weight=1.25).first()
    assert math.isclose(w["penalized_mae"], 22.5)


def test_fixed2_matches_exact_half_even(spark):
    rng = random.Random(7)
    vals = [0.125, 0.375, 0.625, 0.875, 0.295, 0.285, 0.1, 0.0999, 0.0, 1.0, 0.005, 0.015, 0.999]
    vals += [rng.random() for _ in range(2000)] + [round(rng.random(), 3) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(fixed2(F.col("x"))).collect()]
    assert got == [f"{v:.2f}" for v in vals]


def test_ratio_half_up_is_exact(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(0, 10**9), rng.randrange(1, 10**4)) for _ in range(3000)] + [(1, 8), (5, 10**5 * 2), (0, 3), (7, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"))).collect()]
    want = [None if d == 0 else float((Decimal(n) / Decimal(d)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)) for n, d in pairs]
    assert got == want


def test_salted_join_equals_broadcast_join(spark):
    rows = [(i, f"m{0 if i % 3 else i % 7}" if i % 11 else None) for i in range(3000)]
    txn = spark.createDataFrame(rows, "id long, merchant_name string")
    merchants = merchant_stats(day_merchant_totals(txn.withColumn("day", F.lit(dt.date(2024, 1, 1))).withColumn("operation_amount", F.lit(1))))
    cols = ["first_seen_date"]
    a = sorted(attach_per_row(txn, merchants, cols, null_safe=True).collect())
    b = sorted(attach_per_row(txn, merchants, cols, null_safe=True, max_broadcast_rows=0, hot_rows=50).collect())
    assert a == b and len(a) == 3000


@pytest.mark.parametrize("seconds,kept", [([0, 3, 5, 9, 10, 16, 20, 21], [5, 10, 16, 21])])
def test_throttle_example(spark, seconds, kept):
    from dualclock.operators.frames import throttle_frames

    t0 = dt.datetime(2025, 4, 1, 8)
    df = spark.createDataFrame([(i, 1, t0 + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)], "frame_id long, camera_id long, frame_ts timestamp_ntz")
    for chunk in (3600, 4, 7):
        out = sorted(throttle_frames(df, chunk_seconds=chunk).collect(), key=lambda r: r["seq"])
        assert [int((r["frame_ts"] - t0).total_seconds()) for r in out] == kept
        assert [r["seq"] for r in out] == list(range(len(kept)))


def test_step_lookup_matches_brute_force(spark):
    # A curve that starts at delay 2 and has gaps; days run past the as-of date, so some ages are negative.
    curve_rows = [(2, 40.0), (3, 55.0), (7, 80.0), (8, 90.0), (12, 100.0)]
    curve = spark.createDataFrame(curve_rows, "delay_days long, pct_labelled double")
    as_of = dt.date(2024, 3, 1)
    days = [as_of - dt.timedelta(days=a) for a in range(-3, 20)]
    daily = spark.createDataFrame([(d, Decimal("12.00")) for d in days], "day date, fraud_amount_accepted decimal(28,2)")

    def expected(day):
        age = min((as_of - day).days, max(d for d, _ in curve_rows))
        below = [(d, p) for d, p in curve_rows if d <= age]
        if not below:
            return age, None
        return age, max(below)[1] / 100.0

    got = {r["day"]: (r["days_since_transaction"], r["correction_factor"]) for r in corrected_target(daily, curve, as_of=as_of, lookup="step").collect()}
    assert len(got) == len(days)
    for d in days:
        age, factor = expected(d)
        assert got[d][0] == age
        assert (got[d][1] is None and factor is None) or got[d][1] == pytest.approx(factor)

    empty = spark.createDataFrame([], "delay_days long, pct_labelled double")
    out = corrected_target(daily, empty, as_of=as_of, lookup="step").collect()
    assert len(out) == len(days)
    assert all(r["days_since_transaction"] is None and r["corrected_accepted_fraud_amount"] is None for r in out)
