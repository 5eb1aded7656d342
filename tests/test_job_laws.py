"""Jobs without reference SQL, checked by their laws, exact round trips or brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dualclock.operators.model import MODEL_FEATURES
from dualclock.plans import jobs
from dualclock.plans.daily_table import SCORED_FEATURES


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_approx_distincts_within_bound(spark, folder):
    exact = {r["day"]: r for r in jobs.daily_distincts_job(spark, folder).collect()}
    approx = {r["day"]: r for r in jobs.daily_distincts_approx_job(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for day, e in exact.items():
        for c in ("unique_cards", "unique_merchants", "mcc_distinct_counts", "unique_merchant_card_pairs"):
            assert abs(approx[day][c] - e[c]) <= 0.05 * e[c] + 1


def test_approx_threshold_rank_within_error(spark, folder):
    exact = jobs.high_risk_mcc_job(spark, folder).collect()
    approx = jobs.high_risk_mcc_approx_job(spark, folder).collect()
    rates = sorted(r["mcc_fraud_rate"] for r in exact)
    n = len(rates)

    def rank(v):
        return sum(1 for x in rates if x <= v)

    t_exact, t_approx = exact[0]["threshold"], approx[0]["threshold"]
    assert t_approx in rates and abs(rank(t_approx) - rank(t_exact)) <= math.ceil(0.01 * n)
    assert all(r["is_high_risk_merchant"] == int(r["mcc_fraud_rate"] >= t_approx) for r in approx)


def test_feature_vectors_round_trip(spark, folder):
    fv = jobs.feature_vectors_job(spark, folder)
    table = jobs.daily_feature_table_job(spark, folder)
    peaks = jobs.oversample_peaks_job(spark, folder)
    train = fv.filter(F.col("split") == "train")
    assert train.count() == peaks.count()
    assert fv.filter(F.col("split") == "test").count() == jobs.time_split_job(spark, folder).filter("split = 'test'").count()
    row = fv.filter(F.col("split") == "test").orderBy("day").first()
    t = table.filter(F.col("day") == row["day"]).first()
    want = [0.0 if t[c] is None else float(t[c]) for c in MODEL_FEATURES]
    assert row["features"] == pytest.approx(want)


def test_scores_cover_all_features(spark, folder):
    scores = jobs.mutual_information_scores_job(spark, folder).collect()
    assert sorted(r["feature"] for r in scores) == sorted(SCORED_FEATURES)
    assert all(r["mi_score"] >= 0 for r in scores)
    top = jobs.top_mi_features_job(spark, folder).collect()
    assert [r["rank"] for r in top] == list(range(1, 16))
    assert [r["mi_score"] for r in top] == sorted((r["mi_score"] for r in top), reverse=True)


def test_stream_throttle_equals_batch(spark, folder):
    batch = sorted(tuple(r) for r in jobs.throttle_frames_job(spark, folder).collect())
    stream = sorted(tuple(r) for r in jobs.throttle_frames_stream_job(spark, folder).select("camera_id", "seq", "frame_id", "frame_ts").collect())
    assert stream == batch
    files = jobs.kept_frame_files_job(spark, folder)
    collected = jobs.frame_collector_stream_job(spark, folder)
    assert sorted(tuple(r) for r in files.collect()) == sorted(tuple(r) for r in collected.collect())


def test_live_counts_equal_batch(spark, folder):
    batch = sorted(tuple(r) for r in jobs.surfer_count_per_frame_job(spark, folder).collect())
    live = sorted(tuple(r) for r in jobs.live_surfer_count_stream_job(spark, folder).collect())
    assert live == batch


def test_detector_gives_one_list_per_frame(spark, folder):
    det = jobs.detect_objects_job(spark, folder)
    frames = spark.read.parquet(f"{folder}/camera_frames.parquet")
    assert det.count() == frames.count()
    assert det.filter(F.size("detections") < 0).count() == 0


def test_forecast_laws(spark, data_root):
    # At sf0.01 most test days have no fraud at all, so the quality bar is checked on sf0.1.
    folder = f"{data_root}/sf0.1"
    search = jobs.forest_search(spark, folder)
    metrics = {r["horizon"]: r for r in jobs.forecast_metrics_job(spark, folder, search).collect()}
    assert set(metrics) == {1, 7, 30}
    for r in metrics.values():
        assert r["mae"] >= 0 and r["penalized_mae"] == pytest.approx(r["mae"])
    pred = jobs.forest_fit_predict_job(spark, folder, search)
    mae = pred.select(F.avg(F.abs(F.col("actual") - F.col("predicted")))).first()[0]
    zero = pred.select(F.avg(F.abs("actual"))).first()[0]
    assert mae < zero
    lo, hi = search[0].filter("split = 'train'").select(F.min("label"), F.max("label")).first()
    assert all(lo - 1e-6 <= r["predicted"] <= hi + 1e-6 for r in pred.collect())
    grid = search[1]
    assert grid.count() == 32 and grid.filter("is_best = 1").count() == 1
