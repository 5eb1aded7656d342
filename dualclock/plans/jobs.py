"""Runnable jobs over a folder of tables, one per published result.

Every job takes a SparkSession and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs whose result is
a stored artifact (unified tables, fitted profiles, scores, models,
predictions, metrics, frames) write it below the session's shared
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dualclock.functions.calendar import calendar_features, day_encodings
from dualclock.functions.codes import is_remote, with_response_code_flags
from dualclock.functions.labels import with_targets
from dualclock.operators import frames as fr
from dualclock.operators.cards import daily_cancellations
from dualclock.operators.categories import high_risk_mcc, mcc_fraud_rate, mcc_risk_profile, mcc_risk_rank
from dualclock.operators.daily import (
    assemble_daily,
    day_merchant_mcc,
    mcc_daily,
    merchant_daily,
    row_level_daily,
    row_level_daily_approx,
)
from dualclock.operators.fill import fill_along
from dualclock.operators.maturity import DEFAULT_AS_OF, delay_histogram, label_curve, label_delay
from dualclock.operators.merchants import attach_per_row, merchant_first_seen, merchant_frequency, merchant_table, size_classes
from dualclock.operators.metrics import horizon_metrics
from dualclock.operators.model import best_setting, fit_forest, grid_search, predict, save_model
from dualclock.operators.point_in_time import (
    KNOWN_FEATURES,
    as_known_daily,
    daily_fraud_known_week,
    known_history_features,
    lag_known,
    rolling_known,
    target_days,
)
from dualclock.operators.sampling import cv_folds, horizon_rows, time_split
from dualclock.operators.selection import mutual_information, top_features
from dualclock.plans.daily_table import (
    SCORED_FEATURES,
    corrected_days,
    curve_from_training,
    daily_feature_table,
    daily_raw,
    feature_vectors,
    filled_features,
    load_inputs,
    peak_rows,
)
from dualclock.session import materialize, output_dir
from dualclock.sources.tables import (
    CLASSES_SCHEMA,
    DETECTIONS_SCHEMA,
    FRAMES_SCHEMA,
    TXN_SCHEMA,
    load_card_status,
    load_transactions,
    read_checked,
    table_path,
    write_table,
)
from dualclock.streaming import jobs as st
from dualclock.streaming.crowd import crowd_per_minute, follow_crowd
from dualclock.streaming.tracks import follow_people, people_seen


def _txn(spark: SparkSession, d: str) -> DataFrame:
    return load_transactions(spark, table_path(d, "card_txn_hist"), table_path(d, "card_txn_recent"))


def _train(spark: SparkSession, d: str) -> DataFrame:
    return read_checked(spark, table_path(d, "card_txn_hist"), TXN_SCHEMA)


def _log(spark: SparkSession, d: str) -> DataFrame:
    return load_card_status(spark, table_path(d, "card_status_hist"), table_path(d, "card_status_recent"))


def _frames(spark: SparkSession, d: str) -> DataFrame:
    return read_checked(spark, table_path(d, "camera_frames"), FRAMES_SCHEMA)


def _detections(spark: SparkSession, d: str) -> DataFrame:
    return read_checked(spark, table_path(d, "frame_detections"), DETECTIONS_SCHEMA)


def _classes(spark: SparkSession, d: str) -> DataFrame:
    return read_checked(spark, table_path(d, "detector_classes"), CLASSES_SCHEMA)


def _stored(spark: SparkSession, df: DataFrame, name: str, partition_by=None) -> DataFrame:
    path = write_table(df, output_dir(spark, name), partition_by=partition_by)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ loading


def load_transactions_job(spark, d):
    """Unified transaction table, written once."""
    return _stored(spark, _txn(spark, d), "transactions")


def load_card_status_job(spark, d):
    """Unified card-status log, written once."""
    return _stored(spark, _log(spark, d), "card_log")


# ------------------------------------------------------------- per transaction


def fraud_label_job(spark, d):
    return with_targets(_txn(spark, d)).select("id", "fraud_label")


def target_amounts_job(spark, d):
    return with_targets(_txn(spark, d)).select("id", "fraud_label", "fraud_amount", "transaction_accepted", "fraud_amount_accepted")


def calendar_features_job(spark, d):
    return calendar_features(_txn(spark, d))


def response_code_flags_job(spark, d):
    return with_response_code_flags(_txn(spark, d))


def remote_flag_job(spark, d):
    return _txn(spark, d).select("id", is_remote(F.col("fraud_acceptor_cde")).alias("is_remote"))


def target_days_job(spark, d):
    return target_days(_txn(spark, d)).select(F.col("target_day").alias("day"))


# ------------------------------------------------------------- point in time


def as_known_daily_job(spark, d):
    return as_known_daily(with_targets(_txn(spark, d)))


def rolling_known_7_job(spark, d):
    return rolling_known(with_targets(_txn(spark, d)), 7)


def rolling_known_14_job(spark, d):
    return rolling_known(with_targets(_txn(spark, d)), 14)


def lag_known_1_job(spark, d):
    return lag_known(with_targets(_txn(spark, d)), 1)


def lag_known_7_job(spark, d):
    return lag_known(with_targets(_txn(spark, d)), 7)


def lag_known_14_job(spark, d):
    return lag_known(with_targets(_txn(spark, d)), 14)


def known_history_features_job(spark, d):
    return known_history_features(with_targets(_txn(spark, d)))


def known_history_backfilled_job(spark, d, fill: str = "backward"):
    return fill_along(known_history_features(with_targets(_txn(spark, d))), KNOWN_FEATURES, fill=fill)


def rolling_known_by_mcc_job(spark, d):
    return rolling_known(with_targets(_txn(spark, d)), 7, keys=["mcc"])


def daily_fraud_known_week_job(spark, d):
    return daily_fraud_known_week(with_targets(_txn(spark, d)))


# ------------------------------------------------------------------ profiles


def merchant_first_seen_job(spark, d):
    return merchant_first_seen(_txn(spark, d))


def merchant_frequency_job(spark, d):
    return merchant_frequency(_txn(spark, d))


def merchant_size_class_job(spark, d, cut: float = 0.05):
    return size_classes(merchant_frequency(_txn(spark, d)), cut)


def mcc_fraud_rate_job(spark, d):
    return mcc_fraud_rate(_train(spark, d))


def mcc_risk_rank_job(spark, d):
    return mcc_risk_rank(mcc_fraud_rate(_train(spark, d)))


def high_risk_mcc_job(spark, d, q: float = 0.95):
    return high_risk_mcc(mcc_fraud_rate(_train(spark, d)), q)


def high_risk_mcc_approx_job(spark, d, q: float = 0.95, rel_err: float = 0.01):
    return high_risk_mcc(mcc_fraud_rate(_train(spark, d)), q, rel_err)


def mcc_risk_profile_job(spark, d):
    """The fitted category table, written once and read back."""
    return _stored(spark, mcc_risk_profile(_train(spark, d)), "mcc_risk_profile")


def daily_cancellations_job(spark, d):
    return daily_cancellations(_log(spark, d))


def txn_enrichment_job(spark, d):
    """Per transaction: size flags, category risk, risk-weighted amount, high-risk and remote flags, cancellations."""
    txn = _txn(spark, d)
    merchants = materialize(merchant_table(txn))
    profile = materialize(mcc_risk_profile(_train(spark, d)))
    cancels = daily_cancellations(_log(spark, d))
    rows = txn.select("id", "merchant_name", "mcc", "operation_amount", "fraud_acceptor_cde", F.to_date("transaction_datetime").alias("day"))
    rows = attach_per_row(rows, merchants, ["small_merchant", "big_merchant"], null_safe=False)
    p = profile.select(F.col("mcc").alias("_c"), "fraud_risk_rank", "is_high_risk_merchant")
    # The fitted category table has one row per training category code: a few thousand rows at most.
    rows = rows.join(F.broadcast(p), F.col("mcc") == F.col("_c"), "left")
    # The cancellation counts have one row per calendar date, bounded by the calendar.
    rows = rows.join(F.broadcast(cancels.withColumnRenamed("cancelled_count", "daily_cancelled_count")), "day", "left")
    return rows.select(
        "id",
        "day",
        "small_merchant",
        "big_merchant",
        "fraud_risk_rank",
        (F.col("operation_amount") * F.col("fraud_risk_rank")).cast("decimal(29,2)").alias("penalized_operation_amount"),
        F.coalesce(F.col("is_high_risk_merchant"), F.lit(0)).cast("int").alias("is_high_risk_merchant"),
        is_remote(F.col("fraud_acceptor_cde")).alias("is_remote"),
        "daily_cancelled_count",
    )


# ------------------------------------------------------------ daily measures


class _Daily:
    """The parts of the daily table for one folder, built lazily."""

    def __init__(self, spark, d):
        self.txn = with_targets(_txn(spark, d))
        self.spark, self.d = spark, d

    @cached_property
    def dmm(self):
        """Sums by day, merchant and category, stored once for all measures that read them."""
        return materialize(day_merchant_mcc(self.txn))

    def merchants(self):
        return merchant_table(self.txn, day_merchant=self.dmm)

    def profile(self):
        return mcc_risk_profile(_train(self.spark, self.d))

    def full(self, **kw):
        return assemble_daily(
            row_level_daily(self.txn),
            merchant_daily(self.dmm, self.merchants()),
            mcc_daily(self.dmm, self.profile()),
            daily_cancellations(_log(self.spark, self.d)),
            **kw,
        )

    def light(self):
        """Row-level, merchant-count and category parts; no profile needed."""
        return assemble_daily(row_level_daily(self.txn), merchant_daily(self.dmm, None), mcc_daily(self.dmm, None), None)


def daily_volume_job(spark, d):
    return _Daily(spark, d).light().select("day", "is_weekend", "total_tx", "fraud_amount_accepted", "total_operation_amount", "amount_transaction_ratio")


def daily_distincts_job(spark, d):
    return _Daily(spark, d).light().select("day", "unique_cards", "unique_merchants", "mcc_distinct_counts", "unique_merchant_card_pairs")


def daily_distincts_approx_job(spark, d, rsd: float = 0.01):
    return row_level_daily_approx(_txn(spark, d), rsd).select("day", "unique_cards", "unique_merchants", "mcc_distinct_counts", "unique_merchant_card_pairs")


def daily_intensity_job(spark, d):
    return _Daily(spark, d).light().select("day", "avg_unique_card_amount", "avg_transaction_per_merchant")


def daily_acceptance_job(spark, d):
    return _Daily(spark, d).light().select("day", "total_rejected", "total_accepted", "avg_rejected_tx_merchant", "rejected_accepted_ratio")


def daily_merchant_mix_job(spark, d):
    dl = _Daily(spark, d)
    m = merchant_daily(dl.dmm, dl.merchants())
    return m.select("day", "small_merchant_amount", "big_merchant_amount", "new_merchant_amount", "new_merchant_tx")


def daily_risk_job(spark, d):
    return _Daily(spark, d).full().select("day", "penalized_total_operation_amount", "avg_pen_amount_per_card", "avg_pen_amount_norm", "high_risk_tx_ratio")


def daily_channel_job(spark, d, cancellations: str = "weighted"):
    dl = _Daily(spark, d)
    out = assemble_daily(row_level_daily(dl.txn), merchant_daily(dl.dmm, None), mcc_daily(dl.dmm, None), daily_cancellations(_log(spark, d)), cancellations=cancellations)
    return out.select("day", "remote_tx", "remote_ratio", "total_cancellations")


def daily_response_codes_job(spark, d):
    return _Daily(spark, d).light().select("day", "number_tx_exceeded", "cash_withdrawal_exceeded", "card_number_invalid", "invalid_pin", "invalid_cvv")


def daily_response_code_sums_job(spark, d):
    dl = _Daily(spark, d)
    out = assemble_daily(row_level_daily(dl.txn), merchant_daily(dl.dmm, None), mcc_daily(dl.dmm, None), None, flag_agg="sum")
    return out.select("day", "number_tx_exceeded", "cash_withdrawal_exceeded", "card_number_invalid", "invalid_pin", "invalid_cvv")


def daily_calendar_job(spark, d):
    days = target_days(_txn(spark, d)).select(F.col("target_day").alias("day"))
    enc = day_encodings(F.col("day"))
    return days.select("day", *[enc[c].alias(c) for c in ("month_sin", "month_cos", "day_of_month_sin", "day_of_month_cos")])


def daily_mcc_watchlist_job(spark, d):
    return mcc_daily(_Daily(spark, d).dmm, None).select(
        "day", "mcc_6051_count", "mcc_4829_count", "mcc_6051_amount", "mcc_4829_amount", "mcc_7995_amount", "mcc_5999_amount", "mcc_4722_amount", "mcc_5944_amount"
    )


def daily_merchant_watchlist_job(spark, d):
    return merchant_daily(_Daily(spark, d).dmm, None).select("day", "vinted_amount", "binance_amount", "bifinity_amount", "betano_pt_amount")


# ------------------------------------------------------------ label maturity


def label_delay_job(spark, d):
    return label_delay(_train(spark, d))


def delay_histogram_job(spark, d):
    return delay_histogram(label_delay(_train(spark, d)))


def label_curve_job(spark, d):
    return curve_from_training(_train(spark, d))


def label_curve_by_channel_job(spark, d):
    """Labelling curve per payment channel (acceptor code as stored, NULL as its own channel)."""
    train = _train(spark, d)
    hist = delay_histogram(label_delay(train, keys=["fraud_acceptor_cde"]), keys=["fraud_acceptor_cde"])
    return label_curve(hist, keys=["fraud_acceptor_cde"])


def label_curve_valid_only_job(spark, d):
    return curve_from_training(_train(spark, d), drop_invalid=True)


def corrected_target_job(spark, d, as_of: dt.date = DEFAULT_AS_OF):
    return corrected_days(load_inputs(spark, d), as_of=as_of)


def corrected_target_step_job(spark, d, as_of: dt.date = DEFAULT_AS_OF):
    return corrected_days(load_inputs(spark, d), as_of=as_of, lookup="step")


def daily_feature_table_job(spark, d):
    """The daily table (measures, as-known features, backfill, age, factor, corrected target), written once."""
    return _stored(spark, daily_feature_table(load_inputs(spark, d)), "daily_features")


# --------------------------------------------------------- split and sampling


def time_split_job(spark, d):
    days = target_days(_txn(spark, d)).select(F.col("target_day").alias("day"))
    return time_split(days).select("day", "split")


def oversample_peaks_job(spark, d, threshold: float = 100000.0, copies: int = 5):
    return peak_rows(corrected_days(load_inputs(spark, d)), threshold, copies)


def cv_folds_job(spark, d, folds: int = 3, grouping: str = "position"):
    return cv_folds(peak_rows(corrected_days(load_inputs(spark, d))), folds, grouping).select("day", "copy", "fold")


def test_horizon_rows_job(spark, d):
    days = time_split(target_days(_txn(spark, d)).select(F.col("target_day").alias("day"))).filter(F.col("split") == "test")
    return horizon_rows(days)


# ------------------------------------------------------------ scores and model


def _daily_inputs(spark, d):
    inp = load_inputs(spark, d)
    filled = materialize(filled_features(daily_raw(inp)))
    corrected = materialize(corrected_days(inp))
    return inp, filled, corrected


def _scores(filled: DataFrame) -> DataFrame:
    train_days = time_split(filled).filter(F.col("split") == "train")
    return mutual_information(train_days, SCORED_FEATURES, "fraud_amount_accepted")


def mutual_information_scores_job(spark, d):
    """Feature scores on training days, written once."""
    _, filled, _ = _daily_inputs(spark, d)
    return _stored(spark, _scores(filled), "feature_scores")


def top_mi_features_job(spark, d, k: int = 15):
    _, filled, _ = _daily_inputs(spark, d)
    return top_features(materialize(_scores(filled)), k)


def feature_vectors_job(spark, d):
    _, filled, corrected = _daily_inputs(spark, d)
    return feature_vectors(filled, corrected)


def forest_search(spark, d) -> tuple[DataFrame, DataFrame]:
    """Design rows and grid-search results for a folder; the jobs below take them instead of searching again."""
    _, filled, corrected = _daily_inputs(spark, d)
    rows = materialize(feature_vectors(filled, corrected, with_folds=True))
    return rows, materialize(grid_search(rows.filter(F.col("split") == "train")))


def forest_grid_search_job(spark, d):
    return forest_search(spark, d)[1]


def forest_fit_predict_job(spark, d, search: tuple[DataFrame, DataFrame] | None = None):
    """Refit the best setting on all training rows; write the model and the test predictions."""
    rows, results = search or forest_search(spark, d)
    model = fit_forest(rows.filter(F.col("split") == "train"), best_setting(results))
    save_model(model, output_dir(spark, "forest_model"))
    return _stored(spark, predict(model, rows.filter(F.col("split") == "test")), "predictions")


def forecast_metrics_job(spark, d, search: tuple[DataFrame, DataFrame] | None = None):
    """Horizon errors of the forest's test predictions, written once."""
    return _stored(spark, horizon_metrics(forest_fit_predict_job(spark, d, search)), "forecast_metrics")


def naive_forecast_metrics_job(spark, d, under_weight: float = 1.0):
    """Horizon errors of the week-old as-known amount (lag_7, backfilled) as the forecast."""
    inp = load_inputs(spark, d)
    te = time_split(corrected_days(inp)).filter(F.col("split") == "test")
    test = fill_along(te, ["corrected_accepted_fraud_amount"]).select(
        "day", F.coalesce(F.col("corrected_accepted_fraud_amount"), F.lit(0.0)).alias("actual")
    )
    lag = fill_along(known_history_features(inp.txn), KNOWN_FEATURES).select(
        "day", F.coalesce(F.col("lag_7").cast("double"), F.lit(0.0)).alias("predicted")
    )
    return horizon_metrics(test.join(lag, "day", "left").fillna(0.0, subset=["predicted"]), under_weight=under_weight)


def fraud_loss_forecast_job(spark, d):
    """Whole flow: daily table, scores, tuned forest, predictions and metrics; returns the metrics."""
    from dualclock.plans.forecast import fraud_forecast

    result = fraud_forecast(_train(spark, d), read_checked(spark, table_path(d, "card_txn_recent"), TXN_SCHEMA), _log(spark, d), output_dir(spark, "forecast"))
    return result.metrics


# -------------------------------------------------------------------- frames


def flatten_detections_job(spark, d, min_conf: float = 0.1):
    return fr.flatten_detections(_detections(spark, d), _classes(spark, d), min_conf)


def surfer_count_per_frame_job(spark, d, label: str = "Surfer", min_conf: float = 0.1):
    return fr.count_label(_detections(spark, d), _classes(spark, d), label, min_conf)


def throttle_frames_job(spark, d, min_gap_seconds: float = 5.0):
    return fr.throttle_frames(_frames(spark, d), min_gap_seconds)


def crop_box_job(spark, d):
    return fr.crop_box(_frames(spark, d))


def crop_zoom_frames_job(spark, d):
    frames = _frames(spark, d)
    kept = fr.throttle_frames(frames)
    return fr.kept_frames(frames, kept).select("camera_id", "seq", "frame_id", "frame_ts", "image")


def kept_frame_files_job(spark, d):
    """Throttle, crop and zoom, then store each kept frame's pixels under its file name, per camera."""
    frames = _frames(spark, d)
    kept = fr.kept_frames(frames, fr.throttle_frames(frames))
    stored = _stored(spark, kept.select("camera_id", "seq", "frame_id", "file_name", "image"), "kept_frames", partition_by=["camera_id"])
    return stored.select(
        F.col("camera_id").cast("long").alias("camera_id"), "seq", "frame_id", "file_name", F.col("image.height").alias("height"), F.col("image.width").alias("width")
    )


def detect_objects_job(spark, d):
    """Run the brightness-blob detector on every frame (a stand-in for a caller's model)."""
    return fr.detect_objects(_frames(spark, d), bright_blob_detector, model_version="bright-blob")


def bright_blob_detector(img):
    """A tiny detector: one 'Surfer' box around pixels much brighter than the frame's mean, if any."""
    import numpy as np

    g = img.astype(np.float64).mean(axis=2)
    mask = g > g.mean() + 2 * g.std()
    if not mask.any():
        return []
    ys, xs = np.nonzero(mask)
    conf = float(min(1.0, mask.mean() * 10))
    return [(0, conf, float(xs.min()), float(ys.min()), float(xs.max() + 1), float(ys.max() + 1))]


def read_frames_stream_job(spark, d):
    """Replay the frame table as a stream into a Parquet sink, twice: the second run resumes and adds nothing."""
    out = output_dir(spark, "frames_stream")
    for _ in range(2):
        st.run_to_sink(st.read_table_stream(spark, table_path(d, "camera_frames"), FRAMES_SCHEMA), f"{out}/data", f"{out}/checkpoint")
    return spark.read.schema(FRAMES_SCHEMA).parquet(f"{out}/data")


def live_surfer_count_stream_job(spark, d):
    out = output_dir(spark, "surfer_counts")
    dets = st.read_table_stream(spark, table_path(d, "frame_detections"), DETECTIONS_SCHEMA)
    for _ in range(2):
        st.run_to_sink(fr.count_label(dets, _classes(spark, d)), f"{out}/data", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/data").select("frame_id", "camera_id", "frame_ts", "surfers")


def live_crowd_per_minute_job(spark, d):
    """Follow the detections as a stream, twice: the second run resumes and changes nothing."""
    out = output_dir(spark, "crowd")
    dets = st.read_table_stream(spark, table_path(d, "frame_detections"), DETECTIONS_SCHEMA)
    for _ in range(2):
        follow_crowd(dets, _classes(spark, d), out)
    return crowd_per_minute(spark, out)


def surfer_tracks_job(spark, d):
    """Follow surfers through the stream of detections, twice: the second run resumes and changes nothing."""
    out = output_dir(spark, "tracks")
    dets = st.read_table_stream(spark, table_path(d, "frame_detections"), DETECTIONS_SCHEMA)
    for _ in range(2):
        follow_people(dets, _classes(spark, d), out)
    return people_seen(spark, out)


def _kept_stream(spark, d, out: str) -> str:
    """Throttle the frame table as a stream and return the folder of the kept frames."""
    frames = st.read_table_stream(spark, table_path(d, "camera_frames"), FRAMES_SCHEMA)
    st.run_to_sink(st.throttle_stream(frames), f"{out}/kept", f"{out}/checkpoint")
    return f"{out}/kept"


def throttle_frames_stream_job(spark, d):
    return spark.read.parquet(_kept_stream(spark, d, output_dir(spark, "throttle_stream")))


def frame_collector_stream_job(spark, d):
    """Throttle without pixels first, then crop, zoom and store the images of the kept frames."""
    out = output_dir(spark, "collector_stream")
    kept = st.read_stream(spark, _kept_stream(spark, d, out), st.KEPT_STREAM_SCHEMA)
    st.collect_frames(kept, _frames(spark, d), f"{out}/data", f"{out}/checkpoint_images")
    return spark.read.parquet(f"{out}/data").select("camera_id", "seq", "frame_id", "file_name", F.col("image.height").alias("height"), F.col("image.width").alias("width"))
