"""Frames and detections: throttle against a sequential scan, crop bounds, counts, streams equal batch."""

from __future__ import annotations

import datetime as dt
import random
import shutil

import numpy as np

from dualclock.operators.frames import count_label, crop_box, resize_bicubic, throttle_frames
from dualclock.sources.tables import CLASSES_SCHEMA, DETECTIONS_SCHEMA, FRAMES_SCHEMA
from dualclock.plans import jobs
from dualclock.streaming import jobs as st


def _sequential(frames, gap):
    out = {}
    for cam in sorted({c for c, _, _ in frames}):
        fs = sorted((ts, fid) for c, fid, ts in frames if c == cam)
        last, seq, kept = fs[0][0], 0, []
        for ts, fid in fs:
            if (ts - last).total_seconds() >= gap:
                kept.append((cam, seq, fid, ts))
                seq += 1
                last = ts
        out[cam] = kept
    return [r for cam in out for r in out[cam]]


def test_throttle_matches_sequential_scan(spark):
    rng = random.Random(11)
    t0 = dt.datetime(2025, 4, 1, 6)
    frames, fid = [], 0
    for cam in range(3):
        t = t0
        for _ in range(400):
            t += dt.timedelta(milliseconds=rng.choice([200, 700, 1500, 4000, 4999, 5000, 9000, 60000]))
            frames.append((cam, fid, t))
            fid += 1
            if rng.random() < 0.05:  # a repeated row, as after a reconnect
                frames.append((cam, fid - 1, t))
    df = spark.createDataFrame(frames, "camera_id long, frame_id long, frame_ts timestamp_ntz")
    want = _sequential(list(set(frames)), 5.0)
    for chunk in (3600, 60, 13):
        got = sorted(tuple(r) for r in throttle_frames(df, chunk_seconds=chunk).collect())
        assert got == sorted(want)


def test_crop_box_bounds(spark):
    df = spark.createDataFrame([(1, (None, 1080, 1920, 3, 16, b"")), (2, (None, 9, 16, 3, 16, b""))], FRAMES_SCHEMA.simpleString().replace("frame_ts:timestamp_ntz,", "").replace("camera_id:bigint,", ""))
    got = {r["frame_id"]: (r["x1"], r["x2"], r["y1"], r["y2"]) for r in crop_box(df).collect()}
    assert got[1] == (326, 1593, 0, 1080) and got[2] == (2, 13, 0, 9)


def test_resize_identity_and_constant():
    img = (np.arange(9 * 16 * 3) % 256).astype(np.uint8).reshape(9, 16, 3)
    assert np.array_equal(resize_bicubic(img, 9, 16), img)
    const = np.full((5, 7, 3), 77, dtype=np.uint8)
    assert np.all(resize_bicubic(const, 9, 16) == 77)


def test_surfer_counts_empty_null_and_threshold(spark):
    ts = dt.datetime(2025, 4, 1, 8)
    boxes = [(0, 0.5, 0.0, 0.0, 1.0, 1.0), (0, 0.1, 0.0, 0.0, 1.0, 1.0), (1, 0.9, 0.0, 0.0, 1.0, 1.0), (5, 0.9, 0.0, 0.0, 1.0, 1.0)]
    det = spark.createDataFrame([(1, 1, ts, "v", boxes), (2, 1, ts, "v", []), (3, 1, ts, "v", None)], DETECTIONS_SCHEMA)
    classes = spark.createDataFrame([(0, "Surfer"), (1, "Board")], CLASSES_SCHEMA)
    got = {r["frame_id"]: r["surfers"] for r in count_label(det, classes).collect()}
    assert got == {1: 1, 2: 0, 3: None}


def test_streams_equal_batch_across_files_and_restart(spark, tmp_path, data_root):
    src = f"{data_root}/sf0.01"
    frames = spark.read.parquet(f"{src}/camera_frames.parquet")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    parts = frames.randomSplit([1.0, 1.0, 1.0], seed=5)
    # Files arrive one by one; the job runs after each, and once more with nothing new.
    for i, p in enumerate(parts):
        stage = tmp_path / f"stage{i}"
        p.coalesce(1).write.parquet(str(stage))
        for f in stage.glob("*.parquet"):
            shutil.copy(f, inbox / f"part{i}.parquet")
        st.run_to_sink(st.read_frames(spark, str(inbox), streaming=True), sink, ckpt)
    st.run_to_sink(st.read_frames(spark, str(inbox), streaming=True), sink, ckpt)
    out = spark.read.schema(FRAMES_SCHEMA).parquet(sink)
    assert sorted(r[0] for r in out.select("frame_id").collect()) == sorted(r[0] for r in frames.select("frame_id").collect())


def test_throttle_stream_keeps_state_across_restarts(spark, tmp_path, data_root):
    frames = spark.read.schema(FRAMES_SCHEMA).parquet(f"{data_root}/sf0.01/camera_frames.parquet")
    bounds = frames.selectExpr("percentile(unix_micros(cast(frame_ts as timestamp)), array(0.33, 0.66)) as q").first()["q"]
    micros = "unix_micros(cast(frame_ts as timestamp))"
    pieces = [
        frames.filter(f"{micros} < {bounds[0]}"),
        frames.filter(f"{micros} >= {bounds[0]} and {micros} < {bounds[1]}"),
        frames.filter(f"{micros} >= {bounds[1]}"),
    ]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    # Files arrive in capture order; the job stops after each and resumes from its checkpoint.
    for i, p in enumerate(pieces):
        stage = tmp_path / f"stage{i}"
        p.coalesce(1).write.parquet(str(stage))
        for f in stage.glob("*.parquet"):
            shutil.copy(f, inbox / f"part{i}.parquet")
        kept = st.throttle_stream(st.read_frames(spark, str(inbox), streaming=True))
        st.run_to_sink(kept, sink, ckpt)
    got = sorted(tuple(r) for r in spark.read.parquet(sink).select("camera_id", "seq", "frame_id", "frame_ts").collect())
    want = sorted(tuple(r) for r in throttle_frames(frames).collect())
    assert got == want


def test_stream_jobs_read_tables_of_one_file_and_of_many(spark, tmp_path, data_root):
    """A folder of part files gives what the single file gives, and both equal the batch jobs."""
    folder = f"{data_root}/sf0.001"
    for name in ("camera_frames", "frame_detections", "detector_classes"):
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    ordered = lambda df: sorted(map(tuple, df.collect()))
    for source in (folder, str(tmp_path)):
        frames = jobs.read_frames_stream_job(spark, source).select("frame_id", "frame_ts")
        assert ordered(frames) == ordered(spark.read.parquet(f"{folder}/camera_frames.parquet").select("frame_id", "frame_ts"))
        assert jobs.live_surfer_count_stream_job(spark, source).count() == spark.read.parquet(f"{folder}/frame_detections.parquet").count()
        kept = ordered(jobs.throttle_frames_stream_job(spark, source))
        images = ordered(jobs.frame_collector_stream_job(spark, source))
        assert [r[:3] for r in kept] == [r[:3] for r in images]
        assert kept == ordered(jobs.throttle_frames_job(spark, folder))


def test_a_repeated_frame_id_counts_once_at_its_earliest_time(spark):
    start = dt.datetime(2025, 4, 1, 8)
    rows = [(1, 0), (2, 6), (2, 13), (3, 12), (4, 18)]
    frames = spark.createDataFrame([(i, 1, start + dt.timedelta(seconds=s)) for i, s in rows], "frame_id long, camera_id long, frame_ts timestamp_ntz")
    assert [r.frame_id for r in throttle_frames(frames).orderBy("seq").collect()] == [2, 3, 4]
