"""The stream of detections keeps every minute right, whatever the order and the files that frames arrive in."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dualclock.plans import jobs
from dualclock.sources.tables import DETECTIONS_SCHEMA
from dualclock.streaming.crowd import crowd_per_minute, follow_crowd
from dualclock.streaming.jobs import read_stream


@pytest.mark.parametrize("order", ["frame_ts", "reverse", "shuffled"])
def test_late_frames_revise_their_minutes(spark, data_root, tmp_path, order):
    """Six files, one to a batch, with a stop after three; some frames are repeated with another count."""
    folder = f"{data_root}/sf0.001"
    table = spark.read.parquet(f"{folder}/frame_detections.parquet")
    again = table.where("frame_id % 5 = 0").withColumn("detections", F.when(F.col("frame_id") % 10 == 0, F.slice("detections", 1, 1)))
    rows = table.union(again).withColumn("key", {"frame_ts": F.col("frame_ts").cast("string"), "reverse": F.concat(F.lit("-"), F.xxhash64(F.to_date("frame_ts")).cast("string")), "shuffled": F.xxhash64("frame_id", "detections").cast("string")}[order])
    parts = rows.withColumn("part", F.expr("ntile(6) OVER (ORDER BY key)")).drop("key").cache()
    classes = spark.read.parquet(f"{folder}/detector_classes.parquet")
    for first in (1, 4):
        for part in range(first, first + 3):
            parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        follow_crowd(read_stream(spark, str(tmp_path / "in"), DETECTIONS_SCHEMA, max_files=1), classes, str(tmp_path / "out"))
    found = sorted(map(tuple, crowd_per_minute(spark, str(tmp_path / "out")).collect()))
    assert found == sorted(map(tuple, jobs.live_crowd_per_minute_job(spark, folder).collect()))
