"""Crowd level per camera and minute from a stream of detections, right again whenever late or repeated frames arrive.

Frames may arrive at any time, so no watermark can close a minute. Each micro-batch stores the counts of its frames and then
takes the minutes that it touches anew from all frames stored so far. Both tables have a part for every day and micro-batch: a
batch that runs again after a stop replaces its own parts, and a late frame reads the frames of its day only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dualclock.operators.frames import count_label

_FRAME = ["camera_id", "frame_id", "frame_ts"]
_MINUTE = "frame_ts - make_dt_interval(0, 0, 0, extract(SECOND FROM frame_ts))"


def store_parts(rows: DataFrame, path: str, batch: int) -> None:
    """Store what a micro-batch found, by day; the same batch replaces what it stored before."""
    parts = rows.withColumn("batch", F.lit(batch)).write.partitionBy("day", "batch")
    parts.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def minute_levels(frames: DataFrame) -> DataFrame:
    """Frames, failed frames, mean and highest count of every camera and minute; ``frames`` may have a frame more than once.

    A frame's count is the highest that any of its rows has. Frames without any count have failed.
    """
    once = frames.groupBy("day", "minute", *_FRAME).agg(F.max("surfers").alias("surfers"))
    return once.groupBy("day", "camera_id", "minute").agg(
        F.count("*").alias("frames"),
        F.count_if(F.col("surfers").isNull()).alias("failed_frames"),
        F.avg("surfers").alias("avg_surfers"),
        F.max("surfers").alias("max_surfers"),
    )


def follow_crowd(detections: DataFrame, classes: DataFrame, out: str, label: str = "Surfer") -> None:
    """Bring the stored minutes below ``out`` up to date with a stream of detections; running it again goes on after a stop."""
    spark = detections.sparkSession

    def revise(arrived: DataFrame, batch: int) -> None:
        frames = count_label(arrived, classes, label).withColumns({"minute": F.expr(_MINUTE), "day": F.to_date("frame_ts")})
        store_parts(frames.groupBy("day", "minute", *_FRAME).agg(F.max("surfers").alias("surfers")), f"{out}/frames", batch)
        stored = spark.read.option("basePath", f"{out}/frames").parquet(f"{out}/frames").where(F.col("batch") <= batch)
        touched = stored.where(F.col("batch") == batch).select("day", "camera_id", "minute").distinct()
        store_parts(minute_levels(stored.join(touched, ["day", "camera_id", "minute"], "left_semi")), f"{out}/minutes", batch)

    query = detections.writeStream.foreachBatch(revise).option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


def crowd_per_minute(spark: SparkSession, out: str) -> DataFrame:
    """The stored minutes as last revised."""
    columns = ["frames", "failed_frames", "avg_surfers", "max_surfers"]
    revisions = spark.read.parquet(f"{out}/minutes").groupBy("camera_id", "minute")
    return revisions.agg(F.max_by(F.struct(*columns), "batch").alias("last")).select("camera_id", "minute", "last.*")
