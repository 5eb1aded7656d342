"""People followed through a stream of detections, with stored tracks made anew when late frames change them.

A late frame can change every track of its run: the days of one camera over which someone was always in view within the longest
gap. Each micro-batch stores its boxes and the time that they span on each day, finds the runs that it touches from those spans,
and follows people through these runs again. A batch that runs again after a stop replaces its own parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dualclock.operators.tracks import MAX_GAP, REACH, TRACK, label_boxes, link_tracks
from dualclock.streaming.crowd import store_parts

_BOXES = "camera_id long, frame_ts timestamp_ntz, frame_id long, x1 double, y1 double, x2 double, y2 double, day date, batch long"
_SPANS = "camera_id long, first timestamp_ntz, last timestamp_ntz, day date, batch long"


def touched_days(spans: DataFrame, batch: int, max_gap: float = MAX_GAP) -> DataFrame:
    """Cameras and days of all runs in which a batch has boxes, each day with the first one of its run as ``run``.

    ``spans`` has a row for each camera, day and batch; the windows run over the days of one camera.
    """
    days = spans.groupBy("camera_id", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("batch").alias("latest"))
    own = Window.partitionBy("camera_id").orderBy("day")
    starts = F.lag("last").over(own).isNull() | (F.col("first") > F.lag("last").over(own) + F.make_dt_interval(secs=F.lit(max_gap)))
    days = days.withColumn("start", F.when(starts, F.col("day"))).withColumn("run", F.max("start").over(own))
    latest = F.max("latest").over(Window.partitionBy("camera_id", "run"))
    return days.withColumn("latest", latest).where(F.col("latest") == batch).select("camera_id", "day", "run")


def follow_people(detections: DataFrame, classes: DataFrame, out: str, label: str = "Surfer", max_gap: float = MAX_GAP, reach: float = REACH) -> None:
    """Bring the stored tracks below ``out`` up to date with a stream of detections; running it again goes on after a stop."""
    spark = detections.sparkSession

    def revise(arrived: DataFrame, batch: int) -> None:
        store_parts(label_boxes(arrived, classes, label).distinct().withColumn("day", F.to_date("frame_ts")), f"{out}/boxes", batch)
        boxes = spark.read.schema(_BOXES).parquet(f"{out}/boxes").where(F.col("batch") <= batch)
        spans = boxes.where(F.col("batch") == batch).groupBy("camera_id", "day").agg(F.min("frame_ts").alias("first"), F.max("frame_ts").alias("last"))
        store_parts(spans, f"{out}/spans", batch)
        days = touched_days(spark.read.schema(_SPANS).parquet(f"{out}/spans").where(F.col("batch") <= batch), batch, max_gap)
        store_parts(days, f"{out}/revisions", batch)
        days = days.withColumnsRenamed({"camera_id": "camera", "day": "touched"})
        again = boxes.join(days, F.col("camera_id").eqNullSafe(F.col("camera")) & (F.col("day") == F.col("touched")))
        store_parts(link_tracks(again, max_gap, reach).withColumn("day", F.to_date("first_seen")), f"{out}/tracks", batch)

    query = detections.writeStream.foreachBatch(revise).option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


def people_seen(spark: SparkSession, out: str) -> DataFrame:
    """The stored tracks as last revised."""
    tracks = spark.read.schema(f"{TRACK}, day date, batch long").parquet(f"{out}/tracks")
    revisions = spark.read.schema("camera_id long, run date, day date, batch long").parquet(f"{out}/revisions")
    latest = revisions.groupBy(F.col("camera_id").alias("camera"), F.col("day").alias("revised")).agg(F.max("batch").alias("last"))
    same = F.col("camera_id").eqNullSafe(F.col("camera")) & (F.col("day") == F.col("revised")) & (F.col("batch") == F.col("last"))
    return tracks.join(latest, same, "left_semi").drop("day", "batch")
