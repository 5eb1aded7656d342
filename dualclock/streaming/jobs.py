"""Streaming jobs: frame replay, live surfer counts and the throttled frame collector.

Sources are Parquet folders read with a declared schema; each job writes to a
Parquet sink with a checkpoint, so a stopped job resumes where it left off and
the file sink's log keeps every row exactly once across restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dualclock.operators.frames import DEFAULT_CROP, frame_file_name, kept_frames
from dualclock.session import ship_package
from dualclock.sources.tables import DETECTIONS_SCHEMA, FRAMES_SCHEMA


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """A Parquet folder as an unbounded stream with a declared schema."""
    r = spark.readStream.schema(schema)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(folder)


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet table as a stream, whether it is stored as one file or as a folder of part files."""
    folder, _, name = path.rstrip("/").rpartition("/")
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}"):
        return read_stream(spark, folder, schema, name, max_files)  # a stream source must be a folder
    return read_stream(spark, path, schema, None, max_files)


def read_frames(spark: SparkSession, folder: str, streaming: bool = True, file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Camera frames from a folder, as a batch or as a stream."""
    if streaming:
        return read_stream(spark, folder, FRAMES_SCHEMA, file_glob, max_files)
    r = spark.read.schema(FRAMES_SCHEMA)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    return r.parquet(folder)


def run_to_sink(stream: DataFrame, sink: str, checkpoint: str, mode: str = "append") -> None:
    """Process everything available now into a Parquet sink, then stop; rerunning resumes from the checkpoint."""
    q = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode(mode).trigger(availableNow=True).start()
    q.awaitTermination()


KEPT_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("camera_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("frame_id", T.LongType()),
        T.StructField("frame_ts", T.TimestampNTZType()),
    ]
)
STATE_SCHEMA = T.StructType([T.StructField("last_us", T.LongType()), T.StructField("next_seq", T.LongType())])


def throttle_stream(frames: DataFrame, min_gap_seconds: float = 5.0) -> DataFrame:
    """Streaming throttle: state per camera is (last kept time, next number), kept across batches and restarts.

    Within a micro-batch frames are taken in (frame_ts, frame_id) order. The
    first frame a camera ever sends starts its clock and is not kept; a frame
    older than the last kept one arrives too late and is skipped, so the stream
    equals the batch result when files arrive in time order. Pixels stay out of
    the state and the shuffle; ``collect_frames`` fetches them for kept frames.
    """
    ship_package(frames.sparkSession)
    gap = int(round(min_gap_seconds * 1_000_000))

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True)
        pdf = pdf.sort_values(["frame_ts", "frame_id"], kind="mergesort").drop_duplicates(subset=["frame_id"])
        t = pdf["frame_ts"].values.astype("datetime64[us]").astype(np.int64)
        if state.exists:
            last, seq = state.get
        else:
            last, seq = int(t[0]), 0
        picked, seqs = [], []
        for i, ti in enumerate(t):
            if ti - last >= gap:
                picked.append(i)
                seqs.append(seq)
                seq += 1
                last = int(ti)
        state.update((int(last), int(seq)))
        sel = pdf.iloc[picked]
        yield pd.DataFrame(
            {
                "camera_id": sel["camera_id"].to_numpy(),
                "seq": np.asarray(seqs, dtype=np.int32),
                "frame_id": sel["frame_id"].to_numpy(),
                "frame_ts": sel["frame_ts"].to_numpy(),
            }
        )

    return frames.select("camera_id", "frame_id", "frame_ts").groupBy("camera_id").applyInPandasWithState(
        step, KEPT_STREAM_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def collect_frames(kept: DataFrame, frames: DataFrame, sink: str, checkpoint: str, crop=DEFAULT_CROP) -> None:
    """Store the cropped and zoomed images of a stream of kept frames, taking pixels from the frame table.

    Each micro-batch has a folder of its own below ``sink``, so a batch that runs again after a stop replaces itself.
    """

    def store(batch: DataFrame, number: int) -> None:
        kept_frames(frames, batch, crop).write.mode("overwrite").parquet(f"{sink}/batch={number}")

    query = kept.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


__all__ = [
    "DETECTIONS_SCHEMA",
    "FRAMES_SCHEMA",
    "frame_file_name",
    "collect_frames",
    "read_frames",
    "read_stream",
    "read_table_stream",
    "run_to_sink",
    "throttle_stream",
]
