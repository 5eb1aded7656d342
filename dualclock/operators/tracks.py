"""Follow people from frame to frame, so that each counts once however long they stay in view."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dualclock.operators.frames import class_ids_for
from dualclock.session import ship_package

CORNERS = ["x1", "y1", "x2", "y2"]

#: Seconds after which a person out of view is someone new, and pixels that one may be away from where they are expected.
MAX_GAP, REACH = 5.0, 200.0

TRACK = "camera_id long, first_seen timestamp_ntz, first_frame_id long, x1 double, y1 double, x2 double, y2 double, last_seen timestamp_ntz, end_x double, end_y double, frames int"
_TIME = pa.timestamp("us")
_ARROW = pa.schema(
    [("camera_id", pa.int64()), ("first_seen", _TIME), ("first_frame_id", pa.int64())]
    + [(c, pa.float64()) for c in CORNERS]
    + [("last_seen", _TIME), ("end_x", pa.float64()), ("end_y", pa.float64()), ("frames", pa.int32())]
)

Point = tuple[float, float]


def label_boxes(detections: DataFrame, classes: DataFrame, label: str = "Surfer", min_conf: float = 0.1) -> DataFrame:
    """camera_id, frame_ts, frame_id and corners of the boxes above ``min_conf`` whose class is named ``label``.

    Boxes without four finite corners, and frames without a time, cannot be followed and are left out.
    """
    boxes = detections.withColumn("ids", class_ids_for(classes, label).scalar()).select("camera_id", "frame_ts", "frame_id", "ids", F.explode("detections").alias("box"))
    boxes = boxes.where((F.col("box.conf") > min_conf) & F.array_contains("ids", F.col("box.class_id")) & F.col("frame_ts").isNotNull())
    boxes = boxes.select("camera_id", "frame_ts", "frame_id", *[F.col(f"box.{c}").cast("double").alias(c) for c in CORNERS])
    for corner in CORNERS:
        boxes = boxes.where(F.abs(corner) < math.inf)  # NaN is larger than infinity
    return boxes


@dataclass
class _Track:
    camera: int | None
    first_seen: datetime
    first_frame: int | None
    box: tuple[float, ...]
    last_seen: datetime
    centre: Point
    speed: Point = (0.0, 0.0)
    frames: int = 1

    def expected(self, time: datetime) -> Point:
        ahead = (time - self.last_seen).total_seconds()
        return self.centre[0] + self.speed[0] * ahead, self.centre[1] + self.speed[1] * ahead

    def move(self, time: datetime, centre: Point) -> None:
        passed = (time - self.last_seen).total_seconds()
        self.speed = ((centre[0] - self.centre[0]) / passed, (centre[1] - self.centre[1]) / passed) if passed else (0.0, 0.0)
        self.last_seen, self.centre, self.frames = time, centre, self.frames + 1

    def row(self) -> tuple:
        return (self.camera, self.first_seen, self.first_frame, *self.box, self.last_seen, *self.centre, self.frames)


def _centre(box: tuple[float, ...]) -> Point:
    return (box[0] + box[2]) / 2, (box[1] + box[3]) / 2


def follow(rows: Iterable[tuple], max_gap: float = MAX_GAP, reach: float = REACH) -> Iterator[tuple]:
    """Tracks of boxes that come as (camera, run, time, frame, corners...) in that order.

    Only tracks that can still go on are held. They stay in the order in which they began, which settles ties.
    """
    held: list[_Track] = []
    place = None
    for (camera, run, time, frame), group in groupby(rows, key=itemgetter(0, 1, 2, 3)):
        going = [t for t in held if place == (camera, run) and (time - t.last_seen).total_seconds() <= max_gap]
        if len(going) < len(held):
            kept = set(map(id, going))
            yield from (t.row() for t in held if id(t) not in kept)
        held, place = going, (camera, run)
        boxes = [row[4:] for row in group]
        centres = [_centre(b) for b in boxes]
        pairs = ((math.dist(spot, c), k, b) for k, spot in enumerate([t.expected(time) for t in held]) for b, c in enumerate(centres))
        matched: set[int] = set()
        found: set[int] = set()
        for _, k, b in sorted(p for p in pairs if p[0] <= reach):
            if k not in matched and b not in found:
                held[k].move(time, centres[b])
                matched.add(k)
                found.add(b)
        held += [_Track(camera, time, frame, box, time, centres[b]) for b, box in enumerate(boxes) if b not in found]
    yield from (t.row() for t in held)


def link_tracks(boxes: DataFrame, max_gap: float = MAX_GAP, reach: float = REACH) -> DataFrame:
    """One row for each person followed through ``boxes``: where and when first and last seen, and in how many frames.

    In each frame, people are expected where their last two boxes lead, and the nearest box within ``reach`` pixels is theirs;
    boxes left over are new people. ``boxes`` has the columns of ``label_boxes`` and ``run``: no one is followed from one run
    of a camera to another. Runs are read in parallel, and a task holds only the people in view, however long its run is.
    """
    ship_package(boxes.sparkSession)
    order = ["camera_id", "run", "frame_ts", "frame_id", *CORNERS]

    def tracks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        done: list[tuple] = []
        for row in follow(rows, max_gap, reach):
            done.append(row)
            if len(done) == 10_000:
                yield _batch(done)
                done = []
        yield _batch(done)

    return boxes.select(order).distinct().repartition("camera_id", "run").sortWithinPartitions(order).mapInArrow(tracks, TRACK)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(_ARROW)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _ARROW, strict=True)], schema=_ARROW)
