"""People keep their identity from frame to frame, and the stream keeps every track right whatever the order of arrival."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from dualclock.operators.tracks import follow
from dualclock.plans import jobs
from dualclock.sources.tables import DETECTIONS_SCHEMA
from dualclock.streaming.jobs import read_stream
from dualclock.streaming.tracks import follow_people, people_seen

START = datetime(2024, 1, 1, 23, 59, 55)


def frames_of(*paths: dict[float, tuple[float, float]]) -> list[tuple]:
    """Boxes of ten pixels around the places of people at some seconds."""
    rows = [(1, 0, START + timedelta(seconds=s), int(s * 10), x - 5, y - 5, x + 5, y + 5) for path in paths for s, (x, y) in path.items()]
    return sorted(rows)


def ends(rows: list[tuple]) -> set[tuple]:
    return {((r[3] + r[5]) / 2, (r[4] + r[6]) / 2, r[8], r[9], r[10]) for r in follow(rows)}


def test_people_who_cross_keep_their_identity():
    """Two people swap sides; by place alone they would swap identities in the middle."""
    right = {s: (100.0 * s, 0.0) for s in range(7)}
    left = {s: (600.0 - 100 * s, 20.0) for s in range(7)}
    assert ends(frames_of(right, left)) == {(0, 0, 600, 0, 7), (600, 20, 0, 20, 7)}


def test_gaps_and_distances_end_tracks():
    """Five seconds and 200 pixels still belong together; more does not."""
    assert ends(frames_of({0: (0, 0), 5: (200, 0)})) == {(0, 0, 200, 0, 2)}
    assert len(list(follow(frames_of({0: (0, 0), 5.1: (0, 0)})))) == 2
    assert len(list(follow(frames_of({0: (0, 0), 1: (201, 0)})))) == 2
    assert list(follow([])) == []


def literal_tracks(frames: dict) -> list[tuple]:
    """All tracks of one camera, found by taking the best of all pairs again and again."""
    tracks: list[list] = []
    for (time, frame), boxes in sorted(frames.items()):
        free, boxes = [t for t in tracks if (time - t[-1][0]).total_seconds() <= 5], sorted(boxes)
        while True:
            options = []
            for t in free:
                (t1, _, a), (t0, _, b) = t[-1], t[-2] if len(t) > 1 else t[-1]
                ca, cb = ((a[0] + a[2]) / 2, (a[1] + a[3]) / 2), ((b[0] + b[2]) / 2, (b[1] + b[3]) / 2)
                step = (t1 - t0).total_seconds()
                spot = [p + ((p - q) / step if step else 0) * (time - t1).total_seconds() for p, q in zip(ca, cb, strict=True)]
                for box in boxes:
                    away = ((spot[0] - (box[0] + box[2]) / 2) ** 2 + (spot[1] - (box[1] + box[3]) / 2) ** 2) ** 0.5
                    if away <= 200:
                        options.append((round(away, 9), t[0], box, t))
            if not options:
                break
            *_, box, track = min(options, key=lambda o: o[:3])
            track.append((time, frame, box))
            free = [t for t in free if t is not track]
            boxes.remove(box)
        tracks += [[(time, frame, box)] for box in boxes]
    return [(t[0][0], t[0][1], *t[0][2], t[-1][0], len(t)) for t in tracks]


@pytest.fixture(scope="module")
def literal(spark, data_root):
    ids = {r.class_id for r in spark.read.parquet(f"{data_root}/sf0.001/detector_classes.parquet").collect() if r.class_name == "Surfer"}
    cameras = defaultdict(lambda: defaultdict(set))
    for r in spark.read.parquet(f"{data_root}/sf0.001/frame_detections.parquet").collect():
        for b in r.detections or []:
            if b.conf is not None and b.conf > 0.1 and b.class_id in ids:
                cameras[r.camera_id][r.frame_ts, r.frame_id].add((b.x1, b.y1, b.x2, b.y2))
    return sorted((camera, *t) for camera, frames in cameras.items() for t in literal_tracks(frames))


def shown(tracks) -> list[tuple]:
    return sorted(map(tuple, tracks.drop("end_x", "end_y").collect()))


def test_tracks_equal_a_literal_search(spark, data_root, literal):
    assert shown(jobs.surfer_tracks_job(spark, f"{data_root}/sf0.001")) == literal


@pytest.mark.parametrize("key", ["-unix_date(to_date(frame_ts))", "xxhash64(frame_id)"])
def test_late_frames_revise_tracks(spark, data_root, literal, tmp_path, key):
    """Four files, one to a batch, with a stop after two; some rows come twice."""
    table = spark.read.parquet(f"{data_root}/sf0.001/frame_detections.parquet")
    rows = table.union(table.where("frame_id % 5 = 0")).withColumn("part", F.expr(f"ntile(4) OVER (ORDER BY {key}, hash(frame_ts))")).cache()
    classes = spark.read.parquet(f"{data_root}/sf0.001/detector_classes.parquet")
    for parts in ((1, 2), (3, 4)):
        for part in parts:
            rows.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        follow_people(read_stream(spark, str(tmp_path / "in"), DETECTIONS_SCHEMA, max_files=1), classes, str(tmp_path / "out"))
    assert shown(people_seen(spark, str(tmp_path / "out"))) == literal
