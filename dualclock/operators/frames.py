"""Camera frames and detector output: boxes, counts, throttling, crops and zooms.

Detections sit on the frame row as ``array<struct<class_id, conf, x1, y1, x2,
y2>>``; counting and flattening use Spark's higher-order array functions, so
they stay in generated code. Pixels are only touched in ``crop_zoom``, which
runs NumPy on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dualclock.functions.numeric import fixed2, wall_epoch_seconds
from dualclock.session import ship_package
from dualclock.sources.tables import BOX_TYPE, IMAGE_TYPE

# Fractional margins of the kept band: top, bottom, left, right.
DEFAULT_CROP = (0.0, 1.0, 0.17, 0.83)


def class_ids_for(classes: DataFrame, label: str) -> DataFrame:
    """One row holding the array of class ids named exactly ``label``."""
    return classes.filter(F.col("class_name") == F.lit(label)).agg(
        F.coalesce(F.collect_set("class_id"), F.array().cast("array<int>")).alias("_ids")
    )


def count_label(detections: DataFrame, classes: DataFrame, label: str = "Surfer", min_conf: float = 0.1) -> DataFrame:
    """Per frame row: boxes above ``min_conf`` (strict) whose class is named ``label``; NULL list stays NULL."""
    ids = class_ids_for(classes, label).scalar()
    boxes = F.col("detections")
    n = F.size(F.filter(boxes, lambda b: (b["conf"] > F.lit(min_conf)) & F.array_contains(F.col("_ids"), b["class_id"])))
    return detections.withColumn("_ids", ids).select(
        "frame_id", "camera_id", "frame_ts", F.when(boxes.isNotNull(), n).cast("int").alias("surfers")
    )


def flatten_detections(detections: DataFrame, classes: DataFrame, min_conf: float = 0.1) -> DataFrame:
    """One row per box above ``min_conf`` with class name, integer corners and a caption."""
    names = classes.select("class_id", "class_name").dropDuplicates(["class_id"])
    boxes = detections.select(
        "frame_id", "camera_id", "frame_ts", F.posexplode("detections").alias("box_index", "b")
    ).filter(F.col("b.conf") > F.lit(min_conf))
    # The class table is the detector's fixed list of names: a handful of rows.
    j = boxes.join(F.broadcast(names), boxes["b.class_id"] == names["class_id"], "left")
    conf = F.col("b.conf")
    return j.select(
        "frame_id",
        "camera_id",
        "frame_ts",
        F.col("box_index").cast("int").alias("box_index"),
        F.col("b.class_id").alias("class_id"),
        "class_name",
        conf.alias("conf"),
        *[F.col(f"b.{c}").cast("int").alias(c) for c in ("x1", "y1", "x2", "y2")],
        F.when(F.col("class_name").isNotNull(), F.concat(F.col("class_name"), F.lit(" "), fixed2(conf))).alias("caption"),
    )


def crop_box(frames: DataFrame, top: float = 0.0, bottom: float = 1.0, left: float = 0.17, right: float = 0.83) -> DataFrame:
    """Pixel bounds of the central band: floors of double products; upper bounds are exclusive."""
    h = F.col("image.height")
    w = F.col("image.width")

    def fl(dim, frac):
        return F.floor(dim.cast("double") * F.lit(float(frac))).cast("int")

    return frames.select(
        "frame_id",
        h.alias("height"),
        w.alias("width"),
        fl(h, top).alias("y1"),
        fl(h, bottom).alias("y2"),
        fl(w, left).alias("x1"),
        fl(w, right).alias("x2"),
    )


def _cubic_weights(n_out: int, n_in: int, a: float = -0.75) -> tuple[np.ndarray, np.ndarray]:
    """Indices and weights of a bicubic resize along one axis (half-pixel centres, replicated border)."""
    scale = n_in / n_out
    src = (np.arange(n_out) + 0.5) * scale - 0.5
    i0 = np.floor(src).astype(int)
    t = src - i0
    offs = np.arange(-1, 3)
    d = np.abs(t[:, None] - offs[None, :])
    w = np.where(d <= 1, (a + 2) * d**3 - (a + 3) * d**2 + 1, np.where(d < 2, a * d**3 - 5 * a * d**2 + 8 * a * d - 4 * a, 0.0))
    idx = np.clip(i0[:, None] + offs[None, :], 0, n_in - 1)
    return idx, w


def resize_bicubic(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bicubic resize of an (h, w, c) uint8 array, separable, rounded and clipped to uint8."""
    h, w = img.shape[:2]
    ri, rw = _cubic_weights(out_h, h)
    ci, cw = _cubic_weights(out_w, w)
    x = img.astype(np.float64)
    rows = np.einsum("ok,okwc->owc", rw, x[ri])
    out = np.einsum("pk,opkc->opc", cw, rows[:, ci])
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def crop_zoom_image(data: bytes, h: int, w: int, c: int, box: tuple[int, int, int, int]) -> bytes:
    """Crop rows y1..y2-1 and columns x1..x2-1, then resize back to (h, w)."""
    y1, y2, x1, x2 = box
    img = np.frombuffer(data, dtype=np.uint8).reshape(h, w, c)
    part = img[y1:y2, x1:x2]
    if part.size == 0:
        raise ValueError(f"the crop {box} holds no pixel of a {h} x {w} image")
    return resize_bicubic(part, h, w).tobytes()


def crop_zoom(frames: DataFrame, top: float = 0.0, bottom: float = 1.0, left: float = 0.17, right: float = 0.83) -> DataFrame:
    """Replace each frame's pixels by its central band zoomed back to the original size."""
    ship_package(frames.sparkSession)
    out_schema = frames.schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            images = []
            for im in pdf["image"]:
                h, w, c = int(im["height"]), int(im["width"]), int(im["nChannels"])
                box = (int(np.floor(h * top)), int(np.floor(h * bottom)), int(np.floor(w * left)), int(np.floor(w * right)))
                new = dict(im)
                new["data"] = crop_zoom_image(im["data"], h, w, c, box)
                images.append(new)
            pdf = pdf.copy()
            pdf["image"] = images
            yield pdf

    return frames.mapInPandas(run, out_schema)


# ---------------------------------------------------------------- throttling

THROTTLE_SCHEMA = T.StructType(
    [
        T.StructField("camera_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("frame_id", T.LongType()),
        T.StructField("frame_ts", T.TimestampNTZType()),
    ]
)


def _micros(ts: pd.Series) -> np.ndarray:
    return ts.values.astype("datetime64[us]").astype(np.int64)


def _chain_tables(t: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """next kept index, chain length and chain end for every frame of a sorted chunk."""
    n = len(t)
    nxt = np.searchsorted(t, t + gap, side="left")
    cnt = np.ones(n, dtype=np.int64)
    last = np.arange(n)
    for i in range(n - 1, -1, -1):
        j = nxt[i]
        if j < n:
            cnt[i] = cnt[j] + 1
            last[i] = last[j]
    return nxt, cnt, last


SUMMARY_SCHEMA = "camera_id long, chunk long, cand int, cand_us long, kept long, exit_us long"
CHOICE_SCHEMA = "camera_id long, chunk long, cand int, seq0 long"


def throttle_frames(frames: DataFrame, min_gap_seconds: float = 5.0, chunk_seconds: int = 3600) -> DataFrame:
    """Per camera keep a frame when ``min_gap`` has passed since the last kept one; number kept frames from 0.

    A frame id that occurs more than once counts at its earliest time. Each
    decision depends on the last kept frame, so the scan is sequential
    per camera. It is split into fixed time chunks that run in parallel: the
    state entering a chunk only decides which of the frames in its first
    ``min_gap`` is kept first, so each chunk reports, for every such entry
    frame, how many frames it keeps and where its chain ends. A per-camera
    pass over these small summaries picks each chunk's entry frame and its
    first number, and the chunks then emit their kept frames. A chunk holds
    at most ``chunk_seconds`` of one camera's frames and a summary a handful
    of rows per chunk, so no task ever holds a whole camera.
    """
    ship_package(frames.sparkSession)
    gap = int(round(min_gap_seconds * 1_000_000))
    rows = (
        frames.groupBy("frame_id")
        .agg(F.min(F.struct("frame_ts", "camera_id")).alias("first"))
        .select("first.camera_id", "frame_id", "first.frame_ts")
        .withColumn("chunk", F.floor(wall_epoch_seconds(F.col("frame_ts")) / F.lit(int(chunk_seconds))).cast("long"))
    )

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["frame_ts", "frame_id"], kind="mergesort")
        t = _micros(pdf["frame_ts"])
        _, cnt, last = _chain_tables(t, gap)
        m = int(np.searchsorted(t, t[0] + gap, side="left"))
        cands = np.arange(min(m, len(t) - 1) + 1)
        return pd.DataFrame(
            {
                "camera_id": pdf["camera_id"].iloc[0],
                "chunk": pdf["chunk"].iloc[0],
                "cand": cands.astype(np.int32),
                "cand_us": t[cands],
                "kept": cnt[cands],
                "exit_us": t[last[cands]],
            }
        )

    summary = rows.groupBy("camera_id", "chunk").applyInPandas(summarize, SUMMARY_SCHEMA)

    def stitch(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["chunk", "cand"], kind="mergesort")
        out_chunk, out_cand, out_seq = [], [], []
        state = None
        seq = 0
        for chunk, g in pdf.groupby("chunk", sort=True):
            cand_us = g["cand_us"].to_numpy()
            if state is None:
                state = int(cand_us[0])
            k = int(np.searchsorted(cand_us, state + gap, side="left"))
            if k < len(cand_us):
                row = g.iloc[k]
                out_chunk.append(chunk)
                out_cand.append(int(row["cand"]))
                out_seq.append(seq)
                seq += int(row["kept"])
                state = int(row["exit_us"])
        return pd.DataFrame(
            {"camera_id": pdf["camera_id"].iloc[0], "chunk": out_chunk, "cand": out_cand, "seq0": out_seq}
        ).astype({"chunk": "int64", "cand": "int32", "seq0": "int64"})

    choices = summary.groupBy("camera_id").applyInPandas(stitch, CHOICE_SCHEMA)
    work = rows.join(choices, ["camera_id", "chunk"], "inner")

    def emit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["frame_ts", "frame_id"], kind="mergesort")
        t = _micros(pdf["frame_ts"])
        nxt, _, _ = _chain_tables(t, gap)
        i = int(pdf["cand"].iloc[0])
        picked = []
        while i < len(t):
            picked.append(i)
            i = int(nxt[i])
        sel = pdf.iloc[picked]
        return pd.DataFrame(
            {
                "camera_id": sel["camera_id"].to_numpy(),
                "seq": (int(pdf["seq0"].iloc[0]) + np.arange(len(picked))).astype(np.int32),
                "frame_id": sel["frame_id"].to_numpy(),
                "frame_ts": sel["frame_ts"].to_numpy(),
            }
        )

    return work.groupBy("camera_id", "chunk").applyInPandas(emit, THROTTLE_SCHEMA)


def frame_file_name(seq) -> F.Column:
    """'frame_' and the number padded with zeros to at least four digits."""
    return F.format_string("frame_%04d", seq)


def kept_frames(frames: DataFrame, kept: DataFrame, crop=DEFAULT_CROP) -> DataFrame:
    """Kept frames with their image cropped and zoomed and their file name."""
    # Only kept frames bring their pixels to the step that removes repeated rows.
    j = frames.select("frame_id", "frame_ts", "camera_id", "image").join(kept, ["frame_id", "frame_ts", "camera_id"]).dropDuplicates(["frame_id"])
    zoomed = crop_zoom(j.select("camera_id", "seq", "frame_id", "frame_ts", "image"), *crop)
    return zoomed.withColumn("file_name", frame_file_name(F.col("seq")))


def detect_objects(frames: DataFrame, detector: Callable[[np.ndarray], list[tuple]], model_version: str = "custom", skip_errors: bool = False) -> DataFrame:
    """Run a caller-supplied detector on every frame; it maps an (h, w, c) uint8 array to boxes.

    A box is ``(class_id, conf, x1, y1, x2, y2)``. The detector runs once per
    Arrow batch inside the tasks. A detector that raises fails the job; with
    ``skip_errors`` that frame gets a NULL list instead.
    """
    ship_package(frames.sparkSession)
    schema = T.StructType(
        [
            T.StructField("frame_id", T.LongType()),
            T.StructField("camera_id", T.LongType()),
            T.StructField("frame_ts", T.TimestampNTZType()),
            T.StructField("model_version", T.StringType()),
            T.StructField("detections", T.ArrayType(BOX_TYPE)),
        ]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for im in pdf["image"]:
                arr = np.frombuffer(im["data"], dtype=np.uint8).reshape(int(im["height"]), int(im["width"]), int(im["nChannels"]))
                try:
                    boxes = [
                        {"class_id": int(b[0]), "conf": float(b[1]), "x1": float(b[2]), "y1": float(b[3]), "x2": float(b[4]), "y2": float(b[5])}
                        for b in detector(arr)
                    ]
                except Exception:
                    if not skip_errors:
                        raise
                    boxes = None
                out.append(boxes)
            yield pd.DataFrame(
                {
                    "frame_id": pdf["frame_id"],
                    "camera_id": pdf["camera_id"],
                    "frame_ts": pdf["frame_ts"],
                    "model_version": model_version,
                    "detections": out,
                }
            )

    return frames.select("frame_id", "camera_id", "frame_ts", "image").mapInPandas(run, schema)


__all__ = [
    "IMAGE_TYPE",
    "class_ids_for",
    "count_label",
    "crop_box",
    "crop_zoom",
    "detect_objects",
    "flatten_detections",
    "frame_file_name",
    "kept_frames",
    "resize_bicubic",
    "throttle_frames",
]
