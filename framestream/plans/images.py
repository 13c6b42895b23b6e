"""Image and detection jobs over a folder of frame tables.

Pixel work runs in Arrow-batched UDFs on executors; the frame metadata,
joins and counts stay in built-in expressions.  Each function takes a
session and the folder of tables and returns a lazy DataFrame.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framestream import schemas as S
from framestream.functions import pixels, times
from framestream.operators import detection, frames, images, motion, tracks
from framestream.plans.batch import records, valid
from framestream.sources import messages, storage, tables

DEFAULT_CASCADE = "cascade-a"


def decode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return images.decode_frames(records(spark, data_dir, wide=True))


def rescale_frames(spark: SparkSession, data_dir: str, percent: float = 25) -> DataFrame:
    return images.rescale_frames(valid(spark, data_dir, wide=True), percent).select(
        *S.RECORD_KEY, "out_height", "out_width", "payload", "error"
    )


def grayscale_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return images.grayscale_frames(valid(spark, data_dir, wide=True)).select(
        *S.RECORD_KEY, "height", "width", "gray", "mean_gray"
    )


def convolve_frames(spark: SparkSession, data_dir: str, kernel=None) -> DataFrame:
    """Convolve every valid frame with ``kernel`` (by default the sigma-2
    Gaussian the processing job blurs with)."""
    k = pixels.gaussian_kernel(2) if kernel is None else np.asarray(kernel, dtype=np.float64)
    return images.convolve_frames(valid(spark, data_dir, wide=True), k).select(*S.RECORD_KEY, "height", "width", "payload")


def blur_frames(spark: SparkSession, data_dir: str, sigma: float = 2) -> DataFrame:
    return images.blur_frames(valid(spark, data_dir, wide=True), sigma).select(*S.RECORD_KEY, "height", "width", "payload")


def encode_frames_jpeg(spark: SparkSession, data_dir: str, quality: int = 95) -> DataFrame:
    """Encode every valid frame as JPEG for the wire and decode it back, as a
    viewer would: the JPEG, its size, and the decoded pixels."""
    coded = images.encode_jpeg(valid(spark, data_dir, wide=True).select(*S.RECORD_KEY, "height", "width", "payload"), quality)
    back = images.decode_jpeg(coded.withColumnRenamed("payload", "raw"))
    return back.select(
        *S.RECORD_KEY,
        "height",
        "width",
        "jpeg",
        F.length("jpeg").alias("jpeg_bytes"),
        F.col("payload").alias("decoded"),
        "error",
    )


def camera_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the picture changes between neighbouring frames of each camera,
    to find activity where no detector runs."""
    first = storage.materialize(motion.first_records(valid(spark, data_dir)))
    # the archive's own copies of a record are left in: they need no shuffle of their own here
    parsed = frames.valid_frames(frames.parse_frames(messages.read_frame_messages(spark, data_dir)))
    return motion.camera_motion(first, images.grayscale_frames(parsed))


def map_frames(spark: SparkSession, data_dir: str, steps=None) -> DataFrame:
    """Run a chain of per-frame functions; by default mirror each frame left
    to right and reduce it to luma, as a viewer-side preview would."""
    chain = steps or (lambda img: img[:, ::-1, :], pixels.to_gray)
    return images.map_frames(valid(spark, data_dir, wide=True), *chain).select(
        *S.RECORD_KEY, "height", "width", "n_channels", "payload"
    )


# -- detections -------------------------------------------------------------


def _grouped_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = detection.distinct_hits(tables.read_detector_hits(spark, data_dir))
    return detection.group_detections(hits)


def group_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return _grouped_hits(spark, data_dir).select("hit_id", "camera_id", "frame_id", "event_time", "model", "boxes")


def detector_hits_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return detection.detector_hits_summary(_grouped_hits(spark, data_dir))


def faces_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return detection.faces_per_window(_grouped_hits(spark, data_dir))


def face_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faces passing by: each face followed over a camera's frames."""
    return tracks.face_tracks(_grouped_hits(spark, data_dir))


def flag_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    per_identity = detection.boxes_per_identity(_grouped_hits(spark, data_dir))
    return detection.flag_from_hits(valid(spark, data_dir), per_identity).select(
        *S.RECORD_KEY, "camera_id", "frame_id", "event_time", "face_in", "has_box", "face"
    )


def detector_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    per_identity = detection.boxes_per_identity(_grouped_hits(spark, data_dir))
    return detection.detector_flag_agreement(valid(spark, data_dir), per_identity)


def draw_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outline on every valid frame the boxes all detector rows found on it."""
    per_identity = detection.boxes_per_identity(_grouped_hits(spark, data_dir))
    frames = valid(spark, data_dir, wide=True).join(
        per_identity.select(*S.FRAME_IDENTITY, "boxes"), list(S.FRAME_IDENTITY), "left"
    )
    return images.draw_boxes(frames, "boxes").select(*S.RECORD_KEY, "n_boxes", "payload")


def backfill_detected_face_counts(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_CASCADE, interval: str = "2 seconds"
) -> DataFrame:
    """Re-score archived frames with a cascade and count, per camera and
    capture window, the frames scanned and those with a detected or sent face."""
    cascade = detection.load_cascade(tables.read_cascade_nodes(spark, data_dir), model)
    found = detection.detect_faces(valid(spark, data_dir, wide=True), cascade)
    n = F.coalesce(F.size("boxes"), F.lit(0))
    flagged = found.select(
        "camera_id",
        times.floor_time("event_time", times.parse_interval_us(interval)).alias("window_start"),
        (n > 0).alias("_detected"),
        F.when(n > 0, F.lit(1)).otherwise(F.col("face")).alias("face"),
    )
    return flagged.groupBy("camera_id", "window_start").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count(F.when(F.col("_detected"), 1)).alias("detected_frames"),
        F.count(F.when(F.col("face") == 1, 1)).alias("face_frames"),
    )


def detect_faces(spark: SparkSession, data_dir: str, model: str = DEFAULT_CASCADE) -> DataFrame:
    """Score every valid frame with a cascade from ``cascade_nodes`` and
    return its grouped boxes and the resulting (sticky) face flag."""
    cascade = detection.load_cascade(tables.read_cascade_nodes(spark, data_dir), model)
    found = detection.detect_faces(valid(spark, data_dir, wide=True), cascade)
    n = F.coalesce(F.size("boxes"), F.lit(0))
    return found.select(
        *S.RECORD_KEY,
        "camera_id",
        "frame_id",
        "event_time",
        "height",
        "width",
        F.when(n > 0, n).otherwise(0).cast("int").alias("n_boxes"),
        "boxes",
        F.when(n > 0, F.lit(1)).otherwise(F.col("face")).cast("int").alias("face"),
    )
