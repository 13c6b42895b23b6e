"""Recorded clips: integrity checks and cutting clips into frames.

A clip's ``content`` holds raw BGR frames end to end, each height x width x 3
bytes.  Cutting is pure JVM work: ``transform`` slices the content into an
array of frames (one copy of the bytes) and ``posexplode`` yields a row per
frame.  Exploding first and slicing after would copy the whole clip into
every frame row.  Jobs that need only frame times and numbers never touch the
bytes: the frame count follows from the content length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framestream.functions import times


def frame_bytes() -> object:
    return F.col("height").cast("bigint") * F.col("width") * 3


def complete_frames() -> object:
    """Whole frames in ``content`` (0 for null or empty content or a zero size)."""
    fb = frame_bytes()
    n = F.when(fb > 0, F.floor(F.length("content") / fb))
    return F.coalesce(n, F.lit(0)).cast("bigint")


def frame_time(start_time, index, fps) -> object:
    """``start_time + index / fps`` seconds, floored to the microsecond; null
    when the clip has no frame rate."""
    offset = F.floor(index.cast("double") * F.lit(1e6) / F.when(fps > 0, fps)).cast("bigint")
    return times.from_micros(times.to_micros(start_time) + offset)


def clip_integrity_report(clips: DataFrame) -> DataFrame:
    """One row per clip id: copies listed, frame and content sizes, complete
    frames, trailing bytes, play time and a status.

    Content lengths are taken before the de-duplicating aggregate, so the
    shuffle carries numbers, not clip bytes."""
    sized = clips.select(
        "clip_id",
        "camera_id",
        "fps",
        frame_bytes().alias("frame_bytes"),
        F.length("content").cast("bigint").alias("content_bytes"),
    )
    agg = sized.groupBy("clip_id").agg(
        F.count(F.lit(1)).alias("listed"),
        F.first("camera_id").alias("camera_id"),
        F.first("fps").alias("fps"),
        F.first("frame_bytes").alias("frame_bytes"),
        F.first("content_bytes", ignorenulls=True).alias("content_bytes"),
    )
    fb = F.col("frame_bytes")
    cb = F.col("content_bytes")
    whole = F.when(cb.isNotNull() & (fb > 0), F.floor(cb / fb)).otherwise(0).cast("bigint")
    trailing = F.when(cb.isNotNull() & (fb > 0), cb - whole * fb).otherwise(0).cast("bigint")
    status = (
        F.when(cb.isNull(), "missing").when(cb == 0, "empty").when(trailing > 0, "partial").otherwise("ok")
    )
    return agg.select(
        "clip_id",
        "camera_id",
        "listed",
        "frame_bytes",
        "content_bytes",
        whole.alias("complete_frames"),
        trailing.alias("trailing_bytes"),
        (whole / F.when(F.col("fps") > 0, F.col("fps"))).alias("duration_s"),
        status.alias("status"),
    )


def distinct_clips(clips: DataFrame) -> DataFrame:
    """One row per clip id (listed copies are identical)."""
    return clips.dropDuplicates(["clip_id"])


def clip_frame_times(clips: DataFrame) -> DataFrame:
    """Frame numbers and times of every complete frame, without pixels:
    (clip_id, frame_index, camera_id, event_time, height, width)."""
    n = complete_frames()
    # sequence(0, -1) would count down, so clips without a whole frame are dropped first
    indexed = clips.where(n > 0).select(
        "clip_id",
        "camera_id",
        "start_time",
        "fps",
        "height",
        "width",
        F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1)).alias("frame_index"),
    )
    return indexed.select(
        "clip_id",
        "frame_index",
        "camera_id",
        frame_time(F.col("start_time"), F.col("frame_index"), F.col("fps")).alias("event_time"),
        "height",
        "width",
    )


def extract_clip_frames(clips: DataFrame) -> DataFrame:
    """One row per complete frame of each clip, stopping at the first
    incomplete one: (clip_id, frame_index, camera_id, event_time, height,
    width, payload).  Empty or null content yields nothing."""
    fb = frame_bytes()
    n = complete_frames()
    slices = F.transform(
        F.sequence(F.lit(0).cast("bigint"), n - 1),
        lambda i: F.col("content").substr((i * fb + 1).cast("int"), fb.cast("int")),
    )
    cut = clips.where(n > 0).select(
        "clip_id",
        "camera_id",
        "start_time",
        "fps",
        "height",
        "width",
        F.posexplode(slices).alias("frame_index", "payload"),
    )
    return cut.select(
        "clip_id",
        F.col("frame_index").cast("bigint").alias("frame_index"),
        "camera_id",
        frame_time(F.col("start_time"), F.col("frame_index"), F.col("fps")).alias("event_time"),
        "height",
        "width",
        "payload",
    )
