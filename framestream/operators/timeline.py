"""Per-camera timelines of captured frames: runs, gaps, size changes, frozen
feeds, face episodes and arrival disorder.

Each analysis orders a camera's frames and looks at neighbours or running
state, through the bucketed primitives of :mod:`framestream.operators.sequence`
so that no camera is processed in a single task.  Frame pixels never enter
these jobs; a frozen feed is found by comparing payload fingerprints.  Bucket
widths adapt per camera to its row count (see ``TARGET_ROWS_PER_BUCKET``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framestream import schemas as S
from framestream.functions import times
from framestream.operators import sequence as seq

CAPTURE_ORDER = ["event_time", "frame_id"]
ARRIVAL_ORDER = ["broker_time", "kafka_partition", "kafka_offset", "topic"]

# Rows per (camera, time bucket) that one task sorts; bucket widths adapt to it.
TARGET_ROWS_PER_BUCKET = 1_000_000


def _bucketed(df: DataFrame, ts: str, bucket_width: str | None):
    """``df`` with a time bucket column and that column: fixed ``bucket_width``
    if given, else a width per camera chosen from its row count."""
    if bucket_width is None:
        df = seq.with_adaptive_time_bucket(df, ["camera_id"], ts, TARGET_ROWS_PER_BUCKET, name="_tbucket")
    else:
        df = df.withColumn("_tbucket", seq.time_bucket(ts, bucket_width))
    return df, F.col("_tbucket")


def frame_identities(frames: DataFrame, *extra: str) -> DataFrame:
    """Distinct (camera_id, frame_id, event_time), with ``extra`` columns taken
    from one of the identity's records (use only columns equal across copies)."""
    if not extra:
        return frames.select(*S.FRAME_IDENTITY).distinct()
    return frames.groupBy(*S.FRAME_IDENTITY).agg(*[F.first(c).alias(c) for c in extra])


def collector_runs(identities: DataFrame, bucket_width: str | None = None) -> DataFrame:
    """Split each camera's frames (in capture order) into collector runs,
    starting a run wherever the frame counter goes back."""
    df, bucket = _bucketed(identities, "event_time", bucket_width)
    df = seq.previous_row(df, ["camera_id"], CAPTURE_ORDER, bucket, ["frame_id"], "prev")
    start = (F.col("prev").isNull() | (F.col("frame_id") < F.col("prev.frame_id"))).cast("int")
    df = seq.running_sum(df, ["camera_id"], CAPTURE_ORDER, bucket, start, "_runs")
    order_key = F.struct("event_time", "frame_id")
    return (
        df.withColumn("run_no", (F.col("_runs") - 1).cast("bigint"))
        .groupBy("camera_id", "run_no")
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            F.count(F.lit(1)).alias("frames"),
            F.min_by("frame_id", order_key).alias("first_frame_id"),
            F.max_by("frame_id", order_key).alias("last_frame_id"),
            F.count_distinct("frame_id").alias("_ids"),
        )
        .withColumn("missing", F.col("last_frame_id") - F.col("first_frame_id") + 1 - F.col("_ids"))
        .drop("_ids")
    )


def frame_gaps(identities: DataFrame, min_gap: str | float = "1 second", bucket_width: str | None = None) -> DataFrame:
    """Consecutive captured frames of a camera more than ``min_gap`` apart,
    and whether the frame counter restarted across the pause."""
    df, bucket = _bucketed(identities, "event_time", bucket_width)
    df = seq.previous_row(df, ["camera_id"], CAPTURE_ORDER, bucket, ["event_time", "frame_id"], "prev")
    gap_us = times.diff_us(F.col("event_time"), F.col("prev.event_time"))
    return df.where(F.col("prev").isNotNull() & (gap_us > times.parse_interval_us(min_gap))).select(
        "camera_id",
        "event_time",
        "frame_id",
        F.col("prev.event_time").alias("prev_time"),
        F.col("prev.frame_id").alias("prev_frame_id"),
        (gap_us.cast("double") / 1000.0).alias("gap_ms"),
        (F.col("frame_id") <= F.col("prev.frame_id")).alias("restart"),
    )


def resolution_changes(sized: DataFrame, bucket_width: str | None = None) -> DataFrame:
    """Frames whose (height, width) differs from the camera's previous frame."""
    df, bucket = _bucketed(sized, "event_time", bucket_width)
    df = seq.previous_row(df, ["camera_id"], CAPTURE_ORDER, bucket, ["height", "width"], "prev")
    changed = (F.col("height") != F.col("prev.height")) | (F.col("width") != F.col("prev.width"))
    return df.where(F.col("prev").isNotNull() & changed).select(
        "camera_id",
        "event_time",
        "frame_id",
        F.col("prev.height").alias("prev_height"),
        F.col("prev.width").alias("prev_width"),
        "height",
        "width",
    )


def payload_digest(payload: str = "payload") -> list:
    """Fixed-width fingerprint columns of a payload: two independent 64-bit
    hashes and the length.  Fixed-width values keep the aggregates that carry
    them hash-based; two equal fingerprints of different frames have odds
    of about 2**-128."""
    p = F.col(payload)
    return [
        F.xxhash64(p).alias("digest_a"),
        F.xxhash64(F.lit("frame"), p).alias("digest_b"),
        F.length(p).alias("digest_n"),
    ]


DIGEST_COLUMNS = ("digest_a", "digest_b", "digest_n")


def frozen_feed_runs(fingerprinted: DataFrame, min_frames: int = 10, bucket_width: str | None = None) -> DataFrame:
    """Runs of at least ``min_frames`` consecutive frames of a camera whose
    pixels (and size) equal the previous frame's.

    ``fingerprinted`` holds one row per frame identity with ``height``,
    ``width`` and the :func:`payload_digest` columns."""
    df, bucket = _bucketed(fingerprinted, "event_time", bucket_width)
    df = seq.previous_row(df, ["camera_id"], CAPTURE_ORDER, bucket, [*DIGEST_COLUMNS, "height", "width"], "prev")
    equal_digest = F.lit(True)
    for c in DIGEST_COLUMNS:
        equal_digest = equal_digest & (F.col(c) == F.col(f"prev.{c}"))
    same = (
        F.col("prev").isNotNull()
        & equal_digest
        & (F.col("height") == F.col("prev.height"))
        & (F.col("width") == F.col("prev.width"))
    )
    df = df.withColumn("_same", same)
    # a new group starts at every frame that differs from its predecessor
    df = seq.running_sum(df, ["camera_id"], CAPTURE_ORDER, bucket, (~F.col("_same")).cast("int"), "_grp")
    order_key = F.struct("event_time", "frame_id")
    return (
        df.groupBy("camera_id", "_grp")
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            F.count(F.lit(1)).alias("frames"),
            F.min_by("frame_id", order_key).alias("first_frame_id"),
            F.max_by("frame_id", order_key).alias("last_frame_id"),
        )
        .where(F.col("frames") >= min_frames)
        .drop("_grp")
    )


def face_episodes(face_identities: DataFrame, gap: str | float = "2 seconds", bucket_width: str | None = None) -> DataFrame:
    """Group a camera's face frames into episodes split by more than ``gap``
    without a face frame."""
    df, bucket = _bucketed(face_identities, "event_time", bucket_width)
    df = seq.previous_row(df, ["camera_id"], CAPTURE_ORDER, bucket, ["event_time"], "prev")
    new = F.col("prev").isNull() | (
        times.diff_us(F.col("event_time"), F.col("prev.event_time")) > times.parse_interval_us(gap)
    )
    df = seq.running_sum(df, ["camera_id"], CAPTURE_ORDER, bucket, new.cast("int"), "_ep")
    return (
        df.withColumn("episode_no", (F.col("_ep") - 1).cast("bigint"))
        .groupBy("camera_id", "episode_no")
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            F.count(F.lit(1)).alias("face_frames"),
        )
    )


def number_arrivals(frames: DataFrame, bucket_width: str | None = None) -> DataFrame:
    """Add ``arrival_n``: each camera's valid records numbered from 1 in order
    of arrival (broker_time, partition, offset)."""
    df, bucket = _bucketed(frames, "broker_time", bucket_width)
    return seq.row_number(df, ["camera_id"], ARRIVAL_ORDER, bucket, "arrival_n", start=1).drop("_tbucket")


def out_of_order_arrivals(arrivals: DataFrame, bucket_width: str | None = None) -> DataFrame:
    """Arrivals captured before some earlier arrival of the same camera.

    ``arrivals`` carries ``arrival_n`` (see :func:`number_arrivals`)."""
    df, bucket = _bucketed(arrivals, "broker_time", bucket_width)
    df = seq.running_max(
        df,
        ["camera_id"],
        ARRIVAL_ORDER,
        bucket,
        F.col("event_time"),
        "prior_max_time",
        include_current=False,
    )
    return df.where(F.col("prior_max_time") > F.col("event_time")).select(
        "camera_id",
        "arrival_n",
        "frame_id",
        "event_time",
        "prior_max_time",
        times.diff_us(F.col("prior_max_time"), F.col("event_time")).alias("behind_us"),
    )
