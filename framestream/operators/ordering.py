"""Playback order: the viewer's 101-frame reorder buffer, and frame numbering.

The viewer holds arriving frames and, when a block of 101 is full and the
next frame arrives, releases the block sorted by frame id; the last,
incomplete block is held.  On a table this is: number each camera's arrivals
(bucketed, see :mod:`framestream.operators.sequence`), derive the block, and
sort *within* each block -- a window per (camera, block) of at most 101 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framestream.operators import sequence as seq

BLOCK = 101


def reorder_frames(arrivals: DataFrame, block: int = BLOCK, flush_tail: bool = False) -> DataFrame:
    """Mark which arrivals the viewer releases and their play position.

    ``arrivals`` carries ``camera_id``, ``arrival_n`` (from 1) and
    ``frame_id``.  Adds ``block_id``, ``released`` and ``play_seq`` (null
    while held).  A block leaves when the arrival after it exists; with
    ``flush_tail`` the last block leaves too, as at the end of a recording.
    """
    totals = arrivals.groupBy("camera_id").agg(F.max("arrival_n").alias("_total"))
    df = arrivals.withColumn("block_id", F.floor((F.col("arrival_n") - 1) / block).cast("bigint"))
    df = df.join(totals, "camera_id", "left")
    needed = F.lit(block) * (F.col("block_id") + 1) + 1
    released = F.col("_total") >= needed
    if flush_tail:
        released = F.lit(True)
    in_block = Window.partitionBy("camera_id", "block_id").orderBy("frame_id", "arrival_n")
    return (
        df.withColumn("released", released)
        .withColumn("_rank", F.row_number().over(in_block))
        .withColumn(
            "play_seq",
            F.when(F.col("released"), F.col("block_id") * block + F.col("_rank") - 1).cast("bigint"),
        )
        .drop("_total", "_rank")
    )


def release_times(arrivals: DataFrame, block: int = BLOCK) -> DataFrame:
    """(camera_id, block_id, release_time): the broker time of the arrival
    that releases each block, the one right after the block's last frame."""
    n = F.col("arrival_n")
    return arrivals.where((n > 1) & ((n - 1) % block == 0)).select(
        "camera_id",
        (F.floor((n - 1) / block) - 1).cast("bigint").alias("block_id"),
        F.col("broker_time").alias("release_time"),
    )


def reorder_release_lag(reordered: DataFrame, arrivals: DataFrame, block: int = BLOCK) -> DataFrame:
    """How long each released frame waits in the buffer, and its capture lag."""
    released = reordered.where("released")
    df = released.join(release_times(arrivals, block), ["camera_id", "block_id"], "inner")
    return df.select(
        "camera_id",
        "arrival_n",
        "frame_id",
        "release_time",
        F.timestamp_diff("MICROSECOND", F.col("broker_time"), F.col("release_time")).alias("hold_us"),
        F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("release_time")).alias("capture_lag_us"),
    )


def number_frames(
    frames: DataFrame,
    order: list[str],
    bucket_width: str | None = None,
    name: str = "frame_id",
    target_rows: int = 1_000_000,
) -> DataFrame:
    """Number each camera's frames from 0, without gaps, in ``order`` (whose
    first column is a capture time).  Without ``bucket_width`` the buckets
    adapt per camera to about ``target_rows`` rows each."""
    if bucket_width is None:
        df = seq.with_adaptive_time_bucket(frames, ["camera_id"], order[0], target_rows, name="_tbucket")
    else:
        df = frames.withColumn("_tbucket", seq.time_bucket(order[0], bucket_width))
    return seq.row_number(df, ["camera_id"], order, F.col("_tbucket"), name, start=0).drop("_tbucket")
