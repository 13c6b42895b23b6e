"""Face-frame counts on a stream.

``write_counts_per_arrival_batch`` is the processing job's per-batch count:
frames flagged with a face, per camera, per 2-second interval of arrival,
written as one text directory per non-empty interval with lines such as
``(1, 37)``.  An interval can straddle micro-batches, so each micro-batch
first stores its partial counts (overwriting its own earlier attempt), then
rewrites the directories of the intervals it touched from all partials of
those intervals.  Every directory therefore holds the complete counts, no
interval is held back at the end of a stream, a replayed micro-batch writes
the same files again, and nothing depends on micro-batch boundaries.

``face_counts_windowed_stream`` is the capture-time variant with a watermark
that bounds state and drops frames arriving too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framestream.functions import times
from framestream.operators.frames import filter_face_frames
from framestream.sources import sinks


def arrival_batch_counts(valid_frames: DataFrame, interval: str = "2 seconds") -> DataFrame:
    """(batch_start, camera_id, face_frames) by broker time interval."""
    start = times.floor_time("broker_time", times.parse_interval_us(interval))
    return (
        filter_face_frames(valid_frames)
        .withColumn("batch_start", start)
        .groupBy("batch_start", "camera_id")
        .agg(F.count(F.lit(1)).alias("face_frames"))
    )


def count_batch_writer(lines_path: str, partials_path: str, interval: str = "2 seconds"):
    """A ``foreachBatch`` function writing complete per-interval count
    directories, given a micro-batch of valid frames."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partial = arrival_batch_counts(batch, interval).withColumn("batch", sinks.batch_name(F.col("batch_start")))
        partial = partial.withColumn("batch_id", F.lit(batch_id).cast("bigint")).cache()
        try:
            (
                partial.select("batch", "batch_id", "camera_id", "face_frames")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch", "batch_id")
                .parquet(partials_path)
            )
            # touched intervals: at most one per 2 s of the micro-batch's arrivals
            touched = [r[0] for r in partial.select("batch").distinct().collect()]
        finally:
            partial.unpersist()
        if not touched:
            return
        totals = (
            spark.read.schema("camera_id INT, face_frames BIGINT, batch STRING, batch_id BIGINT")
            .parquet(partials_path)
            .where(F.col("batch").isin(touched))
            .groupBy("batch", "camera_id")
            .agg(F.sum("face_frames").alias("face_frames"))
            .withColumn("batch_start", sinks.batch_start_of(F.col("batch")))
        )
        sinks.write_count_directories(totals, lines_path)

    return write


def face_counts_windowed_stream(valid_frames: DataFrame, interval: str = "2 seconds", watermark: str = "1 minute") -> DataFrame:
    """Face frames per camera in tumbling capture-time windows, on a stream.

    Frames whose capture time is behind the watermark (the largest capture
    time seen minus ``watermark``) are dropped, which bounds the state; in
    append mode each window is emitted once, when the watermark passes it.
    If ``valid_frames`` already carries a watermarked capture instant ``_t``,
    that watermark is used.
    """
    faces = filter_face_frames(valid_frames)
    if "_t" not in faces.columns:
        faces = faces.withColumn("_t", times.instant("event_time")).withWatermark("_t", watermark)
    counts = faces.groupBy(F.window("_t", interval).alias("w"), "camera_id").agg(
        F.count(F.lit(1)).alias("face_frames")
    )
    return counts.select(
        "camera_id",
        times.from_micros(F.unix_micros(F.col("w.start"))).alias("window_start"),
        "face_frames",
    )
