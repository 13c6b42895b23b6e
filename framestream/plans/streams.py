"""Streaming jobs run over an archived topic or telemetry table.

Each function starts the job as a Structured Streaming query on the table
folder, lets it consume everything available (``availableNow``), and returns
the final content of its sink, read back as a batch DataFrame.  Passing the
same ``root`` again resumes from the checkpoint, as a restarted job would;
``max_files_per_trigger`` cuts the input into more micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framestream import schemas as S
from framestream.functions import times
from framestream.operators import detection, frames
from framestream.sources import messages, sinks, storage, tables
from framestream.streaming import counts, common, playback, processor, reorder

DEFAULT_CASCADE = "cascade-a"


def stream_records(
    spark: SparkSession, data_dir: str, keep_raw: bool = False, max_files_per_trigger: int | None = None,
    distinct: bool = True,
    encoding: str = "raw",
) -> DataFrame:
    """Parsed records of the frame topic archive, as a stream, with re-read
    copies of a record dropped (``distinct``)."""
    raw = messages.read_frame_messages(spark, data_dir, streaming=True, max_files_per_trigger=max_files_per_trigger)
    if distinct:
        raw = common.distinct_stream_records(raw)
    return frames.parse_frames(raw, keep_raw=keep_raw, encoding=encoding)


def _valid_on_capture_watermark(
    spark: SparkSession, data_dir: str, watermark: str, max_files_per_trigger: int | None
) -> DataFrame:
    """Valid frames with a capture-time watermark column ``_t``, re-read
    copies of a record dropped on that same watermark (a query may define
    only one)."""
    valid = frames.valid_frames(
        stream_records(spark, data_dir, max_files_per_trigger=max_files_per_trigger, distinct=False)
    )
    keyed = valid.withColumn("_t", times.instant("event_time")).withWatermark("_t", watermark)
    return keyed.dropDuplicates([*S.RECORD_KEY, "_t"])


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    return root or storage.new_location(spark, name)


def dedupe_frames_stream(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Let each frame identity pass once, whatever order the input is read in;
    all identities seen are kept in checkpointed state."""
    root = _root(spark, root, "dedupe-stream")
    # copies of a record share its identity, so one identity-keyed state covers both
    valid = frames.valid_frames(
        stream_records(spark, data_dir, max_files_per_trigger=max_files_per_trigger, distinct=False)
    )
    once = valid.dropDuplicates(["camera_id", "frame_id", "event_time"]).select(
        "camera_id", "frame_id", "event_time", "kafka_partition", "kafka_offset", "height", "width", "face"
    )
    common.run_available(
        lambda: once.writeStream.format("parquet")
        .option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    return spark.read.parquet(f"{root}/out")


def face_counts_per_batch(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Face frames per camera and 2-second arrival interval, written as one
    text directory per non-empty interval; returns the counts read back."""
    root = _root(spark, root, "face-counts-stream")
    valid = frames.valid_frames(stream_records(spark, data_dir, max_files_per_trigger=max_files_per_trigger))
    writer = counts.count_batch_writer(f"{root}/counts", f"{root}/partials")
    common.run_available(
        lambda: valid.select("camera_id", "face", "broker_time", "error")
        .writeStream.foreachBatch(writer)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    return read_count_lines(spark, f"{root}/counts")


def read_count_lines(spark: SparkSession, path: str) -> DataFrame:
    """(batch_start, camera_id, face_frames) from count text directories."""
    lines = sinks.read_count_directories(spark, path)
    pattern = r"^\((-?\d+), (\d+)\)$"
    return lines.select(
        "batch_start",
        F.regexp_extract("line", pattern, 1).cast("int").alias("camera_id"),
        F.regexp_extract("line", pattern, 2).cast("bigint").alias("face_frames"),
    )


def face_counts_windowed_stream(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None,
    watermark: str = "1 minute",
) -> DataFrame:
    """Capture-time 2-second face counts with a watermark (append mode);
    windows still open when the input ends are not emitted.  Frames can arrive
    15 minutes late; raise ``watermark`` to count those too, at the price of
    later results and more state."""
    root = _root(spark, root, "windowed-stream")
    valid = _valid_on_capture_watermark(spark, data_dir, watermark, max_files_per_trigger)
    out = counts.face_counts_windowed_stream(valid)
    common.run_available(
        lambda: out.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    return spark.read.parquet(f"{root}/out")


def viewer_reorder_stream(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Released frames of each camera's 101-frame reorder buffer."""
    root = _root(spark, root, "reorder-stream")
    valid = frames.valid_frames(stream_records(spark, data_dir, max_files_per_trigger=max_files_per_trigger))
    arrivals = valid.select("camera_id", "kafka_partition", "kafka_offset", "broker_time", "frame_id", "event_time")
    common.run_available(
        lambda: arrivals.writeStream.foreachBatch(reorder.release_writer(root))
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    schema = f"{reorder.OUTPUT_SCHEMA}, batch_id BIGINT"
    return common.latest_versions(spark, f"{root}/out", ["camera_id", "arrival_n"], schema)


def buffer_depth_stream(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Queue depth and playing state per viewer event, from the telemetry
    stream in storage order; returns the newest row of every event."""
    root = _root(spark, root, "buffer-stream")
    events = tables.read_table_stream(spark, data_dir, "player_events", max_files_per_trigger)
    out = playback.buffer_depth_stream(events)
    common.run_available(
        lambda: out.writeStream.foreachBatch(lambda df, bid: common.versioned_write(df, f"{root}/out", bid))
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    schema = f"{playback.OUTPUT_SCHEMA}, batch_id BIGINT"
    return common.latest_versions(spark, f"{root}/out", ["event_id"], schema)


def frame_stream_processor(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
    model: str = DEFAULT_CASCADE,
    publish: dict | None = None,
    encoding: str = "raw",
    publish_encoding: str = "raw",
) -> DataFrame:
    """The whole processing job on the frame topic archive; returns the
    processed frames as published, with their source positions.
    ``encoding`` is how incoming records hold pixels, ``publish_encoding``
    how published records do ("raw" or "jpeg")."""
    root = _root(spark, root, "frame-processor")
    cascade = detection.load_cascade(tables.read_cascade_nodes(spark, data_dir), model)
    records = stream_records(
        spark, data_dir, keep_raw=True, max_files_per_trigger=max_files_per_trigger, encoding=encoding
    )
    writer = processor.batch_writer(f"{root}/sinks", cascade, publish, encoding=publish_encoding)
    common.run_available(
        lambda: records.writeStream.foreachBatch(writer).option("checkpointLocation", f"{root}/checkpoint")
    )
    schema = ", ".join(
        [
            "topic STRING, kafka_partition INT, kafka_offset BIGINT, camera_id INT, frame_id BIGINT",
            "event_time TIMESTAMP_NTZ, height INT, width INT, face INT, n_boxes INT, payload BINARY, batch_id BIGINT",
        ]
    )
    return common.latest_versions(spark, f"{root}/sinks/frames", list(S.RECORD_KEY), schema)
