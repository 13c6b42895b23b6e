"""Jobs that write: publishing, counts, logs, quarantine, archives, ingest.

Each function writes to fresh folders under the session's shared checkpoint
root (see :mod:`framestream.sources.storage`) and returns what it wrote,
read back from storage, so the result shows what a downstream reader sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framestream import schemas as S
from framestream.operators import archive, capture, clips, frames, images
from framestream.plans.batch import records, valid
from framestream.sources import messages, sinks, storage, tables
from framestream.streaming.counts import arrival_batch_counts


def serialize_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid frames as wire records, keyed by camera, with their source position."""
    return sinks.to_wire(valid(spark, data_dir, wide=True)).select(*S.RECORD_KEY, "msg_key", "value")


def _reparse(wire_records: DataFrame) -> DataFrame:
    """Parse wire records read back from a sink as if they came off the topic."""
    as_messages = wire_records.select(
        F.lit("wire").alias("topic"),
        F.lit(0).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"),
        F.lit(None).cast("timestamp_ntz").alias("broker_time"),
        "msg_key",
        "value",
    )
    return frames.parse_frames(as_messages)


def write_frame_messages(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Publish every valid frame to a folder of wire records and read it back."""
    out = path or storage.new_location(spark, "frame-messages")
    sinks.write_messages(sinks.to_wire(valid(spark, data_dir, wide=True)).select("msg_key", "value"), out, mode="overwrite")
    back = _reparse(sinks.read_wire_folder(spark, out))
    return back.select("camera_id", "frame_id", "event_time", "height", "width", "face", "payload")


def write_face_counts(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write each non-empty arrival batch's counts as a text directory of
    '(camera_id, face_frames)' lines; return the lines read back."""
    out = path or storage.new_location(spark, "face-counts")
    sinks.write_count_directories(arrival_batch_counts(valid(spark, data_dir)), out)
    return sinks.read_count_directories(spark, out)


def capture_log_records(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write a capture log of every published frame, as a table and as text
    lines; return the table read back with each frame's line."""
    root = path or storage.new_location(spark, "capture-log")
    log = capture.capture_log_records(valid(spark, data_dir))
    sinks.write_capture_log(log, f"{root}/table", f"{root}/text")
    back = spark.read.parquet(f"{root}/table")
    return back.withColumn("line", capture.capture_log_line(F.col("event_time"), F.col("frame_id")))


def quarantine_bad_messages(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write unprocessable records, with the reason, to a table of their own."""
    out = path or storage.new_location(spark, "quarantine")
    sinks.write_table(frames.quarantine(records(spark, data_dir, keep_raw=True)), out)
    return spark.read.parquet(out)


def archive_frames_by_hour(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Archive valid frames partitioned by capture date and hour; a rerun
    leaves the same content."""
    out = path or storage.new_location(spark, "frame-archive")
    cols = [*S.RECORD_KEY, "camera_id", "frame_id", "event_time", "height", "width", "face", "payload"]
    data = valid(spark, data_dir, wide=True).select(*cols)
    sinks.archive_by_hour(data, out)
    schema = (
        "topic STRING, kafka_partition INT, kafka_offset BIGINT, camera_id INT, frame_id BIGINT, "
        "event_time TIMESTAMP_NTZ, height INT, width INT, face INT, payload BINARY, event_date DATE, event_hour INT"
    )
    return spark.read.schema(schema).parquet(out)


def upsert_frame_archive(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge valid frames into an identity-keyed archive; replaying a batch changes nothing.  Merges of any split of the input, in any order, give
    the same archive."""
    out = path or storage.new_location(spark, "upsert-archive")
    v = valid(spark, data_dir, wide=True)
    archive.merge_into_archive(spark, v, out)
    return archive.read_archive(spark, out).select(*archive.ARCHIVE_COLUMNS)


def clip_ingest_publisher(spark: SparkSession, data_dir: str, path: str | None = None, percent: float = 25) -> DataFrame:
    """Collector at scale: cut clips into frames, shrink each to ``percent``
    per side, stamp the wire fields, publish wire records and a capture log.

    Frames are shrunk before copies of a clip are dropped, so the
    de-duplicating shuffle moves 1/16 of the pixels."""
    root = path or storage.new_location(spark, "clip-ingest")
    source = tables.read_video_clips(spark, data_dir).where(
        F.col("content").isNotNull() & F.col("start_time").isNotNull()
    )
    cut = clips.extract_clip_frames(source)
    # a clip whose shrunk side would be 0 yields no frames
    small = images.rescale_frames(cut, percent).where(F.col("error").isNull())
    small = small.select(
        "clip_id",
        "camera_id",
        F.col("frame_index").alias("frame_id"),
        "event_time",
        F.col("out_height").alias("height"),
        F.col("out_width").alias("width"),
        "payload",
    )
    # copies of a clip give identical frames; one per (clip, frame) is kept
    one = messages.distinct_records(small, wide=True, keys=("clip_id", "frame_id"))
    stamped = storage.materialize(frames.build_frames(one, keep=("clip_id",)))
    sinks.write_messages(sinks.to_wire(stamped).select("msg_key", "value"), f"{root}/messages")
    sinks.write_capture_log(stamped, f"{root}/log/table", f"{root}/log/text")
    return stamped.select(
        "clip_id",
        "camera_id",
        "frame_id",
        "event_time",
        F.col("height").alias("out_height"),
        F.col("width").alias("out_width"),
        "payload",
        "face",
    )
