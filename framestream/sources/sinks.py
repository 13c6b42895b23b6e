"""Writers: wire records to a topic or folder, face-count text directories,
capture logs, quarantine and frame archives.

Every writer runs on the executors (no rows pass through the driver).  Where
a job's output is defined per batch or per partition (count directories,
hourly archive partitions), rewriting replaces exactly those partitions
(dynamic partition overwrite), so a re-run or a replayed micro-batch leaves
the same content and other partitions stay as they were.  The other writers
refuse to write over existing data unless the caller passes ``mode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framestream.functions import jpeg, times, wire
from framestream.operators.capture import capture_log_line
from framestream.sources import storage

BATCH_NAME_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS"


def batch_name(batch_start) -> object:
    """Directory-safe name of a batch: its start as 20240506T091926.000000."""
    return F.date_format(batch_start, BATCH_NAME_FORMAT)


def batch_start_of(name) -> object:
    """Inverse of :func:`batch_name` (a TIMESTAMP_NTZ)."""
    return F.to_timestamp_ntz(name, F.lit(BATCH_NAME_FORMAT))


def to_wire(frames: DataFrame, encoding: str = "raw", quality: int = 95) -> DataFrame:
    """Frames -> (msg_key, value) wire records; other columns are kept.

    ``encoding="jpeg"`` publishes each frame's pixels as a JPEG of
    ``quality`` (JVM codec) instead of raw BGR bytes."""
    data = F.col("payload")
    if encoding == "jpeg":
        jpeg.register(frames.sparkSession)
        data = jpeg.encode(F.col("payload"), F.col("height"), F.col("width"), quality)
    elif encoding != "raw":
        raise ValueError("encoding must be 'raw' or 'jpeg'")
    value = wire.serialize_value(
        F.col("camera_id"),
        F.col("frame_id"),
        F.col("event_time"),
        F.col("height"),
        F.col("width"),
        data,
        F.col("face"),
    )
    return frames.withColumn("msg_key", wire.camera_key(F.col("camera_id"))).withColumn("value", value)


def write_messages(
    wire_records: DataFrame,
    path: str | None = None,
    format: str = "parquet",
    mode: str = "errorifexists",
    **options: str,
) -> None:
    """Publish wire records (``msg_key``, ``value``) from the executors.

    ``format="kafka"`` sends them to the topic named by ``topic`` in
    ``options`` (with ``kafka.bootstrap.servers``); ``kafka.acks`` defaults to
    ``all``.  Any file format writes a folder at ``path`` with save ``mode``.
    """
    if format == "kafka":
        opts = {"kafka.acks": "all", **options}
        wire_records.select(F.col("msg_key").alias("key"), "value").write.format("kafka").options(**opts).save()
        return
    wire_records.write.mode(mode).format(format).options(**options).save(path)


def read_wire_folder(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    return spark.read.format(format).load(path)


def count_lines(counts: DataFrame, batch_col: str = "batch_start") -> DataFrame:
    """(batch, line) with lines '(camera_id, face_frames)', as the processing
    job writes them."""
    return counts.select(
        batch_name(F.col(batch_col)).alias("batch"),
        F.format_string("(%d, %d)", F.col("camera_id"), F.col("face_frames")).alias("value"),
    )


def write_count_directories(counts: DataFrame, path: str) -> None:
    """One text directory per batch with a count, ``<path>/batch=<name>``.

    Only batches present in ``counts`` are written, so an empty batch never
    gets a directory; rewriting a batch replaces its directory (dynamic
    partition overwrite) and leaves the others alone.
    """
    (
        count_lines(counts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .text(path)
    )


def read_count_directories(spark: SparkSession, path: str) -> DataFrame:
    """(batch_start, line) read back from :func:`write_count_directories`."""
    schema = "value STRING, batch STRING"
    # no batch had anything to count: the folder was never made
    df = spark.read.schema(schema).text(path) if storage.exists(spark, path) else spark.createDataFrame([], schema)
    return df.select(batch_start_of(F.col("batch")).alias("batch_start"), F.col("value").alias("line"))


def write_capture_log(frames: DataFrame, table_path: str, text_path: str, mode: str = "errorifexists") -> None:
    """A capture log as a table (camera_id, frame_id, event_time) and as text
    lines '<epoch seconds> <frame id>', one text folder per camera."""
    log = frames.select("camera_id", "frame_id", "event_time")
    log.write.mode(mode).parquet(table_path)
    (
        log.select(
            F.col("camera_id").cast("string").alias("camera"),
            capture_log_line(F.col("event_time"), F.col("frame_id")).alias("value"),
        )
        .write.mode(mode)
        .partitionBy("camera")
        .text(text_path)
    )


def write_table(df: DataFrame, path: str, format: str = "parquet", mode: str = "errorifexists") -> None:
    df.write.mode(mode).format(format).save(path)


def archive_by_hour(frames: DataFrame, path: str) -> None:
    """Append frames to a Parquet table partitioned by capture date and hour
    (UTC), overwriting only the partitions this batch touches."""
    us = times.to_micros("event_time")
    (
        frames.withColumn("event_date", F.to_date(F.col("event_time")))
        .withColumn("event_hour", F.pmod(F.floor(us / F.lit(times.MICROS_PER_HOUR)), F.lit(24)).cast("int"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date", "event_hour")
        .parquet(path)
    )
