"""Jobs over Motion JPEG recordings and over frames whose faces people marked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framestream.functions import jpeg
from framestream.operators import detection, frames, images, recordings
from framestream.sources import messages, sinks, storage, tables


def jpeg_recording_publisher(spark: SparkSession, data_dir: str, path: str | None = None, percent: float = 25) -> DataFrame:
    """Collector for recorded video: cut recordings into their images, shrink each
    to ``percent`` per side and publish them as JPEG frame records, with a capture
    log row per published frame."""
    root = path or storage.new_location(spark, "recording-ingest")
    source = tables.read_table(spark, data_dir, "jpeg_recordings").where(F.col("start_time").isNotNull())
    small = images.rescale_frames(images.decode_jpeg(recordings.recording_images(source)), percent)
    coded = storage.materialize(
        small.select(
            "recording_id", "frame_id", "camera_id", "event_time", "error", F.col("out_height").alias("height"), F.col("out_width").alias("width"),
            jpeg.encode(F.col("payload"), F.col("out_height"), F.col("out_width")).alias("payload"),
        )
    )
    # an image too small to shrink has no row but keeps its number
    published = frames.build_frames(recordings.before_first_unreadable(coded).where(F.col("error").isNull()), keep=("recording_id",))
    sinks.write_messages(sinks.to_wire(published).select("msg_key", "value"), f"{root}/messages")
    sinks.write_capture_log(published, f"{root}/log/table", f"{root}/log/text")
    return published.select(
        "recording_id", "frame_id", "camera_id", "event_time", F.col("height").alias("out_height"), F.col("width").alias("out_width"), "payload", "face"
    )


def recorded_video_faces(spark: SparkSession, data_dir: str, model: str = "face-strict") -> DataFrame:
    """Where and when faces appear in recorded video: every image at full size,
    with the boxes that the cascade finds in it."""
    cascade = detection.load_cascade(tables.read_table(spark, data_dir, "face_cascade_nodes"), model)
    shown = images.decode_jpeg(recordings.recording_images(tables.read_table(spark, data_dir, "jpeg_recordings")))
    searched = detection.detect_faces(shown, cascade).select(
        "recording_id", "frame_id", "camera_id", "event_time", "height", "width", "error", detection.sorted_boxes(F.col("boxes")).alias("boxes")
    )
    found = recordings.before_first_unreadable(storage.materialize(searched)).drop("error")
    return found.withColumn("face", (F.size("boxes") > 0).cast("int"))


def detect_faces_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many marked faces each cascade finds per image, how many of its boxes
    are no face, and its hit rate over all images."""
    nodes = tables.read_table(spark, data_dir, "face_cascade_nodes")
    names = [r["model"] for r in nodes.select("model").distinct().orderBy("model").collect()]  # a cascade is a small model
    cascades = {name: detection.load_cascade(nodes, name) for name in names}
    whole = F.length("payload") == F.col("height").cast("bigint") * F.col("width") * 3
    marked = tables.read_table(spark, data_dir, "labelled_frames").where(F.col("faces").isNotNull() & whole & (F.col("height") > 0) & (F.col("width") > 0))
    usable = F.array_distinct(F.filter("faces", lambda b: (b["x"] + b["y"]).isNotNull() & (b["w"] > 0) & (b["h"] > 0)))
    one = messages.distinct_records(marked, wide=True, keys=("image_id",)).withColumn("faces", usable)
    found = detection.detect_with_each(one, cascades).select("model", "image_id", "faces", detection.sorted_boxes(F.col("boxes")).alias("boxes"))
    judged = storage.materialize(detection.match_boxes(found).withColumn("faces", F.size("faces").cast("bigint")))
    rates = judged.groupBy("model").agg((F.sum("hits") / F.nullif(F.sum("faces"), F.lit(0))).alias("hit_rate"))
    return judged.join(F.broadcast(rates), "model").select("model", "image_id", "faces", "boxes", "hits", "missed", "false_boxes", "hit_rate")
