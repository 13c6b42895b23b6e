"""Schemas and constants shared by the jobs.

Column names follow the library's own convention (snake case); the wire
record keeps the camelCase field names the collectors publish.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one wire record, in the order collectors publish them.
WIRE_FIELDS = ("cameraId", "frameId", "timestamp", "rows", "cols", "data", "face")

# Error classes of a topic record, from most to least severe.
ERR_UNREADABLE = "unreadable"  # null, not UTF-8, not a JSON object, or a field of the wrong type
ERR_MISSING = "missing"  # a required field absent or null
ERR_BAD_PAYLOAD = "bad_payload"  # data is not standard padded base64
ERR_BAD_IMAGE = "bad_image"  # sizes below 1 or pixel bytes not rows x cols x 3
ERR_BAD_SIZE = "bad_size"  # a rescale target side would be 0

# Image mode of 8-bit, 3-channel BGR pixels (the value Spark's image source uses).
MODE_BGR = 16
MODE_GRAY = 0

RECORD_KEY = ("topic", "kafka_partition", "kafka_offset")
FRAME_IDENTITY = ("camera_id", "frame_id", "event_time")

MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampNTZType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

BOX_TYPE = T.StructType(
    [
        T.StructField("x", T.IntegerType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("w", T.IntegerType()),
        T.StructField("h", T.IntegerType()),
    ]
)
BOXES_TYPE = T.ArrayType(BOX_TYPE)

CAPTURE_LOGS_SCHEMA = T.StructType(
    [
        T.StructField("log_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("camera_id", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

VIDEO_CLIPS_SCHEMA = T.StructType(
    [
        T.StructField("clip_id", T.LongType()),
        T.StructField("camera_id", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("fps", T.DoubleType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("content", T.BinaryType()),
    ]
)

DETECTOR_HITS_SCHEMA = T.StructType(
    [
        T.StructField("hit_id", T.LongType()),
        T.StructField("camera_id", T.IntegerType()),
        T.StructField("frame_id", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("model", T.StringType()),
        T.StructField("candidates", BOXES_TYPE),
    ]
)

PLAYER_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("camera_id", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("delta", T.IntegerType()),
    ]
)

RECT_TYPE = T.StructType(
    [
        T.StructField("x", T.IntegerType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("w", T.IntegerType()),
        T.StructField("h", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

CASCADE_NODES_SCHEMA = T.StructType(
    [
        T.StructField("node_id", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("window_size", T.IntegerType()),
        T.StructField("stage", T.IntegerType()),
        T.StructField("stage_threshold", T.DoubleType()),
        T.StructField("rects", T.ArrayType(RECT_TYPE)),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left_val", T.DoubleType()),
        T.StructField("right_val", T.DoubleType()),
    ]
)

FACE_CASCADE_NODES_SCHEMA = T.StructType([T.StructField("node_id", T.LongType()), *CASCADE_NODES_SCHEMA.fields[1:]])

JPEG_RECORDINGS_SCHEMA = T.StructType(
    [
        T.StructField("recording_id", T.LongType()),
        T.StructField("camera_id", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("fps", T.DoubleType()),
        T.StructField("content", T.BinaryType()),
    ]
)

LABELLED_FRAMES_SCHEMA = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("faces", BOXES_TYPE),
    ]
)

TABLE_SCHEMAS = {
    "frame_messages": MESSAGES_SCHEMA,
    "capture_logs": CAPTURE_LOGS_SCHEMA,
    "video_clips": VIDEO_CLIPS_SCHEMA,
    "detector_hits": DETECTOR_HITS_SCHEMA,
    "player_events": PLAYER_EVENTS_SCHEMA,
    "cascade_nodes": CASCADE_NODES_SCHEMA,
    "face_cascade_nodes": FACE_CASCADE_NODES_SCHEMA,
    "jpeg_recordings": JPEG_RECORDINGS_SCHEMA,
    "labelled_frames": LABELLED_FRAMES_SCHEMA,
}
