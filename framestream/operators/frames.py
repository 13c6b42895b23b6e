"""Parsing, validation and the simple per-frame steps of the processing job.

``parse_frames`` turns topic records into typed frames with an ``error``
column; ``frame_records`` is its distinct-record form that every analysis
starts from, and ``valid_frames`` keeps the rows without an error.  All steps
are built-in expressions, so Catalyst prunes the pixel decode whenever a job
does not read ``payload``; filters on the record position and broker time,
applied before parsing, reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framestream import schemas as S
from framestream.functions import wire
from framestream.sources.messages import distinct_records

FRAME_COLUMNS = [
    "topic",
    "kafka_partition",
    "kafka_offset",
    "broker_time",
    "camera_id",
    "frame_id",
    "event_time",
    "height",
    "width",
    "face",
    "payload",
    "error",
]


def parse_frames(messages: DataFrame, keep_raw: bool = False, extra: tuple = (), encoding: str = "raw") -> DataFrame:
    """Parse each record's JSON value into frame fields and classify failures.

    Output: the record position, ``broker_time``, ``camera_id``, ``frame_id``,
    ``event_time``, ``height``, ``width``, ``face``, ``payload`` (decoded
    pixels, null unless ``error`` is null) and ``error`` (null, 'unreadable',
    'missing', 'bad_payload' or 'bad_image').  ``keep_raw`` also keeps
    ``msg_key`` and ``value``; ``extra`` adds named expressions over the raw
    record (such as digests of ``value``).  ``encoding`` is how ``data``
    holds the pixels: "raw" BGR bytes or "jpeg".  Nothing raises on bad input.
    """
    raw = ["msg_key", "value"] if keep_raw else []
    selected = messages.select(*S.RECORD_KEY, "broker_time", *(["msg_key"] if keep_raw else []), "value", *extra)
    parsed = wire.with_parsed(selected, "value", "_p", encoding)
    extra_names = [c for c in parsed.columns if c not in (*S.RECORD_KEY, "broker_time", "msg_key", "value", "_p")]
    return parsed.select(
        *S.RECORD_KEY,
        "broker_time",
        F.col("_p.camera_id").alias("camera_id"),
        F.col("_p.frame_id").alias("frame_id"),
        F.col("_p.event_time").alias("event_time"),
        F.col("_p.height").alias("height"),
        F.col("_p.width").alias("width"),
        F.col("_p.face").alias("face"),
        (
            wire.decode_payload(F.col("_p.data"), F.col("_p.error"))
            if encoding == "raw"
            else F.col("_p.pixels")
        ).alias("payload"),
        F.col("_p.error").alias("error"),
        *raw,
        *extra_names,
    )


def frame_records(
    messages: DataFrame, keep_raw: bool = False, extra: tuple = (), wide: bool = False, encoding: str = "raw"
) -> DataFrame:
    """Distinct records (by topic, partition, offset), parsed.

    Records are parsed before they are de-duplicated: copies are identical, so
    the result is the same, and the de-duplicating shuffle then carries only
    the parsed columns a job actually uses rather than the raw JSON.  Pass
    ``wide=True`` when the job reads pixels or raw values (see
    :func:`framestream.sources.messages.distinct_records`).
    """
    parsed = parse_frames(messages, keep_raw=keep_raw, extra=extra, encoding=encoding)
    columns = parsed.columns
    # The error travels through the de-duplicating aggregate as a small
    # integer: with only fixed-width columns Spark can use a hash aggregate
    # instead of sorting every record.
    code = F.lit(0)
    for i, err in enumerate(_ERRORS, start=1):
        code = F.when(F.col("error") == err, F.lit(i)).otherwise(code)
    coded = parsed.withColumn("_err", code.cast("tinyint")).drop("error")
    deduped = distinct_records(coded, wide=wide)
    error = F.lit(None).cast("string")
    for i, err in enumerate(_ERRORS, start=1):
        error = F.when(F.col("_err") == i, F.lit(err)).otherwise(error)
    return deduped.withColumn("error", error).select(*columns)


_ERRORS = (S.ERR_UNREADABLE, S.ERR_MISSING, S.ERR_BAD_PAYLOAD, S.ERR_BAD_IMAGE)


def build_frames(
    images: DataFrame,
    camera_id: str = "camera_id",
    frame_id: str = "frame_id",
    event_time: str | None = "event_time",
    keep: tuple = (),
) -> DataFrame:
    """Stamp the wire fields on images (``payload``, ``height``, ``width``):
    camera, frame number, capture time and ``face = 0``, as a collector does
    before publishing.  Without an ``event_time`` column the current time is
    used.  Sizes are copied from the image, never recomputed later.  Columns
    in ``keep`` are carried along in front."""
    time_col = F.col(event_time) if event_time and event_time in images.columns else F.localtimestamp()
    return images.select(
        *keep,
        F.col(camera_id).cast("int").alias("camera_id"),
        F.col(frame_id).cast("bigint").alias("frame_id"),
        time_col.cast("timestamp_ntz").alias("event_time"),
        F.col("height").cast("int").alias("height"),
        F.col("width").cast("int").alias("width"),
        F.col("payload"),
        F.lit(0).alias("face"),
    )


def valid_frames(records: DataFrame) -> DataFrame:
    """Rows whose error is null."""
    return records.where(F.col("error").isNull())


def quarantine(records: DataFrame) -> DataFrame:
    """Records that cannot be processed, with their error and raw value.

    ``records`` must come from ``frame_records(..., keep_raw=True)``.  Camera
    and frame ids are kept for 'bad_payload' and 'bad_image', where they parse.
    """
    return records.where(F.col("error").isNotNull()).select(
        *S.RECORD_KEY,
        "broker_time",
        "error",
        "camera_id",
        "frame_id",
        "value",
    )


def filter_face_frames(frames: DataFrame) -> DataFrame:
    """Valid frames whose face flag is 1.

    Apply after any detection that sets the flag: the flag is sticky, so a
    filter placed before detection would drop frames detection would keep.
    """
    return frames.where(F.col("error").isNull() & (F.col("face") == 1))


def flag_faces(frames: DataFrame, has_box: str = "has_box") -> DataFrame:
    """Set ``face`` to 1 where ``has_box`` is true; never clear a flag of 1."""
    return frames.withColumn(
        "face",
        F.when(F.col(has_box) == F.lit(True), F.lit(1)).otherwise(F.col("face")).cast("int"),
    )


def face_counts(frames: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Frames (not faces) flagged with a face, per camera (and extra keys).

    Redeliveries count again.  Groups without a face frame have no row.  The
    aggregate is partial on the map side, so a camera holding a large share of
    the rows adds one partial count per task, not its rows, to the shuffle.
    """
    keys = ["camera_id", *(by or [])]
    return filter_face_frames(frames).groupBy(*keys).agg(F.count(F.lit(1)).alias("face_frames"))
