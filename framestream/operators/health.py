"""Fleet-health analytics over parsed frame records.

Every function takes the distinct parsed records (``frame_records``) or the
valid frames, and is a grouped aggregate over built-in expressions.  None of
them reads pixels unless its output needs them: payload sizes come from the
frame dimensions, byte-equality from digests computed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framestream import schemas as S
from framestream.functions import times


def value_digest(value) -> list:
    """Columns summarising a raw value for equality tests across rows: its
    length and two independent 64-bit hashes (null value -> nulls)."""
    return [
        F.length(value).cast("bigint").alias("value_len"),
        F.when(value.isNotNull(), F.xxhash64(value)).alias("value_h1"),
        F.when(value.isNotNull(), F.hash(value).cast("bigint") * F.lit(4294967296) + F.crc32(value)).alias("value_h2"),
    ]


def camera_summary(records: DataFrame) -> DataFrame:
    """One row per camera with a valid frame: traffic, distinct frames, time
    range, frame sizes, bytes and face frames; bad counts payload and image
    errors (the only errors that still carry a camera id)."""
    valid = F.col("error").isNull()
    size = F.struct(F.col("height").alias("height"), F.col("width").alias("width"))
    agg = (
        records.where(F.col("camera_id").isNotNull())
        .groupBy("camera_id")
        .agg(
            F.count(F.when(valid, 1)).alias("records"),
            F.count_distinct(F.when(valid, F.struct("frame_id", "event_time"))).alias("frames"),
            F.count(F.when(F.col("error").isin(S.ERR_BAD_PAYLOAD, S.ERR_BAD_IMAGE), 1)).alias("bad"),
            F.min(F.when(valid, F.col("event_time"))).alias("first_time"),
            F.max(F.when(valid, F.col("event_time"))).alias("last_time"),
            F.count(F.when(valid & (F.col("face") == 1), 1)).alias("face_frames"),
            F.sum(F.when(valid, F.col("height").cast("bigint") * F.col("width") * 3)).alias("payload_bytes"),
            F.array_sort(F.collect_set(F.when(valid, size))).alias("sizes"),
        )
    )
    return agg.where(F.col("records") > 0).select(
        "camera_id",
        "records",
        "frames",
        "bad",
        "first_time",
        "last_time",
        "face_frames",
        F.coalesce("payload_bytes", F.lit(0)).cast("bigint").alias("payload_bytes"),
        "sizes",
    )


def hourly_face_ratio(frames: DataFrame) -> DataFrame:
    """Per camera and capture hour: frames, face frames and their ratio."""
    return (
        frames.withColumn("hour_start", times.floor_time("event_time", times.MICROS_PER_HOUR))
        .groupBy("camera_id", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("frames"),
            F.count(F.when(F.col("face") == 1, 1)).alias("face_frames"),
        )
        .withColumn("ratio", F.col("face_frames").cast("double") / F.col("frames"))
    )


def top_cameras(counts: DataFrame, k: int = 10, value: str = "face_frames") -> DataFrame:
    """The ``k`` cameras with the largest ``value``, ties by camera id.

    The limit runs as a distributed top-k (each task keeps k rows), so only
    k rows per task reach the final ranking.
    """
    top = counts.orderBy(F.col(value).desc(), F.col("camera_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(value).desc(), F.col("camera_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "camera_id", value)


def approx_distinct_frames(frames: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per camera and hour: exact record count and a HyperLogLog estimate of
    distinct frame identities, in fixed memory per group.  With ``rsd=0.01`` a
    group's sketch holds 16k registers (about 12 KiB) whatever its size."""
    identity = F.xxhash64("camera_id", "frame_id", "event_time")
    return (
        frames.withColumn("hour_start", times.floor_time("event_time", times.MICROS_PER_HOUR))
        .groupBy("camera_id", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.approx_count_distinct(identity, rsd).alias("approx_frames"),
        )
    )


def clock_skew_by_camera(frames: DataFrame) -> DataFrame:
    """Per camera: records, smallest broker-minus-capture lag (ms), and how
    many records were captured after they arrived by the camera's own clock."""
    lag = times.diff_ms("broker_time", "event_time")
    return frames.groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.min(lag).alias("min_lag_ms"),
        F.count(F.when(lag < 0, 1)).alias("frames_ahead"),
    )


def arrival_latency_quantiles(frames: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per camera: exact count, min and max delivery latency (ms) and sketch
    estimates of its 0.5, 0.95 and 0.99 quantiles (rank error <= 1/accuracy).
    The quantile sketch is merged across tasks, so a hot camera is not sorted
    in one task."""
    lat = times.diff_ms("broker_time", "event_time")
    q = F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy)
    return (
        frames.groupBy("camera_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(lat).alias("min_ms"),
            q.alias("_q"),
            F.max(lat).alias("max_ms"),
        )
        .select(
            "camera_id",
            "n",
            "min_ms",
            F.col("_q")[0].alias("p50_ms"),
            F.col("_q")[1].alias("p95_ms"),
            F.col("_q")[2].alias("p99_ms"),
            "max_ms",
        )
    )


def late_frames(frames: DataFrame, allowed: str | float = "10 seconds", window: str | float = "2 seconds") -> DataFrame:
    """Records that reached the topic more than ``allowed`` after capture,
    each with the capture window it belongs to."""
    allowed_us = times.parse_interval_us(allowed)
    lateness = times.diff_us("broker_time", "event_time")
    return (
        frames.withColumn("lateness_us", lateness)
        .where(F.col("lateness_us") > allowed_us)
        .withColumn("window_start", times.floor_time("event_time", times.parse_interval_us(window)))
        .select(
            *S.RECORD_KEY,
            "camera_id",
            "frame_id",
            "event_time",
            "broker_time",
            "lateness_us",
            "window_start",
        )
    )


def duplicate_deliveries(frames: DataFrame) -> DataFrame:
    """Frame identities held by two or more records, with when and where the
    copies arrived and whether all copies carry byte-identical values.

    ``frames`` must carry the ``value_digest`` columns, computed before the
    de-duplicating shuffle so raw values never cross it.
    """
    agg = (
        frames.groupBy(*S.FRAME_IDENTITY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("broker_time").alias("first_broker_time"),
            F.max("broker_time").alias("last_broker_time"),
            F.array_sort(F.collect_set("kafka_partition")).alias("partitions"),
            (
                (F.min("value_len") == F.max("value_len"))
                & (F.min("value_h1") == F.max("value_h1"))
                & (F.min("value_h2") == F.max("value_h2"))
            ).alias("same_value"),
        )
        .where(F.col("copies") >= 2)
    )
    return agg


def partition_load_hourly(records: DataFrame) -> DataFrame:
    """Per topic partition and arrival hour: records, value bytes, bad records
    and distinct cameras among valid frames.  ``records`` must carry
    ``value_len`` (see :func:`value_digest`)."""
    return (
        records.withColumn("hour_start", times.floor_time("broker_time", times.MICROS_PER_HOUR))
        .groupBy("topic", "kafka_partition", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum("value_len"), F.lit(0)).cast("bigint").alias("value_bytes"),
            F.count(F.when(F.col("error").isNotNull(), 1)).alias("bad"),
            F.count_distinct(F.when(F.col("error").isNull(), F.col("camera_id"))).alias("cameras"),
        )
    )


def latest_frame_per_camera(frames: DataFrame) -> DataFrame:
    """Each camera's most recently arrived valid frame, with its pixels.

    The winner is chosen on metadata only (a per-camera maximum, then a
    tie-break among the few records at that instant), and the pixels are
    fetched by joining the winners' record positions back, so no payload is
    ever sorted or shuffled by camera.
    """
    meta = frames.select("camera_id", "broker_time", "kafka_partition", "kafka_offset", "topic")
    last = meta.groupBy("camera_id").agg(F.max("broker_time").alias("_bt"))
    at_last = meta.join(last, (meta.camera_id == last.camera_id) & (meta.broker_time == last._bt), "left_semi")
    order = Window.partitionBy("camera_id").orderBy(
        F.col("kafka_partition").desc(), F.col("kafka_offset").desc(), F.col("topic").desc()
    )
    winners = at_last.withColumn("_rn", F.row_number().over(order)).where("_rn = 1").select(*S.RECORD_KEY)
    return frames.join(winners, list(S.RECORD_KEY), "left_semi").select(
        "camera_id", "frame_id", "event_time", "broker_time", "height", "width", "face", "payload"
    )


def dedupe_frames(frames: DataFrame) -> DataFrame:
    """One row per frame identity: the earliest arrival by (broker_time,
    partition, offset), and how many distinct records share the identity."""
    first = F.min(
        F.struct(
            "broker_time",
            "kafka_partition",
            "kafka_offset",
            "height",
            "width",
            "face",
        )
    )
    return (
        frames.groupBy(*S.FRAME_IDENTITY)
        .agg(first.alias("_k"), F.count(F.lit(1)).alias("copies"))
        .select(
            *S.FRAME_IDENTITY,
            F.col("_k.kafka_partition").alias("kafka_partition"),
            F.col("_k.kafka_offset").alias("kafka_offset"),
            F.col("_k.broker_time").alias("broker_time"),
            F.col("_k.height").alias("height"),
            F.col("_k.width").alias("width"),
            F.col("_k.face").alias("face"),
            "copies",
        )
    )
