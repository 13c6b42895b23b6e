"""Batch jobs over a folder of frame tables.

Each function takes a session and the folder holding the tables
(``frame_messages``, ``capture_logs``, ``video_clips``, ``detector_hits``,
``player_events``, ``cascade_nodes``) and returns the job's result as a lazy
DataFrame.  They compose the operators; none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framestream import schemas as S
from framestream.operators import capture, clips, frames, health, ordering, playback, timeline
from framestream.functions import times
from framestream.sources import messages, storage, tables


# -- shared inputs ----------------------------------------------------------


def records(spark: SparkSession, data_dir: str, keep_raw: bool = False, wide: bool = False) -> DataFrame:
    """Distinct parsed records of the frame topic archive (``wide`` for jobs
    that read pixels or raw values)."""
    raw = messages.read_frame_messages(spark, data_dir)
    return frames.frame_records(raw, keep_raw=keep_raw, wide=wide or keep_raw)


def valid(spark: SparkSession, data_dir: str, wide: bool = False) -> DataFrame:
    """Valid frames (distinct records without an error)."""
    return frames.valid_frames(records(spark, data_dir, wide=wide))


def _digested_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parsed records with digests of the raw value, computed before
    de-duplication so that the raw bytes never cross a shuffle."""
    raw = messages.read_frame_messages(spark, data_dir)
    return frames.frame_records(raw, extra=tuple(health.value_digest(F.col("value"))))


# -- topic records ----------------------------------------------------------


def read_frame_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw topic records, one per position, with the declared schema."""
    return messages.distinct_records(messages.read_frame_messages(spark, data_dir), wide=True)


def parse_frame_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir, wide=True).select(*frames.FRAME_COLUMNS)


def filter_face_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.filter_face_frames(records(spark, data_dir)).select(
        *S.RECORD_KEY, "camera_id", "frame_id", "event_time", "face"
    )


def face_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.face_counts(valid(spark, data_dir))


def top_face_cameras(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return health.top_cameras(frames.face_counts(valid(spark, data_dir)), k)


def face_counts_windowed(spark: SparkSession, data_dir: str, interval: str = "2 seconds") -> DataFrame:
    """Face frames per camera in tumbling capture-time windows."""
    start = times.floor_time("event_time", times.parse_interval_us(interval))
    v = valid(spark, data_dir).withColumn("window_start", start)
    return frames.face_counts(v, by=["window_start"]).select("camera_id", "window_start", "face_frames")


def hourly_face_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.hourly_face_ratio(valid(spark, data_dir))


def camera_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.camera_summary(records(spark, data_dir))


def approx_distinct_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.approx_distinct_frames(valid(spark, data_dir))


def clock_skew_by_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.clock_skew_by_camera(valid(spark, data_dir))


def arrival_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.arrival_latency_quantiles(valid(spark, data_dir))


def late_frame_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.late_frames(valid(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    v = frames.valid_frames(_digested_records(spark, data_dir))
    return health.duplicate_deliveries(v)


def partition_load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.partition_load_hourly(_digested_records(spark, data_dir))


def latest_frame_per_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.latest_frame_per_camera(valid(spark, data_dir, wide=True))


def dedupe_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.dedupe_frames(valid(spark, data_dir))


# -- camera timelines -------------------------------------------------------


def _identities(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Distinct frame identities, materialised once: every timeline job walks
    them in several branches (window, per-bucket summary, final grouping)."""
    return storage.materialize(timeline.frame_identities(valid(spark, data_dir), *extra))


def collector_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.collector_runs(_identities(spark, data_dir))


def frame_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.frame_gaps(_identities(spark, data_dir))


def resolution_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.resolution_changes(_identities(spark, data_dir, "height", "width"))


def frozen_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    digested = valid(spark, data_dir, wide=True).select("*", *timeline.payload_digest()).drop("payload")
    ids = storage.materialize(timeline.frame_identities(digested, "height", "width", *timeline.DIGEST_COLUMNS))
    return timeline.frozen_feed_runs(ids)


def face_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    v = valid(spark, data_dir)
    faces = v.groupBy(*S.FRAME_IDENTITY).agg(F.max("face").alias("_face")).where("_face = 1").drop("_face")
    return timeline.face_episodes(storage.materialize(faces))


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [*S.RECORD_KEY, "broker_time", "camera_id", "frame_id", "event_time"]
    meta = storage.materialize(valid(spark, data_dir).select(*cols))
    return storage.materialize(timeline.number_arrivals(meta))


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.out_of_order_arrivals(_arrivals(spark, data_dir))


def reorder_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordering.reorder_frames(_arrivals(spark, data_dir)).select(
        "camera_id", "arrival_n", "block_id", "released", "play_seq", "frame_id", "kafka_partition", "kafka_offset"
    )


def reorder_release_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    arrivals = _arrivals(spark, data_dir)
    return ordering.reorder_release_lag(ordering.reorder_frames(arrivals), arrivals)


# -- viewer playback --------------------------------------------------------


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.materialize(playback.distinct_events(tables.read_player_events(spark, data_dir)))


def buffer_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return playback.buffer_depth(_events(spark, data_dir)).select(
        "event_id", "session_id", "camera_id", "seq", "event_time", "delta", "depth"
    )


def _states(spark: SparkSession, data_dir: str) -> DataFrame:
    return playback.buffer_state(playback.buffer_depth(_events(spark, data_dir)))


def buffer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return _states(spark, data_dir).select("event_id", "session_id", "seq", "depth", "playing")


def buffer_stall_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return playback.buffer_stall_intervals(_states(spark, data_dir))


def playback_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    states = _states(spark, data_dir)
    return playback.playback_session_summary(states, playback.buffer_stall_intervals(states))


# -- capture logs -----------------------------------------------------------


def capture_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.capture_log_parse(tables.read_capture_logs(spark, data_dir))


def capture_rate_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.capture_rate_by_run(capture_log_parse(spark, data_dir))


def delivery_loss_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    delivered = valid(spark, data_dir).select(*S.FRAME_IDENTITY)
    return capture.delivery_loss_by_run(capture_log_parse(spark, data_dir), delivered)


def split_shared_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames of collectors that send under one camera id, told apart by their capture logs."""
    logged = storage.materialize(capture.capture_log_parse(tables.read_capture_logs(spark, data_dir)))
    return capture.split_shared_camera(logged, storage.materialize(valid(spark, data_dir).select(*S.FRAME_IDENTITY).distinct()))


# -- clips ------------------------------------------------------------------


def clip_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return clips.clip_integrity_report(tables.read_video_clips(spark, data_dir))


def extract_clip_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames of each distinct clip.  Copies of a clip are dropped after
    cutting, keyed by (clip, frame), so no whole clip is shuffled."""
    cut = clips.extract_clip_frames(tables.read_video_clips(spark, data_dir))
    return cut.dropDuplicates(["clip_id", "frame_index"])


def number_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    timed = clips.clip_frame_times(tables.read_video_clips(spark, data_dir).where(F.col("start_time").isNotNull()))
    timed = timed.dropDuplicates(["clip_id", "frame_index"])
    numbered = ordering.number_frames(timed, ["event_time", "clip_id", "frame_index"])
    return numbered.select("clip_id", "frame_index", "camera_id", "event_time", "frame_id")
