"""Collector capture logs: parsing, capture rates, and reconciliation with the topic.

A collector writes one text line ``<epoch seconds> <frame id>`` per frame it
publishes, one log file per collector run.  These jobs parse the shipped
lines, measure each run, and find frames that were captured but never
reached the topic.  They also produce such a log from published frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framestream.functions import times
from framestream.operators import sequence as seq

_LINE = r"^([0-9]+(?:\.[0-9]+)?) ([0-9]+)$"


def capture_log_parse(logs: DataFrame) -> DataFrame:
    """One row per distinct (log_path, line_no): parsed capture time and frame
    id, ``ok`` false for lines that do not parse, and the run's start time.

    The run start is a per-file aggregate joined back, not a window, so a long
    run's lines are not gathered into one task.
    """
    lines = logs.dropDuplicates(["log_path", "line_no"])
    clean = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    seconds = F.regexp_extract(clean, _LINE, 1)
    frame = F.regexp_extract(clean, _LINE, 2)
    matched = F.coalesce(clean.rlike(_LINE), F.lit(False))
    # decimal(38,6) rounds half up, so the time is the nearest microsecond
    micros = (seconds.try_cast("decimal(38,6)") * F.lit(1_000_000)).try_cast("bigint")
    parsed = lines.select(
        "log_path",
        "line_no",
        "camera_id",
        F.when(matched, times.from_micros(micros)).alias("event_time"),
        F.when(matched, frame.try_cast("bigint")).alias("frame_id"),
    )
    parsed = parsed.withColumn("ok", F.col("event_time").isNotNull() & F.col("frame_id").isNotNull())
    parsed = parsed.withColumn("event_time", F.when(F.col("ok"), F.col("event_time"))).withColumn(
        "frame_id", F.when(F.col("ok"), F.col("frame_id"))
    )
    starts = parsed.groupBy("log_path").agg(F.min("event_time").alias("run_start"))
    return parsed.join(starts, "log_path", "left").select(
        "log_path", "line_no", "camera_id", "event_time", "frame_id", "ok", "run_start"
    )


def capture_rate_by_run(parsed: DataFrame, bucket_width: str = "1 minute") -> DataFrame:
    """Per log file: frames, time range, duration, frame rate and longest pause."""
    ok = parsed.where("ok")
    gaps = seq.previous_row(
        ok, ["log_path"], ["event_time", "line_no"], seq.time_bucket("event_time", bucket_width), ["event_time"], "prev"
    ).withColumn("_gap_ms", times.diff_ms(F.col("event_time"), F.col("prev.event_time")))
    agg = gaps.groupBy("log_path").agg(
        F.min("camera_id").alias("camera_id"),
        F.count(F.lit(1)).alias("frames"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.max("_gap_ms").alias("max_gap_ms"),
    )
    duration = times.diff_us(F.col("last_time"), F.col("first_time")).cast("double") / 1e6
    return agg.select(
        "log_path",
        "camera_id",
        "frames",
        "first_time",
        "last_time",
        duration.alias("duration_s"),
        F.when(duration > 0, (F.col("frames") - 1) / duration).alias("fps"),
        "max_gap_ms",
    )


def delivery_loss_by_run(parsed: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per log file: captures logged, delivered and lost, with the lost ids.

    ``delivered`` holds the distinct identities (camera_id, frame_id,
    event_time) of valid frames.  The match is an equi-join on the full
    identity, whose keys are fine-grained, so no camera becomes a hot key.
    A file without a readable line has logged nothing and lost nothing.
    """
    files = parsed.groupBy("log_path").agg(F.min("camera_id").alias("_label"))
    captures = parsed.where("ok").select("log_path", "camera_id", "frame_id", "event_time").distinct()
    hit = delivered.select("camera_id", "frame_id", "event_time").distinct().withColumn("_hit", F.lit(True))
    joined = captures.join(hit, ["camera_id", "frame_id", "event_time"], "left")
    lost = F.col("_hit").isNull()
    runs = joined.groupBy("log_path").agg(
        F.min("camera_id").alias("camera_id"),
        F.count(F.lit(1)).alias("logged"),
        F.count(F.when(~lost, 1)).alias("delivered"),
        F.count(F.when(lost, 1)).alias("lost"),
        F.sort_array(F.collect_list(F.when(lost, F.col("frame_id")))).alias("lost_ids"),
    )
    none = F.lit(0).cast("bigint")
    return files.join(runs, "log_path", "left").select(
        "log_path",
        F.coalesce("camera_id", "_label").alias("camera_id"),
        *[F.coalesce(name, none).alias(name) for name in ("logged", "delivered", "lost")],
        F.coalesce("lost_ids", F.array().cast("array<bigint>")).alias("lost_ids"),
    )


def split_shared_camera(parsed: DataFrame, frames: DataFrame) -> DataFrame:
    """One row per frame identity with the log file that it was logged in, and
    its number ``run_seq`` among that file's frames in order of capture.

    Collectors that share a camera id are told apart this way.  A frame in
    several files belongs to the first by name; one that no file holds (such as
    the last of a run that was stopped) has neither value.  Only frames with a
    file are numbered, so those without never gather in one group."""
    identity = ["camera_id", "frame_id", "event_time"]
    files = parsed.where("ok").groupBy(*identity).agg(F.min("log_path").alias("log_path"))
    placed = frames.select(*identity).distinct().join(files, identity, "left")
    known = seq.with_adaptive_time_bucket(placed.where(F.col("log_path").isNotNull()), ["log_path"], "event_time")
    order = ["event_time", "frame_id", "camera_id"]
    numbered = seq.row_number(known, ["log_path"], order, F.col("_tbucket"), "run_seq", start=0)
    columns = [*identity, "log_path"]
    return numbered.select(*columns, "run_seq").union(
        placed.where(F.col("log_path").isNull()).select(*columns, F.lit(None).cast("bigint"))
    )


def capture_log_line(event_time, frame_id) -> object:
    """``<epoch seconds with six decimals> <frame id>``, as collectors write."""
    us = times.to_micros(event_time)
    secs = F.floor(us / F.lit(1_000_000)).cast("bigint")
    frac = F.pmod(us, F.lit(1_000_000))
    return F.format_string("%d.%06d %d", secs, frac, frame_id)


def capture_log_records(frames: DataFrame) -> DataFrame:
    """One log row per published frame identity (a producer retry is one
    publish), with its text line."""
    ids = frames.select("camera_id", "frame_id", "event_time").distinct()
    return ids.withColumn("line", capture_log_line(F.col("event_time"), F.col("frame_id")))
