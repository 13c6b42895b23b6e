"""Viewer playback telemetry: queue depth, playing state, stalls, sessions.

Each viewer session logs +1 when a frame enters its playback queue and -1
when one is shown.  Depth is the running sum; the player shows frames once
the depth exceeds ``high`` and falls back to the buffering spinner below
``low``, keeping its state in between (hysteresis).  Running state is
computed with the bucketed primitives, so a long session is not a single
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framestream.operators import sequence as seq

LOW = 20
HIGH = 100
SESSION_ORDER = ["seq", "event_id"]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id (retried rows are whole copies)."""
    return events.dropDuplicates(["event_id"])


def _bucket(width: int) -> object:
    return seq.number_bucket("seq", width)


def buffer_depth(events: DataFrame, bucket_width: int = 4096) -> DataFrame:
    """Add ``depth``: the running sum of ``delta`` in session order (null adds 0)."""
    return seq.running_sum(
        events,
        ["session_id"],
        SESSION_ORDER,
        _bucket(bucket_width),
        F.coalesce(F.col("delta"), F.lit(0)).cast("bigint"),
        "depth",
    )


def buffer_state(depths: DataFrame, low: int = LOW, high: int = HIGH, bucket_width: int = 4096) -> DataFrame:
    """Add ``playing``: true above ``high``, false below ``low``, else the
    previous value; a session starts buffering."""
    decisive = F.when(F.col("depth") > high, F.lit(True)).when(F.col("depth") < low, F.lit(False))
    df = seq.running_last(depths, ["session_id"], SESSION_ORDER, _bucket(bucket_width), decisive, "_state")
    return df.withColumn("playing", F.coalesce(F.col("_state"), F.lit(False))).drop("_state")


def buffer_stall_intervals(states: DataFrame, bucket_width: int = 4096) -> DataFrame:
    """Maximal runs of a session's events during which it was buffering.

    Events of one stall share the number of playing events before them, so
    that count identifies the run without comparing neighbours."""
    df = seq.running_sum(
        states, ["session_id"], SESSION_ORDER, _bucket(bucket_width), F.col("playing").cast("bigint"), "_plays"
    )
    return (
        df.where(~F.col("playing"))
        .groupBy("session_id", "_plays")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min("camera_id").alias("camera_id"),
            F.count(F.lit(1)).alias("events"),
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
        )
        .withColumn("initial", F.col("_plays") == 0)
        .select("session_id", "first_seq", "last_seq", "camera_id", "events", "start_time", "end_time", "initial")
    )


def playback_session_summary(states: DataFrame, stalls: DataFrame) -> DataFrame:
    """One row per session: events queued, shown and unknown, depth, stalls
    (changes from playing to buffering) and time range."""
    order_key = F.struct(*SESSION_ORDER)
    per_session = states.groupBy("session_id").agg(
        F.min("camera_id").alias("camera_id"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("delta") == 1, 1)).alias("queued"),
        F.count(F.when(F.col("delta") == -1, 1)).alias("shown"),
        F.count(F.when(F.col("delta").isNull(), 1)).alias("unknown"),
        F.max("depth").alias("max_depth"),
        F.max_by("depth", order_key).alias("final_depth"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    stall_counts = stalls.where(~F.col("initial")).groupBy("session_id").agg(F.count(F.lit(1)).alias("stalls"))
    return per_session.join(stall_counts, "session_id", "left").select(
        "session_id",
        "camera_id",
        "events",
        "queued",
        "shown",
        "unknown",
        "max_depth",
        "final_depth",
        F.coalesce(F.col("stalls"), F.lit(0)).cast("bigint").alias("stalls"),
        "first_time",
        "last_time",
    )
