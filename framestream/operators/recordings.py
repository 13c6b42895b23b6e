"""Motion JPEG recordings: their images as rows, one task's work per image.

A recording's content is cut at JPEG markers inside the JVM, and the images are
then dealt out by (recording, number) while they are still compressed.  So one
long recording is decoded, shrunk or searched by many tasks, and none holds more
than a batch of decoded images.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framestream import schemas as S
from framestream.functions import jpeg
from framestream.operators.clips import frame_time
from framestream.sources.messages import distinct_records


def recording_images(recordings: DataFrame) -> DataFrame:
    """(recording_id, frame_id, camera_id, event_time, jpeg), a row per image.

    Images count from 0 and end at the first that is cut off.  Recordings without
    content or frame rate give none, a null start time gives null times, and a
    recording that is listed twice gives its images once."""
    jpeg.register(recordings.sparkSession)
    cut = recordings.where(F.col("content").isNotNull() & (F.col("fps") > 0)).select(
        "recording_id", "camera_id", "start_time", "fps", F.posexplode(jpeg.split(F.col("content"))).alias("frame_id", "jpeg")
    )
    one = distinct_records(cut, wide=True, keys=("recording_id", "frame_id"))
    number = F.col("frame_id").cast("bigint")
    return one.select("recording_id", number.alias("frame_id"), "camera_id", frame_time(F.col("start_time"), number, F.col("fps")).alias("event_time"), "jpeg")


def before_first_unreadable(images: DataFrame) -> DataFrame:
    """Images (with an ``error`` column) in front of their recording's first that
    did not decode.  ``images`` is read twice, so it should be stored."""
    bad = images.where(F.col("error") == S.ERR_BAD_IMAGE).groupBy("recording_id").agg(F.min("frame_id").alias("_stop"))
    return images.join(bad, "recording_id", "left").where(F.col("_stop").isNull() | (F.col("frame_id") < F.col("_stop"))).drop("_stop")
