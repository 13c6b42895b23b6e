"""How much a camera's picture changes from one frame to the next.

Frames are numbered per camera from their metadata alone.  The number puts every
frame in a short stretch of its camera's frames, and the last frame of a stretch
also in the next one, so that neighbours always meet.  Gray pictures are
then brought together by stretch: however many frames a camera has, they spread
over all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

import framestream
from framestream import schemas as S
from framestream.operators.ordering import number_frames

cloudpickle.register_pickle_by_value(framestream)

STRETCH = 64


@F.arrow_udf(T.DoubleType())
def _mean_difference(gray: pa.Array, other: pa.Array) -> pa.Array:
    """Mean absolute difference of two gray pictures of one size, else null."""
    out = [None] * len(gray)
    for i, (a, b) in enumerate(zip(gray, other)):
        a, b = a.as_buffer(), b.as_buffer()
        if a is not None and b is not None and len(a) == len(b) > 0:
            difference = np.frombuffer(a, np.uint8).astype(np.int16) - np.frombuffer(b, np.uint8)
            out[i] = int(np.abs(difference).sum(dtype=np.int64)) / len(a)
    return pa.array(out, pa.float64())


def first_records(frames: DataFrame) -> DataFrame:
    """The position and size of the record that brought each frame identity first."""
    first = F.min(F.struct("broker_time", "kafka_partition", "kafka_offset", "topic", "height", "width"))
    found = frames.groupBy(*S.FRAME_IDENTITY).agg(first.alias("_first"))
    return found.select(*S.FRAME_IDENTITY, *[f"_first.{name}" for name in (*S.RECORD_KEY, "height", "width")])


def camera_motion(frames: DataFrame, pictures: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row per frame: the time of its camera's previous frame, and ``motion``,
    the mean absolute difference of their gray pixels (0 to 255).

    ``frames`` is the result of :func:`first_records`, and ``pictures`` holds
    ``gray`` per record position, where records may be repeated.
    A camera's first frame has neither value; ``motion`` is null where the size changed.
    """
    numbered = number_frames(frames, ["event_time", "frame_id"], name="_n")
    own = F.floor(F.col("_n") / stretch)
    ends = (F.col("_n") + 1) % stretch == 0
    placed = numbered.withColumn("_stretch", F.explode(F.when(ends, F.array(own, own + 1)).otherwise(F.array(own))))
    shown = placed.join(pictures.select(*S.RECORD_KEY, "gray"), list(S.RECORD_KEY))
    order = Window.partitionBy("camera_id", "_stretch").orderBy("_n")
    before = F.lag(F.struct("_n", "event_time", "height", "width", "gray")).over(order)
    # a repeated record follows its copy; the first frame of a stretch but the
    # camera's first is there for its neighbour only
    paired = shown.withColumn("_before", before).where(
        (F.floor(F.col("_n") / stretch) == F.col("_stretch")) & (F.col("_before").isNull() | (F.col("_before._n") < F.col("_n")))
    )
    same_size = (F.col("height") == F.col("_before.height")) & (F.col("width") == F.col("_before.width"))
    return paired.select(
        "camera_id",
        "frame_id",
        "event_time",
        F.col("_before.event_time").alias("prev_time"),
        _mean_difference("gray", F.when(same_size, F.col("_before.gray"))).alias("motion"),
    )
