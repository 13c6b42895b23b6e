"""The viewer's reorder buffer on a stream.

Arrivals are numbered in broker order, which need not be the order in which an
archive's files are read.  Every micro-batch adds its arrivals (without pixels) and
their counts per camera and minute to files under the job's folder.  The counts say
where in its camera's sequence a minute begins, so a batch reads only
the minutes from its first changed block on: on a live topic the current ones, and
after a late arrival all whose numbers it moves.  It writes these blocks again,
and the sink keeps the newest version of each play position, so its content
equals the batch operator's, however the stream is cut.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framestream.operators import sequence as seq
from framestream.operators.ordering import BLOCK
from framestream.streaming.common import versioned_write

OUTPUT_SCHEMA = (
    "camera_id INT, arrival_n BIGINT, block_id BIGINT, play_seq BIGINT, frame_id BIGINT, "
    "event_time TIMESTAMP_NTZ, kafka_partition INT, kafka_offset BIGINT"
)
_ARRIVALS = (
    "camera_id INT, kafka_partition INT, kafka_offset BIGINT, broker_time TIMESTAMP_NTZ, frame_id BIGINT, "
    "event_time TIMESTAMP_NTZ, minute BIGINT, batch_id BIGINT, hour BIGINT"
)
_COUNTS = "camera_id INT, minute BIGINT, n BIGINT, batch_id BIGINT"


def _changed_minutes(counts: DataFrame, batch_id: int, block: int) -> DataFrame:
    """Minutes that hold a block which this batch may complete or change:
    the arrivals before the minute, those before the first such block, and all."""
    totals = counts.groupBy("camera_id", "minute").agg(
        F.sum("n").alias("n"), F.max(F.col("batch_id") == batch_id).alias("new")
    )
    camera = Window.partitionBy("camera_id")
    earlier = camera.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    placed = totals.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # a full block waits for the arrival after it, so the one just before a new arrival may leave too
    first_new = F.min(F.when(F.col("new"), F.col("before"))).over(camera)
    start = F.when(first_new.isNotNull(), F.floor(F.greatest(first_new - 1, F.lit(0)) / block) * block)
    placed = placed.withColumn("start", start).withColumn("total", F.sum("n").over(camera))
    return placed.where(F.col("before") + F.col("n") > F.col("start")).drop("n", "new")


def _released(arrivals: DataFrame, minutes: DataFrame, block: int) -> DataFrame:
    """Frames of the blocks from ``start`` on that have an arrival after them."""
    in_minute = Window.partitionBy("camera_id", "minute").orderBy("broker_time", "kafka_partition", "kafka_offset")
    in_block = Window.partitionBy("camera_id", "block_id").orderBy("frame_id", "arrival_n")
    n = F.col("arrival_n")
    return (
        arrivals.join(minutes, ["camera_id", "minute"])
        .withColumn("arrival_n", F.col("before") + F.row_number().over(in_minute))
        .withColumn("block_id", F.floor((n - 1) / block).cast("bigint"))
        .where((n > F.col("start")) & (F.col("total") > block * (F.col("block_id") + 1)))
        .withColumn("play_seq", F.col("block_id") * block + F.row_number().over(in_block) - 1)
        .select("camera_id", "arrival_n", "block_id", "play_seq", "frame_id", "event_time", "kafka_partition", "kafka_offset")
    )


def release_writer(root: str, block: int = BLOCK) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of the job, for valid frames.

    It writes released frames to ``<root>/out``, where a later row for the same
    camera and arrival number replaces an earlier one.  What it keeps lies beside it
    by batch id, so a batch that is repeated after a stop replaces its own part."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        minute = seq.time_bucket("broker_time", "1 minute")
        new = batch.select(
            "camera_id", "kafka_partition", "kafka_offset", "broker_time", "frame_id", "event_time", minute.alias("minute")
        ).withColumn("hour", F.floor(F.col("minute") / 60))
        kept = f"{root}/arrivals/batch_id={batch_id}"
        new.write.mode("overwrite").partitionBy("hour").parquet(kept)
        added = spark.read.schema(_ARRIVALS).parquet(kept).groupBy("camera_id", "minute").agg(F.count("*").alias("n"))
        versioned_write(added, f"{root}/counts", batch_id)
        counts = spark.read.schema(_COUNTS).parquet(f"{root}/counts")
        minutes = _changed_minutes(counts, batch_id, block)
        first = minutes.agg(F.min("minute")).first()[0] or 0  # to prune folders
        arrivals = spark.read.schema(_ARRIVALS).parquet(f"{root}/arrivals").where(F.col("hour") >= first // 60)
        versioned_write(_released(arrivals, minutes, block), f"{root}/out", batch_id)

    return write


__all__ = ["OUTPUT_SCHEMA", "release_writer"]
