"""The whole frame-processing job as one checkpointed streaming query.

Per micro-batch: set aside invalid records with their error; detect faces on
valid frames with the supplied cascade; set the sticky face flag; outline the
boxes; blur every frame; publish each frame as a wire record; record the
processed frames; and count face frames per 2-second arrival interval.  The
batch is persisted once, so detection and blur run once per frame although
the results feed several outputs.  Every output is written per micro-batch
id with overwrite (or to Kafka), so a micro-batch replayed after a restart
neither loses nor repeats records in the folder outputs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from framestream import schemas as S
from framestream.functions import detect as detect_fn
from framestream.operators import detection, frames, images
from framestream.sources import sinks
from framestream.streaming import counts
from framestream.streaming.common import distinct_stream_records, versioned_write

PROCESSED_COLUMNS = [
    *S.RECORD_KEY,
    "camera_id",
    "frame_id",
    "event_time",
    "height",
    "width",
    "face",
    "n_boxes",
    "payload",
]


def process_frames(valid_frames: DataFrame, cascade: detect_fn.Cascade, sigma: float = 2) -> DataFrame:
    """Detect, flag, outline and blur: the per-frame part of the job (the
    output also keeps ``broker_time`` for arrival-time counts)."""
    found = detection.detect_faces(valid_frames, cascade)
    n = F.coalesce(F.size("boxes"), F.lit(0))
    flagged = found.withColumn("face", F.when(n > 0, F.lit(1)).otherwise(F.col("face")).cast("int"))
    drawn = images.draw_boxes(flagged, "boxes")
    return images.blur_frames(drawn, sigma).select(*PROCESSED_COLUMNS, "broker_time")


def batch_writer(
    root: str,
    cascade: detect_fn.Cascade,
    publish: dict | None = None,
    interval: str = "2 seconds",
    encoding: str = "raw",
):
    """The ``foreachBatch`` function of the job.

    Outputs under ``root``: ``quarantine``, ``frames`` (processed frames with
    their record position), ``published`` (wire records, unless ``publish``
    gives Kafka options) and ``counts`` (text directories per interval).
    """
    count_write = counts.count_batch_writer(f"{root}/counts", f"{root}/count_partials", interval)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            versioned_write(frames.quarantine(batch), f"{root}/quarantine", batch_id)
            processed = process_frames(frames.valid_frames(batch), cascade)
            processed = processed.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                versioned_write(processed.select(*PROCESSED_COLUMNS), f"{root}/frames", batch_id)
                wire_records = sinks.to_wire(processed, encoding=encoding).select("msg_key", "value")
                if publish:
                    sinks.write_messages(wire_records, format="kafka", **publish)
                else:
                    versioned_write(wire_records, f"{root}/published", batch_id)
                detected = processed.select(
                    "camera_id", "face", "broker_time", F.lit(None).cast("string").alias("error")
                )
                count_write(detected, batch_id)
            finally:
                processed.unpersist()
        finally:
            batch.unpersist()

    return write


def start_live(
    messages: DataFrame,
    root: str,
    cascade: detect_fn.Cascade,
    every: str = "2 seconds",
    distinct: bool = True,
    publish: dict | None = None,
    encoding: str = "raw",
    publish_encoding: str = "raw",
) -> StreamingQuery:
    """Process records as they arrive, in a batch ``every`` interval, until
    the returned query is stopped.

    ``messages`` is any stream of :func:`framestream.sources.messages.read_messages`.
    A topic tracks its own offsets, so pass ``distinct=False`` for one; a folder
    of archived records may hold copies, which ``distinct`` drops.  Starting
    again with the same ``root`` goes on where the job stopped, and repeats in
    full a batch that was cut off.
    """
    if distinct:
        messages = distinct_stream_records(messages)
    records = frames.parse_frames(messages, keep_raw=True, encoding=encoding)
    return (
        records.writeStream.foreachBatch(batch_writer(f"{root}/sinks", cascade, publish, encoding=publish_encoding))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(processingTime=every)
        .start()
    )


def account_for_records(spark: SparkSession, root: str) -> DataFrame:
    """What became of the records that a job with this ``root`` has processed:
    per topic partition, how many were published and how many set aside, the
    offsets they span, and how many published frames have a face."""
    position = "topic STRING, kafka_partition INT, kafka_offset BIGINT"
    published = spark.read.schema(f"{position}, face INT").parquet(f"{root}/sinks/frames")
    quarantined = spark.read.schema(position).parquet(f"{root}/sinks/quarantine")
    outcomes = published.select(*S.RECORD_KEY, "face", F.lit(True).alias("valid")).union(
        quarantined.select(*S.RECORD_KEY, F.lit(None).cast("int"), F.lit(False))
    )
    return outcomes.groupBy("topic", "kafka_partition").agg(
        F.count("*").alias("records"),
        F.count_if("valid").alias("published"),
        F.count_if(~F.col("valid")).alias("quarantined"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.count_if(F.col("face") == 1).alias("face_frames"),
    )
