"""Reading the frame topic: live from Kafka, or from an archive of its records.

Both paths yield the same fixed record schema::

    topic STRING, kafka_partition INT, kafka_offset BIGINT,
    broker_time TIMESTAMP_NTZ, msg_key BINARY, value BINARY

Nothing is parsed here.  Archived copies of a record (equal topic, partition
and offset) are collapsed by :func:`distinct_records`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framestream import schemas as S
from framestream.functions import times
from framestream.sources.tables import stream_path, table_path

_COLUMNS = [f.name for f in S.MESSAGES_SCHEMA.fields]


def _from_kafka(df: DataFrame) -> DataFrame:
    """Kafka source columns -> the record schema (broker time as UTC wall time)."""
    return df.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        times.from_micros(F.unix_micros(F.col("timestamp"))).alias("broker_time"),
        F.col("key").alias("msg_key"),
        F.col("value"),
    )


def read_messages(
    spark: SparkSession,
    path: str | None = None,
    *,
    format: str = "parquet",
    streaming: bool = False,
    starting: str = "earliest",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Read frame-topic records.

    ``format="kafka"`` subscribes through the Kafka source; pass
    ``kafka.bootstrap.servers`` and ``subscribe`` in ``options``.  ``starting``
    maps to ``startingOffsets``.  Other formats read an archive folder (or
    file) at ``path`` with the declared schema.  For an archive, ``starting=
    "latest"`` skips every record that already exists when the read starts,
    per topic partition, as a consumer joining at the end of the topic would.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    if format == "kafka":
        reader = spark.readStream if streaming else spark.read
        opts = {"startingOffsets": starting, **options}
        if not streaming:
            opts.setdefault("endingOffsets", "latest")
        return _from_kafka(reader.format("kafka").options(**opts).load())

    if path is None:
        raise ValueError("an archive read needs a path")
    if streaming:
        reader = spark.readStream.schema(S.MESSAGES_SCHEMA).format(format).options(**options)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.load(stream_path(spark, path))
    else:
        df = spark.read.schema(S.MESSAGES_SCHEMA).format(format).options(**options).load(path)
    df = df.select(*_COLUMNS)
    if starting == "latest":
        df = _after_current_end(spark, path, format, options, df)
    return df


def _after_current_end(spark, path, format, options, df: DataFrame) -> DataFrame:
    """Keep records beyond each partition's last offset at the time of the call.

    The end positions are one row per topic partition, a set whose size is
    bounded by the topic's partition count, so the join broadcasts it.
    """
    ends = (
        spark.read.schema(S.MESSAGES_SCHEMA)
        .format(format)
        .options(**options)
        .load(path)
        .groupBy("topic", "kafka_partition")
        .agg(F.max("kafka_offset").alias("_end_offset"))
    )
    ends = spark.createDataFrame(ends.collect(), ends.schema)  # bounded: one row per partition
    return (
        df.join(F.broadcast(ends), ["topic", "kafka_partition"], "left")
        .where(F.col("_end_offset").isNull() | (F.col("kafka_offset") > F.col("_end_offset")))
        .drop("_end_offset")
    )


def read_frame_messages(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    """The ``frame_messages`` archive in a folder of tables."""
    return read_messages(spark, table_path(data_dir, "frame_messages"), **kwargs)


def distinct_records(messages: DataFrame, wide: bool = False, keys: tuple = S.RECORD_KEY) -> DataFrame:
    """One row per record position (topic, partition, offset), or per
    ``keys`` for other whole-row copies.

    Archives may hold whole-row copies of a record; they collapse here.  The
    shuffle is keyed by record position, which spreads evenly however skewed
    the cameras are.

    By default this is an aggregate, which combines copies on the map side
    and hashes when all kept columns are fixed-width.  With ``wide=True``
    (rows carrying pixels or other variable-width values) it keeps the first
    row per position with a window instead: copies are rare, so map-side
    combining saves little, and the window sorts each row once where a sort
    aggregate would sort it twice.
    """
    if not wide:
        return messages.dropDuplicates(list(keys))
    # The first row of a position is the one with no predecessor.  (A filter
    # on row_number() would make Spark add a map-side sort to limit groups.)
    by_position = Window.partitionBy(*keys).orderBy(*keys)
    first = F.lag(F.lit(1)).over(by_position).isNull()
    return messages.withColumn("_first", first).where(F.col("_first")).drop("_first")
