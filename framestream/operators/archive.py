"""A frame archive keyed by frame identity that replays can never grow.

``merge_into_archive`` inserts new identities and updates existing ones.  The
archive is a Parquet folder partitioned by the hour of capture, which is part
of the identity; a merge reads only the hours its batch touches, reduces old and
new rows per identity, and overwrites just those hours.  The reduction keeps the
earliest arrival (smallest broker_time, partition, offset) and ORs the face
flag; both are commutative and idempotent, so merging a batch twice changes
nothing and the final archive does not depend on how the input was split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framestream import schemas as S

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("camera_id", T.IntegerType()),
        T.StructField("frame_id", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("face", T.IntegerType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("first_broker_time", T.TimestampNTZType()),
        T.StructField("first_kafka_partition", T.IntegerType()),
        T.StructField("first_kafka_offset", T.LongType()),
        T.StructField("capture_hour", T.StringType()),
    ]
)

ARCHIVE_COLUMNS = [
    "camera_id",
    "frame_id",
    "event_time",
    "height",
    "width",
    "face",
    "payload",
    "first_broker_time",
]


def _reduce(rows: DataFrame) -> DataFrame:
    """One row per identity: the earliest arrival's fields, face ORed.

    Rows carry pixels, so this is a window over the identity (one shuffle,
    one sort) rather than an aggregate of structs, which would sort every row
    twice."""
    key = [*S.FRAME_IDENTITY, "capture_hour"]
    arrival = ["first_broker_time", "first_kafka_partition", "first_kafka_offset"]
    ordered = Window.partitionBy(*key).orderBy(*arrival)
    whole = Window.partitionBy(*key)
    return (
        rows.withColumn("_face", F.max("face").over(whole))
        .withColumn("_first", F.lag(F.lit(1)).over(ordered).isNull())
        .where(F.col("_first"))
        .select(
            *S.FRAME_IDENTITY,
            "height",
            "width",
            F.col("_face").cast("int").alias("face"),
            "payload",
            *arrival,
            "capture_hour",
        )
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def merge_into_archive(spark: SparkSession, frames: DataFrame, path: str) -> None:
    """Merge valid frames (with their record position and broker_time) into
    the archive at ``path``, creating it on first use."""
    incoming = frames.select(
        *S.FRAME_IDENTITY,
        "height",
        "width",
        F.col("face").cast("int").alias("face"),
        "payload",
        F.col("broker_time").alias("first_broker_time"),
        F.col("kafka_partition").alias("first_kafka_partition"),
        F.col("kafka_offset").alias("first_kafka_offset"),
        F.date_format("event_time", "yyyy-MM-dd-HH").alias("capture_hour"),
    )
    incoming = _reduce(incoming).checkpoint()
    # one short string per hour of capture: 9,000 for a year
    touched = [r[0] for r in incoming.select("capture_hour").distinct().collect()]
    if not touched:
        return
    combined = incoming
    if _exists(spark, path):
        existing = read_archive(spark, path).where(F.col("capture_hour").isin(touched))
        # the result replaces the files it was read from, so cut the lineage first
        combined = _reduce(existing.unionByName(incoming)).checkpoint()
    (
        combined.select(*[f.name for f in ARCHIVE_SCHEMA.fields])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("capture_hour")
        .parquet(path)
    )
