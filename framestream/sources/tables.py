"""Readers for the stored tables a frame-processing fleet produces.

Every reader declares its schema instead of inferring it, so a scan never
touches file footers of a large archive to guess types, and a streaming read
of the same folder sees the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from framestream import schemas as S


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts.

    Stream sources watch folders or glob patterns.  A table stored as a single
    file becomes a pattern matching exactly that file (its last character in
    a one-letter class), so later files added beside it are not picked up.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        trimmed = path.rstrip("/")
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return path


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one of the known tables, with its declared schema."""
    reader = spark.readStream.schema(S.TABLE_SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, table_path(data_dir, name)))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one of the known tables, with its declared schema."""
    return spark.read.schema(S.TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_capture_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "capture_logs")


def read_video_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "video_clips")


def read_detector_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detector_hits")


def read_player_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_events")


def read_cascade_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cascade_nodes")
