"""Shared pieces of the Structured Streaming jobs.

* ``distinct_stream_records`` drops re-read copies of a topic record.
* ``run_available`` processes everything available and stops, the way a
  scheduled catch-up run of a streaming job does; the checkpoint lets the
  next run resume where this one stopped.
* ``versioned_write`` / ``latest_versions`` give an idempotent upsert sink on
  plain files: each micro-batch writes (overwriting) a folder named by its
  batch id, and readers keep the newest version of each key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from framestream import schemas as S

def distinct_stream_records(records: DataFrame) -> DataFrame:
    """Drop copies of a record position.  Archives can be read in any order, so
    no position may ever be forgotten: the state store keeps every key seen
    (use one that spills to disk, such as RocksDB).  A live topic source tracks
    its offsets and needs no de-duplication."""
    return records.dropDuplicates(list(S.RECORD_KEY))


def run_available(
    writer_factory: Callable[[], object],
) -> StreamingQuery:
    """Start ``writer_factory()`` (a DataStreamWriter with its checkpoint set)
    with an available-now trigger and wait until it has consumed everything."""
    query = writer_factory().trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def versioned_write(df: DataFrame, path: str, batch_id: int, format: str = "parquet") -> None:
    """Write one micro-batch's rows to ``<path>/batch_id=<id>``, replacing a
    previous attempt of the same batch."""
    df.write.mode("overwrite").format(format).save(f"{path}/batch_id={batch_id}")


def latest_versions(spark: SparkSession, path: str, key: list[str], schema: str | None = None) -> DataFrame:
    """Rows of a versioned sink, keeping for each key the row of the latest batch."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    newest = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return df.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").drop("_rn", "batch_id")
