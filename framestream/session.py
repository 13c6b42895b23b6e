"""Session settings the jobs are designed for.

The jobs do not depend on any setting for their results; these make them
run well: adaptive execution (coalesces small shuffle partitions, splits
skewed ones), a RocksDB state store for streaming state that outgrows
memory, and UTC for displaying instants.  Operators that hand pictures or texts
to Python functions also bound the batches these get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose rows Python functions get in batches of about 8 MB.

    A Python worker holds several copies of a batch, and a job with several
    functions has a worker for each on every core.  Spark's own limit is 64 MB, so
    their memory would grow with the partitions.  The limit is set for the session,
    unless that has one already, and changes no result."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES, None) is None:
        conf.set(_BATCH_BYTES, "8m")
    return df


def get_session(app_name: str = "framestream") -> SparkSession:
    """The active session, or a new one with the recommended settings.

    Settings already given (by ``spark-submit`` or a cluster configuration)
    win; a master is set only when none is configured.
    """
    builder = SparkSession.builder.appName(app_name)
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    from pyspark import SparkConf

    conf = SparkConf()
    if not conf.contains("spark.master"):
        builder = builder.master("local[*]").config("spark.ui.enabled", "false")
    for key, value in RECOMMENDED.items():
        if not conf.contains(key):
            builder = builder.config(key, value)
    return builder.getOrCreate()


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").config("spark.ui.enabled", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
