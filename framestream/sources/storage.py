"""Where jobs put what they write when the caller gives no location.

Output and streaming checkpoints go under the shared folder the cluster names
in ``spark.checkpoint.dir``.  Only when that setting is absent and Spark runs
in local mode (a developer machine or a test) does the library create a
folder of its own and record it in the session, so later calls reuse it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (set for local runs when missing)."""
    root = spark.conf.get(_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(_CONF, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="framestream-")
        spark.conf.set(_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from
    there: for an input that several branches of a plan use, so it is
    computed once, and its lineage is cut (a lost executor re-reads files
    instead of recomputing the shuffles behind them)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared root for one run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark can reach."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)
