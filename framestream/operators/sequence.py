"""Ordered per-key computations that never put a whole key in one task.

Many frame analyses walk a camera's (or a viewer session's) rows in order:
previous row, running sum, running maximum, last decisive value, position.
A plain ``Window.partitionBy("camera_id")`` sends every row of a camera to
one task; one camera can hold a large share of all rows, so that task would
hold a large share of the data.

Here the rows are split into ordered *buckets* (a function of the first
ordering column that never decreases along the order, such as the minute of
capture).  The window runs per ``(key, bucket)``, in parallel.  What a bucket
needs from the rows before it -- a count, a sum, a maximum, the last row --
is a per-bucket aggregate: one small row per key and bucket.  A window over
those summary rows (per key, ordered by bucket) yields the carry-in of every
bucket, and a join on ``(key, bucket)`` adds it back.  The large input is
shuffled once, by ``(key, bucket)``; only the summaries are ordered per key.

Each summary is aggregated from the windowed rows, which are already
partitioned by ``(key, bucket)``, so it adds no shuffle of the large side,
and the window's input exchange is shared by both branches.

The results equal the single-window computation exactly.  Ordering columns
must make the order total within a key (add a unique tie-breaker).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framestream.functions import times

_PRECEDING = Window.unboundedPreceding


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def time_bucket(ts: str | Column, width: str | float = "1 minute") -> Column:
    """Bucket of a TIMESTAMP_NTZ: whole multiples of ``width`` since the epoch."""
    return F.floor(times.to_micros(ts) / F.lit(times.parse_interval_us(width))).cast("bigint")


BROADCAST_KEYS_LIMIT = 1_000_000


def with_adaptive_time_bucket(
    df: DataFrame,
    by: list[str],
    ts: str,
    target_rows: int = 1_000_000,
    min_width: str | float = "1 second",
    name: str = "_tbucket",
) -> DataFrame:
    """Add ``name``, a time bucket whose width is chosen per key so that a
    bucket holds about ``target_rows`` rows: width = the time span of nearly
    all of the key's rows x target_rows / its row count.  A camera with many
    rows gets narrow buckets, a quiet one wide buckets.  The outermost half
    percent at either end does not count, so a few frames from a wrong clock
    do not stretch the buckets of all others.

    The widths are one row per key.  They are broadcast when their count is
    checked to be at most ``BROADCAST_KEYS_LIMIT``; beyond that they join
    normally (adaptive execution splits a skewed join partition).
    """
    us = times.to_micros(ts)
    ends = F.percentile_approx(us, [0.005, 0.995], 1_000)
    stats = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), ends.alias("_ends"))
    span = (F.get("_ends", F.lit(1)) - F.get("_ends", F.lit(0)) + 1).cast("double")
    width = F.greatest(
        F.lit(times.parse_interval_us(min_width)),
        F.ceil(span * F.lit(float(target_rows)) / F.col("_n")),
    ).cast("bigint")
    widths = stats.select(*by, width.alias("_width"))
    if widths.count() <= BROADCAST_KEYS_LIMIT:
        widths = F.broadcast(widths)
    out = df.join(widths, by, "left")
    return out.withColumn(name, F.floor(us / F.col("_width")).cast("bigint")).drop("_width")


def number_bucket(n: str | Column, width: int = 4096) -> Column:
    """Bucket of a non-negative integer ordering column, such as an event sequence."""
    n = F.col(n) if isinstance(n, str) else n
    return F.floor(n / F.lit(width)).cast("bigint")


def _with_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn("_bucket", bucket)


def _carry(summary: DataFrame, by: list[str], agg: Column, alias: str) -> DataFrame:
    """Add ``alias`` = ``agg`` over all earlier buckets of the same key."""
    w = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(_PRECEDING, -1)
    return summary.withColumn(alias, agg.over(w))


def _join_back(df: DataFrame, summary: DataFrame, by: list[str]) -> DataFrame:
    return df.join(summary, [*by, "_bucket"], "left")


def row_number(
    df: DataFrame,
    by: list[str],
    order: Sequence[str | Column],
    bucket: Column,
    name: str = "row_n",
    start: int = 1,
) -> DataFrame:
    """Add ``name`` = position of each row within its key, from ``start``."""
    local = Window.partitionBy(*by, "_bucket").orderBy(*_cols(order))
    w = _with_bucket(df, bucket).withColumn("_local", F.row_number().over(local))
    counts = w.groupBy(*by, "_bucket").agg(F.max("_local").alias("_cnt"))
    counts = _carry(counts, by, F.sum("_cnt"), "_before").select(*by, "_bucket", "_before")
    out = _join_back(w, counts, by)
    return out.withColumn(
        name, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local") + F.lit(start - 1)).cast("bigint")
    ).drop("_bucket", "_local", "_before")


def previous_row(
    df: DataFrame,
    by: list[str],
    order: Sequence[str | Column],
    bucket: Column,
    cols: Sequence[str],
    name: str = "prev",
) -> DataFrame:
    """Add ``name``: a struct of ``cols`` from the previous row of the same key
    in ``order`` (null for the key's first row)."""
    rec = F.struct(*[F.col(c).alias(c) for c in cols])
    order_key = F.struct(*_cols(order))
    local = Window.partitionBy(*by, "_bucket").orderBy(*_cols(order))
    w = (
        _with_bucket(df, bucket)
        .withColumn("_lp", F.lag(rec).over(local))
        .withColumn("_first", F.row_number().over(local) == 1)
    )
    last = w.groupBy(*by, "_bucket").agg(F.max_by(rec, order_key).alias("_last"))
    last = _carry(last, by, F.last("_last"), "_carry").select(*by, "_bucket", "_carry")
    out = _join_back(w, last, by)
    return out.withColumn(name, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lp"))).drop(
        "_bucket", "_lp", "_first", "_carry"
    )


def running_sum(
    df: DataFrame,
    by: list[str],
    order: Sequence[str | Column],
    bucket: Column,
    value: Column,
    name: str,
    include_current: bool = True,
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the key's rows up to this one
    (or strictly before it); nulls add nothing, an empty sum is 0."""
    end = Window.currentRow if include_current else -1
    local = Window.partitionBy(*by, "_bucket").orderBy(*_cols(order)).rowsBetween(_PRECEDING, end)
    w = _with_bucket(df.withColumn("_v", value), bucket).withColumn("_local", F.sum("_v").over(local))
    totals = w.groupBy(*by, "_bucket").agg(F.sum("_v").alias("_tot"))
    totals = _carry(totals, by, F.sum("_tot"), "_before").select(*by, "_bucket", "_before")
    out = _join_back(w, totals, by)
    return out.withColumn(
        name, F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    ).drop("_bucket", "_v", "_local", "_before")


def running_max(
    df: DataFrame,
    by: list[str],
    order: Sequence[str | Column],
    bucket: Column,
    value: Column,
    name: str,
    include_current: bool = True,
) -> DataFrame:
    """Add ``name`` = maximum of ``value`` over the key's rows up to this one
    (or strictly before it); null when there is none."""
    end = Window.currentRow if include_current else -1
    local = Window.partitionBy(*by, "_bucket").orderBy(*_cols(order)).rowsBetween(_PRECEDING, end)
    w = _with_bucket(df.withColumn("_v", value), bucket).withColumn("_local", F.max("_v").over(local))
    tops = w.groupBy(*by, "_bucket").agg(F.max("_v").alias("_top"))
    tops = _carry(tops, by, F.max("_top"), "_before").select(*by, "_bucket", "_before")
    out = _join_back(w, tops, by)
    return out.withColumn(name, F.greatest(F.col("_before"), F.col("_local"))).drop(
        "_bucket", "_v", "_local", "_before"
    )


def running_last(
    df: DataFrame,
    by: list[str],
    order: Sequence[str | Column],
    bucket: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add ``name`` = the last non-null ``value`` over the key's rows up to and
    including this one; null when there is none."""
    order_cols = _cols(order)
    local = Window.partitionBy(*by, "_bucket").orderBy(*order_cols).rowsBetween(_PRECEDING, Window.currentRow)
    w = _with_bucket(df.withColumn("_v", value), bucket).withColumn(
        "_local", F.last("_v", ignorenulls=True).over(local)
    )
    # every bucket gets a summary row (null when it holds no value), so a
    # bucket without values still receives the carry of the buckets before it
    lasts = w.groupBy(*by, "_bucket").agg(
        F.max_by(F.col("_v"), F.when(F.col("_v").isNotNull(), F.struct(*order_cols))).alias("_lastv")
    )
    lasts = _carry(lasts, by, F.last("_lastv", ignorenulls=True), "_before").select(*by, "_bucket", "_before")
    out = _join_back(w, lasts, by)
    return out.withColumn(name, F.coalesce(F.col("_local"), F.col("_before"))).drop(
        "_bucket", "_v", "_local", "_before"
    )
