"""The bucketed ordered-window primitives equal a plain per-key window."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from framestream.operators import sequence as seq


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(17)
    data = []
    for i in range(3000):
        # key 1 holds most rows, as a hot camera would
        key = 1 if rnd.random() < 0.6 else rnd.randint(2, 6)
        t = rnd.choice([rnd.randint(0, 400), rnd.randint(2000, 2100)])  # a long empty stretch
        v = None if rnd.random() < 0.2 else rnd.randint(-5, 9)
        data.append((key, t, i, v))
    return spark.createDataFrame(data, "k INT, t BIGINT, id BIGINT, v INT")


ORDER = ["t", "id"]


def bucket():
    """Many small buckets, so state crosses buckets often."""
    return seq.number_bucket("t", 7)


def plain(df, col):
    w = Window.partitionBy("k").orderBy(*ORDER)
    return {r["id"]: r["x"] for r in df.select("id", col.over(w).alias("x")).collect()}


def as_map(df, name):
    return {r["id"]: r[name] for r in df.select("id", name).collect()}


def test_row_number(rows):
    got = as_map(seq.row_number(rows, ["k"], ORDER, bucket(), "n", start=0), "n")
    assert got == {i: n - 1 for i, n in plain(rows, F.row_number()).items()}


def test_previous_row(rows):
    got = {i: (p["v"] if p else "none") for i, p in as_map(seq.previous_row(rows, ["k"], ORDER, bucket(), ["v"], "p"), "p").items()}
    w = Window.partitionBy("k").orderBy(*ORDER)
    exp_rows = rows.select(
        "id", F.lag("v").over(w).alias("lv"), (F.row_number().over(w) == 1).alias("first")
    ).collect()
    assert got == {r["id"]: ("none" if r["first"] else r["lv"]) for r in exp_rows}


@pytest.mark.parametrize("current", [True, False])
def test_running_sum(rows, current):
    end = Window.currentRow if current else -1
    w = Window.partitionBy("k").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, end)
    expected = {r["id"]: r["x"] or 0 for r in rows.select("id", F.sum("v").over(w).alias("x")).collect()}
    got = as_map(seq.running_sum(rows, ["k"], ORDER, bucket(), F.col("v"), "s", include_current=current), "s")
    assert got == expected


@pytest.mark.parametrize("current", [True, False])
def test_running_max(rows, current):
    end = Window.currentRow if current else -1
    w = Window.partitionBy("k").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, end)
    expected = {r["id"]: r["x"] for r in rows.select("id", F.max("v").over(w).alias("x")).collect()}
    got = as_map(seq.running_max(rows, ["k"], ORDER, bucket(), F.col("v"), "m", include_current=current), "m")
    assert got == expected


def test_running_last(rows):
    w = Window.partitionBy("k").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = {r["id"]: r["x"] for r in rows.select("id", F.last("v", ignorenulls=True).over(w).alias("x")).collect()}
    got = as_map(seq.running_last(rows, ["k"], ORDER, bucket(), F.col("v"), "l"), "l")
    assert got == expected
