"""Records, histories and files that real fleets produce and that must not
stop a job or lose other rows.  All records here are made up for the tests."""

from __future__ import annotations

import base64
import datetime as dt
import json

import pytest

from framestream.operators import capture, clips, frames, ordering
from framestream.operators import sequence as seq
from pyspark.sql import functions as F

PIXEL = base64.b64encode(b"abc").decode()


def record(**changed) -> str:
    fields = {"cameraId": 1, "frameId": 2, "timestamp": 1.5e9, "rows": 1, "cols": 1, "data": PIXEL, "face": 1}
    return json.dumps(fields | changed)


@pytest.fixture(scope="module")
def parsed(spark):
    values = {
        "good": record(),
        "huge size": record(rows=2147483647, cols=2147483647),
        "milliseconds": record(timestamp=1.5e12),
        "microseconds": record(timestamp=1.5e15),
        "endless": record(timestamp=1e300),
        "line feed": record(data="/wA\n"),
        "trailing line feed": record(data=PIXEL + "\n"),
        "repeated extra key": record()[:-1] + ', "fw": 1, "fw": 2}',
    }
    rows = [("t", 0, i, None, None, v.encode()) for i, v in enumerate(values.values())]
    schema = "topic string, kafka_partition int, kafka_offset long, broker_time timestamp_ntz, msg_key binary, value binary"
    found = frames.parse_frames(spark.createDataFrame(rows, schema)).orderBy("kafka_offset").collect()
    return dict(zip(values, found))


@pytest.mark.parametrize(
    "name, error",
    [
        ("good", None), ("huge size", "bad_image"), ("milliseconds", "unreadable"), ("microseconds", "unreadable"),
        ("endless", "unreadable"), ("line feed", "bad_payload"), ("trailing line feed", "bad_payload"), ("repeated extra key", None),
    ],
)
def test_bad_records_are_classified(parsed, name, error):
    assert parsed[name]["error"] == error


def test_long_histories_and_wrong_clocks_keep_buckets_even(spark):
    start = dt.datetime(2024, 1, 1)
    times = [start + dt.timedelta(days=i) for i in range(1000)] + [dt.datetime(1970, 1, 1)]
    rows = spark.createDataFrame([(1, t) for t in times], "camera_id int, event_time timestamp_ntz")
    bucketed = seq.with_adaptive_time_bucket(rows, ["camera_id"], "event_time", target_rows=100)
    assert bucketed.groupBy("_tbucket").count().agg(F.max("count")).first()[0] <= 110
    numbered = ordering.number_frames(rows, ["event_time"]).orderBy("event_time").collect()
    assert [r["frame_id"] for r in numbered] == list(range(1001))


def test_log_without_a_readable_line_has_a_row(spark):
    t = dt.datetime(2024, 1, 1)
    lines = spark.createDataFrame(
        [("a", 1, True, 5, t), ("b", 2, False, None, None)],
        "log_path string, camera_id int, ok boolean, frame_id long, event_time timestamp_ntz",
    )
    delivered = spark.createDataFrame([], "camera_id int, frame_id long, event_time timestamp_ntz")
    found = {r["log_path"]: tuple(r)[1:] for r in capture.delivery_loss_by_run(lines, delivered).collect()}
    assert found == {"a": (1, 1, 0, 1, [5]), "b": (2, 0, 0, 0, [])}


def test_clip_without_a_frame_rate_has_frames_without_times(spark):
    clip = spark.createDataFrame(
        [(1, 1, dt.datetime(2024, 1, 1), 0.0, 1, 1, b"abcdef")],
        "clip_id long, camera_id int, start_time timestamp_ntz, fps double, height int, width int, content binary",
    )
    assert [r["event_time"] for r in clips.extract_clip_frames(clip).collect()] == [None, None]
    assert clips.clip_integrity_report(clip).first()["duration_s"] is None
