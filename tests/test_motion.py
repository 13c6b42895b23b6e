"""Picture changes and shared cameras equal a plain computation over all frames."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from framestream.functions import pixels
from framestream.operators import motion
from framestream.plans import batch, images

START = dt.datetime(2024, 5, 1, 10)


def by_hand(rows):
    """rows: (camera_id, frame_id, event_time, height, width, gray bytes), one per identity."""
    out, before = {}, {}
    for cam, frame, time, height, width, gray in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        last, change = before.get(cam), None
        if last and last[1:3] == (height, width):
            change = float(np.abs(np.frombuffer(gray, np.uint8).astype(int) - np.frombuffer(last[3], np.uint8)).mean())
        out[cam, frame, time] = (last and last[0], change)
        before[cam] = (time, height, width, gray)
    return out


def same(got, expected):
    rows = {(r["camera_id"], r["frame_id"], r["event_time"]): (r["prev_time"], r["motion"]) for r in got}
    assert len(rows) == len(got) and rows.keys() == expected.keys()
    for key, (time, change) in expected.items():
        assert rows[key][0] == time and rows[key][1] == pytest.approx(change, abs=1e-9)


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_motion_of_all_cameras(spark, request, folder):
    tables = request.getfixturevalue(folder)
    first = {}
    for r in batch.valid(spark, tables, wide=True).collect():
        key = (r["camera_id"], r["frame_id"], r["event_time"])
        at = (r["broker_time"], r["kafka_partition"], r["kafka_offset"])
        if key not in first or at < first[key][0]:
            gray = pixels.to_gray(pixels.as_image(r["payload"], r["height"], r["width"])).tobytes()
            first[key] = (at, (*key, r["height"], r["width"], gray))
    same(images.camera_motion(spark, tables).collect(), by_hand([row for _, row in first.values()]))


@pytest.mark.parametrize("stretch", [1, 2, 7])
def test_neighbours_meet_across_stretches(spark, stretch):
    r = np.random.default_rng(4)
    rows = []
    for i in range(60):
        height = 3 if i % 11 else 2
        rows.append((1 if i % 5 else 2, i % 9, START + dt.timedelta(seconds=i // 2), height, 4, r.integers(0, 256, height * 4, np.uint8).tobytes()))
    frames = spark.createDataFrame(
        [("t", 0, i, *row[:5]) for i, row in enumerate(rows)],
        "topic string, kafka_partition int, kafka_offset long, camera_id int, frame_id long, event_time timestamp_ntz, height int, width int",
    )
    grays = [("t", 0, i, bytearray(row[5])) for i, row in enumerate(rows)]
    pictures = spark.createDataFrame(grays + grays[::3], "topic string, kafka_partition int, kafka_offset long, gray binary")
    same(motion.camera_motion(frames, pictures, stretch).collect(), by_hand(rows))
    assert motion.camera_motion(frames.limit(0), pictures, stretch).count() == 0


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_frames_find_the_log_that_holds_them(spark, request, folder):
    tables = request.getfixturevalue(folder)
    files, groups = {}, {}
    for r in batch.capture_log_parse(spark, tables).where("ok AND camera_id IS NOT NULL").collect():
        key = (r["camera_id"], r["frame_id"], r["event_time"])
        files[key] = min(files.get(key, r["log_path"]), r["log_path"], key=lambda path: path.encode())
    frames = {(r["camera_id"], r["frame_id"], r["event_time"]) for r in batch.valid(spark, tables).collect()}
    expected = {}
    for key in sorted(frames, key=lambda k: (k[2], k[1], k[0])):
        path = files.get(key)
        expected[key] = (path, groups.get(path, 0) if path else None)
        groups[path] = groups.get(path, 0) + 1
    got = batch.split_shared_camera(spark, tables).collect()
    assert len(got) == len(expected)
    assert {(r["camera_id"], r["frame_id"], r["event_time"]): (r["log_path"], r["run_seq"]) for r in got} == expected
    assert any(path for path, _ in expected.values())
