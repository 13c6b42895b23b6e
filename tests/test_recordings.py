"""Motion JPEG recordings and labelled frames, on small pictures drawn for the tests."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from framestream import schemas as S
from framestream.functions import jpeg, pixels
from framestream.operators import detection, recordings
from framestream.plans import recordings as plans

START = dt.datetime(2024, 5, 1, 10)


def picture(seed: int, height: int = 40, width: int = 50) -> np.ndarray:
    """A smooth picture, which JPEG keeps nearly as it is."""
    y, x = np.mgrid[:height, :width]
    return np.stack([(seed * 37 + y * 3) % 200, x * 3 % 200, np.full_like(x, 20 * seed % 200)], axis=2).astype(np.uint8)


@pytest.fixture(scope="module")
def coded(spark):
    """Six pictures as JPEG."""
    jpeg.register(spark)
    rows = [(i, picture(i).tobytes()) for i in range(6)]
    images = spark.createDataFrame(rows, "i int, p binary").select("i", jpeg.encode(F.col("p"), F.lit(40), F.lit(50)).alias("j")).collect()
    return [bytes(r["j"]) for r in sorted(images)]


def with_preview(image: bytes, preview: bytes) -> bytes:
    """The image with another one inside an application segment of its header."""
    return image[:2] + b"\xff\xe1" + (len(preview) + 2).to_bytes(2, "big") + preview + image[2:]


def recording(spark, contents, start=START):
    rows = [(i, 7, "a b/é.mjpg", start, 10.0, c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, S.JPEG_RECORDINGS_SCHEMA)


def test_images_are_cut_at_their_own_ends(spark, coded):
    a, b, c, *_ = coded
    framed = with_preview(b, coded[3])
    restart = a[:-2] + b"\xff\xd0\x12\xff\x00\xff\xd7\x01\xff\xff\xd9"  # restart marks, a stuffed byte and a fill byte
    contents = {
        0: (a + b"\x00" * 9 + framed + b"junk\xff\x00\xff" + c, [a, framed, c]),
        1: (a + b[:-2] + c, [a]),  # the second lacks its end
        2: (a + b + c[: len(c) // 2], [a, b]),
        3: (restart + b, [restart, b]),
        4: (b"", []),
        5: (b"\xff\xd8", []),
        6: (a + b"\xff", [a]),
        7: (None, []),
        8: (a[:20] + b"\xff", []),
    }
    rows = recording(spark, [content for content, _ in contents.values()])
    found: dict = {}
    for r in recordings.recording_images(rows.union(rows)).orderBy("recording_id", "frame_id").collect():
        own = found.setdefault(r["recording_id"], [])
        assert r["frame_id"] == len(own) and r["event_time"] == START + dt.timedelta(seconds=len(own) / 10)
        own.append(bytes(r["jpeg"]))
    assert found == {i: images for i, (_, images) in contents.items() if images}
    assert recordings.recording_images(rows.limit(0)).count() == 0


def test_publisher_shrinks_up_to_the_first_unreadable_image(spark, coded, scratch_dir):
    a, b, c, *_ = coded
    header = b.index(b"\xff\xdb")  # the tables without which an image cannot be decoded
    broken = b[:header] + b"\xff\xd9"
    rows = recording(spark, [a + with_preview(b, c) + c, a + broken + c]).union(recording(spark, [a], None).withColumn("recording_id", F.lit(9).cast("long")))
    rows.write.parquet(os.path.join(scratch_dir, "jpeg_recordings.parquet"))
    out = os.path.join(scratch_dir, "out")
    got = plans.jpeg_recording_publisher(spark, scratch_dir, out)
    assert {(r["recording_id"], r["frame_id"], r["out_height"], r["out_width"], r["face"]) for r in got.collect()} == {
        (0, 0, 10, 12, 0), (0, 1, 10, 12, 0), (0, 2, 10, 12, 0), (1, 0, 10, 12, 0),
    }
    for r in got.select("frame_id", jpeg.decode(F.col("payload")).alias("d")).collect():
        small = pixels.area_resize(picture(r["frame_id"]), 10, 12).astype(int)
        shown = np.frombuffer(r["d"]["payload"], np.uint8).reshape(10, 12, 3)
        assert np.abs(shown - small).mean() <= 10
    sent = spark.read.parquet(f"{out}/messages").select(F.from_json(F.col("value").cast("string"), "cameraId int, frameId long, rows int, cols int, data string, face int").alias("v"))
    data = {bytes(r["d"]) for r in sent.select(F.unbase64("v.data").alias("d")).collect()}
    assert sent.count() == 4 and data == {bytes(r["payload"]) for r in got.collect()}
    assert spark.read.parquet(f"{out}/log/table").count() == 4


def test_every_recorded_image_is_searched(spark, tables_dir):
    faces = plans.recorded_video_faces(spark, tables_dir).collect()
    sent = plans.jpeg_recording_publisher(spark, tables_dir)
    keys = [(r["recording_id"], r["frame_id"]) for r in faces]
    assert len(set(keys)) == len(keys) and {tuple(r) for r in sent.select("recording_id", "frame_id").collect()} <= set(keys)
    assert any(r["face"] for r in faces) and all(r["face"] == (len(r["boxes"]) > 0) for r in faces)
    for r in faces:
        assert all(b["w"] >= 30 and b["x"] >= -1 and b["x"] + b["w"] <= r["width"] + 1 and b["y"] + b["h"] <= r["height"] + 1 for b in r["boxes"])


def test_accuracy_equals_a_plain_match(spark, tables_dir):
    def matches(a, b):
        w = min(a["x"] + a["w"], b["x"] + b["w"]) - max(a["x"], b["x"])
        h = min(a["y"] + a["h"], b["y"] + b["h"]) - max(a["y"], b["y"])
        both = max(w, 0) * max(h, 0)
        return both / (a["w"] * a["h"] + b["w"] * b["h"] - both) >= 0.5

    labels = {}
    for r in spark.read.parquet(os.path.join(tables_dir, "labelled_frames.parquet")).collect():
        if r["faces"] is not None and r["payload"] is not None and len(r["payload"]) == r["height"] * r["width"] * 3:
            labels[r["image_id"]] = {tuple(b) for b in r["faces"] if None not in tuple(b) and b["w"] > 0 and b["h"] > 0}
    rows = plans.detect_faces_accuracy(spark, tables_dir).collect()
    assert {r["image_id"] for r in rows} == set(labels) and len(rows) == 2 * len(labels)
    totals: dict = {}
    for r in rows:
        faces = [dict(zip("xywh", f)) for f in labels[r["image_id"]]]
        hits = sum(any(matches(f, b) for b in r["boxes"]) for f in faces)
        false = sum(not any(matches(f, b) for f in faces) for b in r["boxes"])
        assert (r["faces"], r["hits"], r["missed"], r["false_boxes"]) == (len(faces), hits, len(faces) - hits, false)
        total = totals.setdefault(r["model"], [0, 0, r["hit_rate"]])
        total[0], total[1] = total[0] + hits, total[1] + len(faces)
    assert all(rate == pytest.approx(hits / faces) for hits, faces, rate in totals.values())


def test_cascades_together_find_what_each_finds_alone(spark, tables_dir):
    nodes = spark.read.parquet(os.path.join(tables_dir, "face_cascade_nodes.parquet"))
    cascades = {name: detection.load_cascade(nodes, name) for name in ("face-loose", "face-strict")}
    frames = spark.read.parquet(os.path.join(tables_dir, "labelled_frames.parquet")).where("length(payload) = height * width * 3").select("image_id", "payload", "height", "width").distinct()
    together = {(r["model"], r["image_id"]): r["boxes"] for r in detection.detect_with_each(frames, cascades).collect()}
    for name, cascade in cascades.items():
        for r in detection.detect_faces(frames, cascade).collect():
            assert together.pop((name, r["image_id"])) == r["boxes"]
    assert not together
