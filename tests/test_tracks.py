"""Face tracks equal a comparison of all boxes, on made-up walks through the picture."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from framestream.operators.tracks import face_tracks
from framestream.plans import images

SCHEMA = "hit_id long, camera_id int, model string, frame_id long, event_time timestamp_ntz, boxes array<struct<x:int,y:int,w:int,h:int>>"
START = dt.datetime(2024, 5, 1, 10)


def by_hand(rows):
    boxes = [(r[1], r[2], r[4], r[0], b[1], b[0], b[2], b[3], r[3]) for r in rows if r[4] and r[5] for b in r[5] if b[2] > 0 and b[3] > 0]
    group = list(range(len(boxes)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, (cam, model, t, _, y, x, w, h, _) in enumerate(boxes):
        for j in range(i):
            cam2, model2, t2, _, y2, x2, w2, h2, _ = boxes[j]
            both = max(min(x + w, x2 + w2) - max(x, x2), 0) * max(min(y + h, y2 + h2) - max(y, y2), 0)
            if (cam, model) == (cam2, model2) and abs(t - t2) <= dt.timedelta(seconds=2) and 2 * both >= w * h + w2 * h2 - both:
                group[find(i)] = find(j)
    tracks: dict = {}
    for i, box in enumerate(boxes):
        tracks.setdefault(find(i), []).append(box)
    out = set()
    for own in tracks.values():
        cam, model, t, hit, y, x, w, h, _ = min(own, key=lambda b: b[2:8])
        out.add((cam, model, hit, x, y, w, h, t, max(b[2] for b in own), len({(b[8], b[2]) for b in own})))
    return out


def test_tracks_equal_brute_force(spark):
    r, rows = random.Random(5), []
    for walk in range(25):
        x, y, w, t = r.randrange(-20, 200), r.randrange(100), r.randrange(1, 70), r.uniform(0, 20)
        for _ in range(r.randrange(1, 25)):
            x, y, w, t = x + r.randrange(-w // 3 - 1, w // 2 + 1), y + r.randrange(-3, 4), max(1, w + r.randrange(-w // 4 - 1, w // 4 + 2)), t + r.choice([0, 0.5, 1.9, 2, 2.1])
            rows.append((len(rows), r.choice([1, 1, 1, 2]), "m", r.randrange(9), START + dt.timedelta(seconds=t), [(x, y, w, w), (x + 400, y, w, 2 * w)]))
    rows += [(9000, 1, "m", 1, None, [(1, 1, 9, 9)]), (9001, 1, "m", 1, START, None), (9002, 1, "m", 1, START, []), (9003, 1, "m", 1, START, [(5, 5, 0, 9)])]
    got = face_tracks(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert {tuple(x) for x in got.collect()} == by_hand(rows)


def test_a_face_that_crosses_the_picture_is_one_track(spark):
    rows = [(i, 1, "m", i, START + dt.timedelta(seconds=i), [(8 * i, 5, 30, 30)]) for i in range(80)]
    assert [r["frames"] for r in face_tracks(spark.createDataFrame(rows, SCHEMA)).collect()] == [80]
    assert face_tracks(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_every_hit_is_in_a_track(spark, request, folder):
    tables = request.getfixturevalue(folder)
    hits = images.group_detections(spark, tables)
    rows = [(r["hit_id"], r["camera_id"], r["model"], r["frame_id"], r["event_time"], r["boxes"]) for r in hits.collect()]
    got = images.face_tracks(spark, tables)
    assert {tuple(x) for x in got.select("camera_id", "model", "hit_id", "x", "y", "w", "h", "start_time", "end_time", F.col("frames")).collect()} == by_hand(rows)
