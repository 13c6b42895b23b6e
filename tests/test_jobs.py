"""Jobs whose result is checked by brute force, round trips or stated laws."""

from __future__ import annotations

import base64
import json
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from framestream.functions import pixels
from framestream.plans import batch, images, io, reference_sql
from tests.reference import run_sql
from tests.test_pixels import brute_resize

KEY = ("topic", "kafka_partition", "kafka_offset")


@pytest.fixture(scope="module")
def valid_frames(tables_dir):
    """Valid frames by record position, parsed independently in DuckDB."""
    cols, rows = run_sql(reference_sql.PARSE_FRAME_MESSAGES_SQL, tables_dir)
    recs = [dict(zip(cols, r)) for r in rows]
    return {tuple(r[k] for k in KEY): r for r in recs if r["error"] is None}


def as_img(rec):
    return np.frombuffer(bytes(rec["payload"]), np.uint8).reshape(rec["height"], rec["width"], 3)


def fft_convolve(im, k):
    """Circular convolution through the FFT, a different route to the same sum."""
    h, w = im.shape[:2]
    kk = k[: min(k.shape[0], h), : min(k.shape[1], w)]
    kf = np.fft.fft2(kk, s=(h, w))
    out = np.fft.ifft2(np.fft.fft2(im.astype(np.float64), axes=(0, 1)) * kf[:, :, None], axes=(0, 1)).real
    return np.clip(np.floor(out + 1e-6), 0, 255).astype(np.uint8)


def test_blur_matches_fft(spark, tables_dir, valid_frames):
    rows = images.blur_frames(spark, tables_dir).collect()
    assert len(rows) == len(valid_frames)
    k = pixels.gaussian_kernel(2)
    for r in rows:
        rec = valid_frames[tuple(r[c] for c in KEY)]
        expected = fft_convolve(as_img(rec), k)
        assert bytes(r["payload"]) == expected.tobytes()


def test_grayscale_matches_formula(spark, tables_dir, valid_frames):
    for r in images.grayscale_frames(spark, tables_dir).collect():
        im = as_img(valid_frames[tuple(r[c] for c in KEY)]).astype(np.int64)
        g = (114 * im[..., 0] + 587 * im[..., 1] + 299 * im[..., 2] + 500) // 1000
        assert bytes(r["gray"]) == g.astype(np.uint8).tobytes()
        assert abs(r["mean_gray"] - g.mean()) < 1e-9


def test_rescale_sizes_and_pixels(spark, tables_dir, valid_frames):
    rows = images.rescale_frames(spark, tables_dir).collect()
    assert len(rows) == len(valid_frames)
    checked = 0
    for r in rows:
        rec = valid_frames[tuple(r[c] for c in KEY)]
        assert r["out_height"] == rec["height"] * 25 // 100
        assert r["out_width"] == rec["width"] * 25 // 100
        if checked < 4 and rec["height"] <= 40:
            assert bytes(r["payload"]) == brute_resize(as_img(rec), r["out_height"], r["out_width"]).tobytes()
            checked += 1
    assert checked == 4


def test_rescale_small_frames_set_error(spark):
    # made-up 3 x 3 frame: a quarter of each side rounds down to 0
    df = spark.createDataFrame(
        [(1, 3, 3, bytes(27), None)], "frame INT, height INT, width INT, payload BINARY, error STRING"
    )
    from framestream.operators import images as ops

    r = ops.rescale_frames(df, 25).collect()[0]
    assert r["error"] == "bad_size" and r["payload"] is None


def test_map_frames_applies_chain(spark, tables_dir, valid_frames):
    for r in images.map_frames(spark, tables_dir).collect():
        im = as_img(valid_frames[tuple(r[c] for c in KEY)])
        assert r["n_channels"] == 1
        assert bytes(r["payload"]) == pixels.to_gray(im[:, ::-1, :]).tobytes()


def test_serialize_round_trip(spark, tables_dir, valid_frames):
    rows = io.serialize_frames(spark, tables_dir).collect()
    assert len(rows) == len(valid_frames)
    for r in rows:
        rec = valid_frames[tuple(r[c] for c in KEY)]
        text = bytes(r["value"]).decode("utf-8")
        assert "\n" not in text and "\r" not in text
        obj = json.loads(text)
        assert set(obj) == {"cameraId", "frameId", "timestamp", "rows", "cols", "data", "face"}
        assert bytes(r["msg_key"]) == str(rec["camera_id"]).encode()
        assert (obj["cameraId"], obj["frameId"], obj["rows"], obj["cols"], obj["face"]) == (
            rec["camera_id"], rec["frame_id"], rec["height"], rec["width"], rec["face"]
        )
        micros = round(obj["timestamp"] * 1_000_000)
        assert abs(micros - _epoch_us(rec["event_time"])) <= 1
        assert base64.b64decode(obj["data"], validate=True) == bytes(rec["payload"])


def _epoch_us(t):
    import datetime as dt

    return (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def naive_group(cands, min_neighbors=5, eps=0.2):
    """Grouping by the definition: all pairs, components, means, containment."""
    n = len(cands)
    label = list(range(n))

    def find(a):
        while label[a] != a:
            a = label[a]
        return a

    for i in range(n):
        for j in range(i + 1, n):
            x1, y1, w1, h1 = cands[i]
            x2, y2, w2, h2 = cands[j]
            d = eps * (min(w1, w2) + min(h1, h2)) / 2
            if abs(x1 - x2) <= d and abs(y1 - y2) <= d and abs(x1 + w1 - x2 - w2) <= d and abs(y1 + h1 - y2 - h2) <= d:
                label[find(j)] = find(i)
    groups = {}
    for i in range(n):
        groups.setdefault(find(i), []).append(cands[i])
    strong = [(tuple(int(np.rint(np.mean([c[k] for c in g]))) for k in range(4)), len(g)) for g in groups.values() if len(g) > min_neighbors]
    strong = [(tuple(b), m) for b, m in strong]
    out = []
    for a, ma in strong:
        inside = False
        for b, mb in strong:
            if (a, ma) is (b, mb) or mb <= max(3, ma):
                continue
            dx, dy = int(np.rint(b[2] * eps)), int(np.rint(b[3] * eps))
            if a[0] >= b[0] - dx and a[1] >= b[1] - dy and a[0] + a[2] <= b[0] + b[2] + dx and a[1] + a[3] <= b[1] + b[3] + dy:
                inside = True
        if not inside:
            out.append(a)
    return sorted(out, key=lambda b: (b[1], b[0], b[2], b[3]))


def test_group_detections_matches_definition(spark, odd_dir, tables_dir):
    for d in (tables_dir, odd_dir):
        cols, rows = run_sql(
            "SELECT * FROM detector_hits QUALIFY row_number() OVER (PARTITION BY hit_id ORDER BY model) = 1", d
        )
        hits = {r[0]: dict(zip(cols, r)) for r in rows}
        out = images.group_detections(spark, d).collect()
        assert len(out) == len(hits)
        for r in out:
            cands = hits[r["hit_id"]]["candidates"]
            if cands is None:
                assert r["boxes"] is None
                continue
            usable = [tuple(c.values()) for c in cands if c is not None and None not in c.values()]
            assert [tuple(b) for b in r["boxes"]] == naive_group(usable)


def test_detector_reports_follow_grouping(spark, tables_dir):
    grouped = images.group_detections(spark, tables_dir).collect()
    summary = {r["model"]: r for r in images.detector_hits_summary(spark, tables_dir).collect()}
    for model, s in summary.items():
        rows = [g for g in grouped if g["model"] == model]
        assert s["scans"] == len(rows)
        assert s["boxes"] == sum(len(g["boxes"] or []) for g in rows)
        assert s["frames_with_box"] == sum(1 for g in rows if g["boxes"])
    windows = images.faces_per_window(spark, tables_dir).collect()
    assert sum(w["scanned"] for w in windows) == sum(1 for g in grouped if g["event_time"] is not None)


def test_flag_faces_is_sticky(spark, tables_dir):
    for r in images.flag_faces(spark, tables_dir).collect():
        assert r["face"] == (1 if r["has_box"] or r["face_in"] == 1 else r["face_in"])


def test_approx_distinct_within_bound(spark, tables_dir):
    exact = dict(
        ((r[0], r[1]), r[2])
        for r in run_sql(
            reference_sql._PARSED
            + "SELECT camera_id, date_trunc('hour', event_time), count(DISTINCT (frame_id, event_time)) FROM valid GROUP BY ALL",
            tables_dir,
        )[1]
    )
    got = batch.approx_distinct_frames(spark, tables_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n = exact[(r["camera_id"], r["hour_start"])]
        assert abs(r["approx_frames"] - n) <= 0.1 * n + 2


def test_latency_quantiles_have_rank_within_bound(spark, tables_dir):
    _, rows = run_sql(
        reference_sql._PARSED + "SELECT camera_id, (epoch_us(broker_time) - epoch_us(event_time)) / 1000.0 FROM valid",
        tables_dir,
    )
    lat = {}
    for cam, ms in rows:
        lat.setdefault(cam, []).append(float(ms))
    for r in batch.arrival_latency_quantiles(spark, tables_dir).collect():
        xs = np.array(lat[r["camera_id"]])
        assert r["n"] == len(xs) and r["min_ms"] == pytest.approx(xs.min()) and r["max_ms"] == pytest.approx(xs.max())
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            assert np.isclose(xs, r[col]).any()
            rank = (xs <= r[col] + 1e-9).mean()
            assert abs(rank - q) <= 0.01 + 1.0 / len(xs)


def clip_rows(d):
    cols, rows = run_sql("SELECT DISTINCT ON (clip_id) * FROM video_clips", d)
    return [dict(zip(cols, r)) for r in rows]


def test_extract_clip_frames_slices_whole_frames(spark, tables_dir, odd_dir):
    for d in (tables_dir, odd_dir):
        expected = Counter()
        for c in clip_rows(d):
            content = c["content"] or b""
            fb = c["height"] * c["width"] * 3
            for i in range(len(content) // fb if fb else 0):
                expected[(c["clip_id"], i, bytes(content[i * fb : (i + 1) * fb]))] += 1
        got = Counter((r["clip_id"], r["frame_index"], bytes(r["payload"])) for r in batch.extract_clip_frames(spark, d).collect())
        assert got == expected


def test_clip_ingest_publisher_shrinks_and_publishes(spark, tables_dir, scratch_dir):
    out = io.clip_ingest_publisher(spark, tables_dir, path=scratch_dir)
    rows = out.collect()
    clips = {c["clip_id"]: c for c in clip_rows(tables_dir)}
    for r in rows[:6]:
        c = clips[r["clip_id"]]
        h, w = c["height"], c["width"]
        fb = h * w * 3
        frame = np.frombuffer(bytes(c["content"][r["frame_id"] * fb : (r["frame_id"] + 1) * fb]), np.uint8).reshape(h, w, 3)
        assert (r["out_height"], r["out_width"]) == (h // 4, w // 4)
        assert bytes(r["payload"]) == pixels.area_resize(frame, h // 4, w // 4).tobytes()
    published = spark.read.parquet(os.path.join(scratch_dir, "messages")).collect()
    assert len(published) == len(rows)
    log = spark.read.parquet(os.path.join(scratch_dir, "log", "table")).count()
    assert log == len(rows)


def test_write_face_counts_rewrites_a_batch_in_place(spark, tables_dir, scratch_dir):
    first = io.write_face_counts(spark, tables_dir, path=scratch_dir).collect()
    again = io.write_face_counts(spark, tables_dir, path=scratch_dir).collect()
    assert Counter(map(tuple, first)) == Counter(map(tuple, again))
    dirs = [d for d in os.listdir(scratch_dir) if d.startswith("batch=")]
    assert len(dirs) == len({r["batch_start"] for r in first})


def test_upsert_archive_is_idempotent_and_order_free(spark, tables_dir, scratch_dir):
    from framestream.operators import archive
    from framestream.functions import times

    v = batch.valid(spark, tables_dir).withColumn("_h", times.floor_time("broker_time", times.MICROS_PER_HOUR))
    hours = sorted(r[0] for r in v.select("_h").distinct().collect())
    fwd, rev = os.path.join(scratch_dir, "fwd"), os.path.join(scratch_dir, "rev")
    for h in hours:
        archive.merge_into_archive(spark, v.where(F.col("_h") == F.lit(h)), fwd)
    for h in reversed(hours):
        archive.merge_into_archive(spark, v.where(F.col("_h") == F.lit(h)), rev)
    archive.merge_into_archive(spark, v, rev)
    a = archive.read_archive(spark, fwd).select(*archive.ARCHIVE_COLUMNS).collect()
    b = archive.read_archive(spark, rev).select(*archive.ARCHIVE_COLUMNS).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))


def test_archive_merge_rewrites_only_the_hours_it_touches(spark, tables_dir, scratch_dir):
    from framestream.operators import archive

    def files():
        return {
            os.path.join(folder, name) for folder, _, names in os.walk(scratch_dir) for name in names if name.endswith(".parquet")
        }

    v = batch.valid(spark, tables_dir)
    archive.merge_into_archive(spark, v, scratch_dir)
    before = files()
    hour = v.select(F.date_format(F.min("event_time"), "yyyy-MM-dd-HH")).first()[0]
    archive.merge_into_archive(spark, v.where(F.date_format("event_time", "yyyy-MM-dd-HH") == hour), scratch_dir)
    changed = before ^ files()
    assert changed and all(f"capture_hour={hour}" in path for path in changed)
    assert len(before - changed) > 0


def test_jpeg_round_trip_is_close(spark, tables_dir, valid_frames):
    rows = images.encode_frames_jpeg(spark, tables_dir).collect()
    assert len(rows) == len(valid_frames)
    errors = []
    for r in rows:
        rec = valid_frames[tuple(r[c] for c in KEY)]
        data = bytes(r["jpeg"])
        assert data[:2] == b"\xff\xd8" and data[-2:] == b"\xff\xd9"
        assert r["error"] is None and r["jpeg_bytes"] == len(data)
        assert (r["height"], r["width"]) == (rec["height"], rec["width"])
        back = np.frombuffer(bytes(r["decoded"]), np.uint8).astype(int)
        errors.append(np.abs(back - np.frombuffer(bytes(rec["payload"]), np.uint8).astype(int)).mean())
    assert np.median(errors) < 4.0


def test_jpeg_wire_records_parse_back(spark, tables_dir, valid_frames):
    from framestream.operators import frames as ops
    from framestream.sources import sinks

    wire_rows = sinks.to_wire(batch.valid(spark, tables_dir), encoding="jpeg").select(
        *KEY, "broker_time", "msg_key", "value"
    )
    # made-up damage for the test: one record's JPEG bytes are cut short
    damaged = wire_rows.withColumn(
        "value",
        F.when(
            F.col("kafka_offset") == F.lit(min(k[2] for k in valid_frames)),
            F.encode(F.regexp_replace(F.col("value").cast("string"), r'"data":"([A-Za-z0-9+/]{8})[^"]*"', '"data":"$1"'), "UTF-8"),
        ).otherwise(F.col("value")),
    )
    parsed = {tuple(r[c] for c in KEY): r for r in ops.parse_frames(damaged, encoding="jpeg").collect()}
    assert len(parsed) == len(valid_frames)
    errors = Counter(r["error"] for r in parsed.values())
    assert errors == Counter({None: len(valid_frames) - 1, "bad_image": 1})
    for key, r in parsed.items():
        if r["error"] is None:
            rec = valid_frames[key]
            assert (r["height"], r["width"], r["frame_id"]) == (rec["height"], rec["width"], rec["frame_id"])
            diff = np.abs(
                np.frombuffer(bytes(r["payload"]), np.uint8).astype(int)
                - np.frombuffer(bytes(rec["payload"]), np.uint8).astype(int)
            )
            assert diff.mean() < 6


def test_undecodable_jpeg_sets_bad_image(spark):
    from framestream.operators import images as ops

    # made-up payload that is not a JPEG
    df = spark.createDataFrame([(b"not a jpeg", None)], "jpeg BINARY, error STRING")
    r = ops.decode_jpeg(df).collect()[0]
    assert r["error"] == "bad_image" and r["payload"] is None


@pytest.mark.parametrize(
    "name",
    ["blur_frames", "convolve_frames", "grayscale_frames", "rescale_frames", "map_frames", "draw_boxes", "detect_faces", "encode_frames_jpeg"],
)
def test_pixel_jobs_on_odd_tables_give_one_row_per_valid_frame(spark, odd_dir, name):
    _, valid = run_sql(reference_sql._PARSED + "SELECT topic, kafka_partition, kafka_offset FROM valid", odd_dir)
    rows = getattr(images, name)(spark, odd_dir).select(*KEY).collect()
    assert Counter(tuple(r) for r in rows) == Counter(valid)


def test_kafka_source_columns_map_to_the_record_schema(spark):
    import datetime as dt

    from framestream.sources import messages

    # a made-up row shaped like the Kafka source's output (no broker is available here)
    kafka_like = spark.createDataFrame(
        [(b"7", b'{"x": 1}', "camera-frames", 3, 42, dt.datetime(2024, 5, 6, 9, 0, 0, 123456, tzinfo=dt.timezone.utc), 0)],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT",
    )
    row = messages._from_kafka(kafka_like).collect()[0]
    assert messages._from_kafka(kafka_like).columns == ["topic", "kafka_partition", "kafka_offset", "broker_time", "msg_key", "value"]
    assert (row["topic"], row["kafka_partition"], row["kafka_offset"], bytes(row["msg_key"])) == ("camera-frames", 3, 42, b"7")
    assert row["broker_time"] == dt.datetime(2024, 5, 6, 9, 0, 0, 123456)
