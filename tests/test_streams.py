"""Streaming jobs: equal to their batch form however the input is cut into
micro-batches, and resuming from the checkpoint repeats nothing."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from framestream.plans import images, reference_sql, streams
from framestream.streaming import common, reorder
from tests.reference import as_multiset, diff, run_sql

OTHER_TABLES = ("capture_logs", "video_clips", "detector_hits", "cascade_nodes")


def split_table(src_dir: str, dst_dir: str, name: str, parts: int, sort_by: str | None, shuffle_seed: int | None = None):
    """Copy table ``name`` as a folder of ``parts`` files with rising
    modification times, in ``sort_by`` order or a shuffled storage order."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if sort_by:
        table = table.sort_by([(sort_by, "ascending")])
    if shuffle_seed is not None:
        import numpy as np

        idx = np.random.default_rng(shuffle_seed).permutation(table.num_rows)
        table = table.take(pa.array(idx))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    now = time.time() - 1000
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (now + i, now + i))


@pytest.fixture(scope="module")
def split_dir(tables_dir, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("split"))
    # partition by partition, as archives are stored: arrival times jump back with every file
    split_table(tables_dir, d, "frame_messages", 5, "kafka_partition")
    split_table(tables_dir, d, "player_events", 4, None, shuffle_seed=5)
    for name in OTHER_TABLES:
        shutil.copy(os.path.join(tables_dir, f"{name}.parquet"), d)
    return d


def check_sql(df, sql, d):
    cols, rows = run_sql(sql, d)
    got = [tuple(r) for r in df.select(*cols).collect()]
    assert as_multiset(got) == as_multiset(rows), diff(got, rows)


def test_reorder_stream_equals_batch_and_resumes(spark, split_dir, scratch_dir):
    out = streams.viewer_reorder_stream(spark, split_dir, root=scratch_dir, max_files_per_trigger=1)
    check_sql(out, reference_sql.RELEASED_FRAMES_SQL, split_dir)
    again = streams.viewer_reorder_stream(spark, split_dir, root=scratch_dir, max_files_per_trigger=1)
    check_sql(again, reference_sql.RELEASED_FRAMES_SQL, split_dir)


def test_a_batch_rewrites_only_blocks_that_it_changes(spark, scratch_dir):
    start, schema = dt.datetime(2024, 5, 1, 10), "camera_id int, kafka_partition int, kafka_offset long, broker_time timestamp_ntz, frame_id long, event_time timestamp_ntz"
    row = lambda camera, i: (camera, 0, i, start + dt.timedelta(seconds=10 * i), (7 * i) % 50, start)
    write = reorder.release_writer(scratch_dir, block=10)
    batches = [
        [row(c, i) for c in (1, 2) for i in range(0, 60) if i != 33],  # 59 arrivals: 5 blocks are out
        [row(1, i) for i in range(60, 82)],  # 81: 8 blocks
        [],
        [row(2, 33)],  # late: 60 arrivals, the block with it and those after it change
        [row(2, 60)],  # completes a sixth block
    ]
    blocks = []
    for n, rows in enumerate(batches):
        write(spark.createDataFrame(rows, schema), n)
        out = spark.read.schema(reorder.OUTPUT_SCHEMA).parquet(f"{scratch_dir}/out/batch_id={n}")
        blocks.append({(r["camera_id"], r["block_id"]) for r in out.collect()})
    assert blocks[0] == {(c, b) for c in (1, 2) for b in range(5)}
    assert blocks[1] == {(1, b) for b in range(5, 8)}
    assert blocks[2] == set()
    assert {(2, 3), (2, 4)} <= blocks[3] <= {(2, 2), (2, 3), (2, 4)}
    assert blocks[4] == {(2, 5)}
    write(spark.createDataFrame(batches[4], schema), 4)  # a batch repeated after a stop
    last = common.latest_versions(spark, f"{scratch_dir}/out", ["camera_id", "arrival_n"], f"{reorder.OUTPUT_SCHEMA}, batch_id BIGINT")
    played = [r["kafka_offset"] for r in last.where("camera_id = 2").orderBy("play_seq").collect()]
    assert played == [i for b in range(6) for i in sorted(range(10 * b, 10 * b + 10), key=lambda i: ((7 * i) % 50, i))]


def test_buffer_depth_stream_is_order_free(spark, split_dir, scratch_dir):
    out = streams.buffer_depth_stream(spark, split_dir, root=scratch_dir, max_files_per_trigger=1)
    check_sql(out, reference_sql.BUFFER_STATE_SQL, split_dir)
    again = streams.buffer_depth_stream(spark, split_dir, root=scratch_dir, max_files_per_trigger=1)
    check_sql(again, reference_sql.BUFFER_STATE_SQL, split_dir)


def test_dedupe_stream_passes_each_identity_once(spark, split_dir, scratch_dir):
    _, ids = run_sql(reference_sql._PARSED + "SELECT DISTINCT camera_id, frame_id, event_time FROM valid", split_dir)
    out = streams.dedupe_frames_stream(spark, split_dir, root=scratch_dir, max_files_per_trigger=1)
    got = Counter((r[0], r[1], r[2]) for r in out.select("camera_id", "frame_id", "event_time").collect())
    assert got == Counter(ids)
    again = streams.dedupe_frames_stream(spark, split_dir, root=scratch_dir, max_files_per_trigger=1)
    assert again.count() == len(ids)


def test_face_counts_per_batch_equal_batch_counts(spark, split_dir, scratch_dir):
    out = streams.face_counts_per_batch(spark, split_dir, root=scratch_dir, max_files_per_trigger=1)
    check_sql(out, reference_sql.FACE_COUNTS_BY_ARRIVAL_SQL, split_dir)
    again = streams.face_counts_per_batch(spark, split_dir, root=scratch_dir, max_files_per_trigger=1)
    check_sql(again, reference_sql.FACE_COUNTS_BY_ARRIVAL_SQL, split_dir)


def test_windowed_stream_never_overcounts(spark, split_dir, scratch_dir):
    cols, rows = run_sql(reference_sql.FACE_COUNTS_WINDOWED_SQL, split_dir)
    exact = {(r[0], r[1]): r[2] for r in rows}
    out = streams.face_counts_windowed_stream(spark, split_dir, root=scratch_dir, max_files_per_trigger=1).collect()
    assert out, "no window was emitted"
    for r in out:
        assert r["face_frames"] <= exact[(r["camera_id"], r["window_start"])]


def test_processor_publishes_every_valid_frame_once(spark, split_dir, scratch_dir):
    out = streams.frame_stream_processor(spark, split_dir, root=scratch_dir, max_files_per_trigger=1)
    rows = out.collect()
    _, valid = run_sql(reference_sql._PARSED + "SELECT topic, kafka_partition, kafka_offset, face FROM valid", split_dir)
    assert Counter((r["topic"], r["kafka_partition"], r["kafka_offset"]) for r in rows) == Counter(v[:3] for v in valid)
    sent = {v[:3]: v[3] for v in valid}
    blurred = {
        (r["topic"], r["kafka_partition"], r["kafka_offset"]): bytes(r["payload"])
        for r in images.blur_frames(spark, split_dir).collect()
    }
    for r in rows:
        key = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        assert r["face"] >= sent[key]
        if r["n_boxes"] == 0:
            assert r["face"] == sent[key]
            assert bytes(r["payload"]) == blurred[key]
    again = streams.frame_stream_processor(spark, split_dir, root=scratch_dir, max_files_per_trigger=1)
    assert again.count() == len(rows)
    published = spark.read.parquet(os.path.join(scratch_dir, "sinks", "published")).collect()
    assert len(published) == len(rows)
    assert all(b"\n" not in bytes(p["value"]) for p in published)
    _, bad = run_sql(reference_sql.QUARANTINED_RECORDS_SQL, split_dir)
    quarantined = spark.read.parquet(os.path.join(scratch_dir, "sinks", "quarantine"))
    assert Counter((q["kafka_partition"], q["kafka_offset"], q["error"]) for q in quarantined.collect()) == Counter(
        (b[1], b[2], b[4]) for b in bad
    )
    counts = streams.read_count_lines(spark, os.path.join(scratch_dir, "sinks", "counts")).collect()
    faces = Counter(r["camera_id"] for r in rows if r["face"] == 1)
    totals = Counter()
    for c in counts:
        totals[c["camera_id"]] += c["face_frames"]
    assert totals == faces


def test_live_job_takes_up_files_that_arrive_and_resumes(spark, split_dir, scratch_dir):
    from framestream.operators import detection
    from framestream.sources import messages, tables
    from framestream.streaming import processor

    source, topic = os.path.join(split_dir, "frame_messages.parquet"), os.path.join(scratch_dir, "topic")
    os.makedirs(topic)
    files = sorted(os.listdir(source))
    cascade = detection.load_cascade(tables.read_cascade_nodes(spark, split_dir), "cascade-a")
    shutil.copy(os.path.join(source, files[0]), topic)
    for new in (files[1:3], files[3:]):  # the second job goes on where the first stopped
        job = processor.start_live(messages.read_messages(spark, topic, streaming=True), scratch_dir, cascade)
        try:
            job.processAllAvailable()
            for name in new:
                shutil.copy(os.path.join(source, name), os.path.join(scratch_dir, name))
                os.rename(os.path.join(scratch_dir, name), os.path.join(topic, name))
            job.processAllAvailable()
            assert job.isActive
        finally:
            job.stop()
    sql = reference_sql._PARSED + "SELECT topic, kafka_partition, kafka_offset, face FROM valid"
    _, valid = run_sql(sql, split_dir)
    accounted = processor.account_for_records(spark, scratch_dir).collect()
    assert {(r["topic"], r["kafka_partition"]): r["published"] for r in accounted} == Counter(v[:2] for v in valid)
    assert all(r["records"] == r["published"] + r["quarantined"] for r in accounted)


def test_processor_reads_and_publishes_jpeg(spark, tables_dir, scratch_dir):
    from framestream.plans import batch
    from framestream.sources import sinks

    # a copy of the topic whose records carry JPEG payloads, derived from the real records
    jpeg_dir = os.path.join(scratch_dir, "tables")
    valid = batch.valid(spark, tables_dir)
    records = sinks.to_wire(valid, encoding="jpeg").select(
        "topic", "kafka_partition", "kafka_offset", "broker_time", "msg_key", "value"
    )
    records.write.parquet(os.path.join(jpeg_dir, "frame_messages.parquet"))
    shutil.copy(os.path.join(tables_dir, "cascade_nodes.parquet"), jpeg_dir)
    out = streams.frame_stream_processor(
        spark, jpeg_dir, root=os.path.join(scratch_dir, "run"), encoding="jpeg", publish_encoding="jpeg"
    )
    rows = out.collect()
    assert len(rows) == valid.count()
    assert all(r["payload"] is not None and len(r["payload"]) == r["height"] * r["width"] * 3 for r in rows)
    published = spark.read.parquet(os.path.join(scratch_dir, "run", "sinks", "published")).collect()
    assert len(published) == len(rows)


def test_map_frames_runs_on_a_stream(spark, split_dir, scratch_dir):
    import numpy as np

    from framestream.functions import pixels
    from framestream.operators import frames as ops
    from framestream.operators import images as image_ops
    from framestream.streaming import common

    stream = ops.valid_frames(streams.stream_records(spark, split_dir, max_files_per_trigger=2))
    mapped = image_ops.map_frames(stream, pixels.to_gray).select("kafka_partition", "kafka_offset", "payload", "n_channels")
    common.run_available(
        lambda: mapped.writeStream.format("parquet")
        .option("path", os.path.join(scratch_dir, "out"))
        .option("checkpointLocation", os.path.join(scratch_dir, "checkpoint"))
    )
    got = {(r[0], r[1]): bytes(r[2]) for r in spark.read.parquet(os.path.join(scratch_dir, "out")).collect()}
    cols, rows = run_sql(reference_sql.PARSE_FRAME_MESSAGES_SQL, split_dir)
    valid = [dict(zip(cols, r)) for r in rows if r[-1] is None]
    assert len(got) == len(valid)
    for rec in valid:
        im = np.frombuffer(bytes(rec["payload"]), np.uint8).reshape(rec["height"], rec["width"], 3)
        assert got[(rec["kafka_partition"], rec["kafka_offset"])] == pixels.to_gray(im).tobytes()


def test_stream_read_from_earliest_equals_batch_read(spark, split_dir, scratch_dir):
    from framestream.sources import messages
    from framestream.streaming import common

    path = os.path.join(split_dir, "frame_messages.parquet")
    stream = common.distinct_stream_records(messages.read_messages(spark, path, streaming=True, max_files_per_trigger=2))
    common.run_available(
        lambda: stream.writeStream.format("parquet")
        .option("path", os.path.join(scratch_dir, "out"))
        .option("checkpointLocation", os.path.join(scratch_dir, "checkpoint"))
    )
    check_sql(spark.read.parquet(os.path.join(scratch_dir, "out")), reference_sql.READ_FRAME_MESSAGES_SQL, split_dir)


def test_latest_start_skips_existing_records(spark, split_dir):
    from framestream.sources import messages

    path = os.path.join(split_dir, "frame_messages.parquet")
    assert messages.read_messages(spark, path, starting="latest").count() == 0
    assert messages.read_messages(spark, path, starting="earliest").count() > 0
