"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import re
from framestream.plans import batch, images


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metadata_jobs_hash_aggregate_and_never_decode_pixels(spark, tables_dir):
    for job in (batch.face_counts, batch.camera_summary, batch.hourly_face_ratio, batch.clock_skew_by_camera):
        plan = plan_of(job(spark, tables_dir))
        assert "SortAggregate" not in plan, job.__name__
        assert "unbase64" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark, tables_dir):
    plan = plan_of(batch.face_counts(spark, tables_dir))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "msg_key" not in schema and "broker_time" not in schema
    assert "value" in schema


def test_pixel_jobs_sort_records_once(spark, tables_dir):
    plan = plan_of(images.blur_frames(spark, tables_dir))
    assert "SortAggregate" not in plan
    assert "WindowGroupLimit" not in plan
    assert plan.count("Exchange hashpartitioning(topic") == 1


def test_no_window_orders_a_whole_camera(spark, tables_dir):
    for job in (batch.collector_runs, batch.frame_gaps, batch.face_episodes, batch.reorder_frames, batch.out_of_order_arrivals):
        plan = plan_of(job(spark, tables_dir))
        specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
        assert specs, job.__name__
        for spec in specs:
            keys = [k.strip() for k in spec.split(",")]
            whole_camera = keys[0].startswith("camera_id") and not any(k.startswith(("_bucket", "block_id")) for k in keys)
            assert not whole_camera, f"{job.__name__}: {spec}"
