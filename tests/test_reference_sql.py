"""Every job that has reference SQL matches it, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from framestream.plans import batch, images, io, reference_sql, streams
from tests.reference import assert_same

_MODULES = (batch, images, io, streams)


def job(name):
    for m in _MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


JOBS = sorted(reference_sql.BY_JOB)


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sf001(spark, tables_dir, name):
    assert_same(job(name)(spark, tables_dir), reference_sql.BY_JOB[name], tables_dir)


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_odd(spark, odd_dir, name):
    assert_same(job(name)(spark, odd_dir), reference_sql.BY_JOB[name], odd_dir)


ORDERED_JOBS = [
    "collector_runs",
    "frame_gaps",
    "resolution_changes",
    "frozen_feed_runs",
    "face_episodes",
    "out_of_order_arrivals",
    "reorder_frames",
    "reorder_release_lag",
]


@pytest.mark.parametrize("name", ORDERED_JOBS)
def test_ordered_jobs_with_many_small_buckets(spark, tables_dir, name, monkeypatch):
    from framestream.operators import timeline

    # about 20 rows per bucket: state crosses many bucket borders per camera
    monkeypatch.setattr(timeline, "TARGET_ROWS_PER_BUCKET", 20)
    assert_same(job(name)(spark, tables_dir), reference_sql.BY_JOB[name], tables_dir)
