"""Python functions get rows in batches of bounded size."""

from __future__ import annotations

import pyarrow as pa
import pytest

from framestream import session

SIDE = 120


def test_a_limit_of_the_session_is_kept(spark):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(setting, "3m")
    try:
        session.in_small_batches(spark.range(1))
        assert spark.conf.get(setting) == "3m"
    finally:
        spark.conf.unset(setting)
