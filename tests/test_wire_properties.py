"""Wire records round-trip through Spark for any frame fields."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from framestream.operators import frames as ops
from framestream.sources import sinks

EPOCH = dt.datetime(1970, 1, 1)

# generated frames, made up for the test: ids, times and pixel bytes cover wide ranges
frame = st.tuples(
    st.integers(-(2**31), 2**31 - 1),
    st.integers(0, 2**62),
    st.integers(0, 4_000_000_000 * 1_000_000),
    st.integers(1, 6),
    st.integers(1, 6),
    st.integers(0, 1),
    st.randoms(use_true_random=False),
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(frame, min_size=1, max_size=25))
def test_serialise_then_parse_gives_back_the_frame(spark, rows):
    data = []
    for i, (cam, fid, us, h, w, face, rnd) in enumerate(rows):
        payload = bytes(rnd.getrandbits(8) for _ in range(h * w * 3))
        data.append(("t", 0, i, EPOCH + dt.timedelta(microseconds=us), cam, fid, h, w, face, payload))
    df = spark.createDataFrame(
        data,
        "topic STRING, kafka_partition INT, kafka_offset BIGINT, event_time TIMESTAMP_NTZ, camera_id INT, "
        "frame_id BIGINT, height INT, width INT, face INT, payload BINARY",
    )
    wire = sinks.to_wire(df).select(
        "topic", "kafka_partition", "kafka_offset", df.event_time.alias("broker_time"), "msg_key", "value"
    )
    back = {r["kafka_offset"]: r for r in ops.parse_frames(wire).collect()}
    for i, (cam, fid, us, h, w, face, _) in enumerate(rows):
        r = back[i]
        assert r["error"] is None
        assert (r["camera_id"], r["frame_id"], r["height"], r["width"], r["face"]) == (cam, fid, h, w, face)
        assert r["event_time"] == EPOCH + dt.timedelta(microseconds=us)
        assert bytes(r["payload"]) == data[i][-1]
